"""Parse possibly malformed HTML into blocks of visible text and their containing boxes."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

ARTICLE = "article"
CONTENT = "content"
HEADER = "header"
CLUTTER = "clutter"

# HTML tags grouped by layout behaviour.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IGNORED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_BLOCK_TAGS = set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, and keywords in class, id and role attributes, that indicate a box's purpose.
_PURPOSE_BY_TAG = {
    "article": ARTICLE,
    "main": CONTENT,
    "header": HEADER,
} | dict.fromkeys(["aside", "dialog", "footer", "form", "menu", "nav"], CLUTTER)
_PURPOSE_KEYWORDS = {
    CLUTTER: set(
        """ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb
        breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
        copyright dialog disclaimer discussion disqus foot footer gdpr legal login menu modal nav
        navbar navigation newsletter notice notification pager pagination popup promo recommended
        related replies reply respond search share sharing sidebar signup social sponsor sponsored
        subscribe toolbar widget""".split()
    ),
    HEADER: {"header", "masthead", "topbar"},
    CONTENT: {"article", "content", "entry", "main", "post", "story"},
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
     (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |<[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "tag-social" describe a box's state or topic, not its purpose.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S+")
# Eight digits already exceed the Unicode range, and thousands of digits would fail to parse.
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Box:
    """An element that starts a new block. Boxes are indexed in document order; the root is 0."""

    tag: str
    parent: int
    depth: int
    purpose: str | None


@dataclass
class Block:
    text: str
    box: int
    link_share: float
    steps: int
    """Number of boxes closed or opened between the previous block and this one."""


class Page(NamedTuple):
    title: str
    boxes: list[Box]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse HTML, skipping scripts, styles, comments and hidden elements and closing open tags."""
    parser, title, position = _PageParser(), "", 0
    while markup := _MARKUP.search(html, position):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["closing"]:
            parser.close(tag)
        elif tag in _RAW_TEXT_END:
            position = _RAW_TEXT_END[tag].search(html, position).start()
            if tag == "title" and not title:
                title = " ".join(_unescape_html(html[markup.end() : position]).split())
        elif tag in ("br", "hr"):
            parser.add_text(" ")
        elif tag and tag not in _VOID_TAGS:
            parser.open(tag, markup["attributes"])
    parser.add_text(html[position:])
    parser.end_block()
    return Page(title, parser.boxes, parser.blocks)


@dataclass
class _Element:
    tag: str
    box: int
    linked: bool
    hidden: bool
    code: bool


class _PageParser:
    def __init__(self) -> None:
        self.boxes = [Box("", 0, 0, None)]
        self.blocks: list[Block] = []
        self._stack = [_Element("", 0, False, False, False)]
        self._heights: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._last_depth = self._shallowest = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].hidden:
            self._pieces.append(text := _unescape_html(raw_text))
            self._linked_chars += len(text.strip()) if self._stack[-1].linked else 0

    def open(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(
            enclosing_tag := self.boxes[self._stack[-1].box].tag, ()
        ):
            self.close(enclosing_tag)
        parent = self._stack[-1]
        purpose, is_hidden = _classify_element(tag, attributes)
        # Ignore purpose hints inside code, where syntax highlighters use classes like "comment".
        purpose = None if parent.code else purpose
        box_idx = parent.box
        if tag in _BLOCK_TAGS or purpose == CLUTTER:
            self.end_block()
            self.boxes.append(Box(tag, box_idx, self.boxes[box_idx].depth + 1, purpose))
            box_idx = len(self.boxes) - 1
        in_link = parent.linked or (tag == "a" and "href" in attributes.lower())
        in_code = parent.code or tag in ("pre", "code")
        self._heights[tag].append(len(self._stack))
        self._stack.append(
            _Element(tag, box_idx, in_link, parent.hidden or is_hidden, in_code)
        )
        if tag in _IGNORED_TAGS and attributes.endswith("/"):
            self.close(tag)

    def close(self, tag: str) -> None:
        if not self._heights[tag]:
            self.add_text(" " if tag in _BLOCK_TAGS or tag == "br" else "")
            return
        stack_idx = self._heights[tag][-1]
        parent = self._stack[stack_idx - 1]
        element = self._stack[stack_idx]
        innermost = self._stack[-1]
        if element.box != parent.box or element.hidden or element.linked:
            if innermost.box != parent.box:
                self.end_block()
        elif innermost.box != element.box:
            return
        for closed in self._stack[stack_idx:]:
            self._heights[closed.tag].pop()
        del self._stack[stack_idx:]
        self._shallowest = min(self._shallowest, self.boxes[parent.box].depth)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            box_idx = self._stack[-1].box
            depth = self.boxes[box_idx].depth
            steps = self._last_depth + depth - 2 * self._shallowest
            self.blocks.append(
                Block(text, box_idx, min(1.0, self._linked_chars / len(text)), steps)
            )
            self._last_depth = self._shallowest = depth
        self._pieces, self._linked_chars = [], 0


def _unescape_html(raw_text: str) -> str:
    return unescape(_LONG_NUMERIC_CHARREF.sub(r"&#\1", raw_text))


def _classify_element(tag: str, attributes: str) -> tuple[str | None, bool]:
    """Return the element's declared purpose and whether its text is hidden."""
    purpose = _PURPOSE_BY_TAG.get(tag)
    if not attributes or tag in ("html", "body"):
        return purpose, tag in _IGNORED_TAGS
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    hints = " ".join(
        attrs[name] for name in ("class", "id", "role", "itemprop") if name in attrs
    )
    if hints and purpose != CLUTTER:
        tokens = {
            token.lower()
            for token in _NAME_PART.findall(_DESCRIPTIVE_CLASS.sub("", hints))
        }
        inferred = next(
            (kind for kind, keywords in _PURPOSE_KEYWORDS.items() if tokens & keywords),
            None,
        )
        purpose = inferred if inferred == CLUTTER else purpose or inferred
    return purpose, is_hidden or tag in _IGNORED_TAGS
