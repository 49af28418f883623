"""Classify a page's text blocks by layout region."""

from __future__ import annotations

from itertools import groupby

from tripgauge.llm.html_blocks import (
    ARTICLE,
    CLUTTER,
    CONTENT,
    HEADER,
    Block,
    Box,
    Page,
)

IN_ARTICLE = "article"
IN_BODY_TEXT = "body text"
UNDECIDED = "undecided"
ELSEWHERE = "elsewhere"
SIDE_NOTE = "side note"
IN_CLUTTER = "clutter"

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPH_TAGS = {"blockquote", "p", "pre"}

# Score multipliers for selecting the main box, keyed by the purpose of a box or its ancestors.
_PURPOSE_WEIGHTS = {ARTICLE: 8, CONTENT: 2}
# Score multipliers for the headline's container, keyed by whether the title contains the headline.
_HEADLINE_WEIGHTS = {True: 10, False: 3}

# Weight of a block's text in the scores of its own box and its three nearest ancestors.
_PARAGRAPH_WEIGHTS = (0, 1, 0.55, 0.3)
_LOOSE_TEXT_WEIGHTS = (0.9, 0.6, 0.4, 0.2)

_ROOT_TAGS = ("", "body")


def classify_regions(page: Page) -> list[str]:
    """Return the layout region of each block.

    Clutter is boilerplate identified by the markup. The body text is the box with the most
    unlinked text, weighted by how directly it contains it, and counts as the article when inside
    an ``article`` element. The headline belongs to it regardless of position. The rest of an
    enclosing content box is undecided, as are continuations of a split text and pages with no
    dedicated box for their text. When the markup or title confirms the body text, an isolated
    block elsewhere is a side note.
    """
    boxes = page.boxes
    is_boilerplate = _flag_boilerplate(boxes, page.blocks)
    candidates = [block for block in page.blocks if not is_boilerplate[block.box]]
    headline = _find_headline(page.title, boxes, candidates)
    main_idx = _find_main_box(page.title, boxes, candidates, headline)
    is_article = boxes[main_idx].purpose == ARTICLE
    body_region = IN_ARTICLE if is_article else IN_BODY_TEXT
    container_idx = (
        main_idx if is_article else _find_enclosing_box(boxes, main_idx, CONTENT)
    )
    in_main = _inside(boxes, main_idx)
    in_container = _inside(boxes, container_idx)
    in_continuation = _find_continuation_boxes(boxes, candidates, container_idx)

    def classify_block(block: Block) -> str:
        if is_boilerplate[block.box]:
            return IN_CLUTTER
        if block is headline or (
            in_main[block.box] and boxes[main_idx].tag not in _ROOT_TAGS
        ):
            return body_region
        return (
            UNDECIDED
            if in_container[block.box] or in_continuation[block.box]
            else ELSEWHERE
        )

    regions = list(map(classify_block, page.blocks))
    if boxes[container_idx].purpose in _PURPOSE_WEIGHTS or (
        headline and headline.text in page.title
    ):
        indices = [i for i, region in enumerate(regions) if region != IN_CLUTTER]
        for first, *rest in [
            list(run) for _, run in groupby(indices, lambda i: regions[i])
        ]:
            if regions[first] == ELSEWHERE and not rest:
                regions[first] = SIDE_NOTE
    return regions


def _find_continuation_boxes(
    boxes: list[Box], blocks: list[Block], container_idx: int
) -> list[float]:
    """Flag the boxes that may continue the text of the box at ``container_idx``.

    A sibling of the container, or of its wrappers, qualifies if it declares the same content
    purpose, or if it has the same tag and is separated by a box with no text, such as an advert.
    """
    lengths, wrapper_idx, purpose = (
        _subtree_text_lengths(boxes, blocks),
        container_idx,
        boxes[container_idx].purpose,
    )
    while wrapper_idx and lengths[boxes[wrapper_idx].parent] <= lengths[container_idx]:
        wrapper_idx = boxes[wrapper_idx].parent
    siblings = [
        i
        for i, box in enumerate(boxes)
        if i and box.parent == boxes[wrapper_idx].parent
    ]
    gap_before = max(
        (i for i in siblings if i < wrapper_idx and not lengths[i]), default=0
    )
    gap_after = min(
        (i for i in siblings if i > wrapper_idx and not lengths[i]), default=len(boxes)
    )
    prose_lengths = _subtree_text_lengths(
        boxes, [block for block in blocks if boxes[block.box].tag not in HEADING_TAGS]
    )
    same_purpose = _sum_over_subtrees(
        boxes, [purpose in _PURPOSE_WEIGHTS and box.purpose == purpose for box in boxes]
    )
    is_continuation = [False] * len(boxes)
    for i in siblings:
        resumes_text = (
            boxes[i].tag == boxes[wrapper_idx].tag and not gap_before < i < gap_after
        )
        is_continuation[i] = bool(
            wrapper_idx
            and i != wrapper_idx
            and prose_lengths[i]
            and (same_purpose[i] or resumes_text)
        )
    return _max_over_ancestors(boxes, is_continuation)


def _flag_boilerplate(boxes: list[Box], blocks: list[Block]) -> list[bool]:
    """A box around the whole page, such as a page-wide form, is no clutter whatever it says."""
    lengths = _subtree_text_lengths(boxes, blocks)
    has_h1 = _sum_over_subtrees(boxes, [box.tag == "h1" for box in boxes])
    has_main = _sum_over_subtrees(boxes, [box.tag == "main" for box in boxes])
    has_article = _sum_over_subtrees(boxes, [box.purpose == ARTICLE for box in boxes])

    def wraps_page(box_idx: int) -> bool:
        has_content_hint = has_h1[box_idx] or (
            has_article[box_idx] and boxes[box_idx].tag == "form"
        )
        return bool(
            has_main[box_idx]
            or (has_content_hint and 2 * lengths[box_idx] > lengths[0])
        )

    is_clutter = [
        box.purpose == CLUTTER and not wraps_page(i) for i, box in enumerate(boxes)
    ]
    is_header = [
        box.purpose == HEADER and not (has_main[i] or has_article[i])
        for i, box in enumerate(boxes)
    ]
    content_flags = _max_over_ancestors(
        boxes, [box.purpose in _PURPOSE_WEIGHTS for box in boxes]
    )
    return [
        bool(in_clutter or (in_header and not (in_content and box.tag in HEADING_TAGS)))
        for box, in_clutter, in_header, in_content in zip(
            boxes,
            _max_over_ancestors(boxes, is_clutter),
            _max_over_ancestors(boxes, is_header),
            content_flags,
        )
    ]


def _find_headline(title: str, boxes: list[Box], blocks: list[Block]) -> Block | None:
    """Return the longest top-level heading, preferring those that appear in the page title."""
    headings = [
        block
        for block in blocks
        if boxes[block.box].tag == "h1"
        or (boxes[block.box].tag == "h2" and block.text in title)
    ]
    return max(
        headings, key=lambda block: (block.text in title, len(block.text)), default=None
    )


def _find_main_box(
    title: str, boxes: list[Box], blocks: list[Block], headline: Block | None
) -> int:
    scores = [0.0] * len(boxes)
    for block in blocks:
        box_idx = block.box
        n_chars = _unlinked_chars(block) + 1
        is_paragraph = (
            boxes[box_idx].tag in PARAGRAPH_TAGS or boxes[box_idx].tag in HEADING_TAGS
        )
        for weight in _PARAGRAPH_WEIGHTS if is_paragraph else _LOOSE_TEXT_WEIGHTS:
            scores[box_idx] += weight * n_chars
            if box_idx == 0:
                break
            box_idx = boxes[box_idx].parent
    if headline:
        lengths = _subtree_text_lengths(boxes, blocks)
        container_idx = headline.box
        while container_idx and lengths[container_idx] <= lengths[headline.box]:
            container_idx = boxes[container_idx].parent
        if boxes[container_idx].tag not in _ROOT_TAGS:
            scores[container_idx] *= _HEADLINE_WEIGHTS[headline.text in title]
    multipliers = _max_over_ancestors(
        boxes, [_PURPOSE_WEIGHTS.get(box.purpose, 1) for box in boxes]
    )
    best_idx = max(range(len(boxes)), key=lambda i: scores[i] * multipliers[i])
    return _find_enclosing_box(boxes, best_idx, ARTICLE)


def _find_enclosing_box(boxes: list[Box], start_idx: int, purpose: str) -> int:
    """Return the nearest box with ``purpose`` at or above ``start_idx``, else ``start_idx``."""
    box_idx = start_idx
    while box_idx and boxes[box_idx].purpose != purpose:
        box_idx = boxes[box_idx].parent
    return box_idx or start_idx


def _inside(boxes: list[Box], ancestor_idx: int) -> list[float]:
    return _max_over_ancestors(boxes, [i == ancestor_idx for i in range(len(boxes))])


def _subtree_text_lengths(boxes: list[Box], blocks: list[Block]) -> list[float]:
    lengths = [0.0] * len(boxes)
    for block in blocks:
        lengths[block.box] += _unlinked_chars(block)
    return _sum_over_subtrees(boxes, lengths)


def _unlinked_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _sum_over_subtrees(boxes: list[Box], values: list[float]) -> list[float]:
    """Return the sum of ``values`` over each box and its descendants."""
    sums = list(values)
    for i in range(len(boxes) - 1, 0, -1):
        sums[boxes[i].parent] += sums[i]
    return sums


def _max_over_ancestors(boxes: list[Box], values: list[float]) -> list[float]:
    """Return the maximum of ``values`` over each box and its ancestors."""
    maxima = list(values)
    for i, box in enumerate(boxes):
        maxima[i] = max(maxima[i], maxima[box.parent])
    return maxima
