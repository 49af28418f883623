"""Pre-tokenization: split text into the words that a byte-level BPE tokenizer encodes."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripgauge.llm.batches import flatten_bytes

# Special tokens are emitted as words prefixed with this byte, which never occurs in UTF-8.
SPECIAL_TOKEN_MARKER = b"\xff"

# Latin characters that behave the same across regex engines and Unicode versions and that NFC
# leaves unchanged.
_LATIN = r"\t-\r -~\x{a1}-\x{12f}\x{131}-\x{24f}"
_LATIN_NORMALISERS = [
    ({"type": "NFC"}, lambda texts: texts),
    ({"type": "Lowercase"}, pc.utf8_lower),
    (
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        lambda texts: pc.replace_substring_regex(texts, r"[\t-\r ]+", " "),
    ),
]

# Byte-level alphabet: printable bytes map to themselves, and the rest use code points from 256 up.
SYMBOL_TO_BYTE = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 256))


def split_into_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that is adjacent to a printable character.

    Returns the segments and the offset of each text's first segment. No word spans a segment
    boundary, so each distinct segment only needs to be encoded once.
    """
    data, offsets = flatten_bytes(texts)
    is_printable = (data > ord(" ")) & (data <= ord("~"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (
        is_printable[:-2] | is_printable[2:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return segments, np.searchsorted(boundaries, offsets)


def get_tokenizer_steps(config: dict, section: str) -> list[dict]:
    """Return the steps in the ``normalizer`` or ``pre_tokenizer`` section of a tokenizer config."""
    step = config[section]
    return step.get("normalizers", step.get("pretokenizers", [step])) if step else []


class WordSplitter:
    """Normalises and pre-tokenizes texts according to a tokenizer config.

    The tokenizers library is slow because it tracks the original offset of every character.
    Latin text uses an Arrow fast path when the steps are supported, and everything else falls
    back to the library.
    """

    def __init__(self, config: dict) -> None:
        self._library = Tokenizer.from_str(json.dumps(config))
        special_tokens = [token["content"] for token in config["added_tokens"]]
        special_patterns = list(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._at_specials = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._not_plain = "|".join([f"[^{_LATIN}]", *special_patterns])
        self._word_pattern = _word_pattern(get_tokenizer_steps(config, "pre_tokenizer"))
        self._normalisers = [
            next(
                (func for supported, func in _LATIN_NORMALISERS if supported == step),
                None,
            )
            for step in get_tokenizer_steps(config, "normalizer")
        ]

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into UTF-8 encoded words."""
        if not (self._word_pattern and all(self._normalisers)):
            return self._split_any(texts)
        needs_fallback = pc.match_substring_regex(texts, self._not_plain).to_numpy(
            zero_copy_only=False
        )
        parts = [
            self._split_latin(texts.filter(~needs_fallback)),
            self._split_any(texts.filter(needs_fallback)),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(needs_fallback, kind="stable"))
        )

    def _split_latin(self, texts: pa.Array) -> pa.ListArray:
        for normalise in self._normalisers:
            texts = normalise(texts)
        delimited = pc.replace_substring_regex(texts, self._word_pattern, "\x01\\0\x01")
        # Each text splits into an odd number of pieces, with the words at the odd indices.
        pieces = pc.split_pattern(delimited, "\x01")
        parent_indices = pc.list_parent_indices(pieces).to_numpy()
        words = pieces.flatten().filter(
            (np.arange(len(parent_indices)) + parent_indices) % 2 == 1
        )
        offsets = (pieces.offsets.to_numpy() - np.arange(len(texts) + 1)) // 2
        return pa.ListArray.from_arrays(offsets, words.cast(pa.binary()))

    def _split_any(self, texts: pa.Array) -> pa.ListArray:
        normaliser = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer

        def iter_words(text: str) -> Iterator[bytes]:
            for i, part in enumerate(self._at_specials.split(text)):
                if i % 2:
                    yield SPECIAL_TOKEN_MARKER + part.encode()
                elif part:
                    normalised = normaliser.normalize_str(part) if normaliser else part
                    for word, _ in pre_tokenizer.pre_tokenize_str(normalised):
                        yield word.translate(SYMBOL_TO_BYTE).encode("latin-1")

        return pa.array(
            [list(iter_words(text)) for text in texts.to_pylist()],
            pa.list_(pa.binary()),
        )


def _word_pattern(steps: list[dict]) -> str | None:
    """Return the regex that matches words, or None if unsupported (Arrow has no lookaround)."""
    match steps:
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False},
        ] if (
            "(?" not in pattern
        ):
            return pattern
    return None
