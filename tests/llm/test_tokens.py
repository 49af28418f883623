"""Test token counts and BPE against the tokenizers library and brute-force references."""

import struct
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import assert_rows, make_df, collect_rows
from tripgauge.llm.bpe import decode_documents, encode_documents
from tripgauge.llm.bpe_automaton import compile_merges
from tripgauge.llm.queries import BPE_FILE, SENTENCEPIECE_FILE
from tripgauge.llm.token_counts import (
    WORD_START,
    PieceMatcher,
    count_tokens,
    score_trie,
    unigram_pieces,
)
from tripgauge.llm.vocabularies import vocabulary_path

ROWS = with_edge_case_rows(
    [
        "It's   the THEATRE'S 12th act...\n\n  She'll \t wait </w> for x</w>!  ",
        "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>  <|endoftext|>",
        "é ́ ΟΔΟΣ ǅ ﬁ 漢字 👩‍👩‍👧 ½   　 \x1f x \U000f0041",
        "a" * 20_001 + " " + "!" * 999 + " " + generate_text(1, 4000).replace(" ", ""),
        generate_text(2, 30_000),
        "a" * 5000 + " " + "a" * 5000 + "b",
        " ".join(
            f"{chr(code)} x{chr(code) * 2}'S  1{chr(code)}." for code in range(0x400)
        ),
    ]
)


def load_reference_tokenizer(file_name):
    return Tokenizer.from_file(vocabulary_path(file_name).removeprefix("file:"))


def reference_bpe_merge(word, merges):
    tokens = list(word)
    for pair in merges:
        i = 0
        while i < len(tokens):
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = ["".join(pair)]
            i += 1
    return tokens


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14))
def test_automaton_matches_sequential_bpe_merges(index_pairs):
    vocab, merges = ["a", "b"], []
    for index_pair in index_pairs:
        pair = tuple(vocab[index % len(vocab)] for index in index_pair)
        if "".join(pair) not in vocab:
            merges.append(pair)
            vocab.append("".join(pair))
    automaton = compile_merges(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    words = [
        "".join(letters)
        for length in range(8)
        for letters in product("ab", repeat=length)
    ]
    words.append("".join(words[:60]))
    byte_offsets = np.cumsum([0, *map(len, words)])
    token_ids, token_offsets = automaton.encode(
        np.frombuffer("".join(words).encode(), np.uint8), byte_offsets
    )
    for word, word_token_ids in zip(words, np.split(token_ids, token_offsets[1:])):
        assert [vocab[token_id] for token_id in word_token_ids] == reference_bpe_merge(
            word, merges
        )


def test_compile_merges_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="before it is made"):
        compile_merges({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])


@pytest.mark.parametrize("file_name", [BPE_FILE, "byte_bpe_50k.json"])
def test_token_ids_and_decoded_text_match_reference_tokenizer(spark, file_name):
    path = vocabulary_path(file_name)
    tokenizer = load_reference_tokenizer(file_name)

    def compute_expected(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return (
            len(ids),
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False),
        )

    result_df = decode_documents(encode_documents(documents(spark, ROWS), path), path)
    assert_rows(result_df, [(doc_id, *compute_expected(text)) for doc_id, text in ROWS])


def test_null_token_ids_decode_to_empty_string(spark):
    encoded_df = make_df(spark, "decoded int, token_ids binary", [(1, None)])
    assert_rows(decode_documents(encoded_df, vocabulary_path(BPE_FILE)), [(None, "")])


@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.integers(-9, -1).map(float)
    ),
    st.lists(st.text("ab", max_size=8)),
)
def test_score_trie_finds_most_likely_segmentation(extra_pieces, words):
    pieces = {"a": -5.0, "b": -6.0} | extra_pieces

    def score_segmentations(word):
        splits = [
            (piece, word[len(piece) :]) for piece in pieces if word.startswith(piece)
        ]
        candidates = [
            (score + pieces[head], n + 1)
            for head, rest in splits
            for score, n in score_segmentations(rest)
        ]
        return candidates or [(0.0, 0)]

    class CountingMatcher(PieceMatcher):
        steps = 0

        def __getitem__(self, suffix):
            self.steps += 1
            return super().__getitem__(suffix)

    matcher = CountingMatcher(pieces)
    for word, actual in zip(sorted(words), score_trie(sorted(words), matcher)):
        candidates = score_segmentations(word)
        assert actual in [
            candidate for candidate in candidates if candidate[0] == max(candidates)[0]
        ]
    assert matcher.steps == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_token_counts_match_reference_unigram_model(spark):
    pieces = unigram_pieces(spark, vocabulary_path(SENTENCEPIECE_FILE))
    fallback_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    min_score = min(pieces.values())
    model = models.Unigram(
        [*((token, min_score) for token in fallback_tokens), *pieces.items()], 0, True
    )

    def compute_expected(text):
        words = text.split(" ") if text else []
        return len(words), sum(len(model.tokenize(WORD_START + word)) for word in words)

    actual = collect_rows(count_tokens(documents(spark, ROWS), pieces))
    assert_rows(
        [row[:3] for row in actual],
        [(doc_id, *compute_expected(text)) for doc_id, text in ROWS],
    )
