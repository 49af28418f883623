import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import assert_rows
from tripgauge.llm.suffix_dedup import remove_duplicate_substrings
from tripgauge.llm.suffix_sorting import multikey_quicksort


def reference_suffix_dedup(rows, window):
    """Yield (document ID, byte length, removed span count, retained bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if substring_counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"\1" * window
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), sum(
            is_removed for is_removed, _ in groupby(removal_mask)
        ), retained_bytes


def assert_matches_reference(spark, rows, window, bucket_rows):
    result_df = remove_duplicate_substrings(documents(spark, rows), window, bucket_rows)
    result_df = result_df.selectExpr("doc_id", "n_bytes", "size(removed)", "kept")
    assert_rows(result_df, reference_suffix_dedup(rows, window))


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=16, max_size=16), min_size=1
    )
)
def test_multikey_quicksort_sorts_lexicographically(strings):
    matrix = np.array(strings, np.uint8)
    assert matrix[multikey_quicksort(matrix)].tolist() == sorted(strings)


def test_removes_only_duplicates_of_at_least_window_length(spark):
    letters = "".join(random.Random(0).choices("abcdefgh", k=800))
    texts = [
        generate_text(0, 80),
        "x" * 200,
        "y" * 201,
        "ab " * 30_000,
        generate_text(5, 30_000),
    ]
    texts += [
        f"{delimiter}{letters[:199]}{delimiter}{letters[200:400]}{delimiter}"
        for delimiter in "12"
    ]
    # Matches must not cross document boundaries.
    texts += [
        letters[400:550],
        letters[550:700],
        letters[400:700],
        texts[4][65_000:66_000],
    ]
    assert_matches_reference(spark, with_edge_case_rows(texts), 200, 60_000)


@pytest.mark.parametrize("window", [13, 200])
def test_frequent_substring_is_matched_across_bucket_boundaries(spark, window):
    rng = random.Random(1)
    passage = generate_text(7, window // 4)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(25)))

    texts = [
        generate_noise() + passage[rng.randrange(4) :] + generate_noise()
        for _ in range(150)
    ]
    assert_matches_reference(spark, list(enumerate(texts)), window, 40)
