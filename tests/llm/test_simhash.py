import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    reference_components,
    documents,
    generate_text,
    smallest,
    with_edge_case_rows,
)
from tests.support import assert_rows, make_df, collect_rows
from tripgauge.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    group_by_simhash,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1 if words else 0))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_simhash_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (doc_id, fingerprint, smallest(rows[index][0] for index in component))
        for (doc_id, _), fingerprint, component in zip(
            rows, fingerprints, reference_components(len(rows), edges)
        )
    ]


def signed(value):
    return value - 2**64 * (value >= 2**63)


ROWS = with_edge_case_rows(
    [f"{generate_text(n % 3, 400)} {generate_text(n, n % 9)}" for n in range(40)]
)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_covering_code_finds_each_pair_within_hamming_distance_once(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0, 1, 2**63, 2**64 - 1}
    for _ in range(4):
        variants = [rng.getrandbits(64)]
        for _ in range(30):
            variants.append(
                rng.choice(variants) ^ 1 << rng.choice([0, 63, rng.randrange(64)])
            )
        fingerprints.update(variants)
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(signed(value),) for value in fingerprints]
    )
    actual_pairs = [
        tuple(sorted(pair))
        for pair in collect_rows(find_near_duplicate_pairs(fingerprints_df, distance))
    ]
    expected_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert_rows(
        actual_pairs, [tuple(sorted(map(signed, pair))) for pair in expected_pairs]
    )


def test_groups_match_brute_force_on_edge_cases(spark):
    rows = [*ROWS, (900, generate_text(9, 70_000))]
    expected = reference_simhash_groups(rows)
    assert len({group_id for *_, group_id in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )
    result_df = group_by_simhash(documents(spark, rows))
    assert_rows(
        result_df,
        [
            (doc_id, signed(fingerprint), group_id)
            for doc_id, fingerprint, group_id in expected
        ],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = documents(
        spark, [(3, "a b"), (2, "A  B"), (2, "A  B"), (None, "a b"), (None, "c")] * 2
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id", "text"), [(2, "A  B"), (None, "c")])
