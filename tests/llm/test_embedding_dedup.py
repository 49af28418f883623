import math

import numpy as np
import pytest

from tests.llm.corpus import reference_components, smallest, with_conflicting_columns
from tests.support import assert_rows, make_df
from tripgauge.llm.embedding_dedup import (
    QuantisedBlock,
    group_by_embedding,
    find_similar_pairs,
)


def reference_embedding_groups(rows, threshold=0.93):
    def normalise(vector):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else None

    unit_vectors = [
        None if label is None else normalise(vector) for _, vector, label in rows
    ]
    valid_indexes = [
        index
        for index, unit_vector in enumerate(unit_vectors)
        if unit_vector is not None
    ]
    edges = [
        (a, b)
        for a in valid_indexes
        for b in valid_indexes
        if a != b
        and (rows[a][2], len(unit_vectors[a])) == (rows[b][2], len(unit_vectors[b]))
        if unit_vectors[a] @ unit_vectors[b] >= threshold
    ]
    for index, component in enumerate(reference_components(len(rows), edges)):
        vec_id = rows[index][0]
        min_id = smallest(rows[member][0] for member in component)
        degree = sum(src == index for src, _ in edges)
        yield vec_id, degree, min_id, vec_id is not None and vec_id == min_id


@pytest.mark.parametrize("length", [2, 64, 1500])
def test_quantised_search_returns_same_pairs_as_exact_search(length):
    rng = np.random.default_rng(length)
    # This noise level puts most cosine similarities close to the threshold.
    vectors = np.ones(length) + rng.normal(0, 0.27, (300, length))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pair_batches = find_similar_pairs(
        QuantisedBlock(vectors), QuantisedBlock(vectors * 1e200), 0.93
    )
    actual = np.hstack([np.stack(batch) for batch in pair_batches])
    assert np.array_equal(actual, np.nonzero(unit_vectors @ unit_vectors.T >= 0.93))


def test_groups_match_brute_force_across_blocks_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(6, 16))
    vectors = (
        centroids[rng.integers(6, size=200)] + rng.normal(0, 0.3, (200, 16))
    ).tolist()
    rows = [(n, vector, int(n % 4 == 0)) for n, vector in enumerate(vectors)]
    rows += [(200 + n, vectors[1], 0) for n in range(30)]
    edge_case_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1e-300, 0.0],
    ]
    rows += [(300 + n, vector, 0) for n, vector in enumerate(edge_case_vectors * 2)]
    rows += [rows[2], (None, vectors[3], 0), (3, vectors[7], 5), (None, [5.0], 0)]
    rows += [(400, vectors[1], None), (401, vectors[1], None), (402, [1e300, -0.0], 0)]
    embeddings_df = make_df(
        spark, "vec_id bigint, embedding array<double>, label int", rows
    )
    result_df = group_by_embedding(
        with_conflicting_columns(embeddings_df), block_rows=40
    )
    assert_rows(result_df, reference_embedding_groups(rows))
