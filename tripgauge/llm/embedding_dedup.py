"""Near-duplicate detection by cosine similarity, prefiltered with tiled int8 dot products.

A unit vector u is quantised as ``scale * codes + error``, with int8 codes. For any two vectors,
``|u.v - scale_u * scale_v * codes_u.codes_v| <= |error_u| + |error_v| + |error_u| * |error_v|``
by Cauchy-Schwarz. The integer dot product therefore decides almost all pairs, and only those within
this bound of the threshold are recomputed in double precision. There are no false negatives.

Identical vectors are deduplicated first. Each label's vectors are then hashed into blocks, and each
pair of blocks forms a tile, so a large label is spread across many tasks. Instead of every matching
pair, a tile emits link counts and a spanning forest, with at most one row per vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tripgauge.llm.components import union_components, with_component_leaders
from tripgauge.llm.frames import materialise
from tripgauge.operators.skew import salted_lookup_join, aggregate_for_skew_join
from tripgauge.session import shuffle_partitions

_ROWS_PER_CHUNK = 128
_RECHECK_BATCH_ELEMENTS = 2**20
# Well above the rounding error of the few float32 operations that rescale a dot product.
_ROUNDING_TOLERANCE = 1e-5


def group_by_embedding(
    vectors: DataFrame, threshold: float = 0.93, block_rows: int = 2048
) -> DataFrame:
    """Cluster vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    Two rows are linked if they share a ``label`` and the cosine similarity of their ``embedding``
    is at least ``threshold``. ``component_id`` is the smallest ``vec_id`` in the connected
    component, and ``kept`` is true when it equals the row's own ``vec_id``.

    Rows with a null label are never linked, nor are vectors that are null, empty, all zeros or
    contain a null or non-finite value. Vectors of different lengths are not compared. Duplicate
    rows are linked to each other. A row with a null ``vec_id`` is linked as usual but never kept.
    Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    df = vectors.select("vec_id", "label", "embedding")
    is_valid = coalesce(
        col("label").isNotNull() & _is_finite_nonzero("embedding"), lit(False)
    )
    distinct_vectors = materialise(
        df.where(is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, threshold)

    tile_keys = ["label", "length", "low", "high"]
    tile_results = materialise(
        _assign_to_tiles(distinct_vectors, block_rows)
        .repartition(shuffle_partitions(vectors.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(search_tile, "node bigint, root bigint, links bigint")
    )
    degrees = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    leaders = with_component_leaders(
        distinct_vectors.select("node", "first"),
        "node",
        tile_results.select("node", "root"),
        col("first"),
    )
    component_lookup = distinct_vectors.join(leaders.drop("first"), "node").join(
        degrees, "node", "left"
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    return (
        salted_lookup_join(df.where(is_valid), component_lookup, ["label", "embedding"])
        .select("vec_id", n_links.alias("n_links"), col("leader").alias("component_id"))
        .union(df.where(~is_valid).select("vec_id", lit(0), "vec_id"))
        .withColumn("kept", coalesce(col("vec_id") == col("component_id"), lit(False)))
    )


class QuantisedBlock:
    """Full-precision vectors, plus the int8 codes and quantisation errors of their unit vectors."""

    def __init__(self, vectors: np.ndarray) -> None:
        # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        self.vectors = np.ldexp(vectors.astype(np.float64), -exponents)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        unit_vectors = self.vectors / self.norms[:, None]
        self.scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
        self.codes = np.rint(unit_vectors / self.scales[:, None]).astype(np.int8)
        dequantised = self.codes * self.scales[:, None].astype(np.float64)
        self.errors = np.linalg.norm(unit_vectors - dequantised, axis=1)


def find_similar_pairs(
    left: QuantisedBlock, right: QuantisedBlock, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, the left and right indices of pairs with similarity >= ``threshold``."""
    # BLAS has no integer matmul, but float32 represents these sums exactly below 2**24.
    exact_dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    right_codes = right.codes.T.astype(exact_dtype)
    max_bounds = _error_bound(left.errors, right.errors.max(initial=0))
    for start in range(0, len(left.codes), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        dot_products = left.codes[chunk].astype(exact_dtype) @ right_codes
        estimates = dot_products * left.scales[chunk, None] * right.scales
        rows, columns = np.nonzero(estimates >= threshold - max_bounds[chunk, None])
        margins = estimates[rows, columns] - np.float64(threshold)
        rows = rows + start
        bounds = _error_bound(left.errors[rows], right.errors[columns])
        is_match = margins > bounds
        borderline = np.flatnonzero(np.abs(margins) <= bounds)
        is_match[borderline] = (
            _cosine_similarities(left, rows[borderline], right, columns[borderline])
            >= threshold
        )
        yield rows[is_match], columns[is_match]


def _error_bound(left_errors: np.ndarray, right_errors: np.ndarray) -> np.ndarray:
    return left_errors + right_errors + left_errors * right_errors + _ROUNDING_TOLERANCE


def _cosine_similarities(
    left: QuantisedBlock, rows: np.ndarray, right: QuantisedBlock, columns: np.ndarray
) -> np.ndarray:
    dot_products = np.empty(len(rows))
    batch_size = max(1, _RECHECK_BATCH_ELEMENTS // left.vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        dot_products[batch] = np.einsum(
            "ij,ij->i", left.vectors[rows[batch]], right.vectors[columns[batch]]
        )
    return dot_products / (left.norms[rows] * right.norms[columns])


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = forall(vector_col, lambda x: F.abs(x) < float("inf"))
    return is_finite & exists(vector_col, lambda x: x != 0)


def _assign_to_tiles(distinct_vectors: DataFrame, block_rows: int) -> DataFrame:
    df = distinct_vectors.withColumn("length", size("embedding"))
    n_blocks = ceil(count("*") / block_rows).alias("blocks")
    return (
        salted_lookup_join(
            df,
            aggregate_for_skew_join(df, ["label", "length"], n_blocks),
            ["label", "length"],
        )
        .withColumn("block", pmod(xxhash64("node"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(
            "label", "length", "low", "high", "block", "node", "copies", "embedding"
        )
    )


def _search_tile(tile: pa.Table, threshold: float) -> pa.Table:
    block_ids, nodes, copies = (
        tile[name].to_numpy() for name in ("block", "node", "copies")
    )
    vectors = (
        tile["embedding"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    low_block = tile["low"][0].as_py()
    high_block = tile["high"][0].as_py()
    left = np.flatnonzero(block_ids == low_block)
    right = np.flatnonzero(block_ids == high_block)
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    blocks = QuantisedBlock(vectors[left]), QuantisedBlock(vectors[right])
    for rows, columns in find_similar_pairs(*blocks, threshold):
        is_unique_pair = (rows < columns) | (low_block != high_block)
        src = left[rows[is_unique_pair]]
        dst = right[columns[is_unique_pair]]
        np.add.at(degrees, src, copies[dst])
        np.add.at(degrees, dst, copies[src])
        roots = union_components(roots, src, dst)
    return pa.table({"node": nodes, "root": nodes[roots], "links": degrees}).filter(
        degrees > 0
    )
