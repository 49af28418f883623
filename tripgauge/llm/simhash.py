"""SimHash near-duplicate detection, using a covering code for the neighbour search.

The anchors are the codewords of a Hamming code: the 64-bit words whose set-bit positions XOR to
zero. Any fingerprint is at most one bit flip from an anchor (its ``home`` column), so the covering
radius is 1. A fingerprint within ``max_distance`` of another is thus within ``1 + max_distance``
of the other's anchor. Fingerprints are bucketed by anchor, and each one probes every bucket within
that radius for candidate pairs.

Fingerprints are deduplicated first. Each bucket then holds at most 64 fingerprints and is probed
by at most a Hamming ball of them, so rows per join key stay bounded as the corpus grows.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from itertools import combinations, islice, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    broadcast,
    col,
    explode,
    expr,
    isnull,
    lit,
    struct,
)

from tripgauge.llm.components import with_component_leaders
from tripgauge.llm.frames import (
    ROW_KEY,
    filter_by_row_keys,
    keyed,
    row_key,
    materialise,
    task_count,
    text_bytes,
)
from tripgauge.operators.skew import salted_lookup_join
from tripgauge.session import create_report_df, shuffle_partitions

COVERING_RADIUS = 1
# Limits the broadcast table of bit flips to 679,121 masks.
MAX_HAMMING_DISTANCE = 3

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**16
_FINGERPRINTS_PER_TASK = 250_000


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Null texts and texts
    without words have fingerprint zero and are matched like any other. Duplicate rows each get a
    result row. ``component_id`` is null only if every ``doc_id`` in the component is null. Other
    columns are ignored.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each `group_by_simhash` group.

    The smallest ``doc_id`` is kept; null ids sort last, and a hash of the text breaks ties.
    """
    leaders = _assign_groups(docs, shingle_words, max_distance).where(
        col("leader") == _rank()
    )
    return filter_by_row_keys(keyed(docs).dropDuplicates(ROW_KEY), leaders)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Shingles are word n-grams with A-Z lower-cased. A text with fewer than ``shingle_words`` words
    is a single shingle.
    """
    tokens = text.lower().split()
    ngrams = zip(
        *(islice(tokens, skip, None) for skip in range(min(shingle_words, len(tokens))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, ngrams), repeat(_HASH_SEED))
    counts, total = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), ">u8")):
        counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        total += len(batch)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), signed=True)


def find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each pair within ``max_distance`` bits once, given distinct ``fingerprint`` values."""
    spark = fingerprints.sparkSession
    n_partitions = max(
        shuffle_partitions(spark),
        task_count(fingerprints.count(), _FINGERPRINTS_PER_TASK),
    )
    value = col("fingerprint")
    bucketed = fingerprints.select(
        value, _syndrome(value).alias("syndrome")
    ).withColumn(
        "home",
        expr("if(syndrome = 0, fingerprint, fingerprint ^ shiftleft(1L, syndrome))"),
    )
    probes = (
        bucketed.repartition(n_partitions, value)
        .join(
            broadcast(_build_anchor_flip_table(spark, COVERING_RADIUS + max_distance)),
            "syndrome",
        )
        .select(value, "home", explode("flips").alias("flip"))
        .withColumn("anchor", value.bitwiseXOR(col("flip")))
        # A pair would match in both of its buckets, so keep only the one with the larger anchor.
        .where("anchor >= home")
        .select(
            "anchor", value.alias("visitor"), expr("anchor = home").alias("at_home")
        )
    )
    bucket_members = bucketed.select(
        col("home").alias("anchor"), value.alias("resident")
    )
    return (
        probes.repartition(n_partitions, "anchor")
        .join(
            bucket_members.repartition(n_partitions, "anchor").hint("shuffle_hash"),
            "anchor",
        )
        .where(expr("bit_count(visitor ^ resident)") <= max_distance)
        .where("not at_home or visitor < resident")
        .select("visitor", "resident")
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"need shingle_words >= 1 and max_distance from 0 to {MAX_HAMMING_DISTANCE}"
        )

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    hashed_docs = materialise(
        docs.select(
            "doc_id", *row_key(), simhash_udf(text_bytes()).alias("fingerprint")
        )
    )
    nodes = materialise(
        hashed_docs.groupBy("fingerprint").agg(F.min(_rank()).alias("first"))
    )
    edges = find_near_duplicate_pairs(nodes, max_distance)
    components = with_component_leaders(nodes, "fingerprint", edges, col("first"))
    return salted_lookup_join(
        hashed_docs, components.select("fingerprint", "leader"), ["fingerprint"]
    )


def _rank() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)


def _syndrome(word: Column) -> Column:
    """Return the XOR of the positions of the set bits."""
    parity_bits = []
    for bit in (1, 2, 4, 8, 16, 32):
        mask = _to_bitmask([position for position in range(64) if position & bit])
        parity_bits.append(
            bit_count(word.bitwiseAND(lit(mask).cast("bigint"))) % 2 * bit
        )
    return reduce(add, parity_bits)


def _build_anchor_flip_table(spark: SparkSession, radius: int) -> DataFrame:
    """Return, per syndrome, every XOR mask of at most ``radius`` bits that yields an anchor."""
    flips = defaultdict(list)
    for count in range(radius + 1):
        for positions in combinations(range(64), count):
            flips[reduce(xor, positions, 0)].append(_to_bitmask(positions))
    rows = [{"syndrome": syndrome, "flips": masks} for syndrome, masks in flips.items()]
    return create_report_df(spark, rows, "syndrome int, flips array<bigint>")


def _to_bitmask(positions: list[int] | tuple[int, ...]) -> int:
    """Return the signed 64-bit integer with the given bit positions set."""
    return int.from_bytes(
        sum(1 << position for position in positions).to_bytes(8), signed=True
    )
