"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = "ba de fi go hu ja ké lo mü na pe qui ro sa tu vy".split()

# Column names that the operators use themselves, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = """row key_id key_hash key suspects dropped number fingerprint leader stratum slack kept
    cell lot weight probability tokens topic spans seed digest words lines node copies rest
    quality good token_ids decoded n_tokens component_id""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "\n\n",
    "one",
    "Two WORDS",
    "É 😀 \x00 İ\x1c\x85",
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs to texts, adding edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text(-1, 70)),
        (None, generate_text(-2, 71)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    """Build a documents DataFrame with three partitions.

    The schema is ``doc_id``, ``text``, any extra columns, and ``CONFLICTING_COLUMNS``.
    """
    docs = make_df(spark, f"doc_id bigint, text string{extra_columns_ddl}", rows)
    return with_conflicting_columns(docs).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def reference_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[frozenset[int]]:
    """Return the connected component of each node as a set of node indexes."""
    components = [frozenset([node]) for node in range(n_nodes)]
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def smallest(ids: Iterable[int | None]) -> int | None:
    return min((row_id for row_id in ids if row_id is not None), default=None)
