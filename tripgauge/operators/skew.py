"""Hot key detection and salting to mitigate data skew.

Which keys are classified as hot affects only how the work is partitioned, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tripgauge.session import materialize, shuffle_partitions

# Number of writer tasks for each large partition value, keyed by the value as a string.
SaltCounts = Mapping[str, int]

TwoSidedPlan = Callable[[DataFrame, DataFrame], DataFrame]

# Flag column that ``HotKeys.spread`` adds to mark the rows of hot keys.
IS_HOT_COL = "_hot"

# Key sizes are estimated from a 1-in-500 row sample. A key is hot if it needs more than one salt.
_ROWS_PER_PROBE = 500
_ROWS_PER_LANE = 2000

# Up to this many matches per row, materializing the pairs is faster than counting them.
_MAX_JOIN_FANOUT = 32

# Salts are hashed to tasks, so several per task are needed to balance the load.
_SALTS_PER_TASK = 4

# A key of unknown size is written by one eighth of the tasks.
_TASKS_PER_DEFAULT_SALT = 8

# Collect the top N keys per salt. Any remaining key fills at most 1/N of a salt bucket.
_LISTED_KEYS_PER_SALT = 32

# Sorting this many events takes about 50 MB in one task.
_ROWS_PER_SORT = 500_000


@dataclass(frozen=True, eq=False)
class HotKeys:
    """The values of ``key`` with too many start or end events for a single task.

    ``lanes`` holds the salt counts: a table of any size with the key, ``_start_lanes`` and
    ``_end_lanes``, or ``None`` if no key is hot. It is materialized, so Spark broadcasts it only
    if its files are small.
    """

    key: str
    lanes: DataFrame | None = None

    @classmethod
    def find(
        cls, starts: DataFrame, ends: DataFrame, key: str, tasks: int | None = None
    ) -> HotKeys:
        """Detect hot keys by sampling two batches, for a join that will run in ``tasks`` tasks."""
        max_salts = (tasks or shuffle_partitions(starts.sparkSession)) * _SALTS_PER_TASK

        def estimate_salts(side_col: str) -> Column:
            num_salts = ceil(F.count(side_col) * _ROWS_PER_PROBE / _ROWS_PER_LANE)
            return greatest(least(num_salts, lit(max_salts)), lit(1)).cast("int")

        return cls._of(
            key,
            _sample_non_null_keys(_union_keys_with_side(starts, ends, key), key)
            .groupBy(key)
            .agg(
                estimate_salts("_start").alias("_start_lanes"),
                estimate_salts("_end").alias("_end_lanes"),
            )
            .where("_start_lanes > 1 or _end_lanes > 1"),
        )

    def __bool__(self) -> bool:
        return self.lanes is not None

    def multiplying(self, starts: DataFrame, ends: DataFrame) -> HotKeys:
        """Return the hot keys that are large on both sides and so have a high join fan-out."""
        if not self:
            return self
        high_fanout_keys = (
            _union_keys_with_side(starts, ends, self.key)
            .join(self.lanes, self.key, "left_semi")
            .groupBy(self.key)
            .agg(least(F.count("_start"), F.count("_end")).alias("_partners"))
            .where(col("_partners") > _MAX_JOIN_FANOUT)
        )
        return self._of(
            self.key, self.lanes.join(high_fanout_keys, self.key, "left_semi")
        )

    def route(
        self,
        starts: DataFrame,
        ends: DataFrame,
        ordinary: TwoSidedPlan,
        hot: TwoSidedPlan,
    ) -> DataFrame:
        """Apply ``hot`` to hot-key rows and ``ordinary`` to the rest, and union the results."""
        if not self:
            return ordinary(starts, ends)

        def filter_inputs(how: str) -> list[DataFrame]:
            return [
                df.join(self.lanes, self.key, how).select(*df.columns)
                for df in (starts, ends)
            ]

        return ordinary(*filter_inputs("left_anti")).unionByName(
            hot(*filter_inputs("left_semi"))
        )

    def spread(
        self, starts: DataFrame, ends: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt both sides and return them with the column names to add to the join key.

        Each hot-key row gets one salt for its own side and is replicated across the other's salts.
        """
        if not self:
            return starts, ends, []
        salt_cols = [IS_HOT_COL, "_start_lane", "_end_lane"]

        def add_salts(df: DataFrame, own_col: str, other_col: str) -> DataFrame:
            own_count, other_count = (
                coalesce(f"{salt_col}s", lit(1)) for salt_col in (own_col, other_col)
            )
            return (
                df.join(self.lanes, self.key, "left")
                .withColumn(IS_HOT_COL, col(f"{own_col}s").isNotNull())
                .withColumn(own_col, _row_salt(df, own_count))
                .withColumn(other_col, explode(sequence(lit(0), other_count - 1)))
                .select(*df.columns, *salt_cols)
            )

        return (
            add_salts(starts, *salt_cols[1:]),
            add_salts(ends, *reversed(salt_cols[1:])),
            salt_cols,
        )

    @classmethod
    def _of(cls, key: str, salt_counts: DataFrame) -> HotKeys:
        return cls(key, None if salt_counts.isEmpty() else materialize(salt_counts))


def estimate_sort_partitions(*batches: DataFrame) -> int:
    """Return a partition count that uses the available cores and bounds the rows per partition."""
    spark = batches[0].sparkSession
    row_count = reduce(DataFrame.union, (batch.select() for batch in batches)).count()
    min_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(min_partitions, math.ceil(row_count / _ROWS_PER_SORT))


def aggregate_for_skew_join(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` for a join back to rows that may be skewed.

    Spark splits a skewed join only if both sides come straight from a shuffle. Grouping by a
    struct keeps the join from reusing the aggregate's partitioning, which would prevent that.
    """
    grouped = rows.groupBy(struct(*keys).alias("_group")).agg(*aggregates)
    return grouped.select("_group.*", *grouped.columns[1:])


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join arbitrarily skewed ``rows`` to a lookup ``table`` with few rows per key.

    Each hot key, including null, is salted in proportion to its frequency, and its ``table`` rows
    are replicated for each salt. Only the hot keys' hashes are collected, at most four per shuffle
    partition. The keys of ``rows`` are read twice, so they should be cheap to compute.

    A row's salt is a hash of its values and input partition, so it is stable across task retries.
    As a result, exact duplicates within one input partition share a salt.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched rows of the table")
    if rows.select(*keys).dtypes != table.select(*keys).dtypes:
        raise ValueError(
            f"the keys {list(keys)} need the same types on both sides to hash alike"
        )
    hashed_rows, hashed_table = (
        df.withColumn("_digest", xxhash64(*keys)) for df in (rows, table)
    )
    num_salts = _salt_count(
        "_digest", _hot_key_salt_counts(hashed_rows, "_digest"), unlisted=1
    )
    salted_rows = hashed_rows.withColumn(
        "_lane", when(num_salts > 1, _row_salt(rows, num_salts)).otherwise(0)
    )
    replicated_table = hashed_table.withColumn(
        "_lane", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(
        replicated_table.drop("_digest"), [*keys, "_lane"], how
    ).drop("_digest", "_lane")


def compute_salt_counts(df: DataFrame, key: str, tasks: int) -> dict[str, int]:
    """Estimate the fewest salts per key that balance ``tasks``, for ``repartition_with_salt``."""
    total_salts = tasks * _SALTS_PER_TASK
    key_counts = (
        _sample_non_null_keys(df.select(col(key).cast("string")), key)
        .groupBy(key)
        .agg((F.count("*") * _ROWS_PER_PROBE).alias("_rows"))
        .where(col("_rows") > _ROWS_PER_LANE)
        .orderBy(desc("_rows"))
        .take(total_salts * _LISTED_KEYS_PER_SALT)
    )
    rows_per_salt = sum(count for _, count in key_counts) / total_salts
    return {
        value: min(math.ceil(count / rows_per_salt), tasks)
        for value, count in key_counts
    }


def repartition_with_salt(
    df: DataFrame, key: str, salt_counts: SaltCounts, tasks: int
) -> DataFrame:
    """Repartition each key into one task per salt, so a partitioned write produces few files."""
    salt = _row_salt(
        df, _salt_count(key, salt_counts, math.ceil(tasks / _TASKS_PER_DEFAULT_SALT))
    )
    with_partition_id = df.withColumn("_task", pmod(F.hash(key), lit(tasks)) + salt)
    return with_partition_id.repartitionById(tasks, "_task").drop("_task")


def deduplicate_with_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Return distinct rows with their counts. Duplicates are combined before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_col))


def _union_keys_with_side(starts: DataFrame, ends: DataFrame, key: str) -> DataFrame:
    """Union the keys of both sides, setting ``_start`` or ``_end`` and leaving the other null."""
    start_keys = starts.select(key, lit(True).alias("_start"))
    return start_keys.unionByName(
        ends.select(key, lit(True).alias("_end")), allowMissingColumns=True
    )


def _sample_non_null_keys(df: DataFrame, key: str) -> DataFrame:
    return df.where(col(key).isNotNull()).sample(1 / _ROWS_PER_PROBE, seed=0)


def _hot_key_salt_counts(df: DataFrame, key: str) -> SaltCounts:
    """Return salt counts for the keys frequent enough to need more than one, largest first."""
    total_salts = shuffle_partitions(df.sparkSession) * _SALTS_PER_TASK
    sampled = df.sample(1 / _ROWS_PER_PROBE, seed=0)
    # The rollup's grand total sorts first. Fewer than ``total_salts`` keys can need multiple salts.
    key_counts = (
        sampled.rollup(key).count().orderBy(desc("count"), key).take(total_salts + 1)
    )
    if not key_counts:
        return {}
    rows_per_salt = max(
        key_counts[0]["count"] / total_salts, _ROWS_PER_LANE / _ROWS_PER_PROBE
    )
    return {
        str(value): math.ceil(count / rows_per_salt)
        for value, count in key_counts[1:]
        if count > rows_per_salt
    }


def _row_salt(df: DataFrame, num_salts: Column) -> Column:
    """Return each row's salt. The partition ID is hashed too, so exact duplicates also spread."""
    return pmod(F.hash(*df.columns, spark_partition_id()), num_salts)


def _salt_count(key: str, salt_counts: SaltCounts, unlisted: int) -> Column:
    salt_counts = {
        value: count for value, count in salt_counts.items() if count != unlisted
    }
    if not salt_counts:
        return lit(unlisted)
    value = col(key).cast("string")
    count_map = create_map(
        *(lit(part) for entry in salt_counts.items() for part in entry)
    )
    return when(value.isin(sorted(salt_counts)), count_map[value]).otherwise(unlisted)
