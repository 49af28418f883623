"""Lookups of device-reported city names in the reference table of served cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when, zeroifnull

from tripgauge.functions.predicates import all_present
from tripgauge.functions.text import normalise_name
from tripgauge.functions.times import local_hour


def with_local_hour(df: DataFrame, cities: DataFrame, time_col: str) -> DataFrame:
    """Add the ``local_hour`` of ``time_col`` in each row's city, using UTC for unknown offsets."""
    joined_df = df.join(cities.select("city", "utc_offset_mins"), "city", "left")
    hour = local_hour(time_col, zeroifnull("utc_offset_mins"))
    return joined_df.select(*df.columns, hour.alias("local_hour"))


def with_canonical_city(df: DataFrame, cities: DataFrame, city_col: str) -> DataFrame:
    """Resolve ``city_col`` to its canonical name, adding ``match_kind`` and ``listed_city``.

    ``match_kind`` is ``exact``, ``folded`` if only case and spaces differ, or ``none``. If several
    cities have the same normalised name, a ``folded`` match uses the one that sorts first.
    """
    exact_lookup = cities.select(col("city").alias("_exact"))
    normalised_lookup = cities.groupBy(normalise_name("city").alias("_folded")).agg(
        F.min("city").alias("_similar")
    )
    match_kind = when(all_present("_exact"), "exact").when(
        all_present("_similar"), "folded"
    )
    return (
        df.join(exact_lookup, col(city_col) == col("_exact"), "left")
        .join(normalised_lookup, normalise_name(city_col) == col("_folded"), "left")
        .select(
            *df.columns,
            match_kind.otherwise("none").alias("match_kind"),
            coalesce("_exact", "_similar").alias("listed_city"),
        )
    )
