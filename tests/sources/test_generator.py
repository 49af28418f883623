from collections import Counter

import pytest

from tests.support import assert_rows, at, make_df, collect_rows
from tripgauge.functions.times import MINUTE
from tripgauge.sources.generator import (
    choice,
    choice_from,
    generate,
    stream_into_table,
    timestamp_steps,
    uniform_int,
)
from tripgauge.tables.table import StreamTable

NOON = at("12:00:00")
SCHEMA = "id string, time timestamp, size int, turn string, pick string"
RULES = {
    "time": timestamp_steps(NOON, NOON + 14 * MINUTE, 5 * MINUTE),
    "size": uniform_int(10, 15),
    "turn": choice(["x", "y"]),
    "pick": choice(["x", "y"], random=True),
}


def test_steps_and_choices_cycle_and_columns_default_to_row_index(spark):
    df = generate(spark, SCHEMA, RULES, 7).select("id", "time", "turn")
    assert_rows(
        df, [(str(n), NOON + n % 3 * 5 * MINUTE, "xy"[n % 2]) for n in range(7)]
    )


def test_random_columns_are_uniform_and_independent(spark):
    joint_counts = Counter(
        collect_rows(
            generate(spark, SCHEMA, RULES, 24_000).select("size", "turn", "pick")
        )
    )
    assert {size for size, _, _ in joint_counts} == set(range(10, 16))
    assert len(joint_counts) == 24 and all(
        850 < count < 1150 for count in joint_counts.values()
    )


def test_rows_depend_on_seed_but_not_partition_count(spark):
    def generate_rows(num_partitions, seed):
        return sorted(
            collect_rows(generate(spark, SCHEMA, RULES, 100, num_partitions, seed))
        )

    assert (
        generate_rows(1, seed=0)
        == generate_rows(13, seed=0)
        != generate_rows(1, seed=1)
    )


@pytest.mark.parametrize(
    "names, expected", [("baC", ["C", "a", "b", "C"]), ("", [None] * 4)]
)
def test_choice_from_uses_lookup_table_values(spark, names, expected):
    lookup_df = make_df(spark, "name string", [(name,) for name in names])
    df = generate(
        spark, "id int, name string", {"name": choice_from(lookup_df, "name")}, 4
    )
    assert_rows(df, enumerate(expected))


def test_multi_batch_stream_matches_batch_output(spark, warehouse):
    table = StreamTable(warehouse, "generated", "Generated rows")
    stream_into_table(table, SCHEMA, RULES, rows_per_second=70, rows=100)
    assert_rows(table.read(), collect_rows(generate(spark, SCHEMA, RULES, 100)))


def test_rejects_invalid_rules(spark):
    with pytest.raises(ValueError, match="no column"):
        generate(spark, "id int", RULES, 1)
    with pytest.raises(ValueError, match="forward"):
        timestamp_steps(NOON, NOON - MINUTE, MINUTE)
    with pytest.raises(ValueError, match="below"):
        uniform_int(2, 1)
    with pytest.raises(ValueError, match="choose"):
        choice([])
