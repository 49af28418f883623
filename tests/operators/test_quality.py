import pytest
from pyspark.sql import Observation

from tests.support import assert_rows, make_df
from tripgauge.functions.predicates import (
    all_present,
    is_strictly_ordered,
    positive,
    is_between,
)
from tripgauge.operators.quality import (
    DROP,
    WARN,
    Rule,
    all_violations,
    count_rules,
    expect,
    first_violation,
)

ROWS = [(1, 2), (2, 2), (0, 5), (None, 3), (5, 6)]


@pytest.fixture
def spans(spark):
    return make_df(spark, "low int, high int", ROWS)


@pytest.fixture
def rules(spark):
    return [
        Rule("positive", positive("low"), WARN),
        Rule("complete", all_present("low", "high")),
        Rule("ordered", is_strictly_ordered("low", "high")),
        Rule("small", is_between("high", 2, 5)),
    ]


@pytest.mark.parametrize(
    "action, kept", [(DROP, [(1, 2), (2, 2), (5, 6)]), (WARN, ROWS)]
)
def test_null_predicate_result_counts_as_violation(spans, action, kept):
    observation = Observation()
    checked_df = expect(spans, Rule("positive", positive("low"), action), observation)
    assert_rows(map(tuple, checked_df.collect()), kept)
    assert observation.get == {"checked": 5, "failed": 2}


def test_violations_are_reported_in_rule_order(spans, rules):
    assert_rows(
        spans.select("low", first_violation(rules), all_violations(rules)),
        [
            (1, None, ""),
            (2, "ordered", "ordered"),
            (0, "positive", "positive"),
            (None, "positive", "positive,complete,ordered"),
            (5, "small", "small"),
        ],
    )


def test_count_rules_excludes_rows_dropped_by_earlier_rules(spans, rules):
    assert_rows(
        count_rules(spans, rules),
        [
            ("positive", WARN, 5, 2, 5),
            ("complete", DROP, 5, 1, 4),
            ("ordered", DROP, 4, 1, 3),
            ("small", DROP, 3, 1, 2),
        ],
    )


def test_count_rules_reports_all_rules_for_empty_input(spans, rules):
    expected = [(rule.name, rule.action, 0, 0, 0) for rule in rules]
    assert_rows(count_rules(spans.limit(0), rules), expected)


def test_rule_rejects_unknown_action(spark):
    with pytest.raises(ValueError, match="action must be"):
        Rule("positive", positive("low"), "ignore")
