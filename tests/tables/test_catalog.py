import pytest

from tests.support import make_df
from tripgauge.tables.catalog import (
    FEATURE_DESCRIPTION_PROPERTY,
    FEATURE_KEYS_PROPERTY,
    InvalidKeyError,
    annotate_table,
    describe_table,
    ensure_schema,
    list_tables,
    register_features,
)
from tripgauge.tables.table import VersionedTable

SPECIAL_CHARS_TEXT = 'it\'s a "test"; -- with \\ and :name'


@pytest.fixture
def name(spark, warehouse):
    table = VersionedTable(warehouse, "features", "Features", "silver")
    table.publish(
        make_df(
            spark, "city string, minute int, value int", [("a", 1, 5), ("b", 1, None)]
        )
    )
    return table.name


def test_ensure_schema_preserves_existing_tables(spark, warehouse, name):
    ensure_schema(spark, warehouse.namespace)
    assert list(map(warehouse.qualify, list_tables(spark, warehouse.namespace))) == [
        name
    ]


def test_comments_and_properties_round_trip(spark, name):
    annotate_table(spark, name, SPECIAL_CHARS_TEXT, {"note": SPECIAL_CHARS_TEXT})
    description = describe_table(spark, name)
    assert description.comment == description.properties["note"] == SPECIAL_CHARS_TEXT
    assert description.properties["quality"] == "silver"


def test_register_features_stores_key_and_description(spark, name):
    assert register_features(spark, name, ["city", "minute"], "Values").row_count == 2
    properties = describe_table(spark, name).properties
    assert properties[FEATURE_KEYS_PROPERTY] == "city,minute"
    assert properties[FEATURE_DESCRIPTION_PROPERTY] == "Values"


@pytest.mark.parametrize("key", ["minute", "value"])
def test_rejects_duplicate_or_null_key_without_changing_metadata(spark, name, key):
    original_description = describe_table(spark, name)
    with pytest.raises(InvalidKeyError, match="is no key"):
        register_features(spark, name, [key], "Values")
    assert describe_table(spark, name) == original_description
