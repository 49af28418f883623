from types import SimpleNamespace
from urllib.parse import unquote

import pytest

from tripgauge.session import (
    CHECKPOINT_DIR_CONFIG_KEY,
    materialize,
    session_defaults,
    get_shared_checkpoint_dir,
)
from tripgauge.storage import Location


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY)
    assert all(checkpoint_dir in unquote(file) for file in materialized_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG_KEY):
        get_shared_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_write_once_does_not_overwrite_existing_file(spark, tmp_path):
    file = Location(spark, str(tmp_path)) / "new folder/note"
    file.write_once("first é")
    file.write_once("second")
    assert file.read_text() == "first é"


def test_session_defaults_preserve_existing_config_and_revert_on_error(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    with pytest.raises(KeyError), session_defaults(
        spark, {set_key: "99", unset_key: "1m"}
    ):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("4", "1m")
        raise KeyError
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == ("4", None)
