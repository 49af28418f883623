import pytest

from tests.support import assert_matches_sql, at
from tripgauge import cli
from tripgauge.functions.times import SECOND
from tripgauge.plans.bias.sql import LATEST_BIAS
from tripgauge.plans.feeds.sql import LANDED_ENDS


def parse(*argv):
    return cli.build_parser().parse_args(argv)


def test_parses_options_using_job_parameter_types():
    args = parse("continuous_bias_refresh", "in", "--forever", "--delay", "1.5")
    assert (args.forever, args.delay, args.output_dir) == (True, 1.5 * SECOND, None)
    assert parse("bias_forecast", "in", "--cutoff", "2025-03-08T10:00").cutoff == at(
        "10:00:00"
    )
    assert parse("join_bound_sweep", "in", "--bounds-mins", "5", "9").bounds_mins == [
        5,
        9,
    ]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        parse("--help")
    assert set(cli.find_jobs()) <= set(capsys.readouterr().out.split())


def test_save_to_writes_result_as_parquet(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    output_path = str(tmp_path / "result")
    cli.main(["latest_bias_batch", sample_dir, "--save-to", output_path])
    assert_matches_sql(spark.read.parquet(output_path), LATEST_BIAS, sample_dir)


def test_feed_and_target_table_are_configurable(
    spark, sample_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    feed = f"parquet?path={sample_dir}/end_messages.parquet"
    table_args = [
        "--namespace",
        "chosen",
        "--table",
        "arrivals",
        "--file-format",
        "orc",
    ]
    cli.main(
        [
            "ingest_ride_ends",
            output_dir,
            "--output-dir",
            output_dir,
            "--feed",
            feed,
            *table_args,
        ]
    )
    ingested_df = spark.table("chosen.arrivals")
    assert all(file.endswith(".orc") for file in ingested_df.inputFiles())
    assert_matches_sql(ingested_df.select("end_ts", "ride_id"), LANDED_ENDS, sample_dir)
