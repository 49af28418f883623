"""In jobs that maintain an event log, per-task memory must not grow with the size of the log."""

from contextlib import contextmanager

import pytest

from tests.plans.test_against_sql import SQL_BY_JOB
from tests.plans.test_bias_tables import append_rides
from tests.support import assert_matches_sql
from tripgauge.plans.bias.incremental import latest_bias_snapshots
from tripgauge.plans.features.streams import stream_decayed_bias
from tripgauge.streaming.event_log import EventLog


class TaskListener:
    """Spark listener that records the result of ``metric_fn`` on each task's metrics."""

    def __init__(self, metric_fn):
        self.figure, self.figures = metric_fn, []

    def onTaskEnd(self, task_end):
        self.figures.append(self.figure(task_end.taskMetrics()))

    def __getattr__(self, name):
        return lambda *args: None

    class Java:
        implements = ("org.apache.spark.scheduler.SparkListenerInterface",)


@contextmanager
def listening(spark, listener):
    """Attach ``listener`` temporarily. Works only after a stream has called back into Python."""
    sc = spark._jsc.sc()
    # Py4J creates a new proxy on each call, and removal requires the proxy that was registered.
    listener_proxy = spark._jvm.java.util.Optional.of(listener).get()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener_proxy)
    try:
        yield
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener_proxy)


def rides(id_step):
    return [
        (n * id_step, "Alder", 10, "10:00:00", f"10:{n:02}:00") for n in range(1, 46)
    ]


@pytest.fixture
def full_splits(spark):
    """Fill each input split as a large input would, instead of creating one split per core."""
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


def test_join_reads_event_log_in_small_splits(
    spark, tmp_path, monkeypatch, full_splits
):
    listener = TaskListener(lambda metrics: metrics.inputMetrics().recordsRead())
    original_new_pairs = EventLog.new_pairs

    @contextmanager
    def new_pairs_with_listener(log, ordered):
        with original_new_pairs(log, ordered) as pairs_df, listening(spark, listener):
            yield pairs_df

    monkeypatch.setattr(EventLog, "new_pairs", new_pairs_with_listener)
    # Widely spaced IDs put each event in its own file, which counts as 1 MB toward the split size.
    data_dir = append_rides(tmp_path, rides(id_step=10**6))
    snapshots_df = latest_bias_snapshots(spark, data_dir)
    assert (
        assert_matches_sql(snapshots_df, SQL_BY_JOB[latest_bias_snapshots], data_dir)
        > 0
    )
    assert (sum(listener.figures), max(listener.figures)) == (90, 32)


def test_event_log_append_does_not_sort(spark, tmp_path, monkeypatch):
    listener = TaskListener(
        lambda metrics: (
            metrics.outputMetrics().recordsWritten(),
            metrics.peakExecutionMemory(),
        )
    )
    original_append = EventLog.append

    def append_with_listener(log):
        with listening(spark, listener):
            return original_append(log)

    monkeypatch.setattr(EventLog, "append", append_with_listener)
    # The IDs span seven key ranges, so a task writes to multiple partition directories.
    data_dir = append_rides(tmp_path, rides(id_step=10**4))
    bias_df = stream_decayed_bias(spark, data_dir)
    assert assert_matches_sql(bias_df, SQL_BY_JOB[stream_decayed_bias], data_dir) > 0
    records_written, peak_memory = zip(*listener.figures)
    assert (sum(records_written), max(peak_memory)) == (90, 0)
