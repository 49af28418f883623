from pyspark.sql.functions import col

from tests.support import assert_rows
from tripgauge.sources.replay import Replay
from tripgauge.streaming.sinks import refresh_table
from tripgauge.tables.table import StreamTable


def test_stream_reads_only_released_rows_from_its_own_source(inbox, warehouse):
    name_rows = [(10, "late"), (-1, "early"), (-1, "early")]
    sources = {
        "names": inbox("day int, name string"),
        "sizes": inbox("day int, size int"),
    }
    sources["names"].add(*name_rows)
    sources["sizes"].add((-1, 5), (2, 7))
    replay = Replay(sources, col("day"), warehouse.root / "replay")
    table = StreamTable(warehouse, "seen", "Seen names")
    assert replay.deliveries == [-1, 2, 10]
    for delivery in replay.deliveries:
        replay.release(delivery)
        refresh_table(replay["names"].stream(), table)
        assert_rows(table.read(), [row for row in name_rows if row[0] <= delivery])

    sources["sizes"].add((2, 8), (11, 9))
    assert Replay(sources, col("day"), warehouse.root / "replay").deliveries == [2, 11]


class PlanListener:
    """Query execution listener that records the physical plan of each successful batch query."""

    def __init__(self):
        self.plans = []

    def onSuccess(self, action, query_execution, duration_ns):
        self.plans.append(query_execution.executedPlan().toString())

    def onFailure(self, action, query_execution, error):
        pass

    class Java:
        implements = ("org.apache.spark.sql.util.QueryExecutionListener",)


def test_replay_partitions_history_without_sorting(spark, inbox, warehouse):
    source = inbox("day int")
    listener = PlanListener()
    source.add((2,), (1,), (2,))
    # Spark can invoke a Python listener only after a stream has called back into Python.
    Replay({"days": source}, col("day"), warehouse.root / "first")
    listener_manager = spark._jsparkSession.listenerManager()
    listener_manager.register(listener)
    try:
        assert Replay(
            {"days": source}, col("day"), warehouse.root / "replay"
        ).deliveries == [1, 2]
        spark._jsc.sc().listenerBus().waitUntilEmpty()
    finally:
        listener_manager.clear()
    assert ["Sort" in plan for plan in listener.plans if "WriteFiles" in plan] == [
        False
    ]
