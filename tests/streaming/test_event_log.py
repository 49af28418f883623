from pathlib import Path

import pytest

from tests.operators.test_pairing import (
    ENDS,
    NOON,
    PAIRING,
    STARTS,
    reference_pairs,
    random_events,
)
from tests.support import assert_rows, delete_last_commit
from tripgauge.streaming.event_log import EventLog
from tripgauge.streaming.queries import await_all
from tripgauge.streaming.sinks import append_to_table, refresh_table
from tripgauge.tables.table import StreamTable


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture
def join(inbox, warehouse):
    starts = inbox(STARTS)
    ends = inbox(ENDS)
    table = StreamTable(warehouse, "pairs", "Pairs")
    return starts, ends, table, EventLog(starts.stream(), ends.stream(), PAIRING, table)


def refresh(log, table):
    with log.new_pairs() as pairs_df:
        refresh_table(pairs_df, table)


def crash_before_pairing(log, table):
    with pytest.raises(SimulatedCrash), log.new_pairs():
        raise SimulatedCrash


def crash_while_logging(log, table):
    crash_before_pairing(log, table)
    delete_last_commit(table.folder / "event_log/checkpoint")


def crash_after_pairing(log, table):
    with pytest.raises(SimulatedCrash), log.new_pairs() as pairs_df:
        refresh_table(pairs_df, table)
        raise SimulatedCrash


def crash_while_pairing(log, table):
    crash_after_pairing(log, table)
    delete_last_commit(table.checkpoint)


def test_writes_each_pair_exactly_once_across_crashes(join):
    starts, ends, table, log = join
    runs = [
        crash_while_pairing,
        refresh,
        crash_while_logging,
        crash_before_pairing,
        crash_after_pairing,
        crash_while_pairing,
        refresh,
    ]
    # Sort by join key so that each run's starts cover only a few keys, which exercises pruning.
    all_starts = sorted(random_events(1)[:70], key=lambda event: event[0] or 0)
    all_ends = sorted(random_events(2)[:70], key=lambda event: -(event[0] or 0))
    for i, run in enumerate(runs):
        starts.add(*all_starts[i * 10 : (i + 1) * 10])
        ends.add(*all_ends[i * 10 : (i + 1) * 10])
        run(log, table)
    assert_rows(table.read(), reference_pairs(all_starts, all_ends, ordered=False))
    assert_rows(log.pairs_after(0), table.read())


def test_empty_runs_add_no_rows_and_join_is_stateless(join):
    starts, ends, table, log = join
    refresh(log, table)
    assert_rows(table.read(), [])

    starts.add((1, NOON))
    ends.add((1, NOON))
    with log.new_pairs() as pairs_df:
        await_all([query := append_to_table(pairs_df, table)])
    assert not query.lastProgress.stateOperators
    refresh(log, table)
    assert_rows(table.read(), [(1, NOON, NOON)])


def test_small_batch_prunes_log_partitions_outside_its_key_range(join):
    starts, ends, table, log = join
    history = [(i * 10**6, NOON) for i in range(11)]
    starts.add(*history)
    ends.add(*history[:-1])
    refresh(log, table)

    # Corrupt the files that should be pruned, so that reading any of them fails the run.
    files = list(
        Path(table.folder.path.removeprefix("file:")).glob("event_log/**/*.parquet")
    )
    out_of_range_files = [
        file for file in files if f"key_range={10**7 >> 16 << 16}" not in file.parts
    ]
    assert len(out_of_range_files) == len(files) - 1 == 20
    for file in out_of_range_files:
        file.write_bytes(b"spoiled for the test")

    ends.add(history[-1])
    refresh(log, table)
    assert_rows(table.read(), [(key, NOON, NOON) for key, _ in history])
