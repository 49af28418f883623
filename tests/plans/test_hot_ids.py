"""Jobs that only count or check existence must not materialize a hot key's ten billion pairs."""

import pytest
from pyspark.sql import functions as F

from tests.support import at, write_tables
from tripgauge.functions.times import DAY, HOUR, MICROSECOND, SECOND
from tripgauge.plans.bias.batch import window_bias_as_written
from tripgauge.plans.quality.lateness import stream_batch_parity
from tripgauge.plans.quality.streams import stream_unfinished_rides
from tripgauge.plans.reports.fits import city_hour_effects

NUM_EVENTS = 100_000
NUM_PAIRS = NUM_EVENTS**2
NOON = at("12:00:00")


@pytest.fixture(scope="module")
def shared_id_dir(tmp_path_factory):
    """Rides with ID 0 last 30 seconds and arrive a day late. Ride 1 is on time; 2 never ends."""
    start_times = [NOON + i * MICROSECOND for i in range(NUM_EVENTS)]
    starts = [(0, start_ts, 1, "Alder", NOON + DAY) for start_ts in start_times]
    ends = [(0, start_ts + 30 * SECOND, NOON + DAY) for start_ts in start_times]
    starts += [(1, NOON + 5 * HOUR, 1, "Birch", NOON), (2, NOON, 1, "Birch", NOON)]
    ends.append((1, NOON + 5 * HOUR + SECOND, NOON))
    return write_tables(
        tmp_path_factory.mktemp("shared id"), ride_starts=starts, ride_ends=ends
    )


@pytest.mark.parametrize(
    "job, column, total",
    [
        (stream_unfinished_rides, "ride_id", 2),
        (window_bias_as_written, "rides", 30 * (NUM_PAIRS + 1)),
        (stream_batch_parity, "rides", 30 * NUM_PAIRS),
        (city_hour_effects, "rides", 2 * (NUM_PAIRS + 1)),
    ],
)
def test_hot_key_is_processed_in_linear_time(spark, shared_id_dir, job, column, total):
    assert job(spark, shared_id_dir).agg(F.sum(column)).first()[0] == total
