"""Hand-written synthetic rides and messages covering the edge cases of every rule."""

from __future__ import annotations

import gzip
import json
from collections.abc import Iterable
from datetime import datetime

from tests.support import at

LANDED_AT = at("12:00:00")
NEXT_DAY = at("03:00:00", "2025-03-09")
LAST_DAY = at("23:00:00", "2025-03-10")

EDGE_CASE_CITIES = [
    "",
    " ",
    "a/b=c:d%20",
    'it\'s "x", y',
    "Ünïcode",
    "__HIVE_DEFAULT_PARTITION__",
]
LONG_CITY = "Зорв" * 200

# Deliberately invalid ride start payloads, keyed by parse failure reason.
BAD_START_PAYLOADS = {
    "encoding": [
        '{"city": "Ülm"}'.encode("latin-1"),
        gzip.compress(b'{"ride_id": 1}', mtime=0),
    ],
    "blank": [b"", b" \t\n"],
    "not_object": [
        *(b'{"ride_id": 1', b"hello", b'[{"ride_id": 1}]', b"7", b"null", b"{} {}"),
        b'{"ride_id":1,"city":"A","estimate_mins":3},{"ride_id":2}]',
        b'{"ride_id":3},null] trailing junk',
    ],
    "field_type": [
        b'{"ride_id": "7", "city": "Alder", "estimate_mins": 3}',
        b'{"ride_id": 7.0}',
        b'{"ride_id": 9223372036854775808}',
        b'{"ride_id": true, "estimate_mins": 2147483648}',
        b'{"start_ts": "2025-02-30 10:00:00", "estimate_mins": [1]}',
        b'{"start_ts": "soon", "ride_id": {"value": 1}}',
    ],
}


def start_payload(
    ride_id: int, start_ts: datetime, estimate_mins: int, city: str
) -> bytes:
    event = {
        "start_ts": start_ts.isoformat(),
        "ride_id": ride_id,
        "estimate_mins": estimate_mins,
    }
    return json.dumps(event | {"city": city}).encode()


def end_payload(ride_id: int | str, end_ts: datetime) -> bytes:
    return json.dumps({"end_ts": end_ts.isoformat(), "ride_id": ride_id}).encode()


def messages(
    payloads: Iterable[bytes], first: int = 1, shard: str = "odd"
) -> list[tuple]:
    return [
        (seq_num, shard, "key", LAST_DAY, data)
        for seq_num, data in enumerate(payloads, first)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    starts, ends = _make_edge_case_rides()
    bad_payloads = [data for group in BAD_START_PAYLOADS.values() for data in group]
    start_payloads = [
        *bad_payloads,
        b"{}",
        b'{"RIDE_ID": 1, "start_ts": null, "json": {"ride_id": "2"}, "extra": [1, {"a": ":"}]}',
        b'{"start_ts": "2025-03-09T02:30:00.5+05:30", "ride_id": -3, "city": "\\u00dc: \\"x"}',
        *[start_payload(1, at("10:00:00"), 12, "Alder")] * 2,
    ]
    end_payloads = [
        *bad_payloads,
        end_payload(1, at("10:10:00")),
        *(
            end_payload(raw_id, LANDED_AT)
            for raw_id in (" +12 ", "-0", "1e3", "1.0", "٣", "9" * 20, "")
        ),
    ]
    return {
        "ride_starts": starts,
        "ride_ends": ends,
        "start_messages": messages(start_payloads),
        "end_messages": messages(end_payloads),
        "cities": [("Alder", "north", -210), ("ALDER", None, None), ("", "north", 840)],
    }


def _make_edge_case_rides() -> tuple[list[tuple], list[tuple]]:
    starts = [(None, None, None, None, LANDED_AT)]
    ends = [(None, None, LANDED_AT)]

    def add_ride(
        city,
        estimate_mins,
        start_ts,
        *end_times,
        start_landed_at=LANDED_AT,
        end_landed_at=LANDED_AT,
    ):
        ride_id = len(starts)
        starts.append((ride_id, start_ts, estimate_mins, city, start_landed_at))
        ends.extend((ride_id, end_ts, end_landed_at) for end_ts in end_times)

    ten_am = at("10:00:00")
    # At and just past the interval join's upper bound, and on a window boundary.
    add_ride("Alder", 15, ten_am, at("11:00:00"))
    add_ride("Alder", 15, ten_am, at("11:00:00.000001"))
    # Durations: zero, negative, 0.8s (counted as 0s) and 0.2s (counted as 1s).
    add_ride("Birch", 12, ten_am, ten_am, at("09:59:00"))
    add_ride("Birch", 12, at("10:10:00.1"), at("10:10:00.9"))
    add_ride("Birch", 12, at("10:10:00.9"), at("10:10:01.1"))
    # At and just past the lower and upper error bounds, in both units.
    add_ride("Cedar", 61, ten_am, at("10:01:00"), at("10:00:59"))
    add_ride("Cedar", -1, ten_am, at("10:59:00"), at("10:59:01"))
    add_ride("Cedar", 9, ten_am, at("10:01:09"), at("10:01:10"))
    add_ride("Cedar", 2**31 - 1, ten_am, at("10:05:00"))
    add_ride("Cedar", -(2**31), ten_am, at("10:05:00"))
    # Null fields and unmatched events.
    add_ride(None, 12, ten_am, at("10:05:00"))
    add_ride("Alder", None, ten_am, at("10:05:00"))
    add_ride("Alder", 12, None, at("10:05:00"))
    add_ride("Alder", 12, ten_am, None)
    add_ride("Alder", 12, ten_am)
    ends.append((-5, ten_am, LANDED_AT))
    # Estimate errors that cancel out, and duplicate delivery of both events.
    add_ride("Dogwood", 10, ten_am, at("10:09:53"), at("10:10:07"))
    starts.append((*starts[-1][:-1], NEXT_DAY))
    ends.append(ends[-1])
    # Late events that arrive days after their match, and a day with no joinable events.
    add_ride("Alder", 20, ten_am, at("10:30:00"), start_landed_at=LAST_DAY)
    add_ride(" alder  ", 20, ten_am, at("10:31:00"), end_landed_at=LAST_DAY)
    ends.append((None, ten_am, at("08:00:00", "2025-03-11")))
    # Timestamps around the Unix epoch and in the DST gap of the test time zone.
    add_ride("Elm", 1, at("23:59:58.5", "1969-12-31"), at("00:00:00.5", "1970-01-01"))
    add_ride("Elm", 5, at("22:00:00.5", "1969-12-31"), at("22:04:00.25", "1969-12-31"))
    add_ride(
        "Elm",
        50,
        at("05:10:00", "2025-03-09"),
        at("06:10:00", "2025-03-09"),
        start_landed_at=NEXT_DAY,
    )
    for city in (*EDGE_CASE_CITIES, LONG_CITY):
        add_ride(city, 10, ten_am, at("10:08:30"))
    return starts, ends
