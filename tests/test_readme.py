import re
from pathlib import Path

from tests.support import assert_rows, at
from tripgauge.cli import find_jobs

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_readme_lists_every_job():
    assert [name for name in find_jobs() if f"| `{name}` |" not in README] == []


def test_parcel_example_produces_expected_output(spark, inbox, output_dir):
    namespace = {}
    exec(re.findall(r"```python\n(.*?)```", README, re.DOTALL)[-1], namespace)
    pickups = inbox("parcel_id bigint, picked_up timestamp, depot string")
    drop_offs = inbox("parcel_id bigint, dropped_off timestamp")
    pickups.add(
        (1, at("08:00:00"), "east"),
        (2, at("08:00:00"), None),
        (3, at("09:00:00"), "west"),
    )
    drop_offs.add((1, at("10:01:00")), (2, at("10:02:00")), (3, at("10:12:00")))

    load_df, counts_df = namespace["refresh_depot_load"](
        spark, pickups.stream(), drop_offs.stream(), output_dir
    )
    assert_rows(load_df, [("east", at("10:05:00"), 1), ("east", at("10:10:00"), 1)])
    assert_rows(counts_df, [("has_depot", 3, 1)])
