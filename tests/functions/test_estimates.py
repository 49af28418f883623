from tests.support import make_df, collect_rows
from tripgauge.functions.estimates import estimate_error, mean_error


def test_estimate_error_uses_estimate_unit_without_overflow(spark):
    rides_df = make_df(
        spark, "estimate int, seconds bigint", [(12, 720), (12, 690), (2**31 - 1, 60)]
    )
    errors_df = rides_df.select(
        estimate_error("estimate", "seconds").alias("minutes"),
        estimate_error("estimate", "seconds", unit_seconds=1).alias("unconverted"),
    )
    assert errors_df.dtypes == [("minutes", "double"), ("unconverted", "bigint")]
    assert collect_rows(errors_df) == [
        (0.0, -708),
        (0.5, -678),
        (2.0**31 - 2, 2**31 - 61),
    ]


def test_mean_error_is_null_when_count_is_zero(spark):
    totals_df = make_df(spark, "total bigint, count bigint", [(90, 3), (0, 0)])
    assert collect_rows(totals_df.select(mean_error("total", "count"))) == [
        (0.5,),
        (None,),
    ]
