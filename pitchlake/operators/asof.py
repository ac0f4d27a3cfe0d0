"""Forward as-of join: match each timestamp to the first reading at or after it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.operators.partitioning import prepare_for_skew_join


def asof_join_forward(
    events: DataFrame,
    readings: DataFrame,
    join_key: str,
    event_time_col: str,
    reading_time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each event to the earliest reading with the same key from the event time to ``tolerance`` later, inclusive.

    All values come from the matched reading, including nulls, and unmatched events get nulls. Time columns are
    ``TIMESTAMP_NTZ``. Readings with the same key and timestamp are treated as duplicates.

    To avoid a range join, the distinct timestamps of both sides are unioned in time buckets of width
    ``tolerance``. One sorted pass then matches all events, and a hot key is spread across many tasks.
    ``events`` is scanned more than once, so it should be cheap to compute or materialized.
    """
    tolerance_seconds = tolerance.total_seconds()
    bucket_sql = f"floor(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', _time) / {tolerance_seconds * 1e6})"
    value_cols = [name for name in readings.columns if name != join_key]

    event_times = (
        events.selectExpr(join_key, f"{event_time_col} AS _time")
        .dropna()
        .distinct()
        .selectExpr("*", f"explode(array({bucket_sql}, {bucket_sql} + 1)) AS _slice")
    )
    candidates = (
        readings.selectExpr("*", f"{reading_time_col} AS _time")
        .selectExpr("*", f"{bucket_sql} AS _slice")
        .dropDuplicates([join_key, "_slice", "_time"])
        .join(event_times, [join_key, "_slice"], "left_semi")
        .select(join_key, "_time", "_slice", F.struct(*value_cols).alias("_reading"))
    )
    backfill_window = (
        Window.partitionBy(join_key, "_slice")
        .orderBy(F.desc("_time"), F.isnull("_reading"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        candidates.unionByName(event_times, allowMissingColumns=True)
        .withColumn("_next", F.last("_reading", ignorenulls=True).over(backfill_window))
        .filter(
            f"_reading IS NULL AND _next.{reading_time_col} <= _time + make_dt_interval(0, 0, 0, {tolerance_seconds})"
        )
        .groupBy(join_key, F.col("_time").alias(event_time_col))
        .agg(F.expr(f"min_by(_next, _next.{reading_time_col}) AS _match"))
    )
    return events.join(
        prepare_for_skew_join(matches), [join_key, event_time_col], "left"
    ).select(*events.columns, "_match.*")
