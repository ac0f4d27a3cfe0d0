"""Backfill the pitch feed into daily CSV files, the input format of the folder loader."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.text import read_date
from pitchlake.schemas import RAW_PITCHES
from pitchlake.sources.csv_files import read_daily_csv, write_daily_csv
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.scratch import scratch_path


def backfill_days(feed: DataFrame, folder: str, after: date, through: date) -> None:
    """Write one CSV file per day in ``(after, through]``. Days with no rows have no file."""
    # ISO dates sort lexicographically, so this filter is pushed down to the scan and prunes row groups.
    in_range = (feed.game_date > after.isoformat()) & (
        feed.game_date <= through.isoformat()
    )
    write_daily_csv(
        feed.filter(in_range).withColumn("day", read_date("game_date")),
        folder,
        after,
        through,
    )


def backfill_manifest(
    spark: SparkSession, folder: str, after: date, through: date
) -> DataFrame:
    """Return each day in ``(after, through]`` with a ``written`` flag and the ``row_count`` read from its file."""
    calendar = spark.range(1, (through - after).days + 1, numPartitions=1).select(
        F.date_add(F.lit(after), F.col("id").cast("int")).alias("day")
    )
    csv_df = read_daily_csv(spark, folder, RAW_PITCHES)
    daily_counts = (
        csv_df.filter((csv_df.day > after) & (csv_df.day <= through))
        .groupBy("day")
        .count()
    )
    return calendar.join(daily_counts, "day", "left").selectExpr(
        "day AS game_date", "nvl(count, 0) AS row_count", "count IS NOT NULL AS written"
    )


def daily_backfill_to_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    after: date = date(2008, 3, 24),
    through: date = date(2023, 11, 25),
    redo_last_year: bool | None = None,
) -> DataFrame:
    """Write one CSV file with a header for each day that has pitches, and return a manifest of the date range.

    The feed can correct current-season data during a long backfill. ``redo_last_year`` rewrites the final calendar
    year at the end, and is on by default for trial runs (no ``folder``). Rewriting a day does not affect other days.
    """
    dataset = Dataset(spark, data_dir)
    if redo_last_year is None:
        redo_last_year = folder is None
    folder = folder or scratch_path(spark, "daily")
    backfill_days(dataset.raw_pitches, folder, after, through)
    if redo_last_year:
        previous_year_end = through.replace(month=1, day=1) - timedelta(days=1)
        backfill_days(
            dataset.raw_pitches, folder, max(after, previous_year_end), through
        )
    return backfill_manifest(spark, folder, after, through)
