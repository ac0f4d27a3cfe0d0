"""Test split windows, row numbering and per-key historical aggregates against simple reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from math import nan

import pytest
from pyspark.sql import functions as F

from pitchlake.operators.numbering import number_rows
from pitchlake.operators.partitioning import HOT_KEY_ROWS_CONF
from pitchlake.operators.recency import (
    exponentially_weighted_means,
    cumulative_prior_totals,
)
from pitchlake.operators.split_window import SplitWindow
from tests.tables import collect_sorted_tuples


@pytest.fixture
def series(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, "a", "b"]), step, rng.choice([None, 1, 5]))
        for step in range(60)
    ]
    return spark.createDataFrame(
        [*rows, ("lone", 60, 2)], "key string, step int, amount int"
    )


@pytest.mark.parametrize("reach", [1, 7])
def test_lookback_spans_multiple_segments(series, split_small_keys, reach):
    def build_columns(window):
        preceding_window = window.rowsBetween(-reach, -1)
        return {
            "lagged": F.lag("amount", reach).over(window),
            "steps": F.collect_list("step").over(preceding_window),
        }

    split = SplitWindow.fit(series, ["key"], ["step"])
    assert len(split.cuts) > 5
    unsplit = SplitWindow(split.keys, split.order)
    assert collect_sorted_tuples(
        split.look_back(series, reach, build_columns)
    ) == collect_sorted_tuples(unsplit.look_back(series, reach, build_columns))


def test_totals_match_unsplit_window(series, split_small_keys):
    df = series.selectExpr("*", "step div 25 AS period")
    amount = F.col("amount")
    totals_kwargs = {
        "before": {"a": amount},
        "through": {"b": amount},
        "overall": {"c": amount},
        "within": ["period"],
    }
    split = SplitWindow.fit(df, ["key"], ["step"])
    unsplit = SplitWindow(split.keys, split.order)
    assert collect_sorted_tuples(
        split.totals(df, **totals_kwargs)
    ) == collect_sorted_tuples(unsplit.totals(df, **totals_kwargs))


def test_only_hot_keys_are_split_across_partitions(spark, settings):
    settings(
        {HOT_KEY_ROWS_CONF: 100, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    df = spark.range(30_000).selectExpr(
        "if(id % 2 = 0, -1, id % 1001) AS key", "id AS step"
    )
    window = SplitWindow.fit(df, ["key"], ["step"])
    numbered_rows = (
        window.numbered(df, "place")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )

    hot_key_rows = [row for row in numbered_rows if row.key == -1]
    assert window.split_values == (-1,)
    assert all(row.place == row.step // 2 + 1 for row in hot_key_rows)
    assert (
        max(Counter(row.task for row in hot_key_rows).values()) < len(hot_key_rows) / 2
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(1000).selectExpr("id * 37 % 1000 AS value")
    assert collect_sorted_tuples(number_rows(df, ["value"], "place")) == [
        (value, value + 1) for value in range(1000)
    ]


@pytest.mark.parametrize("segment_rows", [50, 10**6])
@pytest.mark.parametrize("decay", [0.1, 0.98])
def test_exponentially_weighted_means_match_recurrence_over_long_history(
    spark, settings, decay, segment_rows
):
    settings({HOT_KEY_ROWS_CONF: segment_rows})
    rng = random.Random(2)
    values = [None, *(rng.choice([None, rng.uniform(70, 100)]) for _ in range(3000))]
    expected, total, weight = [], 0.0, 0.0
    for value in values:
        expected.append(total / weight if weight else nan)
        if value is not None:
            total = total * decay + value
            weight = weight * decay + 1

    df = spark.createDataFrame(enumerate(values), "step int, value double").selectExpr(
        "*", "least(step, 0) AS key", "nvl2(value, 1, 0) AS seen"
    )
    means_df = exponentially_weighted_means(
        df, SplitWindow.fit(df, ["key"], ["step"]), ["value"], "seen", "seen", decay
    )
    actual = [
        nan if mean is None else mean
        for _, mean in collect_sorted_tuples(means_df, "step", "value")
    ]
    assert actual == pytest.approx(expected, rel=1e-11, nan_ok=True)


def test_prior_totals_exclude_current_day(spark):
    first_day = date(2021, 4, 1)
    second_day = date(2021, 4, 9)
    df = spark.createDataFrame(
        [(1, first_day, 2), (1, first_day, 3), (1, second_day, 7)],
        "key int, day date, runs int",
    )
    assert collect_sorted_tuples(
        cumulative_prior_totals(df, "key", "day", {"runs": F.col("runs")})
    ) == [(1, first_day, 0), (1, second_day, 5)]
