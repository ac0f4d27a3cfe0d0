"""Per-key historical aggregates: cumulative totals, exponentially weighted means and rolling category totals."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.operators.split_window import SplitWindow
from pitchlake.sources.scratch import materialize

# Weights decay by this factor per epoch. After four epochs they underflow a double.
_EPOCH_DECAY = 1e-100
_EPOCHS_WITH_WEIGHT = 3


def exponentially_weighted_means(
    df: DataFrame,
    window: SplitWindow,
    sum_cols: Sequence[str],
    weight: str,
    steps: str,
    decay: float,
) -> DataFrame:
    """Replace each column in ``sum_cols`` with its exponentially weighted mean over the key's preceding rows.

    Each row represents a batch of observations: ``sum_cols`` hold their weighted sums and ``weight`` their
    total weight. Each row decays all preceding rows by ``decay ** steps``. The mean is null if the preceding
    rows have no weight.

    The recurrence is computed as running sums by scaling later rows up instead of earlier rows down.
    The scale factor would overflow on a long history, so it resets every epoch, and each epoch's total is
    carried forward to later epochs for as long as a double can represent it.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1")
    epoch_steps = max(1, int(math.log(_EPOCH_DECAY) / math.log(decay)))
    value_cols = [*sum_cols, weight]

    with_cumulative_steps = window.totals(
        df, through={"_clock": F.least(steps, F.lit(epoch_steps))}
    )
    scale = F.expr(f"pow({decay}D, -(_clock % {epoch_steps}))")
    scaled = materialize(
        with_cumulative_steps.withColumns(
            {f"_{name}": F.col(name) * scale for name in value_cols}
        )
        .withColumn("_epoch", F.expr(f"_clock div {epoch_steps}"))
        .drop(*sum_cols)
    )
    carryover = (
        scaled.groupBy(*window.keys, "_epoch")
        .agg(*(F.expr(f"sum(_{name}) AS _{name}") for name in value_cols))
        .selectExpr("*", f"explode(sequence(1, {_EPOCHS_WITH_WEIGHT})) AS _ahead")
        .selectExpr(
            *window.keys,
            "_epoch + _ahead AS _epoch",
            *(
                f"_{name} * pow({decay}D, {epoch_steps} * _ahead) AS _{name}"
                for name in value_cols
            ),
        )
    )
    # Carryover rows have null order columns, so they sort first within their epoch.
    prior_totals = window.totals(
        scaled.unionByName(carryover, allowMissingColumns=True),
        before={f"_{name}": F.col(f"_{name}") for name in value_cols},
        within=["_epoch"],
    )
    means = {name: F.expr(f"try_divide(_{name}, _{weight})") for name in sum_cols}
    return (
        prior_totals.filter("_clock IS NOT NULL").withColumns(means).select(*df.columns)
    )


def cumulative_prior_totals(
    df: DataFrame, key: str, date_col: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Sum each measure over all earlier dates for each key and date in ``df``, defaulting to 0.

    Rows are pre-aggregated by day, so each window partition is bounded by the number of dates.
    """
    prior_days = (
        Window.partitionBy(key)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily = df.groupBy(key, date_col).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    return daily.withColumns(
        {name: F.coalesce(F.sum(name).over(prior_days), F.lit(0)) for name in measures}
    )


def pack_categories(
    totals: DataFrame, period_cols: Sequence[str], category_col: str
) -> DataFrame:
    """Collect per-category rows into one array of structs per period, as input for the rolling totals below.

    All other columns are treated as additive measures. A row with a null category keeps its period in the
    output but adds no array element.
    """
    value_cols = [
        name for name in totals.columns if name not in (*period_cols, category_col)
    ]
    category_struct = F.when(
        F.isnotnull(category_col), F.struct(category_col, *value_cols)
    )
    return totals.groupBy(*period_cols).agg(
        F.collect_list(category_struct).alias("_parts")
    )


def rolling_category_totals_by_period(
    packed: DataFrame, key: str, order: Sequence[str], periods: int
) -> DataFrame:
    """For each key and period, sum the measures by category over the previous ``periods`` periods in ``order``."""
    packed, window = SplitWindow.fit_stored(packed, [key], order)
    windowed = window.look_back(
        packed,
        periods,
        lambda spec: {
            "_recent": F.collect_list("_parts").over(spec.rowsBetween(-periods, -1))
        },
    )
    return _sum_by_category(windowed, [key, *order])


def rolling_category_totals_by_day(
    packed: DataFrame, key: str, date_col: str, days: int
) -> DataFrame:
    """For each key and date, sum the measures by category over the dates 1 to ``days`` days earlier.

    The input has one row per key and day, so the number of dates bounds the window partition even for hot keys.
    """
    prior_days = (
        Window.partitionBy(key).orderBy(F.unix_date(date_col)).rangeBetween(-days, -1)
    )
    return _sum_by_category(
        packed.withColumn("_recent", F.collect_list("_parts").over(prior_days)),
        [key, date_col],
    )


def _sum_by_category(df: DataFrame, period_cols: Sequence[str]) -> DataFrame:
    exploded = df.select(*period_cols, F.inline(F.flatten("_recent")))
    category_col, *value_cols = exploded.columns[len(period_cols) :]
    return exploded.groupBy(*period_cols, category_col).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in value_cols)
    )
