"""Next-pitch type prediction with an interpolated count model, similar to an n-gram language model.

Several contexts, from league-wide to a single pitcher in one count category, cast weighted votes for the pitch
types observed in them. Rare contexts are down-weighted. The model is stored as one table per context, so it
scales with the number of pitchers and is never collected to the driver.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.models.holdout import TRAIN_BEFORE, split_by_date
from pitchlake.operators.split_window import SplitWindow
from pitchlake.plans.baseball import HAS_PITCH_TYPE, with_game_date
from pitchlake.schemas import AT_BAT_KEY, PITCH_KEY
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.scratch import materialize
from pitchlake.sources.warehouse import Warehouse


class _Context(NamedTuple):
    keys: list[str]
    weight: float


_CONTEXTS = {
    "after_pitch": _Context(["previous_type", "count_kind"], 0.5),
    "by_pitcher": _Context(["pitcher"], 0.5),
    "by_pitcher_and_count": _Context(["pitcher", "count_kind"], 1.0),
}
# Number of training pitches at which a context's votes reach half their full weight.
_SHRINKAGE_COUNT = 10

_COUNT_KIND_SQL = "CASE WHEN balls > strikes THEN 'behind' WHEN strikes = 2 THEN 'put_away' ELSE 'even' END"


def build_pitch_contexts(pitches: DataFrame) -> DataFrame:
    """Return labelled pitches with their pre-pitch features: count category and the at-bat's last known pitch type."""
    labelled_df = pitches.filter(HAS_PITCH_TYPE).selectExpr(
        *PITCH_KEY, "pitch_type_id", "pitcher", f"{_COUNT_KIND_SQL} AS count_kind"
    )
    return SplitWindow.fit(labelled_df, AT_BAT_KEY, ["pitch_number"]).look_back(
        labelled_df,
        1,
        lambda at_bat_window: {
            "previous_type": F.lag(F.expr("string(pitch_type_id)"), 1, "none").over(
                at_bat_window
            )
        },
    )


def fit(train_df: DataFrame, model_store: Warehouse) -> None:
    """Count pitch types per context and publish their weighted votes as a new model version."""
    counts = materialize(
        train_df.groupBy(
            "pitcher", "previous_type", "count_kind", "pitch_type_id"
        ).count()
    )
    model_store.replace(
        "overall", counts.groupBy("pitch_type_id").agg(F.expr("sum(count) AS thrown"))
    )
    for name, (keys, weight) in _CONTEXTS.items():
        context_counts = (
            counts.groupBy(*keys, "pitch_type_id")
            .agg(F.expr("sum(count) AS thrown"))
            .groupBy(*keys)
            .agg(
                F.expr("collect_list(struct(pitch_type_id, thrown)) AS types"),
                F.expr("sum(thrown) AS total"),
            )
        )
        votes_sql = f"transform_values(map_from_entries(types), (_, n) -> {weight}D * n / (total + {_SHRINKAGE_COUNT}))"
        model_store.replace(
            name, context_counts.selectExpr(*keys, f"{votes_sql} AS {name}")
        )
    model_store.publish()


def score(df: DataFrame, model_store: Warehouse) -> DataFrame:
    """Add ``predicted_type_id``: the type with the most votes, or the most frequent type if no context matches."""
    for name, context in _CONTEXTS.items():
        df = df.join(model_store.read(name), context.keys, "left")
    votes = reduce(_merge_votes, map(F.col, _CONTEXTS))
    top_vote = F.array_max(
        F.transform(
            F.map_entries(votes),
            lambda vote: F.struct(vote.value, vote.key.alias("id")),
        )
    )
    most_frequent_type = (
        model_store.read("overall")
        .selectExpr("max_by(pitch_type_id, struct(thrown, pitch_type_id))")
        .scalar()
    )
    return df.withColumn(
        "predicted_type_id", F.coalesce(top_vote.id, most_frequent_type)
    ).drop(*_CONTEXTS)


def next_pitch_type_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = TRAIN_BEFORE,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the type of each holdout pitch from the pitcher, the count and the previous pitch."""
    data = Dataset(spark, data_dir)
    train_df, holdout_df = split_by_date(
        with_game_date(build_pitch_contexts(data.pitches), data.games), train_before
    )
    model_store = Warehouse(spark, model_dir)
    fit(train_df, model_store)
    predictions = score(holdout_df, model_store.reopened())
    return predictions.select(*PITCH_KEY, "pitch_type_id", "predicted_type_id")


def _merge_votes(first: Column, second: Column) -> Column:
    merged = F.map_zip_with(first, second, lambda _, a, b: F.coalesce(a + b, a, b))
    return F.coalesce(merged, first, second)
