"""Pitch type imputation from flight measurements, using a Gaussian naive Bayes classifier.

Training is a single aggregation, and missing measurements are omitted from the likelihood. This matters
because spin was not measured in the early seasons.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.numbers import all_finite, clamp_sql, finite_sql
from pitchlake.models.holdout import TRAIN_BEFORE
from pitchlake.plans.baseball import HAS_PITCH_TYPE, with_game_date
from pitchlake.schemas import PITCH_KEY
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.warehouse import Warehouse


class _Measurement(NamedTuple):
    sql: str
    # Standard deviation floor. Without it, a pitch type with few samples would match nothing.
    least_spread: float
    # Defaults for a pitch type with no training values for this measurement.
    usual_mean: float
    usual_spread: float


_MEASUREMENTS = {
    "speed": _Measurement(clamp_sql("release_speed", 30, 110), 1.0, 88, 6),
    # Mirror by release side so that left- and right-handed pitches of the same type are comparable.
    "arm_side_run": _Measurement(
        f"sign(release_pos_x) * {clamp_sql('pfx_x', -4, 4)}", 0.1, 0.4, 0.8
    ),
    "rise": _Measurement(clamp_sql("pfx_z", -4, 4), 0.1, 0.6, 0.7),
    "spin": _Measurement(
        clamp_sql(finite_sql("release_spin_rate"), 0, 4000), 100, 2200, 400
    ),
}
_PROFILES_NAME = "pitch_type_profiles"


def fit(train_df: DataFrame, model_store: Warehouse) -> None:
    """Publish each pitch type's count and its measurement means and standard deviations as a new model version."""
    agg_exprs = (
        F.expr(
            f"struct(nvl(avg({name}), {default_mean}) AS mean,"
            f" greatest(nvl(stddev_pop({name}), {default_stddev}), {min_stddev}) AS spread) AS {name}"
        )
        for name, (_, min_stddev, default_mean, default_stddev) in _MEASUREMENTS.items()
    )
    model_store.replace(
        _PROFILES_NAME,
        train_df.groupBy("pitch_type_id").agg(F.expr("count(*) AS thrown"), *agg_exprs),
    )
    model_store.publish()


def score(df: DataFrame, model_store: Warehouse) -> DataFrame:
    """Add ``predicted_type_id``, the most probable pitch type. The model has one row per type."""
    profiles = (
        model_store.read(_PROFILES_NAME).selectExpr("collect_list(struct(*))").scalar()
    )
    neg_log_likelihood_sql = " + ".join(
        f"nvl(pow(({name} - t.{name}.mean) / t.{name}.spread, 2) / 2 + ln(t.{name}.spread), 0)"
        for name in _MEASUREMENTS
    )
    prediction_sql = f"array_max(transform(profiles, t -> struct(ln(t.thrown) - ({neg_log_likelihood_sql}), t.pitch_type_id AS id))).id"
    return df.withColumn("profiles", profiles).selectExpr(
        *df.columns, f"{prediction_sql} AS predicted_type_id"
    )


def pitch_type_imputation(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = TRAIN_BEFORE,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict a type for every measured pitch that lacks one, and for labelled holdout pitches as validation."""
    data = Dataset(spark, data_dir)
    measured_pitches = data.pitches.filter(
        all_finite("release_speed", "release_pos_x", "pfx_x", "pfx_z")
    ).selectExpr(
        *PITCH_KEY,
        "pitch_type_id",
        *(
            f"{measurement.sql} AS {name}"
            for name, measurement in _MEASUREMENTS.items()
        ),
    )
    features_df = with_game_date(measured_pitches, data.games)
    is_training = F.expr(HAS_PITCH_TYPE) & (F.col("game_date") < train_before)

    model_store = Warehouse(spark, model_dir)
    fit(features_df.filter(is_training), model_store)
    predictions = score(features_df.filter(~is_training), model_store.reopened())
    return predictions.select(*PITCH_KEY, "pitch_type_id", "predicted_type_id")
