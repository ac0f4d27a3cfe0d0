"""Approximate profiling jobs that shuffle small, mergeable sketches instead of distinct values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.numbers import all_finite
from pitchlake.functions.text import is_missing
from pitchlake.operators.profiling import cells
from pitchlake.plans.baseball import HAS_PITCH_TYPE, SEASON, with_game_date
from pitchlake.plans.features.sequences import pitch_sequences
from pitchlake.schemas import RAW_PITCHES
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.scratch import materialize_with_metrics

# HyperLogLog with 2**15 registers has a standard error of 0.6%.
_REGISTER_BITS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

_DISTINCT_COUNTS = {
    "at_bats": ("game_id", "at_bat_number"),
    "pitcher_count": ("pitcher",),
    "batter_count": ("batter",),
    "matchups": ("pitcher", "batter"),
}
_SPEED_QUANTILES = {"speed_p10": 0.1, "speed_p50": 0.5, "speed_p90": 0.9}


def approx_season_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct at-bats, pitchers, batters and matchups per season and across ``all`` seasons.

    The overall row merges the per-season sketches, so the pitches are scanned only once.
    """
    data = Dataset(spark, data_dir)
    season_sketches = (
        with_game_date(data.pitches, data.games)
        .groupBy(F.expr(SEASON))
        .agg(
            F.expr("count(*) AS pitches"),
            *(
                _hll_sketch(*keys).alias(name)
                for name, keys in _DISTINCT_COUNTS.items()
            ),
        )
        .withColumn("season", F.expr("explode(array(string(season), 'all'))"))
    )
    # Add a placeholder so that the overall row exists even for empty input.
    return (
        season_sketches.unionByName(
            spark.sql("SELECT 'all' AS season, 0L AS pitches"), allowMissingColumns=True
        )
        .groupBy("season")
        .agg(
            F.expr("sum(pitches) AS pitch_count"),
            *(
                F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
                for name in _DISTINCT_COUNTS
            ),
        )
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of release speed per season and pitch type."""
    data = Dataset(spark, data_dir)
    quantiles = F.percentile_approx(
        "release_speed", list(_SPEED_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_game_date(
            data.pitches.filter(HAS_PITCH_TYPE).filter(all_finite("release_speed")),
            data.games,
        )
        .groupBy(F.expr(SEASON), "pitch_type_id")
        .agg(
            F.expr("count(*) AS pitch_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_SPEED_QUANTILES)
            ),
        )
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each staging column's cardinality, to identify candidates for encoding or a dimension table."""
    columns = list(RAW_PITCHES.columns)
    column_stats = (
        cells(Dataset(spark, data_dir).raw_pitches, columns)
        .filter(~is_missing("column_value"))
        .groupBy("column_name")
        .agg(
            F.expr("count(*) AS present_count"),
            F.hll_sketch_estimate(_hll_sketch("column_value")).alias(
                "distinct_estimate"
            ),
        )
    )
    all_columns = spark.sql(
        "SELECT explode(split(:names, ',')) AS column_name",
        {"names": ",".join(columns)},
    )
    return all_columns.join(column_stats, "column_name", "left").fillna(0)


def approx_frequent_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.0015,
    min_pitches: int = 3,
) -> DataFrame:
    """Return the complete pitch-type sequences that account for at least ``min_share`` of eligible at-bats.

    An at-bat is eligible if it has at least ``min_pitches`` pitches and no missing pitch types.
    The counts are exact: building the sequences dominates the cost and each task does a partial
    aggregation, so a sketch would save nothing.
    """
    data = Dataset(spark, data_dir)
    sequence_counts, metrics = materialize_with_metrics(
        pitch_sequences(data.pitches, data.code_labels)
        .selectExpr("sequence.pitch_type AS types")
        .filter(
            f"size(types) >= {min_pitches:d} AND size(array_compact(types)) = size(types)"
        )
        .groupBy(F.expr("array_join(types, '-') AS pitch_types"))
        .agg(F.expr("count(*) AS at_bats_estimate")),
        F.expr("nvl(sum(at_bats_estimate), 0) AS at_bats"),
    )
    return sequence_counts.filter(
        F.col("at_bats_estimate") >= min_share * metrics["at_bats"]
    )


def _hll_sketch(*columns: str) -> Column:
    return F.hll_sketch_agg(F.xxhash64(*columns), _REGISTER_BITS)
