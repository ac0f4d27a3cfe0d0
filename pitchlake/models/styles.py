"""K-means clustering of pitchers by style."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.numbers import all_finite
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.scratch import materialize_with_metrics

_STYLE_FEATURES = {
    "avg_speed": "release_speed",
    "avg_run": "pfx_x",
    "avg_rise": "pfx_z",
}
# Below this standard deviation, a feature is constant apart from floating-point noise.
_MIN_STDDEV = 1e-9


def pitcher_style_clusters(
    spark: SparkSession, data_dir: str, *, styles: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster pitchers by mean pitch speed and movement, using k-means on standardized features.

    Cluster labels are unordered. Returns fewer than ``styles`` clusters if there are too few distinct profiles.
    """
    profiles, metrics = materialize_with_metrics(
        Dataset(spark, data_dir)
        .pitches.filter(all_finite(*_STYLE_FEATURES.values()))
        .groupBy(F.expr("pitcher AS pitcher_id"))
        .agg(
            F.expr("count(*) AS pitch_count"),
            *(F.avg(source).alias(name) for name, source in _STYLE_FEATURES.items()),
        ),
        F.expr("count(*) AS pitchers"),
        *(F.avg(name).alias(f"mean_{name}") for name in _STYLE_FEATURES),
        *(F.stddev_pop(name).alias(f"deviation_{name}") for name in _STYLE_FEATURES),
    )
    if not metrics["pitchers"]:
        return profiles.withColumn("style", F.lit(0))

    def standardize(name: str) -> Column:
        mean = metrics[f"mean_{name}"]
        stddev = metrics[f"deviation_{name}"]
        return (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)

    features = profiles.withColumn(
        "features", array_to_vector(F.array(*map(standardize, _STYLE_FEATURES)))
    )
    return (
        KMeans(k=styles, seed=seed, predictionCol="style")
        .fit(features)
        .transform(features)
        .drop("features")
    )
