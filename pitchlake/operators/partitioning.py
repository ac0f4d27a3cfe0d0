"""Partitioning helpers that increase parallelism and mitigate data skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Session config: a key with at most this many rows is never treated as a hot key.
HOT_KEY_ROWS_CONF = "spark.pitchlake.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key may be worth splitting across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to a potentially skewed DataFrame on its grouping key.

    Adaptive query execution splits a skewed join partition only when both sides come directly from a shuffle. An
    aggregate on the join key needs no further shuffle, so without this hint the hot key would stay in one task.
    """
    return lookup.hint("rebalance")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores if at least half would otherwise be idle. Use before expensive per-row work.

    Large tables already have enough splits and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` with an explicit partition count, for rows that are small but expensive to process.

    Adaptive query execution considers only byte size and would otherwise coalesce these partitions.
    """
    return df.repartition(
        max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism),
        key,
    )
