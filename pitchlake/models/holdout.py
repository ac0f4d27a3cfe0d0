"""Time-based split of games into training and holdout sets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIN_BEFORE = date(2021, 1, 1)


def split_by_date(df: DataFrame, train_before: date) -> tuple[DataFrame, DataFrame]:
    """Split into training and holdout sets by ``game_date``. A random split would leak future data into training."""
    is_training = F.col("game_date") < train_before
    return df.filter(is_training), df.filter(~is_training)
