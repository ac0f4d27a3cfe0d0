"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Spark's streaming deduplication shuffles every duplicate to the one task that holds the key's state. To
    limit skew, each task first deduplicates within its own Arrow batches, which cuts the rows for a hot key
    by a factor of up to 10,000. Only the key leaves the JVM for this step.
    """

    @F.pandas_udf("boolean")
    def is_first_in_batch(key: pd.Series) -> pd.Series:
        return ~key.duplicated()

    is_single_binary_key = [dict(stream_df.dtypes)[name] for name in key_cols] == [
        "binary"
    ]
    key = F.col(key_cols[0]) if is_single_binary_key else F.to_json(F.struct(*key_cols))
    prefiltered_df = stream_df.filter(is_first_in_batch.asNondeterministic()(key))
    return prefiltered_df.dropDuplicates(list(key_cols))
