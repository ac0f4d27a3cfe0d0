"""Validate staged rows before they are appended to the pitch fact table.

Each wide row is shuffled once, which co-locates it with the staged rows and fact record sharing its key. An initial
pass over the key columns finds the games affected by the load and the hot keys with too many rows for one task.

Each row is packed into a single array so that every step can copy it in one operation instead of column by column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.partitioning import get_hot_key_threshold
from pitchlake.plans.loads.staged import (
    row_validation_error,
    cast_staged_columns,
    with_pitch_key,
)
from pitchlake.schemas import PITCH_KEY, RAW_PITCHES
from pitchlake.sources.scratch import materialize

# A hot key must account for more than 1 / _MAX_HOT_KEYS of the staged rows, which bounds the number of hot keys.
_MAX_HOT_KEYS = 10_000
# The game filter uses one range per block of this many IDs, or a single range if there are over _MAX_RANGES blocks.
_GAMES_PER_RANGE = 4096
_MAX_RANGES = 32

_PACK_COLUMNS = f"array({', '.join(RAW_PITCHES.columns)}) AS cells"
_UNPACK_COLUMNS = [
    f"cells[{index}] AS {name}" for index, name in enumerate(RAW_PITCHES.columns)
]


@dataclass(frozen=True)
class ValidationResult:
    """Deduplicated staged rows, split into accepted (typed) and rejected (strings, with ``reason`` and ``copies``).

    ``touched_games`` is a predicate on ``game_id`` that matches all staged games. The fact table's files are sorted
    by game, so Parquet predicate pushdown skips the rest of the history.
    """

    accepted: DataFrame
    rejected: DataFrame
    touched_games: Column


def validate_staged_rows(staged_df: DataFrame, fact_df: DataFrame) -> ValidationResult:
    """Split the staged rows into those that can be appended to ``fact_df`` and those that are rejected."""
    game_filter, hot_keys_df = _game_filter_and_hot_keys(
        with_pitch_key(staged_df).groupBy("pitch_key").count()
    )
    validated_df = with_rejection_reasons(
        staged_df, fact_df.filter(game_filter), hot_keys_df
    )
    typed_df = materialize(
        cast_staged_columns(
            validated_df, "nvl2(reason, cells, NULL) AS cells", "reason", "copies"
        )
    )
    rejected_df = typed_df.filter("reason IS NOT NULL").selectExpr(
        *_UNPACK_COLUMNS, "reason", "copies"
    )
    return ValidationResult(typed_df.filter("reason IS NULL"), rejected_df, game_filter)


def with_rejection_reasons(
    staged_df: DataFrame, fact_df: DataFrame, hot_keys_df: DataFrame | None = None
) -> DataFrame:
    """Deduplicate staged rows and add the packed ``cells`` array, a ``copies`` count and any rejection ``reason``.

    A row is rejected if it fails row-level validation (``unreadable``, ``required``, ``game``), its key already
    exists in the fact table (``stored``), or a different valid row has the same key (``conflict``).
    """
    keyed_df = with_pitch_key(staged_df).selectExpr("pitch_key", _PACK_COLUMNS)
    fact_keys_df = (
        fact_df.select(F.struct(*PITCH_KEY).alias("pitch_key"))
        .distinct()
        .withColumn("is_stored", F.lit(True))
    )
    non_skewed_df = (
        keyed_df
        if hot_keys_df is None
        else keyed_df.join(F.broadcast(hot_keys_df), "pitch_key", "left_anti")
    )
    window_spec = "PARTITION BY pitch_key ORDER BY cells"
    full_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    valid_cells = "nvl2(fault, NULL, cells)"
    deduped_df = (
        _with_validation_error(non_skewed_df.repartition("pitch_key"))
        .join(fact_keys_df, "pitch_key", "left")
        .selectExpr(
            "*",
            f"lag(cells) OVER ({window_spec}) <=> cells AS is_copy",
            f"count(*) OVER ({window_spec} RANGE CURRENT ROW) AS copies",
            f"min({valid_cells}) {full_window} != max({valid_cells}) {full_window} AS is_contested",
        )
        .filter("NOT is_copy")
        .drop("is_copy")
    )
    if hot_keys_df is not None:
        # To avoid skew, count hot-key rows map-side, shuffle on all columns and broadcast the few per-key flags.
        skewed_df = keyed_df.join(F.broadcast(hot_keys_df), "pitch_key", "left_semi")
        skewed_df = materialize(
            _with_validation_error(
                skewed_df.groupBy(*keyed_df.columns).agg(F.expr("count(*) AS copies"))
            )
        )
        key_flags_df = skewed_df.groupBy("pitch_key").agg(
            F.expr("count_if(fault IS NULL) > 1 AS is_contested")
        )
        deduped_df = deduped_df.unionByName(
            skewed_df.join(
                F.broadcast(key_flags_df.join(fact_keys_df, "pitch_key", "left")),
                "pitch_key",
            )
        )
    reason_expr = "nvl(fault, CASE WHEN is_stored THEN 'stored' WHEN is_contested THEN 'conflict' END) AS reason"
    return deduped_df.selectExpr(*_UNPACK_COLUMNS, "cells", "copies", reason_expr)


def _with_validation_error(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *_UNPACK_COLUMNS).select(
        *df.columns, row_validation_error().alias("fault")
    )


def _game_filter_and_hot_keys(
    key_counts_df: DataFrame,
) -> tuple[Column, DataFrame | None]:
    """Return a ``game_id`` predicate covering the given keys, and the hot keys (``None`` if there are none)."""
    summaries = (
        key_counts_df.selectExpr(
            "pitch_key.game_id",
            "count",
            f"pitch_key.game_id DIV {_GAMES_PER_RANGE} AS block",
        )
        .rollup("block")
        .agg(
            F.grouping("block").alias("is_total"),
            F.min("game_id"),
            F.max("game_id"),
            F.max("count"),
            F.sum("count"),
        )
        .orderBy(F.desc("is_total"))
        .drop("block", "is_total")
        .take(_MAX_RANGES + 2)
    )
    if not summaries:
        return F.lit(False), None
    total, *blocks = summaries
    ranges = blocks if len(blocks) <= _MAX_RANGES else [total]
    predicates = [
        f"game_id BETWEEN {min_id} AND {max_id}"
        for min_id, max_id, *_ in ranges
        if min_id is not None
    ]

    *_, max_key_count, total_rows = total
    threshold = max(
        total_rows / _MAX_HOT_KEYS, get_hot_key_threshold(key_counts_df.sparkSession)
    )
    hot_keys_df = (
        materialize(key_counts_df.filter(F.col("count") > threshold))
        if max_key_count > threshold
        else None
    )
    return F.expr(" OR ".join(predicates) or "false"), hot_keys_df
