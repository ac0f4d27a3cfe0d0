"""Data quality audits of the raw staged pitches, run before a load. Each scans the staging table once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.text import MISSING_MARKER, is_missing, read_integer, row_hash
from pitchlake.operators.constraints import find_orphaned_values
from pitchlake.operators.profiling import count_per_column, value_counts
from pitchlake.plans.loads.staged import with_pitch_key
from pitchlake.schemas import (
    CATEGORY_CODES,
    LABEL_SOURCES,
    PITCH_KEY,
    PITCHES,
    RAW_PITCHES,
    STAGING_COLUMN_NAMES,
)
from pitchlake.sources.dataset import Dataset

_REQUIRED_COLUMNS = (
    *(STAGING_COLUMN_NAMES[name] for name in PITCHES.not_null),
    "game_date",
    "home_team",
    "away_team",
)
_CATEGORY_COLUMNS = (
    *(STAGING_COLUMN_NAMES[name] for name in CATEGORY_CODES),
    "game_type",
    "p_throws",
    "umpire",
    "game_date",
)

# Maps each dimension to its key column in staging and the attributes that must have one value per key.
_ENTITY_ATTRIBUTES = {
    "game": ("game_pk", ("game_date", "home_team", "away_team", "game_type")),
    "pitcher": ("pitcher", ("player_name", "p_throws")),
}


def staging_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate pitch keys in staging. ``versions > 1`` means the duplicates have conflicting values.

    Rows are compared by hash, which shuffles 32 bytes per row instead of 81 columns.
    """
    keyed = with_pitch_key(Dataset(spark, data_dir).raw_pitches)
    return (
        keyed.select("pitch_key.*", row_hash(RAW_PITCHES.columns).alias("version"))
        .groupBy(*PITCH_KEY, "version")
        .agg(F.expr("count(*) AS copies"))
        .groupBy(*PITCH_KEY)
        .agg(F.expr("sum(copies) AS row_count"), F.expr("count(*) AS versions"))
        .filter("row_count > 1")
        .dropna(subset=PITCH_KEY)
    )


def staging_required_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and missing-value markers in each staging column that the warehouse requires."""
    counts = count_per_column(
        Dataset(spark, data_dir).raw_pitches,
        _REQUIRED_COLUMNS,
        null_count=lambda name: f"{name} IS NULL",
        nan_count=lambda name: f"{name} = '{MISSING_MARKER}'",
    )
    return counts.selectExpr(
        "column_name", "null_count", "nan_count", "null_count + nan_count = 0 AS passed"
    )


def staging_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each staging column and flag those that the feed never populates."""
    counts = count_per_column(
        Dataset(spark, data_dir).raw_pitches,
        list(RAW_PITCHES.columns),
        present_count=lambda name: f"{name} != '{MISSING_MARKER}'",
    )
    return counts.selectExpr(
        "column_name",
        "present_count",
        "table_rows - present_count AS missing_count",
        "present_count = 0 AS is_empty",
    )


def staging_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the categorical staging columns and ``game_date``.

    This surfaces unmapped category values, which would otherwise silently load as null.
    """
    categories = Dataset(spark, data_dir).raw_pitches.select(*_CATEGORY_COLUMNS)
    return value_counts(categories.fillna(MISSING_MARKER), _CATEGORY_COLUMNS)


def staging_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged games, pitchers, teams and labels missing from the dimension tables, with their row counts."""
    data = Dataset(spark, data_dir)
    labels = data.code_labels
    abbreviations = data.teams.select("abbrev")
    id_lookups = {
        "game_pk": data.games.selectExpr("string(game_id)"),
        "pitcher": data.pitchers.selectExpr("string(pitcher_id)"),
    }
    text_lookups = {
        "home_team": abbreviations,
        "away_team": abbreviations,
        **{
            column: labels.filter(labels.kind == kind).select("label")
            for kind, column in LABEL_SOURCES.items()
        },
    }
    normalized_id = read_integer("column_value", "bigint").cast("string")
    join_key = F.when(F.col("column_name").isin(*id_lookups), normalized_id).otherwise(
        F.col("column_value")
    )
    orphans = find_orphaned_values(
        data.raw_pitches, {**id_lookups, **text_lookups}, join_key
    )
    return orphans.filter(~is_missing("column_value")).withColumnRenamed(
        "column_value", "orphan_value"
    )


def staging_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games and pitchers whose staged rows have conflicting values for a dimension attribute."""
    attribute_structs = ", ".join(
        f"struct('{entity}' AS entity, {id_column} AS entity_id, '{name}' AS attribute, {name} AS value)"
        for entity, (id_column, attributes) in _ENTITY_ATTRIBUTES.items()
        for name in attributes
    )
    parsed_ids = {
        id_column: read_integer(id_column, "bigint")
        for id_column, _ in _ENTITY_ATTRIBUTES.values()
    }
    return (
        Dataset(spark, data_dir)
        .raw_pitches.withColumns(parsed_ids)
        .selectExpr(f"inline(array({attribute_structs}))")
        .filter(F.isnotnull("entity_id") & ~is_missing("value"))
        .distinct()
        .groupBy("entity", "entity_id", "attribute")
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr("min(value) AS lowest_value"),
            F.expr("max(value) AS highest_value"),
        )
        .filter("value_count > 1")
    )
