"""Data quality audits for the auxiliary feeds: the ballpark list, game documents and odds files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators.constraints import find_unmatched_keys
from pitchlake.plans.loads.odds import ODDS_HEADERS, ODDS_SUFFIX
from pitchlake.sources import documents
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.mixed_csv import with_records

log = logging.getLogger(__name__)

_DOCUMENT_STATUS = """
    CASE
        WHEN NOT is_json THEN 'invalid_json'
        WHEN game_data IS NULL THEN 'no_game_data'
        WHEN game_data.venue.id IS NULL THEN 'no_venue'
        WHEN game_data.venue.season IS NULL THEN 'no_season'
        WHEN size(game_data.players) > 0 THEN 'ok'
        ELSE 'no_players'
    END
"""


def report_ballpark_mismatch(data: Dataset) -> None:
    """Log a warning for each table (teams or ballparks) that has abbreviations missing from the other."""
    for table, count, example in (
        _unmatched_abbreviations(data)
        .groupBy("found_in")
        .agg(F.count("*"), F.min("abbrev"))
        .collect()
    ):
        log.warning(
            "%d abbreviations are only in %s, such as %r", count, table, example
        )


def team_ballpark_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abbreviations found only in the team table or only in the manually maintained ballpark list.

    An empty result means the audit passed.
    """
    return _unmatched_abbreviations(Dataset(spark, data_dir))


def game_document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation failure for each game's document, or ``ok``, to identify which to refetch."""
    data = Dataset(spark, data_dir)
    parsed = documents.parse_rosters(data.game_docs, "id string", documents.VENUE)
    findings = parsed.selectExpr(
        "game_id", f"if(body IS NOT NULL, {_DOCUMENT_STATUS}, NULL) AS finding"
    )
    return (
        data.games.selectExpr("game_id", "true AS is_stored")
        .join(findings, "game_id", "full")
        .selectExpr(
            "game_id",
            "if(is_stored, nvl(finding, 'no_document'), 'unknown_game') AS status",
        )
    )


def odds_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each odds file can be loaded, its missing required columns and its record count."""
    is_csv = F.col("file_name").endswith(ODDS_SUFFIX)
    missing_cols = F.array_join(
        F.array_except(F.lit(list(ODDS_HEADERS.values())), "header"), "|"
    )
    files = with_records(Dataset(spark, data_dir).odds_files).withColumn(
        "lacking", missing_cols
    )
    status = (
        F.when(~is_csv, "ignored")
        .when(F.isnull("header"), "empty")
        .when(F.col("lacking") != "", "missing_columns")
        .otherwise("ok")
    )
    return files.withColumn("status", status).selectExpr(
        "file_name",
        "status",
        "if(status = 'missing_columns', lacking, NULL) AS missing_columns",
        "if(status = 'ignored', 0L, size(records)) AS record_count",
    )


def _unmatched_abbreviations(data: Dataset) -> DataFrame:
    return find_unmatched_keys(
        {"teams": data.teams, "ballparks": data.ballparks}, ["abbrev"]
    )
