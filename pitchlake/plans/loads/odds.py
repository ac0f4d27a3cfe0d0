"""Load betting odds from CSV exports with differing column layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.functions.text import read_date, read_number
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.mixed_csv import read_files, select_by_header_names, unpack_files
from pitchlake.sources.scratch import scratch_path

ODDS_SUFFIX = ".csv"
# Maps odds table columns to their CSV header names.
ODDS_HEADERS = {
    "home_team_odds": "Home Team Odds",
    "away_team_odds": "Away Team Odds",
    "total_at_close": "Total at Close",
    "game_date": "Game Date",
}


def parse_odds_files(files: DataFrame, **extra_headers: str) -> DataFrame:
    """Parse the CSV files in ``files`` into one row per record. Missing or unparseable values become null.

    ``extra_headers`` maps additional columns to their header names. These columns are kept as strings.
    """
    raw_df = select_by_header_names(
        files.filter(files.file_name.endswith(ODDS_SUFFIX)),
        ODDS_HEADERS | extra_headers,
    )
    numeric_cols = {
        name: read_number(name) for name in ODDS_HEADERS if name != "game_date"
    }
    return raw_df.withColumns({**numeric_cols, "game_date": read_date("game_date")})


def odds_table(
    spark: SparkSession, data_dir: str, *, odds_dir: str | None = None
) -> DataFrame:
    """Combine the money lines, closing total and game date from all odds files into one table.

    If ``odds_dir`` is not set, the files are first extracted from the ``odds_files`` archive table. Records are
    not deduplicated: the files have no game key, so duplicates are indistinguishable from separate games.
    """
    if odds_dir is None:
        odds_dir = scratch_path(spark, "odds")
        unpack_files(Dataset(spark, data_dir).odds_files, odds_dir)
    return parse_odds_files(read_files(spark, odds_dir, f"*{ODDS_SUFFIX}"))
