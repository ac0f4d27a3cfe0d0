"""Helpers for building small input tables. All players, teams and locations in the tests are fictional."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pitchlake import schemas
from pitchlake.schemas import PITCHES, RAW_PITCHES, TableSpec

INPUT_TABLES = (
    *schemas.WAREHOUSE_TABLES,
    RAW_PITCHES,
    schemas.NEXT_RAW_PITCHES,
    schemas.PLAYER_NAMES,
    schemas.GAME_DOCS,
    schemas.BALLPARKS,
    schemas.STATIONS,
    schemas.OBSERVATIONS,
    schemas.ODDS_FILES,
)
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Append a Parquet file to every input table under ``data_dir``. Tables not in ``rows`` get a file with no rows."""
    assert rows.keys() <= {spec.name for spec in INPUT_TABLES}
    for spec in INPUT_TABLES:
        append_rows(data_dir, spec, rows.get(spec.name, []))
    return str(data_dir)


def append_rows(data_dir: Path, spec: TableSpec, rows: list[dict]) -> None:
    """Append rows to a table as a single Parquet file. Missing columns default to null."""
    table_dir = Path(data_dir, f"{spec.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def records(spec: TableSpec, *rows: tuple) -> list[dict]:
    """Convert tuples in the table's column order to dicts keyed by column name."""
    return [dict(zip(spec.columns, row)) for row in rows]


def game(game_id: int, game_date: str, home: int = 1, away: int = 2) -> dict:
    return {
        "game_id": game_id,
        "game_date": date.fromisoformat(game_date),
        "home_team_id": home,
        "away_team_id": away,
    }


def pitch(game_id: int, at_bat_number: int, pitch_number: int, **overrides) -> dict:
    """Build a pitch fact row with defaults for the required columns."""
    key = {
        "game_id": game_id,
        "at_bat_number": at_bat_number,
        "pitch_number": pitch_number,
    }
    return {
        **dict.fromkeys(PITCHES.required, 0),
        "pitcher": 10,
        "batter": 20,
        "inning": 1,
        **key,
        **overrides,
    }


def make_staged_pitch(game_id: int, at_bat: int, number: int, **overrides) -> dict:
    """Build a staged pitch row from valid defaults, then apply ``overrides``, which may make it invalid."""
    defaults = {
        "game_pk": str(game_id),
        "at_bat_number": str(at_bat),
        "pitch_number": str(number),
        "pitcher": "10",
        "batter": "20",
        "inning_topbot": "Top",
        "game_date": "2021-04-01",
        "home_team": "OWL",
        "away_team": "ELK",
        "game_type": "R",
        "pitch_type": "FF",
        "description": "ball",
        "release_speed": "93.4",
        "zone": "12.0",
        "player_name": "Quill, Ada",
        "p_throws": "R",
    }
    return {
        **dict.fromkeys(RAW_PITCHES.columns, "NaN"),
        **dict.fromkeys(PITCHES.required, "0"),
        **defaults,
        **overrides,
    }


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
