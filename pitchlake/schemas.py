"""Schemas, keys and category codes for every table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TableSpec:
    """A table's schema (an ordered mapping of column name to SQL type) and constraints.

    ``foreign_keys`` maps a column to the table whose single-column primary key it references.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    foreign_keys: Mapping[str, TableSpec] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def not_null(self) -> tuple[str, ...]:
        """All non-nullable columns, including keys."""
        return self.key + self.natural_key + self.required

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"cast(`{name}` AS {sql_type}) `{name}`"
                for name, sql_type in self.columns.items()
            )
        )

    def only(self, names: Sequence[str]) -> TableSpec:
        """Return a copy with ``columns``, ``required`` and ``foreign_keys`` restricted to the named columns."""
        return replace(
            self,
            columns={
                name: sql_type
                for name, sql_type in self.columns.items()
                if name in names
            },
            required=tuple(name for name in self.required if name in names),
            foreign_keys={
                name: parent
                for name, parent in self.foreign_keys.items()
                if name in names
            },
        )


def columns(ddl: str) -> dict[str, str]:
    """Parse column names and types from a DDL string such as ``game_id bigint, game_date date``."""
    return dict(column.split() for column in ddl.split(","))


CODE_LABELS = TableSpec(
    "code_labels",
    columns("label_id bigint, kind string, label string"),
    key=("label_id",),
    natural_key=("kind", "label"),
)

# time_zone is the offset in hours from Pacific time: 0 Pacific, 1 Mountain, 2 Central, 3 Eastern.
TEAMS = TableSpec(
    "teams",
    columns("team_id bigint, abbrev string, time_zone int"),
    key=("team_id",),
    natural_key=("abbrev",),
    required=("time_zone",),
)

PITCHERS = TableSpec(
    "pitchers",
    columns("pitcher_id bigint, name string, throws int"),
    key=("pitcher_id",),
)

BATTERS = TableSpec(
    "batters",
    columns("batter_id bigint, batter_name string, source_list int"),
    key=("batter_id",),
)

GAMES = TableSpec(
    "games",
    columns("game_id bigint, game_date date, home_team_id bigint, away_team_id bigint"),
    key=("game_id",),
    required=("game_date", "home_team_id", "away_team_id"),
    foreign_keys={"home_team_id": TEAMS, "away_team_id": TEAMS},
)

# Games with two columns derived from their pitches. A stored table may have both columns, one or neither.
CLASSIFIED_GAMES = replace(
    GAMES,
    columns={**GAMES.columns, "game_type_id": "bigint", "is_valid": "boolean"},
    required=(*GAMES.required, "is_valid"),
    foreign_keys={**GAMES.foreign_keys, "game_type_id": CODE_LABELS},
)

AT_BAT_KEY = ("game_id", "at_bat_number")
PITCH_KEY = (*AT_BAT_KEY, "pitch_number")

# The source staging column for each label kind. The fact table stores the label's id as <kind>_id.
LABEL_SOURCES = {
    "game_type": "game_type",
    "pitch_type": "pitch_type",
    "play_event": "events",
    "play_description": "description",
}

PITCHES = TableSpec(
    "pitches",
    columns("""
        game_id bigint, at_bat_number int, pitch_number int, game_type_id bigint,
        pitcher bigint, batter bigint, inning_topbot int, outs_when_up int,
        home_score int, away_score int, inning int, balls int, strikes int,
        on_1b bigint, on_2b bigint, on_3b bigint, if_fielding_alignment int, of_fielding_alignment int,
        fielder_2_1 bigint, fielder_3 bigint, fielder_4 bigint, fielder_5 bigint,
        fielder_6 bigint, fielder_7 bigint, fielder_8 bigint, fielder_9 bigint,
        stand int, pitch_type_id bigint, release_speed double, release_pos_x double, release_pos_y double,
        spin_dir double, zone int, pfx_x double, pfx_z double, plate_x double, plate_z double,
        hc_x double, hc_y double, vx0 double, vy0 double, vz0 double, ax double, ay double, az double,
        sz_top double, sz_bot double, pitch_outcome_type int,
        release_spin_rate double, release_extension double, spin_axis double,
        play_event_id bigint, play_description_id bigint, hit_location int, bb_type int,
        hit_distance_sc double, launch_speed double, launch_angle double, effective_speed double,
        estimated_ba_using_speedangle double, estimated_woba_using_speedangle double,
        woba_value double, woba_denom double, babip_value double, iso_value double,
        launch_speed_angle double, delta_home_win_exp double, delta_run_exp double,
        post_home_score double, post_away_score int
        """),
    key=PITCH_KEY,
    required=(
        "pitcher",
        "batter",
        "inning_topbot",
        "outs_when_up",
        "home_score",
        "away_score",
        "inning",
        "balls",
        "strikes",
    ),
    foreign_keys={
        "game_id": GAMES,
        "pitcher": PITCHERS,
        "batter": BATTERS,
        **{f"{kind}_id": CODE_LABELS for kind in LABEL_SOURCES},
    },
)

WAREHOUSE_TABLES = (CODE_LABELS, TEAMS, PITCHERS, GAMES, PITCHES)

# The repair renames the fact table's player columns to match their dimension keys. It drops a column that
# the feed never populates and the game type, which is a game-level attribute.
RENAMED_BY_REPAIR = {"pitcher": "pitcher_id", "batter": "batter_id"}
DROPPED_BY_REPAIR = ("spin_dir", "game_type_id")


def _to_repaired_columns(by_column: Mapping[str, Any]) -> dict[str, Any]:
    retained_columns = (name for name in by_column if name not in DROPPED_BY_REPAIR)
    return {
        RENAMED_BY_REPAIR.get(name, name): by_column[name] for name in retained_columns
    }


REPAIRED_PITCHES = TableSpec(
    PITCHES.name,
    _to_repaired_columns(PITCHES.columns),
    key=PITCH_KEY,
    required=tuple(RENAMED_BY_REPAIR.get(name, name) for name in PITCHES.required),
    foreign_keys=_to_repaired_columns(PITCHES.foreign_keys),
)

# Maps the feed's category labels to the codes stored in the fact table. Popups share the line drive
# code for consistency with historical data.
CATEGORY_CODES = {
    "inning_topbot": {"Top": 1, "Bot": 0},
    "stand": {"R": 0, "L": 1},
    "pitch_outcome_type": {"B": 0, "S": 1, "X": 2},
    "bb_type": {"fly_ball": 0, "ground_ball": 1, "line_drive": 2, "popup": 2},
    "if_fielding_alignment": {
        "Standard": 0,
        "Strategic": 1,
        "Infield shade": 2,
        "Infield shift": 3,
    },
    "of_fielding_alignment": {
        "Standard": 0,
        "Strategic": 1,
        "4th outfielder": 2,
        "Extreme outfield shift": 3,
    },
}

# The source staging column for each fact column.
STAGING_COLUMN_NAMES = {
    **{name: name for name in PITCHES.columns},
    "game_id": "game_pk",
    "pitch_outcome_type": "type",
    **{f"{kind}_id": source for kind, source in LABEL_SOURCES.items()},
}

_DIMENSION_FIELDS = ("player_name", "p_throws", "game_date", "home_team", "away_team")
_UNFILLED_FIELDS = (
    "umpire",
    "spin_rate_deprecated",
    "break_angle_deprecated",
    "break_length_deprecated",
    "tfs_deprecated",
    "tfs_zulu_deprecated",
)

RAW_PITCHES = TableSpec(
    "raw_pitches",
    dict.fromkeys(
        (*STAGING_COLUMN_NAMES.values(), *_DIMENSION_FIELDS, *_UNFILLED_FIELDS),
        "string",
    ),
)

NEXT_RAW_PITCHES = replace(RAW_PITCHES, name="raw_pitches_next")

# The staging table as written by the folder loader: load_run identifies the run that appended each row.
LOADED_PITCHES = TableSpec(RAW_PITCHES.name, {**RAW_PITCHES.columns, "load_run": "int"})

PLAYER_NAMES = TableSpec(
    "player_names", columns("player_id bigint, player_name string, list_no int")
)

NAME_STAGING = TableSpec(
    "name_staging", columns("player_id bigint, player_name string")
)

GAME_DOCS = TableSpec(
    "game_docs", columns("game_id bigint, body string"), key=("game_id",)
)

LOADED_DOCS = replace(GAME_DOCS, columns={**GAME_DOCS.columns, "load_run": "int"})

BALLPARKS = TableSpec(
    "ballparks",
    columns("abbrev string, venue string, team string, lat double, long double"),
    key=("abbrev",),
)

STATIONS = TableSpec(
    "stations",
    columns(
        "station_id string, lat double, long double, hourly_start timestamp_ntz, hourly_end timestamp_ntz"
    ),
    key=("station_id",),
)

# Temperature, dew point, humidity, precipitation, snow depth, wind direction, wind speed, peak gust,
# pressure, sunshine and condition code.
WEATHER_MEASURES = (
    "temp",
    "dwpt",
    "rhum",
    "prcp",
    "snow",
    "wdir",
    "wspd",
    "wpgt",
    "pres",
    "tsun",
    "coco",
)

OBSERVATIONS = TableSpec(
    "observations",
    {
        "station_id": "string",
        "obs_time": "timestamp_ntz",
        **dict.fromkeys(WEATHER_MEASURES, "double"),
    },
    key=("station_id", "obs_time"),
)

ODDS_FILES = TableSpec(
    "odds_files", columns("file_name string, content string"), key=("file_name",)
)

PLAYERS = TableSpec(
    "players",
    columns("""
        player_id bigint, name string, birthdate date, height int, weight int, birth_country string,
        birth_city string, position int, debut date, last_played date, active boolean,
        bats int, throws int, sz_top double, sz_bot double
        """),
    key=("player_id",),
)

STADIUMS = TableSpec(
    "stadiums",
    columns("""
        stadium_id bigint, name string, address string, city string, state string, state_abbrev string,
        postal_code string, country string, latitude double, longitude double, azimuth double,
        elevation double, tz_offset int, tz string, active boolean
        """),
    key=("stadium_id",),
)

STADIUM_SEASONS = TableSpec(
    "stadium_seasons",
    columns("""
        stadium_id bigint, season_year int, capacity int, turf_type string, roof_type string,
        dist_to_l int, dist_to_lc int, dist_to_c int, dist_to_rc int, dist_to_r int
        """),
    key=("stadium_id", "season_year"),
)

STADIUM_KEYS = TableSpec(
    "stadium_keys",
    columns("stadium_key bigint, venue_id bigint, first_load int"),
    key=("stadium_key",),
    natural_key=("venue_id",),
)

KEYED_STADIUM_SEASONS = TableSpec(
    "keyed_stadium_seasons",
    columns("stadium_key bigint, season_year int"),
    key=("stadium_key", "season_year"),
    foreign_keys={"stadium_key": STADIUM_KEYS},
)
