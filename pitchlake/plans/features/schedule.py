"""Schedule features for teams and pitchers: rest, time zone changes, travel distance and workload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pitchlake.functions.geo import EARTH_RADIUS_MILES, haversine_distance
from pitchlake.functions.numbers import all_finite
from pitchlake.operators.numbering import number_rows
from pitchlake.operators.split_window import SplitWindow
from pitchlake.plans.baseball import SEASON, unpivot_teams, with_game_date
from pitchlake.sources.dataset import Dataset

# Sentinel value for lag-based features when there is no previous game.
NO_PREVIOUS_GAME = 999

_GAME_ORDER = ("game_date", "game_id")
_TEAM_GAME_ORDER = (*_GAME_ORDER, "side")


def rest_and_zone_changes(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute ``days_break`` and ``tz_change`` per game and team, for games with a known home team.

    Both are null for a team's first game. Games use the home team's time zone, and eastward changes are positive.
    """
    games_with_tz = games.join(
        teams.selectExpr("team_id AS home_team_id", "time_zone"), "home_team_id"
    )
    return SplitWindow.fit(
        unpivot_teams(games), ["team_id"], _TEAM_GAME_ORDER
    ).look_back(
        unpivot_teams(games_with_tz),
        1,
        lambda window_spec: {
            "days_break": _days_since_previous(window_spec),
            "tz_change": F.col("time_zone") - F.lag("time_zone").over(window_spec),
        },
    )


def rest_by_game(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Pivot :func:`rest_and_zone_changes` to one row per game, with ``home_`` and ``away_`` columns."""
    return (
        rest_and_zone_changes(games, teams)
        .groupBy("game_id")
        .agg(
            F.expr("max(days_break) FILTER (WHERE is_home) AS home_days_break"),
            F.expr("max(days_break) FILTER (WHERE NOT is_home) AS away_days_break"),
            F.expr("max(tz_change) FILTER (WHERE is_home) AS home_tz_change"),
            F.expr("max(tz_change) FILTER (WHERE NOT is_home) AS away_tz_change"),
        )
    )


def team_rest_and_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days of rest and time zones crossed since each team's previous game.

    The second game of a doubleheader has zero rest days. The window spans seasons, so only a team's very
    first game gets the sentinel 999.
    """
    data = Dataset(spark, data_dir)
    return (
        rest_and_zone_changes(data.games, data.teams)
        .select("game_id", "game_date", "team_id", "is_home", "days_break", "tz_change")
        .fillna(NO_PREVIOUS_GAME, ["days_break", "tz_change"])
    )


def days_since_home_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all games chronologically and compute the days since the home team's previous home game."""
    games = Dataset(spark, data_dir).games.select(
        "game_id", "game_date", "home_team_id"
    )
    gaps = SplitWindow.fit(games, ["home_team_id"], _GAME_ORDER).look_back(
        number_rows(games, _GAME_ORDER, "position"),
        1,
        lambda window_spec: {"days_since_home": _days_since_previous(window_spec)},
    )
    return gaps.select(*games.columns, "days_since_home", "position").fillna(
        NO_PREVIOUS_GAME, "days_since_home"
    )


def team_miles_traveled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the miles between the ballparks of each team's consecutive games, with a running total per season.

    If either ballpark has no coordinates, ``miles`` is null and counts as zero in the total.
    """
    data = Dataset(spark, data_dir)
    parks = data.teams.join(data.ballparks.filter(all_finite("lat", "long")), "abbrev")
    game_locations = data.games.join(
        parks.selectExpr("team_id AS home_team_id", "lat", "long"),
        "home_team_id",
        "left",
    )

    window = SplitWindow.fit(unpivot_teams(data.games), ["team_id"], _TEAM_GAME_ORDER)
    trips = window.look_back(
        unpivot_teams(game_locations).selectExpr(
            "team_id", *_TEAM_GAME_ORDER, "is_home", "lat", "long", SEASON
        ),
        1,
        lambda window_spec: {
            "from_lat": F.lag("lat").over(window_spec),
            "from_long": F.lag("long").over(window_spec),
        },
    ).withColumn(
        "miles",
        haversine_distance("from_lat", "from_long", "lat", "long", EARTH_RADIUS_MILES),
    )
    totals = window.totals(
        window.shared(trips),
        through={"season_miles": F.expr("nvl(miles, 0)")},
        within=["season"],
    )
    return totals.select("game_id", "team_id", "is_home", "miles", "season_miles")


def season_rest_and_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rest days within each season and each game's position in its home stand or road trip.

    A stretch is a run of consecutive home games or consecutive away games (gaps and islands).
    """
    team_games = unpivot_teams(Dataset(spark, data_dir).games).selectExpr(
        "team_id", SEASON, *_TEAM_GAME_ORDER, "is_home"
    )
    window = SplitWindow.fit(team_games, ["team_id", "season"], _TEAM_GAME_ORDER)
    flagged = window.look_back(
        team_games,
        1,
        lambda window_spec: {
            "days_break": _days_since_previous(window_spec),
            "opens_stretch": ~F.col("is_home").eqNullSafe(
                F.lag("is_home").over(window_spec)
            ),
        },
    )
    stretches = window.totals(
        window.shared(flagged), through={"stretch_no": F.expr("int(opens_stretch)")}
    )
    numbered = window.totals(
        window.shared(stretches),
        through={"stretch_game": F.lit(1)},
        overall={"stretch_length": F.lit(1)},
        within=["stretch_no"],
    )
    counters = (
        F.col(name).cast("int")
        for name in ("stretch_no", "stretch_game", "stretch_length")
    )
    return numbered.select(
        "game_id", "team_id", "is_home", "season", "days_break", *counters
    ).fillna(NO_PREVIOUS_GAME, "days_break")


def pitcher_rest_and_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outing's pitch count, days of rest and pitches thrown in the previous seven days.

    The window runs over one row per pitcher and day, so partition size is bounded by the number of days.
    """
    data = Dataset(spark, data_dir)
    pitch_counts = data.pitches.groupBy(F.expr("pitcher AS pitcher_id"), "game_id").agg(
        F.expr("count(*) AS pitch_count")
    )
    outings = with_game_date(pitch_counts, data.games)

    window_spec = Window.partitionBy("pitcher_id").orderBy(F.unix_date("game_date"))
    daily_workload = (
        outings.groupBy("pitcher_id", "game_date")
        .agg(
            F.expr("min(game_id) AS first_game_id"),
            F.expr("sum(pitch_count) AS pitches"),
        )
        .withColumns(
            {
                "days_off": _days_since_previous(window_spec),
                "prior_week": F.sum("pitches").over(window_spec.rangeBetween(-7, -1)),
            }
        )
    )
    return outings.join(daily_workload, ["pitcher_id", "game_date"]).selectExpr(
        "pitcher_id",
        "game_id",
        "game_date",
        "pitch_count",
        f"if(game_id = first_game_id, nvl(days_off, {NO_PREVIOUS_GAME}), 0) AS days_rest",
        "nvl(prior_week, 0) AS pitches_prior_week",
    )


def _days_since_previous(window_spec: WindowSpec) -> Column:
    return F.datediff("game_date", F.lag("game_date").over(window_spec))
