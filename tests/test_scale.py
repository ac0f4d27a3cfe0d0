"""Test the query plan properties that jobs need to scale on a cluster."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from pitchlake.operators.pairwise import pair_grid
from pitchlake.plans.analysis.lookups import (
    at_bat_pitches,
    pitch_situation_lookup,
    pitcher_series,
    team_home_games,
)
from pitchlake.plans.analysis.totals import outcome_frequencies
from pitchlake.plans.audits.stored import unnamed_player_pitches
from pitchlake.plans.baseball import final_scores
from pitchlake.plans.features.schedule import team_rest_and_travel
from pitchlake.plans.features.stations import (
    nearest_stations,
    station_observation_extract,
)
from pitchlake.plans.features.weather import morning_weather
from pitchlake.plans.loads.fact import labels_for_lookup
from pitchlake.plans.loads.odds import odds_table
from pitchlake.plans.loads.screening import validate_staged_rows, with_rejection_reasons
from pitchlake.plans.loads.stadiums import extract_stadium_seasons
from pitchlake.plans.loads.staged import as_fact_rows, cast_staged_columns
from pitchlake.schemas import PITCHES
from pitchlake.sources import documents
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.scratch import materialize, shared_root, workspace
from tests.tables import append_rows, pitch, make_staged_pitch, write_tables


@pytest.fixture
def data(spark, sample_dir) -> Dataset:
    return Dataset(spark, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def no_broadcasts(settings) -> None:
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
        }
    )


def _count_shuffles(plan: str, column: str) -> int:
    return len(
        re.findall(rf"^\(\d+\) Exchange\nInput .*\b{column}#", plan, re.MULTILINE)
    )


def _count_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    assert "EqualTo(inning,9)" in plan_of(pitch_situation_lookup(spark, sample_dir))
    assert "GreaterThanOrEqual(obs_time," in plan_of(
        station_observation_extract(spark, sample_dir)
    )
    assert "ReadSchema: struct<play_event_id:bigint>" in plan_of(
        outcome_frequencies(spark, sample_dir)
    )


def test_lookups_push_down_key_filters(spark, sample_dir, plan_of):
    assert "EqualTo(pitcher,7)" in plan_of(pitcher_series(spark, sample_dir, pitcher=7))
    assert "EqualTo(at_bat_number,2)" in plan_of(
        at_bat_pitches(spark, sample_dir, game_id=1, at_bat_number=2)
    )
    assert "EqualTo(home_team_id,3)" in plan_of(
        team_home_games(spark, sample_dir, home_team_id=3)
    )


def test_fact_load_shuffles_staged_rows_once(data, no_broadcasts, plan_of):
    valid_df = cast_staged_columns(
        with_rejection_reasons(data.raw_pitches, data.pitches).filter("reason IS NULL")
    )
    plan = plan_of(as_fact_rows(valid_df, labels_for_lookup(data.code_labels)))
    assert (_count_shuffles(plan, "cells"), _count_shuffles(plan, "plate_x")) == (1, 0)


def test_load_scans_only_affected_games_in_fact_table(spark, tmp_path):
    data = Dataset(
        spark,
        write_tables(
            tmp_path,
            raw_pitches=[
                make_staged_pitch(game_id, 2, 1) for game_id in (10_000, 90_000)
            ],
        ),
    )
    for game_id in range(10_000, 100_000, 10_000):
        append_rows(
            tmp_path,
            PITCHES,
            [pitch(game_id, 1, pitch_number) for pitch_number in range(50)],
        )
    affected_df = data.pitches.filter(
        validate_staged_rows(data.raw_pitches, data.pitches).touched_games
    )
    affected_df.collect()
    scan = affected_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 100


def test_joining_ratings_does_not_reshuffle_pairs(spark, no_broadcasts, plan_of):
    pairs_df = spark.range(100).selectExpr("id % 7 AS a", "id AS b", "id AS plays")
    state_df = spark.range(100).selectExpr(
        "id", "id / 2 AS rating", "id / 3 AS direction", "array(id) AS cells"
    )
    with pair_grid(pairs_df) as grid:
        cache_build_shuffles = _count_shuffles(plan_of(grid.pairs.limit(1)), "plays")
        assert (
            _count_shuffles(plan_of(grid.with_ratings(state_df)), "plays")
            == cache_build_shuffles
        )


def test_morning_weather_applies_semi_join_before_aggregation(data):
    plan = morning_weather(data)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan.partition("min_by")[2]


def test_rest_and_travel_uses_one_shuffle_and_one_window(spark, sample_dir, plan_of):
    plan = plan_of(team_rest_and_travel(spark, sample_dir))
    assert (_count_operators(plan, "Exchange"), _count_operators(plan, "Window")) == (
        1,
        1,
    )


def test_pitch_casting_and_odds_parsing_avoid_shuffles_and_python_udfs(
    spark, data, plan_of
):
    for df in (
        as_fact_rows(cast_staged_columns(data.raw_pitches), data.code_labels),
        odds_table(spark, data.folder),
    ):
        plan = plan_of(df)
        assert _count_operators(plan, "Exchange") == 0 and "Python" not in plan


def test_final_scores_avoids_sorting(data, plan_of):
    assert "Sort" not in plan_of(final_scores(data.pitches))


def test_json_is_parsed_once_when_filtering_multiple_fields(data, plan_of):
    plan = plan_of(
        extract_stadium_seasons(documents.game_data(data.game_docs, documents.VENUE))
    )
    assert plan.count("from_json(StructField(_document") == 1


def test_nearest_stations_uses_only_equi_joins(spark, sample_dir, plan_of):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(nearest_stations(spark, sample_dir))
    )


def test_join_with_aggregate_splits_skewed_player_partition(
    spark, settings, tmp_path, plan_of
):
    pitches = [
        pitch(i * 7919, 1, 1, batter=i % 2 * i, pitch_type_id=1) for i in range(20_000)
    ]
    names = [
        {"player_id": player_id, "player_name": "Ada Quill", "list_no": 1}
        for player_id in range(1, 20_000)
    ]
    settings(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    write_tables(tmp_path, pitches=pitches[:10_000], player_names=names)
    unnamed_df = unnamed_player_pitches(
        spark, write_tables(tmp_path, pitches=pitches[10_000:])
    )
    assert len(unnamed_df.collect()) == 10_000
    assert "skew=true" in plan_of(unnamed_df)


def test_materialize_writes_to_shared_directory(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert shared_root(spark).removeprefix("file:") in path


def test_workspace_deletes_tables_on_exit(spark):
    with workspace(spark) as scratch:
        (uri,) = scratch.store(spark.range(1, numPartitions=1)).inputFiles()
        assert Path(uri.removeprefix("file:")).exists()
    assert not Path(uri.removeprefix("file:")).exists()


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))
