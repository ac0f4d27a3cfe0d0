"""Tests for warehouse loads across multiple runs: idempotency, failure recovery, incremental batches and reporting."""

from __future__ import annotations

from math import nan

import pytest

from pitchlake import schemas
from pitchlake.plans.analysis.totals import season_game_counts
from pitchlake.plans.audits.stored import warehouse_constraint_audit
from pitchlake.plans.features.game_table import game_feature_table
from pitchlake.plans.features.sequences import pitcher_pitch_order
from pitchlake.plans.features.weather import game_weather
from pitchlake.plans.loads import (
    batters,
    dimensions,
    fact,
    players,
    refresh,
    repairs,
    stadiums,
)
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.warehouse import Warehouse
from tests.tables import (
    append_rows,
    game,
    pitch,
    records,
    make_staged_pitch,
    collect_sorted_tuples,
    write_tables,
)

TEAMS = records(schemas.TEAMS, (1, "OWL", 3), (2, "ELK", 0))
# Synthetic row with a non-numeric zone.
MALFORMED_ROW = make_staged_pitch(3, 1, 2, away_team="YAK", zone="high")


@pytest.fixture
def small_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "input",
        teams=TEAMS,
        games=[game(1, "2020-08-01"), game(2, "2020-08-02")],
        pitchers=records(schemas.PITCHERS, (10, "Quill, Ada", 0)),
        code_labels=records(
            schemas.CODE_LABELS, (5, "game_type", "R"), (6, "pitch_type", "FF")
        ),
        pitches=[pitch(1, 1, 1, game_type_id=5, pitch_type_id=6, spin_axis=nan)],
        raw_pitches=[
            make_staged_pitch(3, 1, 1, batter="21", away_team="YAK"),
            MALFORMED_ROW,
        ],
    )


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (dimensions.label_dimensions_load, "code_labels"),
        (dimensions.pitcher_dimension_load, "pitchers"),
        (dimensions.team_dimension_load, "teams"),
        (dimensions.game_dimension_load, "games"),
        (players.player_dimension_load, "players"),
        (stadiums.stadium_dimension_load, "stadiums"),
        (stadiums.stadium_season_load, "stadium_seasons"),
        (stadiums.stadium_surrogate_keys, "stadium_keys"),
    ],
)
def test_dimension_load_is_idempotent(spark, awkward_dir, root, job, table):
    job(spark, awkward_dir, warehouse_dir=root)
    first_run_rows = collect_sorted_tuples(Warehouse(spark, root).read(table))
    job(spark, awkward_dir, warehouse_dir=root)
    assert collect_sorted_tuples(Warehouse(spark, root).read(table)) == first_run_rows


def test_fact_load_quarantines_full_rows_and_is_idempotent(spark, small_dir, root):
    assert collect_sorted_tuples(
        fact.pitch_fact_load(spark, small_dir, warehouse_dir=root), *schemas.PITCH_KEY
    ) == [(3, 1, 1)]
    (rejected_row,) = Warehouse(spark, root).read(fact.QUARANTINE).collect()
    assert rejected_row.asDict() == {
        **MALFORMED_ROW,
        "reason": "unreadable",
        "copies": 1,
    }

    assert fact.pitch_fact_load(spark, small_dir, warehouse_dir=root).isEmpty()
    assert Warehouse(spark, root).read("pitches").count() == 2


def test_failed_refresh_does_not_publish_and_resumes_after_completed_stages(
    spark, small_dir, root, monkeypatch
):
    def fail(*_):
        raise RuntimeError("lost the cluster")

    dataset = Dataset(spark, small_dir)
    with monkeypatch.context() as patcher, pytest.raises(
        RuntimeError, match="lost the cluster"
    ):
        patcher.setattr(refresh, "load_pitches", fail)
        refresh.refresh(dataset, root)
    assert Warehouse(spark, root).version == 0

    monkeypatch.setattr(refresh, "load_labels", fail)
    refresh.refresh(dataset, root)
    warehouse = Warehouse(spark, root)
    assert repairs.is_repaired(warehouse.read("pitches"))
    assert collect_sorted_tuples(
        warehouse.read("pitches"), "game_id", "batter_id", "spin_axis"
    ) == [(1, 20, None), (3, 21, None)]
    assert collect_sorted_tuples(
        warehouse.read("games"), "game_id", "away_team_id", "game_type_id", "is_valid"
    ) == [
        (1, 2, 5, True),
        (2, 2, None, False),
        (3, 3, 5, True),
    ]


def test_incremental_refresh_appends_without_rewriting_fact_table(
    spark, small_dir, root
):
    def refresh_and_count_added_rows() -> dict[str, int]:
        report_df = refresh.warehouse_refresh(spark, small_dir, warehouse_dir=root)
        return dict(
            collect_sorted_tuples(
                report_df.filter("rows_added != 0"), "table_name", "rows_added"
            )
        )

    assert refresh_and_count_added_rows() == {
        "batter": 1,
        "game": 1,
        "pitch": 1,
        "play_description": 1,
        "team": 1,
    }
    initial_dirs = Warehouse(spark, root).folders("pitches")

    # Rows that arrive before an interrupted refresh resumes must not be loaded against the stale draft.
    refresh.refresh(Dataset(spark, small_dir), root, stop_after="dimensions")
    late_rows = [
        make_staged_pitch(1, 1, 2, pitch_type="NaN", game_type="S"),
        make_staged_pitch(4, 1, 1, game_type="S"),
    ]
    append_rows(small_dir, schemas.RAW_PITCHES, late_rows)
    assert refresh_and_count_added_rows() == {"game": 1, "game_type": 1, "pitch": 2}

    warehouse = Warehouse(spark, root)
    assert warehouse.folders("pitches")[:1] == initial_dirs
    games = collect_sorted_tuples(
        warehouse.read("games"), "game_id", "game_type_id", "is_valid"
    )
    assert games == [(1, 5, False), (2, None, False), (3, 5, True), (4, 8, True)]
    assert refresh_and_count_added_rows() == {}


def test_jobs_read_warehouse_located_in_data_dir(spark, small_dir):
    refresh.refresh(Dataset(spark, small_dir), small_dir)
    assert collect_sorted_tuples(
        pitcher_pitch_order(spark, small_dir), "pitcher_id", "game_id"
    ) == [(10, 1), (10, 3)]
    assert collect_sorted_tuples(
        season_game_counts(spark, small_dir), "season", "game_count"
    ) == [(2020, 1), (2021, 1)]


def test_refresh_from_load_run_excludes_earlier_runs(spark, tmp_path, root):
    data_dir = write_tables(tmp_path / "input")
    append_rows(
        data_dir,
        schemas.LOADED_PITCHES,
        [make_staged_pitch(run, 1, 1, load_run=run) for run in (1, 2, 3)],
    )
    refresh.refresh(Dataset(spark, data_dir), root, from_load_run=2)
    assert collect_sorted_tuples(Warehouse(spark, root).read("pitches"), "game_id") == [
        (2,),
        (3,),
    ]


def test_repair_row_count_mismatch_preserves_previous_version(
    spark, small_dir, root, monkeypatch
):
    repairs.flag_valid_games(spark, small_dir, warehouse_dir=root)
    monkeypatch.setattr(repairs, "repaired", lambda pitches: pitches.limit(0))
    with pytest.raises(ValueError, match="turned 1 pitches into 0"):
        repairs.pitch_fact_repair(spark, small_dir, warehouse_dir=root)
    assert collect_sorted_tuples(
        Warehouse(spark, root).read("pitches"), "pitcher", "game_type_id"
    ) == [(10, 5)]


def test_repair_is_idempotent_and_game_type_backfill_must_run_first(
    spark, small_dir, root
):
    first_run_rows = collect_sorted_tuples(
        repairs.pitch_fact_repair(spark, small_dir, warehouse_dir=root)
    )
    assert (
        collect_sorted_tuples(
            repairs.pitch_fact_repair(spark, small_dir, warehouse_dir=root)
        )
        == first_run_rows
    )
    with pytest.raises(ValueError, match="before its game types were moved"):
        repairs.game_type_backfill(spark, small_dir, warehouse_dir=root)


def test_job_raises_when_required_column_was_dropped(spark, small_dir):
    repairs.pitch_fact_repair(spark, small_dir, warehouse_dir=small_dir)
    with pytest.raises(ValueError, match="before its game types were moved"):
        season_game_counts(spark, small_dir)


def test_standalone_loads_keep_games_consistent_in_repaired_warehouse(
    spark, small_dir, root
):
    refresh.refresh(Dataset(spark, small_dir), root)
    late_rows = [
        make_staged_pitch(1, 1, 2, pitch_type="NaN", game_type="S"),
        make_staged_pitch(4, 1, 1, game_type="S"),
    ]
    append_rows(small_dir, schemas.RAW_PITCHES, late_rows)

    games_df = dimensions.game_dimension_load(spark, small_dir, warehouse_dir=root)
    assert games_df.columns == [*schemas.GAMES.columns, "is_new"]
    fact.pitch_fact_load(spark, small_dir, warehouse_dir=root)
    stored_games = collect_sorted_tuples(
        Warehouse(spark, root).read("games"), "game_id", "game_type_id", "is_valid"
    )
    assert stored_games == [(1, 5, False), (2, None, False), (3, 5, True), (4, 8, True)]
    assert (
        Warehouse(spark, root)
        .read(fact.QUARANTINE)
        .filter("reason = 'unreadable'")
        .count()
        == 1
    )
    assert repairs.flag_valid_games(spark, small_dir, warehouse_dir=root).columns[
        4:
    ] == ["is_valid"]
    assert repairs.game_type_backfill(spark, small_dir, warehouse_dir=root).columns[
        4:
    ] == ["game_type_id", "game_type"]


def test_incremental_refresh_is_idempotent_and_quarantines_each_rejected_row_once(
    spark, small_dir, root
):
    corrected_row = make_staged_pitch(3, 1, 2, pitch_type="NaN")
    conflicting_rows = [make_staged_pitch(4, 1, 1, zone=z) for z in "12"]
    append_rows(
        small_dir,
        schemas.NEXT_RAW_PITCHES,
        [corrected_row, *conflicting_rows, make_staged_pitch(2, 1, 1, game_type="S")],
    )
    report_columns = (
        "game_id",
        "game_type_id",
        "was_valid",
        "is_valid",
        "pitch_count",
        "pitches_added",
        "label_id_sum",
    )

    assert collect_sorted_tuples(
        refresh.warehouse_incremental_refresh(spark, small_dir, warehouse_dir=root),
        *report_columns,
    ) == [
        (1, 5, True, True, 1, 0, 6),
        (2, 8, False, True, 1, 1, 13),
        (3, 5, True, False, 2, 1, 20),
        (4, None, None, False, 0, 0, 0),
    ]
    rerun_df = refresh.warehouse_incremental_refresh(
        spark, small_dir, warehouse_dir=root
    )
    assert rerun_df.filter("pitches_added > 0 OR was_valid != is_valid").isEmpty()
    rejected_rows = collect_sorted_tuples(
        Warehouse(spark, root).read(fact.QUARANTINE), "game_pk", "reason"
    )
    assert rejected_rows == [("3", "unreadable"), ("4", "conflict"), ("4", "conflict")]


def test_audit_detects_orphaned_batter_and_game_type_keys_in_repaired_warehouse(
    spark, small_dir
):
    warehouse = Dataset(spark, small_dir).open_warehouse(
        small_dir, schemas.GAMES, schemas.PITCHES
    )
    warehouse.start_empty(schemas.BATTERS).replace(
        "games", warehouse.read("games").selectExpr("*", "99L game_type_id")
    )
    repairs.repair_fact(warehouse)
    warehouse.publish()

    audit_df = warehouse_constraint_audit(spark, small_dir).filter(
        "passed IS NOT TRUE OR column_name = 'game_type_id'"
    )
    assert collect_sorted_tuples(
        audit_df, "table_name", "column_name", "row_count"
    ) == [
        ("games", "game_type_id", 2),
        ("pitches", "batter_id", 1),
    ]


def test_name_list_reload_stages_once_and_publishes_one_version_per_list(
    spark, tmp_path, root
):
    names = records(
        schemas.PLAYER_NAMES, (1, "a", 10), (2, "b", 9), (3, "c", -1), (4, "d", 10)
    )
    result_df = batters.name_list_reload(
        spark, write_tables(tmp_path / "input", player_names=names), warehouse_dir=root
    )
    assert collect_sorted_tuples(result_df) == [(1, "a"), (4, "d")]
    assert Warehouse(spark, root).version == 3
    assert len(list((tmp_path / "warehouse" / "data" / "name_staging").iterdir())) == 1


def test_invalid_documents_are_quarantined_with_raw_body(spark, tmp_path, root):
    # Both documents are synthetic.
    valid_json = '{"gameData": {"venue": {"id": 7}}}'
    truncated_json = '{"gameData": {"venue": {"id": 8}'
    docs = records(schemas.GAME_DOCS, (1, valid_json), (2, truncated_json))
    data_dir = write_tables(
        tmp_path, games=[game(1, "2020-08-01"), game(2, "2020-08-02")], game_docs=docs
    )
    assert collect_sorted_tuples(
        stadiums.stadium_dimension_load(spark, data_dir, warehouse_dir=root),
        "stadium_id",
    ) == [(7,)]
    assert collect_sorted_tuples(Warehouse(spark, root).read("invalid_documents")) == [
        (2, truncated_json)
    ]


def test_unnamed_batters_are_reported(spark, awkward_dir, root, caplog):
    batters.batter_dimension_load(spark, awkward_dir, warehouse_dir=root)
    assert Warehouse(spark, root).notes["unnamed_batters"] == 3
    assert "3 batters have no name" in caplog.text


def test_weather_reports_unmatched_ballparks_and_teams_without_a_station(
    spark, awkward_dir, caplog
):
    game_weather(spark, awkward_dir)
    assert "only in ballparks, such as 'yak'" in caplog.text
    assert "only in teams, such as 'YAK'" in caplog.text
    assert "3 teams have no weather station" in caplog.text


def test_feature_table_rerun_overwrites_only_affected_season_partitions(
    spark, tmp_path
):
    table_dir = str(tmp_path / "features")
    first_input_dir = write_tables(
        tmp_path / "first",
        teams=TEAMS,
        games=[game(1, "2020-08-01"), game(2, "2021-08-01")],
    )
    second_input_dir = write_tables(
        tmp_path / "second", teams=TEAMS, games=[game(3, "2021-08-02")]
    )
    game_feature_table(spark, first_input_dir, table_dir=table_dir)
    assert collect_sorted_tuples(
        game_feature_table(spark, second_input_dir, table_dir=table_dir),
        "game_id",
        "season",
    ) == [(1, 2020), (3, 2021)]
