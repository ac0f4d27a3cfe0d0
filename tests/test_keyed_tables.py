"""Tests for inserts, updates and constraints on keyed tables, and for publishing warehouse versions."""

from __future__ import annotations

import pytest

from pitchlake.operators.constraints import ConstraintError, count_violations
from pitchlake.operators.keyed import (
    first_per_key,
    nulls_last,
    update_from,
    upsert,
    assign_surrogate_keys,
)
from pitchlake.plans.loads.checked import insert
from pitchlake.schemas import GAMES, TEAMS
from pitchlake.sources.warehouse import Warehouse
from tests.tables import game, collect_sorted_tuples


@pytest.fixture
def named(spark):
    return lambda *rows: spark.createDataFrame(rows, "id bigint, name string, size int")


def test_first_per_key_deduplicates_without_mixing_rows(named):
    df = named((1, None, 1), (1, "b", None), (1, "c", 3), (2, None, 4))
    assert collect_sorted_tuples(first_per_key(df, ["id"], nulls_last("name"))) == [
        (1, "b", None),
        (2, None, 4),
    ]


def test_update_overwrites_with_null_and_preserves_unmatched_rows(named):
    updated_df = update_from(
        named((1, "a", 1), (2, "b", 2)),
        named((1, None, 0), (3, "c", 0)).drop("size"),
        ["id"],
    )
    assert collect_sorted_tuples(updated_df) == [(1, None, 1), (2, "b", 2)]


def test_upsert_updates_only_specified_columns(named):
    merged_df = upsert(
        named((1, None, 1), (2, "b", 2)),
        named((1, "a", None), (3, "c", 3)),
        ["id"],
        ["size"],
    )
    assert collect_sorted_tuples(merged_df) == [
        (1, None, None),
        (2, "b", 2),
        (3, "c", 3),
    ]


def test_surrogate_keys_continue_from_max_id_in_natural_key_order(spark, named):
    df = spark.createDataFrame([("b",), ("Z",), ("a",)], "name string")
    assert collect_sorted_tuples(
        assign_surrogate_keys(df, named((40, "a", 0), (2, "x", 0)), ["name"], "id")
    ) == [("Z", 41), ("b", 42)]


def test_counts_violations_for_all_constraint_types(spark):
    valid_row = game(1, "2021-04-01")
    new_rows = [
        valid_row,
        valid_row,
        game(2, "2021-04-01", home=9),
        {**game(3, "2021-04-01"), "away_team_id": None},
    ]
    existing_rows = [
        game(3, "2020-04-01"),
        game(8, "2020-04-01"),
        game(8, "2020-04-01"),
    ]
    violations_df = count_violations(
        spark.createDataFrame(new_rows, GAMES.ddl),
        GAMES,
        stored=spark.createDataFrame(existing_rows, GAMES.ddl),
        parents={
            "teams": spark.createDataFrame([(1, "OWL", 0), (2, "ELK", 0)], TEAMS.ddl)
        },
    )
    assert violations_df.count() == 7
    assert collect_sorted_tuples(
        violations_df.filter("row_count > 0"), "rule", "column_name", "row_count"
    ) == [
        ("foreign_key", "home_team_id", 1),
        ("not_null", "away_team_id", 1),
        ("unique", "game_id", 4),
    ]


def test_constraint_violation_aborts_entire_insert(spark):
    warehouse = Warehouse(spark).start_empty(TEAMS)
    insert(warehouse, TEAMS, spark.createDataFrame([(1, "OWL", 0)], TEAMS.ddl))
    with pytest.raises(ConstraintError, match="unique on abbrev"):
        insert(
            warehouse,
            TEAMS,
            spark.createDataFrame([(2, "ELK", 0), (3, "OWL", 0)], TEAMS.ddl),
        )
    assert collect_sorted_tuples(warehouse.read("teams")) == [(1, "OWL", 0)]


def test_changes_are_visible_to_readers_only_after_publish(spark, tmp_path):
    writer = Warehouse(spark, str(tmp_path))
    writer.replace("numbers", spark.range(1))
    writer.publish()
    writer.append("numbers", spark.range(1, 2))
    writer.save_draft("halfway")
    assert collect_sorted_tuples(Warehouse(spark, str(tmp_path)).read("numbers")) == [
        (0,)
    ]
    writer.publish()
    assert collect_sorted_tuples(Warehouse(spark, str(tmp_path)).read("numbers")) == [
        (0,),
        (1,),
    ]


def test_compacting_recent_appends_does_not_rewrite_older_ones(spark):
    warehouse = Warehouse(spark)
    for number in range(3):
        warehouse.append("numbers", spark.range(number, number + 1))
    oldest_dir = warehouse.folders("numbers")[0]
    warehouse.merge_last("numbers", 2)
    assert warehouse.folders("numbers")[:-1] == [oldest_dir]
    assert collect_sorted_tuples(warehouse.read("numbers")) == [(0,), (1,), (2,)]


def test_warehouse_opens_latest_version_regardless_of_version_count(spark, tmp_path):
    for version in range(12):
        warehouse = Warehouse(spark, str(tmp_path))
        assert warehouse.version == version
        warehouse.publish()


def test_second_concurrent_writer_fails_to_publish(spark, tmp_path):
    first_writer = Warehouse(spark, str(tmp_path))
    second_writer = Warehouse(spark, str(tmp_path))
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()
