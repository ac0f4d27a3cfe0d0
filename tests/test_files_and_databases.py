"""Tests for CSV I/O, the folder loader and JDBC. All file contents and connection settings are synthetic."""

from __future__ import annotations

import csv
import io
import os
import random
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from pitchlake.plans.loads.backfill import backfill_days, backfill_manifest
from pitchlake.plans.loads.refresh import warehouse_refresh
from pitchlake.schemas import RAW_PITCHES, TableSpec
from pitchlake.sources import csv_files
from pitchlake.sources.csv_files import (
    read_csv,
    read_daily_csv,
    write_csv,
    write_daily_csv,
)
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.mixed_csv import select_by_header_names
from pitchlake.sources.warehouse import Warehouse
from pitchlake.streaming.landing import (
    DocumentLoader,
    FolderLoader,
    load_document_folder,
    load_landing_folder,
)
from pitchlake.streaming.pitches import stream_game_state
from tests.tables import make_staged_pitch, collect_sorted_tuples, write_tables


def _generate_edge_case_rows(count: int) -> list[list[str]]:
    rng = random.Random(4)
    alphabet = 'aa  ,,""\n\n\r\\#é\t\0\x1a\x85\u2028\ufeff'
    return [
        ["".join(rng.choices(alphabet, k=rng.randint(0, 4))) for _ in "abc"]
        for _ in range(count)
    ]


def _write_csv(path: Path, *rows: dict, columns=tuple(RAW_PITCHES.columns)) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns)
        writer.writeheader()
        writer.writerows(rows)


@pytest.fixture
def loader(spark, tmp_path) -> FolderLoader:
    return FolderLoader(
        spark,
        *(
            str(tmp_path / name)
            for name in ("landing", "tables", "checkpoint", "archive")
        ),
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    spec = TableSpec("tricky", dict.fromkeys("abc", "string"))
    df = spark.createDataFrame(_generate_edge_case_rows(3000), spec.ddl)
    write_csv(df, str(tmp_path))
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path), spec)
    ) == collect_sorted_tuples(df.replace("", None))


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_mixed_schema_csv_parsing_matches_stdlib(spark, quoting):
    rows = [*_generate_edge_case_rows(500), ['"long", ' * 20_000, "", "x"]]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([["a", "b", "c"], *rows])
    files_df = spark.createDataFrame(
        [(buffer.getvalue(),), ("c,a\n6' 2\",1\n",)], "content string"
    )
    expected = sorted([*((c, a) for a, _, c in rows), ("6' 2\"", "1")])
    assert (
        collect_sorted_tuples(
            select_by_header_names(files_df, {"last": "c", "first": "a"})
        )
        == expected
    )


def test_backfill_rerun_overwrites_only_its_date_range_and_output_is_loadable(
    spark, tmp_path
):
    def make_source_df(*days: int):
        rows = [make_staged_pitch(1, 1, 1, game_date=f"2021-04-0{day}") for day in days]
        return spark.createDataFrame(rows, RAW_PITCHES.ddl)

    daily_dir = str(tmp_path / "daily")
    backfill_days(
        make_source_df(1, 2, 2, 4, 4, 4, 5),
        daily_dir,
        date(2021, 4, 1),
        date(2021, 4, 4),
    )
    backfill_days(make_source_df(2, 4), daily_dir, date(2021, 4, 2), date(2021, 4, 4))
    manifest_df = backfill_manifest(
        spark, daily_dir, date(2021, 4, 1), date(2021, 4, 4)
    )
    assert [(day.day, *rest) for day, *rest in collect_sorted_tuples(manifest_df)] == [
        (2, 2, True),
        (3, 0, False),
        (4, 1, True),
    ]
    headers = [
        path.read_text().splitlines()[0] for path in Path(daily_dir).glob("*/*.csv")
    ]
    assert headers == [",".join(RAW_PITCHES.columns)] * 2

    data_dir = str(tmp_path / "tables")
    report_df = load_landing_folder(
        spark,
        data_dir,
        landing_dir=daily_dir,
        checkpoint_dir=str(tmp_path / "checkpoint"),
    )
    assert collect_sorted_tuples(report_df) == [
        (1, "2021-04-02", 2),
        (1, "2021-04-04", 1),
    ]
    assert collect_sorted_tuples(
        Dataset(spark, data_dir).raw_pitches
    ) == collect_sorted_tuples(make_source_df(2, 2, 4))


def test_backfill_archives_in_range_partition_with_no_source_rows(spark, tmp_path):
    start_exclusive = date(2021, 4, 1)
    end_inclusive = date(2021, 4, 3)
    for day in ("2021-04-02", "2021-04-03"):
        source_df = spark.createDataFrame(
            [make_staged_pitch(1, 1, 1, game_date=day)], RAW_PITCHES.ddl
        )
        backfill_days(source_df, str(tmp_path), start_exclusive, end_inclusive)
    manifest_df = backfill_manifest(
        spark, str(tmp_path), start_exclusive, end_inclusive
    )
    assert collect_sorted_tuples(manifest_df) == [
        (date(2021, 4, 2), 0, False),
        (end_inclusive, 1, True),
    ]
    assert len(list(tmp_path.glob("_superseded/*/day=2021-04-02/*.csv"))) == 1


def test_daily_csv_merges_part_files_into_one_file_per_day(
    spark, settings, tmp_path, monkeypatch
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"})
    monkeypatch.setattr(
        csv_files, "_join_parts", join_parts_spy := Mock(wraps=csv_files._join_parts)
    )
    df = spark.range(0, 9000, numPartitions=8).selectExpr(
        "id", "make_date(2021, 4, if(id = 0, 1, 2)) AS day"
    )
    write_daily_csv(df, str(tmp_path), date(2021, 3, 31), date(2021, 4, 2))

    assert join_parts_spy.call_args.args[2] == ["day=2021-04-02"]
    assert sorted(path.parent.name for path in tmp_path.rglob("*.csv")) == [
        "day=2021-04-01",
        "day=2021-04-02",
    ]
    assert collect_sorted_tuples(
        read_daily_csv(spark, str(tmp_path), TableSpec("ids", {"id": "bigint"}))
    ) == collect_sorted_tuples(df)


def test_incremental_loads_preserve_existing_staged_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        raw_pitches=[make_staged_pitch(1, 1, 1), make_staged_pitch(1, 1, 2)],
    )
    loader_dirs = {
        "landing_dir": str(tmp_path / "landing"),
        "checkpoint_dir": str(tmp_path / "progress"),
    }
    for load_run, from_load_run in ((2, None), (3, 3)):
        _write_csv(
            tmp_path / "landing" / f"{load_run}.csv",
            make_staged_pitch(load_run, 1, 1),
            make_staged_pitch(load_run, 1, 2, zone="high"),
        )
        load_landing_folder(spark, data_dir, load_run=load_run, **loader_dirs)
        warehouse_refresh(
            spark, data_dir, warehouse_dir=data_dir, from_load_run=from_load_run
        )
        game_state_df = stream_game_state(
            spark, data_dir, work_dir=str(tmp_path / "states")
        )
        assert (
            collect_sorted_tuples(game_state_df, "game_id", "pitch_count")
            == [(1, 2), (2, 1), (3, 1)][:load_run]
        )

    assert [
        game_id
        for (game_id,) in collect_sorted_tuples(
            Dataset(spark, data_dir).raw_pitches, "game_pk"
        )
    ] == list("112233")
    rejected_df = Warehouse(spark, data_dir).read("rejected_pitches")
    assert collect_sorted_tuples(rejected_df, "game_pk", "reason") == [
        ("2", "unreadable"),
        ("3", "unreadable"),
    ]


def test_document_load_is_idempotent_preserves_bytes_and_logs_skipped_files(
    spark, tmp_path, caplog
):
    data_dir = write_tables(
        tmp_path / "tables", game_docs=[{"game_id": 1, "body": "{}"}]
    )
    landing_dir = tmp_path / "landing"
    malformed_json = '\ufeff {"é":\r\n'
    landing_dir.mkdir()
    for name, body in {
        "1.json": "[]",
        "2.json": malformed_json,
        "3.json": "",
        "four.json": "{}",
        "5.txt": "{}",
    }.items():
        (landing_dir / name).write_bytes(body.encode())
    for checkpoint in ("progress", "progress after the first was lost"):
        load_document_folder(
            spark,
            data_dir,
            landing_dir=str(landing_dir),
            checkpoint_dir=str(tmp_path / checkpoint),
        )

    assert collect_sorted_tuples(Dataset(spark, data_dir).game_docs) == [
        (1, "{}"),
        (2, malformed_json),
    ]
    assert (
        "1 files were skipped (empty)" in caplog.text
        and "2 files were skipped (name)" in caplog.text
    )


def test_many_small_documents_load_in_few_tasks(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    game_ids = range(600)
    landing_dir.mkdir()
    for game_id in game_ids:
        (landing_dir / f"{game_id}.json").write_text(f"[{game_id}]")
    loader = DocumentLoader(
        spark, str(landing_dir), str(tmp_path / "tables"), str(tmp_path / "progress")
    )
    query = loader.start()
    query.awaitTermination()

    assert set(collect_sorted_tuples(loader.stored(), "game_id", "body")) == {
        (game_id, f"[{game_id}]") for game_id in game_ids
    }
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert (
        0
        < sum(stage.numCompletedTasks for stage in stages if stage)
        < len(game_ids) / 2
    )


@pytest.mark.parametrize(
    "is_reachable", [True, False], ids=["through PyArrow", "through Hadoop"]
)
def test_recursive_load_keeps_first_non_empty_file_per_game_and_skips_hidden_paths(
    spark, tmp_path, monkeypatch, is_reachable
):
    monkeypatch.setattr(
        "pitchlake.streaming.landing.is_reachable", lambda *_: is_reachable
    )
    landing_dir = tmp_path / "fetched games"
    loader = DocumentLoader(
        spark, str(landing_dir), str(tmp_path / "tables"), str(tmp_path / "progress")
    )
    initial_files = {
        "1.json": "",
        "a/2.json": "a",
        "b/2.json": "b",
        "_partial/3.json": "c",
        ".4.json": "d",
        "5.json": "",
    }
    for load_run, files in enumerate(
        (initial_files, {"again/later/1.json": "e", "2.json": "f"}), start=1
    ):
        for name, body in files.items():
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / name).write_text(body)
        loader.start(load_run).awaitTermination()

    assert collect_sorted_tuples(loader.stored(), "game_id", "body", "load_run") == [
        (1, "e", 2),
        (2, "a", 1),
    ]
    assert [
        (Path(path).name, reason)
        for path, reason in collect_sorted_tuples(loader.skipped())
    ] == [("5.json", "empty")]


def test_batch_replay_is_idempotent_and_file_with_old_mtime_is_loaded(loader):
    landing_dir = Path(loader.landing_dir)
    _write_csv(
        landing_dir / "new.csv", make_staged_pitch(1, 1, 1), make_staged_pitch(1, 1, 1)
    )
    (landing_dir / "empty.csv").touch()
    (landing_dir / "notes.txt").write_text("not pitches\n")
    loader.start(1).awaitTermination()
    # Simulate a crash after the batch is written but before it is committed to the checkpoint.
    for commit_file in Path(loader.checkpoint_dir, "commits").iterdir():
        commit_file.unlink()

    _write_csv(
        landing_dir / "old.csv", make_staged_pitch(2, 1, 1, game_date="2009-05-05")
    )
    os.utime(landing_dir / "old.csv", (10**9, 10**9))
    loader.start(2).awaitTermination()
    loader.start(3).awaitTermination()
    assert collect_sorted_tuples(loader.load_report()) == [
        (1, "2021-04-01", 2),
        (2, "2009-05-05", 1),
    ]
    assert [path.name for path in Path(loader.archive_dir).rglob("new.csv")] == [
        "new.csv"
    ]


@pytest.mark.parametrize(
    "columns",
    [
        list(reversed(RAW_PITCHES.columns)),
        ["", *RAW_PITCHES.columns],
        [*RAW_PITCHES.columns, "extra"],
    ],
    ids=["reordered", "index column", "extra column"],
)
def test_header_mismatch_fails_load_until_file_is_corrected(loader, columns):
    path = Path(loader.landing_dir, "day.csv")
    _write_csv(path, make_staged_pitch(1, 1, 1), columns=columns)
    with pytest.raises(StreamingQueryException, match="day.csv"):
        loader.start().awaitTermination()
    assert loader.staged().isEmpty()

    _write_csv(path, make_staged_pitch(1, 1, 1))
    loader.start().awaitTermination()
    assert [row.asDict() for row in loader.staged().drop("load_run").collect()] == [
        make_staged_pitch(1, 1, 1)
    ]
