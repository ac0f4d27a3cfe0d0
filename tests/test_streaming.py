"""Test incremental streaming jobs with restarts, late-arriving rows and replayed batches."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from pitchlake import schemas
from pitchlake.plans.loads.batters import latest_names
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.warehouse import Warehouse
from pitchlake.streaming import pitches, players, weather
from pitchlake.streaming.runner import StreamRunner
from pitchlake.streaming.sinks import LiveTable
from tests.tables import (
    append_rows,
    game,
    pitch,
    records,
    make_staged_pitch,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends rows to a table, runs a job on all available data, and returns its result."""

    def append_and_run(job, spec, *rows):
        append_rows(tmp_path, spec, list(rows))
        return job(spark, str(tmp_path), work_dir=str(tmp_path / "work"))

    return append_and_run


def _delete_last_commit(work_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = work_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_dedup_drops_duplicates_and_keeps_corrections_after_restart(deliver):
    row = make_staged_pitch(1, 1, 1)
    corrected = make_staged_pitch(1, 1, 1, player_name="Quill, Ida")
    deliver(pitches.stream_pitch_dedup, schemas.RAW_PITCHES, row, row)
    deduplicated_df = deliver(
        pitches.stream_pitch_dedup, schemas.RAW_PITCHES, row, corrected
    )
    assert collect_sorted_tuples(deduplicated_df, "player_name") == [
        ("Quill, Ada",),
        ("Quill, Ida",),
    ]


def test_history_replay_writes_input_batches_without_buffering_all_rows(
    spark, tmp_path
):
    work_dir = tmp_path / "work"
    file_count_path = tmp_path / "files begun"

    def generate_wide_rows(_):
        for _ in range(40):
            yield pa.record_batch({"line": ["x" * 10_000] * 100})
        file_count_path.write_text(str(len(list(work_dir.rglob("*.parquet")))))

    history_df = spark.range(1, numPartitions=1).mapInArrow(
        generate_wide_rows, "line string"
    )
    runner = StreamRunner(
        Mock(spark=spark, read=lambda _: history_df), str(work_dir), is_rehearsal=True
    )
    runner.run(
        schemas.RAW_PITCHES,
        lambda df: df.writeStream.format("parquet").option("path", runner.output_dir),
    )
    assert file_count_path.read_text() == "3"
    assert spark.read.parquet(runner.output_dir).count() == 4000


def test_late_pitch_without_type_invalidates_game_and_preserves_score(deliver):
    last_pitch = pitch(1, 9, 1, pitch_type_id=6, post_away_score=4)
    first_pitch = pitch(1, 1, 1, post_away_score=0)
    columns = ("pitch_count", "is_valid", "post_away_score")
    assert collect_sorted_tuples(
        deliver(pitches.stream_game_state, schemas.PITCHES, last_pitch), *columns
    ) == [(1, True, 4)]
    assert collect_sorted_tuples(
        deliver(pitches.stream_game_state, schemas.PITCHES, first_pitch), *columns
    ) == [(2, False, 4)]


def test_at_bat_is_buffered_across_restarts_and_emitted_exactly_once(deliver, tmp_path):
    write_tables(
        tmp_path,
        code_labels=records(
            schemas.CODE_LABELS, (6, "pitch_type", "FF"), (7, "play_event", "walk")
        ),
    )

    def ingest(*rows) -> list[tuple]:
        return collect_sorted_tuples(
            deliver(pitches.stream_completed_at_bats, schemas.PITCHES, *rows)
        )

    assert (
        ingest(pitch(1, 1, 3, play_event_id=7), pitch(1, 1, 1, pitch_type_id=6)) == []
    )
    assert ingest(pitch(1, 1, 2, pitch_type_id=6)) == [(1, 1, 3, "FF-FF-?", "walk")]
    _delete_last_commit(tmp_path / "work")
    assert ingest(pitch(1, 2, 1)) == [(1, 1, 3, "FF-FF-?", "walk")]
    duplicate = pitch(1, 1, 2, pitch_type_id=6)
    extra_pitch = pitch(1, 1, 4)
    last_pitch = pitch(1, 2, 2, play_event_id=8)
    assert ingest(duplicate, extra_pitch, last_pitch) == [
        (1, 1, 3, "FF-FF-?", "walk"),
        (1, 2, 2, "?-?", None),
    ]


def test_player_upsert_is_idempotent_and_prefers_earliest_game(deliver, tmp_path):
    def ingest(game_id: int, name: str) -> list[tuple]:
        body = json.dumps(
            {"gameData": {"players": {"ID5": {"id": 5, "nameFirstLast": name}}}}
        )
        return collect_sorted_tuples(
            deliver(
                players.stream_player_upsert,
                schemas.GAME_DOCS,
                {"game_id": game_id, "body": body},
            )
        )

    assert ingest(20, "Ada Quill") == [(5, 20, "Ada Quill", None, 1)]
    _delete_last_commit(tmp_path / "work")
    assert ingest(10, "Ada Reed") == [(5, 10, "Ada Reed", None, 2)]


def test_late_arriving_earlier_observation_updates_game_weather(deliver, tmp_path):
    write_tables(
        tmp_path,
        games=[game(1, "2021-04-01")],
        teams=records(schemas.TEAMS, (1, "OWL", 0)),
        ballparks=records(schemas.BALLPARKS, ("OWL", "The Nest", "Owls", 40.0, -75.0)),
        stations=records(
            schemas.STATIONS,
            ("01", 40.0, -75.1, datetime(2000, 1, 1), datetime(2025, 1, 1)),
        ),
    )

    def ingest(hour: int, temp: float | None) -> list[tuple]:
        observation = {
            "station_id": "01",
            "obs_time": datetime(2021, 4, 1, hour),
            "temp": temp,
        }
        return collect_sorted_tuples(
            deliver(weather.stream_game_weather, schemas.OBSERVATIONS, observation),
            "game_id",
            "temp",
        )

    assert ingest(9, 15.0) == [(1, 15.0)]
    assert ingest(2, None) == [(1, None)]


def test_change_set_compaction_keeps_latest_rows(spark, tmp_path):
    runner = StreamRunner.of(spark, str(tmp_path), str(tmp_path / "work"), every=None)
    table = LiveTable(runner.output_dir, players.CURRENT_NAMES, max_change_sets=2)
    for row in [(1, "a", 1), (2, "b", 1), (1, "c", 2), (2, "d", 2)]:
        append_rows(tmp_path, schemas.PLAYER_NAMES, records(schemas.PLAYER_NAMES, row))
        runner.run(
            schemas.PLAYER_NAMES, lambda names_df: table.upsert(latest_names(names_df))
        )
    assert collect_sorted_tuples(table.read(spark)) == [(1, "c", 2), (2, "d", 2)]
    assert len(Warehouse(spark, table.root).folders(table.spec.name)) == 2


def test_streaming_single_file_preserves_session_config(spark, sample_dir, tmp_path):
    original_conf = spark.conf.getAll
    streamed_df = players.stream_name_upsert(spark, sample_dir, work_dir=str(tmp_path))
    assert collect_sorted_tuples(streamed_df) == collect_sorted_tuples(
        players.stream_name_upsert(spark, sample_dir)
    )
    assert spark.conf.getAll == original_conf
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )


def test_running_stream_reads_newly_published_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", pitches=[pitch(1, 1, 1)])
    runner = StreamRunner.of(spark, data_dir, str(tmp_path / "work"), every="1 second")
    seen_game_ids = []

    def on_batch(batch_df, _):
        seen_game_ids.extend(row.game_id for row in batch_df.collect())
        if seen_game_ids != [1]:
            raise RuntimeError("seen enough")
        warehouse = Dataset(spark, data_dir).open_warehouse(data_dir, schemas.PITCHES)
        warehouse.append(
            "pitches", spark.createDataFrame([pitch(2, 1, 1)], schemas.PITCHES.ddl)
        )
        warehouse.publish()

    with pytest.raises(StreamingQueryException, match="seen enough"):
        runner.run(
            schemas.PITCHES,
            lambda df: df.writeStream.foreachBatch(on_batch),
            ["game_id"],
        )
    assert seen_game_ids == [1, 2]
