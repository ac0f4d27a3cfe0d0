"""Tables updated incrementally as pitches arrive, regardless of arrival order or batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pitchlake.functions.text import missing_to_null, read_date, read_integer, row_hash
from pitchlake.plans.baseball import last_pitch_values, with_labels
from pitchlake.plans.loads.receipts import staging_row_summary
from pitchlake.schemas import (
    AT_BAT_KEY,
    PITCH_KEY,
    PITCHES,
    RAW_PITCHES,
    TableSpec,
    columns,
)
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.warehouse import Warehouse
from pitchlake.streaming.dedup import deduplicate_stream
from pitchlake.streaming.runner import StreamRunner
from pitchlake.streaming.sinks import LiveTable, publish_batches

OUTCOME_COUNTS = TableSpec(
    "outcome_counts",
    columns("season int, event string, at_bats bigint"),
    key=("season", "event"),
)
GAME_STATES = TableSpec(
    "game_states",
    columns("""
        game_id bigint, pitch_count bigint, untyped_count bigint, is_valid boolean,
        inning int, post_home_score double, post_away_score int
        """),
    key=("game_id",),
)
COMPLETED_AT_BATS = TableSpec(
    "completed_at_bats",
    columns(
        "game_id bigint, at_bat_number int, pitch_count int, pitch_types string, event string"
    ),
    key=AT_BAT_KEY,
)

_SCOREBOARD_COLUMNS = ("inning", "post_home_score", "post_away_score")
_BATCHES_PER_MERGE = 256


def deduplicate_staged_pitches(df: DataFrame) -> DataFrame:
    """Drop exact duplicates from a stream of staged pitches. The state store holds one hash per distinct row."""
    return deduplicate_stream(
        df.withColumn("digest", row_hash(RAW_PITCHES.columns)), ["digest"]
    ).drop("digest")


def outcome_counts(staged_df: DataFrame) -> DataFrame:
    """Count distinct at-bats per season and event in a stream of staged pitches."""
    outcomes_df = staged_df.select(
        missing_to_null("events").alias("event"),
        F.year(read_date("game_date")).alias("season"),
        read_integer("game_pk", "bigint").alias("game_id"),
        read_integer("at_bat_number").alias("at_bat_number"),
    ).dropna()
    return (
        deduplicate_stream(outcomes_df, outcomes_df.columns)
        .groupBy("season", "event")
        .agg(F.expr("count(*) AS at_bats"))
    )


def game_states(pitches_df: DataFrame) -> DataFrame:
    """Aggregate pitch counts, validity and scoreboard per game. The latest pitch is by game order, not arrival."""
    return pitches_df.groupBy("game_id").agg(
        F.expr("count(*) AS pitch_count"),
        F.expr("count(*) - count(pitch_type_id) AS untyped_count"),
        F.expr("count(*) = count(pitch_type_id) AS is_valid"),
        *last_pitch_values(*_SCOREBOARD_COLUMNS),
    )


def newly_completed_at_bats(pitches_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return an update-mode stream that emits each at-bat only in the micro-batch that completes it.

    An at-bat ends at its first pitch with an event, and is complete once all pitches up to that one have arrived.
    State is keyed by at-bat, so a batch reads and writes only the affected keys. Each pitch stores its batch
    timestamp, which distinguishes the completing batch from later ones containing duplicate or extra pitches.
    """
    pitch_struct = "struct(pitch_number, arrived, pitch_type, play_event_id)"
    is_first_occurrence = "(one, place) -> NOT one.pitch_number <=> get(deliveries, place - 1).pitch_number"
    return (
        with_labels(
            pitches_df.filter("pitch_number >= 1"),
            labels_df,
            pitch_type="pitch_type_id",
        )
        .withColumn("arrived", F.current_timestamp())
        .groupBy(*AT_BAT_KEY)
        .agg(
            F.expr(f"sort_array(collect_set({pitch_struct})) AS deliveries"),
            F.expr(
                "min(pitch_number) FILTER (WHERE play_event_id IS NOT NULL) AS ends_at"
            ),
        )
        .withColumn(
            "pitches",
            F.expr(f"slice(filter(deliveries, {is_first_occurrence}), 1, ends_at)"),
        )
        .filter("try_element_at(pitches, ends_at).pitch_number = ends_at")
        .filter("array_max(pitches.arrived) = array_max(deliveries.arrived)")
        .selectExpr(
            *AT_BAT_KEY,
            "ends_at AS pitch_count",
            "array_join(pitches.pitch_type, '-', '?') AS pitch_types",
            "try_element_at(pitches, ends_at).play_event_id AS play_event_id",
        )
    )


def stream_pitch_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Store each distinct pitch row once, no matter how late duplicates arrive, and return a summary per row.

    Rows are duplicates only if every column matches. Corrections and malformed rows are kept for the downstream load.
    """
    runner = StreamRunner.of(spark, data_dir, work_dir, every)
    output_dir = runner.output_dir
    runner.run(
        RAW_PITCHES,
        lambda df: deduplicate_staged_pitches(df)
        .writeStream.format("parquet")
        .option("path", output_dir),
    )
    return staging_row_summary(spark.read.schema(RAW_PITCHES.ddl).parquet(output_dir))


def stream_outcome_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update at-bat counts per season and outcome, ignoring duplicate rows."""
    runner = StreamRunner.of(spark, data_dir, work_dir, every)
    table = LiveTable(runner.output_dir, OUTCOME_COUNTS)
    required_cols = ["game_pk", "at_bat_number", "game_date", "events"]
    runner.run(RAW_PITCHES, lambda df: table.upsert(outcome_counts(df)), required_cols)
    return table.read(spark)


def stream_game_state(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each game's inning, score and validity. A late-arriving pitch with a null type invalidates its game."""
    runner = StreamRunner.of(spark, data_dir, work_dir, every)
    table = LiveTable(runner.output_dir, GAME_STATES)
    runner.run(
        PITCHES,
        lambda df: table.upsert(game_states(df)),
        [*PITCH_KEY, "pitch_type_id", *_SCOREBOARD_COLUMNS],
    )
    return table.read(spark)


def stream_completed_at_bats(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each at-bat's pitch sequence once, as soon as its outcome and all of its pitches have arrived.

    An at-bat with a missing pitch stays pending, across batches and restarts, until that pitch arrives.
    """
    runner = StreamRunner.of(spark, data_dir, work_dir, every)

    def append_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        labelled_df = with_labels(
            batch_df,
            Dataset(batch_df.sparkSession, data_dir).code_labels,
            event="play_event_id",
        )
        warehouse.append(COMPLETED_AT_BATS.name, COMPLETED_AT_BATS.conform(labelled_df))
        if (warehouse.version + 1) % _BATCHES_PER_MERGE == 0:
            warehouse.merge_last(COMPLETED_AT_BATS.name, _BATCHES_PER_MERGE)

    def build_writer(pitches_df: DataFrame) -> DataStreamWriter:
        completed_df = newly_completed_at_bats(
            pitches_df, Dataset(spark, data_dir).code_labels
        )
        return publish_batches(
            completed_df, runner.output_dir, append_batch
        ).outputMode("update")

    runner.run(PITCHES, build_writer, [*PITCH_KEY, "pitch_type_id", "play_event_id"])
    return (
        Warehouse(spark, runner.output_dir)
        .start_empty(COMPLETED_AT_BATS)
        .read(COMPLETED_AT_BATS.name)
    )
