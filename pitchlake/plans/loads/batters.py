"""Load the batter dimension. The pitch feed only has batter ids, so names come from separate name lists."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators.constraints import ConstraintError
from pitchlake.operators.keyed import (
    filter_new_rows,
    first_per_key,
    nulls_last,
    update_from,
)
from pitchlake.plans.loads.checked import insert
from pitchlake.plans.loads.repairs import repaired
from pitchlake.schemas import BATTERS, NAME_STAGING, PITCHES
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.folders import Folder
from pitchlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def latest_names(player_names: DataFrame) -> DataFrame:
    """Return one row per player from their latest name list, as if the lists were applied in order.

    The latest list takes precedence even if its name is null. Duplicate ids within a list resolve to the lowest name.
    """
    latest_first = [-F.col("list_no").cast("bigint"), *nulls_last("player_name")]
    return first_per_key(
        player_names.filter("player_id IS NOT NULL"), ["player_id"], latest_first
    )


def distinct_batter_ids(pitches: DataFrame) -> DataFrame:
    """Return the distinct ``batter_id`` values from a fact table with either the original or repaired schema."""
    return repaired(pitches).select("batter_id").distinct()


def add_batters(warehouse: Warehouse, pitches: DataFrame) -> None:
    """Insert the new batters in ``pitches``. Their names are null until the name lists are next applied."""
    new_batters = filter_new_rows(
        distinct_batter_ids(pitches), warehouse.read(BATTERS.name), BATTERS.key
    )
    insert(
        warehouse,
        BATTERS,
        new_batters.selectExpr(
            "batter_id", "NULL AS batter_name", "NULL AS source_list"
        ),
    )


def batter_dimension_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the batter dimension from the fact table, taking each name from the batter's latest name list.

    The number of batters without a name is logged and recorded in the warehouse notes.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.open_warehouse(warehouse_dir, PITCHES)
    batter_ids = distinct_batter_ids(warehouse.read(PITCHES.name))
    batters = update_from(
        batter_ids,
        latest_names(dataset.player_names).toDF(*BATTERS.columns),
        BATTERS.key,
    )

    def check_completeness(written_df: DataFrame) -> None:
        if missing_count := filter_new_rows(
            batter_ids, written_df, BATTERS.key
        ).count():
            raise ConstraintError(
                f"{missing_count} batters of the fact are not in the batter table"
            )

    observation = Observation()
    observed_df = batters.observe(
        observation, F.expr("count_if(batter_name IS NULL) AS unnamed_batters")
    )
    stored_df = warehouse.replace(BATTERS.name, observed_df, check=check_completeness)
    warehouse.notes.update(observation.get)
    warehouse.publish()
    if observation.get["unnamed_batters"]:
        log.warning("%(unnamed_batters)d batters have no name", observation.get)
    return stored_df


def name_list_reload(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with each name list in order, and return its final contents.

    Each list is published as a separate version, so readers never see mixed lists or an empty table.
    The lists are read once and written partitioned by ``list_no``, so each load only points the table at a partition.
    """
    names = Dataset(spark, data_dir).player_names
    warehouse = Warehouse(spark, warehouse_dir).start_empty(NAME_STAGING)
    output_dir = Folder(spark, warehouse.new_folder(NAME_STAGING.name))
    names.hint("rebalance", "list_no").write.parquet(
        output_dir.uri, partitionBy="list_no"
    )
    for partition in sorted(
        output_dir.names("list_no=*"),
        key=lambda name: int(name.removeprefix("list_no=")),
    ):
        warehouse.point_at(
            NAME_STAGING.name, NAME_STAGING.ddl, [f"{output_dir.uri}/{partition}"]
        )
        warehouse.publish()
    return warehouse.read(NAME_STAGING.name)
