"""Read and write RFC 4180 CSV files with headers, preserving values on a round trip."""

from __future__ import annotations

import uuid
from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchlake.schemas import TableSpec
from pitchlake.sources.folders import Folder

_DIALECT = {
    "header": "true",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped when it precedes a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {**_DIALECT, "lineSep": "\n"}
# Spark matches CSV fields to a schema by position. Disabling enforceSchema makes it reject a file with a
# mismatched header instead of loading values into the wrong columns.
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "pathGlobFilter": "*.csv",
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Append the rows to ``folder`` as one file per partition."""
    rows.write.options(**WRITE_OPTIONS).csv(folder, mode="append")


def read_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read the ``*.csv`` files at ``path``. Empty fields become null, and empty files produce no rows."""
    return spark.read.schema(spec.ddl).options(**READ_OPTIONS).csv(path)


def read_csv_by_name(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read like :func:`read_csv`, but match columns by name and ignore extras. All files must have the same header."""
    header = spark.read.options(**READ_OPTIONS).csv(path).columns
    if missing_columns := [name for name in spec.columns if name not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    file_spec = TableSpec(
        spec.name, {name: spec.columns.get(name, "string") for name in header}
    )
    return read_csv(spark, path, file_spec).select(*spec.columns)


def write_daily_csv(rows: DataFrame, folder: str, after: date, through: date) -> None:
    """Overwrite the ``day`` partitions in ``(after, through]`` with one file each under ``day=<date>/``.

    Days without rows get no file. The previous contents of these partitions are archived under ``_superseded``.
    A large partition is written by multiple tasks, and its part files are then concatenated without reparsing.
    """
    spark = rows.sparkSession
    target = Folder(rows.sparkSession, folder)
    with target.short_lived_child("_unfinished") as temp_dir:
        staging = Folder(spark, f"{temp_dir}/days")
        rows_in_range = rows.filter((rows.day > after) & (rows.day <= through)).hint(
            "rebalance", "day"
        )
        rows_in_range.write.options(**WRITE_OPTIONS).partitionBy("day").csv(staging.uri)
        part_files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(staging.uri)
            .inputFiles()
        )
        file_counts = Counter(path.split("/")[-2] for path in part_files)
        _join_parts(
            spark, staging, [day for day, count in file_counts.items() if count > 1]
        )

        target.supersede(
            day
            for day in target.names("day=*")
            if f"day={after}" < day <= f"day={through}"
        )
        for day in file_counts:
            staging.move(day if file_counts[day] == 1 else f"{day}.joined", target, day)


def read_daily_csv(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read the output of :func:`write_daily_csv`, including ``day``. Filters on ``day`` prune partitions."""
    return (
        spark.read.schema(f"{spec.ddl}, day date").options(**READ_OPTIONS).csv(folder)
    )


def _join_parts(spark: SparkSession, folder: Folder, days: list[str]) -> None:
    """On the executors, concatenate each day's part files under ``<day>.joined/``, keeping only the first header."""
    uri = folder.arrow_uri

    def concatenate_parts(day):
        from shutil import copyfileobj

        from pyarrow.fs import FileSelector, FileSystem

        file_system, path = FileSystem.from_uri(f"{uri}/{day.name}")
        part_files = sorted(
            entry.path for entry in file_system.get_file_info(FileSelector(path))
        )
        file_system.create_dir(f"{path}.joined")
        with file_system.open_output_stream(
            f"{path}.joined/{day.file_name}"
        ) as output_stream:
            for index, part in enumerate(
                part for part in part_files if part.endswith(".csv")
            ):
                with file_system.open_input_stream(part) as input_stream:
                    while index and input_stream.read(1) not in (b"\n", b""):
                        pass
                    copyfileobj(input_stream, output_stream)

    if not days:
        return
    file_name = f"part-{uuid.uuid4().hex}.csv"
    tasks = spark.createDataFrame(
        [(day, file_name) for day in days], "name string, file_name string"
    )
    tasks.repartition(len(days)).foreach(concatenate_parts)
