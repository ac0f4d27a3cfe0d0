"""Read directories of small CSV files whose columns and column order may differ per file.

Spark's CSV reader applies one schema to a whole directory, so it would need a separate read per schema. This
module reads each file into a single row, in parallel, and aligns its columns by its own header. That takes
one scan and no shuffle, regardless of the number of schemas.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.sources.folders import Folder, write_files

log = logging.getLogger(__name__)

# A field is an optional quoted part, then anything up to the next comma or line end.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def read_files(spark: SparkSession, input_dir: str, pattern: str = "*") -> DataFrame:
    """Return the ``file_name`` and ``content`` of each non-empty file in ``input_dir`` that matches the glob.

    Spark cannot read files whose names start with ``_`` or ``.``, so these are logged in a warning.
    """
    if hidden_files := Folder(spark, input_dir).names(f"[_.]{pattern}"):
        log.warning(
            "%d files in %s are not read until they are renamed: %s",
            len(hidden_files),
            input_dir,
            hidden_files[:20],
        )
    files_df = spark.read.text(input_dir, wholetext=True, pathGlobFilter=pattern)
    return files_df.selectExpr("_metadata.file_name", "value AS content")


def unpack_files(files_df: DataFrame, output_dir: str) -> None:
    """Extract an archive table of ``file_name`` and ``content`` into ``output_dir``, on the executors.

    File names are untrusted input, so each is replaced with its hash followed by a sanitized suffix
    of the original name.
    """
    safe_name = r"concat(sha2(file_name, 224), '-', regexp_replace(right(file_name, 100), r'[^\w.-]', '_'))"
    write_files(files_df.selectExpr(safe_name, "binary(content)"), output_dir)


def with_records(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``header`` (the column names) and ``records`` (the raw text of each data record).

    Drops the byte-order mark and blank lines. ``header`` is null if the file contains nothing else.
    """
    text = F.regexp_replace("content", "^\ufeff", "")
    lines_df = files_df.withColumn(
        "_lines", F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD)), "")
    )
    return lines_df.withColumns(
        {
            "header": F.transform(_split_fields(F.get("_lines", 0)), _unquote),
            "records": F.expr("slice(_lines, 2, size(_lines))"),
        }
    ).drop("content", "_lines")


def select_by_header_names(
    files_df: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Return one row of string columns per data record. ``headers`` maps output columns to CSV header names.

    Each value comes from the file's first column with that header. It is null if the file has no such
    column or the record has too few fields.
    """
    positions = {
        name: F.nullif(F.array_position("header", header), F.lit(0))
        for name, header in headers.items()
    }
    fields = F.explode(F.transform("records", _split_fields)).alias("fields")
    records_df = with_records(files_df).withColumns(positions).select(*headers, fields)
    raw_df = records_df.select(
        *(
            F.try_element_at("fields", F.col(name).cast("int")).alias(name)
            for name in headers
        )
    )
    return raw_df.select(*(_unquote(F.col(name)).alias(name) for name in headers))


def _split_fields(record: Column) -> Column:
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, f'^"({_INSIDE_QUOTES})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
