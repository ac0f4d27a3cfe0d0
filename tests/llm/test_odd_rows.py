"""Test every operator with null and duplicate IDs, duplicate rows, conflicting column names and empty input."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.corpus import deduplicate_by_doc_id
from pitchlake.llm.decontamination import find_contamination
from pitchlake.llm.jaccard import similarity_groups
from pitchlake.llm.licenses import scan_licenses
from pitchlake.llm.line_dedup import remove_repeated_lines
from pitchlake.llm.mixing import mix_sources
from pitchlake.llm.pseudonyms import pseudonymize
from pitchlake.llm.quality import measure_quality
from pitchlake.llm.substring_dedup import remove_repeated_substrings
from pitchlake.llm.suffix_tree import fit_suffix_tree
from pitchlake.llm.toxicity import fit_toxicity
from tests.llm.texts import create_text_df, generate_text
from tests.tables import collect_sorted_tuples

CONFLICTING_COLUMN_NAMES = (
    "block",
    "shard",
    "size",
    "n_words",
    "kept",
    "score",
    "row",
    "rank",
    "line",
    "left",
    "count",
    "a.b",
)
ROWS = [
    (1, generate_text(1, 60), "web"),
    (1, generate_text(1, 60), "web"),
    (2, "a " + generate_text(2, 60), "web"),
    (2, "b " + generate_text(3, 60), None),
    (None, generate_text(4, 60), "web"),
    (3, None, None),
    (4, generate_text(5, 150_000), "books"),
]

ROW_LEVEL_TRANSFORMS = {
    "licenses": scan_licenses,
    "pseudonyms": lambda df: pseudonymize(df, "a key made up for the test"),
    "quality": measure_quality,
    "suffix_tree": lambda df: fit_suffix_tree(df).score(df),
    "toxicity": lambda df: fit_toxicity(
        df, df.selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    ).score(df),
}
DOCUMENT_LEVEL_TRANSFORMS = {
    "decontamination": lambda df: find_contamination(
        df, create_text_df(df.sparkSession, {0: generate_text(1, 20)}, "item_id")
    ),
    "jaccard": similarity_groups,
    "line_dedup": remove_repeated_lines,
    "mixing": lambda df: mix_sources(df, {"web": 1, None: 1}).documents,
    "substring_dedup": remove_repeated_substrings,
}


def create_edge_case_documents(spark, rows=ROWS) -> DataFrame:
    documents = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).coalesce(2)
    return documents.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


@pytest.mark.parametrize("name", ROW_LEVEL_TRANSFORMS)
def test_row_level_transforms_preserve_all_rows(spark, name):
    assert collect_sorted_tuples(
        ROW_LEVEL_TRANSFORMS[name](create_edge_case_documents(spark)), "doc_id"
    ) == [(1,), (1,), (2,), (2,), (3,), (4,), (None,)]


@pytest.mark.parametrize("name", DOCUMENT_LEVEL_TRANSFORMS)
def test_document_level_transforms_return_one_row_per_non_null_id(spark, name):
    assert collect_sorted_tuples(
        DOCUMENT_LEVEL_TRANSFORMS[name](create_edge_case_documents(spark)), "doc_id"
    ) == [(1,), (2,), (3,), (4,)]


@pytest.mark.parametrize("name", ROW_LEVEL_TRANSFORMS | DOCUMENT_LEVEL_TRANSFORMS)
def test_empty_input_returns_no_rows(spark, name):
    assert (ROW_LEVEL_TRANSFORMS | DOCUMENT_LEVEL_TRANSFORMS)[name](
        create_edge_case_documents(spark, [])
    ).collect() == []


def test_deduplication_keeps_max_text_per_doc_id(spark):
    deduplicated_df = deduplicate_by_doc_id(
        create_edge_case_documents(spark, ROWS[:-1])
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMN_NAMES,
    ]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "source") == [
        ROWS[0],
        ROWS[3],
        ROWS[5],
    ]
