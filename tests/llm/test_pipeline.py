"""Test that each corpus pipeline stage removes exactly the test data it targets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from pitchlake.sources.scratch import materialize
from tests.llm.test_odd_rows import CONFLICTING_COLUMN_NAMES, create_edge_case_documents
from tests.llm.texts import collect_by_id, create_text_df, generate_text, split

FOOTER = "Follow us for more stories like this one, every day"
QUESTION = generate_text(100, 14)
TEXTS = {
    1: f"{generate_text(1, 200)}\n{FOOTER}",
    2: f"{generate_text(2, 200)}\n{FOOTER}!",
    3: "buy now " * 50,
    4: None,
    5: f"{generate_text(1, 200)}\n{FOOTER}",
    6: f"{generate_text(2, 200)} and a few more words",
    7: f"{generate_text(7, 200)} {QUESTION}",
    8: generate_text(8, 30_000),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    columns = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("web"),
        "n_chars": F.length("text").cast("long"),
    }
    create_text_df(spark, TEXTS).withColumns(columns).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_text_df(spark, {0: QUESTION}, "item_id").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_filter_stages_preserve_schema_and_retain_expected_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, ids_by_stage = documents.dtypes, []
    for _, stage in STAGES[:-1]:
        documents = materialize(stage(spark, documents, data_dir))
        assert documents.dtypes == input_dtypes
        ids_by_stage.append(sorted(collect_by_id(documents)))
    assert ids_by_stage == [
        [1, 2, 5, 6, 7, 8],
        [1, 2, 6, 7, 8],
        [1, 2, 7, 8],
        [1, 2, 8],
    ]

    expected = {1: TEXTS[1], 2: generate_text(2, 200), 8: TEXTS[8]}
    assert {
        doc_id: (row["text"], row["n_chars"])
        for doc_id, row in collect_by_id(documents).items()
    } == {doc_id: (text, len(text)) for doc_id, text in expected.items()}


def test_pipeline_upsamples_filtered_corpus_to_150_percent(spark, data_dir):
    pieces = run(spark, data_dir).collect()
    assert {piece.doc_id for piece in pieces} == {1, 2, 8}
    assert sum(len(split(piece.text)) for piece in pieces) == 1.5 * (
        30_400 + len(split(FOOTER))
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", {1, 2, 4, None}),
        ("line_dedup", {1, 2, 3, 4}),
        ("near_duplicates", {1, 2, 3, 4}),
        ("decontamination", {1, 2, 3, 4}),
        ("source_mixing", {1, 2, 4}),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, data_dir, name, ids):
    stage = dict(STAGES)[name]
    rows = stage(spark, create_edge_case_documents(spark), data_dir).collect()
    assert {row.doc_id for row in rows} == ids
    assert name == "source_mixing" or {
        row[column] for row in rows for column in CONFLICTING_COLUMN_NAMES
    } == {"extra"}
    assert stage(spark, create_edge_case_documents(spark, []), data_dir).collect() == []
