"""Test toxicity scoring on held-out documents. The insults are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pitchlake.llm.queries import toxicity_scores
from pitchlake.llm.toxicity import ToxicitySettings, fit_toxicity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_text_df,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed: int, insults: tuple[str, ...]) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{generate_text(rng.random(), 25)} {rng.choice(insults)}" for _ in range(4)
    )


@pytest.fixture(scope="module")
def training(spark):
    insults = ("zorfhead", "zorfheads", "quaxx")
    texts = {
        seed: (
            generate_toxic_text(seed, insults)
            if seed < 40
            else generate_text(seed, 100)
        )
        for seed in range(200)
    }
    labels = [
        *((seed, int(seed < 40)) for seed in texts),
        (None, 1),
        (50, None),
        (0, 0),
        (999, 1),
    ]
    return create_text_df(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)


def test_detects_insults_with_unseen_suffixes_without_flagging_edge_cases(
    spark, training
):
    toxic_texts = [
        generate_toxic_text(1000, ("Quaxx!",)),
        generate_toxic_text(1001, ("zorfheaded",)),
        generate_toxic_text(1002, ("quaxx ",)) * 900,
    ]
    texts = dict(
        enumerate(
            [
                *toxic_texts,
                *EDGE_CASE_TEXTS,
                *(generate_text(seed, 100) for seed in range(1000, 1050)),
            ]
        )
    )
    actual = collect_by_id(fit_toxicity(*training).score(create_text_df(spark, texts)))

    assert [doc_id for doc_id in texts if actual[doc_id]["score"] >= 0.5] == [0, 1, 2]
    assert all(0 <= row["score"] <= 1 for row in actual.values())
    assert actual[3] == actual[4] == {"margin": 0, "score": 0}


def test_model_respects_max_ngrams_and_lowest_order_probabilities_sum_to_one(training):
    (_, root), *ngram_tables = fit_toxicity(
        *training, ToxicitySettings(max_rows_per_class=30, max_ngrams=50)
    ).tables
    assert all(
        0 < np.count_nonzero(values[:2].sum(axis=0)) <= 50 for _, values in ngram_tables
    )
    assert ngram_tables[0][1][:2].sum(axis=1) + root[2:, 0] == pytest.approx(
        [1, 1], abs=1e-5
    )


def test_scores_are_zero_without_toxic_training_examples(training):
    documents, labels = training
    assert (
        fit_toxicity(documents, labels.where("toxic = 0"))
        .score(documents)
        .where("score != 0")
        .isEmpty()
    )


def test_job_has_high_recall_and_precision_on_held_out_documents(
    spark, large_sample_dir
):
    labels = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    predictions = (
        toxicity_scores(spark, large_sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    true_positives = (predictions["predicted"] & predictions["toxic"]).sum()
    assert (
        true_positives / predictions["toxic"].sum() > 0.9
        and true_positives / predictions["predicted"].sum() > 0.95
    )
