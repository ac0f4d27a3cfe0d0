"""Test source mixing: hand-computed targets, exact quotas and the splitting tree's sampling distribution."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlake.llm.mixing import allocate_capped_shares, mix_sources
from pitchlake.llm.queries import source_mix, build_default_mix
from pitchlake.llm.splitting_tree import (
    sample_blocks,
    sample_multivariate_hypergeometric,
)
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, split
from tests.tables import collect_sorted_tuples

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
SOURCE_SCHEMA = "source_no long, source_size long, target double"


@pytest.mark.parametrize(
    ("total", "expected"),
    [(160, [20, 90, 50, 0]), (8, [5, 2, 1, 0]), (9999, [20, 90, 500, 0])],
)
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, total, expected):
    sources_df = spark.sql(
        "VALUES (5, 20), (2, 90), (1, 500), (0, 500) AS sources(weight, cap)"
    )
    shares_df = sources_df.select(
        allocate_capped_shares(sources_df, total, F.col("weight"), F.col("cap"))
    )
    assert [share for (share,) in shares_df.collect()] == expected


@pytest.mark.parametrize("scale", [1, 10**10])
def test_samples_have_hypergeometric_mean_and_variance(scale):
    rng = np.random.default_rng(0)
    population = np.array([50, 30, 0, 20]) * scale
    sample_size = 40 * scale
    samples = np.array(
        [
            sample_multivariate_hypergeometric(rng, population, sample_size)
            for _ in range(4000)
        ]
    )
    shares = population / population.sum()
    assert (samples.sum(axis=1) == sample_size).all()
    assert samples.mean(axis=0) == pytest.approx(sample_size * shares, rel=0.02)
    variance = (
        sample_size
        * shares
        * (1 - shares)
        * ((population.sum() - sample_size) / (population.sum() - 1))
    )
    assert samples.var(axis=0) == pytest.approx(variance, rel=0.1)


@pytest.mark.parametrize(
    ("shard_count", "group_size"), [(7, 100), (7, 1), (200, 2), (1, 2)]
)
def test_shards_are_balanced_and_blocks_are_unique_per_epoch(
    spark, shard_count, group_size
):
    sizes = np.array([10_003, 0, 7, 640, 5000])
    targets = np.array([20_006, 0, 9.6, 640, 1234.4])
    targets_df = spark.createDataFrame(
        list(zip(range(5), sizes.tolist(), targets.tolist())), SOURCE_SCHEMA
    ).coalesce(1)
    samples = sample_blocks(
        targets_df, block_words=16, shards=shard_count, seed=3, group_size=group_size
    )
    shards, positions, sources, epochs, blocks, word_counts = (
        samples.toPandas().to_numpy().T
    )

    assert np.ptp(np.bincount(shards, minlength=shard_count)) <= 1
    assert all(
        sorted(positions[shards == shard]) == list(range((shards == shard).sum()))
        for shard in set(shards)
    )
    assert len(set(zip(sources, epochs, blocks))) == len(blocks)
    assert (blocks * 16 + word_counts <= sizes[sources]).all()
    assert np.bincount(sources, word_counts).tolist() == [20_006, 0, 10, 640, 1234]


def test_deep_tree_distributes_source_like_a_random_shuffle(spark):
    targets_df = spark.range(10, numPartitions=1).selectExpr(
        "id AS source_no", "10000L AS source_size", "1e4 AS target"
    )
    samples = (
        sample_blocks(targets_df, block_words=1, shards=5000, group_size=4)
        .where("source_no = 5")
        .toPandas()
    )
    assert sorted(samples["block"]) == list(range(10_000))
    assert np.bincount(samples["shard"], minlength=5000).var() == pytest.approx(
        20 * 0.1 * 0.9, rel=0.1
    )


def test_supports_a_distinct_source_per_document(spark):
    documents = spark.range(250_000).selectExpr(
        "id AS doc_id", "id AS source", "repeat('word ', 1 + id % 3) AS text"
    )
    pieces = mix_sources(documents, F.col("source_size"), budget=2, max_epochs=2).pieces
    word_counts_df = pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    assert word_counts_df.where("taken = 2 * (1 + doc_id % 3)").count() == 250_000


@pytest.mark.parametrize("weight", [-1, float("nan"), float("inf")])
def test_rejects_negative_or_non_finite_weights(spark, weight):
    with pytest.raises(ValueError, match="finite"):
        mix_sources(
            spark.sql("SELECT 1L AS doc_id, 'web' AS source, 'word' AS text"),
            {"web": weight},
        )


def test_targets_follow_code_point_order_with_null_last(spark):
    sizes = {"B": 100, "a": 400, "é": 500, None: 1000}
    rows = [
        (doc_id, source, generate_text(doc_id, size))
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    targets = collect_sorted_tuples(
        build_default_mix(spark.createDataFrame(rows, DOCUMENT_SCHEMA)).documents,
        "doc_id",
        "target",
    )
    assert targets == [(0, 200), (1, 700), (2, 350), (3, 1750)]


def test_shards_contain_sampled_words_regardless_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed * seed % 97) for seed in range(80)),
        generate_text(0, 3000),
    ]
    rows = [
        (doc_id, ("web", "web", "books", None, "spam")[doc_id % 5], text)
        for doc_id, text in enumerate(texts)
    ]

    def build_mix(documents):
        return mix_sources(
            documents,
            {"web": 1, "books": 6, None: 1},
            budget=0.6,
            max_epochs=2,
            block_words=16,
        )

    mix = build_mix(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    pieces = mix.shards().collect()
    for piece in pieces:
        assert (
            split(piece.text)
            == split(texts[piece.doc_id])[
                piece.first_word : piece.first_word + piece.n_words
            ]
        )

    sample_counts = Counter(
        (row.source, row.doc_id, row.first_word + offset)
        for row in pieces
        for offset in range(row.n_words)
    )
    words_per_source = Counter(source for source, *_ in sample_counts.elements())
    assert words_per_source == +Counter(
        {
            source: round(target)
            for source, target in collect_sorted_tuples(
                mix.documents, "source", "target"
            )
        }
    )
    assert max(sample_counts.values()) == 2 and "spam" not in words_per_source
    assert sorted(pieces) == sorted(
        build_mix(spark.createDataFrame(rows[::-1], DOCUMENT_SCHEMA).repartition(5))
        .shards()
        .collect()
    )


def test_job_meets_all_targets_on_sample_data(spark, sample_dir, sample_texts):
    result = source_mix(spark, sample_dir).toPandas()
    assert dict(zip(result["doc_id"], result["size"])) == {
        doc_id: len(split(text)) for doc_id, text in sample_texts.items()
    }
    assert (result["taken"] <= 2 * result["size"]).all()
    source_totals = result.groupby("source").agg({"taken": "sum", "target": "max"})
    assert (source_totals["taken"] - source_totals["target"]).abs().max() <= 0.5
    assert source_totals["target"].sum() == pytest.approx(1.5 * result["size"].sum())
