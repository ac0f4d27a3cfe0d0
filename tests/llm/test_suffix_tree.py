"""Test the distributed suffix tree against an in-memory reference, and against its unigram baseline on held-out text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from pitchlake.llm.queries import language_model_scores
from pitchlake.llm.suffix_tree import TreeSettings, fit_suffix_tree
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_text_df,
    lower,
    numbered,
    generate_text,
    split,
)

END = " "


def tokenize(text: str | None) -> list[str]:
    return [*split(lower(text)), END]


class ReferenceSuffixTree:
    def __init__(self, texts, settings: TreeSettings):
        self.settings = settings
        self.counts = defaultdict(Counter)
        for history, token in (event for text in texts for event in self.events(text)):
            for start in range(len(history) + 1):
                self.counts[history[start:]][token] += 1

        gains, self.kept = Counter(), set()
        for context in sorted(filter(None, self.counts), key=len, reverse=True):
            next_token_counts = self.counts[context]
            if next_token_counts.total() >= max(2, settings.min_count):
                for token in next_token_counts.elements():
                    gains[context] += math.log(
                        self.chance(context, token, 1)
                        / self.chance(context[1:], token, 1)
                    )
                if gains[context] >= settings.min_divergence:
                    self.kept.add(context)
                    gains[context[1:]] += gains[context]

    def events(self, text):
        tokens = (END, *tokenize(text))
        depth = self.settings.max_depth
        return (
            (tokens[max(pos - depth, 0) : pos], tokens[pos])
            for pos in range(1, len(tokens))
        )

    def chance(self, context, token, held_out_count=0):
        next_token_counts = self.counts[context]
        pseudo_count = self.settings.pseudo_count
        count = next_token_counts[token] - held_out_count
        total = next_token_counts.total() - held_out_count
        if not context:
            return (count + pseudo_count) / (
                total + pseudo_count * (len(next_token_counts) + 1)
            )
        num_distinct = len(next_token_counts) - (held_out_count and not count)
        return (
            max(count - 1, 0)
            + 2 * num_distinct * self.chance(context[1:], token, held_out_count)
        ) / (total + num_distinct)

    def state(self, history):
        depth = 0
        while depth < len(history) and history[-depth - 1 :] in self.kept:
            depth += 1
        return history[len(history) - depth :]

    def score(self, text):
        return sum(
            math.log10(self.chance(self.state(history), token))
            for history, token in self.events(text)
        )


def phrases(seed: int) -> str:
    rng = random.Random(seed)
    common_phrases = (
        "over the old bridge",
        "under the old oak",
        "The old mill",
        "by the new road",
    )
    return " ".join(
        f"{rng.choice(common_phrases)} {generate_text(rng.random(), 2)}"
        for _ in range(rng.randrange(12))
    )


@pytest.mark.parametrize(
    "tree_settings", [TreeSettings(), TreeSettings(max_depth=2, min_count=47)]
)
def test_scores_match_reference_tree(spark, tree_settings):
    training_texts = numbered([*EDGE_CASE_TEXTS, *map(phrases, range(150))])
    texts = numbered([*EDGE_CASE_TEXTS, *map(phrases, range(140, 190))])
    reference = ReferenceSuffixTree(training_texts.values(), tree_settings)
    assert (
        max(map(len, reference.kept)) == tree_settings.max_depth
        and len(reference.kept) < len(reference.counts) / 10
    )

    actual = collect_by_id(
        fit_suffix_tree(create_text_df(spark, training_texts), tree_settings).score(
            create_text_df(spark, texts)
        )
    )
    scores = {doc_id: row["score"] for doc_id, row in actual.items()}
    assert scores == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in texts.items()}
    )


@pytest.mark.parametrize("max_depth", [0, 1, 4])
def test_scores_match_reference_tree_across_depths(spark, max_depth):
    texts = numbered([*EDGE_CASE_TEXTS, *map(phrases, [*range(60), *range(5)] * 2)])
    tree_settings = TreeSettings(max_depth)
    reference = ReferenceSuffixTree(texts.values(), tree_settings)

    actual = collect_by_id(
        fit_suffix_tree(create_text_df(spark, texts), tree_settings).score(
            create_text_df(spark, texts)
        )
    )
    scores = {doc_id: row["score"] for doc_id, row in actual.items()}
    assert scores == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in texts.items()}
    )


def test_rare_divergent_context_is_not_pruned_in_large_corpus(spark):
    rare_texts = {1: "over the old bridge", 2: "under the old oak"}
    training_texts = numbered([*rare_texts.values()] * 8 + ["la " * 5000] * 100)

    actual = collect_by_id(
        fit_suffix_tree(create_text_df(spark, training_texts)).score(
            create_text_df(spark, {**rare_texts, 3: "over the old oak"})
        )
    )
    assert all(
        actual[doc_id]["score"] > actual[doc_id]["root_score"] + 10
        for doc_id in rare_texts
    )
    assert actual[1]["score"] > actual[3]["score"] + 0.5


def test_input_scans_are_shared_across_depths(spark):
    texts = numbered([*map(phrases, range(20))])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents = create_text_df(spark, texts)
    fit_suffix_tree(documents.mapInArrow(count_rows, documents.schema))
    assert 0 < rows_read.value <= 6 * len(texts)


@pytest.mark.parametrize("max_depth", [1, 3])
def test_fit_scans_input_once_for_size_and_once_for_tokens(spark, max_depth):
    texts = numbered([*map(phrases, range(20))])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents = create_text_df(spark, texts)
    fit_suffix_tree(
        documents.mapInArrow(count_rows, documents.schema), TreeSettings(max_depth)
    )
    assert rows_read.value == 2 * len(texts)


def test_rows_with_duplicate_ids_are_scored_independently(spark):
    texts = {seed: phrases(seed) for seed in range(3)}
    tree = fit_suffix_tree(create_text_df(spark, texts))
    expected_by_seed = collect_by_id(tree.score(create_text_df(spark, texts)))

    ids_and_seeds = [(5, 0), (5, 0), (5, 1), (None, 2), (None, 2)]
    documents = spark.createDataFrame(
        [(doc_id, texts[seed]) for doc_id, seed in ids_and_seeds],
        "doc_id long, text string",
    )
    actual = Counter(
        (row.doc_id, row.score) for row in tree.score(documents.coalesce(2)).collect()
    )
    assert actual == Counter(
        (doc_id, expected_by_seed[seed]["score"]) for doc_id, seed in ids_and_seeds
    )


def test_tree_fit_on_empty_corpus_has_no_known_tokens(spark):
    (row,) = (
        fit_suffix_tree(create_text_df(spark, {}))
        .score(create_text_df(spark, {1: "two words"}))
        .collect()
    )
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0)


def test_job_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir, sample_texts
):
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_counts = Counter(
        token
        for doc_id in sample_texts.keys() - held_out_ids
        for token in tokenize(sample_texts[doc_id])
    )
    total = train_counts.total()

    actual = collect_by_id(language_model_scores(spark, sample_dir))
    for doc_id, text in sample_texts.items():
        row, token_counts = actual[doc_id], [
            train_counts[token] for token in tokenize(text)
        ]
        assert (row["held_out"], row["train_tokens"]) == (doc_id in held_out_ids, total)
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        probabilities = (
            (count + 0.1) / (total + 0.1 * (len(train_counts) + 1))
            for count in token_counts
        )
        assert row["base_score"] == pytest.approx(
            sum(map(math.log10, probabilities)), rel=1e-10
        )
    assert (
        sum(
            actual[doc_id]["score"] - actual[doc_id]["base_score"]
            for doc_id in held_out_ids
        )
        > 0
    )
