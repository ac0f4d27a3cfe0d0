"""Test quality metrics against a reference implementation, and filter decisions on deliberately corrupted text."""

from __future__ import annotations

import base64
import random
from collections import Counter

from pitchlake.llm.quality import filter_by_quality, measure_quality
from pitchlake.llm.queries import document_quality
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_text_df,
    numbered,
    generate_text,
    split,
)


def compute_expected_counts(text: str | None) -> dict:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def assert_counts(actual: dict, texts: dict) -> None:
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        assert row.items() >= compute_expected_counts(texts[doc_id]).items()
        assert not (row["kept"] and row["base_failed"])


def generate_noise(num_words: int) -> str:
    rng = random.Random(num_words)
    return " ".join(
        base64.b85encode(rng.randbytes(12)).decode() for _ in range(num_words)
    )


def test_counts_match_reference_on_edge_cases(spark):
    phrase = generate_text(1, 12)
    boundary_texts = [
        f"{phrase} a {generate_text(2, num_words)} b {phrase}" for num_words in (53, 54)
    ]
    texts = numbered(
        [
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            "a\na\n \n \na\r\n<a>#",
            "la " * 9,
            "La la " * 4,
            phrase,
            phrase,
        ]
    )
    assert [
        compute_expected_counts(text)["base_failed"] for text in boundary_texts
    ] == [True, False]
    assert_counts(collect_by_id(measure_quality(create_text_df(spark, texts))), texts)


def test_job_matches_reference_counts_and_quality_labels_on_sample_data(
    spark, sample_dir, sample_texts
):
    actual = collect_by_id(document_quality(spark, sample_dir))
    assert_counts(actual, sample_texts)
    high_quality = collect_by_id(
        spark.read.parquet(f"{sample_dir}/labels.parquet").filter("quality = 1")
    )
    assert all(
        actual[doc_id]["kept"] or actual[doc_id]["base_failed"]
        for doc_id in high_quality
    )
    low_quality = collect_by_id(
        spark.read.parquet(f"{sample_dir}/labels.parquet").filter("quality = 0")
    )
    assert sum(actual[doc_id]["kept"] for doc_id in low_quality) < 0.05 * len(
        low_quality
    )


def test_rejects_repetitive_separators_but_keeps_dialogue_and_formulas(spark):
    rng = random.Random(0)
    words = generate_text(7, 600).split()
    operators = [
        f"{prefix} {operator} {suffix}"
        for prefix in ")]}'"
        for operator in "+-*/<>=&|"
        for suffix in "([{!"
    ]
    expected_reasons = {
        " | ".join(words): "repetitive_gaps",
        " ".join(word + 3 * rng.choice("#$%&*") for word in words): "repetitive_gaps",
        "\r\n".join(
            f'"{generate_text(seed, 4)}," {generate_text(-seed, 2)}.'
            for seed in range(1, 100)
        ): None,
        "  ".join(words): None,
        "".join(word + rng.choice(operators) for word in words): None,
    }
    actual = collect_by_id(
        measure_quality(create_text_df(spark, dict(enumerate(expected_reasons))))
    )
    assert [row["reason"] for _, row in sorted(actual.items())] == list(
        expected_reasons.values()
    )


def test_compression_rules_reject_text_that_passes_word_rules(spark):
    def generate_templated_text(num_entries: int) -> str:
        return " ".join(f"entry number {i} of the list" for i in range(num_entries))

    expected_reasons = {
        generate_text(1, 20): None,
        generate_text(2, 400): None,
        generate_text(3, 30_000): None,
        generate_text(4, 19): "too_short",
        "buy now " * 40: "repeated_words",
        generate_templated_text(300): "repetitive",
        generate_noise(200): "incompressible",
        f"{generate_text(5, 3000)} {generate_templated_text(400)}": "repetitive_chunks",
        f"{generate_text(6, 3000)} {generate_noise(700)}": "incompressible_chunks",
    }
    documents = create_text_df(spark, dict(enumerate(expected_reasons)))
    assert [
        row["reason"]
        for _, row in sorted(collect_by_id(measure_quality(documents)).items())
    ] == list(expected_reasons.values())
    assert sorted(collect_by_id(filter_by_quality(documents))) == [0, 1, 2]
