"""Test that winnowing finds exactly the same matching windows as a brute-force search."""

from __future__ import annotations

import random
import re

import pytest

from pitchlake.llm.decontamination import (
    Winnowing,
    drop_contaminated,
    find_contamination,
)
from pitchlake.llm.queries import benchmark_overlap
from pitchlake.plain_sql import load_job_sql
from tests.compare import assert_same_table, sql_result
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_text_df,
    lower,
    numbered,
    generate_text,
)


def brute_force_search(
    text: str | None, items: dict, window: int
) -> tuple[int, set[int], list[int]]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items.items()
    ):
        window_size = min(window, len(item_words))
        windows = {
            item_words[start : start + window_size]
            for start in range(len(item_words) - window_size + 1)
        } - {()}
        for start in range(len(words) - window_size + 1):
            if words[start : start + window_size] in windows:
                matched_positions.update(range(start, start + window_size))
                item_ids.add(item_id)
    return len(words), matched_positions, sorted(item_ids)


@pytest.mark.parametrize(
    "winnowing", [Winnowing(), Winnowing(window=7, gram=2), Winnowing(window=6, gram=6)]
)
def test_matches_brute_force_with_frequent_hash_ties(spark, settings, winnowing):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(0)

    def make_repetitive_text(num_words: int) -> str:
        return "".join(
            rng.choice(("ab", "Ab", "é")) + rng.choice((" ", ", ", "_", "\n"))
            for _ in range(num_words)
        )

    items = numbered(
        [
            *map(make_repetitive_text, (6, 8, 9, 10, 11, 14, 30)),
            "ONE",
            "nul",
            "no break",
            None,
            "",
            "?",
        ]
    )
    texts = numbered(
        [
            *EDGE_CASE_TEXTS,
            *(make_repetitive_text(rng.randrange(70)) for _ in range(150)),
            *items.values(),
        ]
    )
    actual = collect_by_id(
        find_contamination(
            create_text_df(spark, texts),
            create_text_df(spark, items, "item_id"),
            winnowing,
        )
    )

    for doc_id, text in texts.items():
        spans = actual[doc_id]["spans"]
        matched_positions = {
            position for span in spans for position in range(span["start"], span["end"])
        }
        expected = brute_force_search(text, items, winnowing.window)
        assert (
            actual[doc_id]["n_words"],
            matched_positions,
            actual[doc_id]["item_ids"],
        ) == expected
        assert all(
            span["end"] < next_span["start"]
            for span, next_span in zip(spans, spans[1:])
        )


def test_drops_ten_word_overlap_and_keeps_nine_word_overlap(spark):
    words = generate_text(1, 40).split()
    texts = {
        count: f"{generate_text(2, 30)} x {' '.join(words[5 : 5 + count])} x"
        for count in (9, 10)
    }
    null_id_items_df = spark.createDataFrame(
        [(None, " ".join(words))] * 2, "item_id long, text string"
    )
    assert list(
        collect_by_id(drop_contaminated(create_text_df(spark, texts), null_id_items_df))
    ) == [9]
    assert (
        drop_contaminated(
            create_text_df(spark, texts), null_id_items_df.limit(0)
        ).count()
        == 2
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    expected = sql_result(load_job_sql(benchmark_overlap), sample_dir)
    assert_same_table(benchmark_overlap(spark, sample_dir).toArrow(), expected)
