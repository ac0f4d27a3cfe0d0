"""Test the suffix array against a naive sort, and substring deduplication against a brute-force sliding window."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from pitchlake.llm.queries import repeated_passages
from pitchlake.llm.substring_dedup import remove_repeated_substrings
from pitchlake.llm.suffix_array import build_suffix_array
from pitchlake.operators.partitioning import HOT_KEY_ROWS_CONF
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_text_df,
    numbered,
    generate_text,
    mutate_words,
)


def remove_duplicate_substrings_brute_force(
    texts: dict, length: int
) -> dict[int, dict]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows, duplicate_mask = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ], bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + length] = b"\1" * length
        seen.update(windows)
        results[doc_id] = {
            "n_bytes": len(data),
            "removed": [
                {"start": span.start(), "end": span.end()}
                for span in re.finditer(b"\1+", duplicate_mask)
            ],
            "kept": bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        }
    return results


@search_settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from((1, 1, 2, 3, 2**30)), max_size=80))
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize(
    ("length", "hot_count"), [(50, 20_000), (50, 3), (9, 40), (120, 20_000)]
)
def test_substring_deduplication_matches_brute_force(
    spark, settings, length, hot_count
):
    settings({HOT_KEY_ROWS_CONF: hot_count})
    rng = random.Random(length)
    passage = generate_text(1, 80)
    long_text = generate_text(2, 20_000)
    texts = numbered(
        [
            *EDGE_CASE_TEXTS * 2,
            *(
                f"{generate_text(seed, 9)}{passage[seed : seed + rng.randrange(200)]}{generate_text(-seed, 9)}"
                for seed in range(3, 90)
            ),
            *(mutate_words(passage, 2, seed) for seed in range(30)),
            *(
                "".join(rng.choices("\0a", (1, 14), k=rng.randrange(300)))
                for _ in range(40)
            ),
            *(
                "q" * size
                for size in (length - 1, length - 1, length, length, length + 1)
            ),
            long_text,
            mutate_words(long_text, 200, 0),
            generate_text(99, 30) * 3,
        ]
    )
    assert collect_by_id(
        remove_repeated_substrings(create_text_df(spark, texts), length)
    ) == remove_duplicate_substrings_brute_force(texts, length)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    expected = {
        doc_id: {
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for doc_id, row in remove_duplicate_substrings_brute_force(
            sample_texts, 50
        ).items()
    }
    assert collect_by_id(repeated_passages(spark, sample_dir)) == expected
