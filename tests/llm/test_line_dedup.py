"""Test the edit-distance join against a brute-force pairwise Levenshtein comparison."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from pitchlake.llm.edit_distance import is_within_edit_distance
from pitchlake.llm.line_dedup import (
    LineMatchSettings,
    drop_duplicate_lines,
    find_duplicate_lines,
    remove_repeated_lines,
)
from pitchlake.operators.partitioning import HOT_KEY_ROWS_CONF
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_text_df,
    numbered,
    generate_text,
    split,
)
from tests.tables import collect_sorted_tuples


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for diagonal, above, right_char in zip(prev_row, prev_row[1:], right):
            row.append(
                min(diagonal + (left_char != right_char), above + 1, row[-1] + 1)
            )
    return row[-1]


def with_typos(line: str, num_typos: int, rng: random.Random) -> str:
    for _ in range(num_typos):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(("", "a", "é", "🎉"))
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def find_duplicate_lines_brute_force(
    texts: dict, match: LineMatchSettings
) -> list[tuple]:
    lines = [
        (doc_id, line_no, line)
        for doc_id in sorted(texts)
        for line_no, line in enumerate((texts[doc_id] or "").split("\n"))
        if split(line)
    ]
    # DuckDB computes edit distance on bytes, so map each character to a unique single byte first.
    char_to_byte = {
        ord(char): code
        for code, char in enumerate(
            {char for *_, line in lines for char in line}, start=1
        )
    }
    table = pa.table(
        {
            "place": range(len(lines)),
            "line": [line.translate(char_to_byte) for *_, line in lines],
        }
    )
    duplicates = duckdb.from_arrow(table).query(
        "lines",
        f"""SELECT b.place, bool_or(a.line = b.line) FROM lines a JOIN lines b ON a.place < b.place
        WHERE a.line = b.line OR least(len(a.line), len(b.line)) >= {match.min_length}
            AND abs(len(a.line) - len(b.line)) <= {match.max_edits} AND levenshtein(a.line, b.line) <= {match.max_edits}
        GROUP BY 1 ORDER BY 1""",
    )
    return [(*lines[index][:2], is_exact) for index, is_exact in duplicates.fetchall()]


@search_settings(max_examples=2000, deadline=None, database=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 6))
def test_banded_edit_distance_matches_full_levenshtein(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        levenshtein(left, right) <= max_edits
    )


@pytest.mark.parametrize(
    ("match", "crowd_size"),
    [
        (LineMatchSettings(), 20_000),
        (LineMatchSettings(), 5),
        (LineMatchSettings(max_edits=4, min_length=12), 20_000),
    ],
)
def test_duplicate_lines_match_brute_force(spark, settings, match, crowd_size):
    settings({HOT_KEY_ROWS_CONF: crowd_size})
    rng = random.Random(match.max_edits)
    originals = [
        generate_text(seed, 30)[:length]
        for seed, length in enumerate((5, 12, 29, 30, 31, 47, 90))
    ] + ["ab" * 20]
    lines = [
        with_typos(rng.choice(originals), rng.randrange(7), rng) for _ in range(500)
    ]
    hot_key_lines = [
        f"you are our dear visitor number {rng.randrange(10**7):07}" for _ in range(400)
    ]
    lines = rng.sample(lines + hot_key_lines + ["", " "] * 20, 940)
    texts = numbered(
        [
            *EDGE_CASE_TEXTS * 2,
            *("\n".join(lines[start : start + 10]) for start in range(0, 940, 10)),
        ]
    )

    expected = find_duplicate_lines_brute_force(texts, match)
    assert {is_exact for *_, is_exact in expected} == {True, False}
    assert (
        collect_sorted_tuples(find_duplicate_lines(create_text_df(spark, texts), match))
        == expected
    )


def test_keeps_first_occurrence_and_preserves_other_lines(spark):
    footer = "Subscribe to our letter for more in 2023"
    texts = {
        1: f"Alpha\n\n{footer}",
        2: f"{footer[:-1]}4\nBeta\n\nBeta\n",
        3: f"Alpha\n \n{footer}",
        4: None,
        5: "",
    }
    documents = create_text_df(spark, texts)
    assert collect_sorted_tuples(remove_repeated_lines(documents)) == [
        (1, 3, 0, 0, texts[1]),
        (2, 5, 1, 1, "Beta\n\n"),
        (3, 3, 2, 0, " "),
        (4, 0, 0, 0, None),
        (5, 1, 0, 0, ""),
    ]
    assert collect_sorted_tuples(drop_duplicate_lines(documents)) == [
        (1, texts[1]),
        (2, "Beta\n\n"),
        (4, None),
        (5, ""),
    ]
