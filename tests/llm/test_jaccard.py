"""Test the prefix-filter similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from pitchlake.llm.components import connected_components
from pitchlake.llm.jaccard import (
    SimilaritySettings,
    find_similar_pairs,
    similarity_groups,
)
from pitchlake.llm.queries import near_duplicate_groups
from pitchlake.plain_sql import load_job_sql
from pitchlake.sources.scratch import workspace
from tests.compare import assert_same_table, sql_result
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_text_df,
    lower,
    numbered,
    generate_text,
    split,
    mutate_words,
)
from tests.tables import collect_sorted_tuples


def shingles(text: str | None, size: int) -> frozenset:
    words = split(lower(text))
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    ) - {()}


def links_among(
    shingle_sets: dict[int, frozenset], threshold: float
) -> dict[tuple[int, int], float]:
    pairs = combinations(
        sorted(doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2
    )
    scores = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    }
    return {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    }


def reference_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for edge in edges:
        min_root, max_root = sorted(roots[node] for node in edge)
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def near_duplicate_corpus() -> dict:
    """Build clusters near the threshold, a transitive chain with disjoint ends, a pair at exactly 0.85, and duplicates."""
    chain_words = generate_text(3, 200).split()
    distinct_words = [f"w{index}" for index in range(23)]
    return numbered(
        [
            *EDGE_CASE_TEXTS * 2,
            *(
                mutate_words(generate_text(1, 110), 1 + seed % 6, seed)
                for seed in range(150)
            ),
            *(mutate_words(generate_text(2, 25), seed % 3, seed) for seed in range(40)),
            *(" ".join(chain_words[start : start + 60]) for start in range(0, 120, 4)),
            *(
                f"{generate_text(4, 50)} {generate_text(seed, seed)}"
                for seed in range(5, 30)
            ),
            " ".join(distinct_words),
            " ".join(distinct_words[:20]),
            "Two Words",
            "two\twords",
        ]
    )


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(4, 0.85), SimilaritySettings(1, 0.5)]
)
def test_similarity_groups_match_brute_force(spark, similarity):
    texts = near_duplicate_corpus()
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words)
        for doc_id, text in texts.items()
    }
    roots = reference_components(
        shingle_sets, links_among(shingle_sets, similarity.threshold)
    )
    expected = {
        doc_id: {"n_shingles": len(shingle_sets[doc_id]), "component_id": roots[doc_id]}
        for doc_id in texts
    }
    assert (
        collect_by_id(similarity_groups(create_text_df(spark, texts), similarity))
        == expected
    )


def test_similar_pairs_match_brute_force_over_distinct_shingle_sets(spark):
    texts = near_duplicate_corpus()
    representative_ids = {
        shingles(texts[doc_id], 5): doc_id for doc_id in sorted(texts, reverse=True)
    }
    pairs_df, members_df = find_similar_pairs(create_text_df(spark, texts))

    expected = links_among(
        {doc_id: shingle_set for shingle_set, doc_id in representative_ids.items()}, 0.8
    )
    assert collect_sorted_tuples(pairs_df, "doc_id", "other_id", "jaccard") == sorted(
        (*pair, score) for pair, score in expected.items()
    )
    for doc_id, row in collect_by_id(members_df).items():
        assert row["representative_id"] == (
            representative_ids[shingles(texts[doc_id], 5)]
            if row["n_shingles"]
            else doc_id
        )


def test_connected_components_on_long_paths_and_random_graph(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(100, 164), 64)
    edges = [
        *zip(range(63), range(1, 64)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(80)),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    with workspace(spark) as scratch:
        actual = collect_sorted_tuples(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), scratch
            )
        )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_near_duplicate_groups_matches_reference_sql(spark, sample_dir):
    expected = sql_result(load_job_sql(near_duplicate_groups), sample_dir)
    assert_same_table(near_duplicate_groups(spark, sample_dir).toArrow(), expected)
