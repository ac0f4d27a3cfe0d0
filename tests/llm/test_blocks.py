"""Test that results are independent of the block count and of whether lookup requests are direct or relayed."""

from __future__ import annotations

from collections import Counter

import pytest

from pitchlake.llm.blocks import BLOCK_BYTES_CONF, DIRECT_SHARDS_CONF, DocumentBlocks
from pitchlake.llm.corpus import apply_with_unique_ids
from pitchlake.llm.substring_dedup import remove_repeated_substrings
from pitchlake.llm.suffix_tree import fit_suffix_tree
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_text_df,
    numbered,
    generate_text,
    mutate_words,
)


@pytest.mark.parametrize(
    "operator", [remove_repeated_substrings, lambda df: fit_suffix_tree(df).score(df)]
)
def test_results_are_unchanged_with_small_blocks_and_relays(spark, settings, operator):
    texts = [
        *EDGE_CASE_TEXTS,
        *(mutate_words(generate_text(seed % 9, 120), 5, seed) for seed in range(60)),
    ]
    documents_df = create_text_df(spark, numbered(texts))
    expected = collect_by_id(operator(documents_df))
    settings({BLOCK_BYTES_CONF: 1500, DIRECT_SHARDS_CONF: 4})
    assert collect_by_id(operator(documents_df)) == expected


def test_duplicate_rows_do_not_skew_block_sizes(spark, settings):
    def get_block_sizes(df):
        return DocumentBlocks(df).map(
            lambda block: [block.doc_ids, [len(block.texts)] * len(block.texts)],
            "doc_id long, n long",
        )

    settings({BLOCK_BYTES_CONF: 4000})
    documents_df = spark.range(3000, numPartitions=2).selectExpr(
        "if(id < 2000, 7, NULL) AS doc_id", "'the same' AS text"
    )
    actual = apply_with_unique_ids(documents_df, get_block_sizes).collect()
    assert Counter(row.doc_id for row in actual) == {7: 2000, None: 1000}
    assert max(row.n for row in actual) < 200
