"""Test aggregations and joins on packed records against dictionary-based reference results."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitchlake.llm.arrays import (
    SortedHashIndex,
    dense_rank_hashes,
    argsort_hash_runs,
    mix64,
)
from pitchlake.llm.blocks import DIRECT_SHARDS_CONF, pack, packed_ddl, unpack
from pitchlake.llm.sharded import (
    Lookup,
    ShardedTable,
    to_structured_array,
    found_in,
    matches,
    sum_by_key,
)


@pytest.mark.parametrize("size", [0, 1, 255, 256, 5000])
def test_sorts_hashes_that_differ_only_in_low_bits(size):
    high_bits, low_bits = np.random.default_rng(size).integers(
        0, 16, (2, size), np.uint64
    )
    hashes = high_bits << 60 | low_bits
    assert (
        argsort_hash_runs(hashes)[0].tolist()
        == np.argsort(hashes, kind="stable").tolist()
    )
    assert (
        dense_rank_hashes(hashes).tolist()
        == np.unique(hashes, return_inverse=True)[1].tolist()
    )


@pytest.mark.parametrize("size", [0, 1, 255, 256, 5000])
def test_sorted_hash_index_finds_clustered_hashes(size):
    base_hashes = mix64(np.arange(1, 3000, dtype=np.uint64))
    lookup_keys = np.append(
        (base_hashes[:, None] + np.arange(3, dtype=np.uint64)).ravel(),
        np.array([0, 2**64 - 1], np.uint64),
    )
    stored = np.sort(lookup_keys[:size])
    positions = {key: pos for pos, key in enumerate(stored)}
    assert SortedHashIndex(stored).places_of(lookup_keys).tolist() == [
        positions.get(key, size) for key in lookup_keys
    ]


@pytest.mark.parametrize(
    "stored",
    [[], [9, 2, 2**32 - 1], [7, 7, 0, 3, 3, 3, 9]],
    ids=["none", "distinct", "equal"],
)
def test_hash_lookup_returns_exactly_the_matching_pairs(stored):
    lookup_keys = [3, 9, 5, 3 + 2**20, 7, 2**32 - 1, 3, 0]
    actual = zip(
        *matches(np.array(stored, np.uint32), np.array(lookup_keys, np.uint32))
    )
    assert [*actual] == [
        (i, j)
        for j, key in enumerate(lookup_keys)
        for i, stored_key in enumerate(stored)
        if key == stored_key
    ]


@pytest.mark.parametrize("direct_shards", [100, 2], ids=["direct", "by relays"])
def test_joins_records_with_per_key_totals_across_shards(
    spark, settings, direct_shards
):
    settings({DIRECT_SHARDS_CONF: direct_shards})
    record_dtype = np.dtype([("key", "<u8"), ("times", "<i8")])
    keys = mix64(np.arange(700, dtype=np.uint64) ** 2 % 90)
    columns = pack(
        to_structured_array({"key": keys, "times": np.ones(700, int)}, record_dtype),
        np.arange(700) // 100,
    )
    packed_df = spark.createDataFrame(
        pa.table(columns, ["block", "shard", *record_dtype.names]),
        packed_ddl(record_dtype),
    )
    table = ShardedTable(packed_df, record_dtype, shards=7)

    def sum_counts(fields):
        return sum_by_key(fields, "key", "times")

    totals_lookup = Lookup(
        np.dtype([("key", "<u8")]),
        np.dtype([("times", "<i8")]),
        ask=lambda fields: fields,
        answer=lambda requests, stored: found_in(
            sum_counts(stored), "key", requests["key"], "times"
        ),
    )
    actual = sum_counts(
        unpack(
            table.join(
                table.map(sum_counts, record_dtype),
                totals_lookup,
                sum_counts,
                record_dtype,
            ).rows.toArrow(),
            record_dtype,
        )
    )
    assert dict(zip(actual["key"], actual["times"])) == {
        key: count**2 for key, count in Counter(keys).items()
    }
