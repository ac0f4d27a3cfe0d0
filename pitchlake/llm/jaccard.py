"""Exact Jaccard self-join on word shingles using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

Shingles are counted across the corpus and each set is sorted by ascending frequency. Two similar sets must then share
a shingle in their prefixes, so only the prefixes are joined. Shingles that occur once cannot match and are stored only
as a count, which leaves most documents with no prefix to join. Length, positional and suffix filters run inside the
join, and each remaining candidate pair is verified once.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    distinct,
    segment_sums,
)
from pitchlake.llm.blocks import Block, DocumentBlocks, occurrences
from pitchlake.llm.components import connected_components
from pitchlake.llm.corpus import deduplicate_by_doc_id
from pitchlake.llm.words import SPLIT_ON_WHITESPACE_LOWER, TokenizedTexts, ngram_hashes
from pitchlake.operators.partitioning import prepare_for_skew_join
from pitchlake.sources.scratch import (
    Workspace,
    materialize_and_clean_shuffle,
    workspace,
)

# The suffix filter hashes shingles into 256 buckets. These columns hold the parity of each bucket's count.
_PARITY_COLUMNS = ("parity_0", "parity_1", "parity_2", "parity_3")
_POSTING_FIELDS = ("token", "place", *_PARITY_COLUMNS)
_SHINGLE_SET_SCHEMA = f"""doc_id long, size long, digest binary, tokens array<long>,
    prefix array<struct<{", ".join(f"{name}: long" for name in _POSTING_FIELDS)}>>"""


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match when their sets of ``shingle_words``-word shingles reach the Jaccard ``threshold``.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with too few words forms a single shingle.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a numerator and denominator, to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def similarity_groups(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Clusters of near duplicates are never compared pairwise. Each document is first compared with the hub of each of
    its prefix shingles: the document in which that shingle has the lowest position. The full join then runs only
    between the resulting components.

    A null text or one with no words has no shingles and matches nothing. The threshold is inclusive. Documents go
    through :func:`deduplicate_by_doc_id` and may have any length. Empty input produces an empty result.
    """
    with workspace(documents.sparkSession) as scratch:
        prefix_join = _PrefixJoin(documents, similarity, scratch)
        hub_candidates = scratch.store(prefix_join.candidates_with_hubs())
        components = connected_components(
            scratch.store(prefix_join.verified(hub_candidates)), scratch
        )

        remaining_candidates = prefix_join.candidates_between(components).join(
            hub_candidates, ["doc_id", "other_id"], "left_anti"
        )
        edges = prefix_join.verified(scratch.store(remaining_candidates))
        component_edges = _map_to_roots(
            _map_to_roots(edges, "doc_id", components), "other_id", components
        )
        merged_components = connected_components(
            scratch.store(component_edges), scratch
        )

        members = prefix_join.members().withColumnRenamed(
            "representative_id", "component_id"
        )
        return materialize_and_clean_shuffle(
            _map_to_roots(
                _map_to_roots(members, "component_id", components),
                "component_id",
                merged_components,
            )
        )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to those sets.

    Each pair has a ``doc_id``, a larger ``other_id`` and their ``jaccard`` similarity. Documents with identical sets
    are represented by their smallest id, which the second DataFrame lists as ``representative_id`` alongside
    ``doc_id`` and ``n_shingles``. The number of pairs can be quadratic in the size of a near-duplicate cluster, which
    :func:`similarity_groups` avoids. Edge cases are handled as in that function.
    """
    with workspace(documents.sparkSession) as scratch:
        prefix_join = _PrefixJoin(documents, similarity, scratch)
        return materialize_and_clean_shuffle(
            prefix_join.measured(scratch.store(prefix_join.candidates_between(None)))
        ), materialize_and_clean_shuffle(prefix_join.members())


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`similarity_groups` component, preserving all columns."""
    components = similarity_groups(documents, similarity)
    duplicate_ids = materialize_and_clean_shuffle(
        components.filter("doc_id != component_id").select("doc_id")
    )
    documents = deduplicate_by_doc_id(documents)
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


class _PrefixJoin:
    """Generates and verifies candidate pairs from the sorted shingle sets of a corpus.

    Each posting describes one prefix shingle: its ``token``, and an ``entry`` holding the document id, the set size,
    the shingle's position in the set and the parity bits of the suffix starting at that position.
    """

    def __init__(
        self, documents: DataFrame, similarity: SimilaritySettings, scratch: Workspace
    ):
        self._part, self._whole = similarity.ratio
        blocks = DocumentBlocks(
            deduplicate_by_doc_id(documents.select("doc_id", "text"))
        )
        shingle_counts = blocks.count_keys(
            lambda texts: _build_shingle_sets(texts, similarity.shingle_words)[0]
        )
        self._sets = scratch.store(
            blocks.map(
                lambda block: _build_ordered_sets(block, similarity),
                _SHINGLE_SET_SCHEMA,
                shingle_counts,
            )
        )

        digests = self._sets.filter("digest IS NOT NULL").select("doc_id", "digest")
        representatives = prepare_for_skew_join(
            digests.groupBy("digest").agg(F.min("doc_id").alias("root"))
        )
        duplicates = digests.join(representatives, "digest").filter("doc_id != root")
        self._copies = scratch.store(
            duplicates.select(F.col("doc_id").alias("node"), "root")
        )

        prefixes = self._sets.filter("digest IS NOT NULL").select(
            "doc_id", "size", "prefix"
        )
        prefixes = prefixes.join(
            self._copies, F.col("doc_id") == F.col("node"), "left_anti"
        )
        postings = scratch.store(prefixes.select("doc_id", "size", F.inline("prefix")))
        self._postings = postings.select(
            "token",
            F.struct("place", "doc_id", "size", *_PARITY_COLUMNS).alias("entry"),
        )

    def members(self) -> DataFrame:
        """Map each document to its representative, the smallest id with an identical shingle set."""
        identity_mapping = self._sets.selectExpr(
            "doc_id", "size AS n_shingles", "doc_id AS representative_id"
        )
        return _map_to_roots(identity_mapping, "representative_id", self._copies)

    def candidates_with_hubs(self) -> DataFrame:
        """Return at most one pair per posting, with its hub: the document in which the shingle has the lowest position."""
        hubs = self._postings.groupBy("token").agg(F.min("entry").alias("other"))
        return self._filtered(self._postings.join(prepare_for_skew_join(hubs), "token"))

    def candidates_between(self, components: DataFrame | None) -> DataFrame:
        """Return all candidate pairs whose documents are not in the same component.

        Each posting is first joined to one summary row per component containing its token, and then only to the
        members of the components it could match. The smaller set of a pair needs a shorter prefix, so only that
        prefix is indexed and summarized.
        """
        probes = self._postings.withColumn("group", F.col("entry.doc_id"))
        if components is not None:
            probes = _map_to_roots(probes, "group", components)
        size = F.col("entry.size")
        suffix_length = F.col("entry.size") - F.col("entry.place")
        index = probes.filter(
            self._is_enough(suffix_length, size, size)
        ).withColumnRenamed("group", "other_group")
        summaries = index.groupBy("token", "other_group").agg(
            F.min(size).alias("least"), F.max(suffix_length).alias("most")
        )

        candidate_probes = probes.join(summaries, "token").filter(
            (F.col("group") != F.col("other_group"))
            & (F.col("least") <= size)
            & self._is_enough(F.least(suffix_length, "most"), size, F.col("least"))
        )
        posting_pairs = candidate_probes.join(
            index.withColumnRenamed("entry", "other"), ["token", "other_group"]
        )
        return self._filtered(posting_pairs.filter(F.col("other.size") <= size))

    def measured(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their ``jaccard`` similarity."""
        shingle_sets = self._sets.filter("digest IS NOT NULL").select(
            "doc_id", "size", "tokens"
        )
        pairs = candidates.join(shingle_sets, "doc_id").join(
            shingle_sets.toDF("other_id", "other_size", "other_tokens"), "other_id"
        )
        # The explode stops the optimizer from inlining the intersection into the next filter and computing it twice.
        overlap = F.explode(
            F.array(F.size(F.array_intersect("tokens", "other_tokens")).cast("long"))
        )
        pairs = pairs.select(
            "doc_id", "other_id", "size", "other_size", overlap.alias("overlap")
        )
        similar_pairs = pairs.filter(
            self._is_enough(F.col("overlap"), F.col("size"), F.col("other_size"))
        )
        return similar_pairs.selectExpr(
            "doc_id", "other_id", "overlap / (size + other_size - overlap) AS jaccard"
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold."""
        return self.measured(candidates).drop("jaccard")

    def _is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (self._whole + self._part) * overlap >= self._part * (size + other_size)

    def _filtered(self, posting_pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs that pass all filters. A similar pair always passes at its first shared shingle."""
        left, right = F.col("entry"), F.col("other")
        length_filter = self._whole * F.least(
            left.size, right.size
        ) >= self._part * F.greatest(left.size, right.size)
        positional_filter = self._is_enough(
            F.least(left.size - left.place, right.size - right.place),
            left.size,
            right.size,
        )
        # Each bucket whose parity differs between the suffixes contains a shingle found in only one of them.
        min_unmatched = sum(
            (
                F.bit_count(left[name].bitwiseXOR(right[name]))
                for name in _PARITY_COLUMNS
            ),
            left.place + right.place,
        )
        suffix_filter = (self._whole + self._part) * min_unmatched <= (
            self._whole - self._part
        ) * (left.size + right.size)

        candidates = posting_pairs.filter(
            (left.doc_id != right.doc_id)
            & length_filter
            & positional_filter
            & suffix_filter
        )
        ids = (left.doc_id, right.doc_id)
        return candidates.select(
            F.least(*ids).alias("doc_id"), F.greatest(*ids).alias("other_id")
        ).distinct()


def _map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with its root, leaving unmatched ids unchanged."""
    joined = df.join(roots.toDF(column, "root"), column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).select(df.columns)


def _build_shingle_sets(
    texts: list[bytes], shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the offsets that delimit each text."""
    words = TokenizedTexts(texts, SPLIT_ON_WHITESPACE_LOWER)
    ngrams = words.grams(shingle_size)
    shingle_sets = [
        (
            distinct(ngrams[start : start + count - shingle_size + 1])
            if count >= shingle_size
            else ngram_hashes(words.hashes[start : start + count], max(count, 1))
        )
        for start, count in zip(words.bounds.tolist(), words.counts.tolist())
    ]
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def _build_ordered_sets(block: Block, similarity: SimilaritySettings) -> list:
    """Build one row per document. Only those with enough shared shingles to match get a digest, tokens and a prefix."""
    shingles, offsets = _build_shingle_sets(block.texts, similarity.shingle_words)
    counts = occurrences(shingles, block.replies[0])
    sizes, (numerator, denominator) = np.diff(offsets), similarity.ratio
    min_overlaps = np.maximum(-(-sizes * numerator // denominator), 1)
    shared_counts = segment_sums(counts > 1, offsets)
    prefix_lengths = np.maximum(shared_counts - min_overlaps + 1, 0)

    digests = [None] * len(sizes)
    tokens = [np.zeros(0, np.int64)]
    postings = [np.zeros((len(_POSTING_FIELDS), 0), np.int64)]
    for doc_index in np.flatnonzero(prefix_lengths):
        doc_slice = slice(offsets[doc_index], offsets[doc_index + 1])
        digests[doc_index] = xxhash.xxh3_128_digest(shingles[doc_slice])
        tokens.append(
            _sort_shingles_by_frequency(shingles[doc_slice], counts[doc_slice])
        )
        postings.append(
            _postings(tokens[-1], sizes[doc_index], prefix_lengths[doc_index])
        )
    return [
        block.doc_ids,
        sizes,
        digests,
        to_list_array(
            np.concatenate(tokens),
            lengths_to_offsets(shared_counts * (prefix_lengths > 0)),
        ),
        to_list_array(
            pa.StructArray.from_arrays(list(np.hstack(postings)), _POSTING_FIELDS),
            lengths_to_offsets(prefix_lengths),
        ),
    ]


def _sort_shingles_by_frequency(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Encode the shared shingles as sorted tokens: one byte of log frequency followed by seven bytes of the hash."""
    is_shared = counts > 1
    log_frequencies = (3.9 * np.log2(counts[is_shared])).astype(np.uint64)
    return np.sort(log_frequencies << 56 | shingles[is_shared] >> 8).view(np.int64)


def _postings(tokens: np.ndarray, set_size: int, prefix_length: int) -> np.ndarray:
    """Build postings for the first ``prefix_length`` tokens, one row per field. Positions start after the unshared shingles."""
    bits = np.zeros((len(_PARITY_COLUMNS), len(tokens)), np.int64)
    bits[(tokens >> 6) % len(_PARITY_COLUMNS), np.arange(len(tokens))] = 1 << (
        tokens & 63
    )
    parities = np.bitwise_xor.accumulate(bits[:, ::-1], axis=1)[:, ::-1]
    return np.vstack(
        (
            tokens[:prefix_length],
            set_size - len(tokens) + np.arange(prefix_length),
            parities[:, :prefix_length],
        )
    )
