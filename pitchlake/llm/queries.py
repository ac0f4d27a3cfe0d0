"""One query per operator, each reporting on every row of the ``documents`` table in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.corpus import read_table
from pitchlake.llm.decontamination import Winnowing, find_contamination
from pitchlake.llm.jaccard import SimilaritySettings, similarity_groups
from pitchlake.llm.licenses import scan_licenses
from pitchlake.llm.line_dedup import LineMatchSettings, remove_repeated_lines
from pitchlake.llm.mixing import MixPlan, mix_sources
from pitchlake.llm.pseudonyms import pseudonymize
from pitchlake.llm.quality import measure_quality
from pitchlake.llm.substring_dedup import remove_repeated_substrings
from pitchlake.llm.suffix_tree import fit_suffix_tree
from pitchlake.llm.toxicity import fit_toxicity

# Session config for the pseudonymization key. Spark redacts configs with "secret" in their name from its logs.
PSEUDONYM_KEY_CONF = "spark.pitchlake.pseudonymSecret"
DEMO_PSEUDONYM_KEY = "public key for trial runs"

_log = logging.getLogger(__name__)


def benchmark_overlap(
    spark: SparkSession, data_dir: str, *, window: int = 10, gram: int = 5
) -> DataFrame:
    """Count each document's words covered by a ``window``-word benchmark match, and summarize the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = find_contamination(
        _read_documents(spark, data_dir), benchmark, Winnowing(window, gram)
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_licenses(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.85
) -> DataFrame:
    """Return each document's longest license match (by name or quoted text), if any, along with all its matches."""
    best_match = F.get("matches", 0)
    return scan_licenses(_read_documents(spark, data_dir), threshold=threshold).select(
        "doc_id",
        *(best_match[name].alias(name) for name in ("license", "category", "dice")),
        F.size("matches").cast("long").alias("n_matches"),
        "matches",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with format-preserving pseudonyms and count the replacements."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, DEMO_PSEUDONYM_KEY)
    if key == DEMO_PSEUDONYM_KEY:
        _log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_KEY_CONF
        )
    pseudonymized = pseudonymize(_read_documents(spark, data_dir), key)
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("pseudonyms").cast("long").alias("n_replaced"),
        "pseudonyms",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of a 20% holdout set."""
    documents = _read_documents(spark, data_dir)
    held_out = _is_held_out(one_in=5)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "margin"
    )


def source_mix(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    mix = build_default_mix(_read_documents(spark, data_dir), seed)
    sampled_word_counts = mix.pieces.groupBy("doc_id").agg(
        F.sum("n_words").alias("taken")
    )
    documents = mix.documents.join(sampled_word_counts, "doc_id", "left").fillna(
        {"taken": 0}
    )
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability with and without context, holding out 10% from training."""
    documents = _read_documents(spark, data_dir)
    held_out = _is_held_out(one_in=10)
    tree = fit_suffix_tree(documents.filter(~held_out))
    return tree.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("long").alias("train_tokens"),
        F.col("root_score").alias("base_score"),
        "score",
        "mean_depth",
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 4,
    threshold: float = 0.85,
) -> DataFrame:
    """Assign each document to a group of exact and near duplicates, identified by the group's smallest id."""
    return similarity_groups(
        _read_documents(spark, data_dir), SimilaritySettings(shingle_words, threshold)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, compressibility, and whether it passes the quality filter."""
    return measure_quality(_read_documents(spark, data_dir))


def repeated_passages(
    spark: SparkSession, data_dir: str, *, length: int = 50
) -> DataFrame:
    """Count each document's bytes in ``length``-byte substrings shared with an earlier document, and hash the rest."""
    return remove_repeated_substrings(_read_documents(spark, data_dir), length).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, *, max_edits: int = 2, min_length: int = 30
) -> DataFrame:
    """Remove each document's lines that duplicate an earlier line, exactly or within ``max_edits`` edits."""
    return remove_repeated_lines(
        _read_documents(spark, data_dir), LineMatchSettings(max_edits, min_length)
    )


def build_default_mix(documents: DataFrame, seed: int = 0) -> MixPlan:
    """Build a mix 1.5 times the corpus size, cycling source weights through 5, 2 and 1, with at most two epochs."""
    weights = F.expr("array(5, 2, 1)[int(source_no % 3)]")
    return mix_sources(documents, weights, budget=1.5, max_epochs=2, seed=seed)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out(one_in: int) -> Column:
    """Flag a deterministic fraction of the ids as held out. Rows with a null id are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % one_in == 0, F.lit(True)
    )


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
