"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes the session, the previous stage's output, and the data directory. Its result is written as Parquet to
the shared checkpoint directory before the next stage reads it, so losing an executor recomputes part of one stage at
most.

Edge cases: the first stage drops null and empty texts. The second drops rows with a null id and deduplicates by id.
Other nulls and any extra columns pass through to the last stage, which treats a null source as a separate source.
Among duplicate lines or documents, the one with the smallest id is kept. Empty input produces an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.corpus import read_table
from pitchlake.llm.decontamination import drop_contaminated
from pitchlake.llm.jaccard import SimilaritySettings, drop_near_duplicates
from pitchlake.llm.line_dedup import drop_duplicate_lines
from pitchlake.llm.quality import filter_by_quality
from pitchlake.llm.queries import build_default_mix
from pitchlake.sources.scratch import materialize_and_clean_shuffle, workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive or have a compression ratio atypical of prose."""
    return filter_by_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate lines and any documents left empty. Recompute ``n_chars`` if present."""
    deduped = drop_duplicate_lines(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in deduped.columns
        else deduped
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(
        docs, SimilaritySettings(shingle_words=5, threshold=0.8)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words, or an entire shorter item, with the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the default source mix and return its text as sharded chunks."""
    return build_default_mix(docs).shards()


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the materialized mix."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark) as scratch:
        for stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize_and_clean_shuffle(final_stage(spark, docs, sf_dir))
