"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages follow the document contract in `tunetally.llm.tables`: rows with a null id are dropped
and the rest are deduplicated by id. Other columns pass through regardless of their names, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tunetally.llm import decontamination, jaccard, mixing, quality_rules
from tunetally.llm.lines import LineIndex
from tunetally.llm.queries import SOURCE_WEIGHTS, read, trusted_ids
from tunetally.llm.tables import (
    materialize_ids,
    anti_join,
    deduplicate_by_key,
    materialize,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    log_ratios = quality_rules.fit_log_ratios(docs, trusted_ids(spark, sf_dir))
    return _exclude_documents(
        docs, quality_rules.evaluate_quality(docs, log_ratios).filter(~col("kept"))
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and update `n_chars`.

    Each shared line is kept only in the first document that contains it. Documents are retained
    even if all their lines are removed. Null text stays null.
    """
    return LineIndex.empty(spark).insert(docs).rewrite(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, and all documents with no words."""
    clusters_df = jaccard.cluster_near_duplicates(docs, shingle_words=5, threshold=0.8)
    return _exclude_documents(
        docs, clusters_df.filter(col("doc_id") != col("component_id"))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Those with null or empty text are kept."""
    return _exclude_documents(
        docs, decontamination.find_leaks(docs, read(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning one row per copy, numbered in `copy`.

    Documents with no words are dropped.
    """
    return mixing.mix_documents(docs, mixing.cycling_weights(SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return anti_join(
        deduplicate_by_key(docs), materialize_ids(rejected_df.select("doc_id"))
    )
