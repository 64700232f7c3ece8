"""Jobs that run the corpus operators. Each takes a SparkSession and a folder of Parquet tables.

The folder contains `documents` (doc_id, text, source), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `pages` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, sha2, size

from tunetally.llm import (
    classifier,
    decontamination,
    jaccard,
    mixing,
    pii,
    quality_rules,
    substrings,
    warc,
)
from tunetally.llm.lines import LineIndex
from tunetally.sources.exports import table_path
from tunetally.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(table_path(folder, table))


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `doc_id` of each document labelled as high quality."""
    return read(spark, folder, "labels").filter(col("quality") == 1).select("doc_id")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, and return record metadata."""
    archive_path = new_scratch_path(spark, "archives")
    warc.write_archives(read(spark, folder, "pages"), archive_path)
    captures = warc.resolve_revisits(
        warc.read_archives(spark, archive_path, payloads=False)
    )
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    docs = read(spark, folder, "documents")
    return jaccard.cluster_near_duplicates(docs, shingle_words=3, threshold=0.9)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the seed spans."""
    detections = pii.detect_pii(read(spark, folder, "documents"))
    seed_spans = F.filter("spans", lambda span: span["is_seed_format"])

    def count_seed_spans(kind: str) -> Column:
        return size(F.filter(seed_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *(count_seed_spans(kind).alias(f"n_{kind}") for kind in pii.PII_KINDS),
        sha2(pii.format_spans(seed_spans), 256).alias("base_sha256"),
        pii.format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document is contaminated with a benchmark passage."""
    docs = read(spark, folder, "documents")
    leaks = decontamination.find_leaks(docs, read(spark, folder, "benchmark"))
    return decontamination.contamination_report(docs, leaks)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document with heuristic rules and its n-gram similarity to the trusted set."""
    docs = read(spark, folder, "documents")
    log_ratios = quality_rules.fit_log_ratios(docs, trusted_ids(spark, folder))
    return quality_rules.evaluate_quality(docs, log_ratios)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes, and return per-document statistics."""
    deduplicated = substrings.remove_repeated_substrings(
        read(spark, folder, "documents"), min_bytes=400
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop shared lines from all but their first document, and return per-document statistics."""
    docs = read(spark, folder, "documents")
    deduplicated = LineIndex.empty(spark).insert(docs).deduplicate(docs)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(
    spark: SparkSession, folder: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality, excluding labels of the 20% `held_out` split from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    labels = read(spark, folder, "labels").filter(~held_out)
    labels = labels.select("doc_id", col("quality").alias("label"))
    statistics = classifier.document_statistics(read(spark, folder, "documents"))
    scores = classifier.fit_quality_model(statistics, labels).score(statistics)
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a mix of 150% of the total word count, assigning `SOURCE_WEIGHTS` round-robin."""
    return mixing.plan_mix(
        read(spark, folder, "documents"), mixing.cycling_weights(SOURCE_WEIGHTS)
    )
