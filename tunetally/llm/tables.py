"""Shared helpers for corpus operators: document normalization, materialization and joins.

Document normalization: rows with a null id are dropped, rows with the same id are deduplicated by
keeping the greatest text, and null text is treated as empty. Columns that an operator does not
reference are never read, regardless of their names.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, max_by, struct, to_json

from tunetally.sources.scratch import new_scratch_path

# Broadcast threshold for rows with a few numeric columns, amounting to tens of megabytes.
MAX_BROADCAST_IDS = 1_000_000


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage, which survives executor loss, and read them back."""
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute one small aggregate in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


def materialize_ids(ids: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame for joining to texts, with a broadcast hint if it is small.

    Up to `MAX_BROADCAST_IDS` rows are broadcast to avoid shuffling the texts. Above that threshold
    the join shuffles both sides.
    """
    materialized, count = materialize_with_metric(ids, F.count("*"))
    return broadcast(materialized) if count <= MAX_BROADCAST_IDS else materialized


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Keep the row with the greatest `order_by` value for each non-null `key`.

    Only the keys and the rows with duplicate keys are shuffled.
    """
    rows = rows.filter(col(key).isNotNull())
    duplicate_keys = rows.groupBy(key).count().filter(col("count") > 1).select(key)
    if duplicate_keys.count() == 0:
        return rows
    duplicate_keys = materialize_ids(duplicate_keys)
    row_struct = struct("*")
    deduplicated = (
        semi_join(rows, duplicate_keys, key)
        .select(
            key,
            row_struct.alias("row"),
            struct(order_by, to_json(row_struct)).alias("rank"),
        )
        .groupBy(key)
        .agg(max_by("row", "rank").alias("row"))
    )
    return anti_join(rows, duplicate_keys, key).union(deduplicated.select("row.*"))


def semi_join(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose `key` is in `ids`, preserving column order."""
    return _join_on_ids(rows, ids, key, "left_semi")


def anti_join(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose `key` is not in `ids`, preserving column order."""
    return _join_on_ids(rows, ids, key, "left_anti")


def _join_on_ids(rows: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    join_keys = ids.select(col(key).alias("listed"))
    return rows.join(join_keys, rows[key] == join_keys["listed"], how)


def document_texts(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` per document, normalized as described in the module docstring."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    )


def shard_count(spark: SparkSession, items: int | None, per_shard: int) -> int:
    """Return the shard count for `per_shard` items each, at least one per shuffle partition."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-(items or 0) // per_shard),
    )
