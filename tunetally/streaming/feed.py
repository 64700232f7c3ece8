"""Consume a feed as a stream with exactly-once semantics.

Each micro-batch commits its changes atomically with the IDs it processed. If Spark replays a batch
after a restart, either nothing was committed or all of its rows are dropped as duplicates.
Batches are append-only. The appended data is compacted once the stream has caught up.
"""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from tunetally.schemas import EXPORT_TABLES, id_column
from tunetally.sources import exports, files
from tunetally.sources.dataset import Append, Change, Dataset
from tunetally.sources.scratch import materialize_and_aggregate
from tunetally.streaming import seen

# Minimum number of micro-batches for a backlog. More are used if they would exceed the size limit.
BACKLOG_BATCHES = 3
MAX_BATCH_BYTES = 512 << 30

# Per feed, a timestamp column that is never null and is identical across duplicates of a row.
_FEED_TIMESTAMP_COLUMNS = {"play_events": "logged_at", "catalog_edits": "edited_at"}


@dataclass(frozen=True)
class FeedConsumer:
    """The callbacks and settings that define how a job processes a feed.

    `select` filters the feed and may add columns. `merge` receives the selected rows not processed
    before, deduplicated and projected to `columns`; it returns the appends and the affected months.
    `fold` receives all affected months at the end of a run and compacts the appended data.
    """

    name: str
    feed: str
    select: Callable[[DataFrame], DataFrame]
    columns: Sequence[str]
    merge: Callable[[DataFrame], tuple[Sequence[Append], Sequence[date]]]
    fold: Callable[[Sequence[date]], Sequence[Change]]


def consume_feed(
    data: Dataset, consumer: FeedConsumer, inbox: str | None = None
) -> None:
    """Process all feed files that the consumer has not yet processed, then return.

    `inbox` is the landing directory, searched recursively for the feed's Parquet files. If it is
    omitted, the feed is read from the dataset's export.
    """
    source_path = files.qualify_path(
        data.spark, inbox or exports.table_path(data.export, consumer.feed)
    )
    stream_df = _read_file_stream(data, consumer.feed, source_path)
    checkpoint_key = f"progress/{consumer.name}/{source_path}"
    if checkpoint_key not in data.marks:
        data.publish({checkpoint_key: _new_stream_dir(data)})
    query = (
        consumer.select(stream_df)
        .writeStream.foreachBatch(
            lambda batch_df, _: _apply_batch(data, consumer, batch_df)
        )
        .option("checkpointLocation", data.marks[checkpoint_key])
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if (months := data.marks.get(_pending_compaction_key(consumer))) is not None:
        compaction_changes = consumer.fold(
            [date.fromisoformat(month) for month in months]
        )
        data.commit(
            *compaction_changes, marks={_pending_compaction_key(consumer): None}
        )


def deduplicate_feed_rows(
    data: Dataset, consumer_name: str, feed: str, df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[Append]]:
    """Deduplicate `df` within the batch and against the IDs the consumer has already processed.

    Returns the new rows (ID plus `columns`) and a list with the `Append` that records their IDs as
    seen. The list is empty if `df` is empty.
    """
    id_col = id_column(feed)
    bitmap = seen.build_id_bitmap(df, id_col, _FEED_TIMESTAMP_COLUMNS[feed])
    bitmap, months = materialize_and_aggregate(bitmap, collect_set("month"))
    df = df.select(id_col, *columns).distinct()
    if set(months) & set(data.written_months("seen_ids")):
        seen_bitmap = data.read("seen_ids", months).filter(
            col("consumer") == consumer_name
        )
        df = seen.drop_seen_rows(df, id_col, bitmap, seen_bitmap)
    return df, (
        [Append("seen_ids", bitmap.withColumn("consumer", lit(consumer_name)))]
        if months
        else []
    )


def _apply_batch(data: Dataset, consumer: FeedConsumer, batch_df: DataFrame) -> None:
    new_df, seen_id_appends = deduplicate_feed_rows(
        data, consumer.name, consumer.feed, batch_df, consumer.columns
    )
    if seen_id_appends:
        appends, months = consumer.merge(new_df)
        pending_months = {
            *(data.marks.get(_pending_compaction_key(consumer)) or ()),
            *map(str, months),
        }
        data.commit(
            *appends,
            *seen_id_appends,
            marks={_pending_compaction_key(consumer): sorted(pending_months)},
        )


def _pending_compaction_key(consumer: FeedConsumer) -> str:
    return f"unfolded/{consumer.name}"


def _read_file_stream(data: Dataset, feed: str, source_path: str) -> DataFrame:
    """Stream the files under `source_path` in place, in micro-batches sized by bytes.

    Spark never splits a file across batches, so a file larger than one batch's share of the total
    is rewritten once as smaller files, which are read instead. At most two files can be that large.
    """
    spark, ddl = data.spark, EXPORT_TABLES[feed].ddl
    state_key = f"pieces/{source_path}"
    file_path = col("_metadata.file_path")
    split_state = data.marks.get(state_key) or {
        "folder": _new_stream_dir(data),
        "cut": [],
    }
    max_file_bytes = math.ceil(files.total_bytes(spark, source_path) / BACKLOG_BATCHES)
    oversized_df = spark.read.schema(ddl).parquet(source_path, recursiveFileLookup=True)
    is_unsplit = ~file_path.isin(split_state["cut"])
    oversized_df = oversized_df.filter(
        (col("_metadata.file_size") > max_file_bytes) & is_unsplit
    )
    if rows_by_file := dict(oversized_df.groupBy(file_path).count().collect()):
        # Small row groups keep read parallelism high when a batch has only a few files.
        max_records = math.ceil(sum(rows_by_file.values()) / BACKLOG_BATCHES)
        write_options = {
            "maxRecordsPerFile": max_records,
            "parquet.block.size": 4 * 1024 * 1024,
        }
        oversized_df.write.options(**write_options).parquet(
            f"{split_state['folder']}/{uuid4().hex}"
        )
        split_state = {**split_state, "cut": [*split_state["cut"], *rows_by_file]}
    if split_state != data.marks.get(state_key):
        data.publish({state_key: split_state})

    def read_stream(path: str) -> DataFrame:
        # Add 10% headroom so that slightly uneven file sizes do not cause an extra batch.
        batch_bytes = math.ceil(1.1 * files.total_bytes(spark, path) / BACKLOG_BATCHES)
        return (
            spark.readStream.schema(ddl)
            .option("maxBytesPerTrigger", min(max(batch_bytes, 1), MAX_BATCH_BYTES))
            # By default, Spark ignores files more than a week older than the newest one it has seen.
            .option("maxFileAge", "36500d")
            .parquet(_to_glob_pattern(path), recursiveFileLookup=True)
        )

    return (
        read_stream(source_path)
        .filter(~file_path.isin(split_state["cut"]))
        .union(read_stream(split_state["folder"]))
    )


def _to_glob_pattern(path: str) -> str:
    """Return a glob matching only `path`. Unlike a plain path, it may be a file or not exist yet."""
    parent, _, name = re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path).rpartition("/")
    return f"{parent}/{{{name}}}"


def _new_stream_dir(data: Dataset) -> str:
    return files.qualify_path(data.spark, f"{data.root}/streams/{uuid4().hex}")
