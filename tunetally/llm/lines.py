"""Incremental, reversible line-level deduplication across documents.

A line's key is a 128-bit hash of the line after trimming ASCII whitespace and lowercasing A-Z. A
key that occurs in two or more indexed documents is *shared*, and its owner is the smallest `doc_id`
among them. Cuckoo filters over the shared keys prefilter lines before the exact lookup. Unlike
Bloom filters, they support deleting a key when its count drops back to one.

Each update writes only the affected references and counts, as a delta layer over the earlier ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    isnull,
    length,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from tunetally.llm.arrays import split_batches
from tunetally.llm.cuckoo import CuckooFilter
from tunetally.llm.tables import (
    document_texts,
    materialize_ids,
    semi_join,
    anti_join,
    deduplicate_by_key,
    shard_count,
    materialize,
    materialize_with_metric,
)
from tunetally.llm.text import let

KEYS_PER_SHARD = 1_000_000
# An update that would exceed this many layers compacts them into one.
MAX_LAYERS = 6

_KEY = ["key_high", "key_low"]
_SETTINGS = ["shards", "min_chars", "n_references"]
_SCHEMAS = {
    "references": "key_high long, key_low long, doc_id long",
    "counts": "key_high long, key_low long, n_docs long, owner long",
    "filters": "shard long, filter binary",
}


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of a corpus's lines. Updates return a new index; the old one stays valid.

    `references` maps keys to the documents that contain them, `counts` stores each key's document
    count and owner, and `filters` stores one cuckoo filter per shard with shared keys. Keys shorter
    than `min_chars` code points are not indexed. `latest` caches the last inserted DataFrame and
    its line keys, so deduplicating that same DataFrame does not split and hash its texts again.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int
    n_references: int = 0
    layers: int = 0
    latest: tuple[DataFrame, DataFrame] | None = None

    @classmethod
    def empty(cls, spark: SparkSession, min_chars: int = 10) -> "LineIndex":
        """Create an empty index."""
        tables = {
            name: spark.createDataFrame([], ddl).limit(0)
            for name, ddl in _SCHEMAS.items()
        }
        return cls(
            **tables, shards=shard_count(spark, 0, KEYS_PER_SHARD), min_chars=min_chars
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        """Load an index written by `save`."""
        tables = {
            name: spark.read.schema(ddl).parquet(f"{folder}/{name}")
            for name, ddl in _SCHEMAS.items()
        }
        settings = spark.read.parquet(f"{folder}/settings").first().asDict()
        return cls(**tables, **settings, layers=1)

    def save(self, folder: str) -> None:
        """Write the index to a new folder, settings last so a partial write cannot be loaded."""
        for name in _SCHEMAS:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        settings = [lit(getattr(self, name)).alias(name) for name in _SETTINGS]
        self.counts.sparkSession.range(1).select(*settings).write.parquet(
            f"{folder}/settings"
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add documents idempotently. To update a document's text, delete it first."""
        texts = document_texts(docs)
        lines = self._lines(texts)
        new_refs = lines.select(*_KEY, "doc_id")
        if self.n_references:
            existing_refs = self._touched(self.references, texts.select("doc_id"))
            new_refs = materialize(
                new_refs.join(existing_refs, [*_KEY, "doc_id"], "left_anti")
            )
        deltas = new_refs.select(
            *_KEY, lit(1).alias("n_docs"), col("doc_id").alias("owner")
        )
        counts = (
            self._touched(self.counts, new_refs.select(*_KEY).distinct())
            .withColumn("before", col("n_docs"))
            .unionByName(deltas.withColumn("before", lit(0)))
            .groupBy(*_KEY)
            .agg(
                F.sum("n_docs").alias("n_docs"),
                F.min("owner").alias("owner"),
                F.sum("before").alias("before"),
            )
        )
        updated_index = self._changed(self.references.unionByName(new_refs), counts)
        return replace(updated_index, latest=(docs, lines))

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Remove the documents listed in the `doc_id` column, as if they had never been inserted.

        Each line they owned is reassigned to the smallest remaining `doc_id` that contains it.
        Unknown ids are ignored.
        """
        deleted_ids = materialize_ids(doc_ids.select("doc_id").distinct())
        references = anti_join(self.references, deleted_ids)
        deleted_counts = materialize(
            semi_join(self.references, deleted_ids).groupBy(*_KEY).count()
        )
        remaining_counts = (
            self._touched(references, deleted_counts.select(*_KEY))
            .groupBy(*_KEY)
            .agg(count("*").alias("n_docs"), F.min("doc_id").alias("owner"))
        )
        counts = (
            deleted_counts.join(remaining_counts, _KEY, "left")
            .fillna({"n_docs": 0})
            .select(
                *_KEY, "n_docs", "owner", (col("n_docs") + col("count")).alias("before")
            )
        )
        return self._changed(references, counts)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove from each document the shared lines that another document owns.

        Returns `doc_id`, the remaining `text`, the original `n_lines` and `n_dropped`. Input rows
        are normalized as described in `tables`. An empty text counts as one empty line, lines of
        any length are counted, the owner keeps all its occurrences of a line, and empty input
        returns no rows.
        """
        return (
            document_texts(docs)
            .join(self._dropped_lines(docs), "doc_id", "left")
            .select(
                "doc_id",
                _remove_lines(col("text"), col("numbers")).alias("text"),
                (regexp_count("text", lit("\n")) + 1).cast("long").alias("n_lines"),
                coalesce(array_size("numbers"), lit(0)).cast("long").alias("n_dropped"),
            )
        )

    def rewrite(self, docs: DataFrame, length_column: str = "n_chars") -> DataFrame:
        """Remove shared lines like `deduplicate`, but preserve all input columns.

        If `docs` has `length_column`, it is recomputed for rows that lose lines. All other rows,
        including those with null text, are unchanged. The full rows go through only one join.
        """
        dropped_lines = self._dropped_lines(docs)
        docs = deduplicate_by_key(docs)
        line_numbers = dropped_lines["numbers"]
        columns = {name: docs[f"`{name.replace('`', '``')}`"] for name in docs.columns}
        columns["text"] = _remove_lines(docs["text"], line_numbers)
        if length_column in columns:
            length_if_unchanged = when(line_numbers.isNull(), columns[length_column])
            new_length = length(columns["text"]).cast(
                docs.schema[length_column].dataType
            )
            columns[length_column] = length_if_unchanged.otherwise(new_length)
        joined = docs.join(
            dropped_lines, docs["doc_id"] == dropped_lines["doc_id"], "left"
        )
        return joined.select([column.alias(name) for name, column in columns.items()])

    def _dropped_lines(self, docs: DataFrame) -> DataFrame:
        """Return the zero-based `numbers` of the lines to drop from each affected document."""
        cached_docs, lines = self.latest or (None, None)
        if docs is not cached_docs:
            lines = self._lines(document_texts(docs))
        return (
            self._probably_shared(lines)
            .join(self.counts.filter(col("n_docs") > 1), _KEY)
            .filter(col("doc_id") != col("owner"))
            .groupBy("doc_id")
            .agg(flatten(collect_list("numbers")).alias("numbers"))
        )

    def _lines(self, texts: DataFrame) -> DataFrame:
        extract_keys = partial(_extract_line_keys, min_chars=self.min_chars)
        return materialize(
            texts.mapInArrow(
                extract_keys, f"{_SCHEMAS['references']}, numbers array<int>"
            )
        )

    def _touched(self, table: DataFrame, keys: DataFrame) -> DataFrame:
        """Return the rows of an index table that match `keys`, without shuffling the other rows."""
        if not self.n_references:
            return table.limit(0)
        return table.join(materialize_ids(keys), keys.columns, "left_semi")

    def _changed(self, references: DataFrame, changes: DataFrame) -> "LineIndex":
        """Upsert the counts in `changes`, where `before` is each key's previous document count."""
        changes, reference_delta = materialize_with_metric(
            changes, F.sum(col("n_docs") - col("before"))
        )
        counts = changes.filter(col("n_docs") > 0).drop("before")
        if self.n_references:
            unchanged_counts = self.counts.join(
                materialize_ids(changes.select(*_KEY)), _KEY, "left_anti"
            )
            counts = unchanged_counts.unionByName(counts)
        layers = self.layers + 1
        if layers > MAX_LAYERS:
            references = materialize(references)
            counts = materialize(counts)
            layers = 1
        n_references = self.n_references + (reference_delta or 0)
        index = replace(
            self,
            references=references,
            counts=counts,
            n_references=n_references,
            layers=layers,
        )
        required_shards = -(-n_references // KEYS_PER_SHARD)
        if required_shards <= self.shards:
            return replace(index, filters=index._updated_filters(changes))
        index = replace(index, shards=2 * required_shards)
        return replace(index, filters=index._new_filters(index._sharded(counts)))

    def _updated_filters(self, changes: DataFrame) -> DataFrame:
        """Update the filters for keys whose shared status changed, rebuilding any that overflow."""
        status_changes = self._sharded(
            changes.filter((col("before") > 1) != (col("n_docs") > 1))
        )
        is_full = isnull("filter")
        filters, n_full = materialize_with_metric(
            _apply_filter_updates(status_changes, self.filters), count_if(is_full)
        )
        if not n_full:
            return filters
        full_shards = materialize_ids(filters.filter(is_full).select("shard"))
        rebuilt_filters = self._new_filters(
            semi_join(self._sharded(self.counts), full_shards, "shard")
        )
        return filters.filter(~is_full).unionByName(rebuilt_filters)

    def _new_filters(self, counts: DataFrame) -> DataFrame:
        return materialize(
            _apply_filter_updates(
                counts.filter(col("n_docs") > 1), self.filters.limit(0)
            )
        )

    def _sharded(self, df: DataFrame) -> DataFrame:
        return df.withColumn("shard", pmod("key_high", lit(self.shards)))

    def _probably_shared(self, lines: DataFrame) -> DataFrame:
        """Return the lines that pass their shard's cuckoo filter.

        A skewed shard, such as one containing a very common line, is salted into several groups
        (the `lane` column), and its filter is replicated to each of them.
        """
        sharded = self._sharded(lines)
        rows_per_salt = min(KEYS_PER_SHARD, 1 + 1.25 * lines.count() / self.shards)
        salt_counts = sharded.groupBy("shard").agg(
            ceil(count("*") / rows_per_salt).alias("lanes")
        )
        salt_counts = materialize_ids(salt_counts)
        salted_lines = sharded.join(salt_counts, "shard").select(
            *sharded.columns, pmod(xxhash64("doc_id", "key_low"), "lanes").alias("lane")
        )
        replicated_filters = self.filters.join(salt_counts, "shard").select(
            "shard", "filter", explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
        )
        cogrouped = salted_lines.groupBy("shard", "lane").cogroup(
            replicated_filters.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(
            _filter_candidate_lines, salted_lines.schema
        ).drop("shard", "lane")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from `text`, skipping the split when `line_numbers` is null."""

    def join_remaining(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining)
    )


def _extract_line_keys(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document and key, with the line numbers where the key occurs."""
    for batch in split_batches(batches, max_bytes=1 << 22):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        keys = pc.ascii_trim_whitespace(lines.flatten())
        line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        row_indices = pc.list_parent_indices(lines).to_numpy()[line_indices]
        encoded_keys = keys.take(line_indices).cast(pa.binary()).to_pylist()
        digests = b"".join(
            blake2b(key, digest_size=16).digest() for key in encoded_keys
        )
        high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        line_keys = pa.table(
            {
                "key_high": high,
                "key_low": low,
                "doc_id": batch["doc_id"].take(row_indices),
                "number": (line_indices - lines.offsets.to_numpy()[row_indices]).astype(
                    np.int32
                ),
            }
        )
        grouped = line_keys.group_by([*_KEY, "doc_id"], use_threads=False)
        aggregated = grouped.aggregate([("number", "list")]).select(
            [*_KEY, "doc_id", "number_list"]
        )
        yield from aggregated.rename_columns({"number_list": "numbers"}).to_batches()


def _apply_filter_updates(counts: DataFrame, filters: DataFrame) -> DataFrame:
    changes = counts.select("shard", "key_low", (col("n_docs") > 1).alias("is_shared"))
    by_shard = changes.groupBy("shard").cogroup(filters.groupBy("shard"))
    return by_shard.applyInArrow(_update_shard_filter, _SCHEMAS["filters"])


def _update_shard_filter(shard: tuple, changes: pa.Table, stored: pa.Table) -> pa.Table:
    """Add shared keys to a shard's filter and remove the others. The filter is null on overflow."""
    keys = changes["key_low"].to_numpy()
    is_shared = changes["is_shared"].to_numpy()
    if stored.num_rows:
        cuckoo = CuckooFilter.from_bytes(stored["filter"][0].as_py())
        cuckoo.remove(keys[~is_shared])
        serialized = cuckoo.to_bytes() if cuckoo.add(keys[is_shared]) else None
    else:
        serialized = CuckooFilter.of(keys[is_shared]).to_bytes()
    return pa.table(
        {"shard": [shard[0].as_py()], "filter": pa.array([serialized], pa.binary())}
    )


def _filter_candidate_lines(lines: pa.Table, stored: pa.Table) -> pa.Table:
    if not stored.num_rows:
        return lines.slice(0, 0)
    cuckoo = CuckooFilter.from_bytes(stored["filter"][0].as_py())
    return lines.filter(cuckoo.contains(lines["key_low"].to_numpy()))
