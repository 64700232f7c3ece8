"""Exact substring deduplication with sharded suffix arrays (based on Lee et al., 2022).

A *window* is a substring of `min_bytes` bytes. Its *anchor* is its minimizer, the minimum hash of
its k-grams, so identical windows have the same anchor. Consecutive windows with the same anchor
form a *segment* (`piece` in column and constant names).

1. Segments are partitioned into shards by anchor. A segment whose anchor occurs only once cannot
   contain a duplicate and is skipped.
2. Each shard builds a suffix array and an LCP array to find groups of identical windows.
3. An anchor can span several shards if a shard fills up or the anchor is very frequent. Each of
   those shards emits the anchor's distinct windows sorted by 128-bit digest, and the sorted runs
   are merged using binary search.

Each window goes to one shard and there is no all-pairs shard comparison, so the work is linear.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    inline,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tunetally.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    list_array,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_batches,
)
from tunetally.llm.suffix_arrays import lcp_array, suffix_array
from tunetally.llm.tables import (
    document_texts,
    materialize_ids,
    semi_join,
    anti_join,
    shard_count,
    materialize,
    materialize_with_metric,
)

SHARD_BYTES = 1 << 19
PIECES_PER_SLICE = 512

_WINDOWS_PER_PIECE = 2048
_WINDOWS_PER_SCAN = 1 << 15
_WINDOWS_PER_MERGE = 1 << 21
_PIECES = "doc_id long, start long, n_windows long, anchor long, occurrences long"
_SPANS = "doc_id long, start long, end long"
_LISTED = np.dtype(
    [("digest", "S16"), ("doc_id", "<i8"), ("start", "<i4"), ("repeated", "?")]
)


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that occurs more than once.

    Returns `doc_id`, `n_bytes` of the UTF-8 text, the maximal `removed` spans (`start`, `end`) and
    the `kept` bytes, which may end mid-character. All occurrences are removed, including
    overlapping ones in the same document. Matches are found in the original input and never cross
    document boundaries.

    Documents are normalized as described in `tables`. Texts shorter than `min_bytes`, including
    empty ones, are unchanged. Long texts are searched in full, and empty input returns no rows.
    """
    texts = document_texts(docs)
    spans = materialize(find_repeated_spans(texts, min_bytes))
    affected_ids = materialize_ids(spans.select("doc_id").distinct())
    spans_by_doc = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    deduplicated = (
        semi_join(texts, affected_ids)
        .join(spans_by_doc, "doc_id")
        .mapInArrow(
            _remove_spans,
            "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
        )
    )
    unchanged = anti_join(texts, affected_ids).select(
        "doc_id", octet_length("text"), array(), col("text").cast("binary")
    )
    return deduplicated.union(unchanged)


def find_repeated_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return possibly overlapping byte ranges (`doc_id`, `start`, `end`) covering all repeats."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    segments = materialize(
        texts.mapInArrow(partial(_split_into_segments, width=min_bytes), _PIECES)
    )
    anchors = (
        segments.groupBy("anchor")
        .agg(
            count("*").alias("n_pieces"),
            F.sum("occurrences").alias("occurrences"),
            F.sum("n_windows").alias("n_windows"),
        )
        .filter(col("occurrences") > 1)
    )
    anchors, n_windows = materialize_with_metric(anchors, F.sum("n_windows"))
    candidates = materialize(
        segments.join(anchors.select("anchor", "n_pieces"), "anchor")
        .groupBy("doc_id")
        .agg(
            collect_list(struct("start", "n_windows", "anchor", "n_pieces")).alias(
                "pieces"
            )
        )
    )
    length = (col("n_windows") + (min_bytes - 1)).cast("int")
    n_salts = ceil(col("n_pieces") / PIECES_PER_SLICE)
    partitioned = (
        semi_join(texts, materialize_ids(candidates.select("doc_id")))
        .join(candidates, "doc_id")
        .select("doc_id", col("text").cast("binary").alias("bytes"), inline("pieces"))
        .withColumn(
            "bytes", col("bytes").substr((col("start") + 1).cast("int"), length)
        )
        .repartition("anchor", pmod(xxhash64("doc_id", "start"), n_salts))
        .sortWithinPartitions("anchor")
    )
    merges = shard_count(texts.sparkSession, n_windows, _WINDOWS_PER_MERGE)
    search = partial(
        _search_shards, width=min_bytes, shard_bytes=SHARD_BYTES, merges=merges
    )
    results = materialize(
        partitioned.mapInArrow(search, f"{_SPANS}, merge long, windows binary")
    )
    sorted_runs = results.filter(col("merge").isNotNull()).select("merge", "windows")
    cross_shard = sorted_runs.groupBy("merge").applyInArrow(
        lambda group: _merge_sorted_runs(group, min_bytes), _SPANS
    )
    return (
        results.filter(col("merge").isNull())
        .select(*cross_shard.columns)
        .union(cross_shard)
    )


def _window_hashes(data: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of every `width`-byte window by repeatedly doubling the span."""
    span = min(width, 8)
    hashes = mix64(
        (sliding_uint64(data)[: len(data) - span + 1] << (64 - 8 * span)) + seed
    )
    while span < width:
        step = min(span, width - span)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        span += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's minimum hash, or the first if high bits tie."""
    minima = hashes >> 24 << 24 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return minima.view(np.int64) & 0xFFFFFF


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Group all windows into segments. `occurrences` counts the anchor's positions in a segment."""
    gram_size = max(width // 4, 1)
    for batch in split_batches(batches, max_bytes=1 << 22):
        data, offsets = flatten_bytes(batch["text"])
        # Also split runs where windows start to cross a document boundary, and at the boundary.
        boundaries = np.concatenate([offsets, offsets - width + 1])
        runs = []
        for base in range(0, len(data) - width + 1, _WINDOWS_PER_SCAN):
            hashes = _window_hashes(
                data[base : base + _WINDOWS_PER_SCAN + width - 1], gram_size
            )
            positions = _sliding_argmin(hashes, width - gram_size + 1)
            is_start = run_start_mask(positions)
            is_start[
                boundaries[(boundaries >= base) & (boundaries < base + len(positions))]
                - base
            ] = True
            runs.append(
                [
                    np.flatnonzero(is_start) + base,
                    hashes[positions[is_start]].view(np.int64),
                ]
            )
        if not runs:
            continue
        starts, anchors = np.hstack(runs)
        counts = np.diff(starts, append=len(data) - width + 1)
        rows = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + width <= offsets[rows + 1]
        rows = rows[in_bounds]
        anchors = anchors[in_bounds]
        counts = counts[in_bounds]
        starts = starts[in_bounds] - offsets[rows]
        first_run = np.flatnonzero(
            run_start_mask(rows, anchors, starts // _WINDOWS_PER_PIECE)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows[first_run]),
                "start": starts[first_run],
                "n_windows": np.add.reduceat(counts, first_run),
                "anchor": anchors[first_run],
                "occurrences": np.diff(first_run, append=len(rows)),
            }
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], width: int, shard_bytes: int, merges: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's repeated spans and its sorted runs for the cross-shard merge."""
    for shard in split_batches(batches, "bytes", shard_bytes):
        doc_ids, starts, anchors, n_segments = (
            shard[name].to_numpy() for name in ("doc_id", "start", "anchor", "n_pieces")
        )
        # Deduplicate identical segments and weight each by its occurrence count.
        encoded = shard["bytes"].dictionary_encode()
        segment_of_row = encoded.indices.to_numpy()
        _, first_row, weights = np.unique(
            segment_of_row, return_index=True, return_counts=True
        )
        data, offsets = flatten_bytes(encoded.dictionary)
        n_windows = np.diff(offsets) - width + 1
        segment = np.repeat(np.arange(len(n_windows)), n_windows)
        window_offset = concat_ranges(0, n_windows)

        order, rank = suffix_array(data)
        suffix_group = np.cumsum(lcp_array(data, order, rank, width) < width)
        window_group = suffix_group[rank[offsets[segment] + window_offset]]
        repeated = np.bincount(window_group, weights[segment])[window_group] > 1

        run_starts = np.flatnonzero(run_start_mask(segment, repeated))
        lengths = (
            np.diff(run_starts, append=len(segment))[repeated[run_starts]] + width - 1
        )
        run_starts = run_starts[repeated[run_starts]]
        n_runs = np.bincount(segment[run_starts], minlength=len(n_windows))
        rows = np.repeat(np.arange(len(shard)), n_runs[segment_of_row])
        runs = concat_ranges(
            lengths_to_offsets(n_runs)[segment_of_row], n_runs[segment_of_row]
        )
        span_starts = starts[rows] + window_offset[run_starts[runs]]
        spans = pa.table(
            {
                "doc_id": doc_ids[rows],
                "start": span_starts,
                "end": span_starts + lengths[runs],
            }
        )

        _, anchor_of_row, n_local = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        is_cross_shard = (n_local[anchor_of_row] < n_segments)[first_row]
        shared = np.flatnonzero(is_cross_shard[segment])
        distinct = np.unique(window_group[shared], return_index=True)[1]
        selected = shared[distinct]
        entries = np.empty(len(distinct), _LISTED)
        entries["digest"] = _window_digests(
            encoded.dictionary.filter(is_cross_shard), width
        )[distinct]
        entries["doc_id"] = doc_ids[first_row[segment[selected]]]
        entries["start"] = (
            starts[first_row[segment[selected]]] + window_offset[selected]
        )
        entries["repeated"] = repeated[selected]
        output = pa.concat_tables(
            [spans, _build_sorted_runs(entries, merges)], promote_options="default"
        )
        yield from output.to_batches()


def _window_digests(segments: pa.Array, width: int) -> np.ndarray:
    data, offsets = flatten_bytes(segments)
    windows = concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)
    halves = [_window_hashes(data, width, seed)[windows] for seed in (0, GOLDEN_GAMMA)]
    return np.column_stack(halves).view("S16").ravel()


def _build_sorted_runs(entries: np.ndarray, merges: int) -> pa.Table:
    """Sort windows by digest and range-partition them across the merge tasks."""
    entries = entries[np.argsort(entries["digest"])]
    prefixes = np.ascontiguousarray(entries["digest"]).view(">u4")[::4].astype(np.int64)
    merge_ids, starts = np.unique(prefixes * merges >> 32, return_index=True)
    parts = [part.tobytes() for part in np.split(entries, starts)[1:]]
    return pa.table({"merge": merge_ids, "windows": pa.array(parts, pa.binary())})


def _merge_sorted_runs(sorted_runs: pa.Table, width: int) -> pa.Table:
    """Merge sorted runs pairwise and return the repeated spans not detected within a shard."""
    pending = [
        np.frombuffer(run, _LISTED).copy() for run in sorted_runs["windows"].to_pylist()
    ]
    duplicates = [pending[0][:0]]

    def merge(left: np.ndarray, right: np.ndarray = duplicates[0]) -> np.ndarray:
        positions = np.searchsorted(left["digest"], right["digest"])
        matched = left["digest"].take(positions, mode="clip") == right["digest"]
        duplicates.extend([left[positions[matched]], right[matched]])
        left["repeated"][positions[matched]] = True
        return np.insert(left, positions[~matched], right[~matched])

    while len(pending) > 1:
        pending = [merge(*pair) for pair in batched(pending, 2)]
    windows = np.concatenate(duplicates)
    windows = windows[~windows["repeated"]]
    starts = windows["start"].astype(np.int64)
    return pa.table(
        {"doc_id": windows["doc_id"].copy(), "start": starts, "end": starts + width}
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's sorted spans into maximal intervals and remove them from the text."""
    for batch in split_batches(batches, max_bytes=1 << 22):
        data, offsets = flatten_bytes(batch["text"])
        rows = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().to_numpy()
        )
        spans = batch["spans"].flatten()
        starts, ends = (
            spans.field(name).to_numpy() + offsets[rows] for name in ("start", "end")
        )
        max_end = np.maximum.accumulate(ends)
        run_starts = np.flatnonzero(
            run_start_mask(rows) | (starts > np.roll(max_end, 1))
        )
        rows, starts, ends = (
            rows[run_starts],
            starts[run_starts],
            np.maximum.reduceat(ends, run_starts),
        )

        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        kept = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        bounds = np.searchsorted(rows, np.arange(len(batch) + 1))
        kept_offsets = offsets - lengths_to_offsets(ends - starts)[bounds]
        removed = [starts - offsets[rows], ends - offsets[rows]]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": list_array(
                    pa.StructArray.from_arrays(removed, ["start", "end"]), bounds
                ),
                "kept": [part.tobytes() for part in np.split(kept, kept_offsets[1:-1])],
            }
        )
