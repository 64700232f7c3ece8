"""Detect benchmark contamination by approximate substring matching with the q-gram lemma.

A passage of m characters that occurs with at most k edits retains at least m + 1 - q(k + 1) of its
q-grams, on k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991; Rasmussen et al., 2006). Shared
q-grams are counted in bands of 2(k + 1) diagonals with 50% overlap, so at least one band contains
them all. Within each band, a window of m characters slides over the item. Every start position that
meets the q-gram threshold is verified by alignment, so there are no false negatives.

Documents and benchmark items are normalized before matching: text is lowercased and each run of
non-alphanumeric characters is collapsed to one space. Documents are scanned without a shuffle.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
)

from tunetally.llm.arrays import (
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    run_start_mask,
    split_batches,
)
from tunetally.llm.tables import document_texts, materialize
from tunetally.operators.frames import union_all
from tunetally.operators.skew import with_history
from tunetally.sources.scratch import new_scratch_path

_INDEX = "block long, item_ids array<long>, bounds binary, codes binary, places binary, hashes binary"
# Each match is a run of passages with start offsets `first` through `last` in the item.
_MATCHES = (
    "doc_id long, item_id long, first long, last long, edits long, start long, end long"
)
_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_HITS = 1 << 21
_BANDS_PER_STEP = 1 << 13


@dataclass(frozen=True)
class MatchRule:
    """Criteria for a leak: a benchmark passage that matches with up to `max_edit_percent` edits.

    A passage is any `passage_chars` consecutive characters of an item, so partial matches are also
    detected. A shorter item is treated as a single passage. The edit budget is capped so that at
    least one q-gram stays intact. Items shorter than `min_chars`, such as "yes", are too short to
    indicate contamination and never match.
    """

    passage_chars: int = 64
    max_edit_percent: int = 10
    q: int = 8
    min_chars: int = 24

    def __post_init__(self):
        if not 0 < self.q <= self.min_chars <= self.passage_chars:
            raise ValueError(
                "q, min_chars and passage_chars must be positive and in this order"
            )

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.minimum(length * self.max_edit_percent // 100, length // self.q - 1)

    @property
    def half_band(self) -> int:
        """Half the band width: the maximum number of diagonals that one match can span."""
        return int(self.budget(self.passage_chars)) + 1


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = 1 << 21,
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) with a matching passage.

    `n_passages` counts the matched passages by distinct start offset in the item, and `edits` is
    their minimum edit distance. `start` and `end` are the code point offsets that span the matches
    in the original document. The benchmark is indexed on the executors, in blocks of at most
    `block_chars` characters plus one item. Each block's index is broadcast in turn, so all
    documents are scanned once per block.

    Documents follow the input rules in `tables`. Null and empty texts never match, and long texts
    are not truncated. Duplicate items count once, and items without an ID are grouped under a null
    `item_id`. The result is empty if either input is empty.
    """
    texts_df = document_texts(docs)
    indexes_df = _materialize_indexes(benchmark, rule, block_chars)
    scan_fn = partial(_scan_partition, rule=rule, folding=_build_normalization_table())
    match_dfs = [
        materialize(
            _attach_index(
                texts_df, indexes_df.filter(col("block") == block)
            ).mapInArrow(scan_fn, _MATCHES)
        )
        for (block,) in indexes_df.select("block").collect()
    ]
    window_spec = Window.partitionBy("doc_id", "item_id").orderBy("first")
    prev_max_last = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_passages = greatest(
        col("last") - greatest(prev_max_last, col("first") - 1), lit(0)
    )
    return (
        union_all(match_dfs or [docs.sparkSession.createDataFrame([], _MATCHES)])
        .withColumn("added", n_new_passages)
        .groupBy("doc_id", "item_id")
        .agg(
            F.sum("added").alias("n_passages"),
            F.min("edits").alias("edits"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each document's `contaminated` flag and its counts of matched items and passages."""
    totals_df = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.sum("n_passages").alias("n_passages")
    )
    all_docs_df = (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(totals_df, "doc_id", "left")
        .fillna(0)
    )
    contaminated = (col("n_items") > 0).alias("contaminated")
    return all_docs_df.select("doc_id", contaminated, "n_items", "n_passages")


def banded_distances(
    patterns: np.ndarray, lengths: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute a banded semi-global alignment of each pattern against its window.

    Returns the minimum edit distances and the start and end offsets of the best alignments. Only
    the first `lengths[i]` characters of row i of `patterns` are aligned. The band covers the
    diagonals on which a full-length row fits in the window. Each dynamic programming cell encodes
    both its cost and the start column of its path.
    """
    band_width = windows.shape[1] - patterns.shape[1] + 1
    # Use a narrow dtype and put patterns on the last axis so each step works on contiguous memory.
    patterns = np.ascontiguousarray(patterns.T)
    windows = np.ascontiguousarray(windows.T)
    edit_cost = np.min_scalar_type((len(windows) + 1) * band_width).type(band_width)
    cells = np.tile(np.arange(band_width, dtype=edit_cost.dtype)[:, None], len(lengths))
    final_cells = cells.copy()
    for row, characters in enumerate(patterns):
        prev_cells = cells
        cells = cells + (windows[row : row + band_width] != characters) * edit_cost
        np.minimum(cells[:-1], prev_cells[1:] + edit_cost, out=cells[:-1])
        for left, right in pairwise(cells):
            np.minimum(right, left + edit_cost, out=right)
        finished_idx = np.flatnonzero(lengths == row + 1)
        final_cells[:, finished_idx] = cells[:, finished_idx]
    edits, start = np.divmod(final_cells.min(axis=0).astype(np.int64), band_width)
    return edits, start, final_cells.argmin(axis=0) + lengths


def _materialize_indexes(
    benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> DataFrame:
    """Write one index row per benchmark block to Parquet, partitioned by block, and read it back."""
    items_df = benchmark.select(col("item_id").cast("long").alias("item_id"), "text")
    items_df = (
        items_df.dropna(subset="text").distinct().withColumn("chars", F.length("text"))
    )
    if (items_df.agg(F.sum("chars")).first()[0] or 0) > block_chars:
        offsets_df = with_history(
            items_df, [], ["item_id", "text"], True, {}, {"ahead": "chars"}
        )
    else:
        offsets_df = items_df.withColumn("ahead", lit(0))
    spark = benchmark.sparkSession
    folding = _build_normalization_table()
    index_path = new_scratch_path(spark, "passages")
    (
        offsets_df.select(
            "item_id", "text", floor(col("ahead") / block_chars).alias("block")
        )
        .groupBy("block")
        .applyInArrow(lambda block: _build_block_index(block, rule, folding), _INDEX)
        .write.parquet(index_path, partitionBy="block", compression="zstd")
    )
    return spark.read.schema(_INDEX).parquet(index_path)


def _build_block_index(
    items: pa.Table, rule: MatchRule, folding: np.ndarray
) -> pa.Table:
    """Serialize a block as one row of normalized items and q-gram positions sorted by hash."""
    codes, _, bounds = _fold(items["text"].to_pylist(), folding)
    item_lengths = _item_lengths(bounds)
    positions = concat_ranges(
        bounds[:-1],
        np.where(item_lengths < rule.min_chars, 0, item_lengths - rule.q + 1),
    )
    hashes = _qgram_hashes(codes, rule.q)[positions]
    order = np.argsort(hashes)
    return pa.table(
        {
            "block": items["block"][:1],
            "item_ids": pa.array([items["item_id"].to_pylist()], pa.list_(pa.int64())),
            "bounds": [bounds.astype(np.int64).tobytes()],
            "codes": [codes.tobytes()],
            "places": [positions[order].astype(np.int32).tobytes()],
            "hashes": [hashes[order].tobytes()],
        }
    )


def _attach_index(texts: DataFrame, index_df: DataFrame) -> DataFrame:
    """Broadcast join the one-row index to each partition's first row, so it is copied only once."""
    # The low 33 bits of this ID are the row number within the partition. Without the explode, Spark
    # would assign IDs to a local relation at planning time, before it is split into partitions.
    is_first_row = monotonically_increasing_id() % (1 << 33) == 0
    flagged_df = texts.withColumn("opens", explode(lit([True]))).withColumn(
        "opens", is_first_row
    )
    return flagged_df.join(broadcast(index_df), col("opens"), "left")


class _PassageIndex:
    """An inverted index from q-grams to their positions in one block of benchmark items."""

    def __init__(self, stored: dict, rule: MatchRule, folding: np.ndarray):
        self.rule, self.folding = rule, folding
        self.item_ids = pa.array(stored["item_ids"], pa.int64())
        self.codes = np.pad(
            np.frombuffer(stored["codes"], np.uint32), (0, rule.passage_chars)
        )
        bounds = np.frombuffer(stored["bounds"], np.int64)
        item_lengths = _item_lengths(bounds)
        self.owners = np.repeat(
            np.arange(len(item_lengths), dtype=np.int32), np.diff(bounds)
        )
        self.lengths = np.minimum(item_lengths, rule.passage_chars)
        self.budgets = rule.budget(self.lengths)
        self.needed = self.lengths + 1 - rule.q * (self.budgets + 1)
        self.first_starts, self.last_starts = (
            bounds[:-1],
            bounds[:-1] + item_lengths - self.lengths,
        )

        self.gram_places = np.frombuffer(stored["places"], np.int32)
        self.bits = min(24, len(self.gram_places).bit_length() + 6)
        self.slots = np.frombuffer(stored["hashes"], np.uint32) >> (32 - self.bits)

    def directory(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the occupancy mask and offsets of the hash slots, both too sparse to broadcast."""
        counts = np.bincount(self.slots, minlength=1 << self.bits)
        return counts > 0, lengths_to_offsets(counts).astype(np.int32)

    def bands(
        self, codes: np.ndarray, occupied: np.ndarray, slot_offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage starts and first diagonals of the bands with enough shared q-grams.

        Hits are expanded in chunks of bounded size, which overlap by the length of a full match.
        """
        half_band = self.rule.half_band
        passage_chars = self.rule.passage_chars
        slots = _qgram_hashes(codes, self.rule.q) >> (32 - self.bits)
        positions = np.flatnonzero(occupied[slots])
        hit_offsets = slot_offsets[slots[positions]]
        hit_counts = slot_offsets[slots[positions] + 1] - hit_offsets
        for chunk in slice_by_weight(hit_counts, _MAX_HITS):
            overlap_end = np.searchsorted(
                positions, positions[chunk.stop - 1] + passage_chars + half_band
            )
            rows = slice(chunk.start, overlap_end)
            hits = self.gram_places[concat_ranges(hit_offsets[rows], hit_counts[rows])]
            band_ids = (
                np.repeat(positions[rows], hit_counts[rows]) - hits
            ) // half_band
            keys = (band_ids << 32) + hits
            first_keys, run_lengths = self._windows(
                np.sort(np.concatenate([keys, keys - (1 << 32)]))
            )
            for run_slice in slice_by_weight(run_lengths, _BANDS_PER_STEP):
                candidate_keys = concat_ranges(
                    first_keys[run_slice], run_lengths[run_slice]
                )
                starts = candidate_keys & 0xFFFFFFFF
                yield starts, starts + (candidate_keys >> 32) * half_band

    def _windows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first key and length of each disjoint run of passages with enough hits.

        `keys` holds the sorted hit keys, each encoding a band and a position in the block. A
        passage qualifies if it spans some hit and the next `needed - 1` hits.
        """
        item_idx = self.owners[keys & 0xFFFFFFFF]
        last_hit_idx = np.arange(len(keys)) + self.needed[item_idx] - 1
        first_keys = (
            keys.take(last_hit_idx, mode="clip") + self.rule.q - self.lengths[item_idx]
        )
        valid_idx = np.flatnonzero((first_keys <= keys) & (last_hit_idx < len(keys)))
        keys = keys[valid_idx]
        item_idx = item_idx[valid_idx]
        band_prefix = keys >> 32 << 32
        first_keys = np.maximum(
            first_keys[valid_idx], band_prefix + self.first_starts[item_idx]
        )
        last_keys = np.minimum(keys, band_prefix + self.last_starts[item_idx])
        first_keys[1:] = np.maximum(first_keys[1:], last_keys[:-1] + 1)
        is_nonempty = first_keys <= last_keys
        return first_keys[is_nonempty], (last_keys - first_keys + 1)[is_nonempty]


def _qgram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions can only increase a band's hit count."""
    n_qgrams = max(len(codes) - q + 1, 0)
    hashes = np.zeros(n_qgrams, np.uint32)
    for shift in range(q):
        hashes += codes[shift : shift + n_qgrams]
        hashes *= _MULTIPLIER
    return hashes


def _item_lengths(bounds: np.ndarray) -> np.ndarray:
    """Return normalized item lengths without the trailing space, which is not part of a passage."""
    return np.maximum(np.diff(bounds) - 1, 0)


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that lowercases alphanumeric code points and maps others to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [ord(c.lower()[0]) if c.isalnum() else _SPACE for c in characters], np.uint32
    )


def _fold(
    texts: list[str], folding: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize and concatenate texts, returning code points, source positions and text offsets.

    A trailing space is appended to each text and is counted in the source positions.
    """
    codes = folding[
        np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    ]
    keep_mask = codes != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    source_positions = np.flatnonzero(keep_mask)
    bounds = lengths_to_offsets(np.array([len(text) + 1 for text in texts], np.int64))
    return (
        codes[source_positions],
        source_positions,
        np.searchsorted(source_positions, bounds),
    )


def _scan_partition(
    batches: Iterator[pa.RecordBatch], rule: MatchRule, folding: np.ndarray
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is not None:
        (index_row,) = first_batch[:1].to_pylist()
        yield from _scan_batches(
            chain([first_batch], batches), _PassageIndex(index_row, rule, folding)
        )


def _scan_batches(
    batches: Iterator[pa.RecordBatch], index: _PassageIndex
) -> Iterator[pa.RecordBatch]:
    directory = index.directory()
    passage_chars = index.rule.passage_chars
    window_size = passage_chars + 2 * index.rule.half_band - 1
    for batch in split_batches(batches):
        texts = batch["text"].to_pylist()
        codes, source_positions, bounds = _fold(texts, index.folding)
        text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        # Pad each text with a window of zeros on both sides so that no band spans two texts.
        padded = np.insert(codes, np.repeat(bounds, window_size), 0)
        padded_ends = bounds[1:] + window_size * np.arange(1, len(bounds))
        for starts, diagonals in index.bands(padded, *directory):
            item_idx = index.owners[starts]
            edits, start, end = banded_distances(
                index.codes[starts + np.arange(passage_chars)[:, None]].T,
                index.lengths[item_idx],
                padded.take(diagonals + np.arange(window_size)[:, None], mode="clip").T,
            )
            is_match = edits <= index.budgets[item_idx]
            doc_idx = np.searchsorted(padded_ends, diagonals[is_match], "right")
            positions = (
                np.stack([start, end - 1])[:, is_match]
                + diagonals[is_match]
                - window_size * (doc_idx + 1)
            )
            positions = positions.clip(bounds[doc_idx], bounds[doc_idx + 1] - 2)
            first_char, last_char = source_positions[positions] - text_starts[doc_idx]
            item_idx = item_idx[is_match]
            passage_offsets = starts[is_match] - index.first_starts[item_idx]
            run_starts = np.flatnonzero(
                run_start_mask(
                    doc_idx, item_idx, passage_offsets - np.arange(len(passage_offsets))
                )
            )
            if len(run_starts):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(doc_idx[run_starts]),
                        "item_id": index.item_ids.take(item_idx[run_starts]),
                        "first": passage_offsets[run_starts],
                        "last": np.maximum.reduceat(passage_offsets, run_starts),
                        "edits": np.minimum.reduceat(edits[is_match], run_starts),
                        "start": np.minimum.reduceat(first_char, run_starts),
                        "end": np.maximum.reduceat(last_char, run_starts) + 1,
                    }
                )
