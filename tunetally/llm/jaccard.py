"""Exact Jaccard similarity self-join on word shingles with set-relation skipping (Wang et al., 2017).

The join relies on prefix filtering: two similar sets must share a shingle in their prefixes, which
consist of their rarest shingles. It runs in five steps:

1. Deduplicate identical sets, keeping a count of the copies.
2. Prune sets whose entire prefix is unique to them, since they cannot match any other set.
3. Group the remaining sets into families of highly similar sets, and index each family as a unit.
4. Split each shingle's posting list into blocks by set size, sorted by position. Within a block, a
   probe stops at the first entry that fails the position filter and skips the rest.
5. Verify each candidate pair of families by intersecting their pivots, then derive the results for
   all other members from their deltas.

Links are counted and reduced to spanning trees within each task, so the full edge list is never
materialized.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tunetally.llm import families
from tunetally.llm.arrays import (
    list_array,
    slice_by_weight,
    concat_ranges,
    run_start_mask,
    split_batches,
)
from tunetally.llm.components import connected_components
from tunetally.llm.families import Family, isin_sorted
from tunetally.llm.shingles import shingle_sets, word_hashes
from tunetally.llm.tables import (
    document_texts,
    materialize_ids,
    anti_join,
    shard_count,
    materialize,
    materialize_with_metric,
)

# Target number of entries per strip. Longer posting lists are hash-partitioned into several strips.
STRIP_ENTRIES = 1024
# Number of shingles sorted at a time in step 2.
SHINGLES_PER_SHARD = 1 << 20

# Step 2 checks a hash-based sample of each set for unique shingles. This is the sample size, as a
# multiple of the prefix length.
_SCREENED_PREFIXES = 2.5
# Number of recent families a set may join, since variants of a text are interleaved after sorting.
_OPEN_FAMILIES = 8
_CELL = ["shingle", "row", "column"]
_PROFILE = (
    "doc_id long, n_shingles long, fingerprint binary, least long, greatest long, "
    "n_screened long, screened array<long>"
)
_DEALT = "shard long, shingles binary, holders binary, settled binary"


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicates and return each document's `n_shingles`, `component_id` and `n_links`.

    Each document is represented by its set of distinct shingles of `shingle_words` words, with A-Z
    lowercased, compared by 64-bit hash. Two documents are linked if their Jaccard similarity is at
    least `threshold`. `n_links` is the number of other documents a document is linked to, and
    `component_id` is the smallest `doc_id` in its connected component, including its own.

    Documents follow the input rules in `tables`. A text with fewer than `shingle_words` words forms
    a single shingle, and a text with no words has no shingles or links. Long texts are not
    truncated, the threshold is inclusive, and an empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts_df = document_texts(docs)
    profile_fn = partial(
        _compute_profiles,
        width=shingle_words,
        share=_SCREENED_PREFIXES * (1 - threshold),
    )
    profiles_df, n_sampled = materialize_with_metric(
        texts_df.mapInArrow(profile_fn, _PROFILE), F.sum("n_screened")
    )
    duplicates_df = materialize(
        profiles_df.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    members_df = materialize(
        profiles_df.join(duplicates_df, "fingerprint", "left")
        .withColumn("set_id", coalesce("set_id", "doc_id"))
        .fillna({"copies": 1})
        .drop("fingerprint", "screened")
    )

    n_shards = shard_count(docs.sparkSession, n_sampled, SHINGLES_PER_SHARD)
    filtered_df = texts_df.join(
        materialize_ids(
            _prefilter_sets(profiles_df, members_df, exact_threshold, n_shards)
        ),
        "doc_id",
    )
    # Similar sets usually have the same min and max hash, so this sort makes them adjacent.
    sorted_df = filtered_df.orderBy("least", "greatest", "doc_id")
    families_df = materialize(
        sorted_df.mapInArrow(
            partial(_group_into_families, width=shingle_words), families.SCHEMA
        )
    )
    matches_df = materialize(
        _verify_candidates(
            families_df, _candidate_pairs(families_df, exact_threshold), exact_threshold
        )
    )

    components_df = connected_components(matches_df.select("set_id", "root"))
    set_stats_df = materialize(
        matches_df.groupBy("set_id")
        .agg(F.sum("partners").alias("partners"))
        .join(components_df.withColumnRenamed("node", "set_id"), "set_id", "left")
    )
    return members_df.join(set_stats_df, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "set_id").alias("component_id"),
        (coalesce("partners", lit(0)) + col("copies") - 1).alias("n_links"),
    )


def _prefilter_sets(
    profiles_df: DataFrame, members_df: DataFrame, threshold: Fraction, shards: int
) -> DataFrame:
    """Return the distinct sets, excluding those known to have too many unique shingles to match.

    Most shingles occur only once, so shuffling and grouping one row per shingle would be wasteful.
    They are shuffled as packed arrays instead, and only counts of shared shingles are returned.
    """
    is_representative = col("doc_id") == col("set_id")
    shared_counts_df = (
        anti_join(
            profiles_df,
            materialize_ids(members_df.filter(~is_representative).select("doc_id")),
        )
        .select("doc_id", "screened")
        .mapInArrow(
            partial(_partition_shingles, shards=shards, limit=SHINGLES_PER_SHARD),
            _DEALT,
        )
        .groupBy("shard")
        .applyInArrow(_count_shared_shingles, "doc_id long, shared long")
        .groupBy("doc_id")
        .agg(F.sum("shared").alias("shared"))
    )
    size = col("n_shingles")
    max_overlap = size - col("n_screened") + coalesce("shared", lit(0))
    return (
        members_df.filter(is_representative & (size > 0))
        .join(shared_counts_df, "doc_id", "left")
        .filter(max_overlap * threshold.denominator >= size * threshold.numerator)
        .select("doc_id", "copies", "least", "greatest")
    )


def _candidate_pairs(families_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the family pairs (`one`, `other`) that pass the prefix, size and position filters."""
    shingles_df = families_df.select(
        "family", explode(array_union("pivot", "changes")).alias("shingle")
    )
    shared_shingles_df = (
        _with_posting_list_lengths(shingles_df)
        .groupBy("family")
        .agg(
            sort_array(collect_list(struct("length", "shingle")))["shingle"].alias(
                "shared"
            )
        )
    )
    entries_df = materialize(
        _pack_families(families_df, "family")
        .join(shared_shingles_df, "family")
        .mapInArrow(
            partial(_build_prefix_index, threshold=threshold),
            "shingle long, family long, size long, reach long",
        )
    )
    # Assign each pair of strips to one cell, so a long posting list is probed by many tasks.
    n_strips = ceil(col("length") / STRIP_ENTRIES)
    cells_df = (
        _with_posting_list_lengths(entries_df)
        .withColumn("strip", pmod(xxhash64("family"), n_strips))
        .withColumn("partner", explode(sequence(lit(0), n_strips - 1)))
        .withColumns(
            {"row": least("strip", "partner"), "column": greatest("strip", "partner")}
        )
        .drop("length", "partner")
    )
    sorted_cells_df = cells_df.repartition(*_CELL).sortWithinPartitions(
        *_CELL, "size", desc("reach")
    )
    return sorted_cells_df.mapInArrow(_probe_cells, "one long, other long").distinct()


def _with_posting_list_lengths(rows: DataFrame) -> DataFrame:
    """Add the posting list `length` of each row's `shingle`, dropping shingles that occur once."""
    lengths_df = (
        rows.groupBy("shingle")
        .agg(count("*").alias("length"))
        .filter(col("length") > 1)
    )
    return rows.join(materialize(lengths_df), "shingle")


def _pack_families(families_df: DataFrame, key_col: str) -> DataFrame:
    return families_df.select(
        col("family").alias(key_col), struct(*families.FIELDS).alias(f"{key_col}_sets")
    )


def _verify_candidates(
    families_df: DataFrame, candidates_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify candidate pairs and return one row per set and family that it links to.

    `partners` is the number of linked documents, and `root` is a set in the same component.
    """
    self_pairs_df = (
        families_df.filter(F.size("set_ids") > 1)
        .select("family", "family")
        .toDF("one", "other")
    )
    pairs_df = materialize(candidates_df.union(self_pairs_df))
    for side in ("one", "other"):
        pairs_df = pairs_df.join(_pack_families(families_df, side), side)
    verify_fn = partial(_verify_batches, threshold=threshold)
    return pairs_df.mapInArrow(verify_fn, "set_id long, root long, partners long")


def _compute_profiles(
    batches: Iterator[pa.RecordBatch], width: int, share: float
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, offsets = shingle_sets(*word_hashes(batch["text"]), width)
        doc_sets = np.split(shingles, offsets[1:-1])
        padded = np.append(shingles, 0)
        sample_idx = np.flatnonzero(shingles & 0xFFFF < share * 0x10000)
        # Truncate hashes to reduce shuffle size. A collision can only stop a set from being pruned.
        truncated_hashes = shingles[sample_idx] >> 16
        sample_offsets = np.searchsorted(sample_idx, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "fingerprint": [
                    blake2b(doc_set, digest_size=16).digest() for doc_set in doc_sets
                ],
                "least": padded[offsets[:-1]],
                "greatest": padded[offsets[1:] - 1],
                "n_screened": np.diff(sample_offsets),
                "screened": list_array(truncated_hashes, sample_offsets),
            }
        )


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], shards: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Sort sampled shingles in chunks of `limit`, and pack them with their document IDs by shard.

    Two occurrences are enough to show that a shingle is shared. The document IDs of any further
    occurrences go in the `settled` column of a separate row, so that a very common shingle does not
    skew its shard.
    """
    for batch in batches:
        lengths = batch["screened"].value_lengths().to_numpy()
        for rows in slice_by_weight(lengths, limit):
            doc_ids = batch["doc_id"][rows].to_numpy()
            shingles = batch["screened"][rows].flatten().to_numpy()
            order = np.argsort(shingles)
            shingles, shingle_doc_ids = (
                shingles[order],
                np.repeat(doc_ids, lengths[rows])[order],
            )
            keep_mask = np.ones(len(shingles), bool)
            keep_mask[2:] = shingles[2:] != shingles[:-2]
            shingles, shingle_doc_ids, overflow_doc_ids = (
                shingles[keep_mask],
                shingle_doc_ids[keep_mask],
                shingle_doc_ids[~keep_mask],
            )
            # Range-partition the 48-bit hash space into equal-width shards.
            shard_ids = (shingles >> 24) * shards >> 24
            shard_starts = np.flatnonzero(run_start_mask(shard_ids))
            yield pa.record_batch(
                {
                    "shard": np.append(doc_ids[0], shard_ids[shard_starts]),
                    "shingles": [
                        part.tobytes() for part in np.split(shingles, shard_starts)
                    ],
                    "holders": [
                        part.tobytes()
                        for part in np.split(shingle_doc_ids, shard_starts)
                    ],
                    "settled": [overflow_doc_ids.tobytes(), *[b""] * len(shard_starts)],
                }
            )


def _count_shared_shingles(dealt: pa.Table) -> pa.Table:
    """Count the shingles in a shard that each document shares with at least one other document."""
    shingles, shingle_doc_ids, overflow_doc_ids = (
        np.frombuffer(b"".join(dealt[name].to_pylist()), np.int64)
        for name in ("shingles", "holders", "settled")
    )
    order = np.argsort(shingles, kind="stable")
    is_run_start = run_start_mask(shingles[order])
    shared_doc_ids = shingle_doc_ids[order[~(is_run_start & np.roll(is_run_start, -1))]]
    doc_ids, counts = np.unique(
        np.append(shared_doc_ids, overflow_doc_ids), return_counts=True
    )
    return pa.table({"doc_id": doc_ids, "shared": counts})


def _group_into_families(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Add each set to a recent family or start a new one. The grouping does not affect the links."""
    family_buffer: list[Family] = []
    for batch in split_batches(batches):
        shingles, offsets = shingle_sets(*word_hashes(batch["text"]), width)
        doc_sets = np.split(shingles, offsets[1:-1])
        for member in zip(
            batch["doc_id"].to_pylist(), batch["copies"].to_pylist(), doc_sets
        ):
            if not any(
                family.adopt(*member)
                for family in family_buffer[: -_OPEN_FAMILIES - 1 : -1]
            ):
                family_buffer.append(Family.around(*member))
        if len(family_buffer) > _OPEN_FAMILIES:
            yield Family.to_arrow(family_buffer[:-_OPEN_FAMILIES])
            del family_buffer[:-_OPEN_FAMILIES]
    if family_buffer:
        yield Family.to_arrow(family_buffer)


def _build_prefix_index(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield an index entry for each shared shingle in the prefix of any member of a family.

    Shingles are ordered by the number of families that contain them. Position is encoded as
    `reach`: the size of the largest set that could still meet the threshold if this were the first
    common shingle. Each entry has the minimum size and maximum reach across the family's members.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    for batch in batches:
        entries = []
        for family, shared_list in zip(
            Family.from_arrow(batch["family_sets"]), batch["shared"]
        ):
            shared_shingles = shared_list.values.to_numpy()
            sizes = family.sizes()
            in_pivot = isin_sorted(shared_shingles, family.pivot)
            max_reach = np.zeros(len(shared_shingles), np.int64)
            deltas = np.split(family.changes, np.cumsum(family.change_counts)[:-1])
            for size, delta in zip(sizes, deltas):
                shingle_idx = np.flatnonzero(
                    in_pivot ^ isin_sorted(shared_shingles, delta)
                )
                reach = (
                    np.arange(len(shingle_idx), 0, -1)
                    * (numerator + denominator)
                    // numerator
                    - size
                )
                max_reach[shingle_idx] = np.maximum(
                    max_reach[shingle_idx],
                    reach * (reach * denominator >= size * numerator),
                )
            prefix_idx = np.flatnonzero(max_reach)
            fields = (
                shared_shingles[prefix_idx],
                family.set_ids[0],
                sizes.min(),
                max_reach[prefix_idx],
            )
            entries.append(np.stack(np.broadcast_arrays(*fields)))
        yield pa.record_batch(
            list(np.hstack(entries)), ["shingle", "family", "size", "reach"]
        )


def _probe_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Probe complete cells in chunks sized to produce up to about a million candidate pairs."""
    for entries in _align_batches_to_cells(batches):
        cell_starts = np.flatnonzero(
            run_start_mask(*(entries[name].to_numpy() for name in _CELL))
        )
        cell_offsets = np.append(cell_starts, len(entries))
        for chunk in slice_by_weight(np.diff(cell_offsets) ** 2, 1 << 21):
            yield _probe_entries(
                entries[cell_offsets[chunk.start] : cell_offsets[chunk.stop]]
            )


def _align_batches_to_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        entries = pa.concat_batches([*carryover, batch])
        last_cell_start = np.flatnonzero(
            run_start_mask(*(entries[name].to_numpy() for name in _CELL))
        )[-1]
        carryover = [entries[last_cell_start:]]
        yield entries[:last_cell_start]
    yield from carryover


def _probe_entries(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Pair each entry with earlier ones in its cell where each `reach` >= the other's `size`."""
    shingle, row, column, strip, family, size, reach = (
        entries[name].to_numpy()
        for name in (*_CELL, "strip", "family", "size", "reach")
    )
    cell_ids = np.cumsum(run_start_mask(shingle, row, column))
    is_block_start = run_start_mask(cell_ids, size)
    block_starts = np.flatnonzero(is_block_start)
    block_ids = np.cumsum(is_block_start)
    # A block's first entry has its maximum reach, so sets larger than that skip the whole block.
    probe_ends = np.searchsorted(
        (cell_ids << 40) + size,
        (cell_ids[block_starts] << 40) + reach[block_starts],
        "right",
    )
    n_probes = np.maximum(probe_ends - block_starts - 1, 0)
    probe_idx = concat_ranges(block_starts + 1, n_probes)
    block_starts = np.repeat(block_starts, n_probes)
    # Within a block, stop at the first entry that fails the position filter.
    scan_ends = np.searchsorted(
        (block_ids << 40) - reach,
        (block_ids[block_starts] << 40) - size[probe_idx],
        "right",
    )
    n_matches = (np.minimum(scan_ends, probe_idx) - block_starts) * (
        reach[probe_idx] >= size[block_starts]
    )
    match_idx = concat_ranges(block_starts, n_matches)
    probe_idx = np.repeat(probe_idx, n_matches)
    belongs_to_cell = (
        strip[match_idx] + strip[probe_idx] == row[probe_idx] + column[probe_idx]
    )
    pairs = np.sort(
        [family[match_idx[belongs_to_cell]], family[probe_idx[belongs_to_cell]]], axis=0
    )
    return pa.record_batch(list(pairs), ["one", "other"])


def _verify_batches(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = []
        for left, right in zip(
            *(Family.from_arrow(batch[name]) for name in ("one_sets", "other_sets"))
        ):
            links = left.links(right, threshold)
            if not links.any():
                continue
            left_roots, right_roots = _local_component_ids(links, left.set_ids)
            if left.set_ids[0] == right.set_ids[0]:
                results.append(
                    [left.set_ids, left_roots, links @ left.copies - left.copies]
                )
            else:
                results.append([left.set_ids, left_roots, links @ right.copies])
                results.append([right.set_ids, right_roots, left.copies @ links])
        if results:
            columns = np.hstack(results)
            yield pa.record_batch(
                list(columns[:, columns[2] > 0]), ["set_id", "root", "partners"]
            )


def _local_component_ids(
    links: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a link matrix with the smallest row ID in its component."""
    sentinel = np.iinfo(np.int64).max
    while True:
        column_ids = np.where(links, row_ids[:, None], sentinel).min(axis=0)
        new_row_ids = np.minimum(
            row_ids, np.where(links, column_ids, sentinel).min(axis=1)
        )
        if (new_row_ids == row_ids).all():
            return row_ids, column_ids
        row_ids = new_row_ids
