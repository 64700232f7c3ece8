"""Graph algorithms over artist collaborations, where an edge links an artist to a guest artist.

All three algorithms iterate the same message-passing step: join the vertex state to the edges and
aggregate the messages by target vertex. Self-loops carry each vertex's own state forward. Several
steps run between materializations, and there is no iteration limit.

The steps hint sort-merge joins. Edges and vertex state look small on disk, so Spark would otherwise
collect and broadcast them repeatedly.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    when,
    xxhash64,
)

from tunetally.operators.frames import union_all
from tunetally.operators.skew import enable_skew_join
from tunetally.sources.scratch import materialize, materialize_and_aggregate

_CONTRACTION_STEPS = 4
_DISTANCE_STEPS = 7
_RANK_STEPS = 10


def build_collaboration_edges(artists: DataFrame, song_credits: DataFrame) -> DataFrame:
    """Build edges between catalog artists, weighted by how often `source` featured `target`."""
    artist_ids = artists.select("artist_id").hint("merge")
    return (
        song_credits.filter(col("artist_id") != col("guest_id"))
        .join(artist_ids, "artist_id", "left_semi")
        .join(artist_ids.toDF("guest_id"), "guest_id", "left_semi")
        .groupBy(col("artist_id").alias("source"), col("guest_id").alias("target"))
        .agg(count("*").alias("weight"))
    )


def _symmetrize_with_self_loops(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions (`length` 1) and a self-loop per vertex (`length` 0)."""
    endpoints = array("source", "target")
    return (
        edges.select(explode(endpoints).alias("start"), endpoints.alias("ends"))
        .select(col("start").alias("source"), explode("ends").alias("target"))
        .distinct()
        .withColumn("length", (col("source") != col("target")).cast("int"))
    )


def _aggregate_messages(
    state: DataFrame, edges: DataFrame, *agg_exprs: Column, on: Sequence[str] = ()
) -> DataFrame:
    """Send each vertex's state along its edges and aggregate the messages by target vertex."""
    source_state = enable_skew_join(state, "artist_id").withColumnRenamed(
        "artist_id", "source"
    )
    messages = source_state.join(edges.hint("merge"), ["source", *on])
    return messages.groupBy(col("target").alias("artist_id")).agg(*agg_exprs)


def _vertices(edges: DataFrame) -> DataFrame:
    self_loops = edges.filter(col("source") == col("target"))
    return self_loops.select(col("source").alias("artist_id"))


def connected_components(artists: DataFrame, song_credits: DataFrame) -> DataFrame:
    """Label each artist with the minimum id (`group_id`) and size of their connected component.

    Uses randomized contraction: each vertex picks the nearby vertex with the smallest hash as its
    leader, and the next round runs on the graph of leaders. The graph shrinks by a constant factor
    per round, regardless of its diameter.
    """
    edges = _symmetrize_with_self_loops(
        build_collaboration_edges(artists, song_credits)
    )
    edges, edge_count = materialize_and_aggregate(edges, count("*"))
    levels: list[DataFrame] = []
    while edge_count:
        min_hash_leader = min_by("leader", xxhash64("leader", lit(len(levels)))).alias(
            "leader"
        )
        leaders = _vertices(edges).withColumn("leader", col("artist_id"))
        for _ in range(_CONTRACTION_STEPS):
            leaders = _aggregate_messages(leaders, edges, min_hash_leader)
        levels.append(materialize(leaders))
        edges, edge_count = materialize_and_aggregate(
            _contract_edges(edges, levels[-1]), count("*")
        )

    base_level = artists.select("artist_id", col("artist_id").alias("leader"))
    roots = materialize(reduce(_propagate_leaders, reversed([base_level, *levels])))
    components = roots.groupBy("leader").agg(
        F.min("artist_id").alias("group_id"), count("*").alias("group_size")
    )
    return roots.join(enable_skew_join(components, "leader"), "leader").drop("leader")


def _propagate_leaders(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Replace each leader in `lower` with its own leader from `upper`, if it has one."""
    joined = lower.join(upper.toDF("leader", "root"), "leader", "left")
    return joined.select("artist_id", coalesce("root", "leader").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    leader_edges = (
        edges.filter(col("source") < col("target"))
        .join(leaders.toDF("source", "one"), "source")
        .join(leaders.toDF("target", "other"), "target")
        .filter(col("one") != col("other"))
    )
    return _symmetrize_with_self_loops(
        leader_edges.select("one", "other").toDF("source", "target")
    )


def shortest_path_lengths(
    artists: DataFrame, song_credits: DataFrame, source: str | None = None
) -> DataFrame:
    """Compute each artist's distance in `hops` from `source`, or null if unreachable.

    `source` defaults to the artist with the most monthly listeners.

    Uses breadth-first search. A level's neighbours are at most one level back, so only the last two
    levels are carried from one materialization to the next.
    """
    if source is None:
        source_vertex = artists.orderBy(desc("monthly_listeners"), "artist_id").limit(1)
    else:
        source_vertex = artists.filter(col("artist_id") == source)
    edges = materialize(
        _symmetrize_with_self_loops(build_collaboration_edges(artists, song_credits))
    )
    hops = col("hops")
    min_hops = F.min(hops + col("length")).alias("hops")
    visited = source_vertex.select("artist_id", lit(0).alias("hops"))
    distance_dfs = [visited]
    depth = 0
    frontier_size = 1
    while frontier_size:
        prev_depth, depth = depth, depth + _DISTANCE_STEPS
        visited = visited.filter(hops >= prev_depth - 1)
        for level in range(prev_depth, depth):
            # Every vertex follows its self-loop; only the frontier also follows its other edges.
            edge_lengths = explode(sequence(lit(0), (hops == level).cast("int")))
            visited = _aggregate_messages(
                visited.withColumn("length", edge_lengths),
                edges,
                min_hops,
                on=["length"],
            )
        visited, frontier_size = materialize_and_aggregate(
            visited, count_if(hops == depth)
        )
        distance_dfs.append(visited.filter(hops > prev_depth))
    return artists.select("artist_id").join(
        union_all(distance_dfs), "artist_id", "left"
    )


def pagerank(
    artists: DataFrame,
    song_credits: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compute weighted PageRank over artist-to-guest edges, normalized to a mean score of 1.

    Dangling vertices (artists with no guests) distribute their score uniformly, which only scales
    the solution. The iteration therefore ignores their contribution and normalizes at the end.

    Each batch of steps ends with reduced rank extrapolation: it takes the linear combination of the
    batch's scores that minimizes the residual, which saves more than half of the steps. Iteration
    stops once the L2 norm of the relative changes is within `tolerance`.
    """
    edges = materialize(
        _normalize_edge_weights(
            materialize(build_collaboration_edges(artists, song_credits))
        )
    )
    score_cols = [f"score_{step}" for step in range(_RANK_STEPS + 1)]
    is_self_loop = col("source") == col("target")
    carried_scores = [
        F.max(when(is_self_loop, col(name))).alias(name) for name in score_cols
    ]
    deltas = [
        (col(new) - col(old)) / col(score_cols[-1]) for old, new in pairwise(score_cols)
    ]
    inner_product_exprs = array(
        *(F.sum(left * right) for left, right in product(deltas, deltas))
    )

    ranks = _vertices(edges).withColumn("score", lit(1.0))
    residual = math.inf
    extrapolate = True
    while residual > tolerance:
        ranks = ranks.withColumnRenamed("score", score_cols[0])
        for step, (old, new) in enumerate(pairwise(score_cols), 1):
            contributions = F.sum(col(old) * col("share"))
            ranks = _aggregate_messages(
                ranks,
                edges,
                *carried_scores[:step],
                (1 + damping * contributions).alias(new),
            )
        ranks, inner_products = materialize_and_aggregate(ranks, inner_product_exprs)
        weights, new_residual = _extrapolation_weights(inner_products, extrapolate)
        # Plain iteration always converges, so fall back to it if extrapolation stalls.
        extrapolate = extrapolate and new_residual < residual / 2
        residual = new_residual
        combined_score = sum(
            weight * col(name) for weight, name in zip(weights, score_cols[1:])
        )
        ranks = ranks.select(
            "artist_id", greatest(combined_score, lit(1.0)).alias("score")
        )
    scored = artists.join(ranks.hint("merge"), "artist_id", "left")
    all_scores = scored.select("artist_id", "score").fillna(1.0)
    return all_scores.withColumn(
        "score", col("score") / all_scores.agg(avg("score")).scalar()
    )


def _extrapolation_weights(
    inner_products: list[float | None], extrapolate: bool
) -> tuple[list[float], float]:
    """Return per-step score weights that sum to 1, and the residual norm of their combination.

    `inner_products` is the flattened Gram matrix of the per-step changes. If `extrapolate` is
    false, the last step gets all the weight.
    """
    gram = np.array([value or 0.0 for value in inner_products]).reshape(
        _RANK_STEPS, _RANK_STEPS
    )
    weights = np.eye(_RANK_STEPS)[-1]
    if extrapolate and gram[-1, -1] > 0:
        gram += 1e-13 * gram.trace() * np.eye(_RANK_STEPS)
        weights = np.linalg.solve(gram, np.ones(_RANK_STEPS))
        weights /= weights.sum()
    return weights.tolist(), math.sqrt(abs(weights @ gram @ weights))


def _normalize_edge_weights(edges: DataFrame) -> DataFrame:
    """Normalize edge weights by source into `share`, and add a zero-share self-loop per vertex."""
    source_totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    normalized_edges = edges.join(
        enable_skew_join(source_totals, "source").hint("merge"), "source"
    ).select("source", "target", (col("weight") / col("total")).alias("share"))
    vertices = edges.select(
        explode(array("source", "target")).alias("source")
    ).distinct()
    self_loops = vertices.withColumns({"target": col("source"), "share": lit(0.0)})
    return normalized_edges.unionByName(self_loops)
