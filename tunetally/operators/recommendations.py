"""Recommend songs from each user's genre affinities, without pairwise user or song comparisons.

A song's score for a user is its listener count times the user's highest affinity among its genres,
measured relative to all listeners. If a user has played n songs of a genre, their top k unplayed
songs are within the first n + k of its chart, so the exact top k comes from a candidate set that
is linear in the number of plays.

For most users these candidates lie in the chart *heads* (the top positions), which form a small
table. A user's plays within a head fit in one bitmask, so their candidates are generated and
filtered without a shuffle. Users who have played most of any head fall back to the full charts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    getbit,
    isnotnull,
    least,
    lit,
    lower,
    row_number,
    sequence,
    when,
)

from tunetally.functions.dates import Month, add_months, month_start
from tunetally.operators.frames import Tables
from tunetally.operators.listening import SONG, filter_by_media_type
from tunetally.operators.skew import has_hot_group, add_row_numbers, enable_skew_join
from tunetally.sources.scratch import materialize, materialize_and_aggregate

# The chart of all songs. Genre chart names are lowercase, so they cannot collide with it.
_OVERALL_CHART = "ALL"
# Smoothing prior: songs with the average genre mix added per user, so one play has little effect.
_PRIOR_SONGS = 10
# Positions per block when one user's long range of chart positions is split across tasks.
_POSITION_BLOCK_SIZE = 1000
# Number of positions in a chart head: one per bit of a long.
_CHART_HEAD_SIZE = 64
# Approximate number of head positions per task, so that its candidates fit in memory.
_POSITIONS_PER_TASK = 1_000_000


def listens(tables: Tables, month: Month) -> DataFrame:
    """Return the pairs of stored subscriber and song with a play in or before `month`.

    The `earlier` flag marks pairs with a play before `month`.
    """
    return (
        filter_by_media_type(tables["play_events"], SONG)
        .filter(col("played_at") < month_start(add_months(month, 1)))
        .groupBy("user_id", "song_id")
        .agg((F.min("played_at") < month_start(month)).alias("earlier"))
        .join(tables["subscribers"], "user_id", "left_semi")
        .join(tables["songs"], "song_id", "left_semi")
    )


def generate_candidates(
    user_listens: DataFrame, song_genres: DataFrame, top_k: int
) -> DataFrame:
    """Generate previously unplayed candidate songs per user, with `listeners` and model `score`.

    Candidates include the user's `top_k` songs by either metric. `user_listens` is the output of
    `listens`; rows not flagged `earlier` are held out and only set `is_hit`. A song counts toward
    each of its distinct genres.
    """
    prior_listens = user_listens.filter("earlier")
    listener_counts = prior_listens.groupBy("song_id").agg(
        count("*").alias("listeners")
    )
    genres = song_genres.groupBy("song_id").agg(
        collect_set(lower("genre")).alias("genres")
    )
    chart = explode(array_append(coalesce("genres", array()), _OVERALL_CHART)).alias(
        "chart"
    )
    chart_entries, total_listens = materialize_and_aggregate(
        listener_counts.join(genres, "song_id", "left").select(
            *listener_counts.columns, chart
        ),
        F.sum(when(col("chart") == _OVERALL_CHART, col("listeners"))),
    )
    genre_shares = chart_entries.groupBy("chart").agg(
        (F.sum("listeners") / total_listens).alias("share")
    )
    charts = materialize(_build_charts(chart_entries))
    exceeds_head = _head_depth(top_k) > _CHART_HEAD_SIZE
    affinities, (affinity_count, overflow_count) = materialize_and_aggregate(
        _compute_genre_affinities(user_listens.join(charts, "song_id"), genre_shares),
        array(count("*"), count_if(exceeds_head)),
    )
    if not overflow_count:
        return _candidates_from_chart_heads(affinities, charts, top_k, affinity_count)
    heavy_users = materialize(
        affinities.filter(exceeds_head).select("user_id").distinct()
    )
    head_candidates = _candidates_from_chart_heads(
        affinities.join(heavy_users, "user_id", "left_anti"),
        charts,
        top_k,
        affinity_count,
    )
    affinities, user_listens = (
        df.join(heavy_users, "user_id", "left_semi")
        for df in (affinities, user_listens)
    )
    return head_candidates.unionByName(
        _candidates_from_full_charts(affinities, charts, top_k, user_listens)
    )


def select_top_songs(candidates: DataFrame, metric: str, top_k: int) -> DataFrame:
    """Return each user's `top_k` candidates by `metric`, with their rank as `position`."""
    rank_window = Window.partitionBy("user_id").orderBy(desc(metric), "song_id")
    position = row_number().over(rank_window).alias("position")
    ranked = candidates.select("user_id", position, "song_id", "is_hit")
    return ranked.filter(col("position") <= top_k)


def _build_charts(chart_entries: DataFrame) -> DataFrame:
    """Assign each played song a `position` by listeners in its genre charts and the overall one."""
    sort_order = [desc("listeners"), col("song_id")]
    return add_row_numbers(
        chart_entries, ["chart"], sort_order, has_hot_group(chart_entries, ["chart"])
    ).drop("group_size")


def _compute_genre_affinities(
    ranked_listens: DataFrame, genre_shares: DataFrame
) -> DataFrame:
    """Compute the number of songs played (`heard`) and the affinity `weight` per user and chart.

    The weight is proportional to the user's song count for the genre divided by the genre's share
    among all listeners, smoothed with `_PRIOR_SONGS` songs from the overall genre distribution.
    `played` is a bitmask of the head positions the user played earlier, and `hits` is a bitmask of
    those they only played later.
    """
    is_earlier = col("earlier")
    in_head = col("position") <= _CHART_HEAD_SIZE
    position_bit = expr("shiftleft(1L, position - 1)")
    affinity = 1 + col("heard") / (_PRIOR_SONGS * col("share"))
    return (
        ranked_listens.filter(is_earlier | in_head)
        .groupBy("user_id", "chart")
        .agg(
            count_if(is_earlier).alias("heard"),
            bit_or(when(in_head & is_earlier, position_bit).otherwise(0)).alias(
                "played"
            ),
            bit_or(when(in_head & ~is_earlier, position_bit).otherwise(0)).alias(
                "hits"
            ),
        )
        .filter(col("heard") > 0)
        .join(enable_skew_join(genre_shares, "chart"), "chart")
        .withColumn(
            "weight", when(col("chart") == _OVERALL_CHART, 1.0).otherwise(affinity)
        )
        .drop("share")
    )


def _head_depth(top_k: int) -> Column:
    """Return a chart depth that guarantees `top_k` unplayed songs, if it lies within the head."""
    return bit_count("played") + max(top_k, 1)


def _candidates_from_chart_heads(
    affinities: DataFrame, charts: DataFrame, top_k: int, affinity_count: int
) -> DataFrame:
    """Generate candidates for users with `top_k` unplayed songs in the head of each of their charts.

    Each chart yields `top_k` songs that score at least as high as the song at `_head_depth`. A song
    scoring below the highest of these lower bounds can only qualify by listener count, so it is
    kept only in the overall chart.
    """
    chart_heads = materialize(charts.filter(col("position") <= _CHART_HEAD_SIZE))
    shuffle_partitions = int(
        affinities.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    score = col("listeners") * col("weight")
    bit_index = col("position") - 1
    score_threshold = coalesce(
        F.max(score).over(Window.partitionBy("user_id")), lit(0.0)
    )
    return (
        affinities.withColumn("position", _head_depth(top_k))
        .repartition(
            max(shuffle_partitions, affinity_count * top_k // _POSITIONS_PER_TASK),
            "user_id",
        )
        .join(chart_heads, ["chart", "position"], "left")
        .select(*affinities.columns, "position", score_threshold.alias("floor"))
        .withColumn("position", explode(sequence(lit(1), "position")))
        .filter(getbit("played", bit_index) == 0)
        .join(chart_heads, ["chart", "position"])
        .filter((score >= col("floor")) | (col("chart") == _OVERALL_CHART))
        .groupBy("user_id", "song_id")
        .agg(
            F.max("listeners").alias("listeners"),
            F.max(score).alias("score"),
            bool_or(getbit("hits", bit_index) == 1).alias("is_hit"),
        )
    )


def _candidates_from_full_charts(
    affinities: DataFrame, charts: DataFrame, top_k: int, user_listens: DataFrame
) -> DataFrame:
    """Generate candidates from the full charts, regardless of how many songs a user has played."""
    return (
        _explode_candidate_positions(affinities, top_k)
        .join(charts, ["chart", "position"])
        .groupBy("user_id", "song_id")
        .agg(F.max("listeners").alias("listeners"), F.max("weight").alias("weight"))
        .join(user_listens, ["user_id", "song_id"], "left")
        .filter(~col("earlier").eqNullSafe(True))
        .select(
            "user_id",
            "song_id",
            "listeners",
            (col("listeners") * col("weight")).alias("score"),
            isnotnull("earlier").alias("is_hit"),
        )
    )


def _explode_candidate_positions(affinities: DataFrame, top_k: int) -> DataFrame:
    """Explode to one row per user, chart and position, deep enough for `top_k` unplayed songs."""
    depth = col("heard") + top_k
    block_start = col("first")
    return (
        affinities.withColumn(
            "first", explode(sequence(lit(1), depth, lit(_POSITION_BLOCK_SIZE)))
        )
        .repartition("user_id", "first")
        .withColumn(
            "position",
            explode(
                sequence(
                    block_start, least(block_start + _POSITION_BLOCK_SIZE - 1, depth)
                )
            ),
        )
    )
