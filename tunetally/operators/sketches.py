"""Approximate aggregations using mergeable sketches, whose size does not grow with the input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tunetally.functions.dates import truncate_to_month
from tunetally.functions.money import sum_money
from tunetally.operators.finance import SERVICE, party_entries
from tunetally.operators.frames import main_credits
from tunetally.operators.listening import (
    EPISODE,
    SONG,
    deduplicate_plays,
    filter_by_media_type,
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 HyperLogLog registers give a standard error of 0.8%. Small sets are counted almost exactly.
_HLL_BITS = 14
# A quantile's rank error is at most the number of payees divided by this value.
_QUANTILE_ACCURACY = 2_000
# Number of tasks that partially merge the frequent-item sketches before the final merge.
_MERGE_FAN_IN = 64


def monthly_listeners(play_events: DataFrame, song_credits: DataFrame) -> DataFrame:
    """Estimate each artist's distinct monthly listeners across songs they have a main credit on.

    Plays are aggregated into one sketch per song and month before the join to credits. Duplicate
    plays do not affect a sketch, so no deduplication is needed.
    """
    return (
        filter_by_media_type(play_events, SONG)
        .dropna(subset=["song_id", "user_id", "played_at"])
        .groupBy("song_id", truncate_to_month("played_at").alias("month"))
        # Hash the id first, because the sketch ignores empty strings.
        .agg(hll_sketch_agg(xxhash64("user_id"), _HLL_BITS).alias("sketch"))
        .join(main_credits(song_credits), "song_id")
        .groupBy("artist_id", "month")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners"))
    )


def payment_quantiles(ledgers: DataFrame, earners: DataFrame) -> DataFrame:
    """Count payees and estimate the `QUANTILES` of their monthly totals, per party type and month."""
    estimates = percentile_approx(
        "amount", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        party_entries(ledgers, earners)
        .filter((col("party_type") != SERVICE) & col("month").isNotNull())
        .groupBy("party_type", "party_id", "month")
        .agg(sum_money("amount").alias("amount"))
        .groupBy("party_type", "month")
        .agg(
            count("*").alias("payees"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(play_events: DataFrame, share: float = 0.001) -> DataFrame:
    """Estimate play counts for songs and episodes with roughly `share` or more of their type's plays.

    The frequent-item sketch is sized to keep the count error below a quarter of that share. Every
    item that reaches the share is therefore returned, and none with less than half of it.
    """
    max_items_tracked = int(16 / share)
    top_k = int(2 / share)
    valid_events = play_events.filter(
        col("media_type").isin(SONG, EPISODE) & isnotnull("media_id")
    )
    return (
        deduplicate_plays(valid_events, "media_type", "media_id")
        .groupBy("media_type", pmod(spark_partition_id(), lit(_MERGE_FAN_IN)))
        .agg(
            count("*").alias("total"),
            call_function(
                "approx_top_k_accumulate", "media_id", lit(max_items_tracked)
            ).alias("sketch"),
        )
        .groupBy("media_type")
        .agg(
            F.sum("total").alias("total"),
            call_function(
                "approx_top_k_combine", "sketch", lit(max_items_tracked)
            ).alias("sketch"),
        )
        .select(
            "media_type",
            "total",
            inline(call_function("approx_top_k_estimate", "sketch", lit(top_k))),
        )
        .filter(col("count") >= 0.75 * share * col("total"))
        .select(
            "media_type", col("item").alias("media_id"), col("count").alias("plays")
        )
    )
