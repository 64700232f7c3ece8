"""Detect artificial plays so that their royalties can be reviewed before settlement.

Plays are evaluated per (account, song) pair. Real fans also repeat songs, so high volume alone is
not enough: a pair also needs two of these signals, including `relentless` or `clipped`.

    fixated          the song accounts for most of the account's plays
    relentless       the song is played for hours a day, averaged over at least a week
    clipped          the plays stop at nearly the same second, well before the song ends
    no_subscription  the account is unknown or its subscription has lapsed

A song's anonymous plays come from many listeners, so only `clipped` applies to them.

Fraud that is spread over many pairs is detected at the account or song level by counting *skims*:
plays that stop shortly after the minimum length for a royalty. Either of these signals is enough.

    rotating         most of the account's plays are skims, across many songs
    crowd            many accounts skim the song, either repeatedly or for most of its plays
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    stddev_samp,
    struct,
    when,
)

from tunetally.functions.money import sum_money
from tunetally.operators.frames import Tables
from tunetally.operators.listening import SONG, deduplicate_plays, filter_by_media_type
from tunetally.operators.royalties import gross_royalty
from tunetally.operators.skew import null_safe_lookup, enable_skew_join
from tunetally.sources.scratch import materialize

PAIR_SIGNALS = ("fixated", "relentless", "clipped", "no_subscription")
SIGNALS = (*PAIR_SIGNALS, "rotating", "crowd")


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for flagging repeated listening as artificial."""

    min_plays: int = 50
    share_of_account: float = 0.5
    plays_per_day: float = 40.0
    length_spread_s: float = 3.0
    share_of_song_heard: float = 0.8
    skim_s: tuple[int, int] = (30, 45)
    skimmed_share: float = 0.7
    # Minimum songs for `rotating`, accounts for `crowd`, and skims for a repeat skimmer.
    min_songs: int = 5
    min_accounts: int = 10
    min_skims: int = 3


def find_suspicious_pairs(
    pair_stats: DataFrame, subscribers: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return the suspicious (account, song) pairs, with a boolean column for each of `SIGNALS`."""
    has_user_id = col("user_id").isNotNull()
    plays = col("plays")
    skims = col("skims")
    is_skimming = skims >= thresholds.skimmed_share * plays
    is_repeat_skimmer = has_user_id & is_skimming & (skims >= thresholds.min_skims)
    is_mostly_skims = F.sum(skims) >= greatest(
        thresholds.skimmed_share * F.sum(plays), lit(thresholds.min_plays)
    )
    account_stats = (
        pair_stats.filter(has_user_id)
        .groupBy("user_id")
        .agg(
            F.sum(plays).alias("plays"),
            (is_mostly_skims & (count_if(skims > 0) >= thresholds.min_songs)).alias(
                "rotates"
            ),
        )
    )
    account_stats = account_stats.join(subscribers, "user_id", "left").select(
        "user_id", struct("plays", "rotates", "is_active").alias("account")
    )
    song_stats = pair_stats.groupBy("song_id").agg(
        (is_mostly_skims & (count_if(is_skimming) >= thresholds.min_accounts)).alias(
            "mostly_skimmed"
        ),
        (
            (count_if(is_repeat_skimmer) >= thresholds.min_accounts)
            & (F.sum(when(is_repeat_skimmer, skims)) >= thresholds.min_plays)
        ).alias("has_skimmers"),
    )
    is_high_volume = plays >= thresholds.min_plays
    is_fully_played = col("length_s") >= thresholds.share_of_song_heard * col(
        "duration_s"
    )
    is_clipped = (
        col("spread_s") <= thresholds.length_spread_s
    ) & ~is_fully_played.eqNullSafe(True)
    signal_conditions = {
        "fixated": is_high_volume
        & (plays >= thresholds.share_of_account * col("account.plays")),
        "relentless": has_user_id
        & (plays >= thresholds.plays_per_day * greatest("days", lit(7))),
        "clipped": is_high_volume & (is_clipped | is_skimming),
        "no_subscription": has_user_id & ~col("account.is_active").eqNullSafe(True),
        "rotating": col("account.rotates") & (skims > 0),
        "crowd": (col("mostly_skimmed") & is_skimming)
        | (col("has_skimmers") & is_repeat_skimmer),
    }
    signal_count = sum(col(name).cast("int") for name in PAIR_SIGNALS)
    is_automated = col("relentless") | col("clipped")
    is_looping = (
        is_high_volume
        & is_automated
        & (signal_count >= when(has_user_id, 2).otherwise(1))
    )
    return (
        null_safe_lookup(pair_stats, col("user_id"), account_stats)
        .join(enable_skew_join(song_stats, "song_id"), "song_id")
        .withColumns(
            {name: signal_conditions[name].eqNullSafe(True) for name in SIGNALS}
        )
        .filter(is_looping | col("rotating") | col("crowd"))
    )


def flag_play_fraud(
    events: DataFrame, tables: Tables, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per flagged account or song, with its royalties at risk and fraud signals."""
    play_length = col("played_s")
    ends_early = ~(
        play_length >= thresholds.share_of_song_heard * col("duration_s")
    ).eqNullSafe(True)
    pair_stats = materialize(
        deduplicate_plays(
            filter_by_media_type(events, SONG),
            "user_id",
            "song_id",
            "played_at",
            "played_s",
        )
        .join(tables["songs"], "song_id")
        .groupBy("user_id", "song_id", "royalty_rate", "duration_s")
        .agg(
            count("*").alias("plays"),
            count_if(play_length.between(*thresholds.skim_s) & ends_early).alias(
                "skims"
            ),
            (datediff(F.max("played_at"), F.min("played_at")) + 1).alias("days"),
            avg(play_length).alias("length_s"),
            stddev_samp(play_length).alias("spread_s"),
        )
    )
    suspicious_pairs = materialize(
        find_suspicious_pairs(pair_stats, tables["subscribers"], thresholds)
    )

    def summarize_by(subject: str, key: str) -> DataFrame:
        suspicious_totals = suspicious_pairs.groupBy(key).agg(
            F.sum("plays").alias("suspect_plays"),
            sum_money(gross_royalty("plays")).alias("royalty_at_risk"),
            concat_ws(",", *(when(F.max(name), name) for name in SIGNALS)).alias(
                "signals"
            ),
        )
        return suspicious_totals.join(
            pair_stats.groupBy(key).agg(F.sum("plays").alias("plays")), key
        ).select(
            lit(subject).alias("subject"),
            col(key).alias("subject_id"),
            "plays",
            "suspect_plays",
            (col("suspect_plays") / col("plays")).alias("suspect_share"),
            "royalty_at_risk",
            "signals",
        )

    # Avoid false positives: a legitimate listener may happen to skip a song flagged as `crowd`.
    is_participant = (col("suspect_plays") >= thresholds.min_skims) | (
        col("suspect_share") == 1
    )
    return (
        summarize_by("account", "user_id")
        .filter(is_participant)
        .unionByName(summarize_by("song", "song_id"))
    )
