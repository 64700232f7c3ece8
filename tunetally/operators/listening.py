"""Play event transforms. The feed can redeliver events, so a play is one distinct play_id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    last,
    lead,
    lit,
    make_dt_interval,
    to_date,
)

from tunetally.functions.dates import (
    Month,
    add_months,
    truncate_to_month,
    month_start,
    time_bucket,
)
from tunetally.functions.forms import parse_rate
from tunetally.functions.money import to_money, zero_if_null, sum_money
from tunetally.operators import edits
from tunetally.operators.frames import union_all
from tunetally.operators.skew import enable_skew_join

SONG = "song"
EPISODE = "episode"
SESSION_GAP_MINUTES = 30


def filter_by_media_type(play_events: DataFrame, media_type: str) -> DataFrame:
    """Filter events to one media type and rename `media_id` to song_id or episode_id."""
    filtered = play_events.filter(col("media_type") == media_type)
    return filtered.withColumnRenamed("media_id", f"{media_type}_id")


def filter_by_month(play_events: DataFrame, month: Month) -> DataFrame:
    """Return the events for plays that started in the given month."""
    start = month_start(month)
    end = month_start(add_months(month, 1))
    return play_events.filter((col("played_at") >= start) & (col("played_at") < end))


def deduplicate_plays(play_events: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns for each play, dropping redelivered duplicates."""
    return play_events.select("play_id", *columns).distinct().drop("play_id")


def count_plays(play_events: DataFrame, media_type: str) -> DataFrame:
    """Count distinct plays per song or episode, returning the count as `added`."""
    key = f"{media_type}_id"
    plays = deduplicate_plays(filter_by_media_type(play_events, media_type), key)
    return plays.groupBy(key).agg(count("*").alias("added"))


def build_listening_spans(
    plays: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Aggregate each user's plays into time buckets the length of the session gap.

    A bucket of this length can never contain a session boundary.
    """
    return (
        plays.groupBy(
            "user_id", time_bucket(col("played_at"), gap_minutes).alias("slot")
        )
        .agg(
            F.min("played_at").alias("started_at"),
            F.max("played_at").alias("last_play_at"),
            count("*").alias("plays"),
            zero_if_null(F.sum("played_s")).alias("played_s"),
        )
        .drop("slot")
    )


def find_adjacent_sessions(
    sessions: DataFrame, spans: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return sessions within the gap of the time range their user's spans cover in any month."""
    gap = make_dt_interval(mins=lit(gap_minutes))
    bounds = spans.groupBy(
        col("user_id").alias("listener"), truncate_to_month("started_at")
    ).agg(
        (F.min("started_at") - gap).alias("earliest"),
        (F.max("last_play_at") + gap).alias("latest"),
    )
    overlaps = expr("last_play_at >= earliest AND started_at <= latest")
    return sessions.join(
        bounds, (col("user_id") == col("listener")) & overlaps, "left_semi"
    )


def merge_sessions(
    spans: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge each user's spans and existing sessions that are at most `gap_minutes` apart.

    Window size is bounded by elapsed time: even a bot adds at most a row or two per time bucket.
    """
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    previous_end = F.max("last_play_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = make_dt_interval(mins=lit(gap_minutes))
    return (
        spans.withColumn("after_break", col("started_at") - previous_end > gap)
        .withColumn("session", count_if("after_break").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_play_at").alias("last_play_at"),
            F.sum("plays").alias("plays"),
            F.sum("played_s").alias("played_s"),
        )
        .drop("session")
    )


def extract_rate_changes(feed: DataFrame) -> DataFrame:
    """Return song_id, edited_at, edit_id and new_rate for each parseable royalty rate update."""
    return (
        edits.select_updates(feed, "songs")
        .filter(col("field_name") == "royalty_rate")
        .select(
            col("row_id").alias("song_id"),
            "edited_at",
            "edit_id",
            parse_rate(col("new_value")).alias("new_rate"),
        )
        .dropna()
        .distinct()
    )


def reprice(
    play_events: DataFrame, songs: DataFrame, rate_changes: DataFrame
) -> DataFrame:
    """Compute plays and amount per stored song and month, using the rate in effect at play time.

    Each rate change defines an interval that lasts until the next change or the end of its day.
    Plays are joined to these intervals on song and day, so Spark can split skewed partitions, and
    then aggregated per day. Unmatched plays use the latest closing rate from an earlier day,
    falling back to the stored rate. No window function runs over individual plays.
    """
    day_keys = ["song_id", "day"]
    dated_changes = rate_changes.withColumn("day", to_date("edited_at"))
    valid_until = lead("edited_at").over(
        Window.partitionBy(*day_keys).orderBy("edited_at", "edit_id")
    )
    intervals = dated_changes.select(
        col("song_id").alias("changed_song"),
        col("day").alias("changed_on"),
        "edited_at",
        valid_until.alias("until"),
        "new_rate",
    )
    played_at = col("played_at")
    join_condition = (
        (col("song_id") == col("changed_song"))
        & (to_date(played_at) == col("changed_on"))
        & (played_at >= col("edited_at"))
        & (isnull("until") | (played_at < col("until")))
    )
    song_events = filter_by_media_type(play_events, SONG).dropna(
        subset=["song_id", "played_at"]
    )
    priced_plays = (
        deduplicate_plays(song_events, "song_id", "played_at")
        .join(enable_skew_join(intervals, "changed_song"), join_condition, "left")
        .select(
            "song_id", to_date(played_at).alias("day"), col("new_rate").alias("rate")
        )
    )
    closing_rates = dated_changes.groupBy(*day_keys).agg(
        edits.latest("new_rate").alias("closing_rate")
    )
    is_play = isnull("closing_rate")
    daily_totals = (
        union_all([priced_plays, closing_rates])
        .groupBy(*day_keys)
        .agg(
            count_if(is_play).alias("plays"),
            count_if(is_play & isnull("rate")).alias("unpriced"),
            sum_money("rate").alias("amount"),
            F.max("closing_rate").alias("closing_rate"),
        )
    )

    song_window = Window.partitionBy("song_id").orderBy("day")
    prior_days = song_window.rowsBetween(Window.unboundedPreceding, -1)
    opening_rate = coalesce("inherited_rate", "royalty_rate")
    return (
        daily_totals.withColumn(
            "inherited_rate", last("closing_rate", ignorenulls=True).over(prior_days)
        )
        .filter(col("plays") > 0)
        .join(songs, "song_id")
        .groupBy("song_id", truncate_to_month("day").alias("month"))
        .agg(
            F.sum("plays").alias("plays"),
            to_money(F.sum(col("amount") + opening_rate * col("unpriced"))).alias(
                "amount"
            ),
        )
    )
