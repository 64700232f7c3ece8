"""Streaming jobs. Each processes all available feed data and returns the table it maintains.

Rerun a job on the same dataset to ingest new data or to resume after an interruption. Each
micro-batch appends only its own data, which is visible immediately. Compaction happens once per run.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from tunetally.defaults import OPEN_MONTH
from tunetally.functions.dates import Month, truncate_to_month
from tunetally.functions.forms import parse_counter
from tunetally.operators import edits, listening, maintenance, play_counts, royalties
from tunetally.operators.frames import with_month_text
from tunetally.operators.listening import SONG, filter_by_media_type
from tunetally.plans import cycle
from tunetally.sources.dataset import Append, Change, Dataset, Replace
from tunetally.sources.quarantine import quarantine
from tunetally.sources.scratch import materialize, materialize_and_aggregate
from tunetally.streaming.feed import FeedConsumer, consume_feed

MergeResult = tuple[list[Append], Sequence[date]]


def _count_plays(plays: DataFrame, *keys: str) -> tuple[DataFrame, list[date]]:
    """Return a batch's play counts by `month` and `keys`, along with its distinct months."""
    counts = plays.groupBy("month", *keys).agg(count("*").alias("plays"))
    return materialize_and_aggregate(counts, collect_set("month"))


def stream_song_counters(
    spark: SparkSession, path: str, month: Month = OPEN_MONTH, inbox: str | None = None
) -> DataFrame:
    """Increment each song's counter by its plays in the open month.

    Plays that arrive after the month is closed remain in the counters and count toward the next one.
    """
    data = Dataset.open(spark, path)
    cycle.claim_play_route(data, cycle.COUNTER_ROUTE)
    song_ids = data["songs"].select("song_id")

    def select_events(events: DataFrame) -> DataFrame:
        return listening.filter_by_month(filter_by_media_type(events, SONG), month)

    def process_batch(plays: DataFrame) -> MergeResult:
        counts = plays.groupBy("song_id").agg(count("*").alias("added"))
        return [
            Append("counter_increments", counts.join(song_ids, "song_id", "left_semi"))
        ], []

    def compact(months: Sequence[date]) -> list[Change]:
        return [Replace("songs", data["songs"])]

    name = cycle.counted_plays_key(month)
    consume_feed(
        data,
        FeedConsumer(
            name, "play_events", select_events, ["song_id"], process_batch, compact
        ),
        inbox,
    )
    return data["songs"].select("song_id", "current_plays")


def stream_play_log_upsert(
    spark: SparkSession, path: str, inbox: str | None = None
) -> DataFrame:
    """Upsert song play counts into the play log by event month, however late the plays arrive.

    Plays missing a song ID or timestamp, and log rows with an unparseable month, are quarantined.
    """
    data = Dataset.open(spark, path)
    cycle.claim_play_route(data, cycle.LOG_ROUTE)
    job = "stream_play_log_upsert"
    invalid_df = data.read("play_log", [None]).withColumn("reason", lit(edits.INVALID))
    data.commit(
        quarantine(job, "play_log", invalid_df),
        Replace("play_log", invalid_df.limit(0), months=[None]),
    )

    def select_events(events: DataFrame) -> DataFrame:
        # Valid plays are aggregated into counts; incomplete ones keep the full row for quarantine.
        is_incomplete = isnull("media_id") | isnull("played_at")
        incomplete_row = when(is_incomplete, struct(events.columns))
        plays = filter_by_media_type(
            events.withColumn("incomplete", incomplete_row), SONG
        )
        return plays.withColumn("month", truncate_to_month("played_at"))

    def process_batch(plays: DataFrame) -> MergeResult:
        counts, months = _count_plays(plays, "song_id", "incomplete")
        rejected_df = counts.filter("incomplete IS NOT NULL").select("incomplete.*")
        return [
            Append("play_log", with_month_text(counts.filter("incomplete IS NULL"))),
            quarantine(
                job, "play_events", rejected_df.withColumn("reason", lit(edits.MISSING))
            ),
        ], months

    def compact(months: Sequence[date]) -> list[Change]:
        totals = play_counts.song_plays(data.read("play_log", months))
        return [Replace("play_log", with_month_text(totals), months)]

    columns = ["song_id", "month", "incomplete"]
    consume_feed(
        data,
        FeedConsumer(
            "play_log", "play_events", select_events, columns, process_batch, compact
        ),
        inbox,
    )
    return play_counts.song_plays(data["play_log"])


def stream_label_accruals(
    spark: SparkSession, path: str, inbox: str | None = None
) -> DataFrame:
    """Accrue royalties per label and play date, using a snapshot of the rates at job start."""
    data = Dataset.open(spark, path)
    table = "label_accruals"
    rates = materialize(
        royalties.label_rates(data["artists"], data["song_credits"], data["songs"])
    )

    def sum_by_label_and_day(accruals: DataFrame) -> DataFrame:
        agg_exprs = (F.sum(name).alias(name) for name in ("plays", "amount"))
        return accruals.groupBy("label_id", "day", "month").agg(*agg_exprs)

    def select_events(events: DataFrame) -> DataFrame:
        plays = filter_by_media_type(events, SONG).dropna(
            subset=["song_id", "played_at"]
        )
        return plays.withColumn("day", to_date("played_at"))

    def process_batch(plays: DataFrame) -> MergeResult:
        counts, months = _count_plays(
            plays.withColumn("month", truncate_to_month("day")), "song_id", "day"
        )
        accruals = counts.join(rates, "song_id").withColumn(
            "amount", royalties.gross_royalty("plays")
        )
        return [Append(table, sum_by_label_and_day(accruals))], months

    def compact(months: Sequence[date]) -> list[Change]:
        return [Replace(table, sum_by_label_and_day(data.read(table, months)), months)]

    consume_feed(
        data,
        FeedConsumer(
            table,
            "play_events",
            select_events,
            ["song_id", "day"],
            process_batch,
            compact,
        ),
        inbox,
    )
    return data[table].drop("month")


def stream_artist_updates(
    spark: SparkSession, path: str, inbox: str | None = None
) -> DataFrame:
    """Update each artist's monthly listeners from the latest edit, regardless of arrival order.

    The latest edit per artist is stored, so that an older edit arriving out of order is ignored.
    """
    data = Dataset.open(spark, path)

    def get_latest_edits(edits_df: DataFrame) -> DataFrame:
        latest_edit = edits.latest(
            struct("monthly_listeners", "edited_at", "edit_id")
        ).alias("edit")
        return (
            edits_df.groupBy("artist_id").agg(latest_edit).select("artist_id", "edit.*")
        )

    def select_updates(feed: DataFrame) -> DataFrame:
        return edits.select_updates(feed, "artists")

    def process_batch(updates: DataFrame) -> MergeResult:
        validated_df = materialize(
            maintenance.validate_updates(data, "artists", updates)
        )
        incoming_edits = maintenance.filter_accepted(validated_df).withColumns(
            {
                "artist_id": col("row_id"),
                "monthly_listeners": parse_counter(col("new_value")),
            }
        )
        sort_key = struct("edited_at", "edit_id")
        stored_edits = data["listener_edits"].select(
            col("artist_id").alias("held"), sort_key.alias("by")
        )
        is_stale = (col("artist_id") == col("held")) & (sort_key <= col("by"))
        new_edits = get_latest_edits(incoming_edits).join(
            stored_edits, is_stale, "left_anti"
        )
        return [
            Append("listener_edits", new_edits),
            Append("listener_changes", new_edits),
            quarantine("stream_artist_updates", "catalog_edits", validated_df),
        ], []

    def compact(months: Sequence[date]) -> list[Change]:
        latest_edits = get_latest_edits(data["listener_edits"])
        return [
            Replace("artists", data["artists"]),
            Replace("listener_edits", latest_edits),
        ]

    columns = ["edited_at", "entity", "edit_type", "row_id", "field_name", "new_value"]
    consume_feed(
        data,
        FeedConsumer(
            "artist_updates",
            "catalog_edits",
            select_updates,
            columns,
            process_batch,
            compact,
        ),
        inbox,
    )
    artists = data["artists"].select("artist_id", "monthly_listeners")
    return artists.join(
        data["listener_edits"].select("artist_id", "edit_id"), "artist_id", "left"
    )


def stream_listening_sessions(
    spark: SparkSession, path: str, inbox: str | None = None
) -> DataFrame:
    """Sessionize each user's plays, ending a session after 30 minutes without a new play.

    Each batch appends its plays, pre-aggregated into short spans. At the end of the run, only
    sessions adjacent to a new span of the same user are reopened, and only their month partitions
    are rewritten.
    """
    data = Dataset.open(spark, path)
    table = "listening_sessions"

    def select_events(events: DataFrame) -> DataFrame:
        return events.dropna(subset=["user_id", "played_at"])

    def process_batch(plays: DataFrame) -> MergeResult:
        return [Append("waiting_spans", listening.build_listening_spans(plays))], []

    def compact(months: Sequence[date]) -> list[Change]:
        spans = data["waiting_spans"]
        reopened_df = data[table]
        unchanged_df = data[table]
        if data.folders(table):
            adjacent_df = listening.find_adjacent_sessions(data[table], spans)
            reopened_df, months = materialize_and_aggregate(
                adjacent_df, collect_set("month")
            )
            unchanged_df = data.read(table, months).join(
                reopened_df, ["user_id", "started_at"], "left_anti"
            )
        sessions = listening.merge_sessions(
            spans.unionByName(reopened_df.drop("month"))
        )
        output_df = sessions.withColumn(
            "month", truncate_to_month("last_play_at")
        ).unionByName(unchanged_df)
        return [
            Replace(table, output_df, months),
            Replace("waiting_spans", spans.limit(0)),
        ]

    columns = ["user_id", "played_at", "played_s"]
    consume_feed(
        data,
        FeedConsumer(
            table, "play_events", select_events, columns, process_batch, compact
        ),
        inbox,
    )
    return data[table].drop("month")
