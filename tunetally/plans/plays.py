"""Audience metrics computed from the monthly play log and individual play events."""

from pyspark.sql import DataFrame, SparkSession

from tunetally.defaults import OPEN_MONTH
from tunetally.functions.dates import Month, as_month
from tunetally.operators import listening, play_counts, podcasts, sketches
from tunetally.plans import cycle
from tunetally.sources.dataset import Dataset


def song_plays_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate logged plays by song and month."""
    return play_counts.song_plays(Dataset.open(spark, path)["play_log"])


def artist_plays_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate logged plays by artist and month, counting only main artist credits."""
    data = Dataset.open(spark, path)
    return play_counts.artist_plays(data["play_log"], data["song_credits"])


def album_plays_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate logged plays by album and month."""
    data = Dataset.open(spark, path)
    return play_counts.album_plays(data["play_log"], data["songs"])


def artist_play_trends(spark: SparkSession, path: str) -> DataFrame:
    """Compute month-over-month play trends per artist, including months with no plays."""
    data = Dataset.open(spark, path)
    return play_counts.artist_trends(data["play_log"], data["song_credits"])


def genre_charts(spark: SparkSession, path: str, size: int = 10) -> DataFrame:
    """Return the top `size` songs by play count for each genre and month."""
    data = Dataset.open(spark, path)
    return play_counts.genre_charts(
        data["play_log"], data["songs"], data["song_genres"], size
    )


def close_play_month(
    spark: SparkSession, path: str, month: Month = OPEN_MONTH
) -> DataFrame:
    """Move each song's play counter into the play log, reset it and return the month's rows.

    Both tables are committed atomically, so no play is lost or double-counted. Closing is
    idempotent, and the month can still be paid afterwards using its counter values at close.
    """
    data = Dataset.open(spark, path)
    if "closed" not in cycle.get_month_status(data, month):
        marks = cycle.build_status_marks(data, month, ["closed"])
        data.commit(
            *cycle.build_month_close_changes(data, data["songs"], month), marks=marks
        )
    month_plays = data.read("play_log", [as_month(month)]).join(
        data["songs"], "song_id", "left"
    )
    return month_plays.select("song_id", "month", "plays", "current_plays")


def reprice_plays(spark: SparkSession, path: str) -> DataFrame:
    """Compute monthly royalties per song, pricing each play at the rate in effect at play time."""
    data = Dataset.open(spark, path)
    rate_changes = listening.extract_rate_changes(data["catalog_edits"])
    return listening.reprice(data["play_events"], data["songs"], rate_changes)


def sponsor_and_guest_reach(spark: SparkSession, path: str) -> DataFrame:
    """Count podcasts, episodes and listens for each sponsor and special guest."""
    data = Dataset.open(spark, path)
    return podcasts.sponsor_and_guest_reach(
        data["podcast_sponsors"], data["episode_guests"], data["episodes"]
    )


def approx_monthly_listeners(spark: SparkSession, path: str) -> DataFrame:
    """Estimate the number of distinct listeners per artist and month."""
    data = Dataset.open(spark, path)
    return sketches.monthly_listeners(data["play_events"], data["song_credits"])


def approx_most_played(
    spark: SparkSession, path: str, share: float = 0.001
) -> DataFrame:
    """Find songs and episodes with approximately `share` or more of their media type's plays."""
    return sketches.find_heavy_hitters(Dataset.open(spark, path)["play_events"], share)
