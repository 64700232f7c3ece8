"""Merge-on-read for changes that streaming jobs append instead of rewriting a table.

A pending table is logically part of its base table. Reading the base table merges in the pending
changes, and overwriting it with those merged rows clears the pending table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.operators import edits, maintenance


def _apply_counter_increments(songs: DataFrame, increments: DataFrame) -> DataFrame:
    totals = increments.groupBy("song_id").agg(F.sum("added").alias("added"))
    return maintenance.increment_counter(
        songs, totals, ["song_id"], "current_plays"
    ).drop("added")


def _apply_listener_changes(artists: DataFrame, changes: DataFrame) -> DataFrame:
    latest_listeners = edits.latest("monthly_listeners").alias("monthly_listeners")
    updates = changes.groupBy("artist_id").agg(latest_listeners)
    return maintenance.update_rows(artists, updates, ["artist_id"]).drop("updated")


# Maps each base table to its pending table and the function that merges the two.
PENDING_MERGES = {
    "songs": ("counter_increments", _apply_counter_increments),
    "artists": ("listener_changes", _apply_listener_changes),
}
