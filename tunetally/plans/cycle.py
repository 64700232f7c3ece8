"""Track each month's status so that play counting, payouts and closing are safe in any order."""

from collections import ChainMap
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tunetally.functions.dates import Month, as_month, month_literal
from tunetally.functions.money import zero_if_null
from tunetally.operators import play_counts
from tunetally.operators.frames import Tables
from tunetally.sources.dataset import Append, Change, Dataset, Replace

# The two ingestion routes from individual play events to the play log.
COUNTER_ROUTE = "the songs' counters"
LOG_ROUTE = "stream_play_log_upsert"


class OutOfOrderError(RuntimeError):
    """Raised when a job would duplicate logged plays or payments. No changes were committed."""


def claim_play_route(data: Dataset, route: str) -> None:
    """Restrict the dataset to one play ingestion route, persisted with the next version."""
    if (claimed_route := data.marks.setdefault("play_route", route)) != route:
        raise OutOfOrderError(
            f"plays reach this log through {claimed_route}; {route} would log them again"
        )


def counted_plays_key(month: Month) -> str:
    """Return the state key that tracks the plays already added to the month's counters."""
    return f"song_counters/{as_month(month)}"


def get_month_status(data: Dataset, month: Month) -> set[str]:
    """Return the month's status flags: completed payment steps and any of 'closed' and 'ended'."""
    return set(data.marks.get(f"month/{as_month(month)}", ()))


def build_status_marks(
    data: Dataset, month: Month, events: Iterable[str]
) -> dict[str, list[str]]:
    """Return the marks that add `events` to the month's status. Raise if the month has ended."""
    if "ended" in get_month_status(data, month):
        raise OutOfOrderError(
            f"the books of {as_month(month):%B %Y} were closed by run_month_end"
        )
    return {
        f"month/{as_month(month)}": sorted({*get_month_status(data, month), *events})
    }


def build_month_close_changes(
    data: Dataset, songs_df: DataFrame, month: Month
) -> list[Change]:
    """Return the changes that upsert the song counters into the play log and reset them.

    A snapshot of the counters is appended to `closed_counters` for later settlement.
    """
    months = [as_month(month)]
    counters_df = songs_df.select(
        "song_id", month_literal(month), col("current_plays").alias("plays")
    )
    play_log_df = play_counts.upsert_play_log(
        data.read("play_log", months), counters_df
    )
    return [
        Replace("play_log", play_log_df, months),
        Replace("songs", songs_df.withColumn("current_plays", lit(0))),
        Append("closed_counters", counters_df),
    ]


def get_settlement_tables(data: Dataset, month: Month) -> Tables:
    """Return the dataset's tables, using the play counter snapshot if the month is closed."""
    if "closed" not in get_month_status(data, month):
        return data
    counters_df = data.read("closed_counters", [as_month(month)]).select(
        "song_id", "plays"
    )
    songs_df = data["songs"].join(counters_df, "song_id", "left")
    return ChainMap(
        {"songs": songs_df.withColumn("current_plays", zero_if_null("plays"))}, data
    )
