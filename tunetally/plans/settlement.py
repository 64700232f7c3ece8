"""Monthly settlement jobs: collect subscription fees and pay hosts, labels and artists.

Postings are added to the month's existing balances, so running a job twice pays twice. To make a
settlement idempotent, pass a run id; see `settle_in_steps`. `run_month_end` runs the full cycle
once and then closes the month to all payout jobs.
"""

from collections import ChainMap
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tunetally.defaults import OPEN_MONTH
from tunetally.functions.dates import Month, as_month, month_literal, truncate_to_month
from tunetally.functions.money import to_money, sum_money
from tunetally.operators import (
    finance,
    ledger,
    listening,
    maintenance,
    podcasts,
    royalties,
    subscriptions,
)
from tunetally.operators.frames import Tables, union_all
from tunetally.plans import cycle
from tunetally.schemas import ARTIST_BOOK, EARNER_BOOK, REVENUE_BOOK
from tunetally.sources.dataset import Append, Dataset, Replace
from tunetally.sources.scratch import materialize
from tunetally.streaming.feed import deduplicate_feed_rows


def _subscription_postings(tables: Tables) -> DataFrame:
    return ledger.revenue_postings(
        subscriptions.subscription_revenue(tables["subscribers"])
    )


def _host_postings(tables: Tables) -> DataFrame:
    return ledger.earner_postings(
        podcasts.host_payouts(
            tables["earners"], tables["podcast_hosts"], tables["episodes"]
        )
    )


def _label_postings(tables: Tables) -> DataFrame:
    return ledger.earner_postings(
        royalties.label_royalties(
            tables["earners"],
            tables["artists"],
            tables["song_credits"],
            tables["songs"],
        )
    )


def _artist_postings(tables: Tables) -> DataFrame:
    return ledger.artist_postings(
        royalties.artist_payouts(tables["songs"], tables["song_credits"])
    )


# Settlement steps in execution order. None reads the ledgers, so they can also run as one plan.
STEPS: dict[str, Callable[[Tables], DataFrame]] = {
    "subscriptions": _subscription_postings,
    "hosts": _host_postings,
    "labels": _label_postings,
    "artists": _artist_postings,
}


def posted(dataset: Dataset, postings: DataFrame, month: Month) -> Replace:
    """Build a `Replace` that applies postings to the ledgers, overwriting only `month`."""
    months = [as_month(month)]
    return Replace(
        "ledgers",
        ledger.apply_postings(dataset.read("ledgers", months), postings, month),
        months,
    )


def _net_step_postings(tables: Tables, step: str) -> DataFrame:
    return ledger.net_postings(STEPS[step](tables)).select(lit(step).alias("step"), "*")


def _month_balances(dataset: Dataset, month: Month) -> DataFrame:
    return dataset.read("ledgers", [as_month(month)]).select(
        "book", "party_id", "amount"
    )


def _run_steps(dataset: Dataset, steps: Collection[str], month: Month) -> DataFrame:
    marks = cycle.build_status_marks(dataset, month, steps)
    tables = cycle.get_settlement_tables(dataset, month)
    dataset.commit(
        posted(dataset, union_all(STEPS[step](tables) for step in steps), month),
        marks=marks,
    )
    return _month_balances(dataset, month)


def _run_single_step(dataset: Dataset, step: str, month: Month) -> DataFrame:
    """Run one step and return each party's `posted` amount and updated monthly balance."""
    marks = cycle.build_status_marks(dataset, month, [step])
    postings = materialize(
        ledger.net_postings(STEPS[step](cycle.get_settlement_tables(dataset, month)))
    )
    dataset.commit(posted(dataset, postings, month), marks=marks)
    posted_amounts = postings.withColumnRenamed("amount", "posted")
    return posted_amounts.join(_month_balances(dataset, month), ["book", "party_id"])


def settle_in_steps(
    dataset: Dataset, month: Month, run_id: str, stop_after: str | None = None
) -> None:
    """Settle a month as an idempotent, resumable run.

    Each step stages its postings in `run_postings` and records the run's progress in the same
    commit, so completed steps are skipped on resume. All postings are applied to the ledgers in the
    commit that marks the run as finished, so readers never see a partially settled month.
    `stop_after` pauses the run after the given step, for example to inspect its postings.
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"stop_after must be one of {list(STEPS)}, not {stop_after!r}")
    run_key = f"settlement/{run_id}"
    run_state = dataset.marks.get(
        run_key, {"month": str(as_month(month)), "steps": [], "finished": False}
    )
    if run_state["month"] != str(as_month(month)):
        raise ValueError(f"run {run_id!r} belongs to the month of {run_state['month']}")
    if run_state["finished"]:
        return
    marks = cycle.build_status_marks(dataset, month, STEPS)
    tables = cycle.get_settlement_tables(dataset, month)
    run_columns = {"run_id": lit(run_id), "month": month_literal(month)}
    for step in [step for step in STEPS if step not in run_state["steps"]]:
        postings = _net_step_postings(tables, step).withColumns(run_columns)
        run_state = {**run_state, "steps": [*run_state["steps"], step]}
        dataset.commit(Append("run_postings", postings), marks={run_key: run_state})
        if step == stop_after:
            return
    staged = dataset.read("run_postings", [as_month(month)]).filter(
        col("run_id") == run_id
    )
    dataset.commit(
        posted(dataset, staged, month),
        marks={**marks, run_key: {**run_state, "finished": True}},
    )


def settle_month(
    spark: SparkSession, path: str, month: Month = OPEN_MONTH, run_id: str | None = None
) -> DataFrame:
    """Collect subscriptions, pay hosts, labels and artists, and return the month's balances.

    With a `run_id`, a failed run resumes where it stopped and a finished run is not repeated.
    """
    dataset = Dataset.open(spark, path)
    if run_id is None:
        return _run_steps(dataset, STEPS, month)
    settle_in_steps(dataset, month, run_id)
    return _month_balances(dataset, month)


def run_month_end(
    spark: SparkSession, path: str, month: Month = OPEN_MONTH
) -> DataFrame:
    """Count, settle and log the month's plays, then close the month, in one atomic commit.

    Returns the amount `posted` to each book and party, and each song's logged `plays`. Plays
    already counted by `stream_song_counters` are skipped. Raises `OutOfOrderError` if another job
    has partially settled the month. Idempotent: a rerun writes nothing and returns the same rows.
    """
    dataset = Dataset.open(spark, path)
    months = [as_month(month)]
    run_id = f"month-end/{as_month(month)}"
    if "ended" not in cycle.get_month_status(dataset, month):
        _end_month(dataset, month, run_id)
    step_postings = dataset.read("run_postings", months).filter(col("run_id") == run_id)
    postings = ledger.net_postings(step_postings)
    logged_plays = dataset.read("closed_counters", months).select(
        lit("play_log").alias("book"), col("song_id").alias("party_id"), "plays"
    )
    return union_all([postings.withColumnRenamed("amount", "posted"), logged_plays])


def _end_month(dataset: Dataset, month: Month, run_id: str) -> None:
    if completed_steps := cycle.get_month_status(dataset, month):
        raise cycle.OutOfOrderError(
            f"{as_month(month):%B %Y} is partly done ({', '.join(sorted(completed_steps))}); "
            "finish it with the single paying jobs and close_play_month"
        )
    cycle.claim_play_route(dataset, cycle.COUNTER_ROUTE)
    events = listening.filter_by_month(
        listening.filter_by_media_type(dataset["play_events"], listening.SONG), month
    )
    new_plays, dedup_changes = deduplicate_feed_rows(
        dataset, cycle.counted_plays_key(month), "play_events", events, ["song_id"]
    )
    play_counts = new_plays.groupBy("song_id").agg(count("*").alias("added"))
    updated_songs = maintenance.increment_counter(
        dataset["songs"], play_counts, ["song_id"], "current_plays"
    )
    tables = ChainMap({"songs": materialize(updated_songs)}, dataset)
    postings = materialize(
        union_all(_net_step_postings(tables, step) for step in STEPS)
    )
    run_columns = {"run_id": lit(run_id), "month": month_literal(month)}
    dataset.commit(
        posted(dataset, postings, month),
        Append("run_postings", postings.withColumns(run_columns)),
        *cycle.build_month_close_changes(dataset, tables["songs"], month),
        *dedup_changes,
        marks=cycle.build_status_marks(dataset, month, [*STEPS, "closed", "ended"]),
    )


def preview_settlement(spark: SparkSession, path: str) -> DataFrame:
    """Dry-run a settlement and return the net postings per step, book and party."""
    dataset = Dataset.open(spark, path)
    return union_all(_net_step_postings(dataset, step) for step in STEPS)


def pay_earners(spark: SparkSession, path: str, month: Month = OPEN_MONTH) -> DataFrame:
    """Pay hosts, labels and artists without collecting fees; return the month's balances."""
    return _run_steps(Dataset.open(spark, path), ["hosts", "labels", "artists"], month)


def collect_subscriptions(
    spark: SparkSession, path: str, month: Month = OPEN_MONTH
) -> DataFrame:
    """Add the active subscribers' fees to the month's revenue; return the revenue book by month."""
    dataset = Dataset.open(spark, path)
    fees = materialize(_subscription_postings(dataset))
    dataset.commit(
        posted(dataset, fees, month),
        marks=cycle.build_status_marks(dataset, month, ["subscriptions"]),
    )
    posted_fees = fees.select(month_literal(month), col("amount").alias("posted"))
    return (
        union_all([dataset["ledgers"].filter(col("book") == REVENUE_BOOK), posted_fees])
        .groupBy("month")
        .agg(sum_money("posted").alias("posted"), sum_money("amount").alias("revenue"))
    )


def pay_hosts(spark: SparkSession, path: str, month: Month = OPEN_MONTH) -> DataFrame:
    """Pay every host's fees and ad bonuses, and deduct them from the month's revenue."""
    return _run_single_step(Dataset.open(spark, path), "hosts", month)


def pay_chosen_episodes(
    spark: SparkSession,
    path: str,
    month: Month = OPEN_MONTH,
    episode_ids: podcasts.EpisodeIds | None = None,
) -> DataFrame:
    """Pay hosts for the given episodes only, by default those released in the month.

    Duplicate episode ids are paid once. Only the earner book is updated. Returns each host's
    `episodes_paid`, the amount `posted`, and the updated monthly balance in `amount`.
    """
    dataset = Dataset.open(spark, path)
    marks = cycle.build_status_marks(dataset, month, ["chosen episodes"])
    if episode_ids is None:
        episodes = dataset["episodes"].filter(
            truncate_to_month("released_on") == lit(as_month(month))
        )
    else:
        episodes = podcasts.filter_episodes_by_id(dataset["episodes"], episode_ids)
    earnings = materialize(
        podcasts.host_earnings(dataset["earners"], dataset["podcast_hosts"], episodes)
    )
    postings = earnings.withColumns(
        {"book": lit(EARNER_BOOK), "party_id": col("earner_id")}
    )
    dataset.commit(posted(dataset, postings, month), marks=marks)
    host_balances = postings.withColumnRenamed("amount", "posted").join(
        _month_balances(dataset, month), ["book", "party_id"]
    )
    return host_balances.select("earner_id", "episodes_paid", "posted", "amount")


def pay_labels(spark: SparkSession, path: str, month: Month = OPEN_MONTH) -> DataFrame:
    """Pay every label's royalties, and deduct them from the month's revenue."""
    return _run_single_step(Dataset.open(spark, path), "labels", month)


def pay_artists(spark: SparkSession, path: str, month: Month = OPEN_MONTH) -> DataFrame:
    """Post every performer's share of the month's royalties to the artist book."""
    payouts = _run_single_step(Dataset.open(spark, path), "artists", month)
    return payouts.select(col("party_id").alias("artist_id"), "posted", "amount")


def deduct_month_payouts(
    spark: SparkSession, path: str, month: Month = OPEN_MONTH
) -> DataFrame:
    """Deduct all host and label payments recorded for a month from that month's revenue.

    Intended for manually entered payments; the payout jobs deduct their own postings.
    """
    dataset = Dataset.open(spark, path)
    payments = ledger.earner_payments(
        dataset.read("ledgers", [as_month(month)]), dataset["earners"]
    )
    payout_totals = materialize(
        payments.agg(month_literal(month), *ledger.payout_total_columns())
    )
    dataset.commit(
        posted(dataset, ledger.payout_deduction_postings(payout_totals), month)
    )
    revenue = finance.revenue_report(
        dataset.read("ledgers", [as_month(month)]), "month"
    )
    return payout_totals.join(revenue.withColumnRenamed("amount", "revenue"), "month")


def settle_month_restart(
    spark: SparkSession, path: str, month: Month = OPEN_MONTH, run_id: str | None = None
) -> DataFrame:
    """Settle a month as a recovery drill and return each book's total before and after.

    The run stops after the hosts step, resumes from its saved progress, and is then resubmitted
    to exercise idempotency.
    """
    run_id = run_id or f"drill-{as_month(month)}"
    dataset = Dataset.open(spark, path)
    ledgers_before = dataset["ledgers"]
    settle_in_steps(dataset, month, run_id, stop_after="hosts")
    settle_in_steps(Dataset.open(spark, dataset.root), month, run_id)
    settle_in_steps(Dataset.open(spark, dataset.root), month, run_id)
    ledgers_after = Dataset.open(spark, dataset.root)["ledgers"]

    books = [EARNER_BOOK, ARTIST_BOOK, REVENUE_BOOK]
    totals_before = ledger.book_totals(ledgers_before).unpivot(
        [], books, "book", "stored"
    )
    totals_after = ledger.book_totals(ledgers_after).unpivot(
        [], books, "book", "amount"
    )
    difference = to_money(col("amount") - col("stored")).alias("posted")
    return totals_before.join(totals_after, "book").select(
        "book", "stored", difference, "amount"
    )
