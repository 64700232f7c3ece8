"""Build postings (book, party_id, amount) and apply them to the ledgers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tunetally.functions.dates import Month, month_literal
from tunetally.functions.money import to_money, sum_money
from tunetally.operators.frames import upsert_additive, with_month_text
from tunetally.schemas import (
    ARTIST_BOOK,
    EARNER_BOOK,
    HOST,
    LABEL,
    PLATFORM,
    REVENUE_BOOK,
)


def _posting_columns(book: str, party_id: Column, amount: Column) -> list[Column]:
    return [
        lit(book).alias("book"),
        party_id.alias("party_id"),
        to_money(amount).alias("amount"),
    ]


def _revenue_posting_columns(amount: Column) -> list[Column]:
    return _posting_columns(REVENUE_BOOK, lit(PLATFORM), amount)


def revenue_postings(income: DataFrame) -> DataFrame:
    """Build postings that add each `amount` to the service's revenue."""
    return income.select(_revenue_posting_columns(col("amount")))


def earner_postings(payouts: DataFrame) -> DataFrame:
    """Build postings that pay each `earner_id` its `amount` and deduct it from revenue.

    Both postings come from the same row, so payouts are computed once and deducted exactly once. An
    extra zero posting ensures that revenue has an entry even in a month without payouts.
    """
    payment = struct(_posting_columns(EARNER_BOOK, col("earner_id"), col("amount")))
    deduction = struct(_revenue_posting_columns(-col("amount")))
    zero_posting = payouts.sparkSession.range(1, numPartitions=1).select(
        _revenue_posting_columns(lit(0))
    )
    return payouts.select(inline(array(payment, deduction))).unionByName(zero_posting)


def artist_postings(payouts: DataFrame) -> DataFrame:
    """Build a payment posting per payout. Labels pay artists, so revenue does not change."""
    return payouts.select(
        _posting_columns(ARTIST_BOOK, col("artist_id"), col("amount"))
    )


def net_postings(postings: DataFrame) -> DataFrame:
    """Sum postings into one row per book and party."""
    return postings.groupBy("book", "party_id").agg(sum_money("amount").alias("amount"))


def apply_postings(
    month_entries: DataFrame, postings: DataFrame, month: Month
) -> DataFrame:
    """Add postings to one month's ledger entries, returning one row per book and party."""
    dated_postings = postings.withColumn("month", month_literal(month))
    merged = upsert_additive(
        month_entries, dated_postings, ["book", "party_id", "month"], "amount"
    )
    return with_month_text(merged)


def earner_payments(ledgers: DataFrame, earners: DataFrame) -> DataFrame:
    """Return the earner book with each payee's `earner_type`, or null for an unknown payee."""
    earner_types = earners.select(col("earner_id").alias("party_id"), "earner_type")
    return ledgers.filter(col("book") == EARNER_BOOK).join(
        earner_types, "party_id", "left"
    )


def payout_total_columns() -> list[Column]:
    """Return the `host_paid` and `label_paid` aggregate expressions for `earner_payments` rows."""
    return [
        sum_money("amount", where=col("earner_type") == earner_type).alias(
            f"{earner_type}_paid"
        )
        for earner_type in (HOST, LABEL)
    ]


def payout_deduction_postings(payout_totals: DataFrame) -> DataFrame:
    """Build the posting that deducts `host_paid` and `label_paid` from revenue."""
    return payout_totals.select(
        _revenue_posting_columns(-(col("host_paid") + col("label_paid")))
    )


def book_totals(ledgers: DataFrame) -> DataFrame:
    """Return one row of all-time totals, with columns named for the revenue, earner and artist books."""
    return ledgers.agg(
        *(
            sum_money("amount", where=col("book") == book).alias(book)
            for book in (REVENUE_BOOK, EARNER_BOOK, ARTIST_BOOK)
        )
    )
