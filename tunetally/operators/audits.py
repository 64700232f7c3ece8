"""Reconcile ledgers against monthly royalties recomputed from the play log.

Rates and credits are not versioned, so their current values are applied to past months.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tunetally.defaults import ARTIST_PERCENT
from tunetally.functions.dates import Month, month_literal
from tunetally.functions.money import (
    from_cents,
    to_money,
    percent_of,
    sum_money,
    to_cents,
)
from tunetally.operators import royalties
from tunetally.operators.frames import Tables, filter_earners_by_type, union_all
from tunetally.operators.play_counts import song_plays
from tunetally.operators.skew import enable_skew_join
from tunetally.schemas import ARTIST_BOOK, EARNER_BOOK, LABEL


def label_audit(
    tables: Tables, before: Month, percent: int = 100 - ARTIST_PERCENT
) -> DataFrame:
    """Return the labels and months whose payments differ from `percent` of gross royalties."""
    rates = royalties.label_rates(
        tables["artists"], tables["song_credits"], tables["songs"]
    )
    gross = (col("rate_cents") * col("plays")).alias("cents")
    earnings = _join_historical_plays(rates, tables, before).select(
        "label_id", "month", gross
    )
    expected_cents = percent_of(F.sum("cents"), percent)
    discrepancies = _find_discrepancies(
        earnings,
        expected_cents,
        _filter_closed_months(tables["ledgers"], before),
        EARNER_BOOK,
    )
    return discrepancies.join(
        filter_earners_by_type(tables["earners"], LABEL), "earner_id", "left_semi"
    )


def artist_audit(
    tables: Tables, before: Month, percent: int = ARTIST_PERCENT
) -> DataFrame:
    """Return the artists and months whose payments differ from their royalty pool shares."""
    rates = royalties.performers(tables["song_credits"]).join(
        tables["songs"], "song_id"
    )
    pool = royalties.pool_cents(col("rate_cents"), col("plays"), percent)
    share = royalties.share_cents(pool).alias("cents")
    earnings = _join_historical_plays(rates, tables, before).select(
        "artist_id", "month", share
    )
    return _find_discrepancies(
        earnings,
        F.sum("cents"),
        _filter_closed_months(tables["ledgers"], before),
        ARTIST_BOOK,
    )


def _filter_closed_months(df: DataFrame, before: Month) -> DataFrame:
    return df.filter(col("month") < month_literal(before))


def _join_historical_plays(
    rates: DataFrame, tables: Tables, before: Month
) -> DataFrame:
    """Join `rates` (song_id, royalty_rate) to each song's play counts per closed month."""
    rates_in_cents = enable_skew_join(rates, "song_id").withColumn(
        "rate_cents", to_cents("royalty_rate")
    )
    return song_plays(_filter_closed_months(tables["play_log"], before)).join(
        rates_in_cents, "song_id"
    )


def _find_discrepancies(
    earnings: DataFrame, expected_cents: Column, ledgers: DataFrame, book: str
) -> DataFrame:
    """Return the payees and months whose payments in `book` differ from the expected amount.

    `expected_cents` is an aggregate over `earnings`, whose columns are payee, month and cents.
    Both sides are summed in one aggregation, which needs one shuffle where an outer join needs two.
    """
    payments = ledgers.filter(col("book") == book).select("party_id", "month", "amount")
    return (
        union_all([earnings.toDF("party_id", "month", "cents"), payments])
        .groupBy(col("party_id").alias(f"{book}_id"), "month")
        .agg(
            to_money(from_cents(expected_cents)).alias("expected"),
            sum_money("amount").alias("paid"),
        )
        .withColumn("difference", to_money(col("paid") - col("expected")))
        .filter(col("difference") != 0)
    )
