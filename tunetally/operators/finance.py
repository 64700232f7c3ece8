"""Monthly, annual and all-time financial reports over the ledgers.

Entries with an unparseable month are reported under a null month and year, so that every grain
adds up to the same total.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    grouping,
    lit,
    lpad,
    translate,
    when,
    year,
)

from tunetally.functions.dates import format_month
from tunetally.functions.money import to_money, sum_money
from tunetally.operators.frames import filter_earners_by_type, union_all
from tunetally.operators.ledger import earner_payments, payout_total_columns
from tunetally.schemas import ARTIST_BOOK, EARNER_BOOK, HOST, LABEL, MONEY, REVENUE_BOOK

SERVICE = "service"
ARTIST = "artist"

# Maps each grain to its report name suffix.
GRAINS = {"total": "total", "month": "monthly", "year": "annual"}
REPORT_NAMES = [
    f"{party_type}_{suffix}"
    for party_type in (SERVICE, LABEL, HOST, ARTIST)
    for suffix in GRAINS.values()
]


def _filter_by_book(ledgers: DataFrame, book: str) -> DataFrame:
    return ledgers.filter(col("book") == book)


def _sum_by_grain(entries: DataFrame, grain: str, *party_cols: Column) -> DataFrame:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}, not {grain!r}")
    period_cols = [] if grain == "total" else [grain]
    grouped = entries.withColumn("year", year("month")).groupBy(
        *party_cols, *period_cols
    )
    return grouped.agg(F.sum("amount").cast(MONEY).alias("amount"))


def revenue_report(ledgers: DataFrame, grain: str) -> DataFrame:
    """Sum the service's revenue at the given grain. The total is null if the book is empty."""
    return _sum_by_grain(_filter_by_book(ledgers, REVENUE_BOOK), grain)


def earner_report(
    ledgers: DataFrame, earners: DataFrame, earner_type: str, grain: str
) -> DataFrame:
    """Sum payments per label or host at the given grain. Earners without payments are omitted."""
    payments = _sum_by_grain(
        _filter_by_book(ledgers, EARNER_BOOK), grain, col("party_id").alias("earner_id")
    )
    return payments.join(
        filter_earners_by_type(earners, earner_type), "earner_id", "left_semi"
    )


def artist_report(ledgers: DataFrame, grain: str) -> DataFrame:
    """Sum payments per artist at the given grain, including artists no longer in the catalog."""
    return _sum_by_grain(
        _filter_by_book(ledgers, ARTIST_BOOK), grain, col("party_id").alias("artist_id")
    )


def _aggregate_all_grains(entries: DataFrame, *party_cols: str) -> DataFrame:
    """Aggregate at every grain, using grouping sets to need only one scan and one shuffle."""
    grain = (
        when(grouping("year") == 1, "total")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    grouping_sets = [
        [*party_cols, "year", "month"],
        [*party_cols, "year"],
        [*party_cols],
    ]
    return (
        entries.withColumn("year", year("month"))
        .groupingSets(grouping_sets, *party_cols, "year", "month")
        .agg(grain.alias("grain"), sum_money("amount").alias("amount"))
        .select(*party_cols, "grain", "year", "month", "amount")
    )


def revenue_summary(ledgers: DataFrame) -> DataFrame:
    """Sum revenue at all three grains. The total row is present even if the book is empty."""
    periods = _aggregate_all_grains(_filter_by_book(ledgers, REVENUE_BOOK)).filter(
        col("grain") != "total"
    )
    total = revenue_report(ledgers, "total").withColumn("grain", lit("total"))
    return union_all([periods, total])


def party_entries(ledgers: DataFrame, earners: DataFrame) -> DataFrame:
    """Return the service, label, host and artist ledger entries, tagged with `party_type`."""
    book = col("book")
    payees = earners.filter(col("earner_type").isin(LABEL, HOST))
    party_type = (
        when(book == REVENUE_BOOK, SERVICE)
        .when(book == ARTIST_BOOK, ARTIST)
        .when(book == EARNER_BOOK, col("earner_type"))
    )
    party_id = when(book != REVENUE_BOOK, col("party_id"))
    return (
        ledgers.join(payees, col("party_id") == col("earner_id"), "left")
        .select(
            party_type.alias("party_type"),
            party_id.alias("party_id"),
            "month",
            "amount",
        )
        .filter(col("party_type").isNotNull())
    )


def financial_summary(ledgers: DataFrame, earners: DataFrame) -> DataFrame:
    """Sum revenue and the payments to each label, host and artist at all three grains."""
    return _aggregate_all_grains(
        party_entries(ledgers, earners), "party_type", "party_id"
    )


def format_report_lines(summary: DataFrame) -> DataFrame:
    """Render a `financial_summary` as `report` names and lines such as 'art7, Feb 2024: 12.50'."""
    grain = col("grain")
    suffix = create_map(*(lit(text) for pair in GRAINS.items() for text in pair))[grain]
    period = coalesce(format_month("month"), lpad("year", 4, "0"), lit("unknown"))
    heading = concat_ws(
        ", ", translate("party_id", "\r\n", "  "), when(grain != "total", period)
    )
    has_heading = col("party_id").isNotNull() | (grain != "total")
    return summary.select(
        concat_ws("_", "party_type", suffix).alias("report"),
        concat_ws(": ", when(has_heading, heading), "amount").alias("line"),
    )


def income_statement(ledgers: DataFrame, earners: DataFrame) -> DataFrame:
    """Compute monthly income, payouts, net revenue and year-to-date net revenue.

    The revenue book is net of payouts, so income is that book plus the entire earner book.
    """
    is_revenue = col("book") == REVENUE_BOOK
    is_host_or_label = coalesce(col("earner_type").isin(HOST, LABEL), lit(False))
    ytd_window = Window.partitionBy(year("month")).orderBy("month")
    return (
        union_all(
            [_filter_by_book(ledgers, REVENUE_BOOK), earner_payments(ledgers, earners)]
        )
        .filter(col("month").isNotNull())
        .groupBy("month")
        .agg(
            sum_money("amount").alias("income"),
            *payout_total_columns(),
            sum_money("amount", where=~is_revenue & ~is_host_or_label).alias(
                "other_paid"
            ),
            sum_money("amount", where=is_revenue).alias("net_revenue"),
        )
        .withColumn("net_year_to_date", to_money(F.sum("net_revenue").over(ytd_window)))
    )
