"""Financial reports on revenue and payments to labels, hosts and artists."""

from pyspark.sql import DataFrame, SparkSession

from tunetally.operators import finance, sketches
from tunetally.schemas import HOST, LABEL
from tunetally.sources.dataset import Dataset
from tunetally.sources.text_reports import export_reports


def _read_ledgers(spark: SparkSession, path: str) -> DataFrame:
    return Dataset.open(spark, path)["ledgers"]


def _read_ledgers_and_earners(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    data = Dataset.open(spark, path)
    return data["ledgers"], data["earners"]


def revenue_total(spark: SparkSession, path: str) -> DataFrame:
    """Return the service's all-time revenue."""
    return finance.revenue_report(_read_ledgers(spark, path), "total")


def revenue_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Return the service's revenue per month."""
    return finance.revenue_report(_read_ledgers(spark, path), "month")


def revenue_annual(spark: SparkSession, path: str) -> DataFrame:
    """Return the service's revenue per calendar year."""
    return finance.revenue_report(_read_ledgers(spark, path), "year")


def revenue_summary(spark: SparkSession, path: str) -> DataFrame:
    """Return monthly, annual and all-time revenue in one DataFrame."""
    return finance.revenue_summary(_read_ledgers(spark, path))


def label_payments_total(spark: SparkSession, path: str) -> DataFrame:
    """Return all-time payments to each record label."""
    return finance.earner_report(
        *_read_ledgers_and_earners(spark, path), LABEL, "total"
    )


def label_payments_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Return payments to each record label per month."""
    return finance.earner_report(
        *_read_ledgers_and_earners(spark, path), LABEL, "month"
    )


def label_payments_annual(spark: SparkSession, path: str) -> DataFrame:
    """Return payments to each record label per calendar year."""
    return finance.earner_report(*_read_ledgers_and_earners(spark, path), LABEL, "year")


def host_payments_total(spark: SparkSession, path: str) -> DataFrame:
    """Return all-time payments to each podcast host."""
    return finance.earner_report(*_read_ledgers_and_earners(spark, path), HOST, "total")


def host_payments_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Return payments to each podcast host per month."""
    return finance.earner_report(*_read_ledgers_and_earners(spark, path), HOST, "month")


def host_payments_annual(spark: SparkSession, path: str) -> DataFrame:
    """Return payments to each podcast host per calendar year."""
    return finance.earner_report(*_read_ledgers_and_earners(spark, path), HOST, "year")


def artist_payments_total(spark: SparkSession, path: str) -> DataFrame:
    """Return all-time payments to each artist."""
    return finance.artist_report(_read_ledgers(spark, path), "total")


def artist_payments_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Return payments to each artist per month."""
    return finance.artist_report(_read_ledgers(spark, path), "month")


def artist_payments_annual(spark: SparkSession, path: str) -> DataFrame:
    """Return payments to each artist per calendar year."""
    return finance.artist_report(_read_ledgers(spark, path), "year")


def financial_summary(spark: SparkSession, path: str) -> DataFrame:
    """Return all twelve financial reports in one DataFrame."""
    return finance.financial_summary(*_read_ledgers_and_earners(spark, path))


def financial_report_export(
    spark: SparkSession, path: str, report_folder: str | None = None
) -> DataFrame:
    """Export the twelve reports as UTF-8 text, one folder each, and return the lines read back.

    Overwrites any previous export in `report_folder` (default: `<dataset>/financial_reports`).
    """
    data = Dataset.open(spark, path)
    lines = finance.format_report_lines(
        finance.financial_summary(data["ledgers"], data["earners"])
    )
    return export_reports(
        lines, finance.REPORT_NAMES, report_folder or f"{data.root}/financial_reports"
    )


def monthly_income_statement(spark: SparkSession, path: str) -> DataFrame:
    """Return monthly income, payouts and net revenue, plus year-to-date net revenue."""
    return finance.income_statement(*_read_ledgers_and_earners(spark, path))


def approx_payment_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile monthly payment per payee type."""
    return sketches.payment_quantiles(*_read_ledgers_and_earners(spark, path))
