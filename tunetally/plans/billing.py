"""Jobs for subscription charges and per-brand service balances."""

from pyspark.sql import DataFrame, SparkSession

from tunetally.defaults import OPEN_MONTH
from tunetally.functions.dates import Month, as_month
from tunetally.operators import subscriptions
from tunetally.plans.settlement import posted
from tunetally.sources.dataset import Append, Dataset


def subscription_charges(
    spark: SparkSession, path: str, month: Month = OPEN_MONTH
) -> DataFrame:
    """Append a charge for every active subscriber and return the month's committed charges."""
    data = Dataset.open(spark, path)
    data.commit(
        Append(
            "charges", subscriptions.subscription_charges(data["subscribers"], month)
        )
    )
    return data.read("charges", [as_month(month)]).drop("user_id", "month")


def service_dues(spark: SparkSession, path: str) -> DataFrame:
    """Return each brand's balance and the fees owed by its active subscribers."""
    data = Dataset.open(spark, path)
    balances_df = subscriptions.service_balances(data["ledgers"])
    return subscriptions.service_dues(balances_df, data["subscribers"])


def credit_service_balances(
    spark: SparkSession, path: str, month: Month = OPEN_MONTH
) -> DataFrame:
    """Credit each brand's dues to the ledger for `month` and return the updated balances."""
    data = Dataset.open(spark, path)
    balances_df = subscriptions.service_balances(data["ledgers"])
    data.commit(
        posted(
            data,
            subscriptions.service_balance_postings(balances_df, data["subscribers"]),
            month,
        )
    )
    return subscriptions.service_balances(data["ledgers"])


def service_statement(
    spark: SparkSession, path: str, month: Month = OPEN_MONTH
) -> DataFrame:
    """Return each brand's balance joined to the charges it would raise for the month."""
    data = Dataset.open(spark, path)
    return subscriptions.service_statement(
        subscriptions.service_balances(data["ledgers"]),
        subscriptions.subscription_charges(data["subscribers"], month),
    )


def subscriber_cohorts(spark: SparkSession, path: str) -> DataFrame:
    """Return active subscriber counts and fees by brand and sign-up month."""
    return subscriptions.cohorts(Dataset.open(spark, path)["subscribers"])


def attribute_subscription_fees(
    spark: SparkSession, path: str, month: Month = OPEN_MONTH
) -> DataFrame:
    """Attribute the month's subscription fees to songs and podcasts by listening time."""
    return subscriptions.attribute_fees(Dataset.open(spark, path), month)
