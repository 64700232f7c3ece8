"""Subscription fees in total, by subscriber, by service brand and by sign-up month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, year

from tunetally.functions.dates import Month, month_literal, truncate_to_month
from tunetally.functions.money import to_money, zero_if_null, sum_money
from tunetally.operators.frames import Tables, union_all
from tunetally.operators.listening import (
    EPISODE,
    SONG,
    deduplicate_plays,
    filter_by_month,
)
from tunetally.operators.skew import left_join_many, enable_skew_join
from tunetally.schemas import BALANCE_BOOK
from tunetally.sources.scratch import materialize


def subscription_revenue(subscribers: DataFrame) -> DataFrame:
    """Return a single row whose `amount` is the total monthly fees of all active subscribers."""
    return subscribers.filter("is_active").agg(sum_money("monthly_fee").alias("amount"))


def subscription_charges(subscribers: DataFrame, month: Month) -> DataFrame:
    """Return the month's charge for each active subscriber, regardless of registration date."""
    first_day = month_literal(month)
    return subscribers.filter("is_active").select(
        "user_id",
        "service_name",
        "email",
        F.month(first_day).alias("month_number"),
        year(first_day).alias("year"),
        to_money("monthly_fee").alias("amount"),
        first_day,
    )


def service_balances(ledgers: DataFrame) -> DataFrame:
    """Return service_name and balance for each brand, i.e. each party in the balance book."""
    return (
        ledgers.filter(col("book") == BALANCE_BOOK)
        .groupBy(col("party_id").alias("service_name"))
        .agg(sum_money("amount").alias("balance"))
    )


def service_dues(services: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return each brand with the fees `owed` by its active subscribers, or null if it has none."""
    fees_by_service = (
        subscribers.filter("is_active")
        .groupBy("service_name")
        .agg(sum_money("monthly_fee").alias("owed"))
    )
    return services.join(fees_by_service, "service_name", "left")


def service_balance_postings(services: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Build the ledger postings that add each brand's subscription fees to its balance."""
    return (
        service_dues(services, subscribers)
        .filter(col("owed").isNotNull())
        .select(
            lit(BALANCE_BOOK).alias("book"),
            col("service_name").alias("party_id"),
            col("owed").alias("amount"),
        )
    )


def service_statement(services: DataFrame, charges: DataFrame) -> DataFrame:
    """Left join brands to their charges. A brand without charges appears once, with nulls."""
    return left_join_many(services, charges, "service_name").select(
        "service_name", "balance", "email", "month_number", "year", "amount"
    )


def cohorts(subscribers: DataFrame) -> DataFrame:
    """Aggregate accounts, active accounts and their fees by brand and registration month."""
    return (
        subscribers.groupBy(
            "service_name", truncate_to_month("registered_on").alias("cohort")
        )
        .agg(
            count("*").alias("accounts"),
            count_if("is_active").alias("active"),
            sum_money("monthly_fee", where=col("is_active")).alias("monthly_fees"),
        )
        .withColumn("active_share", col("active") / col("accounts"))
    )


def attribute_fees(tables: Tables, month: Month) -> DataFrame:
    """Allocate each active subscriber's fee to songs and podcasts in proportion to seconds played.

    Returns kind, content_id, listeners, played_s and fees. The 'idle' row covers subscribers who
    played no stored content, so the fees add up to the month's subscription revenue.
    """
    songs = tables["songs"].select(lit(SONG), "song_id", lit("song"), "song_id")
    episodes = tables["episodes"].select(
        lit(EPISODE), "episode_id", lit("podcast"), "podcast_id"
    )
    content = songs.union(episodes).toDF("media_type", "media_id", "kind", "content_id")
    events = filter_by_month(tables["play_events"], month).filter(
        "played_s > 0 AND user_id IS NOT NULL"
    )
    listening_time = materialize(
        deduplicate_plays(events, "user_id", "media_type", "media_id", "played_s")
        .join(content, ["media_type", "media_id"])
        .groupBy("user_id", "kind", "content_id")
        .agg(F.sum("played_s").alias("played_s"))
    )
    user_totals = listening_time.groupBy("user_id").agg(
        F.sum("played_s").alias("total_s")
    )
    active_subscribers = (
        tables["subscribers"].filter("is_active").join(user_totals, "user_id", "left")
    )
    fee = col("monthly_fee").cast("double")
    content_fees = (
        listening_time.join(enable_skew_join(active_subscribers, "user_id"), "user_id")
        .groupBy("kind", "content_id")
        .agg(
            count("*").alias("listeners"),
            F.sum("played_s").alias("played_s"),
            F.sum(fee * col("played_s") / col("total_s")).alias("fees"),
        )
    )
    idle_fees = active_subscribers.filter(isnull("total_s")).agg(
        lit("idle").alias("kind"),
        count("*").alias("listeners"),
        lit(0).alias("played_s"),
        zero_if_null(F.sum(fee)).alias("fees"),
    )
    return union_all([content_fees, idle_fees])
