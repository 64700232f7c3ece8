"""Podcast host earnings and audience reach metrics for podcasts, sponsors and guests.

Every month a host earns their flat fee for each episode ever released on their podcasts, plus their
bonus for each ad in it. Co-hosts are each paid in full, at their own rates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, when

from tunetally.functions.money import to_money, zero_if_null, sum_money
from tunetally.operators.frames import filter_earners_by_type, union_all
from tunetally.operators.skew import enable_skew_join
from tunetally.schemas import HOST

# A single id, a sequence of ids, or a DataFrame with ids in its first column.
EpisodeIds = str | Sequence[str] | DataFrame


def filter_episodes_by_id(episodes: DataFrame, ids: EpisodeIds) -> DataFrame:
    """Return the episodes with the given ids. Repeated ids do not produce duplicate rows."""
    if isinstance(ids, DataFrame):
        return episodes.join(
            ids.select(ids[0].alias("episode_id")), "episode_id", "left_semi"
        )
    return episodes.filter(
        col("episode_id").isin([ids] if isinstance(ids, str) else list(ids))
    )


def host_assignments(earners: DataFrame, podcast_hosts: DataFrame) -> DataFrame:
    """Return podcast_id, earner_id and pay rates for each assignment whose host exists."""
    hosts = filter_earners_by_type(earners, HOST).select(
        "earner_id", "flat_fee", "ad_bonus"
    )
    return podcast_hosts.withColumnRenamed("host_id", "earner_id").join(
        hosts, "earner_id"
    )


def episode_totals(episodes: DataFrame) -> DataFrame:
    """Aggregate episodes, listens and ads per podcast, so even a huge podcast joins as one row."""
    return episodes.groupBy("podcast_id").agg(
        count("*").alias("episode_total"),
        zero_if_null(F.sum("listens")).alias("listens"),
        zero_if_null(F.sum("ad_count")).alias("ads"),
    )


def _host_pay(episode_count: Column, ad_count: Column) -> Column:
    return to_money("flat_fee") * episode_count + to_money("ad_bonus") * zero_if_null(
        ad_count
    )


def host_earnings(
    earners: DataFrame, podcast_hosts: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Return earner_id, `episodes_paid` and amount for each host of the given episodes."""
    return (
        host_assignments(earners, podcast_hosts)
        .join(enable_skew_join(episode_totals(episodes), "podcast_id"), "podcast_id")
        .groupBy("earner_id")
        .agg(
            F.sum("episode_total").alias("episodes_paid"),
            sum_money(_host_pay(col("episode_total"), col("ads"))).alias("amount"),
        )
    )


def host_payouts(
    earners: DataFrame, podcast_hosts: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Return earner_id and the monthly amount for each host with at least one episode."""
    return host_earnings(earners, podcast_hosts, episodes).drop("episodes_paid")


def episode_payouts(
    earners: DataFrame, podcast_hosts: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Return the line items for `host_payouts`: episode_id, earner_id and amount."""
    return episodes.join(host_assignments(earners, podcast_hosts), "podcast_id").select(
        "episode_id",
        "earner_id",
        to_money(_host_pay(lit(1), col("ad_count"))).alias("amount"),
    )


def scorecard(
    podcasts: DataFrame,
    podcast_hosts: DataFrame,
    earners: DataFrame,
    episodes: DataFrame,
) -> DataFrame:
    """Summarize each podcast's episodes, listens, ads and monthly host cost."""
    host_totals = (
        host_assignments(earners, podcast_hosts)
        .groupBy("podcast_id")
        .agg(
            count("*").alias("host_count"),
            F.sum("flat_fee").alias("flat_fee"),
            F.sum("ad_bonus").alias("ad_bonus"),
        )
    )
    count_columns = ["episode_total", "listens", "ads", "host_count"]
    listens = col("listens")
    return (
        podcasts.select("podcast_id")
        .join(episode_totals(episodes), "podcast_id", "left")
        .join(host_totals, "podcast_id", "left")
        .fillna(0, count_columns)
        .select(
            "podcast_id",
            *count_columns,
            to_money(_host_pay(col("episode_total"), col("ads"))).alias("host_cost"),
        )
        .withColumn(
            "cost_per_listen",
            when(listens > 0, col("host_cost").cast("double") / listens),
        )
    )


def sponsor_and_guest_reach(
    podcast_sponsors: DataFrame, episode_guests: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Count podcasts, episodes and listens per sponsor and guest, grouped by lowercase name."""
    sponsor_totals = _distinct_names(podcast_sponsors, "podcast_id", "sponsor").join(
        enable_skew_join(episode_totals(episodes), "podcast_id"), "podcast_id", "left"
    )
    guest_totals = (
        _distinct_names(episode_guests, "episode_id", "guest")
        .join(episodes, "episode_id")
        .groupBy("kind", "name", "podcast_id")
        .agg(count("*").alias("episode_total"), F.sum("listens").alias("listens"))
    )
    return (
        union_all([sponsor_totals, guest_totals])
        .groupBy("kind", "name")
        .agg(
            count("*").alias("podcast_count"),
            zero_if_null(F.sum("episode_total")).alias("episode_count"),
            zero_if_null(F.sum("listens")).alias("listens"),
        )
    )


def _distinct_names(links: DataFrame, parent_key: str, kind: str) -> DataFrame:
    names = links.filter(col(kind).isNotNull()).select(
        parent_key, lower(kind).alias("name")
    )
    return names.distinct().withColumn("kind", lit(kind))
