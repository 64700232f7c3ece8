"""Itemized payout statements and audits of historical payments."""

from pyspark.sql import DataFrame, SparkSession

from tunetally.defaults import OPEN_MONTH
from tunetally.functions.dates import Month, as_month, month_literal
from tunetally.operators import audits, podcasts, royalties
from tunetally.plans import cycle
from tunetally.sources.dataset import Append, Dataset


def episode_payouts(
    spark: SparkSession,
    path: str,
    month: Month = OPEN_MONTH,
    episode_ids: podcasts.EpisodeIds | None = None,
) -> DataFrame:
    """Return the month's payout per host and episode, optionally filtered to `episode_ids`."""
    dataset = Dataset.open(spark, path)
    episodes = dataset["episodes"]
    if episode_ids is not None:
        episodes = podcasts.filter_episodes_by_id(episodes, episode_ids)
    line_items = podcasts.episode_payouts(
        dataset["earners"], dataset["podcast_hosts"], episodes
    )
    return line_items.select("episode_id", "earner_id", month_literal(month), "amount")


def podcast_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """Return each podcast's audience and advertising metrics with its monthly host cost."""
    dataset = Dataset.open(spark, path)
    return podcasts.scorecard(
        dataset["podcasts"],
        dataset["podcast_hosts"],
        dataset["earners"],
        dataset["episodes"],
    )


def song_royalty_lines(
    spark: SparkSession, path: str, month: Month = OPEN_MONTH
) -> DataFrame:
    """Return the month's label royalties, itemized by label, artist and song."""
    tables = cycle.get_settlement_tables(Dataset.open(spark, path), month)
    line_items = royalties.song_royalties(
        tables["artists"], tables["song_credits"], tables["songs"]
    )
    return line_items.select(
        "label_id", "artist_id", "song_id", month_literal(month), "amount"
    )


def unpayable_royalties(spark: SparkSession, path: str) -> DataFrame:
    """Return the open month's royalties that cannot be attributed to a label, with the reason."""
    dataset = Dataset.open(spark, path)
    return royalties.unpayable_royalties(
        dataset["earners"],
        dataset["artists"],
        dataset["song_credits"],
        dataset["songs"],
    )


def label_royalties_by_service(
    spark: SparkSession, path: str, month: Month = OPEN_MONTH
) -> DataFrame:
    """Append label royalties by paying service to `service_payments`; return the month's rows."""
    dataset = Dataset.open(spark, path)
    songs = cycle.get_settlement_tables(dataset, month)["songs"]
    payouts = royalties.label_royalties(
        dataset["earners"], dataset["artists"], dataset["song_credits"], songs
    )
    dataset.commit(
        Append("service_payments", payouts.withColumn("month", month_literal(month)))
    )
    return dataset.read("service_payments", [as_month(month)])


def label_statement(
    spark: SparkSession, path: str, month: Month = OPEN_MONTH
) -> DataFrame:
    """Return each label's roster size, monthly royalties, and annual and all-time payments."""
    tables = cycle.get_settlement_tables(Dataset.open(spark, path), month)
    return royalties.label_statement(
        tables["earners"],
        tables["artists"],
        tables["song_credits"],
        tables["songs"],
        tables["ledgers"],
        as_month(month).year,
    )


def artist_royalty_statement(spark: SparkSession, path: str) -> DataFrame:
    """Return each performer's share of each song's royalties for the open month."""
    dataset = Dataset.open(spark, path)
    return royalties.artist_shares(dataset["songs"], dataset["song_credits"])


def audit_label_payments(
    spark: SparkSession, path: str, month: Month = OPEN_MONTH
) -> DataFrame:
    """Reconcile label payments before `month` against the play log and return the mismatches."""
    return audits.label_audit(Dataset.open(spark, path), before=month)


def audit_artist_payments(
    spark: SparkSession, path: str, month: Month = OPEN_MONTH
) -> DataFrame:
    """Reconcile artist payments before `month` against the play log and return the mismatches."""
    return audits.artist_audit(Dataset.open(spark, path), before=month)
