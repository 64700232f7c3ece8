"""DataFrame helpers shared by several operators."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tunetally.functions.dates import format_month


class Tables(Protocol):
    """A mapping from table name to DataFrame, such as a `Dataset` or a plain dict."""

    def __getitem__(self, name: str) -> DataFrame: ...


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def upsert_additive(
    existing: DataFrame, delta: DataFrame, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    """Upsert `delta` into `existing`, inserting new keys and summing values for matching keys."""
    combined = existing.select(*keys, *value_cols).unionByName(
        delta.select(*keys, *value_cols)
    )
    return combined.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in value_cols)
    )


def with_month_text(df: DataFrame) -> DataFrame:
    """Add `month_year`, the canonical string form of `month`, to ledger or play log rows."""
    return df.withColumn("month_year", format_month("month"))


def main_credits(song_credits: DataFrame) -> DataFrame:
    """Return song_id and artist_id for the credits that are not collaborations."""
    return song_credits.filter(col("guest_id").isNull()).select("song_id", "artist_id")


def filter_earners_by_type(earners: DataFrame, earner_type: str) -> DataFrame:
    """Return the earners of the given type (label or host)."""
    return earners.filter(col("earner_type") == earner_type)
