"""Read an export: a directory with one `<table>.parquet` file or directory per table and feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    posexplode,
)

from tunetally.functions.dates import parse_month
from tunetally.functions.forms import parse_duration
from tunetally.schemas import EXPORT_TABLES, LINK_TABLES, TABLES, id_column


def table_path(export: str, name: str) -> str:
    """Return the path of a table within an export."""
    return f"{export}/{name}.parquet"


def read_table(spark: SparkSession, export: str, name: str) -> DataFrame:
    """Read a raw exported table with its declared schema."""
    return spark.read.schema(EXPORT_TABLES[name].ddl).parquet(table_path(export, name))


def get_source_table(name: str) -> str | None:
    """Return the exported table that `name` is derived from, or None for tables created by jobs."""
    if name in LINK_TABLES:
        return LINK_TABLES[name].owner
    return name if name in EXPORT_TABLES else None


def conform(df: DataFrame, name: str) -> DataFrame:
    """Conform rows of `get_source_table(name)` to the named table's schema, without a shuffle.

    Months and durations are parsed into typed columns, which are null where parsing fails. The raw
    string columns are retained, so no input is lost.
    """
    if name in LINK_TABLES:
        return _explode_list_column(df, name)
    parsers = {
        "month": ("month_year", parse_month),
        "duration_s": ("duration", parse_duration),
    }
    for column, (raw_column, parse) in parsers.items():
        if column in TABLES[name].columns:
            df = df.withColumn(column, parse(col(raw_column)))
    array_columns = [link.column for link in LINK_TABLES.values() if link.owner == name]
    return df.drop(*array_columns) if array_columns else df


def _explode_list_column(parent_df: DataFrame, name: str) -> DataFrame:
    link = LINK_TABLES[name]
    if link.is_set:
        exploded = explode(array_distinct(array_compact(link.column))).alias(link.entry)
    else:
        exploded = posexplode(link.column).alias("position", link.entry)
    return parent_df.select(id_column(link.owner), exploded)
