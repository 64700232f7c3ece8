"""Validate exported rows before loading them into a clean dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnotnull, isnull, lit, when

from tunetally.functions.forms import validate_field
from tunetally.operators.frames import Tables, with_month_text
from tunetally.operators.integrity import (
    group_keys_by_column,
    look_up_parents,
    stored_ids,
)
from tunetally.schemas import EXPORT_TABLES, FOREIGN_KEYS, TABLES, TEXT, ForeignKey

INVALID = "invalid"
ORPHANED = "orphaned"

# Parent tables load before their children. Tables within a group load in parallel, so large tables
# with no dependents go last.
LOAD_ORDER = (
    ("earners", "albums", "podcasts"),
    ("artists", "songs", "episodes"),
    ("play_log", "ledgers", "song_credits", "subscribers"),
)

# The column to sum when rows of a monthly table share a key.
_MEASURE_COLUMNS = {"play_log": "plays", "ledgers": "amount"}


def _invalid_value_reason(table_name: str) -> Column:
    table = EXPORT_TABLES[table_name]
    null_checks = [
        when(isnull(column), f"{column} missing")
        for column in table.key + table.required
    ]
    text_checks = [
        concat(lit(f"{column} "), validate_field(column, col(column)))
        for column, data_type in table.columns.items()
        if data_type == TEXT
    ]
    return concat(lit(f"{INVALID}: "), coalesce(*null_checks, *text_checks))


def validate_export(df: DataFrame, table_name: str, loaded_tables: Tables) -> DataFrame:
    """Add a rejection `reason`, such as 'invalid: phone too_long', which is null for valid rows.

    Parents are looked up in `loaded_tables`, so rejecting a row also orphans its children.
    """

    def get_parent_ids(key: ForeignKey) -> DataFrame:
        ids = stored_ids(loaded_tables, key.parent, key.earner_type)
        return ids.select("row_id", lit(True).alias(f"found_{key.column}"))

    reasons = [_invalid_value_reason(table_name)]
    for keys in group_keys_by_column(
        key for key in FOREIGN_KEYS if key.table == table_name
    ):
        column = keys[0].column
        books = [key.book for key in keys if key.book]
        df = look_up_parents(df, keys, get_parent_ids)
        is_orphan = isnotnull(column) & isnull(f"found_{column}")
        if books:
            is_orphan &= col("book").isin(books)
        reasons.append(when(is_orphan, f"{ORPHANED}: {column}"))
    return df.select(
        *EXPORT_TABLES[table_name].columns, coalesce(*reasons).alias("reason")
    )


def merge_month_variants(df: DataFrame, table_name: str) -> DataFrame:
    """Sum the rows of a monthly table whose keys differ only in month format."""
    if table_name not in _MEASURE_COLUMNS:
        return df
    measure = _MEASURE_COLUMNS[table_name]
    merged = df.groupBy(*TABLES[table_name].key).agg(F.sum(measure).alias(measure))
    # Rebalance by month to avoid every task writing a small file to every month partition.
    return with_month_text(merged.hint("rebalance", "month"))
