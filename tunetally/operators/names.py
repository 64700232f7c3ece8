"""Normalize and rename genres, sponsors and guests, which are keyed by case-insensitive name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from tunetally.functions.forms import too_long
from tunetally.operators import edits
from tunetally.operators.frames import Tables, union_all
from tunetally.operators.skew import null_safe_lookup, enable_skew_join
from tunetally.schemas import TABLES
from tunetally.sources.scratch import materialize

SUPERSEDED = "superseded"

# Maps each table containing these names to its (column, kind of name).
NAME_COLUMNS = {
    "song_genres": ("genre", "song_genre"),
    "artists": ("primary_genre", "song_genre"),
    "podcast_genres": ("genre", "podcast_genre"),
    "podcast_sponsors": ("sponsor", "sponsor"),
    "episode_guests": ("guest", "guest"),
}


def spellings(tables: Tables) -> DataFrame:
    """Count the `uses` of each kind and spelling, and add its lowercase form as `folded`."""
    occurrences = union_all(
        tables[table].select(lit(kind).alias("kind"), col(column).alias("spelling"))
        for table, (column, kind) in NAME_COLUMNS.items()
    )
    spelling_counts = (
        occurrences.dropna().groupBy("kind", "spelling").agg(count("*").alias("uses"))
    )
    return spelling_counts.withColumn("folded", lower("spelling"))


def build_name_registry(spelling_counts: DataFrame) -> DataFrame:
    """Pick each name's most frequent spelling as canonical, breaking ties lexicographically."""
    return spelling_counts.groupBy("kind", "folded").agg(
        min_by("spelling", struct(-col("uses"), "spelling")).alias("name"),
        count("*").alias("spellings"),
        F.sum("uses").alias("uses"),
    )


def find_spelling_variants(spelling_counts: DataFrame) -> DataFrame:
    """Return kind, old_name, new_name and `uses` for each non-canonical spelling."""
    canonical_names = build_name_registry(spelling_counts).select(
        "kind", "folded", col("name").alias("new_name")
    )
    return (
        spelling_counts.join(
            enable_skew_join(canonical_names, "folded"), ["kind", "folded"]
        )
        .filter(col("spelling") != col("new_name"))
        .select("kind", col("spelling").alias("old_name"), "new_name", "uses")
    )


def validate_renames(tables: Tables, requests: DataFrame) -> DataFrame:
    """Validate distinct rename requests, adding a rejection `reason` and affected row count `n`.

    All requests are validated against the stored names, so renames neither chain nor free a name
    for reuse. The latest request per old name is kept, then the earliest per new name.
    """
    kinds = {kind for _, kind in NAME_COLUMNS.values()}
    old_key, new_key = (
        _normalized_name_key(col("name_kind"), column)
        for column in ("old_name", "new_name")
    )
    is_valid = col("name_kind").isin(*kinds) & old_key.isNotNull() & new_key.isNotNull()
    is_valid &= too_long("new_name", col("new_name")).isNull()
    sort_key = struct("requested_at", "request_id")
    request_id = col("request_id")

    renames = requests.select(*TABLES["name_edits"].columns).distinct()
    name_counts = materialize(_count_rows_by_name(tables))
    latest_requests = (
        renames.filter(is_valid)
        .groupBy(old_key)
        .agg(F.max(sort_key)["request_id"].alias("last"))
    )
    renames = null_safe_lookup(
        null_safe_lookup(renames, old_key, name_counts), old_key, latest_requests
    )
    reason = (
        when(~is_valid.eqNullSafe(True), edits.INVALID)
        .when(isnull("n"), edits.UNKNOWN)
        .when(request_id != col("last"), SUPERSEDED)
        .when(isnotnull("in_use") & (new_key != old_key), edits.DUPLICATE)
    )
    renames = null_safe_lookup(renames, new_key, name_counts.toDF("name", "in_use"))
    renames = materialize(renames.withColumn("reason", reason))

    is_accepted = isnull("reason")
    earliest_requests = (
        renames.filter(is_accepted)
        .groupBy(new_key)
        .agg(F.min(sort_key)["request_id"].alias("first"))
    )
    duplicate_reason = when(request_id != col("first"), edits.DUPLICATE)
    return (
        null_safe_lookup(renames, new_key, earliest_requests)
        .withColumn("reason", coalesce("reason", duplicate_reason))
        .withColumn("n", when(is_accepted, col("n")).otherwise(0))
        .drop("last", "in_use", "first")
    )


def rename(tables: Tables, mapping: DataFrame) -> dict[str, DataFrame]:
    """Apply `mapping` (kind, old_name, new_name) to every table with a name column.

    Matching is case-insensitive, so old names that differ only in case must share a new name.
    """
    name_lookup = mapping.select(
        _normalized_name_key(col("kind"), "old_name"), "new_name"
    ).distinct()

    def apply_renames(table: str, column: str, kind: str) -> DataFrame:
        joined = null_safe_lookup(
            tables[table], _normalized_name_key(lit(kind), column), name_lookup
        )
        return joined.withColumn(column, coalesce("new_name", column)).drop("new_name")

    return {
        table: apply_renames(table, *column_spec)
        for table, column_spec in NAME_COLUMNS.items()
    }


def _normalized_name_key(kind: Column, column: str) -> Column:
    """Build a case-insensitive join key for a name, prefixed with its kind."""
    return concat(kind, lit("/"), lower(column))


def _count_rows_by_name(tables: Tables) -> DataFrame:
    """Count the rows (`n`) that use each `name`, ignoring duplicates within a row's list."""
    occurrences = union_all(
        tables[table]
        .select(
            _normalized_name_key(lit(kind), column).alias("name"), TABLES[table].key[0]
        )
        .dropna()
        .distinct()
        .select("name")
        for table, (column, kind) in NAME_COLUMNS.items()
    )
    return occurrences.groupBy("name").agg(count("*").alias("n"))
