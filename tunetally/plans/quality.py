"""Data quality reports on stored tables and pending edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, explode, lit, lower, when

from tunetally.operators import edits, integrity, loading, names
from tunetally.operators.frames import union_all
from tunetally.schemas import INSERT_SCHEMAS, LINK_TABLES, TABLES, id_column
from tunetally.sources.dataset import Dataset


def _read_raw_list_entries(data: Dataset, name: str) -> DataFrame:
    """Read a link table, including duplicate and null entries dropped when reading it as a set."""
    link = LINK_TABLES[name]
    if not (link.is_set and data.reads_export(name)):
        return data[name]
    entries = col(link.column)
    null_or_duplicate_entries = F.filter(
        entries,
        lambda entry, index: entry.isNull() | (array_position(entries, entry) <= index),
    )
    dropped_rows = data.exported(link.owner).select(
        id_column(link.owner), explode(null_or_duplicate_entries)
    )
    return data[name].union(dropped_rows)


def duplicate_links(spark: SparkSession, path: str) -> DataFrame:
    """Find duplicate credits and list entries, including those that pending links would create."""
    data = Dataset.open(spark, path)

    def read_links(name: str) -> DataFrame:
        link = LINK_TABLES[name]
        return (
            _read_raw_list_entries(data, name)
            .dropna(subset=link.entry)
            .select(
                lit(f"{link.owner}.{link.column}").alias("place"),
                col(id_column(link.owner)).alias("row_id"),
                (lower if name in names.NAME_COLUMNS else col)(link.entry).alias(
                    "member"
                ),
            )
        )

    credits = data["song_credits"].toDF("row_id", "member", "guest_id")
    credits = credits.withColumn("place", lit("song_credits"))
    stored_links = union_all([credits, *map(read_links, LINK_TABLES)])
    link_target = when(col("entity") == "songs", "song_credits").otherwise(
        "podcasts.host_ids"
    )
    pending_links = edits.select_edits(
        data["catalog_edits"], "link", edits.LINKABLE_ENTITIES, "other_id"
    )
    pending_links = pending_links.select(
        link_target.alias("place"), "row_id", col("other_id").alias("member"), "edit_id"
    )
    return integrity.find_duplicate_links(stored_links, pending_links.dropna())


def check_stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """Count missing, overlong and unparseable values in all stored tables by row, column and rule."""
    data = Dataset.open(spark, path)
    tables = [name for group in loading.LOAD_ORDER for name in group]
    violations = [
        integrity.find_table_violations(data[table], table) for table in tables
    ]
    violations += [
        integrity.find_link_violations(_read_raw_list_entries(data, table), table)
        for table in LINK_TABLES
    ]
    return (
        union_all(violations).groupBy(violations[0].columns).agg(count("*").alias("n"))
    )


def duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    """Find duplicate primary keys, including pending inserts and comparing months as dates."""
    data = Dataset.open(spark, path)
    pending_inserts = edits.select_edits(
        data["catalog_edits"], "insert", INSERT_SCHEMAS
    ).distinct()
    ids = union_all(
        [
            pending_inserts,
            *(integrity.stored_ids(data, entity) for entity in INSERT_SCHEMAS),
        ]
    )
    ids = ids.withColumnRenamed("entity", "table_name")
    duplicates = [integrity.find_duplicate_keys(ids, ["row_id"], "table_name")]
    for name in ("play_log", "ledgers"):
        rows = data[name].withColumn("table_name", lit(name))
        duplicates.append(
            integrity.find_duplicate_keys(rows, TABLES[name].key, "table_name")
        )
    return union_all(duplicates)


def missing_values(spark: SparkSession, path: str) -> DataFrame:
    """For each required field, count the pending inserts checked and those missing a value."""
    catalog_edits = Dataset.open(spark, path)["catalog_edits"]

    def count_missing(entity: str) -> DataFrame:
        fields = ("row_id", *INSERT_SCHEMAS[entity].required)
        # Only presence matters, so keep the string values out of the deduplication shuffle.
        presence_flags = (
            when(col(field).isNotNull(), True).alias(field) for field in fields
        )
        rows = (
            edits.select_inserts(catalog_edits, entity)
            .select("edit_id", *presence_flags)
            .distinct()
        )
        return integrity.count_missing_values(rows, fields).select(
            lit(entity).alias("entity"), "*"
        )

    return union_all(map(count_missing, INSERT_SCHEMAS))


def invalid_values(spark: SparkSession, path: str) -> DataFrame:
    """Find values in pending inserts that violate their column's length limit or format."""
    catalog_edits = Dataset.open(spark, path)["catalog_edits"]
    violations = union_all(
        integrity.find_invalid_values(
            edits.select_inserts(catalog_edits, entity),
            ("row_id", *schema.fields),
            "edit_id",
            "entity",
        )
        for entity, schema in INSERT_SCHEMAS.items()
    )
    return violations.select(
        "edit_id", "field_name", "entity", "rule", "raw_value"
    ).distinct()


def orphan_references(spark: SparkSession, path: str) -> DataFrame:
    """Find foreign keys with no matching parent row across all tables."""
    return integrity.find_orphans(Dataset.open(spark, path))


def blocking_references(spark: SparkSession, path: str) -> DataFrame:
    """Find the references that block each requested delete or podcast rekey."""
    data = Dataset.open(spark, path)
    join_keys = ["entity", "row_id"]
    entities = (*edits.DELETABLE_ENTITIES, "podcasts")
    deletes = edits.select_edits(
        data["catalog_edits"], "delete", edits.DELETABLE_ENTITIES
    )
    rekeys = edits.select_edits(data["catalog_edits"], "rekey", ["podcasts"])
    stored_ids = union_all(integrity.stored_ids(data, entity) for entity in entities)
    requested_ids = (
        deletes.union(rekeys).select(join_keys).distinct().join(stored_ids, join_keys)
    )
    return integrity.find_blocking_references(data, entities).join(
        requested_ids, join_keys
    )


def declared_count_drift(spark: SparkSession, path: str) -> DataFrame:
    """Find albums and podcasts whose declared and actual track or episode counts differ."""
    data = Dataset.open(spark, path)
    album_mismatches = integrity.find_count_mismatches(
        data, "albums", "track_count", "songs"
    )
    return album_mismatches.unionByName(
        integrity.find_count_mismatches(data, "podcasts", "episode_count", "episodes")
    )


def name_registries(spark: SparkSession, path: str) -> DataFrame:
    """List distinct song genres, podcast genres, sponsors and guests with spelling and usage counts."""
    return names.build_name_registry(names.spellings(Dataset.open(spark, path))).drop(
        "folded"
    )
