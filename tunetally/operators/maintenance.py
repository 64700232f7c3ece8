"""Batch inserts, updates, deletes and links.

Each `validate_*` function adds a rejection `reason` to requests, which is null for valid ones. All
requests in a batch are validated against the stored tables, never against each other's effects.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from tunetally.functions.forms import parse_field
from tunetally.functions.money import zero_if_null
from tunetally.operators import edits
from tunetally.operators.frames import Tables, main_credits, union_all
from tunetally.operators.integrity import (
    find_blocking_references,
    with_exists_flag,
    stored_ids,
)
from tunetally.operators.skew import enable_skew_join
from tunetally.schemas import FOREIGN_KEYS, HOST, ForeignKey, id_column


@dataclass(frozen=True)
class BridgeTable:
    """A bridge table linking an entity to the `partner` table, whose id is stored in `column`."""

    table: str
    column: str
    partner: str
    earner_type: str | None = None


BRIDGE_TABLES = {
    "songs": BridgeTable("song_credits", "artist_id", "artists"),
    "podcasts": BridgeTable("podcast_hosts", "host_id", "earners", HOST),
}


def get_parent_foreign_key(entity: str) -> ForeignKey | None:
    """Return the foreign key that new rows of a catalog table must satisfy, if any."""
    return next((key for key in FOREIGN_KEYS if key.table == entity), None)


def filter_accepted(validated: DataFrame, entity: str | None = None) -> DataFrame:
    """Return the requests that passed validation, optionally filtered to one entity."""
    accepted = validated.filter(col("reason").isNull())
    return accepted if entity is None else accepted.filter(col("entity") == entity)


def update_rows(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], null_clears: bool = False
) -> DataFrame:
    """Update matching rows with the non-key columns of `changes`, which has one row per key.

    Adds a boolean `updated` column. A null in `changes` keeps the stored value unless
    `null_clears` is set.
    """
    fields = [name for name in changes.columns if name not in keys]
    change = col("change")
    is_matched = col("change").isNotNull()
    new_values = {
        name: when(
            is_matched if null_clears else change[name].isNotNull(), change[name]
        ).otherwise(col(name))
        for name in fields
    }
    change_structs = changes.select(*keys, struct(*fields).alias("change"))
    joined = df.join(change_structs, list(keys), "left")
    return joined.withColumns({**new_values, "updated": is_matched}).drop("change")


def increment_counter(
    df: DataFrame, deltas: DataFrame, keys: Sequence[str], counter: str
) -> DataFrame:
    """Increment `counter` by the `added` column of `deltas` (one row per key). Nulls stay null."""
    return (
        df.join(deltas.select(*keys, "added"), list(keys), "left")
        .withColumn("added", zero_if_null("added"))
        .withColumn(counter, col(counter) + col("added"))
    )


def delete_rows(df: DataFrame, deletes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove the rows whose key appears in `deletes`."""
    return df.join(deletes.select(*keys), list(keys), "left_anti")


def validate_inserts(tables: Tables, entity: str, feed: DataFrame) -> DataFrame:
    """Validate one table's distinct inserts. Inserts sharing an id are all marked as duplicates."""
    requests = edits.select_inserts(feed, entity).distinct()
    duplicate_ids = (
        requests.select("row_id")
        .unionByName(stored_ids(tables, entity).select("row_id"))
        .groupBy("row_id")
        .count()
        .filter(col("count") > 1)
    )
    requests = with_exists_flag(
        requests, "row_id", enable_skew_join(duplicate_ids, "row_id"), "is_repeated"
    )
    conflict = when(col("is_repeated"), edits.DUPLICATE)
    if key := get_parent_foreign_key(entity):
        parent_ids = stored_ids(tables, key.parent, key.earner_type)
        requests = with_exists_flag(requests, key.column, parent_ids, "has_parent")
        conflict = conflict.when(~col("has_parent"), edits.ORPHAN)
    reason = coalesce(edits.validate_insert(entity), conflict)
    return requests.select(
        *edits.HEADER_COLUMNS,
        edits.INSERT_SCHEMAS[entity].column,
        reason.alias("reason"),
    )


def validate_updates(tables: Tables, entity: str, requests: DataFrame) -> DataFrame:
    """Validate one table's `edits.select_updates` rows. Hosts are the only updatable earners."""
    ids = stored_ids(tables, entity, HOST if entity == "earners" else None)
    reason = coalesce(
        edits.validate_update(entity), when(~col("is_stored"), edits.UNKNOWN)
    )
    flagged = with_exists_flag(requests, "row_id", ids, "is_stored")
    return flagged.withColumn("reason", reason).drop("is_stored")


def get_latest_values(valid_updates: DataFrame, entity: str) -> DataFrame:
    """Return the latest parsed value of each field per row, or null if the field has no update."""
    latest_values = [
        parse_field(field, edits.latest("new_value", col("field_name") == field)).alias(
            field
        )
        for field in edits.UPDATABLE_FIELDS[entity]
    ]
    return valid_updates.groupBy(col("row_id").alias(id_column(entity))).agg(
        *latest_values
    )


def apply_updates(df: DataFrame, valid_updates: DataFrame, entity: str) -> DataFrame:
    """Apply updates to a table and add a boolean `updated` column. A null city clears the city."""
    changes = get_latest_values(valid_updates, entity)
    return update_rows(
        df, changes, [id_column(entity)], null_clears=entity == "earners"
    )


def validate_deletes(tables: Tables, feed: DataFrame) -> DataFrame:
    """Validate distinct delete requests. Deletes neither cascade nor unblock each other."""
    keys = ["entity", "row_id"]
    requests = (
        edits.select_edits(feed, "delete", edits.DELETABLE_ENTITIES)
        .select(*keys, "edit_type")
        .distinct()
    )
    existing_ids = union_all(
        stored_ids(tables, entity) for entity in edits.DELETABLE_ENTITIES
    )
    referenced_ids = (
        find_blocking_references(tables, edits.DELETABLE_ENTITIES)
        .select(keys)
        .distinct()
    )
    reason = (
        when(isnull("row_id"), edits.MISSING)
        .when(isnull("is_stored"), edits.UNKNOWN)
        .when(col("is_held"), edits.BLOCKED)
    )
    return (
        requests.join(existing_ids.withColumn("is_stored", lit(True)), keys, "left")
        .join(referenced_ids.withColumn("is_held", lit(True)), keys, "left")
        .select(*keys, "edit_type", reason.alias("reason"))
    )


def apply_deletes(df: DataFrame, deletes: DataFrame, entity: str) -> DataFrame:
    """Apply accepted deletes to a table."""
    key = id_column(entity)
    return delete_rows(df, deletes.select(col("row_id").alias(key)), [key])


def validate_links(tables: Tables, entity: str, feed: DataFrame) -> DataFrame:
    """Validate distinct requests to credit an artist on a song or assign a host to a podcast."""
    bridge = BRIDGE_TABLES[entity]
    partner_ids = stored_ids(tables, bridge.partner, bridge.earner_type)
    requests = edits.select_edits(feed, "link", [entity], "other_id").distinct()
    requests = with_exists_flag(
        requests, "row_id", stored_ids(tables, entity), "has_row"
    )
    requests = with_exists_flag(requests, "other_id", partner_ids, "has_partner")
    reason = when(isnull("row_id") | isnull("other_id"), edits.MISSING).when(
        ~col("has_row") | ~col("has_partner"), edits.UNKNOWN
    )
    return requests.select(*edits.HEADER_COLUMNS, "other_id", reason.alias("reason"))


def get_existing_links(tables: Tables, entity: str) -> DataFrame:
    """Return entity, row_id and other_id for the stored main credits or host assignments."""
    bridge = BRIDGE_TABLES[entity]
    bridge_rows = (
        main_credits(tables[bridge.table])
        if entity == "songs"
        else tables[bridge.table]
    )
    return bridge_rows.select(
        lit(entity).alias("entity"),
        col(id_column(entity)).alias("row_id"),
        col(bridge.column).alias("other_id"),
    )


def to_bridge_rows(links: DataFrame, entity: str) -> DataFrame:
    """Convert one entity's links to the schema of its bridge table."""
    bridge_rows = links.filter(col("entity") == entity).select(
        col("row_id").alias(id_column(entity)),
        col("other_id").alias(BRIDGE_TABLES[entity].column),
    )
    return (
        bridge_rows.withColumn("guest_id", lit(None).cast("string"))
        if entity == "songs"
        else bridge_rows
    )
