"""Replay an edit feed in chronological order, enforcing every constraint at each step.

This module defines the preconditions of each edit type and builds the resulting tables. `timelines`
determines which edits are accepted. References to a row follow it through every rekey. Foreign keys
match by value, so an orphaned reference resolves to the first row that is assigned its id.
"""

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    instr,
    isnotnull,
    isnull,
    lit,
    struct,
    substr,
    when,
)

from tunetally.functions.forms import validate_field
from tunetally.operators import edits, maintenance, rekeys, timelines
from tunetally.operators.frames import Tables, union_all
from tunetally.operators.integrity import (
    find_blocking_references,
    foreign_key_values,
    stored_ids,
)
from tunetally.operators.skew import null_safe_lookup
from tunetally.schemas import FOREIGN_KEYS, HOST, INSERT_SCHEMAS, ForeignKey, id_column
from tunetally.sources.scratch import materialize

_ENTITIES = tuple(dict.fromkeys(edits.REKEYABLE_ENTITIES + edits.DELETABLE_ENTITIES))
# Parent tables whose rows can become unreferenced when their child rows are deleted.
_PARENT_ENTITIES = tuple(
    fk.parent for fk in FOREIGN_KEYS if fk.table in edits.DELETABLE_ENTITIES
)
# Prefix for an inserted row's placeholder id. The NUL character prevents collisions with real ids.
_PLACEHOLDER_ID_PREFIX = "\0new-"
_ORDER_COLUMNS = ("edited_at", "edit_id")


def validate_in_order(tables: Tables, edit_feed: DataFrame) -> DataFrame:
    """Deduplicate and validate the edits, adding a `reason` to those that are rejected.

    `own_origin` and `other_origin` identify the rows each edit resolved to: by their original
    stored id, or by a placeholder id if the feed inserted them.
    """
    unique_edits = materialize(
        edit_feed.distinct().withColumn("flaw", _static_rejection_reason())
    )
    pending_edits = _to_timeline_edits(unique_edits.filter(isnull("flaw")))
    outcomes = timelines.resolve_edits(
        pending_edits, materialize(_load_initial_state(tables, pending_edits))
    )
    validated_edits = unique_edits.join(outcomes, "edit_id", "left").withColumns(
        {
            "reason": coalesce("flaw", "reason"),
            "own_origin": _extract_row_id("own_origin"),
            "other_origin": _extract_row_id("other_origin"),
        }
    )
    return _reject_duplicate_links(tables, materialize(validated_edits.drop("flaw")))


def apply_in_order(
    tables: Tables, validated_edits: DataFrame, job_keys: Sequence[ForeignKey] = ()
) -> dict[str, DataFrame]:
    """Apply the edits accepted by `validate_in_order` and return the updated tables.

    Once every id is replaced by its row's origin id, order no longer matters: inserts, links,
    updates and deletes run as a batch, and all rows are then rekeyed to their final ids at once.
    """
    accepted_edits = maintenance.filter_accepted(validated_edits)
    origin_ids = {"row_id": col("own_origin"), "other_id": col("other_origin")}

    def filter_edits(edit_type: str, entity: str) -> DataFrame:
        return accepted_edits.filter(_matches_edit(edit_type, entity)).withColumns(
            origin_ids
        )

    result = {}
    for entity in INSERT_SCHEMAS:
        new_rows = edits.cast_to_table_schema(
            filter_edits("insert", entity), entity, "other_origin"
        )
        fk = maintenance.get_parent_foreign_key(entity)
        if fk and fk.follows_rekey:
            new_rows = new_rows.withColumn(fk.column, col("other_origin"))
        rows = tables[entity].unionByName(new_rows.drop("other_origin"))
        if entity in edits.UPDATABLE_FIELDS:
            rows = maintenance.apply_updates(
                rows, filter_edits("update", entity), entity
            )
        result[entity] = maintenance.apply_deletes(
            rows, filter_edits("delete", entity), entity
        )
    for entity, bridge in maintenance.BRIDGE_TABLES.items():
        new_links = maintenance.to_bridge_rows(filter_edits("link", entity), entity)
        result[bridge.table] = tables[bridge.table].unionByName(new_links)

    assignments = _get_id_assignments(accepted_edits)
    final_ids = assignments.groupBy("entity", "origin").agg(
        edits.latest("taken_id").alias("new_id")
    )
    old_ids = union_all(
        [
            final_ids.select("entity", "origin"),
            _first_orphan_id_assignments(tables, assignments),
        ]
    )
    old_ids = old_ids.withColumn("old_id", coalesce("taken_id", "origin"))
    id_mapping = materialize(old_ids.join(final_ids, ["entity", "origin"]))
    result |= rekeys.rekey(ChainMap(result, tables), id_mapping, _ENTITIES, job_keys)
    # Only rows that inherited orphaned references can end up with duplicate links.
    affected_ids = id_mapping.filter(isnotnull("taken_id")).select("new_id").distinct()
    for bridge in maintenance.BRIDGE_TABLES.values():
        result[bridge.table] = _deduplicate_links_for_ids(
            result[bridge.table], affected_ids
        )
    return result


def _get_id_assignments(accepted_edits: DataFrame) -> DataFrame:
    """Return one row per insert or rekey, with the row's `origin` and assigned id (`taken_id`)."""
    is_rekey = col("edit_type") == "rekey"
    return accepted_edits.filter(is_rekey | (col("edit_type") == "insert")).select(
        "entity",
        col("own_origin").alias("origin"),
        when(is_rekey, col("other_id")).otherwise(col("row_id")).alias("taken_id"),
        "edited_at",
        "edit_id",
    )


def _first_orphan_id_assignments(tables: Tables, assignments: DataFrame) -> DataFrame:
    """Return the first assignment of each id that stored rows reference but no stored row has."""
    join_keys = ["entity", "taken_id"]
    referenced_ids = union_all(
        foreign_key_values(tables, fk) for fk in FOREIGN_KEYS
    ).toDF(*join_keys)
    existing_ids = union_all(stored_ids(tables, entity) for entity in _ENTITIES).toDF(
        *join_keys
    )
    earliest = assignments.groupBy(join_keys).agg(
        F.min(struct(*_ORDER_COLUMNS, "origin")).alias("first")
    )
    orphans = earliest.join(referenced_ids.distinct(), join_keys).join(
        existing_ids, join_keys, "left_anti"
    )
    return orphans.select(*join_keys, "first.*")


def _deduplicate_links_for_ids(links: DataFrame, ids: DataFrame) -> DataFrame:
    """Deduplicate the links that reference one of `ids`, leaving all other links unchanged."""
    columns = links.columns
    flags = [f"names_{column}" for column in links.columns]
    for column, flag in zip(columns, flags):
        links = null_safe_lookup(links, col(column), ids.withColumn(flag, lit(True)))
    links = materialize(
        links.select(*columns, coalesce(*flags, lit(False)).alias("named"))
    )
    return (
        links.filter("named").distinct().union(links.filter("NOT named")).drop("named")
    )


def _matches_edit(edit_type: str, *entities: str) -> Column:
    return (col("edit_type") == edit_type) & col("entity").isin(*entities)


def _entity_key(entity: Column | str, row_id: Column | str) -> Column:
    """Build an `entity/row_id` string key that is unique across tables."""
    return concat(lit(entity), lit("/"), row_id)


def _extract_row_id(key: str) -> Column:
    return substr(key, instr(key, "/") + 1)


def _static_rejection_reason() -> Column:
    """Return the rejection reason from checks that do not depend on table contents, or null."""
    missing_row_id = when(isnull("row_id"), edits.MISSING)
    missing_either_id = when(isnull("row_id") | isnull("other_id"), edits.MISSING)
    new_id = col("other_id")
    is_invalid_id = (new_id == col("row_id")) | validate_field(
        "row_id", new_id
    ).isNotNull()
    reason = (
        when(_matches_edit("delete", *edits.DELETABLE_ENTITIES), missing_row_id)
        .when(_matches_edit("link", *edits.LINKABLE_ENTITIES), missing_either_id)
        .when(
            _matches_edit("rekey", *edits.REKEYABLE_ENTITIES),
            missing_either_id.when(is_invalid_id, edits.INVALID),
        )
    )
    for entity in INSERT_SCHEMAS:
        reason = reason.when(
            _matches_edit("insert", entity), edits.validate_insert(entity)
        )
    for entity, fields in edits.UPDATABLE_FIELDS.items():
        is_supported = _matches_edit("update", entity) & col("field_name").isin(*fields)
        reason = reason.when(
            is_supported, coalesce(missing_row_id, edits.validate_update(entity))
        )
    return reason.otherwise(edits.UNSUPPORTED)


def _to_timeline_edits(valid_edits: DataFrame) -> DataFrame:
    """Project edits that passed static validation onto `timelines.EDIT_COLUMNS`."""

    def build_reference(
        entity: Column | str, row_id: Column | str, earner_type: str | None
    ) -> Column:
        required_type = lit(earner_type).cast("string")
        return struct(
            _entity_key(entity, row_id).alias("key"), required_type.alias("type")
        )

    entity = col("entity")
    other_ref = when(
        _matches_edit("rekey", *edits.REKEYABLE_ENTITIES),
        build_reference(entity, "other_id", None),
    )
    for name, bridge in maintenance.BRIDGE_TABLES.items():
        partner_ref = build_reference(bridge.partner, "other_id", bridge.earner_type)
        other_ref = other_ref.when(_matches_edit("link", name), partner_ref)
    for name, schema in INSERT_SCHEMAS.items():
        if fk := maintenance.get_parent_foreign_key(name):
            parent_ref = build_reference(
                fk.parent, f"{schema.column}.{fk.column}", fk.earner_type
            )
            other_ref = other_ref.when(_matches_edit("insert", name), parent_ref)
    placeholder_key = _entity_key(
        entity, concat(lit(_PLACEHOLDER_ID_PREFIX), "edit_id")
    )
    timeline_columns = {
        "own_key": _entity_key(entity, "row_id"),
        "own_type": when(
            _matches_edit("insert", "earners") | _matches_edit("update", "earners"),
            HOST,
        ),
        "new_origin": when(_matches_edit("insert", *INSERT_SCHEMAS), placeholder_key),
        "other_key": other_ref["key"],
        "other_type": other_ref["type"],
        "needs_free": _matches_edit("delete", *edits.DELETABLE_ENTITIES)
        | _matches_edit("rekey", "podcasts"),
        "holds_own": _matches_edit("link", "songs"),
        "has_children": entity.isin(*_PARENT_ENTITIES),
    }
    return valid_edits.withColumns(timeline_columns).select(*timelines.EDIT_COLUMNS)


def _load_initial_state(tables: Tables, pending_edits: DataFrame) -> DataFrame:
    """Return key, has_row, earner_type, parent and holds for in-use keys that edits reference."""

    def select_entity_state(entity: str) -> DataFrame:
        columns = [
            _entity_key(entity, id_column(entity)).alias("key"),
            lit(True).alias("has_row"),
        ]
        if entity == "earners":
            columns.append(col("earner_type"))
        if fk := maintenance.get_parent_foreign_key(entity):
            columns.append(_entity_key(fk.parent, fk.column).alias("parent"))
        return tables[entity].select(columns)

    edit_keys = pending_edits.select(
        explode(array("own_key", "other_key")).alias("key")
    ).distinct()
    blocking_counts = (
        find_blocking_references(tables, (*edits.DELETABLE_ENTITIES, "podcasts"))
        .groupBy(_entity_key(col("entity"), "row_id").alias("key"))
        .agg(F.sum("n").alias("holds"))
    )
    rows = union_all(map(select_entity_state, _ENTITIES)).join(edit_keys, "key")
    return rows.join(blocking_counts.join(edit_keys, "key"), "key", "full").fillna(
        {"holds": 0, "has_row": False}
    )


def _reject_duplicate_links(tables: Tables, validated_edits: DataFrame) -> DataFrame:
    """Reject duplicate links. They do not affect later edits, so this check can run last."""
    link_keys = ["entity", "own_origin", "other_origin"]
    is_link = _matches_edit("link", *edits.LINKABLE_ENTITIES) & isnull("reason")
    stored_links = union_all(
        maintenance.get_existing_links(tables, entity)
        for entity in edits.LINKABLE_ENTITIES
    )
    # A stored link with an orphaned reference takes effect once a row is assigned that id.
    orphan_assignments = materialize(
        _first_orphan_id_assignments(
            tables, _get_id_assignments(maintenance.filter_accepted(validated_edits))
        )
    )
    for side in ("row_id", "other_id"):
        assignment = struct(struct(*_ORDER_COLUMNS).alias("since"), "origin").alias(
            f"{side}_taken"
        )
        lookup_df = orphan_assignments.select(
            _entity_key(col("entity"), "taken_id"), assignment
        )
        stored_links = null_safe_lookup(
            stored_links, _entity_key(col("entity"), side), lookup_df
        )
    resolved_links = stored_links.select(
        "entity",
        coalesce("row_id_taken.origin", "row_id").alias("own_origin"),
        coalesce("other_id_taken.origin", "other_id").alias("other_origin"),
        greatest("row_id_taken.since", "other_id_taken.since").alias("since"),
    )
    link_edits = validated_edits.filter(is_link).select(
        *link_keys, struct(*_ORDER_COLUMNS).alias("since"), "edit_id"
    )
    first_edits = (
        union_all([link_edits, resolved_links.join(link_edits, link_keys, "left_semi")])
        .groupBy(link_keys)
        .agg(F.min(struct("since", "edit_id"))["edit_id"].alias("edit_id"))
        .select("edit_id", lit(True).alias("is_first"))
        .dropna()
    )
    reason = when(is_link & isnull("is_first"), edits.DUPLICATE).otherwise(
        col("reason")
    )
    return (
        validated_edits.join(first_edits, "edit_id", "left")
        .withColumn("reason", reason)
        .drop("is_first")
    )
