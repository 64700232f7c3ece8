"""Change primary keys and cascade each change to the tables that reference them."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from tunetally.operators import edits
from tunetally.operators.frames import Tables, union_all
from tunetally.operators.integrity import (
    group_keys_by_column,
    foreign_key_values,
    look_up_parents,
    stored_ids,
)
from tunetally.schemas import FOREIGN_KEYS, OWNER_FOREIGN_KEYS, ForeignKey, id_column
from tunetally.sources.scratch import materialize, materialize_and_aggregate


def _get_affected_keys(entities: Collection[str]) -> list[ForeignKey]:
    """Return the primary keys of `entities` and the foreign keys that cascade on a rekey."""
    primary_keys = [
        ForeignKey(entity, id_column(entity), entity) for entity in entities
    ]
    return primary_keys + [
        key for key in FOREIGN_KEYS if key.follows_rekey and key.parent in entities
    ]


def validate_rekeys(
    tables: Tables, feed: DataFrame, job_keys: Sequence[ForeignKey] = ()
) -> DataFrame:
    """Validate distinct requests to change row_id to other_id, adding a rejection `reason`.

    Requests that share an old id or a new id are all rejected. So are chains, because the middle id
    either already exists or is unknown. Accepted requests can therefore be applied simultaneously.
    A new id must not match a dangling foreign key either, or the rekeyed row would inherit
    references meant for another row.
    """
    requests = edits.select_edits(
        feed, "rekey", edits.REKEYABLE_ENTITIES, "other_id"
    ).distinct()
    ids_by_role = {
        "stored": union_all(
            stored_ids(tables, entity) for entity in edits.REKEYABLE_ENTITIES
        ),
        "pinned": union_all(
            foreign_key_values(tables, key)
            for key in FOREIGN_KEYS
            if not key.follows_rekey
        ),
        "named": union_all(
            foreign_key_values(tables, key) for key in (*FOREIGN_KEYS, *job_keys)
        ),
        "leaving": requests.select("entity", "row_id"),
        "arriving": requests.select("entity", col("other_id").alias("row_id")),
    }
    role_counts = struct(
        *(count_if(col("role") == role).alias(role) for role in ids_by_role)
    )
    id_counts = (
        union_all(df.withColumn("role", lit(role)) for role, df in ids_by_role.items())
        .groupBy("entity", "row_id")
        .agg(role_counts.alias("tally"))
        .filter(col("tally.leaving") + col("tally.arriving") > 0)
    )
    id_counts = materialize(id_counts)
    reason = (
        when(isnull("row_id") | isnull("other_id"), edits.MISSING)
        .when(col("old.stored") == 0, edits.UNKNOWN)
        .when(col("new.stored") + col("new.named") > 0, edits.DUPLICATE)
        .when((col("old.leaving") > 1) | (col("new.arriving") > 1), edits.CONTESTED)
        .when(col("old.pinned") > 0, edits.BLOCKED)
    )
    return (
        requests.join(
            id_counts.toDF("entity", "row_id", "old"), ["entity", "row_id"], "left"
        )
        .join(
            id_counts.toDF("entity", "other_id", "new"), ["entity", "other_id"], "left"
        )
        .select(*edits.HEADER_COLUMNS, "other_id", reason.alias("reason"))
    )


def rekey(
    tables: Tables,
    mapping: DataFrame,
    entities: Collection[str] = edits.REKEYABLE_ENTITIES,
    job_keys: Sequence[ForeignKey] = (),
) -> dict[str, DataFrame]:
    """Apply `mapping` (entity, old_id, new_id) and return the tables containing ids of `entities`.

    All changes are applied simultaneously, including to the tables in `job_keys`. The play log has
    no foreign key, so it keeps the old ids.
    """

    def get_id_mapping(key: ForeignKey) -> DataFrame:
        return mapping.filter(col("entity") == key.parent).select("old_id", "new_id")

    updated_tables: dict[str, DataFrame] = {}
    dependent_keys = [
        key for key in (*OWNER_FOREIGN_KEYS, *job_keys) if key.parent in entities
    ]
    for keys in group_keys_by_column(_get_affected_keys(entities) + dependent_keys):
        table, column = keys[0].table, keys[0].column
        joined = look_up_parents(
            updated_tables[table] if table in updated_tables else tables[table],
            keys,
            get_id_mapping,
        )
        updated_tables[table] = joined.withColumn(
            column, coalesce("new_id", column)
        ).drop("new_id")
    return updated_tables


def count_affected_rows(tables: Tables, mapping: DataFrame) -> DataFrame:
    """Count the rows (`n`) affected by each id change in `mapping`, per key column (`place`)."""
    affected_keys = _get_affected_keys(edits.REKEYABLE_ENTITIES)
    return (
        union_all(
            foreign_key_values(tables, key).withColumn("place", lit(key.place))
            for key in affected_keys
        )
        .groupBy("entity", col("row_id").alias("old_id"), "place")
        .agg(count("*").alias("n"))
        .join(mapping, ["entity", "old_id"])
        .select("entity", "old_id", "place", "new_id", "n")
    )


def resolve_chains(feed: DataFrame) -> DataFrame:
    """Follow each id's latest rekey request to its `final_id`, or null if the path hits a cycle.

    Uses pointer jumping: each iteration doubles the length of every unresolved path. Any unresolved
    acyclic chain has a path that resolves in the next iteration, so once an iteration resolves
    none, only cycles remain.
    """
    successors = materialize(
        feed.filter(col("edit_type") == "rekey")
        .dropna(subset=["row_id", "other_id"])
        .groupBy("entity", col("row_id").alias("old_id"))
        .agg(edits.latest("other_id").alias("reached"))
    )
    non_terminal_ids = successors.select(
        "entity", col("old_id").alias("reached"), lit(True).alias("on")
    )
    paths, newly_resolved = materialize_and_aggregate(
        successors.join(non_terminal_ids, ["entity", "reached"], "left").select(
            "entity",
            "old_id",
            "reached",
            lit(1).cast("bigint").alias("hops"),
            isnull("on").alias("ended"),
        ),
        count_if("ended"),
    )
    previously_resolved = newly_resolved
    while newly_resolved:
        paths, total_resolved = materialize_and_aggregate(
            _apply_pointer_jump(paths), count_if("ended")
        )
        newly_resolved = total_resolved - previously_resolved
        previously_resolved = total_resolved
    return paths.select(
        "entity",
        "old_id",
        when(col("ended"), col("reached")).alias("final_id"),
        when(col("ended"), col("hops")).cast("int").alias("hops"),
    )


def _apply_pointer_jump(paths: DataFrame) -> DataFrame:
    next_segments = paths.select(
        "entity",
        col("old_id").alias("via"),
        struct("reached", "hops", "ended").alias("next"),
    )
    extended_paths = (
        paths.filter(~col("ended"))
        .select("entity", "old_id", col("reached").alias("via"), "hops")
        .join(next_segments, ["entity", "via"])
        .select(
            "entity",
            "old_id",
            "next.reached",
            (col("hops") + col("next.hops")).alias("hops"),
            "next.ended",
        )
    )
    return paths.filter("ended").unionByName(extended_paths)
