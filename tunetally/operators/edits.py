"""Parse and validate the edit feed. Values are raw strings, and edits may be duplicated."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tunetally.functions.forms import (
    PARSERS,
    validate_field,
    parse_duration,
    parse_field,
)
from tunetally.schemas import HOST, INSERT_SCHEMAS, TABLES, id_column

# Supported operations: the tables allowed for each edit type, and the fields an update may set.
DELETABLE_ENTITIES = ("songs", "artists", "earners", "episodes")
REKEYABLE_ENTITIES = ("earners", "artists", "albums", "songs", "podcasts")
LINKABLE_ENTITIES = ("songs", "podcasts")
UPDATABLE_FIELDS = {
    "songs": ("current_plays", "royalty_rate"),
    "artists": ("monthly_listeners",),
    "earners": ("city",),
}

# Rejection reasons.
UNSUPPORTED = "unsupported"
MISSING = "missing"
INVALID = "invalid"
UNKNOWN = "unknown"
DUPLICATE = "duplicate"
ORPHAN = "orphan"
BLOCKED = "blocked"
CONTESTED = "contested"

HEADER_COLUMNS = ("edit_id", "edited_at", "entity", "edit_type", "row_id")


def select_edits(
    edits: DataFrame, edit_type: str, entities: Iterable[str], *payload_cols: str
) -> DataFrame:
    """Select the header and payload columns for one edit type, without deduplicating."""
    condition = (col("edit_type") == edit_type) & col("entity").isin(*entities)
    return edits.filter(condition).select(*HEADER_COLUMNS, *payload_cols)


def select_inserts(edits: DataFrame, entity: str) -> DataFrame:
    """Select the inserts for one table, adding the payload struct's fields as top-level columns."""
    struct_col = INSERT_SCHEMAS[entity].column
    return select_edits(edits, "insert", [entity], struct_col).select(
        "*", f"{struct_col}.*"
    )


def select_updates(edits: DataFrame, entity: str) -> DataFrame:
    """Select the updates for one table that target an updatable field."""
    updates = select_edits(edits, "update", [entity], "field_name", "new_value")
    return updates.filter(col("field_name").isin(*UPDATABLE_FIELDS[entity]))


def validate_insert(entity: str) -> Column:
    """Return `MISSING` or `INVALID` for a malformed insert. Stored data is not checked."""
    schema = INSERT_SCHEMAS[entity]
    fields = {"row_id": col("row_id")} | {
        name: col(schema.column)[name] for name in schema.fields
    }
    required = array(*(fields[name] for name in ("row_id", *schema.required)))
    first_error = coalesce(
        *(validate_field(name, raw_value) for name, raw_value in fields.items())
    )
    return when(exists(required, isnull), MISSING).when(
        first_error.isNotNull(), INVALID
    )


def validate_update(entity: str) -> Column:
    """Return `MISSING` or `INVALID` for a bad update value. Only text fields may be set to null."""
    value, errors = col("new_value"), []
    for field in UPDATABLE_FIELDS[entity]:
        error = when(validate_field(field, value).isNotNull(), INVALID)
        if field in PARSERS:
            error = error.when(value.isNull(), MISSING)
        errors.append(when(col("field_name") == field, error))
    return coalesce(*errors)


def cast_to_table_schema(
    inserts: DataFrame, entity: str, *passthrough_cols: str
) -> DataFrame:
    """Cast inserts to the table schema, after `passthrough_cols`. Unparseable values become null."""
    schema = INSERT_SCHEMAS[entity]
    table = TABLES[entity]
    payload = col(schema.column)
    values = {name: parse_field(name, payload[name]) for name in schema.fields}
    values[id_column(entity)] = col("row_id")
    if "duration" in schema.fields:
        values |= {
            "duration": payload["duration"],
            "duration_s": parse_duration(payload["duration"]),
        }
    if entity == "earners":
        values["earner_type"] = lit(HOST)
    columns = [
        values.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in table.columns.items()
    ]
    return inserts.select(*passthrough_cols, *columns)


def latest(value: Column | str, where: Column | None = None) -> Column:
    """Aggregate to the value of the latest edit, breaking ties by the highest `edit_id`."""
    sort_key = struct("edited_at", "edit_id")
    return max_by(value, sort_key if where is None else when(where, sort_key))
