"""Data integrity checks that mirror database constraints and return the violations."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    date_format,
    inline,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from tunetally.functions.forms import PARSERS, validate_field, too_long
from tunetally.functions.money import zero_if_null
from tunetally.operators import edits
from tunetally.operators.frames import Tables, filter_earners_by_type, union_all
from tunetally.operators.skew import null_safe_lookup
from tunetally.schemas import (
    EXPORT_TABLES,
    FOREIGN_KEYS,
    LINK_TABLES,
    OWNER_FOREIGN_KEYS,
    REQUIRED_FIELDS_BY_EARNER_TYPE,
    TEXT,
    ForeignKey,
    id_column,
)


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], *group_cols: str
) -> DataFrame:
    """Return the keys that occur `n` > 1 times per `group_cols` group, ignoring keys with a null.

    `key_text` holds the key values joined by '|', with months formatted as YYYY-MM.
    """
    key_parts = [
        date_format(name, "yyyy-MM") if name == "month" else name for name in key_cols
    ]
    return (
        df.dropna(subset=list(key_cols))
        .groupBy(*group_cols, *key_cols)
        .agg(count("*").alias("n"))
        .filter(col("n") > 1)
        .select(*group_cols, concat_ws("|", *key_parts).alias("key_text"), "n")
    )


def count_missing_values(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the row count (`checked`) and null count (`missing`) per field, even if `df` is empty."""
    field_counts = [
        struct(
            lit(field).alias("field_name"),
            count("*").alias("checked"),
            count_if(isnull(field)).alias("missing"),
        )
        for field in fields
    ]
    return df.agg(array(field_counts).alias("lines")).select(inline("lines"))


def find_invalid_values(
    df: DataFrame, fields: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Return one row per invalid value: `passthrough_cols`, field_name, rule and raw_value."""
    check_results = [
        struct(
            lit(field).alias("field_name"),
            validate_field(field, col(field)).alias("rule"),
            col(field).alias("raw_value"),
        )
        for field in fields
    ]
    return df.select(*passthrough_cols, inline(array(check_results))).filter(
        col("rule").isNotNull()
    )


def find_duplicate_links(stored: DataFrame, requested: DataFrame) -> DataFrame:
    """Return the links duplicated across `stored` and `requested`. Null guest ids compare equal."""
    link_key = ["place", "row_id", "member", "guest_id"]
    is_request = col("edit_id").isNotNull()
    return (
        union_all([stored, requested.distinct()])
        .groupBy(link_key)
        .agg(
            count_if(~is_request).alias("stored"),
            count_if(is_request).alias("requested"),
        )
        .filter(col("stored") + col("requested") > 1)
    )


def find_table_violations(df: DataFrame, table_name: str) -> DataFrame:
    """Return table_name, key_text, column_name and rule for each constraint violation in a table."""
    table = EXPORT_TABLES[table_name]
    rules = [
        (column, when(isnull(column), edits.MISSING))
        for column in table.key + table.required
    ]
    if table_name == "earners":
        rules += [
            (
                column,
                when(
                    isnull(column) & (col("earner_type") == earner_type), edits.MISSING
                ),
            )
            for earner_type, required_cols in REQUIRED_FIELDS_BY_EARNER_TYPE.items()
            for column in required_cols
        ]
    text_cols = [column for column, dtype in table.columns.items() if dtype == TEXT]
    rules += [(column, too_long(column, col(column))) for column in text_cols]
    rules += [
        (column, validate_field(column, col(column)))
        for column in text_cols
        if column in PARSERS
    ]
    return _find_violations(df, table_name, table.key or tuple(table.columns), rules)


def find_link_violations(df: DataFrame, table_name: str) -> DataFrame:
    """Like `find_table_violations` for a link table, reported against the owner's list column."""
    link_table = LINK_TABLES[table_name]
    entry = col(link_table.entry)
    rule = when(entry.isNull(), edits.MISSING).otherwise(
        too_long(link_table.entry, entry)
    )
    return _find_violations(
        df, link_table.owner, [id_column(link_table.owner)], [(link_table.column, rule)]
    )


def _find_violations(
    df: DataFrame,
    table_name: str,
    key_cols: Sequence[str],
    rules: Sequence[tuple[str, Column]],
) -> DataFrame:
    check_results = [
        struct(lit(column).alias("column_name"), rule.alias("rule"))
        for column, rule in rules
    ]
    key_text = concat_ws(
        "|", *(coalesce(column, lit("")) for column in key_cols)
    ).alias("key_text")
    return (
        df.filter(coalesce(*(rule for _, rule in rules)).isNotNull())
        .select(
            lit(table_name).alias("table_name"), key_text, inline(array(check_results))
        )
        .filter(col("rule").isNotNull())
    )


def stored_ids(
    tables: Tables, entity: str, earner_type: str | None = None
) -> DataFrame:
    """Return entity and row_id for each row of a catalog table, optionally for one earner type."""
    df = (
        tables[entity]
        if earner_type is None
        else filter_earners_by_type(tables[entity], earner_type)
    )
    return df.select(
        lit(entity).alias("entity"), col(id_column(entity)).alias("row_id")
    )


def look_up_parents(
    df: DataFrame,
    keys: Sequence[ForeignKey],
    get_parent_values: Callable[[ForeignKey], DataFrame],
) -> DataFrame:
    """Look up a foreign key column in its parent's (id, value) pairs using `null_safe_lookup`.

    All `keys` must be on the same column. There are several when each book has its own parent
    table; `df` is still joined only once, on a composite key of book and id.
    """
    column = keys[0].column
    if keys[0].book is None:
        return null_safe_lookup(df, col(column), get_parent_values(keys[0]))

    def prefix_ids_with_book(key: ForeignKey) -> DataFrame:
        parent_values = get_parent_values(key)
        id_col, value_col = parent_values.columns
        return parent_values.select(
            concat(lit(f"{key.book}/"), id_col).alias("row_id"), value_col
        )

    return null_safe_lookup(
        df, concat("book", lit("/"), column), union_all(map(prefix_ids_with_book, keys))
    )


def group_keys_by_column(keys: Iterable[ForeignKey]) -> list[list[ForeignKey]]:
    """Group foreign keys by their table and column, preserving order."""
    groups: dict[tuple[str, str], list[ForeignKey]] = {}
    for key in keys:
        groups.setdefault((key.table, key.column), []).append(key)
    return list(groups.values())


def foreign_key_values(tables: Tables, key: ForeignKey) -> DataFrame:
    """Return the referenced entity and row_id for each row with a non-null foreign key."""
    child_df = tables[key.table].filter(col(key.column).isNotNull())
    if key.book:
        child_df = child_df.filter(col("book") == key.book)
    return child_df.select(
        lit(key.parent).alias("entity"), col(key.column).alias("row_id")
    )


def with_exists_flag(
    df: DataFrame, column: str, ids: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` for whether `column` is in `ids`, whose `row_id` must be unique."""
    known_ids = ids.select(col("row_id").alias("known_id"))
    return (
        df.join(known_ids, col(column) == col("known_id"), "left")
        .withColumn(flag_col, col("known_id").isNotNull())
        .drop("known_id")
    )


def find_orphans(tables: Tables) -> DataFrame:
    """Return place, missing_id and row count `n` for each foreign key value without a parent."""

    def find_orphans_for_key(key: ForeignKey) -> DataFrame:
        parent_ids = stored_ids(tables, key.parent, key.earner_type)
        counts = foreign_key_values(tables, key).groupBy("row_id").count()
        return counts.join(parent_ids, "row_id", "left_anti").withColumn(
            "place", lit(key.place)
        )

    return (
        union_all(map(find_orphans_for_key, FOREIGN_KEYS))
        .groupBy("place", col("row_id").alias("missing_id"))
        .agg(F.sum("count").alias("n"))
    )


def find_blocking_references(tables: Tables, entities: Iterable[str]) -> DataFrame:
    """Count the references to each id of the given tables: entity, row_id, blocker and `n`.

    Deletes do not cascade, so a row is blocked by other tables and by its own list entries.
    Podcasts can only be rekeyed, which cascades to their lists but not to their episodes.
    """
    entities = set(entities)
    blocker_names = {key: key.place.partition(".")[0] for key in FOREIGN_KEYS}
    blocker_names |= {
        key: LINK_TABLES[key.table].column
        for key in OWNER_FOREIGN_KEYS
        if key.parent != "podcasts"
    }
    keys = [key for key in blocker_names if key.parent in entities]
    child_tables = {key.table: tables[key.table] for key in keys}
    if "artists" in entities:
        # Avoid double-counting a credit in which an artist is their own guest.
        guest_id = nullif("guest_id", "artist_id")
        child_tables["song_credits"] = child_tables["song_credits"].withColumn(
            "guest_id", guest_id
        )
    references = union_all(
        foreign_key_values(child_tables, key).withColumn(
            "blocker", lit(blocker_names[key])
        )
        for key in keys
    )
    return references.groupBy("entity", "row_id", "blocker").agg(count("*").alias("n"))


def find_count_mismatches(
    tables: Tables, entity: str, count_col: str, child_table: str
) -> DataFrame:
    """Return the `entity` rows whose non-null `count_col` differs from their child row count."""
    join_key = id_column(entity)
    return (
        tables[entity]
        .join(tables[child_table].groupBy(join_key).count(), join_key, "left")
        .select(
            lit(entity).alias("entity"),
            col(join_key).alias("row_id"),
            col(count_col).alias("declared"),
            zero_if_null("count").alias("actual"),
        )
        .filter(col("declared") != col("actual"))
    )
