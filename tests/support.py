"""Test helpers for building small exports and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tunetally import Dataset
from tunetally.operators.skew import MAX_GROUP_ROWS_KEY
from tunetally.schemas import EXPORT_TABLES, INSERT_SCHEMAS

JUNE = date(2024, 6, 1)
START_TIME = datetime(2024, 6, 10, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(2,1)": pa.decimal128(2, 1),
    "decimal(9,2)": pa.decimal128(9, 2),
    "decimal(18,2)": pa.decimal128(18, 2),
    **{
        insert_schema.type: pa.struct(dict.fromkeys(insert_schema.fields, pa.string()))
        for insert_schema in INSERT_SCHEMAS.values()
    },
}
_DEFAULT_VALUES = {
    "string": "x",
    "boolean": True,
    "date": date(2020, 1, 1),
    "timestamp_ntz": START_TIME,
}

# Sample values for a valid insert, assuming the parent rows al1, l1 and p1 exist.
_VALID_INSERTS = {
    "songs": dict(
        title="New",
        album_id="al1",
        current_plays="5",
        royalty_rate="0.10",
        royalty_paid="false",
        released_on="2024-02-29",
    ),
    "artists": dict(
        label_id="l1", artist_name="New", is_active="1", monthly_listeners="0"
    ),
    "earners": dict(
        first_name="N",
        last_name="N",
        email="n@example.test",
        flat_fee="3",
        ad_bonus="1",
    ),
    "episodes": dict(title="New", podcast_id="p1"),
}


def write_table(path: Path, name: str, input_rows: list) -> None:
    """Write dicts or tuples of leading columns to Parquet, defaulting omitted required columns."""
    table = EXPORT_TABLES[name]
    defaults = {
        column: _DEFAULT_VALUES.get(table.columns[column], 0)
        for column in table.required
    }
    records = [
        defaults | (row if isinstance(row, dict) else dict(zip(table.columns, row)))
        for row in input_rows
    ]
    for record in records:
        for column, value in record.items():
            if table.columns[column].startswith("decimal") and value is not None:
                record[column] = Decimal(str(value))
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in table.columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_export(export_dir: Path, tables: dict[str, list]) -> str:
    """Write every table of an export. Tables missing from `tables` are written empty."""
    assert tables.keys() <= EXPORT_TABLES.keys()
    for name in EXPORT_TABLES:
        write_table(export_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(export_dir)


def read_export(export_dir) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{export_dir}/{name}.parquet").to_pylist()
        for name in EXPORT_TABLES
    }


def label(earner_id, **columns):
    return dict(earner_id=earner_id, earner_type="label", **columns)


def host(earner_id, flat_fee=0, ad_bonus=0, **columns):
    return dict(
        earner_id=earner_id,
        earner_type="host",
        flat_fee=flat_fee,
        ad_bonus=ad_bonus,
        **columns,
    )


def song(song_id, plays=0, rate="0.10", album_id="al1", **columns):
    return dict(
        song_id=song_id,
        current_plays=plays,
        royalty_rate=rate,
        album_id=album_id,
        **columns,
    )


def episode(episode_id, podcast_id, **columns):
    return dict(episode_id=episode_id, podcast_id=podcast_id, **columns)


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after `START_TIME` (noon on 10 June 2024)."""
    return START_TIME + timedelta(minutes=minutes)


def play(
    play_id, media_id, user_id="u1", played_at=START_TIME, media_type="song", **columns
):
    return dict(
        play_id=play_id,
        media_type=media_type,
        media_id=media_id,
        user_id=user_id,
        played_at=played_at,
        **columns,
    )


def edit(edit_id, edit_type, entity, row_id, other_id=None, **columns):
    """Build an edit row. `edited_at` defaults to `edit_id` minutes after `START_TIME`."""
    header = dict(
        edit_id=edit_id, edited_at=at(edit_id), entity=entity, edit_type=edit_type
    )
    return header | dict(row_id=row_id, other_id=other_id) | columns


def update(edit_id, entity, row_id, field, value, **columns):
    return edit(
        edit_id, "update", entity, row_id, field_name=field, new_value=value, **columns
    )


def insert(edit_id, entity, row_id, **fields):
    values = {INSERT_SCHEMAS[entity].column: _VALID_INSERTS[entity] | fields}
    return edit(edit_id, "insert", entity, row_id, **values)


def _normalize_value(value):
    if isinstance(value, Decimal):
        return str(value)
    return float(f"{value:.12g}") if isinstance(value, float) else value


def to_multiset(records) -> Counter:
    """Return rows as a multiset. Decimals become strings so that their scale is compared too."""
    return Counter(tuple(map(_normalize_value, record)) for record in records)


def rows(df, *columns) -> Counter:
    """Collect a DataFrame as a multiset of rows, selecting only `columns` if given."""
    return to_multiset((df.select(*columns) if columns else df).collect())


def collect_as_dict(df, key, value) -> dict:
    """Collect the `key` and `value` columns into a dict, asserting that keys are unique."""
    pairs = list(rows(df, key, value).elements())
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def stored(spark, path, table, *columns) -> Counter:
    """Reopen the dataset and return a table's committed rows as a multiset."""
    return rows(Dataset.open(spark, path)[table], *columns)


def sql(export_dir, statement: str):
    """Run DuckDB SQL over the tables of an export."""
    connection = duckdb.connect()
    for name in EXPORT_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{export_dir}/{name}.parquet'")
    return connection.execute(statement)


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session config values."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_slice_threshold(spark, max_group_rows: int):
    """Set the threshold for slicing skewed groups and stop AQE from coalescing the tiny slices."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    return settings(spark, {MAX_GROUP_ROWS_KEY: max_group_rows, **no_coalesce_conf})
