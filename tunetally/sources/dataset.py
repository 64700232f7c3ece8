"""A versioned set of Parquet tables with atomic multi-table commits.

Spark cannot overwrite a directory it is reading, or overwrite several atomically. Jobs therefore
only write new directories, then publish a small manifest listing the directories of each table:

    <root>/<table>/batch=<id>/[month=<first day>/]part-*.parquet
    <root>/_versions/00000007.json

Data that no job has written yet is read from the underlying export, so settling a month writes
only that month. Published files are never modified or deleted, so a DataFrame remains a snapshot
of the version it was read from.
"""

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from datetime import date
from functools import cache, cached_property, partial, reduce
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tunetally.functions.dates import matches_any_month
from tunetally.schemas import TABLES
from tunetally.sources import exports, files, scratch
from tunetally.sources.pending import PENDING_MERGES

log = logging.getLogger(__name__)

# Months are identified by their first day. None matches rows whose month could not be parsed.
Months = Sequence[date | None]

_VERSIONS_DIR = "_versions"
# Spark's directory name for a null partition value, such as an unparseable month.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentModificationError(RuntimeError):
    """Another job committed first. Nothing was changed; reopen the dataset and retry."""


@dataclass(frozen=True)
class Append:
    """Append rows to a table."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Replace:
    """Overwrite a table, or only its partitions for the given `months`, with `rows`."""

    table: str
    rows: DataFrame
    months: Months | None = None


Change = Append | Replace


@dataclass(frozen=True)
class _Contents:
    """A table's manifest entry: its written directories and the export months still in use."""

    folders: Sequence[str] = ()
    uses_export: bool = True
    replaced: Sequence[str] = ()

    def after(self, change: Change, new_folders: Sequence[str]) -> "_Contents":
        if isinstance(change, Append):
            return _Contents(
                [*self.folders, *new_folders], self.uses_export, self.replaced
            )
        if change.months is None:
            return _Contents(new_folders, uses_export=False)
        overwritten = _partition_names(change.months)
        retained = [
            folder
            for folder in self.folders
            if _partition_name(folder) not in overwritten
        ]
        return _Contents(
            [*retained, *new_folders],
            self.uses_export,
            sorted({*self.replaced, *overwritten}),
        )


class Dataset:
    """A snapshot of the back-office tables, with methods to commit the next version.

    `marks` holds progress markers, such as the completed steps of a settlement. They are committed
    atomically with the tables, so a job can resume without repeating work.
    """

    def __init__(self, spark: SparkSession, export: str, root: str | None = None):
        self.spark = spark
        self.export = export
        self.version = 0
        self.marks: dict[str, Any] = {}
        self._tables: dict[str, _Contents] = {}
        self._root = root
        # Cache each table's DataFrame to avoid repeating the file listing.
        self.exported = cache(partial(exports.read_table, spark, export))

    @classmethod
    def create(cls, spark: SparkSession, root: str, export: str) -> "Dataset":
        """Create a persistent dataset in `root`, backed by an export. No data is copied."""
        if _latest_version_file(spark, root):
            raise FileExistsError(f"{root} already holds a dataset")
        dataset = cls(spark, str(export), str(root))
        dataset.publish()
        return dataset

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Dataset":
        """Open the latest version of the dataset at `path`.

        `path` may also point directly to an export. Exports are read-only, so changes then go to a
        new temporary dataset in the session's checkpoint directory.
        """
        version_file = _latest_version_file(spark, path)
        if version_file is None:
            return cls(spark, export=str(path))
        manifest = json.loads(files.read_text(spark, version_file))
        dataset = cls(spark, manifest["export"], str(path))
        dataset.version, dataset.marks = manifest["version"], manifest["marks"]
        dataset._tables = {
            name: _Contents(**entry) for name, entry in manifest["tables"].items()
        }
        return dataset

    @cached_property
    def root(self) -> str:
        """The directory this dataset writes to."""
        return self._root or scratch.new_scratch_path(self.spark, "trial")

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def read(self, name: str, months: Months | None = None) -> DataFrame:
        """Read a table with its declared schema, optionally filtered to the given months."""
        dfs = [self._exported_rows(name, months), self._written_rows(name, months)]
        dfs = [source_df for source_df in dfs if source_df is not None]
        if dfs:
            df = reduce(DataFrame.unionByName, dfs)
            pending_table, merge_fn = PENDING_MERGES.get(name, (None, None))
            return (
                merge_fn(df, self[pending_table])
                if pending_table in self._tables
                else df
            )
        empty_df = self.spark.range(0).withColumns(
            dict.fromkeys(TABLES[name].columns, lit(None))
        )
        return _cast_to_schema(empty_df, name)

    def folders(self, name: str) -> list[str]:
        """Return the table's job-written directories that this version references."""
        return [
            f"{self.root}/{name}/{folder}" for folder in self._contents(name).folders
        ]

    def reads_export(self, name: str) -> bool:
        """Return whether the table still reads from the export, i.e. was never fully overwritten."""
        return self._contents(name).uses_export

    def unused_folders(self, name: str) -> list[str]:
        """Return the table's batch directories that this version does not reference.

        They are safe to delete once no job is writing and no reader is on an older version.
        """
        referenced = {
            folder.partition("/")[0] for folder in self._contents(name).folders
        }
        batches = files.list_names(self.spark, f"{self.root}/{name}")
        return [
            f"{self.root}/{name}/{batch}"
            for batch in batches
            if batch not in referenced
        ]

    def written_months(self, name: str) -> list[date | None]:
        """Return the month partitions that jobs have written for a table."""
        return _parse_partition_months(
            {_partition_name(folder) for folder in self._contents(name).folders}
        )

    def commit(self, *changes: Change, marks: Mapping[str, Any] | None = None) -> None:
        """Write the changes and publish them with the progress markers as one new version."""
        self.stage(*changes)
        self.publish(marks)

    def stage(self, *changes: Change) -> None:
        """Write the changes concurrently. They are visible only to this instance until `publish`."""
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(_write_batch),
                    change,
                    self.root,
                )
                for change in changes
            ]
            written_folders = [future.result() for future in futures]
        for change, folders in zip(changes, written_folders):
            self._tables[change.table] = self._contents(change.table).after(
                change, folders
            )
            if isinstance(change, Replace) and change.table in PENDING_MERGES:
                self._tables.pop(PENDING_MERGES[change.table][0], None)

    def compact(self, name: str) -> None:
        """Rewrite a table fragmented by many appends as a single batch of well-sized files."""
        partition_cols = [TABLES[name].partition] if TABLES[name].partition else []
        self.commit(Replace(name, self[name].hint("rebalance", *partition_cols)))

    def reset(self) -> None:
        """Revert to the original export. This is visible only to this instance until `publish`."""
        self._tables, self.marks = {}, {}

    def publish(self, marks: Mapping[str, Any] | None = None) -> None:
        """Publish all staged changes as the dataset's next version."""
        manifest = {
            "version": self.version + 1,
            "export": files.qualify_path(self.spark, self.export),
            "marks": {**self.marks, **(marks or {})},
            "tables": {
                name: asdict(contents) for name, contents in self._tables.items()
            },
        }
        filename = f"{manifest['version']:08d}.json"
        try:
            files.create_text_atomically(
                self.spark,
                f"{self.root}/{_VERSIONS_DIR}",
                filename,
                json.dumps(manifest),
            )
        except FileExistsError as exc:
            raise ConcurrentModificationError(
                f"{self.root} has moved past version {self.version}"
            ) from exc
        self.version, self.marks = manifest["version"], manifest["marks"]
        log.info("published version %d of %s", self.version, self.root)

    def _contents(self, name: str) -> _Contents:
        return self._tables.get(name, _Contents())

    def _exported_rows(self, name: str, months: Months | None) -> DataFrame | None:
        source_table = exports.get_source_table(name)
        contents = self._contents(name)
        replaced_months = set(_parse_partition_months(contents.replaced))
        months_to_read = None if months is None else set(months) - replaced_months
        if source_table is None or not contents.uses_export or months_to_read == set():
            return None
        df = self.exported(source_table)
        if months_to_read:
            df = df.filter(matches_any_month(col("month_year"), months_to_read))
        elif replaced_months:
            df = df.filter(~matches_any_month(col("month_year"), replaced_months))
        return exports.conform(df, name)

    def _written_rows(self, name: str, months: Months | None) -> DataFrame | None:
        table, folders = TABLES[name], self.folders(name)
        if months is not None:
            partitions = _partition_names(months)
            folders = [
                folder for folder in folders if _partition_name(folder) in partitions
            ]
        if not folders:
            return None
        reader = self.spark.read.schema(table.ddl).option(
            "basePath", f"{self.root}/{name}"
        )
        return reader.parquet(*folders).select(*table.columns)


def _write_batch(change: Change, root: str) -> list[str]:
    """Write a change to a new batch directory and return the relative paths of its data directories."""
    table = TABLES[change.table]
    spark = change.rows.sparkSession
    batch = f"batch=b{uuid4().hex}"
    batch_path = f"{root}/{change.table}/{batch}"
    df = _cast_to_schema(change.rows, change.table)
    df.write.parquet(batch_path, partitionBy=table.partition)
    if table.partition is None:
        return [batch]
    names = files.list_names(spark, batch_path)
    return [
        f"{batch}/{name}" for name in names if name.startswith(f"{table.partition}=")
    ]


def _cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    columns = TABLES[name].columns.items()
    return df.selectExpr(
        *(f"CAST(`{column}` AS {dtype}) `{column}`" for column, dtype in columns)
    )


def _latest_version_file(spark: SparkSession, root: str) -> str | None:
    return files.last_glob_match(spark, f"{root}/{_VERSIONS_DIR}/*.json")


def _partition_name(folder: str) -> str:
    return folder.rpartition("=")[2]


def _partition_names(months: Months) -> set[str]:
    return {_NULL_PARTITION if month is None else str(month) for month in months}


def _parse_partition_months(partition_names: Iterable[str]) -> list[date | None]:
    names = sorted(partition_names)
    return [
        None if name == _NULL_PARTITION else date.fromisoformat(name) for name in names
    ]
