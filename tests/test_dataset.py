"""Tests that dataset commits are atomic and never modify existing files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from tests.examples import EDGE_CASE_TABLES, CLEAN_TABLES
from tests.support import JUNE, to_multiset, rows, stored
from tunetally import Dataset
from tunetally.schemas import TABLES
from tunetally.sources import scratch
from tunetally.sources.dataset import Append, ConcurrentModificationError, Replace


def test_tables_are_read_with_declared_schema(spark, export):
    data = Dataset.open(spark, export(**EDGE_CASE_TABLES))
    for name, table in TABLES.items():
        expected_dtypes = [
            (column, dtype.replace(" ", "")) for column, dtype in table.columns.items()
        ]
        assert data[name].dtypes == expected_dtypes, name


def test_array_columns_are_exploded_into_link_tables(spark, export):
    data = Dataset.open(spark, export(**EDGE_CASE_TABLES))
    assert rows(
        data["song_genres"].filter("song_id = 's1'"), "position", "genre"
    ) == to_multiset(enumerate(["Rock", "rock", None, " rock"]))
    hosts = rows(data["podcast_hosts"].filter("podcast_id = 'p1'"), "host_id")
    assert hosts == to_multiset(zip(["h1", "h2", "l1", "gone", "x2"]))


def test_replace_overwrites_only_target_month_partitions(spark, dataset):
    path = dataset(**EDGE_CASE_TABLES)
    data = Dataset.open(spark, path)
    other_month_rows = rows(data["ledgers"].filter(~col("month").eqNullSafe(JUNE)))
    replacement_df = data.read("ledgers", [JUNE]).filter("party_id = 'other'")
    data.commit(Replace("ledgers", replacement_df, [JUNE]))
    assert data.written_months("ledgers") == [JUNE]
    assert stored(spark, path, "ledgers") == other_month_rows + rows(replacement_df)

    (june_dir,) = data.folders("ledgers")
    assert data.unused_folders("ledgers") == []
    data.commit(Replace("ledgers", replacement_df.limit(0), [JUNE, None]))
    assert str(Path(june_dir).parent) in data.unused_folders("ledgers")
    assert stored(spark, path, "ledgers") == to_multiset(
        row for row in other_month_rows.elements() if row[-1]
    )


def test_append_and_compact_preserve_exported_and_written_rows(spark, dataset):
    data = Dataset.open(spark, dataset(**CLEAN_TABLES))
    initial_snapshot = data["albums"]
    data.commit(Append("albums", data["albums"]))
    data.commit(Append("albums", data["albums"]))
    assert stored(spark, data.root, "albums", "album_id") == {("al1",): 4, ("al2",): 4}
    assert initial_snapshot.count() == 2

    data.compact("albums")
    assert len(data.folders("albums")) == 1
    assert stored(spark, data.root, "albums", "album_id") == {("al1",): 4, ("al2",): 4}


def test_failed_commit_publishes_no_changes(spark, dataset):
    data = Dataset.open(spark, dataset(**CLEAN_TABLES))
    failing_df = data["songs"].withColumn("title", raise_error("made-up failure"))
    with pytest.raises(Exception, match="made-up failure"):
        data.commit(
            Replace("albums", data["albums"].limit(0)),
            Replace("songs", failing_df),
            marks={"m": 1},
        )
    for reader in (data, Dataset.open(spark, data.root)):
        assert (reader.version, reader.marks, reader["albums"].count()) == (1, {}, 2)


def test_staged_changes_are_hidden_until_published(spark, dataset):
    data = Dataset.open(spark, dataset(**CLEAN_TABLES))
    data.stage(Replace("albums", data["albums"].limit(0)))
    assert (
        data["albums"].count(),
        Dataset.open(spark, data.root)["albums"].count(),
    ) == (0, 2)
    data.publish()
    assert not stored(spark, data.root, "albums")


def test_second_concurrent_writer_is_rejected(spark, dataset):
    path = dataset(**CLEAN_TABLES)
    first_writer = Dataset.open(spark, path)
    second_writer = Dataset.open(spark, path)
    first_writer.publish({"winner": "first"})
    with pytest.raises(ConcurrentModificationError):
        second_writer.publish({"winner": "second"})
    assert Dataset.open(spark, path).marks == {"winner": "first"}
    with pytest.raises(FileExistsError):
        Dataset.create(spark, path, first_writer.export)


def test_changes_to_raw_export_are_written_to_checkpoint_dir(spark, export):
    source = export(**CLEAN_TABLES)
    original_files = {file: file.read_bytes() for file in Path(source).rglob("*")}
    data = Dataset.open(spark, source)
    data.commit(Replace("albums", data["albums"].limit(0)))
    assert data.root.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert {
        file: file.read_bytes() for file in Path(source).rglob("*")
    } == original_files


def test_cluster_requires_checkpoint_dir():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf={})

    assert scratch.get_checkpoint_folder(make_fake_session("local[2]")).startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(make_fake_session("yarn"))
