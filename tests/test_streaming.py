"""A stream gives one result however its feed is cut, reordered, repeated or interrupted."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.examples import EDGE_CASE_TABLES, CLEAN_TABLES
from tests.support import (
    at,
    to_multiset,
    collect_as_dict,
    play,
    rows,
    sql,
    stored,
    update,
    write_table,
)
from tunetally import Dataset
from tunetally.operators import listening
from tunetally.plans.plays import close_play_month
from tunetally.sources.dataset import Append, Replace
from tunetally.streaming import jobs, jobs_sql


@pytest.mark.parametrize(
    "job, feed, quarantined",
    [
        (jobs.stream_song_counters, "play_events", {}),
        (
            jobs.stream_play_log_upsert,
            "play_events",
            {("play_log",): 7, ("play_events",): 2},
        ),
        (jobs.stream_label_accruals, "play_events", {}),
        (jobs.stream_listening_sessions, "play_events", {}),
        (jobs.stream_artist_updates, "catalog_edits", {("catalog_edits",): 1}),
    ],
)
def test_a_shuffled_and_repeated_feed_over_two_runs(
    spark, dataset, export, tmp_path, job, feed, quarantined
):
    path = dataset(**EDGE_CASE_TABLES)
    inbox = tmp_path / "inbox"
    arrivals = random.Random(1).sample(
        EDGE_CASE_TABLES[feed], len(EDGE_CASE_TABLES[feed])
    )
    third = len(arrivals) // 3
    for number, delivery in enumerate([arrivals[: 2 * third], arrivals[third:]]):
        write_table(inbox / f"{number}.parquet", feed, delivery)
        result = job(spark, path, inbox=str(inbox))
    statement = getattr(jobs_sql, job.__name__.upper())
    assert rows(result) == to_multiset(
        sql(export(**EDGE_CASE_TABLES), statement).fetchall()
    )
    assert stored(spark, path, "quarantine", "source_table") == quarantined


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_a_crash_in_the_second_batch_loses_and_doubles_nothing(
    spark, dataset, monkeypatch, published
):
    def counter():
        return collect_as_dict(
            Dataset.open(spark, path)["songs"], "song_id", "current_plays"
        )["s1"]

    path = dataset(
        **CLEAN_TABLES,
        play_events=[play(number, "s1") for number in (1, 2, 3, 64, 1, -1)],
    )
    commit, batches = Dataset.commit, []

    def crashing(data, *changes, marks):
        batches.append(changes)
        if len(batches) != 2 or published:
            commit(data, *changes, marks=marks)
        if len(batches) == 2:
            raise OSError("made-up crash")

    monkeypatch.setattr(Dataset, "commit", crashing)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        jobs.stream_song_counters(spark, path)
    assert counter() == (504 if published else 502)
    jobs.stream_song_counters(spark, path)
    assert counter() == 505

    version = Dataset.open(spark, path).version
    jobs.stream_song_counters(spark, path)
    assert Dataset.open(spark, path).version == version


@pytest.mark.parametrize("n_files", [1, 2, 6])
def test_a_later_file_of_an_exported_feed_counts_exactly_once(
    spark, export, tmp_path, n_files
):
    def run(job):
        feed = "catalog_edits" if job is jobs.stream_artist_updates else "play_events"
        source = tmp_path / job.__name__
        for name in EDGE_CASE_TABLES.keys() - {feed}:
            write_table(source / f"{name}.parquet", name, EDGE_CASE_TABLES[name])
        for number in range(n_files):
            part = EDGE_CASE_TABLES[feed][number :: n_files + 1]
            write_table(source / f"{feed}.parquet" / f"{number}.parquet", feed, part)
        path = Dataset.create(spark, f"{source}-dataset", source).root
        job(spark, path)
        later = (
            EDGE_CASE_TABLES[feed][n_files :: n_files + 1] + EDGE_CASE_TABLES[feed][:1]
        )
        write_table(source / f"{feed}.parquet" / "later.parquet", feed, later)
        return rows(job(spark, path))

    streams = [job for name, job in vars(jobs).items() if "stream_" in name]
    whole = export(**EDGE_CASE_TABLES)
    with ThreadPoolExecutor() as pool:
        for job, result in zip(streams, pool.map(run, streams)):
            assert result == to_multiset(
                sql(whole, getattr(jobs_sql, job.__name__.upper())).fetchall()
            )


@pytest.mark.parametrize("subfolder", ["", "day=1"])
def test_a_feed_of_many_files_is_read_where_it_lies(
    spark, dataset, tmp_path, subfolder
):
    path = dataset(**CLEAN_TABLES)
    inbox = tmp_path / "inbox"
    for number in range(12):
        part = inbox / subfolder / f"part-{number}.parquet"
        write_table(part, "play_events", [play(number, "s1"), play(99, "s1")])
    counters = jobs.stream_song_counters(spark, path, inbox=str(inbox))
    assert collect_as_dict(counters, "song_id", "current_plays")["s1"] == 513
    assert not list(Path(path, "streams").rglob("*.parquet"))
    assert len(Dataset.open(spark, path).folders("seen_ids")) == 3


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.stream_song_counters, "songs"),
        (jobs.stream_artist_updates, "artists"),
        (jobs.stream_play_log_upsert, "play_log"),
        (jobs.stream_label_accruals, "label_accruals"),
    ],
)
def test_batches_only_append_and_a_run_rewrites_once(
    spark, dataset, monkeypatch, job, table
):
    stage, versions = Dataset.stage, []

    def recording(data, *changes):
        versions.append({(type(change), change.table) for change in changes})
        stage(data, *changes)

    monkeypatch.setattr(Dataset, "stage", recording)
    edits = [
        update(number, "artists", "a1", "monthly_listeners", "5") for number in range(6)
    ]
    plays = [play(number, "s1") for number in range(6)]
    job(spark, dataset(**CLEAN_TABLES, play_events=plays, catalog_edits=edits))
    batches = [changes for changes in versions if (Append, "seen_ids") in changes]
    assert len(batches) == 3 and {
        kind for changes in batches for kind, _ in changes
    } == {Append}
    assert (Replace, table) in versions[-1]


def test_a_late_play_reopens_only_its_own_users_sessions(
    spark, dataset, tmp_path, monkeypatch
):
    path = dataset()
    inbox = tmp_path / "inbox"
    april = datetime(2024, 4, 2)
    first = [
        play(1, "s1", "u1", april),
        play(2, "s1", "u2", april),
        play(3, "s1", "u1"),
    ]
    write_table(inbox / "0.parquet", "play_events", first)
    jobs.stream_listening_sessions(spark, path, str(inbox))
    june_folder = Dataset.open(spark, path).folders("listening_sessions")[-1]

    merge, merged = listening.merge_sessions, []
    monkeypatch.setattr(
        listening, "merge_sessions", lambda new: merged.append(new) or merge(new)
    )
    write_table(inbox / "1.parquet", "play_events", [play(4, "s1", "u1", april)])
    sessions = jobs.stream_listening_sessions(spark, path, str(inbox))
    assert rows(sessions, "user_id", "plays") == to_multiset(
        [("u1", 2), ("u2", 1), ("u1", 1)]
    )
    assert rows(merged[0], "user_id", "started_at") == to_multiset([("u1", april)] * 2)
    assert june_folder in Dataset.open(spark, path).folders("listening_sessions")


def test_a_copy_that_arrives_after_the_month_was_closed_is_not_counted(
    spark, dataset, tmp_path
):
    path = dataset(**CLEAN_TABLES, play_events=[play(1, "s1")])
    inbox = tmp_path / "inbox"
    jobs.stream_song_counters(spark, path)
    assert (
        collect_as_dict(close_play_month(spark, path), "song_id", "plays")["s1"] == 501
    )
    write_table(inbox / "later.parquet", "play_events", [play(1, "s1"), play(2, "s2")])
    counters = jobs.stream_song_counters(spark, path, inbox=str(inbox))
    assert collect_as_dict(counters, "song_id", "current_plays") == {
        "s1": 0,
        "s2": 1,
        "s3": 0,
        "s4": 0,
    }


def test_a_late_play_joins_two_sessions_across_months(spark, dataset, tmp_path):
    path, inbox = dataset(), tmp_path / "inbox"
    april = datetime(2024, 4, 2)
    may = datetime(2024, 5, 31, 23, 40)
    june = datetime(2024, 6, 1, 0, 40)
    first = [
        play(number, "s1", played_at=moment)
        for number, moment in enumerate([april, may, june])
    ]
    write_table(inbox / "0.parquet", "play_events", first)
    assert jobs.stream_listening_sessions(spark, path, str(inbox)).count() == 3
    april_folder = Dataset.open(spark, path).folders("listening_sessions")[0]

    late = play(
        9, "s1", played_at=datetime(2024, 6, 1, 0, 10), played_s=7, logged_at=at(9000)
    )
    write_table(inbox / "1.parquet", "play_events", [late])
    assert rows(jobs.stream_listening_sessions(spark, path, str(inbox))) == to_multiset(
        [("u1", april, april, 1, 0), ("u1", may, june, 3, 7)]
    )
    data = Dataset.open(spark, path)
    assert data.written_months("listening_sessions") == [
        date(2024, 4, 1),
        date(2024, 6, 1),
    ]
    assert april_folder in data.folders("listening_sessions")


def test_spans_that_a_crash_left_waiting_become_sessions_in_the_next_run(
    spark, dataset, monkeypatch
):
    def crashing(spans):
        raise OSError("made-up crash")

    path = dataset(play_events=[play(1, "s1"), play(2, "s1", played_at=at(30))])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(listening, "merge_sessions", crashing)
        jobs.stream_listening_sessions(spark, path)
    assert not stored(spark, path, "listening_sessions")
    expected = to_multiset([("u1", at(0), at(30), 2, 0)])
    assert rows(jobs.stream_listening_sessions(spark, path)) == expected
    assert rows(jobs.stream_listening_sessions(spark, path)) == expected
