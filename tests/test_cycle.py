"""Tests for job ordering in the monthly cycle.

Play counting, settlement, month close and rekeying must produce correct amounts in any order,
or raise a clear error.
"""

import pytest

from tests.examples import CLEAN_TABLES
from tests.support import (
    JUNE,
    at,
    to_multiset,
    edit,
    collect_as_dict,
    play,
    rows,
    stored,
    update,
    write_table,
)
from tunetally import Dataset
from tunetally.plans import editing, quality, settlement, statements
from tunetally.plans.cycle import OutOfOrderError
from tunetally.plans.plays import close_play_month
from tunetally.streaming import jobs

# Ten plays of s1 in June, one duplicate, one play in May and one play of an unknown song.
PLAYS = [play(n, "s1") for n in (*range(10), 0)]
PLAYS += [play(20, "s1", "u1", at(-20_000)), play(21, "s9")]
EXPECTED_POSTINGS = [
    ("earner", "h1", "10000.00"),
    ("earner", "l1", "151.00"),
    ("earner", "l2", "30.00"),
    ("artist", "a1", "70.70"),
    ("artist", "a2", "56.00"),
    ("revenue", "platform", "-10161.00"),
]
EXPECTED_PLAY_COUNTS = {"s1": 510, "s2": 1000, "s3": 100, "s4": 200}


def assert_june_settled_once(spark, path):
    data = Dataset.open(spark, path)
    assert rows(
        data.read("ledgers", [JUNE]), "book", "party_id", "amount"
    ) == to_multiset(EXPECTED_POSTINGS)
    assert (
        collect_as_dict(data.read("play_log", [JUNE]), "song_id", "plays")
        == EXPECTED_PLAY_COUNTS
    )
    assert rows(data["songs"], "current_plays") == {(0,): 4}


@pytest.mark.parametrize("streamed_first", [False, True])
def test_month_end_is_idempotent(spark, dataset, streamed_first):
    path = dataset(**CLEAN_TABLES, play_events=PLAYS)
    if streamed_first:
        jobs.stream_song_counters(spark, path)
    expected = to_multiset((*row, None) for row in EXPECTED_POSTINGS)
    expected += to_multiset(
        ("play_log", song_id, None, plays)
        for song_id, plays in EXPECTED_PLAY_COUNTS.items()
    )
    assert rows(settlement.run_month_end(spark, path)) == expected
    version = Dataset.open(spark, path).version
    assert rows(settlement.run_month_end(spark, path)) == expected
    close_play_month(spark, path)
    for job in (
        settlement.settle_month,
        settlement.pay_labels,
        jobs.stream_play_log_upsert,
    ):
        with pytest.raises(OutOfOrderError):
            job(spark, path)
    assert Dataset.open(spark, path).version == version
    jobs.stream_song_counters(spark, path)
    assert_june_settled_once(spark, path)


@pytest.mark.parametrize("step", [1, -1], ids=["pay then close", "close then pay"])
def test_settlement_and_month_close_commute(spark, dataset, step):
    path = dataset(**CLEAN_TABLES, play_events=PLAYS)
    jobs.stream_song_counters(spark, path)
    with pytest.raises(OutOfOrderError, match="would log them again"):
        jobs.stream_play_log_upsert(spark, path)
    for job in [settlement.settle_month, close_play_month][::step]:
        job(spark, path)
        with pytest.raises(OutOfOrderError, match="June 2024 is partly done"):
            settlement.run_month_end(spark, path)
    assert_june_settled_once(spark, path)
    by_service = statements.label_royalties_by_service(spark, path)
    assert collect_as_dict(by_service, "earner_id", "amount") == {
        "l1": "151.00",
        "l2": "30.00",
    }


def test_counters_reject_plays_already_upserted_into_play_log(spark, dataset):
    path = dataset(**CLEAN_TABLES, play_events=PLAYS[:1])
    jobs.stream_play_log_upsert(spark, path)
    for job in (jobs.stream_song_counters, settlement.run_month_end):
        with pytest.raises(OutOfOrderError, match="would log them again"):
            job(spark, path)


def test_royalty_overflow_error_includes_song_id(spark, dataset):
    path = dataset(
        **CLEAN_TABLES,
        catalog_edits=[update(1, "songs", "s3", "current_plays", "9" * 18)],
    )
    editing.update_songs(spark, path)
    with pytest.raises(Exception, match="song s3 cannot be paid"):
        settlement.settle_month(spark, path)
    assert not rows(Dataset.open(spark, path).read("ledgers", [JUNE]))


@pytest.mark.parametrize("rekey", [editing.rekey_cascade, editing.replay_edit_feed])
def test_rekeys_propagate_to_paused_settlement_and_streamed_edits(
    spark, dataset, tmp_path, rekey
):
    edits = [
        edit(1, "rekey", "earners", "h1", "h9"),
        edit(2, "rekey", "artists", "a1", "a9"),
    ]
    path = dataset(**CLEAN_TABLES, catalog_edits=edits)
    input_dir = tmp_path / "inbox"

    def stream_listener_update(edit_id, artist_id, listeners):
        change = update(edit_id, "artists", artist_id, "monthly_listeners", listeners)
        write_table(input_dir / f"{edit_id}.parquet", "catalog_edits", [change])
        return jobs.stream_artist_updates(spark, path, str(input_dir))

    settlement.settle_in_steps(
        Dataset.open(spark, path), JUNE, "june", stop_after="hosts"
    )
    stream_listener_update(20, "a1", "500")
    rekey(spark, path)
    payments = collect_as_dict(
        settlement.settle_month(spark, path, run_id="june"), "party_id", "amount"
    )
    assert payments["h9"] == "10000.00" and "h1" not in payments
    assert (
        collect_as_dict(
            stream_listener_update(10, "a9", "7"), "artist_id", "monthly_listeners"
        )["a9"]
        == 500
    )
    assert not rows(quality.orphan_references(spark, path))


def test_rekey_to_dangling_id_is_rejected(spark, dataset):
    credits = [("s1", "a1"), ("gone", "a1")]
    edits = [edit(1, "rekey", "songs", "s1", "gone")]
    path = dataset(**CLEAN_TABLES | dict(song_credits=credits, catalog_edits=edits))
    assert not rows(editing.rekey_cascade(spark, path))
    assert stored(spark, path, "quarantine", "reason") == {("duplicate",): 1}
