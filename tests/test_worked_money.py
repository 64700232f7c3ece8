"""Tests for financial statements and reports against hand-calculated rows."""

from datetime import date

import pytest

from tests.examples import CLEAN_TABLES
from tests.support import (
    JUNE,
    at,
    to_multiset,
    episode,
    host,
    label,
    play,
    rows,
    song,
    stored,
    update,
)
from tunetally.plans import billing, plays, reports, settlement, statements

DEC = date(2023, 12, 1)
JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)

LEDGER_TABLES = dict(
    earners=[label("l1"), host("h1"), ("other",)],
    ledgers=[
        ("platform", "revenue", "Dec 2023", 100),
        ("platform", "revenue", "Jan 2024", 200),
        ("elsewhere", "revenue", "Feb 2024", -50),
        ("l1", "earner", "Jan 2024", 10),
        ("l1", "earner", " january 2024", "0.50"),
        ("h1", "earner", "Dec 2023", 3),
        ("h1", "earner", "2024-01", 4),
        ("other", "earner", "Jan 2024", 7),
        ("l1", "artist", "Feb 2024", 9),
        ("Basic", "balance", "Jan 2024", 1000),
    ],
)
ACCOUNT_TABLES = dict(
    subscribers=[
        ("u1", "A", "A", True, 10, "a@example.test", date(2024, 1, 31), "Basic"),
        ("u2", "B", "B", True, 10, "a@example.test", JAN, "Basic"),
        ("u3", "C", "C", False, 99, "c@example.test", JAN, "Basic"),
        ("u4", "D", "D", True, 5, "d@example.test", FEB, "basic"),
        ("u5", "E", "E", False, 7, "e@example.test", FEB, None),
    ],
    ledgers=[
        ("Basic", "balance", "Jan 2024", 3),
        ("Basic", "balance", "?", 4),
        ("Plus", "balance", "Jan 2024", 1),
    ],
)
PODCAST_TABLES = dict(
    earners=[host("h1", 10, 2), host("h2", 1, None), label("l1")],
    podcasts=[dict(podcast_id="p1", host_ids=["h1", "h2", "h1", "l1", None]), ("p2",)],
    episodes=[
        episode("e1", "p1", listens=40, ad_count=3, released_on=date(2024, 6, 30)),
        episode("e2", "p1", listens=16),
        episode("e3", "gone", released_on=JUNE),
    ],
    ledgers=[
        ("h1", "earner", " JUNE 2024", 100),
        ("platform", "revenue", "Jun 2024", 5),
    ],
)
MUSIC_TABLES = dict(
    earners=[label("l1", label_name="One"), label("l2", label_name="Two")],
    artists=[("a10", "l1"), ("a2", "l1"), ("a3", "gone")],
    songs=[
        song("s1", 5, "0.03"),
        song("s2", -10, royalty_paid=False),
        song("s3", 20),
        song("s4", 1),
    ],
    song_credits=[
        ("s1", "a2"),
        ("s1", "a10"),
        ("s1", "a2", "a9"),
        ("s2", "a2"),
        ("s3", "a3"),
        ("s3", "a9"),
    ],
    ledgers=[
        ("l1", "earner", "Jan 2024", 1),
        ("l1", "earner", "Dec 2023", 2),
        ("l1", "earner", "?", 4),
        ("l1", "artist", "Jan 2024", 8),
    ],
)
ROYALTY_RATE_TABLES = dict(
    songs=[song("s1", rate="0.01"), song("s2", rate=2)],
    catalog_edits=[
        update(edit_id, "songs", "s1", "royalty_rate", rate, edited_at=at(minute))
        for edit_id, rate, minute in [
            (3, "1", 0),
            (2, "5", 0),
            (1, "10", 60),
            (4, " 7", 61),
        ]
    ],
    # Plays before any rate change, at the same timestamp as two changes (plus a duplicate),
    # later that day, the next day and in July.
    play_events=[
        play(event_id, "s1", played_at=at(minute))
        for event_id, minute in [
            (1, -1),
            (2, 0),
            (2, 0),
            (3, 62),
            (4, 2000),
            (5, 40_000),
        ]
    ]
    + [play(6, "s2"), play(7, "s2", played_at=None), play(8, "s9")],
)
EXPECTED_REVENUE = [
    ("month", 2023, DEC, "100.00"),
    ("month", 2024, JAN, "200.00"),
    ("month", 2024, FEB, "-50.00"),
    ("year", 2023, None, "100.00"),
    ("year", 2024, None, "150.00"),
    ("total", None, None, "250.00"),
]

TEST_CASES = {
    reports.revenue_summary: (LEDGER_TABLES, EXPECTED_REVENUE),
    reports.label_payments_monthly: (LEDGER_TABLES, [("l1", JAN, "10.50")]),
    reports.label_payments_annual: (LEDGER_TABLES, [("l1", 2024, "10.50")]),
    reports.host_payments_monthly: (
        LEDGER_TABLES,
        [("h1", DEC, "3.00"), ("h1", None, "4.00")],
    ),
    reports.host_payments_annual: (
        LEDGER_TABLES,
        [("h1", 2023, "3.00"), ("h1", None, "4.00")],
    ),
    reports.artist_payments_monthly: (LEDGER_TABLES, [("l1", FEB, "9.00")]),
    reports.artist_payments_annual: (LEDGER_TABLES, [("l1", 2024, "9.00")]),
    reports.financial_summary: (
        LEDGER_TABLES,
        [
            *(("service", None, *row) for row in EXPECTED_REVENUE),
            ("label", "l1", "month", 2024, JAN, "10.50"),
            ("label", "l1", "year", 2024, None, "10.50"),
            ("label", "l1", "total", None, None, "10.50"),
            ("host", "h1", "month", 2023, DEC, "3.00"),
            ("host", "h1", "month", None, None, "4.00"),
            ("host", "h1", "year", 2023, None, "3.00"),
            ("host", "h1", "year", None, None, "4.00"),
            ("host", "h1", "total", None, None, "7.00"),
            ("artist", "l1", "month", 2024, FEB, "9.00"),
            ("artist", "l1", "year", 2024, None, "9.00"),
            ("artist", "l1", "total", None, None, "9.00"),
        ],
    ),
    reports.monthly_income_statement: (
        LEDGER_TABLES,
        [
            (DEC, "103.00", "3.00", "0.00", "0.00", "100.00", "100.00"),
            (JAN, "217.50", "0.00", "10.50", "7.00", "200.00", "200.00"),
            (FEB, "-50.00", "0.00", "0.00", "0.00", "-50.00", "150.00"),
        ],
    ),
    billing.service_dues: (
        ACCOUNT_TABLES,
        [("Basic", "7.00", "20.00"), ("Plus", "1.00", None)],
    ),
    billing.service_statement: (
        ACCOUNT_TABLES,
        [
            *[("Basic", "7.00", "a@example.test", 6, 2024, "10.00")] * 2,
            ("Plus", "1.00", None, None, None, None),
        ],
    ),
    billing.subscriber_cohorts: (
        ACCOUNT_TABLES,
        [
            ("Basic", JAN, 3, 2, "20.00", 2 / 3),
            ("basic", FEB, 1, 1, "5.00", 1.0),
            (None, FEB, 1, 0, "0.00", 0.0),
        ],
    ),
    statements.episode_payouts: (
        PODCAST_TABLES,
        [
            ("e1", "h1", JUNE, "16.00"),
            ("e2", "h1", JUNE, "10.00"),
            ("e1", "h2", JUNE, "1.00"),
            ("e2", "h2", JUNE, "1.00"),
        ],
    ),
    statements.podcast_scorecard: (
        PODCAST_TABLES,
        [
            ("p1", 2, 56, 3, 2, "28.00", 0.5),
            ("p2", 0, 0, 0, 0, "0.00", None),
        ],
    ),
    settlement.pay_chosen_episodes: (
        PODCAST_TABLES,
        [
            ("h1", 1, "16.00", "116.00"),
            ("h2", 1, "1.00", "1.00"),
        ],
    ),
    statements.song_royalty_lines: (
        MUSIC_TABLES,
        [
            ("l1", "a2", "s1", JUNE, "0.15"),
            ("l1", "a10", "s1", JUNE, "0.15"),
            ("l1", "a2", "s2", JUNE, "-1.00"),
            ("gone", "a3", "s3", JUNE, "2.00"),
        ],
    ),
    statements.unpayable_royalties: (
        MUSIC_TABLES,
        [
            ("s3", "a3", "gone", "unknown_label", "2.00"),
            ("s3", "a9", None, "unknown_artist", "2.00"),
            ("s4", None, None, "no_main_credit", "0.10"),
        ],
    ),
    statements.label_statement: (
        MUSIC_TABLES,
        [
            ("l1", "One", 2, 2, "-0.70", "-1.00", "1.00", "7.00"),
            ("l2", "Two", 0, 0, "0.00", "0.00", "0.00", "0.00"),
        ],
    ),
    # 70% of 0.15 rounds up to 0.11; the two remainder cents are allocated to a10 and a2.
    statements.artist_royalty_statement: (
        MUSIC_TABLES,
        [
            ("a10", "s1", True, 3, "0.11", "0.04"),
            ("a2", "s1", True, 3, "0.11", "0.04"),
            ("a9", "s1", False, 3, "0.11", "0.03"),
            ("a2", "s2", True, 1, "0.00", "0.00"),
            ("a3", "s3", True, 2, "1.40", "0.70"),
            ("a9", "s3", True, 2, "1.40", "0.70"),
        ],
    ),
    plays.reprice_plays: (
        ROYALTY_RATE_TABLES,
        [
            ("s1", JUNE, 4, "21.01"),
            ("s1", date(2024, 7, 1), 1, "10.00"),
            ("s2", JUNE, 1, "2.00"),
        ],
    ),
    settlement.preview_settlement: (
        CLEAN_TABLES,
        [
            ("subscriptions", "revenue", "platform", "20.00"),
            ("hosts", "earner", "h1", "10000.00"),
            ("hosts", "revenue", "platform", "-10000.00"),
            ("labels", "earner", "l1", "150.00"),
            ("labels", "earner", "l2", "30.00"),
            ("labels", "revenue", "platform", "-180.00"),
            ("artists", "artist", "a1", "70.00"),
            ("artists", "artist", "a2", "56.00"),
        ],
    ),
    settlement.settle_month_restart: (
        CLEAN_TABLES,
        [
            ("earner", "2089.80", "10180.00", "12269.80"),
            ("artist", "4596.20", "126.00", "4722.20"),
            ("revenue", "129666.00", "-10160.00", "119506.00"),
        ],
    ),
}


@pytest.mark.parametrize("job", TEST_CASES, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, export, job):
    tables, expected = TEST_CASES[job]
    assert rows(job(spark, export(**tables))) == to_multiset(expected)


def test_pay_chosen_episodes_deduplicates_ids_and_posts_only_to_earner_book(
    spark, dataset
):
    path = dataset(**PODCAST_TABLES)
    ids_df = spark.createDataFrame([("e1",), ("e2",), ("e2",)], "id string")
    payments_df = settlement.pay_chosen_episodes(spark, path, episode_ids=ids_df)
    assert rows(payments_df) == to_multiset(
        [("h1", 2, "26.00", "126.00"), ("h2", 2, "2.00", "2.00")]
    )
    settlement.pay_chosen_episodes(spark, path, episode_ids="e2")
    assert stored(spark, path, "ledgers", "party_id", "amount") == to_multiset(
        [("h1", "136.00"), ("h2", "3.00"), ("platform", "5.00")]
    )
    payouts_df = statements.episode_payouts(spark, path, episode_ids=["e2", "e3"])
    assert rows(payouts_df, "episode_id") == {("e2",): 2}


def test_fees_are_attributed_by_listening_time_with_remainder_as_idle(spark, export):
    events = [
        *[play(1, "s1", "u1", played_s=30)] * 2,
        play(2, "e1", "u1", media_type="episode", played_s=60),
        play(3, "e2", "u1", media_type="episode", played_s=30),
        play(4, "s1", "u4", played_s=1),
        play(5, "s1", "u3", played_s=9),
        play(6, "s1", "u2", played_s=0),
        play(7, "e1", "u2", played_s=9),
        play(8, "s1", "u2", at(40_000), played_s=9),
    ]
    source = export(
        **ACCOUNT_TABLES,
        songs=[song("s1")],
        episodes=PODCAST_TABLES["episodes"],
        play_events=events,
    )
    assert rows(billing.attribute_subscription_fees(spark, source)) == to_multiset(
        [
            ("song", "s1", 2, 31, 7.5),
            ("podcast", "p1", 1, 90, 7.5),
            ("idle", None, 1, 0, 10.0),
        ]
    )
    no_subscribers_df = billing.attribute_subscription_fees(spark, export())
    assert rows(no_subscribers_df) == {("idle", None, 0, 0, 0): 1}
