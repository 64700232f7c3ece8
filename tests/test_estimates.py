"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.examples import EDGE_CASE_TABLES
from tests.support import play, sql, write_export
from tunetally.plans import plays, reports
from tunetally.plans.common_sql import MAIN_CREDITS, DISTINCT_PLAYS
from tunetally.plans.reports_sql import PARTY_ENTRIES


@pytest.fixture(scope="module", params=["generated", "odd", "empty", "long tail"])
def source(request, data_dir, tmp_path_factory):
    if request.param == "generated":
        return str(data_dir / "sf0.1")
    tables = EDGE_CASE_TABLES if request.param == "odd" else {}
    if request.param == "long tail":
        # Exceed sketch capacity for songs, listeners and payees, and heavily duplicate one play.
        song_ids = (
            ["hit"] * 40_000
            + ["edge"] * 120
            + ["under"] * 59
            + [f"s{n}" for n in range(79_820)]
        )
        events = [
            play(play_id, song_id, f"u{play_id}" if play_id else "")
            for play_id, song_id in enumerate(song_ids)
        ]
        tables = dict(
            play_events=events + [play(-1, "copied")] * 60_000,
            song_credits=[
                ("hit", "a1"),
                ("edge", "a1"),
                ("edge", "a2"),
                ("copied", "a3"),
            ],
            ledgers=[
                (f"a{n}", "artist", "May 2024", n * n % 70_001) for n in range(70_000)
            ],
        )
    return write_export(tmp_path_factory.mktemp("estimates"), tables)


def test_approx_monthly_listeners_within_error_bound(spark, source):
    exact = sql(
        source,
        f"""SELECT artist_id, date_trunc('month', played_at)::DATE, count(DISTINCT user_id)
            FROM play_events JOIN {MAIN_CREDITS} ON song_id = media_id
            WHERE media_type = 'song' AND user_id IS NOT NULL AND played_at IS NOT NULL
            GROUP BY ALL""",
    ).fetchall()
    estimated = {
        row[:2]: row.listeners
        for row in plays.approx_monthly_listeners(spark, source).collect()
    }
    assert estimated.keys() == {row[:2] for row in exact}
    for artist_id, month, listeners in exact:
        assert estimated[artist_id, month] == pytest.approx(listeners, rel=0.03)


def test_approx_most_played_within_error_bound(spark, source):
    exact = sql(
        source,
        f"""SELECT media_type, media_id, count(*), sum(count(*)) OVER (PARTITION BY media_type)
            FROM {DISTINCT_PLAYS} WHERE media_type IN ('song', 'episode') AND media_id IS NOT NULL
            GROUP BY media_type, media_id""",
    ).fetchall()
    estimated = {
        row[:2]: row.plays for row in plays.approx_most_played(spark, source).collect()
    }
    for media_type, media_id, count, total in exact:
        estimate = estimated.pop((media_type, media_id), None)
        if estimate is None:
            assert count < 0.001 * total
        else:
            assert count >= 0.0005 * total and abs(estimate - count) <= 0.00025 * total
    assert not estimated


def test_approx_payment_quantiles_within_error_bound(spark, source):
    exact = sql(
        source,
        f"""SELECT party_type, month, list(amount ORDER BY amount)
            FROM (SELECT party_type, party_id, month, sum(amount) AS amount
                  FROM {PARTY_ENTRIES} GROUP BY ALL)
            WHERE party_type <> 'service' AND month IS NOT NULL GROUP BY ALL""",
    ).fetchall()
    estimated = {
        row[:2]: row
        for row in reports.approx_payment_quantiles(spark, source).collect()
    }
    assert estimated.keys() == {row[:2] for row in exact}
    for party_type, month, totals in exact:
        row, rank_tolerance = estimated[party_type, month], 0.001 * len(totals) + 1
        assert row.payees == len(totals)
        for value, quantile in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            min_rank = bisect_left(totals, value) + 1
            max_rank = bisect_right(totals, value)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * len(totals)
                <= max_rank + rank_tolerance
            )
