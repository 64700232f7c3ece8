"""Tests for settlement amounts (calculated by hand) and write guarantees."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.examples import EDGE_CASE_TABLES, CLEAN_TABLES
from tests.support import (
    JUNE,
    to_multiset,
    episode,
    host,
    label,
    collect_as_dict,
    rows,
    song,
    stored,
)
from tunetally import Dataset
from tunetally.operators import ledger, royalties
from tunetally.plans import billing, settlement, statements

PAYOUTS = {
    "h1": "10000.00",
    "l1": "150.00",
    "l2": "30.00",
    "a1": "70.00",
    "a2": "56.00",
}


def collect_balances(ledger_df):
    return collect_as_dict(ledger_df, "party_id", "amount")


def compute_postings(spark, path, step):
    return collect_balances(
        ledger.net_postings(settlement.STEPS[step](Dataset.open(spark, path)))
    )


def test_settling_new_month_twice_pays_twice_and_deducts_each_payment_once(
    spark, dataset
):
    path = dataset(**CLEAN_TABLES)
    assert collect_balances(
        settlement.settle_month(spark, path, "2023-05")
    ) == PAYOUTS | {"platform": "-10160.00"}
    balances = collect_balances(settlement.settle_month(spark, path, "2023-05"))
    assert (balances["h1"], balances["a2"], balances["platform"]) == (
        "20000.00",
        "112.00",
        "-20320.00",
    )


def test_settlement_adds_to_existing_monthly_revenue(spark, export):
    settled_df = settlement.settle_month(
        spark, export(**CLEAN_TABLES), date(2023, 4, 1)
    )
    assert collect_balances(settled_df) == PAYOUTS | {"platform": "112840.00"}


@pytest.mark.parametrize(
    "changes, step, expected",
    [
        pytest.param(
            dict(episodes=[episode("e1", "p1", ad_count=3), episode("e2", "p1")]),
            "hosts",
            {"h1": "10600.00", "platform": "-10600.00"},
            id="ads earn a bonus",
        ),
        pytest.param(
            dict(
                earners=[host("h1", 5000), host("h2", 100)],
                podcasts=[dict(podcast_id="p1", host_ids=["h1", "h2", "h2"])],
            ),
            "hosts",
            {"h1": "10000.00", "h2": "200.00", "platform": "-10200.00"},
            id="co-hosts are paid in full and once",
        ),
        pytest.param(
            dict(podcasts=[("p1",)]),
            "hosts",
            {"platform": "0.00"},
            id="no host, no pay",
        ),
        pytest.param(
            dict(song_credits=[*CLEAN_TABLES["song_credits"], ("s1", "a2")]),
            "labels",
            {"l1": "150.00", "l2": "80.00", "platform": "-230.00"},
            id="a song counts once per main credit",
        ),
        pytest.param(
            dict(
                earners=[label("l1"), label("l3")],
                artists=[("a1", "l1", "Moss", False)],
                songs=[song("s1", 500, royalty_paid=True)],
            ),
            "labels",
            {"l1": "50.00", "l3": "0.00", "platform": "-50.00"},
            id="flags do not matter and an idle label gets 0",
        ),
        pytest.param(
            dict(subscribers=[dict(user_id="u1", monthly_fee=10, is_active=False)]),
            "subscriptions",
            {"platform": "0.00"},
            id="no active subscribers",
        ),
        pytest.param(
            dict(
                songs=[song("s1", 10)], song_credits=[("s1", "a2"), ("s1", "a3", "a10")]
            ),
            "artists",
            {"a10": "0.24", "a2": "0.23", "a3": "0.23"},
            id="the spare cent goes to the first id as text",
        ),
    ],
)
def test_payout_rules(spark, export, changes, step, expected):
    assert compute_postings(spark, export(**CLEAN_TABLES | changes), step) == expected


def test_artist_percentage_is_configurable(spark, export):
    data = Dataset.open(spark, export(**CLEAN_TABLES))
    payouts_df = royalties.artist_payouts(
        data["songs"], data["song_credits"], percent=100
    )
    assert collect_as_dict(payouts_df, "artist_id", "amount") == {
        "a1": "100.00",
        "a2": "80.00",
    }


@pytest.mark.parametrize(
    "job, books",
    [
        (settlement.collect_subscriptions, {"revenue"}),
        (settlement.deduct_month_payouts, {"revenue"}),
        (settlement.pay_hosts, {"earner", "revenue"}),
        (settlement.pay_labels, {"earner", "revenue"}),
        (settlement.pay_artists, {"artist"}),
        (settlement.pay_earners, {"earner", "artist", "revenue"}),
        (billing.credit_service_balances, {"balance"}),
    ],
)
def test_job_updates_only_its_books_and_month_in_one_commit(spark, dataset, job, books):
    def collect_ledger_totals(data):
        return rows(
            data["ledgers"].groupBy("book", "month", "party_id").agg(F.sum("amount"))
        )

    before = Dataset.open(spark, dataset(**EDGE_CASE_TABLES))
    job(spark, before.root)
    after = Dataset.open(spark, before.root)
    assert after.version == before.version + 1
    changed = collect_ledger_totals(before).keys() ^ collect_ledger_totals(after).keys()
    assert {entry[:2] for entry in changed} == {(book, JUNE) for book in books}


def test_failed_run_resumes_without_duplicate_payments(spark, dataset, monkeypatch):
    path = dataset(**CLEAN_TABLES)
    initial_ledgers = stored(spark, path, "ledgers")
    call_counts = Counter()

    def instrument_step(name, step):
        def wrapper(tables):
            call_counts[name] += 1
            if name == "labels" and call_counts[name] == 1:
                raise OSError("made-up outage")
            return step(tables)

        return wrapper

    for name, step in list(settlement.STEPS.items()):
        monkeypatch.setitem(settlement.STEPS, name, instrument_step(name, step))
    with pytest.raises(OSError):
        settlement.settle_month(spark, path, run_id="june")
    assert stored(spark, path, "ledgers") == initial_ledgers
    assert stored(spark, path, "run_postings", "step").keys() == {
        ("subscriptions",),
        ("hosts",),
    }

    expected = PAYOUTS | {"platform": "-10160.00"}
    assert (
        collect_balances(settlement.settle_month(spark, path, run_id="june"))
        == expected
    )
    version = Dataset.open(spark, path).version
    assert (
        collect_balances(settlement.settle_month(spark, path, run_id="june"))
        == expected
    )
    assert Dataset.open(spark, path).version == version
    assert call_counts == {"subscriptions": 1, "hosts": 1, "labels": 2, "artists": 1}
    with pytest.raises(ValueError, match="belongs to"):
        settlement.settle_month(spark, path, "2024-07", run_id="june")


@pytest.mark.parametrize(
    "job, table",
    [
        (billing.subscription_charges, "charges"),
        (statements.label_royalties_by_service, "service_payments"),
    ],
)
def test_append_jobs_preserve_earlier_months(spark, dataset, job, table):
    path = dataset(**CLEAN_TABLES)
    job(spark, path, "2024-05")
    assert job(spark, path, "2024-06").count() == 2
    assert stored(spark, path, table, "month") == {(date(2024, 5, 1),): 2, (JUNE,): 2}


def test_audits_report_only_the_incorrect_payment(spark, export):
    source = export(**CLEAN_TABLES)
    assert not rows(statements.audit_label_payments(spark, source))
    assert rows(statements.audit_artist_payments(spark, source)) == to_multiset(
        [("a2", date(2023, 1, 1), "773.50", "703.50", "-70.00")]
    )
