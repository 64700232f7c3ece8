"""Test reports and lookups against hand-computed values, and check their argument handling."""

from datetime import date
from pathlib import Path

import pytest

from tests.examples import EDGE_CASE_TABLES, CLEAN_TABLES
from tests.support import to_multiset, collect_as_dict, rows
from tunetally import Dataset
from tunetally.operators import finance
from tunetally.plans import lookups, plays, reports, settlement


def test_all_time_totals(spark, export):
    source = export(**CLEAN_TABLES)
    assert rows(reports.revenue_total(spark, source)) == to_multiset([("129666.00",)])
    assert rows(reports.revenue_annual(spark, source)) == to_multiset(
        [(2023, "129666.00")]
    )
    assert rows(reports.label_payments_total(spark, source)) == to_multiset(
        [("l1", "19.80"), ("l2", "1980.00")]
    )
    assert rows(reports.host_payments_total(spark, source)) == to_multiset(
        [("h1", "90.00")]
    )
    assert rows(reports.artist_payments_total(spark, source)) == to_multiset(
        [("a1", "25.20"), ("a2", "4571.00")]
    )


def test_unknown_grain_raises_value_error(spark, export):
    with pytest.raises(ValueError, match="grain"):
        finance.revenue_report(Dataset.open(spark, export())["ledgers"], "week")


def test_artist_plays_and_songs_exclude_guest_credits(spark, export):
    source = export(**CLEAN_TABLES)
    monthly_df = plays.artist_plays_monthly(spark, source).filter("artist_id = 'a2'")
    assert collect_as_dict(monthly_df, "month", "plays") == {
        date(2023, n, 1): 11_000 * n for n in (1, 2, 3)
    }
    assert rows(
        lookups.songs_for_artist(spark, source, "a2"), "song_id"
    ) == to_multiset([("s3",), ("s4",)])


def test_export_partitions_by_report_and_overwrites_previous_output(spark, dataset):
    def read_reports():
        return {
            partition_dir.name.removeprefix("report="): sorted(
                line
                for part_file in partition_dir.glob("part-*")
                for line in part_file.read_text("utf-8").splitlines()
            )
            for partition_dir in Path(path, "financial_reports").iterdir()
        }

    path = dataset(
        **CLEAN_TABLES
        | dict(ledgers=[*CLEAN_TABLES["ledgers"], ("é\n1", "artist", "soon", "-0.07")])
    )
    reports.financial_report_export(spark, path)
    assert len(read_reports()) == 12
    assert read_reports()["service_total"] == ["129666.00"]
    assert read_reports()["host_monthly"] == [
        "h1, Feb 2023: 30.00",
        "h1, Jan 2023: 20.00",
        "h1, Mar 2023: 40.00",
    ]
    assert read_reports()["artist_annual"][-1] == "é 1, unknown: -0.07"

    settlement.collect_subscriptions(spark, path)
    reports.financial_report_export(spark, path)
    assert read_reports()["service_annual"] == ["2023: 129666.00", "2024: 20.00"]
    assert read_reports()["service_total"] == ["129686.00"]


def test_export_removes_empty_reports_and_preserves_unrelated_files(
    spark, export, tmp_path
):
    output_dir = tmp_path / "shared"
    reports.financial_report_export(spark, export(**CLEAN_TABLES), str(output_dir))
    (output_dir / "notes.txt").write_text("mine")
    source = export(ledgers=[("a1", "artist", "Jan 2023", 1)])
    assert reports.financial_report_export(spark, source, str(output_dir)).count() == 3
    assert sorted(entry.name for entry in output_dir.iterdir()) == [
        "notes.txt",
        "report=artist_annual",
        "report=artist_monthly",
        "report=artist_total",
    ]


@pytest.mark.parametrize(
    "lookup, key, column, expected",
    [
        (lookups.songs_for_artist, "a1", "song_id", ["s1", "s2"]),
        (lookups.songs_for_album, "al2", "song_id", ["s3", "s4"]),
        (lookups.episodes_for_podcast, "p1", "episode_id", ["e1", "e2"]),
        (lookups.episodes_for_host, "h1", "episode_id", ["e1", "e2"]),
        (lookups.episodes_by_podcast_name, "TALK", "episode_id", ["e1", "e2"]),
        (lookups.songs_by_artist_name, "moss", "song_id", ["s1", "s2"]),
        (lookups.songs_by_album_name, "sECOND", "song_id", ["s3", "s4"]),
    ],
)
def test_lookup_accepts_single_key_list_or_dataframe(
    spark, export, lookup, key, column, expected
):
    # The last key is a sample SQL injection string and must not match any rows.
    source = export(**CLEAN_TABLES)
    key_list = [key, key, "x' OR '1'='1"]
    keys_df = spark.sql(
        "SELECT explode(array(?, ?, ?, NULL)) AS anything", args=key_list
    )
    for keys in (key, key_list, keys_df):
        assert rows(lookup(spark, source, keys), column) == to_multiset(zip(expected))
    assert not rows(lookup(spark, source, []))


def test_lookup_accepts_keys_derived_from_queried_table(spark, export):
    source = export(**CLEAN_TABLES)
    label_artists_df = Dataset.open(spark, source)["artists"].filter("label_id = 'l2'")
    assert rows(
        lookups.songs_for_artist(spark, source, label_artists_df), "song_id"
    ) == to_multiset([("s3",), ("s4",)])


def test_podcasts_without_episodes_can_be_kept_or_dropped(spark, export):
    source = export(**EDGE_CASE_TABLES)
    result_df = lookups.episodes_by_podcast_name(spark, source, "café vrindle")
    assert rows(result_df) == to_multiset([("p2", "CAFÉ VRINDLE", None, None)])
    assert not rows(
        lookups.episodes_by_podcast_name(
            spark, source, "café vrindle", keep_empty=False
        )
    )


def test_close_play_month_moves_plays_to_log_and_is_idempotent(spark, dataset):
    def get_play_totals():
        snapshot = Dataset.open(spark, path)
        return (
            snapshot["play_log"].groupBy().sum("plays").first()[0],
            snapshot["songs"].groupBy().sum("current_plays").first()[0],
        )

    path = dataset(**EDGE_CASE_TABLES)
    logged_plays, current_plays = get_play_totals()
    first_run_rows = rows(plays.close_play_month(spark, path))
    assert get_play_totals() == (logged_plays + current_plays, 0)
    assert Dataset.open(spark, path).version == 2
    assert rows(plays.close_play_month(spark, path)) == first_run_rows
