"""Tests for running jobs by name, from Python and from the CLI."""

from pathlib import Path

import pytest

from tests.examples import CLEAN_TABLES
from tests.support import to_multiset, rows
from tunetally import Dataset, cli
from tunetally.plans import reports
from tunetally.plans.commands import COMMANDS, run_command_sequence


def test_each_command_sees_changes_from_previous_commands(spark, dataset, tmp_path):
    commands = [
        "revenue_total",
        "collect_subscriptions",
        "revenue_total",
        "songs_for_album",
    ]
    output_dir = tmp_path / "reports"
    run_command_sequence(
        spark,
        dataset(**CLEAN_TABLES),
        "2023-05",
        commands,
        str(output_dir),
        album_ids="al2",
    )
    saved_reports = {
        report_dir.name: spark.read.parquet(str(report_dir))
        for report_dir in output_dir.iterdir()
    }
    assert rows(saved_reports.pop("01-revenue_total")) == to_multiset([("129666.00",)])
    assert rows(saved_reports.pop("03-revenue_total")) == to_multiset([("129686.00",)])
    assert rows(saved_reports.pop("04-songs_for_album"), "song_id") == to_multiset(
        [("s3",), ("s4",)]
    )
    assert list(saved_reports) == ["02-collect_subscriptions"]


def test_reports_are_saved_in_dataset_by_default(spark, dataset):
    path = dataset(**CLEAN_TABLES)
    run_command_sequence(
        spark, path, commands=["collect_subscriptions", "nap", "revenue_total"]
    )
    assert [report_dir.name for report_dir in Path(path).glob("reports/*/*")] == [
        "03-revenue_total"
    ]


def test_default_sequence_is_rejected_on_persistent_dataset(spark, dataset):
    with pytest.raises(ValueError, match="name the commands"):
        run_command_sequence(spark, dataset(**CLEAN_TABLES))


def test_empty_command_list_returns_no_steps(spark, export):
    assert not rows(run_command_sequence(spark, export(**CLEAN_TABLES), commands=[]))


def test_error_aborts_sequence(spark, dataset, monkeypatch):
    def failing_command(spark, path):
        raise OSError("made-up outage")

    monkeypatch.setitem(COMMANDS, "pay_hosts", failing_command)
    path = dataset(**CLEAN_TABLES)
    with pytest.raises(OSError):
        run_command_sequence(
            spark, path, commands=["collect_subscriptions", "pay_hosts", "pay_labels"]
        )
    assert rows(reports.revenue_total(spark, path)) == to_multiset([("129686.00",)])


def test_unknown_option_fails_before_any_payment(spark, dataset):
    path = dataset(**CLEAN_TABLES)
    with pytest.raises(TypeError, match="runid"):
        run_command_sequence(spark, path, commands=["settle_month"], runid="june")
    assert Dataset.open(spark, path).version == 1


def test_cli_creates_dataset_and_prints_results(spark, export, tmp_path, capsys):
    root = str(tmp_path / "office")
    cli.main(
        [
            root,
            "collect_subscriptions",
            "--create-from",
            export(**CLEAN_TABLES),
            "--month",
            "2023-04",
        ]
    )
    cli.main(
        [root, "revenue_monthly", "songs_for_artist", "--set", 'artist_ids=["a2"]']
    )
    output = capsys.readouterr().out.partition("revenue_monthly")[2]
    assert "|2023-04-01|123020.00|" in output
    assert "s3" in output and "s1" not in output
