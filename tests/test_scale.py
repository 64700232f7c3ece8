"""Scalability tests for query plans: skew handling, predicate pushdown and partition pruning."""

import random
import re

import pytest
from pyspark.sql.functions import col, concat, desc, lit, spark_partition_id, when

from tests.examples import EDGE_CASE_TABLES, CLEAN_TABLES
from tests.support import (
    to_multiset,
    episode,
    host,
    rows,
    settings,
    override_slice_threshold,
    song,
    sql,
)
from tunetally import Dataset
from tunetally.operators import loading, skew
from tunetally.plans import billing, lookups, plays, reports, statements, statements_sql
from tunetally.sources.dataset import Replace

# Disable broadcast joins and lower the AQE thresholds so that a few kilobytes count as skew.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


def executed_plan(df, capsys) -> str:
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def lopsided(spark):
    """Skewed DataFrame: half the rows share one key, and null runs in `value` exceed a slice."""
    id_col = col("id")
    return spark.range(2000, numPartitions=3).select(
        when(id_col % 2 == 0, "hot")
        .otherwise(concat(lit("k"), id_col % 50))
        .alias("key"),
        id_col.alias("step"),
        when((id_col % 7 == 0) & ~id_col.between(100, 1900), id_col).alias("value"),
    )


def test_detects_hot_groups_above_threshold(spark, lopsided):
    for limit, expected in [(999, True), (1000, False)]:
        with settings(spark, {skew.MAX_GROUP_ROWS_KEY: limit}):
            assert skew.has_hot_group(lopsided, ["key"]) is expected


def test_sliced_windows_match_unsliced_and_distribute_hot_group(spark, lopsided):
    def add_row_numbers(hot):
        return skew.add_row_numbers(lopsided, ["key"], [desc("step")], hot)

    def add_history(hot):
        return skew.with_history(
            lopsided, ["key"], ["step"], hot, {"last": "value"}, {"sum": "step"}
        )

    shuffle_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, shuffle_conf):
        for window_fn in (add_row_numbers, add_history):
            sliced_rows = (
                window_fn(hot=True).withColumn("task", spark_partition_id()).collect()
            )
            assert to_multiset(row[:-1] for row in sliced_rows) == rows(
                window_fn(hot=False)
            )
            assert len({row.task for row in sliced_rows if row.key == "hot"}) >= 4


@pytest.mark.parametrize("limit", [100, 500])
def test_only_hot_group_is_sliced(spark, lopsided, limit):
    def add_row_numbers(df, hot):
        return skew.add_row_numbers(df, ["key"], [col("step")], hot).withColumn(
            "sliced", lit(hot)
        )

    with settings(spark, {skew.MAX_GROUP_ROWS_KEY: limit}):
        result = skew.isolate_hot_groups(lopsided, "key", add_row_numbers).collect()
    assert to_multiset(row[:-1] for row in result) == rows(
        add_row_numbers(lopsided, False).drop("sliced")
    )
    assert all(row.sliced == (row.key == "hot") for row in result)


def test_remainder_cents_are_exact_when_song_spans_partitions(spark, export):
    guests = [f"g{n}" for n in random.Random(5).sample(range(10_000), 700)]
    source = export(
        **EDGE_CASE_TABLES
        | dict(
            song_credits=EDGE_CASE_TABLES["song_credits"]
            + [("s2", "a1", guest) for guest in guests]
        )
    )
    with override_slice_threshold(spark, 50):
        for job in (
            statements.artist_royalty_statement,
            statements.audit_artist_payments,
        ):
            reference_sql = getattr(statements_sql, job.__name__.upper())
            assert rows(job(spark, source)) == to_multiset(
                sql(source, reference_sql).fetchall()
            )


def test_hot_key_joins_use_skew_join_optimization(spark, dataset, capsys):
    ids = range(3000)
    data = Dataset.open(
        spark,
        dataset(
            subscribers=[
                dict(user_id=f"u{n}", email=f"{n}@example.test", service_name="Blue")
                for n in ids
            ],
            ledgers=[("Blue", "balance", "May 2024", 1)],
            earners=[host("h1")],
            podcasts=[
                dict(podcast_id="p1", podcast_name="The Skolvin Hour", host_ids=["h1"])
            ],
            episodes=[episode(f"e{n}", "p1") for n in ids],
            albums=[("al1",)],
            songs=[song(f"s{n}") for n in ids],
        ),
    )
    data.commit(
        *(
            Replace(name, data[name].repartition(4))
            for name in ("subscribers", "episodes", "songs")
        )
    )
    with settings(spark, LARGE_SCALE_CONF):
        for job in (
            billing.service_statement,
            statements.episode_payouts,
            lookups.episodes_by_podcast_name,
            lookups.songs_for_album,
        ):
            assert "skew=true" in executed_plan(
                job(spark, data.root), capsys
            ), job.__name__


@pytest.mark.parametrize(
    "job, arguments, expected",
    [
        (
            reports.revenue_total,
            (),
            r"EqualTo\(book,revenue\).*\n.*struct<book:string,amount:decimal\(18,2\)>",
        ),
        (lookups.songs_for_album, ("al1",), r"(?s)(EqualTo\(album_id,al1\).*){2}"),
        (plays.reprice_plays, (), r"EqualTo\(media_type,song\)"),
        (plays.genre_charts, (), r"row_number\(\), 10, Partial"),
    ],
    ids=[
        "book filter and pruning",
        "key reaches both sides",
        "type filter",
        "top ten before shuffle",
    ],
)
def test_filters_and_limits_are_pushed_down(
    spark, export, capsys, job, arguments, expected
):
    plan = executed_plan(job(spark, export(**CLEAN_TABLES), *arguments), capsys)
    assert re.search(expected, plan)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_month_partitions_are_pruned(spark, dataset, capsys):
    data = Dataset.open(spark, dataset(**CLEAN_TABLES))
    data.commit(Replace("play_log", data["play_log"]))
    plan = executed_plan(
        statements.audit_label_payments(spark, data.root, "2023-02"), capsys
    )
    assert re.search(r"PartitionFilters: .*month#\d+ < 2023-02-01", plan)


def test_parent_joins_salt_null_keys_and_join_ledgers_once(spark, export, capsys):
    data = Dataset.open(spark, export(**CLEAN_TABLES))
    for name, join_count in {"ledgers": 1, "song_credits": 3}.items():
        loading.validate_export(data.exported(name), name, data).explain("formatted")
        join_keys = re.findall(r"Left keys \[1\]: \[(.*)", capsys.readouterr().out)
        assert len(join_keys) == join_count and all(
            re.match(r"coalesce\(.*xxhash64", key) for key in join_keys
        )


def test_repricing_has_no_window_over_individual_plays(spark, export, capsys):
    plays.reprice_plays(spark, export(**EDGE_CASE_TABLES)).explain()
    windows = [
        line for line in capsys.readouterr().out.splitlines() if "Window [" in line
    ]
    assert windows and not [line for line in windows if "played_at" in line]
