import random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit, sha2

from tests.llm.corpora import (
    collect_by_id,
    documents,
    random_text,
    create_docs_with_edge_cases,
)
from tunetally.llm import lines, queries
from tunetally.llm.cuckoo import CuckooFilter
from tunetally.llm.lines import LineIndex
from tunetally.llm.queries_sql import LINE_DEDUP


def run_reference_sql(table):
    with duckdb.connect() as connection:
        connection.register("documents", table)
        return {row[0]: row for row in connection.sql(LINE_DEDUP).fetchall()}


def assert_index_matches_rebuild(spark, index, texts, docs=None):
    deduped_df = index.deduplicate(docs or documents(spark, texts))
    digests_df = deduped_df.select("doc_id", "n_lines", "n_dropped", sha2("text", 256))
    assert collect_by_id(digests_df) == run_reference_sql(
        pa.table({"doc_id": [*texts], "text": [*texts.values()]})
    )


def test_cuckoo_filter_add_remove_and_false_positive_rate():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 300_000)
    retained_keys, removed_keys, absent_keys = np.split(keys, 3)
    cuckoo = CuckooFilter.from_bytes(
        CuckooFilter.of(np.append(retained_keys, removed_keys)).to_bytes()
    )
    assert (
        cuckoo.contains(removed_keys).all()
        and cuckoo.contains(absent_keys).mean() < 3e-4
    )
    cuckoo.remove(removed_keys)
    assert cuckoo.contains(retained_keys).all() and np.count_nonzero(
        cuckoo.table
    ) == len(retained_keys)
    assert not CuckooFilter.of(keys[:3]).add(keys[3:50])


def test_cuckoo_filter_remove_preserves_colliding_key():
    colliding_keys = np.array([5 << 48, (5 << 48) + (1 << 40)])
    cuckoo = CuckooFilter.of(colliding_keys)
    cuckoo.remove(colliding_keys[:1])
    assert cuckoo.contains(colliding_keys[1:]).all()


def test_first_document_keeps_all_occurrences_of_shared_line(spark):
    texts = [
        "a shared line\nshort\na shared line",
        " A SHARED LINE\r\nshort\n",
        "a shared line",
    ]
    docs = documents(spark, texts)
    assert collect_by_id(LineIndex.empty(spark).insert(docs).deduplicate(docs)) == {
        0: (0, texts[0], 3, 0),
        1: (1, "short\n", 3, 1),
        2: (2, "", 1, 1),
    }


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(random_text(seed, 4) for seed in range(20_000))
    texts = [
        "ééééééééé",
        "ééééééééé",
        "éééééééééé",
        "éééééééééé",
        "ÉÉÉÉÉÉÉÉÉÉ",
        long_text,
        long_text + "!",
    ]
    docs, expected_texts = create_docs_with_edge_cases(spark, texts)
    assert_index_matches_rebuild(
        spark, LineIndex.empty(spark).insert(docs), expected_texts, docs
    )


def test_rewrite_preserves_schema_and_shuffles_text_once(spark):
    docs = spark.createDataFrame(
        [
            ("x", "a shared line", 1, 99),
            ("y", "é\nA shared line", 2, 99),
            ("z", None, 3, None),
        ],
        "`odd.name` string, text string, doc_id int, n_chars long",
    ).withColumn("numbers", lit("clash"))
    rewritten_df = LineIndex.empty(spark).insert(docs).rewrite(docs)
    plan = rewritten_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1
    assert rewritten_df.dtypes == docs.dtypes
    assert collect_by_id(rewritten_df) == {
        1: ("x", "a shared line", 1, 99, "clash"),
        2: ("y", "é", 2, 1, "clash"),
        3: ("z", None, 3, None, "clash"),
    }


def test_line_keys_are_computed_once_for_inserted_dataframe(spark, monkeypatch):
    calls, original_lines = [], LineIndex._lines

    def spy_lines(index, texts):
        calls.append(texts)
        return original_lines(index, texts)

    monkeypatch.setattr(LineIndex, "_lines", spy_lines)
    docs = documents(spark, ["a shared line", "own\na shared line"])
    index = LineIndex.empty(spark).insert(docs)
    assert collect_by_id(index.rewrite(docs))[1].text == "own"
    assert len(calls) == 1
    assert (
        collect_by_id(index.rewrite(documents(spark, {1: "a shared line\nnew"})))[
            1
        ].text
        == "new"
    )


def test_incremental_inserts_and_deletes_match_full_rebuild(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(lines, "KEYS_PER_SHARD", 100)
    rng = random.Random(0)
    texts = {
        n: "\n".join(random_text(rng.randrange(300), 5) for _ in range(6))
        for n in range(100)
    }

    def slice_texts(*bounds):
        return {doc_id: texts[doc_id] for doc_id in range(*bounds)}

    initial_index = LineIndex.empty(spark).insert(
        documents(spark, slice_texts(80, 100))
    )
    extended_index = initial_index.insert(documents(spark, slice_texts(40, 90)))
    assert_index_matches_rebuild(spark, extended_index, slice_texts(40, 100))
    extended_index.insert(documents(spark, slice_texts(40))).save(
        str(tmp_path / "index")
    )
    full_index = LineIndex.load(spark, str(tmp_path / "index"))
    assert full_index.shards > extended_index.shards
    assert_index_matches_rebuild(spark, full_index, texts)

    reverted_index = full_index.delete(spark.range(-5, 80).toDF("doc_id"))
    assert_index_matches_rebuild(spark, reverted_index, slice_texts(80, 100))
    assert sorted(reverted_index.counts.collect()) == sorted(
        initial_index.counts.collect()
    )
    filter_tables = [
        CuckooFilter.from_bytes(row.filter).table
        for row in reverted_index.filters.collect()
    ]
    assert (
        sum(map(np.count_nonzero, filter_tables))
        == initial_index.counts.filter("n_docs > 1").count()
    )


def test_incremental_update_writes_only_affected_keys(spark):
    def count_new_rows(current_df, previous_df):
        new_files = set(current_df.inputFiles()) - set(previous_df.inputFiles())
        return sum(pq.read_metadata(path).num_rows for path in new_files)

    texts = [
        f"{random_text(seed, 5)}\n{random_text(seed + 1, 5)}" for seed in range(500)
    ]
    base_index = LineIndex.empty(spark).insert(documents(spark, texts))
    updated_index = base_index.insert(documents(spark, {-1: texts[7]})).delete(
        documents(spark, {3: ""})
    )
    assert updated_index.n_references == 1000
    assert 0 < count_new_rows(updated_index.counts, base_index.counts) < 10
    assert 0 < count_new_rows(updated_index.references, base_index.references) < 10


def test_rebuilds_full_filters_and_compacts_layers(spark, monkeypatch):
    monkeypatch.setattr(lines, "MAX_LAYERS", 3)
    texts = {doc_id: random_text(doc_id // 2, 5) for doc_id in range(1000)}
    initial_docs = documents(spark, {doc_id: texts[doc_id] for doc_id in range(40)})
    small_index = LineIndex.empty(spark).insert(initial_docs)
    large_index = small_index.insert(documents(spark, texts))
    assert large_index.shards == small_index.shards
    assert_index_matches_rebuild(spark, large_index, texts)

    texts[0] = texts[999]
    updated_docs = documents(spark, {0: texts[0]})
    compacted_index = large_index.delete(updated_docs).insert(updated_docs)
    assert (large_index.layers, compacted_index.layers) == (2, 1)
    assert_index_matches_rebuild(spark, compacted_index, texts)


def test_job_matches_reference_sql(spark, data_dir):
    expected = run_reference_sql(
        pq.read_table(data_dir / "sf0.01" / "documents.parquet")
    )
    assert (
        collect_by_id(queries.line_dedup(spark, str(data_dir / "sf0.01"))) == expected
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        LineIndex.empty(spark)
        .insert(empty_df)
        .delete(empty_df)
        .deduplicate(empty_df)
        .count()
        == 0
    )
