import random
import re

import numpy as np
import pytest
from pyspark import TaskContext

from tests.llm.corpora import (
    collect_by_id,
    documents,
    random_text,
    create_docs_with_edge_cases,
)
from tunetally.llm import decontamination, queries
from tunetally.llm.decontamination import MatchRule, contamination_report, find_leaks


def create_benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def min_edit_distance(pattern, text):
    """Return the minimum edit distance from `pattern` to any substring of `text`.

    Reference implementation that evaluates the full dynamic programming table.
    """
    code_points = np.array([ord(c) for c in text], int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, char in enumerate(pattern, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def passage_edit_distances(item, text, passage_len=64):
    """Return `min_edit_distance` for each sliding window of `passage_len` characters in `item`."""
    passages = np.lib.stride_tricks.sliding_window_view(
        [ord(c) for c in item], passage_len
    )
    code_points = np.array([ord(c) for c in text], int)
    offsets = np.arange(len(text) + 1)
    rows = np.zeros((len(passages), len(text) + 1), int)
    for i, chars in enumerate(passages.T, 1):
        rows[:, 1:] = np.minimum(
            rows[:, 1:] + 1, rows[:, :-1] + (code_points != chars[:, None])
        )
        rows[:, 0] = i
        rows = np.minimum.accumulate(rows - offsets, axis=1) + offsets
    return rows.min(axis=1)


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos, (n_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(1, ""), (0, "q"), (1, "q")]
        )
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


@pytest.mark.parametrize("block_chars, max_hits", [(10_000, 1 << 21), (150, 40)])
def test_leaks_match_brute_force_alignment(spark, monkeypatch, block_chars, max_hits):
    monkeypatch.setattr(decontamination, "_MAX_HITS", max_hits)
    rng, rule = random.Random(0), MatchRule()
    items = [random_text(seed, 30)[: 29 + 5 * seed].strip() for seed in range(8)]
    texts = [
        random_text(seed, seed % 7)
        + apply_random_edits(rng, rng.choice(items), seed % 9)
        + random_text(-seed, seed % 5)
        for seed in range(10, 250)
    ]
    docs, expected_texts = create_docs_with_edge_cases(spark, texts)
    leaks_df = find_leaks(
        docs, create_benchmark(spark, list(enumerate(items))), rule, block_chars
    )
    distances = {
        (
            doc_id,
            item_id,
            min_edit_distance(item, re.sub(" +", " ", text + " ").lstrip()),
        )
        for doc_id, text in expected_texts.items()
        for item_id, item in enumerate(items)
    }
    expected_leaks = {
        row for row in distances if row[2] <= rule.budget(len(items[row[1]]))
    }
    assert 80 < len(expected_leaks) < 200
    assert (
        set(leaks_df.select("doc_id", "item_id", "edits").collect()) == expected_leaks
    )


def test_excerpt_leaks_match_brute_force_alignment_at_every_offset(spark):
    # The benchmark items and the edits applied to their excerpts are synthetic.
    rng = random.Random(1)
    items = [random_text(1, 28), random_text(2, 18), " ".join([random_text(3, 3)] * 6)]
    excerpts = [
        apply_random_edits(rng, item[offset : offset + 64], n_edits)
        for item in items
        for offset in range(len(item) - 63)
        for n_edits in (*range(7), 9)
    ]
    excerpts += [
        " ".join(items * 2),
        f"{items[0][-70:]} {random_text(4, 20)} {items[0][:70]}",
    ]
    texts = [
        f"{random_text(n, 1 + n % 3)}{excerpt}{random_text(-n, n % 2)}"
        for n, excerpt in enumerate(excerpts)
    ]
    expected = set()
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            distances = passage_edit_distances(item, re.sub(" +", " ", text + " "))
            if distances.min() <= 6:
                expected.add((doc_id, item_id, (distances <= 6).sum(), distances.min()))
    assert len(texts) * 7 // 8 <= len(expected) < len(texts)
    leaks_df = find_leaks(
        documents(spark, texts), create_benchmark(spark, list(enumerate(items)))
    )
    assert (
        set(leaks_df.select("doc_id", "item_id", "n_passages", "edits").collect())
        == expected
    )


def test_finds_partial_case_insensitive_and_long_document_matches(spark):
    item = random_text(1, 60)
    filler = random_text(2, 150_000)
    texts = [
        f"{filler} {item}!",
        item.upper().replace(" ", ",\n "),
        item[100:220],
        filler,
        "yes",
    ]
    docs = documents(spark, texts)
    benchmark_df = create_benchmark(
        spark, [(7, item), (7, item), (8, "yes"), (9, None), (10, "")]
    )
    leaks_df = find_leaks(docs, benchmark_df)
    assert (
        texts[0][collect_by_id(leaks_df)[0].start : collect_by_id(leaks_df)[0].end]
        == item
    )
    report = collect_by_id(contamination_report(docs, leaks_df))
    assert [report[doc_id].n_items for doc_id in range(5)] == [1, 1, 1, 0, 0]


@pytest.mark.parametrize("block_chars", [10_000, 150])
def test_index_is_built_on_executors_and_available_to_all_partitions(
    spark, monkeypatch, block_chars
):
    original_fold = decontamination._fold

    def fold_on_executor_only(*args):
        if TaskContext.get() is None:
            raise AssertionError("texts were folded outside a task")
        return original_fold(*args)

    monkeypatch.setattr(decontamination, "_fold", fold_on_executor_only)
    items = [
        (None, random_text(1, 20)),
        (2, random_text(2, 90)),
        (3, random_text(3, 20)),
    ]
    values_sql = ", ".join(
        f"({doc_id}, '{items[doc_id % 3][1]}')" for doc_id in range(12)
    )
    docs = spark.sql(f"SELECT * FROM VALUES {values_sql} AS docs(doc_id, text)")
    leaks_df = find_leaks(
        docs, create_benchmark(spark, [*items, (4, "")]), block_chars=block_chars
    )
    assert set(leaks_df.select("doc_id", "item_id", "n_passages").collect()) == {
        (doc_id, item_id, len(text) - 63)
        for doc_id, (item_id, text) in enumerate(items * 4)
    }


def test_empty_inputs_return_no_leaks(spark):
    text = random_text(1, 40)
    assert (
        find_leaks(documents(spark, []), create_benchmark(spark, [(1, text)])).count()
        == 0
    )
    assert (
        find_leaks(documents(spark, [text]), create_benchmark(spark, [])).count() == 0
    )


def test_job_flags_documents_containing_benchmark_items(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    items = [
        row.text.upper() for row in queries.read(spark, sf_dir, "benchmark").collect()
    ]
    docs = queries.read(spark, sf_dir, "documents").collect()
    expected = {
        doc.doc_id: any(item in doc.text.upper() for item in items) for doc in docs
    }
    flags_df = queries.benchmark_leaks(spark, sf_dir).select("doc_id", "contaminated")
    assert any(expected.values()) and dict(flags_df.collect()) == expected
