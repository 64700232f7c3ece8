import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    WORD_PATTERN,
    collect_by_id,
    documents,
    random_text,
    create_docs_with_edge_cases,
)
from tunetally.llm import classifier, queries, tables
from tunetally.llm.quality_rules import fit_log_ratios, evaluate_quality


def expected_rule_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def ngrams(text):
    words = text.split()
    return [*words, *zip([None, *words], words)]


def junk(seed):
    """Generate synthetic spam text."""
    return random_text(seed, 80).upper().replace(" ", "!! $$$ ")


def test_rule_counts_match_reference_implementation(spark):
    texts = [
        "a b c a b c d",
        "a a a a",
        "a b",
        "x\n\n \n \nx\nx \nx",
        "😀 é é <#>",
        random_text(1, 50),
    ]
    texts += [
        random_text(2, 49),
        random_text(3, 60_000),
        f"{random_text(4, 15)} {random_text(5, 30)} {random_text(4, 15)}",
    ]
    docs, texts_by_id = create_docs_with_edge_cases(spark, texts)
    results = collect_by_id(evaluate_quality(docs, fit_log_ratios(docs, docs.limit(0))))
    assert {doc_id: row[1:7] for doc_id, row in results.items()} == {
        doc_id: expected_rule_counts(text) for doc_id, text in texts_by_id.items()
    }
    assert all(
        row.log_ratio == 0 and row.kept != row.base_failed for row in results.values()
    )


def test_selecting_verdicts_prunes_unused_counts_and_is_exact_at_threshold(
    spark, capsys
):
    def text_with_repeats(n_trigrams, n_words):
        repeats = [
            f"a{n % n_trigrams}\tb\v\fc{n % n_trigrams}\r\nx{n}"
            for n in range(2 * n_trigrams)
        ]
        return " ".join([*repeats, *(f"y{n}" for n in range(n_words - 8 * n_trigrams))])

    texts = [
        text_with_repeats(5, 59),
        text_with_repeats(5, 60),
        text_with_repeats(5, 61),
        "a " * 30 + text_with_repeats(0, 30),
        "a " * 50,
    ]
    docs = documents(spark, texts)
    verdicts = evaluate_quality(docs, fit_log_ratios(docs, docs.limit(0))).select(
        "doc_id", "kept"
    )
    assert [expected_rule_counts(text)[4] for text in texts] == [30, 30, 30, 30, 50]
    assert dict(verdicts.collect()) == {0: False, 1: True, 2: True, 3: True, 4: False}
    verdicts.explain()
    assert not re.search(
        "regexp_extract_all|n_dup_lines|word_chars", capsys.readouterr().out
    )


def test_log_ratio_matches_unhashed_ngram_counts(spark):
    texts = ["a b c a b", "a b d", "x y x y x"]
    docs = documents(spark, [*texts, texts[2]])
    results = collect_by_id(
        evaluate_quality(docs, fit_log_ratios(docs, docs.filter("doc_id < 2"), prior=1))
    )
    raw_counts = Counter(gram for text in texts for gram in ngrams(text))
    trusted_counts = Counter(gram for text in texts[:2] for gram in ngrams(text))
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    for doc_id, text in enumerate(texts):
        expected_log_ratios = [
            math.log(
                (trusted_counts[gram] + 1) / (raw_counts[gram] * trusted_fraction + 1)
            )
            for gram in ngrams(text)
        ]
        assert results[doc_id].log_ratio == pytest.approx(
            np.mean(expected_log_ratios), abs=1e-8
        )


@pytest.mark.parametrize("broadcast_bound", [0, 100])
def test_text_is_trusted_via_any_duplicate_or_external_corpus(
    spark, monkeypatch, broadcast_bound
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_IDS", broadcast_bound)
    texts = ["a b c a b", "a b d", "x y x y x"]
    external_text = "b d e"
    docs = documents(spark, [*texts, texts[0], texts[0]])
    trusted_ids = spark.createDataFrame(
        [(3,), (3,), (4,), (99,), (None,)], "doc_id long"
    )
    log_ratios = fit_log_ratios(
        docs,
        trusted_ids,
        documents(spark, [external_text, external_text, None]),
        prior=1,
    )
    results = collect_by_id(evaluate_quality(docs, log_ratios))
    raw_counts = Counter(gram for text in texts for gram in ngrams(text))
    trusted_counts = Counter(ngrams(texts[0]) + ngrams(external_text))
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    for doc_id, text in enumerate(texts):
        expected_log_ratios = [
            math.log(
                (trusted_counts[gram] + 1) / (raw_counts[gram] * trusted_fraction + 1)
            )
            for gram in ngrams(text)
        ]
        assert results[doc_id].log_ratio == pytest.approx(
            np.mean(expected_log_ratios), abs=1e-8
        )


def test_filters_spam_and_keeps_clean_text_regardless_of_duplicates(spark):
    clean_texts = [random_text(seed, 80) for seed in range(200)] + [
        random_text(200, 80)
    ] * 100
    docs = documents(spark, clean_texts + [junk(seed) for seed in range(30)])
    quality_df = evaluate_quality(
        docs, fit_log_ratios(docs, docs.filter("doc_id < 80"))
    )
    assert {row.doc_id for row in quality_df.filter("kept").collect()} == set(
        range(len(clean_texts))
    )


def test_quality_rules_agree_with_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    verdicts = queries.quality_verdicts(spark, input_dir).filter("NOT base_failed")
    labelled = verdicts.join(
        queries.read(spark, input_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.kept == bool(row.quality) for row in labelled]) > 0.93


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 5))
    feature_map = classifier.FourierFeatures.draw(
        np.zeros(5), np.ones(5), 20_000, 2.0, 1
    )
    features = feature_map(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_curve_pools_violators():
    knots, probabilities = classifier.isotonic_curve(
        np.arange(4.0), np.array([0.0, 2, 0, 1]), np.array([1.0, 2, 2, 1])
    )
    assert (knots.tolist(), probabilities.tolist()) == ([0, 1.5, 3], [0, 0.5, 1])


def test_aggregated_normal_equations_match_direct_ridge_solution(spark, monkeypatch):
    monkeypatch.setattr(classifier, "_ROWS_PER_TASK", 10)
    texts = [
        junk(seed) if seed % 3 else random_text(seed, 80) for seed in range(60)
    ] + [random_text(0, 60_000)]
    docs, texts_by_id = create_docs_with_edge_cases(spark, texts)
    label_rows = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(45)]
    labels = spark.createDataFrame(
        [*label_rows, label_rows[0], (50, None), (999, 1)], "doc_id long, label int"
    )
    statistics = classifier.document_statistics(docs)
    model = classifier.fit_quality_model(statistics, labels, n_features=64)

    statistics_by_id = collect_by_id(statistics)
    features = model.features(
        np.array([statistics_by_id[doc_id].statistics for doc_id, _ in label_rows])
    )
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(65),
        features.T @ np.array(label_rows)[:, 1],
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)
    scores = dict(model.score(statistics).collect())
    assert scores.keys() == texts_by_id.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all((scores[doc_id] > 0.5) == (doc_id % 3 == 0) for doc_id in range(45, 60))


def test_held_out_accuracy_beats_majority_class_baseline(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    scored = queries.quality_scores(spark, input_dir)
    rows = scored.join(queries.read(spark, input_dir, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.quality for row in held_out]) < 0.88
    assert np.mean([row.predicted == row.quality for row in held_out]) > 0.95


def test_handles_empty_tables(spark):
    empty_docs = documents(spark, [])
    nonempty_docs = documents(spark, ["a", None])
    assert (
        evaluate_quality(empty_docs, fit_log_ratios(empty_docs, empty_docs)).count()
        == 0
    )
    statistics = classifier.document_statistics(empty_docs)
    model = classifier.fit_quality_model(
        statistics, nonempty_docs.withColumn("label", lit(1))
    )
    assert model.score(statistics).count() == 0
    assert dict(
        model.score(classifier.document_statistics(nonempty_docs)).collect()
    ) == {0: 0.5, 1: 0.5}
