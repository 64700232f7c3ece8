from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import collect_by_id, documents, create_docs_with_edge_cases
from tunetally.llm.mixing import apply_mix, cycling_weights, mix_documents, plan_mix

WEIGHTS = cycling_weights([3, 1, 2])


def create_corpus(spark, sizes_by_source):
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "doc_id long, text string, source string"
    )


def test_redistributes_excess_budget_and_approximates_source_targets(spark):
    docs = create_corpus(
        spark, {"B": [10] * 10, "a": [5, 15] * 40, "é": [10] * 30, None: [2, 18] * 40}
    )
    plan = collect_by_id(plan_mix(docs, WEIGHTS))
    # Of the 3,000-word budget, "B" is capped at 200 and "é" at 600. The remaining 2,200 are
    # split 1:3 until the null source reaches its cap of 1,600.
    targets = {row.source: row.target for row in plan.values()}
    assert targets == pytest.approx({"B": 200, "a": 600, "é": 600, None: 1600})
    for source, target in targets.items():
        assert (
            abs(
                sum(row.taken for row in plan.values() if row.source == source) - target
            )
            <= 7.5
        )
    assert {row.copies for row in plan.values() if row.source == "a"} == {0, 1}
    assert collect_by_id(plan_mix(docs.repartition(7), WEIGHTS)) == plan
    assert collect_by_id(plan_mix(docs, WEIGHTS, seed=1)) != plan


def test_extra_copy_is_sampled_by_inclusion_probability(spark):
    plan = plan_mix(
        create_corpus(spark, {"s": [1, 4] * 3000}), WEIGHTS, budget_factor=1.45
    ).collect()
    # Probabilities are proportional to sqrt(size), i.e. 1 and 2, scaled to sample 45% of the words.
    for size, probability in {1: 0.25, 4: 0.5}.items():
        copies = [row.copies for row in plan if row.size == size]
        assert min(copies) == 1 and np.mean(copies) == pytest.approx(
            1 + probability, abs=0.025
        )


def test_plan_and_apply_mix_handle_edge_case_rows(spark):
    docs, expected_texts = create_docs_with_edge_cases(
        spark, ["a b c"] * 30 + ["w " * 100_000]
    )
    plan_df = plan_mix(docs, WEIGHTS)
    plan_rows = collect_by_id(plan_df)
    assert {doc_id: row.size for doc_id, row in plan_rows.items()} == {
        doc_id: len(text.split()) for doc_id, text in expected_texts.items()
    }
    assert all(
        row.taken == row.copies * row.size <= 2 * row.size for row in plan_rows.values()
    )
    mixed_df = apply_mix(docs.withColumn("copy", lit(9)), plan_df)
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert copy_counts == {
        doc_id: row.copies for doc_id, row in plan_rows.items() if row.copies
    }


@pytest.mark.parametrize("budget_factor", [0.4, 1.5])
def test_per_source_cutoffs_select_same_rows_as_plan(spark, budget_factor):
    docs, _ = create_docs_with_edge_cases(
        spark, ["w " * (doc_id % 17) for doc_id in range(300)]
    )
    docs = docs.withColumns({"copy": lit(9), "cutoff": lit(0), "source_key": lit(0)})
    expected_df = apply_mix(docs, plan_mix(docs, WEIGHTS, budget_factor))
    mixed_df = mix_documents(docs, WEIGHTS, budget_factor)
    assert mixed_df.dtypes == expected_df.dtypes
    assert Counter(mixed_df.collect()) == Counter(expected_df.collect()) != {}


def test_handles_empty_input_and_null_text(spark):
    assert mix_documents(documents(spark, []), WEIGHTS).count() == 0
    assert plan_mix(documents(spark, []), WEIGHTS).count() == 0
    assert plan_mix(documents(spark, [None]), WEIGHTS).collect() == [
        (0, 0, 0, 0.0, 0, 0, "src0")
    ]
