from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import collect_by_id, random_text, create_docs_with_edge_cases

FOOTER = "\nAll rights reserved by nobody."


def write_corpus(spark, corpus_dir, docs, benchmark_text):
    tables = {
        "documents": docs,
        "labels": spark.range(60).selectExpr("id AS doc_id", "1 AS quality"),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    benchmark_text = random_text(1000, 30)
    texts = [random_text(seed, 90) for seed in range(100)]
    texts[10] += FOOTER
    texts[11] += FOOTER
    texts[21] = f"{texts[20]} more"
    texts[30] += f" {benchmark_text}"
    # Synthetic spam documents.
    texts += [random_text(seed, 70).upper().replace(" ", " $$$ ") for seed in range(20)]
    docs, _ = create_docs_with_edge_cases(spark, texts)
    docs = docs.union(docs.filter("doc_id = 5")).withColumn(
        "n_chars", length("text").cast("long")
    )
    corpus_dir = write_corpus(spark, tmp_path, docs, benchmark_text)
    input_dtypes = docs.dtypes
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        assert docs.dtypes == input_dtypes
        stage_outputs.append(collect_by_id(docs))

    assert [set(range(100)) ^ set(rows) for rows in stage_outputs] == [
        set(),
        set(),
        {21},
        {21, 30},
    ]
    assert (stage_outputs[1][10].text, stage_outputs[1][11].text) == (
        texts[10],
        random_text(11, 90),
    )
    assert stage_outputs[1][11].n_chars == len(random_text(11, 90))
    mixed_rows = corpus_pipeline.mix_sources(spark, docs, corpus_dir).collect()
    assert {row.doc_id for row in mixed_rows} <= set(stage_outputs[-1]) and abs(
        len(mixed_rows) - 1.5 * 98
    ) <= 2


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    empty_df = create_docs_with_edge_cases(spark, [])[0].limit(0)
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, empty_df, "")).count()
        == 0
    )
