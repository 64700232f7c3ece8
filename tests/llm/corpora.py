"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ba ke li mo nu ra se ti vo zu ch é ñ st ing".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count words size rank row listed bucket digest fingerprint copies spans kind value start "
    "shard numbers dropped label score weight position slice"
).split()


def random_text(seed, n_words):
    """Generate `n_words` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(spark, texts, partitions=3):
    """Create a documents DataFrame from an id-to-text mapping or a list of texts."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_docs_with_source(spark, list(rows)).repartition(partitions)


def create_docs_with_source(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.selectExpr("*", "nullif(concat('src', doc_id % 3), 'src2') AS source")


def create_docs_with_edge_cases(spark, texts):
    """Create a documents DataFrame from `texts`, adding edge-case rows and conflicting columns.

    Return the DataFrame and the id-to-text mapping expected after null handling and deduplication.
    """
    expected = dict(enumerate(texts)) | {
        -1: "",
        -2: "",
        -3: " \t\r\n\x0b",
        -4: "twice",
        -5: "b",
    }
    rows = [(doc_id, text) for doc_id, text in expected.items() if doc_id != -1]
    rows += [(-1, None), (-4, "twice"), (-5, "a"), (-5, None), (None, "no id")]
    conflicting_exprs = [f"'clash' AS {name}" for name in CONFLICTING_COLUMNS]
    return (
        create_docs_with_source(spark, rows)
        .selectExpr("*", *conflicting_exprs)
        .repartition(3),
        expected,
    )


def collect_by_id(df, key="doc_id"):
    """Collect rows into a dict indexed by the `key` column, asserting that it is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
