import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.llm.corpora import (
    WORD_PATTERN,
    collect_by_id,
    documents,
    random_text,
    create_docs_with_edge_cases,
)
from tunetally.llm import families, jaccard, queries, tables
from tunetally.llm.components import connected_components

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(texts, width, threshold):
    shingles = {}
    for doc_id, text in texts.items():
        words = WORD_PATTERN.findall(text.translate(ASCII_LOWERCASE_MAP))
        n_shingles = max(len(words) - width + 1, bool(words))
        shingles[doc_id] = {
            hash(tuple(words[i : i + width])) for i in range(n_shingles)
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    degrees = dict.fromkeys(shingles, 0)
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and overlap >= threshold * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            degrees[left_id] += 1
            degrees[right_id] += 1
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return {
        key: (key, len(shingles[key]), min(clusters[key]), degrees[key])
        for key in shingles
    }


def generate_near_duplicates(seed, n_words, n_variants):
    """Generate a base text and `n_variants` near-duplicates.

    Each variant is an earlier text with up to two words replaced, inserted or deleted.
    """
    rng = random.Random(seed)
    variants = [random_text(seed, n_words).split()]
    for _ in range(n_variants):
        words = list(rng.choice(variants))
        pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[pos : pos + rng.randint(0, 2)] = rng.choices(
            ["x", "y", "z"], k=rng.randint(0, 2)
        )
        variants.append(words)
    return [" ".join(words) for words in variants]


@pytest.mark.parametrize("width, threshold", [(3, "0.9"), (5, "0.8"), (1, "0.5")])
def test_clusters_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(families, "MAX_MEMBERS", 4)
    monkeypatch.setattr(jaccard, "STRIP_ENTRIES", 5)
    monkeypatch.setattr(tables, "MAX_BROADCAST_IDS", 0)
    texts = [
        text
        for seed in range(8)
        for text in generate_near_duplicates(seed, 4 + 12 * seed, 40)
    ]
    texts += [f"{random_text(100, 60)} {random_text(seed, seed)}" for seed in range(30)]
    texts += [
        "Two Words",
        "two\twords\n",
        "words two",
        "É",
        "é",
        "a a a a a a",
        "a a a a a a a",
    ]
    texts += [random_text(200, 60_000), random_text(200, 59_000)]
    random.Random(0).shuffle(texts)
    docs, expected_texts = create_docs_with_edge_cases(spark, texts)
    result = collect_by_id(
        jaccard.cluster_near_duplicates(docs, width, float(threshold))
    )
    assert result == brute_force_clusters(expected_texts, width, Fraction(threshold))


def test_packed_shingle_counts_are_exact_and_hot_key_does_not_skew_shards():
    rng = random.Random(0)
    shingle_pool = [rng.randrange(-(2**47), 2**47) for _ in range(3000)]
    shingle_sets = [
        [],
        *([7, *rng.sample(shingle_pool, rng.randrange(4))] for _ in range(2000)),
        [],
    ]
    batch = pa.record_batch(
        {"doc_id": range(len(shingle_sets)), "screened": shingle_sets}
    )
    partitioned = pa.Table.from_batches(
        jaccard._partition_shingles([batch[:1], batch[1:]], 8, 700)
    )
    shards = [
        partitioned.filter(pc.field("shard") == shard)
        for shard in partitioned["shard"].unique()
    ]
    shared_counts = Counter()
    for shard in shards:
        shared_counts.update(
            dict(zip(*jaccard._count_shared_shingles(shard).to_pydict().values()))
        )
        assert (
            sum(map(len, shard["holders"].to_pylist() + shard["settled"].to_pylist()))
            < 8 * 1000
        )

    doc_freq = Counter(shingle for shingles in shingle_sets for shingle in shingles)
    assert shared_counts == Counter(
        doc_id
        for doc_id, shingles in enumerate(shingle_sets)
        for s in shingles
        if doc_freq[s] > 1
    )
    assert partitioned.num_rows < 100


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(12)]
    docs = documents(spark, [" ".join(words[:n_words]) for n_words in (12, 11, 10, 12)])
    result = collect_by_id(jaccard.cluster_near_duplicates(docs, 3, 0.9))
    assert result == {
        0: (0, 10, 0, 2),
        1: (1, 9, 0, 2),
        2: (2, 8, 2, 0),
        3: (3, 10, 0, 2),
    }


def test_job_matches_brute_force(spark, data_dir):
    sf_dir = str(data_dir / "sf0.001")
    texts = dict(
        queries.read(spark, sf_dir, "documents").select("doc_id", "text").collect()
    )
    expected = brute_force_clusters(texts, 3, Fraction(9, 10))
    assert collect_by_id(queries.jaccard_join(spark, sf_dir)) == expected


def test_empty_input_returns_no_rows(spark):
    assert jaccard.cluster_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_on_random_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1000, leaf) for leaf in range(900, 950)),
        (7, 7),
    ]
    component_ids = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert component_ids == dict.fromkeys(path_nodes, 0) | dict.fromkeys(
        [1000, *range(900, 950)], 900
    )
