import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    documents,
    random_text,
    create_docs_with_edge_cases,
)
from tunetally.llm import queries, substrings
from tunetally.llm.suffix_arrays import lcp_array, suffix_array


def brute_force_repeats(texts, width):
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        data[start : start + width]
        for data in encoded.values()
        for start in range(len(data) - width + 1)
    )
    expected = {}
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if window_counts[data[start : start + width]] > 1:
                duplicate_mask[start : start + width] = b"x" * width
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        removed_spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        expected[doc_id] = (doc_id, len(data), removed_spans, deduplicated)
    return expected


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=40), st.integers(1, 9), st.binary()
)
def test_suffix_and_lcp_arrays_match_naive_sort(period, repeats, tail):
    text = bytes(period) * repeats + tail
    data = np.frombuffer(text, np.uint8)
    order, rank = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = [text[start:] for start in order]
    expected_lcp = [
        min(len(commonprefix(pair)), 30) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert lcp_array(data, order, rank, 30).tolist() == expected_lcp


@pytest.mark.parametrize(
    "width, shard_bytes", [(400, 1 << 19), (400, 3000), (30, 1000), (6, 9000)]
)
def test_remove_repeated_substrings_matches_brute_force(
    spark, monkeypatch, width, shard_bytes
):
    monkeypatch.setattr(substrings, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(substrings, "PIECES_PER_SLICE", 7)
    rng = random.Random(0)
    passage = random_text(1, 120)
    texts = [
        random_text(seed, 30)
        + passage[rng.randrange(200) : -rng.randrange(1, 200)]
        + random_text(-seed, 9)
        for seed in range(2, 50)
    ]
    texts += [random_text(50, 100)] * 3 + [
        "ab" * 3000,
        "c" * 401,
        "d" * 400,
        "€" * 134,
        "😀" * 101,
    ]
    texts += [random_text(51, 90) + random_text(52, 20_000) + random_text(51, 90)]
    docs, texts_by_id = create_docs_with_edge_cases(spark, texts)
    assert collect_by_id(
        substrings.remove_repeated_substrings(docs, width)
    ) == brute_force_repeats(texts_by_id, width)


def test_ignores_matches_that_span_documents_or_are_too_short(spark):
    docs = documents(
        spark, ["abcd", "efgh", "abcdefgh", "1234567", "1234567"], partitions=1
    )
    assert all(
        not row.removed
        for row in substrings.remove_repeated_substrings(docs, 8).collect()
    )


def test_substring_dedup_job_matches_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    texts = dict(
        queries.read(spark, input_dir, "documents").select("doc_id", "text").collect()
    )
    assert collect_by_id(queries.substring_dedup(spark, input_dir)) == {
        doc_id: (
            doc_id,
            size,
            size - len(deduplicated),
            len(removed_spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, removed_spans, deduplicated in brute_force_repeats(
            texts, 400
        ).values()
    }


def test_empty_table_returns_no_rows(spark):
    assert substrings.remove_repeated_substrings(documents(spark, [])).count() == 0
