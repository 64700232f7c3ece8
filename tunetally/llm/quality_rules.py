"""Quality filtering with heuristic rules and a hashed n-gram likelihood ratio, in pure Spark SQL.

Two multinomials over hashed word unigrams and bigrams are fitted, one on trusted documents and one
on the raw corpus (Xie et al., 2023). A document's score is its mean log-likelihood ratio per
n-gram: about 0 or higher for text resembling the trusted set, and negative for text found only in
the raw corpus.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    md5,
    pmod,
    posexplode_outer,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tunetally.llm.tables import (
    document_texts,
    materialize_ids,
    materialize,
    materialize_with_metric,
)
from tunetally.llm.text import WORD_PATTERN, let, words
from tunetally.operators.skew import enable_skew_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = r"[#*$%&|<>]"

_COPY, _TRUSTED = range(2)


def fit_log_ratios(
    raw_docs: DataFrame,
    trusted_ids: DataFrame,
    external_docs: DataFrame | None = None,
    n_buckets: int = 1 << 16,
    prior: float = 5.0,
) -> DataFrame:
    """Estimate the `log_ratio` of trusted to raw probability for each n-gram hash `bucket`.

    The trusted set is the rows of `raw_docs` whose `doc_id` is in `trusted_ids`, plus all of
    `external_docs`, which do not count as part of the raw corpus. Null, unknown and duplicate ids
    have no effect.

    Both distributions are counted in one pass. Texts are deduplicated within each input, so
    duplicating a text does not change its score. A bucket's trusted count is compared with the
    count expected from its raw frequency, and `prior` is added to both to smooth rare buckets. If
    there are no trusted words, all ratios are 0.
    """
    texts = _deduplicate_texts(raw_docs, trusted_ids).withColumn("raw", lit(True))
    if external_docs is not None:
        texts = texts.unionByName(
            _deduplicate_texts(external_docs, external_docs).withColumn(
                "raw", lit(False)
            )
        )
    flag_cols = ["raw", "trusted"]
    counts = (
        _explode_ngram_buckets(
            texts.select(*flag_cols, words("text").alias("words")), n_buckets
        )
        .groupBy("bucket")
        .agg(*(count_if(flag).alias(flag) for flag in flag_cols))
    )
    all_buckets = raw_docs.sparkSession.range(n_buckets).toDF("bucket")
    bucket_counts, totals = materialize_with_metric(
        all_buckets.join(counts, "bucket", "left").fillna(0),
        array(*map(F.sum, flag_cols)),
    )
    raw_total, trusted_total = totals
    expected = col("raw") * (trusted_total / raw_total if raw_total else 0.0)
    log_ratio = log((col("trusted") + prior) / (expected + prior))
    return bucket_counts.select("bucket", log_ratio.alias("log_ratio"))


def evaluate_quality(
    docs: DataFrame, log_ratios: DataFrame, threshold: float = -0.15
) -> DataFrame:
    """Return each document's rule metrics, mean `log_ratio` per n-gram, and `kept` flag.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that contain a word
    and duplicate an earlier line) and `n_repeat_words` (words covered by repeated trigrams).
    `base_failed` flags documents with fewer than `MIN_WORDS` words, or with more than
    `MAX_REPEAT_PERCENT` of them repeated. Any other document is kept if its ratio is at least
    `threshold`. If the caller selects only the flags, metrics that cannot affect them are skipped.

    Input rows are normalized as described in `tables`. A text without words has metrics and a ratio
    of 0 and is not kept, texts are never truncated, and empty input returns no rows.
    """
    log_ratios = materialize_ids(log_ratios)
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_words = size("words").cast("long")
    n_dup_trigrams = col("surplus")
    n_repeat_words = when(
        n_dup_trigrams > 0, _count_repeated_words(col("words"), col("windows"))
    ).otherwise(0)
    counts = {
        "n_words": n_words,
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": n_repeat_words,
    }

    def exceeds_repeat_limit(n: Column) -> Column:
        return 100 * n.cast("long") > MAX_REPEAT_PERCENT * n_words

    # Check a cheap upper bound first: a duplicate trigram covers three words, and its first
    # occurrence at most three more.
    base_failed = (n_words < MIN_WORDS) | (
        exceeds_repeat_limit(6 * n_dup_trigrams) & exceeds_repeat_limit(n_repeat_words)
    )
    rules = {name: n.cast("long") for name, n in counts.items()} | {
        "base_failed": base_failed
    }
    doc_metrics = (
        document_texts(docs)
        .withColumn("words", words("text"))
        .withColumn("windows", _trigram_hashes(col("words")))
        .withColumn(
            "surplus", size("windows").cast("long") - size(array_distinct("windows"))
        )
        .select("doc_id", "words", *(rule.alias(name) for name, rule in rules.items()))
    )
    log_ratio = F.round(coalesce(avg("log_ratio"), lit(0.0)), 9)
    scored = (
        _explode_ngram_buckets(doc_metrics, log_ratios.count())
        .join(log_ratios, "bucket", "left")
        .groupBy("doc_id")
        .agg(*(first(name).alias(name) for name in rules), log_ratio.alias("log_ratio"))
    )
    is_kept = ~col("base_failed") & (col("log_ratio") >= threshold)
    return scored.select("doc_id", *rules, is_kept.alias("kept"), "log_ratio")


def _deduplicate_texts(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return each distinct `text`, flagged as `trusted` if any document with that text is trusted.

    Duplicates and flags are computed on digests, so the full texts go through only one join.
    """
    texts = document_texts(docs)
    trusted_flags = (
        trusted_ids.select("doc_id").distinct().withColumn("listed", lit(True))
    )
    digests = texts.select("doc_id", md5("text").alias("digest"))
    digests = materialize(digests.join(trusted_flags, "doc_id", "left"))
    digest_groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"),
        count("*").alias("copies"),
        bool_or("listed").alias("trusted"),
    )
    duplicate_groups = enable_skew_join(
        digest_groups.filter(col("copies") > 1), "digest"
    )
    duplicates = digests.join(duplicate_groups, "digest").filter(
        col("doc_id") > col("first")
    )
    roles = duplicates.select("doc_id", lit(_COPY).alias("role")).union(
        digest_groups.filter("trusted").select("first", lit(_TRUSTED))
    )
    role = col("role")
    return (
        texts.join(materialize_ids(roles), "doc_id", "left")
        .filter(~role.eqNullSafe(_COPY))
        .select("text", role.eqNullSafe(_TRUSTED).alias("trusted"))
    )


def _explode_ngram_buckets(df: DataFrame, n_buckets: int) -> DataFrame:
    """Explode `words` into one row per unigram and bigram, each with its hash `bucket`.

    A text without words gets a null bucket. Dropping it would make Spark tokenize all texts twice.
    """
    prev_word = coalesce(get("words", col("position") - 1), lit(" "))
    hashes = array(xxhash64("word"), xxhash64(prev_word, "word"))
    other_cols = [name for name in df.columns if name != "words"]
    bucket = when(col("position").isNotNull(), pmod("hash", lit(n_buckets)))
    return (
        df.select("*", posexplode_outer("words").alias("position", "word"))
        .select(*other_cols, "position", explode(hashes).alias("hash"))
        .select(*other_cols, bucket.alias("bucket"))
    )


def _trigram_hashes(words: Column) -> Column:
    """Hash each word trigram, preserving order."""
    hashes = words
    for start in (2, 3):
        shifted_words = F.slice(words, start, size(words))
        hashes = zip_with(
            hashes, shifted_words, lambda prefix, word: xxhash64(prefix, word)
        )
    return F.slice(hashes, 1, greatest(size(words) - 2, lit(0)))


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Trigrams are first sorted as packed longs, with the hash in the high 32 bits and the position in
    the low 32 bits. Only those with matching hashes are then compared by text.
    """

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, pos + 1, 3)).alias("text"), pos.alias("at")
        )

    packed_trigrams = transform(hashes, lambda h, pos: shiftleft(h, 32).bitwiseOR(pos))
    candidates = _filter_duplicates(
        packed_trigrams, lambda packed: shiftright(packed, 32)
    )
    repeated = _filter_duplicates(
        transform(candidates, unpack_trigram), lambda trigram: trigram["text"]
    )
    covered_positions = transform(
        repeated["at"], lambda pos: array(pos, pos + 1, pos + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose `key` occurs more than once. `key` must be their primary sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_adjacent_duplicates)
