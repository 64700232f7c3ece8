"""Detect PII with regular expressions and bootstrapped context patterns, in pure Spark SQL.

Valid emails, IP addresses, card numbers and phone numbers are the seeds. The words around a seed
form a context pattern, such as "call me at _". Patterns and instances form a bipartite graph that
is scored iteratively, as in Snowball (Agichtein and Gravano, 2000): a pattern's confidence is the
fraction of its instances that are known, and the other instances of a confident pattern become
known. This finds identifiers that no regex covers, which in turn yield more patterns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    inline,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from tunetally.llm.tables import document_texts, materialize, materialize_with_metric
from tunetally.llm.text import let
from tunetally.operators.skew import enable_skew_join

# Seed regexes, in tie-break order for spans with the same start. The lookbehinds and possessive
# quantifiers do not change the matches; they avoid quadratic time and stack overflows on long runs.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PII_KINDS = list(PII_PATTERNS)

# A candidate identifier is a token of six or more characters containing a digit or an at sign.
_TOKEN_CHARACTER = r"[\p{L}\p{N}@._/+-]"
_CANDIDATE_PATTERN = (
    rf"(?<!{_TOKEN_CHARACTER})(?=[\p{{L}}._/+-]*+[\p{{N}}@])"
    rf"{_TOKEN_CHARACTER}{{5,}}[\p{{L}}\p{{N}}]"
)
_OCTET_PATTERN = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CONTEXT_CHARS = 80


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.7,
    min_support: int = 3,
    max_iterations: int = 4,
) -> DataFrame:
    """Return each document's PII `spans`: `start`, `kind`, `end`, `is_seed_format`, `confidence`.

    Offsets are in code points, and ends are exclusive. Spans are sorted by start, then in
    `PII_KINDS` order. Every valid match of `PII_PATTERNS` is a span; discovered spans are added if
    they overlap none of those. `seeds` (`kind`, `value`) supplies additional known identifiers,
    which may be of new kinds. A context pattern is used if it reaches `min_confidence` with at
    least `min_support` distinct known instances of one kind. Scoring stops when an iteration finds
    nothing new, or after `max_iterations`, which limits semantic drift from the seeds.

    Input rows are normalized as described in `tables`. An empty text has no spans, texts are never
    truncated, confidence ties go to the lexicographically last kind, and empty input returns no
    rows.
    """
    texts = document_texts(docs)
    mentions = materialize(_extract_mentions(texts))
    seed_mentions = mentions.filter(col("kind").isNotNull())
    known = seed_mentions.select("kind", "value")
    if seeds is not None:
        known = known.unionByName(seeds.select("kind", "value").dropna())
    known = known.withColumn("confidence", lit(1.0))
    edges = materialize(
        mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    )

    known, n_known = materialize_with_metric(_most_likely_kinds(known), count("*"))
    for _ in range(max_iterations):
        patterns = _select_confident_patterns(edges, known, min_confidence, min_support)
        extracted = edges.join(enable_skew_join(patterns, "pattern"), "pattern").drop(
            "pattern"
        )
        prev_n_known = n_known
        known, n_known = materialize_with_metric(
            _most_likely_kinds(known.unionByName(extracted)), count("*")
        )
        if n_known == prev_n_known:
            break

    discovered = mentions.filter(col("kind").isNull()).drop("kind").join(known, "value")
    detections = seed_mentions.withColumns(
        {"confidence": lit(1.0), "is_seed_format": lit(True)}
    )
    detections = detections.unionByName(
        discovered.withColumn("is_seed_format", lit(False))
    )
    kind_order = array_position(lit(PII_KINDS), col("kind")).alias("place")
    span = struct("start", kind_order, "kind", "end", "is_seed_format", "confidence")
    sorted_spans = transform(
        sort_array(collect_list(span)), lambda s: s.dropFields("place")
    )
    spans = detections.groupBy("doc_id").agg(sorted_spans.alias("spans"))
    all_docs = texts.select("doc_id").join(spans, "doc_id", "left")
    return all_docs.withColumn("spans", coalesce("spans", array()))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of `kind:start:end`."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract valid seed matches, plus candidates that overlap none of them (with a null `kind`).

    Splitting a text on a regex yields the gaps between its matches. The gaps provide each match's
    context, and a running sum of gap and match lengths gives the offsets.
    """
    text = col("text")

    def find_matches(kind: str | None, pattern: str, precondition: Column) -> Column:
        regex_matches = let(
            regexp_extract_all(text, lit(pattern), 0),
            lambda values: when(
                size(values) > 0,
                let(split(text, pattern), lambda gaps: _with_context(values, gaps)),
            ),
        )
        kind_col = lit(kind).cast("string")
        return struct(
            kind_col.alias("kind"), when(precondition, regex_matches).alias("found")
        )

    always_true = lit(True)
    preconditions = {"email": text.contains("@"), "phone": text.contains("+")}
    seed_matches = [
        find_matches(kind, pattern, preconditions.get(kind, always_true))
        for kind, pattern in PII_PATTERNS.items()
    ]
    matches = (
        texts.filter(text.rlike(r"[\p{N}@]"))
        .select(
            "doc_id",
            inline(
                array(
                    *seed_matches, find_matches(None, _CANDIDATE_PATTERN, always_true)
                )
            ),
        )
        .select("doc_id", "kind", inline("found"))
        .repartition("doc_id")
    )
    length = F.length("value")
    end = F.sum(col("gap") + length).over(
        Window.partitionBy("doc_id", "kind").orderBy("number")
    )
    valid_matches = matches.withColumns({"start": end - length, "end": end}).filter(
        _is_valid_match()
    )

    is_seed = col("kind").isNotNull()
    doc_window = Window.partitionBy("doc_id")
    prev_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = (prev_seed_end > col("start")) | (next_seed_start < col("end"))
    return (
        valid_matches.withColumn("overlaps", coalesce(overlaps, lit(False)))
        .filter(is_seed | ~col("overlaps"))
        .select(
            "doc_id",
            "kind",
            "start",
            "end",
            "value",
            _context_patterns().alias("patterns"),
        )
    )


def _with_context(values: Column, gaps: Column) -> Column:
    return transform(
        values,
        lambda value, i: struct(
            i.alias("number"),
            value.alias("value"),
            F.length(gaps[i]).alias("gap"),
            right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
            left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
        ),
    )


def _is_valid_match() -> Column:
    kind, value = col("kind"), col("value")
    digits = regexp_replace(value, "[^0-9]", "")
    is_card = when(
        F.length(digits).between(14, 19), call_function("luhn_check", digits)
    )
    return (
        when(kind == "ip", value.rlike(rf"^{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}$"))
        .when(kind == "card", is_card.otherwise(False))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _context_patterns() -> Column:
    """Build a mention's context patterns: two neighbouring tokens, or one and the value's shape."""

    def context_token(column_name: str, position: int) -> Column:
        tokens = regexp_extract_all(lower(column_name), lit(r"\p{L}+|[=#:]"), 0)
        return try_element_at(tokens, lit(position))

    shape = regexp_replace(regexp_replace("value", r"\p{L}+", "a"), r"\p{N}", "9")
    slot = lit(" _ ")
    shape_slot = concat(lit(" <"), shape, lit("> "))
    space = lit(" ")
    prev_token = context_token("before", -1)
    next_token = context_token("after", 1)
    return array_compact(
        array(
            concat(context_token("before", -2), space, prev_token, slot),
            concat(prev_token, slot, next_token),
            concat(slot, next_token, space, context_token("after", 2)),
            concat(prev_token, shape_slot),
            concat(shape_slot, next_token),
        )
    )


def _select_confident_patterns(
    edges: DataFrame, known: DataFrame, min_confidence: float, min_support: int
) -> DataFrame:
    """Return the patterns that mostly extract a single `kind`, with their `confidence`.

    A pattern's confidence is the summed confidence of its known instances of that kind, divided by
    its total instance count plus one. This smoothing keeps rare patterns from reaching certainty.
    """
    by_kind = (
        edges.join(known, "value", "left")
        .groupBy("pattern", "kind")
        .agg(count("*").alias("instances"), F.sum("confidence").alias("mass"))
    )
    best = F.max(struct("mass", "kind", "instances"))
    confidence = F.round(best["mass"] / (F.sum("instances") + 1), 9)
    return (
        by_kind.groupBy("pattern")
        .agg(
            best["kind"].alias("kind"),
            confidence.alias("confidence"),
            best["instances"].alias("support"),
        )
        .filter((col("confidence") >= min_confidence) & (col("support") >= min_support))
        .drop("support")
    )


def _most_likely_kinds(instances: DataFrame) -> DataFrame:
    best = instances.groupBy("value").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best.select("value", "best.*")
