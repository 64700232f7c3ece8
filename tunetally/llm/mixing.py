"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 1.4 times its word count, every document gets one guaranteed copy. The
remaining 0.4 is a sample with a fixed word budget: documents are ranked by random odds divided by
their inclusion odds, and selected in rank order until the budget is reached.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tunetally.llm.tables import materialize_ids, deduplicate_by_key, materialize
from tunetally.llm.text import word_count
from tunetally.operators.skew import add_row_numbers, with_history

_RANDOM_BITS = 52


def cycling_weights(weights: Sequence[float]) -> Callable[[DataFrame], DataFrame]:
    """Return a function that assigns `weights` to sources round-robin.

    Sources are sorted in code point order, nulls last.
    """

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = add_row_numbers(
            sources, [], [col("source").asc_nulls_last()], hot=True
        )
        weight_index = ((col("position") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns, lit(list(weights))[weight_index].alias("weight")
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame],
    budget_factor: float = 1.5,
    max_copies: int = 2,
    importance_fn: Callable[[Column], Column] = sqrt,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns `doc_id`, `size` in words, `source_size`, the source's `target`, the words `taken`,
    `copies` and `source`. `weight_fn` adds a `weight` column to a DataFrame of sources. A budget of
    `budget_factor` times the total word count is allocated by weight. Each source is capped at
    `max_copies` times its own size, and the excess is redistributed. Within a source, the
    probability of an extra sampled copy is proportional to `importance_fn(size)`. A source deviates
    from its target by at most half a document.

    Input rows are normalized as described in `tables`. A null source forms its own group, a null
    weight counts as 0, documents without words are never selected, rank ties are broken by
    `doc_id`, and empty input returns no rows. The random draw depends only on `seed` and `doc_id`,
    so it is deterministic across reruns and task retries.
    """
    copies = _copy_count(col("sampled"))
    return _sample_documents(
        docs, weight_fn, budget_factor, max_copies, importance_fn, seed
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        "source",
    )


def mix_documents(
    docs: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame],
    budget_factor: float = 1.5,
    max_copies: int = 2,
    importance_fn: Callable[[Column], Column] = sqrt,
    seed: int = 0,
) -> DataFrame:
    """Return the same rows as `plan_mix` followed by `apply_mix`, without joining to the plan.

    A source's sample is all its documents up to a cutoff rank, so each row needs only its source's
    cutoff. That join does not shuffle the texts unless there are too many sources to broadcast.
    """
    source_key = coalesce(md5(col("source").cast("string")), lit("")).alias(
        "source_key"
    )
    sort_key = struct("rank", "doc_id")
    cutoffs = (
        _sample_documents(
            docs, weight_fn, budget_factor, max_copies, importance_fn, seed
        )
        .groupBy(source_key, "certain", "sample_size", "mass")
        .agg(F.max(when(col("sampled"), sort_key)).alias("cutoff"))
    )
    copies = _copy_count(coalesce(sort_key <= col("cutoff"), lit(False))).cast("int")
    return (
        deduplicate_by_key(docs)
        .drop("copy")
        .select(
            struct("*").alias("row"),
            "doc_id",
            source_key,
            word_count("text").alias("size"),
        )
        .join(materialize_ids(cutoffs), "source_key")
        .withColumn("importance", importance_fn(col("size")))
        .withColumn("rank", _pareto_rank(seed))
        .select(
            "row.*", explode(when(copies > 0, sequence(lit(1), copies))).alias("copy")
        )
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document as specified by `plan`, numbering the copies from 1 in `copy`.

    An existing `copy` column in `docs` is overwritten.
    """
    copy_counts = plan.filter(col("copies") > 0).select(
        "doc_id", col("copies").alias("copy")
    )
    selected_docs = deduplicate_by_key(docs).drop("copy").join(copy_counts, "doc_id")
    return selected_docs.withColumn("copy", explode(sequence(lit(1), "copy")))


def _sample_documents(
    docs: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame],
    budget_factor: float,
    max_copies: int,
    importance_fn: Callable[[Column], Column],
    seed: int,
) -> DataFrame:
    """Return each document's guaranteed copies (`certain`), `rank`, `sampled` and source totals."""
    doc_sizes = materialize(
        deduplicate_by_key(docs.select("doc_id", "text", "source")).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    ).withColumn("importance", importance_fn(col("size")))
    source_totals = doc_sizes.groupBy("source").agg(
        F.min("doc_id").alias("source_id"),
        F.sum("size").alias("source_size"),
        F.sum(col("size") * col("importance")).alias("mass"),
    )
    sources = _allocate_targets(
        materialize(weight_fn(source_totals)), budget_factor, max_copies
    )
    sources = sources.withColumnRenamed("source", "name")

    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    ranked = (
        doc_sizes.join(sources, col("source").eqNullSafe(col("name")))
        .withColumn("certain", floor(sampling_rate))
        .withColumn("sample_size", col("target") - col("certain") * col("source_size"))
        .withColumn("rank", _pareto_rank(seed))
    )
    running_totals = with_history(
        ranked,
        ["source_id"],
        ["rank", "doc_id"],
        hot=True,
        latest={},
        totals={"ahead": "size"},
    )
    return running_totals.withColumn(
        "sampled", col("ahead") + col("size") / 2 < col("sample_size")
    )


def _copy_count(is_sampled: Column) -> Column:
    return when(col("size") > 0, col("certain") + is_sampled.cast("long")).otherwise(0)


def _allocate_targets(
    sources: DataFrame, budget_factor: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by water-filling.

    The words per unit of weight increase until the uncapped sources use up the remaining budget.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (budget_factor * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _pareto_rank(seed: int) -> Column:
    """Return random odds over inclusion odds: 0 at probability 1, infinity at probability 0."""
    random_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _RANDOM_BITS)
    uniform = (random_bits + 0.5) / float(1 << _RANDOM_BITS)
    inclusion_prob = least(
        try_divide(col("sample_size") * col("importance"), "mass"), lit(1.0)
    )
    rank = try_divide(uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob)
    return coalesce(rank, lit(float("inf")))
