"""Skew-tolerant joins and ordered windows that stay parallel when a table has hot keys.

Aggregations need no special handling, because they partially aggregate before the shuffle. Spark
cannot split a window partition at all, and splits a skewed join only under a condition that
`enable_skew_join` restores.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    last,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tunetally.functions.money import zero_if_null
from tunetally.sources.scratch import materialize

# Maximum number of rows in one group that a single task should sort.
MAX_GROUP_ROWS_KEY = "spark.tunetally.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 20_000

# Expected number of rows sampled from a group at that limit when estimating group sizes.
_PROBED_ROWS = 200


def enable_skew_join(df: DataFrame, key: str) -> DataFrame:
    """Allow adaptive query execution to split a skewed join to `df` on the string column `key`.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was just
    grouped or joined on the key skips that shuffle; a computed copy of the key forces it again.
    """
    return df.withColumn(key, concat(key, lit("")))


def left_join_many(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Perform a one-to-many left join that tolerates skew in `children`.

    Spark can neither split the right side of a left join nor broadcast its left side. It can do
    both for an inner join, so this uses one and unions in the unmatched parents separately.
    """
    matched = enable_skew_join(parents, key).join(children, key)
    unmatched = parents.join(matched.select(key).distinct(), key, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def null_safe_lookup(rows: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join the string `key` to the first column of `lookup_df` and add its second column.

    A plain left join shuffles all null keys to one partition. To avoid that skew, null keys are
    salted with a hash of the row, and any accidental matches are discarded.
    """
    value_column = lookup_df.columns[1]
    salt = xxhash64(*rows.columns).cast("string")
    keyed_lookup = enable_skew_join(
        lookup_df.toDF("listed_key", value_column), "listed_key"
    )
    joined = rows.join(keyed_lookup, coalesce(key, salt) == col("listed_key"), "left")
    return joined.select(
        *rows.columns, when(key.isNotNull(), col(value_column)).alias(value_column)
    )


def has_hot_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group is too large for a plain window. Triggers one count by `keys`."""
    max_group_size = rows.groupBy(*keys).count().agg(F.max("count")).first()[0]
    return (max_group_size or 0) > _get_max_group_rows(rows)


def isolate_hot_groups(
    rows: DataFrame, key: str, transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply `transform(rows, hot)` separately to hot groups and the rest, then union the results.

    Only hot groups pay for range partitioning. Every row takes one of the two paths, which must
    produce the same result. Group sizes can therefore be estimated from a sample, as in range
    partitioning, which shuffles only a small fraction of the keys.
    """
    max_group_rows = _get_max_group_rows(rows)
    sample_fraction = _PROBED_ROWS / max(max_group_rows, _PROBED_ROWS)
    sample_counts = (
        rows.select(key).sample(sample_fraction, seed=0).groupBy(key).count()
    )
    hot_keys = sample_counts.filter(
        col("count") > max_group_rows * sample_fraction
    ).select(key)
    if hot_keys.isEmpty():
        return transform(rows, False)
    hot_keys = materialize(hot_keys)
    non_hot_result = transform(rows.join(hot_keys, key, "left_anti"), False)
    return non_hot_result.unionByName(
        transform(rows.join(hot_keys, key, "left_semi"), True)
    )


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], hot: bool
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    With `hot`, rows are numbered within each range partition and offset by the group's row count
    in the preceding partitions. The result is the same either way.
    """
    if not hot:
        group_window = Window.partitionBy(*keys).orderBy(*order)
        unbounded_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.withColumns(
            {
                "position": row_number().over(group_window),
                "group_size": count("*").over(unbounded_window),
            }
        )
    partitioned = _range_partition(rows, keys, order)
    offsets = (
        partitioned.groupBy(*keys, "slice")
        .count()
        .select(
            *keys,
            "slice",
            zero_if_null(
                F.sum("count").over(_preceding_rows_window(keys, ["slice"]))
            ).alias("shift"),
            F.sum("count").over(Window.partitionBy(*keys)).alias("group_size"),
        )
    )
    local_row_number = row_number().over(
        Window.partitionBy(*keys, "slice").orderBy(*order)
    )
    position = (col("shift") + local_row_number).alias("position")
    return partitioned.join(offsets, [*keys, "slice"]).select(
        *rows.columns, position, "group_size"
    )


def with_history(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot: bool,
    latest: Mapping[str, str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    `latest` maps new columns to the columns whose last non-null value they take, and `totals` maps
    new columns to the columns they sum. With `hot`, each range partition of a group is scanned
    independently, starting from the aggregates of the preceding partitions.
    """
    if not hot:
        return rows.withColumns(
            _running_aggregates(_preceding_rows_window(keys, order), latest, totals)
        )
    partitioned = _range_partition(rows, keys, order)
    partition_summaries = partitioned.groupBy(*keys, "slice").agg(
        *(
            max_by(source, when(col(source).isNotNull(), struct(*order))).alias(source)
            for source in latest.values()
        ),
        *(F.sum(source).alias(source) for source in totals.values()),
    )
    preceding_aggs = _running_aggregates(
        _preceding_rows_window(keys, ["slice"]), latest, totals
    )
    initial_values = partition_summaries.select(
        *keys,
        "slice",
        struct(*(value.alias(name) for name, value in preceding_aggs.items())).alias(
            "start"
        ),
    )
    local_aggs = _running_aggregates(
        _preceding_rows_window([*keys, "slice"], order), latest, totals
    )
    combined_aggs = {
        name: coalesce(local_aggs[name], col("start")[name]) for name in latest
    }
    combined_aggs |= {name: local_aggs[name] + col("start")[name] for name in totals}
    return (
        partitioned.join(initial_values, [*keys, "slice"])
        .withColumns(combined_aggs)
        .drop("slice", "start")
    )


def _get_max_group_rows(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS))
    )


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range partition the rows so a large group spans many partitions, identified by `slice`.

    Partition boundaries vary between evaluations, so the result is materialized.
    """
    partitioned = rows.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn("slice", spark_partition_id()))


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_aggregates(
    window, latest: Mapping[str, str], totals: Mapping[str, str]
) -> dict[str, Column]:
    return {
        **{
            name: last(source, ignorenulls=True).over(window)
            for name, source in latest.items()
        },
        **{
            name: zero_if_null(F.sum(source).over(window))
            for name, source in totals.items()
        },
    }
