"""Track a feed's processed IDs for deduplication, using an exact bitmap with 64 IDs per row.

Duplicates can arrive arbitrarily late and late rows must be counted, so IDs cannot be expired by a
watermark. IDs are roughly sequential, which keeps the bitmap far smaller than the feed. Unlike a
state store, it is committed atomically with the output tables, and heavily duplicated rows are
aggregated before the shuffle instead of skewing a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, shiftright

from tunetally.functions.dates import truncate_to_month
from tunetally.sources.scratch import materialize


def _word_index(id_column: str) -> Column:
    return shiftright(id_column, 6)


def _bit_mask(id_column: str) -> Column:
    return expr(f"shiftleft(1L, CAST({id_column} & 63 AS INT))")


def build_id_bitmap(df: DataFrame, id_column: str, time_column: str) -> DataFrame:
    """Build a (month, word, bits) bitmap of IDs. Duplicates share a timestamp, and hence a month."""
    grouped = df.groupBy(
        truncate_to_month(time_column).alias("month"),
        _word_index(id_column).alias("word"),
    )
    return grouped.agg(bit_or(_bit_mask(id_column)).alias("bits"))


def drop_seen_rows(
    df: DataFrame, id_column: str, bitmap: DataFrame, seen_bitmap: DataFrame
) -> DataFrame:
    """Drop rows whose ID is in `seen_bitmap`. `bitmap` must be the ID bitmap of `df`.

    The two bitmaps are intersected first, so the anti-join is only against the few duplicate IDs.
    """
    duplicate_bitmap = (
        bitmap.join(
            seen_bitmap.select("month", "word", col("bits").alias("old")),
            ["month", "word"],
        )
        .select("word", col("bits").bitwiseAND(col("old")).alias("bits"))
        .filter(col("bits") != 0)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    same_word = _word_index(id_column) == col("word")
    bit_is_set = _bit_mask(id_column).bitwiseAND(col("bits")) != 0
    return df.join(materialize(duplicate_bitmap), same_word & bit_is_set, "left_anti")
