"""Monthly play counts from the play log, which excludes the open month's counters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lag,
    lead,
    lower,
    row_number,
    sequence,
    when,
)

from tunetally.operators.frames import upsert_additive, main_credits, with_month_text


def _sum_monthly_plays(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key, "month").agg(F.sum("plays").alias("plays"))


def drop_null_months(play_log: DataFrame) -> DataFrame:
    """Drop play log rows whose month could not be parsed."""
    return play_log.filter(col("month").isNotNull())


def song_plays(play_log: DataFrame) -> DataFrame:
    """Sum plays per song and month across month formats, including songs not in the catalog."""
    return _sum_monthly_plays(play_log, "song_id")


def artist_plays(play_log: DataFrame, song_credits: DataFrame) -> DataFrame:
    """Sum plays per artist and month. A song counts in full for each of its main artists.

    The log is pre-aggregated to avoid join fan-out on songs with many log rows and many artists.
    """
    return _sum_monthly_plays(
        song_plays(play_log).join(main_credits(song_credits), "song_id"), "artist_id"
    )


def album_plays(play_log: DataFrame, songs: DataFrame) -> DataFrame:
    """Sum plays per album and month, counting only songs still in the catalog."""
    return _sum_monthly_plays(play_log.join(songs, "song_id"), "album_id")


def upsert_play_log(play_log: DataFrame, new_plays: DataFrame) -> DataFrame:
    """Add `new_plays` (song_id, month, plays) to the log, returning one row per song and month."""
    return with_month_text(
        upsert_additive(play_log, new_plays, ["song_id", "month"], "plays")
    )


def artist_trends(play_log: DataFrame, song_credits: DataFrame) -> DataFrame:
    """Return each artist's monthly plays with month-over-month change, rolling and running totals.

    Gaps between an artist's first and last month are zero-filled. Each window partition has one
    row per calendar month, regardless of how many songs the artist has.
    """
    artist_window = Window.partitionBy("artist_id").orderBy("month")
    fill_until = coalesce(
        add_months(lead("month").over(artist_window), -1), col("month")
    )
    months = sequence("logged_month", "silent_until", expr("INTERVAL 1 MONTH"))
    is_logged = col("month") == col("logged_month")
    gap_filled = (
        artist_plays(drop_null_months(play_log), song_credits)
        .withColumn("silent_until", fill_until)
        .withColumnRenamed("month", "logged_month")
        .withColumn("month", explode(months))
        .withColumn("plays", when(is_logged, col("plays")).otherwise(0))
    )
    return gap_filled.select(
        "artist_id",
        "month",
        "plays",
        (col("plays") - lag("plays").over(artist_window)).alias("plays_change"),
        F.sum("plays").over(artist_window.rowsBetween(-2, 0)).alias("plays_3m"),
        F.sum("plays").over(artist_window).alias("plays_to_date"),
    )


def genre_charts(
    play_log: DataFrame, songs: DataFrame, song_genres: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` most played songs per lowercase genre and month, tie-broken by song id.

    Spark also applies the `row_number` limit before the shuffle, so a chart's task receives only
    the top rows of each input partition. Titles are joined only for songs that make the chart.
    """
    genres = (
        song_genres.filter(col("genre").isNotNull())
        .select("song_id", lower("genre").alias("genre"))
        .distinct()
    )
    rank_window = Window.partitionBy("genre", "month").orderBy(desc("plays"), "song_id")
    return (
        song_plays(drop_null_months(play_log))
        .filter(col("plays") > 0)
        .join(genres, "song_id")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .join(songs, "song_id")
        .select("genre", "month", "position", "song_id", "title", "plays")
    )
