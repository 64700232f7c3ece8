"""Label and artist royalty calculations.

A song's gross is its royalty rate times its plays. The service pays the gross to the label of each
main artist, in full and once per main credit. Labels then pass a percentage of it on to everyone
who performs on the song. Neither `royalty_paid` nor an artist's status affects any amount.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    isnull,
    lit,
    raise_error,
    when,
)

from tunetally.defaults import ARTIST_PERCENT
from tunetally.functions.money import (
    equal_share,
    from_cents,
    to_money,
    percent_of,
    to_cents,
)
from tunetally.operators.frames import filter_earners_by_type, main_credits, union_all
from tunetally.operators.skew import isolate_hot_groups, left_join_many, add_row_numbers
from tunetally.schemas import EARNER_BOOK, LABEL

# Maximum gross per song whose shares can be computed in 64-bit cents without overflow.
MAX_GROSS = 9 * 10**14


def gross_royalty(count_column: str = "current_plays") -> Column:
    """Return the royalty rate multiplied by `count_column`."""
    return col("royalty_rate") * col(count_column)


def guard_gross_overflow(songs: DataFrame) -> DataFrame:
    """Make `current_plays` raise an error naming the song if its absolute gross exceeds `MAX_GROSS`."""
    error_message = format_string(
        "song %s cannot be paid: %s plays at %s; correct its counter or rate with update_songs",
        "song_id",
        "current_plays",
        "royalty_rate",
    )
    overflow_check = when(
        F.abs(gross_royalty()) > MAX_GROSS, raise_error(error_message)
    )
    return songs.withColumn(
        "current_plays", overflow_check.otherwise(col("current_plays"))
    )


def pool_cents(rate_cents: Column, plays: Column, percent: int) -> Column:
    """Return the performers' share of a song's gross in cents, or 0 if the gross is negative."""
    is_negative = (rate_cents < 0) != (plays < 0)
    return when(is_negative, 0).otherwise(percent_of(rate_cents * plays, percent))


def count_label_credits(artists: DataFrame, song_credits: DataFrame) -> DataFrame:
    """Count the main `credits` per song and label."""
    return (
        main_credits(song_credits)
        .join(artists, "artist_id")
        .groupBy("song_id", "label_id")
        .agg(count("*").alias("credits"))
    )


def label_rates(
    artists: DataFrame, song_credits: DataFrame, songs: DataFrame
) -> DataFrame:
    """Return the per-play `royalty_rate` by stored song and label, summed over its main credits."""
    return (
        count_label_credits(artists, song_credits)
        .join(songs, "song_id")
        .select(
            "song_id",
            "label_id",
            to_money(gross_royalty("credits")).alias("royalty_rate"),
        )
    )


def song_royalties(
    artists: DataFrame, song_credits: DataFrame, songs: DataFrame
) -> DataFrame:
    """Return the line items for `label_royalties`: label_id, artist_id, song_id and amount."""
    return (
        main_credits(song_credits)
        .join(songs, "song_id")
        .join(artists, "artist_id")
        .select(
            "label_id",
            "artist_id",
            "song_id",
            to_money(gross_royalty()).alias("amount"),
        )
    )


def label_royalties(
    earners: DataFrame, artists: DataFrame, song_credits: DataFrame, songs: DataFrame
) -> DataFrame:
    """Return service_name, earner_id and the monthly amount for each label (0 if it has no songs).

    Credits are pre-aggregated by artist and then by label, so a prolific artist or a large label
    enters the next join as a single row and does not skew it.
    """
    label_totals = (
        main_credits(song_credits)
        .join(guard_gross_overflow(songs), "song_id")
        .groupBy("artist_id")
        .agg(F.sum(gross_royalty()).alias("amount"))
        .join(artists, "artist_id")
        .groupBy(col("label_id").alias("earner_id"))
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        filter_earners_by_type(earners, LABEL)
        .join(label_totals, "earner_id", "left")
        .select("service_name", "earner_id", to_money("amount").alias("amount"))
    )


def unpayable_royalties(
    earners: DataFrame, artists: DataFrame, song_credits: DataFrame, songs: DataFrame
) -> DataFrame:
    """Return non-zero royalties matching no label: song_id, artist_id, label_id, reason and amount."""
    labels = filter_earners_by_type(earners, LABEL).select("earner_id")
    reason = (
        when(isnull("artist_id"), "no_main_credit")
        .when(isnull("label_id"), "unknown_artist")
        .otherwise("unknown_label")
    )
    return (
        left_join_many(
            songs.filter(gross_royalty() != 0), main_credits(song_credits), "song_id"
        )
        .join(artists, "artist_id", "left")
        .join(labels, col("label_id") == col("earner_id"), "left_anti")
        .withColumns({"reason": reason, "amount": to_money(gross_royalty())})
        .select("song_id", "artist_id", "label_id", "reason", "amount")
    )


def performers(song_credits: DataFrame) -> DataFrame:
    """Return each song's distinct artists with `is_main`, `position` by id and a `performers` count."""
    return isolate_hot_groups(song_credits, "song_id", _numbered_performers)


def _numbered_performers(song_credits: DataFrame, hot: bool) -> DataFrame:
    credited_artists = song_credits.select(
        "song_id",
        explode(array("artist_id", "guest_id")).alias("artist_id"),
        col("guest_id").isNull().alias("is_main"),
    ).filter(col("artist_id").isNotNull())
    if not hot:
        # Repartition so the aggregation, window and downstream join to songs share one shuffle.
        credited_artists = credited_artists.repartition("song_id")
    deduplicated = credited_artists.groupBy("song_id", "artist_id").agg(
        F.max("is_main").alias("is_main")
    )
    numbered = add_row_numbers(deduplicated, ["song_id"], [col("artist_id")], hot)
    return numbered.withColumnRenamed("group_size", "performers")


def share_cents(pool: Column) -> Column:
    """Return a performer's share of `pool` in cents. Requires the columns from `performers`."""
    return equal_share(pool, col("position"), col("performers"))


def _join_performer_pools(
    songs: DataFrame, song_credits: DataFrame, percent: int
) -> DataFrame:
    pool = pool_cents(to_cents("royalty_rate"), col("current_plays"), percent)
    song_pools = guard_gross_overflow(songs).select("song_id", pool.alias("cents"))
    return performers(song_credits).join(song_pools, "song_id")


def artist_shares(
    songs: DataFrame, song_credits: DataFrame, percent: int = ARTIST_PERCENT
) -> DataFrame:
    """Split each stored song's pool among its performers. Remainder cents go to the lowest ids."""
    return _join_performer_pools(songs, song_credits, percent).select(
        "artist_id",
        "song_id",
        "is_main",
        "performers",
        from_cents(col("cents")).alias("pool"),
        from_cents(share_cents(col("cents"))).alias("amount"),
    )


def artist_payouts(
    songs: DataFrame, song_credits: DataFrame, percent: int = ARTIST_PERCENT
) -> DataFrame:
    """Return artist_id and the monthly amount for each artist who performs on a stored song."""
    amount = from_cents(F.sum(share_cents(col("cents")))).alias("amount")
    return (
        _join_performer_pools(songs, song_credits, percent)
        .groupBy("artist_id")
        .agg(amount)
    )


def label_statement(
    earners: DataFrame,
    artists: DataFrame,
    song_credits: DataFrame,
    songs: DataFrame,
    ledgers: DataFrame,
    year: int,
) -> DataFrame:
    """Summarize each label's roster, amount owed this month, and payments in `year` and in total."""
    paid_in_year_column = f"paid_{year}"
    roster = artists.select("label_id", lit(1).alias("artist_count"))
    owed = to_money(gross_royalty()) * col("credits")
    catalog = (
        count_label_credits(artists, song_credits)
        .join(songs, "song_id")
        .select(
            "label_id",
            lit(1).alias("song_count"),
            owed.alias("owed"),
            when(~col("royalty_paid"), owed).alias("owed_unflagged"),
        )
    )
    payments = ledgers.filter(col("book") == EARNER_BOOK).select(
        col("party_id").alias("label_id"),
        when(F.year("month") == year, col("amount")).alias(paid_in_year_column),
        col("amount").alias("paid_total"),
    )
    count_columns = ["artist_count", "song_count"]
    amount_columns = ["owed", "owed_unflagged", paid_in_year_column, "paid_total"]
    totals = (
        union_all([roster, catalog, payments])
        .groupBy(col("label_id").alias("earner_id"))
        .agg(*(F.sum(name).alias(name) for name in count_columns + amount_columns))
    )
    return (
        filter_earners_by_type(earners, LABEL)
        .join(totals, "earner_id", "left")
        .fillna(0, count_columns)
        .select(
            "earner_id",
            "label_name",
            *count_columns,
            *(to_money(name).alias(name) for name in amount_columns),
        )
    )
