"""Catalog lookups. Each accepts one key, or a list or DataFrame of keys to batch into one job.

Ids match exactly. Names match case-insensitively, without normalizing accents or whitespace.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower

from tunetally.operators.frames import Tables, main_credits
from tunetally.operators.podcasts import host_assignments
from tunetally.operators.skew import left_join_many, enable_skew_join

# A single key, a sequence of keys, a DataFrame with keys in its first column, or None for all.
Keys = str | Sequence[str] | DataFrame | None

_SONG_COLUMNS = (
    "title",
    "current_plays",
    "royalty_rate",
    "royalty_paid",
    "released_on",
    "lang",
    "duration",
)
_ALBUM_COLUMNS = ("album_name", "edition", "track_count", "release_year")
_EPISODE_COLUMNS = (
    "episode_id",
    "title",
    "listens",
    "ad_count",
    "duration_s",
    "released_on",
)


def filter_by_keys(
    df: DataFrame, column: str, keys: Keys, ignore_case: bool = False
) -> DataFrame:
    """Return the rows whose `column` is in `keys`. Duplicate keys do not duplicate rows."""
    if keys is None:
        return df
    normalize = lower if ignore_case else lambda value: value
    if isinstance(keys, DataFrame):
        lookup_keys = enable_skew_join(
            keys.select(normalize(keys[0]).alias("wanted")).distinct(), "wanted"
        )
        return df.join(
            lookup_keys, normalize(col(column)) == col("wanted"), "left_semi"
        )
    values = [keys] if isinstance(keys, str) else keys
    return df.filter(
        normalize(col(column)).isin([normalize(lit(value)) for value in values])
    )


def _join_artist_songs(tables: Tables, artists: DataFrame) -> DataFrame:
    credits = main_credits(tables["song_credits"])
    return artists.join(credits, "artist_id").join(tables["songs"], "song_id")


def songs_for_artist(tables: Tables, artist_ids: Keys = None) -> DataFrame:
    """Return the songs on which the given artists have a main credit."""
    artists = filter_by_keys(tables["artists"], "artist_id", artist_ids)
    return _join_artist_songs(tables, artists).select(
        "artist_id", "artist_name", "song_id", "album_id", *_SONG_COLUMNS
    )


def songs_for_album(tables: Tables, album_ids: Keys = None) -> DataFrame:
    """Return the songs on the given albums, including the album columns."""
    return (
        filter_by_keys(tables["albums"], "album_id", album_ids)
        .join(tables["songs"], "album_id")
        .select("album_id", *_ALBUM_COLUMNS, "song_id", *_SONG_COLUMNS)
    )


def episodes_for_podcast(tables: Tables, podcast_ids: Keys = None) -> DataFrame:
    """Return the episodes of the given podcasts, skipping ids not in the podcasts table."""
    podcasts = filter_by_keys(tables["podcasts"], "podcast_id", podcast_ids)
    episodes = tables["episodes"].join(podcasts, "podcast_id", "left_semi")
    return episodes.select("podcast_id", *_EPISODE_COLUMNS)


def episodes_for_host(tables: Tables, host_ids: Keys = None) -> DataFrame:
    """Return the episodes of the given hosts. An episode appears once per co-host."""
    hosts = filter_by_keys(tables["earners"], "earner_id", host_ids)
    return (
        host_assignments(hosts, tables["podcast_hosts"])
        .join(tables["episodes"], "podcast_id")
        .select(col("earner_id").alias("host_id"), "podcast_id", *_EPISODE_COLUMNS)
    )


def episodes_by_podcast_name(
    tables: Tables, names: Keys, keep_empty: bool = True
) -> DataFrame:
    """Return episodes by podcast name. With `keep_empty`, a podcast with none appears once."""
    podcasts = filter_by_keys(
        tables["podcasts"], "podcast_name", names, ignore_case=True
    )
    join = left_join_many if keep_empty else DataFrame.join
    episodes = join(podcasts, tables["episodes"], "podcast_id")
    return episodes.select("podcast_id", "podcast_name", "episode_id", "title")


def _lookup_by_artist_name(tables: Tables, names: Keys) -> DataFrame:
    artists = filter_by_keys(tables["artists"], "artist_name", names, ignore_case=True)
    return _join_artist_songs(tables, artists).join(
        tables["albums"], "album_id", "left"
    )


def _lookup_by_album_name(tables: Tables, names: Keys) -> DataFrame:
    albums = filter_by_keys(tables["albums"], "album_name", names, ignore_case=True)
    songs = albums.join(tables["songs"], "album_id")
    return left_join_many(songs, main_credits(tables["song_credits"]), "song_id")


def songs_by_artist_name(tables: Tables, names: Keys) -> DataFrame:
    """Return songs by main artist name. `album_name` is null if the album is unknown."""
    return _lookup_by_artist_name(tables, names).select(
        "artist_id", "song_id", "title", "album_name", "released_on"
    )


def songs_by_album_name(tables: Tables, names: Keys) -> DataFrame:
    """Return songs by album name, one row per main artist. An uncredited song appears once."""
    return _lookup_by_album_name(tables, names).select(
        "song_id", "artist_id", "title", "album_name", "released_on"
    )


def songs_by_album_or_artist(
    tables: Tables, album_names: Keys, artist_names: Keys
) -> DataFrame:
    """Return each (song, main artist) pair that matches on album name or artist name.

    An OR predicate across two tables cannot be pushed down and would require joining the whole
    catalog. Each predicate is selective on its own, so the lookups run separately and are unioned,
    with album matches excluded from the artist lookup to avoid duplicates.
    """
    columns = [
        "song_id",
        "artist_id",
        "title",
        "album_name",
        "released_on",
        "artist_name",
    ]
    album_matches = _lookup_by_album_name(tables, album_names).join(
        tables["artists"], "artist_id", "left"
    )
    albums = filter_by_keys(
        tables["albums"], "album_name", album_names, ignore_case=True
    )
    artist_only_matches = _lookup_by_artist_name(tables, artist_names).join(
        albums, "album_id", "left_anti"
    )
    return album_matches.select(columns).unionByName(
        artist_only_matches.select(columns)
    )
