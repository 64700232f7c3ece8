"""Catalog lookups by ID or name. Each key argument accepts a single value, list or DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from tunetally.operators import catalog
from tunetally.operators.catalog import Keys
from tunetally.sources.dataset import Dataset

# Default search terms, used when the caller does not pass a name.
WATCHED_PODCASTS = ("The Skolvin Hour", "Café Vrindle")
WATCHED_ARTISTS = ("Velmo Quarn", "Érizo Tölv")
WATCHED_ALBUMS = ("Drovane Sessions", "Ñumbrel")


def songs_for_artist(
    spark: SparkSession, path: str, artist_ids: Keys = None
) -> DataFrame:
    """Return songs for the given artists, or for all artists by default."""
    return catalog.songs_for_artist(Dataset.open(spark, path), artist_ids)


def songs_for_album(
    spark: SparkSession, path: str, album_ids: Keys = None
) -> DataFrame:
    """Return songs for the given albums, or for all albums by default."""
    return catalog.songs_for_album(Dataset.open(spark, path), album_ids)


def episodes_for_podcast(
    spark: SparkSession, path: str, podcast_ids: Keys = None
) -> DataFrame:
    """Return episodes for the given podcasts, or for all podcasts by default."""
    return catalog.episodes_for_podcast(Dataset.open(spark, path), podcast_ids)


def episodes_for_host(
    spark: SparkSession, path: str, host_ids: Keys = None
) -> DataFrame:
    """Return episodes for the given hosts, or for all hosts by default."""
    return catalog.episodes_for_host(Dataset.open(spark, path), host_ids)


def episodes_by_podcast_name(
    spark: SparkSession,
    path: str,
    podcast_names: Keys = WATCHED_PODCASTS,
    keep_empty: bool = True,
) -> DataFrame:
    """Look up episodes by podcast name; see `catalog.episodes_by_podcast_name`."""
    return catalog.episodes_by_podcast_name(
        Dataset.open(spark, path), podcast_names, keep_empty
    )


def songs_by_artist_name(
    spark: SparkSession, path: str, artist_names: Keys = WATCHED_ARTISTS
) -> DataFrame:
    """Look up songs by artist name, including each song's album and release date."""
    return catalog.songs_by_artist_name(Dataset.open(spark, path), artist_names)


def songs_by_album_name(
    spark: SparkSession, path: str, album_names: Keys = WATCHED_ALBUMS
) -> DataFrame:
    """Look up songs by album name, returning one row per song and main artist."""
    return catalog.songs_by_album_name(Dataset.open(spark, path), album_names)


def songs_by_album_or_artist(
    spark: SparkSession,
    path: str,
    album_names: Keys = WATCHED_ALBUMS[0],
    artist_names: Keys = WATCHED_ARTISTS[0],
) -> DataFrame:
    """Return songs that match either `album_names` or `artist_names`."""
    return catalog.songs_by_album_or_artist(
        Dataset.open(spark, path), album_names, artist_names
    )
