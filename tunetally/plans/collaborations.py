"""Graph analytics jobs on the artist collaboration network."""

from pyspark.sql import DataFrame, SparkSession

from tunetally.operators import graph
from tunetally.sources.dataset import Dataset


def collaboration_groups(spark: SparkSession, path: str) -> DataFrame:
    """Return the connected components of the artist collaboration graph."""
    data = Dataset.open(spark, path)
    return graph.connected_components(data["artists"], data["song_credits"])


def collaboration_distance(
    spark: SparkSession, path: str, source_artist: str | None = None
) -> DataFrame:
    """Return the shortest path length from `source_artist` to each artist.

    The source defaults to the artist with the most monthly listeners.
    """
    data = Dataset.open(spark, path)
    return graph.shortest_path_lengths(
        data["artists"], data["song_credits"], source_artist
    )


def collaboration_influence(spark: SparkSession, path: str) -> DataFrame:
    """Return each artist's PageRank score, with edges from main artists to their guests."""
    data = Dataset.open(spark, path)
    return graph.pagerank(data["artists"], data["song_credits"])
