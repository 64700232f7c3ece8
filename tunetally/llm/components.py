"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from tunetally.llm.tables import materialize, materialize_with_metric


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each `node` in an integer edge list with its `component`, the smallest reachable id.

    Each iteration reattaches nodes to the smallest id in their neighbourhood, until every component
    is a star. The number of iterations is logarithmic even for chains, and the edge count never
    grows. Neighbours are aggregated and joined, never collected into lists, so a high-degree node
    can be split like any skewed key.
    """
    src, dst = pairs.columns
    edges = pairs.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    while True:
        edges = materialize(edges.filter(col("high") != col("low")).distinct())
        symmetric_edges = edges.union(edges.select("low", "high")).toDF(
            "node", "neighbour"
        )
        nodes = symmetric_edges.groupBy("node").agg(
            least(F.min("neighbour"), "node").alias("component"),
            count("*").alias("degree"),
        )
        is_internal = (col("component") < col("node")) & (col("degree") > 1)
        nodes, n_internal = materialize_with_metric(nodes, count_if(is_internal))
        if not n_internal:
            return nodes.drop("degree")

        large_star = edges.join(nodes, col("low") == col("node"))
        large_star = materialize(
            large_star.select("high", col("component").alias("low"))
        )
        # The computed join key forces a separate shuffle on this side, needed to split skewed keys.
        min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("lowest"))
        min_neighbours = min_neighbours.withColumn("high", col("high") + 0)
        new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
        edges = (
            large_star.join(min_neighbours, "high")
            .select(new_high, "lowest")
            .toDF("high", "low")
        )
