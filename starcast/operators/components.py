"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from starcast.operators.skew import splittable_join
from starcast.sources.scratch import iterate


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum node of its component, given edges (high, low), high > low.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014). Paths shrink
    geometrically, and aggregation finds the minimum neighbour even for high-degree nodes.
    """

    def apply_star_steps(current_edges: DataFrame) -> DataFrame:
        return _small_star(_large_star(current_edges))

    return iterate(
        apply_star_steps(edges), apply_star_steps, while_any=col("moved")
    ).select("high", "low")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum lower neighbour, if any."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return splittable_join(edges, min_neighbours, ["low"], "left").select(
        "high",
        coalesce("smallest", "low").alias("low"),
        col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's minimum lower neighbour and relink its other lower neighbours to it."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    is_min_neighbour = col("low") == col("smallest")
    high = when(is_min_neighbour, col("high")).otherwise(col("low"))
    return (
        splittable_join(edges, min_neighbours, ["high"])
        .groupBy(high.alias("high"), col("smallest").alias("low"))
        .agg(bool_or(col("moved") | ~is_min_neighbour).alias("moved"))
    )
