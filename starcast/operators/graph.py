"""Bipartite core of the rating graph and connected components of the similarity graph.

Both algorithms run until convergence, with no iteration limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from starcast.operators.components import find_component_roots
from starcast.operators.matrix import BUSINESS_KEY, USER_KEY, RatingMatrix
from starcast.operators.neighborhood import NeighborhoodModel
from starcast.operators.similarity import filter_similar_pairs
from starcast.operators.skew import lookup_join, splittable_join
from starcast.schema import BUSINESS, ENTITY_KEY, ENTITY_ID_COLUMNS
from starcast.sources.scratch import iterate


def find_bipartite_core(
    ratings: DataFrame, min_businesses: int, min_raters: int
) -> DataFrame:
    """Find the largest subgraph in which every user and business meets its minimum degree.

    Each edge holds the numeric keys and degrees of its endpoints. An iteration drops the edges
    of vertices below their minimum degree and decrements their neighbors' degrees. Few edges
    are usually dropped, so the remaining edges are updated without a shuffle.
    """
    matrix = RatingMatrix.from_history(ratings)
    degree_columns = {USER_KEY: "business_count", BUSINESS_KEY: "rater_count"}
    below_min_degree = (col("business_count") < min_businesses) | (
        col("rater_count") < min_raters
    )

    def prune_edges(edges: DataFrame) -> DataFrame:
        remaining_edges = edges.filter(~below_min_degree)
        for key, degree_column in degree_columns.items():
            dropped_counts = (
                edges.filter(below_min_degree)
                .groupBy(key)
                .agg(count("*").alias("lost"))
            )
            new_degree = col(degree_column) - coalesce("lost", lit(0))
            remaining_edges = (
                lookup_join(remaining_edges, dropped_counts, [key])
                .withColumn(degree_column, new_degree)
                .drop("lost")
            )
        return remaining_edges

    def get_core_vertices(side: str, key: str, vertices: DataFrame) -> DataFrame:
        core_vertices = (
            core_edges.groupBy(key)
            .agg(count("*").alias("core_links"))
            .join(vertices, key)
        )
        return core_vertices.select(
            lit(side), ENTITY_ID_COLUMNS[side], "core_links", degree_columns[key]
        )

    core_edges = iterate(
        matrix.cells.select(*degree_columns, *degree_columns.values()),
        prune_edges,
        while_any=below_min_degree,
    )
    users = get_core_vertices("user", USER_KEY, matrix.users)
    businesses = get_core_vertices("business", BUSINESS_KEY, matrix.businesses)
    return users.union(businesses).toDF(*ENTITY_KEY, "core_links", "all_links")


def find_similarity_clusters(
    model: NeighborhoodModel, threshold: float = 0.8
) -> DataFrame:
    """Find connected components of the thresholded similarity graph, labeled by smallest business id."""
    edges = filter_similar_pairs(model.similarity, threshold).select("key_b", "key_a")
    roots = find_component_roots(edges.toDF("high", "low")).toDF(BUSINESS_KEY, "root")
    members = model.matrix.businesses.join(roots, BUSINESS_KEY, "left").select(
        BUSINESS, coalesce("root", BUSINESS_KEY).alias("component_key")
    )
    component_sizes = members.groupBy("component_key").agg(
        count("*").alias("component_size")
    )
    members_with_size = splittable_join(members, component_sizes, ["component_key"])
    return model.matrix.with_ids(
        members_with_size.select(BUSINESS, "component_key", "component_size")
    )
