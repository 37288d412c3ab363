"""Tests for operators that mitigate data skew by spreading hot keys across partitions."""

import random
from collections import Counter, defaultdict
from itertools import combinations_with_replacement, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from starcast.operators.overlap import (
    Measure,
    WorkLimits,
    compute_pair_sums,
    compute_product_sums,
)
from starcast.operators.skew import (
    small_lookup_join,
    lookup_join,
    running_totals,
    splittable_join,
    top_per_group,
    with_exists_flag,
)
from tests.compare import assert_rows_equal

AGGRESSIVE_SKEW_JOIN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_skewed_join_is_split_between_aggregations_on_join_key(spark, settings):
    settings(AGGRESSIVE_SKEW_JOIN_CONFIG)
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "id % 2 * (id % 999) AS key"
    )
    counts = df.groupBy("key").count()

    def sum_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.sum(col("id") / col("count")))

    assert "skew=true" not in get_executed_plan(
        sum_by_key(df.join(counts, "key", "left"))
    )
    assert "skew=true" in get_executed_plan(
        sum_by_key(splittable_join(df, counts, ["key"], "left"))
    )


def test_splittable_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        splittable_join(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"]
        )


@pytest.mark.parametrize("max_bytes, broadcast", [(100_000, True), (5_000, False)])
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, settings, max_bytes, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = spark.range(10, numPartitions=1).withColumn("text", lit("x" * 1000))
    joined_df = lookup_join(spark.range(9, 11), lookup_df, ["id"], max_bytes)
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == broadcast
    assert_rows_equal(joined_df, [(9, "x" * 1000), (10, None)])


def test_exists_flag_is_false_for_null_keys(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    flagged_df = with_exists_flag(df, lookup_df, ["key"], "seen")
    assert_rows_equal(flagged_df, [("a", True), ("b", False), (None, False)])


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr("id % 2 AS key", "id")
    top_df = top_per_group(df, ["key"], [desc("id")], 2)
    assert_rows_equal(top_df, [(0, 998, 1), (0, 996, 2), (1, 999, 1), (1, 997, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_accumulate_across_partitions(spark, settings, keys):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    rows = [
        (rng.choice("ahhhhhz"), step, rng.choice([None, 1, 5])) for step in range(600)
    ]
    totals, expected = Counter(), []
    for key, step, value in rows:
        group = key if keys else None
        expected.append((key, step, value, totals[group]))
        totals[group] += value or 0
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, step int, value int"
    )
    assert_rows_equal(
        running_totals(df, keys, ["step"], {"before": col("value")}), expected
    )


PARAMETRIZE_WORK_LIMITS = pytest.mark.parametrize(
    "min_overlap, limits",
    [
        (3, WorkLimits()),
        (1, WorkLimits(block_width=4, hub_width=4, salt_links=3, task_terms=500)),
        (3, WorkLimits(block_width=3, hub_width=8, salt_links=5, task_terms=500)),
        (4, WorkLimits(block_width=1, hub_width=1, salt_links=1)),
    ],
)

SOURCES_DDL = "source int, via int, x double, width bigint, degree bigint"


def generate_random_edges(seed: int) -> list[dict[int, float]]:
    """Generate weighted edges from each of 40 `via` nodes to a random subset of 25 endpoints."""
    rng = random.Random(seed)
    degrees = rng.choices([1, 3, 6, 12, 25], k=40)
    return [
        {node: rng.random() for node in rng.sample(range(25), degree)}
        for degree in degrees
    ]


def make_source_df(spark, source_edges, target_edges):
    degrees = Counter(source for edges in source_edges for source in edges)
    rows = [
        (source, via, x, len(target_edges[via]), degrees[source])
        for via, edges in enumerate(source_edges)
        for source, x in edges.items()
    ]
    return spark.createDataFrame(rows, SOURCES_DDL)


def aggregate_with_min_overlap(products: dict, min_overlap: int) -> list[tuple]:
    return [
        (*pair, len(xy), sum(xy))
        for pair, xy in products.items()
        if len(xy) >= min_overlap
    ]


@pytest.mark.parametrize("max_rows", [3, 10])
def test_small_lookup_join_is_complete_within_and_above_row_limit(spark, max_rows):
    lookup_df = spark.range(10).withColumn("negated", -col("id"))
    assert_rows_equal(
        small_lookup_join(spark.range(9, 11), lookup_df, ["id"], max_rows),
        [(9, -9), (10, None)],
    )


def make_dot_product_measures() -> dict[str, Measure]:
    return {"xy": Measure.sum(col("x") * col("y"))}


@PARAMETRIZE_WORK_LIMITS
def test_product_sums_match_brute_force(spark, min_overlap, limits):
    source_edges = generate_random_edges(5)
    target_edges = generate_random_edges(6)
    expected = defaultdict(list)
    for xs, ys in zip(source_edges, target_edges):
        for source, target in product(xs, ys):
            expected[source, target].append(xs[source] * ys[target])
    targets = spark.createDataFrame(
        [
            (via, *edge, len(edges))
            for via, edges in enumerate(target_edges)
            for edge in edges.items()
        ],
        "via int, target int, y double, width bigint",
    )
    sums = compute_product_sums(
        make_source_df(spark, source_edges, target_edges),
        targets,
        make_dot_product_measures(),
        min_overlap,
        limits,
    )
    assert_rows_equal(sums, aggregate_with_min_overlap(expected, min_overlap))


@PARAMETRIZE_WORK_LIMITS
@pytest.mark.parametrize("wanted", [range(25), (3, 11, 20)], ids=["all", "few"])
def test_pair_sums_return_each_requested_pair_once(spark, min_overlap, limits, wanted):
    edges = generate_random_edges(7)
    expected = defaultdict(list)
    for xs in edges:
        for low, high in combinations_with_replacement(sorted(xs), 2):
            if low in wanted or high in wanted:
                expected[low, high].append(xs[low] * xs[high])
    edges_df = make_source_df(spark, edges, edges)
    edges_df = edges_df.withColumn("wanted", col("source").isin(*wanted))
    sums = compute_pair_sums(edges_df, make_dot_product_measures(), min_overlap, limits)
    actual = sums.selectExpr(
        "least(source, target)", "greatest(source, target)", "overlap", "xy"
    )
    assert_rows_equal(actual, aggregate_with_min_overlap(expected, min_overlap))
