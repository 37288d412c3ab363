"""Item-item similarity between businesses, based on co-raters (users who rated both).

All functions operate on `RatingMatrix` cells and identify businesses by their numeric keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    xxhash64,
)

from starcast.functions.numeric import (
    co_moments,
    merged_moments,
    pearson,
    round_for_comparison,
    update_co_moments,
)
from starcast.operators.matrix import (
    BUSINESS_KEY,
    KEYS,
    NEIGHBOR_KEY,
    USER_KEY,
    RatingMatrix,
)
from starcast.operators.overlap import (
    DEFAULT_LIMITS,
    Measure,
    WorkLimits,
    compute_pair_sums,
)
from starcast.operators.skew import (
    lookup_join,
    splittable_join,
    top_per_group,
    with_exists_flag,
)
from starcast.schema import BUSINESS, PAIR, USER
from starcast.sources.scratch import materialize

PAIR_KEYS = ["key_a", "key_b"]


def compute_item_similarity(
    cells: DataFrame,
    min_support: int,
    targets: DataFrame | None = None,
    limits: WorkLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute the Pearson correlation of centered ratings over each business pair's co-raters.

    Returns pairs with key_a <= key_b, including self-pairs, that have at least `min_support`
    co-raters. Omitted pairs have similarity 0. If `targets` is given, only pairs that contain one
    of its business keys are computed.
    """
    x, y = col("x"), col("y")
    moments = Measure(
        co_moments(x, y), merged_moments, lambda acc: update_co_moments(acc, x, y)
    )
    return _compute_correlations(
        _sum_co_rater_terms(cells, {"moments": moments}, min_support, targets, limits)
    )


def recompute_affected_similarities(
    cells: DataFrame, changed_users: DataFrame, min_support: int
) -> DataFrame:
    """Recompute item similarity for at least the pairs co-rated by a user key in `changed_users`.

    Changes to these users' ratings cannot affect any other pair. Affected pairs are recomputed
    individually, unless a full recompute over `cells` is cheaper. The cost of a pair is the smaller
    of its two rater counts, which is bounded by their geometric mean.
    """
    cells = cells.filter(col("rater_count") >= min_support)
    affected_cells = materialize(
        lookup_join(cells, changed_users, [USER_KEY], how="left_semi"), "their-cells"
    )
    sqrt_raters = sqrt("rater_count")
    user_costs = affected_cells.groupBy(USER_KEY).agg(
        ((F.sum(sqrt_raters) - F.max(sqrt_raters)) ** 2).alias("cost")
    )
    incremental_cost = user_costs.agg(F.sum("cost")).first()[0] or 0
    if incremental_cost > (cells.agg(F.sum("business_count")).first()[0] or 0):
        return compute_item_similarity(cells, min_support)
    moments = co_moments(col("x"), col("y")).alias("moments")
    pair_moments = _aggregate_co_raters(
        cells, _sum_co_rater_terms(affected_cells, {}, min_support=1), moments
    )
    return _compute_correlations(pair_moments.filter(col("co_raters") >= min_support))


def _compute_correlations(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        *PAIR_KEYS,
        "co_raters",
        round_for_comparison(pearson(col("moments"))).alias("similarity")
    )


def _aggregate_co_raters(
    cells: DataFrame, pairs: DataFrame, *aggregates: Column
) -> DataFrame:
    """Count and aggregate each pair's co-raters, joining the business with fewer raters first."""
    ratings = cells.select(BUSINESS_KEY, USER_KEY, "centered")
    pairs = pairs.select("source", "target")
    source_ratings = splittable_join(
        pairs, ratings.toDF("source", USER_KEY, "x"), ["source"]
    )
    co_ratings = splittable_join(
        source_ratings, ratings.toDF("target", USER_KEY, "y"), [USER_KEY, "target"]
    )
    return co_ratings.groupBy(*_ordered_pair_keys()).agg(
        count("*").alias("co_raters"), *aggregates
    )


def _ordered_pair_keys() -> list[Column]:
    key_columns = "source", "target"
    return [least(*key_columns).alias("key_a"), greatest(*key_columns).alias("key_b")]


def _sum_co_rater_terms(
    cells: DataFrame,
    terms: dict[str, Measure],
    min_support: int,
    targets: DataFrame | None = None,
    limits: WorkLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Sum `terms` over each pair's centered ratings x and y, which may come from either business.

    Each pair is identified both by `PAIR_KEYS` and by `source` and `target`, where `source` is the
    business with fewer raters.
    """
    if targets is None:
        cells = cells.withColumn("wanted", lit(True))
    else:
        cells = with_exists_flag(cells, targets, [BUSINESS_KEY], "wanted")
    column_mapping = {
        BUSINESS_KEY: "source",
        USER_KEY: "via",
        "centered": "x",
        "business_count": "width",
        "rater_count": "degree",
    }
    edges = cells.select(*column_mapping, "wanted").withColumnsRenamed(column_mapping)
    pair_sums = compute_pair_sums(edges, terms, min_support, limits).withColumnRenamed(
        "overlap", "co_raters"
    )
    return pair_sums.select(*_ordered_pair_keys(), "*")


def _is_distinct_pair() -> Column:
    return col("key_a") != col("key_b")


def symmetrize_similarity(similarity: DataFrame) -> DataFrame:
    """Emit each pair in both directions as (business_key, neighbor_key). Self-pairs appear once."""
    pair_keys = array(*PAIR_KEYS)
    neighbor_key = get(pair_keys, 1 - col("end")).alias(NEIGHBOR_KEY)
    return (
        similarity.select("*", posexplode(pair_keys).alias("end", BUSINESS_KEY))
        .filter((col("end") == 0) | _is_distinct_pair())
        .select(BUSINESS_KEY, neighbor_key, "co_raters", "similarity")
    )


def filter_similar_pairs(similarity: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs with similarity strictly above `threshold`, excluding self-pairs."""
    return similarity.filter(_is_distinct_pair() & (col("similarity") > threshold))


def rank_most_similar(
    similarity: DataFrame, threshold: float, top_n: int = 10
) -> DataFrame:
    """Rank each business's `top_n` neighbors, breaking ties by most co-raters, then smallest ID."""
    neighbors = symmetrize_similarity(filter_similar_pairs(similarity, threshold))
    order_by = [desc("similarity"), desc("co_raters"), NEIGHBOR_KEY]
    ranked = top_per_group(neighbors, [BUSINESS_KEY], order_by, top_n)
    return ranked.select(BUSINESS_KEY, "rank", NEIGHBOR_KEY, "similarity", "co_raters")


def cap_ratings_per_user(matrix: RatingMatrix, max_ratings: int) -> DataFrame:
    """Downsample to at most `max_ratings` cells per user, using a deterministic hash of the IDs."""
    exceeds_cap = col("business_count") > max_ratings
    over_cap_cells = matrix.cells.filter(exceeds_cap).withColumn(
        "business_count", lit(max_ratings)
    )
    cells_with_ids = matrix.with_ids(
        over_cap_cells.select(*KEYS, struct("*").alias("cell"))
    )
    sampled = top_per_group(
        cells_with_ids, [USER], [xxhash64(*PAIR), BUSINESS], max_ratings
    ).select("cell.*")
    return matrix.cells.filter(~exceeds_cap).unionByName(
        materialize(sampled, "sampled-cells")
    )


def compute_support_histogram(
    cells: DataFrame, limits: WorkLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count business pairs by number of co-raters, excluding self-pairs.

    Most pairs have a single co-rater, so their count is derived without enumerating them: a user
    with n businesses co-rates n(n-1)/2 pairs, and the co-ratings of all other pairs are subtracted
    from the total over all users. The final unpartitioned window has one row per distinct co-rater
    count, which is at most sqrt(2 * total) rows.
    """
    multi_rater_pairs = _sum_co_rater_terms(
        cells, {}, min_support=2, limits=limits
    ).filter(_is_distinct_pair())
    counts = materialize(
        multi_rater_pairs.groupBy("co_raters").agg(count("*").alias("pair_count")),
        "support",
    )
    total_co_ratings = cells.agg(expr("sum(business_count - 1) div 2")).scalar()
    counted_co_ratings = coalesce(F.sum(col("co_raters") * col("pair_count")), lit(0))
    single_rater_bin = counts.agg(counted_co_ratings.alias("listed")).select(
        lit(1).alias("co_raters"),
        (total_co_ratings - col("listed")).alias("pair_count"),
    )
    cumulative_count = F.sum("pair_count").over(Window.orderBy(desc("co_raters")))
    histogram = counts.unionByName(single_rater_bin).filter(col("pair_count") > 0)
    return histogram.withColumn("pairs_at_least", cumulative_count)


def find_overlapping_audiences(
    matrix: RatingMatrix, min_support: int, min_jaccard: float
) -> DataFrame:
    """Find all business pairs whose rater sets meet the support and Jaccard thresholds.

    Uses prefix filtering. A qualifying pair shares at least `min_jaccard` of each rater set, so
    each business can prune some raters without causing false negatives. The most active raters are
    pruned, since they generate most of the pairs. Exact overlap is then computed for candidates
    whose set sizes and prefix overlap show that they can still meet the thresholds.
    """
    cells = matrix.cells.filter(col("rater_count") >= min_support)
    audiences = materialize(
        _compute_audience_prefixes(cells, min_support, min_jaccard), "audiences"
    )
    prefixes = splittable_join(cells, audiences.drop("rater_count"), [BUSINESS_KEY])
    prefixes = materialize(
        prefixes.filter(col("business_count") <= col("widest")), "prefixes"
    )

    def with_audience_stats(pairs: DataFrame) -> DataFrame:
        for key, alias in zip(PAIR_KEYS, "ab"):
            stats = audiences.select(BUSINESS_KEY, struct("rater_count", "aside"))
            pairs = splittable_join(pairs, stats.toDF(key, alias), [key], "left")
        return pairs

    def jaccard(overlap: Column) -> Column:
        return overlap / (col("a.rater_count") + col("b.rater_count") - overlap)

    def meets_thresholds(overlap: Column) -> Column:
        return (overlap >= min_support) & (jaccard(overlap) >= min_jaccard)

    overlap = col("co_raters")
    max_overlap = least(
        overlap + greatest("a.aside", "b.aside"), "a.rater_count", "b.rater_count"
    )
    candidates = _sum_co_rater_terms(prefixes, {}, min_support // 2 + 1).filter(
        _is_distinct_pair()
    )
    exact_counts = with_audience_stats(
        _aggregate_co_raters(
            cells, with_audience_stats(candidates).filter(meets_thresholds(max_overlap))
        )
    )
    return exact_counts.filter(meets_thresholds(overlap)).select(
        *PAIR_KEYS, overlap, jaccard(overlap).alias("jaccard")
    )


def _compute_audience_prefixes(
    cells: DataFrame, min_support: int, min_jaccard: float
) -> DataFrame:
    """Compute each business's rater activity cutoff (`widest`) and pruned rater count (`aside`).

    The pruned count is less than half the overlap the business needs in any qualifying pair. All
    businesses order users the same way, so a pair loses only the raters pruned by one of its two
    businesses and retains more than half of its overlap.
    """
    rater_count = col("rater_count")
    min_overlap = greatest(lit(min_support), floor(min_jaccard * rater_count))
    cumulative_count = F.sum("count").over(
        Window.partitionBy(BUSINESS_KEY).orderBy(desc("business_count"))
    )
    return (
        cells.groupBy(BUSINESS_KEY, "rater_count", "business_count")
        .count()
        .withColumn("as_active", cumulative_count)
        .filter(2 * col("as_active") >= min_overlap)
        .groupBy(BUSINESS_KEY, "rater_count")
        .agg(
            F.max("business_count").alias("widest"),
            (rater_count - F.sum("count")).alias("aside"),
        )
    )
