"""Item-to-item collaborative filtering.

A user's rating for a business is predicted as the similarity-weighted mean of their ratings for
similar businesses. Pairs with too few such neighbours fall back to the baseline.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields, replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starcast.functions.numeric import clamp
from starcast.functions.reshape import unpivot_rows
from starcast.operators.baseline import baseline_prediction, baseline_route, with_means
from starcast.operators.matrix import (
    BUSINESS_KEY,
    KEYS,
    NEIGHBOR_KEY,
    USER_KEY,
    BucketedMatrix,
    RatingMatrix,
)
from starcast.operators.similarity import (
    symmetrize_similarity,
    compute_item_similarity,
    cap_ratings_per_user,
)
from starcast.operators.skew import (
    estimate_partition_count,
    prepare_lookup_join,
    lookup_join,
    splittable_join,
)
from starcast.schema import BUSINESS, PAIR, USER
from starcast.session import run_in_parallel
from starcast.sources.outputs import publish_tables
from starcast.sources.scratch import materialize_compressed, materialize

WEIGHTED = "weighted"

# Approximate maximum lengths of the arrays used to shuffle ratings and similar businesses.
_RATED_LENGTH = 256
_SIMILAR_LENGTH = 1024

# Skew threshold: a user with more pairs to score than this is split across several tasks.
_PAIRS_PER_USER = 100_000


@dataclass(frozen=True)
class NeighborRules:
    """Neighbour selection criteria and the minimum neighbour count for a weighted prediction.

    A neighbour's similarity is strictly above `threshold`. Two businesses with fewer than
    `min_support` common raters have similarity 0, which only passes a negative threshold.
    """

    threshold: float = 0.1
    min_support: int = 6
    min_neighbors: int = 4

    def passes(self) -> Column:
        """Return whether a similarity row meets `min_support` and exceeds `threshold`."""
        return self._supported() & (col("similarity") > self.threshold)

    def matters(self) -> Column:
        """Return whether omitting a similarity row could change the result."""
        return self._supported() if self.threshold < 0 else self.passes()

    def evidence(self) -> Column:
        """Aggregate a pair's candidate neighbours into pass/fail counts and weighted sums."""
        passes = self.passes()
        weight = when(passes, col("similarity"))
        return struct(
            count_if(passes).alias("passed"),
            count_if(self.matters() & ~passes).alias("failed"),
            F.sum(weight * col("stars")).alias("stars"),
            F.sum(F.abs(weight)).alias("weight"),
        )

    def _supported(self) -> Column:
        return col("co_raters") >= self.min_support


RULE_COLUMNS = [field.name for field in fields(NeighborRules)]

# The standalone model accepts any positive similarity; the blend uses a stricter threshold.
STANDALONE_RULES = NeighborRules(threshold=0.0)
BLEND_RULES = NeighborRules(threshold=0.1)


@dataclass(frozen=True)
class NeighborhoodModel:
    """A rating matrix and its item-item similarities, indexed by the matrix's keys.

    A model supports any rules whose `min_support` is at least the value it was fitted with.
    """

    matrix: RatingMatrix
    similarity: DataFrame

    @classmethod
    def fit(
        cls,
        matrix: RatingMatrix,
        min_support: int = NeighborRules.min_support,
        only_for: DataFrame | None = None,
    ) -> "NeighborhoodModel":
        """Compute all similarities, or only those needed to score the pairs in `only_for`."""
        targets = None
        if only_for is not None:
            targets = materialize(
                matrix.with_keys(only_for.select(BUSINESS).distinct()), "targets"
            )
        similarity = compute_item_similarity(matrix.cells, min_support, targets)
        return cls(matrix, materialize(similarity, "similarity"))

    @classmethod
    def fit_sampled(
        cls,
        matrix: RatingMatrix,
        per_user: int,
        min_support: int = NeighborRules.min_support,
    ) -> "NeighborhoodModel":
        """Fit similarities on at most `per_user` ratings per user, trading accuracy for speed."""
        similarity = compute_item_similarity(
            cap_ratings_per_user(matrix, per_user), min_support
        )
        return cls(matrix, materialize(similarity, "similarity"))

    @classmethod
    def fit_and_score(
        cls, matrix: RatingMatrix, pairs: DataFrame, rules: NeighborRules = BLEND_RULES
    ) -> DataFrame:
        """Fit a model restricted to `pairs` and score them, using one id lookup for both steps."""
        enriched = _enrich_pairs(matrix, pairs)
        similarity = compute_item_similarity(
            matrix.cells, rules.min_support, targets=enriched
        )
        model = cls(matrix, materialize(similarity, "similarity"))
        return model._score_known(enriched, pairs.columns, [rules]).drop(*RULE_COLUMNS)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighborhoodModel":
        """Load a model written by `save`."""
        table_names = [*(field.name for field in fields(RatingMatrix)), "similarity"]
        readers = (
            partial(spark.read.parquet, f"{path}/{name}") for name in table_names
        )
        *matrix_tables, similarity = run_in_parallel(spark, *readers)
        return cls(RatingMatrix(*matrix_tables), similarity)

    def save(self, path: str) -> None:
        """Publish the means, the ratings and the similarities together."""
        tables = {
            field.name: getattr(self.matrix, field.name)
            for field in fields(RatingMatrix)
        }
        publish_tables({**tables, "similarity": self.similarity}, path)

    def score(self, pairs: DataFrame, rules: NeighborRules = BLEND_RULES) -> DataFrame:
        """Add route, neighbor_count, prediction and baseline columns to every row of `pairs`."""
        return self.score_each(pairs, [rules]).drop(*RULE_COLUMNS)

    def score_each(
        self, pairs: DataFrame, variants: Sequence[NeighborRules]
    ) -> DataFrame:
        """Score `pairs` under each rule variant, identified by `RULE_COLUMNS` in the output.

        Neighbours are looked up once per distinct pair and reused across all variants. Variants
        that differ only in `min_neighbors` also share their aggregates.
        """
        return self._score_known(
            _enrich_pairs(self.matrix, pairs), pairs.columns, variants
        )

    def explain(
        self, pairs: DataFrame, rules: NeighborRules = BLEND_RULES
    ) -> DataFrame:
        """Return each distinct pair's neighbours with their normalised weights.

        `used` indicates whether the pair had enough neighbours for a weighted prediction.
        """
        if rules.threshold < 0:
            raise ValueError(
                "neighbours can only be listed for a threshold of 0 or more"
            )
        enriched = _enrich_pairs(self.matrix, pairs.select(*PAIR))
        neighbors = materialize(
            self._similar_rated(enriched, rules.passes()), "neighbors"
        )
        totals = neighbors.groupBy(*KEYS).agg(
            F.sum("similarity").alias("total"),
            (count("*") >= rules.min_neighbors).alias("used"),
        )
        weight = (col("similarity") / col("total")).alias("weight")
        totals = splittable_join(
            totals, self.matrix.users.select(USER_KEY, USER), [USER_KEY]
        )
        joined = splittable_join(neighbors, totals, KEYS, "left")
        return self.matrix.with_ids(
            joined.select(USER, *neighbors.columns[1:], weight, "used")
        )

    def _score_known(
        self, enriched: DataFrame, columns: list[str], variants: Sequence[NeighborRules]
    ) -> DataFrame:
        """Score already enriched pairs under each variant, preserving their original `columns`."""
        filters = [replace(rules, min_neighbors=0) for rules in variants]
        distinct_filters = list(dict.fromkeys(filters))
        neighbor_stats = (
            self._similar_rated(
                enriched, reduce(or_, (f.matters() for f in distinct_filters))
            )
            .groupBy(*KEYS)
            .agg(array(*(f.evidence() for f in distinct_filters)).alias("evidence"))
        )
        variant_rows = unpivot_rows(
            asdict(rules) | {"filter": distinct_filters.index(variant_filter)}
            for rules, variant_filter in zip(variants, filters)
        )
        prediction_cols = _prediction_columns(col("evidence")[col("filter")])
        is_skewed = estimate_partition_count(enriched, KEYS, _PAIRS_PER_USER) is None
        join = splittable_join if is_skewed else _plain_join
        return (
            join(_with_fallback(enriched), neighbor_stats, KEYS, "left")
            .select("*", variant_rows)
            .select(*columns, *RULE_COLUMNS, *prediction_cols, "baseline")
        )

    def _similar_rated(self, enriched: DataFrame, condition: Column) -> DataFrame:
        """For each distinct pair, find the rated businesses whose similarity meets `condition`.

        This intersects the user's rated businesses with the target's similar businesses. Short
        lists are intersected as arrays, in one row per pair. If either is long, the shorter is
        expanded and joined to the other, so neither a very active user nor a business with very
        many neighbours causes a row explosion.
        """
        links = symmetrize_similarity(self.similarity.filter(condition))
        counts = links.groupBy(BUSINESS_KEY).agg(count("*").alias("link_count"))
        join_counts = prepare_lookup_join(
            counts.filter(col("link_count") > _SIMILAR_LENGTH), [BUSINESS_KEY]
        )
        links = join_counts(links)
        has_many_links = col("link_count").isNotNull()
        ratings = self.matrix.cells.withColumnRenamed(BUSINESS_KEY, NEIGHBOR_KEY)
        pairs = join_counts(enriched.select(*KEYS, "business_count").dropna())
        has_fewer_ratings = col("business_count") <= greatest(
            "link_count", lit(_RATED_LENGTH)
        )

        is_bucketed = isinstance(self.matrix, BucketedMatrix)
        with_lists = _with_rated_lists(
            pairs.filter(has_fewer_ratings), ratings, enriched, is_bucketed
        )
        from_arrays = _match_rated_neighbors(
            with_lists.filter(~has_many_links), links.filter(~has_many_links)
        )

        exploded_ratings = inline(arrays_zip("rated", "all_stars")).alias(
            NEIGHBOR_KEY, "stars"
        )
        from_user = with_lists.filter(has_many_links).select(*KEYS, exploded_ratings)
        high_degree_links = links.filter(has_many_links)
        from_user = splittable_join(
            from_user, high_degree_links, [NEIGHBOR_KEY, BUSINESS_KEY]
        )

        is_active = col("business_count") > _RATED_LENGTH
        active_user_pairs = (
            pairs.filter(is_active & ~has_fewer_ratings).select(*KEYS).distinct()
        )
        active_user_pairs = materialize(active_user_pairs, "pairs-of-active-users")
        targets = active_user_pairs.select(BUSINESS_KEY).distinct()
        target_links = lookup_join(links, targets, [BUSINESS_KEY], how="left_semi")
        from_target = splittable_join(active_user_pairs, target_links, [BUSINESS_KEY])
        from_target = splittable_join(
            from_target, ratings.filter(is_active), [USER_KEY, NEIGHBOR_KEY]
        )
        columns = [*KEYS, NEIGHBOR_KEY, "co_raters", "similarity", "stars"]
        matches = (df.select(*columns) for df in (from_arrays, from_user, from_target))
        return reduce(DataFrame.unionByName, matches)


def _plain_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join without reshuffling a side already aggregated by `keys`, unlike `splittable_join`."""
    return left.join(right, keys, how)


def _with_rated_lists(
    pairs: DataFrame, ratings: DataFrame, all_pairs: DataFrame, is_bucketed: bool
) -> DataFrame:
    """Deduplicate `pairs`, a subset of `all_pairs`, and join each to its user's rating chunks.

    Pairs are co-partitioned with the chunks, unless one user has too many pairs for a single task.
    """
    exploded = pairs.withColumn(
        "part", explode(sequence(lit(0), _rated_chunk_count() - 1))
    )
    rated_lists = _collect_rated_lists(ratings)
    join_keys = [USER_KEY, "part"]
    if (
        estimate_partition_count(
            all_pairs.select(*KEYS).dropna(), [USER_KEY], _PAIRS_PER_USER
        )
        is None
    ):
        return splittable_join(exploded.distinct(), rated_lists, join_keys).drop("part")
    if is_bucketed:
        return pairs.distinct().join(rated_lists, USER_KEY).drop("part")
    return (
        exploded.repartition(*join_keys)
        .distinct()
        .join(rated_lists, join_keys)
        .drop("part")
    )


def _rated_chunk_count() -> Column:
    return ceil(col("business_count") / _RATED_LENGTH)


def _collect_rated_lists(ratings: DataFrame) -> DataFrame:
    """Collect each user's ratings into chunked arrays, sorted by stars for better compression."""
    chunk_id = pmod(xxhash64(NEIGHBOR_KEY), _rated_chunk_count())
    entries = sort_array(collect_list(struct("stars", NEIGHBOR_KEY)))
    array_cols = entries[NEIGHBOR_KEY].alias("rated"), entries["stars"].alias(
        "all_stars"
    )
    return ratings.groupBy(USER_KEY, chunk_id.alias("part")).agg(*array_cols)


def _match_rated_neighbors(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Intersect each pair's rated list with its target's neighbours, for targets with few links."""
    entries = collect_list(struct(NEIGHBOR_KEY, "co_raters", "similarity"))
    neighbor_lists = links.groupBy(BUSINESS_KEY).agg(
        entries[NEIGHBOR_KEY].alias("similar"),
        entries["co_raters"].alias("supports"),
        entries["similarity"].alias("similarities"),
    )
    rated_neighbor = explode_outer(array_intersect("similar", "rated")).alias(
        NEIGHBOR_KEY
    )

    def get_neighbor_value(values: str, keys: str) -> Column:
        return get(values, array_position(keys, col(NEIGHBOR_KEY)).cast("int") - 1)

    return (
        splittable_join(pairs, neighbor_lists, [BUSINESS_KEY])
        .select("*", rated_neighbor)
        .filter(col(NEIGHBOR_KEY).isNotNull())
        .withColumn("co_raters", get_neighbor_value("supports", "similar"))
        .withColumn("similarity", get_neighbor_value("similarities", "similar"))
        .withColumn("stars", get_neighbor_value("all_stars", "rated"))
    )


def _enrich_pairs(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Materialize the pairs with their keys, the user's business_count, means and baseline.

    An unknown user has a null business_count but may have a key, which can collide with another's.
    """
    users = matrix.users.select(USER, USER_KEY, "business_count", "mean_stars")
    businesses = matrix.businesses.select(BUSINESS, BUSINESS_KEY, "mean_stars")
    join_users = buckets = None
    if isinstance(matrix, BucketedMatrix) and matrix.can_take(pairs):
        join_users = matrix.join_users
        buckets = matrix.buckets
    enriched = with_means(pairs, users, businesses, join_users)
    return materialize_compressed(
        enriched.withColumn("baseline", baseline_prediction()), "pairs", buckets
    )


def _with_fallback(enriched: DataFrame) -> DataFrame:
    """Precompute the inputs to `_prediction_columns` so that the means need not be shuffled."""
    candidate_count = when(col("business_mean").isNotNull(), col("business_count"))
    return enriched.withColumns(
        {"_candidates": candidate_count, "_baseline_route": baseline_route()}
    )


def _prediction_columns(stats: Column) -> list[Column]:
    """Build the route, neighbor_count and prediction columns from a pair's neighbour statistics.

    Requires `RULE_COLUMNS` and the columns added by `_with_fallback`.
    """
    stats = when(col("_candidates").isNotNull(), stats)
    remaining_count = col("_candidates") - coalesce(stats["failed"], lit(0))
    neighbor_count = when(col("threshold") < 0, remaining_count).otherwise(
        stats["passed"]
    )
    use_weighted = (neighbor_count >= col("min_neighbors")) & (stats["weight"] > 0)
    weighted_mean = clamp(try_divide(stats["stars"], stats["weight"]))
    return [
        when(use_weighted, WEIGHTED).otherwise(col("_baseline_route")).alias("route"),
        coalesce(neighbor_count, lit(0)).alias("neighbor_count"),
        when(use_weighted, weighted_mean)
        .otherwise(col("baseline"))
        .alias("prediction"),
    ]
