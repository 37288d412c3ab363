"""Tests that per-user operations use the rating matrix's bucketing to avoid shuffles."""

import pytest
from pyspark.sql.functions import lower, xxhash64

from starcast.operators import matrix as matrix_module
from starcast.operators.matrix import BucketedMatrix, RatingMatrix
from starcast.operators.neighborhood import NeighborhoodModel
from starcast.operators.overlap import WorkLimits
from starcast.operators.ratings import get_latest_ratings
from starcast.operators.similarity import compute_item_similarity
from starcast.schema import PAIR, PAIR_DDL, USER
from tests.compare import assert_rows_equal
from tests.shuffles import measure_shuffle
from tests.towns import RATING_COUNT, make_clustered_ratings


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def pairs(spark):
    users = ["u1", "u1", "u21", "U1", None]
    businesses = ["b1-0", "b1-7", "b2-0", "new", None]
    return spark.createDataFrame(
        [(user, business) for user in users for business in businesses], PAIR_DDL
    )


@pytest.fixture(scope="module")
def expected(spark, pairs):
    matrix = RatingMatrix.from_current(
        get_latest_ratings(make_clustered_ratings(spark))
    )
    return NeighborhoodModel.fit(matrix).score(pairs).collect()


def test_item_similarity_does_not_shuffle_all_ratings(spark):
    cells = RatingMatrix.from_history(make_clustered_ratings(spark)).cells
    limits = WorkLimits(task_terms=50_000)
    metrics = measure_shuffle(
        spark, lambda: compute_item_similarity(cells, 6, limits=limits).collect()
    )
    assert metrics.rows < RATING_COUNT / 2


def test_scoring_does_not_shuffle_all_users(spark, pairs, expected):
    model = NeighborhoodModel.fit(
        RatingMatrix.from_history(make_clustered_ratings(spark))
    )
    actual = []
    extra_ratings = spark.range(5000).selectExpr(
        "-1 - id", "concat('v', id)", "'elsewhere'", "3D"
    )
    large_model = NeighborhoodModel.fit(
        RatingMatrix.from_history(make_clustered_ratings(spark).union(extra_ratings))
    )
    base_metrics = measure_shuffle(
        spark, lambda: actual.extend(model.score(pairs).collect())
    )
    large_metrics = measure_shuffle(spark, lambda: large_model.score(pairs).collect())
    assert large_metrics.rows < base_metrics.rows + 1000
    assert_rows_equal(actual, expected)


def test_unknown_user_does_not_match_known_user_on_hash_collision(
    spark, pairs, expected, monkeypatch
):
    monkeypatch.setattr(matrix_module, "_user_hash", lambda: xxhash64(lower(USER)))
    matrix = RatingMatrix.from_history(make_clustered_ratings(spark))
    assert matrix.can_take(pairs)
    assert_rows_equal(NeighborhoodModel.fit(matrix).score(pairs), expected)


@pytest.mark.parametrize(
    "name, value",
    [("_user_hash", lambda: xxhash64(USER) % 100), ("_WIDEST_IN_BUCKET", 19)],
)
def test_hash_collisions_or_hot_users_disable_bucketing(
    spark, monkeypatch, name, value
):
    bucketed = RatingMatrix.from_history(make_clustered_ratings(spark))
    monkeypatch.setattr(matrix_module, name, value)
    unbucketed = RatingMatrix.from_history(make_clustered_ratings(spark))
    assert not isinstance(unbucketed, BucketedMatrix)
    assert_rows_equal(
        unbucketed.with_ids(unbucketed.cells), bucketed.with_ids(bucketed.cells)
    )
    assert spark.catalog.listTables(pattern="starcast_scratch_*") == []
