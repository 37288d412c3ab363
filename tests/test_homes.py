"""Tests that businesses with the same raters share those users' shuffled rating lists."""

from starcast.operators.matrix import RatingMatrix
from starcast.operators.overlap import WorkLimits
from starcast.operators.similarity import compute_item_similarity
from tests.compare import assert_rows_equal
from tests.shuffles import measure_shuffle
from tests.towns import RATING_COUNT, make_clustered_ratings


def test_user_ratings_are_shuffled_once_per_cluster_not_per_business(spark):
    cells = RatingMatrix.from_history(make_clustered_ratings(spark)).cells
    actual = []

    def collect_similarities() -> None:
        actual.extend(
            compute_item_similarity(
                cells, 6, limits=WorkLimits(task_terms=50_000)
            ).collect()
        )

    assert measure_shuffle(spark, collect_similarities).rows < 1.5 * RATING_COUNT
    assert len(actual) == 20 * (20 * 21 // 2)
    assert_rows_equal(compute_item_similarity(cells, 6), actual)
