"""Tests that training labels can be built without joining profiles."""

from starcast.operators.features import build_training_labels
from starcast.plans.inputs import Inputs
from tests.compare import assert_rows_equal
from tests.shuffles import measure_shuffle


def test_labels_match_training_rows_and_require_no_shuffle(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    labels = build_training_labels(inputs.ratings())
    assert measure_shuffle(spark, labels.collect).rows == 0
    assert_rows_equal(labels, inputs.training().select(labels.columns))
