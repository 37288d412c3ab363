"""Tests that results stay exact under repeated loss of shuffle output, as on executor failure."""

import pytest

from starcast.plans.catalog import named_queries
from tests.compare import assert_matches_sql
from tests.test_named_queries import SQL_STATEMENTS


@pytest.mark.usefixtures("losing_shuffles")
@pytest.mark.parametrize("name", ["item_cf_job", "rating_history_features"])
def test_row_numbering_queries_match_sql_after_recomputation(spark, odd_dir, name):
    assert_matches_sql(
        named_queries()[name](spark, odd_dir), SQL_STATEMENTS[name], odd_dir
    )
