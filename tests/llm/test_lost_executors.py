"""Test that results stay correct when simulated executor loss repeatedly drops shuffle output."""

import pytest

from starcast.llm import queries, queries_sql
from tests.llm.corpus import assert_matches_sql


@pytest.mark.usefixtures("losing_shuffles")
@pytest.mark.parametrize("name", ["near_duplicate_documents", "stripped_lines"])
def test_multi_stage_queries_recover_from_shuffle_loss(spark, small_dir, name):
    result = getattr(queries, name)(spark, small_dir)
    assert_matches_sql(result, getattr(queries_sql, name.upper()), small_dir)
