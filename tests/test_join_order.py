"""Tests that sort-merge joins sort by a selective key."""

import re

from starcast.operators.skew import splittable_join


def test_splittable_join_sorts_by_original_join_key_first(spark, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = splittable_join(spark.range(50), spark.range(1, 51), ["id"])
    joined_df.explain()
    assert re.findall(r"Sort \[(\w+)#", capsys.readouterr().out) == ["id", "id"]
    assert sorted(joined_df.collect()) == [(row_id,) for row_id in range(1, 50)]
