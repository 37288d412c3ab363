"""Locality-aware partitioning of sparse matrix rows. Affects performance only, not results.

Ratings cluster by location and preference, so users and businesses form regions with few ratings
between them. With random partitioning, every task needs the data of every column. Co-locating
a region's rows requires little more than one copy of the data for that region's columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    max_by,
    pmod,
    size,
    struct,
    xxhash64,
)

from starcast.operators.skew import splittable_join
from starcast.sources.scratch import materialize

# Regions are inferred from one in `_GROUPS_PER_VOTER` groups of at most `_MAX_VOTER_DEGREE` members.
_GROUPS_PER_VOTER = 4
_MAX_VOTER_DEGREE = 256


def regions(memberships: DataFrame) -> DataFrame:
    """Assign each member a `region` and estimate its `work` as the total size of its groups.

    The input columns are, in order: group, group size, member and member prominence. Each sampled
    group votes for its most prominent member. A member's region is the top vote among its groups,
    weighted by group size. Members that belong to no sampled group are omitted.
    """
    df = memberships.toDF("group", "size", "member", "prominence")
    is_sampled = pmod(xxhash64("group"), lit(_GROUPS_PER_VOTER)) == 0
    top_member = F.max(struct("prominence", "member"))["member"]
    return (
        df.filter(is_sampled & col("size").between(2, _MAX_VOTER_DEGREE))
        .groupBy("group")
        .agg(top_member.alias("vote"), collect_list("member").alias("members"))
        .select(
            "vote", size("members").alias("size"), explode("members").alias("member")
        )
        .groupBy("member", "vote")
        .agg(F.sum("size").alias("size"))
        .groupBy("member")
        .agg(max_by("vote", "size"), _GROUPS_PER_VOTER * F.sum("size"))
        .toDF(memberships.columns[2], "region", "work")
    )


def homes(members: DataFrame, work_per_partition: float) -> DataFrame:
    """Split each `region` into logical partitions (`home`) of about `work_per_partition` each.

    The first column of `members` must be the member key.
    """
    key = members.columns[0]
    members = materialize(members.dropna(), "regions")
    partition_counts = members.groupBy("region").agg(
        ceil(F.sum("work") / work_per_partition).alias("homes")
    )
    partition_key = F.hash("region", pmod(xxhash64(key), "homes"))
    return splittable_join(members, partition_counts, ["region"]).select(
        key, partition_key.alias("home")
    )


def fill_missing_partitions(df: DataFrame, key: str) -> DataFrame:
    """Fill nulls in the `home` partition column with a hash of `key`."""
    return df.withColumn("home", coalesce("home", F.hash(key)))
