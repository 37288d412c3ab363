"""Sparse matrix products for similarities, audience overlap and recommendations.

A `source` is linked to a `target` through an intermediate node, the `via`: two businesses through a
user who rated both, or a user and a business through a similar business that the user rated. These
functions sum terms over the common vias of each source-target pair with enough overlap.

A plain join on `via` would shuffle a row for every two links of a via, which is quadratic in the
via's degree. Instead:

* A via's targets are packed into bounded-length arrays (stripes) and shuffled once, to the source's
  partition. Pairs with too little overlap are filtered out there, without another shuffle.
* In a large product, sources with mostly the same vias share a partition key, `home`. Each stripe
  is sent once per key, along with the list of sources that use it.
* A source with too many links for one task is salted, and its partial sums are merged afterwards.
* A pair with k common vias still has one after any k - 1 are excluded. So when hubs (high-degree
  vias) cause much of the work, each source skips its k - 1 largest, generates candidates from the
  other vias, and looks up the skipped hubs for those candidates only. This is the prefix filter of
  Chaudhuri, Ganti and Kaushik (ICDE 2006), and the result is exact.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    flatten,
    get,
    inline_outer,
    least,
    lit,
    mode,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starcast.operators.homes import fill_missing_partitions, homes, regions
from starcast.operators.skew import (
    prepare_lookup_join,
    lookup_join,
    splittable_join,
    top_per_group,
)
from starcast.session import get_target_parallelism
from starcast.sources.scratch import materialize

# Prefix filtering takes extra passes, which pay off once hubs produce this fraction of the terms.
_HUB_SHARE = 0.3

# Hub links and partition assignments are broadcast up to this size, and shuffled beyond it.
_MAX_BROADCAST_BYTES = 64 * 2**20

# Co-locating sources also takes extra passes, which pay off from this many tasks' worth of terms.
_MIN_TASKS_FOR_LOCALITY = 4

# Maximum number of distinct y values for a stripe to be dictionary-encoded with one-byte codes.
_MAX_DICTIONARY_VALUES = 32

# Columns omitted from a `visits` entry when they can be recovered from its stripe.
_IMPLIED_COLUMNS = ("source", "x")


class Measure(NamedTuple):
    """An aggregate over a pair's common vias, expressed in terms of their x and y.

    `of_vias` computes a partial aggregate, `of_parts` merges partials, and `with_via` adds one via.
    """

    of_vias: Column
    of_parts: Callable[[Column], Column]
    with_via: Callable[[Column], Column]

    @classmethod
    def sum(cls, term: Column) -> "Measure":
        """Create a measure that sums `term`."""
        return cls(F.sum(term), F.sum, lambda total: total + term)


@dataclass(frozen=True)
class WorkLimits:
    """Partitioning and skew settings. These affect performance only, not results.

    A stripe holds up to about `block_width` targets, and a via with more than `hub_width` is a
    hub. A task sums about `task_terms` terms, covering up to about `salt_links` links per source.
    """

    block_width: int = 256
    hub_width: int = 1024
    salt_links: int = 4096
    task_terms: int = 1_000_000

    def blocks(self) -> Column:
        """Return the ids of all blocks that a via's targets are hashed into."""
        return sequence(lit(0), self._block_count() - 1)

    def block_of(self, target: str) -> Column:
        """Return the id of the block that a target is hashed into within its via."""
        return pmod(xxhash64(target), self._block_count())

    def is_salted(self) -> Column:
        """Return whether a source has too many links for one task."""
        return col("degree") > self.salt_links

    def salt(self) -> Column:
        """Return the salt that spreads a high-degree source's stripes across tasks."""
        return pmod(xxhash64("via", "block"), ceil(col("degree") / self.salt_links))

    def task_count(self, spark: SparkSession, work: float) -> int:
        """Return the task count for summing `work` terms, at least the target parallelism."""
        return max(get_target_parallelism(spark), math.ceil(work / self.task_terms))

    def _block_count(self) -> Column:
        return ceil(col("width") / self.block_width)


DEFAULT_LIMITS = WorkLimits()


def compute_product_sums(
    sources: DataFrame,
    targets: DataFrame,
    terms: dict[str, Measure],
    min_overlap: int,
    limits: WorkLimits = DEFAULT_LIMITS,
    keep_home: bool = False,
) -> DataFrame:
    """Sum `terms` over the common vias of each source-target pair with at least `min_overlap`.

    `sources` has the columns source, via, x, width and degree; `targets` has via, target, y and
    width. Neither may contain duplicate links. `width` is an upper bound on the via's target count,
    and `degree` on the source's link count. Both inputs are read several times, so they should be
    materialized. Neither x nor y may be null.

    Returns source, target, overlap and one column per term. `keep_home` adds the source's `home`,
    by which the rows are partitioned unless a source was salted; a later step can reuse that.
    """
    make_stripes = partial(_build_joined_stripes, targets=targets, limits=limits)
    sources = sources.filter(col("degree") >= min_overlap).withColumn(
        "wanted", lit(True)
    )
    sums = _compute_overlap_sums(
        sources,
        targets,
        make_stripes,
        _colocate_sources_with_vias,
        terms,
        min_overlap,
        limits,
    )
    return sums if keep_home else sums.drop("home")


def compute_pair_sums(
    links: DataFrame,
    terms: dict[str, Measure],
    min_overlap: int,
    limits: WorkLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute product sums between sources, once per unordered pair and including self-pairs.

    `links` has the `sources` schema of `compute_product_sums` plus a boolean, `wanted`, that is
    constant per source. A pair is summed only if at least one of its sources has that flag set.
    """
    links = links.filter(col("degree") >= min_overlap)
    targets = links.withColumnsRenamed({"source": "target", "x": "y"})
    make_stripes = partial(_build_self_stripes, limits=limits)
    sums = _compute_overlap_sums(
        links, targets, make_stripes, _cluster_sources, terms, min_overlap, limits
    )
    return sums.drop("home")


def _compute_overlap_sums(
    sources: DataFrame,
    targets: DataFrame,
    make_stripes: Callable[[DataFrame, list[str]], DataFrame],
    assign_regions: Callable[[DataFrame], DataFrame],
    terms: dict[str, Measure],
    min_overlap: int,
    limits: WorkLimits,
) -> DataFrame:
    """Aggregate the stripes of links flagged `walked`, then add the terms of any skipped hubs."""
    terms = {"overlap": Measure.sum(lit(1)), **terms}
    width = col("width").cast("double")
    is_hub = col("width") > limits.hub_width
    requested = sources.filter("wanted")
    work_aggs = (
        F.sum(when(cond, width)) for cond in (lit(True), is_hub, limits.is_salted())
    )
    work, hub_work, salted_work = requested.agg(*work_aggs).fillna(0).first()
    aggregate = partial(
        _aggregate_stripes,
        make_stripes,
        salted_work=salted_work,
        terms=terms,
        limits=limits,
    )
    if work < _MIN_TASKS_FOR_LOCALITY * limits.task_terms:
        sources = sources.withColumn("home", F.hash("source"))
    else:
        source_regions = assign_regions(sources.filter(~is_hub & ~limits.is_salted()))
        sources = lookup_join(
            sources,
            homes(source_regions, limits.task_terms),
            ["source"],
            _MAX_BROADCAST_BYTES,
        )
        sources = fill_missing_partitions(sources, "source")
    if min_overlap <= 1 or hub_work <= _HUB_SHARE * work:
        links = sources.withColumns(
            {"walked": col("wanted"), "needed": lit(min_overlap)}
        )
        return aggregate(links, work)

    skipped_hubs = materialize(
        _find_top_hubs(requested.filter(is_hub), min_overlap - 1), "skipped-hubs"
    )
    saved_work, max_hubs = skipped_hubs.agg(F.sum(width), F.max(size("hubs"))).first()
    # Shuffle each source's hubs with its stripes, so its sums can be finalised in the same task.
    hub_cols = {
        f"hub_{field}_{index}": get("hubs", index)[field]
        for index in range(max_hubs)
        for field in ("via", "x")
    }
    links = _exclude_hubs(sources, skipped_hubs.drop("width"), min_overlap).withColumns(
        hub_cols
    )
    sums = aggregate(links.drop("hubs"), work - saved_work, carried=list(hub_cols))
    hub_links = targets.filter(is_hub).select("target", "via", "y")
    join_hub_links = prepare_lookup_join(
        hub_links, ["target", "via"], _MAX_BROADCAST_BYTES
    )
    for index in range(max_hubs):
        sums = _add_hub_terms(sums, index, join_hub_links, terms)
    return sums.filter(col("overlap") >= min_overlap).drop(*hub_cols)


def _cluster_sources(links: DataFrame) -> DataFrame:
    """Cluster sources that each have many vias into `regions`."""
    return regions(links.select("via", "width", "source", "degree"))


def _colocate_sources_with_vias(links: DataFrame) -> DataFrame:
    """Assign each source to the most common region among its vias."""
    via_regions = regions(links.select("source", "degree", "via", "width")).drop("work")
    joined = lookup_join(links.select("source", "via", "width"), via_regions, ["via"])
    aggs = mode("region").alias("region"), F.sum("width").alias("work")
    return joined.groupBy("source").agg(*aggs)


def _find_top_hubs(links: DataFrame, count: int) -> DataFrame:
    """Return each source's top `count` links by width as a `hubs` array, and their total width."""
    return (
        top_per_group(links, ["source"], [desc("width"), "via"], count)
        .groupBy("source")
        .agg(
            collect_list(struct("via", "x")).alias("hubs"),
            F.sum("width").alias("width"),
        )
    )


def _exclude_hubs(
    links: DataFrame, skipped_hubs: DataFrame, min_overlap: int
) -> DataFrame:
    """Flag unskipped `wanted` links as `walked`; lower the `needed` overlap by the hubs skipped."""
    hub_vias = coalesce("hubs.via", array())
    filter_cols = {
        "walked": col("wanted") & ~array_contains(hub_vias, col("via")),
        "needed": min_overlap - size(hub_vias),
    }
    return splittable_join(links, skipped_hubs, ["source"], "left").withColumns(
        filter_cols
    )


def _add_hub_terms(
    sums: DataFrame,
    index: int,
    join_hub_links: Callable[[DataFrame], DataFrame],
    terms: dict[str, Measure],
) -> DataFrame:
    """Add the terms of the source's skipped hub at `index`, where it also links to the target."""
    joined = join_hub_links(
        sums.withColumns({field: col(f"hub_{field}_{index}") for field in ("via", "x")})
    )
    is_linked = col("y").isNotNull()
    updated_sums = {
        name: when(is_linked, term.with_via(col(name))).otherwise(col(name))
        for name, term in terms.items()
    }
    return joined.withColumns(updated_sums).select(*sums.columns)


def _stripe_keys(limits: WorkLimits) -> list[Column | str]:
    """Return the grouping keys for links that share one copy of a stripe."""
    partition_key = when(limits.is_salted(), F.hash("source", limits.salt())).otherwise(
        col("home")
    )
    return [
        "via",
        "block",
        partition_key.alias("home"),
        limits.is_salted().alias("salted"),
    ]


def _build_self_stripes(
    links: DataFrame, visit: list[str], limits: WorkLimits
) -> DataFrame:
    """Build per-block stripes pairing each `walked` link with its via's sources up to its own.

    Sources are ordered by descending degree, so a pair is summed at its lower-degree source and
    the highest-degree source gets only its self-pair. Sources not flagged `wanted` sort first.
    """
    source_block = limits.block_of("source")
    block_ids = when(col("walked"), limits.blocks()).otherwise(array(source_block))
    block_window = Window.partitionBy("via", "block")
    is_member = col("block") == source_block
    running_window = block_window.orderBy("wanted", desc("degree"), "source")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    members = sort_array(flatten(collect_list("members").over(block_window)))
    masked_cols = {
        name: when(~is_member, col(name)).alias(name) for name in _IMPLIED_COLUMNS
    }
    entry = struct(*(masked_cols.get(name, name) for name in visit), "reach")
    return (
        links.withColumn("block", explode(block_ids))
        .withColumn("reach", count_if(is_member).over(running_window).cast("int"))
        .groupBy(*_stripe_keys(limits))
        .agg(
            collect_list(when(col("walked"), entry)).alias("visits"),
            collect_list(when(is_member, struct("reach", "source", "x"))).alias(
                "members"
            ),
        )
        .withColumn("ends", F.slice(members, 1, array_max("visits.reach")))
        .filter(size("visits") > 0)
        .withColumns({"targets": col("ends.source"), "ys": col("ends.x")})
    )


def _build_joined_stripes(
    links: DataFrame, visit: list[str], targets: DataFrame, limits: WorkLimits
) -> DataFrame:
    """Build per-block stripes pairing each `walked` link with all the targets of its via.

    The outer join keeps Spark from broadcasting the many links to the few tasks that hold blocks.
    """
    target_blocks = (
        targets.groupBy("via", limits.block_of("target").alias("block"))
        .agg(collect_list(struct("target", "y")).alias("ends"))
        .selectExpr("via", "block", "ends.target AS targets", "ends.y AS ys")
    )
    grouped_links = (
        links.filter("walked")
        .withColumn("block", explode(limits.blocks()))
        .withColumn("reach", col("width").cast("int"))
        .groupBy(*_stripe_keys(limits))
        .agg(collect_list(struct(*visit, "reach")).alias("visits"))
    )
    return splittable_join(grouped_links, target_blocks, ["via", "block"], "left")


def _dictionary_encode(stripes: DataFrame) -> DataFrame:
    """Encode low-cardinality `ys`, such as a user's stars, as distinct values indexed by `codes`.

    Values stay in first-occurrence order, so the first n codes only reference the first n values.
    """
    values = col("values")
    should_encode = size(values) <= least(size("ys") / 2, lit(_MAX_DICTIONARY_VALUES))
    codes = transform("ys", lambda y: (array_position(values, y) - 1).cast("byte"))
    return stripes.withColumn("values", array_distinct("ys")).withColumns(
        {
            "codes": when(should_encode, codes),
            "ys": when(should_encode, values).otherwise(col("ys")),
        }
    )


def _aggregate_stripes(
    make_stripes: Callable[[DataFrame, list[str]], DataFrame],
    links: DataFrame,
    work: float,
    salted_work: float,
    terms: dict[str, Measure],
    limits: WorkLimits,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Sum `terms` over the links' stripes, keeping pairs with at least the `needed` overlap.

    A stripe holds `targets`, their `ys`, and one `visits` entry per link, which covers the first
    `reach` targets. An entry omits its source and x if they are the last target and y it covers.
    Sorting by source keeps the sums that are being updated in the CPU cache.
    Only salted sources, which have one partition key per salt, need a second shuffle.
    The `carried` columns must be constant per source and are passed through.
    """
    source_cols = ["source", "needed", *carried]
    stripes = _dictionary_encode(make_stripes(links, [*source_cols, "x"]))
    visit_cols = [*source_cols, "x", "reach"]
    array_cols = ["targets", "ys", "codes"]
    last_index = col("reach") - 1

    def decode_y(index: Column) -> Column:
        return get("ys", coalesce(get("codes", index), index))

    restored_cols = {
        "source": when(col("x").isNull(), get("targets", last_index)).otherwise(
            col("source")
        ),
        "x": coalesce("x", decode_y(last_index)),
        **{name: F.slice(name, 1, col("reach")) for name in array_cols},
    }

    packed = {name: col("visits")[name] for name in visit_cols}
    packed |= {
        name: when(array_max(packed["x"]).isNotNull(), packed[name])
        for name in _IMPLIED_COLUMNS
    }
    zipped_visits = arrays_zip(*(coalesce(name, array()) for name in visit_cols))

    def sum_by_partition(df: DataFrame, estimated_work: float) -> DataFrame:
        return (
            df.select(
                "home",
                *array_cols,
                *(values.alias(name) for name, values in packed.items()),
            )
            .repartition(limits.task_count(links.sparkSession, estimated_work), "home")
            .select("home", *array_cols, inline_outer(zipped_visits).alias(*visit_cols))
            .withColumns(restored_cols)
            .sortWithinPartitions("source")
            .select("*", posexplode_outer("targets").alias("place", "target"))
            .filter(col("target").isNotNull())
            .withColumn("y", decode_y(col("place")))
            .groupBy("home", *source_cols, "target")
            .agg(*(term.of_vias.alias(name) for name, term in terms.items()))
        )

    sums = sum_by_partition(stripes.filter(~col("salted")), work)
    if salted_work:
        sums = sums.unionByName(
            sum_by_partition(stripes.filter("salted"), min(work, salted_work))
            .groupBy(*source_cols, "target")
            .agg(
                *(term.of_parts(col(name)).alias(name) for name, term in terms.items())
            )
            .withColumn("home", F.hash("source"))
        )
    return sums.filter(col("overlap") >= col("needed")).drop("needed")
