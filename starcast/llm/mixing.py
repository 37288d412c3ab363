"""Mix sources to target weights by upsampling or downsampling their documents.

Only the per-source table is shuffled. It can be large, for example when sources are web hosts, so
its ranks and running totals are computed in parallel and it is never collected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from starcast.llm.columns import uniform_hash
from starcast.llm.joins import join_results
from starcast.operators.skew import unique_column_name, running_totals
from starcast.sources.scratch import materialize


def compute_source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum document token counts into one `source_size` per `source`.

    A null source forms its own group, a null size counts as 0, and duplicate rows are all counted.
    """
    total = coalesce(F.sum(size), lit(0)).cast("long")
    return materialize(
        docs.groupBy("source").agg(total.alias("source_size")), "sources"
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` to sources round-robin, in code point order with nulls last."""
    flagged = sources.withColumn("is_null", col("source").isNull())
    ranked = running_totals(flagged, [], ["is_null", "source"], {"rank": lit(1)})
    weight = lit([float(value) for value in weights])[
        (col("rank") % len(weights)).cast("int")
    ]
    return ranked.select("source", "source_size", weight.alias("weight"))


def compute_sampling_rates(
    sources: DataFrame, budget: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Add each source's `target` size and the sampling `rate` needed to reach it.

    Allocates `budget` times the total size across sources by `weight`. Each target is capped at
    `max_rate` times the source size, and the excess is redistributed to the other sources. Empty
    sources and sources without a positive weight get a target of 0.

    Sources reach their caps in order of cap / weight, regardless of tie-breaking. For each source,
    assuming that exactly the preceding sources are capped gives a candidate water-filling level:
    remaining budget / remaining weight. The true level is the maximum, so no iteration is needed.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_rate)
    total_budget = budget * (sources.agg(F.sum(size)).first()[0] or 0)
    weighted = sources.filter(weight > 0).withColumn("full_at", cap / weight)
    total_weight = weighted.agg(F.sum(weight)).first()[0] or 0.0
    cumulative = running_totals(
        weighted, [], ["full_at", "source"], {"spent": cap, "gone": weight}
    )
    candidate_level = try_divide(
        total_budget - col("spent"), total_weight - col("gone")
    )
    level = cumulative.agg(F.max(candidate_level)).first()[0] or 0.0
    target = when(weight > 0, least(cap, weight * level)).otherwise(0.0)
    rate = when(size > 0, least(target / size, lit(float(max_rate)))).otherwise(0.0)
    return sources.withColumns({"target": target, "rate": rate})


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row floor(rate) times, plus once more with probability rate - floor(rate).

    Sampling hashes the seed and `doc_id`, so it is deterministic across reruns and task retries.
    Rows with the same id, including null, share a random draw and are not deduplicated. All columns
    pass through unchanged, regardless of content. Sources without a rate are dropped, and empty
    input returns no rows.
    """
    rate_col = unique_column_name("_rate", docs)
    copy_col = unique_column_name("_copy", docs)
    with_rates = with_source_values(
        docs, rates.select("source", col("rate").alias(rate_col))
    )
    n_base = floor(rate_col)
    has_extra = (
        uniform_hash(lit(seed), col("doc_id").cast("string")) < col(rate_col) - n_base
    )
    n_copies = (n_base + has_extra.cast("int")).cast("int")
    return with_rates.withColumn(
        copy_col, explode(array_repeat(lit(0), n_copies))
    ).drop(rate_col, copy_col)


def with_source_values(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns of `sources` to `docs` using a null-safe left join on `source`."""
    join_key = array("source")
    return join_results(
        docs, join_key, sources.select(join_key, *sources.drop("source").columns)
    )
