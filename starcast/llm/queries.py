"""Named queries that run each operator on a corpus directory with its production settings.

Queries that take `(spark, data_dir)` read full tables; the rest summarize an operator's output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    first,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from starcast.llm import mixing
from starcast.llm.chat import (
    ChatTemplate,
    build_prefix_examples,
    extract_trainable_text,
)
from starcast.llm.columns import let, null_to_empty, word_count
from starcast.llm.decontamination import count_words, find_contamination
from starcast.llm.embedding_duplicates import embedding_groups
from starcast.llm.near_duplicates import find_near_duplicate_groups
from starcast.llm.pseudonyms import pseudonymize
from starcast.llm.repeated_lines import LineCountStore
from starcast.llm.sharding import assign_shards, rendezvous_shard
from starcast.llm.tables import read_table
from starcast.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    sample_labelled_texts,
)
from starcast.operators.skew import splittable_join
from starcast.sources.scratch import new_scratch_path, materialize

SOURCE_WEIGHTS = (5, 2, 1)
SHARD_WEIGHTS = (1,) * 40

# Spark config key for the pseudonymization secret. The default is public and offers no protection.
SECRET_SETTING = "spark.starcast.pseudonyms.secret"
_EXAMPLE_SECRET = "example"

_BACKFILL_BATCHES = 5


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    rates = source_rates(sizes, col("size"))
    join_key = struct(*sizes.columns).alias("row")
    sampled = (
        mixing.resample_documents(sizes.distinct(), rates)
        .groupBy(join_key)
        .agg(F.sum("size").alias("taken"))
    )
    with_rates = mixing.with_source_values(sizes, rates).withColumn("row", join_key)
    sampled_words = coalesce("taken", lit(0)).alias("taken")
    return splittable_join(with_rates, sampled, ["row"], "left").select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "rate"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the held-out labels."""
    score = toxicity_model(spark, data_dir).score("text").alias("score")
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", _is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    n_hit = aggregate(
        "hit_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        count_words("text").alias("n_words"),
        n_hit.cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, group and `kept` flag."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def stripped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines removed from each document and hash the remaining text."""
    docs = read_table(spark, data_dir, "documents")
    store = LineCountStore(spark, new_scratch_path(spark, "line-runs"))
    store.backfill(docs, _BACKFILL_BATCHES)
    digest = sha2(null_to_empty("text"), 256).alias("kept_sha256")
    return store.strip(docs).select("doc_id", "n_lines", "n_dropped", digest)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pseudonymized text with the number and kinds of PII values replaced."""
    secret = spark.conf.get(SECRET_SETTING, _EXAMPLE_SECRET)
    return pseudonymize(read_table(spark, data_dir, "documents"), secret).select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("long").alias("n_replaced"),
        array_join("pii_kinds", ",").alias("kinds"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after scaling to 41."""
    text_bytes = null_to_empty("text").cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = assign_shards(
        materialize(records, "records"), SHARD_WEIGHTS, tiebreak=["text_crc32"]
    )
    rebalanced_shard = rendezvous_shard(col("doc_id"), (*SHARD_WEIGHTS, 1))
    return assigned.withColumn("grown_shard", rebalanced_shard)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Build training examples, then compute per-conversation digests from the examples alone."""
    template = ChatTemplate()

    def digest_turns(parsed: Column) -> Column:
        lines = transform(
            parsed, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
        )
        return struct(
            F.size(parsed).cast("long").alias("n_turns"),
            sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        )

    examples = build_prefix_examples(turns, template, keep_unanswered=True).select(
        "conv_id",
        "is_spread",
        when(col("is_whole"), let(template.parse(col("text")), digest_turns)).alias(
            "turns"
        ),
        struct("n_turns", extract_trainable_text(template).alias("text")).alias(
            "reply"
        ),
        length("text").alias("chars"),
    )
    # Aggregate separately so only the few conversations spread across partitions need a shuffle.
    colocated = examples.filter("NOT is_spread")
    spread = examples.filter("is_spread")
    return _aggregate_by_conversation(colocated).union(
        _aggregate_by_conversation(spread)
    )


def source_rates(docs: DataFrame, size: Column) -> DataFrame:
    """Compute sampling rates that preserve the corpus size, with source weights cycling 5, 2, 1."""
    weighted = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(docs, size), SOURCE_WEIGHTS
    )
    return mixing.compute_sampling_rates(materialize(weighted, "weights"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the 25% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(
        sample_labelled_texts(read_table(spark, data_dir, "documents"), labels)
    )


def _aggregate_by_conversation(examples: DataFrame) -> DataFrame:
    return (
        examples.groupBy("conv_id")
        .agg(
            first("turns", ignorenulls=True).alias("turns"),
            array_join(sort_array(collect_list("reply"))["text"], "").alias("loss"),
            F.sum("chars").alias("formatted_chars"),
            count("*").alias("n_examples"),
        )
        .select(
            "conv_id",
            "turns.*",
            length("loss").cast("long").alias("loss_chars"),
            sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
            "n_examples",
        )
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
