"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables, and
processes the full output of the previous stage. All stages but the last preserve the input schema,
including extra columns. No stage truncates text, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.llm.columns import word_count
from starcast.llm.decontamination import drop_contaminated
from starcast.llm.mixing import resample_documents
from starcast.llm.near_duplicates import drop_near_duplicates
from starcast.llm.queries import SHARD_WEIGHTS, source_rates, toxicity_model
from starcast.llm.sharding import assign_shards
from starcast.llm.tables import read_table
from starcast.llm.toxicity import drop_toxic
from starcast.sources.scratch import materialize_and_clean_up


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    Classification depends only on a row's text. Null text is treated as an empty string.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows that share an id are deduplicated to one. Rows with no words or no id are not clustered.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Matching depends only on a row's text. Rows with null or empty text are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that per-source word counts follow the weights 5, 2 and 1 in turn.

    The null source sorts last. Null text counts as zero words but is sampled at its source's rate.
    Duplicate rows are each counted and emitted.
    """
    return resample_documents(docs, source_rates(docs, word_count("text")))


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns, replacing any existing columns with those names.

    Rows with the same id, including null, are assigned the same shard and distinct slots.
    """
    return assign_shards(docs, SHARD_WEIGHTS, tiebreak=["text"])


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    Each intermediate table is deleted once the next stage completes, leaving only the final one.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream, (name, stage) = stages
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(upstream), sf_dir), name
        )

    return run_stages(STAGES)
