"""Read the Parquet tables in a corpus directory.

documents      doc_id, text, lang, source, n_chars
labels         doc_id, toxic (0 or 1), for a subset of the documents
benchmark      item_id, text: test items that must be excluded from training
embeddings     vec_id, embedding (a numeric array)
conversations  conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))
