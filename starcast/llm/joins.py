"""Join narrow result tables back to their source documents."""

from pyspark.sql import Column, DataFrame

from starcast.operators.skew import unique_column_name, lookup_join

# Narrow rows take several times their stored size in a broadcast hash table.
BROADCAST_BYTES = 16 * 2**20


def join_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join `df` to `results`, matching `key` against the first column of `results`.

    The remaining columns of `results` are added, replacing any with the same name. Results no
    larger than `broadcast_bytes` are broadcast to avoid shuffling the document text. Larger results
    use a shuffle join that splits hot keys.
    """
    key_col = unique_column_name("_key", df, results)
    value_cols = results.columns[1:]
    keyed = df.withColumn(key_col, key).drop(*value_cols)
    return lookup_join(
        keyed, results.toDF(key_col, *value_cols), [key_col], broadcast_bytes, how
    ).drop(key_col)
