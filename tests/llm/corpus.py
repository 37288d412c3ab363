"""Small synthetic texts and tables for testing the corpus operators."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import assert_rows_equal

# Names that the operators use for temporary columns, plus some that need quoting.
COLLIDING_COLUMNS = [
    *(
        "_key",
        "_KEY_",
        "_key_hash",
        "_rank",
        "_rate",
        "_copy",
        "_order",
        "_slice",
        "_start",
    ),
    *(
        "_spans",
        "_dropped",
        "_edited",
        "_values",
        "id",
        "key",
        "count",
        "start",
        "size",
        "rate",
    ),
    *("words", "window", "text_key", "batch", "weight", "low", "odd.name", "odd name"),
]


def words(seed: object, num_words: int) -> list[str]:
    """Generate random lowercase words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghij", k=rng.randint(3, 7)))
        for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs and append COLLIDING_COLUMNS."""
    return with_colliding_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def write_tables(data_dir: Path, **tables: dict[str, list]) -> str:
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_indexed_columns(
    values: list, key: str = "doc_id", value_column: str = "text"
) -> dict[str, list]:
    return {key: list(range(len(values))), value_column: values}


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    expected = connection.sql(sql)
    assert result.columns == list(expected.columns)
    assert_rows_equal(result, expected.fetchall())
