"""Named queries over a directory of Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame; those that train trees also accept
`settings`. Any files a query writes go to a new directory under `spark.checkpoint.dir`. The `_sql`
modules hold DuckDB SQL reference implementations that the tests compare against.
"""
