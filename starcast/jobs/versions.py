"""Versioned rating history (SCD Type 2) with point-in-time reads as of any delivery."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat_ws,
    lag,
    lead,
    lit,
    max_by,
    substring_index,
)

from starcast.functions.digest import rows_digest
from starcast.jobs.ingest import (
    DEFAULT_FILE_OPTIONS,
    FileOptions,
    load_classified_lines,
)
from starcast.operators.ratings import get_latest_ratings
from starcast.operators.skew import small_lookup_join, running_totals, splittable_join
from starcast.schema import PAIR, PAIR_DDL, USER
from starcast.sources.commits import AppendTable
from starcast.sources.formats import OK, QUARANTINE_DDL, RATINGS_CSV, get_rejected_lines
from starcast.sources.scratch import scratch_scope, materialize


class RatingVersions:
    """Change history of each user-business pair's rating, versioned by delivery number.

    Delivery 0 is the initial snapshot, and each rating file is a new delivery. Only the start of
    each version is stored, so loads are append-only. Each loaded file is recorded by a marker row
    with null ids, written in the same commit as its versions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.quarantine = AppendTable(spark, f"{path}/quarantine", QUARANTINE_DDL)
        self._table = AppendTable(
            spark,
            f"{path}/versions",
            f"{PAIR_DDL}, from_delivery int, stars double, file_name string, file_key string",
        )

    def start_from(self, ratings: DataFrame) -> None:
        """Store the latest rating for each pair as delivery 0. Must be called before any load."""
        if self._table.changes()[:1] not in ([], ["from-0"]):
            raise ValueError("deliveries have been loaded already")
        initial_snapshot = get_latest_ratings(ratings).withColumn(
            "from_delivery", lit(0)
        )
        self._table.apply(initial_snapshot, "from-0")

    def load(self, classified_lines: DataFrame) -> None:
        """Append rating files in order, skipping any already loaded with that name and content."""
        with scratch_scope(self.spark):
            loaded_files = self._table.read().filter(col(USER).isNull())
            next_delivery = (
                loaded_files.agg(F.max("from_delivery")).first()[0] or 0
            ) + 1
            new_files = _fingerprint_files(classified_lines).join(
                loaded_files, "file_key", "left_anti"
            )
            new_files = running_totals(new_files, [], ["first_line"], {"rank": lit(1)})
            new_files = materialize(
                new_files.withColumn("from_delivery", col("rank") + next_delivery),
                "files",
            )
            if new_files.isEmpty():
                return
            new_lines = small_lookup_join(
                classified_lines, new_files, ["file_name"]
            ).filter(col("rank").isNotNull())
            self.quarantine.apply(
                get_rejected_lines(new_lines),
                new_files.agg(rows_digest("file_key")).first()[0],
            )
            records = self._changes(new_lines).unionByName(
                new_files, allowMissingColumns=True
            )
            self._table.apply(records, f"from-{next_delivery}")

    def read(self) -> DataFrame:
        """Return one row per version, valid over [`from_delivery`, `to_delivery`).

        `to_delivery` is null for the current version.
        """
        to_delivery = (
            lead("from_delivery").over(_pair_version_window()).alias("to_delivery")
        )
        return self._starts().select(
            *PAIR, "from_delivery", to_delivery, "stars", "file_name"
        )

    def as_of(self, delivery: int) -> DataFrame:
        """Return each pair's rating as of the given delivery, inclusive."""
        return _get_latest_stars(
            self._starts().filter(col("from_delivery") <= delivery)
        )

    def _starts(self) -> DataFrame:
        return self._table.read().filter(col(USER).isNotNull())

    def _changes(self, lines: DataFrame) -> DataFrame:
        """Return each file's last rating per pair, where it differs from the previous version."""
        incoming = (
            lines.filter(col("status") == OK)
            .groupBy(*PAIR, "from_delivery", "file_name")
            .agg(max_by("stars", "line_id").alias("stars"))
        )
        existing = splittable_join(
            self._starts(), incoming.select(*PAIR), PAIR, "left_semi"
        )
        return (
            incoming.unionByName(_get_latest_stars(existing), allowMissingColumns=True)
            .withColumn("before", lag("stars").over(_pair_version_window()))
            .filter(
                col("from_delivery").isNotNull()
                & ~col("stars").eqNullSafe(col("before"))
            )
        )


def load_versions(
    spark: SparkSession,
    store_path: str,
    delivery_path: str,
    file_options: FileOptions = DEFAULT_FILE_OPTIONS,
) -> DataFrame:
    """Append the rating files under a path in file name order and return the full history."""
    versions = RatingVersions(spark, store_path)
    with scratch_scope(spark):
        versions.load(
            load_classified_lines(spark, RATINGS_CSV, delivery_path, file_options)
        )
    return versions.read()


def _fingerprint_files(classified_lines: DataFrame) -> DataFrame:
    """Return each file's first line id and a key built from its content digest and base name."""
    first_line_ids = classified_lines.groupBy("file_name").agg(
        F.min("line_id").alias("first_line")
    )
    line_offset = col("line_id").cast("decimal(20,0)") - col("first_line")
    content_digest = rows_digest(line_offset, *RATINGS_CSV.columns, "rejected_line")
    file_key = concat_ws(
        " ", content_digest, substring_index("file_name", "/", -1)
    ).alias("file_key")
    return (
        small_lookup_join(classified_lines, first_line_ids, ["file_name"])
        .groupBy("file_name", "first_line")
        .agg(file_key)
    )


def _get_latest_stars(versions: DataFrame) -> DataFrame:
    return versions.groupBy(*PAIR).agg(max_by("stars", "from_delivery").alias("stars"))


def _pair_version_window() -> WindowSpec:
    """Return a per-pair window ordered by delivery. A pair has at most one row per delivery."""
    return Window.partitionBy(*PAIR).orderBy(asc_nulls_first("from_delivery"))
