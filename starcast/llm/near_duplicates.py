"""Near-duplicate document detection using MinHash LSH with sequential Bayesian verification.

Identical shingle sets are deduplicated first, then hashed into LSH band buckets. Buckets are
resolved in two steps to avoid an all-pairs comparison within large groups of duplicates:

1. Compare each member with the bucket's pivot (smallest id). This connects a group of duplicates.
2. If a bucket still spans several components, compare cross-component pairs in tiles of bounded
   size. Large buckets are split into random partitions, which grow only while the bucket remains
   unresolved. Comparisons are not capped, so the groups match those of an all-pairs comparison.

Each comparison checks signatures batch by batch, then verifies passing pairs on their shingle sets.
A tile's candidates are stored as one row per document, so each text is shuffled once per tile.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import product, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from starcast.functions.reshape import unpivot_rows
from starcast.llm.columns import null_to_empty
from starcast.llm.joins import join_results
from starcast.llm.minhash import SIGNATURE_DTYPE, MinHash
from starcast.operators.components import find_component_roots
from starcast.operators.skew import unique_column_name, splittable_join
from starcast.sources.scratch import materialize_and_clean_up, materialize

_PAIR_DDL = "high bigint, low bigint"

# When sizing blocks, a long document counts as one row per this many shingles.
_SHINGLES_PER_ROW = 1024

# Bucket partitions start with this many blocks and grow by this factor on each iteration.
_WAVE_GROWTH = 8


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_rows: int = 256
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row of `docs`.

    Each connected component is identified by its smallest integer id, and that document is kept.
    A tile compares two blocks of about `block_rows` documents; this does not affect the result.

    Texts are never truncated. A null or blank text has no shingles and is never linked. Rows with
    the same id are treated as one document, which is linked if any of its texts matches. A row with
    a null id has no links or component and is kept. Other columns are ignored, and empty input
    returns no rows.
    """
    return materialize_and_clean_up(
        docs.sparkSession, partial(_build_groups, docs, minhash, block_rows), "groups"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row, with all its columns, per group from `find_near_duplicate_groups`.

    If several rows share the kept id, the smallest text is kept. Rows with a null id are all kept.
    """
    duplicate_ids = materialize(
        find_near_duplicate_groups(docs, minhash)
        .groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1)),
        "doubtful",
    )
    doc_id = col("doc_id").cast("long")
    rank_col = unique_column_name("_rank", docs)
    window = Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    deduped = (
        join_results(
            docs, doc_id, duplicate_ids.filter("kept").select("doc_id"), "left_semi"
        )
        .withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )
    return join_results(
        docs, doc_id, duplicate_ids.select("doc_id"), "left_anti"
    ).union(deduped)


def _build_groups(docs: DataFrame, minhash: MinHash, block_rows: int) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long").alias("id"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    sketches = materialize(_compute_sketches(texts, minhash), "sketches")
    comparable = sketches.filter(col("id").isNotNull() & (col("n_shingles") > 0))
    sets = comparable.groupBy("set_key", "n_shingles", "signature").agg(
        F.min("id").alias("id")
    )
    sets = materialize(sets, "sets")
    exact_matches = splittable_join(
        comparable.selectExpr("set_key", "id AS high"),
        sets.selectExpr("set_key", "id AS low"),
        ["set_key"],
    )
    members = materialize(_find_candidate_buckets(sets, minhash), "members")
    texts = materialize(
        join_results(texts, col("id"), members.select("id").distinct(), "semi"), "texts"
    )

    edges = _confirmed(_find_pivot_candidates(members, sets, minhash), texts, minhash)
    edges = edges.union(exact_matches.filter("high > low").select("high", "low"))
    roots = find_component_roots(materialize(edges, "links"))

    members = members.drop("pivot")
    partition_rows = block_rows
    while not members.isEmpty():
        partition_rows *= _WAVE_GROWTH
        n_partitions = ceil((col("insiders") + col("outsiders")) / partition_rows)
        unresolved = _find_unresolved_members(
            members, roots, sets, texts, minhash, block_rows
        )
        candidates = _find_tile_candidates(
            unresolved, n_partitions, minhash, block_rows
        )
        new_edges = materialize(_confirmed(candidates, texts, minhash), "bridges")
        if not new_edges.isEmpty():
            roots = find_component_roots(roots.union(new_edges))
        members = unresolved.filter(n_partitions > 1).select(members.columns).distinct()
    return _with_roots(sketches, roots).selectExpr(
        "id AS doc_id", "n_shingles", "root AS component_id", "id <=> root AS kept"
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute the size, digest and MinHash signature of each text's shingle set."""
    fields = {
        "n_shingles": pa.int64(),
        "set_key": pa.binary(),
        "signature": pa.binary(),
    }

    def sketch_text(text: bytes) -> tuple[int, bytes, bytes]:
        hashes = minhash.shingle_hashes(text)
        return len(hashes), xxh3_128_digest(hashes), minhash.signature(hashes)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(
                [sketch_text(text.as_py()) for text in batch["text"]], pa.struct(fields)
            )
            yield pa.record_batch([batch["id"], *rows.flatten()], ["id", *fields])

    schema = "id bigint, n_shingles bigint, set_key binary, signature binary"
    return texts.mapInArrow(sketch_batches, schema)


def _find_candidate_buckets(sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return members of LSH buckets with multiple sets, adding the smallest id as `pivot`."""
    band = col("band")
    width = minhash.band_slots * SIGNATURE_DTYPE.itemsize
    bucket = xxhash64(band, substring("signature", band * width + 1, width)).alias(
        "bucket"
    )
    banded = sets.withColumn("band", explode(lit(list(range(minhash.bands)))))
    banded = banded.select(bucket, "band", "id")
    pivots = (
        banded.groupBy("bucket")
        .agg(F.min("id").alias("pivot"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    return splittable_join(banded, pivots.drop("members"), ["bucket"])


def _find_pivot_candidates(
    members: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the member-pivot pairs that pass the sequential test, with one tile per pair."""

    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = minhash.unpack(
                batch["of_high"].to_pylist() + batch["of_low"].to_pylist()
            )
            indices = np.arange(len(batch))
            passed, _ = minhash.survivors(signatures, indices, indices + len(batch))
            yield batch.select(["high", "low"]).take(passed)

    pairs = (
        members.selectExpr("id AS high", "pivot AS low").filter("high > low").distinct()
    )
    for side in ("low", "high"):
        signatures = sets.select("id", "signature").toDF(side, f"of_{side}")
        pairs = splittable_join(pairs, signatures, [side])
    endpoints = unpivot_rows(
        {"id": col(side), "root": col(side), "partners": array(*partners)}
        for side, partners in {"high": ["low"], "low": []}.items()
    )
    return pairs.mapInArrow(screen_batches, _PAIR_DDL).select(
        xxhash64("high", "low").alias("tile"), endpoints
    )


def _confirmed(survivors: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Verify candidate rows (`tile`, `id`, `root`, `partners`) and return edges between roots."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                edge
                for tile in batch[0]
                for edge in _find_spanning_edges(tile.as_py(), minhash)
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["high", "low"]
            )

    members = collect_set(struct("id", "root", "partners", "text"))
    tiles = (
        splittable_join(survivors, texts, ["id"])
        .groupBy("tile")
        .agg(members.alias("members"))
    )
    return tiles.select("members").mapInArrow(verify_batches, _PAIR_DDL)


def _find_spanning_edges(
    tile: list[dict], minhash: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield edges verified by exact Jaccard similarity, skipping pairs already connected."""
    sets_by_id = defaultdict(list)
    root_by_id = {}
    parents = {}
    for member in tile:
        sets_by_id[member["id"]].append(minhash.shingles(member["text"]))
        root_by_id[member["id"]] = member["root"]

    def find_root(doc_id: int) -> int:
        while root_by_id[doc_id] in parents:
            root_by_id[doc_id] = parents[root_by_id[doc_id]]
        return root_by_id[doc_id]

    for member in tile:
        for partner in member["partners"]:
            low, high = sorted((find_root(member["id"]), find_root(partner)))
            set_pairs = product(sets_by_id[member["id"]], sets_by_id[partner])
            if low < high and any(starmap(minhash.is_linked, set_pairs)):
                parents[high] = low
                yield high, low


def _find_unresolved_members(
    members: DataFrame,
    roots: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_rows: int,
) -> DataFrame:
    """Return the members and sketches of buckets that may contain a cross-component edge.

    The tile count is quadratic in the rows outside a bucket's largest component. If those rows
    exceed one block, members that provably cannot link to another component are pruned first.
    """
    row_weight = ceil(col("n_shingles") / _SHINGLES_PER_ROW).alias("rows")
    with_roots = splittable_join(
        members, _with_roots(sets.select("id", row_weight), roots), ["id"]
    )
    unresolved = materialize(
        splittable_join(
            _filter_multi_component_buckets(with_roots), sets.drop("set_key"), ["id"]
        ),
        "mixed",
    )
    is_oversized = col("outsiders") > block_rows
    oversized = unresolved.filter(is_oversized).drop(
        "main_root", "insiders", "outsiders"
    )
    if oversized.isEmpty():
        return unresolved
    candidates = materialize(
        _prune_low_overlap_members(oversized, texts, minhash), "hopeful"
    )
    return unresolved.filter(~is_oversized).unionByName(
        _filter_multi_component_buckets(candidates)
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep multi-component buckets, adding row totals inside and outside the largest component."""
    size = col("rows")
    bucket_stats = (
        members.groupBy("bucket", "root")
        .agg(F.sum(size).alias("rows"))
        .groupBy("bucket")
        .agg(
            F.max(struct(size, "root"))["root"].alias("main_root"),
            F.max(size).alias("insiders"),
            (F.sum(size) - F.max(size)).alias("outsiders"),
        )
    )
    return splittable_join(
        members, bucket_stats.filter(col("outsiders") > 0), ["bucket"]
    )


def _prune_low_overlap_members(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop members that share too few shingles with all other components to meet the threshold.

    Common passages and templates cause oversized buckets. For documents a and b, the intersection
    can only contain shingles that a shares with another component, and the union includes those
    private to b's component. Their similarity is thus at most shared(a) / (size(a) + private(b)).
    """

    @arrow_udf("array<bigint>")
    def hash_shingles(batch: pa.Array) -> pa.Array:
        sets = [minhash.shingle_hashes(text.as_py()).view(np.int64) for text in batch]
        return pa.array(sets, pa.list_(pa.int64()))

    docs = splittable_join(
        texts, members.select("id", "root").distinct(), ["id"]
    ).distinct()
    docs = materialize(
        docs.select("id", "root", hash_shingles("text").alias("set")), "shingles"
    )
    shingles = docs.select("id", "root", explode("set").alias("shingle"))
    flagged = shingles.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("is_spread")
    )
    shared = splittable_join(
        shingles, flagged.filter("is_spread"), ["shingle"], "left_semi"
    )
    overlaps = splittable_join(members, shared.groupBy("id").count(), ["id"])
    n_private = greatest(col("n_shingles") - col("count"), lit(0))
    min_private = overlaps.groupBy("bucket").agg(
        F.min(n_private).alias("least_private")
    )
    upper_bound = col("count") / (col("n_shingles") + col("least_private"))
    candidates = splittable_join(overlaps, min_private, ["bucket"]).filter(
        upper_bound >= minhash.threshold
    )
    return candidates.select(members.columns)


def _find_tile_candidates(
    members: DataFrame, n_partitions: Column, minhash: MinHash, block_rows: int
) -> DataFrame:
    """Run the sequential test on cross-component pairs within each partition of a bucket.

    The largest component occupies a partition's last blocks, and all other members the first. Each
    pair of blocks forms a tile unless both belong to the largest component.
    """

    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, band, same_block, rows in zip(*batch.columns):
                left, right = _screen_tile_pairs(
                    rows.values, band.as_py(), same_block.as_py(), minhash
                )
                if len(left):
                    yield _group_pairs_by_document(tile, rows.values, left, right)

    n_minor_blocks, n_main_blocks = (
        ceil(col(side) / n_partitions / block_rows)
        for side in ("outsiders", "insiders")
    )
    is_main = col("root") == col("main_root")
    id_hash = xxhash64("id")
    partition = pmod(xxhash64("id", "bucket", n_partitions), n_partitions)
    block = when(is_main, n_minor_blocks + pmod(id_hash, n_main_blocks)).otherwise(
        pmod(id_hash, n_minor_blocks)
    )
    n_partner_blocks = when(is_main, n_minor_blocks).otherwise(
        n_minor_blocks + n_main_blocks
    )
    first = least("block", "other")
    last = greatest("block", "other")
    tile_keys = {
        "bucket": col("bucket"),
        "part": partition,
        "first": first,
        "last": last,
    }
    member = struct("id", "root", "block", "n_shingles", "signature")
    return (
        members.withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0), n_partner_blocks - 1)))
        .withColumns(tile_keys)
        .groupBy(*tile_keys, "band")
        .agg(collect_list(member).alias("members"))
        .filter(F.size("members") > 1)
        .select(xxhash64(*tile_keys), "band", col("first") == col("last"), "members")
        .toDF("tile", "band", "alone", "members")
        .mapInArrow(
            screen_batches,
            "tile bigint, id bigint, root bigint, partners array<bigint>",
        )
    )


def _screen_tile_pairs(
    members: pa.StructArray, band: int, same_block: bool, minhash: MinHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of candidate pairs across two blocks, or within one if `same_block`.

    A pair can share many buckets, so it is only emitted for its first matching band.
    """
    ids, roots, blocks, sizes = (
        members.field(name).to_numpy() for name in ("id", "root", "block", "n_shingles")
    )
    eligible = (ids[:, None] > ids) & (roots[:, None] != roots)
    left, right = np.nonzero(
        eligible if same_block else eligible & (blocks[:, None] != blocks)
    )
    size_mask = (
        np.minimum(sizes[left] / sizes[right], sizes[right] / sizes[left])
        >= minhash.threshold
    )
    signatures = minhash.unpack(members.field("signature").to_pylist())
    left, right = minhash.survivors(signatures, left[size_mask], right[size_mask])
    matches = (signatures[left] == signatures[right]).reshape(
        -1, minhash.bands, minhash.band_slots
    )
    is_first_match = matches.all(axis=2).argmax(axis=1) == band
    return left[is_first_match], right[is_first_match]


def _group_pairs_by_document(
    tile: pa.Scalar, members: pa.StructArray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Return one row per paired document with its right-side partner ids. `left` must be sorted."""
    ids = members.field("id")
    paired_indices = np.union1d(left, right)
    offsets = np.append(np.searchsorted(left, paired_indices), len(left)).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "tile": pa.repeat(tile, len(paired_indices)),
            "id": ids.take(paired_indices),
            "root": members.field("root").take(paired_indices),
            "partners": pa.ListArray.from_arrays(offsets, ids.take(right)),
        }
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = splittable_join(rows, roots.toDF("id", "root"), ["id"], "left")
    return joined.withColumn("root", coalesce("root", "id"))
