"""Near-duplicate embedding detection using int8 tiled matrix products and exact verification.

Identical vectors are deduplicated, then hash-partitioned into tiles and quantised to int8. Each
tile pair is multiplied in one task. Every vector stores the norm of its quantisation error, which
bounds the error of the estimated cosine similarity, so screening has no false negatives. Only the
candidate pairs are recomputed from the original vectors in double precision.

Pairs are never materialised as rows: screening emits a bitmap per vector, and verification emits a
link count and one edge. The search is exact, so its cost is quadratic in the distinct vector count.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from starcast.functions.numeric import is_finite
from starcast.llm.columns import fingerprint
from starcast.operators.components import find_component_roots
from starcast.operators.skew import lookup_join, splittable_join
from starcast.sources.scratch import materialize_and_clean_up, materialize

_QUANTIZATION_LEVELS = 127
_ROWS_PER_BATCH = 256

# Allows for single-precision rounding error during screening.
_ROUNDING_TOLERANCE = 1e-5

_TILE_PAIR_KEYS = ["width", "first", "last"]
_TILE_DDL = "width int, tile bigint, tiles bigint, nodes binary, codes binary, scales binary, errors binary"
_CANDIDATE_DDL = (
    "width int, first bigint, last bigint, node bigint, place int, partners binary"
)


def embedding_groups(
    embeddings: DataFrame, threshold: float = 0.9, tile_rows: int = 8192
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for every row of `embeddings`.

    Rows are linked if the cosine similarity of their `embedding` is at least `threshold`. Each
    connected component is identified by its smallest integer id, and that vector is kept. A task
    holds two tiles of about `tile_rows` vectors; the tile size does not affect the result.

    Null, empty and zero vectors are never linked, nor are vectors with a null or non-finite element
    or vectors of different dimensions. Duplicate rows link to each other, and rows with the same id
    belong to the same component. A row with a null id has no links or component and is kept. Other
    columns are ignored, and empty input returns no rows.
    """
    build = partial(_find_duplicate_groups, embeddings, threshold, tile_rows)
    return materialize_and_clean_up(embeddings.sparkSession, build, "embedding-groups")


def quantize(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """L2-normalise and quantise each row, returning the int8 codes, scales and error norms."""
    vectors = _rescale_vectors(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = (np.abs(unit_vectors).max(axis=1) / _QUANTIZATION_LEVELS).astype(
        np.float32
    )
    codes = np.rint(unit_vectors / scales[:, None])
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    return codes.astype(np.int8), scales, errors.astype(np.float32)


def _find_duplicate_groups(
    embeddings: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    vector = col("embedding")
    vec_id = col("vec_id").cast("long")
    digest = when(
        vec_id.isNotNull() & _is_finite_nonzero(vector),
        fingerprint(vector.cast("string")),
    )
    rows = embeddings.select(vec_id.alias("vec_id"), digest.alias("digest"), vector)
    nodes = materialize(
        rows.where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("low"),
            count("*").alias("copies"),
            F.first(vector).alias("embedding"),
        )
        .withColumn("node", monotonically_increasing_id()),
        "vectors",
    )
    candidates = _build_tile_pairs(nodes, tile_rows).groupBy(*_TILE_PAIR_KEYS)
    candidates = candidates.applyInPandas(
        lambda pair: _screen(pair, threshold), _CANDIDATE_DDL
    )
    verified = materialize(
        splittable_join(candidates, nodes.drop("digest"), ["node"])
        .groupBy(*_TILE_PAIR_KEYS)
        .applyInPandas(
            lambda pdf: _verify_candidates(pdf, threshold),
            "node bigint, links bigint, high bigint, low bigint",
        ),
        "confirmed",
    )
    link_totals = verified.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    link_counts = nodes.join(link_totals, "node", "left").select(
        "digest", "low", n_links
    )
    members = splittable_join(rows.drop("embedding"), link_counts, ["digest"], "left")
    members = materialize(
        members.selectExpr("vec_id AS high", "low", "n_links"), "members"
    )
    edges = verified.select("high", "low").union(members.select("high", "low"))
    roots = find_component_roots(edges.where("high > low"))
    return splittable_join(members.drop("low"), roots, ["high"], "left").select(
        col("high").alias("vec_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("low", "high").alias("component_id"),
        col("low").isNull().alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    all_finite = forall(vector, lambda value: is_finite(value))
    return all_finite & exists(vector, lambda value: value != 0)


def _build_tile_pairs(nodes: DataFrame, tile_rows: int) -> DataFrame:
    """Build quantised tiles and replicate each one for every tile of the same vector dimension."""
    vectors = nodes.select("node", "embedding", size("embedding").alias("width"))
    tile_counts = vectors.groupBy("width").agg(
        ceil(count("*") / tile_rows).alias("tiles")
    )
    return (
        lookup_join(vectors, tile_counts, ["width"])
        .withColumn("tile", pmod(xxhash64("node"), col("tiles")))
        .groupBy("width", "tile")
        .applyInPandas(_pack_tile, _TILE_DDL)
        .withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumns(
            {"first": least("tile", "partner"), "last": greatest("tile", "partner")}
        )
    )


def _pack_tile(tile: pd.DataFrame) -> pd.DataFrame:
    arrays = (tile["node"].to_numpy(), *quantize(np.stack(tile["embedding"])))
    metadata = tile[["width", "tile", "tiles"]].iloc[0]
    return pd.DataFrame([(*metadata, *(array.tobytes() for array in arrays))])


def _unpack_tile(tile: pd.Series) -> tuple[np.ndarray, ...]:
    """Deserialise a tile, upcasting its codes to a dtype that keeps their dot products exact."""
    dtype = (
        np.float32
        if int(tile["width"]) * _QUANTIZATION_LEVELS**2 < 2**24
        else np.float64
    )
    codes = (
        np.frombuffer(tile["codes"], np.int8).reshape(-1, tile["width"]).astype(dtype)
    )
    scales, errors = (
        np.frombuffer(tile[name], np.float32) for name in ("scales", "errors")
    )
    return codes, scales, errors


def _screen(tile_pair: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Return the first tile's vectors with candidate matches in the last, plus those matches."""
    first, last = (
        tile_pair.iloc[idx] for idx in tile_pair["tile"].to_numpy().argsort()[[0, -1]]
    )
    first_nodes, last_nodes = (
        np.frombuffer(tile["nodes"], np.int64) for tile in (first, last)
    )
    rows, is_partner = [], np.zeros(len(last_nodes), bool)
    for idx, candidate_mask in _find_candidate_matches(first, last, threshold):
        rows.append((first_nodes[idx], idx, np.packbits(candidate_mask).tobytes()))
        is_partner |= candidate_mask
    rows += [(last_nodes[idx], idx, None) for idx in np.flatnonzero(is_partner)]
    return pd.DataFrame(rows, columns=["node", "place", "partners"]).assign(
        **first[_TILE_PAIR_KEYS]
    )


def _find_candidate_matches(
    first: pd.Series, last: pd.Series, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indices in `first`, each with a mask of vectors in `last` that may meet the threshold.

    If two unit vectors have quantisation error norms e and f, their estimated cosine similarity is
    off by at most e + f + e * f, by the Cauchy-Schwarz inequality.
    """
    codes, scales, errors = _unpack_tile(first)
    other_codes, other_scales, other_errors = _unpack_tile(last)

    def is_candidate(
        product: np.ndarray, error: np.ndarray, other_error: np.ndarray
    ) -> np.ndarray:
        return (
            product + error + other_error * (1 + error)
            >= threshold - _ROUNDING_TOLERANCE
        )

    for start in range(0, len(codes), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        products = codes[batch] @ other_codes.T
        products *= other_scales
        if first["tile"] == last["tile"]:
            products[np.tri(*products.shape, start, dtype=bool)] = -np.inf
        row_max = products.max(axis=1) * scales[batch]
        for idx in start + np.flatnonzero(
            is_candidate(row_max, errors[batch], other_errors.max())
        ):
            estimates = products[idx - start] * scales[idx]
            candidate_mask = is_candidate(estimates, errors[idx], other_errors)
            if candidate_mask.any():
                yield idx, candidate_mask


def _verify_candidates(pdf: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Verify a tile pair's candidates and return their link counts and smallest connected ids."""
    vectors = _rescale_vectors(np.stack(pdf["embedding"]))
    norms = np.linalg.norm(vectors, axis=1)
    positions, copies, ids = (
        pdf[name].to_numpy() for name in ("place", "copies", "low")
    )
    is_partner = pdf["partners"].isna().to_numpy()
    row_by_position = np.zeros(positions.max() + 1, np.int64)
    row_by_position[positions[is_partner]] = np.flatnonzero(is_partner)
    n_links = np.zeros(len(pdf), np.int64)
    root_ids = ids.copy()
    for row, bitmap in zip(np.flatnonzero(~is_partner), pdf["partners"][~is_partner]):
        others = row_by_position[
            np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
        ]
        linked = others[
            vectors[others] @ vectors[row] / (norms[others] * norms[row]) >= threshold
        ]
        n_links[row] += copies[linked].sum()
        n_links[linked] += copies[row]
        roots_to_merge = np.union1d(root_ids[linked], root_ids[row])
        if len(roots_to_merge) > 1:
            root_ids[np.isin(root_ids, roots_to_merge)] = roots_to_merge[0]
    result = pd.DataFrame(
        {"node": pdf["node"], "links": n_links, "high": ids, "low": root_ids}
    )
    return result[n_links > 0]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row losslessly so that squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)
