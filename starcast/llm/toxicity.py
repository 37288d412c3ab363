"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Follows Wang and Manning (ACL 2012). Features indicate n-gram presence rather than frequency, so
an insult has the same weight in a long text as in a short one. Counting, fitting and scoring all
run on the executors; only the selected n-grams are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, exp, lit, ln, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starcast.llm.arrays import HASH_MULTIPLIER, ValueCounter, distinct
from starcast.llm.columns import null_to_empty, uniform_hash
from starcast.llm.joins import join_results
from starcast.operators.skew import splittable_join
from starcast.sources.scratch import scratch_scope, materialize, temporary_snapshot

# Texts scoring at or above this threshold are dropped.
THRESHOLD = 0.3

# Default maximum number of labelled documents used for training.
MAX_EXAMPLES = 50_000

_CHARS_PER_BATCH = 4096
_TEXTS_PER_BATCH = 128
_MAX_TABLE_NGRAMS = 2**20
_PREFILTER_BITS = 22
_SAMPLE_MARGIN = 100

# Keep feature partitions large, because each one sends a full gradient on every iteration.
_ENTRIES_PER_PARTITION = 2**24


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for n-gram lengths, feature selection and L2 regularization.

    An n-gram is eligible if its G statistic between the classes is at least `min_evidence`; 15
    corresponds to p = 0.0001. Only the top `max_features` are kept, which bounds the model size.
    """

    shortest: int = 3
    longest: int = 6
    min_evidence: float = 15.0
    max_features: int = 200_000
    penalty: float = 3.0
    max_iterations: int = 60

    def ngram_hashes(self, text: str) -> Iterator[np.ndarray]:
        """Yield the n-gram hashes of the lowercased, whitespace-normalized text in chunks."""
        normalized = f" {' '.join(text.lower().split())} "
        for start in range(0, len(normalized), _CHARS_PER_BATCH):
            chunk = normalized[start : start + _CHARS_PER_BATCH + self.longest - 1]
            code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(
                np.uint64
            )
            hashes = np.full(len(code_points) + 1, HASH_MULTIPLIER)
            for length in range(1, self.longest + 1):
                hashes = (hashes[:-1] ^ code_points[length - 1 :]) * HASH_MULTIPLIER
                if length >= self.shortest:
                    yield hashes.view(np.int64)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted classifier: sorted hashes of the selected n-grams and their log-odds weights."""

    settings: ToxicitySettings
    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null is treated as empty text."""

        @arrow_udf("double")
        def log_odds(texts: pa.Array) -> pa.Array:
            sums = [self.weights[self.features(text.as_py())].sum() for text in texts]
            return pa.array(sums, pa.float64())

        return 1 / (1 + exp(-(log_odds(null_to_empty(text)) + self.intercept)))

    def features(self, text: str) -> np.ndarray:
        """Return the indices into `ngrams` of the n-grams present in the text."""
        candidates = [
            hashes[self._screen[hashes >> (64 - _PREFILTER_BITS)]]
            for hashes in self.settings.ngram_hashes(text)
        ]
        hashes = distinct(np.concatenate(candidates))
        indices = np.searchsorted(self.ngrams[:-1], hashes)
        return indices[self.ngrams[indices] == hashes]

    @cached_property
    def _screen(self) -> np.ndarray:
        """A hash-prefix filter that rejects most unselected n-grams before the binary search."""
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[self.ngrams >> (64 - _PREFILTER_BITS)] = True
        return prefilter


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int | None = MAX_EXAMPLES
) -> DataFrame:
    """Return the full `text` and `toxic` label of up to `max_examples` labelled documents.

    The sample is uniform and depends only on the ids. It is small enough to broadcast, so joining
    it to the texts never shuffles the corpus. Pass `None` to use every labelled document.

    Labels other than 0 or 1, null ids and ids without a document are ignored. Conflicting labels
    resolve to 1. Rows that share an id are sampled as one document, but each yields an example.
    """
    doc_id = col("doc_id").cast("long")
    toxic = col("toxic").cast("double")
    doc_labels = (
        labels.where(toxic.isin(0, 1)).groupBy(doc_id).agg(F.max(toxic).alias("toxic"))
    )
    if max_examples is not None:
        matched_labels = splittable_join(
            doc_labels, docs.select(doc_id), ["doc_id"], "left_semi"
        )
        doc_labels = _sample_labels(materialize(matched_labels, "labels"), max_examples)
    return join_results(
        docs.select("doc_id", "text"), doc_id, doc_labels, "inner"
    ).drop("doc_id")


def fit_toxicity(
    examples: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the classifier on the `text` and `toxic` columns.

    Null text is treated as empty, unlabelled rows are ignored, and duplicates are kept. If no
    n-gram separates the classes (e.g. single-class or empty input), the model predicts a constant:
    toxic_count / (row_count + 1).
    """
    label = col("toxic").cast("double")
    examples = examples.select(
        null_to_empty("text").alias("text"), label.alias("label")
    )
    with scratch_scope(examples.sparkSession):
        with temporary_snapshot(
            examples.where(col("label").isin(0, 1)), "examples"
        ) as snapshot:
            row_count, toxic_count = snapshot.agg(count("*"), F.sum("label")).first()
            with temporary_snapshot(
                _count_ngrams(snapshot, settings), "ngram-counts"
            ) as counts:
                nb_model, entry_count = _fit_naive_bayes(counts, settings)
            if not entry_count:
                prior = (
                    math.log(toxic_count / (row_count + 1 - toxic_count))
                    if toxic_count
                    else -math.inf
                )
                return replace(nb_model, intercept=prior)
            features = materialize(
                _build_scaled_features(snapshot, nb_model), "features"
            )
        lr_model = LogisticRegression(
            regParam=settings.penalty / row_count,
            standardization=False,
            maxIter=settings.max_iterations,
        ).fit(features.coalesce(math.ceil(entry_count / _ENTRIES_PER_PARTITION)))
    weights = nb_model.weights * lr_model.coefficients.toArray()
    return replace(nb_model, weights=weights, intercept=lr_model.intercept)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring below `threshold`, unchanged. Rows are scored independently."""
    return docs.where(model.score("text") < threshold)


def _sample_labels(labels: DataFrame, size: int) -> DataFrame:
    """Return the `size` rows with the lowest id hashes, sorting only about twice that many."""
    sample_key = uniform_hash(lit("example"), col("doc_id"))
    candidates = labels.where(sample_key * labels.count() < 2 * size + _SAMPLE_MARGIN)
    return candidates.orderBy(sample_key, "doc_id").limit(size)


def _count_ngrams(examples: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Compute each n-gram's document frequency in the `clean` and `toxic` classes.

    Each task pre-aggregates into one counter per class and flushes a counter when it is full.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = [ValueCounter(), ValueCounter()]

        def flush(label: int) -> pa.RecordBatch:
            (ngrams, counts), counters[label] = counters[label].totals(), ValueCounter()
            columns = {
                "ngram": ngrams,
                "clean": counts * (1 - label),
                "toxic": counts * label,
            }
            return pa.record_batch(columns)

        for batch in batches:
            for text, label in zip(batch["text"], map(int, batch["label"].to_numpy())):
                ngrams = np.concatenate(list(settings.ngram_hashes(text.as_py())))
                counters[label].add(distinct(ngrams))
                if len(counters[label].values) >= _MAX_TABLE_NGRAMS:
                    yield flush(label)
        yield from map(flush, (0, 1))

    partial_counts = examples.mapInArrow(
        count_partition, "ngram bigint, clean int, toxic int"
    )
    sums = (F.sum(name).alias(name) for name in ("clean", "toxic"))
    return partial_counts.groupBy("ngram").agg(*sums)


def _fit_naive_bayes(
    counts: DataFrame, settings: ToxicitySettings
) -> tuple[ToxicityModel, int]:
    """Return a log-count ratio model of the top n-grams by G statistic, and their total count.

    Smoothing splits two pseudo-counts in proportion to class size, so a rare n-gram's log ratio
    tends to 0 regardless of class imbalance.
    """
    clean_total, toxic_total = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not (clean_total and toxic_total):
        return ToxicityModel(settings, np.zeros(0, np.int64), np.zeros(0), 0.0), 0
    clean, toxic = col("clean"), col("toxic")
    toxic_share = toxic_total / (clean_total + toxic_total)

    def g_test_term(observed: Column, expected_share: float) -> Column:
        return when(
            observed > 0, observed * ln(observed / (clean + toxic) / expected_share)
        ).otherwise(0.0)

    g_statistic = 2 * (
        g_test_term(toxic, toxic_share) + g_test_term(clean, 1 - toxic_share)
    )
    log_ratio = ln(toxic / toxic_share + 2) - ln(clean / (1 - toxic_share) + 2)
    selected = (
        counts.where(g_statistic >= settings.min_evidence)
        .orderBy(g_statistic.desc(), "ngram")
        .limit(settings.max_features)
        .select("ngram", log_ratio.alias("ratio"), (clean + toxic).alias("texts"))
        .toArrow()
        .sort_by("ngram")
    )
    ngrams, log_ratios, doc_counts = (column.to_numpy() for column in selected.columns)
    return ToxicityModel(settings, ngrams, log_ratios, 0.0), int(doc_counts.sum())


def _build_scaled_features(examples: DataFrame, nb_model: ToxicityModel) -> DataFrame:
    """Convert each example to a sparse vector of its n-grams' log-count ratios and its label."""
    vector_type = VectorUDT()

    def vectorize(text: pa.Scalar) -> tuple:
        indices = nb_model.features(text.as_py())
        return vector_type.serialize(
            SparseVector(len(nb_model.ngrams), indices, nb_model.weights[indices])
        )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_PER_BATCH):
                chunk = batch.slice(start, _TEXTS_PER_BATCH)
                vectors = pa.array(
                    map(vectorize, chunk["text"]), to_arrow_type(vector_type)
                )
                yield pa.record_batch({"features": vectors, "label": chunk["label"]})

    return examples.mapInArrow(
        featurize, StructType().add("features", vector_type).add("label", "double")
    )
