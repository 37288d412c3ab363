"""Detect and remove benchmark contamination in training documents using only built-in functions.

The benchmark's word n-grams are broadcast as a hash set. A single scan hashes every n-gram of every
document, probes the set and verifies each hit word by word, all in one codegen stage. Only verified
hits are shuffled.
"""

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from starcast.llm.columns import ascii_lower, fingerprint, let, null_to_empty
from starcast.llm.joins import join_results
from starcast.operators.skew import unique_column_name, splittable_join
from starcast.sources.scratch import (
    materialize_and_clean_up,
    materialize_with_size,
    materialize,
)

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

_MAX_SET_BYTES = 64 * 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    set_bytes: int = _MAX_SET_BYTES,
) -> DataFrame:
    """Add `hit_spans` and `item_ids` to every row of `docs`; both are empty for clean text.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A benchmark
    n-gram is `window_words` consecutive words of an item, or the entire item if it is shorter.
    `hit_spans` lists the [start, end) word ranges covered by matching n-grams, and `item_ids` lists
    the items those n-grams come from, sorted as strings.

    An n-gram set larger than `set_bytes` is split into partitions of that size. Each partition
    requires a separate scan, but the result is the same.

    Text is never truncated, and null text has no words. Matching depends only on a row's text, so
    ids may be null or duplicated. Items that share an id are listed once. An item with a null id
    still produces hits but is not listed. An empty benchmark leaves every row clean, and empty
    input produces empty output.
    """
    annotated_docs = join_results(
        docs,
        fingerprint("text"),
        _find_contaminated_texts(docs, benchmark, window_words, set_bytes),
    )
    coalesced_columns = {
        name: coalesce(name, array()) for name in ("hit_spans", "item_ids")
    }
    return annotated_docs.withColumns(coalesced_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    set_bytes: int = _MAX_SET_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, leaving the rest unchanged."""
    contaminated = _find_contaminated_texts(docs, benchmark, window_words, set_bytes)
    return join_results(
        docs, fingerprint("text"), contaminated.select("text_key"), "left_anti"
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    set_bytes: int = _MAX_SET_BYTES,
) -> DataFrame:
    """Remove contaminated words and their trailing separators from the text, keeping every row."""
    spans_col = unique_column_name("_spans", docs)
    contaminated = _find_contaminated_texts(docs, benchmark, window_words, set_bytes)
    contaminated = contaminated.select("text_key", col("hit_spans").alias(spans_col))
    text = col("text")
    cleaned_text = when(col(spans_col).isNull(), text).otherwise(
        _remove_spans(text, col(spans_col))
    )
    return (
        join_results(docs, fingerprint(text), contaminated)
        .withColumn("text", cleaned_text)
        .drop(spans_col)
    )


def count_words(text: Column | str) -> Column:
    """Count words using this module's tokenization rules."""
    return regexp_count(null_to_empty(text), lit(_WORD)).cast("long")


def _extract_words(text: Column | str) -> Column:
    return regexp_extract_all(ascii_lower(null_to_empty(text)), lit(_WORD), 0)


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, window_words: int, set_bytes: int
) -> DataFrame:
    """Return one row per contaminated text, with `text_key`, `hit_spans` and `item_ids`."""

    def find_matches() -> DataFrame:
        ngrams = materialize(
            _build_benchmark_ngrams(benchmark, window_words), "windows"
        )
        distinct_ngrams, size_bytes = materialize_with_size(
            ngrams.select("window_key", "window").distinct(), "set"
        )
        lengths = [
            length
            for (length,) in distinct_ngrams.select(size("window")).distinct().collect()
        ]
        num_partitions = max(math.ceil(size_bytes / set_bytes), 1)
        find_hits = partial(
            _find_verified_hits, docs, sorted(lengths) or [window_words]
        )
        partition_id = pmod(xxhash64("window_key"), lit(num_partitions))
        partition_hits = (
            materialize(find_hits(distinct_ngrams.filter(partition_id == i)), "hits")
            for i in range(num_partitions)
        )
        hits = reduce(DataFrame.union, partition_hits)
        return _merge_spans(hits).join(_collect_matched_items(hits, ngrams), "text_key")

    return materialize_and_clean_up(docs.sparkSession, find_matches, "contamination")


def _build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"), _extract_words("text").alias("words")
    )
    last_start = greatest(size("words") - window_words + 1, lit(1))
    return (
        items.filter(size("words") > 0)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .select("item_id", F.slice("words", col("start"), window_words).alias("window"))
        .withColumn("window_key", fingerprint(array_join("window", " ")))
    )


def _find_verified_hits(
    docs: DataFrame, lengths: list[int], known: DataFrame
) -> DataFrame:
    """Find the word ranges in each text that match a `known` n-gram of any of the `lengths`."""

    def slice_ngram(length: Column) -> Column:
        return F.slice("words", col("start") + 1, length)

    # A non-outer explode would make Spark infer a filter that tokenizes every text a second time.
    probes = (
        docs.select(
            fingerprint("text").alias("text_key"), _extract_words("text").alias("words")
        )
        .select("text_key", "words", posexplode_outer("words").alias("start", "word"))
        .withColumn("length", explode(lit(lengths)))
    )
    hashes_match = xxhash64(slice_ngram(col("length"))) == xxhash64("window")
    words_match = slice_ngram(size("window")).eqNullSafe(col("window"))
    end = (col("start") + size("window")).alias("end")
    hits = probes.join(broadcast(known), hashes_match & words_match)
    return hits.select("text_key", "start", end, "window_key").distinct()


def _merge_spans(hits: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent hits per text. A text's word count bounds its span count."""
    hit_window = Window.partitionBy("text_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        hit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hits.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(hit_window))
        .groupBy("text_key", "span")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "range"
            )
        )
        .groupBy("text_key")
        .agg(sort_array(collect_list("range")).alias("hit_spans"))
    )


def _collect_matched_items(hits: DataFrame, ngrams: DataFrame) -> DataFrame:
    matched_ngrams = hits.select("text_key", "window_key").distinct()
    ngram_items = ngrams.select("window_key", "item_id").distinct()
    by_text = splittable_join(matched_ngrams, ngram_items, ["window_key"]).groupBy(
        "text_key"
    )
    return by_text.agg(sort_array(collect_set("item_id")).alias("item_ids"))


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_clean_tokens(tokens: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(tokens))
        clean_segments = zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return array_join(flatten(clean_segments), "")

    leading_separators = regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    tokens = regexp_extract_all(text, lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
    return concat(leading_separators, let(tokens, concat_clean_tokens))
