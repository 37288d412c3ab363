"""Test benchmark decontamination against a brute-force reference and hand-computed cases."""

from starcast.llm import queries, queries_sql
from starcast.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    assert_matches_sql,
    documents,
    make_indexed_columns,
    generate_text,
    with_colliding_columns,
    write_tables,
)


def make_benchmark_df(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "item_id bigint, text string")
    )


def test_query_matches_brute_force(spark, small_dir):
    result = queries.benchmark_overlap(spark, small_dir)
    assert result.filter("contaminated").count() > 0
    assert_matches_sql(result, queries_sql.BENCHMARK_OVERLAP, small_dir)


def test_short_items_overlaps_and_unicode_match_brute_force(spark, tmp_path):
    item = generate_text("item", 25)
    items = [
        item,
        generate_text("item", 12),
        "Éa b",
        "solo",
        "",
        None,
        "?!",
        "x " * 12,
        "😀 1",
        "q r",
        item,
    ]
    texts = [
        item.upper().replace(" ", "_\n"),
        generate_text("item", 9),
        f"{item} gap {item}",
        "x " * 30,
    ]
    texts += [
        "éa b",
        "ÉA-B",
        "a solo, q",
        "solos",
        "so\xa0solo",
        "😀.1",
        "q r q r",
        "",
        None,
    ]
    tables = {
        "documents": make_indexed_columns(texts),
        "benchmark": make_indexed_columns(items, "item_id"),
    }
    data_dir = write_tables(tmp_path, **tables)
    result = queries.benchmark_overlap(spark, data_dir)
    assert_matches_sql(result, queries_sql.BENCHMARK_OVERLAP, data_dir)


def test_partitioned_benchmark_set_finds_all_matches(spark):
    benchmark = make_benchmark_df(spark, [(n, generate_text(n, 14)) for n in range(6)])
    docs = documents(
        spark,
        [
            (n, f"so {generate_text(n, 12)} and {generate_text(0, 10)}")
            for n in range(1, 6)
        ],
    )
    result = find_contamination(docs, benchmark, set_bytes=2000)
    expected = [(n, [(1, 13), (14, 24)], ["0", str(n)]) for n in range(1, 6)]
    assert_rows_equal(result.select("doc_id", "hit_spans", "item_ids"), expected)


def test_decontamination_of_edge_case_rows_depends_only_on_text(spark):
    benchmark = make_benchmark_df(
        spark, [(None, "one two three four"), (1, "five"), (1, "five")]
    )
    long_text = generate_text(0, 200_000)
    contaminated_text = "  Keep; ONE two, three. That five"
    clean_rows = [(1, "one two"), (2, None), (None, ""), (3, long_text)]
    docs = documents(
        spark,
        [
            *clean_rows,
            (1, contaminated_text),
            (1, contaminated_text),
            (None, "five"),
            (4, f"{long_text} five!"),
        ],
    )
    filtered_docs = drop_contaminated(docs, benchmark, window_words=3)
    stripped_docs = remove_contaminated_spans(docs, benchmark, window_words=3)
    assert filtered_docs.columns == stripped_docs.columns == docs.columns
    assert_rows_equal(filtered_docs.select("doc_id", "text"), clean_rows)
    stripped_rows = [(1, "  Keep; That ")] * 2 + [(None, ""), (4, f"{long_text} ")]
    assert_rows_equal(
        stripped_docs.select("doc_id", "text"), clean_rows + stripped_rows
    )
    assert_colliding_columns_preserved(
        filtered_docs.collect() + stripped_docs.collect()
    )


def test_empty_tables(spark):
    result = find_contamination(
        documents(spark, [(1, "a")]), make_benchmark_df(spark, [])
    )
    assert_rows_equal(result.select("doc_id", "hit_spans", "item_ids"), [(1, [], [])])
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
