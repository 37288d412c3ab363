"""Tests for reading text files and classifying their lines. The corrupt lines are synthetic."""

import gzip
import json
import math
import random

import pytest

from starcast.plans.inputs import Inputs
from starcast.plans.replay import Replay
from starcast.schema import LINES_DDL
from starcast.sources import formats
from starcast.sources.lines import (
    number_lines,
    assign_provisional_line_ids,
    scan_text,
    fingerprint_text,
)
from starcast.sources.scratch import materialize
from tests.compare import assert_rows_equal


def classify(spark, line_format, lines):
    lines_df = spark.createDataFrame(
        [(n, "file", line) for n, line in enumerate(lines)], LINES_DDL
    )
    parsed_df = (
        line_format.ledger(lines_df)
        .orderBy("line_id")
        .select("status", *line_format.columns)
    )
    return dict(zip(lines, map(tuple, parsed_df.collect()), strict=True))


def read_lines(spark, path: str, line_sep: str | None = None):
    return number_lines(
        materialize(
            assign_provisional_line_ids(scan_text(spark, path, line_sep)), "text"
        )
    )


def make_rejected_row(status):
    return status, None, None, None


def test_rating_lines(spark):
    expected = {
        "user, business, stars": make_rejected_row("header"),
        "": make_rejected_row("blank"),
        " ": make_rejected_row("too_few_fields"),
        "u;b;3": make_rejected_row("too_few_fields"),
        "u,b,": make_rejected_row("bad_stars"),
        "u,b,NaN": make_rejected_row("bad_stars"),
        "u,b,1e999": make_rejected_row("bad_stars"),
        "u,b,4f": make_rejected_row("bad_stars"),
        "u,b,4 ": make_rejected_row("bad_stars"),
        "u,b,\t4": make_rejected_row("bad_stars"),
        "u,b,.": make_rejected_row("bad_stars"),
        '"u,2",b,3': make_rejected_row("bad_stars"),
        "u,b,3,extra": ("ok", "u", "b", 3.0),
        ' u ,"b", +.5e1 ': ("ok", " u ", '"b"', 5.0),
        ",,-10.": ("ok", "", "", -10.0),
    }
    assert classify(spark, formats.RATINGS_CSV, list(expected)) == expected


def test_prediction_columns_resolve_to_first_matching_header(spark):
    expected = {
        "prediction,business_id,prediction,user_id": make_rejected_row("header"),
        "7,b,1,u": ("ok", "u", "b", 7.0),
        "7,b,1": make_rejected_row("missing_field"),
        "None,b,1,u": make_rejected_row("bad_number"),
    }
    assert classify(spark, formats.PREDICTIONS_CSV, list(expected)) == expected


def test_json_lines(spark):
    malformed = [
        "",
        "null",
        '"text"',
        '[{"business_id":"a"}]',
        '{"business_id":"a"',
        '{"business_id":"a",}',
        "{'business_id':'a'}",
        '{"business_id":"a","stars":NaN}',
        '{"business_id":"a","other":01}',
        '{"business_id":"a","other":"\t"}',
        '{"business_id":"a"} x',
        '{"business_id":"a"}}',
        '{"business_id":"a"}{"business_id":"b"}',
        '{"business_id":"a"},{"business_id":"b"}',
        '{"business_id":"a"}]}',
        '{"business_id":"a"}],"items":[{},{"business_id":"b"}',
        '{"business_id":"a"},"more":1',
        '{"business_id":"a"},"record":{"business_id":"b"}',
    ]
    no_id = ["{}", '{"business_id":7}', '{"business_id":null}', '{"Business_id":"a"}']
    expected = {line: make_rejected_row("malformed") for line in malformed}
    expected |= {line: make_rejected_row("no_id") for line in no_id}
    expected |= {
        '{"business_id":"é","review_count":1,"stars":1}': ("superseded", "é", 1, 1.0),
        ' { "business\\u005fid" : "\\u00e9" } ': ("ok", "é", None, None),
        '{"business_id":"","review_count":"3","stars":"4.5"}': ("ok", "", None, None),
        '{"business_id":"c","review_count":3.0,"stars":45e-1}': ("ok", "c", None, 4.5),
        '{"business_id":"d","review_count":9223372036854775808}': (
            "ok",
            "d",
            None,
            None,
        ),
        '{"business_id":"s","seal":[1],"corrupt":1}': ("ok", "s", None, None),
        '{"business_id":"D","stars":1e999}': ("ok", "D", None, None),
        '{"business_id":"e","review_count":-9223372036854775808}': (
            "ok",
            "e",
            -(2**63),
            None,
        ),
        '{"business_id":"f","stars":2,"inner":{"stars":1,"stars":5}}': (
            "ok",
            "f",
            None,
            2.0,
        ),
        '{"business_id":1,"stars":2,"business_id":"g","stars":"n/a"}': (
            "ok",
            "g",
            None,
            None,
        ),
        '{"business_id":"h","stars":{"a":{"b":1,"b":2}},"review_count":2}': (
            "ok",
            "h",
            2,
            None,
        ),
    }
    assert classify(spark, formats.BUSINESSES_JSON, list(expected)) == expected


def parse_reference_line(line: str) -> tuple:
    """Parse a business line with Python's JSON parser. Superseded records also get status 'ok'."""
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        return make_rejected_row("malformed")
    if not isinstance(record, dict):
        return make_rejected_row("malformed")
    business_id, count, stars = map(
        record.get, ["business_id", "review_count", "stars"]
    )
    if not isinstance(business_id, str):
        return make_rejected_row("no_id")
    is_int64 = type(count) is int and -(2**63) <= count < 2**63
    is_finite = type(stars) in (int, float) and math.isfinite(stars)
    return (
        "ok",
        business_id,
        count if is_int64 else None,
        float(stars) if is_finite else None,
    )


def test_fuzzed_json_lines_match_strict_reference_parser(spark):
    valid_line = '{"business_id":"b\\u00e9","x":{"stars":[1,null]},"review_count":12,"stars":-4.5e0}'
    tokens = [*'{}[]":,\\ \t019.eE+-', "", "null", "true", '"stars":', "9" * 19, "NaN"]
    rng, lines = random.Random(8), set()
    while len(lines) < 20_000:
        line = valid_line
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(line) + 1)
            line = (
                line[:position]
                + rng.choice(tokens)
                + line[position + rng.choice([0, 1, 1, 5]) :]
            )
        lines.add(line)
    actual = classify(spark, formats.BUSINESSES_JSON, sorted(lines))
    for line, (status, *values) in actual.items():
        assert (status.replace("superseded", "ok"), *values) == parse_reference_line(
            line
        ), line


def test_line_numbers_are_consecutive_across_splits_and_files(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"line {i}" * (i % 3) for i in range(900)]
    (tmp_path / "a b.csv").write_text("\n".join(lines[:600]))
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress("\n".join(lines[600:699]).encode())
    )
    (tmp_path / "c.csv").write_bytes("\r\n".join(lines[699:]).encode())
    assert_rows_equal(
        read_lines(spark, str(tmp_path)).drop("file_name"), enumerate(lines, start=1)
    )


@pytest.mark.parametrize("table", ["train_lines", "user_lines"])
def test_replayed_lines_round_trip(spark, settings, odd_dir, table):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    inputs = Inputs(spark, odd_dir)
    delivery = inputs.delivery(table)
    replay = delivery.replays[table]
    lines_df = read_lines(spark, delivery.path(table), delivery.files.line_end)
    restored_df = replay.with_archived_names(replay.with_archived_ids(lines_df))
    assert_rows_equal(restored_df.select(lines_df.columns), inputs.table(table))


def test_returns_all_scanned_lines_from_replay_directory(spark, tmp_path):
    lines = [(i * 7, "file", f"\ufeffu,b,{i}") for i in range(40)]
    Replay.of(spark.createDataFrame(lines, LINES_DDL), has_headers=True).write(
        f"{tmp_path}/in"
    )
    (tmp_path / "in" / "added.csv").write_text("user,business,stars\nv,b,1\n")
    text_df = scan_text(spark, f"{tmp_path}/in")
    parsed_df = formats.RATINGS_CSV.ledger_of_text(text_df)
    assert_rows_equal(parsed_df.select("line_id"), spark.range(1, text_df.count() + 1))
    user_counts = formats.RATINGS_CSV.accepted(parsed_df).groupBy("user_id").count()
    assert_rows_equal(user_counts, [("\ufeffu", 39), ("v", 1)])


def test_fingerprint_depends_on_line_content_and_order_but_not_path(spark, tmp_path):
    texts = {
        "first": "a\nb\n",
        "resent": "a\r\nb",
        "doubled": "a\nb\nb\n",
        "changed": "a\nc\n",
    }
    texts["reordered"] = "b\na\n"
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    first, resent, *others = (
        fingerprint_text(scan_text(spark, f"{tmp_path}/{x}")) for x in texts
    )
    assert first == resent and first not in others
