"""A small dataset of edge-case rows. All ids, names and corrupt lines are synthetic test data."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starcast.schema import TABLES, USER_NUMERIC_FIELDS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# The last two ids sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_IDS = ["", " x", "x ", "X", "x", '"x"', "#x", "é", "～", "\U0001f600"]
USERS = _EDGE_CASE_IDS + [f"u{i}" for i in range(50)]
BUSINESSES = _EDGE_CASE_IDS + [f"b{i}" for i in range(22)]

_NOT_FINITE = [None, math.nan, math.inf, -math.inf]
_EDGE_CASE_STARS = [*_NOT_FINITE, 0.0, 10.0, -2.0, 3.7]
_FILE_NAMES = ["a.csv", "_hidden/../b", "", "naïve name.txt"]
_VALID_NUMBER_STRINGS = ["4", " 4.0 ", "4.0e+00", "+.5", "5.", "-1"]
_INVALID_NUMBER_STRINGS = ["NaN", "1e999", "4★", "", "0x4", "4d", "٤"]


def write_table(rows: list[tuple], table_name: str, path: Path) -> None:
    """Write rows to a Parquet file using the schema of `table_name`."""
    columns = [column.split() for column in TABLES[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(tables: dict[str, list[tuple]], data_dir: Path) -> str:
    """Write every table to `data_dir`; those missing from `tables` are written empty."""
    for name in TABLES:
        write_table(tables.get(name, []), name, data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate all tables with nulls, duplicates, hot keys, timestamp ties and extreme values."""
    generator = _EdgeCaseGenerator(seed)
    holdout = generator.events(260, extra_ids=["new"])
    return {
        "ratings": generator.with_copies(generator.events(1500)),
        "holdout_pairs": holdout,
        "user_profiles": generator.user_profiles(),
        "business_profiles": generator.business_profiles(),
        "outside_predictions": generator.predictions(holdout),
        "train_lines": generator.csv_lines(
            1200, ["user_id,business_id,stars", "u, b, s"]
        ),
        "pair_lines": generator.csv_lines(
            200, ["user_id,business_id,stars,stars", "user_id,business_id"]
        ),
        "prediction_lines": generator.csv_lines(
            300,
            [
                "user_id,business_id,prediction",
                "business_id,user_id,prediction,x",
                "user_id",
            ],
        ),
        "user_lines": generator.json_lines("user_id", USERS, list(USER_NUMERIC_FIELDS)),
        "business_lines": generator.json_lines(
            "business_id", BUSINESSES, ["review_count", "stars"]
        ),
    }


class _EdgeCaseGenerator(random.Random):
    def usually(self, value, edge_cases: list, edge_case_rate: float = 0.05):
        return self.choice(edge_cases) if self.random() < edge_case_rate else value

    def ids(self, count: int) -> list[int]:
        int64_bounds = [-(2**63), 2**63 - 1]
        return self.sample(
            int64_bounds + self.sample(range(-5000, 5000), count - 2), count
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def pair(self) -> tuple[str, str]:
        user = self.usually(self.choice(USERS), ["u0"], 0.15)
        return user, self.usually(self.choice(BUSINESSES), ["b0"], 0.25)

    def events(self, count: int, extra_ids: list[str] | None = None) -> list[tuple]:
        rows = []
        for row_id in self.ids(count):
            edge_case_ids = [None, f"rare{row_id}", *(extra_ids or [])]
            ids = (self.usually(id_, edge_case_ids) for id_ in self.pair())
            stars = self.usually(float(self.randint(1, 5)), _EDGE_CASE_STARS, 0.1)
            timestamp = datetime(2023, 11, 1) + timedelta(
                hours=12 * self.randrange(240), microseconds=self.choice([0, -1])
            )
            rows.append(
                (
                    row_id,
                    *ids,
                    stars,
                    self.usually(timestamp, [None, datetime(1969, 12, 31)]),
                )
            )
        return rows

    def count(self) -> int | None:
        return self.usually(self.randrange(60), [None, -1, 0, 2**40 + 1], 0.15)

    def mean(self) -> float | None:
        return self.usually(self.randint(2, 10) / 2, [*_NOT_FINITE, 1e300, -1.0], 0.2)

    def user_profiles(self) -> list[tuple]:
        return [
            (row_id, self.choice([*USERS, None, "idle"]), self.count(), self.mean())
            + tuple(self.count() for _ in range(4))
            for row_id in self.ids(120)
        ]

    def business_profiles(self) -> list[tuple]:
        categories = ["Food", "food", "Food ", "", None]
        return [
            (
                row_id,
                self.choice([*BUSINESSES, None, "idle"]),
                self.count(),
                self.mean(),
                self.choice(['A, "B"', None]),
                self.usually("Town", ["town ", "", None], 0.3),
                self.usually(self.choices(categories, k=self.randrange(8)), [None]),
            )
            for row_id in self.ids(80)
        ]

    def predictions(self, holdout: list[tuple]) -> list[tuple]:
        rows = [("silent", "u1", "b1", None), ("astray", "nobody", "nowhere", 3.0)]
        for scorer in ("", "fine", "Halves"):
            for _, user, business, *_ in self.sample(holdout, 200):
                value = (
                    self.randint(0, 24) / 4
                    if scorer == "Halves"
                    else self.uniform(0, 6)
                )
                rows.append((scorer, user, business, self.usually(value, _NOT_FINITE)))
        return self.with_copies(rows)

    def in_files(self, headers: list[str], lines: list[str]) -> list[tuple]:
        """Randomly assign lines to files, with interleaved, non-contiguous line ids."""
        files = _FILE_NAMES[: len(headers)] or _FILE_NAMES
        file_lines = [
            *zip(files, headers),
            *((self.choice(files), line) for line in lines),
        ]
        ids = sorted(self.sample(range(-3_000_000, 3_000_000), len(file_lines)))
        return self.sample(
            [(id_, *line) for id_, line in zip(ids, file_lines)], len(file_lines)
        )

    def csv_lines(self, count: int, headers: list[str]) -> list[tuple]:
        malformed = [
            "",
            " ",
            "u1",
            "u1;b1;3",
            "u1,b1",
            ",,",
            "u1,b1,3\r",
            "﻿u1,b\n1,2",
            *headers,
        ]
        lines = []
        for _ in range(count):
            stars = self.usually(
                str(self.randint(1, 5)),
                _VALID_NUMBER_STRINGS + _INVALID_NUMBER_STRINGS,
                0.15,
            )
            line = ",".join([*self.pair(), stars]) + self.usually("", [",", ",2,extra"])
            lines.append(self.usually(line, malformed, 0.12))
        return self.in_files(headers, lines)

    def json_lines(self, key: str, ids: list[str], figures: list[str]) -> list[tuple]:
        edge_cases = [None, "n/a", "7", 2.5, True, [1], 2**63, -(2**63)]
        lines = []
        for _ in range(3 * len(ids)):
            record = {key: self.usually(self.choice([*ids, "fresh"]), [None, 7, ["x"]])}
            record |= {
                name: self.usually(self.randrange(6), edge_cases, 0.15)
                for name in figures
            }
            record["nested"] = {key: "inner", figures[0]: 99}
            sampled_fields = self.sample(
                list(record.items()), len(record) - self.usually(0, [1], 0.2)
            )
            line = json.dumps(dict(sampled_fields), ensure_ascii=self.random() < 0.5)
            malformed = ["", "null", "3", f"[{line}]", line[:-1], f"{line} x", line * 2]
            lines.append(self.usually(line, malformed, 0.15))
        return self.in_files([], lines)
