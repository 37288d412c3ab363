"""A small synthetic dataset whose ratings contain a known signal for models to learn.

Ratings increase with user bias and business bias, which the profiles expose, and with the product
of their latent factors, which the profiles omit. All ids and corrupt lines are synthetic test data.
"""

import json
import math
import random

from starcast.schema import BUSINESS_NUMERIC_FIELDS, USER_NUMERIC_FIELDS

USERS = ["", " u1", "U1", '"u1"', "#u", "é"] + [f"u{i}" for i in range(114)]
BUSINESSES = ["", "b1 "] + [f"b{i}" for i in range(48)]

_EDGE_CASE_RATINGS = [
    (None, "b1", 3.0),
    ("u1", None, 3.0),
    ("u1", "b1", None),
    ("u2", "b2", math.nan),
    ("u3", "b3", math.inf),
    ("u4", "b4", 0.0),
]
_COLD_START_PAIRS = [
    ("new", "b1", 4.0),
    ("u1", "new", 2.0),
    ("new", "new", 3.0),
    (None, None, 3.0),
]
_MALFORMED_CSV_LINES = ["", "u1;b1;3", "user_id,business_id,stars"]
_MALFORMED_JSON_LINES = ["", "null", '{"review_count": 3}', '{"user_id": "u1"']


def generate_synthetic_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate stored tables, plus raw input lines with new ratings and the same pairs and profiles."""
    rng = random.Random(seed)
    user_bias = {user: rng.uniform(-1, 1) for user in USERS}
    business_bias = {
        business: rng.choice([-1, -0.5, 0, 0.5, 1]) for business in BUSINESSES
    }
    factors = {entity_id: rng.choice([-0.8, 0.8]) for entity_id in USERS + BUSINESSES}

    def generate_ratings(count: int) -> list[tuple]:
        rows = []
        for _ in range(count):
            user = rng.choice(USERS)
            business = rng.choice(BUSINESSES)
            mean_rating = (
                3
                + user_bias[user]
                + business_bias[business]
                + factors[user] * factors[business]
            )
            rows.append(
                (
                    user,
                    business,
                    float(min(max(round(rng.gauss(mean_rating, 0.2)), 1), 5)),
                )
            )
        return rows

    def sample_count() -> int | None:
        return rng.choice([None, 0, 0, 1, 2**40])

    # `cool` is null in every profile. A few ids have no profile, and the first user has two.
    users = [
        (
            u,
            sample_count(),
            3 + user_bias[u],
            sample_count(),
            sample_count(),
            None,
            sample_count(),
        )
        for u in USERS[:-4]
    ]
    users.insert(0, (USERS[0], 1, 1.0, 1, 1, None, 1))
    businesses = [(b, sample_count(), 3.0 + business_bias[b]) for b in BUSINESSES[:-2]]
    stored_ratings = [
        (*row, None)
        for row in _add_row_ids(generate_ratings(3000) + _EDGE_CASE_RATINGS)
    ]
    holdout = generate_ratings(500)
    holdout += holdout[:20] + _EDGE_CASE_RATINGS + _COLD_START_PAIRS
    return {
        "ratings": stored_ratings + stored_ratings[:30],
        "holdout_pairs": [(*row, None) for row in _add_row_ids(holdout)],
        "user_profiles": _add_row_ids([*users, (None, 1, math.nan, 1, 1, None, 1)]),
        "business_profiles": [
            (*row, None, None, None) for row in _add_row_ids(businesses)
        ],
        "train_lines": _make_csv_lines(generate_ratings(2000) + _EDGE_CASE_RATINGS),
        "pair_lines": _make_csv_lines(holdout),
        "user_lines": _make_json_lines(["user_id", *USER_NUMERIC_FIELDS], users),
        "business_lines": _make_json_lines(
            ["business_id", *BUSINESS_NUMERIC_FIELDS], businesses
        ),
    }


def _add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(2**40 + 3 * index, *row) for index, row in enumerate(rows)]


def _make_csv_lines(rows: list[tuple]) -> list[tuple]:
    lines = [
        "user_id,business_id,stars",
        *(",".join(map(str, row)) for row in rows),
        *_MALFORMED_CSV_LINES,
    ]
    return _add_row_ids([("file.csv", line) for line in lines])


def _make_json_lines(keys: list[str], rows: list[tuple]) -> list[tuple]:
    lines = [json.dumps(dict(zip(keys, row))) for row in rows] + _MALFORMED_JSON_LINES
    return _add_row_ids([("file.json", line) for line in lines])
