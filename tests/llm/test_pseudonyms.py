"""Test pseudonym reversibility, format preservation and linkage. All PII and secrets are fake."""

import datetime
import ipaddress
import itertools
import re

import pytest
from pyspark.sql.functions import col, lit, size

from starcast.llm import queries
from starcast.llm.feistel import permute
from starcast.llm.pseudonyms import pseudonymize, depseudonymize
from starcast.llm.tables import read_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
)

PII_SAMPLES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "4222222222222",
    ],
    "iban": [
        *("DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "NO9386011117947"),
        *("GB82 WEST 1234 5698 7654 32", "FR14 2004 1010 0505 0001 3M02 606"),
    ],
    "ssn": ["001-01-0001", "665-99-9999", "667-10-1000", "899-45-6789"],
    "phone": [
        *("+1 (212) 555-0123", "212.555.0123", "+12125550123"),
        *("+44 20 7946 0958", "+49 (30) 23125-000", "+1 (139) 555-0123"),
    ],
    "ip": ["192.0.2.1", "0.0.0.0", "255.255.255.255"],
    "date": ["2024-02-29", "02/29/2024", "29.02.2024", "1900-01-01", "2099-12-31"],
    "email": ["Jo.Doe42@mail.example.com", "jo.doe42@mail.example.com"],
}
NON_PII_SAMPLES = [
    *(
        "4111111111111112",
        "x4111111111111111",
        "0.4111111111111111",
        "666-12-3456",
        "123-00-4567",
    ),
    *(
        "112-555-0123",
        "256.1.1.1",
        "1.2.3.4.5",
        "2023-02-29",
        "13/13/2020",
        "in 1999, 42 @ 7",
    ),
    *("DE88370400440532013000", "DE8937040044053201300", "XDE89370400440532013000"),
]


def pseudonymize_texts(
    spark, texts: list[str], secret: str = "one"
) -> dict[str, tuple[str, list]]:
    rows = pseudonymize(documents(spark, enumerate(texts)), secret).collect()
    return {texts[row.doc_id]: (row.text, row.pii_kinds) for row in rows}


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def is_card(text: str) -> bool:
    luhn_terms = (
        int(digit) * (1 + index % 2)
        for index, digit in enumerate(extract_digits(text)[::-1])
    )
    return (
        text[0] in "23456"
        and sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0
    )


def is_iban(text: str) -> bool:
    rotated = (text[4:] + text[:4]).replace(" ", "")
    return int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def test_pseudonyms_are_valid_consistent_and_secret_dependent(spark):
    texts = [value for values in PII_SAMPLES.values() for value in values]
    results = pseudonymize_texts(spark, texts)
    rekeyed_results = pseudonymize_texts(spark, texts, "two")
    pseudonyms = {
        kind: [results[value][0] for value in values]
        for kind, values in PII_SAMPLES.items()
    }
    for kind, values in PII_SAMPLES.items():
        for value, pseudonym in zip(values, pseudonyms[kind]):
            assert results[value][1] == [kind] and pseudonym not in (
                value,
                rekeyed_results[value][0],
            )
            assert kind == "ip" or shape(pseudonym) == shape(value)
    assert all(map(is_card, pseudonyms["card"])) and all(
        map(ipaddress.ip_address, pseudonyms["ip"])
    )
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y"]
    assert (
        len(set(map(datetime.datetime.strptime, pseudonyms["date"], date_formats))) == 1
    )
    assert len({extract_digits(phone)[-10:] for phone in pseudonyms["phone"][:3]}) == 1
    assert extract_digits(pseudonyms["card"][0]) == extract_digits(
        pseudonyms["card"][1]
    )
    assert all(map(is_iban, pseudonyms["iban"])) and extract_digits(
        pseudonyms["iban"][0]
    ) == extract_digits(pseudonyms["iban"][1])
    assert [iban[:2] for iban in pseudonyms["iban"]] == ["DE", "DE", "NO", "GB", "FR"]
    assert pseudonyms["email"][0].lower() == pseudonyms["email"][1]


def test_non_pii_values_are_unchanged(spark):
    assert pseudonymize_texts(spark, NON_PII_SAMPLES) == {
        text: (text, []) for text in NON_PII_SAMPLES
    }


@pytest.mark.parametrize("radices", [[7], [17, 31], [3, 1, 10, 8]])
def test_feistel_network_is_a_permutation(spark, radices):
    domain = [(list(symbols),) for symbols in itertools.product(*map(range, radices))]
    df = spark.createDataFrame(domain, "symbols array<int>")
    permuted = df.select(
        permute(col("symbols"), lit(radices), "one", lit("kind"))
    ).collect()
    assert sorted(map(tuple, permuted)) == domain


def test_edge_case_rows_round_trip(spark):
    combined_text = ", ".join(
        [
            *(value for values in PII_SAMPLES.values() for value in values),
            *NON_PII_SAMPLES,
        ]
    )
    rows = [
        (1, combined_text),
        (1, combined_text),
        (None, None),
        (2, ""),
        (3, f"{generate_text(0, 100_000)} 10.0.0.1."),
    ]
    pseudonymized = pseudonymize(documents(spark, rows), "one")
    pii_count = sum(map(len, PII_SAMPLES.values()))
    assert_rows_equal(
        pseudonymized.select(size("pii_kinds")),
        [(pii_count,), (pii_count,), (0,), (0,), (1,)],
    )
    assert_rows_equal(
        depseudonymize(pseudonymized, "one").select("doc_id", "text"), rows
    )
    assert_colliding_columns_preserved(pseudonymized.collect())
    assert pseudonymize(documents(spark, []), "one").collect() == []


def test_query_replaces_pii_and_is_reversible(spark, small_dir, settings):
    settings({queries.SECRET_SETTING: "three"})
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    pseudonymized = queries.pseudonymized_documents(spark, small_dir)
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\b\d{16}\b|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+"
    )
    for row in pseudonymized.collect():
        matches = pii_pattern.findall(texts[row.doc_id])
        invalid_cards = [
            value for value in matches if value.isdigit() and not is_card(value)
        ]
        assert [value for value in matches if value in row.text] == invalid_cards
        assert row.n_replaced == len(matches) - len(invalid_cards)
    assert_rows_equal(
        depseudonymize(pseudonymized, "three").select("doc_id", "text"), texts.items()
    )
