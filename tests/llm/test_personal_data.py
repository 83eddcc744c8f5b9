"""All names, addresses, numbers and credentials in these tests are synthetic."""

import ipaddress
import random
import re

import pyarrow as pa
import pytest

from mastermill.llm import queries
from mastermill.llm.entities import (
    GIVEN_NAMES,
    Detector,
    iban_remainder,
    luhn_remainder,
)
from mastermill.llm.personal_data import replace_personal_data
from mastermill.llm.surrogates import SurrogateGenerator, match_formatting
from tests.helpers import collect_dicts, read_parquet_rows, collect_sorted_tuples
from tests.llm.corpora import documents, generate_text, add_conflicting_columns

PII_CASES = {
    "write to jo.7@mail3.example.com!!": [("email", "jo.7@mail3.example.")],
    "+1 (555) 555-5657 or 555.555.5657": [
        ("phone", "(555) 555-5657"),
        ("phone", "555.555.5657"),
    ],
    "+49 30 1234567, 01 23 45 67 89": [
        ("phone", "30 1234567"),
        ("phone", "01 23 45 67 89"),
    ],
    "4111 1111 1111 1111 378282246310005": [
        ("card", "4111 1111 1111 1111"),
        ("card", "378282246310005"),
    ],
    "at 192.0.2.17. or 2001:db8::8a2e": [
        ("ipv4", "192.0.2.17"),
        ("ipv6", "2001:db8::8a2e"),
    ],
    "078-05-1120 DE89 3704 0044 0532 0130 00": [
        ("ssn", "078-05-1120"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
    ],
    'token = "00ff00ff00ff" and PASSWORD: madeup123': [
        ("secret", "00ff00ff00ff"),
        ("secret", "madeup123"),
    ],
    "Anna Berg met Mr. Kohl. Berg left.": [
        ("female_name", "Anna"),
        ("family_name", "Berg"),
        ("family_name", "Kohl"),
        ("family_name", "Berg"),
    ],
    "Mrs. van der Berg: BERG, or Berg-Kohl": [
        ("family_name", "Berg"),
        ("family_name", "BERG"),
        ("family_name", "Berg"),
    ],
    "Juan García López. My name is Zed Quill": [
        ("male_name", "Juan"),
        ("family_name", "García"),
        ("family_name", "López"),
        ("given_name", "Zed"),
        ("family_name", "Quill"),
    ],
    "0171/1234567, 020 7946 0958, tel: 5555550100": [
        ("phone", "0171/1234567"),
        ("phone", "020 7946 0958"),
        ("phone", "5555550100"),
    ],
    "db://admin:madeup@db.example.com eyJmadeuphead.madeupbody.madeupsign o'neil@x.example": [
        ("secret", "madeup"),
        ("secret", "madeuphead.madeupbody.madeupsign"),
        ("email", "o'neil@x."),
    ],
    "12 Old Mill Road; Mühlstraße 3a; 8 rue de la Source; Calle Mayor, 15": [
        ("street", "12 Old Mill Road"),
        ("street", "Mühlstraße 3a"),
        ("street", "8 rue de la Source"),
        ("street", "Calle Mayor, 15"),
    ],
    "Wall Street and rue Royale in 2020 2021 2022 2023: 12 050 000 123 at http://a.example:80": [],
    "Version 3.1.4.1.5 of 2024-01-15, 12:30:45, 999.1.1.1, 1700000000001": [],
    "The General Public License, a@b, std::vector, the token: nothing": [],
}


@pytest.mark.parametrize("text", PII_CASES)
def test_detects_expected_pii(text):
    mentions = Detector().find_all(pa.array([None, text])).get(1, [])
    assert [(m.kind, text[m.start : m.stop]) for m in mentions] == PII_CASES[text]


def test_surrogates_preserve_format_gender_and_script_and_depend_on_key():
    propose = SurrogateGenerator(b"one", GIVEN_NAMES).propose
    assert luhn_remainder(card := propose("card", "4111111111111111", 0)) == 0
    assert re.fullmatch(r"4\d{15}", card)
    assert card != SurrogateGenerator(b"two", GIVEN_NAMES).propose(
        "card", "4111111111111111", 0
    )
    assert iban_remainder(propose("iban", "DE89370400440532013000", 0)) == 1
    assert re.fullmatch(r"\d{3}\.\d\.\d\.\d\d", propose("ipv4", "192.0.2.17", 0))
    assert ipaddress.IPv6Address(propose("ipv6", "2001:db8::8a2e", 0))
    assert re.fullmatch("[0-9a-f]{12}", propose("secret", "00ff00ff00ff", 0))
    assert re.fullmatch(r"[а-ѿ]{4}\.\d@[a-z]{2}\.", propose("email", "иван.7@ab.", 0))
    for gender, name, script_pattern in (
        ("female", "Ольга", "[А-я]+"),
        ("male", "Νίκος", "[Ά-ώ]+"),
    ):
        dictionary_name, synthetic_name = (
            propose(f"{gender}_name", name, attempt) for attempt in (0, 1)
        )
        assert dictionary_name in set(GIVEN_NAMES[gender]) - {name}
        assert re.fullmatch(script_pattern, dictionary_name + synthetic_name)
    assert re.fullmatch("[А-Я][а-я]+ова", propose("family_name", "Петрова", 0))
    assert match_formatting("family_name", "Kohl", "BERG") == "KOHL"


@pytest.mark.parametrize(
    ("street", "form"),
    [
        ("12 Mill Road", r"[1-9]\d (?!Mill)[A-Z][a-z]+ Road"),
        ("Mühlstraße 3a", r"[A-Z][a-z]+straße \da"),
        ("8 Rue de la Source", r"\d Rue de la (?!Source)[A-Z][a-z]+"),
    ],
)
def test_street_surrogate_preserves_street_type_and_replaces_name(street, form):
    assert re.fullmatch(
        form, SurrogateGenerator(b"key", GIVEN_NAMES).propose("street", street, 0)
    )


def test_retries_yield_distinct_surrogates_for_every_detected_entity():
    rng = random.Random(0)
    generator = SurrogateGenerator(b"key", GIVEN_NAMES)
    fragments = [
        *PII_CASES,
        *"0123456789 .:-@+é中_",
        "0000::0",
        "fe80::",
        'pwd="',
        "Dr. ",
        "Ǆx",
        "Աբ",
    ]
    texts = pa.array("".join(rng.choices(fragments, k=12)) for _ in range(400))
    entities = {
        m[2:] for mentions in Detector().find_all(texts).values() for m in mentions
    }
    for kind, value in entities:
        candidates = [
            generator.propose(kind, value, attempt) for attempt in (0, 9, 20, 21)
        ]
        assert len({value, *candidates[2:]}) == 3


def test_surrogates_are_consistent_across_formats_and_documents(spark):
    filler = generate_text(0, 10_000) * 20
    texts = [
        "Anna Berg, (555) 123-4567, ab@x.example",
        f"{filler} 555.123.4567 AB@X.example Berg, Mrs. Berg",
    ]
    texts += [
        None,
        "",
        "nothing here",
        *[{"doc_id": None, "text": "é ab@x.example"}] * 2,
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts), "row", "mentions", "replaced"
    )
    result_df = replace_personal_data(docs_df, b"key")
    assert result_df.columns == docs_df.columns
    duplicate_a, duplicate_b, first_row, second_row, *clean_rows = (
        collect_sorted_tuples(result_df, "doc_id", "text", "replaced", "row")
    )

    given_name, family_name, area_code, exchange, subscriber, email = re.fullmatch(
        r"(\w+) (\w+), \((\d{3})\) (\d{3})-(\d{4}), (..@.)\.example", first_row[1]
    ).groups()
    assert given_name in GIVEN_NAMES["female"]
    assert {
        given_name,
        family_name,
        area_code + exchange + subscriber,
        email,
    }.isdisjoint(["Anna", "Berg", "5551234567", "ab@x"])
    assert (
        second_row[1]
        == f"{filler} {area_code}.{exchange}.{subscriber} {email.upper()}.example {family_name}, Mrs. {family_name}"
    )
    assert (
        duplicate_a
        == duplicate_b
        == (None, f"é {email}.example", [(2, 7, "email")], "extra")
    )
    assert [row[1:3] for row in clean_rows] == [
        (None, []),
        ("", []),
        ("nothing here", []),
    ]


def test_resolves_surrogate_collisions_in_small_value_space(spark):
    addresses = [".".join(str(n)) for n in range(1111, 1700) if "0" not in str(n)]
    initial_candidates = {
        SurrogateGenerator(b"key", {}).propose("ipv4", address, 0)
        for address in addresses
    }
    assert len(initial_candidates) < len(addresses) and initial_candidates & set(
        addresses
    )

    result_df = replace_personal_data(
        documents(spark, addresses + addresses[:1] * 300), b"key"
    )
    surrogates = [
        text for _, text in collect_sorted_tuples(result_df, "doc_id", "text")
    ]
    assert len(set(surrogates)) == len(addresses) and not set(surrogates) & set(
        addresses
    )
    assert surrogates[len(addresses) :] == surrogates[:1] * 300


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(documents(spark, []), b"key").isEmpty()


def test_replaces_only_pii_in_sample_corpus(spark, corpus_dir):
    pii_pattern = re.compile(
        r"\S+@\S+|\d{16}|[0-9a-f]{40}|(?:\d+\.){3}\d+|\(\d{3}\)\W+\d{3}-\d{4}", re.I
    )
    texts = {
        row["doc_id"]: row["text"]
        for row in collect_dicts(queries.pii_surrogates(spark, corpus_dir))
    }
    for row in read_parquet_rows(corpus_dir, "documents"):
        pii_values, text = pii_pattern.findall(row["text"]), texts[row["doc_id"]]
        assert not any(value in text for value in pii_values)
        assert len(text) == len(row["text"]) and (pii_values or text == row["text"])
