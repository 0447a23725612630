"""Tests for format-preserving pseudonymization. All names, numbers and secrets are synthetic."""

import datetime
import hashlib
import itertools
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from fundloom.llm.feistel import FeistelCipher
from fundloom.llm.pseudonyms import PII_FORMATS, pseudonymize, reidentify
from tests.llm.corpus import (
    LONG_TEXT_WORD_COUNT,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "BE68 5390 0754 7034": "iban",
    "FR14 2004 1010 0505 0001 3M02 606": "iban",
    "078-05-1120": "ssn",
    "899-99-9999": "ssn",
    "192.0.2.17": "ip_address",
    "1984-02-29": "date",
    "02/29/1984": "date",
    "29.02.1984": "date",
    "25/12/1990": "date",
    "1990-12-25": "date",
    "3/7/1990": "date",
    "1990/03/07": "date",
    "202 555 0143": "phone",
    "+33 6 12 34 56 78": "phone",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "(202) 555 0143": "phone",
    "+44 20 7946 0958": "phone",
    "+44 2079460958": "phone",
    "Jo.Doe42@example.org": "email",
    "jo.doe42@EXAMPLE.org": "email",
    "0b96a8c8d79c4a5085c919698889f59b72ab7bb6": "hex_secret",
}
PII_NEAR_MISSES = (
    "4111111111111112 DE88370400440532013000 666-12-3456 000-12-3456 256.1.1.1 01.2.3.4 1.2.3.4.5 2023-02-29"
    " 1850-01-01 31/04/2020 version 2.0, 12345, a@b and x4111111111111111"
)
LONG_TEXT = generate_text(1, LONG_TEXT_WORD_COUNT) + " write to jo.doe42@EXAMPLE.org."
TEXTS = [
    *PII_SAMPLES,
    PII_NEAR_MISSES,
    None,
    "",
    LONG_TEXT,
    "Pay 4111111111111111!! on 1984-02-29T10:00 from (192.0.2.17).",
    "",
]


@pytest.fixture(scope="module")
def rewritten(spark):
    df = with_conflicting_columns(make_documents_df(spark, TEXTS), ["n_pseudonyms"])
    return pseudonymize(df, "secret").sort("doc_id").collect()


@pytest.fixture(scope="module")
def pseudonym(rewritten):
    return {text: row.text for text, row in zip(TEXTS, rewritten)}


def reference_feistel(digits, radices, secret, tweak="tweak"):
    key = hashlib.sha256(secret.encode()).hexdigest()
    digits = list(digits)
    for round_index in range(10):
        message = f"{key}|{tweak}|{round_index}|{radices}|{digits[1 - round_index % 2 :: 2]}|{key}"
        seed = xxhash.xxh64_intdigest(hashlib.sha256(message.encode()).hexdigest(), 42)
        for position in range(round_index % 2, len(digits), 2):
            shift = int.from_bytes(
                xxhash.xxh64_digest(position.to_bytes(4, "little"), seed),
                "big",
                signed=True,
            )
            digits[position] = (digits[position] + shift) % radices[position]
    return digits


def test_cipher_is_an_invertible_keyed_permutation(spark):
    plaintexts = [
        list(digits) for digits in itertools.product(range(3), range(7), range(4))
    ]
    radices, tweak = F.lit([3, 7, 4]), F.lit("tweak")
    encrypted_df = spark.createDataFrame(
        [(digits,) for digits in plaintexts], "plain array<bigint>"
    ).select(
        "plain",
        *(
            FeistelCipher(secret)(F.col("plain"), radices, tweak).alias(secret)
            for secret in ("one", "other")
        ),
    )
    actual = encrypted_df.withColumn(
        "back", FeistelCipher("one", inverse=True)(F.col("one"), radices, tweak)
    ).collect()
    assert sorted(row.one for row in actual) == plaintexts
    assert all(
        row.back == row.plain
        and row.one == reference_feistel(row.plain, [3, 7, 4], "one")
        for row in actual
    )
    assert sum(row.one in (row.plain, row.other) for row in actual) < 10


def test_replaces_each_value_and_preserves_its_format(rewritten):
    def to_format_mask(text):
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))

    for (value, kind), row in zip(PII_SAMPLES.items(), rewritten):
        assert (row.n_pseudonyms, row.pseudonym_kinds) == (1, [kind]), value
        assert row.text != value and to_format_mask(row.text) == to_format_mask(value)


def test_pseudonyms_pass_independent_validation(pseudonym):
    digits = [int(digit) for digit in reversed(pseudonym["4111111111111111"])]
    assert (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )
    iban = pseudonym["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert all(int(octet) < 256 for octet in pseudonym["192.0.2.17"].split("."))


def test_pseudonyms_are_consistent_across_documents_and_formats(pseudonym):
    card, iso_date, ip_address = (
        pseudonym[value] for value in ("4111111111111111", "1984-02-29", "192.0.2.17")
    )
    assert (
        pseudonym[TEXTS[-2]] == f"Pay {card}!! on {iso_date}T10:00 from ({ip_address})."
    )
    assert pseudonym["4111 1111 1111 1111"].replace(" ", "") == card
    date = datetime.date.fromisoformat(iso_date)
    assert (pseudonym["02/29/1984"], pseudonym["29.02.1984"]) == (
        f"{date:%m/%d/%Y}",
        f"{date:%d.%m.%Y}",
    )
    assert pseudonym["25/12/1990"].split("/")[::-1] == pseudonym["1990-12-25"].split(
        "-"
    )
    assert pseudonym["3/7/1990"] == "{1}/{2}/{0}".format(
        *map(int, pseudonym["1990/03/07"].split("/"))
    )
    assert pseudonym["+1 (202) 555-0143"] == re.sub(
        r"^(\d+)-", r"+1 (\1) ", pseudonym["202-555-0143"]
    )
    assert (
        pseudonym["Jo.Doe42@example.org"].lower()
        == pseudonym["jo.doe42@EXAMPLE.org"].lower()
    )


def test_pseudonyms_are_independent_of_surrounding_text(spark, pseudonym):
    templates = [
        "in 2020 {}",
        "{} 100 EUR",
        "{} 24 hours",
        "卡号{}请",
        "100 200 {}",
        "a,{};b",
    ]
    expected = {
        template.format(value): template.format(pseudonym[value])
        for template in templates
        for value in PII_SAMPLES
    }
    expected |= {
        f"{first} {second}": f"{pseudonym[first]} {pseudonym[second]}"
        for first in PII_SAMPLES
        for second in PII_SAMPLES
    }
    actual = pseudonymize(make_documents_df(spark, expected), "secret").collect()
    assert dict(zip(expected, (row.text for row in sorted(actual)))) == expected


def test_date_pseudonyms_form_a_permutation_over_two_centuries(spark):
    dates = (
        datetime.date(1900, 1, 1) + datetime.timedelta(offset)
        for offset in range(73_049)
    )
    texts = [str(date) for date in dates if date.month > 9 and 9 < date.day < 13]
    actual = pseudonymize(
        make_documents_df(spark, texts), "secret", {"date": PII_FORMATS["date"]}
    ).collect()
    assert sorted(row.text for row in actual) == texts


def test_near_misses_and_edge_case_rows(rewritten, pseudonym):
    assert [pseudonym[text] for text in (PII_NEAR_MISSES, None, "")] == [
        PII_NEAR_MISSES,
        None,
        "",
    ]
    assert pseudonym[LONG_TEXT] == LONG_TEXT.replace(
        "jo.doe42@EXAMPLE.org", pseudonym["jo.doe42@EXAMPLE.org"]
    )
    assert [row.n_pseudonyms for row in rewritten[len(PII_SAMPLES) :]] == [
        0,
        0,
        0,
        1,
        3,
        0,
    ]
    assert {(row["row"], row["a.b"]) for row in rewritten} == {("mine", "mine")}


def test_reidentify_restores_original_texts(spark, rewritten):
    restored = (
        reidentify(make_documents_df(spark, [row.text for row in rewritten]), "secret")
        .sort("doc_id")
        .collect()
    )
    assert [row.text for row in restored] == TEXTS


def test_accepts_empty_input_and_rejects_empty_secret(spark):
    assert (
        pseudonymize(
            make_documents_df(spark, []), "secret", {"ssn": PII_FORMATS["ssn"]}
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        pseudonymize(make_documents_df(spark, []), "")
