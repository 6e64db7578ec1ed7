"""All PII and keys in these tests are synthetic."""

import re
from datetime import date, datetime

import pytest

from ratewake.llm.feistel import FeistelCipher
from ratewake.llm.pseudonyms import pseudonymize, pseudonymize_text
from tests.llm.corpora import collect_multiset, create_documents_df

KEY = b"test key"
PII_SAMPLES = {
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "2024-02-29": "date",
    "03/04/1999": "date",
    "25/12/1999": "date",
    "01.02.2003": "date",
    "Some.One+7@mail.example.com": "email",
}


def pseudonym(text, key=KEY):
    return pseudonymize_text(text, FeistelCipher(key))[0]


def get_format_mask(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 256, 257, 1000])
def test_feistel_cipher_is_an_invertible_permutation(size):
    permuted = [
        FeistelCipher(KEY).permute(value, size, "test") for value in range(size)
    ]
    assert sorted(permuted) == list(range(size))
    assert [
        FeistelCipher(KEY, inverse=True).permute(n, size, "test") for n in permuted
    ] == sorted(permuted)


@pytest.mark.parametrize(("value", "kind"), PII_SAMPLES.items())
def test_pseudonyms_are_valid_format_preserving_and_reversible(value, kind):
    text = f"😀 {value}, end"
    expected_spans = [(kind, 2, 2 + len(value))]
    for key in (bytes([n]) for n in range(25)):
        rewritten, spans = pseudonymize_text(text, FeistelCipher(key))
        assert (
            spans == expected_spans
            and rewritten != text
            and get_format_mask(rewritten) == get_format_mask(text)
        )
        assert pseudonymize_text(rewritten, FeistelCipher(key, inverse=True)) == (
            text,
            expected_spans,
        )


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "DE88370400440532013000",
        "666-45-6789",
        "192.0.2.256",
        "1.2.3.4.5",
        "2023-02-29",
        "version 2.0 of 1999",
        "f4111111111111111",
    ],
)
def test_values_that_fail_validation_are_unchanged(text):
    assert pseudonymize_text(text, FeistelCipher(KEY)) == (text, [])


def test_detects_card_preceded_by_another_number():
    assert pseudonym("1234 4111 1111 1111 1111") == "1234 " + pseudonym(
        "4111 1111 1111 1111"
    )


def test_pseudonyms_are_consistent_across_formats_but_differ_by_key():
    assert pseudonym("4111-1111-1111-1111").replace("-", "") == pseudonym(
        "4111111111111111"
    )
    assert pseudonym("+1 202-555-0143") == "+1 " + pseudonym("202-555-0143")
    assert pseudonym("ANN@EXAMPLE.ORG").lower() == pseudonym("ann@example.org")
    us_date = datetime.strptime(pseudonym("03/04/1999"), "%m/%d/%Y").date()
    assert date.fromisoformat(pseudonym("1999-03-04T10:00")[:10]) == us_date
    assert pseudonym("192.0.2.17") != pseudonym("192.0.2.17", b"other key")


def test_pseudonyms_are_consistent_across_documents(spark):
    rows = pseudonymize(
        create_documents_df(spark, [f"{n} at 192.0.2.17" for n in "abcdefgh"]), KEY
    ).collect()
    assert {row.text[5:] for row in rows} == {pseudonym("192.0.2.17")}


def test_restore_recovers_original_corpus(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    restored = pseudonymize(pseudonymize(docs, KEY), KEY, restore=True)
    assert collect_multiset(restored.drop("pii")) == collect_multiset(docs)
