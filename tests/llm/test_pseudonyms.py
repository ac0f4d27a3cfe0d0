"""Test that pseudonyms are format-preserving, valid, deterministic and reversible. All values and keys are synthetic."""

from __future__ import annotations

import ipaddress
import random
import re
from datetime import date, datetime, timedelta

from pitchlake.llm.pseudonyms import pseudonymize, reidentify
from pitchlake.llm.queries import DEMO_PSEUDONYM_KEY, pseudonymized_documents
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_text_df,
    generate_text,
)

SECRET_KEY = "correct horse"
VALUES = {
    "Ada.Quill+7@mail.example.org": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "4111111111111112": "account",
    "192.0.2.41": "ip_address",
    "123-45-6789": "social_security",
    "+1 (202) 555-0147": "phone",
    "+44 20 7946 0958": "phone",
    "2020-02-29": "date",
    "12/31/1999": "date",
    "31.12.1999": "date",
}
NON_PII_TEXT = "2021-02-29 1492-10-12 256.1.1.1 1.2.3.4.5 666-12-3456 DE00370400440532013000 a4111111111111111 2.0 1234"


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def passes_luhn(number: str) -> bool:
    digits = reversed(re.findall(r"\d", number))
    return (
        sum(sum(divmod(int(digit) << pos % 2, 10)) for pos, digit in enumerate(digits))
        % 10
        == 0
    )


def get_pseudonyms(spark, values, key: str = SECRET_KEY) -> list[str]:
    rows_by_id = collect_by_id(
        pseudonymize(create_text_df(spark, dict(enumerate(values))), key)
    )
    return [rows_by_id[doc_id]["text"] for doc_id in range(len(rows_by_id))]


def test_replaces_each_pii_type_preserving_format_and_validity(spark):
    (row,) = collect_by_id(
        pseudonymize(
            create_text_df(spark, {1: f"({'), or: ('.join(VALUES)})."}), SECRET_KEY
        )
    ).values()
    assert [entry["kind"] for entry in row["pseudonyms"]] == list(VALUES.values())
    pseudonyms = [entry["pseudonym"] for entry in row["pseudonyms"]]
    assert row["text"] == f"({'), or: ('.join(pseudonyms)})."
    assert list(map(shape, pseudonyms)) == list(map(shape, VALUES)) and not set(
        pseudonyms
    ) & set(VALUES)

    (
        email,
        german_iban,
        uk_iban,
        card,
        short_card,
        account,
        ip_address,
        _,
        us_phone,
        uk_phone,
        *dates,
    ) = pseudonyms
    assert (
        email.endswith(".org")
        and us_phone.startswith("+1 ")
        and uk_phone.startswith("+44 ")
        and german_iban.startswith("DE")
    )
    for iban in (german_iban.replace(" ", ""), uk_iban):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert list(map(passes_luhn, (card, short_card, account))) == [True, True, False]
    assert ipaddress.ip_address(ip_address)
    assert all(map(datetime.strptime, dates, ("%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y")))


def test_preserves_hex_format_and_ignores_unlabeled_digests(spark):
    hex_digits = "0123456789abcdef" * 2
    ipv6_addresses = [
        "2001:db8:85a3:0:0:8a2e:370:7334",
        "2001:DB8::AB:1",
        "fe80::1ff:fe23:4567:890a",
    ]
    values = [
        *ipv6_addresses,
        "00:00:5e:00:53:af",
        f'api_key = "{hex_digits}"',
        f"TOKEN: {hex_digits.upper()}",
    ]
    non_pii = [f"commit {hex_digits}", "12:30:45", "2001:1:2:3:4::5:6:7:8", "std::face"]
    pseudonyms = get_pseudonyms(spark, values + non_pii)

    assert list(map(shape, pseudonyms)) == list(map(shape, values + non_pii))
    assert [text for text in pseudonyms if text in values + non_pii] == non_pii
    assert all(map(ipaddress.IPv6Address, pseudonyms[:3])) and int(
        pseudonyms[4][-33:-1], 16
    ) == int(pseudonyms[5][-32:], 16)
    assert dict(
        reidentify(
            create_text_df(spark, dict(enumerate(pseudonyms))), SECRET_KEY
        ).collect()
    ) == dict(enumerate(values + non_pii))


def test_date_pseudonyms_match_across_formats_and_accented_letters_are_replaced(spark):
    date_formats = {
        "1984-03-05": "%Y-%m-%d",
        "March 5, 1984": "%B %d, %Y",
        "5 March 1984": "%d %B %Y",
    }
    date_formats["1984-03-05T09:15:00Z"] = "%Y-%m-%dT09:15:00Z"
    values = [*date_formats, "February 30, 1984", "éüñÇ@b.test"]
    *dates, invalid_date, email = pseudonyms = get_pseudonyms(spark, values)

    (parsed_date,) = set(map(datetime.strptime, dates, date_formats.values()))
    assert parsed_date != datetime(1984, 3, 5) and invalid_date == "February 30, 1984"
    assert re.fullmatch(r"[à-þ]{3}[À-Þ]@[a-z]\.test", email) and not email.startswith(
        "éüñÇ"
    )
    assert dict(
        reidentify(
            create_text_df(spark, dict(enumerate(pseudonyms))), SECRET_KEY
        ).collect()
    ) == dict(enumerate(values))


def test_pseudonyms_match_across_formats_but_differ_across_keys(spark):
    values = [
        "4111-1111-1111-1111",
        "4111111111111111",
        "+1 202 555 0147",
        "(202) 555-0147",
        "A@b.test",
        "a@B.test",
    ]
    normalized = [
        re.sub(r"^\+1|\W", "", text).lower() for text in get_pseudonyms(spark, values)
    ]
    assert normalized[::2] == normalized[1::2]
    assert not set(get_pseudonyms(spark, values)) & set(
        get_pseudonyms(spark, values, "another key")
    )


def test_pseudonymization_round_trips_and_leaves_non_pii_unchanged(spark):
    rng = random.Random(0)
    random_pii_texts = [
        f"{date(1900, 1, 1) + timedelta(rng.randrange(73049))} at {ipaddress.ip_address(rng.getrandbits(32))} and "
        f"010.{rng.randrange(256):03}.0.00, no. {rng.randrange(10**16):016}, {rng.randrange(1000):03}-01-9999"
        for _ in range(150)
    ]
    non_pii_texts = [*EDGE_CASE_TEXTS, NON_PII_TEXT]
    pii_texts = [
        *VALUES,
        *random_pii_texts,
        "1900-01-01 to 2099-12-31",
        f"{generate_text(1, 50_000)} é.1@b.example",
    ]
    texts = dict(enumerate(non_pii_texts + pii_texts))
    pseudonymized = collect_by_id(
        pseudonymize(create_text_df(spark, texts), SECRET_KEY)
    )

    assert [
        text for doc_id, text in texts.items() if pseudonymized[doc_id]["text"] == text
    ] == non_pii_texts
    assert [
        text
        for doc_id, text in texts.items()
        if not pseudonymized[doc_id]["pseudonyms"]
    ] == non_pii_texts
    restored = reidentify(
        create_text_df(
            spark, {doc_id: row["text"] for doc_id, row in pseudonymized.items()}
        ),
        SECRET_KEY,
    )
    assert dict(restored.collect()) == texts


def test_job_is_reversible_and_avoids_shuffles_and_python_udfs(
    spark, sample_dir, sample_texts
):
    result = pseudonymized_documents(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result._jdf.queryExecution().executedPlan().toString(),
    )
    pii_pattern = re.compile(r"@|\d{16}|555-|(\d+\.){3}\d|[0-9A-Fa-f]{40}")
    pii_doc_ids = {
        doc_id for doc_id, text in sample_texts.items() if pii_pattern.search(text)
    }
    assert collect_by_id(result.where("n_replaced > 0")).keys() == pii_doc_ids
    assert dict(reidentify(result, DEMO_PSEUDONYM_KEY).collect()) == sample_texts


# (PII type, value, trailing text). The values are published examples or synthetic.
PII_EDGE_CASES = [
    ("iban", "BE68 5390 0754 7034", " 100 EUR"),
    ("iban", "ES9121000418450200051332", " 2024"),
    ("iban", "AT61 1904 3002 3457 3201", " SEPA"),
    ("iban", "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "."),
    ("card", "3056 930902 5904", ""),
    ("email", "jo@bücher.example", " for more"),
    ("mac_address", "aa:bb:cc:dd:ee:ff", " has no digit"),
    ("date", "1987/06/05", ""),
]


def test_pii_matches_exclude_trailing_text_and_round_trip(spark):
    texts = {
        doc_id: f"see {value}{suffix}"
        for doc_id, (_, value, suffix) in enumerate(PII_EDGE_CASES)
    }
    pseudonymized = collect_by_id(
        pseudonymize(create_text_df(spark, texts), SECRET_KEY)
    )
    for doc_id, (kind, value, suffix) in enumerate(PII_EDGE_CASES):
        (entry,) = pseudonymized[doc_id]["pseudonyms"]
        assert (
            entry["kind"] == kind
            and entry["pseudonym"] != value
            and len(entry["pseudonym"]) == len(value)
        )
        assert pseudonymized[doc_id]["text"] == f"see {entry['pseudonym']}{suffix}"

    restored = collect_by_id(
        reidentify(
            create_text_df(
                spark, {doc_id: row["text"] for doc_id, row in pseudonymized.items()}
            ),
            SECRET_KEY,
        )
    )
    assert {doc_id: row["text"] for doc_id, row in restored.items()} == texts
