"""Replacing personal data by pseudonyms of the same format, in SQL expressions alone.

A value that passes its format's check is read as a row of digits, each with its own radix. A keyed Feistel network
permutes that row, and the result is written back between the value's own punctuation. So a pseudonym is as valid as
its value and looks like it, different values never share one, and equal values get the same one in every document
without any table or shuffle. With the key, the network runs backwards too.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FEISTEL_ROUNDS = 10
_DIGIT, _HEX = "[0-9]", "[0-9A-Fa-f]"
# A character is replaced by another of its own alphabet, in its own case.
_TEXT_ALPHABETS = (
    string.digits,
    string.ascii_uppercase,
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
)
_HEX_ALPHABETS = (string.digits, "ABCDEF")
_MONTHS = "January February March April May June July August September October November December".split()
# Dates of the years 1900 to 2099 are permuted among each other. Those are 17 times 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
# The countries whose IBANs have each length (ISO 13616). The length tells where an IBAN ends if a number follows it.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """Each row's ``doc_id``, its ``text`` with personal data replaced, and the ``pseudonyms`` with their ``kind``.

    The kinds are e-mail, IP and MAC addresses, IBANs, phone, card and social security numbers, dates, and hexadecimal
    tokens that follow a word such as "key". Sixteen digits that fail the card check are an ``account``, and so is their
    pseudonym. Other values that fail their check stay. So do country codes, top-level domains, the first group of an
    IPv6 address, times of day, and letters that Latin-1 does not have in both cases.

    Every row is treated by itself, so null or repeated ids and repeated rows pass through. A null text stays null
    and has no pseudonyms. Texts of any length are scanned whole. No rows give no rows.

    A digest of the key is part of the query plan, so guard plans and event logs like the key.
    """
    return _replace_pii(documents, key, direction=1)


def reidentify(documents: DataFrame, key: str) -> DataFrame:
    """Undo :func:`pseudonymize` with the same key. Returns ``doc_id`` and the original ``text``."""
    return _replace_pii(documents, key, direction=-1).drop("pseudonyms")


@dataclass(frozen=True)
class _PiiFormat:
    """How a kind of value looks, is checked, is read as digits, and is written again with other digits.

    ``context`` is a pattern without width that must hold where the value begins.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    check: Callable[[Column], Column] = lambda value: F.lit(True)
    context: str = ""


def _replace_pii(documents: DataFrame, key: str, direction: int) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")
    secret = hashlib.sha256(key.encode()).hexdigest()
    alternatives = "|".join(
        dict.fromkeys(f"{form.context}(?:{form.pattern})" for form in _PII_FORMATS)
    )
    pattern = rf"(?<![\p{{L}}0-9])(?:{alternatives})(?![\p{{L}}0-9])"

    def replacement(value: Column) -> Column:
        def in_format(number: Column) -> Column:
            def chosen(result: Callable[[_PiiFormat], Column]) -> Column:
                return _case_when(
                    (number == place, result(form))
                    for place, form in enumerate(_PII_FORMATS)
                )

            permuted = _let(
                chosen(lambda form: form.read(value)),
                lambda row: _feistel_permute(row, secret, direction),
            )
            written = _let(
                permuted, lambda digits: chosen(lambda form: form.write(value, digits))
            )
            kind = chosen(lambda form: F.lit(form.kind))
            return F.struct(
                kind.alias("kind"), F.coalesce(written, value).alias("pseudonym")
            )

        fits = (
            value.rlike(f"^(?:{form.pattern})$") & form.check(value)
            for form in _PII_FORMATS
        )
        return _let(
            _case_when((fit, F.lit(place)) for place, fit in enumerate(fits)), in_format
        )

    text = F.col("text")
    values = F.when(
        text.rlike("[0-9@:]"), F.regexp_extract_all(text, F.lit(pattern), 0)
    ).otherwise(F.array())
    rows = documents.select(
        "doc_id", "text", F.transform(values, replacement).alias("found")
    )
    return rows.select(
        "doc_id",
        F.when(
            F.size("found") > 0,
            _replace_matches(text, pattern, F.col("found.pseudonym")),
        )
        .otherwise(text)
        .alias("text"),
        F.filter("found", lambda entry: entry["kind"].isNotNull()).alias("pseudonyms"),
    )


def _feistel_permute(row: Column, secret: str, direction: int) -> Column:
    """Permute a row of digits. In turn, the even and the odd places are shifted by a keyed hash of the others."""
    radices = row["radix"]

    def one_round(digits: Column, number: Column) -> Column:
        def shifted(seed: Column) -> Column:
            def shift(digit: Column, place: Column) -> Column:
                step = F.conv(
                    F.sha2(F.concat_ws("|", seed, place), 256).substr(1, 15), 16, 10
                ).cast("long")
                moved = F.pmod(digit + direction * step, radices[place])
                return F.when(place % 2 == number % 2, moved).otherwise(digit)

            return F.transform(digits, shift)

        resting = F.filter(digits, lambda _, place: place % 2 != number % 2)
        return _let(
            F.concat_ws(
                "|",
                F.lit(secret),
                number,
                radices.cast("string"),
                resting.cast("string"),
            ),
            shifted,
        )

    return F.aggregate(
        F.lit(list(range(_FEISTEL_ROUNDS))[::direction]),
        row["digit"].cast("array<long>"),
        one_round,
    )


def _case_when(cases: Iterable[tuple[Column, Column]]) -> Column:
    """The value beside the first condition that holds, or null."""
    first, *others = cases
    return reduce(lambda chain, case: chain.when(*case), others, F.when(*first))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """The text with each match of the pattern replaced by the next of the replacements."""
    gaps = F.split(text, pattern)
    return F.array_join(
        F.zip_with(gaps, replacements, lambda gap, new: F.concat_ws("", gap, new)), ""
    )


def _digit_struct(value: Column, radix: Column | int) -> Column:
    return F.struct(
        value.cast("long").alias("digit"), F.lit(radix).cast("long").alias("radix")
    )


def _extract_numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(f"{_DIGIT}+"), 0).try_cast("array<int>")


def _character_class(alphabets: tuple[str, ...]) -> str:
    characters = "".join(alphabets)
    return f"[{characters}{characters.lower()}]"


def _find_alphabet(character: Column, alphabets: tuple[str, ...]) -> Column:
    in_both_cases = list(
        dict.fromkeys(
            form for alphabet in alphabets for form in (alphabet, alphabet.lower())
        )
    )
    return F.get(
        F.filter(F.lit(in_both_cases), lambda alphabet: alphabet.contains(character)), 0
    )


def _encode_characters(
    value: Column, alphabets: tuple[str, ...] = _TEXT_ALPHABETS
) -> Column:
    """Each character's place in its alphabet. Case and punctuation do not count, so they do not unlink values."""

    def digit(character: Column) -> Column:
        return _let(
            _find_alphabet(character, alphabets),
            lambda own: _digit_struct(F.instr(own, character) - 1, F.length(own)),
        )

    return F.transform(
        F.regexp_extract_all(value, F.lit(_character_class(alphabets)), 0), digit
    )


def _decode_characters(
    value: Column, digits: Column, alphabets: tuple[str, ...] = _TEXT_ALPHABETS
) -> Column:
    def character(old: Column, digit: Column) -> Column:
        return F.substring(_find_alphabet(old, alphabets), digit.cast("int") + 1, 1)

    characters = F.zip_with(
        F.regexp_extract_all(value, F.lit(_character_class(alphabets)), 0),
        digits,
        character,
    )
    return _replace_matches(value, _character_class(alphabets), characters)


def _make_infix_codec(
    head: str, tail: str, alphabets: tuple[str, ...] = _TEXT_ALPHABETS
) -> tuple[Callable[[Column], Column], Callable[[Column, Column], Column]]:
    """Reading and writing the characters of a value between a head and a tail that stay."""

    def part(value: Column, number: int) -> Column:
        return F.regexp_extract(value, f"^({head})(.*?)({tail})$", number)

    def write(value: Column, digits: Column) -> Column:
        return F.concat(
            part(value, 1),
            _decode_characters(part(value, 2), digits, alphabets),
            part(value, 3),
        )

    return lambda value: _encode_characters(part(value, 2), alphabets), write


def _luhn_residue(digits: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        F.aggregate(
            F.transform(F.reverse(digits), weighted),
            F.lit(0).cast("long"),
            lambda a, b: a + b,
        )
        % 10
    )


def _is_valid_card(value: Column) -> Column:
    return _luhn_residue(_encode_characters(value)["digit"]) == 0


def _decode_card(value: Column, digits: Column) -> Column:
    """The last digit is chosen so that the number passes or misses the Luhn check exactly as it did."""
    last = F.pmod(
        _luhn_residue(_encode_characters(value)["digit"])
        - _luhn_residue(F.array_append(digits, 0)),
        F.lit(10),
    )
    return _decode_characters(value, F.array_append(digits, last))


_read_card, _ = _make_infix_codec("", _DIGIT)
_read_iban, _write_iban_account = _make_infix_codec("....", "")


def _iban_pattern() -> str:
    """An IBAN of its country's length, or failing that of any length."""
    exact = (
        rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    any_length = r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?"
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join([*exact, any_length])})"


def _iban_check_digits(value: Column) -> Column:
    def carried(remainder: Column, one: Column) -> Column:
        return (
            F.when(one["radix"] == 10, remainder * 10).otherwise(remainder * 100 + 10)
            + one["digit"]
        ) % 97

    rotated = F.concat(F.substring(value, 5, 99), F.substring(value, 1, 2), F.lit("00"))
    return F.format_string(
        "%02d",
        98 - F.aggregate(_encode_characters(rotated), F.lit(0).cast("long"), carried),
    )


def _is_valid_iban(value: Column) -> Column:
    return F.substring(value, 3, 2) == _iban_check_digits(value)


def _decode_iban(value: Column, digits: Column) -> Column:
    return _let(
        _write_iban_account(value, digits),
        lambda iban: F.overlay(iban, _iban_check_digits(iban), 3),
    )


def _octet_range(octet: Column) -> tuple[Column, Column]:
    """The first and the number of the octets that are written as wide as this one, with or without a leading zero."""
    unit = F.pow(F.lit(10), F.length(octet) - 1).cast("int")
    is_padded = octet.startswith("0") & (unit > 1)
    first = F.when(is_padded | (unit == 1), 0).otherwise(unit)
    return (
        first,
        F.when(is_padded, unit).otherwise(F.least(unit * 10, F.lit(256))) - first,
    )


def _encode_ipv4(value: Column) -> Column:
    def digit(octet: Column) -> Column:
        first, count = _octet_range(octet)
        return _digit_struct(octet.try_cast("int") - first, count)

    return F.transform(F.split(value, r"\."), digit)


def _decode_ipv4(value: Column, digits: Column) -> Column:
    def written(octet: Column, digit: Column) -> Column:
        return F.right(
            F.format_string("%03d", digit + _octet_range(octet)[0]), F.length(octet)
        )

    return F.array_join(F.zip_with(F.split(value, r"\."), digits, written), ".")


def _encode_ssn(value: Column) -> Column:
    """No part is zero, and no area is 666 or above 899."""
    area, group, serial = (F.get(_extract_numbers(value), place) for place in range(3))
    area_rank = area - F.when(area > 666, 2).otherwise(1)
    return F.array(
        _digit_struct(area_rank, 898),
        _digit_struct(group - 1, 99),
        _digit_struct(serial - 1, 9999),
    )


def _decode_ssn(_: Column, digits: Column) -> Column:
    area, group, serial = (F.get(digits, place) + 1 for place in range(3))
    return F.format_string(
        "%03d-%02d-%04d", F.when(area < 666, area).otherwise(area + 1), group, serial
    )


def _make_date_format(
    pattern: str,
    to_iso: Callable[[Column], Column],
    spelled: Callable[[Column, Column], Column],
) -> _PiiFormat:
    """Dates in one spelling. ``spelled`` takes the old text and the new day. A day has one pseudonym in all of them."""
    small, large = _DAY_RADICES

    def day_number(value: Column) -> Column:
        return F.datediff(to_iso(value).try_cast("date"), F.lit(_FIRST_DAY))

    def read(value: Column) -> Column:
        return _let(
            day_number(value),
            lambda n: F.array(
                _digit_struct(n % small, small),
                _digit_struct(F.floor(n / small), large),
            ),
        )

    def write(value: Column, digits: Column) -> Column:
        return spelled(
            value,
            F.date_add(
                F.lit(_FIRST_DAY),
                (F.get(digits, 1) * small + F.get(digits, 0)).cast("int"),
            ),
        )

    return _PiiFormat(
        "date",
        pattern,
        read,
        write,
        lambda value: day_number(value).between(0, small * large - 1),
    )


def _make_numeric_date_format(pattern: str, to_iso: str, from_iso: str) -> _PiiFormat:
    parts = r"(\d+)\D(\d+)\D(\d+)"

    def spelled(value: Column, day: Column) -> Column:
        return F.overlay(
            value, F.regexp_replace(day.cast("string"), parts, from_iso), 1
        )

    return _make_date_format(
        pattern, lambda value: F.regexp_replace(value, parts, to_iso), spelled
    )


def _make_month_name_date_format(layout: str) -> _PiiFormat:
    pattern = layout.format(
        day=r"[1-9]\d?", month=f"(?:{'|'.join(_MONTHS)})", year=r"\d{4}"
    )
    template = layout.format(day="%1$d", month="%2$s", year="%3$d")

    def to_iso(value: Column) -> Column:
        month = F.array_position(
            F.lit(_MONTHS), F.regexp_extract(value, "[A-Za-z]+", 0)
        )
        return F.concat_ws(
            "-",
            F.get(_extract_numbers(value), 1),
            month,
            F.get(_extract_numbers(value), 0),
        )

    def spelled(_: Column, day: Column) -> Column:
        return F.format_string(
            template,
            F.day(day),
            F.element_at(F.lit(_MONTHS), F.month(day)),
            F.year(day),
        )

    return _make_date_format(pattern, to_iso, spelled)


_PII_FORMATS = (
    _PiiFormat(
        "email",
        r"[\p{L}0-9][\p{L}0-9._%+-]{0,63}+@(?:[\p{L}0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        *_make_infix_codec("", r"\.[A-Za-z]+"),
    ),
    _PiiFormat("iban", _iban_pattern(), _read_iban, _decode_iban, _is_valid_iban),
    _PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _read_card,
        _decode_card,
        _is_valid_card,
    ),
    _PiiFormat("account", r"\d{16}|\d{4}(?:[ -]\d{4}){3}", _read_card, _decode_card),
    _PiiFormat(
        "ip_address",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        _encode_ipv4,
        _decode_ipv4,
        lambda value: F.array_max(_extract_numbers(value)) <= 255,
    ),
    _PiiFormat(
        "ip_address",
        rf"[23Ff]{_HEX}{{3}}(?:(?::{_HEX}{{1,4}}){{7}}|(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}})",
        *_make_infix_codec("....", "", _HEX_ALPHABETS),
        lambda value: F.regexp_count(value, F.lit(":")) <= 7,
    ),
    _PiiFormat(
        "mac_address",
        rf"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}",
        *_make_infix_codec("", "", _HEX_ALPHABETS),
    ),
    _PiiFormat(
        "token",
        rf"{_HEX}{{32,128}}",
        *_make_infix_codec("", "", _HEX_ALPHABETS),
        context=rf"(?={_HEX}{{32}})(?<=(?i:token|secret|key|password|bearer)[^\p{{L}}0-9]{{1,16}})",
    ),
    _PiiFormat(
        "social_security",
        r"\d{3}-\d{2}-\d{4}",
        _encode_ssn,
        _decode_ssn,
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
    ),
    _PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d\d(?:[ .-]?\d){7,13}",
        *_make_infix_codec(r"\+1|\+\d\d|", ""),
    ),
    _make_numeric_date_format(r"\d{4}-\d{2}-\d{2}(?:T\d{2})?", "$1-$2-$3", "$1-$2-$3"),
    _make_numeric_date_format(r"\d{4}/\d{2}/\d{2}", "$1-$2-$3", "$1/$2/$3"),
    _make_numeric_date_format(r"\d{2}/\d{2}/\d{4}", "$3-$1-$2", "$2/$3/$1"),
    _make_numeric_date_format(r"\d{2}\.\d{2}\.\d{4}", "$3-$2-$1", "$3.$2.$1"),
    _make_month_name_date_format("{month} {day}, {year}"),
    _make_month_name_date_format("{day} {month} {year}"),
)
