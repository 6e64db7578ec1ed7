"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value that passes format validation is mapped by a keyed permutation to another valid value
with the same length and layout. The mapping is deterministic across documents, collision-free and
reversible with the key. It requires no lookup table or shuffle.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewake.llm.batches import arrow_schema
from ratewake.llm.documents import unique_column_name
from ratewake.llm.feistel import FeistelCipher

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

_RESULT_SCHEMA = "text string, pii array<struct<kind: string, start: int, end: int>>"
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


def pseudonymize(docs: DataFrame, key: bytes, restore: bool = False) -> DataFrame:
    """Pseudonymize PII in ``text``, recording each ``kind``, ``start`` and ``end`` in ``pii``.

    Supports card numbers (Luhn check), IBANs (check digits), US social security numbers, phone
    numbers, IPv4 addresses, valid numeric dates, and the local part of email addresses. Offsets
    are in code points and apply to both the input and output text. ``restore`` reverses a run with
    the same key, unless a pseudonym happens to form another valid value with adjacent digits.

    Null text stays null and, like any text without PII, gets an empty ``pii`` array. Rows are
    processed independently, so null ids, duplicate rows and empty DataFrames pass through. An
    existing ``pii`` column is overwritten, and other columns are preserved.
    """
    if not key:
        raise ValueError("the key must not be empty")
    cipher = FeistelCipher(key, inverse=restore)
    result_type = pa.struct(arrow_schema(_RESULT_SCHEMA))

    @F.arrow_udf(_RESULT_SCHEMA)
    def pseudonymize_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (pseudonymize_text(text.as_py() or "", cipher) for text in texts),
            result_type,
        )

    # Every supported format contains a digit or "@", so other texts can stay in the JVM.
    may_contain_pii = F.col("text").rlike("[0-9@]")
    temp_col = unique_column_name(docs, "rewritten")
    result = F.col(temp_col)
    return (
        docs.withColumn(
            temp_col, pseudonymize_udf(F.when(may_contain_pii, F.col("text")))
        )
        .withColumn(
            "text", F.when(F.size(result.pii) > 0, result.text).otherwise(F.col("text"))
        )
        .withColumn("pii", result.pii)
        .drop(temp_col)
    )


def pseudonymize_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and a (kind, start, end) span for each replaced value."""
    segments, spans, last_end, position = [], [], 0, 0
    while match := _PII_PATTERN.search(text, position):
        if pseudonym := _PII_FORMATS[match.lastgroup][1](match[0], cipher):
            segments += [text[last_end : match.start()], pseudonym]
            spans.append((match.lastgroup, *match.span()))
            last_end = position = match.end()
        else:
            # A valid value may start inside a match that failed validation.
            position = match.start() + 1
    return "".join([*segments, text[last_end:]]), spans


def _permute_symbols(
    cipher: FeistelCipher,
    domain: str,
    symbols: Sequence,
    alphabets: Sequence[Sequence],
    is_valid: Callable[[list], bool] = lambda _: True,
) -> list:
    """Permute a sequence encoded as a mixed-radix number, with one alphabet per position."""

    def unrank(number: int) -> list:
        decoded = []
        for alphabet in reversed(alphabets):
            number, index = divmod(number, len(alphabet))
            decoded.append(alphabet[index])
        return decoded[::-1]

    rank = 0
    for symbol, alphabet in zip(symbols, alphabets, strict=True):
        rank = rank * len(alphabet) + alphabet.index(symbol)
    size = math.prod(map(len, alphabets))
    return unrank(
        cipher.permute(rank, size, domain, lambda number: is_valid(unrank(number)))
    )


def _permute_text(
    cipher: FeistelCipher,
    domain: str,
    text: str,
    is_valid: Callable[[str], bool] = lambda _: True,
) -> str:
    """Permute digits to digits and letters to same-case letters, preserving other characters."""
    alphabets = [
        next((alphabet for alphabet in _ALPHABETS if char in alphabet), char)
        for char in text
    ]
    return "".join(
        _permute_symbols(
            cipher, domain, text, alphabets, lambda s: is_valid("".join(s))
        )
    )


def _strip_separators(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _restore_separators(value: str, stripped: str) -> str:
    symbols = iter(stripped)
    return "".join(next(symbols) if char.isalnum() else char for char in value)


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str:
    local_part, host = value.split("@")
    permuted = _permute_text(cipher, f"email/{host.lower()}", local_part.lower())
    cased = (
        new.upper() if old.isupper() else new
        for old, new in zip(local_part, permuted, strict=True)
    )
    return f"{''.join(cased)}@{host}"


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str | None:
    digits = _strip_separators(value)
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_text(cipher, f"card/{digits[0]}", digits[1:-1])
    return _restore_separators(value, payload + _luhn_check_digit(payload))


def _build_iban(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{country}{98 - number % 97:02d}{account}"


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str | None:
    country = value[:2]
    account = _strip_separators(value)[4:]
    if _build_iban(country, account) != _strip_separators(value):
        return None
    account = _permute_text(cipher, f"iban/{country}", account)
    return _restore_separators(value, _build_iban(country, account))


def _is_valid_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str | None:
    return (
        _permute_text(cipher, "ssn", value, _is_valid_ssn)
        if _is_valid_ssn(value)
        else None
    )


def _pseudonymize_phone(value: str, cipher: FeistelCipher) -> str:
    """Permute only the last ten digits, so pseudonyms match with or without a country code."""
    digits = _strip_separators(value)
    n_prefix = max(len(digits) - 10, 1 if value.startswith("+") else 0)
    return _restore_separators(
        value, digits[:n_prefix] + _permute_text(cipher, "phone", digits[n_prefix:])
    )


def _pseudonymize_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    parts = value.split(".")
    ranges = [_OCTETS_BY_WIDTH[len(part)] for part in parts]
    if not all(int(part) in octets for part, octets in zip(parts, ranges, strict=True)):
        return None
    return ".".join(
        map(str, _permute_symbols(cipher, "ipv4", list(map(int, parts)), ranges))
    )


def _pseudonymize_date(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a date. Year-last dates are day-first if dotted or if the first field exceeds 12."""
    parts = re.split(r"\D", value)
    if len(parts[0]) == 4:
        order = ("year", "month", "day")
    elif value[2] != "." and int(parts[0]) <= 12:
        order = ("month", "day", "year")
    else:
        order = ("day", "month", "year")
    days = range(FIRST_DATE.toordinal(), LAST_DATE.toordinal() + 1)
    try:
        index = days.index(
            date(**dict(zip(order, map(int, parts), strict=True))).toordinal()
        )
    except ValueError:
        return None

    # Preserve whether the day exceeds 12 so the pseudonym parses with the same field order.
    def is_after_12th(index: int) -> bool:
        return date.fromordinal(days[index]).day > 12

    permuted = cipher.permute(
        index, len(days), "date", lambda n: is_after_12th(n) == is_after_12th(index)
    )
    new_date = date.fromordinal(days[permuted])
    return _restore_separators(
        value, "".join(f"{getattr(new_date, field):02d}" for field in order)
    )


_PII_FORMATS: dict[str, tuple[str, Callable[[str, FeistelCipher], str | None]]] = {
    "email": (
        r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
        _pseudonymize_iban,
    ),
    "card": (
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "date": (r"\d{4}[-/]\d\d[-/]\d\d|\d\d[-./]\d\d[-./]\d{4}", _pseudonymize_date),
    "ipv4": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ipv4),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ -]?\d){7,14}",
        _pseudonymize_phone,
    ),
}
_PII_ALTERNATION = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _PII_FORMATS.items()
)
# A match must not be adjacent to word characters, except for a "T" time suffix after a date.
_PII_PATTERN = re.compile(rf"(?<!\w)(?:{_PII_ALTERNATION})(?=T\d\d:|\W|\Z)", re.ASCII)
