"""Repair and cleaning of text scraped from calendar pages."""

import json
import sys
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace (the ideographic space has the highest code point) and the equivalent regex.
_WHITESPACE_CHARS = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"

# An unquoted JavaScript identifier, such as jan1, that must be quoted in JSON.
_TOKEN_PATTERN = r"[A-Za-z_]++[0-9]++"
_TAG_PATTERN = r"</?[A-Za-z][^>]*+>"
_ENTITY_PATTERN = r"^&(#[0-9]++;?|#[xX][0-9A-Fa-f]++;?|[A-Za-z][A-Za-z0-9]*+;)"
# Legacy entity names need no semicolon. Sort by length so the longest match takes precedence.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)
_LEGACY_ENTITY_PATTERN = f"^&({'|'.join(_LEGACY_ENTITY_NAMES)})"
# HTML maps numeric references to C1 control codes to Windows-1252 characters, where defined.
_CP1252_REPLACEMENTS = {
    chr(code): bytes([code]).decode("cp1252", "ignore") or chr(code)
    for code in range(128, 160)
}
_NAMED_ENTITIES = json.dumps({f"&{name}": text for name, text in html5.items()})
_QUOTED_STRING_PATTERN = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""
_COMMENT_PATTERN = r"(?>/\*.*?\*/)|//[^\r\n]*+"


def trim_whitespace(text: Column) -> Column:
    """Trim all Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(_WHITESPACE_CHARS))


def repair_payload(payload: Column) -> Column:
    """Partially normalize a JavaScript object literal for JSON parsing.

    Strips text outside the outermost braces, replaces ``undefined`` with ``null`` and quotes
    tokens such as ``jan1`` before and after colons. The rules also apply inside quoted strings.
    """
    has_braces = payload.contains("{") & payload.contains("}")
    body = F.when(
        has_braces, F.regexp_extract(payload, r"(?s)^[^{]*+(\{.*\})", 1)
    ).otherwise(payload)
    with_nulls = F.replace(body, F.lit("undefined"), F.lit("null"))
    with_quoted_keys = F.regexp_replace(
        with_nulls, rf"(?U)\b({_TOKEN_PATTERN}){WHITESPACE_PATTERN}*+:", '"$1":'
    )
    return F.regexp_replace(
        with_quoted_keys,
        rf"(?U)(:{WHITESPACE_PATTERN}*+)({_TOKEN_PATTERN})\b",
        '$1"$2"',
    )


def drop_trailing_commas(script: Column) -> Column:
    """Remove commas before a closing bracket or brace, except in strings and comments."""
    pattern = rf"(?s)({_QUOTED_STRING_PATTERN}|{_COMMENT_PATTERN})|,(?=(?:\s|{_COMMENT_PATTERN})*+[\]}}])"
    may_have_trailing_comma = script.rlike(r",\s*+[\]}/]")
    return F.when(
        may_have_trailing_comma, F.regexp_replace(script, pattern, "$1")
    ).otherwise(script)


def strip_markup(text: Column) -> Column:
    """Extract plain text from a cell that may contain HTML.

    If the text contains ``<``, strip tags and decode entities; otherwise only trim whitespace.
    Null input returns an empty string.
    """
    without_tags = F.regexp_replace(text, _TAG_PATTERN, "")
    return (
        F.when(text.isNull(), "")
        .when(~text.contains("<"), trim_whitespace(text))
        .when(~text.contains("&"), without_tags)
        .otherwise(decode_entities(without_tags))
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities in one pass, leaving unknown entities unchanged."""
    pieces = F.split(text, "(?=&)")
    return F.array_join(
        F.zip_with(
            pieces, F.transform(pieces, _parse_code_point), _decode_leading_entity
        ),
        "",
    )


def _parse_code_point(piece: Column) -> Column:
    """Parse the code point of a leading numeric entity; null if absent or too large to parse."""
    decimal = F.regexp_substr(piece, F.lit(r"(?<=^&#)[0-9]+"))
    hexadecimal = F.regexp_extract(
        piece, r"^&#[xX]0*+(\p{XDigit}{1,6}+)(?!\p{XDigit})", 1
    )
    return F.coalesce(decimal, F.conv(hexadecimal, 16, 10)).try_cast("long")


def _decode_leading_entity(piece: Column, code: Column) -> Column:
    entities = F.parse_json(F.lit(_NAMED_ENTITIES))

    def decode_match(pattern: str) -> Column:
        name = F.regexp_extract(piece, pattern, 1)
        named_value = F.try_variant_get(
            entities, F.format_string("$['&%s']", name), "string"
        )
        character = F.when(name.startswith("#"), _decode_code_point(code)).otherwise(
            named_value
        )
        return F.concat(character, F.regexp_replace(piece, pattern, ""))

    return F.coalesce(
        decode_match(_ENTITY_PATTERN), decode_match(_LEGACY_ENTITY_PATTERN), piece
    )


def _decode_code_point(code: Column) -> Column:
    is_valid = code.between(1, sys.maxunicode) & ~code.between(0xD800, 0xDFFF)
    decoded = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    remapped = F.translate(
        decoded, "".join(_CP1252_REPLACEMENTS), "".join(_CP1252_REPLACEMENTS.values())
    )
    return F.when(is_valid, remapped).otherwise("\N{REPLACEMENT CHARACTER}")
