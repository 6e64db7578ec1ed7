"""Detect and redact credentials using only built-in Spark SQL functions.

Each rule's regex is compiled to a Boolean trigram query. The rule runs only on the candidate
documents returned by the inverted index, or on all documents if no query can be derived.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewake.llm.documents import (
    doc_key,
    unique_column_name,
    doc_id_from_key,
    select_keyed_texts,
)
from ratewake.llm.trigrams import (
    search_postings,
    build_trigram_index,
    build_trigram_query,
)
from ratewake.session import broadcast_if_small

MASK = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret, using leftmost non-overlapping ``pattern`` matches.

    A match is reported if its capture ``group`` has at least ``min_length`` characters. The pattern
    must be valid in both Java and Python, and must not match an empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
# Extend the base rules with other publicly documented credential formats.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("github_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", "[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google_key", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s/@]{4,}@"),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (``kind``, ``start`` and ``end``).

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are sorted by
    start, with ties broken by the order of ``rules``. Spans of different kinds may overlap. Pass
    ``postings`` to reuse a precomputed ``build_trigram_index`` result for these documents.

    Null or empty text has no spans. Each row gets the spans for its own text, even if its id is
    null or duplicated. Empty input produces empty output.
    """
    span = F.struct("start", "rank", "end", "kind")
    spans_by_doc = (
        find_secrets(docs, rules, postings)
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    spans = F.transform(
        "spans",
        lambda s: F.struct(*(s[name].alias(name) for name in ("kind", "start", "end"))),
    )
    return (
        docs.select(doc_key().alias("doc_key"))
        .join(spans_by_doc, "doc_key", "left")
        .select(doc_id_from_key(), F.coalesce(spans, F.array()).alias("spans"))
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, mask: str = MASK
) -> DataFrame:
    """Replace each secret in ``docs`` with ``mask``, merging overlapping or adjacent secrets.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    temp_col = unique_column_name(docs, "redaction")
    unredacted_df = _find_unredacted_spans(find_secrets(docs, rules))
    redactions = broadcast_if_small(unredacted_df.select(F.struct("*").alias(temp_col)))
    unredacted_spans = F.col(temp_col).stretches

    def apply_mask(text_bytes: Column) -> Column:
        segments = F.transform(
            unredacted_spans,
            lambda s: text_bytes.substr(s.start + 1, s.size).cast("string"),
        )
        return F.array_join(segments, mask)

    # Bind the bytes to a lambda variable so the text is cast once rather than once per span.
    redacted = F.transform(F.array(F.col("text").cast("binary")), apply_mask)[0]
    return (
        docs.join(redactions, doc_key() == F.col(temp_col).doc_key, "left")
        .withColumn(
            "text", F.when(unredacted_spans.isNull(), F.col("text")).otherwise(redacted)
        )
        .drop(temp_col)
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return one row per secret in each distinct document, with code point and byte offsets."""
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern))
    }
    if len({rule.kind for rule in rules}) != len(rules) or not rules:
        raise ValueError("give at least one rule, and each kind only once")
    candidates = search_postings(
        build_trigram_index(docs) if postings is None else postings, queries
    )
    rule_results = []
    for rank, rule in enumerate(rules):
        is_candidate = (
            F.array_contains("passed", rule.kind)
            if rule.kind in queries
            else F.lit(True)
        )
        offsets = F.when(
            is_candidate,
            F.when(F.col("text").rlike(rule.pattern), _match_offsets(rule)),
        )
        rule_cols = F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind")
        rule_results.append(F.struct(*rule_cols, offsets.alias("all")))
    matches = (
        select_keyed_texts(docs)
        .join(broadcast_if_small(candidates), "doc_key", "left")
        .select(
            "doc_key",
            F.octet_length("text").alias("n_bytes"),
            F.inline(F.array(*rule_results)),
        )
        .select(
            "doc_key",
            "n_bytes",
            "rank",
            "kind",
            F.posexplode("all").alias("number", "match"),
        )
        .distinct()
    )
    match_window = Window.partitionBy("doc_key", "rank").orderBy("number")
    end, end_byte = (
        F.sum(f"match.{field}").over(match_window) for field in ("step", "step_bytes")
    )
    spans = matches.select(
        "doc_key",
        "n_bytes",
        "rank",
        "kind",
        (end - F.col("match.size")).alias("start"),
        end.alias("end"),
        (end_byte - F.col("match.size_bytes")).alias("start_byte"),
        end_byte.alias("end_byte"),
        "match.counts",
    )
    return spans.filter("counts").drop("counts")


def _match_offsets(rule: SecretRule) -> Column:
    """Return each match's length and its end offset relative to the end of the previous match.

    Spark does not return match positions. Splitting on the same pattern gives the gaps between
    matches, and a cumulative sum of the relative offsets (``step``) gives the absolute positions.
    """
    matches = F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("whole")
    groups = F.regexp_extract_all("text", F.lit(rule.pattern), rule.group).alias(
        "group"
    )
    parts = F.arrays_zip(F.split("text", rule.pattern).alias("gap"), matches, groups)
    return F.transform(
        F.filter(parts, lambda part: part.whole.isNotNull()),
        lambda part: F.struct(
            F.length(part.whole).alias("size"),
            F.octet_length(part.whole).alias("size_bytes"),
            (F.length(part.gap) + F.length(part.whole)).alias("step"),
            (F.octet_length(part.gap) + F.octet_length(part.whole)).alias("step_bytes"),
            (F.length(part.group) >= rule.min_length).alias("counts"),
        ),
    )


def _find_unredacted_spans(secrets: DataFrame) -> DataFrame:
    """Return the sorted byte spans (``stretches``) outside any secret for each ``doc_key``."""
    doc_window = Window.partitionBy("doc_key").orderBy("start_byte", "rank")
    prev_max_end = F.max("end_byte").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def make_span(start: Column, end: Column) -> Column:
        return F.struct(
            start.cast("int").alias("start"), (end - start).cast("int").alias("size")
        )

    is_new_span = F.col("reached").isNull() | (F.col("start_byte") > F.col("reached"))
    gaps = F.collect_list(
        F.when(is_new_span, make_span(F.zeroifnull("reached"), F.col("start_byte")))
    )
    trailing_gap = make_span(F.max("end_byte"), F.max("n_bytes"))
    return (
        secrets.withColumn("reached", prev_max_end)
        .groupBy("doc_key")
        .agg(F.array_append(F.sort_array(gaps), trailing_gap).alias("stretches"))
    )
