"""A trigram inverted index, with Boolean queries derived from regular expressions.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three-byte
substrings of the lowercased text, so one index supports patterns with and without ``(?i)``.
"""

import operator
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewake.llm.documents import select_keyed_texts

# A subpattern that expands to more strings than this is treated as matching anything.
MAX_SPELLINGS = 8

_REPEATS = (
    regex_syntax.MAX_REPEAT,
    regex_syntax.MIN_REPEAT,
    regex_syntax.POSSESSIVE_REPEAT,
)


@dataclass(frozen=True)
class Query:
    """A Boolean query requiring all ``trigrams`` and at least one subquery per ``choices`` group."""

    trigrams: frozenset[str] = frozenset()
    choices: tuple[tuple["Query", ...], ...] = ()

    def __bool__(self) -> bool:
        """Return whether the query can filter out any text."""
        return bool(self.trigrams or self.choices)

    def __and__(self, other: "Query") -> "Query":
        return Query(self.trigrams | other.trigrams, self.choices + other.choices)

    def terms(self) -> frozenset[str]:
        """Return all trigrams referenced by the query and its subqueries."""
        return self.trigrams.union(
            *(query.terms() for choice in self.choices for query in choice)
        )

    def holds(self, doc_trigrams: Column) -> Column:
        """Evaluate the query against an array column of a document's trigrams."""
        conditions = [
            F.array_contains(doc_trigrams, trigram) for trigram in sorted(self.trigrams)
        ]
        for choice in self.choices:
            conditions.append(
                reduce(operator.or_, (query.holds(doc_trigrams) for query in choice))
            )
        return reduce(operator.and_, conditions, F.lit(True))


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index with one row per distinct ``(trigram, doc_key)`` pair.

    The index can be persisted and reused across scans. Otherwise, Spark pushes filters on
    ``trigram`` below the shuffle, so only the requested postings are built.
    """
    lowercased = select_keyed_texts(docs).select(
        "doc_key", F.lower("text").cast("binary").alias("bytes")
    )
    starts = F.when(F.length("bytes") >= 3, F.sequence(F.lit(1), F.length("bytes") - 2))
    trigram = F.substring("bytes", F.col("start"), 3).cast("string")
    return (
        lowercased.withColumn("start", F.explode(starts))
        .select(trigram.alias("trigram"), "doc_key")
        .distinct()
    )


def search_postings(postings: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Return each ``doc_key`` that matches any query, with the matching names in ``passed``."""
    terms = sorted(frozenset().union(*(query.terms() for query in queries.values())))
    names = [
        F.when(query.holds(F.col("present")), name) for name, query in queries.items()
    ]
    return (
        postings.filter(F.col("trigram").isin(terms))
        .groupBy("doc_key")
        .agg(F.collect_set("trigram").alias("present"))
        .select(
            "doc_key",
            F.array_compact(F.array(*names).cast("array<string>")).alias("passed"),
        )
        .filter(F.size("passed") > 0)
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a prefilter query satisfied by every text that contains a match for ``pattern``.

    Returns an empty (falsy) query if no trigram constraints can be derived.
    """
    return _sequence_query(regex_syntax.parse(pattern))


def _sequence_query(nodes) -> Query:
    """Split a node sequence into segments within the expansion limit and AND their queries."""
    query, segment = Query(), {""}
    for opcode, value in nodes:
        expansions = _expand_node(opcode, value)
        if extended := _product(segment, expansions):
            segment = extended
            continue
        query &= _spellings_to_query(segment)
        segment = expansions or {""}
        if not expansions:
            query &= _inner_query(opcode, value)
    return query & _spellings_to_query(segment)


def _inner_query(opcode, value) -> Query:
    if opcode is regex_syntax.SUBPATTERN or (opcode in _REPEATS and value[0] > 0):
        return _sequence_query(value[-1])
    if opcode is regex_syntax.BRANCH:
        return _any_of([_sequence_query(branch) for branch in value[1]])
    return Query()


def _expand_node(opcode, value) -> set[str] | None:
    """Return all lowercased ASCII strings a node can match, or None if too many or unsupported."""
    if opcode is regex_syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode is regex_syntax.AT:
        return {""}
    if opcode is regex_syntax.IN:
        return _union([_expand_node(*member) for member in value])
    if opcode is regex_syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode is regex_syntax.BRANCH:
        return _union([_expand_sequence(branch) for branch in value[1]])
    if opcode in _REPEATS and value[1] <= MAX_SPELLINGS:
        min_count, max_count, body = value
        return _union(
            [_expand_sequence(list(body) * n) for n in range(min_count, max_count + 1)]
        )
    return None


def _expand_sequence(nodes) -> set[str] | None:
    return reduce(_product, (_expand_node(*node) for node in nodes), {""})


def _product(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    return (
        heads and tails and _union([{head + tail for tail in tails} for head in heads])
    )


def _union(sets: list[set[str] | None]) -> set[str] | None:
    expansions = set().union(*sets) if all(sets) else set()
    return expansions if 0 < len(expansions) <= MAX_SPELLINGS else None


def _spellings_to_query(expansions: set[str]) -> Query:
    return _any_of(
        [
            Query(frozenset(expansion[i : i + 3] for i in range(len(expansion) - 2)))
            for expansion in sorted(expansions)
        ]
    )


def _any_of(queries: list[Query]) -> Query:
    if not all(queries):
        return Query()
    return queries[0] if len(queries) == 1 else Query(choices=(tuple(queries),))
