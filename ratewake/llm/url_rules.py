"""URL filtering with block and allow rules, indexed by their rarest literal token.

Each rule is indexed by the required token that appears in the fewest URLs. URLs are joined to rules
on their tokens, and regular expressions are evaluated only for those candidates. The cost therefore
scales with the number of candidate pairs rather than the cross product of URLs and rules.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewake.llm.documents import lower_ascii
from ratewake.session import broadcast_if_small, checkpoint

ALLOW, BLOCK = "allow", "block"

_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Skip tokens at the end of a rule or next to a wildcard: they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Added to every URL, so rules with no other required token are checked against all URLs.
_MATCH_ALL_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for ``apply_url_rules`` from ``(verdict, host, path)`` tuples."""
    return spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Match each page's ``url`` against the block and allow rules.

    Returns ``page_id``, ``host``, ``path``, the applied ``rule`` and its ``verdict``.

    Each row of ``rules`` has a ``verdict``, ``host`` and ``path``. A rule matches URLs on its host
    or a subdomain (any host, if empty) whose path starts with the rule's path; ``*`` is a
    wildcard. The longest matching rule takes precedence. Ties go to block rules, then to the
    lexicographically last rule. If no rule matches, ``rule`` is null and the verdict is
    ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Null rule hosts and paths are
    treated as empty, and rules with a null verdict are ignored. Duplicate pages are preserved, ids
    may be null, and either input may be empty.
    """
    url = F.col("url")
    urls = pages.select(
        F.struct(
            "page_id", url_host(url).alias("host"), url_path(url).alias("path")
        ).alias("page")
    )
    host_and_path = F.concat("page.host", "page.path")
    distinct_tokens = F.array_distinct(
        F.regexp_extract_all(host_and_path, F.lit(_TOKEN_PATTERN), 0)
    )
    url_tokens = urls.select(
        "page",
        F.explode(F.array_append(distinct_tokens, _MATCH_ALL_TOKEN)).alias("token"),
    )
    precedence = F.struct(
        F.length("rule").alias("length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        "rule",
        "verdict",
    )
    best_matches = (
        url_tokens.join(broadcast_if_small(index_rules(rules, url_tokens)), "token")
        .filter(F.regexp_like(host_and_path, F.col("pattern")))
        .groupBy("page")
        .agg(F.max(precedence).alias("best"))
    )
    return urls.join(best_matches, "page", "left").select(
        "page.*",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``verdict``, regex ``pattern`` and rarest required ``token``."""
    host = lower_ascii(F.coalesce("host", F.lit("")))
    path = F.regexp_replace(F.coalesce("path", F.lit("")), "^(?=[^/])", "/")
    host_pattern = F.when(host == "", "[^/]*").otherwise(
        F.concat(F.lit(r"(?:[^/]*\.)?"), _wildcard_to_regex(host, wildcard="[^/]*"))
    )
    pattern = F.concat(
        F.lit("(?s)^"), host_pattern, F.lit("(?![^/])"), _wildcard_to_regex(path, ".*")
    )
    # The host's last label always ends at a token boundary, even if the rule has no path.
    literal = F.concat(host, F.when(path == "", "/").otherwise(path))
    required_tokens = F.array_append(
        F.regexp_extract_all(literal, F.lit(_WHOLE_TOKEN_PATTERN), 0), _MATCH_ALL_TOKEN
    )
    rule_tokens = checkpoint(
        rules.filter(F.col("verdict").isNotNull()).select(
            F.concat(host, path).alias("rule"),
            "verdict",
            pattern.alias("pattern"),
            F.explode(required_tokens).alias("token"),
        )
    )
    candidate_tokens = broadcast_if_small(rule_tokens.select("token").distinct())
    frequencies = (
        url_tokens.join(candidate_tokens, "token", "left_semi").groupBy("token").count()
    )
    sort_key = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    return (
        rule_tokens.join(frequencies, "token", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min_by("token", sort_key).alias("token"))
    )


def _wildcard_to_regex(literal: Column, wildcard: str) -> Column:
    escaped = F.regexp_replace(literal, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.replace(escaped, F.lit("*"), F.lit(wildcard))
