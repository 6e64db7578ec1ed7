"""Document quality rules, and blocking of hosts with high failure rates.

Only built-in Spark SQL functions are used. Text metrics are computed per row, so only one narrow
row per document is stored and only one row per host and task is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewake.llm.documents import (
    WORD_PATTERN,
    doc_key,
    doc_id_from_key,
    text_or_empty,
    words,
)
from ratewake.session import broadcast_if_small, checkpoint

SYMBOL_PATTERN = "[#*$%&|<>]"
# Bounds on the prior's effective sample size in documents, regardless of between-host variance.
PRIOR_STRENGTH_RANGE = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that documents and hosts must meet to pass the quality rules."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_duplicate_line_share: float = 0.5
    max_host_failure_rate: float = 0.5


def apply_quality_rules(
    docs: DataFrame, host: Column, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Flag documents that fail the quality rules or whose ``host`` has a high failure rate.

    Returns ``doc_id``, the columns of ``compute_text_metrics``, and
    ``base_failed``: the text is too short or too repetitive;
    ``failed``: ``base_failed``, or the text has too many symbols or duplicate lines;
    ``host_failure_rate``: the host's failure rate, shrunk towards the mean across hosts;
    ``host_blocked``: that rate exceeds the threshold;
    ``kept``: the text passed and its host is not blocked.

    Null text has no words and fails. Values equal to a threshold pass. Documents with a null host
    have no host failure rate and are evaluated individually. Duplicate rows are each counted, ids
    may be null, and empty input produces empty output.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeated_percent * n_words
    )
    failed = (
        base_failed
        | (F.col("n_symbols") > thresholds.max_symbols_per_word * n_words)
        | (
            F.col("n_dup_lines")
            > thresholds.max_duplicate_line_share * F.col("n_lines")
        )
    )
    evaluated_docs = checkpoint(compute_text_metrics(docs, host)).withColumns(
        {"base_failed": base_failed, "failed": failed}
    )
    blocked = F.coalesce(
        F.col("host_failure_rate") > thresholds.max_host_failure_rate, F.lit(False)
    )
    return evaluated_docs.join(
        broadcast_if_small(estimate_host_failure_rates(evaluated_docs)), "host", "left"
    ).select(
        doc_id_from_key(),
        "*",
        blocked.alias("host_blocked"),
        (~F.col("failed") & ~blocked).alias("kept"),
    )


def compute_text_metrics(docs: DataFrame, host: Column) -> DataFrame:
    """Return each document's ``doc_key``, ``host`` and the metrics used by the quality rules.

    ``n_words`` and ``word_chars`` count words and their code points, and ``n_symbols`` counts
    matches of ``SYMBOL_PATTERN``. ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated trigram.
    """
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    tokenized_docs = docs.select(
        doc_key().alias("doc_key"),
        host.alias("host"),
        words(text_or_empty()).alias("words"),
        lines.alias("lines"),
        F.regexp_count(text_or_empty(), F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(F.col("runs")),
    }
    return tokenized_docs.withColumn("runs", _sorted_trigrams(F.col("words"))).select(
        "doc_key",
        "host",
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
    )


def estimate_host_failure_rates(evaluated_docs: DataFrame) -> DataFrame:
    """Return the posterior mean failure rate for each ``host``, based on the ``failed`` column.

    The beta prior is fitted across all hosts, so a host with few documents stays near the mean rate
    and is not blocked because of sampling noise.
    """
    host_counts = checkpoint(
        evaluated_docs.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n"), F.count_if("failed").alias("failures"))
    )
    alpha, beta = fit_beta_prior(host_counts)
    rate = (F.col("failures") + alpha) / (F.col("n") + alpha + beta)
    return host_counts.select("host", rate.alias("host_failure_rate"))


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to per-host ``failures`` out of ``n`` by the method of moments.

    Hosts are weighted equally, so a large host cannot dominate. The sampling variance of small hosts
    is subtracted first. With no evidence of between-host variance, the prior has maximum strength.
    """
    rate = F.col("failures") / F.col("n")
    mean, variance, mean_inverse_n = host_counts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n"))
    ).first()
    mean = mean or 0.0
    min_strength, strength = PRIOR_STRENGTH_RANGE
    if variance and mean_inverse_n < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_n) / (
            1 - mean_inverse_n
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), strength)
    return mean * strength, (1 - mean) * strength


def _sorted_trigrams(tokens: Column) -> Column:
    """Return trigrams as ``"first second third position"``, sorted so duplicates are adjacent."""
    n_trigrams = F.greatest(F.size(tokens) - 2, F.lit(0))
    triples = F.arrays_zip(
        *(F.slice(tokens, start, n_trigrams).alias(f"w{start}") for start in (1, 2, 3))
    )
    trigrams = F.transform(
        triples,
        lambda triple, pos: F.concat_ws(
            " ", triple.w1, triple.w2, triple.w3, pos.cast("string")
        ),
    )
    return F.sort_array(trigrams)


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def get_positions(trigram: Column) -> Column:
        start = F.substring_index(trigram, " ", -1).cast("int")
        return F.sequence(start, start + 2)

    def get_duplicate_positions(trigram: Column, next_trigram: Column) -> Column:
        is_duplicate = F.substring_index(trigram, " ", 3) == F.substring_index(
            next_trigram, " ", 3
        )
        return F.when(
            is_duplicate, F.concat(get_positions(trigram), get_positions(next_trigram))
        )

    duplicate_positions = F.zip_with(
        trigrams, F.slice(trigrams, 2, F.size(trigrams)), get_duplicate_positions
    )
    return F.size(
        F.array_distinct(
            F.flatten(F.filter(duplicate_positions, lambda x: x.isNotNull()))
        )
    )
