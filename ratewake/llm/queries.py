"""Named corpus queries. Each applies one operator to a full table and returns per-row results."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewake.llm import policy
from ratewake.llm.documents import words
from ratewake.llm.host_rules import apply_quality_rules
from ratewake.llm.mixing import assign_cyclic_weights, plan_mixture
from ratewake.llm.pseudonyms import pseudonymize
from ratewake.llm.quality_model import score_quality
from ratewake.llm.secret_scan import BASE_RULES, scan_secrets
from ratewake.llm.simhash import group_near_duplicates
from ratewake.llm.substrings import remove_repeated_passages
from ratewake.llm.suffix_tree import fit_suffix_tree
from ratewake.llm.tables import Corpus
from ratewake.llm.url_rules import apply_url_rules, create_rule_table
from ratewake.llm.winnowing import find_contamination

_log = logging.getLogger(__name__)


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and allow/block verdict."""
    return apply_url_rules(
        Corpus(spark, sf_dir).pages, create_rule_table(spark, policy.URL_RULES)
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus base-rule counts and a hash."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    return scan_secrets(Corpus(spark, sf_dir).documents).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree fit on 80% of the corpus."""
    docs = Corpus(spark, sf_dir).documents
    held_out = policy.is_language_model_holdout()
    model = fit_suffix_tree(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = Corpus(spark, sf_dir).documents
    groups = group_near_duplicates(
        docs, policy.SHINGLE_WORDS, policy.MAX_HAMMING_DISTANCE
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark passages and the items it matches."""
    corpus = Corpus(spark, sf_dir)
    report = find_contamination(
        corpus.documents,
        corpus.benchmark,
        policy.BENCHMARK_WINDOW,
        policy.CONTAMINATION_THRESHOLD_PERCENT,
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count in the mixture, with its source's size and target."""
    docs = Corpus(spark, sf_dir).documents
    weights = assign_cyclic_weights(docs, policy.SOURCE_WEIGHT_CYCLE)
    plan = plan_mixture(docs, weights, policy.MIXTURE_SHARE, policy.MAX_EPOCHS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model fit on positive labels from a 75% split."""
    corpus = Corpus(spark, sf_dir)
    return score_quality(
        corpus.documents, policy.select_trusted_doc_ids(corpus.labels)
    ).select(
        "doc_id",
        policy.is_classifier_holdout().alias("held_out"),
        "score",
        (F.col("score") >= policy.MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality rule metrics and verdict, using ``source`` as the host."""
    return apply_quality_rules(
        Corpus(spark, sf_dir).documents, host=F.col("source")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_failure_rate",
        "host_blocked",
    )


def pii_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and PII spans."""
    key = spark.conf.get(policy.PSEUDONYM_KEY_CONF, policy.DEMO_KEY)
    if key == policy.DEMO_KEY:
        _log.warning(
            "anyone can reverse these pseudonyms: set %s", policy.PSEUDONYM_KEY_CONF
        )
    pseudonymized = pseudonymize(Corpus(spark, sf_dir).documents, key.encode())
    return pseudonymized.select(
        "doc_id", "text", F.size("pii").cast("long").alias("n_pii"), "pii"
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    deduplicated = remove_repeated_passages(
        Corpus(spark, sf_dir).documents, policy.PASSAGE_WINDOW
    )
    text_hash = F.sha2(F.concat_ws(" ", words(F.col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )
