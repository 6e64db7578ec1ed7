"""Pipeline stages that turn a raw corpus into a training mixture, and a runner to chain them.

Each stage takes the Spark session, the previous stage's output and the corpus data directory.
Stages preserve all input columns, regardless of name, and produce empty output for empty input.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewake.llm import policy
from ratewake.llm.documents import doc_key, unique_column_name
from ratewake.llm.mixing import assign_cyclic_weights, sample_mixture
from ratewake.llm.quality_model import drop_low_quality
from ratewake.llm.secret_scan import redact_secrets
from ratewake.llm.simhash import drop_near_duplicates
from ratewake.llm.tables import Corpus
from ratewake.llm.winnowing import drop_contaminated
from ratewake.session import make_scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null texts are scored as empty strings, and duplicate rows are kept or dropped together. If no
    document is labelled good, the classifier cannot be trained and all documents are kept.
    """
    trusted_ids = policy.select_trusted_doc_ids(Corpus(spark, sf_dir).labels)
    return drop_low_quality(docs, trusted_ids, policy.MIN_QUALITY_SCORE)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row with the smallest id per SimHash group.

    Null and blank texts belong to the same group. Null ids sort last.
    """
    return drop_near_duplicates(docs, policy.SHINGLE_WORDS, policy.MAX_HAMMING_DISTANCE)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose word overlap with benchmark passages is too high.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    benchmark = Corpus(spark, sf_dir).benchmark
    return drop_contaminated(
        docs, benchmark, policy.BENCHMARK_WINDOW, policy.CONTAMINATION_THRESHOLD_PERCENT
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for rows whose text changed.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    old_key_col = unique_column_name(docs, "before")
    redacted = redact_secrets(docs.withColumn(old_key_col, doc_key()))
    n_chars = F.when(doc_key() == F.col(old_key_col), F.col("n_chars")).otherwise(
        F.length("text")
    )
    return redacted.withColumn("n_chars", n_chars).drop(old_key_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, with one row per draw of a document, numbered by ``epoch``.

    Texts with no words are excluded, and a null source is treated as its own source. Duplicate
    rows are sampled together.
    """
    weights = assign_cyclic_weights(docs, policy.SOURCE_WEIGHT_CYCLE)
    return sample_mixture(docs, weights, policy.MIXTURE_SHARE, policy.MAX_EPOCHS)


def run_stages(
    spark: SparkSession, stages: Iterable[tuple[str, Stage]], sf_dir: str
) -> DataFrame:
    """Run the named stages in order, writing each output to Parquet for the next stage to read.

    Outputs go to a new directory in shared scratch storage, so losing an executor only requires
    recomputing part of the current stage.
    """
    docs = Corpus(spark, sf_dir).documents
    output_dir = make_scratch_path(spark, "corpus")
    for stage_number, (name, stage) in enumerate(stages, start=1):
        path = f"{output_dir}/{stage_number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
