"""Pipeline that builds a training data mixture from raw documents."""

from pyspark.sql import DataFrame, SparkSession

from ratewake.llm import stages

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("simhash_near_dedup", stages.keep_one_of_near_copies),
    ("benchmark_decontamination", stages.keep_uncontaminated),
    ("secret_scan", stages.mask_secrets),
    ("source_mixing", stages.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, decontaminate, redact and mix the documents under ``sf_dir``."""
    return stages.run_stages(spark, STAGES, sf_dir)
