"""Operator parameters shared by the named queries and the pipeline stages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewake.llm.documents import is_in_fold
from ratewake.llm.url_rules import ALLOW, BLOCK

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
BENCHMARK_WINDOW = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
MIXTURE_SHARE = 1.5
MAX_EPOCHS = 2
MIN_QUALITY_SCORE = 0.7
PASSAGE_WINDOW = 50

PSEUDONYM_KEY_CONF = "spark.ratewake.pseudonym.secret"
# Anyone can reverse pseudonyms made with this key. It exists only so the query runs without configuration.
DEMO_KEY = "demonstration"


def is_language_model_holdout() -> Column:
    """Check whether a document is in the 20% held out from language model training."""
    return is_in_fold(1, folds=5)


def is_classifier_holdout() -> Column:
    """Check whether a document is in the 25% whose labels are held out from the quality classifier."""
    return is_in_fold(2, folds=4)


def select_trusted_doc_ids(labels: DataFrame) -> DataFrame:
    """Select the ``doc_id`` of documents labelled high quality, excluding the classifier holdout."""
    return labels.filter((F.col("quality") == 1) & ~is_classifier_holdout()).select(
        "doc_id"
    )
