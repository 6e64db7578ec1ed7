"""Column expressions and joins shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewake.session import broadcast_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a document to ``fold``. Null ids match no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold)


def doc_key() -> Column:
    """Build a join key from the id and text hash, to distinguish documents with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("digest")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's ``doc_key`` and ``text``, replacing null text with an empty string."""
    return docs.select(doc_key().alias("doc_key"), text_or_empty().alias("text"))


def doc_id_from_key() -> Column:
    """Extract ``doc_id`` from the ``doc_key`` column."""
    return F.col("doc_key.id").alias("doc_id")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def without(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``doc_key`` values in ``excluded_docs``."""
    key_col = unique_column_name(docs, "unwanted")
    excluded_keys = broadcast_if_small(
        excluded_docs.select(F.col("doc_key").alias(key_col)).distinct()
    )
    return docs.join(excluded_keys, doc_key() == F.col(key_col), "left_anti")
