"""Helpers for processing Arrow batches of text inside Spark tasks."""

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CHUNK_BYTES = 4 << 20
ASCII_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_arrow_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], ddl: str
) -> DataFrame:
    """Apply ``func``, which returns a dict of output columns, to each Arrow chunk of ``df``.

    A chunk holds one ``text`` plus at most ``MAX_CHUNK_BYTES`` of other texts, which bounds task
    memory. Spark's Arrow batch size limit is also set to that value unless already configured.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, MAX_CHUNK_BYTES)
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunk_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // MAX_CHUNK_BYTES
            )
            for start, stop in pairwise(
                [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
            ):
                yield pa.RecordBatch.from_pydict(func(batch[start:stop]), schema=schema)

    return df.mapInArrow(process_batches, ddl)


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-null strings to an array of UTF-8 ``bytes``."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every input bit affects all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a rolling hash of each word n-gram, indexed by the position of its first word."""
    n_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(
        word_hashes * np.full(len(word_hashes), _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    inverse_powers = np.full(n_ngrams, _HASH_BASE_INVERSE, np.uint64).cumprod()
    return mix64((prefix_sums[ngram_size:] - prefix_sums[:n_ngrams]) * inverse_powers)


class TokenBatch:
    """The tokens of a batch of texts, stored in one flat array.

    Text ``t`` has ``counts[t]`` tokens, ``values[bounds[t]:bounds[t + 1]]``, and token ``i`` belongs
    to text ``owners[i]``. Each text is split on ASCII whitespace after its bytes are mapped through
    ``translation_table`` and ``suffix`` is appended.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        translation_table: bytes | None = None,
        suffix: bytes = b"",
    ) -> None:
        normalized = [
            text.translate(translation_table) + suffix for text in encode_utf8(texts)
        ]
        token_lists = pc.ascii_split_whitespace(
            pa.array(normalized, pa.binary()).view(pa.string())
        )
        non_empty = pc.not_equal(token_lists.flatten(), "")
        self.values = token_lists.flatten().filter(non_empty)
        self.owners = pc.list_parent_indices(token_lists).filter(non_empty).to_numpy()
        self.counts = np.bincount(self.owners, minlength=len(texts))
        self.bounds = np.r_[0, np.cumsum(self.counts)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        encoded = self.values.dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encode_utf8(encoded.dictionary)), np.uint64
        )
        return vocab_hashes[encoded.indices.to_numpy()]

    def run_starts(self, ngram_size: int) -> np.ndarray:
        """Return the start indices of the n-grams that do not cross a text boundary."""
        end_text_indices = self.owners[ngram_size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> pa.ListArray:
        """Return the tokens in each ``[start, stop)`` range."""
        lengths = stops - starts
        offsets = np.repeat(stops - np.cumsum(lengths), lengths)
        return to_list_array(
            self.values.take(np.arange(len(offsets)) + offsets), lengths
        )

    def per_text(self, values: pa.Array, token_indices: np.ndarray) -> pa.ListArray:
        """Group ``values`` into one list per text, given their ascending ``token_indices``."""
        return to_list_array(
            values, np.bincount(self.owners[token_indices], minlength=len(self.counts))
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` for each text."""
        return np.bincount(self.owners, values, minlength=len(self.counts))
