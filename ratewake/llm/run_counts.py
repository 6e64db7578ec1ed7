"""Count word n-grams that meet a minimum frequency, keyed by each n-gram's 64-bit hash."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewake.llm.batches import (
    ASCII_LOWERCASE_TABLE,
    TokenBatch,
    map_arrow_chunks,
    mix64,
)

BUCKET_TOKENS = 1_000_000
FILTER_SLOTS = 1 << 20

# Words are lowercased, so they cannot collide with this token.
_END_OF_TEXT = b" END"
_CONTEXT_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BIT_SHIFTS = (32, 38, 44)


def tokenize(texts: pa.Array) -> TokenBatch:
    """Split each text into ASCII-lowercased words followed by an end-of-text token."""
    return TokenBatch(texts, ASCII_LOWERCASE_TABLE, _END_OF_TEXT)


def iter_ngram_keys(tokens: TokenBatch) -> Iterator[np.ndarray]:
    """Yield the keys of the n-grams ending at each token, for n = 1, 2, and so on.

    N-grams that cross a text boundary contain an end-of-text token and are never counted.
    """
    keys = tokens.hashes().view(np.int64)
    while True:
        yield keys
        keys = _combine_keys(np.roll(keys, 1), keys)


@dataclass(frozen=True)
class KeyFilter:
    """Fixed-size Bloom filter. False positives rise as it fills; there are no false negatives."""

    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "KeyFilter":
        """Build a filter from the ``key`` column of ``df``."""
        bits = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        slot = F.pmod("key", F.lit(FILTER_SLOTS)).alias("slot")
        slot_masks = (
            df.groupBy(slot).agg(F.bit_or(F.expr(bits)).alias("bits")).toArrow()
        )
        slots = np.zeros(FILTER_SLOTS, np.int64)
        slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(slots)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False means the key is definitely absent."""
        bits = reduce(
            np.bitwise_or, (1 << (keys >> shift & 63) for shift in _BIT_SHIFTS)
        )
        return self.slots[keys % len(self.slots)] & bits == bits


def hash_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Return the hash ``key`` and count ``n`` of each ``word``."""

    def hash_batch(batch: pa.RecordBatch) -> dict:
        return {
            "key": next(iter_ngram_keys(TokenBatch(batch["text"]))),
            "n": batch["n"],
        }

    return map_arrow_chunks(
        vocabulary.withColumnRenamed("word", "text"), hash_batch, "key long, n long"
    )


def count_next_order_ngrams(
    texts: DataFrame,
    n_tokens: int,
    length: int,
    frequent_ngrams: KeyFilter,
    common_words: pd.Index,
    min_count: int,
) -> DataFrame:
    """Return ``key`` and count ``n`` for ``length + 1``-grams seen at least ``min_count`` times.

    ``context`` and ``suffix`` are the keys of the first and last ``length`` words, and both must
    pass ``frequent_ngrams``. Partial counts are shuffled in compressed blocks, with the keys in
    ``common_words`` dictionary-encoded, and then aggregated in buckets of bounded size.
    """
    n_buckets = n_tokens // BUCKET_TOKENS + 1

    def count_and_bucket(batch: pa.RecordBatch) -> dict:
        tokens = tokenize(batch["text"])
        keys_by_length = list(islice(iter_ngram_keys(tokens), length + 1))
        maybe_frequent = frequent_ngrams.may_hold(keys_by_length[-2])
        ends = tokens.run_starts(length + 1) + length
        ends = ends[maybe_frequent[ends - 1] & maybe_frequent[ends]]
        keys, key_indices, counts = _sum_counts_by_key(
            keys_by_length[-1][ends], np.ones_like(ends)
        )
        ngram_starts = ends[key_indices] - length
        word_ids = common_words.get_indexer(keys_by_length[0]) + 1
        buckets, bucket_starts = np.unique(
            (keys >> 32) * n_buckets >> 32, return_index=True
        )
        rows, uncommon_keys = [], []
        for start, stop in pairwise([*bucket_starts, len(keys)]):
            block = start + np.argsort(word_ids[ngram_starts[start:stop]])
            positions = ngram_starts[block, None] + np.arange(length + 1)
            rows.append(
                _compress_rows(np.column_stack([word_ids[positions], counts[block]]))
            )
            uncommon_keys.append(
                keys_by_length[0][positions[word_ids[positions] == 0]].tobytes()
            )
        return {"bucket": buckets, "rows": rows, "uncommon": uncommon_keys}

    def aggregate_bucket(blocks: pa.Table) -> pa.Table:
        rows = np.vstack(
            [
                _decompress_rows(block, length + 2)
                for block in blocks["rows"].to_pylist()
            ]
        )
        subkeys = np.r_[0, common_words.to_numpy()][rows[:, :-1]]
        subkeys[rows[:, :-1] == 0] = np.frombuffer(
            b"".join(blocks["uncommon"].to_pylist()), np.int64
        )
        subkeys = list(subkeys.T)
        while len(subkeys) > 2:
            subkeys = [_combine_keys(*pair) for pair in pairwise(subkeys)]
        keys, key_indices, counts = _sum_counts_by_key(
            _combine_keys(*subkeys), rows[:, -1].astype(np.int64)
        )
        is_frequent = counts >= min_count
        context, suffix = (subkey[key_indices[is_frequent]] for subkey in subkeys)
        columns = {
            "key": keys[is_frequent],
            "context": context,
            "suffix": suffix,
            "n": counts[is_frequent],
        }
        return pa.table(columns)

    return (
        map_arrow_chunks(
            texts, count_and_bucket, "bucket long, rows binary, uncommon binary"
        )
        .groupBy("bucket")
        .applyInArrow(aggregate_bucket, "key long, context long, suffix long, n long")
    )


def _combine_keys(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    combined = context.view(np.uint64) * _CONTEXT_FACTOR + suffix.view(np.uint64)
    return mix64(combined).view(np.int64)


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, one input index per key, and each key's total count."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[starts], order[starts], np.add.reduceat(counts[order], starts)


def _compress_rows(rows: np.ndarray) -> bytes:
    """Compress rows, delta-encoding the sorted first column and byte-shuffling to reduce size."""
    encoded = np.column_stack([np.diff(rows[:, 0], prepend=0), rows[:, 1:]])
    return zstandard.compress(
        encoded.astype(np.int32, order="C").view(np.uint8).T.tobytes(), 1
    )


def _decompress_rows(block: bytes, width: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(
        4 * width, -1
    )
    rows = byte_planes.T.copy().view(np.int32)
    rows[:, 0] = np.cumsum(rows[:, 0])
    return rows
