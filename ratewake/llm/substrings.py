"""Substring deduplication: remove long passages that already appear in an earlier document.

Documents are hash-partitioned into blocks of roughly equal size, and that single shuffle is reused
by three passes. The first counts all word windows in a count-min sketch. The second groups only
the windows that the sketch flags as possible duplicates and finds the first document containing
each. The sketch never underestimates, so no duplicate is missed. The third pass removes the later
occurrences.
"""

import math
import re
from collections import Counter
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewake.llm.batches import (
    TokenBatch,
    to_list_array,
    map_arrow_chunks,
    hash_ngrams,
    encode_utf8,
)
from ratewake.llm.count_min import SKETCH_PART_SCHEMA, CountMinSketch
from ratewake.llm.documents import doc_key, text_or_empty

_OCCURRENCE_SCHEMA = "digest binary, doc_id long, block int, start int, extra int"
_TRIMMED_SCHEMA = "doc_id long, text string, n_words long, n_removed long, copies long"
_WORD_WITH_SPACE_PATTERN = re.compile(rb"\S+\s*")


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    counters_per_byte: float = 1.5,
    block_bytes: int = 4 << 20,
    shard_cells: int = CountMinSketch.shard_cells,
    max_parts: int = CountMinSketch.max_parts,
) -> DataFrame:
    """Remove every span of ``window`` words that also appears under a smaller ``doc_id``.

    Returns ``doc_id``, the remaining ``text``, ``n_words`` and ``n_removed``. Remaining words keep
    their trailing whitespace. Windows are taken from the original text and compared by a 128-bit
    digest of their words. The sketch width is ``counters_per_byte`` times the total text size. A
    task holds about ``block_bytes`` of text or ``shard_cells`` counters at a time, and splits a
    sketch into at most ``max_parts`` rows. These tuning parameters do not affect the result.

    Null texts are returned as empty strings. Texts shorter than a window and passages repeated
    only within one id are unchanged, so duplicate rows get identical results. Documents with a
    null id are kept but excluded from matching. Empty input produces empty output.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    width = math.ceil(text_bytes * counters_per_byte)
    sketch = CountMinSketch(width, shard_cells=shard_cells, max_parts=max_parts)
    get_blocks = partial(
        _deduplicate_blocks,
        _compress_documents(docs, math.ceil(text_bytes / block_bytes)),
    )

    def sketch_block(block: pa.Table) -> pa.Table:
        windows = _BlockWindows(block, window)
        return sketch.sketch(windows.block, windows.hashes())

    def find_candidates(block: pa.Table, merged_sketch: pa.Table) -> pa.Table:
        windows = _BlockWindows(block, window)
        return windows.occurrences(
            windows.starts[sketch.may_repeat(windows.hashes(), merged_sketch)]
        )

    def remove_duplicates(block: pa.Table, duplicates: pa.Table) -> pa.Table:
        return _BlockWindows(block, window).without(duplicates)

    merged_sketch = sketch.merge(
        get_blocks().groupBy("block").applyInArrow(sketch_block, SKETCH_PART_SCHEMA)
    )
    candidates = _cogroup_by_block(get_blocks(), merged_sketch).applyInArrow(
        find_candidates, _OCCURRENCE_SCHEMA
    )
    trimmed = _cogroup_by_block(
        get_blocks(), _find_duplicate_occurrences(candidates)
    ).applyInArrow(remove_duplicates, _TRIMMED_SCHEMA)
    return trimmed.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )


def _compress_documents(docs: DataFrame, n_blocks: int) -> DataFrame:
    """Compress documents for the shuffle, collapsing duplicate rows into a ``copies`` count.

    Blocks are assigned by hashing both id and text, so heavily duplicated texts do not cause skew.
    """

    def compress_batch(batch: pa.RecordBatch) -> dict:
        ids = batch["block"].to_pylist(), batch["doc_id"].to_pylist()
        row_counts = Counter(zip(*ids, encode_utf8(batch["text"]), strict=True))
        blocks, doc_ids, texts = zip(*row_counts, strict=True)
        compressed = list(map(zstandard.ZstdCompressor(level=1).compress, texts))
        return {
            "block": blocks,
            "doc_id": doc_ids,
            "text": compressed,
            "copies": list(row_counts.values()),
        }

    block = F.pmod(F.xxhash64(doc_key()), F.lit(n_blocks)).alias("block")
    docs_with_block = docs.select(block, "doc_id", text_or_empty().alias("text"))
    return map_arrow_chunks(
        docs_with_block,
        compress_batch,
        "block int, doc_id long, text binary, copies long",
    )


def _deduplicate_blocks(packed: DataFrame) -> DataFrame:
    """Deduplicate documents per block. Spark reuses one shuffle for all calls in a query."""
    partitioned = packed.toDF(*packed.columns).repartition("block")
    return partitioned.groupBy("block", "doc_id", "text").agg(
        F.sum("copies").alias("copies")
    )


def _cogroup_by_block(blocks: DataFrame, other: DataFrame):
    return blocks.groupBy("block").cogroup(other.groupBy("block"))


def _find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return each word window's occurrences outside the first document that contains it.

    Each digest's partition holds at most one document per block, even for very common windows.
    """
    is_local_duplicate = F.col("digest").isNull()
    digest_window = Window.partitionBy(
        "digest", F.when(is_local_duplicate, F.hash("block", "start"))
    )
    is_duplicate = is_local_duplicate | (
        F.min("doc_id").over(digest_window) < F.col("doc_id")
    )
    return (
        occurrences.withColumn("later", is_duplicate)
        .filter("later")
        .select("block", "start", "extra")
    )


class _BlockWindows:
    """Word windows of one block. Documents are sorted to keep offsets stable across passes."""

    def __init__(self, block: pa.Table, length: int) -> None:
        self.block = block["block"][0].as_py()
        self.length = length
        texts = pa.array(
            map(zstandard.ZstdDecompressor().decompress, encode_utf8(block["text"]))
        )
        decompressed = block.drop_columns("text").append_column("text", texts)
        self.docs = decompressed.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self.words = TokenBatch(self.docs["text"])
        starts = self.words.run_starts(length)
        self.starts = starts[
            self.docs["doc_id"].is_valid().to_numpy()[self.words.owners[starts]]
        ]

    def hashes(self) -> np.ndarray:
        return hash_ngrams(self.words.hashes(), self.length)[self.starts]

    def occurrences(self, starts: np.ndarray) -> pa.Table:
        """Return the windows at ``starts`` with their digests.

        Windows that also appear under a smaller id in this block are known duplicates and get a
        null digest. Consecutive known duplicates are merged into one row for the first window,
        with ``extra`` counting the rest.
        """
        digests = self._digests(starts)
        doc_ids = self.docs["doc_id"].take(self.words.owners[starts]).to_numpy()
        group_ids = digests.dictionary_encode().indices.to_numpy()
        is_local_duplicate = (
            doc_ids > doc_ids[np.unique(group_ids, return_index=True)[1]][group_ids]
        )
        is_continuation = (
            is_local_duplicate
            & np.roll(is_local_duplicate, 1)
            & (starts == np.roll(starts, 1) + 1)
        )
        rows = np.flatnonzero(~is_continuation)
        return pa.table(
            {
                "digest": pc.if_else(
                    is_local_duplicate[rows], None, digests.take(rows)
                ),
                "doc_id": doc_ids[rows],
                "block": np.full(len(rows), self.block, np.int32),
                "start": starts[rows].astype(np.int32),
                "extra": (np.diff(rows, append=len(starts)) - 1).astype(np.int32),
            }
        )

    def without(self, occurrences: pa.Table) -> pa.Table:
        """Return the block's documents with the words covered by ``occurrences`` removed."""
        starts = occurrences["start"].to_numpy()
        coverage_deltas = np.zeros(len(self.words.values) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + occurrences["extra"].to_numpy() + self.length] -= 1
        remove_mask = coverage_deltas.cumsum()[:-1] > 0
        n_removed = self.words.sums(remove_mask).astype(np.int64)
        texts = list(encode_utf8(self.docs["text"]))
        for row in np.flatnonzero(n_removed):
            keep_mask = ~remove_mask[
                self.words.bounds[row] : self.words.bounds[row + 1]
            ]
            texts[row] = b"".join(
                compress(
                    _WORD_WITH_SPACE_PATTERN.findall(texts[row]), keep_mask.tolist()
                )
            )
        return pa.table(
            {
                "doc_id": self.docs["doc_id"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": self.words.counts,
                "n_removed": n_removed,
                "copies": self.docs["copies"],
            }
        )

    def _digests(self, starts: np.ndarray) -> pa.Array:
        words = self.words.values
        joined = encode_utf8(
            pc.binary_join(to_list_array(words, np.array([len(words)])), " ")
        )[0]
        offsets = np.r_[0, np.cumsum(pc.binary_length(words).to_numpy() + 1)]
        spans = zip(offsets[starts], offsets[starts + self.length] - 1, strict=True)
        return pa.array(
            (xxhash.xxh3_128_digest(joined[start:end]) for start, end in spans),
            pa.binary(),
        )
