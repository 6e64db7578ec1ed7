"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of ``span`` words, the k-gram with the minimum hash is selected as a fingerprint. Two
texts that share a window select the same k-gram, so joining document and benchmark fingerprints
finds every shared passage of that length. Each fingerprint stores its surrounding words, and
matches are extended and verified word by word, so hash collisions cannot affect the result.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewake.llm.batches import (
    ASCII_LOWERCASE_TABLE,
    TokenBatch,
    map_arrow_chunks,
    hash_ngrams,
)
from ratewake.llm.documents import (
    doc_id_from_key,
    select_keyed_texts,
    text_or_empty,
    without,
)
from ratewake.session import checkpoint

# Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ")
    for byte in ASCII_LOWERCASE_TABLE
)
_KGRAM_SPAN_RATIO = 0.6
_FILTER_WORDS = 1 << 20
_FINGERPRINT_SCHEMA = (
    "fingerprints array<struct<hash: long, gram: string, position: long, length: long,"
    " before: array<string>, after: array<string>>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Measure each document's word overlap with passages from ``benchmark`` items.

    A passage is ``window`` consecutive words of an item's ``text``, or all words of a shorter
    item. ASCII case and punctuation are ignored. Returns ``doc_id``, ``doc_key``, ``n_words``,
    ``n_hit`` (words in matched passages), ``items`` (matched ``item_id`` values as sorted strings)
    and ``contaminated`` (``n_hit`` is positive and at least ``min_percent`` percent of the words).

    Null text has no words, and an item without words matches nothing. Items with a null ID count
    toward ``n_hit`` but are not listed; duplicate item IDs are listed once. Documents are evaluated
    on their own text even if their IDs are null or duplicated. Either input may be empty.
    """
    min_match_length = F.least(
        F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)), F.lit(window)
    )
    # Round the span of short items down to a power of two to limit the passes over each document.
    span = F.when(min_match_length == window, window).otherwise(
        F.pow(2, F.length(F.bin(min_match_length)) - 1)
    )
    items = benchmark.filter(min_match_length > 0).select(
        F.col("item_id").cast("string"),
        min_match_length.alias("needed"),
        span.cast("int").alias("span"),
        "text",
    )
    spans = sorted(row.span for row in items.select("span").distinct().collect())
    benchmark_fingerprints = checkpoint(
        _winnow(items, spans, window)
        .select("item_id", "needed", "span", F.inline("fingerprints"))
        .filter(F.col("length") == F.ceil(F.col("span") * _KGRAM_SPAN_RATIO))
        .drop("position", "length", "span")
        .distinct()
    )
    doc_fingerprints = checkpoint(
        _winnow(
            select_keyed_texts(docs),
            spans,
            window,
            _build_hash_filter(benchmark_fingerprints),
        )
    )

    hits = (
        _extend_matches(
            doc_fingerprints.select("doc_key", F.inline("fingerprints")),
            benchmark_fingerprints,
        )
        .groupBy("doc_key")
        .agg(
            _count_covered_positions(F.collect_set(F.struct("start", "end"))).alias(
                "n_hit"
            ),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        )
    )
    n_hit = F.zeroifnull("n_hit")
    return doc_fingerprints.join(hits, "doc_key", "left").select(
        doc_id_from_key(),
        "doc_key",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, leaving the rest unchanged."""
    report = find_contamination(docs, benchmark, window, min_percent)
    return without(docs, report.filter("contaminated"))


def _winnow(
    texts: DataFrame,
    spans: Sequence[int],
    window: int,
    hash_filter: np.ndarray | None = None,
) -> DataFrame:
    """Replace ``text`` with ``n_words`` and the ``fingerprints`` that pass ``hash_filter``."""
    passthrough_columns = texts.drop("text").dtypes

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        tokens = TokenBatch(batch["text"], _NORMALIZATION_TABLE)
        starts, lengths, hashes, kgram_spans = _select_kgrams(
            tokens, spans, hash_filter
        )
        text_starts, text_ends = (
            tokens.bounds[tokens.owners[starts] + offset] for offset in (0, 1)
        )
        # Limit the context to the longest passage an item with this span can have.
        ends = starts + lengths
        max_lengths = np.minimum(2 * kgram_spans - 1, window)
        fields = {
            "hash": hashes,
            "gram": pc.binary_join(tokens.slices(starts, ends), " "),
            "position": starts - text_starts,
            "length": lengths,
            "before": tokens.slices(
                np.maximum(ends - max_lengths, text_starts), starts
            ),
            "after": tokens.slices(ends, np.minimum(starts + max_lengths, text_ends)),
        }
        fingerprints = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return {name: batch[name] for name, _ in passthrough_columns} | {
            "n_words": tokens.counts,
            "fingerprints": tokens.per_text(fingerprints, starts),
        }

    schema_fields = [
        *map(" ".join, passthrough_columns),
        "n_words long",
        _FINGERPRINT_SCHEMA,
    ]
    return map_arrow_chunks(texts, fingerprint_batch, ", ".join(schema_fields))


def _select_kgrams(
    tokens: TokenBatch, spans: Sequence[int], hash_filter: np.ndarray | None
) -> np.ndarray:
    """Return selected k-grams as four rows (starts, lengths, hashes, spans), sorted by start."""
    token_hashes = tokens.hashes()
    selected = [np.empty((4, 0), np.int64)]
    for span in spans:
        window_starts = tokens.run_starts(span)
        if not len(window_starts):
            continue
        length = math.ceil(span * _KGRAM_SPAN_RATIO)
        hashes = hash_ngrams(token_hashes, length).view(np.int64)
        min_positions = (
            window_starts
            + sliding_window_view(hashes, span - length + 1).argmin(axis=1)[
                window_starts
            ]
        )
        starts = min_positions[np.diff(min_positions, prepend=-1) > 0]
        if hash_filter is not None:
            slots, bits = np.divmod(hashes[starts], 64)
            starts = starts[hash_filter[slots % _FILTER_WORDS] >> bits & 1 == 1]
        selected.append(
            np.stack(np.broadcast_arrays(starts, length, hashes[starts], span))
        )
    kgrams = np.hstack(selected)
    return kgrams[:, np.argsort(kgrams[0], kind="stable")]


def _build_hash_filter(fingerprints: DataFrame) -> np.ndarray:
    """Build a fixed-size (8 MB), single-hash Bloom filter over the fingerprint hashes.

    It prunes nearly all non-matching document fingerprints before the join, with no false negatives.
    """
    slot = F.pmod(F.shiftright("hash", 6), F.lit(_FILTER_WORDS)).alias("slot")
    bits = F.bit_or(F.expr("shiftleft(1L, int(hash & 63))")).alias("bits")
    slot_masks = fingerprints.groupBy(slot).agg(bits).toArrow()
    hash_filter = np.zeros(_FILTER_WORDS, np.int64)
    hash_filter[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return hash_filter


def _extend_matches(
    doc_fingerprints: DataFrame, benchmark_fingerprints: DataFrame
) -> DataFrame:
    """Extend fingerprint matches in both directions and keep word ranges that are long enough."""
    items = benchmark_fingerprints.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    start = F.col("position") - _common_prefix_length(
        F.reverse("before"), F.reverse("item_before")
    )
    end = (
        F.col("position")
        + F.col("length")
        + _common_prefix_length(F.col("after"), F.col("item_after"))
    )
    return (
        doc_fingerprints.join(items, ["hash", "gram"])
        .select("doc_key", "item_id", "needed", start.alias("start"), end.alias("end"))
        .filter(F.col("end") - F.col("start") >= F.col("needed"))
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _count_covered_positions(ranges: Column) -> Column:
    """Count the positions covered by the union of the ``(start, end)`` ranges."""

    def merge_interval(acc: Column, interval: Column) -> Column:
        max_end = F.greatest(acc.reached, interval.end)
        newly_covered = max_end - F.greatest(acc.reached, interval.start)
        return F.struct(
            (acc.total + newly_covered).alias("total"), max_end.alias("reached")
        )

    zero = F.lit(0).cast("long")
    initial_state = F.struct(zero.alias("total"), zero.alias("reached"))
    return F.aggregate(F.sort_array(ranges), initial_state, merge_interval).total
