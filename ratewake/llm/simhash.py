"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Each fingerprint has three disjoint 21-bit segments. Fingerprints within Hamming distance 2 match
exactly on at least one segment, and the following 23 bits differ in at most two positions, so they
share a Golay hash. The bucket key combines a segment's exact bits with one Golay hash of the
following bits, which guarantees that near duplicates share a bucket. Candidate pairs are generated
by a self-join on that key and then verified. Exact duplicates are reduced to a single fingerprint
before bucketing.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewake.llm import golay
from ratewake.llm.batches import map_arrow_chunks, encode_utf8
from ratewake.llm.components import connected_components
from ratewake.llm.documents import doc_key, doc_id_from_key, select_keyed_texts, without
from ratewake.session import broadcast_if_small, checkpoint

SHINGLE_SEED = 42

_SEGMENTS = 3
_SEGMENT_BITS = 21


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash by strict bitwise majority of the shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` is treated as a single
    shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, max_bucket: int = 64
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``doc_key``, ``fingerprint``, ``component_id`` and ``is_first`` per row.
    Documents are connected if their fingerprints differ in at most ``max_distance`` bits (0 to 2).
    ``component_id`` is the smallest id in the component, and ``is_first`` flags that document.
    ``max_bucket`` only affects performance; see ``link_fingerprints``.

    Null and blank texts have fingerprint 0 and are matched like any other. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null. Different texts with the
    same id are separate documents, ordered by hash. Duplicate rows get identical results, and
    empty input produces empty output.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        fingerprints = [
            simhash(text, shingle_words) for text in encode_utf8(batch["text"])
        ]
        return {"doc_key": batch["doc_key"], "fingerprint": fingerprints}

    schema = "doc_key struct<id: long, digest: long>, fingerprint long"
    hashed_docs = checkpoint(
        map_arrow_chunks(select_keyed_texts(docs), fingerprint_batch, schema)
    )
    sort_key = F.struct(F.col("doc_key.id").isNull().alias("unnamed"), "doc_key")
    distinct = checkpoint(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = link_fingerprints(distinct.select("fingerprint"), max_distance, max_bucket)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    clustered = checkpoint(distinct.join(components, "fingerprint"))
    min_keys = checkpoint(clustered.groupBy("root").agg(F.min("first").alias("leader")))
    # Checkpointing forces a new shuffle on this side, so Spark can split skewed fingerprint keys.
    canonical_keys = checkpoint(
        distinct.join(
            clustered.drop("first").join(min_keys, "root"), "fingerprint", "left"
        ).select("fingerprint", F.coalesce("leader", "first").doc_key.alias("first"))
    )
    return hashed_docs.join(canonical_keys, "fingerprint").select(
        doc_id_from_key(),
        "doc_key",
        "fingerprint",
        F.col("first.id").alias("component_id"),
        (F.col("doc_key") == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``group_near_duplicates`` component.

    The document flagged ``is_first`` is kept. Ties on id and text are broken by a hash of the row.
    """
    duplicate_keys = checkpoint(
        group_near_duplicates(docs, shingle_words, max_distance)
        .groupBy("doc_key", "is_first")
        .count()
        .filter(~F.col("is_first") | (F.col("count") > 1))
    )
    deduplicated_rows = (
        docs.select(doc_key().alias("doc_key"), F.struct("*").alias("row"))
        .join(
            broadcast_if_small(duplicate_keys.filter("is_first")),
            "doc_key",
            "left_semi",
        )
        .groupBy("doc_key")
        .agg(F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row"))
    )
    return without(docs, duplicate_keys).union(deduplicated_rows.select("row.*"))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket: int = 64
) -> DataFrame:
    """Build edges ``(a, b)`` that connect all distinct fingerprints within ``max_distance`` bits.

    Buckets with up to ``max_bucket`` members are self-joined and verified. Larger buckets, caused
    by many near duplicates, skip pairwise comparison. Their members are connected through shared
    neighbours instead, which is still exact and scales linearly.
    """
    if not 0 <= max_distance <= golay.TOLERATED_ERRORS:
        raise ValueError(f"max_distance must be from 0 to {golay.TOLERATED_ERRORS}")
    bucketed = fingerprints.mapInArrow(_assign_buckets, "bucket long, fingerprint long")
    bucket_sizes = checkpoint(
        bucketed.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    collisions = checkpoint(bucketed.join(bucket_sizes, "bucket"))
    small = collisions.filter(F.col("count") <= max_bucket).select(
        "bucket", "fingerprint"
    )
    oversized = (
        collisions.filter(F.col("count") > max_bucket).select("fingerprint").distinct()
    )

    a, b = F.col("a"), F.col("b")
    pairs = (
        small.toDF("bucket", "a").join(small.toDF("bucket", "b"), "bucket").select(a, b)
    )
    candidates = pairs.unionByName(_build_neighbour_edges(oversized, max_distance))
    return candidates.filter((a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_distance))


def _assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        bits = fingerprints.view(np.uint64)
        for segment in range(_SEGMENTS):
            exact_bits = (bits % (1 << _SEGMENT_BITS)).astype(np.int64)
            bits = bits >> _SEGMENT_BITS | bits << (64 - _SEGMENT_BITS)
            rows, indices = golay.fuzzy_hashes(
                (bits % (1 << golay.WORD_BITS)).astype(np.int64)
            )
            buckets = (
                segment << _SEGMENT_BITS | exact_bits[rows]
            ) << golay.INDEX_BITS | indices
            yield pa.record_batch(
                {"bucket": buckets, "fingerprint": fingerprints[rows]}
            )


def _build_neighbour_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect each fingerprint to the hub of every radius-1 Hamming neighbourhood containing it.

    A neighbourhood has at most 65 members, all within distance 2 of each other, so any member can
    be the hub. If ``max_distance`` is below 2, the hub must be the neighbourhood's centre.
    """
    bit_masks = F.lit([0, *(1 << bit for bit in range(63)), -(1 << 63)]).cast(
        "array<long>"
    )
    centres = F.transform(bit_masks, lambda mask: mask.bitwiseXOR(F.col("fingerprint")))
    neighbourhoods = (
        fingerprints.select("fingerprint", F.explode(centres).alias("centre"))
        .groupBy("centre")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )
    hub = F.array_min("members")
    if max_distance < 2:
        hub = F.col("centre")
        neighbourhoods = neighbourhoods.filter(F.array_contains("members", hub))
    edges = neighbourhoods.select(hub.alias("hub"), F.explode("members").alias("end"))
    return edges.select(
        F.least("hub", "end").alias("a"), F.greatest("hub", "end").alias("b")
    )
