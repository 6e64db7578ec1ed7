"""A count-min sketch, sharded across the cluster, for finding candidate duplicate hashes.

To distinguish unique items from duplicates, a sketch needs more counters than there are items, so
it cannot be broadcast. Its counters are split into fixed-size shards instead. Each input block
builds a sparse sketch of its items, each shard sums its part of all the blocks' sketches, and each
block gets back the subset of its counters that are saturated, meaning they have reached two.

Block and shard counts both grow with the input, so one row per (block, shard) pair would grow
quadratically. With many shards, the merge is therefore hierarchical: a block splits its sketch into
a few regions, a group of blocks combines its parts of one region and splits the result into
subregions, and the results propagate back along the same path.
"""

import math
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ratewake.llm.batches import mix64

SKETCH_PART_SCHEMA = "block int, region long, cells binary"


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch with ``depth`` rows of ``width`` counters that saturate at two.

    A sketch is split into at most ``max_parts`` parts at each level.
    """

    width: int
    depth: int = 2
    shard_cells: int = 1 << 26
    max_parts: int = 4096

    def __post_init__(self) -> None:
        if self.max_parts < 2:
            raise ValueError("max_parts must be at least 2")

    @property
    def region_sizes(self) -> list[int]:
        """The number of cells per region at each level, from the coarsest down to one shard."""
        n_shards = math.ceil(self.width * self.depth / self.shard_cells)
        n_levels = next(n for n in count(1) if self.max_parts**n >= n_shards)
        fan_out = next(n_parts for n_parts in count(1) if n_parts**n_levels >= n_shards)
        return [
            self.shard_cells * fan_out**level for level in reversed(range(n_levels))
        ]

    def sketch(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Sketch a block as one ``SKETCH_PART_SCHEMA`` row per region, listing a cell once per count."""
        cells = np.concatenate([self._cells(hashes, row) for row in range(self.depth)])
        return _split_into_parts(block_id, cells, self.region_sizes[0])

    def merge(self, parts: DataFrame) -> DataFrame:
        """Sum the sketches of all blocks and filter each part to the globally saturated cells."""
        return _merge_parts(parts, *self.region_sizes)

    def may_repeat(self, hashes: np.ndarray, merged_parts: pa.Table) -> np.ndarray:
        """Return the indices of a block's hashes whose counters are all saturated in its merged parts."""
        saturated_cells = _to_global_cells(merged_parts, self.region_sizes[0])
        candidates = np.arange(len(hashes))
        for row in range(self.depth):
            is_saturated = pc.is_in(
                self._cells(hashes[candidates], row), value_set=saturated_cells
            )
            candidates = candidates[is_saturated.to_numpy(zero_copy_only=False)]
        return candidates

    def _cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        columns = mix64(hashes + np.uint64(row)) % np.uint64(self.width)
        return columns.astype(np.int64) + row * self.width


def _merge_parts(
    parts: DataFrame, region_size: int, *subregion_sizes: int
) -> DataFrame:
    """Filter ``parts`` to their saturated cells, merging recursively through ``subregion_sizes``.

    A group has as many blocks as a region has subregions, so it holds about one block's worth of cells.
    """

    def merge_shard(shard: pa.Table) -> pa.Table:
        counters = np.zeros(region_size, np.uint8)
        for cells in map(_decompress_cells, shard["cells"]):
            counters[cells] = np.minimum(counters[cells] + 1, 2)
            counters[cells[1:][cells[1:] == cells[:-1]]] = 2
        saturated = [
            _compress_cells(cells[counters[cells] == 2])
            for cells in map(_decompress_cells, shard["cells"])
        ]
        return _with_cells(shard, saturated)

    if not subregion_sizes:
        return parts.groupBy("region").applyInArrow(merge_shard, SKETCH_PART_SCHEMA)
    fan_out = region_size // subregion_sizes[0]

    def group_blocks() -> GroupedData:
        with_group_id = parts.withColumn(
            "team", F.floor(F.col("block") / fan_out).cast("int")
        )
        return (
            with_group_id.toDF(*with_group_id.columns)
            .repartition("team", "region")
            .groupBy("team", "region")
        )

    def combine_group(group: pa.Table) -> pa.Table:
        return _split_into_parts(
            group["team"][0].as_py(),
            _to_global_cells(group, region_size).to_numpy(),
            subregion_sizes[0],
        )

    def filter_saturated(group: pa.Table, merged: pa.Table) -> pa.Table:
        offsets = (
            _to_global_cells(merged, subregion_sizes[0]).to_numpy()
            - group["region"][0].as_py() * region_size
        )
        sorted_offsets = np.append(np.sort(offsets), region_size)
        saturated = [
            _compress_cells(
                cells[sorted_offsets[np.searchsorted(sorted_offsets, cells)] == cells]
            )
            for cells in map(_decompress_cells, group["cells"])
        ]
        return _with_cells(group, saturated)

    merged = _merge_parts(
        group_blocks().applyInArrow(combine_group, SKETCH_PART_SCHEMA), *subregion_sizes
    )
    merged = merged.withColumn("parent", F.floor(F.col("region") / fan_out))
    return (
        group_blocks()
        .cogroup(merged.groupBy("block", "parent"))
        .applyInArrow(filter_saturated, SKETCH_PART_SCHEMA)
    )


def _split_into_parts(block_id: int, cells: np.ndarray, region_size: int) -> pa.Table:
    """Split ``cells`` into one ``SKETCH_PART_SCHEMA`` row per region, keeping each at most twice."""
    cells = np.sort(cells)
    cells = np.delete(cells, np.flatnonzero(cells[2:] == cells[:-2]))
    regions, offsets = np.divmod(cells, region_size)
    region_starts = np.flatnonzero(np.diff(regions, prepend=-1))
    packed = [
        _compress_cells(offsets[start:stop])
        for start, stop in pairwise([*region_starts, len(cells)])
    ]
    keys = pa.table(
        {
            "block": np.full(len(region_starts), block_id, np.int32),
            "region": regions[region_starts],
        }
    )
    return _with_cells(keys, packed)


def _to_global_cells(parts: pa.Table, region_size: int) -> pa.ChunkedArray:
    """Convert the region-relative cell offsets in ``parts`` to global sketch indices."""
    regions = zip(parts["region"].to_pylist(), parts["cells"], strict=True)
    return pa.chunked_array(
        [region * region_size + _decompress_cells(cells) for region, cells in regions],
        pa.int64(),
    )


def _with_cells(parts: pa.Table, packed: list[bytes]) -> pa.Table:
    return parts.select(["block", "region"]).append_column(
        "cells", pa.array(packed, pa.binary())
    )


def _compress_cells(cells: np.ndarray) -> bytes:
    """Compress ascending cell indices with delta encoding, byte shuffling and Zstandard.

    Deltas are small, so their high bytes are stored together. The first byte is the delta byte width.
    """
    deltas = np.diff(cells, prepend=0)
    byte_width = np.min_scalar_type(deltas.max(initial=0)).itemsize
    byte_planes = (
        deltas.astype(f"<u{byte_width}").view(np.uint8).reshape(-1, byte_width).T
    )
    return bytes([byte_width]) + zstandard.compress(byte_planes.tobytes(), 1)


def _decompress_cells(packed: pa.BinaryScalar) -> np.ndarray:
    payload = packed.as_py()
    byte_planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), f"<u{payload[0]}").cumsum(
        dtype=np.int64
    )
