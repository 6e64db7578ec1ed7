import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from ratewake.llm.count_min import CountMinSketch
from ratewake.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df


@pytest.mark.parametrize(("max_parts", "levels"), [(5, 1), (3, 2), (2, 3)])
def test_merged_sketch_flags_all_duplicates_with_few_false_positives(
    spark, max_parts, levels
):
    blocks = np.random.default_rng(6).integers(200_000, size=(3, 5000), dtype=np.uint64)
    sketch = CountMinSketch(width=150_000, shard_cells=1 << 16, max_parts=max_parts)
    assert len(sketch.region_sizes) == levels
    parts = pa.concat_tables(
        sketch.sketch(block, hashes) for block, hashes in enumerate(blocks)
    )
    merged = sketch.merge(spark.createDataFrame(parts)).toArrow()
    counts = Counter(blocks.ravel())
    for block, hashes in enumerate(blocks):
        flagged = set(
            sketch.may_repeat(hashes, merged.filter(pc.field("block") == block))
        )
        duplicates = {index for index, value in enumerate(hashes) if counts[value] > 1}
        assert duplicates <= flagged and len(flagged - duplicates) < 0.02 * len(hashes)


def test_rows_per_block_stay_bounded_for_sketch_sized_for_100_terabytes():
    sketch = CountMinSketch(width=150 * 10**12)
    hashes = np.arange(50_000, dtype=np.uint64)
    parts = sketch.sketch(0, hashes[::2])
    assert len(parts) <= sketch.max_parts and len(sketch.region_sizes) == 2
    assert sketch.may_repeat(hashes, parts).tolist() == hashes[::2].tolist()


def test_multilevel_merge_gives_same_result_with_one_file_scan(
    spark, small_dir, capsys
):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    deduplicated = remove_repeated_passages(
        docs, block_bytes=20_000, shard_cells=1 << 16, max_parts=4
    )
    assert sorted(deduplicated.collect()) == sorted(
        remove_repeated_passages(docs).collect()
    )
    deduplicated.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("FileScan") == 1


@pytest.mark.parametrize(
    ("counters", "block_bytes"), [(1.5, 500), (1e-9, 500), (0.2, 10**6)]
)
def test_result_is_independent_of_sketch_saturation_and_block_size(
    spark, counters, block_bytes
):
    rng = random.Random(7)
    texts = [
        " ".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(0, 40)))
        for _ in range(150)
    ]
    docs = create_documents_df(spark, texts + texts[:1] * 75)
    rows = (
        remove_repeated_passages(docs, 6, counters, block_bytes)
        .sort("doc_id")
        .collect()
    )
    expected = [
        retained_words
        for _, _, retained_words in brute_force.remove_duplicate_spans(
            docs.collect(), 6
        )
    ]
    assert [row.text.split() for row in rows] == expected


def test_removes_later_duplicates_and_preserves_remaining_whitespace(spark):
    expected_by_input = {
        " a b c\ta b c ": " a b c\ta b c ",
        "x\n\ny a  b\nc z\n": "x\n\ny z\n",
        "a b C a b": "a b C a b",
        "b c z": "",
    }
    rows = (
        remove_repeated_passages(
            create_documents_df(spark, expected_by_input), window=3
        )
        .sort("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == list(expected_by_input.values())


def test_all_three_passes_reuse_one_text_shuffle(spark, small_dir, capsys):
    deduplicated = remove_repeated_passages(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    deduplicated.toArrow()
    deduplicated.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)
