import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from ratewake.llm import golay
from ratewake.llm.components import connected_components
from ratewake.llm.simhash import drop_near_duplicates, link_fingerprints
from tests.llm import brute_force
from tests.llm.corpora import generate_text


def groups(edges, **options):
    nodes_by_root = {}
    for node, root in (
        connected_components(edges, **options).select("node", "root").collect()
    ):
        nodes_by_root.setdefault(root, set()).add(node % 2**64)
    return set(map(frozenset, nodes_by_root.values()))


def fingerprints(spark, values):
    signed = np.array(list(values), np.uint64).view(np.int64).tolist()
    return spark.createDataFrame([(value,) for value in signed], "fingerprint long")


def test_golay_decoding_distributes_words_evenly_across_codewords():
    decoded = golay.decode(np.arange(1 << golay.WORD_BITS))
    assert set(np.bincount(decoded)) == {2048}


def test_each_word_has_one_or_six_fuzzy_hashes():
    rows, _ = golay.fuzzy_hashes(np.random.default_rng(0).integers(1 << 23, size=5000))
    assert set(np.bincount(rows)) == {1, 6}


@pytest.mark.parametrize("max_bucket", [1, 64])
def test_links_all_pairs_within_hamming_distance_two(spark, max_bucket):
    rng = random.Random(4)
    bit_masks = [
        sum(1 << bit for bit in bits)
        for n in (1, 2)
        for bits in combinations(range(64), n)
    ]
    pairs = {
        frozenset([base := rng.getrandbits(64), base ^ mask]) for mask in bit_masks
    }
    edges = link_fingerprints(
        fingerprints(spark, set().union(*pairs)), max_bucket=max_bucket
    )
    assert {
        frozenset(node % 2**64 for node in edge) for edge in edges.collect()
    } == pairs


@pytest.mark.parametrize(("distance", "max_bucket"), [(2, 64), (2, 4), (1, 4), (0, 4)])
def test_dense_near_duplicate_clusters_match_brute_force(spark, distance, max_bucket):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(3)]
    bit_flips = [rng.sample(range(0, 64, 3), rng.randint(2, 6)) for _ in range(900)]
    values = {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    expected = brute_force.find_connected_components(
        values, lambda a, b: (a ^ b).bit_count() <= distance
    )
    actual = groups(
        link_fingerprints(fingerprints(spark, values), distance, max_bucket)
    )
    assert actual == {component for component in expected if len(component) > 1}


@pytest.mark.parametrize("links_per_task", [30, 1000])
def test_chain_and_star_graphs_each_form_one_component(spark, links_per_task):
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1001, 1500)),
        (7000, 7000),
    ]
    actual = groups(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=links_per_task
    )
    assert actual == {frozenset(range(300)), frozenset(range(1000, 1500))}


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (5, text_a),
        (2, text_a.replace(" ", "  ")),
        (None, text_a),
        (4, text_b),
        (4, text_b),
        (None, text_c),
    ]
    docs = spark.createDataFrame(
        [*rows, (9, None), (8, " ")], "doc_id long, text string"
    )
    retained_ids = [
        row.doc_id for row in drop_near_duplicates(docs).sort("doc_id").collect()
    ]
    assert retained_ids == [None, 2, 4, 8]


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        link_fingerprints(fingerprints(spark, [1]), max_distance=3)
