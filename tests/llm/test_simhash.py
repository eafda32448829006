import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpora import (
    make_documents_df,
    split_lowercase_words,
    generate_text,
    read_rows,
)
from tests.support.compare import assert_same_rows, collect_rows
from wardflow.llm.components import connected_components
from wardflow.llm.jobs import near_duplicate_report
from wardflow.llm.simhash import (
    find_near_duplicate_edges,
    build_covering_masks,
    drop_near_duplicates,
)


def reference_simhash(text):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def test_clusters_match_brute_force_reference(spark, corpus):
    doc_fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in read_rows(corpus)
    ]
    fingerprints = {fp for _, fp in doc_fingerprints}
    roots = reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )

    def get_cluster_min_id(fp):
        ids = (
            i
            for i, other_fp in doc_fingerprints
            if i is not None and roots[other_fp] == roots[fp]
        )
        return min(ids, default=None)

    expected = [
        (doc_id, f"{fp:016x}", get_cluster_min_id(fp))
        for doc_id, fp in doc_fingerprints
    ]
    assert_same_rows(collect_rows(near_duplicate_report(spark, corpus)), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius(radius):
    for fixed_mask in (0, build_covering_masks(radius)[-1]):
        masks = build_covering_masks(radius, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        assert all(
            any(not m & sum(bits) for m in masks)
            for bits in combinations(free_bits, radius)
        )


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(62)
    bit_flips = (rng.sample(range(64), rng.randint(2, 4)) for _ in range(500))
    fingerprints = sorted(
        {
            (base_fingerprint ^ sum(1 << bit for bit in bits)) - 2**63
            for bits in bit_flips
        }
    )
    edges = collect_rows(
        find_near_duplicate_edges(
            spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 2, 4
        )
    )
    expected_edges = find_pairs_within_radius(fingerprints, 2)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected_edges)
    assert (
        1
        < len(
            set(reference_connected_components(fingerprints, expected_edges).values())
        )
        < len(fingerprints) - 100
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(1000), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2200)),
        (-1, -1),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = spark.createDataFrame(pa.table(list(map(list, zip(*edges))), ["a", "b"]))
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(collect_rows(connected_components(edges_df)), expected)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text_a = generate_text(1, 4000)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    rows = [
        (5, text_a),
        (None, text_a),
        (3, text_a + " More"),
        (9, text_b),
        (9, text_b),
        (9, text_c),
    ]
    rows += [(8, None), (7, "")]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(
        collect_rows(deduplicated_df),
        [(3, text_a + " More"), (9, text_b), (9, text_c), (7, "")],
    )
