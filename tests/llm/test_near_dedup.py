import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash

from featurekit.llm import queries
from featurekit.llm.components import EDGE_SCHEMA, connected_components
from featurekit.llm.hamming import find_close_pairs, cluster_fingerprints
from featurekit.llm.near_dedup import near_duplicate_groups
from featurekit.sources.literals import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    create_documents_df,
    reference_connected_components,
)


def reference_simhash(text):
    lowered = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    close_pairs = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    return reference_connected_components(fingerprints, close_pairs)


def generate_clustered_fingerprints(count, seed=0):
    """Generate fingerprints within a small Hamming distance of one of three cluster centres."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = (rng.sample(range(0, 64, 3), rng.randint(0, 6)) for _ in range(count))
    return [rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips]


def test_sample_matches_brute_force(spark, sample_dir):
    texts = get_texts_by_id(
        queries.load(spark, sample_dir).select("doc_id", "text").collect()
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = brute_force_groups(fingerprints, 2)
    assert len(set(groups.values())) < len(groups)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id in texts
    ]
    assert_rows_equal(queries.near_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["awkward", "empty"])
def test_edge_case_inputs_match_brute_force(spark, cluster_plans, rows):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in get_texts_by_id(rows).items()
    }
    groups = brute_force_groups(fingerprints, 2)
    actual = near_duplicate_groups(create_documents_df(spark, rows)).collect()
    assert_rows_equal(
        [(doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual],
        [(doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in fingerprints],
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_counters_find_exactly_the_pairs_within_radius(radius):
    fingerprints = generate_clustered_fingerprints(300)
    bucket_ends = np.repeat([1, 64, 130, 300], [1, 63, 66, 170])
    actual = find_close_pairs(
        np.array(fingerprints, np.uint64).view(np.int64),
        bucket_ends,
        range(1, 64),
        radius,
    )
    pairs = ((i, j) for i, j in combinations(range(300), 2) if j < bucket_ends[i])
    expected = [
        (i, j)
        for i, j in pairs
        if ((fingerprints[i] ^ fingerprints[j]) >> 1).bit_count() <= radius
    ]
    assert sorted(zip(*actual)) == expected


def test_splitting_oversized_buckets_preserves_clusters(spark, cluster_plans):
    fingerprints = dict(enumerate(generate_clustered_fingerprints(400)))
    signed_fingerprints = (
        np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    )
    nodes_df = create_literal_df(
        spark, enumerate(signed_fingerprints), "node long, fingerprint long"
    )
    group_by_fingerprint = dict(
        cluster_fingerprints(nodes_df, 2, bucket_rows=16).collect()
    )
    groups = {
        node: group_by_fingerprint.get(fingerprint, node)
        for node, fingerprint in enumerate(signed_fingerprints)
    }
    assert groups == brute_force_groups(fingerprints, 2)


def test_contraction_resolves_chains_stars_and_pairs(spark, cluster_plans):
    nodes = random.Random(1).sample(range(-1000, 1000), 400)
    edges = [*zip(nodes[:150], nodes[1:151]), *zip(nodes[300::2], nodes[301::2])]
    edges += [(nodes[200], leaf) for leaf in nodes[201:300]] * 2
    components_df = connected_components(
        create_literal_df(spark, [*edges, (5000, 5000)], EDGE_SCHEMA), task_links=25
    )
    assert_rows_equal(
        components_df,
        reference_connected_components(
            {n for edge in edges for n in edge}, edges
        ).items(),
    )
