import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from skytally.llm import queries
from skytally.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    near_duplicates,
    find_spanning_edges,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    create_df,
    min_component_ids,
    make_edge_case_documents,
    prose,
    stored,
)


def expected_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[offset : offset + 3] for offset in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_similar_pairs(fingerprints, max_distance=3):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def expected_clusters(rows):
    ids = [row[0] for row in rows]
    fingerprints = [expected_fingerprint(row[1]) for row in rows]
    return list(
        zip(ids, fingerprints, min_component_ids(ids, find_similar_pairs(fingerprints)))
    )


def make_near_duplicates():
    return [
        (100 + n, f"{prose(n % 4, 900)} {prose(50 + n, 3)}", "s") for n in range(40)
    ]


def test_clusters_edge_case_rows_and_near_duplicates(spark, as_on_a_cluster):
    rows = make_edge_case_documents() + make_near_duplicates()
    result = near_duplicates(create_df(spark, rows)).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, cluster_id)
            for doc_id, fingerprint, cluster_id in result
        ],
        expected_clusters(rows),
    )


def test_query_matches_reference_on_sample_tables(spark, typical):
    expected = expected_clusters(stored(typical, "documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in expected
    ]
    assert_same_rows(queries.simhash_near_duplicates(spark, typical), expected)


@pytest.mark.parametrize(
    "settings",
    [
        SimHash(block_rows=8),
        SimHash(segment_bits=8, grid_bands=1),
        SimHash(max_distance=5),
        SimHash().scaled_to(10**11),
    ],
)
def test_range_join_preserves_connected_components(spark, settings):
    rng, fingerprints = random.Random(1), {0, 2**64 - 1}
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(12):
            fingerprints.add(
                fingerprint := fingerprint
                ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))
            )
    fingerprints = sorted(fingerprints | {rng.getrandbits(14) for _ in range(100)})
    nodes_df = spark.createDataFrame(
        [((fp + 2**63) % 2**64 - 2**63,) for fp in fingerprints], "node long"
    )
    edge_rows = find_spanning_edges(nodes_df, settings).collect()
    edges = [
        (fingerprints.index(a % 2**64), fingerprints.index(b % 2**64))
        for a, b in edge_rows
    ]
    expected = find_similar_pairs(fingerprints, settings.max_distance)
    assert min_component_ids(fingerprints, edges) == min_component_ids(
        fingerprints, expected
    )


def test_grid_bands_increase_only_for_very_large_corpora():
    sizes = [0, 10**6, 10**9, 10**10, 10**11]
    assert [SimHash().scaled_to(size).grid_bands for size in sizes] == [3, 3, 3, 4, 5]


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [(1, "same words here", "a")] * 2 + [
        (None, "SAME words\nhere", "a"),
        (None, "b", None),
    ]
    docs = create_df(spark, rows + [(3, None, "a"), (2, " ", "b")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "source"), [(1, "a"), (None, None), (2, "b")]
    )
