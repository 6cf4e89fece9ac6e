import math
from collections import Counter
from itertools import combinations

import numpy as np

from skytally.llm import embeddings, queries
from tests.compare import assert_same_rows
from tests.llm.corpora import create_df, min_component_ids, stored

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def expected_near_duplicates(rows, min_cosine=0.93):
    def normalize(vector):
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            return np.array(vector) / math.hypot(*vector)
        return None

    unit_vectors = {
        n: normalize(row[1]) for n, row in enumerate(rows) if row[2] is not None
    }
    edges = [
        (a, b)
        for a, b in combinations(
            [n for n in unit_vectors if unit_vectors[n] is not None], 2
        )
        if (rows[a][2], len(unit_vectors[a])) == (rows[b][2], len(unit_vectors[b]))
        and unit_vectors[a] @ unit_vectors[b] >= min_cosine
    ]
    ids = [row[0] for row in rows]
    degrees = Counter(node for edge in edges for node in edge)
    cluster_ids = min_component_ids(ids, edges)
    return [
        (ids[n], degrees[n], cluster_ids[n], ids[n] == cluster_ids[n])
        for n in range(len(rows))
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, 0),
        (2, [], 0),
        (3, [0.0, 0.0], 0),
        (4, [0.0, 0.0], 0),
        (5, [1.0, None], 0),
    ]
    rows += [(6, [math.nan, 1.0], 0), (7, [math.inf, 1.0], 0), (8, [1.0, 1.0], None)]
    rows += [
        (9, [1.0, 1.0], None),
        (10, [1.0, 1.0], 0),
        (10, [1.0, 1.0], 0),
        (None, [2.0, 2.1], 0),
    ]
    rows += [
        (11, [1e300, 1e300], 0),
        (12, [1e-300, 1e-300], 0),
        (13, [1.0, 1.0, 0.0], 0),
    ]
    rows += [(14, [1.0, 1.0], 1), (None, None, None), (14, [-1.0, 1.0], 1)]
    assert_same_rows(
        embeddings.find_near_duplicates(create_df(spark, rows, VECTORS_SCHEMA)),
        expected_near_duplicates(rows),
    )


def test_finds_chains_dense_clusters_and_duplicates_across_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(500, 5)) * [3, 2, 1, 1, 1])
    vectors += list(rng.normal(size=(150, 5)) * 0.1 + 1) + [np.arange(5.0)] * 60
    rows = [(n, vector.tolist(), int(n % 7 == 0)) for n, vector in enumerate(vectors)]
    df = create_df(spark, rows, VECTORS_SCHEMA)
    assert_same_rows(
        embeddings.find_near_duplicates(df, grid_axes=3, block_rows=7),
        expected_near_duplicates(rows),
    )
    assert_same_rows(
        embeddings.find_near_duplicates(df, 0.98), expected_near_duplicates(rows, 0.98)
    )


def test_uses_double_precision_near_threshold(spark):
    rng, rows = np.random.default_rng(1), []
    for pair in range(60):
        base, orthogonal = np.linalg.qr(rng.normal(size=(300, 2))).Q.T
        cosine = 0.93 + (-1) ** pair * 1e-12
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        rows += [(2 * pair, base.tolist(), 0), (2 * pair + 1, rotated.tolist(), 0)]
    matched_df = embeddings.find_near_duplicates(
        create_df(spark, rows, VECTORS_SCHEMA)
    ).filter("n_links > 0")
    assert_same_rows(
        matched_df.select("vec_id"), [(n,) for n in range(120) if n % 4 < 2]
    )


def test_candidate_pairs_exclude_distant_blocks(spark):
    rows = [(0, n // 2, [n / 10]) for n in range(200)]
    sorted_df = spark.createDataFrame(
        rows, "group int, block long, place array<double>"
    )
    pairs_df = embeddings._find_candidate_block_pairs(
        sorted_df, axes=1, epsilon=0.15
    ).select("a", "b")
    assert_same_rows(
        pairs_df, [(a, b) for a in range(100) for b in (a, a + 1) if b < 100]
    )


def test_blocks_per_tile_are_bounded_for_large_label(spark):
    all_pairs = [(0, a, b) for b in range(50) for a in range(b + 1)]
    pairs_df = spark.createDataFrame(all_pairs, "group int, a long, b long")
    assignments = embeddings._assign_blocks_to_tiles(pairs_df).collect()
    assert (
        max(Counter(bytes(row.tile) for row in assignments).values())
        == 2 * embeddings.FAN_OUT
    )
    assert len(assignments) < len(all_pairs) / 3
    assert_same_rows(
        [
            (0, row.block, paired_block)
            for row in assignments
            for paired_block in row.mates
        ],
        all_pairs,
    )


def test_query_matches_reference_on_sample_tables(spark, typical):
    rows = stored(typical, "embeddings", "vec_id", "embedding", "label")
    assert_same_rows(
        queries.embedding_near_duplicates(spark, typical),
        expected_near_duplicates(rows),
    )
