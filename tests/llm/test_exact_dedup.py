import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skytally.llm.exact_dedup import (
    _allocate_salts,
    drop_exact_duplicates,
    exact_duplicates,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import create_df, make_edge_case_documents


def expected_dedup_rows(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, digest


def crowd():
    return [
        (100 + n, "hot" if n % 3 == 0 else f"text {n % 140}", "s") for n in range(300)
    ]


def test_handles_edge_case_rows_and_hot_key(spark, as_on_a_cluster):
    rows = make_edge_case_documents() + crowd()
    assert_same_rows(
        exact_duplicates(create_df(spark, rows), salts=3), expected_dedup_rows(rows)
    )


@pytest.mark.parametrize("salts", [1, 5, 1000])
def test_hash_collisions_do_not_merge_distinct_texts(spark, as_on_a_cluster, salts):
    result = exact_duplicates(create_df(spark, crowd()), salts=salts, digest=F.length)
    assert_same_rows(result, expected_dedup_rows(crowd()))


@pytest.mark.parametrize(("salts", "hot_salts"), [(8, 4), (200, 100)])
def test_hot_key_salt_count_scales_with_parallelism(spark, salts, hot_salts):
    duplicated = range(1, 151)
    digests = [
        (digest,)
        for digest in [*[0] * 300, *duplicated, *duplicated, *range(1000, 1300)]
    ]
    salt_counts_df = _allocate_salts(
        spark.createDataFrame(digests, "digest long"), salts
    )
    assert_same_rows(
        salt_counts_df, [(0, hot_salts), *[(digest, 1) for digest in duplicated]]
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = create_df(spark, make_edge_case_documents())
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id,)
        for doc_id, _, _, is_kept, _ in expected_dedup_rows(make_edge_case_documents())
        if is_kept
    ]
    assert_same_rows(deduplicated_df.select("doc_id"), expected)
