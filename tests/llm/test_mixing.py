import re
from collections import Counter
from itertools import accumulate

import pytest

from skytally.llm import mixing, queries
from tests.by_hand import group_by
from tests.llm.corpora import create_df, make_edge_case_documents

WEIGHT_CYCLE = mixing.cyclic_weights([5, 2, 1])


def make_corpus(**doc_counts):
    """Build the given number of ten-word documents per source; ``none`` is the null source."""
    sources = [
        None if name == "none" else name
        for name, n in doc_counts.items()
        for _ in range(n)
    ]
    return [(n, "word " * 10, name) for n, name in enumerate(sources)]


def test_excess_is_redistributed_until_no_target_exceeds_cap(spark, as_on_a_cluster):
    rows = make_corpus(B=10, a=60, b=800, none=130)
    report = mixing.build_mix_report(create_df(spark, rows), WEIGHT_CYCLE).collect()
    targets = {rows[row.doc_id][2]: row.target for row in report}
    # Sources reach their caps in the order B, null, a; the remaining budget goes to b.
    assert targets == pytest.approx({"B": 300, "a": 1800, "b": 4000, None: 3900})
    sampled_words = Counter()
    for row in report:
        sampled_words[rows[row.doc_id][2]] += row.taken
        assert row.taken <= 3 * row.size
    assert sampled_words == pytest.approx(targets, abs=5)


def test_oversized_buckets_are_refined_and_smaller_budgets_yield_subsets(spark):
    rows = make_corpus(a=30_000, b=500)
    weight_fn = mixing.named_weights({"a": 97, "b": 3})
    report = mixing.build_mix_report(
        create_df(spark, rows), weight_fn, budgets=[0.1, 0.37, 1.5]
    ).toPandas()
    copies = report.pivot(index="doc_id", columns="budget", values="copies")
    assert (copies[0.1] <= copies[0.37]).all() and (copies[0.37] <= copies[1.5]).all()
    sampled_words = report.groupby("target")["taken"].sum()
    assert (
        len(sampled_words) == 6
        and (abs(sampled_words - sampled_words.index) <= 5).all()
    )


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark):
    docs = create_df(spark, make_edge_case_documents())
    report = mixing.build_mix_report(docs, WEIGHT_CYCLE).collect()
    word_counts = [
        len((text or "").encode().split()) for _, text, _ in make_edge_case_documents()
    ]
    assert sorted(row.size for row in report) == sorted(word_counts)
    mixed_df = mixing.mix(docs.repartition(3), WEIGHT_CYCLE)
    assert mixed_df.dtypes == docs.dtypes
    expected = Counter(row.doc_id for row in report for _ in range(row.copies))
    assert (
        Counter(row.doc_id for row in mixed_df.select("doc_id").collect()) == expected
    )


def test_sources_with_duplicate_rows_meet_targets(spark, as_on_a_cluster):
    rows = [(1, "word " * 10, "a")] * 1000 + [(2, "word " * 10, None)] * 1000
    report = mixing.build_mix_report(
        create_df(spark, rows), WEIGHT_CYCLE, budgets=[0.3, 1.0]
    ).toPandas()
    sampled_words = report.groupby("target")["taken"].sum()
    assert (
        len(report) == 4000
        and len(sampled_words) == 4
        and (abs(sampled_words - sampled_words.index) <= 5).all()
    )


def test_sampling_is_deterministic_for_rows_differing_only_in_extra_columns(spark):
    rows = [(1, "two words", "a", n) for n in range(200)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, pos long"
    )
    first, second = (
        sorted(
            mixing.mix(
                docs.repartition(num_partitions), WEIGHT_CYCLE, budget=0.25
            ).collect()
        )
        for num_partitions in (2, 5)
    )
    assert first == second and len(set(first)) == 50


def test_empty_or_unweighted_sources_contribute_no_words(spark):
    docs = create_df(
        spark, [(0, "", "empty"), (1, "some words", "unwanted"), (2, "one", None)]
    )
    report = mixing.build_mix_report(
        docs, mixing.named_weights({"empty": 1, None: 1})
    ).collect()
    assert {row.doc_id: (row.target, row.taken) for row in report} == {
        0: (0, 0),
        1: (0, 0),
        2: (3, 3),
    }


def test_query_matches_selection_sorted_by_sample_key(spark, typical):
    sample_key = f"shiftrightunsigned(xxhash64(0, doc_id, binary(text)), {64 - mixing.SAMPLE_KEY_BITS})"
    docs = queries.read_corpus(spark, typical).selectExpr(
        sample_key, "doc_id", "source", "text"
    )
    docs_by_source = group_by(sorted(docs.collect()), lambda doc: doc.source)
    word_counts = {
        source: [len(re.findall(r"[^\x20\x09-\x0D]+", doc.text)) for doc in source_docs]
        for source, source_docs in docs_by_source.items()
    }
    weights = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(docs_by_source))
    }
    total_words = sum(map(sum, word_counts.values()))
    low = 0.0
    high = 1e12
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            name: min(weights[name] * scale, 3 * sum(word_counts[name]))
            for name in docs_by_source
        }
        low, high = (
            (scale, high) if sum(targets.values()) < total_words else (low, scale)
        )

    report = {row.doc_id: row for row in queries.source_mix(spark, typical).collect()}
    for source, source_docs in docs_by_source.items():
        rows, target = [report[doc.doc_id] for doc in source_docs], targets[source]
        assert [row["size"] for row in rows] == word_counts[source]
        assert rows[0].target == pytest.approx(target)
        copies = [row.copies for row in rows]
        assert copies == sorted(copies, reverse=True) and copies[0] - copies[-1] <= 1
        min_error = min(
            abs(running_total - target)
            for running_total in accumulate(word_counts[source] * 3, initial=0)
        )
        assert abs(sum(row.taken for row in rows) - target) == pytest.approx(
            min_error, abs=1e-6
        )
