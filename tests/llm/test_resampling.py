import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from skytally.llm import cutoffs, queries, resampling, words
from skytally.llm.cutoffs import BracketConfig
from skytally.llm.resampling import SamplingConfig, FeatureConfig
from tests.compare import assert_same_rows
from tests.llm.corpora import create_df, make_edge_case_documents, prose, stored


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def hash_ngrams(text, feature_config):
    tokens = tokenize(text)
    sizes = range(1, feature_config.longest + 1)
    ngrams = [
        tokens[offset : offset + size]
        for size in sizes
        for offset in range(len(tokens) - size + 1)
    ]
    return [
        zlib.crc32(" ".join(ngram).encode()) % feature_config.buckets
        for ngram in ngrams
    ]


def expected_report(docs, target_texts, sampling_config, feature_config):
    doc_features = [hash_ngrams(text, feature_config) for _, text, *_ in docs]
    source_counts = Counter(bucket for features in doc_features for bucket in features)
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text, feature_config)
    )
    source_total = source_counts.total() + feature_config.buckets
    target_total = target_counts.total() + feature_config.buckets
    ratios = {
        key: (target_counts[key] + 1)
        * source_total
        / ((source_counts[key] + 1) * target_total)
        for key in source_counts
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    rows, eligible = [], []
    for (doc_id, text, *_), features in zip(docs, doc_features):
        weight = sum(map(log_ratios.get, features)) // max(len(features), 1)
        digest = hashlib.sha256(
            f"{sampling_config.seed}:{'' if doc_id is None else doc_id}".encode()
        )
        uniform = (int(digest.hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        rows.append([doc_id, len(features), weight, score, None])
        if len(tokenize(text)) >= sampling_config.min_words:
            eligible.append(rows[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is not None, row[0]))
    for rank, row in enumerate(
        eligible[: sampling_config.percent * len(eligible) // 100], 1
    ):
        row[4] = rank
    return rows


def test_features_are_independent_of_batch_boundaries(monkeypatch):
    monkeypatch.setattr(words, "PORTION_BYTES", 5)
    monkeypatch.setattr(words, "GROUP_BYTES", 9)
    texts = [prose(1, 50), "", "One", "É, a-B_c . . . . . . . . . 9", "x y"]
    feature_config = FeatureConfig(3)
    actual = [
        pair
        for _, *arrays in feature_config.of(map(str.encode, texts))
        for pair in zip(*arrays)
    ]
    expected = [
        (n, bucket)
        for n, text in enumerate(texts)
        for bucket in hash_ngrams(text, feature_config)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("percent", [0, 30, 100])
def test_edge_case_rows_match_reference(spark, as_on_a_cluster, percent):
    rows = make_edge_case_documents() + [
        (n, prose(n, n % 40), "s") for n in range(100, 200)
    ]
    target_texts = [prose(2, 120), None, ""]
    sampling_config = SamplingConfig(percent, seed=5)
    target_df = create_df(spark, [(0, text, "t") for text in target_texts])
    report = resampling.build_resample_report(
        create_df(spark, rows), target_df, sampling_config
    )
    assert_same_rows(
        report, expected_report(rows, target_texts, sampling_config, FeatureConfig())
    )


def test_cutoff_within_duplicate_rows_yields_exact_sample_size(spark):
    rows = [(1, prose(1, 30), "s")] * 90 + [
        (n, prose(n, 30), "s") for n in range(2, 12)
    ]
    docs = create_df(spark, rows)
    target_df = create_df(spark, [])
    sampling_config = SamplingConfig(50)
    expected = expected_report(rows, [], sampling_config, FeatureConfig())
    assert_same_rows(
        resampling.build_resample_report(docs, target_df, sampling_config), expected
    )
    sampled_df = resampling.resample(docs, target_df, sampling_config)
    assert sampled_df.dtypes == docs.dtypes
    assert_same_rows(
        sampled_df.select("doc_id"), [row[:1] for row in expected if row[4]]
    )


@pytest.mark.parametrize(
    ("bracketing", "most_sorted"),
    [(BracketConfig(), 60), (BracketConfig(5, 0.0, 500), 20_000)],
)
@pytest.mark.parametrize("place", [1, 6_789, 20_000])
def test_cutoff_is_exact_regardless_of_sketch_accuracy(
    spark, monkeypatch, bracketing, most_sorted, place
):
    def ranked_spy(rows):
        sorted_row_counts.append(rows.count())
        return original_ranked(rows)

    sorted_row_counts = []
    original_ranked = cutoffs.ranked
    rng = random.Random(0)
    monkeypatch.setattr(cutoffs, "ranked", ranked_spy)
    rows = [(rng.randrange(-2500, 2500), n) for n in range(20_000)]
    scores_df = spark.createDataFrame(rows, "score long, id long").cache()
    expected = sorted(rows, key=lambda row: (-row[0], row[1]))[place - 1]
    assert cutoffs.find_cutoff(scores_df, place, len(rows), bracketing) == (
        *expected,
        1,
    )
    assert len(sorted_row_counts) == 1 and sorted_row_counts[0] <= most_sorted
    scores_df.unpersist()


def test_query_matches_reference_on_sample_tables(spark, typical):
    docs = stored(typical, "documents", "doc_id", "text")
    target_texts = [text for (text,) in stored(typical, "benchmark", "text")]
    expected = expected_report(
        docs, target_texts, SamplingConfig(10, 20, 2024), FeatureConfig(1, 10_000)
    )
    assert_same_rows(queries.importance_sample(spark, typical), expected)
