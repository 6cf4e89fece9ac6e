import hashlib
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm import bwt, passages, queries
from skytally.llm.passages import remove_repeated_passages, without_repeated_passages
from tests.compare import assert_same_rows, count_jobs
from tests.llm.corpora import create_df, make_edge_case_documents, prose, stored


def expected_passages(rows, length):
    """Yield each row's ID, size, repeated spans and retained bytes by counting every window."""

    def hash_windows(text):
        return (
            hash(text[offset : offset + length])
            for offset in range(len(text) - length + 1)
        )

    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(window for text in texts for window in hash_windows(text))
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for offset, window in enumerate(hash_windows(text)):
            if window_counts[window] > 1:
                removal_mask[offset : offset + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield row[0], len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def expected_repeated_words(rows, length):
    """Yield the number of words in each row that are covered by a repeated n-gram."""

    def hash_ngrams(words):
        return (
            hash(tuple(words[offset : offset + length]))
            for offset in range(len(words) - length + 1)
        )

    tokenized_texts = [(row[1] or "").encode().split() for row in rows]
    ngram_counts = Counter(
        ngram for words in tokenized_texts for ngram in hash_ngrams(words)
    )
    for words in tokenized_texts:
        starts = [
            offset
            for offset, ngram in enumerate(hash_ngrams(words))
            if ngram_counts[ngram] > 1
        ]
        yield len({offset + step for offset in starts for step in range(length)})


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=60), st.integers(1, 20))
def test_interval_expansion_computes_bounded_lcp(values, limit):
    symbols = np.array(values, np.uint8)
    suffix_array = bwt.sort_suffixes(symbols, limit)
    prefixes = [
        bytes(values * (limit + 1))[offset : offset + limit] for offset in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    expected = [0] + [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert (
        bwt.compute_bounded_lcp(symbols[suffix_array - 1], limit).tolist() == expected
    )


def chunk_texts(texts, length, anchor_choices):
    keys = [b"%d" % n for n in range(len(texts))]
    batch = pa.record_batch({"key": keys, "text": texts, "copies": [1] * len(texts)})
    for chunk_batch in passages._split_texts([batch], length, anchor_choices):
        for key, _, *fields in zip(*chunk_batch.to_pydict().values()):
            yield texts[int(key)], *fields


def assert_chunks_preserve_matches(texts, length, anchor_choices):
    chunks = list(chunk_texts(texts, length, anchor_choices))
    assert chunks == [
        chunk for text in texts for chunk in chunk_texts([text], length, anchor_choices)
    ]
    windows = [
        (text[offset : offset + length], anchor)
        for text, start, size, anchor, *_ in chunks
        for offset in range(start, start + size - length + 1)
    ]
    expected = [
        text[offset : offset + length]
        for text in texts
        for offset in range(len(text) - length + 1)
    ]
    assert [window for window, _ in windows] == expected
    assert len(set(windows)) == len(set(expected))
    anchor_counts = Counter()
    for *_, anchor, count, _ in chunks:
        anchor_counts[anchor] += count
    assert all(
        anchor_counts[anchor] > 1
        for (_, anchor), count in Counter(windows).items()
        if count > 1
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=60), min_size=1),
    st.integers(1, 20),
    st.integers(1, 20),
)
def test_batched_chunking_matches_per_text_chunking(texts, length, anchor_choices):
    assert_chunks_preserve_matches(
        [text.encode() for text in texts], length, min(anchor_choices, length)
    )


def test_chunks_cover_texts_spanning_multiple_batches(monkeypatch):
    monkeypatch.setattr(passages, "PIECES_AT_ONCE", 100)
    texts = [prose(1, 30), prose(2, 15_000), "", "abc" * 20_000, prose(2, 400)]
    assert_chunks_preserve_matches([text.encode() for text in texts], 40, 30)


def test_edge_case_rows_match_reference(spark):
    result = remove_repeated_passages(create_df(spark, make_edge_case_documents()))
    assert_same_rows(
        result.collect(), expected_passages(make_edge_case_documents(), 400)
    )


def test_filter_preserves_other_columns(spark):
    docs = create_df(
        spark, [(1, "<shared>", "a"), (2, "[shared]", None), (None, None, "b")]
    )
    cleaned_df = without_repeated_passages(docs, min_length=6)
    assert cleaned_df.dtypes == docs.dtypes
    expected = [(1, "<>", "a"), (2, "[]", None), (None, "", "b")]
    assert_same_rows(cleaned_df.select("doc_id", "text", "source"), expected)


def test_min_length_is_exact_and_matches_stop_at_document_boundaries(spark):
    shared = prose(7, 200).encode("ascii", "ignore").decode()
    texts = [
        f"<{shared[:400]}>",
        f"[{shared[:400]}]",
        f"<{shared[401:800]}>",
        f"[{shared[401:800]}]",
    ]
    texts += [shared[:200], shared[200:400], "y" * 400, "z" * 401]
    result = remove_repeated_passages(
        create_df(spark, [(n, text, "s") for n, text in enumerate(texts)])
    )
    removed = {
        row.doc_id: [tuple(span) for span in row.spans]
        for row in result.collect()
        if row.spans
    }
    assert removed == {0: [(1, 401)], 1: [(1, 401)], 7: [(0, 401)]}


@pytest.mark.parametrize(("length", "block_bytes"), [(40, 300), (1, 50)])
def test_oversized_anchor_groups_are_rechunked(spark, length, block_bytes):
    shared = prose(9, 12)
    rows = [
        (n, f"{prose(n, 9)} {shared[n % 7 :]} {prose(-n, 9)}\0", "s")
        for n in range(150)
    ]
    rows += [(200, "ab" * 900, "s"), (201, "\0" * 70, "s"), (202, "€", "s")]
    result = remove_repeated_passages(
        create_df(spark, rows), length, block_bytes=block_bytes
    )
    assert_same_rows(result.collect(), expected_passages(rows, length))


def test_removes_both_frequent_and_rare_repeated_passages(spark):
    rows = [
        (n, f"<{'a notice that stands on nearly every page':.40}>", "s")
        for n in range(600)
    ]
    rows += [(600 + n, prose(n % 25, 20), "s") for n in range(30)]
    assert_same_rows(
        remove_repeated_passages(create_df(spark, rows), 40).collect(),
        expected_passages(rows, 40),
    )


def test_word_matches_below_byte_threshold_are_reported_but_not_removed(spark):
    words = [f"w{n}" for n in range(51)]
    short_passage = " ".join(f"v{n}" for n in range(50))
    texts = [
        f"a {' '.join(words)} b",
        " \n".join(["", *words, ""]),
        f"c {short_passage} d",
        f"e {short_passage} f",
    ]
    rows = [
        (9000 + n, text, "s") for n, text in enumerate(texts)
    ] + make_edge_case_documents()
    expected = list(expected_repeated_words(rows, 51))
    assert expected[:4] == [51, 51, 0, 0]
    result = remove_repeated_passages(create_df(spark, rows), report_words=51)
    assert_same_rows(
        result.select(
            "doc_id", "n_bytes", "spans", "kept", "n_repeated_words"
        ).collect(),
        [
            (*row, n_words)
            for row, n_words in zip(expected_passages(rows, 400), expected)
        ],
    )


def test_reporting_words_adds_no_spark_jobs(spark, as_on_a_cluster):
    docs = create_df(
        spark, [(n, f"{prose(n, 3)} {prose(-1, 30)}", "s") for n in range(300)]
    )
    baseline_jobs = count_jobs(
        spark, lambda: remove_repeated_passages(docs, 40).collect()
    )
    jobs_with_report = count_jobs(
        spark, lambda: remove_repeated_passages(docs, 40, report_words=8).collect()
    )
    assert 0 < jobs_with_report <= baseline_jobs


def test_handles_hot_and_oversized_anchor_groups_for_bytes_and_words(
    spark, as_on_a_cluster
):
    rows = [(n, "la " * 30, "s") for n in range(400)] + [(0, "la " * 30, "s")]
    rows += [
        (400 + n, f"{prose(n, 6)} {'la ' * (n % 30)}{prose(-n, 6)}", "s")
        for n in range(120)
    ]
    rows += [(600, "a b c d e f g h", "s"), (601, "a b c d e f g\th", "s")]
    result = remove_repeated_passages(
        create_df(spark, rows), 40, block_bytes=300, report_words=8
    )
    counts = expected_repeated_words(rows, 8)
    assert_same_rows(
        result.select(
            "doc_id", "n_bytes", "spans", "kept", "n_repeated_words"
        ).collect(),
        [(*row, n_words) for row, n_words in zip(expected_passages(rows, 40), counts)],
    )


def test_text_equal_to_word_hash_is_not_a_duplicate(spark):
    word_hashes = {f"{n}": passages._hash_words(b"%d" % n) for n in range(1000)}
    word, word_hash = next(
        (word, word_hash.decode())
        for word, word_hash in word_hashes.items()
        if word_hash.isalpha()
    )
    docs = create_df(spark, [(1, word, "s"), (2, word_hash, "s")])
    result = remove_repeated_passages(docs, passages.WORD_HASH_BYTES, report_words=1)
    assert [(row.spans, row.n_repeated_words) for row in result.collect()] == [
        ([], 0)
    ] * 2


def test_query_matches_reference_on_sample_tables(spark, typical):
    rows = stored(typical, "documents", "doc_id", "text")
    results = zip(expected_passages(rows, 400), expected_repeated_words(rows, 51))
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        + (n_words, retained.decode(errors="replace"))
        for (doc_id, size, spans, retained), n_words in results
    ]
    assert_same_rows(queries.repeated_passages(spark, typical), expected)
