import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skytally.llm import byte_bpe, queries, token_files
from skytally.llm.plane_format import (
    CorruptFileError,
    PlaneReader,
    PlaneConfig,
    PlaneWriter,
)
from skytally.llm.tokens import ID_TYPE, resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpora import create_df, make_edge_case_documents, prose, stored

FRAGMENTS = [
    *(text.encode() for text in " \n\t\x1c\x85\xa0 　aZ7.,'é÷×ßяΩ\x01語\U0001f600"),
    *(b" ", b" ", b"'s", b"the", b"<|endoftext|>", b"\xc3", b"\xa9", b"\xe2\x80"),
]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return resolve_tokenizer_path(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return byte_bpe.TextEncoder(Path(vocabulary).read_bytes())


def packed(token_ids) -> bytes:
    return np.array(token_ids, ID_TYPE).tobytes()


def make_token_file(documents, plane_config) -> bytes:
    writer = PlaneWriter(sink := io.BytesIO(), plane_config)
    for doc_id, token_ids in enumerate(documents):
        writer.add(doc_id or None, packed(token_ids))
    writer.finish()
    return sink.getvalue()


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map(b"".join), max_size=4
    )
)
def test_chunked_encoding_matches_whole_text_encoding(encoder, ids_of, texts):
    expected = [packed(ids_of(text.decode(errors="replace"))) for text in texts]
    assert list(encoder.encode(texts)) == expected


def test_token_ids_are_independent_of_batch_boundaries(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(byte_bpe, "GROUP_BYTES", 11)
    monkeypatch.setattr(byte_bpe, "MEMO_BYTES", 500)
    texts = [prose(1, 300), "", "x" * 100 + "  \n y", prose(2, 5)]
    assert list(encoder.encode(map(str.encode, texts))) == [
        packed(ids_of(text)) for text in texts
    ]


def test_other_tokenizers_fall_back_to_whole_text_encoding():
    path = resolve_tokenizer_path(queries.VOCABULARY)
    text = "Two  Words, it's"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    encoder = byte_bpe.TextEncoder(Path(path).read_bytes())
    assert list(encoder.encode([text.encode()])) == [packed(expected)]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255, 256, 50_256, 2**32 - 1]), max_size=30)
    ),
    st.builds(PlaneConfig, st.integers(1, 20), st.sampled_from([1, 8])),
    st.integers(0, 50),
    st.integers(0, 50),
)
def test_any_token_range_round_trips(documents, plane_config, start, length):
    reader = PlaneReader(io.BytesIO(make_token_file(documents, plane_config)))
    stream = sum(documents, [])
    assert reader.read(start, start + length).tolist() == stream[start : start + length]
    assert reader.read(0, len(stream)).tolist() == stream
    assert reader.documents.tolist() == [
        (n, n > 0, len(token_ids)) for n, token_ids in enumerate(documents)
    ]


def test_splits_token_ids_into_byte_or_bit_planes():
    assert PlaneConfig().split(np.array([0x0102, 0x0304], ID_TYPE)) == [
        b"\2\4",
        b"\1\3",
    ]
    assert PlaneConfig(plane_bits=1).split(np.array([1, 2, 3], ID_TYPE)) == [
        b"\xa0",
        b"\x60",
    ]


def test_corruption_is_detected_and_other_blocks_remain_readable():
    content = bytearray(make_token_file([range(1000)], PlaneConfig(100)))
    # Simulate corruption by flipping a bit in the first block.
    content[30] ^= 1
    reader = PlaneReader(io.BytesIO(content))
    assert reader.read(100, 1000).tolist() == list(range(100, 1000))
    with pytest.raises(CorruptFileError):
        reader.read(99, 100)
    with pytest.raises(CorruptFileError):
        PlaneReader(io.BytesIO(content[:-1]))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, as_on_a_cluster, tmp_path, vocabulary, ids_of, plane_bits
):
    rows = make_edge_case_documents() + [
        (n, prose(n, 30), "s") for n in range(300, 100, -1)
    ]
    output_dir = str(tmp_path)
    plane_config = PlaneConfig(512, plane_bits)
    manifest = token_files.write_token_files(
        create_df(spark, rows), output_dir, vocabulary, 2, plane_config, 900
    )
    actual = sorted(
        token_files.read_documents(spark, output_dir).collect(),
        key=lambda row: row.start,
    )
    expected = [(doc_id, packed([*ids_of(text), 2])) for doc_id, text, _ in rows]
    assert_same_rows([(row.doc_id, bytes(row.ids)) for row in actual], expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0]),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert manifest.count() == len(list(tmp_path.glob("*.planes"))) > 8

    stream = b"".join(row.ids for row in actual)
    start = actual[-40].start + 3
    chunks = sorted(
        token_files.read_token_range(
            spark, output_dir, start, start + 2000, 64
        ).collect()
    )
    assert b"".join(row.ids for row in chunks) == stream[4 * start : 4 * (start + 2000)]
    assert all(
        row.start // 64 == (row.start + len(row.ids) // 4 - 1) // 64 for row in chunks
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(create_df(spark, rows), output_dir, vocabulary, 2)


def test_duplicate_rows_are_distributed_across_write_tasks(spark, tmp_path, vocabulary):
    docs = spark.range(4000, numPartitions=8).selectExpr(
        "7 AS doc_id", "'same' AS text"
    )
    manifest = token_files.write_token_files(docs, str(tmp_path), vocabulary, 2)
    counts = [row.n_documents for row in manifest.collect()]
    assert sum(counts) == 4000 and max(counts) <= 1500


def test_query_matches_reference_on_sample_tables(spark, typical, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(stored(typical, "documents", "doc_id", "text")):
        token_ids = [*ids_of(text), 2]
        expected.append((doc_id, start, len(token_ids), zlib.crc32(packed(token_ids))))
        start += len(token_ids)
    assert_same_rows(queries.stored_token_ids(spark, typical), expected)
