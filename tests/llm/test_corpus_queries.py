"""Test the corpus queries against their reference SQL and on empty tables."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skytally.llm import queries
from tests.compare import assert_same_rows

QUERIES = [
    queries.warc_round_trip,
    queries.embedding_near_duplicates,
    queries.repeated_passages,
    queries.packed_sequences,
    queries.source_mix,
    queries.simhash_near_duplicates,
    queries.exact_duplicates,
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.main_texts,
    queries.stored_token_ids,
    queries.importance_sample,
]


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        (queries.warc_round_trip, "pages", queries.WARC_ROUND_TRIP_SQL),
        (queries.exact_duplicates, "documents", queries.EXACT_DUPLICATES_SQL),
    ],
    ids=["warc_round_trip", "exact_duplicates"],
)
def test_query_matches_reference_sql(spark, typical, tmp_path, query, table, sql):
    rows = pq.read_table(f"{typical}/{table}.parquet")
    duplicates = rows.take([0, 0, 1]).set_column(
        0, rows.field(0), pa.array([-1, 10**9, 10**9 + 1])
    )
    pq.write_table(pa.concat_tables([rows, duplicates]), tmp_path / f"{table}.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        result = query(spark, str(tmp_path))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, no_corpus, query):
    assert query(spark, no_corpus).collect() == []
