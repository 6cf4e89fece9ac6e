"""Small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id key row node group size digest count copies ticket first place pos salt score length "
    "_salt class piece kept target a.b"
).split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa qué ri sö tu".split()


def prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Build rows covering nulls in every column, empty and long texts, duplicate rows and IDs."""
    long_text = prose(0, 120_000)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "a"),
        (None, prose(1, 90), "b"),
        (None, None, None),
        *[(4, prose(2, 120), "b")] * 3,
        (4, prose(3, 100), None),
        (5, long_text, "c"),
        (6, long_text + " Tail", "c"),
        (7, "One", "é"),
        (8, "ONE", "Z"),
        (9, "no break \U0001f600 \x00 \x01 é ́x <|endoftext|> it's", "a"),
        (-10, "x" * 3000, "b"),
    ]


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    return spark.createDataFrame(rows, schema).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def stored(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def min_component_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component, given edges between row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    non_null_ids = [
        [ids[row] for row in component if ids[row] is not None]
        for component in components
    ]
    return [min(member_ids, default=None) for member_ids in non_null_ids]
