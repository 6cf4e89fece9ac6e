"""Parse a file server's HTML directory listings into manifests of station files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.cells import evaluate_once, trim_whitespace

_ATTRIBUTES = r"""(?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+>"""
_COMMENT = r"(?s)<!--.*?-->"
_FIRST_TABLE = rf"(?is)<table\b{_ATTRIBUTES}(.*?)(?:</table\b|\z)"
# End tags are optional in HTML, so a row or cell also ends where the next one starts.
_ROW = rf"(?is)<tr\b{_ATTRIBUTES}(.*?)(?=</?tr\b|\z)"
_CELL = rf"(?is)<td\b{_ATTRIBUTES}(.*?)(?=</?t[dh]\b|\z)"


def is_successful_page() -> Column:
    """Return whether a page was fetched successfully. Never null."""
    return F.expr("status <=> 200 AND html IS NOT NULL")


def get_latest_pages(pages: DataFrame, count: int = 1) -> DataFrame:
    """Return each folder's latest ``count`` successful pages, ranked by ``age`` (1 is newest)."""
    newest_first = Window.partitionBy("url").orderBy(
        F.desc("fetched_at"), F.desc("page_id")
    )
    ranked = pages.filter(is_successful_page()).withColumn(
        "age", F.row_number().over(newest_first)
    )
    return ranked.filter(F.col("age") <= count)


def page_fetch_index(folder_col: str = "url") -> Column:
    """Return the zero-based index of a row's page within its folder, in fetch order."""
    return (
        F.dense_rank().over(
            Window.partitionBy(folder_col).orderBy("fetched_at", "page_id")
        )
        - 1
    )


def parse_page_entries(
    pages: DataFrame, suffix: str = ".csv", trim: tuple[int, int] = (2, 2)
) -> DataFrame:
    """Parse each successful page's first table into one row per name ending in ``suffix``.

    Replaces ``html`` with ``pos`` (the table row index), ``name``, ``stamp`` (the raw modification
    time), ``file_url`` and ``in_trim``. ``in_trim`` is false for the numbers of leading and
    trailing rows given by ``trim``, for servers that always put navigation there.
    """
    table = F.regexp_extract(F.regexp_replace("html", _COMMENT, ""), _FIRST_TABLE, 1)

    def extract_cell_text(index: int) -> Column:
        return trim_whitespace(
            F.regexp_replace(F.get("cells", index), f"<{_ATTRIBUTES}", "")
        )

    return (
        pages.filter(is_successful_page())
        .withColumn(
            "table_rows", evaluate_once(F.regexp_extract_all(table, F.lit(_ROW), 1))
        )
        .withColumn("n_table_rows", F.size("table_rows"))
        .select("*", F.posexplode("table_rows").alias("pos", "table_row"))
        .withColumn(
            "cells", evaluate_once(F.regexp_extract_all("table_row", F.lit(_CELL), 1))
        )
        .withColumn("name", extract_cell_text(0))
        .filter(F.col("name").endswith(suffix))
        .select(
            *[name for name in pages.columns if name != "html"],
            "pos",
            "name",
            F.coalesce(extract_cell_text(1), F.lit("")).alias("stamp"),
            F.concat("url", "name").alias("file_url"),
            F.col("pos")
            .between(trim[0], F.col("n_table_rows") - trim[1] - 1)
            .alias("in_trim"),
        )
    )


def listed_files(pages: DataFrame) -> DataFrame:
    """Apply `extract_station_files` to each folder's latest successful page."""
    return extract_station_files(get_latest_pages(pages))


def extract_station_files(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each successful page's station files, deduplicated by keeping the max ``stamp``."""
    return (
        parse_page_entries(pages)
        .groupBy(
            F.col("url").alias("folder_url"),
            "page_id",
            "year",
            "name",
            "file_url",
            *passthrough_cols,
        )
        .agg(F.max("stamp").alias("stamp"))
    )


def listing_changes(pages: DataFrame) -> DataFrame:
    """Return the files added, removed or modified between each folder's two latest pages."""
    change = (
        F.when(F.isnull("old_stamp"), "added")
        .when(F.isnull("new_stamp"), "removed")
        .otherwise("modified")
    )
    return (
        parse_page_entries(get_latest_pages(pages, 2))
        .groupBy(F.col("url").alias("folder_url"), "name")
        .agg(
            F.expr("max(IF(age = 2, stamp, NULL)) AS old_stamp"),
            F.expr("max(IF(age = 1, stamp, NULL)) AS new_stamp"),
        )
        .filter("old_stamp IS DISTINCT FROM new_stamp")
        .select("folder_url", "name", change.alias("change"), "old_stamp", "new_stamp")
    )
