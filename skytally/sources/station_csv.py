"""Parse and validate station CSV text, separating data rows from headers and invalid lines."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.cells import evaluate_once
from skytally.functions.csv_cells import (
    HEADER_BYTES,
    make_split_cells_udf,
    has_standard_header,
    split_cells,
    split_lines,
    starts_with_header,
)
from skytally.functions.times import bad_date_error, parse_time
from skytally.layout import COLUMNS, HOURLY_FIELDS, LOCATION_COLUMNS
from skytally.operators.groups import spread
from skytally.operators.means import aggregate_by_month, finite_mean
from skytally.operators.readings import IDENTITY_COLUMNS, is_header, cast_numeric_fields
from skytally.sources.blobs import Expansion, list_files, with_head
from skytally.sources.text_blocks import parse_blocks, with_identity_columns
from skytally.storage import files
from skytally.storage.scratch import checkpoint_reliably

FILES_PER_TASK = 512


def parse_lines(lines: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Parse each ``line``, adding ``kind``, ``n_cells`` and cells named after the layout columns.

    The kind is blank, malformed, header or data. The whole line is always validated, but only the
    requested columns and the identity columns are extracted.
    """
    kind = (
        F.when(F.expr("line IS NULL OR line = ''"), "blank")
        .when(F.isnull("n_cells"), "malformed")
        .when(is_header(), "header")
        .otherwise("data")
    )
    cells = F.inline(F.array(split_cells("line", with_identity_columns(columns))))
    return lines.select("*", cells).withColumn("kind", kind)


def validate_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the ``line`` column, drop blank lines and apply `validate_cells`."""
    return validate_cells(
        parse_lines(lines, columns).filter("kind != 'blank'").drop("kind"), columns
    )


def validate_cells(
    cells: DataFrame,
    columns: Sequence[str],
    strict: bool = False,
    keep_date_text: bool = False,
) -> DataFrame:
    """Validate parsed lines, returning ``obs_time``, the raw columns and a rejection ``reason``.

    Headers are dropped. ``reason`` is null for a valid row, else ``malformed`` or ``bad_time``.
    Only rejected rows keep their ``line``. In strict mode, an invalid timestamp fails the job.
    """
    passthrough_cols = [
        name for name in cells.columns if name not in ("line", "n_cells", *COLUMNS)
    ]
    identity_aliases = [f"{raw} AS {name}" for raw, name in IDENTITY_COLUMNS.items()]
    bad_time = bad_date_error("date_text") if strict else F.lit("bad_time")
    reason = F.when(F.isnull("n_cells"), "malformed").when(
        F.isnull("obs_time"), bad_time
    )
    return (
        cells.filter(~is_header())
        .selectExpr(*passthrough_cols, *identity_aliases, *columns, "n_cells", "line")
        .withColumn("obs_time", evaluate_once(parse_time("date_text")))
        .withColumn("reason", reason)
        .withColumn("line", F.expr("IF(reason IS NULL, NULL, line)"))
        .drop("n_cells", *([] if keep_date_text else ["date_text"]))
    )


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter("reason IS NULL").drop("reason", "line")


def get_rejected_rows(validated: DataFrame, *lineage_cols: str) -> DataFrame:
    """Return the lineage columns, ``reason`` and ``line`` of rows that failed validation."""
    return validated.filter("reason IS NOT NULL").select(
        *lineage_cols, "reason", "line"
    )


def compute_means_and_rejects(
    validated: DataFrame,
    fields: Sequence[str],
    within: Sequence[str],
    lineage_cols: Sequence[str] = (),
    **aggregates: Column,
) -> tuple[DataFrame, DataFrame]:
    """Return the monthly means of valid rows, and the rejects with their extra ``lineage_cols``.

    Both come from one aggregation, so the text is parsed once and valid rows are never stored.
    Any named aggregates over the fields' numeric values are returned alongside the means.
    """
    reject = F.when(F.isnotnull("reason"), F.struct(*lineage_cols, "reason", "line"))
    keys = [*within, *LOCATION_COLUMNS]
    groups = checkpoint_reliably(
        aggregate_by_month(
            cast_numeric_fields(validated, fields).withColumn("reject", reject),
            [*keys, "reject"],
            F.count("*").alias("n_rows"),
            *[finite_mean(field).alias(field) for field in fields],
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
    )
    rejects = groups.filter("reject IS NOT NULL").selectExpr(
        "*", "explode(sequence(1, n_rows))"
    )
    return groups.filter("reject IS NULL").drop("reject"), rejects.select(
        *within, "reject.*"
    )


def list_available_years(root: str) -> list[int]:
    """List the years that have a folder such as ``<root>/2023``."""
    return sorted(
        int(name) for name in files.names(root) if name.removeprefix("-").isdecimal()
    )


def list_station_files(
    spark: SparkSession, root: str, years: Iterable[int]
) -> DataFrame:
    """List the years' CSV files as ``year``, ``file`` (relative to root), ``path`` and ``size``."""
    listing = list_files(spark, [f"{root}/{year}" for year in years], ".csv")
    with_file = listing.selectExpr(
        "substring_index(path, '/', -2) AS file", "path", "size"
    )
    return with_file.selectExpr("int(substring_index(file, '/', 1)) AS year", "*")


def read_station_files(
    spark: SparkSession, root: str, years: Iterable[int], columns: Sequence[str]
) -> DataFrame:
    """Read the years' files that have the standard header as ``year``, ``file`` and parsed lines.

    Spark's text reader lists and splits the files. Each year is a separate union branch, so a
    downstream year filter prunes the other years' files. Hourly cells are extracted by a separate
    UDF, so selecting only hourly columns avoids extracting a hundred others.
    """
    root, required_cols = files.qualified(root), with_identity_columns(columns)
    common_cols = [
        name for name in required_cols if name in (*IDENTITY_COLUMNS, *HOURLY_FIELDS)
    ]
    rare_cols = [name for name in required_cols if name not in common_cols]

    @F.arrow_udf("boolean")
    def has_header(names: pa.Array) -> pa.Array:
        encoded = names.dictionary_encode()
        flags = [
            _has_standard_header(f"{root}/{name}")
            for name in encoded.dictionary.to_pylist()
        ]
        return pa.array(flags, pa.bool_()).take(encoded.indices)

    # Nondeterministic UDFs are not inlined into filters on their results, so they run once per line.
    udf_cols = {
        "usable": has_header.asNondeterministic()("file"),
        "common": make_split_cells_udf(common_cols).asNondeterministic()("line"),
        "rare": make_split_cells_udf(rare_cols).asNondeterministic()("line"),
    }
    cells = [f"common.{name}" for name in ("n_cells", *common_cols)] + [
        f"rare.{name}" for name in rare_cols
    ]

    def read_year(year: int, folders: list[str]) -> DataFrame:
        lines = spark.read.schema("line string").text(folders, pathGlobFilter="*.csv")
        file_expr = f"concat('{year}/', url_decode(replace(_metadata.file_name, '+', '%2B'))) AS file"
        lines = lines.filter("line != ''").selectExpr(
            file_expr, "make_valid_utf8(line) AS line"
        )
        parsed = lines.withColumns(udf_cols).filter("usable")
        return parsed.selectExpr(f"int({year}) AS year", "file", *cells, "line")

    year_dfs = [
        read_year(year, [f"{root}/{year}"])
        for year in years
        if files.exists(f"{root}/{year}")
    ]
    return reduce(DataFrame.union, year_dfs or [read_year(0, [])])


def _has_standard_header(path: str) -> bool:
    with files.open_file(path) as source:
        return starts_with_header(source.read(HEADER_BYTES))


def parse_file_contents(contents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the lines of the files stored in ``content``, passing other columns through."""
    blocks = contents.withColumnRenamed("content", "block")
    return parse_blocks(blocks, Expansion(iter, blocks.schema), columns)


def scan_observations(
    spark: SparkSession,
    root: str,
    years: Iterable[int] | None = None,
    columns: Sequence[str] = COLUMNS,
) -> DataFrame:
    """Read data rows from the year folders' valid files as ``file_year``, ``file`` and raw cells.

    Filtering the result on ``file_year`` prunes the other years' files. At most the requested
    columns and the identity columns are extracted. Malformed input is skipped here, whereas the
    jobs quarantine it.
    """
    cells = read_station_files(
        spark, root, list_available_years(root) if years is None else years, columns
    )
    data_rows = cells.filter(F.isnotnull("n_cells") & ~is_header())
    output_cols = sorted(with_identity_columns(columns), key=COLUMNS.index)
    return data_rows.selectExpr("year AS file_year", "file", *output_cols)


def get_folder_rejects(validated: DataFrame, listing: DataFrame) -> DataFrame:
    """Return all rejects for the listed files: invalid lines and whole files with a bad header."""
    heads = with_head(spread(listing, "path", per_task=FILES_PER_TASK), HEADER_BYTES)
    rejected_files = heads.filter(~has_standard_header("head"))
    rejected_files = rejected_files.selectExpr("year", "file", "'bad_header' AS reason")
    return get_rejected_rows(validated, "year", "file").unionByName(
        rejected_files, allowMissingColumns=True
    )


def audit_files(responses: DataFrame) -> DataFrame:
    """Return a ``verdict`` per downloaded file and, if it is ok, line counts by category."""
    verdict = (
        F.when(F.expr("status IS DISTINCT FROM 200 OR content IS NULL"), "failed")
        .when(~F.col("url").endswith(".csv"), "not_csv")
        .when(F.length("content") == 0, "empty")
        .when(~has_standard_header("content"), "bad_header")
        .otherwise("ok")
    )
    is_ok = F.col("verdict") == "ok"
    lines = (
        responses.withColumn("verdict", verdict)
        .select(
            "url", "verdict", F.posexplode_outer(F.when(is_ok, split_lines("content")))
        )
        .selectExpr("url", "verdict", "IF(pos > 0, col, NULL) AS line")
    )
    is_data = F.col("kind") == "data"
    conditions = {
        "n_malformed": F.col("kind") == "malformed",
        "n_headers": F.col("kind") == "header",
        "n_bad_time": is_data & ~F.col("timed"),
        "n_timed": is_data & F.col("timed"),
        "n_ragged": is_data & (F.col("n_cells") != len(COLUMNS)),
    }
    return (
        parse_lines(lines, [])
        .withColumn("timed", parse_time("DATE").isNotNull())
        .groupBy("url", "verdict")
        .agg(
            *[
                F.when(is_ok, F.count_if(cond)).alias(name)
                for name, cond in conditions.items()
            ]
        )
    )
