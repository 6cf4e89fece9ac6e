"""Read rows from ZIP archives in a single pass that decompresses, verifies and parses each entry.

An archive is valid only if all its entries are, which is not known until the last one is read.
Each task buffers one slice of text, so a typical archive emits rows only after passing validation.
A larger archive emits rows as they are read, possibly from several tasks, along with each task's
validation findings. Both are stored, and rows are then filtered by their archive's final status.

Input DataFrames must have a ``path`` column and key columns that uniquely identify each archive.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from zipfile import ZipInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.csv_cells import HEADER_BYTES, starts_with_header
from skytally.operators.groups import materialize_with_size, spread
from skytally.sources.archives import (
    ARCHIVES_PER_TASK,
    CorruptArchiveError,
    catalog_rejects,
    entry_slices,
    line_blocks,
    scan_archive_file,
)
from skytally.sources.blobs import (
    Expansion,
    expand_rows,
    expansion,
    is_unchanged,
    with_size,
)
from skytally.sources.station_csv import (
    compute_means_and_rejects,
    get_rejected_rows,
    validate_cells,
)
from skytally.sources.text_blocks import parse_blocks
from skytally.storage.scratch import (
    checkpoint_reliably,
    staged,
    materialize_with_metrics,
)

# Larger archives are sliced using their central directory. Smaller ones don't justify the extra read.
UNSLICED_BYTES = 4 << 20


class ArchiveContents(NamedTuple):
    """The result of reading a set of archives.

    ``catalog`` has the keys, ``readable``, ``member`` and ``usable``: one row per archive (with a
    null member) and one per member of a readable archive. ``rejects`` has the keys, ``member``,
    ``reason`` and ``line`` of all rejected archives, members and lines. ``all_small`` is true if
    every archive was read by a single task, so a single task can also process all of its rows.
    """

    rows: DataFrame
    catalog: DataFrame
    rejects: DataFrame
    all_small: bool


@contextmanager
def staged_rows(
    archives: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    keep_date_text: bool = False,
    skip_changed: bool = False,
) -> Iterator[ArchiveContents]:
    """Yield the `validate_cells` output for usable members, `staged` until the context exits.

    ``skip_changed`` skips files that have been replaced since they were listed.
    """
    cells_df, all_small = _parse_archives(archives, columns, keys, skip_changed)
    with staged(
        validate_cells(cells_df, columns, keep_date_text=keep_date_text)
    ) as staged_df:
        catalog, drop_invalidated = _build_catalog_and_filter(staged_df, keys)
        data_df = drop_invalidated(staged_df.filter("finding IS NULL").drop("finding"))
        yield ArchiveContents(
            data_df, catalog, archive_rejects(catalog, data_df, *keys), all_small
        )


def archive_means(
    archives: DataFrame,
    fields: Sequence[str],
    keys: Sequence[str],
    skip_changed: bool = False,
    by_member: bool = False,
    **aggregates: Column,
) -> ArchiveContents:
    """Like `staged_rows`, but return each archive's monthly means without staging its lines.

    ``by_member`` also groups by ``member``. Named aggregates are computed alongside the means.
    """
    cells_df, all_small = _parse_archives(archives, fields, keys, skip_changed)
    validated_df = validate_cells(cells_df, fields)
    group_keys, lineage_cols = (
        ([*keys, "member"], []) if by_member else (keys, ["member"])
    )
    means_df, diagnostics_df = compute_means_and_rejects(
        validated_df, fields, group_keys, [*lineage_cols, "finding"], **aggregates
    )
    catalog, drop_invalidated = _build_catalog_and_filter(diagnostics_df, keys)
    rejected_df = archive_rejects(
        catalog, drop_invalidated(diagnostics_df.filter("finding IS NULL")), *keys
    )
    return ArchiveContents(drop_invalidated(means_df), catalog, rejected_df, all_small)


def archive_rejects(
    catalog: DataFrame, validated_df: DataFrame, *keys: str
) -> DataFrame:
    """Return all rejected archives, members and individual lines."""
    rejected_lines_df = get_rejected_rows(validated_df, *keys, "member")
    return rejected_lines_df.unionByName(
        catalog_rejects(catalog, *keys), allowMissingColumns=True
    )


def _parse_archives(
    archives: DataFrame, columns: Sequence[str], keys: Sequence[str], skip_changed: bool
) -> tuple[DataFrame, bool]:
    """Return parsed lines mixed with ``finding``-only rows, and whether all archives were small."""
    sized_df = archives if "size" in archives.columns else with_size(archives)
    stamp = F.struct("size", "modified_at") if skip_changed else F.lit(None).cast("int")
    listing_df = sized_df.select(*keys, "path", "size", stamp.alias("stamp"))
    is_small = F.col("size") <= UNSLICED_BYTES
    input_cols = ["path", "stamp", "first", "stop"]

    def plan_decompression(
        slices_df: DataFrame, per_task: int
    ) -> tuple[DataFrame, Expansion]:
        slices_df = spread(
            slices_df.select(*keys, *input_cols), "path", "first", per_task=per_task
        )
        added_ddl = "member string, finding string, block binary"
        return slices_df, expansion(
            slices_df, _read_slice, input_cols, added_ddl, drop=input_cols
        )

    small_df = listing_df.filter(is_small).withColumns(
        {"first": F.lit(0), "stop": F.lit(None).cast("int")}
    )
    cells_df = parse_blocks(*plan_decompression(small_df, ARCHIVES_PER_TASK), columns)
    if listing_df.filter(~is_small).isEmpty():
        return cells_df, True
    large_df = spread(listing_df.filter(~is_small), "path", per_task=ARCHIVES_PER_TASK)
    slices_df = checkpoint_reliably(
        expand_rows(
            large_df, _plan_slices, input_cols[:2], "first int, stop int, vast boolean"
        )
    )
    cells_df = cells_df.union(
        parse_blocks(*plan_decompression(slices_df.filter("NOT vast"), 1), columns)
    )
    # Shuffle text only for members larger than one slice, so that they are parsed in parallel.
    oversized_df, decompress = plan_decompression(slices_df.filter("vast"), 1)
    blocks_df = spread(oversized_df.mapInArrow(*decompress))
    return (
        cells_df.union(
            parse_blocks(blocks_df, Expansion(iter, decompress.schema), columns)
        ),
        False,
    )


def _plan_slices(path: str, stamp: dict | None) -> list[tuple]:
    return [] if stamp and not is_unchanged(path, **stamp) else entry_slices(path)


def _read_slice(
    path: str, stamp: dict | None, first: int, stop: int | None
) -> Iterator[tuple]:
    """Yield (member, finding, block). ``voided`` and ``changed`` invalidate the whole archive."""
    is_whole_archive = stop is None
    if stamp and not is_unchanged(path, **stamp):
        yield None, "changed", None
        return
    try:
        yield from scan_archive_file(path, _member_blocks, first, stop)
    except CorruptArchiveError as error:
        yield None, (
            "unreadable" if is_whole_archive and not error.is_late else "voided"
        ), None
    else:
        if first == 0:
            yield None, "readable", None


def _member_blocks(entry: ZipInfo, copies: int, data: BinaryIO) -> Iterator[tuple]:
    head = data.read(HEADER_BYTES)
    has_header = starts_with_header(head)
    yield entry.filename, "usable" if has_header else "bad_header", None
    for block in line_blocks(head, data) if has_header else ():
        yield entry.filename, None, block


def _build_catalog_and_filter(
    materialized_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the catalog and a row filter, which anti-joins only if an archive was invalidated."""
    invalidates_archive = F.col("finding").isin("voided", "changed")
    findings_df, metrics = materialize_with_metrics(
        materialized_df.filter("finding IS NOT NULL").select(
            *keys, "member", "finding"
        ),
        revoked=F.count_if(invalidates_archive),
    )
    catalog_exprs = [
        *keys,
        "finding NOT IN ('unreadable', 'voided') AS readable",
        "member",
        "IF(member IS NULL, NULL, finding = 'usable') AS usable",
    ]
    if not metrics["revoked"]:
        return findings_df.selectExpr(*catalog_exprs), lambda df: df

    # 'changed' takes precedence: a replaced file is a new delivery, whatever other tasks reported.
    final_status = F.expr(
        "IF(any(finding = 'changed'), 'changed', 'voided') AS finding"
    )
    invalidated = materialize_with_size(
        findings_df.filter(invalidates_archive)
        .groupBy(*keys, "member")
        .agg(final_status)
    )

    def drop_invalidated(df: DataFrame) -> DataFrame:
        return df.join(invalidated.as_lookup().select(*keys), list(keys), "left_anti")

    unreadable_df = invalidated.rows.filter("finding = 'voided'")
    return (
        drop_invalidated(findings_df)
        .unionByName(unreadable_df)
        .selectExpr(*catalog_exprs),
        drop_invalidated,
    )
