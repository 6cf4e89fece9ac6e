"""Export files stored in tables, byte for byte, to the landing folders read by file-based jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.addresses import stored_name
from skytally.functions.csv_cells import has_standard_header
from skytally.sources.blobs import run_for_side_effects, save_files
from skytally.sources.servers import is_fetched
from skytally.storage import files
from skytally.storage.scratch import checkpoint_reliably


def landed_file_path() -> Column:
    """Return the path, relative to the root, where `land_station_files` writes a row's file."""
    return F.concat_ws("/", "year", stored_name("url"))


def land_station_files(responses_df: DataFrame, root: str) -> None:
    """Save each fetched file to its year folder."""
    path = F.concat_ws("/", F.lit(files.qualified(root)), landed_file_path()).alias(
        "path"
    )
    run_for_side_effects(
        save_files(responses_df.filter(is_fetched()).select(path, "content"))
    )


def land_unusable_files(responses_df: DataFrame, folder: str) -> None:
    """Save fetched CSV files that lack the standard header to a single quarantine folder."""
    is_csv = is_fetched() & F.col("url").endswith(".csv")
    path = F.concat_ws("/", F.lit(files.qualified(folder)), stored_name("url")).alias(
        "path"
    )
    unusable_df = responses_df.filter(is_csv & ~has_standard_header("content"))
    run_for_side_effects(save_files(unusable_df.select(path, "content")))


def land_archives(
    archives_df: DataFrame, folder: str, name: Column | None = None
) -> DataFrame:
    """Save each archive and return the rows with ``path`` in place of ``content``.

    The file name defaults to ``<archive_id>.zip``. Null content is written as an empty file.
    """
    files.make_folder(folder)
    name = F.format_string("%d.zip", "archive_id") if name is None else name
    file_cols = {
        "path": F.concat_ws("/", F.lit(files.qualified(folder)), name),
        "content": F.coalesce("content", F.lit(b"")),
    }
    return checkpoint_reliably(
        save_files(archives_df.withColumns(file_cols)).drop("saved")
    )


def landed_archive_id(name_col: str) -> Column:
    """Extract the ``archive_id`` from a file name generated by `land_archives`."""
    return F.substring_index(name_col, ".", 1).cast("long").alias("archive_id")
