"""Parse URLs and derive storage file names from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without user info or port, or an empty string if there is none."""
    return F.lower(
        F.regexp_extract(url, r"\A[^/?#]*//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)
    )


def extract_directory(url: Column | str) -> Column:
    """Return the URL up to and including the last slash."""
    return F.regexp_extract(url, r"(?s)\A.*/", 0)


def extract_filename(url: Column | str) -> Column:
    """Return the part of the URL after the last slash."""
    return F.substring_index(url, "/", -1)


def stored_name(url: Column | str) -> Column:
    """Return a deterministic, sanitized file name for any URL, with no path separators.

    A hash prefix prevents collisions, and the end of the URL keeps the name readable and preserves
    the extension. URLs are untrusted input, so they are never used directly as paths.
    """
    suffix = F.right(F.regexp_replace(url, r"[^A-Za-z0-9.-]", "_"), F.lit(40))
    return F.concat_ws("-", F.substring(F.sha2(url, 256), 1, 32), suffix)
