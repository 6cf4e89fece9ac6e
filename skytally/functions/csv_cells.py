"""Strict CSV line parsing: a cell must be enclosed in double quotes or contain none.

``from_csv`` silently repairs malformed quoting, which would let a truncated line pass as valid.
Java regexes can express the rule but are several times slower than Arrow's, and all raw text
goes through this module, so lines are split in Arrow batches.
"""

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from skytally.functions.cells import as_column
from skytally.layout import COLUMNS

# Enough for the standard header with every name quoted, a byte-order mark and the line ending.
HEADER_BYTES = sum(len(name) + 3 for name in COLUMNS) + 3

_CELL_PATTERN = r'(?:(?:"[^"]*")+|[^",]*)'
_CSV_LINE_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*\z"
_HEADER_PATTERN = (
    r"\A\uFEFF?" + ",".join(f'(?:"{name}"|{name})' for name in COLUMNS) + r"(?![^\r\n])"
)
_QUOTE, _COMMA = b'",'


def split_cells(line: Column | str, columns: Sequence[str] = COLUMNS) -> Column:
    """Parse a CSV line into a struct of ``n_cells`` and the requested columns, unquoted.

    Empty and missing cells are null. For a blank or malformed line, all fields are null.
    """
    return make_split_cells_udf(columns)(line)


def make_split_cells_udf(columns: Sequence[str]) -> Callable[[Column | str], Column]:
    """Build the Arrow UDF that implements `split_cells` for the given columns."""
    schema = cells_schema(columns)

    @F.arrow_udf(schema)
    def split(lines: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            split_cells_arrow(lines, columns), schema.names
        )

    return split


def cells_schema(columns: Sequence[str]) -> StructType:
    """Return the output schema of `split_cells`."""
    fields = [StructField(name, StringType()) for name in columns]
    return StructType([StructField("n_cells", IntegerType()), *fields])


def split_cells_arrow(lines: pa.Array, columns: Sequence[str]) -> list[pa.Array]:
    """Parse an Arrow batch of lines like `split_cells`, returning one array per field."""
    column_indexes = [COLUMNS.index(name) for name in columns]
    lines = lines.cast(pa.binary())
    is_valid = pc.and_(
        pc.not_equal(lines, b""), pc.match_substring_regex(lines, _CSV_LINE_PATTERN)
    )
    # Valid lines are stored contiguously in one buffer, each with a trailing comma. Their quotes
    # are balanced, so every comma after an even number of quotes is a cell delimiter.
    joined = pc.binary_join_element_wise(pc.if_else(is_valid, lines, None), b"", b",")
    _, offsets, buffer = joined.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(lines) + 1)
    data = np.frombuffer(buffer, np.uint8, offsets[-1])
    cell_ends = np.flatnonzero(
        (data == _COMMA) & ~np.logical_xor.accumulate(data == _QUOTE)
    )
    first_cell = np.searchsorted(cell_ends, offsets)
    n_cells = np.diff(first_cell)

    def extract_column(column_index: int) -> pa.Array:
        rows = np.flatnonzero(n_cells > column_index)
        cell = first_cell[rows] + column_index
        start = cell_ends[cell - 1] + 1 if column_index else offsets[rows]
        is_quoted = data[start] == _QUOTE
        bounds = np.column_stack(
            [start + is_quoted, cell_ends[cell] - is_quoted]
        ).astype(np.int32)
        is_nonempty = bounds[:, 0] < bounds[:, 1]
        if not is_nonempty.any():
            return pa.nulls(len(lines), pa.string())
        # Slicing the buffer at these bounds alternates between target cells and the text between.
        slices = pa.StringArray.from_buffers(
            bounds.size - 1, pa.py_buffer(bounds), buffer
        )
        indexes = np.full(len(lines), -1)
        indexes[rows[is_nonempty]] = 2 * np.flatnonzero(is_nonempty)
        return pc.replace_substring(
            slices.take(pa.array(indexes, mask=indexes < 0)), '""', '"'
        )

    return [
        pa.array(n_cells, pa.int32(), mask=n_cells == 0),
        *map(extract_column, column_indexes),
    ]


def has_standard_header(content: Column | str) -> Column:
    """Check whether a file's header lists exactly the expected `COLUMNS`, in order.

    Only the first `HEADER_BYTES` bytes of the file are needed.
    """
    return F.substring(content, 1, HEADER_BYTES).cast("string").rlike(_HEADER_PATTERN)


def starts_with_header(prefix: bytes) -> bool:
    """Apply the `has_standard_header` check to raw bytes, for use inside a task."""
    return re.match(_HEADER_PATTERN, prefix.decode(errors="replace")) is not None


def split_lines(content: Column | str) -> Column:
    """Split UTF-8 content into non-empty lines, replacing invalid bytes with U+FFFD."""
    text = F.make_valid_utf8(as_column(content).cast("string"))
    return F.regexp_extract_all(text, F.lit(r"[^\r\n]+"), 0)
