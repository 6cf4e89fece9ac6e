"""Parse blocks of station CSV text in the same Arrow stage that reads or decompresses them."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from skytally.functions.csv_cells import cells_schema, split_cells_arrow
from skytally.operators.readings import IDENTITY_COLUMNS
from skytally.sources.blobs import Expansion

# Matches DATE values that are valid in any year. Others, such as unpadded ones, are validated later.
_VALID_TIMESTAMP_PATTERN = (
    r"\A[1-9]\d{3}-((0[1-9]|1[0-2])-(0[1-9]|1\d|2[0-8])|(0[13-9]|1[0-2])-(29|30))"
    r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
)


def with_identity_columns(columns: Sequence[str]) -> list[str]:
    """Return the identity columns followed by the given columns, without duplicates."""
    return list(dict.fromkeys([*IDENTITY_COLUMNS, *columns]))


def parse_blocks(df: DataFrame, blocks: Expansion, columns: Sequence[str]) -> DataFrame:
    """Expand rows into ``block`` values and parse each non-blank line into ``n_cells`` and cells.

    A block holds complete lines. ``line`` is set only for rows that may need to be quarantined, so
    most of the text never reaches the JVM. A null block yields one row without cells.
    """
    required_cols = with_identity_columns(columns)
    passthrough_fields = [field for field in blocks.schema if field.name != "block"]
    schema = StructType([*passthrough_fields, *cells_schema(required_cols)]).add(
        "line", "string"
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks.run(batches):
            texts = [_normalize_block(block.as_py() or b"") for block in batch["block"]]
            block_lines = pc.split_pattern(pa.array(texts, pa.binary()), b"\n")
            parent_indices = pc.list_parent_indices(block_lines)
            is_null_block = batch["block"].is_null().take(parent_indices)
            keep_mask = pc.or_(pc.not_equal(block_lines.flatten(), b""), is_null_block)
            if not keep_mask.true_count:
                continue
            lines = block_lines.flatten().filter(keep_mask).view(pa.string())
            parent_indices = parent_indices.filter(keep_mask)
            n_cells, *cells = split_cells_arrow(lines, required_cols)
            has_valid_time = pc.match_substring_regex(
                cells[required_cols.index("DATE")], _VALID_TIMESTAMP_PATTERN
            )
            suspect_lines = pc.if_else(has_valid_time.fill_null(False), None, lines)
            passthrough_arrays = [
                batch[field.name].take(parent_indices) for field in passthrough_fields
            ]
            yield pa.record_batch(
                [*passthrough_arrays, n_cells, *cells, suspect_lines], schema.names
            )

    return df.mapInArrow(parse, schema)


def _normalize_block(block: bytes) -> bytes:
    """Replace invalid UTF-8 bytes with U+FFFD and every CR with LF."""
    valid_utf8 = block if block.isascii() else block.decode(errors="replace").encode()
    return valid_utf8.replace(b"\r", b"\n")
