"""Prepare text corpora for language-model training: archive, extract, filter, mix and pack.

All operators follow these conventions:

- They read only the specified columns, under internal aliases, to avoid name collisions with other
  columns. Reports omit the other columns; filters pass them through unchanged.
- Null text is treated as an empty string, and text is never truncated.
- Ids are integers and may be null or duplicated: every input row is a separate document.
- Empty input produces empty output.
- Intermediate results are stored under ``spark.checkpoint.dir``, so they survive executor loss.
"""
