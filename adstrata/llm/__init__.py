"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` (bigint) and ``text`` columns. Unless documented otherwise, an operator returns
one row per input row, including duplicates, preserves all other columns, and overwrites any that share a name with
its output columns. Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
Empty input produces an empty result. Intermediate tables are written to ``spark.checkpoint.dir``.

Text is never truncated. Tasks process batches of a few megabytes, and a larger document gets its own batch. That
document needs a multiple of its size in one Python worker's memory: up to about 20x for `quality`, `secret_scan`,
`lsh_forest`, `filter_audit` and `tokens`. Size the executor memory overhead for the longest document.
"""
