"""Text preprocessing for language-model training: filtering, deduplication, redaction and packing.

The operators take DataFrames with ``doc_id`` and ``text`` and handle edge cases consistently:

- Null text is treated as an empty string. Text is never truncated on read.
- A null ``doc_id`` is preserved in results and compares greater than any other id.
- Rows with a duplicate ``doc_id`` are evaluated independently, and each produces its own result.
  The ``text_hash`` column distinguishes these results.
- Other columns are never read, so they may be null and may have any name.
- Empty input produces an empty result with the usual schema.
"""
