"""Text corpus preprocessing for language model training.

The operators accept any DataFrame with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they all follow these rules:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Text is never truncated, regardless of length.
- Rows with a null ``doc_id`` are dropped, since results could not reference them.
- Duplicate rows produce identical results.
- Other columns are ignored, regardless of name. Filters and redactions pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
