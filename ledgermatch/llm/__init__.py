"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

A *document* is a row with ``doc_id`` and ``text``; a *page* is a row with ``page_id``, ``url`` and ``html``.
Unless documented otherwise, operators handle edge cases as follows:

- Null text is treated as an empty string, and long texts are never truncated.
- Every input row produces an output row. Duplicate rows get identical results, and null ids stay null.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect results, regardless of their names. Reports omit them, and filters preserve them.
"""
