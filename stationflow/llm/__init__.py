"""Operators that turn a table of documents into training data for language models.

They take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions unless documented otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Texts are never truncated.
- ``doc_id`` may be null or duplicated. Every input row gets its own result, and null ids sort last.
- Empty input produces an empty result with the same output schema.
- Extra columns may have any name. They are ignored, or passed through unchanged by operators that return documents.

Nothing else in the library depends on this package.
"""
