"""Operators that turn a document collection into training data for language models.

Unless documented otherwise, operators read ``doc_id`` and ``text``. They all handle edge cases the same way:

- Null text is treated as an empty string.
- Rows with a null id cannot be identified in results, so they are excluded from both processing and output.
- Rows with the same id are treated as duplicates of one document, and each gets a result.
- Other columns are ignored. Operators that pass them through overwrite any that share a name with an output column.
- Empty input produces empty output.
"""
