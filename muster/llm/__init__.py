"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Null text is treated as empty, and long texts are never truncated.
- Operators that add columns preserve every row, including duplicates and rows with a null id.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Empty input produces empty output.

Nothing else in the library imports this package.
"""
