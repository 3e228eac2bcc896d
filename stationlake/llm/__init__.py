"""Operators that prepare a text corpus for training language models.

Operators read the `doc_id` and `text` columns of a documents table. Unless documented otherwise,
they follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null `doc_id` are dropped, since results cannot be attributed to them.
- Other columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
