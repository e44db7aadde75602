"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer `doc_id` and a `text`, and share these rules:

- Null text is treated as an empty string. A null id is a valid id and sorts last.
- Ids need not be unique. Rows with the same id and text are duplicates of one document.
- Reports have a fixed schema and ignore extra columns. Filters preserve all input columns,
  regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
