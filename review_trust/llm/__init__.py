"""Operators that prepare a text corpus for training language models.

They take documents with the columns `doc_id` and `text`, or pages with `page_id`, `url` and
`html`. Operators that add columns overwrite input columns of the same name and preserve all
others. Nothing outside this package depends on it.
"""
