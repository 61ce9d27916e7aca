"""Text corpus preparation for language model training: filter, deduplicate, mix and encode.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. Each
docstring describes how nulls, ties and duplicate rows are handled. Empty input returns an empty
result. Operators that add columns overwrite existing columns of the same name; the others read
only the columns they document.

Nothing else in the library depends on this package.
"""
