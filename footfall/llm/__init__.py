"""Operators that turn raw text into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator states otherwise:

* words are delimited by ASCII whitespace, and null text has no words;
* text is never truncated, and empty input produces an empty result;
* documents are ordered by ``doc_id``, nulls last. Rows that share an id, including exact duplicates,
  are treated as separate documents and ordered by ``text``;
* other columns may have any name and contain nulls. Operators that pass them through overwrite any whose
  name collides with an output column.
"""
