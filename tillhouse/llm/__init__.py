"""Corpus preprocessing for language model training: filtering, deduplication, redaction, scoring and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented
otherwise, they handle edge cases as follows:

- Null text is treated as empty, and invalid UTF-8 as U+FFFD. Text is processed without truncation.
- IDs may be null or duplicated. Rows with the same ID and text are treated as duplicates of one
  document, and all receive the same result.
- Other columns are never read. When passed through, they are overwritten by output columns of the same name.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
