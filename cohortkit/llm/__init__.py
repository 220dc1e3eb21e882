"""Text corpus preparation for language model training: filtering, deduplication, mixing and sharding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and share these conventions:

- Null text is treated as an empty string, and text of any length is processed without truncation.
- An empty input produces an empty result with the usual schema.
- Extra columns never affect the result. If an operator passes them through, a result column replaces any input
  column with the same name.

Each operator documents how it handles null ids, duplicate rows and ties.
"""
