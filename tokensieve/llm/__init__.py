"""Text preprocessing for language model training: filter, deduplicate, redact, mix, tokenize and search.

Operators take a DataFrame of documents with a ``text`` column, plus ``doc_id`` or ``source`` where documented. They all
handle the following edge cases the same way, and each documents any additional behavior:

- Null text is treated as an empty string, and long text is never truncated.
- Duplicate rows and rows with a null ``doc_id`` are processed like any other row.
- An empty input produces an empty result with the usual schema.
- Other columns pass through regardless of name, except that an output column overwrites one with the same name.
"""
