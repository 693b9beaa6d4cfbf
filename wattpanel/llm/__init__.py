"""Operators that prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Every operator ignores or passes through other
columns regardless of name, handles texts of any length without truncation, and returns an empty result for empty input.

Cross-document operators require unique ids, which ``corpus.deduplicate_by_id`` ensures: it drops rows with a null id
and keeps the row with the lexicographically greatest text for each id. Per-document operators return one row per input
row, even if its id is null or duplicated.

Nothing else in the library depends on this package.
"""
