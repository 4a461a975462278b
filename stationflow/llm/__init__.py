"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Every operator treats null
text as an empty string, drops rows with a null id, ignores extra columns, and returns an empty
result for empty input. Each operator documents how it handles duplicate rows.
"""
