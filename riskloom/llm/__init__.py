"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing.

Operators read ``doc_id`` and ``text`` from a DataFrame and ignore all other columns, regardless of
name; filters pass those columns through unchanged. Null text is treated as an empty string, and
empty input produces empty output. Nothing else in the library depends on this package.
"""
