"""SQL expressions for word tokenisation."""

from __future__ import annotations

WORD_PATTERN = r"r'[\p{L}\p{N}\p{M}]+'"


def normalised_words_sql(text_sql: str) -> str:
    """Return SQL that extracts upper-cased alphanumeric tokens. Upper-casing also normalises ß to SS."""
    return f"regexp_extract_all(upper({text_sql}), {WORD_PATTERN}, 0)"
