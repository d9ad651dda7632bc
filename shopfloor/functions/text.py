"""Text expressions used by the cleaning jobs. All are native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that the raw extracts use for a missing field.
MISSING_TOKENS = ("NULL",)


def replace_substring(col: Column, old: str, new: str) -> Column:
    """Replace every occurrence of ``old`` inside the text (not only whole values)."""
    return F.replace(col, F.lit(old), F.lit(new))


def first_digit_run(col: Column) -> Column:
    """The first maximal run of ASCII digits, kept as text; null when there is none."""
    return F.regexp_substr(col, F.lit("[0-9]+"))


def strip_char(col: Column, char: str) -> Column:
    """Remove a character from both ends of the text."""
    return F.btrim(col, F.lit(char))


def null_if_missing(col: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Null for an empty text or one of the missing-value tokens; other text unchanged."""
    return F.when((col == "") | col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)
