"""UUID validation and canonical form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX = "[0-9a-fA-F]"
_HYPHENATED = f"{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}"
_BARE = f"{_HEX}{{32}}"
# Accepted spellings: bare 32 hex digits, hyphenated 8-4-4-4-12, or either in braces.
UUID_PATTERN = f"^({_HYPHENATED}|{_BARE}|\\{{{_HYPHENATED}\\}}|\\{{{_BARE}\\}})\\z"


def is_uuid(col: Column) -> Column:
    """True for an accepted UUID spelling, false for other text, null for null."""
    return col.rlike(UUID_PATTERN)


def canonical_uuid(col: Column) -> Column:
    """Lower-case hyphenated 8-4-4-4-12 form of an accepted UUID, else null."""
    hex32 = F.lower(F.regexp_replace(col, r"[{}-]", ""))
    hyphenated = F.regexp_replace(hex32, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.when(is_uuid(col), hyphenated)


def uuid_key(col: Column) -> Column:
    """Join key for UUID columns: compared lower-cased on both sides."""
    return F.lower(col)
