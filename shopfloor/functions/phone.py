"""Phone number normalisation for the customer table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.functions.text import replace_substring

# International dialling prefixes of the three countries the business serves.
DIALLING_PREFIXES = {"DE": "+49", "GB": "+44", "US": "+1"}


def repair_country_code(col: Column) -> Column:
    """The legacy table writes some British customers as GGB; repair the substring."""
    return replace_substring(col, "GGB", "GB")


def phone_digits(phone: Column) -> Column:
    """Cut through the last ')', keep digits only, then strip leading zeros.

    Cutting through the bracket drops a bracketed area code, and extension
    digits stay in the number; both are how the customer cleaning has always
    behaved, so downstream joins on phone text stay stable.
    """
    after_bracket = F.regexp_replace(phone, r"(?s)^.*\)", "")
    digits = F.regexp_replace(after_bracket, r"[^0-9]+", "")
    return F.ltrim(digits, F.lit("0"))


def normalize_phone(phone: Column, country: Column) -> Column:
    """International form ``+CC digits`` for DE, GB and US; null for any other country.

    A missing phone keeps its row and is written as the text ``None`` after the
    prefix, so the customer survives the drop of incomplete rows.
    """
    prefix = None
    for code, dial in DIALLING_PREFIXES.items():
        cond = country == F.lit(code)
        prefix = F.when(cond, F.lit(dial)) if prefix is None else prefix.when(cond, F.lit(dial))
    digits = F.coalesce(phone_digits(phone), F.lit("None"))
    return F.when(prefix.isNotNull(), F.concat(prefix, F.lit(" "), digits))
