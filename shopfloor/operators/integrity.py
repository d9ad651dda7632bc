"""Integrity checks of the star schema, as data jobs that return their violations.

Parquet tables cannot hold constraints, so the schema's declared types and
keys are checked by jobs. Each check returns its violations as a DataFrame
(never raises), and every check is one scan plus one partial aggregate, so a
hot key value costs one row per task before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.dates import PRODUCT_DATE_FORMATS, parse_dates
from shopfloor.functions.numbers import PLAIN_NUMBER, fits_smallint, product_price
from shopfloor.functions.uuids import is_uuid, uuid_key

# Length bounds of the schema's bounded text columns; other text columns allow 255.
VARCHAR_BOUNDS = {"card_number": 30, "store_code": 20, "product_code": 20, "EAN": 20,
                  "weight_class": 20, "expiry_date": 30, "country_code": 2, "year": 4,
                  "day": 2, "time_period": 10}
DEFAULT_VARCHAR = 255
UUID_COLUMNS = ("date_uuid", "user_uuid", "uuid")
SMALLINT_COLUMNS = ("product_quantity", "staff_numbers")
DATE_TEXT_COLUMNS = ("date_added",)
DOUBLE_TEXT_COLUMNS = ("month", "product_price")


@dataclass(frozen=True)
class Rule:
    column: str
    rule: str
    ok: Column


def varchar_rule(column: str) -> Rule:
    bound = VARCHAR_BOUNDS.get(column, DEFAULT_VARCHAR)
    return Rule(column, f"varchar({bound})", F.length(F.col(column).cast("string")) <= bound)


def rules_for(df: DataFrame, text_columns: list[str]) -> list[Rule]:
    """Type rules for a clean table: by column name, and varchar for remaining text columns."""
    rules = []
    for name in df.columns:
        col = F.col(name)
        if name in UUID_COLUMNS:
            rules.append(Rule(name, "uuid", is_uuid(col)))
        elif name in SMALLINT_COLUMNS:
            rules.append(Rule(name, "smallint", fits_smallint(col.cast("double"))))
        elif name in DATE_TEXT_COLUMNS:
            rules.append(Rule(name, "date", parse_dates(col, PRODUCT_DATE_FORMATS).isNotNull()))
        elif name in DOUBLE_TEXT_COLUMNS:
            ok = product_price(col).isNotNull() if name == "product_price" else col.rlike(PLAIN_NUMBER)
            rules.append(Rule(name, "double", ok))
        elif name in text_columns:
            rules.append(varchar_rule(name))
    return rules


def type_violations_of(df: DataFrame, table_name: str, rules: list[Rule]) -> DataFrame:
    """One row per broken (column, rule, value) with the number of rows holding it.

    All rules of a table are evaluated in one pass. Only rows that break a rule
    go on to yield one entry per rule, null where the rule holds; the nulls are
    dropped and the rest counted.
    """
    fails = [F.col(r.column).isNotNull() & ~r.ok for r in rules]
    entries = F.array(*[
        F.when(fail, F.struct(F.lit(r.column).alias("column_name"), F.lit(r.rule).alias("rule"),
                              F.col(r.column).cast("string").alias("value")))
        for r, fail in zip(rules, fails)])
    broken = df.where(reduce(Column.__or__, fails))
    found = broken.select(F.explode(entries).alias("v")).where(F.col("v").isNotNull())
    return (found.groupBy("v.column_name", "v.rule", "v.value")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "rule", "value", "n_rows"))


def null_violations_of(df: DataFrame, table_name: str, required: list[str]) -> DataFrame:
    """Rows (table, column, n_rows) for each required column holding nulls; one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    rows = [counts.select(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                          F.col(c).alias("n_rows")) for c in required]
    return reduce(DataFrame.unionByName, rows).where(F.col("n_rows") > 0)


def key_column(name: str) -> Column:
    """Key values as compared: UUID keys lower-cased, other keys exactly."""
    return uuid_key(F.col(name)) if name in UUID_COLUMNS else F.col(name)


def primary_key_violations_of(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Non-null key values held by more than one row (rows are never de-duplicated)."""
    counted = (df.select(key_column(key).cast("string").alias("key_value"))
               .where(F.col("key_value").isNotNull())
               .groupBy("key_value").agg(F.count(F.lit(1)).alias("n_rows")))
    return counted.where(F.col("n_rows") > 1).select(
        F.lit(table_name).alias("table_name"), "key_value", "n_rows")


def unmatched_keys(fact: DataFrame, column: str, dim: DataFrame, dim_column: str) -> DataFrame:
    """Distinct fact key values with no dimension row, null among them: key_value, lines and units.

    The fact side is reduced to one row per key value before the anti join.
    """
    per_key = (fact.select(key_column(column).alias("key_value"), "product_quantity")
               .groupBy("key_value")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("product_quantity").alias("units")))
    keys = dim.select(key_column(dim_column).alias("key_value")).where(F.col("key_value").isNotNull()).distinct()
    return per_key.join(keys, "key_value", "left_anti")


def foreign_key_violations_of(fact: DataFrame, links: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows (column_name, key_value, n_rows) for fact key values that match no dimension row."""
    parts = [unmatched_keys(fact, column, dim, dim_column).where(F.col("key_value").isNotNull()).select(
                 F.lit(column).alias("column_name"), F.col("key_value").cast("string").alias("key_value"),
                 "n_rows")
             for column, dim, dim_column in links]
    return reduce(DataFrame.unionByName, parts)


def unmatched_impact_of(fact: DataFrame, links: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per fact key column: lines with a null key, lines and units whose key matches nothing."""
    is_null = F.col("key_value").isNull()

    def total(column: str, counted: Column) -> Column:
        return F.coalesce(F.sum(F.when(counted, F.col(column))), F.lit(0)).cast("long")

    return reduce(DataFrame.unionByName, [
        unmatched_keys(fact, column, dim, dim_column).agg(
            total("n_rows", is_null).alias("null_lines"),
            total("n_rows", ~is_null).alias("unmatched_lines"),
            total("units", ~is_null).alias("unmatched_units"),
        ).select(F.lit(column).alias("column_name"), "null_lines", "unmatched_lines", "unmatched_units")
        for column, dim, dim_column in links])
