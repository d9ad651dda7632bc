"""Cleaning pipelines: raw tables to clean tables, one pure DataFrame transform each.

Each pipeline is a projection and filter over its raw table, so Spark fuses
it into one stage with the scan. Only the renumbering of customers and stores
shuffles (see ``operators.sequence.dense_renumber``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.dates import PRODUCT_DATE_FORMATS, parse_dates, parse_expiry, parse_mixed_date, parse_time
from shopfloor.functions.labels import availability_flag
from shopfloor.functions.numbers import lenient_number, product_price, to_smallint
from shopfloor.functions.phone import normalize_phone, repair_country_code
from shopfloor.functions.text import first_digit_run, replace_substring
from shopfloor.functions.weights import readable_weight, weight_class, weight_to_kg
from shopfloor.operators.sequence import dense_renumber

# The countries the business serves; other country codes are dropped.
SERVED_COUNTRIES = ("DE", "GB", "US")
# Continent spellings repaired in the store records.
CONTINENT_REPAIRS = (("eeEurope", "Europe"), ("eeAmerica", "America"))
# Leftover columns of the legacy sale-line table.
ORDER_LEFTOVER_COLUMNS = ("first_name", "last_name", "unnamed_1", "level_0")


def with_columns_in_place(df: DataFrame, replacements: dict) -> DataFrame:
    """Replace columns by expressions, keeping the column order."""
    return df.select(*[replacements[c].alias(c) if c in replacements else F.col(c)
                       for c in df.columns])


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column, checking the values already computed.

    Spark pushes a filter below the projection that computes its columns and
    re-evaluates every parser inside the filter (the card table's CSV parser
    once per field). Passing the rows through a one-element ``inline`` (a
    generator) keeps the check above the parsed values, so each is computed once.
    """
    packed = df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
    return packed.dropna(how="any")


# --- customers -------------------------------------------------------------

def user_values() -> dict[str, Column]:
    """The columns of the customers that cleaning changes."""
    country = repair_country_code(F.col("country_code"))
    return {
        "date_of_birth": parse_mixed_date(F.col("date_of_birth")),
        "join_date": parse_mixed_date(F.col("join_date")),
        "country_code": country,
        "phone_number": normalize_phone(F.col("phone_number"), country),
    }


def served_users(users: DataFrame) -> DataFrame:
    """Customers after date parsing, country repair and phone normalisation, served countries only."""
    return with_columns_in_place(users, user_values()).where(F.col("country_code").isin(*SERVED_COUNTRIES))


def complete_users(users: DataFrame) -> DataFrame:
    """Clean customers before renumbering: the source index is kept."""
    return drop_incomplete(served_users(users))


def clean_users(users: DataFrame) -> DataFrame:
    """Clean customers: served countries, complete rows only, index renumbered in source order."""
    return renumber_users(complete_users(users))


def renumber_users(complete: DataFrame) -> DataFrame:
    """Clean customers with their index counted from 0 in source order."""
    renumbered = dense_renumber(complete, "index", "_new_index")
    return renumbered.select(*[F.col("_new_index").alias("index") if c == "index" else F.col(c)
                               for c in complete.columns])


# --- cards -----------------------------------------------------------------

def card_values() -> dict[str, Column]:
    """The columns of the clean cards."""
    return {
        "card_number": first_digit_run(F.col("card_number")),
        "expiry_date": parse_expiry(F.col("expiry_date")),
        "card_provider": F.col("card_provider"),
        "date_payment_confirmed": parse_mixed_date(F.col("date_payment_confirmed")),
    }


def clean_cards(cards: DataFrame) -> DataFrame:
    """Clean cards from the assembled card table; incomplete rows dropped, repeats kept."""
    return drop_incomplete(cards.select(*[value.alias(name) for name, value in card_values().items()]))


# --- stores ----------------------------------------------------------------

def lenient_store_numbers(stores: DataFrame) -> DataFrame:
    """Staff counts and coordinates as doubles where the text is a plain number."""
    return stores.select(
        "store_id",
        lenient_number(F.col("staff_numbers")).alias("staff"),
        lenient_number(F.col("latitude")).alias("latitude"),
        lenient_number(F.col("longitude")).alias("longitude"),
    )


def stores_before_typing(stores: DataFrame) -> DataFrame:
    """Served-country stores with coordinates as numbers and continents repaired.

    staff_numbers stays text where it is a plain number, for checks to report as sent, and is null elsewhere.

    Rows are kept whatever their nulls; store_id is still present for ordering.
    """
    continent = F.col("continent")
    for old, new in CONTINENT_REPAIRS:
        continent = replace_substring(continent, old, new)
    coerced = stores.select(
        "store_id", "index", "address",
        lenient_number(F.col("longitude")).alias("longitude"),
        "lat", "locality", "store_code",
        F.when(lenient_number(F.col("staff_numbers")).isNotNull(), F.col("staff_numbers")).alias("staff_numbers"),
        parse_mixed_date(F.col("opening_date")).alias("opening_date"),
        "store_type",
        lenient_number(F.col("latitude")).alias("latitude"),
        "country_code",
        continent.alias("continent"),
    )
    return coerced.where(F.col("country_code").isin(*SERVED_COUNTRIES))


STORE_COLUMNS = ("index", "address", "longitude", "lat", "locality", "store_code",
                 "staff_numbers", "opening_date", "store_type", "latitude",
                 "country_code", "continent")


def clean_stores_untyped(stores: DataFrame) -> DataFrame:
    """Clean stores with staff_numbers still text (before the smallint check)."""
    kept = stores_before_typing(stores)
    renumbered = dense_renumber(kept, "store_id", "_new_index")
    return renumbered.select(*[F.col("_new_index").alias("index") if c == "index" else F.col(c)
                               for c in STORE_COLUMNS])


def type_stores(untyped: DataFrame) -> DataFrame:
    return with_columns_in_place(untyped, {"staff_numbers": to_smallint(lenient_number(F.col("staff_numbers")))})


def clean_stores(stores: DataFrame) -> DataFrame:
    """Clean stores from the raw store records; index renumbered in store_id order."""
    return type_stores(clean_stores_untyped(stores))


def report_stores(stores: DataFrame) -> DataFrame:
    """Clean, typed stores keyed by store_id instead of a renumbered index.

    Renumbering keeps store_id order, so "the store row with the smallest
    index" is the row with the smallest store_id; reports that never show
    the index skip the renumbering jobs.
    """
    return type_stores(stores_before_typing(stores))


# --- products --------------------------------------------------------------

def product_weights(products: DataFrame) -> DataFrame:
    """index, raw weight and weight in kg for every product record."""
    return products.select("index", "weight", weight_to_kg(F.col("weight")).alias("weight_kg"))


def clean_products(products: DataFrame) -> DataFrame:
    """Clean products: readable weights converted to kg, complete rows only, source index kept."""
    readable = products.where(readable_weight(F.col("weight")))
    converted = with_columns_in_place(readable, {"weight": weight_to_kg(F.col("weight"))})
    return drop_incomplete(converted)


def products_before_typing(clean: DataFrame) -> DataFrame:
    """Clean products with the derived weight class, text columns not yet typed."""
    return clean.withColumn("weight_class", weight_class(F.col("weight")))


def enrich_products(clean: DataFrame) -> DataFrame:
    """Typed products: decimal price, weight class, availability flag, date and lower-case uuid."""
    return clean.select(
        "index", "product_name",
        product_price(F.col("product_price")).alias("product_price"),
        "weight", "category", "EAN",
        parse_dates(F.col("date_added"), PRODUCT_DATE_FORMATS).alias("date_added"),
        F.lower(F.col("uuid")).alias("uuid"),
        availability_flag(F.col("removed")).alias("still_available"),
        "product_code",
        weight_class(F.col("weight")).alias("weight_class"),
    )


# --- sale lines and sale instants ------------------------------------------

def clean_orders(orders: DataFrame) -> DataFrame:
    """Sale lines without the leftover columns; every row kept unchanged.

    Spark's ``drop`` ignores unknown names, so a missing leftover column is
    reported here instead: it means the extract changed shape.
    """
    missing = [c for c in ORDER_LEFTOVER_COLUMNS if c not in orders.columns]
    if missing:
        raise ValueError(f"sale-line table lacks expected columns: {missing}")
    return orders.drop(*ORDER_LEFTOVER_COLUMNS)


def duplicate_rows(df: DataFrame, label: str) -> DataFrame:
    """Rows delivered more than once as identical copies: the label and the number of copies.

    Rows are grouped once, on every column; nulls count as equal.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select(label, "copies")


def clean_date_times(dates: DataFrame) -> DataFrame:
    """Sale instants with a valid time of day, padded to HH:mm:ss; incomplete rows dropped."""
    typed = with_columns_in_place(dates, {"timestamp": parse_time(F.col("timestamp"))})
    return drop_incomplete(typed)


def card_first_digits(cards: DataFrame) -> DataFrame:
    return cards.select("doc_id", "page", "line", "card_number",
                        first_digit_run(F.col("card_number")).alias("digits"))


def card_expiry(cards: DataFrame) -> DataFrame:
    return cards.select("doc_id", "page", "line", "expiry_date",
                        parse_expiry(F.col("expiry_date")).alias("expiry"))
