"""Source rows that cleaning drops, with the values that made it drop them.

The values are judged by the same expressions that clean them (``plans.cleaning``), so what is reported here and what
cleaning keeps are together all rows of the source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.dates import parse_time
from shopfloor.functions.weights import readable_weight, weight_to_kg
from shopfloor.plans.cleaning import SERVED_COUNTRIES, card_values, user_values


def rejected_values(rows: DataFrame, source_name: str, record: Column, faults: dict[str, Column]) -> DataFrame:
    """Distinct (source_name, record, column_name, value) that drop a row, with the number of rows holding them.

    ``faults`` tells for each column whether its value drops the row. Only rows with a fault are taken apart.
    """
    entries = F.array(*[F.when(fault, F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value")))
                        for name, fault in faults.items()])
    found = rows.select(record.cast("string").alias("record"), F.explode(entries).alias("fault")).where("fault is not null")
    return found.groupBy("record", "fault.column_name", "fault.value").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(source_name).alias("source_name"), "record", "column_name", "value", "n_rows")


def _missing(rows: DataFrame, values: dict[str, Column]) -> dict[str, Column]:
    """Columns whose cleaned value is null."""
    return {name: values.get(name, F.col(name)).isNull() for name in rows.columns}


def _unserved(country: Column) -> Column:
    return ~F.coalesce(country.isin(*SERVED_COUNTRIES), F.lit(False))


def rejected_source_rows(users: DataFrame, cards: DataFrame, stores: DataFrame, products: DataFrame,
                         dates: DataFrame) -> DataFrame:
    """The rejected values of all sources: raw customers, assembled cards, raw stores, products and date details."""
    user = user_values()
    card_fields = cards.select(*card_values())
    weight = F.when(readable_weight(F.col("weight")), weight_to_kg(F.col("weight")))
    # A phone number is written for every served customer, whatever the text.
    user_faults = {**_missing(users.drop("phone_number"), user), "country_code": _unserved(user["country_code"])}
    parts = [
        rejected_values(users, "legacy_users", F.col("index"), user_faults),
        rejected_values(cards, "card_pages", F.concat_ws("/", "doc_id", "page", "line"), _missing(card_fields, card_values())),
        rejected_values(stores, "store_responses", F.col("store_id"), {"country_code": _unserved(F.col("country_code"))}),
        rejected_values(products, "product_records", F.col("index"), _missing(products, {"weight": weight})),
        rejected_values(dates, "date_details", F.col("date_uuid"), _missing(dates, {"timestamp": parse_time(F.col("timestamp"))})),
    ]
    return reduce(DataFrame.unionByName, parts)
