"""The star schema: table definitions, integrity checks and the warehouse build.

The build lands every source as a clean staging table, projects each onto its
conformed types, checks the declared types and keys on the staging tables,
and writes a violation report and a load status. Writing the staging tables
once cuts the lineage: the checks and the conformed tables read the written
files instead of recomputing the cleaning, and a lost executor only costs
the tasks of the stage it was running.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions.numbers import lenient_number
from shopfloor.functions.uuids import uuid_key
from shopfloor.operators import integrity
from shopfloor.plans import cleaning, reports, timing
from shopfloor.sources.card_pages import assemble_card_table
from shopfloor.plans.star import lines_with_instants, sale_instants, sales_star_lines
from shopfloor.sources.sinks import write_bucketed_table, write_table_once
from shopfloor.sources.store_api import parse_store_responses

# Fact-sized tables that are joined on the date key; bucketing both co-locates the join.
DATE_KEYED_TABLES = ("orders_table", "dim_date_times")
ROWS_PER_FACT_BUCKET = 2_000_000
STAR_TABLES = ("dim_users", "dim_card_details", "dim_store_details", "dim_products",
               "dim_date_times", "orders_table")
PRIMARY_KEYS = {"dim_users": "user_uuid", "dim_card_details": "card_number",
                "dim_store_details": "store_code", "dim_products": "product_code",
                "dim_date_times": "date_uuid"}
# (fact column, dimension table, dimension column)
FOREIGN_KEYS = (("date_uuid", "dim_date_times", "date_uuid"),
                ("user_uuid", "dim_users", "user_uuid"),
                ("card_number", "dim_card_details", "card_number"),
                ("store_code", "dim_store_details", "store_code"),
                ("product_code", "dim_products", "product_code"))
# Text columns checked against their varchar bounds.
TEXT_COLUMNS = {
    "dim_users": ["first_name", "last_name", "company", "email_address", "address", "country",
                  "country_code", "phone_number"],
    "dim_card_details": ["card_number", "expiry_date", "card_provider"],
    "dim_store_details": ["address", "lat", "locality", "store_code", "store_type", "country_code", "continent"],
    "dim_products": ["product_name", "category", "EAN", "product_code", "weight_class"],
    "dim_date_times": ["year", "day", "time_period"],
    "orders_table": ["card_number", "store_code", "product_code"],
}


def untyped_tables(raw: dict[str, DataFrame], renumber: bool = True) -> dict[str, DataFrame]:
    """The six clean tables before conforming types, keyed by star table name.

    ``raw`` maps the landed table names (legacy_users, card_pages,
    store_responses, product_records, orders_table, date_details) to
    DataFrames. With ``renumber=False`` customers and stores keep their
    source index: no check reads the index, so standalone checks skip the
    renumbering jobs.
    """
    products = cleaning.clean_products(raw["product_records"])
    raw_stores = parse_store_responses(raw["store_responses"])
    if renumber:
        users = cleaning.clean_users(raw["legacy_users"])
        stores = cleaning.clean_stores_untyped(raw_stores)
    else:
        users = cleaning.complete_users(raw["legacy_users"])
        stores = cleaning.stores_before_typing(raw_stores).select(*cleaning.STORE_COLUMNS)
    return {
        "dim_users": users,
        "dim_card_details": cleaning.clean_cards(assemble_card_table(raw["card_pages"])),
        "dim_store_details": stores,
        "dim_products": cleaning.products_before_typing(products),
        "dim_date_times": cleaning.clean_date_times(raw["date_details"]),
        "orders_table": cleaning.clean_orders(raw["orders_table"]),
    }


def conform(name: str, df: DataFrame) -> DataFrame:
    """Project a clean table onto the star schema's types."""
    if name == "dim_users":
        return cleaning.with_columns_in_place(df, {"user_uuid": uuid_key(F.col("user_uuid"))})
    if name == "dim_store_details":
        return cleaning.type_stores(df.drop("lat"))
    if name == "dim_products":
        return cleaning.enrich_products(df.drop("weight_class"))
    if name == "dim_date_times":
        return cleaning.with_columns_in_place(df, {
            "date_uuid": uuid_key(F.col("date_uuid")),
            "month": lenient_number(F.col("month")),
        })
    if name == "orders_table":
        return cleaning.with_columns_in_place(df, {
            "date_uuid": uuid_key(F.col("date_uuid")),
            "user_uuid": uuid_key(F.col("user_uuid")),
        })
    return df


def _links(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame, str]]:
    return [(column, tables[dim], dim_column) for column, dim, dim_column in FOREIGN_KEYS]


def type_violations(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [integrity.type_violations_of(df, name, integrity.rules_for(df, TEXT_COLUMNS[name]))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [integrity.null_violations_of(tables[name], name, [key])
             for name, key in PRIMARY_KEYS.items() if name in tables]
    return reduce(DataFrame.unionByName, parts)


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [integrity.primary_key_violations_of(tables[name], name, key)
             for name, key in PRIMARY_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return integrity.foreign_key_violations_of(tables["orders_table"], _links(tables))


def unmatched_sales_impact(tables: dict[str, DataFrame]) -> DataFrame:
    return integrity.unmatched_impact_of(tables["orders_table"], _links(tables))


def row_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Broken types and missing keys, which show in single rows: the columns of ``all_violations``.

    ``tables`` may be some of the star tables, with a dimension among them.
    """
    types = type_violations(tables).select(
        F.lit("type").alias("check"), "table_name", "column_name", "rule", "value", "n_rows")
    nulls = null_violations(tables).select(
        F.lit("not_null").alias("check"), "table_name", "column_name", F.lit("not null").alias("rule"),
        F.lit(None).cast("string").alias("value"), "n_rows")
    return types.unionByName(nulls)


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated primary keys and unmatched foreign keys: the columns of ``all_violations``."""
    key_cols = F.create_map(*[x for name, key in PRIMARY_KEYS.items() for x in (F.lit(name), F.lit(key))])
    keys = primary_key_violations(tables).select(
        F.lit("primary_key").alias("check"), "table_name",
        key_cols[F.col("table_name")].alias("column_name"), F.lit("unique").alias("rule"),
        F.col("key_value").alias("value"), "n_rows")
    foreign = foreign_key_violations(tables).select(
        F.lit("foreign_key").alias("check"), F.lit("orders_table").alias("table_name"), "column_name",
        F.lit("references").alias("rule"), F.col("key_value").alias("value"), "n_rows")
    return keys.unionByName(foreign)


def all_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation in one table: check, table_name, column_name, rule, value, n_rows."""
    return row_violations(tables).unionByName(key_violations(tables))


def fact_bucket_count(spark: SparkSession, staged_orders: DataFrame) -> int:
    """Buckets of about two million sale lines, as far as Spark's own limit on buckets allows."""
    limit = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return max(1, min(limit, -(-staged_orders.count() // ROWS_PER_FACT_BUCKET)))


def build_warehouse(spark: SparkSession, raw: dict[str, DataFrame], target_dir: str,
                    fact_buckets: int | None = 0) -> DataFrame:
    """Build the star schema under ``target_dir`` and return its load report.

    Writes staging/<table> (clean, untyped), <table> (conformed), violations,
    load_report (table_name, rows_written, violations) and load_status
    (status 'failed' when any violation exists, else 'succeeded'). The six
    conformed tables are registered as temporary views for reports. Tables
    are written even when violations exist, so the failure can be inspected.

    With ``fact_buckets`` the sale lines and the date rows are written as
    catalog tables bucketed and sorted on their (lower-cased) date_uuid, so
    ``star_lines`` joins them without shuffling either side; None sizes the
    buckets from the staged sale lines, 0 writes plain tables.
    """
    target = target_dir.rstrip("/")
    staged = {name: write_table_once(df, f"{target}/staging/{name}")
              for name, df in untyped_tables(raw).items()}
    if fact_buckets is None:
        fact_buckets = fact_bucket_count(spark, staged["orders_table"])
    suffix = uuid.uuid4().hex[:8]
    conformed = {}
    for name, df in staged.items():
        if fact_buckets and name in DATE_KEYED_TABLES:
            conformed[name] = write_bucketed_table(conform(name, df), f"{target}/{name}",
                                                   f"{name}_{suffix}", "date_uuid", fact_buckets)
        else:
            conformed[name] = write_table_once(conform(name, df), f"{target}/{name}")
        conformed[name].createOrReplaceTempView(name)
    violations = write_table_once(all_violations(staged), f"{target}/violations")
    report = write_table_once(load_report(conformed, violations), f"{target}/load_report")
    status = report.agg(F.sum("violations").alias("violations")).select(
        F.when(F.col("violations") > 0, F.lit("failed")).otherwise(F.lit("succeeded")).alias("status"),
        "violations")
    write_table_once(status, f"{target}/load_status")
    report.createOrReplaceTempView("load_report")
    return report


def load_report(conformed: dict[str, DataFrame], violations: DataFrame) -> DataFrame:
    """(table_name, rows_written, violations) for each table of the star schema."""
    per_table = violations.groupBy("table_name").agg(F.sum("n_rows").alias("violations"))
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("table_name"), "rows_written")
        for name, df in conformed.items()])
    return counts.join(per_table, "table_name", "left").select(
        "table_name", "rows_written",
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))


REPORT_COLUMNS = {
    "country_code": "string", "locality": "string", "store_type": "string", "location": "string", "month": "double",
    "year": "string", "total_no_stores": "bigint", "numbers_of_sales": "bigint", "product_quantity_count": "bigint",
    "total_sales": "double", "percentage_total": "double", "total_staff_numbers": "bigint", "actual_time_taken": "string"}


def reports_in_one_table(reports_by_name: dict[str, DataFrame]) -> DataFrame:
    """All rows of the business reports: the report's name, the row's position in it, and every column by its name.

    Columns that a report lacks are null, and so is the position where a report has no order.
    """
    parts = []
    for name, report in reports_by_name.items():
        report = report.withColumnRenamed("country", "country_code")
        # A report has a few rows, already in order, and this id rises along them.
        order = Window.orderBy(F.monotonically_increasing_id())
        position = F.lit(None).cast("long") if name == "stores_by_country" else F.row_number().over(order).cast("long")
        parts.append(report.select(F.lit(name).alias("report"), position.alias("position"), *[
            (F.col(c) if c in report.columns else F.lit(None)).cast(t).alias(c) for c, t in REPORT_COLUMNS.items()]))
    return reduce(DataFrame.unionByName, parts)


def _date_keyed(spark: SparkSession, table: str) -> DataFrame:
    """A warehouse table with its date_uuid, lower-cased when it was loaded, as the key of date joins."""
    return spark.table(table).withColumn("date_key", F.col("date_uuid"))


def star_lines(spark: SparkSession) -> DataFrame:
    """Denormalised sale lines from the registered warehouse tables.

    Sale lines and date rows are bucketed on date_uuid, so they meet without a shuffle.
    """
    return sales_star_lines(_date_keyed(spark, "orders_table"), spark.table("dim_store_details"),
                            spark.table("dim_products"), sale_instants(_date_keyed(spark, "dim_date_times")))


def business_reports(spark: SparkSession) -> dict[str, DataFrame]:
    """The nine business reports over the registered warehouse tables, by name.

    The tables are clean and typed, so a report only reads the columns it needs, and
    joins of sale lines to dates need no shuffle.
    """
    orders, dates = _date_keyed(spark, "orders_table"), _date_keyed(spark, "dim_date_times")
    stores, products = spark.table("dim_store_details"), spark.table("dim_products")
    return {
        "stores_by_country": reports.stores_by_country(stores),
        "top_localities": reports.top_localities(stores),
        "top_sales_months": reports.top_sales_months(orders, products, dates),
        "web_vs_offline": reports.web_vs_offline(orders, stores),
        "store_type_share": reports.store_type_share(orders, stores, products),
        "best_month_per_year": reports.best_month_per_year(orders, products, dates),
        "staff_by_country": reports.staff_by_country(stores),
        "country_store_sales": reports.country_store_sales(orders, stores, products),
        "time_between_sales": timing.time_between_sales(lines_with_instants(orders, sale_instants(dates))),
    }
