"""Sales analytics over the denormalised star lines and the clean dimensions.

Sums of money stay exact decimals; ratios divide those exact sums as doubles,
so they are not cut to the six decimal places of Spark's decimal division.
Each function aggregates first and joins afterwards where it can, so joins
see one row per group rather than one per sale line. Windows only ever run
over aggregated rows (one per store, month or year), never over sale lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.labels import WEB_CHANNEL, sales_channel
from shopfloor.functions.uuids import uuid_key
from shopfloor.plans.star import lines_with_dates, revenue_by, store_dim, product_dim, units_by_keys


def _revenue_sum() -> F.Column:
    return F.sum("revenue")


def _totals(*extra: F.Column) -> list[F.Column]:
    return [F.count(F.lit(1)).alias("lines"),
            F.sum("product_quantity").cast("long").alias("units"),
            _revenue_sum().cast("double").alias("revenue"), *extra]


def yearly_revenue_growth(star: DataFrame) -> DataFrame:
    """Yearly revenue with the change against the previous calendar year."""
    yearly = star.groupBy(F.year("sale_instant").alias("year")).agg(_revenue_sum().alias("revenue"))
    previous = yearly.select((F.col("year") + 1).alias("year"), F.col("revenue").alias("previous_revenue"))
    joined = yearly.join(previous, "year", "left")
    change = (F.col("revenue") - F.col("previous_revenue")).cast("double")
    growth = F.when(F.col("previous_revenue") != 0,
                    change * 100 / F.col("previous_revenue").cast("double"))
    return joined.select("year", F.col("revenue").cast("double").alias("revenue"),
                         F.col("previous_revenue").cast("double").alias("previous_revenue"),
                         growth.cast("double").alias("growth_pct"))


def join_year_cohorts(star: DataFrame, users: DataFrame) -> DataFrame:
    """Active customers and revenue per customer join year and sale year."""
    joined_on = users.groupBy(uuid_key(F.col("user_uuid")).alias("user_uuid")).agg(
        F.min("join_date").alias("join_date"))
    per_user_year = star.where(F.col("user_uuid").isNotNull()).groupBy(
        "user_uuid", F.year("sale_instant").alias("sale_year")).agg(_revenue_sum().alias("revenue"))
    cohorts = per_user_year.join(joined_on, "user_uuid")
    return cohorts.groupBy(F.year("join_date").alias("join_year"), "sale_year").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast("double").alias("revenue"))


def repeat_buyers_by_year(star: DataFrame) -> DataFrame:
    """Buyers per year and those who bought at two or more distinct instants that year."""
    per_buyer = star.where(F.col("user_uuid").isNotNull()).groupBy(
        F.year("sale_instant").alias("year"), "user_uuid").agg(
        F.count_distinct("sale_instant").alias("instants"))
    return per_buyer.groupBy("year").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("instants") >= 2).alias("repeat_buyers"))


def locality_revenue(star: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores with sales and revenue per locality (the web portal's null locality is one group)."""
    per_store = star.groupBy("store_code").agg(_revenue_sum().alias("revenue"))
    located = per_store.join(store_dim(stores).select("store_code", "locality"), "store_code")
    return located.groupBy("locality").agg(
        F.count(F.lit(1)).alias("stores"), F.sum("revenue").cast("double").alias("revenue"))


def removed_product_sales(star: DataFrame, products: DataFrame) -> DataFrame:
    """Sales of products the catalogue marks as removed."""
    removed = product_dim(products).where(F.col("still_available") == F.lit(False)).select("product_code")
    per_product = star.groupBy("product_code").agg(
        *_totals(F.max("sale_instant").alias("last_sale")))
    return per_product.join(removed, "product_code").select(
        "product_code", "lines", "units", "revenue", "last_sale")


def daily_sales(star: DataFrame) -> DataFrame:
    """Sale lines, units and revenue per calendar day with sales."""
    return star.groupBy(F.to_date("sale_instant").alias("sale_date")).agg(*_totals())


def hourly_sales_profile(lines: DataFrame) -> DataFrame:
    """Share of sale lines per hour of the day (lines joined to their instants)."""
    per_hour = lines.groupBy(F.hour("sale_instant").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("product_quantity").cast("long").alias("units"))
    # One row per hour of the day: the grand total fits one partition.
    share = F.col("lines") * 100.0 / F.sum("lines").over(Window.partitionBy())
    return per_hour.select("hour", "lines", "units", share.alias("line_share_pct"))


def web_share_by_year(star: DataFrame) -> DataFrame:
    """Web and offline sale lines per year and the web share of that year's revenue."""
    web = sales_channel(F.col("store_type")) == WEB_CHANNEL
    yearly = star.groupBy(F.year("sale_instant").alias("year")).agg(
        F.count_if(web).alias("web_lines"),
        F.count_if(~web).alias("offline_lines"),
        F.sum(F.when(web, F.col("revenue")).otherwise(F.lit(0))).alias("web_revenue"),
        _revenue_sum().alias("revenue"))
    pct = F.when(F.col("revenue") != 0,
                 F.col("web_revenue").cast("double") * 100 / F.col("revenue").cast("double"))
    return yearly.select("year", "web_lines", "offline_lines", pct.cast("double").alias("web_revenue_pct"))


def store_opening_decade_revenue(star: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores with sales and revenue per decade of the store's opening date."""
    per_store = star.groupBy("store_code").agg(_revenue_sum().alias("revenue"))
    decade = (F.floor(F.year("opening_date") / 10) * 10).cast("int")
    dated = per_store.join(store_dim(stores).select("store_code", decade.alias("decade")), "store_code")
    return dated.groupBy("decade").agg(
        F.count(F.lit(1)).alias("stores"), F.sum("revenue").cast("double").alias("revenue"))


def revenue_by_country_month(star: DataFrame) -> DataFrame:
    return star.groupBy("country_code", F.year("sale_instant").alias("year"),
                        F.month("sale_instant").alias("month")).agg(*_totals())


def revenue_by_weight_class(star: DataFrame) -> DataFrame:
    return star.groupBy("weight_class").agg(*_totals())


def revenue_by_category(star: DataFrame) -> DataFrame:
    """Units, revenue and share of all revenue per product category."""
    per_category = star.groupBy("category").agg(
        F.sum("product_quantity").cast("long").alias("units"), _revenue_sum().alias("revenue"))
    # One row per category: the grand total fits one partition.
    share = F.col("revenue").cast("double") * 100 / F.sum("revenue").over(Window.partitionBy()).cast("double")
    return per_category.select("category", "units", F.col("revenue").cast("double").alias("revenue"),
                               share.cast("double").alias("share_pct"))


def top_products_by_revenue(star: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, ranked 1..k."""
    per_product = star.groupBy("product_code").agg(
        F.sum("product_quantity").cast("long").alias("units"), _revenue_sum().alias("revenue"))
    top = per_product.orderBy(F.col("revenue").desc(), F.col("product_code").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("product_code").asc())).cast("int"))
    return ranked.select("rank", "product_code", "units", F.col("revenue").cast("double").alias("revenue"))


def customer_revenue(star: DataFrame) -> DataFrame:
    """Lines, units, revenue and first and last purchase instant per buying customer."""
    return star.where(F.col("user_uuid").isNotNull()).groupBy("user_uuid").agg(
        *_totals(F.min("sale_instant").alias("first_sale"), F.max("sale_instant").alias("last_sale")))


def card_provider_sales(star: DataFrame, cards: DataFrame) -> DataFrame:
    """Sale lines and revenue per provider of the card each line paid with.

    ``star`` needs a card_number column. A card number with several clean
    rows takes the smallest provider, so each line counts once. Lines are
    reduced per card number before the join.
    """
    provider = cards.groupBy("card_number").agg(F.min("card_provider").alias("card_provider"))
    per_card = star.groupBy("card_number").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("product_quantity").alias("units"),
        _revenue_sum().alias("revenue"))
    return per_card.join(provider, "card_number").groupBy("card_provider").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast("double").alias("revenue"))


def sales_by_time_period(orders: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Sale lines, units and revenue per time-of-day period label."""
    lines = lines_with_dates(orders, dates, {"time_period": F.col("time_period")})
    reduced = units_by_keys(lines, ["time_period", "product_code"])
    by_period = revenue_by(reduced, products, ["time_period"])
    return by_period.select("time_period", F.col("lines").cast("long").alias("lines"),
                            F.col("units").cast("long").alias("units"),
                            F.col("revenue").cast("double").alias("revenue"))


def store_revenue_rank(star: DataFrame) -> DataFrame:
    """Stores ranked by revenue within their country (equal revenue shares a rank)."""
    per_store = star.groupBy("country_code", "store_code").agg(_revenue_sum().alias("revenue"))
    in_country = Window.partitionBy("country_code").orderBy(F.col("revenue").desc())
    return per_store.select("country_code", "store_code", F.col("revenue").cast("double").alias("revenue"),
                            F.rank().over(in_country).cast("int").alias("rank_in_country"))


def revenue_per_staff(star: DataFrame, stores: DataFrame) -> DataFrame:
    """Each store's revenue per staff member (null when the staff count is unknown or zero)."""
    per_store = star.groupBy("store_code").agg(_revenue_sum().alias("revenue"))
    staffed = per_store.join(store_dim(stores).select("store_code", "staff_numbers"), "store_code")
    per_head = F.when(F.col("staff_numbers") != 0,
                      F.col("revenue").cast("double") / F.col("staff_numbers").cast("double"))
    return staffed.select("store_code", "staff_numbers", F.col("revenue").cast("double").alias("revenue"),
                          per_head.cast("double").alias("revenue_per_staff"))


def monthly_revenue_running_total(star: DataFrame) -> DataFrame:
    """Monthly revenue and its running total within each year."""
    monthly = star.groupBy(F.year("sale_instant").alias("year"),
                           F.month("sale_instant").alias("month")).agg(_revenue_sum().alias("revenue"))
    to_date = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("year", "month", F.col("revenue").cast("double").alias("revenue"),
                          F.sum("revenue").over(to_date).cast("double").alias("year_to_date"))


def users_by_country(users: DataFrame) -> DataFrame:
    return users.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("users"), F.min("join_date").alias("first_join"),
        F.max("join_date").alias("last_join"))


def card_provider_counts(cards: DataFrame) -> DataFrame:
    return cards.groupBy("card_provider").agg(
        F.count(F.lit(1)).alias("cards"), F.count_distinct("card_number").alias("distinct_numbers"),
        F.min("date_payment_confirmed").alias("first_confirmed"),
        F.max("date_payment_confirmed").alias("last_confirmed"))
