"""Reference SQL, in DuckDB's dialect, for queries whose result SQL can state exactly.

Each constant is one query over the raw tables registered as views under
their own names. They are written independently of the Spark plans (global
windows instead of the Spark jobs' partitioned shortcuts, SQL string
functions instead of Column rules) so that comparing both is a real check.
The shared steps are common table expressions built from the fragments below.
"""

from __future__ import annotations

# --- expression builders ------------------------------------------------------

_PLAIN_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_MIXED_FORMATS = ("%Y-%m-%d", "%Y/%m/%d", "%Y %B %d", "%Y %b %d", "%B %Y %d", "%b %Y %d",
                  "%d %B %Y", "%d %b %Y", "%d/%m/%Y", "%m/%d/%Y")
_TIME = r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
_SINGLE = r"^\s*([0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*(kg|mg|g)?\s*$"


def _number(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_PLAIN_NUMBER}') THEN CAST({col} AS DOUBLE) END"


def _mixed_date(col: str) -> str:
    tries = ", ".join(f"try_strptime({col}, '{f}')::DATE" for f in _MIXED_FORMATS)
    return f"CASE WHEN {col} = trim({col}) THEN COALESCE({tries}) END"


def _time_part(col: str, group: int) -> str:
    return f"TRY_CAST(regexp_extract({col}, '^{_TIME}$', {group}) AS INTEGER)"


def _time(col: str) -> str:
    h, m, s = (_time_part(col, i) for i in (1, 2, 3))
    return (f"CASE WHEN regexp_full_match({col}, '{_TIME}') AND {h} < 24 AND {m} < 60 AND {s} < 60 "
            f"THEN printf('%02d:%02d:%02d', {h}, {m}, {s}) END")


def _product(col: str, pattern: str) -> str:
    numbers = f"regexp_extract_all({col}, '{pattern}', 1)"
    return f"CASE WHEN len({numbers}) > 0 THEN list_aggregate(CAST({numbers} AS DOUBLE[]), 'product') END"


def _kilograms(raw: str) -> str:
    t = f"replace(regexp_replace({raw}, '\\.$', ''), 'ml', 'g')"
    unit = f"regexp_extract({t}, '{_SINGLE}', 2)"
    single = (f"CAST(regexp_extract({t}, '{_SINGLE}', 1) || CASE {unit} WHEN 'kg' THEN 'e3' "
              f"WHEN 'mg' THEN 'e-3' ELSE '' END AS DOUBLE)")
    grams = (f"CASE WHEN {t} LIKE '%oz%' THEN {_product(t, r'(\d+\.\d+|\d+)')} * 29.57 "
             f"WHEN {t} LIKE '%x%' THEN {_product(t, r'(\d*\.?\d+)')} / 1000 "
             f"WHEN regexp_matches({t}, '{_SINGLE}') THEN {single} END")
    return f"CASE WHEN {raw} IS NOT NULL AND length({raw}) < 10 THEN ({grams}) / 1000 END"


def _phone(phone: str, country: str) -> str:
    digits = (f"ltrim(regexp_replace(regexp_replace({phone}, '^(?s:.*)\\)', ''), '[^0-9]+', '', 'g'), '0')")
    prefix = f"CASE {country} WHEN 'DE' THEN '+49' WHEN 'GB' THEN '+44' WHEN 'US' THEN '+1' END"
    return f"({prefix} || ' ' || COALESCE({digits}, 'None'))"


# --- shared steps ---------------------------------------------------------------

_STORE_FIELDS = ("address", "longitude", "lat", "locality", "store_code", "staff_numbers", "opening_date",
                 "store_type", "latitude", "country_code", "continent")

RAW_STORES_CTE = (
    "store_latest AS (SELECT store_id, arg_max(body, fetched_at) AS body FROM store_responses "
    "WHERE status = 200 GROUP BY store_id), "
    "raw_stores AS (SELECT store_id, CAST(json_extract(body, '$.index') AS BIGINT) AS \"index\", "
    + ", ".join(f"json_extract_string(body, '$.{f}') AS {f}" for f in _STORE_FIELDS)
    + " FROM store_latest)")

CLEAN_STORES_CTE = RAW_STORES_CTE + (
    ", kept_stores AS (SELECT store_id, address, " + _number("longitude") + " AS longitude, lat, locality, "
    "store_code, " + _number("staff_numbers") + " AS staff, " + _mixed_date("opening_date") + " AS opening_date, "
    "store_type, " + _number("latitude") + " AS latitude, country_code, "
    "replace(replace(continent, 'eeEurope', 'Europe'), 'eeAmerica', 'America') AS continent "
    "FROM raw_stores WHERE country_code IN ('DE', 'GB', 'US')), "
    "clean_stores AS (SELECT row_number() OVER (ORDER BY store_id) - 1 AS \"index\", address, longitude, lat, "
    "locality, store_code, CASE WHEN round_even(staff, 0) BETWEEN -32768 AND 32767 "
    "THEN CAST(round_even(staff, 0) AS SMALLINT) END AS staff_numbers, opening_date, store_type, latitude, "
    "country_code, continent FROM kept_stores), "
    "store_dim AS (SELECT * FROM clean_stores WHERE store_code IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY store_code ORDER BY \"index\") = 1)")

CLEAN_PRODUCTS_CTE = (
    "converted_products AS (SELECT \"index\", product_name, product_price, " + _kilograms("weight") + " AS weight, "
    "category, \"EAN\", date_added, uuid, removed, product_code FROM product_records "
    "WHERE weight IS NOT NULL AND length(weight) < 10), "
    "clean_products AS (SELECT * FROM converted_products WHERE \"index\" IS NOT NULL AND product_name IS NOT NULL "
    "AND product_price IS NOT NULL AND weight IS NOT NULL AND category IS NOT NULL AND \"EAN\" IS NOT NULL "
    "AND date_added IS NOT NULL AND uuid IS NOT NULL AND removed IS NOT NULL AND product_code IS NOT NULL), "
    "enriched_products AS (SELECT \"index\", product_name, TRY_CAST(trim(product_price, '£') AS DECIMAL(12,2)) "
    "AS product_price, weight, category, \"EAN\", COALESCE(CASE WHEN regexp_full_match(date_added, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_added, '%Y-%m-%d')::DATE END, "
    "CASE WHEN regexp_full_match(date_added, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN try_strptime(date_added, '%m/%d/%Y')::DATE END) AS date_added, lower(uuid) AS uuid, "
    "CASE removed WHEN 'Still_available' THEN true WHEN 'Removed' THEN false END AS still_available, "
    "product_code, CASE WHEN weight < 2 THEN 'Light' WHEN weight < 40 THEN 'Mid_Sized' WHEN weight < 140 "
    "THEN 'Heavy' WHEN weight >= 140 THEN 'Truck_Required' END AS weight_class FROM clean_products), "
    "product_dim AS (SELECT * FROM enriched_products WHERE product_code IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY \"index\") = 1)")

CLEAN_DATES_CTE = (
    "timed_dates AS (SELECT date_uuid, " + _time("timestamp") + " AS timestamp, month, year, day, time_period "
    "FROM date_details), "
    "clean_dates AS (SELECT * FROM timed_dates WHERE date_uuid IS NOT NULL AND timestamp IS NOT NULL "
    "AND month IS NOT NULL AND year IS NOT NULL AND day IS NOT NULL AND time_period IS NOT NULL), "
    "date_dim AS (SELECT lower(date_uuid) AS date_key, * FROM clean_dates "
    "QUALIFY row_number() OVER (PARTITION BY lower(date_uuid) ORDER BY timestamp) = 1)")

CLEAN_ORDERS_CTE = (
    "clean_orders AS (SELECT \"index\", date_uuid, user_uuid, card_number, store_code, product_code, "
    "product_quantity FROM orders_table)")

GAP_LINES_CTE = (
    "gap_lines AS (SELECT d.year, make_timestamp(CAST(d.year AS BIGINT), CAST(d.month AS BIGINT), "
    "CAST(d.day AS BIGINT), CAST(substr(d.timestamp, 1, 2) AS BIGINT), CAST(substr(d.timestamp, 4, 2) AS BIGINT), "
    "CAST(substr(d.timestamp, 7, 2) AS DOUBLE)) AS ts FROM clean_orders o JOIN clean_dates d "
    "ON lower(o.date_uuid) = lower(d.date_uuid)), "
    "line_gaps AS (SELECT year, epoch_us(ts) - epoch_us(lag(ts) OVER (ORDER BY ts)) AS gap FROM gap_lines)")


def _with(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "


# --- queries -----------------------------------------------------------------------

STORES_BY_COUNTRY_SQL = _with(CLEAN_STORES_CTE) + (
    "SELECT country_code AS country, count(store_code) AS total_no_stores FROM clean_stores GROUP BY country_code")

TOP_LOCALITIES_SQL = _with(CLEAN_STORES_CTE) + (
    "SELECT locality, count(store_code) AS total_no_stores FROM clean_stores GROUP BY locality "
    "HAVING count(store_code) >= 10 ORDER BY total_no_stores DESC, locality ASC NULLS LAST")

STAFF_BY_COUNTRY_SQL = _with(CLEAN_STORES_CTE) + (
    "SELECT CAST(sum(staff_numbers) AS BIGINT) AS total_staff_numbers, country_code FROM clean_stores "
    "GROUP BY country_code ORDER BY total_staff_numbers DESC NULLS FIRST, country_code ASC NULLS LAST")

TOP_SALES_MONTHS_SQL = _with(CLEAN_PRODUCTS_CTE, CLEAN_DATES_CTE, CLEAN_ORDERS_CTE) + (
    "SELECT CAST(sum(o.product_quantity * p.product_price) AS DOUBLE) AS total_sales, "
    "TRY_CAST(d.month AS DOUBLE) AS month FROM clean_orders o JOIN product_dim p USING (product_code) "
    "JOIN date_dim d ON lower(o.date_uuid) = d.date_key GROUP BY 2 "
    "ORDER BY total_sales DESC, month ASC NULLS LAST LIMIT 6")

WEB_VS_OFFLINE_SQL = _with(CLEAN_STORES_CTE, CLEAN_ORDERS_CTE) + (
    "SELECT count(o.product_quantity) AS numbers_of_sales, CAST(sum(o.product_quantity) AS BIGINT) "
    "AS product_quantity_count, CASE WHEN s.store_type = 'Web Portal' THEN 'Web' ELSE 'Offline' END AS location "
    "FROM clean_orders o JOIN store_dim s USING (store_code) GROUP BY location ORDER BY location DESC")

STORE_TYPE_SHARE_SQL = _with(CLEAN_STORES_CTE, CLEAN_PRODUCTS_CTE, CLEAN_ORDERS_CTE) + (
    "SELECT store_type, CAST(round(revenue, 2) AS DOUBLE) AS total_sales, "
    "round(CAST(revenue AS DOUBLE) * 100 / CAST(sum(revenue) OVER () AS DOUBLE), 2) AS percentage_total "
    "FROM (SELECT s.store_type, sum(o.product_quantity * p.product_price) AS revenue FROM clean_orders o "
    "JOIN store_dim s USING (store_code) JOIN product_dim p USING (product_code) GROUP BY s.store_type) "
    "ORDER BY revenue DESC, store_type ASC NULLS LAST")

BEST_MONTH_PER_YEAR_SQL = _with(CLEAN_PRODUCTS_CTE, CLEAN_DATES_CTE, CLEAN_ORDERS_CTE) + (
    "SELECT CAST(round(revenue, 2) AS DOUBLE) AS total_sales, month, year FROM ("
    "SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, month ASC NULLS LAST) AS rn FROM ("
    "SELECT d.year, TRY_CAST(d.month AS DOUBLE) AS month, sum(o.product_quantity * p.product_price) AS revenue "
    "FROM clean_orders o JOIN product_dim p USING (product_code) JOIN date_dim d ON lower(o.date_uuid) = d.date_key "
    "GROUP BY 1, 2)) WHERE rn = 1 ORDER BY revenue DESC, year ASC NULLS LAST LIMIT 10")

COUNTRY_STORE_SALES_SQL = _with(CLEAN_STORES_CTE, CLEAN_PRODUCTS_CTE, CLEAN_ORDERS_CTE) + (
    "SELECT CAST(round(sum(o.product_quantity * p.product_price), 2) AS DOUBLE) AS total_sales, s.store_type, "
    "s.country_code FROM clean_orders o JOIN store_dim s USING (store_code) JOIN product_dim p USING (product_code) "
    "WHERE s.country_code = 'DE' GROUP BY s.store_type, s.country_code "
    "ORDER BY total_sales ASC, store_type ASC NULLS LAST")

TIME_BETWEEN_SALES_SQL = _with(CLEAN_DATES_CTE, CLEAN_ORDERS_CTE, GAP_LINES_CTE) + (
    "SELECT year, 'hours: ' || (m // 3600000000 % 24) || '  minutes: ' || (m // 60000000 % 60) "
    "|| '  seconds: ' || ((m % 60000000 + 500000) // 1000000) || '  milliseconds: ' || ((m % 60000000 + 500) // 1000) "
    "AS actual_time_taken FROM (SELECT year, CAST(round(CAST(sum(gap) AS DOUBLE) / count(gap)) AS BIGINT) AS m "
    "FROM line_gaps GROUP BY year) ORDER BY m DESC NULLS LAST, year ASC LIMIT 5")

MEAN_GAP_BY_YEAR_SQL = _with(CLEAN_DATES_CTE, CLEAN_ORDERS_CTE, GAP_LINES_CTE) + (
    "SELECT year, count(*) AS lines, count(gap) AS gaps, "
    "CASE WHEN count(gap) > 0 THEN CAST(sum(gap) AS DOUBLE) / count(gap) / 1000000 END AS mean_gap_seconds, "
    "CAST(floor(CAST(sum(gap) AS DOUBLE) / count(gap) / 1000000 / 3600) AS BIGINT) AS total_hours "
    "FROM line_gaps GROUP BY year")

SALES_BY_TIME_PERIOD_SQL = _with(CLEAN_PRODUCTS_CTE, CLEAN_DATES_CTE, CLEAN_ORDERS_CTE) + (
    "SELECT d.time_period, count(*) AS lines, CAST(sum(o.product_quantity) AS BIGINT) AS units, "
    "CAST(sum(o.product_quantity * p.product_price) AS DOUBLE) AS revenue FROM clean_orders o "
    "JOIN product_dim p USING (product_code) JOIN date_dim d ON lower(o.date_uuid) = d.date_key "
    "GROUP BY d.time_period")

WEIGHTS_IN_KG_SQL = "SELECT \"index\", weight, " + _kilograms("weight") + " AS weight_kg FROM product_records"

NORMALIZED_PHONES_SQL = (
    "SELECT \"index\", served AS country, phone_number, CASE WHEN served IN ('DE', 'GB', 'US') THEN "
    + _phone("phone_number", "served") + " END AS phone FROM (SELECT *, replace(country_code, 'GGB', 'GB') "
    "AS served FROM legacy_users)")

PARSED_TIMES_SQL = (
    "SELECT date_uuid, timestamp, " + _time("timestamp") + " AS time_of_day, "
    + ", ".join(f"CASE WHEN {_time('timestamp')} IS NOT NULL THEN {_time_part('timestamp', i)} END AS {n}"
                for i, n in ((1, "hour"), (2, "minute"), (3, "second")))
    + " FROM date_details")

MIXED_DATES_SQL = (
    "SELECT \"index\", " + _mixed_date("date_of_birth") + " AS date_of_birth, "
    + _mixed_date("join_date") + " AS join_date FROM legacy_users")

AVAILABILITY_FLAGS_SQL = (
    "SELECT \"index\", removed, CASE removed WHEN 'Still_available' THEN true WHEN 'Removed' THEN false END "
    "AS still_available FROM product_records")

RENUMBERED_USERS_SQL = (
    "SELECT \"index\", row_number() OVER (ORDER BY \"index\") - 1 AS new_index FROM legacy_users "
    "WHERE replace(country_code, 'GGB', 'GB') IN ('DE', 'GB', 'US')")

DUPLICATE_ORDER_LINES_SQL = (
    "SELECT \"index\", count(*) AS copies FROM orders_table GROUP BY ALL HAVING count(*) > 1")

CLEAN_ORDERS_SQL = _with(CLEAN_ORDERS_CTE) + "SELECT * FROM clean_orders"

CLEAN_DATE_TIMES_SQL = _with(CLEAN_DATES_CTE) + "SELECT * FROM clean_dates"

RAW_STORE_RECORDS_SQL = _with(RAW_STORES_CTE) + "SELECT * FROM raw_stores"

LENIENT_STORE_NUMBERS_SQL = _with(RAW_STORES_CTE) + (
    "SELECT store_id, " + _number("staff_numbers") + " AS staff, " + _number("latitude") + " AS latitude, "
    + _number("longitude") + " AS longitude FROM raw_stores")

CLEAN_STORES_SQL = _with(CLEAN_STORES_CTE) + "SELECT * FROM clean_stores"

CLEAN_PRODUCTS_SQL = _with(CLEAN_PRODUCTS_CTE) + "SELECT * FROM clean_products"

ENRICHED_PRODUCTS_SQL = _with(CLEAN_PRODUCTS_CTE) + "SELECT * FROM enriched_products"

STORE_CHANNELS_SQL = _with(CLEAN_STORES_CTE) + (
    "SELECT \"index\", store_code, store_type, CASE WHEN store_type = 'Web Portal' THEN 'Web' ELSE 'Offline' END "
    "AS channel FROM clean_stores")

STORE_VERSIONS_SQL = (
    "SELECT store_id, count(DISTINCT body) AS versions, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch "
    "FROM store_responses WHERE status = 200 GROUP BY store_id HAVING count(DISTINCT body) >= 2")

# --- the sales star and its breakdowns ------------------------------------------------

def _instant(prefix: str = "") -> str:
    p = prefix
    return (f"make_timestamp(CAST({p}year AS BIGINT), CAST({p}month AS BIGINT), CAST({p}day AS BIGINT), "
            f"CAST(substr({p}timestamp, 1, 2) AS BIGINT), CAST(substr({p}timestamp, 4, 2) AS BIGINT), "
            f"CAST(substr({p}timestamp, 7, 2) AS DOUBLE))")


_INSTANT = _instant()

STAR_LINES_CTE = ", ".join([CLEAN_STORES_CTE, CLEAN_PRODUCTS_CTE, CLEAN_DATES_CTE, CLEAN_ORDERS_CTE]) + (
    ", instant_dim AS (SELECT lower(date_uuid) AS date_key, min(" + _INSTANT + ") AS sale_instant "
    "FROM clean_dates GROUP BY 1), "
    "star AS (SELECT o.\"index\", i.sale_instant, lower(o.user_uuid) AS user_uuid, o.store_code, s.store_type, "
    "s.country_code, o.product_code, p.category, p.weight_class, o.product_quantity, p.product_price, "
    "CAST(o.product_quantity * p.product_price AS DECIMAL(22,2)) AS revenue, o.card_number "
    "FROM clean_orders o JOIN instant_dim i ON lower(o.date_uuid) = i.date_key "
    "JOIN store_dim s USING (store_code) JOIN product_dim p USING (product_code))")

_TOTALS = ("count(*) AS lines, CAST(sum(product_quantity) AS BIGINT) AS units, "
           "CAST(sum(revenue) AS DOUBLE) AS revenue")

SALES_STAR_LINES_SQL = _with(STAR_LINES_CTE) + (
    "SELECT \"index\", sale_instant, user_uuid, store_code, store_type, country_code, product_code, category, "
    "weight_class, product_quantity, product_price, revenue FROM star")

DAILY_SALES_SQL = _with(STAR_LINES_CTE) + (
    "SELECT CAST(sale_instant AS DATE) AS sale_date, " + _TOTALS + " FROM star GROUP BY 1")

REVENUE_BY_WEIGHT_CLASS_SQL = _with(STAR_LINES_CTE) + (
    "SELECT weight_class, " + _TOTALS + " FROM star GROUP BY 1")

REVENUE_BY_COUNTRY_MONTH_SQL = _with(STAR_LINES_CTE) + (
    "SELECT country_code, CAST(year(sale_instant) AS INTEGER) AS year, CAST(month(sale_instant) AS INTEGER) AS month, "
    + _TOTALS + " FROM star GROUP BY 1, 2, 3")

REVENUE_BY_CATEGORY_SQL = _with(STAR_LINES_CTE) + (
    "SELECT category, CAST(sum(product_quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DOUBLE) AS revenue, "
    "CAST(sum(revenue) AS DOUBLE) * 100 / CAST(sum(sum(revenue)) OVER () AS DOUBLE) AS share_pct "
    "FROM star GROUP BY 1")

TOP_PRODUCTS_BY_REVENUE_SQL = _with(STAR_LINES_CTE) + (
    "SELECT CAST(row_number() OVER (ORDER BY sum(revenue) DESC, product_code) AS INTEGER) AS rank, product_code, "
    "CAST(sum(product_quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DOUBLE) AS revenue FROM star "
    "GROUP BY product_code ORDER BY rank LIMIT 10")

CUSTOMER_REVENUE_SQL = _with(STAR_LINES_CTE) + (
    "SELECT user_uuid, " + _TOTALS + ", min(sale_instant) AS first_sale, max(sale_instant) AS last_sale "
    "FROM star WHERE user_uuid IS NOT NULL GROUP BY 1")

STORE_REVENUE_RANK_SQL = _with(STAR_LINES_CTE) + (
    "SELECT country_code, store_code, CAST(sum(revenue) AS DOUBLE) AS revenue, "
    "CAST(rank() OVER (PARTITION BY country_code ORDER BY sum(revenue) DESC) AS INTEGER) AS rank_in_country "
    "FROM star GROUP BY 1, 2")

MONTHLY_REVENUE_RUNNING_TOTAL_SQL = _with(STAR_LINES_CTE) + (
    "SELECT year, month, CAST(revenue AS DOUBLE) AS revenue, CAST(sum(revenue) OVER (PARTITION BY year "
    "ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS year_to_date FROM ("
    "SELECT CAST(year(sale_instant) AS INTEGER) AS year, CAST(month(sale_instant) AS INTEGER) AS month, "
    "sum(revenue) AS revenue FROM star GROUP BY 1, 2)")

YEARLY_REVENUE_GROWTH_SQL = _with(STAR_LINES_CTE) + (
    "SELECT y.year, CAST(y.revenue AS DOUBLE) AS revenue, CAST(p.revenue AS DOUBLE) AS previous_revenue, "
    "CASE WHEN p.revenue <> 0 THEN CAST(y.revenue - p.revenue AS DOUBLE) * 100 / CAST(p.revenue AS DOUBLE) END "
    "AS growth_pct FROM (SELECT CAST(year(sale_instant) AS INTEGER) AS year, sum(revenue) AS revenue FROM star "
    "GROUP BY 1) y LEFT JOIN (SELECT CAST(year(sale_instant) AS INTEGER) AS year, sum(revenue) AS revenue "
    "FROM star GROUP BY 1) p ON p.year = y.year - 1")

WEB_SHARE_BY_YEAR_SQL = _with(STAR_LINES_CTE) + (
    "SELECT CAST(year(sale_instant) AS INTEGER) AS year, count(*) FILTER (WHERE store_type = 'Web Portal') "
    "AS web_lines, count(*) FILTER (WHERE store_type IS DISTINCT FROM 'Web Portal') AS offline_lines, "
    "CASE WHEN sum(revenue) <> 0 THEN CAST(COALESCE(sum(revenue) FILTER (WHERE store_type = 'Web Portal'), 0) "
    "AS DOUBLE) * 100 / CAST(sum(revenue) AS DOUBLE) END AS web_revenue_pct FROM star GROUP BY 1")

REPEAT_BUYERS_BY_YEAR_SQL = _with(STAR_LINES_CTE) + (
    "SELECT year, count(*) AS buyers, count(*) FILTER (WHERE instants >= 2) AS repeat_buyers FROM ("
    "SELECT CAST(year(sale_instant) AS INTEGER) AS year, user_uuid, count(DISTINCT sale_instant) AS instants "
    "FROM star WHERE user_uuid IS NOT NULL GROUP BY 1, 2) GROUP BY year")

LOCALITY_REVENUE_SQL = _with(STAR_LINES_CTE) + (
    "SELECT d.locality, count(DISTINCT s.store_code) AS stores, CAST(sum(s.revenue) AS DOUBLE) AS revenue "
    "FROM star s JOIN store_dim d USING (store_code) GROUP BY d.locality")

REVENUE_PER_STAFF_SQL = _with(STAR_LINES_CTE) + (
    "SELECT s.store_code, d.staff_numbers, CAST(sum(s.revenue) AS DOUBLE) AS revenue, "
    "CASE WHEN d.staff_numbers <> 0 THEN CAST(sum(s.revenue) AS DOUBLE) / d.staff_numbers END AS revenue_per_staff "
    "FROM star s JOIN store_dim d USING (store_code) GROUP BY s.store_code, d.staff_numbers")

STORE_OPENING_DECADE_REVENUE_SQL = _with(STAR_LINES_CTE) + (
    "SELECT CAST(floor(year(d.opening_date) / 10) * 10 AS INTEGER) AS decade, count(DISTINCT s.store_code) AS stores, "
    "CAST(sum(s.revenue) AS DOUBLE) AS revenue FROM star s JOIN store_dim d USING (store_code) GROUP BY 1")

REMOVED_PRODUCT_SALES_SQL = _with(STAR_LINES_CTE) + (
    "SELECT s.product_code, count(*) AS lines, CAST(sum(s.product_quantity) AS BIGINT) AS units, "
    "CAST(sum(s.revenue) AS DOUBLE) AS revenue, max(s.sale_instant) AS last_sale FROM star s "
    "JOIN product_dim p USING (product_code) WHERE p.still_available = false GROUP BY s.product_code")

HOURLY_SALES_PROFILE_SQL = _with(CLEAN_DATES_CTE, CLEAN_ORDERS_CTE) + (
    "SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS lines, CAST(sum(product_quantity) AS BIGINT) AS units, "
    "count(*) * 100.0 / sum(count(*)) OVER () AS line_share_pct FROM (SELECT o.product_quantity, "
    + _instant("d.") + " AS ts FROM clean_orders o JOIN clean_dates d "
    "ON lower(o.date_uuid) = lower(d.date_uuid)) GROUP BY 1")

SALE_INSTANTS_SQL = _with(CLEAN_DATES_CTE) + (
    "SELECT date_uuid, year, " + _INSTANT + " AS sale_instant FROM clean_dates")

def _uuid_columns(col: str) -> str:
    hyphenated = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
    bare = "[0-9a-fA-F]{32}"
    valid = (f"(regexp_full_match({col}, '{hyphenated}') OR regexp_full_match({col}, '{bare}') "
             f"OR regexp_full_match({col}, '\\{{{hyphenated}\\}}') OR regexp_full_match({col}, '\\{{{bare}\\}}'))")
    hex32 = f"lower(regexp_replace({col}, '[{{}}-]', '', 'g'))"
    canonical = (f"substr({hex32}, 1, 8) || '-' || substr({hex32}, 9, 4) || '-' || substr({hex32}, 13, 4) || '-' "
                 f"|| substr({hex32}, 17, 4) || '-' || substr({hex32}, 21, 12)")
    return f"CASE WHEN {valid} THEN {canonical} END AS {col}_canonical, {valid} AS {col}_valid"


CANONICAL_UUIDS_SQL = (
    "SELECT \"index\", user_uuid, " + _uuid_columns("user_uuid") + ", " + _uuid_columns("date_uuid")
    + " FROM orders_table")

# --- customers, weight classes and per-line gaps ---------------------------------------

_USER_TEXT = ("first_name", "last_name", "company", "email_address", "address", "country")
_SERVED = "replace(country_code, 'GGB', 'GB')"

CLEAN_USERS_CTE = (
    "served_users AS (SELECT \"index\", first_name, last_name, " + _mixed_date("date_of_birth") + " AS date_of_birth, "
    "company, email_address, address, country, " + _SERVED + " AS country_code, " + _phone("phone_number", _SERVED)
    + " AS phone_number, " + _mixed_date("join_date") + " AS join_date, user_uuid FROM legacy_users "
    "WHERE " + _SERVED + " IN ('DE', 'GB', 'US')), "
    "clean_users AS (SELECT row_number() OVER (ORDER BY \"index\") - 1 AS \"index\", first_name, last_name, "
    "date_of_birth, company, email_address, address, country, country_code, phone_number, join_date, user_uuid "
    "FROM served_users WHERE " + " AND ".join(
        f"{c} IS NOT NULL" for c in ("\"index\"", *_USER_TEXT, "date_of_birth", "country_code", "phone_number",
                                     "join_date", "user_uuid")) + ")")

CLEAN_USERS_SQL = _with(CLEAN_USERS_CTE) + "SELECT * FROM clean_users"

USERS_BY_COUNTRY_SQL = _with(CLEAN_USERS_CTE) + (
    "SELECT country_code, count(*) AS users, min(join_date) AS first_join, max(join_date) AS last_join "
    "FROM clean_users GROUP BY country_code")

JOIN_YEAR_COHORTS_SQL = _with(STAR_LINES_CTE, CLEAN_USERS_CTE) + (
    "SELECT CAST(year(u.join_date) AS INTEGER) AS join_year, CAST(year(s.sale_instant) AS INTEGER) AS sale_year, "
    "count(DISTINCT s.user_uuid) AS customers, CAST(sum(s.revenue) AS DOUBLE) AS revenue FROM star s "
    "JOIN (SELECT lower(user_uuid) AS user_uuid, min(join_date) AS join_date FROM clean_users GROUP BY 1) u "
    "USING (user_uuid) GROUP BY 1, 2")

WEIGHT_CLASSES_SQL = _with(CLEAN_PRODUCTS_CTE) + "SELECT \"index\", weight, weight_class FROM enriched_products"

PREVIOUS_SALE_GAP_SQL = _with(CLEAN_DATES_CTE, CLEAN_ORDERS_CTE) + (
    "SELECT ts AS sale_instant, lag(ts) OVER (ORDER BY ts) AS previous_instant, "
    "CAST((epoch_us(ts) - epoch_us(lag(ts) OVER (ORDER BY ts))) / 1000000 AS BIGINT) AS gap_seconds "
    "FROM (SELECT " + _instant("d.") + " AS ts FROM clean_orders o JOIN clean_dates d "
    "ON lower(o.date_uuid) = lower(d.date_uuid))")
