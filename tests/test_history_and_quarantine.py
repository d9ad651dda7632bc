"""Store versions, rejected source rows and gaps between interleaved years."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shopfloor.plans import cleaning, timing
from shopfloor.plans.quarantine import rejected_source_rows
from shopfloor.sources.card_pages import assemble_card_table
from shopfloor.sources.store_api import parse_store_responses, store_history
from shopfloor.sources.tables import read_table


def test_a_return_to_old_values_starts_a_version(spark):
    # Made-up answers of one store over three days, and one store that never answers.
    at = lambda day, hour: dt.datetime(2023, 1, day, hour)
    body = lambda staff: json.dumps({"index": 1, "store_code": "S", "staff_numbers": staff})
    rows = [(1, at(1, 1), 200, body("5")), (1, at(1, 2), 500, "{}"), (1, at(1, 3), 200, body("5")),
            (1, at(2, 1), 200, body("5")), (1, at(2, 2), 200, body("6")), (1, at(3, 1), 200, body("5")),
            (1, at(3, 1), 200, body("5")), (2, at(1, 1), 500, "{}")]
    found = store_history(spark.createDataFrame(rows, "store_id bigint, fetched_at timestamp_ntz, status int, body string"))
    assert sorted((x.store_id, x.version, x.valid_from, x.valid_to, x.staff_numbers) for x in found.collect()) == [
        (1, 1, at(1, 1), at(2, 2), "5"), (1, 2, at(2, 2), at(3, 1), "6"), (1, 3, at(3, 1), None, "5")]


def test_current_versions_are_the_raw_stores(spark, data_dir):
    responses = read_table(spark, f"{data_dir}/odd", "store_responses")
    current = store_history(responses).where("valid_to is null").drop("version", "valid_from", "valid_to")
    stores = parse_store_responses(responses)
    assert sorted(map(str, current.collect())) == sorted(map(str, stores.select(current.columns).collect()))


def test_rejected_and_kept_rows_are_the_whole_source(spark, data_dir):
    read = lambda name: read_table(spark, f"{data_dir}/odd", name)
    users, products, dates = read("legacy_users"), read("product_records"), read("date_details")
    cards, stores = assemble_card_table(read("card_pages")), parse_store_responses(read("store_responses"))
    rejected = rejected_source_rows(users, cards, stores, products, dates).cache()
    assert rejected.where("column_name = 'phone_number'").count() == 0
    records = {name: {x.record for x in rejected.where(F.col("source_name") == name).collect()}
               for name in ("legacy_users", "product_records", "store_responses", "card_pages")}
    kept = {"legacy_users": (users, cleaning.complete_users(users)),
            "product_records": (products, cleaning.clean_products(products))}
    for name, (source, clean) in kept.items():
        everything = {str(x[0]) for x in source.select("index").collect()}
        assert records[name] == everything - {str(x[0]) for x in clean.select("index").collect()}, name
    served = {str(x[0]) for x in cleaning.report_stores(stores).select("store_id").collect()}
    assert records["store_responses"] == {str(x[0]) for x in stores.select("store_id").collect()} - served
    assert len(records["card_pages"]) == cards.count() - cleaning.clean_cards(cards).count()


def test_every_value_that_drops_a_row_is_reported(spark):
    users = spark.createDataFrame(
        [(1, "Ann", "1 May 2000", None, "GGB"), (2, None, "soon", "12", "FR"), (3, None, "2000-01-01", "12", "DE")],
        "index bigint, first_name string, date_of_birth string, phone_number string, country_code string")
    users = users.withColumn("join_date", F.lit("2001-01-01"))
    nothing = spark.createDataFrame([], "index bigint, weight string, doc_id string, page int, line int, card_number string, "
                                    "expiry_date string, card_provider string, date_payment_confirmed string, "
                                    "store_id bigint, country_code string, date_uuid string, timestamp string")
    found = rejected_source_rows(users, nothing, nothing, nothing.select("index", "weight"), nothing.select("date_uuid", "timestamp"))
    assert sorted((tuple(x) for x in found.collect()), key=str) == [
        ("legacy_users", "2", "country_code", "FR", 1), ("legacy_users", "2", "date_of_birth", "soon", 1),
        ("legacy_users", "2", "first_name", None, 1), ("legacy_users", "3", "first_name", None, 1)]


def test_year_texts_that_mean_one_year_share_its_gaps(spark):
    """Sales on 1, 2, 6 and 7 January by turns under two texts: gaps of 1, 4 and 1 days."""
    day = lambda n: dt.datetime(2014, 1, n)
    lines = spark.createDataFrame([("2014", day(1)), ("2014 ", day(2)), ("2014", day(6)), ("2014 ", day(7)),
                                   ("2014 ", day(7)), ("2015", dt.datetime(2015, 1, 7))], "year string, sale_instant timestamp_ntz")
    found = {x.year: (x.lines, x.gaps, x.mean_gap_seconds) for x in timing.mean_gap_by_year(lines).collect()}
    assert found == {"2014": (2, 1, 4 * 86400.0), "2014 ": (3, 3, 2 * 86400.0 / 3), "2015": (1, 1, 365 * 86400.0)}
