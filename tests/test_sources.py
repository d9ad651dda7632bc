"""Sources: card page text, the store API log, file exports and create-once writes."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from shopfloor.sources import sinks
from shopfloor.sources.card_pages import CARD_HEADER, assemble_card_table
from shopfloor.sources.rest import fetch_item_responses
from shopfloor.sources.store_api import parse_store_responses, store_versions


def test_assemble_card_table_odd_pages(spark):
    # Made-up card numbers for the test.
    page1 = "\n".join([CARD_HEADER, '4000123,09/26,"Visa, Inc",2020-01-02', "NULL,NULL,NULL,NULL",
                       "", "??5000,13/26,Maestro", CARD_HEADER, ""])
    page2 = "\n".join([CARD_HEADER, '"600""1",01/69,JCB,  ', "7000,02/27,Amex,,"])
    pages = spark.createDataFrame([("doc", 1, page1), ("doc", 1, page1), ("doc", 2, page2)],
                                  "doc_id string, page int, text string")
    got = sorted(tuple(r) for r in assemble_card_table(pages).collect())
    assert got == [
        ("doc", 1, 2, "4000123", "09/26", "Visa, Inc", "2020-01-02"),
        ("doc", 1, 3, None, None, None, None),
        ("doc", 1, 5, "??5000", "13/26", "Maestro", None),
        ("doc", 2, 2, '600"1', "01/69", "JCB", "  "),
        ("doc", 2, 3, "7000", "02/27", "Amex", None),
    ]


def _responses(spark):
    t = dt.datetime(2023, 1, 5, 9)
    body = lambda i, staff: json.dumps({"index": i, "address": None, "longitude": "N/A", "lat": None,
                                        "locality": "Bonn", "store_code": f"S{i}", "staff_numbers": staff,
                                        "opening_date": "2001-01-01", "store_type": "Local",
                                        "latitude": "1.5", "country_code": "DE", "continent": "eeEurope"})
    data = [(0, t, 200, body(0, "12")), (0, t, 200, body(0, "12")),
            (1, t, 503, json.dumps({"message": "busy"})), (1, t + dt.timedelta(seconds=5), 200, body(1, "1J5")),
            (2, t, 200, body(2, "7")), (2, t + dt.timedelta(seconds=9), 200, body(2, "8")),
            (3, t, 500, json.dumps({"message": "error"}))]
    return spark.createDataFrame(data, "store_id long, fetched_at timestamp_ntz, status int, body string")


def test_parse_store_responses_latest_success_wins(spark):
    got = {r["store_id"]: r for r in parse_store_responses(_responses(spark)).collect()}
    assert sorted(got) == [0, 1, 2]
    assert got[2]["staff_numbers"] == "8" and got[1]["staff_numbers"] == "1J5"
    assert got[0]["address"] is None and got[0]["index"] == 0 and got[0]["longitude"] == "N/A"


def test_store_versions(spark):
    got = [tuple(r)[:2] for r in store_versions(_responses(spark)).collect()]
    assert got == [(2, 2)]


def test_fetch_item_responses_retries_and_lands_every_attempt(spark, scratch):
    count_file = os.path.join(scratch, "count.json")
    with open(count_file, "w") as handle:
        handle.write(json.dumps({"number_stores": 3}))
    for i in range(3):
        with open(os.path.join(scratch, f"store_{i}"), "w") as handle:
            handle.write(json.dumps({"index": i}))
    log = fetch_item_responses(spark, "file://" + count_file, "file://" + os.path.join(scratch, "store_"),
                               headers={"x-api-key": "made-up"}, partitions=2, attempts=2, backoff=0)
    got = sorted((r["store_id"], r["status"], r["body"]) for r in log.collect())
    assert got == [(i, 200, json.dumps({"index": i})) for i in range(3)]
    assert "x-api-key" not in ",".join(log.columns)


def test_write_table_once_refuses_second_write(spark, scratch):
    df = spark.createDataFrame([(0, "a"), (0, "a"), (1, None)], "index long, v string")
    target = os.path.join(scratch, "table")
    first = sinks.write_table_once(df, target)
    with pytest.raises(sinks.TableExistsError):
        sinks.write_table_once(df.where(F.lit(False)), target)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert first.columns == ["index", "v"]
