"""Values at the edge of each rule, with answers worked out by hand."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopfloor.functions.numbers import lenient_number, product_price
from shopfloor.functions.uuids import canonical_uuid, is_uuid
from shopfloor.operators.integrity import rules_for, type_violations_of
from shopfloor.plans import reports
from shopfloor.sources.rest import NO_ANSWER, fetch_item_responses, http_get
from shopfloor.streaming.tables import file_stream


def test_a_trailing_line_feed_is_not_part_of_a_number_or_uuid(spark):
    uuid = "0123456789abcdef0123456789abcdef"
    df = spark.createDataFrame([("34", uuid), ("34\n", uuid + "\n"), ("7d", f"{{{uuid}}}")], "n string, u string")
    got = df.select(lenient_number(F.col("n")), is_uuid(F.col("u")), canonical_uuid(F.col("u"))).collect()
    spelled = "01234567-89ab-cdef-0123-456789abcdef"
    assert [tuple(r) for r in got] == [(34.0, True, spelled), (None, False, None), (None, True, spelled)]


def test_a_price_is_typed_or_reported_never_neither(spark):
    prices = ["£10.45", "£12345678901.00", "£ 10.00", "n/a", None]
    df = spark.createDataFrame([(p,) for p in prices], "product_price string")
    typed = [r[0] for r in df.select(product_price(F.col("product_price"))).collect()]
    assert typed == [Decimal("10.45"), None, None, None, None]
    reported = {r["value"] for r in type_violations_of(df, "dim_products", rules_for(df, ())).collect()}
    assert reported == set(prices[1:4])


def test_store_type_share_rounds_once(spark):
    stores = spark.createDataFrame([(0, "a", "Local"), (1, "b", "Outlet")], "index long, store_code string, store_type string")
    products = spark.createDataFrame([(0, "p", Decimal("0.01"))], "index long, product_code string, product_price decimal(12,2)")
    orders = spark.createDataFrame([("a", "p", 1234499995), ("b", "p", 8765500005)],
                                   "store_code string, product_code string, product_quantity bigint")
    got = {r["store_type"]: r["percentage_total"] for r in reports.store_type_share(orders, stores, products).collect()}
    assert got == {"Local": 12.34, "Outlet": 87.66}


def _answers(failures):
    """A made-up store API: answers the count, and each store after some failed attempts."""
    tried = {}

    def get(url, headers, timeout):
        tried[url] = tried.get(url, 0) + 1
        return (200, "{}") if tried[url] > failures else (NO_ANSWER, "refused")

    return get


def test_failed_connections_are_retried_and_lasting_ones_fail_the_job(spark, scratch):
    count = os.path.join(scratch, "count.json")
    with open(count, "w") as handle:
        handle.write('{"number_stores": 2}')
    fetch = lambda failures: fetch_item_responses(spark, "file://" + count, "store/", partitions=2, attempts=3, backoff=0, get=_answers(failures))
    log = sorted((r.store_id, r.status) for r in fetch(2).collect())
    assert log == [(i, status) for i in range(2) for status in (NO_ANSWER, NO_ANSWER, 200)]
    with pytest.raises(Exception, match="store [01] gave no usable answer"):
        fetch(3).collect()
    assert http_get("http://127.0.0.1:9/", {}, 1.0)[0] == NO_ANSWER


def test_streams_read_a_table_in_one_file_or_many(spark, scratch):
    rows = spark.range(100).repartition(5)
    rows.write.parquet(f"{scratch}/many.parquet")
    rows.coalesce(1).write.parquet(f"{scratch}/one")
    single = next(os.path.join(f"{scratch}/one", f) for f in os.listdir(f"{scratch}/one") if f.endswith(".parquet"))
    os.rename(single, f"{scratch}/single.parquet")
    for number, table in enumerate(("many", "single")):
        out = f"{scratch}/out{number}"
        query = (file_stream(spark, f"{scratch}/{table}.parquet").writeStream.format("parquet").option("path", out)
                 .option("checkpointLocation", f"{out}-state").trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.read.parquet(out).count() == 100
