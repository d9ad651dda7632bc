"""Golden cases for the column rules, including odd and malformed values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopfloor.functions.dates import parse_expiry, parse_mixed_date, parse_time, sale_instant
from shopfloor.functions.durations import format_duration
from shopfloor.functions.labels import availability_flag, sales_channel
from shopfloor.functions.numbers import lenient_number, to_smallint
from shopfloor.functions.phone import normalize_phone, repair_country_code
from shopfloor.functions.text import first_digit_run, strip_char
from shopfloor.functions.uuids import canonical_uuid, is_uuid
from shopfloor.functions.weights import weight_class, weight_to_kg


def apply(spark, values, fn, in_type="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {in_type}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_weight_to_kg(spark):
    cases = {"1.6kg": 1.6, "590g": 0.59, "500ml": 0.5, "77g .": 0.077, "16oz": 0.47312,
             "2 x 8oz": 0.47312, "12 x 100g": 0.0012, "2 x 1kg": 0.000002, "12 x 1000g": None,
             "XQ7ZK2PLMW": None, None: None, "heavy": None, "2.40kg": 2.4, "5mg": 0.000005,
             "40": 0.04, "3 kg": 3.0, "1.5lb": None}
    got = apply(spark, list(cases), weight_to_kg)
    for (raw, want), value in zip(cases.items(), got):
        if want is None:
            assert value is None, raw
        else:
            assert value == pytest.approx(want, rel=1e-9), raw


def test_weight_class_bounds(spark):
    got = apply(spark, [1.999, 2.0, 39.99, 40.0, 139.9, 140.0, None], weight_class, "double")
    assert got == ["Light", "Mid_Sized", "Mid_Sized", "Heavy", "Heavy", "Truck_Required", None]


def test_normalize_phone(spark):
    # Phone numbers made up for the test.
    cases = [("+49(0)30 901820", "DE", "+49 30901820"),
             ("020 7946 0018", "GGB", "+44 2079460018"),
             ("(020) 7946 0018", "GB", "+44 79460018"),
             ("+442079460018", "GB", "+44 442079460018"),
             ("001-202-555-0143x12", "US", "+1 1202555014312"),
             (None, "GB", "+44 None"),
             ("0123", "FR", None),
             ("0123", None, None)]
    df = spark.createDataFrame([(i, p, c) for i, (p, c, _) in enumerate(cases)], "i int, p string, c string")
    got = [r[0] for r in df.orderBy("i").select(
        normalize_phone(F.col("p"), repair_country_code(F.col("c")))).collect()]
    assert got == [want for _, _, want in cases]


def test_parse_mixed_date(spark):
    target = dt.date(1968, 10, 16)
    same = ["1968-10-16", "1968/10/16", "1968 October 16", "October 1968 16", "16/10/1968",
            "10/16/1968", "16 Oct 1968", "1968 OCT 16", "oct 1968 16", "16 october 1968"]
    got = apply(spark, same, parse_mixed_date)
    assert got == [target] * len(same)
    odd = ["03/02/2001", "31/02/2001", "NULL", None, " 1968-10-16", "XQ7ZK2PLMW", "1968-10-16 "]
    assert apply(spark, odd, parse_mixed_date) == [dt.date(2001, 2, 3), None, None, None, None, None, None]


def test_parse_expiry(spark):
    got = apply(spark, ["09/26", "01/68", "01/69", "13/26", "9/26", "00/26", "garbage", None, "09/2026"],
                parse_expiry)
    assert got == [dt.date(2026, 9, 1), dt.date(2068, 1, 1), dt.date(1969, 1, 1), None,
                   dt.date(2026, 9, 1), None, None, None, None]


def test_parse_time(spark):
    got = apply(spark, ["22:00:06", "7:5:3", "24:00:00", "23:60:00", "NULL", None, "12:00", "1:2:3:4"],
                parse_time)
    assert got == ["22:00:06", "07:05:03", None, None, None, None, None, None]


def test_sale_instant_rejects_impossible_dates(spark):
    ok = spark.createDataFrame([("2020", "2", "29", "7:5:3")], "y string, m string, d string, t string")
    got = ok.select(sale_instant(F.col("y"), F.col("m"), F.col("d"), F.col("t"))).first()[0]
    assert got == dt.datetime(2020, 2, 29, 7, 5, 3)
    bad = spark.createDataFrame([("2021", "2", "30", "01:00:00")], "y string, m string, d string, t string")
    with pytest.raises(Exception):
        bad.select(sale_instant(F.col("y"), F.col("m"), F.col("d"), F.col("t"))).collect()


def test_first_digit_run(spark):
    got = apply(spark, ["??4000123", "4000 1234", "0042", "NULL", None, "１２３"], first_digit_run)
    assert got == ["4000123", "4000", "0042", None, None, None]


def test_lenient_number(spark):
    got = apply(spark, ["34", "1e3", "-53.3", ".5", "J78", "1J5", "12d", "7F", "N/A", "NaN", "", None, " 34"],
                lenient_number)
    assert got == [34.0, 1000.0, -53.3, 0.5, None, None, None, None, None, None, None, None, None]


def test_to_smallint(spark):
    got = apply(spark, [12.5, 13.5, 32767.4, 40000.0, -32768.0, None], to_smallint, "double")
    assert got == [12, 14, 32767, None, -32768, None]


def test_strip_pound(spark):
    assert apply(spark, ["£10.45", "10.45£", "£", None], lambda c: strip_char(c, "£")) == \
        ["10.45", "10.45", "", None]


def test_labels(spark):
    assert apply(spark, ["Still_available", "Removed", "removed", None], availability_flag) == \
        [True, False, None, None]
    assert apply(spark, ["Web Portal", "web portal", "Local", None], sales_channel) == \
        ["Web", "Offline", "Offline", "Offline"]


def test_canonical_uuid(spark):
    good = "0f8fad5b-d9cb-469f-a165-70867728950e"
    cases = [good, good.upper(), good.replace("-", ""), "{" + good + "}", " " + good, "abc", None]
    assert apply(spark, cases, canonical_uuid) == [good, good, good, good, None, None, None]
    assert apply(spark, cases, is_uuid) == [True, True, True, True, False, False, None]


def test_format_duration(spark):
    day = 86_400_000_000
    cases = [1_800_500_000, 15 * day + 13 * 3_600_000_000, 59_999_600, 0]
    got = apply(spark, cases, format_duration, "long")
    assert got == ["hours: 0  minutes: 30  seconds: 1  milliseconds: 500",
                   "hours: 13  minutes: 0  seconds: 0  milliseconds: 0",
                   "hours: 0  minutes: 0  seconds: 60  milliseconds: 60000",
                   "hours: 0  minutes: 0  seconds: 0  milliseconds: 0"]
