"""Type, null, primary-key and foreign-key checks on small hand-built tables."""

from shopfloor.operators import integrity

GOOD = "0f8fad5b-d9cb-469f-a165-70867728950e"


def test_type_violations(spark):
    df = spark.createDataFrame(
        [(GOOD.upper(), 40000.0, "GBR", "2020-13-01"), ("abc", 5.0, "GB", "1/2/2020"),
         (None, None, None, None), ("abc", 12.5, "GB", "2020-01-02")],
        "user_uuid string, staff_numbers double, country_code string, date_added string")
    rules = integrity.rules_for(df, ["country_code"])
    got = sorted(tuple(r) for r in integrity.type_violations_of(df, "t", rules).collect())
    assert got == [("t", "country_code", "varchar(2)", "GBR", 1),
                   ("t", "date_added", "date", "2020-13-01", 1),
                   ("t", "staff_numbers", "smallint", "40000.0", 1),
                   ("t", "user_uuid", "uuid", "abc", 2)]


def test_null_and_primary_key_violations(spark):
    df = spark.createDataFrame([("A",), ("a",), (None,), ("b",), ("b",)], "user_uuid string")
    nulls = [tuple(r) for r in integrity.null_violations_of(df, "dim_users", ["user_uuid"]).collect()]
    assert nulls == [("dim_users", "user_uuid", 1)]
    keys = sorted(tuple(r) for r in integrity.primary_key_violations_of(df, "dim_users", "user_uuid").collect())
    assert keys == [("dim_users", "a", 2), ("dim_users", "b", 2)]


def test_foreign_key_violations_and_impact(spark):
    fact = spark.createDataFrame(
        [("S1", 1), ("S1", 2), ("S9", 3), ("S9", 4), (None, 5), ("s1", 6)],
        "store_code string, product_quantity long")
    dim = spark.createDataFrame([("S1",), ("S2",)], "store_code string")
    links = [("store_code", dim, "store_code")]
    got = sorted(tuple(r) for r in integrity.foreign_key_violations_of(fact, links).collect())
    assert got == [("store_code", "S9", 2), ("store_code", "s1", 1)]
    impact = [tuple(r) for r in integrity.unmatched_impact_of(fact, links).collect()]
    assert impact == [("store_code", 1, 3, 13)]
