"""A warehouse loaded in deliveries equals one built at once, also after a stop."""

import pytest
from pyspark.sql import functions as F

from shopfloor.plans import refresh, warehouse
from shopfloor.sources.tables import RAW_TABLES, read_table


def rows(df):
    return sorted((tuple(x) for x in df.collect()), key=str)


def test_deliveries_equal_one_build_and_survive_a_stop(spark, data_dir, scratch, monkeypatch):
    raw = {name: read_table(spark, f"{data_dir}/sf0.001", name) for name in RAW_TABLES}
    late = {name: F.xxhash64(df.columns[0] if name != "card_pages" else "page") % 3 == 0 for name, df in raw.items()}
    first = {name: df.where(~late[name]) for name, df in raw.items()}
    second = {name: df.where(late[name]) for name, df in raw.items()}
    # A page that arrives in both deliveries counts once.
    second["card_pages"] = second["card_pages"].unionByName(first["card_pages"].where("page = 2"))
    target = f"{scratch}/warehouse"
    before = rows(refresh.load_delivery(spark, first, target, "first"))

    # The load stops while it writes its last table; readers still see the first delivery.
    report = warehouse.load_report
    monkeypatch.setattr(warehouse, "load_report", lambda *tables: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        refresh.load_delivery(spark, second, target, "second")
    assert refresh.loaded_deliveries(spark, target) == ["first"]
    assert rows(refresh.read_warehouse(spark, target)["load_report"]) == before

    # Going on needs no cleaning again: nothing but the missing table is worked out.
    monkeypatch.setattr(warehouse, "load_report", report)
    monkeypatch.setattr(warehouse, "key_violations", lambda tables: 1 / 0)
    refresh.load_delivery(spark, second, target, "second")
    monkeypatch.undo()
    again = refresh.load_delivery(spark, second, target, "second")
    assert refresh.loaded_deliveries(spark, target) == ["first", "second"]

    at_once = warehouse.build_warehouse(spark, raw, f"{scratch}/at_once")
    assert rows(again) == rows(at_once)
    tables = refresh.read_warehouse(spark, target)
    for name in (*warehouse.STAR_TABLES, "violations"):
        built = spark.read.parquet(f"{scratch}/at_once/{name}")
        assert rows(tables[name].select(built.columns)) == rows(built), name
