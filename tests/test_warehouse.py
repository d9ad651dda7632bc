"""The warehouse build: written tables, violation report, load status and views."""

import uuid

from pyspark.sql import functions as F

from shopfloor.plans import warehouse
from shopfloor.sources.sinks import write_bucketed_table
from shopfloor.sources.tables import RAW_TABLES, read_table


def test_build_warehouse_writes_tables_and_reports(spark, scratch, data_dir):
    source = f"{data_dir}/sf0.001"
    raw = {name: read_table(spark, source, name) for name in RAW_TABLES}
    report = {r["table_name"]: (r["rows_written"], r["violations"])
              for r in warehouse.build_warehouse(spark, raw, scratch).collect()}
    assert set(report) == set(warehouse.STAR_TABLES)
    untyped = warehouse.untyped_tables(raw)
    for name, df in untyped.items():
        assert report[name][0] == df.count()
        assert spark.table(name).count() == df.count()
    assert "lat" not in spark.read.parquet(f"{scratch}/dim_store_details").columns
    assert dict(spark.read.parquet(f"{scratch}/dim_products").dtypes)["product_price"] == "decimal(12,2)"
    violations = spark.read.parquet(f"{scratch}/violations")
    per_table = {r["table_name"]: r["n"] for r in
                 violations.groupBy("table_name").agg(F.sum("n_rows").alias("n")).collect()}
    for name, (_, count) in report.items():
        assert count == per_table.get(name, 0)
    status = spark.read.parquet(f"{scratch}/load_status").first()
    assert status["status"] == ("failed" if sum(per_table.values()) else "succeeded")
    users = spark.read.parquet(f"{scratch}/dim_users")
    assert users.where(F.col("user_uuid") != F.lower("user_uuid")).count() == 0


def test_checks_do_not_depend_on_renumbering(spark, data_dir):
    raw = {name: read_table(spark, f"{data_dir}/sf0.01", name) for name in RAW_TABLES}
    with_index = warehouse.untyped_tables(raw, renumber=True)
    source_index = warehouse.untyped_tables(raw, renumber=False)
    for check in (warehouse.type_violations, warehouse.null_violations,
                  warehouse.primary_key_violations, warehouse.foreign_key_violations):
        a = sorted(map(tuple, check(with_index).collect()), key=str)
        b = sorted(map(tuple, check(source_index).collect()), key=str)
        assert a == b


def test_bucketed_fact_tables_join_without_shuffle(spark, scratch, data_dir, capsys):
    from shopfloor import jobs

    source = f"{data_dir}/sf0.001"
    raw = {name: read_table(spark, source, name) for name in RAW_TABLES}
    warehouse.build_warehouse(spark, raw, scratch, fact_buckets=4)
    lines = warehouse.star_lines(spark)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capsys.readouterr()
        lines.explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan
    assert "Exchange hashpartitioning(date" not in plan and "Exchange hashpartitioning(lower(date" not in plan
    want = jobs.star.sales_star_lines(jobs._orders(spark, source), jobs._report_stores(spark, source),
                                      jobs._enriched(spark, source), jobs._instants(spark, source))
    assert sorted(map(tuple, lines.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_reports_on_the_warehouse_equal_those_on_raw_tables(spark, scratch, data_dir, capsys):
    from shopfloor import jobs

    source = f"{data_dir}/sf0.01"
    raw = {name: read_table(spark, source, name) for name in RAW_TABLES}
    warehouse.build_warehouse(spark, raw, scratch, fact_buckets=4)
    reports = warehouse.business_reports(spark)
    for name, report in reports.items():
        assert list(map(tuple, report.collect())) == list(map(tuple, getattr(jobs, name)(spark, source).collect())), name
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in ("top_sales_months", "best_month_per_year", "time_between_sales"):
            capsys.readouterr()
            warehouse.business_reports(spark)[name].explain()
            assert "Exchange hashpartitioning(date" not in capsys.readouterr().out, name
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_rows_without_a_bucket_key_are_spread_over_files(spark, scratch):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, F.col("id").cast("string")).alias("key"))
    table = write_bucketed_table(rows, f"{scratch}/t", f"t_{uuid.uuid4().hex[:8]}", "key", 8)
    per_file = table.where("key is null").groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in per_file) == 2000
    assert len(per_file) == 8 and max(r["count"] for r in per_file) < 400
    keyed = table.where("key is not null").groupBy(F.regexp_extract(F.input_file_name(), r"_(\d+)\.c", 1)).count()
    assert keyed.count() == 8 and table.where("key is not null").count() == 2000
