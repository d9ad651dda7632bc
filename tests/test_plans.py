"""Physical plan checks: built-in expressions only, and no single-partition step over sale lines."""

import pytest

from shopfloor import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
JVM_ONLY = ["clean_users", "clean_cards", "clean_stores", "clean_products", "enrich_products", "clean_orders",
            "clean_date_times", "top_sales_months", "web_vs_offline", "store_type_share", "best_month_per_year",
            "country_store_sales", "time_between_sales", "previous_sale_gap", "sales_star_lines", "type_violations",
            "foreign_key_violations", "daily_sales", "revenue_by_category", "renumber_rows", "store_revenue_rank",
            "monthly_revenue_running_total", "hourly_sales_profile", "duplicate_order_lines"]


def physical_plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="simple")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", JVM_ONLY)
def test_plan_has_no_python_and_no_global_step_over_lines(spark, data_dir, capsys, name):
    job = getattr(jobs, name, None) or getattr(jobs, f"{name}_job")
    plan = physical_plan(job(spark, f"{data_dir}/sf0.001"), capsys)
    for node in PYTHON_NODES:
        assert node not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = [node_name(x) for x in lines[i + 1:]]
            first = next(n for n in below if n not in ("Project", "Filter", "Sort"))
            assert first.endswith("Aggregate"), f"single-partition exchange over {first}"
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def node_name(line):
    text = line.strip().lstrip(":+- ").strip()
    if text.startswith("*("):
        text = text[text.index(")") + 1:].strip()
    return text.split(" ")[0].split("(")[0]


def test_parquet_scans_read_only_needed_columns(spark, data_dir, capsys):
    plan = physical_plan(jobs.web_vs_offline(spark, f"{data_dir}/sf0.001"), capsys)
    orders_scans = [line for line in plan.splitlines() if "orders_table.parquet" in line]
    assert orders_scans
    for scan in orders_scans:
        read_schema = scan[scan.index("ReadSchema: "):]
        assert "user_uuid" not in read_schema and "card_number" not in read_schema


def test_date_rows_are_reduced_in_hash_tables_by_needed_values(spark, data_dir, capsys):
    plan = physical_plan(jobs.top_sales_months(spark, f"{data_dir}/sf0.001"), capsys)
    reductions = [line for line in plan.splitlines() if "min_by(" in line and "date_key" in line]
    assert reductions and all(node_name(line) == "HashAggregate" for line in reductions)
    assert not any("time_period" in line for line in reductions)
