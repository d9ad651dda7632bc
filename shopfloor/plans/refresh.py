"""Keeping a warehouse up to date as the sources arrive in several deliveries.

Loading a delivery gives the warehouse that one build over all deliveries so far would give, but cleans only the new
rows. Sale lines, sale instants, products and cards are appended: their older files stay as they are. Customers and
stores are numbered over all deliveries and a store's latest answer wins, so these two tables are written anew from
rows cleaned before. Broken types are counted once for each delivery; keys are checked over all tables, as a late
customer or store may mend old sale lines and a late copy may repeat an old key.

Every table is written to a folder of its own attempt and counts once Spark has marked it finished. A stopped load
goes on with the tables that are missing. The warehouse changes at one moment, when the list of its tables and
deliveries is written; until then readers see the tables of before, whose files are never touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.plans import cleaning, warehouse
from shopfloor.sources.card_pages import assemble_card_table
from shopfloor.sources.store_api import parse_store_responses, successful_responses

# Tables that a delivery only adds rows to.
APPENDED = ("dim_card_details", "dim_products", "dim_date_times", "orders_table")
CATALOG_SCHEMA = "delivery string, table_name string, path string"


def _finished(spark: SparkSession, folder: str) -> list[str]:
    """The finished attempts at writing a table, in the order of their names."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [x.getPath().toString() for x in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(x for x in found if fs.exists(jvm.org.apache.hadoop.fs.Path(x, "_SUCCESS")))


def write_if_missing(spark: SparkSession, folder: str, table: Callable[[], DataFrame]) -> str:
    """The path of the table in ``folder``; ``table()`` is only asked for it if no earlier attempt finished."""
    done = _finished(spark, folder)
    if not done:
        table().write.parquet(f"{folder}/{uuid.uuid4().hex}")
        done = _finished(spark, folder)
    return done[0]


def _catalogs(spark: SparkSession, target: str) -> DataFrame | None:
    """What the newest committed load says: the tables' paths, by the delivery that brought them."""
    loads = f"{target}/loads"
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(loads)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted((x.getPath().getName() for x in fs.listStatus(root)), reverse=True) if fs.exists(root) else []
    done = next((found for name in names if (found := _finished(spark, f"{loads}/{name}/catalog"))), None)
    return spark.read.schema(CATALOG_SCHEMA).parquet(done[0]) if done else None


def loaded_deliveries(spark: SparkSession, target: str) -> list[str]:
    """The names of the loaded deliveries."""
    catalog = _catalogs(spark, target)
    return [] if catalog is None else sorted(x[0] for x in catalog.select("delivery").distinct().collect())


def read_warehouse(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables of the warehouse by name, ``violations`` and ``load_report`` among them; registered for reports."""
    catalog = _catalogs(spark, target)
    if catalog is None:
        raise FileNotFoundError(f"no delivery has been loaded into {target}")
    paths: dict[str, list[str]] = {}
    for _, name, path in catalog.collect():  # a row for each table and delivery
        paths.setdefault(name, []).append(path)
    tables = {name: spark.read.parquet(*paths[name]) for name in (*warehouse.STAR_TABLES, "violations", "load_report")}
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return tables


def load_delivery(spark: SparkSession, raw: dict[str, DataFrame], target: str, delivery: str) -> DataFrame:
    """Load one delivery of the six landed tables and return the warehouse's load report.

    ``delivery`` names the delivery; loading it again changes nothing. A page of the card document counts once, by
    the delivery that brought it first. One load may run at a time.
    """
    target = target.rstrip("/")
    catalog = _catalogs(spark, target)
    rows = [] if catalog is None else [tuple(x) for x in catalog.collect()]
    if delivery in {x[0] for x in rows}:
        return read_warehouse(spark, target)["load_report"]
    folder = f"{target}/loads/{len({x[0] for x in rows}):08d}-{uuid.uuid5(uuid.NAMESPACE_URL, delivery).hex}"

    def written(name: str, table: Callable[[], DataFrame]) -> DataFrame:
        return spark.read.parquet(write_if_missing(spark, f"{folder}/{name}", table))

    def over_all(name: str, new: DataFrame) -> DataFrame:
        """A table of all deliveries, the new one included."""
        old = [path for _, table, path in rows if table == name]
        return new.unionByName(spark.read.parquet(*old)) if old else new

    def new_cards() -> DataFrame:
        pages = raw["card_pages"]
        old = [path for _, table, path in rows if table == "pages"]
        return pages.join(spark.read.parquet(*old), ["doc_id", "page"], "left_anti") if old else pages

    answers = written("answers", lambda: successful_responses(raw["store_responses"]))
    written("pages", lambda: raw["card_pages"].select("doc_id", "page").distinct())
    clean = {
        "users": lambda: cleaning.complete_users(raw["legacy_users"]),
        "dim_card_details": lambda: cleaning.clean_cards(assemble_card_table(new_cards())),
        "dim_products": lambda: cleaning.products_before_typing(cleaning.clean_products(raw["product_records"])),
        "dim_date_times": lambda: cleaning.clean_date_times(raw["date_details"]),
        "orders_table": lambda: cleaning.clean_orders(raw["orders_table"]),
    }
    staged = {name: written(f"staging/{name}", table) for name, table in clean.items()}
    added = {name: written(name, lambda name=name: warehouse.conform(name, staged[name])) for name in APPENDED}
    users = written("users", lambda: staged["users"])
    broken = written("broken_rows", lambda: warehouse.row_violations(
        {"dim_users": staged["users"], **{name: staged[name] for name in APPENDED}}))

    stores = cleaning.clean_stores_untyped(parse_store_responses(over_all("answers", answers)))
    stores = written("staging/dim_store_details", lambda: stores)
    tables = {name: over_all(name, table) for name, table in added.items()}
    tables["dim_store_details"] = written("dim_store_details", lambda: warehouse.conform("dim_store_details", stores))
    tables["dim_users"] = written("dim_users", lambda: warehouse.conform(
        "dim_users", cleaning.renumber_users(over_all("users", users))))

    def violations() -> DataFrame:
        in_rows = over_all("broken_rows", broken).unionByName(warehouse.row_violations({"dim_store_details": stores}))
        keys = [x for x in in_rows.columns if x != "n_rows"]
        return in_rows.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows")).unionByName(warehouse.key_violations(tables))

    found = written("violations", violations)
    written("load_report", lambda: warehouse.load_report(tables, found))

    renewed = ("dim_users", "dim_store_details", "violations", "load_report")
    kept = [x for x in rows if x[1] not in renewed]
    new = [(delivery, name, _finished(spark, f"{folder}/{name}")[0])
           for name in (*APPENDED, "answers", "pages", "users", "broken_rows", *renewed)]
    write_if_missing(spark, f"{folder}/catalog",
                     lambda: spark.createDataFrame(kept + new, CATALOG_SCHEMA).coalesce(1))
    return read_warehouse(spark, target)["load_report"]
