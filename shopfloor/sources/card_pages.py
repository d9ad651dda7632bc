"""Assembling the card table from the page text of the card-details document.

The document is landed as one row per page, ``(doc_id, page, text)``, where
the text holds comma-separated lines and every page repeats the header. The
table is rebuilt with Spark: pages are de-duplicated, split into lines with
their position, and each line is parsed by Spark's CSV expression, so any
number of documents and pages is processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.text import null_if_missing

# Header line of every page, and the four card fields in its order.
CARD_FIELDS = ("card_number", "expiry_date", "card_provider", "date_payment_confirmed")
CARD_HEADER = ",".join(CARD_FIELDS)
# Comma-separated with double-quote quoting; a doubled quote inside quotes is a quote.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"'}


def card_lines(pages: DataFrame) -> DataFrame:
    """One row per non-empty page line: doc_id, page, line (from 1, header included) and raw text."""
    unique_pages = pages.select("doc_id", "page", "text").dropDuplicates(["doc_id", "page"])
    exploded = unique_pages.select(
        "doc_id", "page", F.posexplode(F.split(F.col("text"), "\n")).alias("pos", "raw"))
    return exploded.select("doc_id", "page", (F.col("pos") + 1).cast("int").alias("line"), "raw")


def assemble_card_table(pages: DataFrame) -> DataFrame:
    """The raw card table: one row per data line, fields as text, empty or NULL fields null."""
    lines = card_lines(pages).where((F.col("raw") != "") & (F.col("raw") != CARD_HEADER))
    schema = ", ".join(f"{name} string" for name in CARD_FIELDS)
    parsed = lines.select("doc_id", "page", "line",
                          F.from_csv(F.col("raw"), schema, CSV_OPTIONS).alias("f"))
    return parsed.select("doc_id", "page", "line",
                         *[null_if_missing(F.col(f"f.{name}")).alias(name) for name in CARD_FIELDS])
