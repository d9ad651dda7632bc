"""The card pipeline against a plain-Python version over the landed page text."""

import csv
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from shopfloor.plans.cleaning import clean_cards
from shopfloor.sources.card_pages import CARD_HEADER, assemble_card_table
from shopfloor.sources.tables import read_table, table_path

FORMATS = ("%Y-%m-%d", "%Y/%m/%d", "%Y %B %d", "%Y %b %d", "%B %Y %d", "%b %Y %d",
           "%d %B %Y", "%d %b %Y", "%d/%m/%Y", "%m/%d/%Y")


def python_card_table(path):
    pages = {}
    for row in pq.read_table(path).to_pylist():
        pages[(row["doc_id"], row["page"])] = row["text"]
    out = []
    for (doc, page), text in pages.items():
        for number, line in enumerate(text.split("\n"), start=1):
            if line == "" or line == CARD_HEADER:
                continue
            fields = (next(csv.reader([line])) + [None] * 4)[:4]
            out.append((doc, page, number, *[None if f in ("", "NULL") else f for f in fields]))
    return out


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9A-Za-z/ -]+", text):
        return None
    for fmt in FORMATS:
        try:
            parsed = dt.datetime.strptime(text, fmt).date()
        except ValueError:
            continue
        return parsed if re.search(r"[0-9]{4}", text) else None
    return None


def python_expiry(text):
    match = re.fullmatch(r"([0-9]{1,2})/([0-9]{2})", text or "")
    if not match or not 1 <= int(match[1]) <= 12:
        return None
    yy = int(match[2])
    return dt.date(yy + (1900 if yy >= 69 else 2000), int(match[1]), 1)


def python_clean_cards(table):
    out = []
    for _, _, _, number, expiry, provider, confirmed in table:
        digits = re.search(r"[0-9]+", number or "")
        row = (digits[0] if digits else None, python_expiry(expiry), provider, python_date(confirmed))
        if None not in row:
            out.append(row)
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_card_table_and_clean_cards_match_python(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    expected = python_card_table(table_path(source, "card_pages"))
    got = [tuple(r) for r in assemble_card_table(read_table(spark, source, "card_pages")).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    cleaned = [tuple(r) for r in clean_cards(assemble_card_table(read_table(spark, source, "card_pages"))).collect()]
    assert sorted(cleaned, key=str) == sorted(python_clean_cards(expected), key=str)
