"""A CSV file cut at any place gives the same rows."""

import csv
import random

import pytest

from shopfloor.sources.large_csv import read_large_csv

# Made-up fields: some look like records, headers or markers once a cut falls inside their quotes.
FIELDS = ["x", "", "NULL", "n/a", " nan ", 'say "hi"', "a,b", "\n", "line\n7,fake,record\n8,\"fake\",too\n", '"', '""\n""',
          "é\n" * 30, "trailing\r\n", "007", "null\n", ",\n,", "'", "\\", "\\\"\n"]


@pytest.fixture
def small_blocks(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    yield lambda size: [spark.conf.set(name, value) for name, value in zip(names, (str(size), "0"), strict=True)]
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("size", [97, 1000, 1 << 20])
def test_rows_do_not_depend_on_the_cuts(spark, scratch, small_blocks, size):
    draw = random.Random(size)
    rows = [(i, draw.choice(FIELDS), draw.choice(FIELDS)) for i in range(150)] + [(150, "long\n" * 200, "x")]
    with open(f"{scratch}/export.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(["", "first\nname", "last"])
        writer.writerows(rows)
    small_blocks(size)
    found = read_large_csv(spark, f"{scratch}/export.csv", ("first", "last"))
    missing = lambda x: None if x in ("", "NULL", "n/a") else x
    assert sorted(tuple(x) for x in found.collect()) == [(i, missing(a), missing(b)) for i, a, b in rows]


def test_a_file_with_only_a_header_has_no_rows(spark, scratch):
    with open(f"{scratch}/export.csv", "w", encoding="utf-8") as file:
        file.write(",first,last\n")
    assert read_large_csv(spark, f"{scratch}/export.csv", ("first", "last")).count() == 0
