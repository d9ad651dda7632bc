"""Column profiles against plain Python."""

from collections import Counter

from shopfloor.plans.profiling import profile_sources
from shopfloor.sources.tables import read_table


def expected(name, rows, columns):
    for column in columns:
        values = Counter(row[column] for row in rows)
        nulls = values.pop(None, 0)
        top = min(values, key=lambda x: (-values[x], x), default=None)
        yield (name, column, len(rows), nulls, len(values), min(map(len, values), default=None),
               max(map(len, values), default=None), top, values[top] if values else 0)


def test_profiles_equal_counting_by_hand(spark, data_dir):
    users = read_table(spark, f"{data_dir}/odd", "legacy_users")
    odd = spark.createDataFrame([("é", None, 1), ("", None, 2), ("", None, 3), ("é", None, 4), ("e\n ", None, 5)], "a string, b string, c int")
    found = {tuple(x) for x in profile_sources({"users": users, "odd": odd, "none": odd.limit(0)}).collect()}
    texts = [c for c, kind in users.dtypes if kind == "string"]
    assert found == {*expected("users", users.collect(), texts), *expected("odd", odd.collect(), "ab"), *expected("none", [], "ab")}
