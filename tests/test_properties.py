"""Properties over generated text: lenient rules never fail a job and agree with brute force."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopfloor.functions.dates import parse_expiry, parse_mixed_date, parse_time
from shopfloor.functions.numbers import PLAIN_NUMBER, lenient_number
from shopfloor.functions.phone import normalize_phone
from shopfloor.functions.text import first_digit_run
from shopfloor.functions.uuids import canonical_uuid
from shopfloor.functions.weights import weight_to_kg

ALPHABET = "0123456789 ./:-+eExXkgmlozJNUL()£{}abcdefAF"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14)), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(texts)
def test_lenient_rules_never_fail(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    v = F.col("v")
    df.select(lenient_number(v), weight_to_kg(v), parse_mixed_date(v), parse_expiry(v), parse_time(v),
              first_digit_run(v), canonical_uuid(v), normalize_phone(v, F.lit("GB"))).collect()


@settings(max_examples=8, deadline=None)
@given(texts)
def test_lenient_number_matches_brute_force(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(lenient_number(F.col("v"))).collect()]
    want = [float(v) if v is not None and re.fullmatch(PLAIN_NUMBER.removeprefix("^").removesuffix(r"\z"), v) else None for v in values]
    assert got == want
