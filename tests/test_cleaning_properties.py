"""Cleaning expressions agree with a plain-Python reading of the same rules on random text."""

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.columns import cleaned_text, digit_ids, first_int, first_number

# made-up raw values mixing digits, separators, units and "missing" spellings
PIECES = st.sampled_from(["1", "12", "7", "0", "3.5", ",", ", ", " ", "km", "KM", "mins", "null", "NULL", ".", "x", "é"])
TEXT = st.one_of(st.none(), st.lists(PIECES, max_size=8).map("".join))


def py_ids(s):
    return [int(x) for x in re.findall(r"[0-9]+", s or "")]


def py_number(s):
    m = re.search(r"[0-9]+(\.[0-9]+)?", s or "")
    return None if m is None else Decimal(m.group(0)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def py_int(s):
    m = re.search(r"[0-9]+", s or "")
    return None if m is None else int(m.group(0))


def py_text(s):
    if s is None:
        return None
    t = s.strip(" ")
    return None if t == "" or t.lower() == "null" else t


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_cleaning_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select(
        "i", digit_ids(F.col("s")).alias("ids"), first_number(F.col("s")).alias("num"),
        first_int(F.col("s")).alias("n"), cleaned_text(F.col("s")).alias("t"),
    ).collect()
    for r in rows:
        s = values[r.i]
        if all(len(x) < 9 for x in re.findall(r"[0-9]+", s or "")):
            assert r.ids == py_ids(s)
            assert r.n == py_int(s)
        if py_number(s) is not None and py_number(s) < Decimal("1e7"):
            assert r.num == py_number(s)
        assert r.t == py_text(s)
