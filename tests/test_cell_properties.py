"""Property tests: the Spark cell expressions agree with a plain statement of
the rules on many generated texts."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelstat.functions import cells

SPACES = " \t\u00a0\u2007\u202f\u3000\u0085"
WHITE = set("\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | {chr(c) for c in range(0x2000, 0x200B)}


def strip(s):
    i, j = 0, len(s)
    while i < j and s[i] in WHITE:
        i += 1
    while j > i and s[j - 1] in WHITE:
        j -= 1
    return s[i:j]


def number(cell):
    s = strip(cell)
    if s in ("", "..", ".", "nan"):
        return None
    t = s.replace(".", "").replace(",", ".")
    return float(t) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t) else None


def period(p):
    if re.fullmatch(r"[0-9]{4}M(0[1-9]|1[0-2])", p):
        return "month", dt.date(int(p[:4]), int(p[5:7]), 1)
    if re.fullmatch(r"[0-9]{4}T[1-4]", p):
        return "quarter", dt.date(int(p[:4]), int(p[5]) * 3 - 2, 1)
    if re.fullmatch(r"[0-9]{4}", p):
        return "year", dt.date(int(p), 1, 1)
    return None, None


value_text = st.text(alphabet=st.sampled_from(list("0123456789.,-") + list(SPACES) + ["n", "a", "d", "i", "f"]),
                     max_size=12)
period_text = st.one_of(
    st.builds(lambda y, m: f"{y:04d}M{m:02d}", st.integers(1000, 2999), st.integers(0, 14)),
    st.builds(lambda y, q: f"{y:04d}T{q}", st.integers(1000, 2999), st.integers(0, 6)),
    st.builds(lambda y: f"{y:04d}", st.integers(1000, 2999)),
    st.text(alphabet=st.sampled_from(list("0123456789MTQm ")), max_size=8),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(value_text, min_size=50, max_size=200))
def test_number_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(cells.parse_number(F.col("s"))).collect()]
    assert got == [number(t) for t in texts]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(period_text, min_size=50, max_size=200))
def test_period_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [(r[0], r[1]) for r in df.select(cells.period_freq(F.col("p")),
                                           cells.period_date(F.col("p"))).collect()]
    assert got == [period(t) for t in texts]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab \"") + list(SPACES)), max_size=8), min_size=50, max_size=200))
def test_label_rule(spark, texts):
    def label(c):
        if len(c) >= 2 and c.startswith('"') and c.endswith('"'):
            c = c[1:-1].replace('""', '"')
        c = strip(c)
        return c or None

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(cells.clean_label(F.col("s"))).collect()]
    assert got == [label(t) for t in texts]
