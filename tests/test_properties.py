"""Property tests: Spark expressions and operators against plain-Python rules.

Each example is a whole batch of generated values, checked in one Spark job.
"""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.functions import whole_number
from farebox.operators.relational import least_row_per_key

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

number_text = st.one_of(
    st.integers(-10**6, 10**6).map(str),
    st.decimals(-1000, 1000, places=2, allow_nan=False).map(str),
    st.sampled_from(["", " ", "x", "NaN", "1e3", "3.0", "-0", "266", "2147483648", " 7 "]),
)


def python_whole(text):
    if text is None:
        return None
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    v = int(d)
    return v if -2**31 <= v < 2**31 else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), number_text), min_size=1, max_size=40))
def test_whole_number_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(whole_number("v")).collect()]
    assert got == [python_whole(v) for v in values]


def _null_first(row):
    return tuple((x is not None, x) for x in row)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-3, 3)),
                          st.one_of(st.none(), st.sampled_from(["p", "q", ""]))), min_size=1, max_size=60))
def test_least_row_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k string, x int, y string")
    got = sorted((tuple(r) for r in least_row_per_key(df, ["k"]).collect()), key=str)
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    want = sorted((min(g, key=_null_first) for g in groups.values()), key=str)
    assert got == want
