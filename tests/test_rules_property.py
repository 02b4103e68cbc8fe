"""Coercion rules on random JSON values against a brute-force Python version."""

import datetime as dt
import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quiverlake.functions.coerce import double_rule, int_rule, truthy, ts_rule

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
DIGITS = re.compile(r"^[+-]?[0-9]+$")
DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
EPOCH_END = 253402300800


def py_int(v, bounds):
    if isinstance(v, bool):
        out = int(v)
    elif isinstance(v, int):
        out = v
    elif isinstance(v, float):
        if not math.isfinite(v):
            return None
        out = int(v)
    elif isinstance(v, str) and DIGITS.match(v.strip()):
        out = int(v.strip())
    else:
        return None
    return out if bounds[0] <= out <= bounds[1] else None


def py_double(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL.match(v.strip()):
        return float(v.strip())
    return None


def py_ts(v):
    d = py_double(v)
    if d is None or not (0 < d < EPOCH_END):
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=round(d * 1_000_000))


numeric_text = st.from_regex(r"\A\s?[+-]?[0-9]{1,12}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,2})?\s?\Z")
scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    numeric_text,
    st.text(alphabet="0123456789 +-.eEx_", max_size=8),
)
values = st.recursive(scalars, lambda inner: st.lists(inner, max_size=2) | st.dictionaries(st.text("ab", max_size=2), inner, max_size=2), max_leaves=3)


def spark_values(spark, vals, exprs):
    docs = [(i, json.dumps({"a": v})) for i, v in enumerate(vals)]
    df = spark.createDataFrame(docs, "i int, j string").select("i", F.parse_json("j").alias("v"))
    return {r.i: r for r in df.select("i", *[e(F.col("v")).alias(n) for n, e in exprs.items()]).collect()}


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(values, min_size=50, max_size=120))
def test_rules_match_brute_force(spark, vals):
    got = spark_values(
        spark,
        vals,
        {
            "i32": lambda v: int_rule(v, "$.a"),
            "i64": lambda v: int_rule(v, "$.a", wide=True),
            "d": lambda v: double_rule(v, "$.a"),
            "t": lambda v: truthy(v, "$.a"),
            "ts": lambda v: ts_rule(v, "$.a"),
        },
    )
    for i, v in enumerate(vals):
        r = got[i]
        assert r.i32 == py_int(v, INT32), (v, r.i32)
        assert r.i64 == py_int(v, INT64), (v, r.i64)
        want_d = py_double(v)
        if want_d is None or r.d is None:
            assert r.d == want_d, (v, r.d)
        else:
            assert math.isclose(r.d, want_d, rel_tol=1e-12, abs_tol=1e-300), (v, r.d)
        assert r.t is bool(v), (v, r.t)
        want_ts = py_ts(v)
        if want_ts is None or r.ts is None:
            assert r.ts == want_ts, (v, r.ts)
        else:
            assert abs((r.ts - want_ts).total_seconds()) < 1e-3, (v, r.ts)
