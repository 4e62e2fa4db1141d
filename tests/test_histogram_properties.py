"""Histograms of random values agree with a plain-Python binning."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratecraft.operators.histogram import histogram

# Made-up values: small integers (as rating counts) or star means.
counts = st.lists(st.integers(1, 400), min_size=1, max_size=40)
means = st.lists(st.sampled_from([0.5, 1.0, 2.25, 3.5, 3.75, 4.0, 4.8, 5.0]), min_size=1,
                 max_size=40)


def python_bins(values, bins=30):
    a, b = min(values), max(values)
    if a == b:
        return {1: len(values)}
    w = (b - a) / bins
    out = {}
    for v in values:
        k = min(math.floor(round((v - a) / w, 9)) + 1, bins)
        out[k] = out.get(k, 0) + 1
    return out


def _check(spark, values, log10):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    rows = histogram(df, "v", log10=log10).collect()
    scaled = [math.log10(v) for v in values] if log10 else list(values)
    want = python_bins(scaled)
    got = {r.bin: r.n for r in rows if r.n}
    assert got == want
    assert sum(r.n for r in rows) == len(values)
    if len(set(values)) > 1:
        assert [r.bin for r in rows] == list(range(1, 31))
        lo = rows[0].lo
        assert math.isclose(lo, min(values), rel_tol=1e-9)


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(counts)
def test_log_histogram_of_counts(spark, values):
    _check(spark, values, True)


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(means)
def test_linear_histogram_of_means(spark, values):
    _check(spark, values, False)
