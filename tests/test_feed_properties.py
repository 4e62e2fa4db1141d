"""Random small feeds: dedupe and merge agree with a plain-Python model of the rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratecraft.operators import feed
from ratecraft.sources.schema import FEED_SCHEMA

T = dt.datetime(2012, 1, 1)
BASE_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"

# Made-up events: few users, movies and times so that ties are frequent.
times = st.sampled_from([None, T, T + dt.timedelta(hours=1), T + dt.timedelta(hours=2)])
received = st.sampled_from([T, T + dt.timedelta(hours=1), T + dt.timedelta(hours=3)])
actions = st.sampled_from(["rate", " RATE", "delete", "Delete ", "like", None])
ratings = st.sampled_from([None, 0.5, 3.0, 4.5, 5.0, 3.7, 6.0])
event = st.tuples(st.integers(1, 6), st.integers(1, 2), st.integers(1, 2), actions, ratings,
                  times, received)
base_row = st.tuples(st.integers(1, 2), st.integers(1, 2), st.sampled_from([1.0, 2.0, 4.0]),
                     times)


def _canon(a):
    return None if a is None else a.strip().lower()


def _last(v):
    """Sort key putting None after every value."""
    return (v is None, v if v is not None else 0)


def model_dedupe(events):
    kept = {}
    for e in events:
        e = (e[0], e[1], e[2], _canon(e[3]), e[4], e[5], e[6])
        key = (e[6], _last(e[1]), _last(e[2]), _last(e[3]), _last(e[4]), _last(e[5]))
        if e[0] not in kept or key < kept[e[0]][0]:
            kept[e[0]] = (key, e)
    return {k: v[1] for k, v in kept.items()}


def _valid(e):
    ok_rating = e[4] is not None and 0.5 <= e[4] <= 5 and e[4] * 2 == int(e[4] * 2)
    return e[5] is not None and (e[3] == "delete" or (e[3] == "rate" and ok_rating))


def model_merge(base, events):
    cands = {}
    for u, m, r, t in base:
        cands.setdefault((u, m), []).append(((t is not None, t or T, 0, T, 0), (r, t, "base", None, False)))
    for e in events.values():
        if _valid(e):
            order = (True, e[5], 1, e[6], e[0])
            cands.setdefault((e[1], e[2]), []).append(
                (order, (e[4], e[5], "feed", e[0], e[3] == "delete")))
    out = {}
    for key, cs in cands.items():
        best = max(cs, key=lambda c: c[0])[1]
        if not best[4]:
            out[key] = best[:4]
    return out


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, max_size=12), st.lists(base_row, max_size=4, unique_by=lambda r: r[:2]))
def test_dedupe_and_merge_match_the_rules(spark, events, base):
    df = spark.createDataFrame(events, FEED_SCHEMA)
    deduped = feed.dedupe_feed(df)
    got = {r.event_id: tuple(r) for r in deduped.collect()}
    assert got == model_dedupe(events)
    merged = feed.apply_feed(spark.createDataFrame(base, BASE_SCHEMA), deduped)
    got_rows = {(r.user_id, r.movie_id): (r.rating, r.rated_at, r.source, r.event_id)
                for r in merged.collect()}
    assert got_rows == model_merge(base, model_dedupe(events))
