"""The generic operators against brute-force versions on random small inputs."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from renalwatch.operators.temporal import carry_forward, interval_join, island_id, next_at_or_after, streak

DAY0 = dt.date(2024, 1, 1)
days = st.integers(min_value=0, max_value=40)
keys = st.integers(min_value=1, max_value=3)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(keys, days, st.booleans()), min_size=1, max_size=30, unique_by=lambda r: (r[0], r[1])))
def test_streak_and_islands(spark, rows):
    df = spark.createDataFrame([(k, DAY0 + dt.timedelta(days=x), f) for k, x, f in rows], "k long, d date, f boolean")
    w = Window.partitionBy("k").orderBy("d")
    gap, grp = island_id(F.col("f"), w)
    got = {(r.k, r.d): (r.s, r.g) for r in df.select("k", "d", streak(F.col("f"), 3, w).alias("s"), grp.alias("g")).collect()}
    for k in {r[0] for r in rows}:
        seq = sorted((x, f) for kk, x, f in rows if kk == k)
        run = 0
        for i, (x, f) in enumerate(seq):
            want_streak = i >= 2 and all(ff for _, ff in seq[i - 2:i + 1])
            run += 0 if f else 1
            assert got[(k, DAY0 + dt.timedelta(days=x))] == (want_streak, run)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(keys, days), max_size=25), st.lists(st.tuples(keys, days, st.integers(0, 6)), max_size=8))
def test_interval_join_matches_pairs(spark, points, spans):
    p = spark.createDataFrame([(k, DAY0 + dt.timedelta(days=x), i) for i, (k, x) in enumerate(points)],
                              "k long, d date, pid int")
    s = spark.createDataFrame([(k, DAY0 + dt.timedelta(days=a), DAY0 + dt.timedelta(days=a + n), j)
                               for j, (k, a, n) in enumerate(spans)], "k long, lo date, hi date, sid int")
    got = sorted((r.pid, r.sid) for r in interval_join(p, s, "k", "d", "lo", "hi").collect())
    want = sorted((i, j) for i, (k, x) in enumerate(points) for j, (kk, a, n) in enumerate(spans)
                  if k == kk and a <= x <= a + n)
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(keys, days), max_size=25, unique=True), st.lists(st.tuples(keys, days), max_size=8, unique=True))
def test_next_anchor_on_or_after(spark, events, anchors):
    e = spark.createDataFrame([(k, DAY0 + dt.timedelta(days=x)) for k, x in events], "k long, d date")
    a = spark.createDataFrame([(k, DAY0 + dt.timedelta(days=x)) for k, x in anchors], "k long, a date")
    got = {(r.k, r.d): r.nxt for r in next_at_or_after(e, a, "k", "d", "a", "nxt").collect()}
    for k, x in events:
        later = [y for kk, y in anchors if kk == k and y >= x]
        assert got[(k, DAY0 + dt.timedelta(days=x))] == (DAY0 + dt.timedelta(days=min(later)) if later else None)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(keys, days), max_size=20, unique=True),
    st.lists(st.tuples(keys, days, st.integers(0, 23), st.sampled_from(["A", "B", "C", None])), max_size=25),
)
def test_carry_forward_takes_the_latest_event_on_or_before(spark, points, events):
    p = spark.createDataFrame([(k, DAY0 + dt.timedelta(days=x)) for k, x in points], "k long, d date")
    e = spark.createDataFrame(
        [(k, DAY0 + dt.timedelta(days=x), dt.datetime.combine(DAY0 + dt.timedelta(days=x), dt.time(h)), v)
         for k, x, h, v in events],
        "k long, d date, ts timestamp_ntz, v string",
    )
    got = {(r.k, r.d): r.u for r in carry_forward(p, e, "k", "d", "ts", "v", "u").collect()}
    assert len(got) == len(points)
    for k, x in points:
        before = [(y, h, v) for kk, y, h, v in events if kk == k and y <= x and v is not None]
        want = max(before)[2] if before else None
        assert got[(k, DAY0 + dt.timedelta(days=x))] == want
