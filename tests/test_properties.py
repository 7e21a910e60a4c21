"""Properties checked on generated inputs against brute-force versions."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barsmith.operators import bars as B
from barsmith.operators import ledger as L
from barsmith.operators import signals as S

T0 = dt.datetime(2024, 1, 2, 14, 30)
FAST = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@FAST
@given(minutes=st.lists(st.integers(0, 3000), min_size=1, max_size=40, unique=True),
       cooldown=st.integers(1, 600))
def test_cooldown_matches_greedy(spark, minutes, cooldown):
    rows = [("A", T0 + dt.timedelta(minutes=m), 1.0) for m in minutes]
    df = spark.createDataFrame(rows, "ticker string, ts timestamp, price double").repartition(3)
    got = sorted(r["ts"] for r in S.throttle_signals(df, cooldown).collect())
    kept, last = [], None
    for m in sorted(minutes):
        if last is None or m - last >= cooldown:
            kept.append(T0 + dt.timedelta(minutes=m))
            last = m
    assert got == kept


@FAST
@given(bars=st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 5000), st.integers(1, 1000)),
                     min_size=1, max_size=60, unique_by=lambda x: (x[0], x[1])),
       parts=st.integers(1, 5))
def test_resample_conserves_volume_and_ignores_partitions(spark, bars, parts):
    rows = [(t, T0 + dt.timedelta(minutes=m), 1.0 + m % 7, 2.0 + m % 7, 0.5, 1.0 + m % 5, float(v))
            for t, m, v in bars]
    df = spark.createDataFrame(rows, "ticker string, ts timestamp, open double, high double, low double, "
                                     "close double, volume double")
    a = B.resample_bars(df)
    b = B.resample_bars(df.repartition(parts).orderBy(F.rand(7)))
    assert sorted(a.collect()) == sorted(b.collect())
    tot = {r["ticker"]: r["v"] for r in a.groupBy("ticker").agg(F.sum("volume").alias("v")).collect()}
    want = {}
    for t, _, v in bars:
        want[t] = want.get(t, 0) + v
    assert tot == want


@FAST
@given(fills=st.lists(st.tuples(st.booleans(), st.integers(1, 5), st.integers(1, 50)), min_size=1, max_size=25))
def test_positions_match_sequential_fold(spark, fills):
    rows = [(1, i, T0 + dt.timedelta(minutes=i // 2), "A", "BUY" if b else "SELL", q, float(p))
            for i, (b, q, p) in enumerate(fills)]
    df = spark.createDataFrame(rows, "account_id long, seq long, ts timestamp, ticker string, side string, "
                                     "qty long, price double")
    held, avg = 0, 0.0
    for _, _, _, _, side, q, p in rows:
        if side == "BUY":
            avg = (avg * held + q * p) / (held + q)
            held += q
        else:
            held -= q
            if held <= 0:
                held, avg = 0, 0.0
    got = L.positions(df).collect()
    if held > 0:
        assert len(got) == 1 and got[0]["qty"] == held
        assert abs(got[0]["avg_cost"] - avg) <= 1e-9 * max(1.0, abs(avg))
        assert got[0]["last_price"] == rows[-1][6]
    else:
        assert got == []


@FAST
@given(left=st.lists(st.integers(0, 6000), min_size=1, max_size=30, unique=True),
       right=st.lists(st.tuples(st.integers(0, 6000), st.integers(0, 9)), min_size=0, max_size=30))
def test_asof_join_matches_brute_force(spark, left, right):
    from barsmith.operators.joins import asof_join

    step = dt.timedelta(minutes=7)
    lrows = [("A", T0 + m * step) for m in left]
    rrows = [("A", T0 + m * step, float(v), f"k{v}") for m, v in right]
    ldf = spark.createDataFrame(lrows, "ticker string, ts timestamp")
    rdf = spark.createDataFrame(rrows, "ticker string, ts timestamp, v double, key string")
    got = {r["ts"]: r["v"] for r in asof_join(ldf, rdf, ["ticker"], ["v"], right_order=["key"]).collect()}
    for _, t in lrows:
        cands = [(rt, k, v) for _, rt, v, k in rrows if rt <= t]
        want = max(cands)[2] if cands else None
        assert got[t] == want
