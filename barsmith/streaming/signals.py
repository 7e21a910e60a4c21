"""Live per-minute decisions from a stream of 1-minute bars.

State per ticker (kept in the checkpoint): the session, the EMA state after
the last closed 5-minute bar, the closes needed for the SMA, the VWAP window
and the forming bar.  Each arriving bar is one step of the same rule that
``barsmith.plans.live.confirmed_signals`` evaluates in batch; the state
resets when a new session starts.

A bar that arrives late in its session takes its place: the session so far
is stepped through again with it, and it gets its own decision.  Decisions
already sent stay.  Bars of a session that has ended decide nothing.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from barsmith.functions.time import NY, local_date, market_phase

SIGNAL_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("session", T.DateType()), T.StructField("side", T.StringType()),
    T.StructField("price", T.DoubleType()), T.StructField("macd", T.DoubleType()),
    T.StructField("macd_signal", T.DoubleType()), T.StructField("vwap", T.DoubleType()),
    T.StructField("sma", T.DoubleType()),
])
_STATE = T.StructType([T.StructField("s", T.StringType())])


def _fresh(session):
    return {"session": session, "n1": 0, "vw": [], "bucket": None, "x": None, "closed": 0,
            "ef": None, "es": None, "sg": None, "pm": None, "ps": None, "closes": [], "last": None,
            "fired": [], "bars": []}


def decision_step(st: dict, ts_us: int, bucket_us: int, h: float, l: float, c: float, v: float,
                  fast: int, slow: int, signal: int, sma_n: int, vwap_n: int):
    """Advance the state by one bar; return (side, macd, signal, vwap, sma)."""
    af, as_, ag = 2.0 / (fast + 1), 2.0 / (slow + 1), 2.0 / (signal + 1)
    start = max(fast, slow) - 1
    if st["bucket"] is not None and bucket_us != st["bucket"]:
        x = st["x"]
        if st["ef"] is None:
            st["ef"] = st["es"] = x
        else:
            st["ef"] = st["ef"] + af * (x - st["ef"])
            st["es"] = st["es"] + as_ * (x - st["es"])
        k = st["closed"]
        if k >= start:
            m = st["ef"] - st["es"]
            st["sg"] = m if st["sg"] is None else st["sg"] + ag * (m - st["sg"])
            st["pm"] = m
            st["ps"] = st["sg"] if k >= start + signal - 1 else None
        else:
            st["pm"] = st["ps"] = None
        st["closed"] = k + 1
        st["closes"] = (st["closes"] + [x])[-(sma_n - 1):] if sma_n > 1 else []
    st["bucket"] = bucket_us
    st["x"] = c
    st["n1"] += 1
    st["vw"] = (st["vw"] + [[(h + l + c) / 3 * v, v]])[-vwap_n:]
    num = 0.0
    den = 0.0
    for a, b in st["vw"]:
        num += a
        den += b
    vwap = None if den == 0 else num / den
    rn5 = st["closed"]
    ef = c if st["ef"] is None else st["ef"] + af * (c - st["ef"])
    es = c if st["es"] is None else st["es"] + as_ * (c - st["es"])
    m = ef - es if rn5 >= start else None
    sg = None
    if rn5 >= start + signal - 1 and m is not None:
        sg = m if st["sg"] is None else st["sg"] + ag * (m - st["sg"])
    sma = None
    if rn5 >= sma_n - 1:
        tot = 0.0
        for y in st["closes"][-(sma_n - 1):] if sma_n > 1 else []:
            tot += y
        sma = (tot + c) / sma_n
    need = max(slow, sma_n)
    side = None
    if st["n1"] >= need + 3 and rn5 + 1 >= need + 2 and None not in (m, sg, st["pm"], st["ps"]):
        if m > sg and st["pm"] <= st["ps"] and vwap is not None and sma is not None and c > vwap and c > sma:
            side = "BUY"
        elif m < sg and st["pm"] >= st["ps"] and vwap is not None and sma is not None and c < vwap and c < sma:
            side = "SELL"
    return side, m, sg, vwap, sma


def _make_fn(fast, slow, signal, sma_n, vwap_n, interval_us, once_per_bar=False):
    def advance(st, bar):
        """The state's next bar, and its decision."""
        t_us, *prices = bar
        bucket = t_us - t_us % interval_us
        if st["bucket"] != bucket:
            st["fired"] = []
        side, *levels = decision_step(st, t_us, bucket, *prices, fast, slow, signal, sma_n, vwap_n)
        if side and once_per_bar:
            side, st["fired"] = (None if side in st["fired"] else side), [*st["fired"], side]
        st["last"] = t_us
        st["bars"].append(bar)
        return side, levels

    def fn(key, batches, state):
        st = json.loads(state.get[0]) if state.exists else None
        pdf = pd.concat(list(batches), ignore_index=True).sort_values("ts", kind="stable")
        out = []
        for ts, sess, *prices in zip(pdf["ts"], pdf["session"], pdf["high"], pdf["low"], pdf["close"], pdf["volume"]):
            session = str(sess)
            if st is not None and session < st["session"]:
                continue
            if st is None or session > st["session"]:
                st = _fresh(session)
            bar = [int(pd.Timestamp(ts).value // 1000), *map(float, prices)]
            if st["last"] is None or bar[0] > st["last"]:
                side, levels = advance(st, bar)
            elif any(held[0] == bar[0] for held in st["bars"]):
                continue
            else:
                bars = sorted([*st["bars"], bar])
                st = _fresh(session)
                side, levels = [advance(st, b) for b in bars][bars.index(bar)]
            if side:
                out.append((key[0], ts, sess, side, bar[3], *levels))
        state.update((json.dumps(st),))
        yield pd.DataFrame(out, columns=[f.name for f in SIGNAL_SCHEMA.fields])
    return fn


def stream_signals(bars: DataFrame, interval_seconds: int = 300, fast: int = 12, slow: int = 26,
                   signal: int = 9, sma_n: int = 20, vwap_n: int = 390, regular_only: bool = True,
                   tz: str = NY, once_per_bar: bool = False) -> DataFrame:
    """BUY/SELL decisions for each arriving regular-hours 1-minute bar; with
    ``once_per_bar`` only the first signal per forming bar and side."""
    b = bars.select("ticker", "ts", "high", "low", "close", "volume")
    if regular_only:
        b = b.where(market_phase("ts", tz) == "regular")
    b = b.withColumn("session", local_date("ts", tz))
    fn = _make_fn(fast, slow, signal, sma_n, vwap_n, interval_seconds * 1_000_000, once_per_bar)
    return b.groupBy("ticker").applyInPandasWithState(fn, SIGNAL_SCHEMA, _STATE, "append",
                                                      GroupStateTimeout.NoTimeout)
