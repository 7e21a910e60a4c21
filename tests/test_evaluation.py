"""The evaluation from bars to profit, against a plain loop over made-up prices."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith.operators.enrich import indicator_digest
from barsmith.operators.ledger import signal_exits
from barsmith.plans import backtest as BT
from barsmith.session import prepare
from barsmith.sources.bars import export_table

OPEN = dt.datetime(2024, 1, 2, 14, 30)
BAR = "ticker string, ts timestamp, open double, high double, low double, close double, volume double"
#: Exits at bear crosses, quick averages for many crosses, and a cooldown of six driving bars.
SETTINGS = BT.EvalConfig(fast=3, slow=6, signal=3, qty_override=2, cooldown=30, tp=0, sl=0, horizon=0)


def walk(seed, start, minutes):
    """Closes of a random walk, made up for the test."""
    return np.round(start + np.random.default_rng(seed).normal(0, 0.3, minutes).cumsum(), 2).tolist()


def table(spark, series):
    """One bar a minute for each ``(ticker, first minute, closes)``."""
    prepare(spark)
    return spark.createDataFrame([(ticker, first + dt.timedelta(minutes=i), c, c, c, c, 1.0)
                                  for ticker, first, closes in series for i, c in enumerate(closes)], BAR)


def evaluate(closes, cooldown=30, budget=2000.0):
    """Trades ``(minute, side, qty, price)`` and counters of one ticker."""
    five = pd.Series(closes[4::5])
    # Each average is defined from its span's last row on; the signal line starts with the first MACD.
    macd = (five.ewm(span=3, adjust=False).mean() - five.ewm(span=6, adjust=False).mean())[5:]
    gap = [math.nan] * 7 + (macd - macd.ewm(span=3, adjust=False).mean()).tolist()[2:]
    trades, held, last = [], 0, None
    seen = dict.fromkeys(["bull_cross", "bear_cross", "qty_skip", "cooldown_skip", "entries"], 0)
    for k in range(1, len(gap)):
        minute, price = 5 * k, closes[5 * k]
        if gap[k - 1] <= 0 < gap[k]:
            seen["bull_cross"] += 1
            qty = max(q for q in range(3) if q * (price + 0.005 + price / 10000) <= budget)
            if not qty:
                seen["qty_skip"] += 1
            elif last is not None and minute - last < cooldown:
                seen["cooldown_skip"] += 1
            else:
                seen["entries"] += 1
                trades.append((minute, "BUY", qty, price))
                held, last = held + qty, minute
        elif gap[k - 1] >= 0 > gap[k]:
            seen["bear_cross"] += 1
            if held:
                trades.append((minute, "SELL", held, price))
            held = 0
    if held:
        trades.append((len(closes) - 1, "FLAT", held, closes[-1]))
    return trades, seen


def profit(trades):
    cash = 0.0
    for _, side, qty, price in trades:
        fee = 0 if side == "FLAT" else qty * 0.005 + qty * price / 10000
        cash += (-qty * price if side == "BUY" else qty * price) - fee
    return cash


@pytest.fixture(scope="module")
def prices():
    """A cheap ticker, one of which the budget buys one share or two, and one that it often cannot buy."""
    return {"LOW": walk(1, 100, 600), "MID": walk(2, 999.5, 600), "HIGH": walk(3, 1999.5, 600)}


def test_ledger_equals_a_loop(spark, prices):
    bars = table(spark, [(t, OPEN, c) for t, c in prices.items()])
    got = {}
    for r in BT.trade_ledger(bars, cfg=SETTINGS).collect():
        got.setdefault(r.ticker, []).append((int((r.ts - OPEN).total_seconds() // 60), r.side, r.qty, r.price))
    want = {t: evaluate(c)[0] for t, c in prices.items()}
    assert {t: sorted(rows) for t, rows in got.items()} == {t: sorted(rows) for t, rows in want.items() if rows}
    assert {q for rows in want.values() for _, _, q, _ in rows} >= {1, 2}


def test_funnel_counts_every_cross(spark, prices):
    bars = table(spark, [(t, OPEN, c) for t, c in prices.items()])
    got = {r.ticker: r.asDict() for r in BT.signal_funnel(bars, None, None, SETTINGS).collect()}
    total = dict.fromkeys(["qty_skip", "cooldown_skip", "entries"], 0)
    for ticker, closes in prices.items():
        want = evaluate(closes)[1]
        assert {k: got[ticker][k] for k in want} == want
        assert got[ticker]["filter_pass"] == want["bull_cross"] and got[ticker]["llm_skip"] == 0
        total = {k: n + want[k] for k, n in total.items()}
    assert all(total.values())


def test_folds_start_afresh(spark):
    """Each session is a fold of its own: indicators, cash and positions begin anew."""
    days = [walk(4, 100, 300), walk(5, 120, 300)]
    bars = table(spark, [("AAA", OPEN + dt.timedelta(days=i), c) for i, c in enumerate(days)])
    got = {r.fold: r for r in BT.walk_forward(bars, 1, cfg=SETTINGS).collect()}
    assert sorted(got) == [1, 2]
    for fold, closes in enumerate(days, 1):
        trades = evaluate(closes)[0]
        assert got[fold].trades == len(trades) and got[fold].ending_cash == pytest.approx(2000 + profit(trades))


def test_sweep_reports_each_setting(spark, prices):
    bars = table(spark, [("LOW", OPEN, prices["LOW"])])
    got = BT.parameter_sweep(bars, [{"cooldown": 30}, {"cooldown": 5}], cfg=SETTINGS).orderBy("setting").collect()
    for row, cooldown in zip(got, (30, 5), strict=True):
        trades = evaluate(prices["LOW"], cooldown)[0]
        assert row.trades == len(trades) and row.net_pnl == pytest.approx(profit(trades), abs=1e-5)


def test_a_bear_cross_sells_what_was_bought_since_the_last(spark):
    prepare(spark)
    at = lambda k: OPEN + dt.timedelta(minutes=k)
    drive = spark.createDataFrame([("AAA", at(5 * k), k in (2, 3, 5), 10.0 + k) for k in range(6)],
                                  "ticker string, ts timestamp, bear boolean, price double")
    entries = spark.createDataFrame([("AAA", at(0), 1), ("AAA", at(5), 3), ("AAA", at(20), 2)],
                                    "ticker string, ts timestamp, qty long")
    got = [tuple(r) for r in signal_exits(entries, drive).orderBy("ts").collect()]
    assert got == [("AAA", at(10), 4, 12.0), ("AAA", at(25), 2, 15.0)]


def test_digest_shows_the_latest_rows(spark):
    prepare(spark)
    at = lambda k: OPEN + dt.timedelta(minutes=k)
    drive = spark.createDataFrame([("AAA", at(5 * k), 10.0 + k, 9.0 + k, k / 3, k / 6, k / 6) for k in range(4)],
                                  "ticker string, ts timestamp, close double, sma double, macd double, macd_signal double, "
                                  "macd_hist double")
    fine = spark.createDataFrame([("AAA", at(1), 11.0), ("AAA", at(2), 12.34567)], "ticker string, ts timestamp, vwap double")
    row = indicator_digest(drive, fine, rows=2).first()
    assert (row.last_close, row.sma, row.vwap) == (13.0, 12.0, 12.34567)
    assert [tuple(r) for r in row.macd_rows] == [(0.6667, 0.3333, 0.3333), (1.0, 0.5, 0.5)]
    assert all(text in row.prompt for text in ("AAA", "13.0", "12.3457", "0.6667"))


def test_export_keeps_rows_and_existing_files(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a,b"), (2, 'say "x"'), (3, None)], "id long, note string")
    for fmt in ("csv", "json", "parquet"):
        path = str(tmp_path / fmt)
        export_table(rows, path, fmt)
        back = spark.read.schema(rows.schema).options(**({"header": True} if fmt == "csv" else {})).format(fmt).load(path)
        assert sorted(map(tuple, back.select("id", F.col("note")).collect())) == [(1, "a,b"), (2, 'say "x"'), (3, None)]
        with pytest.raises(Exception, match="(?i)exist"):
            export_table(rows, path, fmt)
    with pytest.raises(ValueError):
        export_table(rows, str(tmp_path / "other"), "xml")
