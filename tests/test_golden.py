"""Small hand-checked cases for each operator (rows built here)."""

import datetime as dt
import json
import zoneinfo

import pytest
from pyspark.sql import functions as F

from barsmith.functions.rules import check_condition
from barsmith.functions.time import ns_to_ts
from barsmith.operators import bars as B
from barsmith.operators import enrich as E
from barsmith.operators import indicators as I
from barsmith.operators import joins as J
from barsmith.operators import ledger as L
from barsmith.operators import series
from barsmith.operators import signals as S
from barsmith.plans import live as LV
from barsmith.sources import bars as SB
from barsmith.sources.orders import ORDER_SCHEMA

BAR = "ticker string, ts timestamp, open double, high double, low double, close double, volume double"
T0 = dt.datetime(2024, 1, 2, 14, 30)  # 09:30 New York


def m(k):
    return T0 + dt.timedelta(minutes=k)


def flat(spark, closes, vols=None, ticker="AAA", step=1):
    vols = vols or [1.0] * len(closes)
    rows = [(ticker, m(i * step), c, c, c, c, v) for i, (c, v) in enumerate(zip(closes, vols))]
    return spark.createDataFrame(rows, BAR)


def col(df, c, order="ts"):
    return [r[0] for r in df.orderBy(order).select(c).collect()]


def test_epoch_nanoseconds(spark):
    df = spark.createDataFrame([(1704205800000000000,)], "w long")
    assert df.select(ns_to_ts("w")).first()[0] == dt.datetime(2024, 1, 2, 14, 30)


def test_month_folders():
    assert SB.month_folders(dt.date(2024, 1, 15), 3) == ["2024/01", "2023/12", "2023/11"]


def test_sessions_and_phases(spark):
    rows = [("A", dt.datetime(2024, 1, 3, 0, 30)), ("A", dt.datetime(2024, 3, 11, 13, 30))]
    s = B.session_bars(spark.createDataFrame(rows, "ticker string, ts timestamp")).orderBy("ts").collect()
    assert s[0]["session"] == dt.date(2024, 1, 2) and s[0]["local_ts"] == dt.datetime(2024, 1, 2, 19, 30)
    assert s[1]["local_ts"] == dt.datetime(2024, 3, 11, 9, 30)
    times = ["03:59", "04:00", "09:30", "16:00", "16:01", "20:00", "20:01"]
    rows = [("A", dt.datetime(2024, 1, 2, 5, 0) + dt.timedelta(hours=int(t[:2]), minutes=int(t[3:]))) for t in times]
    p = B.market_phase(spark.createDataFrame(rows, "ticker string, ts timestamp"))
    assert col(p, "phase") == ["closed", "extended", "regular", "regular", "extended", "extended", "closed"]


def test_resample(spark):
    rows = [("A", m(0), 10.0, 12.0, 9.0, 11.0, 100.0), ("A", m(4), 11.0, 13.0, 10.0, 12.0, 200.0),
            ("A", m(10), 12.0, 12.0, 12.0, 12.0, 50.0)]
    r = B.resample_bars(spark.createDataFrame(rows, BAR)).orderBy("ts").collect()
    assert [tuple(x)[2:] for x in r] == [(10.0, 13.0, 9.0, 12.0, 300.0), (12.0, 12.0, 12.0, 12.0, 50.0)]
    assert [x["ts"] for x in r] == [m(0), m(10)]


def test_daily_features(spark):
    d = B.daily_features(flat(spark, [10.0, 11.0, 12.0], [1.0, 1.0, 2.0])).first()
    assert (d["return"], d["hl_range"], d["vwap"], d["intraday_vol"]) == (0.2, 0.2, 11.25, 0.006428)


def test_date_gaps(spark):
    rows = [("A", dt.datetime(2024, 1, d, 15, 0)) for d in (3, 4, 7)]
    g = B.date_gaps(spark.createDataFrame(rows, "ticker string, ts timestamp"), "2024-01-01", "2024-01-10")
    got = sorted((r["gap_start"].day, r["gap_end"].day) for r in g.collect())
    assert got == [(2, 2), (5, 6), (8, 9)]


CLOSES = [10.0, 9.0, 8.0, 7.0, 8.0, 10.0, 12.0, 11.0, 8.0, 6.0]


def test_macd_and_crosses(spark):
    d = I.indicator_series(flat(spark, CLOSES), fast=2, slow=3, signal=2, sma_n=2)
    macd, sig = col(d, "macd"), col(d, "macd_signal")
    assert macd[:2] == [None, None] and macd[2] == pytest.approx(-0.305556, abs=1e-6)
    assert sig[:3] == [None] * 3 and sig[3] == pytest.approx(-0.364198, abs=1e-6)
    assert (macd[9], sig[9]) == (pytest.approx(-0.682143, abs=1e-6), pytest.approx(-0.496866, abs=1e-6))
    assert [i + 1 for i, b in enumerate(col(d, "bull")) if b] == [5]
    assert [i + 1 for i, b in enumerate(col(d, "bear")) if b] == [8]


def test_constant_series_has_zero_macd(spark):
    d = I.indicator_series(flat(spark, [100.1] * 60))
    vals = [v for v in col(d, "macd") if v is not None]
    assert vals and all(v == 0.0 for v in vals)
    assert not any(col(d, "bull")) and not any(col(d, "bear"))
    e = I.ema(flat(spark, [100.1] * 30), 12)
    assert set(v for v in col(e, "ema") if v is not None) == {100.1}


def test_session_vwap(spark):
    b = flat(spark, [10.0, 11.0, 12.0], [1.0, 1.0, 2.0])
    assert col(I.session_vwap(b), "vwap") == [10.0, 10.5, 11.25]
    assert col(I.session_vwap(b, warmup="full"), "vwap") == [None, None, 11.25]
    assert col(I.session_vwap(b, n=2), "vwap") == [10.0, 10.5, pytest.approx((11 + 24) / 3)]


def test_rolling_volatility(spark):
    v = col(I.rolling_volatility(flat(spark, [100.0, 101.0, 99.0, 102.0, 100.0, 103.0])), "intraday_vol")
    assert v[:5] == [0.0] * 5 and v[5] == pytest.approx(0.025020, abs=1e-6)


def test_asof_join(spark):
    left = spark.createDataFrame([("A", m(5))], "ticker string, ts timestamp")
    right = spark.createDataFrame([("A", m(4), 1.0), ("A", m(6), 2.0)], "ticker string, ts timestamp, v double")
    assert J.asof_join(left, right, ["ticker"], ["v"]).first()["v"] == 1.0


@pytest.mark.parametrize("closes,reason,price", [
    ([100.2, 101.5], "TP", 101.5), ([99.4], "SL", 99.4), ([100.1, 100.2, 100.3, 105.0], "TIME", 100.3),
    ([], None, None)])
def test_triple_barrier(spark, closes, reason, price):
    rows = [("A", m(i + 1), c, c, c, c, 1.0) for i, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, BAR)
    e = spark.createDataFrame([("A", m(0), 100.0)], "ticker string, entry_ts timestamp, entry_price double")
    r = J.triple_barrier(e, bars, 0.01, 0.005, 3).first()
    assert (r["reason"], r["exit_price"]) == (reason, price)


def test_throttle(spark):
    s = spark.createDataFrame([("A", m(k), 1.0) for k in (0, 3, 5, 9, 10)], "ticker string, ts timestamp, price double")
    assert col(S.throttle_signals(s, 5), "ts") == [m(0), m(5), m(10)]


def test_size_and_cap(spark):
    s = spark.createDataFrame([("A", m(i), 100.0, r) for i, r in enumerate([1, 3, 5, 9])],
                              "ticker string, ts timestamp, price double, risk_scale int")
    assert col(S.size_signals(s, None, qty_override=2), "qty") == [1, 2, 3, 3]
    c = spark.createDataFrame([("A", m(i), 100.0, 5, b) for i, b in enumerate([303.0, 302.0, 100.0])],
                              "ticker string, ts timestamp, price double, qty long, budget double")
    r = S.cap_to_budget(c, "budget", per_share=1.0, bps=0.0)
    assert col(r, "capped_qty") == [3, 2, 0] and col(r, "accepted") == [True, True, False]


FILLS = "account_id long, seq long, ts timestamp, ticker string, side string, qty long, price double"


def test_costs_pnl_equity(spark):
    f = spark.createDataFrame([(1, 1, m(0), "A", "BUY", 2, 100.0), (1, 2, m(2), "A", "SELL", 2, 110.0)], FILLS)
    c = L.trade_costs(f)
    assert col(c, "fee", "seq") == [pytest.approx(0.03), pytest.approx(0.032)]
    assert L.pnl_summary(c).first()["ending_cash"] == pytest.approx(2019.938)
    bars = flat(spark, [100.0, 105.0, 110.0, 110.0], ticker="A")
    eq = col(L.equity_curve(bars, f), "equity")
    assert eq[-1] == pytest.approx(2020.0) and eq[0] == pytest.approx(2000.0)


def test_positions_moving_average(spark):
    f = spark.createDataFrame([(1, 1, m(0), "A", "BUY", 2, 10.0), (1, 2, m(1), "A", "SELL", 1, 15.0),
                               (1, 3, m(2), "A", "BUY", 1, 20.0)], FILLS)
    p = L.positions(f).first()
    assert (p["qty"], p["last_price"]) == (2, 20.0) and p["avg_cost"] == pytest.approx(15.0, rel=1e-12)
    flat_out = spark.createDataFrame([(1, 1, m(0), "A", "BUY", 2, 10.0), (1, 2, m(1), "A", "SELL", 3, 15.0)], FILLS)
    assert L.positions(flat_out).count() == 0


def test_audit_and_intents(spark):
    f = spark.createDataFrame([(1, 1, m(0), "A", "BUY", 2, 100.0)], FILLS)
    a = L.audit_fills(f, 200.0).first()
    assert (a["overdraft"], a["oversell"]) == (False, False)
    sig = spark.createDataFrame([("A", m(0), "BUY", 100.0)], "ticker string, ts timestamp, side string, price double")
    cash = spark.createDataFrame([(1, m(-60), 200.0)], "account_id long, snapshot_ts timestamp, cash double")
    snaps = spark.createDataFrame([], "account_id long, snapshot_ts timestamp, code string, qty long, "
                                      "last_price double, nominal_price double, market_val double")
    lists = spark.createDataFrame([(1, "A", 2), (2, "A", 2), (3, "A", 2), (4, "A", 0), (5, "B", 1)],
                                  "account_id long, ticker string, qty long")
    r = LV.order_intents(sig, cash, snaps, lists.where("account_id = 1")).first()
    assert r["accepted"] is False and r["order_type"] == "MARKET" and r["code"] == "US.A"
    cash = cash.union(spark.createDataFrame([(2, m(-60), 201.0), (3, m(60), 900.0)], cash.schema))
    found = LV.order_intents(sig, cash, snaps, lists)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    every = found.collect()
    assert sorted((r.account_id, r.accepted) for r in every) == [(1, False), (2, True), (3, False)]


def test_orders_meet_their_signals(spark):
    """An order belongs to the bar that ended when its own minute began; the records are made up for the test."""
    intents = spark.createDataFrame([(1, "A", "BUY", m(0), 2), (1, "B", "SELL", m(0), 1)],
                                    "account_id long, ticker string, side string, ts timestamp, qty long")

    def order(number, minute, second, code="US.A"):
        at = m(minute).replace(tzinfo=dt.timezone.utc).astimezone(zoneinfo.ZoneInfo("America/New_York"))
        return (number, 1, code, "BUY", "MARKET", "FAILED", 2, 1.0, 1, 1.0, "N/A", f"{at:%Y-%m-%d %H:%M}:{second:02d}.500")

    history = spark.createDataFrame([order(1, 1, 0), order(1, 1, 0), order(2, 1, 59), order(3, 2, 0), order(4, 0, 59)], ORDER_SCHEMA)
    got = L.audit_orders(intents, history).orderBy("ticker", "ts").collect()
    assert [(r.ticker, r.ts, r.signal_qty, r.orders, r.order_qty, r.filled_qty, r.result) for r in got] == [
        ("A", m(-1), None, 1, 2, 1, "unprompted"), ("A", m(0), 2, 2, 4, 2, "followed"), ("A", m(1), None, 1, 2, 1, "unprompted"),
        ("B", m(0), 1, 0, 0, 0, "missed")]


def test_walk_forward_folds(spark):
    rows = [("A", dt.datetime(2024, 1, d, 15, 0)) for d in range(2, 9)]
    f = L.walk_forward_folds(spark.createDataFrame(rows, "ticker string, ts timestamp"), 2, 1)
    assert col(f, "fold", "session") == [1, 1, None, 2, 2, None, 3]


def test_gate_by_annotation(spark):
    sig = spark.createDataFrame([(t, m(10)) for t in ("A", "B", "C")], "ticker string, ts timestamp")
    ann = spark.createDataFrame([("k1", "a", m(0), -0.25, False, 3, None), ("k2", "B", m(0), -0.26, False, 3, None)],
                                "reply_key string, ticker string, requested_at timestamp, sentiment double, "
                                "do_not_trade boolean, risk_scale int, error string")
    g = S.gate_by_annotation(sig, ann)
    assert col(g, "passed", "ticker") == [True, False, True]


@pytest.mark.parametrize("text,status", [
    ("0 < ret < 0.01", "ok"), ("macd_diff ** 2 > 0.1 and not low > vwap", "ok"), ("-macd < 0.1", "ok"),
    ("rsi < 30", "unknown_name"), ("atr > 1", "unknown_name"), ("True", "unknown_name"),
    ("close >", "syntax"), ("", "syntax"), ("abs(macd) > 1", "syntax"), ("close % 2 == 0", "syntax"),
    ("'a' < close", "syntax")])
def test_condition_grammar(text, status):
    assert check_condition(text) == status


def test_conditions_null_and_zero_division(spark):
    feats = spark.createDataFrame([("A", m(0), None, 1.0, 1.0), ("A", m(1), 1.0, 2.0, 2.0)],
                                  "ticker string, ts timestamp, macd double, high double, low double")
    assert S.screen_rules(feats, ["not macd > 0"]).count() == 0
    assert S.screen_rules(feats, ["macd != 0"]).count() == 1
    assert S.screen_rules(feats, ["macd / (high - low) > 1"]).count() == 0
    assert S.screen_rules(feats, []).count() == 2


def test_rule_documents(spark):
    # Rule documents made up for the test: fenced, with prose, truncated, wrong case.
    docs = [(1, "```json\n" + json.dumps({"rules": [{"name": "a", "timeframe": "5M", "entries": ["x"]},
                                                      {"name": "b", "timeframe": "5m", "entries": ["return > 0", "macd > 0"]}]}) + "\n```"),
            (2, "Here you go\n" + json.dumps({"rules": []})),
            (3, '{"rules": [{"name": "c", "timeframe": "5m"'),
            (4, json.dumps({"rules": []}))]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    rs = S.load_rule_sets(df).orderBy("doc_id", "position").collect()
    assert [(r["doc_id"], r["rule_name"], r["position"], r["condition"]) for r in rs] == [
        (1, "b", 0, "ret > 0"), (1, "b", 1, "macd > 0")]
    assert sorted(r[0] for r in S.rejected_rule_docs(df).collect()) == [2, 3]


def reply(content):
    return json.dumps({"choices": [{"message": {"role": "assistant", "content": content}}]})


def test_parse_replies(spark):
    # Model replies made up for the test.
    rows = [("k1", reply('{"sentiment": "0.3", "risk_scale": 4.0, "do_not_trade": false, "note": "n"}')),
            ("k2", reply('```json\n{"sentiment": -0.5, "risk_scale": 9}\n```')),
            ("k3", ""), ("k4", '{"error": {"message": "rate limited"}}'), ("k5", reply("[1, 2]")),
            ("k6", reply('{"risk_scale": 2.5}'))]
    df = spark.createDataFrame(rows, "reply_key string, body string")
    p = {r["reply_key"]: r for r in E.parse_annotations(df).collect()}
    assert (p["k1"]["sentiment"], p["k1"]["risk_scale"], p["k1"]["do_not_trade"], p["k1"]["error"]) == (0.3, 4, False, None)
    assert (p["k2"]["sentiment"], p["k2"]["risk_scale"]) == (-0.5, 9)
    assert [p[k]["error"] for k in ("k3", "k4", "k5")] == ["empty_body", "bad_body", "bad_content"]
    assert p["k6"]["risk_scale"] is None and p["k6"]["error"] is None


def test_feature_digest_round_trip(spark):
    daily = B.daily_features(flat(spark, [10.0, 11.0, 12.0], [1.0, 1.0, 2.0]))
    d = E.feature_digest(daily, 5000).first()
    assert d["truncated"] is False and d["days"] == 1
    back = json.loads(d["digest"])
    assert back[0]["vwap"] == 11.25 and back[0]["date"] == "2024-01-02"
    cut = E.feature_digest(daily, 20).first()
    assert cut["truncated"] is True and len(cut["digest"]) == 20


def test_chunked_series_equal_single_chunk(spark, monkeypatch):
    # A long synthetic series cut into several chunks must give the results
    # of one chunk: halos carry the window and recursion state across cuts.
    import math
    closes = [100 + 5 * math.sin(i / 17.0) + (i % 7) * 0.1 for i in range(6000)]
    bars = flat(spark, closes, step=5)
    def run():
        d = I.indicator_series(bars, sma_n=20, lookback=3)
        v = I.rolling_volatility(bars)
        return (sorted(d.select("ts", "macd", "macd_signal", "sma", "bull", "bear", "_rise_ok").collect()),
                sorted(v.select("ts", "intraday_vol").collect()))
    whole = run()
    monkeypatch.setattr(series, "CHUNK_ROWS", 512)
    parts = run()
    for a, b in zip(whole[0], parts[0]):
        assert a["bull"] == b["bull"] and a["bear"] == b["bear"] and a["_rise_ok"] == b["_rise_ok"]
        for c in ("macd", "macd_signal", "sma"):
            assert (a[c] is None) == (b[c] is None)
            if a[c] is not None:
                assert a[c] == pytest.approx(b[c], rel=1e-12, abs=1e-12)
    assert [r[1] for r in whole[1]] == pytest.approx([r[1] for r in parts[1]], rel=1e-12)


def test_forward_fill_across_days(spark):
    rows = [("A", dt.datetime(2024, 1, d, 15, 0), v) for d, v in [(2, 1.0), (3, None), (5, None), (6, 2.0), (7, None)]]
    df = spark.createDataFrame(rows, "ticker string, ts timestamp, v double")
    assert col(series.forward_fill(df, ["ticker"], ["v"]), "v") == [1.0, 1.0, 1.0, 2.0, 2.0]
    r = series.running(df.fillna(1.0), ["ticker"], {"s": ("sum", "v")})
    assert col(r, "s") == [1.0, 2.0, 3.0, 5.0, 6.0]


def test_clean_bars_keeps_latest_delivery(spark):
    schema = ("ticker string, volume double, open double, close double, high double, low double, "
              "window_start long, transactions long, source_file string")
    ns = 1704205800000000000
    rows = [(" aaa", 10.0, 1.0, 1.0, 1.0, 1.0, ns, 1, "f/2024/01/2024-01-02.csv"),
            ("AAA", 20.0, 2.0, 2.0, 2.0, 2.0, ns, 1, "f/2024/01/2024-01-03.csv.gz"),
            ("AAA", 30.0, 3.0, float("nan"), 3.0, 3.0, ns, 1, "f/2024/01/2024-01-04.csv"),
            ("AAA", 30.0, 3.0, 3.0, 2.0, 3.0, ns + 60_000_000_000, 1, "f/2024/01/2024-01-04.csv")]
    raw = spark.createDataFrame(rows, schema)
    c = SB.clean_bars(raw).collect()
    assert len(c) == 1 and c[0]["ticker"] == "AAA" and c[0]["close"] == 2.0
    q = {r["reason"] for r in SB.quarantine_bars(raw).collect()}
    assert q == {"null_close", "high_below_low"}


@pytest.mark.parametrize("closes,reason,price", [
    ([100.2, 100.3, 101.5], "TP", 101.5), ([100.1, 99.4, 105.0], "SL", 99.4), ([100.1, 100.2, 100.3], "TIME", 100.3),
    ([], None, None)])
def test_triple_barrier_without_horizon(spark, closes, reason, price):
    # Later bars spread over several days; the hit may lie days after the entry.
    rows = [("A", m(0) + dt.timedelta(days=i, minutes=1), c, c, c, c, 1.0) for i, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, BAR) if rows else spark.createDataFrame([], BAR)
    e = spark.createDataFrame([("A", m(0), 100.0)], "ticker string, entry_ts timestamp, entry_price double")
    r = J.triple_barrier(e, bars, 0.01, 0.005, 0).first()
    assert (r["reason"], r["exit_price"]) == (reason, price)


def test_unbounded_barrier_matches_brute_force(spark):
    import math
    closes = [100 + 3 * math.sin(i / 7.0) for i in range(400)]
    rows = [("A", m(0) + dt.timedelta(minutes=97 * i), c, c, c, c, 1.0) for i, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, BAR)
    ents = [("A", rows[i][1], rows[i][5]) for i in range(0, 400, 13)]
    e = spark.createDataFrame(ents, "ticker string, entry_ts timestamp, entry_price double")
    got = {r["entry_ts"]: (r["exit_ts"], r["reason"]) for r in J.triple_barrier(e, bars, 0.02, 0.01, 0).collect()}
    for _, t0, p in ents:
        later = [(r[1], r[5]) for r in rows if r[1] > t0]
        want = (None, None)
        for t, c in later:
            if c >= p * 1.02:
                want = (t, "TP")
                break
            if c <= p * 0.99:
                want = (t, "SL")
                break
        else:
            if later:
                want = (later[-1][0], "TIME")
        assert got[t0] == want


def test_annotate_calls_model_once_per_key(spark):
    # Prompts and replies made up for the test; the fake model answers with
    # sentiment 0.5 and records how often it is asked.
    import pandas as pd

    calls = spark.sparkContext.accumulator(0)
    body = reply('{"sentiment": 0.5, "risk_scale": 2, "do_not_trade": false, "note": "ok"}')

    def model(pdf):
        calls.add(len(pdf))
        return pd.DataFrame({"key": pdf["key"], "body": [body] * len(pdf)})

    req = spark.createDataFrame([("m", "p1"), ("m", "p1"), ("m", "p2")], "model string, prompt string")
    cache = spark.createDataFrame([], "reply_key string, model string, ticker string, requested_at timestamp, "
                                      "prompt string, body string")
    ann, new_rows = E.annotate(req, cache, model)
    got = {r["prompt"]: (r["source"], r["sentiment"]) for r in ann.collect()}
    assert got == {"p1": ("live", 0.5), "p2": ("live", 0.5)}
    assert new_rows.count() == 2 and ann.count() == 2
    assert calls.value == 2
    again, none = E.annotate(req, cache.unionByName(new_rows), model)
    assert {(r["source"], r["sentiment"]) for r in again.collect()} == {("cache", 0.5)}
    assert none.count() == 0 and calls.value == 2


def test_stubs_are_remembered(spark):
    # Prompt made up for the test; no model is attached.
    req = spark.createDataFrame([("m", "p", "A", m(3))], "model string, prompt string, ticker string, requested_at timestamp")
    cache = spark.createDataFrame([], "reply_key string, model string, ticker string, requested_at timestamp, "
                                      "prompt string, body string")
    _, rows = E.annotate(req, cache)
    stored = rows.first()
    assert (stored["ticker"], stored["requested_at"]) == ("A", m(3))
    found = E.annotate(req, cache.unionByName(rows))[0].first()
    assert (found["source"], found["risk_scale"], found["do_not_trade"]) == ("cache", 3, False)


def test_log_incidents_across_blocks(spark):
    # Log lines made up for the test.
    from barsmith.sources.logs import log_incidents
    text = ["lost", "2024-01-02 09:30:05,120 - ERROR - no reply", "Traceback", "", "  ValueError", "2024-13-02 09:30:05,120 - "
            "CRITICAL - a - b", "2024-01-02 09:31:00,000 - INFO - no ERROR", "quiet"]
    lines = spark.createDataFrame([("a", k + 1, t) for k, t in enumerate(text)], "log_file string, line_no long, value string")
    got = sorted(tuple(r) for r in log_incidents(lines, block_lines=2).collect())
    assert got == [("a", 2, dt.datetime(2024, 1, 2, 9, 30, 5, 120000), "ERROR", "no reply", 3, "Traceback\n\n  ValueError"),
                   ("a", 6, None, "CRITICAL", "a - b", 0, "")]


def test_slippage(spark):
    bars = flat(spark, [10.0, 11.0], ticker="A")
    fills = spark.createDataFrame([(1, 1, m(1), "A", "BUY", 1, 10.1), (1, 2, m(2), "A", "SELL", 1, 11.1),
                                   (1, 3, m(0), "A", "BUY", 5, 99.0), (1, 4, m(9), "B", "BUY", 5, 9.0)], FILLS)
    got = {r["ticker"]: r for r in L.slippage(fills, bars).collect()}
    assert (got["A"]["fills"], got["A"]["priced"]) == (3, 2) and got["A"]["slippage_bps"] == pytest.approx(0, abs=1e-9)
    assert (got["B"]["priced"], got["B"]["slippage_bps"]) == (0, None)


def test_read_and_filter_logs(spark, tmp_path):
    # Log lines made up for the test.
    text = ("2024-01-02 09:30:05,120 - INFO - >>> started\n"
            "2024-01-02 09:31:00,000 - DEBUG - >>> no ERROR found\n"
            "Traceback (most recent call last): CRITICAL\n"
            "2024-01-02 09:32:00,000 - DEBUG - >>> quiet\n")
    p = tmp_path / "bot.log"
    p.write_text(text)
    from barsmith.sources.logs import filter_logs, read_logs
    lines = read_logs(spark, str(p))
    assert lines.count() == 4
    got = sorted(((r["line_no"], r["level"], r["message"]) for r in filter_logs(lines).collect()), key=lambda x: x[0])
    assert got == [(1, "INFO", ">>> started"), (2, "DEBUG", ">>> no ERROR found"),
                   (3, None, "Traceback (most recent call last): CRITICAL")]


def test_standalone_sma_and_crossovers(spark):
    b = flat(spark, CLOSES)
    assert col(I.sma(b, 3), "sma")[:3] == [None, None, 9.0]
    assert col(I.sma(b, 3, min_periods=1), "sma")[:2] == [10.0, 9.5]
    d = I.indicator_series(b, fast=2, slow=3, signal=2, sma_n=2).select("ticker", "ts", "macd", "macd_signal")
    c = I.crossovers(d)
    assert [i + 1 for i, x in enumerate(col(c, "bull")) if x] == [5]
    assert [i + 1 for i, x in enumerate(col(c, "bear")) if x] == [8]


def test_resample_skips_null_prices(spark):
    rows = [("A", m(0), None, 12.0, 9.0, 11.0, 100.0), ("A", m(1), 11.0, 13.0, 10.0, None, 200.0),
            ("A", m(5), None, None, None, None, 5.0)]
    r = B.resample_bars(spark.createDataFrame(rows, BAR)).collect()
    assert len(r) == 1 and (r[0]["open"], r[0]["close"]) == (11.0, 11.0)


def test_exact_profile_and_new_bars(spark):
    raw = spark.createDataFrame([("A", 10.4, 1.5, 1.25, 1.75, 1.0, 1704205800000000000, 3)],
                                "ticker string, volume double, open double, close double, high double, "
                                "low double, window_start long, transactions long")
    e = SB.to_stored(raw, exact=True)
    assert dict(e.dtypes)["open"] == "decimal(18,6)" and dict(e.dtypes)["volume"] == "bigint"
    bars = flat(spark, [1.0, 2.0])
    assert SB.new_bars(bars, bars.limit(1).where(F.col("ts") == m(0))).count() == 1


def test_positions_snapshot_without_some_prices(spark):
    snaps = spark.createDataFrame([(1, m(0), "US.aaa", 2, None)], "account_id long, snapshot_ts timestamp, "
                                                                  "code string, qty long, market_val double")
    r = L.normalize_positions(snaps).first()
    assert r["ticker"] == "AAA" and r["price"] is None


def test_price_at_label_or_close(spark):
    rows = [("A", m(k), c, c, c, c, 1.0) for k, c in [(0, 10.0), (3, 11.0), (6, 12.0), (9, 13.0)]]
    bars = spark.createDataFrame(rows, BAR)
    lab = I.driving_frame(bars).orderBy("ts").collect()
    assert [(r["fine_ts"], r["price"]) for r in lab] == [(m(0), 10.0), (m(3), 11.0)]
    clo = I.driving_frame(bars, price_at="close").orderBy("ts").collect()
    assert [(r["fine_ts"], r["price"]) for r in clo] == [(m(3), 11.0), (m(9), 13.0)]


def test_past_rows_ignore_future_bars(spark):
    # With price_at="close" and expanding VWAP, appending later bars leaves
    # every earlier closed bucket unchanged.
    import math
    closes = [100 + math.sin(i / 5.0) for i in range(200)]
    bars = flat(spark, closes)
    cut = bars.where(F.col("ts") < m(150))
    cols = ["ts", "macd", "macd_signal", "sma", "price", "bull", "bear"]
    full = {r["ts"]: r for r in I.driving_frame(bars, price_at="close").select(*cols).collect()}
    part = {r["ts"]: r for r in I.driving_frame(cut, price_at="close").select(*cols).collect() if r["ts"] < m(145)}
    assert part and all(full[t] == r for t, r in part.items())
    v_full = {r["ts"]: r["vwap"] for r in I.session_vwap(bars).collect()}
    assert all(v_full[r["ts"]] == r["vwap"] for r in I.session_vwap(cut).collect())


def test_running_sum_min_across_days(spark):
    rows = [("A", dt.datetime(2024, 1, d, 15, h), v) for d, h, v in
            [(2, 0, 3), (2, 1, -5), (3, 0, 4), (4, 0, -6), (4, 1, 1), (6, 0, 2)]]
    df = spark.createDataFrame(rows, "ticker string, ts timestamp, v long")
    r = series.running_sum_min(df, ["ticker"], "v", "s", "m")
    assert col(r, "s") == [3, -2, 2, -4, -3, -1]
    assert col(r, "m") == [3, -2, -2, -4, -4, -4]
