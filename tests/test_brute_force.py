"""Queries without a DuckDB statement, checked against plain Python over the tables."""

import json
import math
import os

import pytest

from barsmith.plans import jobs


FENCE = "```"


def conditions_in_python(text):
    """Name and conditions of the first 5-minute rule, or None for a document that must be rejected."""
    inner = text.strip()
    if inner.startswith(FENCE):
        inner = inner.partition("\n")[2]
        body, _, end = inner.rpartition("\n")
        inner = body if end.startswith(FENCE) else inner
    try:
        rules = json.loads(inner)["rules"]
    except (ValueError, KeyError, TypeError):
        return None
    if type(rules) is not list:
        return None
    fitting = [rule for rule in rules if rule["timeframe"] == "5m"][:1] or [{"name": None, "entries": []}]
    return fitting[0]["name"], [c.replace("return", "ret") for c in fitting[0]["entries"]]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rule_sets_match_python_json(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    docs = jobs._t(spark, folder, "rule_docs").select("doc_id", "text").collect()
    got = {}
    for r in jobs.load_rule_sets_job(spark, folder).collect():
        got.setdefault(r["doc_id"], []).append((r["position"], r["condition"], r["rule_name"]))
    rejected = {r["doc_id"] for r in jobs.rejected_rule_docs_job(spark, folder).collect()}
    for d in docs:
        want = conditions_in_python(d["text"])
        if want is None:
            assert d["doc_id"] in rejected and d["doc_id"] not in got
            continue
        name, conds = want
        rows = sorted(got.get(d["doc_id"], []))
        assert [c for _, c, _ in rows] == conds
        assert all(n == name for _, _, n in rows)
        assert d["doc_id"] not in rejected


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_quantiles_within_rank_tolerance(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    daily = {}
    for r in jobs.daily_features_job(spark, folder).collect():
        daily.setdefault(r["ticker"], []).append((r["return"], r["hl_range"]))
    for q in jobs.feature_quantiles_job(spark, folder).collect():
        rows = daily[q["ticker"]]
        assert q["days"] == len(rows)
        for col, idx, p in [("ret_q50", 0, 0.5), ("ret_q90", 0, 0.9), ("range_q50", 1, 0.5), ("range_q90", 1, 0.9)]:
            vals = sorted(v[idx] for v in rows)
            exact = math.ceil(p * len(vals))
            tol = max(1, math.ceil(0.01 * len(vals)))
            ranks = [i + 1 for i, v in enumerate(vals) if v == q[col]]
            assert ranks and min(abs(rk - exact) for rk in ranks) <= tol


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_annotation_gate_matches_python(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    ann = [r for r in jobs.parse_annotations_job(spark, folder).collect() if r["error"] is None]
    got = {(r["ticker"], r["ts"]): r for r in jobs.gate_by_annotation_job(spark, folder).collect()}
    for (ticker, ts), r in got.items():
        cands = [a for a in ann if a["ticker"].upper() == ticker and a["requested_at"] <= ts]
        best = max(cands, key=lambda a: (a["requested_at"], a["reply_key"])) if cands else None
        sent = best["sentiment"] if best else None
        dnt = best["do_not_trade"] if best else None
        assert (r["sentiment"], r["do_not_trade"]) == (sent, dnt)
        blocked = bool(dnt) or (sent is not None and sent < -0.25)
        assert r["passed"] == (not blocked)


def test_final_net_equity_equals_ending_cash(spark, data_dir):
    from pyspark.sql import functions as F

    from barsmith.operators.ledger import equity_curve
    from barsmith.plans.backtest import EvalConfig, ticker_pnl, trade_ledger

    folder = os.path.join(data_dir, "sf0.01")
    bars = jobs._staged_bars(spark, folder)
    cfg = EvalConfig()
    led = trade_ledger(bars, cfg=cfg)
    fills = led.select(F.lit(0).alias("_acct"), "ticker", "ts", "side", "qty", "price",
                       F.xxhash64("ticker", "ts", "side", "qty", "price").alias("seq"))
    eq = equity_curve(bars, fills, cfg.starting_cash, net=True, keys=("_acct",))
    last = {r["ticker"]: r["e"] for r in eq.groupBy("ticker").agg(F.max_by("equity", "ts").alias("e")).collect()}
    pnl = {r["ticker"]: r["ending_cash"] for r in ticker_pnl(led, cfg).where("ticker IS NOT NULL").collect()}
    assert pnl and set(pnl) == set(last)
    for t, cash in pnl.items():
        assert last[t] == pytest.approx(cash, rel=1e-9)
