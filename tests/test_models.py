"""Jobs that ask a model: every prompt once, with the answers kept for later runs and other jobs."""

import json
import os

import pytest
from pyspark.sql import functions as F

from barsmith.functions.time import local_date
from barsmith.plans import jobs


def opinions(sentiment):
    """A made-up annotation model; it fails on one ticker in four."""
    def call(requests):
        content = json.dumps({"sentiment": sentiment, "risk_scale": 2, "do_not_trade": False, "note": "n"})
        reply = json.dumps({"choices": [{"message": {"content": content}}]})
        return requests.assign(body=[None if int(k[0], 16) < 4 else reply for k in requests["key"]])
    return call


def refuse():
    def call(requests):
        raise AssertionError("asked again")
    return call


def copied(spark, folder, table, path):
    jobs._t(spark, folder, table).write.parquet(str(path))
    return str(path)


def test_sessions_are_annotated_once(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    store = copied(spark, folder, "model_replies", tmp_path / "replies")
    had = spark.read.parquet(store).count()
    first = jobs.annotate_sessions(spark, folder, store, opinions(0.25)).toPandas()
    added = spark.read.parquet(store).count() - had
    again = jobs.annotate_sessions(spark, folder, store, refuse()).toPandas()
    assert spark.read.parquet(store).count() == had + added and added == len(first)
    assert set(first.source) == {"live", "stub"} and set(again.source) == {"cache"}
    order = ["ticker", "session"]
    pairs = zip(*(d.sort_values(order).drop(columns="source").itertuples(index=False) for d in (first, again)))
    assert all(repr(a) == repr(b) for a, b in pairs)
    stubs = first[first.source == "stub"]
    assert set(zip(stubs.sentiment, stubs.risk_scale, stubs.do_not_trade)) == {(0.0, 3, False)}

    # Every session has a row, and it knows nothing of later bars.
    bars = jobs.clean_bars_job(spark, folder).withColumn("session", local_date("ts")).toPandas().sort_values("ts")
    last = bars.groupby(["ticker", "session"]).agg(ts=("ts", "last"), close=("close", "last")).reset_index()
    merged = first.merge(last, on=order, how="outer")
    assert (merged.requested_at == merged.ts).all() and (merged.last_close == merged.close).all()
    cut = sorted(set(bars.session))[0]
    early = jobs.E.session_digest(*reversed(jobs.BT.frames(
        jobs.clean_bars_job(spark, folder).where(local_date("ts") == F.lit(cut)), jobs.BT.EvalConfig()))).toPandas()
    known = early.merge(first, on=order, suffixes=("", "_all"))
    assert len(known) == len(early)
    for name in ("last_close", "sma", "vwap"):
        assert known[name].fillna(0).to_numpy() == pytest.approx(known[name + "_all"].fillna(0).to_numpy())


def test_tickers_and_rules_keep_their_answers(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    store = copied(spark, folder, "model_replies", tmp_path / "replies")
    first = jobs.annotate_tickers(spark, folder, store, opinions(-0.5)).toPandas()
    assert first.ticker.is_unique and set(first[first.source == "live"].sentiment) == {-0.5}
    assert set(jobs.annotate_tickers(spark, folder, store, refuse()).toPandas().source) == {"cache"}

    def rules(requests):
        text = json.dumps({"rules": [{"name": "up", "timeframe": "5m", "entries": ["close > sma"]}]})
        return requests.assign(text=[text if int(k[0], 16) > 3 else "" for k in requests["key"]])

    store = copied(spark, folder, "rule_docs", tmp_path / "docs")
    written = jobs.write_rules(spark, folder, store, rules).toPandas()
    again = jobs.write_rules(spark, folder, store, lambda r: r.assign(text="")).toPandas()
    assert written.text.notna().any() and dict(zip(written.doc_id, written.text)) == dict(zip(again.doc_id, again.text))
    loaded = jobs.S.load_rule_sets(spark.read.parquet(store)).where("condition = 'close > sma'").toPandas()
    assert set(written[written.text.notna()].doc_id) <= set(loaded.doc_id)
