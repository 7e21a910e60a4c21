"""Rule documents, annotation models and drawdown, against separate evaluations and plain Python."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from barsmith.functions.time import local_date
from barsmith.operators.signals import document_conditions, throttle_signals
from barsmith.plans import jobs, ranking
from barsmith.plans.backtest import EvalConfig, trade_ledger


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(data_dir, request):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def ledger(spark, folder):
    return jobs.trade_ledger_job(spark, folder).toPandas()


def test_ranking_equals_separate_ledgers(spark, folder, ledger):
    got = jobs.rank_rule_documents_job(spark, folder).toPandas()
    checked = jobs.validate_rule_conditions_job(spark, folder).toPandas()
    ok = checked[checked.status == "ok"]
    assert set(got.doc_id.dropna()) == set(ok.doc_id) and got.doc_id.isna().sum() == 1
    assert list(got.net_pnl) == sorted(got.net_pnl, reverse=True)
    by_doc = got.dropna(subset=["doc_id"]).astype({"doc_id": "int64"}).set_index("doc_id")
    assert by_doc.conditions.to_dict() == ok.groupby("doc_id").size().to_dict()
    chosen, _ = jobs.chosen_document(spark, folder)
    row = by_doc.loc[chosen]
    assert row.entries == (ledger.side == "BUY").sum()
    assert (row.fees, row.net_pnl) == pytest.approx((ledger.fee.sum(), ledger.cash_flow.sum()))
    sets = ok.groupby("doc_id").condition.agg(lambda c: tuple(sorted(set(c))))
    figures = by_doc.join(sets).groupby("condition")[["entries", "fees", "net_pnl"]].nunique()
    assert (figures == 1).all().all()


def test_ranked_figures_of_other_documents(spark, data_dir):
    """The baseline and the best document with entries, each evaluated alone."""
    folder = os.path.join(data_dir, "sf0.01")
    got = jobs.rank_rule_documents_job(spark, folder).toPandas()
    checked = jobs.validate_rule_conditions_job(spark, folder)
    best = got[got.doc_id.notna() & (got.entries > 0)].doc_id.iloc[0]
    for doc_id, conditions in ((None, []), (best, document_conditions(checked, int(best)))):
        row = got[got.doc_id.isna() if doc_id is None else got.doc_id == doc_id].iloc[0]
        alone = trade_ledger(jobs._staged_bars(spark, folder), jobs._t(spark, folder, "ticker_sizes"),
                             jobs._annotations(spark, folder), replace(EvalConfig(), conditions=tuple(conditions))).toPandas()
        assert row.entries == (alone.side == "BUY").sum() > 0
        assert row.net_pnl == pytest.approx(alone.cash_flow.sum())


@pytest.mark.parametrize("cooldown", [5, 45])
def test_only_crowded_entries_are_throttled(spark, data_dir, monkeypatch, cooldown):
    """5-minute bars are never closer than 5 minutes; with a longer cooldown the figures stay those of a ledger."""
    folder, throttled = os.path.join(data_dir, "sf0.01"), []
    monkeypatch.setattr(ranking, "throttle_signals", lambda s, *rest: throttled.append(s.count()) or throttle_signals(s, *rest))
    bars, cfg = jobs._staged_bars(spark, folder), replace(EvalConfig(), cooldown=cooldown)
    got = ranking.rank_rule_documents(bars, jobs._t(spark, folder, "rule_docs"), jobs.validate_rule_conditions_job(spark, folder),
                                      cfg=cfg).where("doc_id IS NULL").first()
    alone = trade_ledger(bars, cfg=cfg).toPandas()
    assert (throttled[0] > 0) == (cooldown > 5)
    assert got.entries == (alone.side == "BUY").sum() > 0
    assert (got.fees, got.net_pnl) == pytest.approx((alone.fee.sum(), alone.cash_flow.sum()))


def test_drawdown_equals_plain_python(spark, folder, ledger):
    got = jobs.portfolio_drawdown_job(spark, folder).orderBy("session").toPandas()
    bars = jobs.clean_bars_job(spark, folder).withColumn("session", local_date("ts")).toPandas().sort_values("ts")
    ledger = ledger.assign(change=ledger.qty.where(ledger.side == "BUY", -ledger.qty))
    peak = 2000.0
    assert list(got.session) == sorted(set(bars.session))
    for session, equity, high, fall in got.itertuples(index=False):
        known = bars[bars.session <= session]
        closes, done = known.groupby("ticker").close.last(), ledger[ledger.ts <= known.ts.max()]
        worth = 2000 + done.cash_flow.sum() + (done.groupby("ticker").change.sum() * closes).sum()
        peak = max(peak, worth)
        assert (equity, high, fall) == pytest.approx((worth, peak, peak - worth), abs=0.011) and fall >= 0
    assert got.equity.iloc[-1] == pytest.approx(2000 + ledger.cash_flow.sum(), abs=0.006)


def test_annotators_equal_plain_python(spark, folder):
    got = {r.model: r for r in jobs.compare_annotators_job(spark, folder).collect()}
    exits = [r for r in jobs.triple_barrier_exits_job(spark, folder).collect() if r.exit_ts and r.entry_price > 0]
    replies = jobs._t(spark, folder, "model_replies")
    parsed = jobs.E.parse_annotations(replies, ("model", "body")).where(F.col("error").isNull()).collect()
    assert set(got) == {r.model for r in replies.select("model").distinct().collect()}
    for model, row in got.items():
        gains = {True: [], False: []}
        for e in exits:
            known = [a for a in parsed if (a.model, a.ticker.upper()) == (model, e.ticker) and a.requested_at <= e.entry_ts]
            if known:
                last = max(known, key=lambda a: (a.requested_at, a.reply_key, a.body))
                blocked = bool(last.do_not_trade) or (last.sentiment is not None and last.sentiment < -0.25)
                gains[blocked].append(e.exit_price / e.entry_price - 1)
        assert (row.passed, row.blocked) == (len(gains[False]), len(gains[True]))
        for mean, found in ((row.passed_gain, gains[False]), (row.blocked_gain, gains[True])):
            assert mean is None if not found else mean == pytest.approx(sum(found) / len(found))
