"""Table-reading jobs: one function of ``(spark, folder)`` per query.

``folder`` holds the bot's tables as ``<name>.parquet``.  Every job reads
whole tables, pins the session to UTC and ships the package to the Python
workers, then applies the operators with the parameters named in its
docstring.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import bars as B
from barsmith.operators import enrich as E
from barsmith.operators import indicators as I
from barsmith.operators import joins as J
from barsmith.operators import ledger as L
from barsmith.operators import signals as S
from barsmith.plans import backtest as BT
from barsmith.plans import live as LV
from barsmith.plans import ranking as R
from barsmith.plans.export import write_rule_documents
from barsmith.session import materialize, prepare, shared_dir
from barsmith.sources import bars as SB
from barsmith.sources import logs as SL
from barsmith.sources import orders as SO
from barsmith.sources.store import read_stored
from barsmith.sources.tables import read_table

# Time range of the bar scan (UTC, half-open).
SCAN_START = "2024-01-02 14:30:00"
SCAN_END = "2025-01-01 00:00:00"
# Calendar range of the gap check.
GAP_START = "2024-01-01"
GAP_END = "2024-12-31"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, name)


def _store(spark) -> str | None:
    """The bar store that :func:`barsmith.plans.nightly.update_store` maintains, if the session names one."""
    return spark.conf.get("spark.barsmith.store", None)


def _bars(spark, folder) -> DataFrame:
    """Clean bars: the stored ones, or those of the raw delivery in a session without a store."""
    if _store(spark):
        return read_stored(prepare(spark), _store(spark), "bars").drop("date")
    return SB.clean_bars(_t(spark, folder, "minute_bars"))


def _scanned(spark, folder) -> DataFrame:
    """Clean working bars of all tickers (requested in lower case) in the
    evaluation window; the window is also pushed to the raw scan."""
    if _store(spark):
        b = read_stored(prepare(spark), _store(spark), "bars")
        return SB.scan_bars(b, _request_tickers(b), SCAN_START, SCAN_END)
    raw = SB.raw_in_range(_t(spark, folder, "minute_bars"), SCAN_START, SCAN_END)
    b = SB.clean_bars(raw)
    return SB.scan_bars(b, _request_tickers(b), SCAN_START, SCAN_END)


def _staged_bars(spark, folder) -> DataFrame:
    """Clean bars for jobs that read them several times: the stored ones, or
    a copy written once to the shared folder."""
    bars = _bars(spark, folder)
    return bars if _store(spark) else materialize(bars, "bars")


def _work_bars(spark, folder) -> DataFrame:
    return SB.working_bars(_bars(spark, folder))


def scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------- bars

def clean_bars_job(spark, folder):
    """One validated bar per (ticker, minute), latest delivery first."""
    return _bars(spark, folder)


def bar_quarantine_job(spark, folder):
    """Raw rows rejected by validation, with the reason."""
    return SB.quarantine_bars(_t(spark, folder, "minute_bars"))


def bar_quality_report_job(spark, folder):
    """Defect counts per normalized ticker of the raw delivery."""
    return SB.bar_quality_report(_t(spark, folder, "minute_bars"))


def _request_tickers(bars: DataFrame) -> DataFrame:
    # The request list: every symbol present, written in lower case (matching
    # is case-insensitive).
    return bars.select(F.lower("ticker").alias("ticker")).distinct()


def scan_bars_job(spark, folder):
    """Working bars of all tickers (requested in lower case) in
    [2024-01-02 14:30, 2025-01-01) UTC."""
    return _scanned(spark, folder)


def resample_5m_job(spark, folder):
    """5-minute OHLCV bars per ticker."""
    return B.resample_bars(_bars(spark, folder), "5 minutes")


def session_bars_job(spark, folder):
    """New York wall time and session date of every bar."""
    return B.session_bars(_bars(spark, folder))


def market_phase_job(spark, folder):
    """regular / extended / closed phase of every bar."""
    return B.market_phase(_bars(spark, folder))


def trading_day_bars_job(spark, folder):
    """Bars on exchange trading days only."""
    return B.trading_day_bars(_bars(spark, folder), _t(spark, folder, "market_holidays"))


def coverage_profile_job(spark, folder):
    """Bars per ticker and session, with a total row."""
    return B.coverage_profile(_bars(spark, folder))


def date_gaps_job(spark, folder):
    """Missing day ranges per ticker within 2024-01-01..2024-12-31."""
    return B.date_gaps(_bars(spark, folder), GAP_START, GAP_END)


def daily_features_job(spark, folder):
    """Per ticker and UTC day features for rule-writing prompts."""
    return B.daily_features(_bars(spark, folder))


def first_sessions_job(spark, folder):
    """Bars of each ticker's first 3 UTC days."""
    return B.first_sessions(_work_bars(spark, folder), 3)


def latest_bars_job(spark, folder):
    """Each ticker's 20 latest bars."""
    return B.latest_bars(_bars(spark, folder), 20)


def feature_digest_job(spark, folder):
    """JSON digest of each ticker's daily features, cut at 5000 characters."""
    return E.feature_digest(B.daily_features(_bars(spark, folder)), 5000)


def feature_export_job(spark, folder):
    """Scan all tickers over the evaluation window, sample the first 3 days,
    build daily features and one 5000-character digest per ticker."""
    scanned = _scanned(spark, folder)
    daily = B.daily_features(B.first_sessions(scanned, 3))
    dig = E.feature_digest(daily, 5000)
    span = daily.groupBy("ticker").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return span.join(dig, "ticker").select("ticker", "first_date", "last_date", "days", "digest", "truncated")


def feature_quantiles_job(spark, folder):
    """Approximate median and 90th percentile of daily return and range."""
    return B.feature_quantiles(B.daily_features(_bars(spark, folder)))


def export_daily_features_job(spark, folder):
    """Write daily features as CSV (header) and JSON lines below the shared
    folder; return the rows read back from JSON."""
    from barsmith.sources.exports import export_daily_features
    return export_daily_features(spark, B.daily_features(_bars(spark, folder)), scratch(spark, "daily-features"))


# ---------------------------------------------------------- indicators

def _drive(spark, folder, lookback=0):
    return I.driving_frame(_bars(spark, folder), "5 minutes", lookback=lookback)


def sma_close_job(spark, folder):
    """20-bar SMA of 5-minute closes per ticker."""
    return _drive(spark, folder).select("ticker", "ts", "close", "sma")


def ema_close_job(spark, folder):
    """12-span EMA of 5-minute closes per ticker."""
    five = B.resample_bars(_bars(spark, folder))
    return I.ema(five.select("ticker", "ts", "close"), 12).select("ticker", "ts", "close", "ema")


def macd_5m_job(spark, folder):
    """MACD 12/26/9 on 5-minute closes."""
    return _drive(spark, folder).select("ticker", "ts", "close", "macd", "macd_signal", "macd_hist")


def macd_crossovers_job(spark, folder):
    """Bull and bear crossings of MACD over its signal line."""
    return _drive(spark, folder).select("ticker", "ts", "macd", "macd_signal", "bull", "bear")


# Gate parameters of the momentum_gates job (non-zero so both gates act).
GATE_MIN_PCT = 0.0001
GATE_LOOKBACK = 2


def momentum_gates_job(spark, folder):
    """Size gate with min_pct 0.0001 and slope gate over 2 steps."""
    d = _drive(spark, folder, lookback=GATE_LOOKBACK)
    g = I.momentum_gates(d, GATE_MIN_PCT, GATE_LOOKBACK)
    return g.select("ticker", "ts", "macd_diff", "size_gate", "slope_gate")


def session_vwap_job(spark, folder):
    """Expanding session VWAP capped at 390 bars."""
    return I.session_vwap(_bars(spark, folder), 390).select("ticker", "ts", "vwap")


def session_vwap_full_job(spark, folder):
    """Session VWAP defined only from the min(390, rows)-th bar."""
    return I.session_vwap(_bars(spark, folder), 390, "full").select("ticker", "ts", "vwap")


def session_return_job(spark, folder):
    """Return of each close against the session's first open."""
    return I.session_return(_bars(spark, folder)).select("ticker", "ts", "session", "session_open", "ret")


def rolling_volatility_job(spark, folder):
    """30-bar rolling std of 1-minute returns (min 5), across sessions."""
    return I.rolling_volatility(_bars(spark, folder)).select("ticker", "ts", "ret1", "intraday_vol")


def indicator_frames_job(spark, folder):
    """Both frames of one evaluation, stacked: ``frame`` is '1m' or '5m'."""
    cfg = BT.EvalConfig()
    fine, drive = BT.frames(_staged_bars(spark, folder), cfg)
    f = fine.select(F.lit("1m").alias("frame"), "ticker", "ts", "open", "high", "low", "close", "volume",
                    "vwap", "session_open", "ret", "ret1", "intraday_vol")
    d = drive.select(F.lit("5m").alias("frame"), "ticker", "ts", "open", "high", "low", "close", "volume",
                     "sma", "macd", "macd_signal", "macd_hist", "bull", "bear", "fine_ts", "price")
    return f.unionByName(d, allowMissingColumns=True)


def macd_cross_prices_job(spark, folder):
    """Bull crosses of the 5-minute MACD with the as-of 1-minute price."""
    return _drive(spark, folder).where("bull").select("ticker", "ts", "macd", "macd_signal", "price")


def entry(spark, folder):
    """The flagship query: bullish MACD crosses and their prices."""
    return macd_cross_prices_job(spark, folder)


def asof_price_job(spark, folder):
    """Latest 1-minute bar at or before each 5-minute label."""
    return _drive(spark, folder).select("ticker", "ts", "fine_ts", "price")


def align_timeframes_job(spark, folder):
    """5-minute MACD and SMA carried onto every 1-minute bar."""
    b = _staged_bars(spark, folder)
    d = I.driving_frame(b)
    return J.align_timeframes(b.select("ticker", "ts", "close"), d).select(
        "ticker", "ts", "close", "macd", "macd_signal", "macd_hist", "sma")


def triple_barrier_exits_job(spark, folder):
    """TP 1% / SL 0.5% / 60-minute exits of every priced bull cross."""
    b = _staged_bars(spark, folder)
    e = I.driving_frame(b).where("bull AND price IS NOT NULL").select(
        "ticker", F.col("ts").alias("entry_ts"), F.col("price").alias("entry_price"))
    return J.triple_barrier(e, b, 0.01, 0.005, 60)


def rule_features_job(spark, folder):
    """The eleven rule inputs per 5-minute bar."""
    b = _staged_bars(spark, folder)
    fine, drive = BT.frames(b, BT.EvalConfig())
    return BT.rule_features(drive, fine)


# --------------------------------------------------------------- rules

def load_rule_sets_job(spark, folder):
    """Entry conditions of each document's first '5m' rule."""
    return S.load_rule_sets(_t(spark, folder, "rule_docs"), "5m")


def rejected_rule_docs_job(spark, folder):
    """Rule documents that cannot be read."""
    return S.rejected_rule_docs(_t(spark, folder, "rule_docs"))


def validate_rule_conditions_job(spark, folder):
    """Grammar status of every loaded condition."""
    return S.validate_rule_conditions(S.load_rule_sets(_t(spark, folder, "rule_docs"), "5m"))


def chosen_document(spark, folder):
    """(doc_id, accepted conditions) of the evaluated document: the latest
    one with an accepted condition (None when there is none)."""
    checked = validate_rule_conditions_job(spark, folder)
    usable = checked.where(F.col("status") == "ok").select("doc_id").distinct()
    row = (_t(spark, folder, "rule_docs").join(usable, "doc_id", "left_semi")
           .agg(F.max(F.struct("created_at", "doc_id")).alias("last")).select("last.doc_id").first())
    if row[0] is None:
        return None, []
    return row[0], S.document_conditions(checked, row[0])


def screen_rules_job(spark, folder):
    """Bars on which every accepted condition of the chosen document holds."""
    _, conds = chosen_document(spark, folder)
    b = _staged_bars(spark, folder)
    fine, drive = BT.frames(b, BT.EvalConfig())
    return S.screen_rules(BT.rule_features(drive, fine), conds)


def _config(spark, folder, **kw) -> BT.EvalConfig:
    _, conds = chosen_document(spark, folder)
    return BT.EvalConfig(conditions=tuple(conds), **kw)


def _annotations(spark, folder):
    return E.parse_annotations(_t(spark, folder, "model_replies"))


def _entries(spark, folder, cfg=None):
    cfg = cfg or _config(spark, folder)
    b = _staged_bars(spark, folder)
    fine, drive = BT.frames(b, cfg, stage=bool(cfg.conditions))
    return materialize(BT.entry_signals(BT.entry_candidates(drive, fine, _annotations(spark, folder), cfg)),
                       "entries")


def entry_signals_job(spark, folder):
    """Bull crosses passing loose gates, the chosen document's screen and the
    annotation gate."""
    return _entries(spark, folder).select("ticker", "ts", "price")


def throttle_signals_job(spark, folder):
    """Entry signals after a 5-minute greedy cooldown."""
    return S.throttle_signals(_entries(spark, folder).select("ticker", "ts", "price"), 5)


def size_signals_job(spark, folder):
    """Entry quantities from ticker sizes, default 1 and annotation risk."""
    e = _entries(spark, folder)
    return S.size_signals(e, _t(spark, folder, "ticker_sizes"), 1).select("ticker", "ts", "price", "qty")


def cap_to_budget_job(spark, folder):
    """Sized entries capped to a 2000 budget with default fees."""
    e = _entries(spark, folder)
    s = S.size_signals(e, _t(spark, folder, "ticker_sizes"), 1)
    return S.cap_to_budget(s, 2000.0).select("ticker", "ts", "qty", "capped_qty", "accepted")


def gate_by_annotation_job(spark, folder):
    """Annotation gate at every bull cross."""
    sig = macd_cross_prices_job(spark, folder).select("ticker", "ts")
    g = S.gate_by_annotation(sig, _annotations(spark, folder))
    return g.select("ticker", "ts", "sentiment", "do_not_trade", "passed")


def confirmed_signals_job(spark, folder):
    """Live BUY/SELL decisions at every regular-hours minute."""
    return LV.confirmed_signals(_bars(spark, folder))


def signal_exits_job(spark, folder):
    """Bear-cross exits of the throttled entries (1 share each)."""
    b = _staged_bars(spark, folder)
    cfg = _config(spark, folder)
    fine, drive = BT.frames(b, cfg, stage=True)
    e = materialize(BT.entry_signals(BT.entry_candidates(drive, fine, _annotations(spark, folder), cfg)), "entries")
    t = S.throttle_signals(e.select("ticker", "ts", "price"), 5)
    return L.signal_exits(t, drive)


def signal_funnel_job(spark, folder):
    """Per-ticker cross, filter and skip counters of the evaluation."""
    return BT.signal_funnel(_staged_bars(spark, folder), _t(spark, folder, "ticker_sizes"),
                            _annotations(spark, folder), _config(spark, folder))


def trade_ledger_job(spark, folder):
    """The evaluation's trades with the representative settings."""
    return BT.time_ordered(BT.trade_ledger(_staged_bars(spark, folder), _t(spark, folder, "ticker_sizes"),
                                           _annotations(spark, folder), _config(spark, folder)))


def backtest_run_job(spark, folder):
    """Whole evaluation over all bars: per-ticker P&L and a total row."""
    cfg = _config(spark, folder)
    led = BT.trade_ledger(_staged_bars(spark, folder), _t(spark, folder, "ticker_sizes"), _annotations(spark, folder), cfg)
    return BT.ticker_pnl(led, cfg)


def walk_forward_folds_job(spark, folder):
    """Sessions in 2-session test folds with 1 embargo session."""
    return L.walk_forward_folds(_bars(spark, folder), 2, 1)


def walk_forward_backtest_job(spark, folder):
    """P&L per fold (2 test sessions, 1 embargo) and ticker."""
    return BT.walk_forward(_staged_bars(spark, folder), 2, 1, _t(spark, folder, "ticker_sizes"),
                           _annotations(spark, folder), _config(spark, folder))


# Settings compared by the sweep job.
SWEEP_GRID = [
    {"tp": 0.01, "sl": 0.005, "horizon": 60, "cooldown": 5},
    {"tp": 0.005, "sl": 0.005, "horizon": 30, "cooldown": 5},
    {"tp": 0.02, "sl": 0.01, "horizon": 120, "cooldown": 15},
    {"tp": 0.0, "sl": 0.0, "horizon": 0, "cooldown": 5},
    {"tp": 0.01, "sl": 0.005, "horizon": 60, "cooldown": 5, "loose": False, "lookback": 2},
]


def parameter_sweep_job(spark, folder):
    """Total P&L of five barrier / cooldown / gate settings."""
    return BT.parameter_sweep(_staged_bars(spark, folder), SWEEP_GRID, _t(spark, folder, "ticker_sizes"),
                              _annotations(spark, folder), _config(spark, folder))


def rank_rule_documents_job(spark, folder):
    """What every stored rule document would have earned over all bars."""
    return R.rank_rule_documents(_staged_bars(spark, folder), _t(spark, folder, "rule_docs"),
                                 validate_rule_conditions_job(spark, folder), _t(spark, folder, "ticker_sizes"),
                                 _annotations(spark, folder))


def portfolio_drawdown_job(spark, folder):
    """Equity of the evaluated strategy after each session, and its fall from the peak."""
    bars = _staged_bars(spark, folder)
    led = BT.trade_ledger(bars, _t(spark, folder, "ticker_sizes"), _annotations(spark, folder), _config(spark, folder))
    return L.portfolio_drawdown(materialize(led, "ledger"), bars)


def compare_annotators_job(spark, folder):
    """Mean gain of the crosses that each annotation model passes and blocks."""
    replies = _t(spark, folder, "model_replies")
    return R.compare_annotators(triple_barrier_exits_job(spark, folder), replies, E.parse_annotations(replies, ("model", "body")))


def trigger_proximity_job(spark, folder):
    """Debug-chart data of the evaluation window: distances to triggers,
    equity and trade markers per 1-minute bar."""
    from barsmith.plans.debug import trigger_proximity
    return trigger_proximity(_staged_bars(spark, folder), _t(spark, folder, "ticker_sizes"), _annotations(spark, folder),
                             _config(spark, folder), SCAN_START, SCAN_END)


# ------------------------------------------------------------ accounts

def _fills(spark, folder):
    return SO.order_fills(_t(spark, folder, "order_history"))


def order_fills_job(spark, folder):
    """Distinct filled order records as fills."""
    return _fills(spark, folder)


def trade_costs_job(spark, folder):
    """Fees (0.005/share, 1 bp) and cash flow per fill."""
    return L.trade_costs(_fills(spark, folder)).select("seq", "account_id", "ticker", "side", "fee", "cash_flow")


def pnl_summary_job(spark, folder):
    """Ending cash from 2000, net P&L and counts per account."""
    return L.pnl_summary(L.trade_costs(_fills(spark, folder)), 2000.0)


def close_open_positions_job(spark, folder):
    """FLAT close of every remaining long at the ticker's last close."""
    return L.close_open_positions(_fills(spark, folder), _bars(spark, folder))


def equity_curve_job(spark, folder):
    """Gross equity of the account with the most fills, per traded ticker and bar."""
    f = _fills(spark, folder)
    top = f.groupBy("account_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.max_by("account_id", F.struct("n", F.col("account_id")))).first()[0]
    one = f.where(F.col("account_id") == F.lit(top))
    return L.equity_curve(_bars(spark, folder), one, 2000.0).select("ticker", "ts", "position", "cash", "equity")


def positions_job(spark, folder):
    """Holdings with moving average cost per account and ticker."""
    return L.positions(_fills(spark, folder))


def account_valuation_job(spark, folder):
    """Cash plus holdings at the latest close per account."""
    return L.account_valuation(L.positions(_fills(spark, folder)), _t(spark, folder, "cash_snapshots"),
                               _bars(spark, folder))


def realized_gains_job(spark, folder):
    """Gain of every sale against the moving average cost of its shares."""
    return L.realized_gains(_fills(spark, folder))


def audit_fills_job(spark, folder):
    """Running cash and holdings with overdraft and oversell flags."""
    return L.audit_fills(_fills(spark, folder), 2000.0)


def measure_slippage_job(spark, folder):
    """Cost of each ticker's fills against the last 1-minute close before them."""
    return L.slippage(_fills(spark, folder), _bars(spark, folder))


def order_outcomes_job(spark, folder):
    """Filled / failed / unresolved per order within 20 seconds."""
    return L.order_outcomes(_t(spark, folder, "order_history"), _t(spark, folder, "order_status_log"), 20)


def normalize_positions_job(spark, folder):
    """Broker position snapshots with plain tickers and one price."""
    return L.normalize_positions(_t(spark, folder, "position_snapshots"))


def position_reconciliation_job(spark, folder):
    """Derived holdings against each account's latest broker snapshot."""
    return L.position_reconciliation(L.positions(_fills(spark, folder)), _t(spark, folder, "position_snapshots"))


def reconcile_cash_job(spark, folder):
    """Cash changes between broker snapshots, and what fills leave unexplained."""
    return L.reconcile_cash(_t(spark, folder, "cash_snapshots"), order_fills_job(spark, folder))


def daily_order_activity_job(spark, folder):
    """Orders per account and day by outcome and side."""
    return L.daily_order_activity(_t(spark, folder, "order_history"))


def order_intents_job(spark, folder):
    """Orders that each account would place on the live signals of the
    tickers it trades."""
    return LV.order_intents(LV.confirmed_signals(_bars(spark, folder)), _t(spark, folder, "cash_snapshots"),
                            _t(spark, folder, "position_snapshots"), _t(spark, folder, "trading_lists"))


# ---------------------------------------------------------- annotation

def parse_annotations_job(spark, folder):
    """Typed annotations of every cached reply."""
    return _annotations(spark, folder)


def cache_key_audit_job(spark, folder):
    """Cache keys that do not match their request or hold several replies."""
    return E.cache_key_audit(_t(spark, folder, "model_replies"))


def indicator_digest_job(spark, folder):
    """Recent indicator context and prompt per ticker."""
    b = _staged_bars(spark, folder)
    fine, drive = BT.frames(b, BT.EvalConfig())
    return E.indicator_digest(drive, fine)


ANNOTATION_MODEL = "annotator-mini"
RULE_MODEL = "rulewriter-small"


def annotate_tickers(spark, folder, store, call):
    """Annotation of each ticker's recent indicators by the model ``call``,
    through the reply table in ``store``."""
    requests = indicator_digest_job(spark, folder).select(F.lit(ANNOTATION_MODEL).alias("model"), "prompt", "ticker")
    found = E.annotate_stored(materialize(requests, "requests"), store, call)
    return requests.join(found, ["model", "prompt"]).select("ticker", "model", "key", "source", "sentiment", "risk_scale",
                                                            "do_not_trade", "note")


def annotate_sessions(spark, folder, store, call):
    """Annotation of each ticker after each session by the model ``call``,
    through the reply table in ``store``."""
    fine, drive = BT.frames(_staged_bars(spark, folder), BT.EvalConfig())
    requests = materialize(E.session_digest(drive, fine).withColumn("model", F.lit(ANNOTATION_MODEL)), "requests")
    found = E.annotate_stored(requests, store, call)
    return requests.join(found, ["model", "prompt"]).select(
        "ticker", "session", "requested_at", "last_close", "sma", "vwap", "source", "sentiment", "risk_scale", "do_not_trade")


def write_rules(spark, folder, store, call):
    """Rule documents that the model ``call`` writes for each ticker's
    sampled features, kept in ``store``."""
    export = materialize(feature_export_job(spark, folder), "digests")
    return write_rule_documents(export, RULE_MODEL, store, call)


def filter_logs_job(spark, folder):
    """INFO, ERROR and CRITICAL log lines split into time, level, message."""
    return SL.filter_logs(_t(spark, folder, "bot_log"), ["INFO", "ERROR", "CRITICAL"])


def log_incidents_job(spark, folder):
    """Errors of the bot logs with the traceback lines that follow them."""
    return SL.log_incidents(_t(spark, folder, "bot_log"))


def pause_state_job(spark, folder):
    """Pause switch in force at every bar."""
    return J.pause_state(_bars(spark, folder), _t(spark, folder, "pause_flags"))
