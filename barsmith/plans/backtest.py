"""The historical evaluation as one lazy plan.

bars -> fine (1m) and driving (5m) frames -> rule features -> crosses, gates,
rule screen, annotation gate -> sizing -> budget cap -> cooldown -> exits
(triple barrier, or bear-cross exits) -> FLAT close-out -> costs -> P&L.

Differences from a bar-by-bar simulator, by design: there is no cash
feedback between tickers (each entry is capped against a fixed budget), so
results match a sequential run whenever cash never binds; ``audit_fills``
shows where it would.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.indicators import driving_frame, fine_frame, momentum_gates
from barsmith.operators.joins import triple_barrier
from barsmith.operators.ledger import (STARTING_CASH, close_open_positions,
                                       signal_exits, trade_costs, walk_forward_folds)
from barsmith.session import materialize
from barsmith.operators.signals import (cap_to_budget, conditions_column, gate_by_annotation,
                                        size_signals, throttle_signals)


@dataclass(frozen=True)
class EvalConfig:
    """Settings of one evaluation (the defaults are the representative ones:
    MACD 12/26/9, loose gates, 0.005 per share, 1 bp, 5-minute cooldown,
    1% take-profit, 0.5% stop-loss, 60-minute horizon)."""
    interval: str | None = "5 minutes"
    fast: int = 12
    slow: int = 26
    signal: int = 9
    sma_n: int = 20
    vwap_n: int = 390
    vwap_warmup: str = "expanding"
    min_pct: float = 0.0
    lookback: int = 0
    loose: bool = True
    per_share: float = 0.005
    bps: float = 1.0
    min_qty: int = 1
    default_qty: int = 1
    qty_override: int | None = None
    cooldown: int = 5
    tp: float = 0.01
    sl: float = 0.005
    horizon: int = 60
    starting_cash: float = STARTING_CASH
    conditions: tuple = field(default_factory=tuple)
    block_below: float = -0.25
    price_at: str = "label"

    @property
    def barriers(self) -> bool:
        return self.tp > 0 or self.sl > 0 or self.horizon > 0


def frames(bars: DataFrame, cfg: EvalConfig, keys=("ticker",), stage: bool = False):
    """(fine, drive): the 1-minute frame and the driving frame.

    With ``stage`` the driving frame is written once to the shared folder,
    for plans that read it more than once."""
    fine = fine_frame(bars, cfg.vwap_n, cfg.vwap_warmup, keys=keys)
    drive = driving_frame(bars, cfg.interval, keys, cfg.fast, cfg.slow, cfg.signal, cfg.sma_n, cfg.lookback,
                          cfg.price_at)
    if stage:
        drive = materialize(drive, "drive")
    return fine, drive


def rule_features(drive: DataFrame, fine: DataFrame, keys=("ticker",)) -> DataFrame:
    """The eleven rule inputs per driving bar; 1-minute columns come from the
    as-of bar (``fine_ts``) and are NULL without one."""
    keys = list(keys)
    f = fine.select(*keys, F.col("ts").alias("fine_ts"), F.col("close").alias("_fc"),
                    "vwap", "intraday_vol", "ret")
    j = drive.join(f, [*keys, "fine_ts"], "left")
    close = F.col("_fc")
    hl = F.when(close == 0, F.lit(0.0)).otherwise(F.try_divide(F.col("high") - F.col("low"), close))
    return j.select(*keys, "ts", close.alias("close"), "vwap", "sma", "macd", "macd_signal", "macd_diff",
                    "high", "low", hl.alias("hl_range"), "intraday_vol", "ret")


def entry_candidates(drive: DataFrame, fine: DataFrame, annotations: DataFrame | None,
                     cfg: EvalConfig, keys=("ticker",)) -> DataFrame:
    """Every bull cross with its gate, screen and annotation outcomes (the
    rows behind both the entries and the funnel counters)."""
    keys = list(keys)
    g = momentum_gates(drive, cfg.min_pct, cfg.lookback, cfg.loose)
    bulls = g.where(F.col("bull"))
    if cfg.conditions:
        feats = rule_features(bulls, fine, keys)
        passing = feats.where(conditions_column(list(cfg.conditions))).select(*keys, "ts")
        bulls = bulls.join(passing.withColumn("_rule", F.lit(True)), [*keys, "ts"], "left")
        bulls = bulls.withColumn("_rule", F.coalesce("_rule", F.lit(False)))
    else:
        bulls = bulls.withColumn("_rule", F.lit(True))
    c = bulls.select(*keys, "ts", "price", "size_gate", "slope_gate", "_rule")
    if annotations is not None:
        c = gate_by_annotation(c, annotations, cfg.block_below)
    else:
        c = (c.withColumn("sentiment", F.lit(None).cast("double"))
             .withColumn("do_not_trade", F.lit(None).cast("boolean"))
             .withColumn("risk_scale", F.lit(None).cast("int")).withColumn("passed", F.lit(True)))
    return c


def entry_signals(cands: DataFrame) -> DataFrame:
    """Bull crosses passing both gates, the rule screen and the annotation gate, with a price."""
    return cands.where(F.col("size_gate") & F.col("slope_gate") & F.col("_rule") & F.col("passed")
                       & F.col("price").isNotNull())


def sized_entries(entries: DataFrame, sizes: DataFrame | None, cfg: EvalConfig, keys=("ticker",)) -> DataFrame:
    """Sized, budget-capped and throttled entries (cap before cooldown: only
    accepted entries start a cooldown)."""
    s = size_signals(entries, sizes, cfg.default_qty, "risk_scale", cfg.qty_override)
    c = cap_to_budget(s, cfg.starting_cash, cfg.per_share, cfg.bps, cfg.min_qty)
    # The cooldown scan reads its input several times: stage the (small)
    # accepted entries so the upstream plan runs once.
    acc = materialize(c.where(F.col("accepted")).withColumn("qty", F.col("capped_qty")), "accepted")
    return throttle_signals(acc, cfg.cooldown, keys)


def trade_ledger(bars: DataFrame, sizes: DataFrame | None = None, annotations: DataFrame | None = None,
                 cfg: EvalConfig = EvalConfig(), keys=("ticker",), prepared=None) -> DataFrame:
    """All trades of one evaluation: BUY entries, SELL exits (barrier exits
    when any barrier is set, else bear-cross exits) and FLAT close-outs,
    with fees and cash flow, in no order (see :func:`time_ordered`).

    ``prepared`` may pass in ``(fine, drive)`` frames built earlier with the
    same indicator settings (a parameter sweep shares them)."""
    keys = list(keys)
    if prepared is not None:
        fine, drive = prepared
    else:
        fine, drive = frames(bars, cfg, keys, stage=bool(cfg.conditions) or not cfg.barriers)
    cands = materialize(entry_candidates(drive, fine, annotations, cfg, keys), "candidates")
    entries = materialize(sized_entries(entry_signals(cands), sizes, cfg, keys), "entries")
    buys = entries.select(*keys, "ts", F.lit("BUY").alias("side"), "price", F.col("qty").cast("long"))
    if cfg.barriers:
        ex = triple_barrier(entries.select(*keys, F.col("ts").alias("entry_ts"), F.col("price").alias("entry_price")),
                            bars, cfg.tp, cfg.sl, cfg.horizon, keys)
        q = entries.select(*keys, F.col("ts").alias("entry_ts"), "qty")
        sells = (ex.where(F.col("exit_ts").isNotNull()).join(q, [*keys, "entry_ts"])
                 .select(*keys, F.col("exit_ts").alias("ts"), F.lit("SELL").alias("side"),
                         F.col("exit_price").alias("price"), F.col("qty").cast("long")))
    else:
        sells = signal_exits(entries, drive, keys).select(*keys, "ts", F.lit("SELL").alias("side"), "price", "qty")
    trades = buys.unionByName(sells)
    extra = [k for k in keys if k != "ticker"]
    flats = close_open_positions(trades, bars, extra, extra)
    ledger = trades.unionByName(flats.select(*keys, "ts", "side", "price", "qty"))
    return trade_costs(ledger, cfg.per_share, cfg.bps).select(
        *keys, "ts", "side", "price", "qty", "fee", "cash_flow")


def time_ordered(ledger: DataFrame) -> DataFrame:
    """Trades by time and ticker; at equal times entries, then exits, then close-outs."""
    kind = F.when(F.col("side") == "BUY", 0).when(F.col("side") == "SELL", 1).otherwise(2)
    return ledger.orderBy("ts", "ticker", kind)


def ticker_pnl(ledger: DataFrame, cfg: EvalConfig, keys=("ticker",)) -> DataFrame:
    """Per key: ending cash, net P&L and counts (starting cash each), plus a
    total row when keyed by ticker alone."""
    keys = list(keys)
    side = F.col("side")
    g = ledger.rollup(*keys).agg(
        F.sum("cash_flow").alias("_cf"), F.count(F.lit(1)).alias("trades"),
        F.count_if(side == "BUY").alias("buys"), F.count_if(side == "SELL").alias("sells"),
        F.count_if(side == "FLAT").alias("flats"), F.sum("fee").alias("fees"))
    if len(keys) > 1:
        g = g.where(F.col(keys[-1]).isNotNull())
    end = F.lit(cfg.starting_cash) + F.col("_cf")
    return g.select(*keys, end.alias("ending_cash"), (end - F.lit(cfg.starting_cash)).alias("net_pnl"),
                    F.col("trades").cast("long"), F.col("buys").cast("long"), F.col("sells").cast("long"),
                    F.col("flats").cast("long"), F.round("fees", 6).alias("fees"))


def signal_funnel(bars: DataFrame, sizes: DataFrame | None, annotations: DataFrame | None,
                  cfg: EvalConfig = EvalConfig()) -> DataFrame:
    """Per-ticker counters explaining how crosses became trades:
    bull_cross, bear_cross, filter_pass (passed gates, screen and sentiment,
    before cooldown and sizing), llm_skip (blocked by the annotation),
    qty_skip (dropped by size or budget), cooldown_skip."""
    fine, drive = frames(bars, cfg, stage=True)
    crosses = drive.groupBy("ticker").agg(F.count_if("bull").alias("bull_cross"),
                                          F.count_if("bear").alias("bear_cross"))
    cands = materialize(entry_candidates(drive, fine, annotations, cfg), "candidates")
    gated = cands.where(F.col("size_gate") & F.col("slope_gate") & F.col("_rule"))
    c1 = gated.groupBy("ticker").agg(F.count_if("passed").alias("filter_pass"),
                                     F.count_if(~F.col("passed")).alias("llm_skip"))
    ent = entry_signals(cands)
    s = size_signals(ent, sizes, cfg.default_qty, "risk_scale", cfg.qty_override)
    capped = cap_to_budget(s, cfg.starting_cash, cfg.per_share, cfg.bps, cfg.min_qty)
    acc = materialize(capped.where(F.col("accepted")), "accepted")
    kept = throttle_signals(acc.withColumn("qty", F.col("capped_qty")), cfg.cooldown)
    n_ent = ent.groupBy("ticker").agg(F.count(F.lit(1)).alias("_ne"))
    n_acc = acc.groupBy("ticker").agg(F.count(F.lit(1)).alias("_na"))
    n_kept = kept.groupBy("ticker").agg(F.count(F.lit(1)).alias("entries"))
    j = (crosses.join(c1, "ticker", "left").join(n_ent, "ticker", "left")
         .join(n_acc, "ticker", "left").join(n_kept, "ticker", "left").fillna(0))
    return j.select("ticker", F.col("bull_cross").cast("long"), F.col("bear_cross").cast("long"),
                    F.col("filter_pass").cast("long"), F.col("llm_skip").cast("long"),
                    (F.col("_ne") - F.col("_na")).cast("long").alias("qty_skip"),
                    (F.col("_na") - F.col("entries")).cast("long").alias("cooldown_skip"),
                    F.col("entries").cast("long"))


def walk_forward(bars: DataFrame, test_days: int, embargo_days: int = 0, sizes=None, annotations=None,
                 cfg: EvalConfig = EvalConfig()) -> DataFrame:
    """P&L per fold and ticker, indicators and cash restarted per fold: the
    fold becomes part of every key, so all folds run in one plan."""
    from barsmith.functions.time import local_date

    folds = walk_forward_folds(bars, test_days, embargo_days).where(F.col("fold").isNotNull())
    b = bars.withColumn("session", local_date("ts")).join(F.broadcast(folds), "session").drop("session")
    led = trade_ledger(b, sizes, annotations, cfg, keys=("fold", "ticker"))
    return ticker_pnl(led, cfg, keys=("fold", "ticker"))


def parameter_sweep(bars: DataFrame, grid: list[dict], sizes=None, annotations=None,
                    cfg: EvalConfig = EvalConfig()) -> DataFrame:
    """Total P&L and counts per setting of a grid of barrier, cooldown and
    gate parameters, each evaluated over all tickers.  Settings that share
    indicator parameters share one staged pair of frames."""
    out = None
    shared = {}
    for i, g in enumerate(grid):
        c = replace(cfg, **g)
        # Frames depend only on the indicator settings: build each variant once.
        fk = (c.interval, c.fast, c.slow, c.signal, c.sma_n, c.vwap_n, c.vwap_warmup, c.lookback,
              c.price_at)
        if fk not in shared:
            shared[fk] = frames(bars, c, stage=True)
        led = trade_ledger(bars, sizes, annotations, c, prepared=shared[fk])
        s = led.agg(F.sum("cash_flow").alias("net_pnl"), F.count(F.lit(1)).alias("trades"),
                    F.count_if(F.col("side") == "BUY").alias("entries"), F.sum("fee").alias("fees"),
                    F.count_distinct("ticker").alias("tickers"))
        s = s.select(F.lit(i).alias("setting"), F.lit(str(sorted(g.items()))).alias("params"),
                     F.round("net_pnl", 6).alias("net_pnl"), F.col("trades").cast("long"),
                     F.col("entries").cast("long"), F.round("fees", 6).alias("fees"),
                     F.col("tickers").cast("long"))
        out = s if out is None else out.unionByName(s)
    return out
