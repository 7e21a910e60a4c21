"""Data behind the evaluation's debug chart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.joins import align_timeframes
from barsmith.operators.ledger import equity_curve
from barsmith.plans.backtest import EvalConfig, frames, trade_ledger
from barsmith.session import materialize


def trigger_proximity(bars: DataFrame, sizes=None, annotations=None, cfg: EvalConfig = EvalConfig(), start=None,
                      end=None) -> DataFrame:
    """Per 1-minute bar: distance of MACD to its signal, of close to VWAP and
    to SMA, the evaluation's gross equity per ticker, and the trade sides
    executed at that minute.

    Only bars with ``start <= ts < end`` (UTC; None leaves a side open) are
    returned; indicators and positions take all earlier bars into account."""
    fine, drive = frames(bars, cfg, stage=True)
    a = align_timeframes(fine.select("ticker", "ts", "close", "vwap"), drive)
    led = materialize(trade_ledger(bars, sizes, annotations, cfg, prepared=(fine, drive)), "ledger")
    fills = led.select(F.lit(0).alias("_acct"), "ticker", "ts", "side", "qty", "price",
                       F.xxhash64("ticker", "ts", "side", "qty", "price").alias("seq"))
    eq = equity_curve(bars, fills, cfg.starting_cash, keys=("_acct",)).drop("_acct")
    marks = led.groupBy("ticker", "ts").agg(F.concat_ws(",", F.sort_array(F.collect_list("side"))).alias("trades"))
    j = a.join(eq, ["ticker", "ts"], "left").join(marks, ["ticker", "ts"], "left")
    if start is not None:
        j = j.where(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        j = j.where(F.col("ts") < F.lit(end).cast("timestamp"))
    return j.select("ticker", "ts", "close", (F.col("macd") - F.col("macd_signal")).alias("macd_gap"),
                    (F.col("close") - F.col("vwap")).alias("vwap_gap"), (F.col("close") - F.col("sma")).alias("sma_gap"),
                    F.coalesce("position", F.lit(0)).alias("position"),
                    F.coalesce("equity", F.lit(cfg.starting_cash)).alias("equity"), "trades")
