"""Comparing what many strategies would have earned, in one evaluation.

Indicators, prices, sizes and exits of an entry do not depend on the rule
document that lets it through.  They are computed once for every possible entry,
with the list of conditions that hold there; documents only choose among them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.rules import condition_sql
from barsmith.operators.joins import asof_join, triple_barrier
from barsmith.operators.ledger import close_open_positions, trade_costs
from barsmith.operators.series import previous
from barsmith.operators.signals import cap_to_budget, size_signals, throttle_signals
from barsmith.plans.backtest import EvalConfig, entry_candidates, entry_signals, frames, rule_features
from barsmith.session import materialize


def _possible_entries(bars: DataFrame, conditions: list[str], sizes: DataFrame | None, annotations: DataFrame | None,
                      cfg: EvalConfig) -> DataFrame:
    """Sized entries of a strategy without conditions, with their exit and the numbers of the conditions that hold."""
    fine, drive = frames(bars, cfg, stage=True)
    entries = entry_signals(entry_candidates(drive, fine, annotations, cfg))
    entries = cap_to_budget(size_signals(entries, sizes, cfg.default_qty, "risk_scale", cfg.qty_override),
                            cfg.starting_cash, cfg.per_share, cfg.bps, cfg.min_qty).where("accepted")
    holding = [F.when(F.expr(condition_sql(c)), F.lit(i)) for i, c in enumerate(conditions)]
    features = rule_features(drive.where("bull"), fine).select(
        "ticker", "ts", F.array_compact(F.array(*holding).cast("array<int>")).alias("holding"))
    entries = materialize(entries.join(features, ["ticker", "ts"])
                          .select("ticker", "ts", "price", F.col("capped_qty").alias("qty"), "holding"), "entries")
    exits = triple_barrier(entries.select("ticker", F.col("ts").alias("entry_ts"), F.col("price").alias("entry_price")),
                           bars, cfg.tp, cfg.sl, cfg.horizon)
    exits = exits.select("ticker", F.col("entry_ts").alias("ts"), "exit_ts", "exit_price")
    return materialize(entries.join(exits, ["ticker", "ts"]), "exits")


def _numbered(rows: DataFrame) -> DataFrame:
    """A row for each number in ``holding``, and one for -1, the condition of the baseline, which always holds."""
    return rows.withColumn("number", F.explode(F.array_append("holding", F.lit(-1))))


def _crowded(entries: DataFrame, minutes: int) -> DataFrame:
    """``(ticker, ts)`` of the entries with another one of their ticker less than ``minutes`` away.

    The cooldown of a strategy can drop only these: it takes some of the
    entries, so the gaps between those it takes are no smaller.
    """
    near = previous(entries.select("ticker", "ts"), ["ticker"], "ts", "before").where(
        F.col("ts") < F.col("before") + F.expr(f"INTERVAL {int(minutes)} MINUTES"))
    both = near.select("ticker", F.explode(F.array("before", "ts")).alias("ts"))
    return materialize(both.distinct(), "crowded")


def _trade_sums(entries: DataFrame, bars: DataFrame, key: str, cfg: EvalConfig) -> DataFrame:
    """Number of entries, fees and cash flow of all trades that follow from the entries of each ``key``."""
    buys = entries.select(key, "ticker", F.lit("BUY").alias("side"), "price", "qty")
    sells = entries.where("exit_ts IS NOT NULL").select(key, "ticker", F.lit("SELL").alias("side"),
                                                        F.col("exit_price").alias("price"), "qty")
    trades = buys.union(sells)
    trades = trades.union(close_open_positions(trades, bars, (key,)).select(*trades.columns))
    return trade_costs(trades, cfg.per_share, cfg.bps).groupBy(key).agg(
        F.count_if(F.col("side") == "BUY").alias("entries"), F.sum("fee").alias("fees"), F.sum("cash_flow").alias("net_pnl"))


def rank_rule_documents(bars: DataFrame, docs: DataFrame, checked: DataFrame, sizes: DataFrame | None = None,
                        annotations: DataFrame | None = None, cfg: EvalConfig = EvalConfig()) -> DataFrame:
    """What each rule document would have earned, best first, with a baseline that has no conditions.

    ``checked`` holds the documents' conditions with their status; a document
    takes part if one of them is accepted.  Returns ``doc_id`` (NULL for the
    baseline), ``conditions`` (accepted ones, repeats included), ``entries``,
    ``fees`` and ``net_pnl``: the sums of the document's own trade ledger.

    Every distinct condition is tested once for each possible entry.  Documents
    with the same conditions are evaluated as one.  Entries meet a document by one
    of its conditions, the one that holds least often, so most never meet.
    Entries that no cooldown can drop are summed up first by the conditions that
    hold there, and documents meet these sums; only the others meet them singly.
    ``cfg`` needs a barrier, as exits at crosses depend on earlier entries.
    """
    if not cfg.barriers:
        raise ValueError("ranking needs a take-profit, a stop-loss or a horizon")
    accepted = checked.where("status = 'ok'").select("doc_id", "condition")
    conditions = sorted(r.condition for r in accepted.select("condition").distinct().collect())
    numbers = bars.sparkSession.createDataFrame(list(enumerate(conditions)), "number int, condition string")
    own = accepted.join(numbers, "condition").groupBy("doc_id").agg(
        F.count("*").alias("conditions"), F.array_sort(F.collect_set("number")).alias("needed"))
    baseline = bars.sparkSession.range(1).select(F.lit(None).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("conditions"),
                                                 F.array().cast("array<int>").alias("needed"))
    candidates = materialize(docs.select("doc_id").distinct().join(own, "doc_id").union(baseline), "candidates")

    entries = _possible_entries(bars, conditions, sizes, annotations, replace(cfg, conditions=()))
    sets = candidates.select("needed").distinct().withColumn("set", F.array_join("needed", ","))
    frequency = _numbered(entries).groupBy("number").agg(F.count("*").alias("n"))
    keys = materialize(
        sets.withColumn("number", F.explode(F.when(F.size("needed") == 0, F.array(F.lit(-1))).otherwise(F.col("needed"))))
        .join(frequency, "number", "left").groupBy("set", "needed")
        .agg(F.min_by("number", F.struct(F.coalesce("n", F.lit(0)), "number")).alias("number")), "keys")

    def chosen(rows):
        """Each row with every set whose conditions all hold there."""
        return _numbered(rows).join(keys, "number").where(F.size(F.array_except("needed", "holding")) == 0)

    crowded = _crowded(entries, cfg.cooldown)
    apart = entries.join(crowded, ["ticker", "ts"], "left_anti")
    sums = chosen(materialize(_trade_sums(apart, bars, "holding", cfg), "sums")).select("set", "entries", "fees", "net_pnl")
    rivals = materialize(chosen(entries.join(crowded, ["ticker", "ts"], "left_semi"))
                         .select("set", "ticker", "ts", "price", "qty", "exit_ts", "exit_price"), "rivals")
    kept = materialize(throttle_signals(rivals, cfg.cooldown, ("set", "ticker")), "kept")
    sums = sums.union(_trade_sums(kept, bars, "set", cfg)).groupBy("set").agg(
        *[F.sum(c).alias(c) for c in ("entries", "fees", "net_pnl")])
    return (candidates.withColumn("set", F.array_join("needed", ",")).join(sums, "set", "left")
            .fillna(0, ["entries", "fees", "net_pnl"])
            .select("doc_id", "conditions", "entries", "fees", "net_pnl").orderBy(F.desc("net_pnl")))


def compare_annotators(exits: DataFrame, replies: DataFrame, annotations: DataFrame, block_below: float = -0.25) -> DataFrame:
    """Mean gain of the entries that each annotation model lets pass, and of those it blocks.

    ``exits`` are labelled entries (:func:`triple_barrier`); ``annotations`` are
    the parsed ``replies`` with their ``model`` and ``body``.  An entry counts for a
    model if that model had annotated its ticker by then.  One row for each model,
    with NULL for the mean of no entries.
    """
    gains = exits.where("exit_ts IS NOT NULL AND entry_price > 0").select(
        "ticker", F.col("entry_ts").alias("ts"), (F.col("exit_price") / F.col("entry_price") - 1).alias("gain"))
    readable = annotations.where("error IS NULL").select(
        "model", F.upper("ticker").alias("ticker"), "requested_at", "reply_key", "body",
        (F.coalesce("do_not_trade", F.lit(False)) | F.coalesce(F.col("sentiment") < block_below, F.lit(False))).alias("blocked"))
    asked = gains.join(readable.select("model", "ticker").distinct(), "ticker")
    judged = asof_join(asked, readable, ["model", "ticker"], ["blocked"], "ts", "requested_at", ["reply_key", "body"])
    found = judged.where("blocked IS NOT NULL").groupBy("model").agg(
        F.count_if(~F.col("blocked")).alias("passed"), F.count_if("blocked").alias("blocked"),
        F.avg(F.when(~F.col("blocked"), F.col("gain"))).alias("passed_gain"),
        F.avg(F.when(F.col("blocked"), F.col("gain"))).alias("blocked_gain"))
    return (replies.select("model").distinct().join(found, "model", "left").fillna(0, ["passed", "blocked"])
            .select("model", "passed", "blocked", "passed_gain", "blocked_gain"))
