"""Entry and exit signal operators: rule documents, screens, cooldowns, sizing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions.rules import check_condition, condition_sql
from barsmith.operators.joins import asof_join
from barsmith.operators.series import forward_fill, previous

RULES_SCHEMA = T.StructType([
    T.StructField("rules", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("entries", T.ArrayType(T.StringType())),
        T.StructField("exits", T.ArrayType(T.StringType())),
        T.StructField("notes", T.StringType()),
    ]))),
])

_WS = " \t\n\r\u000b\u000c"


def strip_fences(text) -> Column:
    """Trim; if the text starts with a code fence drop its first line, and its
    last line when that starts with a fence; trim again."""
    t = F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(_WS))
    body = F.regexp_replace(t, r"^[^\r\n]*(\r\n|\r|\n|$)", "")
    body = F.regexp_replace(body, r"(^|\r\n|\r|\n)```[^\r\n]*$", "")
    return F.when(t.startswith("```"), F.btrim(body, F.lit(_WS))).otherwise(t)


def parse_rule_docs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the parsed ``rules`` list (NULL when unreadable).

    The parser stops after the first JSON value.  Text that follows it breaks
    at least one of two wrappings, as a list item or as a field, so a document
    counts only if it reads as a single value in both.
    """
    text = strip_fences("text")
    item = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    value = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "value string")["value"]
    parsed = F.from_json(F.when((F.size(item) == 1) & value.isNotNull(), text), RULES_SCHEMA,
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                          "allowNonNumericNumbers": "false"})
    return docs.select("doc_id", parsed["rules"].alias("rules"))


def rejected_rule_docs(docs: DataFrame) -> DataFrame:
    """Documents that fail to parse or lack a rules list."""
    return (parse_rule_docs(docs).where(F.col("rules").isNull())
            .select("doc_id", F.lit("unparsable_or_no_rules").alias("reason")))


def load_rule_sets(docs: DataFrame, timeframe: str = "5m") -> DataFrame:
    """One row per entry condition of each document's first rule for
    ``timeframe`` (exact match), ``return`` renamed to ``ret``."""
    p = parse_rule_docs(docs).where(F.col("rules").isNotNull())
    chosen = F.get(F.filter("rules", lambda r: r["timeframe"] == F.lit(timeframe)), 0)
    p = p.select("doc_id", chosen.alias("r")).where(F.col("r").isNotNull())
    return (p.select("doc_id", F.col("r.name").alias("rule_name"),
                     F.posexplode("r.entries").alias("position", "condition"))
            .select("doc_id", "rule_name", F.col("position").cast("int"),
                    F.replace(F.col("condition"), F.lit("return"), F.lit("ret")).alias("condition")))


@F.pandas_udf(T.StringType())
def _check_udf(conds: pd.Series) -> pd.Series:
    return conds.map(check_condition)


def validate_rule_conditions(rule_sets: DataFrame) -> DataFrame:
    """Status of each condition: 'ok', 'syntax' or 'unknown_name'."""
    return rule_sets.select("doc_id", "position", "condition",
                            _check_udf(F.col("condition")).alias("status"))


def conditions_column(conditions: list[str]) -> Column:
    """AND of the accepted conditions; true when empty."""
    out = F.lit(True)
    for c in conditions:
        out = out & F.expr(condition_sql(c))
    return out


def document_conditions(checked: DataFrame, doc_id) -> list[str]:
    """The accepted conditions of one document, in order (a handful of strings)."""
    rows = (checked.where((F.col("doc_id") == F.lit(doc_id)) & (F.col("status") == "ok"))
            .orderBy("position").select("condition").collect())
    return [r[0] for r in rows]


def screen_rules(features: DataFrame, conditions: list[str]) -> DataFrame:
    """(ticker, ts) of feature rows on which every condition holds."""
    return features.where(conditions_column(conditions)).select("ticker", "ts")


def throttle_signals(signals: DataFrame, minutes: int = 5, keys=("ticker",)) -> DataFrame:
    """Greedy cooldown: keep a signal when at least ``minutes`` passed since the
    last kept one of its key.

    Signals split into runs wherever the gap to the previous signal is at
    least the cooldown; a run's first signal is always kept, so runs are
    independent.  Each run is folded in order with ``aggregate``.
    """
    keys = list(keys)
    s = previous(signals.select(*keys, "ts"), keys, "ts", "_prev")
    gap = F.col("ts") >= F.col("_prev") + F.expr(f"INTERVAL {int(minutes)} MINUTES")
    # Run id: the time of the run's first signal, carried forward.
    s = s.withColumn("_sid", F.when(F.coalesce(gap, F.lit(True)), F.col("ts")))
    s = forward_fill(s, keys, ["_sid"])
    runs = s.groupBy(*keys, "_sid").agg(F.array_sort(F.collect_list("ts")).alias("_ts"))
    fold = F.aggregate(
        "_ts",
        F.struct(F.lit(None).cast("timestamp").alias("last"),
                 F.array().cast("array<timestamp>").alias("kept")),
        lambda acc, x: F.when(acc["last"].isNull() | (x >= acc["last"] + F.expr(f"INTERVAL {int(minutes)} MINUTES")),
                              F.struct(x.alias("last"), F.array_append(acc["kept"], x).alias("kept")))
        .otherwise(acc),
        lambda acc: acc["kept"])
    kept = runs.select(*keys, F.explode(fold).alias("ts"))
    return signals.join(kept, [*keys, "ts"], "left_semi")


def latest_sizes(sizes: DataFrame) -> DataFrame:
    """One quantity per normalized ticker: latest ``updated_at``, then larger qty."""
    t = F.upper(F.trim("ticker"))
    return (sizes.groupBy(t.alias("ticker"))
            .agg(F.max(F.struct("updated_at", "qty")).alias("_m"))
            .select("ticker", F.col("_m.qty").alias("base_qty")))


def size_signals(signals: DataFrame, sizes: DataFrame | None, default_qty: int = 1,
                 risk_col: str | None = "risk_scale", qty_override: int | None = None) -> DataFrame:
    """Quantity per signal: override, else per-ticker size, else default;
    a base ``<= 0`` drops the ticker; then ``max(1, round(base * risk / 3))``
    with risk clamped to 1..5 and defaulting to 3."""
    s = signals
    if qty_override is not None:
        s = s.withColumn("base_qty", F.lit(int(qty_override)).cast("long"))
    elif sizes is not None:
        s = s.join(latest_sizes(sizes), "ticker", "left").withColumn(
            "base_qty", F.coalesce("base_qty", F.lit(int(default_qty)).cast("long")))
    else:
        s = s.withColumn("base_qty", F.lit(int(default_qty)).cast("long"))
    s = s.where(F.col("base_qty") > 0)
    risk = F.lit(3.0) if risk_col is None or risk_col not in s.columns else F.coalesce(F.col(risk_col).cast("double"), F.lit(3.0))
    risk = F.least(F.greatest(risk, F.lit(1.0)), F.lit(5.0))
    qty = F.greatest(F.lit(1), F.round(F.col("base_qty") * risk / 3).cast("long"))
    return s.withColumn("qty", qty.cast("long")).drop("base_qty")


def unit_cost(price, per_share: float, bps: float) -> Column:
    p = F.col(price) if isinstance(price, str) else price
    return p + F.lit(per_share) + p * F.lit(bps) / 10000.0


def cap_to_budget(signals: DataFrame, budget=2000.0, per_share: float = 0.005, bps: float = 1.0,
                  min_qty: int = 1) -> DataFrame:
    """Largest ``q <= qty`` with ``q * unit_cost <= budget`` (``budget`` a number
    or a column); ``accepted`` when it reaches ``min_qty``, else 0."""
    b = F.col(budget) if isinstance(budget, str) else F.lit(float(budget))
    p = F.col("price")

    def cost(q):
        return q * p + q * F.lit(per_share) + q * p * F.lit(bps) / 10000.0

    u = unit_cost("price", per_share, bps)
    guess = F.least(F.col("qty"), F.floor(F.try_divide(b, u)).cast("long"))
    guess = F.greatest(F.coalesce(guess, F.lit(0)), F.lit(0))
    s = signals.withColumn("_g", guess)
    # Recheck the neighbours of the floating-point guess against the cost formula.
    g = F.col("_g")
    q = (F.when((g + 1 <= F.col("qty")) & (cost(g + 1) <= b), g + 1)
         .when((g > 0) & (cost(g) > b), g - 1).otherwise(g))
    s = s.withColumn("_q", q)
    ok = F.col("_q") >= min_qty
    return (s.withColumn("capped_qty", F.when(ok, F.col("_q")).otherwise(F.lit(0)).cast("long"))
            .withColumn("accepted", ok).drop("_g", "_q"))


def gate_by_annotation(signals: DataFrame, annotations: DataFrame, block_below: float = -0.25) -> DataFrame:
    """Attach the latest readable annotation at or before each signal
    (ticker upper-cased; ties by greatest reply key) and decide ``passed``:
    false when it forbids trading or its sentiment is below ``block_below``."""
    a = (annotations.where(F.col("error").isNull())
         .select(F.upper("ticker").alias("ticker"), "requested_at", "reply_key",
                 "sentiment", "do_not_trade", "risk_scale"))
    j = asof_join(signals, a, ["ticker"], ["sentiment", "do_not_trade", "risk_scale"],
                  left_ts="ts", right_ts="requested_at", right_order=["reply_key"])
    blocked = F.coalesce(F.col("do_not_trade"), F.lit(False)) | F.coalesce(
        F.col("sentiment") < F.lit(block_below), F.lit(False))
    return j.withColumn("passed", ~blocked)
