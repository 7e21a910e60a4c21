"""The live decision rule, evaluated for every minute of every session.

Each minute the live bot looks at the session's regular-hours 1-minute bars
so far, builds 5-minute bars (the last one still forming), and tests the
MACD cross between the forming bar and the previous closed bar, confirmed by
price against VWAP and the 5-minute SMA.  Here the same decision is made for
every 1-minute bar at once: the EMA state after each closed 5-minute bar is
computed per (ticker, session), and one EMA step with the current 1-minute
close gives the forming bar's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions.recurrences import nullable
from barsmith.functions.time import NY, bucket_start, local_date, market_phase
from barsmith.operators.bars import _seconds, resample_bars
from barsmith.operators.indicators import session_vwap
from barsmith.operators.joins import asof_join
from barsmith.operators.ledger import normalize_positions


def _closed_states(five: DataFrame, fast: int, slow: int, signal: int) -> DataFrame:
    """EMA states after each closed bar, restarted every (ticker, session).

    Sessions are independent, so one pandas call handles a ticker's
    sessions of about a month (a bounded group) and resets at each session.
    """
    schema = T.StructType(list(five.schema.fields) + [
        T.StructField("_rn5", T.LongType()), T.StructField("_ef", T.DoubleType()),
        T.StructField("_es", T.DoubleType()), T.StructField("_sg", T.DoubleType())])
    start = max(fast, slow) - 1

    def averages(values, sessions, span):
        return values.groupby(sessions).ewm(span=span, adjust=False, ignore_na=True).mean().droplevel(0).sort_index()

    def fn(pdf):
        pdf = pdf.sort_values(["session", "ts"], kind="stable").reset_index(drop=True)
        sessions = pdf["session"]
        pdf["_rn5"] = pdf.groupby("session").cumcount()
        ef, es = (averages(pdf["close"].astype(float), sessions, span) for span in (fast, slow))
        macd = (ef - es).where(pdf["_rn5"] >= start)
        pdf["_ef"], pdf["_es"] = nullable(ef).values, nullable(es).values
        pdf["_sg"] = nullable(averages(macd, sessions, signal).where(macd.notna())).values
        return pdf

    blk = F.floor(F.unix_date("session") / 32)
    return five.groupBy("ticker", blk.alias("_sblk")).applyInPandas(fn, schema)


def confirmed_signals(bars: DataFrame, interval="5 minutes", fast: int = 12, slow: int = 26,
                      signal: int = 9, sma_n: int = 20, vwap_n: int = 390, regular_only: bool = True,
                      once_per_bar: bool = False, tz: str = NY) -> DataFrame:
    """BUY on a bull cross of the forming bar with price above VWAP and SMA,
    SELL on a bear cross with price below both, for every 1-minute bar.

    Indicators restart each session; a decision needs ``max(slow, sma_n)+3``
    1-minute bars and ``max(slow, sma_n)+2`` 5-minute bars in the session.
    The forming bar is retested every minute, so one cross can fire several
    times; ``once_per_bar`` keeps the first per bar and side.
    """
    b = bars.select("ticker", "ts", "open", "high", "low", "close", "volume")
    if regular_only:
        b = b.where(market_phase("ts", tz) == "regular")
    b = session_vwap(b, vwap_n, "expanding", tz)
    ws = Window.partitionBy("ticker", "session").orderBy("ts")
    b = b.withColumn("_n1", F.row_number().over(ws))
    sec = _seconds(interval)
    five = resample_bars(b.drop("session"), interval).withColumn("session", local_date("ts", tz))
    st = _closed_states(five, fast, slow, signal)
    w5 = Window.partitionBy("ticker", "session").orderBy("ts")
    af, as_, ag = 2.0 / (fast + 1), 2.0 / (slow + 1), 2.0 / (signal + 1)
    start = max(fast, slow) - 1
    st = st.select(
        "ticker", "session", F.col("ts").alias("_bucket"), "_rn5",
        F.lag("_ef").over(w5).alias("_pef"), F.lag("_es").over(w5).alias("_pes"),
        F.lag("_sg").over(w5).alias("_psg"),
        F.when(F.col("_rn5") - 1 >= start, F.lag(F.col("_ef") - F.col("_es")).over(w5)).alias("_pm"),
        F.when(F.col("_rn5") - 1 >= start + signal - 1, F.lag("_sg").over(w5)).alias("_ps"),
        F.sum("close").over(w5.rowsBetween(1 - sma_n, -1)).alias("_sum_prev"))
    j = b.withColumn("_bucket", bucket_start("ts", sec)).join(st, ["ticker", "session", "_bucket"])
    x = F.col("close")
    ef = F.coalesce(F.col("_pef") + af * (x - F.col("_pef")), x)
    es = F.coalesce(F.col("_pes") + as_ * (x - F.col("_pes")), x)
    m = F.when(F.col("_rn5") >= start, ef - es)
    sg = F.when(F.col("_rn5") >= start + signal - 1, F.coalesce(F.col("_psg") + ag * (m - F.col("_psg")), m))
    sma = F.when(F.col("_rn5") >= sma_n - 1, (F.coalesce(F.col("_sum_prev"), F.lit(0.0)) + x) / sma_n)
    j = j.select("ticker", "ts", "session", "_bucket", x.alias("price"), "vwap", m.alias("macd"),
                 sg.alias("macd_signal"), sma.alias("sma"), "_pm", "_ps", "_n1", "_rn5")
    need = max(slow, sma_n)
    enough = (F.col("_n1") >= need + 3) & (F.col("_rn5") + 1 >= need + 2)
    bull = (F.col("macd") > F.col("macd_signal")) & (F.col("_pm") <= F.col("_ps"))
    bear = (F.col("macd") < F.col("macd_signal")) & (F.col("_pm") >= F.col("_ps"))
    buy = enough & bull & (F.col("price") > F.col("vwap")) & (F.col("price") > F.col("sma"))
    sell = enough & bear & (F.col("price") < F.col("vwap")) & (F.col("price") < F.col("sma"))
    side = F.when(F.coalesce(buy, F.lit(False)), F.lit("BUY")).when(F.coalesce(sell, F.lit(False)), F.lit("SELL"))
    out = j.withColumn("side", side).where(F.col("side").isNotNull())
    if once_per_bar:
        w = Window.partitionBy("ticker", "_bucket", "side").orderBy("ts")
        out = out.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1).drop("_k")
    return out.select("ticker", "ts", "session", "side", "price", "macd", "macd_signal", "vwap", "sma")


def order_intents(signals: DataFrame, cash: DataFrame, snapshots: DataFrame, lists: DataFrame, tz: str = NY) -> DataFrame:
    """Orders that each account would place on the signals of the tickers it trades.

    ``lists (account_id, ticker, qty)`` names those tickers with the size of an
    order; 0 switches a ticker off.  An order is checked against the account's
    latest balance and holdings snapshot at or before the signal.

    BUY needs ``cash > qty * price`` (strict); SELL needs ``qty <= held``.
    Orders are MARKET in regular hours and limit (NORMAL) at the signal
    price otherwise; the code is ``US.<ticker>``.
    """
    traded = lists.where("qty > 0").select(F.col("account_id").cast("long"), "ticker", F.col("qty").cast("long")).distinct()
    s = signals.join(traded, "ticker")
    s = asof_join(s, cash.select("account_id", "snapshot_ts", "cash"), ["account_id"], ["cash"], "ts", "snapshot_ts",
                  right_order=["cash"])
    times = snapshots.select("account_id", F.col("snapshot_ts").alias("_st")).distinct()
    s = asof_join(s, times, ["account_id"], ["_st"], "ts", "_st")
    held = (normalize_positions(snapshots).groupBy("account_id", F.col("snapshot_ts").alias("_st"), "ticker")
            .agg(F.sum("qty").alias("held")))
    s = s.join(held, ["account_id", "_st", "ticker"], "left").withColumn("held", F.coalesce("held", F.lit(0)))
    notional = F.col("qty") * F.col("price")
    ok = F.when(F.col("side") == "BUY", F.coalesce(F.col("cash") > notional, F.lit(False))).otherwise(
        F.col("qty") <= F.col("held"))
    reason = (F.when(ok, F.lit(None).cast("string"))
              .when(F.col("side") == "BUY", F.lit("insufficient_cash")).otherwise(F.lit("insufficient_holdings")))
    regular = market_phase("ts", tz) == "regular"
    return s.select(
        "account_id", "ticker", "ts", "side", F.concat(F.lit("US."), F.col("ticker")).alias("code"),
        "qty", "price", F.when(regular, F.lit("MARKET")).otherwise(F.lit("NORMAL")).alias("order_type"),
        "cash", F.col("held").cast("long"), ok.alias("accepted"), reason.alias("reject_reason"))
