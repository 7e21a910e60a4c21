"""Technical indicators on ordered bar series.

Key-wide indicators (SMA, EMA, MACD, crossovers, momentum gates, rolling
volatility) run on chunked series (``barsmith.operators.series``) so a hot
ticker is spread over many tasks.  Session indicators (VWAP, session return)
are windows over (ticker, session), bounded by one trading day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions.numeric import nan_to_null
from barsmith.functions.recurrences import crossings, ema_values, macd_values, nullable, rising
from barsmith.functions.time import NY, local_date
from barsmith.operators.bars import resample_with_marks
from barsmith.operators.series import (CHUNK, RN, drop_halo, ema_halo,
                                       series_window, with_chunks, with_row_index)


def _schema_with(df: DataFrame, extra: list[tuple[str, T.DataType]]) -> T.StructType:
    fields = list(df.schema.fields) + [T.StructField(n, t, True) for n, t in extra]
    return T.StructType(fields)


def _chunked(df: DataFrame, keys, halo: int, block_col: str | None = None) -> DataFrame:
    return with_chunks(with_row_index(df, list(keys), block_col=block_col), halo)


def ema(df: DataFrame, span: int = 12, col: str = "close", keys=("ticker",),
        out: str = "ema") -> DataFrame:
    """Recursive EMA of ``col`` per key in ``ts`` order; NULL on the first
    ``span - 1`` rows, ``e_t = e_{t-1} + a (x_t - e_{t-1})``, ``a = 2/(span+1)``."""
    keys = list(keys)
    s = _chunked(df, keys, ema_halo(span))
    schema = _schema_with(s, [(out, T.DoubleType())])

    def fn(pdf):
        pdf = pdf.sort_values(RN, kind="stable")
        pdf[out] = nullable(ema_values(pdf[col].astype(float), span).where(pdf[RN] >= span - 1)).values
        return pdf

    r = s.groupBy(*keys, CHUNK).applyInPandas(fn, schema)
    return drop_halo(r).withColumn(out, nan_to_null(out)).drop(RN)


def indicator_series(df: DataFrame, keys=("ticker",), fast: int = 12, slow: int = 26,
                     signal: int = 9, sma_n: int = 20, lookback: int = 0,
                     price_from_marks: bool = True, price_at: str = "label") -> DataFrame:
    """Driving-frame indicators along each key's series of bars.

    Adds ``sma`` (mean of the last ``sma_n`` closes, NULL before row
    ``sma_n``), ``macd``, ``macd_signal``, ``macd_hist``, ``macd_diff``,
    ``bull``/``bear`` crossovers, ``_rise_ok`` (the slope gate over
    ``lookback`` steps) and ``_rn`` (0-based row number).  When the input
    carries resample marks, also the as-of 1-minute ``fine_ts`` and ``price``
    at each label.  One chunked pass: the row-based windows run first, then
    one pandas pass per chunk on the same partitioning computes the three
    EMAs, the crossovers and the slope gate.
    """
    keys = list(keys)
    halo = max(ema_halo(fast, slow, signal), sma_n - 1, lookback + 1, 1)
    s = _chunked(df, keys, halo)
    w = series_window(keys)
    cols = [F.when(F.col(RN) >= sma_n - 1, F.avg("close").over(w.rowsBetween(1 - sma_n, 0))).alias("sma")]
    marks = price_from_marks and "_first_ts" in df.columns
    if marks and price_at == "close":
        cols += [F.col("_last_ts").alias("fine_ts"), F.col("close").alias("price")]
    elif marks:
        at_label = F.col("_first_ts") == F.col("ts")
        cols += [F.when(at_label, F.col("_first_ts")).otherwise(F.lag("_last_ts").over(w)).alias("fine_ts"),
                 F.when(at_label, F.col("_first_close")).otherwise(F.lag("close").over(w)).alias("price")]
    s = s.select("*", *cols)
    schema = _schema_with(s, [("macd", T.DoubleType()), ("macd_signal", T.DoubleType()),
                              ("bull", T.BooleanType()), ("bear", T.BooleanType()),
                              ("_rise_ok", T.BooleanType())])

    def fn(pdf):
        pdf = pdf.sort_values(RN, kind="stable")
        ranks = pdf[RN]
        macd, line = macd_values(pdf["close"].astype(float), ranks, fast, slow, signal)
        pdf["macd"], pdf["macd_signal"] = nullable(macd).values, nullable(line).values
        pdf["bull"], pdf["bear"] = crossings(macd.to_numpy(), line.to_numpy())
        pdf["_rise_ok"] = True if lookback <= 0 else rising((macd - line).to_numpy(), lookback) | (ranks < lookback)
        return pdf

    s = s.groupBy(*keys, CHUNK).applyInPandas(fn, schema)
    s = s.withColumn("macd", nan_to_null("macd")).withColumn("macd_signal", nan_to_null("macd_signal"))
    s = s.withColumn("macd_hist", F.col("macd") - F.col("macd_signal")).withColumn(
        "macd_diff", F.col("macd") - F.col("macd_signal"))
    return drop_halo(s)


def driving_frame(bars: DataFrame, interval="5 minutes", keys=("ticker",), fast: int = 12,
                  slow: int = 26, signal: int = 9, sma_n: int = 20, lookback: int = 0,
                  price_at: str = "label") -> DataFrame:
    """The frame entries are decided on: resampled bars (or the 1-minute
    bars when ``interval`` is None) with MACD, SMA, crossovers and the
    1-minute ``fine_ts``/``price`` an entry on that bar trades at.

    ``price_at="label"`` takes the latest 1-minute bar at or before the
    bucket's label (its start).  The bucket's MACD already uses closes up
    to the end of the bucket, so this prices with look-ahead; it is the
    evaluation's historical convention.  ``price_at="close"`` takes the
    bucket's last 1-minute bar instead, which is known when the bucket
    closes."""
    keys = list(keys)
    if interval is None:
        base = bars.select(*keys, "ts", "open", "high", "low", "close", "volume")
        out = indicator_series(base, keys, fast, slow, signal, sma_n, lookback)
        return out.withColumn("fine_ts", F.col("ts")).withColumn("price", F.col("close"))
    if price_at not in ("label", "close"):
        raise ValueError("price_at is 'label' or 'close'")
    five = resample_with_marks(bars, interval, keys)
    out = indicator_series(five, keys, fast, slow, signal, sma_n, lookback, price_at=price_at)
    return out.drop("_first_ts", "_first_close", "_last_ts")


def sma(df: DataFrame, n: int = 20, col: str = "close", keys=("ticker",), min_periods: int | None = None,
        out: str = "sma") -> DataFrame:
    """Mean of the last ``n`` values of ``col`` per key, across sessions;
    NULL until ``min_periods`` (default ``n``) values are in the window."""
    keys = list(keys)
    need = n if min_periods is None else min_periods
    s = _chunked(df, keys, n - 1)
    frame = series_window(keys).rowsBetween(1 - n, 0)
    v = F.when(F.count(col).over(frame) >= need, F.avg(col).over(frame))
    return drop_halo(s.withColumn(out, v)).drop(RN)


def crossovers(df: DataFrame, a: str = "macd", b: str = "macd_signal", keys=("ticker",)) -> DataFrame:
    """``bull``: a > b after a <= b on the previous row; ``bear``: a < b after
    a >= b.  False on a key's first row or when any value is NULL."""
    keys = list(keys)
    s = _chunked(df, keys, 1)
    w = series_window(keys)
    pa, pb = F.lag(a).over(w), F.lag(b).over(w)
    bull = F.coalesce((F.col(a) > F.col(b)) & (pa <= pb), F.lit(False))
    bear = F.coalesce((F.col(a) < F.col(b)) & (pa >= pb), F.lit(False))
    return drop_halo(s.withColumn("bull", bull).withColumn("bear", bear)).drop(RN)


def momentum_gates(drive: DataFrame, min_pct: float = 0.0, lookback: int = 0,
                   loose: bool = False) -> DataFrame:
    """Size gate (``macd_diff >= min_pct * price``) and slope gate (``lookback``
    strict rises); each is off at 0 and ``loose`` turns both off.  ``drive``
    comes from :func:`driving_frame` with the same ``lookback``."""
    if loose or min_pct == 0:
        size = F.lit(True)
    else:
        size = F.coalesce(F.col("macd_diff") >= F.lit(min_pct) * F.col("price"), F.lit(False))
    slope = F.lit(True) if (loose or lookback == 0) else F.col("_rise_ok")
    return drive.withColumn("size_gate", size).withColumn("slope_gate", slope)


# ----------------------------------------------------------------------------
# 1-minute (fine) frame


def session_vwap(bars: DataFrame, n: int = 390, warmup: str = "expanding", tz: str = NY,
                 keys=("ticker",)) -> DataFrame:
    """Session VWAP of typical price over the last ``n`` bars of the session.

    ``warmup="expanding"`` defines it from the first bar; ``"full"`` only from
    the ``min(n, session rows)``-th bar.  NULL when the window's volume is 0.
    """
    d = bars.withColumn("session", local_date("ts", tz))
    ws = Window.partitionBy(*keys, "session").orderBy("ts")
    # Sums over the last n rows as running sums minus the running sums n rows
    # back: linear in the session length, and identical to the direct sum
    # while the window still starts at the session's first bar.
    upto = ws.rowsBetween(Window.unboundedPreceding, 0)
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3
    d = d.withColumn("_cn", F.sum(tp * F.col("volume")).over(upto)).withColumn("_cd", F.sum("volume").over(upto))
    num = F.col("_cn") - F.coalesce(F.lag("_cn", n).over(ws), F.lit(0.0))
    den = F.col("_cd") - F.coalesce(F.lag("_cd", n).over(ws), F.lit(0.0))
    v = F.when(den != 0, num / den)
    if warmup == "full":
        rows = F.count(F.lit(1)).over(Window.partitionBy(*keys, "session"))
        pos = F.row_number().over(ws)
        v = F.when(pos >= F.least(F.lit(n), rows), v)
    elif warmup != "expanding":
        raise ValueError("warmup is 'expanding' or 'full'")
    return d.withColumn("vwap", v).drop("_cn", "_cd")


def session_return(bars: DataFrame, tz: str = NY, keys=("ticker",)) -> DataFrame:
    """``session_open`` (open of the session's first bar) and ``ret`` =
    (close - session_open) / session_open, NULL when session_open is 0."""
    d = bars if "session" in bars.columns else bars.withColumn("session", local_date("ts", tz))
    ws = Window.partitionBy(*keys, "session").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    so = F.first("open").over(ws)
    return (d.withColumn("session_open", so)
            .withColumn("ret", F.try_divide(F.col("close") - F.col("session_open"), F.col("session_open"))))


def rolling_volatility(bars: DataFrame, n: int = 30, min_periods: int = 5, keys=("ticker",)) -> DataFrame:
    """``ret1`` = close / previous close - 1 across sessions, and
    ``intraday_vol``: sample std of the non-null ``ret1`` in the last ``n``
    bars, 0 when fewer than ``min_periods``."""
    keys = list(keys)
    s = _chunked(bars, keys, n, "session" if "session" in bars.columns else None)
    w = series_window(keys)
    s = s.withColumn("ret1", F.try_divide(F.col("close"), F.lag("close").over(w)) - 1)
    frame = w.rowsBetween(1 - n, 0)
    vol = F.when(F.count("ret1").over(frame) >= min_periods,
                 F.coalesce(F.stddev_samp("ret1").over(frame), F.lit(0.0))).otherwise(F.lit(0.0))
    return drop_halo(s.withColumn("intraday_vol", vol)).drop(RN)


def fine_frame(bars: DataFrame, vwap_n: int = 390, warmup: str = "expanding",
               vol_n: int = 30, vol_min: int = 5, tz: str = NY, keys=("ticker",)) -> DataFrame:
    """1-minute bars with session, vwap, session_open, ret, ret1, intraday_vol."""
    keys = list(keys)
    b = bars.select(*dict.fromkeys([*keys, "ticker"]), "ts", "open", "high", "low", "close", "volume")
    v = session_vwap(b, vwap_n, warmup, tz, keys)
    d = session_return(v, tz, keys)
    return rolling_volatility(d, vol_n, vol_min, keys)
