"""Bar-level operators: resampling, sessions, calendars, profiles and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.numeric import round_away
from barsmith.functions.time import (NY, bucket_start, local_date, local_ts,
                                     market_phase as phase_expr, utc_date)

OHLCV = ["open", "high", "low", "close", "volume"]


def _seconds(interval) -> int:
    if isinstance(interval, int):
        return interval
    n, unit = str(interval).split()
    mult = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(n) * mult


def resample_with_marks(bars: DataFrame, interval="5 minutes", keys=("ticker",)) -> DataFrame:
    """Resampled OHLCV plus the first bar's ts and close and the last bar's ts
    of each bucket (``_first_ts``, ``_first_close``, ``_last_ts``).

    The marks let the as-of price of a bucket label be read without a join:
    it is the first bar when that bar sits on the label, else the last bar
    of the previous non-empty bucket.
    """
    keys = list(keys)
    sec = _seconds(interval)
    b = bars.withColumn("_bucket", bucket_start("ts", sec))
    # NULLs are skipped per column: the open is the earliest non-NULL open
    # and the close the latest non-NULL close.
    out = b.groupBy(*keys, "_bucket").agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("ts"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("ts"))).alias("close"),
        F.sum("volume").alias("volume"),
        F.min("ts").alias("_first_ts"),
        F.min_by("close", "ts").alias("_first_close"),
        F.max("ts").alias("_last_ts"),
    )
    return out.withColumnRenamed("_bucket", "ts")


def resample_bars(bars: DataFrame, interval="5 minutes", keys=("ticker",)) -> DataFrame:
    """OHLCV bars of ``interval``, epoch-aligned, left-closed, labelled by start.

    First open, max high, min low, last close, summed volume; empty buckets
    produce no row.  A (key, bucket) hash aggregate combines map-side.
    """
    keys = list(keys)
    r = resample_with_marks(bars, interval, keys)
    # A bucket whose prices are all NULL has no bar.
    r = r.where(F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull()
                & F.col("close").isNotNull())
    return r.select(*keys, "ts", *OHLCV)


def session_bars(bars: DataFrame, tz: str = NY) -> DataFrame:
    """Each bar with its New York wall time ``local_ts`` and ``session`` date."""
    return bars.select("ticker", "ts", local_ts("ts", tz).alias("local_ts"),
                       local_date("ts", tz).alias("session"))


def with_session(bars: DataFrame, tz: str = NY) -> DataFrame:
    return bars.withColumn("session", local_date("ts", tz))


def market_phase(bars: DataFrame, tz: str = NY) -> DataFrame:
    """regular / extended / closed by New York wall time, ends inclusive."""
    return bars.select("ticker", "ts", phase_expr("ts", tz).alias("phase"))


def trading_days_only(df: DataFrame, holidays: DataFrame, ts: str = "ts", tz: str = NY) -> DataFrame:
    """Rows whose New York date is Monday-Friday and not a full holiday.

    The calendar has one row per date (a few hundred per decade), so it is
    broadcast; early-close days stay trading days.
    """
    full = (holidays.where(~F.col("early_close"))
            .select(F.col("holiday_date").alias("_hd")).distinct())
    d = df.withColumn("_sd", local_date(ts, tz))
    d = d.where(F.dayofweek("_sd").between(2, 6))
    return (d.join(F.broadcast(full), d["_sd"] == full["_hd"], "left_anti").drop("_sd"))


def trading_day_bars(bars: DataFrame, holidays: DataFrame, tz: str = NY) -> DataFrame:
    return trading_days_only(bars, holidays, "ts", tz).select(
        "ticker", "ts", "open", "high", "low", "close", "volume")


def coverage_profile(bars: DataFrame, tz: str = NY) -> DataFrame:
    """Bars per ticker and per session, plus a total row (ticker NULL).

    ``days`` counts sessions of the ticker; on the total row it counts all
    ticker-sessions, and min/max run over all ticker-sessions.
    """
    per_day = (bars.groupBy("ticker", local_date("ts", tz).alias("session"))
               .agg(F.count(F.lit(1)).alias("n")))
    return (per_day.rollup("ticker")
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.count(F.lit(1)).cast("long").alias("days"),
                 F.min("n").cast("long").alias("min_rows_per_day"),
                 F.max("n").cast("long").alias("max_rows_per_day")))


def date_gaps(bars: DataFrame, start, end, tz: str = NY) -> DataFrame:
    """Missing calendar-day ranges per ticker within [start, end].

    The scan is seeded with ``start`` (so a missing first day is not
    reported) and closed with ``end`` as a sentinel; weekends and holidays
    count as gaps.  Works on the distinct (ticker, day) table only.
    """
    s = F.lit(start).cast("date")
    e = F.lit(end).cast("date")
    days = (bars.select("ticker", local_date("ts", tz).alias("day"))
            .where(F.col("day").between(s, e)).distinct())
    sentinel = days.select("ticker").distinct().withColumn("day", e)
    allr = days.unionByName(sentinel).distinct()
    w = Window.partitionBy("ticker").orderBy("day")
    prev = F.coalesce(F.lag("day").over(w), s)
    g = allr.withColumn("_prev", prev)
    return (g.where(F.datediff("day", "_prev") > 1)
            .select("ticker", F.date_add("_prev", 1).alias("gap_start"),
                    F.date_sub("day", 1).alias("gap_end")))


def daily_features(bars: DataFrame) -> DataFrame:
    """Per ticker and UTC day: OHLCV, return, range, close-weighted VWAP and
    intraday volatility of bar-to-bar returns, rounded for prompts."""
    d = bars.withColumn("date", utc_date("ts"))
    w = Window.partitionBy("ticker", "date").orderBy("ts")
    d = d.withColumn("_r", F.try_divide(F.col("close"), F.lag("close").over(w)) - 1)
    g = d.groupBy("ticker", "date").agg(
        F.min_by("open", "ts").alias("open"),
        F.max_by("close", "ts").alias("close"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("_vol"),
        F.sum(F.col("close") * F.col("volume")).alias("_cv"),
        F.stddev_samp("_r").alias("_sd"),
        F.count("_r").alias("_nr"),
    )
    o = F.col("open")
    ret = F.when(o == 0, F.lit(0.0)).otherwise((F.col("close") - o) / o)
    hl = F.when(o == 0, F.lit(0.0)).otherwise((F.col("high") - F.col("low")) / o)
    vwap = F.when(F.col("_vol") == 0, F.col("close")).otherwise(F.col("_cv") / F.col("_vol"))
    vol = F.when(F.col("_nr") >= 2, F.col("_sd")).otherwise(F.lit(0.0))
    return g.select(
        "ticker", "date",
        round_away("open", 4).alias("open"), round_away("close", 4).alias("close"),
        round_away("high", 4).alias("high"), round_away("low", 4).alias("low"),
        F.col("_vol").cast("long").alias("volume"),
        round_away(ret, 6).alias("return"), round_away(hl, 6).alias("hl_range"),
        round_away(vwap, 4).alias("vwap"), round_away(vol, 6).alias("intraday_vol"))


def first_sessions(bars: DataFrame, n: int = 3) -> DataFrame:
    """All bars of each ticker's earliest ``n`` distinct UTC days.

    Ranks only the distinct (ticker, day) table, then semi-joins the bars.
    """
    days = bars.select("ticker", utc_date("ts").alias("_day")).distinct()
    w = Window.partitionBy("ticker").orderBy("_day")
    keep = days.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= n).drop("_k")
    b = bars.withColumn("_day", utc_date("ts"))
    return (b.join(keep, ["ticker", "_day"], "left_semi")
            .select("ticker", "ts", "open", "high", "low", "close", "volume"))


def latest_bars(bars: DataFrame, n: int = 20, cols=("close", "volume")) -> DataFrame:
    """Each ticker's ``n`` latest bars, ``rank`` 1 the latest.

    ``row_number() <= n`` lets Spark insert a per-task group limit before the
    shuffle, so at most ``n`` rows per ticker and task move.
    """
    w = Window.partitionBy("ticker").orderBy(F.col("ts").desc())
    return (bars.select("ticker", "ts", *cols)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n))


def feature_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate per-ticker quantiles (0.5, 0.9) of daily return and range.

    ``percentile_approx`` returns actual column values within rank error
    ``days/accuracy``; it aggregates map-side, so a hot ticker is fine.
    """
    qs = F.array(F.lit(0.5), F.lit(0.9))
    g = daily.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("return", qs, accuracy).alias("_r"),
        F.percentile_approx("hl_range", qs, accuracy).alias("_h"))
    return g.select("ticker", F.col("days").cast("long"),
                    F.col("_r")[0].alias("ret_q50"), F.col("_r")[1].alias("ret_q90"),
                    F.col("_h")[0].alias("range_q50"), F.col("_h")[1].alias("range_q90"))
