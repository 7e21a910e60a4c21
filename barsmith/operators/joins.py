"""As-of, range and equality alignments between bar series and side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.series import forward_fill


def asof_join(left: DataFrame, right: DataFrame, keys: list[str], payload: list[str],
              left_ts: str = "ts", right_ts: str = "ts", right_order=(),
              block_micros: int | None = None) -> DataFrame:
    """Attach to each left row the payload of the latest right row of the same
    key with ``right_ts <= left_ts`` (no tolerance); NULLs when none.

    Both sides are unioned into one series per key, ordered by time with
    right rows first on equal times (then by ``right_order``), and the
    payload is forward-filled with the exact chunked scan.  No pairs are
    formed, and a hot key is split into chunks.
    """
    keys = list(keys)
    lcols = [c for c in left.columns]
    l = left.select(*[F.col(c) for c in lcols],
                    F.col(left_ts).alias("_at"), F.lit(1).alias("_side"),
                    *[F.lit(None).cast(right.schema[p].dataType).alias("_p_" + p) for p in payload],
                    *[F.lit(None).cast(right.schema[o].dataType).alias("_o_" + o) for o in right_order])
    rsel = [F.col(k) for k in keys]
    r = right.select(*rsel, F.col(right_ts).alias("_at"), F.lit(0).alias("_side"),
                     *[F.col(p).alias("_p_" + p) for p in payload],
                     *[F.col(o).alias("_o_" + o) for o in right_order])
    for c in lcols:
        if c not in keys:
            r = r.withColumn(c, F.lit(None).cast(left.schema[c].dataType))
    r = r.select(*l.columns)
    u = l.unionByName(r)
    # Ordering: time, then right rows before left rows, then the right
    # tie-break.  Left rows must be unique per (key, left_ts).
    kw = {} if block_micros is None else {"block_micros": block_micros}
    tie = ["_side", *["_o_" + o for o in right_order]]
    # Forward-fill one struct so all payload columns come from the same row.
    u = u.withColumn("_pay", F.when(F.col("_side") == 0, F.struct(*["_p_" + p for p in payload])))
    f = forward_fill(u, keys, ["_pay"], ts="_at", tiebreak=tie, **kw)
    out = f.where(F.col("_side") == 1)
    return out.select(*lcols, *[F.col("_pay._p_" + p).alias(p) for p in payload])


def triple_barrier(entries: DataFrame, bars: DataFrame, tp: float = 0.01, sl: float = 0.005,
                   minutes: int = 60, keys=("ticker",), entry_ts: str = "entry_ts",
                   entry_price: str = "entry_price") -> DataFrame:
    """Exit of each entry on later closes within ``(entry_ts, entry_ts + minutes]``.

    The first close ``>= p(1+tp)`` (TP) or ``<= p(1-sl)`` (SL), else the last
    bar in range (TIME); the exit is at that close.  0 disables a barrier.
    No bar in range gives NULL exit columns.

    Range join without pair explosion: bars are bucketed by the horizon and
    each entry joins its own bucket and the next one on (key, bucket), so an
    entry meets at most two horizons of bars.
    """
    if minutes <= 0:
        return _barrier_unbounded(entries, bars, tp, sl, list(keys), entry_ts, entry_price)
    keys = list(keys)
    us = minutes * 60_000_000
    e = entries.select(*keys, F.col(entry_ts).alias("_ets"), F.col(entry_price).alias("_p"))
    e = e.withColumn("_b", F.explode(F.array(
        F.floor(F.unix_micros("_ets") / us), F.floor(F.unix_micros("_ets") / us) + 1)))
    b = bars.select(*keys, F.col("ts").alias("_bts"), F.col("close").alias("_c"),
                    F.floor(F.unix_micros("ts") / us).alias("_b"))
    # Left join, so an entry without later bars keeps one row of NULLs and
    # the entries are read once.
    cond = [*[e[k] == b[k] for k in keys], e["_b"] == b["_b"], b["_bts"] > e["_ets"],
            b["_bts"] <= e["_ets"] + F.expr(f"INTERVAL {minutes} MINUTES")]
    j = e.join(b, cond, "left").select(*[e[k] for k in keys], "_ets", "_p", "_bts", "_c")
    up = F.col("_c") >= F.col("_p") * (1 + tp) if tp > 0 else F.lit(False)
    dn = F.col("_c") <= F.col("_p") * (1 - sl) if sl > 0 else F.lit(False)
    hit = F.when(up, F.lit("TP")).when(dn, F.lit("SL"))
    j = j.withColumn("_hit", hit)
    agg = j.groupBy(*keys, "_ets", "_p").agg(
        F.min_by(F.struct("_bts", "_c", "_hit"), F.when(F.col("_hit").isNotNull(), F.col("_bts"))).alias("_h"),
        F.max_by(F.struct("_bts", "_c"), "_bts").alias("_t"))
    h, t = F.col("_h"), F.col("_t")
    return agg.select(
        *keys, F.col("_ets").alias(entry_ts), F.col("_p").alias(entry_price),
        F.when(h.isNotNull(), h["_bts"]).otherwise(t["_bts"]).alias("exit_ts"),
        F.when(h.isNotNull(), h["_c"]).otherwise(t["_c"]).alias("exit_price"),
        F.when(h.isNotNull(), h["_hit"]).when(t["_bts"].isNotNull(), F.lit("TIME")).alias("reason"))


def align_timeframes(fine: DataFrame, drive: DataFrame, cols=("macd", "macd_signal", "macd_hist", "sma"),
                     keys=("ticker",)) -> DataFrame:
    """Driving-frame columns onto every 1-minute bar: equality join on the
    label, then each column forward-filled per key.  A driving row whose
    label has no 1-minute bar is not used."""
    keys = list(keys)
    d = drive.select(*keys, "ts", *cols)
    j = fine.join(d, [*keys, "ts"], "left")
    return forward_fill(j, keys, list(cols))


def with_pause_state(rows: DataFrame, flags: DataFrame) -> DataFrame:
    """``rows`` with ``paused``, the switch in force at ``ts``: the latest flag
    at or before it (equal times: paused wins), false before the first flag.

    Only the distinct minutes meet the flag history; rows then join their
    minute by equality.
    """
    day = 86_400_000_000
    minutes = rows.select("ts").distinct().withColumn("_all", F.lit(0))
    history = flags.select(F.lit(0).alias("_all"), "updated_at", "paused")
    state = asof_join(minutes, history, ["_all"], ["paused"], "ts", "updated_at", ["paused"], block_micros=day)
    return rows.join(state.select("ts", F.coalesce("paused", F.lit(False)).alias("paused")), "ts", "left")


def pause_state(bars: DataFrame, flags: DataFrame) -> DataFrame:
    """The pause switch in force at each bar."""
    return with_pause_state(bars.select("ticker", "ts"), flags).select("ticker", "ts", "paused")


def _barrier_unbounded(entries: DataFrame, bars: DataFrame, tp: float, sl: float, keys: list[str],
                       entry_ts: str, entry_price: str) -> DataFrame:
    """Triple barrier without a time limit: every later bar is a candidate.

    Per key, a small table of daily max and min closes (one array per key)
    names the first later day that can touch a barrier; only the entry's own
    day and that day are then read bar by bar.  With no hit the exit is the
    key's last bar (TIME).
    """
    from barsmith.functions.time import utc_date

    e = entries.select(*keys, F.col(entry_ts).alias("_ets"), F.col(entry_price).alias("_p"))
    up = F.col("_p") * (1 + tp) if tp > 0 else F.lit(None).cast("double")
    dn = F.col("_p") * (1 - sl) if sl > 0 else F.lit(None).cast("double")
    e = e.withColumn("_up", up).withColumn("_dn", dn).withColumn("_eday", utc_date("_ets"))
    b = bars.select(*keys, F.col("ts").alias("_bts"), F.col("close").alias("_c")).withColumn("_day", utc_date("_bts"))
    days = (b.groupBy(*keys, "_day").agg(F.max("_c").alias("hi"), F.min("_c").alias("lo"))
            .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(F.col("_day").alias("d"), "hi", "lo"))).alias("_days")))
    last = b.groupBy(*keys).agg(F.max_by(F.struct("_bts", "_c"), "_bts").alias("_last"))
    j = e.join(days, keys, "left").join(last, keys, "left")
    hit_day = F.get(F.filter("_days", lambda x: (x["d"] > F.col("_eday")) & (
        F.coalesce(x["hi"] >= F.col("_up"), F.lit(False)) | F.coalesce(x["lo"] <= F.col("_dn"), F.lit(False)))), 0)["d"]
    j = j.withColumn("_hday", hit_day).drop("_days")
    look = j.select(*keys, "_ets", "_p", "_up", "_dn", F.explode(F.array_compact(F.array("_eday", "_hday"))).alias("_day"))
    c = look.join(b, [*keys, "_day"]).where(F.col("_bts") > F.col("_ets"))
    hit = (F.when(F.coalesce(F.col("_c") >= F.col("_up"), F.lit(False)), F.lit("TP"))
           .when(F.coalesce(F.col("_c") <= F.col("_dn"), F.lit(False)), F.lit("SL")))
    first = (c.withColumn("_hit", hit).where(F.col("_hit").isNotNull())
             .groupBy(*keys, "_ets", "_p").agg(F.min_by(F.struct("_bts", "_c", "_hit"), "_bts").alias("_h")))
    out = j.join(first, [*keys, "_ets", "_p"], "left")
    later = F.col("_last._bts") > F.col("_ets")
    return out.select(
        *keys, F.col("_ets").alias(entry_ts), F.col("_p").alias(entry_price),
        F.when(F.col("_h").isNotNull(), F.col("_h._bts")).when(later, F.col("_last._bts")).alias("exit_ts"),
        F.when(F.col("_h").isNotNull(), F.col("_h._c")).when(later, F.col("_last._c")).alias("exit_price"),
        F.when(F.col("_h").isNotNull(), F.col("_h._hit")).when(later, F.lit("TIME")).alias("reason"))
