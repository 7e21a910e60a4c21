"""Trade, position and account analytics derived from tables of fills.

Nothing here simulates a wallet: every result is a function of the fills
(and bars or snapshots), ordered per account by ``(ts, seq)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.time import NY, local_date
from barsmith.operators.joins import asof_join
from barsmith.operators.series import affine_scan, previous, running, running_sum_min

PER_SHARE = 0.005
BPS = 1.0
STARTING_CASH = 2000.0


def signed_qty(side="side", qty="qty") -> Column:
    s = F.upper(F.col(side))
    return F.when(s == "BUY", F.col(qty)).otherwise(-F.col(qty))


def fee(side="side", qty="qty", price="price", per_share: float = PER_SHARE, bps: float = BPS) -> Column:
    """Per-share plus basis-point cost on BUY and SELL; none on FLAT."""
    q, p = F.col(qty), F.col(price)
    f = q * F.lit(per_share) + q * p * F.lit(bps) / 10000.0
    return F.when(F.upper(F.col(side)).isin("BUY", "SELL"), f).otherwise(F.lit(0.0))


def trade_costs(fills: DataFrame, per_share: float = PER_SHARE, bps: float = BPS) -> DataFrame:
    """Fills with ``fee`` and signed ``cash_flow`` (buys negative)."""
    notional = F.col("qty") * F.col("price")
    f = fee(per_share=per_share, bps=bps)
    side = F.upper(F.col("side"))
    flow = (F.when(side == "BUY", -notional - F.col("fee"))
            .when(side == "SELL", notional - F.col("fee"))
            .otherwise(notional - F.col("fee")))
    return fills.withColumn("fee", f).withColumn("cash_flow", flow)


def pnl_summary(costs: DataFrame, starting_cash: float = STARTING_CASH, keys=("account_id",)) -> DataFrame:
    """Ending cash after costs, net P&L and fill counts per key."""
    keys = list(keys)
    side = F.upper(F.col("side"))
    g = costs.groupBy(*keys).agg(F.sum("cash_flow").alias("_cf"), F.count(F.lit(1)).alias("trades"),
                                 F.count_if(side == "BUY").alias("buys"),
                                 F.count_if(side == "SELL").alias("sells"))
    end = F.lit(float(starting_cash)) + F.col("_cf")
    return g.select(*keys, end.alias("ending_cash"), (end - F.lit(float(starting_cash))).alias("net_pnl"),
                    F.col("trades").cast("long"), F.col("buys").cast("long"), F.col("sells").cast("long"))


def latest_close(bars: DataFrame, keys=()) -> DataFrame:
    """Each ticker's latest bar time and close (per extra ``keys`` too)."""
    keys = list(keys)
    return bars.groupBy(*keys, "ticker").agg(F.max_by(F.struct("ts", "close"), "ts").alias("_l")).select(
        *keys, "ticker", F.col("_l.ts").alias("last_ts"), F.col("_l.close").alias("last_close"))


def close_open_positions(fills: DataFrame, bars: DataFrame, keys=("account_id",), bar_keys=()) -> DataFrame:
    """One FLAT trade per positive residual at the ticker's latest close.

    ``keys`` group the fills (e.g. account); ``bar_keys`` are keys the bars
    share with the fills (e.g. a walk-forward fold)."""
    keys = list(keys)
    res = fills.groupBy(*keys, "ticker").agg(F.sum(signed_qty()).alias("qty")).where(F.col("qty") > 0)
    j = res.join(latest_close(bars, bar_keys), [*bar_keys, "ticker"])
    return j.select(*keys, "ticker", F.col("last_ts").alias("ts"), F.lit("FLAT").alias("side"),
                    F.col("qty").cast("long").alias("qty"), F.col("last_close").alias("price"))


def equity_curve(bars: DataFrame, fills: DataFrame, starting_cash: float = STARTING_CASH,
                 net: bool = False, keys=("account_id",)) -> DataFrame:
    """Per key, traded ticker and bar: position, cash and equity after all
    fills with ``ts <= bar ts``; gross of fees unless ``net``.

    Fills and bars form one series per (key, ticker); fills sort before a
    bar at the same time; position and cash are exact chunked running sums.
    """
    keys = list(keys)
    f = fills
    flow = -signed_qty() * F.col("price")
    if net:
        flow = flow - fee()
    fr = f.select(*keys, "ticker", "ts", F.lit(0).alias("_kind"), F.col("seq").alias("_seq"),
                  signed_qty().cast("long").alias("_dq"), flow.alias("_dc"),
                  F.lit(None).cast("double").alias("close"))
    traded = f.select(*keys, "ticker").distinct()
    br = bars.select("ticker", "ts", "close").join(traded, "ticker").select(
        *keys, "ticker", "ts", F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_seq"),
        F.lit(0).cast("long").alias("_dq"), F.lit(0.0).alias("_dc"), "close")
    u = fr.unionByName(br)
    r = running(u, [*keys, "ticker"], {"position": ("sum", "_dq"), "_cash": ("sum", "_dc")},
                ts="ts", tiebreak=["_kind", "_seq"])
    cash = F.lit(float(starting_cash)) + F.col("_cash")
    return (r.where(F.col("_kind") == 1)
            .select(*keys, "ticker", "ts", F.col("position").cast("long"), cash.alias("cash"),
                    (cash + F.col("position") * F.col("close")).alias("equity")))


def portfolio_drawdown(ledger: DataFrame, bars: DataFrame, starting_cash: float = STARTING_CASH, tz: str = NY) -> DataFrame:
    """Equity of all tickers together after each session with bars, and its fall from the highest so far.

    Shares are worth their ticker's latest close.  Each ticker reports only by how
    much its value changed, in the sessions in which it has bars; the changes of a
    session add up, so no ticker needs a row for sessions without it.  Amounts are
    rounded to cents at the end.
    """
    session = local_date("ts", tz).alias("session")
    traded = ledger.groupBy("ticker", session).agg(
        F.sum(signed_qty()).alias("_dq"), F.sum("cash_flow").alias("_cash"))
    closes = bars.groupBy("ticker", session).agg(F.max_by("close", "ts").alias("_close"))
    rows = closes.join(ledger.select("ticker").distinct(), "ticker", "left_semi").join(traded, ["ticker", "session"], "full")
    so_far = Window.partitionBy("ticker").orderBy("session")
    value = F.coalesce(F.sum("_dq").over(so_far), F.lit(0)) * F.last("_close", ignorenulls=True).over(so_far)
    rows = rows.withColumn("_value", F.coalesce(value, F.lit(0.0)))
    change = F.col("_value") - F.coalesce(F.lag("_value").over(so_far), F.lit(0.0)) + F.coalesce("_cash", F.lit(0.0))
    changes = rows.select("session", change.alias("_change")).groupBy("session").agg(F.sum("_change").alias("_change"))
    # One row for each session from here on.
    days = closes.select("session").distinct().join(changes, "session", "left")
    upto = Window.orderBy("session").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("equity", F.lit(float(starting_cash)) + F.sum(F.coalesce("_change", F.lit(0.0))).over(upto))
    days = days.withColumn("peak", F.greatest(F.max("equity").over(upto), F.lit(float(starting_cash))))
    return days.select("session", F.round("equity", 2).alias("equity"), F.round("peak", 2).alias("peak"),
                       F.round(F.col("peak") - F.col("equity"), 2).alias("drawdown"))


def positions(fills: DataFrame, keys=("account_id",)) -> DataFrame:
    """Holdings per key and ticker with moving average cost.

    A buy sets ``avg = (avg*held + q*p)/(held + q)``; a sell lowers ``held``
    and keeps ``avg``; reaching ``held <= 0`` resets both.

    Computed without folding fills one by one: ``held = S - min(0, running
    min S)`` from running sums of signed quantities, and a sell scales every
    lot of the open episode by ``held_after / held_before``, so the final
    average is ``sum(q p w) / sum(q w)`` over the episode's buys with
    ``w = exp(L_end - L_buy)``, ``L`` the running sum of the log ratios
    (``w <= 1``).  Only running sums and a hash aggregate are needed.
    """
    keys = list(keys)
    pk = [*keys, "ticker"]
    f = fills.withColumn("_d", signed_qty().cast("long"))
    s = running_sum_min(f, pk, "_d", "_S", "_M", tiebreak=["seq"])
    held = F.col("_S") - F.least(F.lit(0), F.col("_M"))
    s = s.withColumn("_held", held).withColumn("_o", F.struct("ts", "seq"))
    before = F.col("_held") - F.col("_d")
    # log of the scale factor applied by a sell inside an open episode
    ratio = F.when((F.col("_d") < 0) & (F.col("_held") > 0) & (before > 0),
                   F.log(F.col("_held") / before)).otherwise(F.lit(0.0))
    s = running(s.withColumn("_lr", ratio), pk, {"_L": ("sum", "_lr")}, tiebreak=["seq"])
    last = s.groupBy(*pk).agg(
        F.max(F.when(F.col("_held") <= 0, F.col("_o"))).alias("_reset"),
        F.max_by(F.struct("_held", "_L", "price"), "_o").alias("_end"))
    open_ = last.where(F.col("_end._held") > 0)
    ep = s.join(open_, pk).where((F.col("_d") > 0) & (F.col("_reset").isNull() | (F.col("_o") > F.col("_reset"))))
    w = F.exp(F.col("_end._L") - F.col("_L"))
    g = ep.groupBy(*pk).agg(
        F.sum(F.col("_d") * F.col("price") * w).alias("_num"), F.sum(F.col("_d") * w).alias("_den"),
        F.first("_end").alias("_end"))
    return g.select(*pk, F.col("_end._held").cast("long").alias("qty"), (F.col("_num") / F.col("_den")).alias("avg_cost"),
                    F.col("_end.price").alias("last_price"))


def realized_gains(fills: DataFrame, keys=("account_id",)) -> DataFrame:
    """Gain or loss of every sale against the moving average cost of the shares it sells.

    One row for each SELL: ``sold`` shares had a known purchase, ``unmatched``
    had none and gain nothing.  ``avg_cost`` is the average before the sale, NULL
    with no shares held.  Fees are left out.  The average is as in
    :func:`positions`: each buy moves it part of the way to its price, a sale
    leaves it, and selling out starts anew.  Fills that share time and number are
    taken buys first, then by quantity and price.
    """
    pk, order = [*keys, "ticker"], ["seq", "side", "qty", "price"]
    f = running_sum_min(fills.withColumn("_d", signed_qty().cast("long")), pk, "_d", "_S", "_M", tiebreak=order)
    f = f.withColumn("_held", F.col("_S") - F.least(F.lit(0), F.col("_M")))
    f = previous(f, pk, "_held", "_before", tiebreak=order).withColumn("_before", F.coalesce("_before", F.lit(0)))
    left = F.when(F.col("_held") <= 0, F.lit(0.0)).when(F.col("_d") > 0, F.col("_before") / F.col("_held")).otherwise(F.lit(1.0))
    paid = F.when((F.col("_d") > 0) & (F.col("_held") > 0), F.col("_d") * F.col("price") / F.col("_held")).otherwise(F.lit(0.0))
    f = affine_scan(f.withColumn("_left", left).withColumn("_paid", paid), pk, "_left", "_paid", "_avg", tiebreak=order)
    sold = F.least("qty", "_before")
    return f.where(F.col("_d") <= 0).select(
        "seq", *keys, "ticker", "ts", sold.cast("long").alias("sold"), (F.col("qty") - sold).cast("long").alias("unmatched"),
        F.when(F.col("_before") > 0, F.col("_avg")).alias("avg_cost"),
        F.when(sold > 0, sold * (F.col("price") - F.col("_avg"))).otherwise(F.lit(0.0)).alias("gain"))


def audit_fills(fills: DataFrame, starting_cash: float = STARTING_CASH) -> DataFrame:
    """Running cash per account and quantity per (account, ticker), with
    overdraft and oversell flags (fees ignored)."""
    f = fills.withColumn("_dc", -signed_qty() * F.col("price")).withColumn("_d", signed_qty().cast("long"))
    a = running(f, ["account_id"], {"_cash": ("sum", "_dc")}, tiebreak=["seq"])
    b = running(a, ["account_id", "ticker"], {"qty_after": ("sum", "_d")}, tiebreak=["seq"])
    cash = F.lit(float(starting_cash)) + F.col("_cash")
    return b.select("seq", "account_id", "ticker", cash.alias("cash_after"),
                    F.col("qty_after").cast("long"), (cash < 0).alias("overdraft"),
                    (F.col("qty_after") < 0).alias("oversell"))


def slippage(fills: DataFrame, bars: DataFrame) -> DataFrame:
    """What fills cost against the market, per ticker, in basis points of their market value.

    A fill's market price is the close of the latest 1-minute bar of the same
    New York date that had ended by then; fills without one count in
    ``fills`` alone.  Paying more or receiving less than the market is
    positive.
    """
    f = fills.select("ticker", local_date("ts").alias("session"), "ts", "side", "qty", "price")
    b = bars.select("ticker", local_date("ts").alias("session"), (F.col("ts") + F.expr("INTERVAL 1 MINUTE")).alias("end"),
                    F.col("close").alias("market"))
    priced = asof_join(f, b, ["ticker", "session"], ["market"], "ts", "end")
    cost = F.when(F.col("market").isNotNull(), signed_qty() * (F.col("price") - F.col("market")))
    return priced.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("fills"), F.count("market").alias("priced"),
        F.try_divide(10000 * F.sum(cost), F.sum(F.col("qty") * F.col("market"))).alias("slippage_bps"))


def normalize_positions(snapshots: DataFrame) -> DataFrame:
    """Plain upper-case ticker and one usable price per snapshot row."""
    # Snapshot sources differ in which price columns they carry.
    for c in ("last_price", "nominal_price", "market_val"):
        if c not in snapshots.columns:
            snapshots = snapshots.withColumn(c, F.lit(None).cast("double"))
    ticker = F.upper(F.expr("substr(code, instr(code, '.') + 1)"))
    mv = F.when(F.col("qty") == 0, F.lit(0.0)).otherwise(F.try_divide(F.col("market_val"), F.col("qty")))
    price = F.coalesce(F.col("last_price"), F.col("nominal_price"),
                       F.when(F.col("market_val").isNotNull(), mv))
    return snapshots.select("account_id", "snapshot_ts", ticker.alias("ticker"), "qty", price.alias("price"))


def latest_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Rows of each account's latest snapshot."""
    last = snapshots.groupBy("account_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return snapshots.join(last, ["account_id", "snapshot_ts"], "left_semi")


def position_reconciliation(pos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Derived vs broker quantities for accounts with snapshots; differences only."""
    broker = (normalize_positions(latest_snapshot_rows(snapshots))
              .groupBy("account_id", "ticker").agg(F.sum("qty").alias("broker_qty")))
    accts = snapshots.select("account_id").distinct()
    derived = pos.join(accts, "account_id", "left_semi").select(
        "account_id", "ticker", F.col("qty").alias("derived_qty"))
    j = derived.join(broker, ["account_id", "ticker"], "full_outer")
    d, b = F.coalesce("derived_qty", F.lit(0)).cast("long"), F.coalesce("broker_qty", F.lit(0)).cast("long")
    return (j.select("account_id", "ticker", d.alias("derived_qty"), b.alias("broker_qty"), (d - b).alias("diff"))
            .where(F.col("diff") != 0))


def latest_cash(cash: DataFrame) -> DataFrame:
    return cash.groupBy("account_id").agg(F.max(F.struct("snapshot_ts", "cash")).alias("_c")).select(
        "account_id", F.col("_c.cash").alias("cash"))


def account_valuation(pos: DataFrame, cash: DataFrame, bars: DataFrame,
                      default_cash: float = STARTING_CASH) -> DataFrame:
    """Cash plus holdings marked at the latest close (else the last fill
    price, else average cost when that is 0), rounded to cents."""
    p = pos.join(latest_close(bars).select("ticker", "last_close"), "ticker", "left")
    lp = F.when(F.col("last_price") == 0, F.col("avg_cost")).otherwise(F.col("last_price"))
    mark = F.coalesce(F.col("last_close"), lp)
    mv = p.groupBy("account_id").agg(F.sum(F.col("qty") * mark).alias("market_value"))
    c = latest_cash(cash)
    accts = pos.select("account_id").unionByName(cash.select("account_id")).distinct()
    j = accts.join(mv, "account_id", "left").join(c, "account_id", "left")
    cv = F.coalesce(F.col("cash"), F.lit(float(default_cash)))
    m = F.coalesce(F.col("market_value"), F.lit(0.0))
    return j.select("account_id", F.round(cv, 2).alias("cash"), F.round(m, 2).alias("market_value"),
                    F.round(cv + m, 2).alias("total_assets"))


def status_outcome(status="status") -> Column:
    u = F.upper(F.trim(F.col(status)))
    return (F.when(u.contains("FILLED"), F.lit("filled"))
            .when(u.contains("CANCEL") | u.contains("REJECT") | u.contains("FAIL"), F.lit("failed")))


def decide_orders(events: DataFrame, timeout_seconds: int = 20) -> DataFrame:
    """Per order id in ``events``: earliest decisive status within the timeout
    (equal times: filled first); ``unresolved`` with NULL time otherwise."""
    e = events.where(F.col("ts") <= F.col("placed_ts") + F.expr(f"INTERVAL {int(timeout_seconds)} SECONDS"))
    e = e.withColumn("_o", status_outcome()).where(F.col("_o").isNotNull())
    prio = F.when(F.col("_o") == "filled", 0).otherwise(1)
    return e.groupBy("order_id").agg(
        F.min_by(F.struct("_o", "ts"), F.struct("ts", prio)).alias("_d")).select(
        "order_id", F.col("_d._o").alias("outcome"), F.col("_d.ts").alias("decided_ts"))


def order_outcomes(history: DataFrame, status_log: DataFrame, timeout_seconds: int = 20) -> DataFrame:
    """Outcome per distinct order of the history (see :func:`decide_orders`)."""
    ids = history.select("order_id").distinct()
    d = decide_orders(status_log.join(ids, "order_id", "left_semi"), timeout_seconds)
    j = ids.join(d, "order_id", "left")
    return j.select("order_id", F.coalesce("outcome", F.lit("unresolved")).alias("outcome"), "decided_ts")


def audit_orders(intents: DataFrame, history: DataFrame) -> DataFrame:
    """Signals and orders side by side, for each account, ticker, side and bar.

    The bot decides in the minute after a bar ends, so an order placed in minute m
    belongs to the bar of minute m - 1.  ``result`` is ``followed`` with a signal
    and an order, ``missed`` with a signal alone and ``unprompted`` with orders
    alone.  Orders of any status count, repeated records once.
    """
    from barsmith.sources.orders import ORDER_COLUMNS, parse_create_time, plain_ticker

    key = ["account_id", "ticker", "side", "ts"]
    signals = intents.groupBy(*key).agg(F.max("qty").alias("signal_qty"))
    orders = history.select(*ORDER_COLUMNS).distinct().select(
        "account_id", plain_ticker().alias("ticker"), F.col("trd_side").alias("side"),
        (F.date_trunc("minute", parse_create_time()) - F.expr("INTERVAL 1 MINUTE")).alias("ts"), "qty", "dealt_qty")
    orders = orders.groupBy(*key).agg(F.count("*").alias("orders"), F.sum("qty").alias("order_qty"),
                                      F.sum("dealt_qty").alias("filled_qty"))
    result = (F.when(F.col("orders").isNull(), "missed").when(F.col("signal_qty").isNull(), "unprompted")
              .otherwise("followed"))
    return (signals.join(orders, key, "full").withColumn("result", result).fillna(0, ["orders", "order_qty", "filled_qty"])
            .select(*key, "signal_qty", "orders", "order_qty", "filled_qty", "result"))


def reconcile_cash(snapshots: DataFrame, fills: DataFrame) -> DataFrame:
    """Change of each account's cash since its previous snapshot, beside what its fills explain.

    Of several snapshots at one time the largest cash counts.  A fill belongs
    to the first snapshot at or after it; fills after the last snapshot wait
    for the next one, and those up to an account's first explain nothing.
    ``unexplained`` holds fees, deposits and errors, and is 0 below 0.0001.

    The running count of snapshots numbers the spans between them, so one
    aggregate by account and span gathers snapshot and fills together.
    """
    snaps = snapshots.where(F.col("snapshot_ts").isNotNull()).groupBy("account_id", F.col("snapshot_ts").alias("ts")).agg(
        F.max("cash").alias("cash")).withColumn("snap", F.lit(1).cast("long"))
    value = F.col("qty") * F.col("price")
    moves = fills.select("account_id", "ts", "seq", F.when(F.upper("side") == "BUY", -value).otherwise(value).alias("value"))
    events = (moves.withColumn("snap", F.lit(0).cast("long"))
              .unionByName(snaps, allowMissingColumns=True))
    # At equal times fills come first, so that the snapshot includes them.
    events = running(events, ["account_id"], {"upto": ("sum", "snap")}, tiebreak=["snap", "seq"])
    spans = events.groupBy("account_id", (F.col("upto") - F.col("snap")).alias("span")).agg(
        F.max(F.when(F.col("snap") == 1, F.col("ts"))).alias("snapshot_ts"), F.max("cash").alias("cash"),
        F.count_if(F.col("snap") == 0).alias("fills"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("traded"))
    ends = spans.where(F.col("snapshot_ts").isNotNull()).withColumn("state", F.struct("snapshot_ts", "cash"))
    ends = previous(ends, ["account_id"], "state", "before", ts="snapshot_ts").where(F.col("before").isNotNull())
    change = F.col("cash") - F.col("before.cash")
    rest = change - F.col("traded")
    return ends.select("account_id", "snapshot_ts", F.col("before.snapshot_ts").alias("prev_ts"), change.alias("change"),
                       "fills", "traded", F.when(F.abs(rest) < 0.0001, 0.0).otherwise(rest).alias("unexplained"))


def daily_order_activity(history: DataFrame) -> DataFrame:
    """Orders per account and New York day by outcome and side."""
    from barsmith.sources.orders import ORDER_COLUMNS

    h = history.select(*ORDER_COLUMNS).distinct()
    st = F.upper(F.col("order_status"))
    side = F.upper(F.col("trd_side"))
    return h.groupBy("account_id", F.to_date(F.substring("create_time", 1, 10)).alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(st == "FILLED_ALL").alias("filled"),
        F.count_if(st == "FILLED_PART").alias("partial"),
        F.count_if(st.contains("CANCEL")).alias("cancelled"),
        F.count_if(st.contains("FAIL")).alias("failed"),
        F.count_if(side == "BUY").alias("buys"),
        F.count_if(side == "SELL").alias("sells"),
        F.sum("dealt_qty").cast("long").alias("filled_qty"))


def walk_forward_folds(bars: DataFrame, test_days: int, embargo_days: int = 0, tz: str = NY) -> DataFrame:
    """Number all sessions (all tickers together) from 0 in date order; session
    i is in fold ``i div (T+E) + 1`` when ``i mod (T+E) < T``, else embargo.
    The window runs over the distinct-session table only."""
    per = test_days + embargo_days
    s = bars.select(local_date("ts", tz).alias("session")).distinct()
    i = F.row_number().over(Window.orderBy("session")) - 1
    s = s.withColumn("_i", i)
    fold = F.when(F.col("_i") % per < test_days, (F.floor(F.col("_i") / per) + 1).cast("int"))
    return s.select("session", fold.alias("fold"))


def signal_exits(entries: DataFrame, drive: DataFrame, keys=("ticker",)) -> DataFrame:
    """Without barriers each bear cross sells every entry since the previous
    bear cross (1 share each unless ``qty`` is given); no entries, no row.

    Each driving row carries the running count of bear crosses (an exact
    chunked running sum); entries are grouped by the next cross number.
    """
    keys = list(keys)
    d = drive.select(*keys, "ts", "bear", "price").withColumn("_b", F.col("bear").cast("long"))
    d = running(d, keys, {"_nb": ("sum", "_b")})
    qty = F.col("qty") if "qty" in entries.columns else F.lit(1).cast("long")
    e = entries.select(*keys, "ts", qty.alias("_q")).join(d.select(*keys, "ts", "_nb"), [*keys, "ts"])
    sold = e.groupBy(*keys, (F.col("_nb") + 1).alias("_nb")).agg(F.sum("_q").alias("qty"))
    crosses = d.where(F.col("bear")).select(*keys, "ts", "_nb", "price")
    return crosses.join(sold, [*keys, "_nb"]).select(*keys, "ts", F.col("qty").cast("long"), "price")
