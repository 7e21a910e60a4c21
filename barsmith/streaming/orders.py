"""Order outcomes and positions kept current from streams."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from barsmith.operators.ledger import status_outcome
from barsmith.sources.orders import ORDER_COLUMNS, order_fills


def stream_order_outcomes(events: DataFrame, timeout_seconds: int = 20, lateness: str = "30 seconds",
                          idle: str = "1 day") -> DataFrame:
    """Per order, the outcome of its status events within the timeout of
    their placement, emitted once when the order has had no event for ``idle``.

    An order may be placed again under its id, so ``idle`` must cover the
    longest pause before that; where ids are never used again, the timeout is
    enough.  Events after the timeout decide nothing, but their order still
    gets its row.
    """
    o = status_outcome()
    in_time = F.col("ts") <= F.col("placed_ts") + F.expr(f"INTERVAL {int(timeout_seconds)} SECONDS")
    order = F.struct("ts", F.when(o == "filled", 0).otherwise(1))
    g = events.withWatermark("ts", lateness).groupBy("order_id", F.session_window("ts", idle)).agg(
        F.min_by(F.struct(o.alias("o"), F.col("ts").alias("t")), F.when(o.isNotNull() & in_time, order)).alias("d"))
    return g.select("order_id", F.coalesce(F.col("d.o"), F.lit("unresolved")).alias("outcome"),
                    F.col("d.t").alias("decided_ts"))


POSITION_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("ticker", T.StringType()),
    T.StructField("qty", T.LongType()), T.StructField("avg_cost", T.DoubleType()),
    T.StructField("last_price", T.DoubleType()),
])
_STATE = T.StructType([T.StructField("s", T.StringType())])


#: Microseconds of fills that a position's state keeps one by one, to put late ones in their place.
LATE_MICROS = 3_600_000_000


def _apply_fills(position: list, fills: list) -> list:
    """``[held, average cost, last price]`` after ``fills`` in their order."""
    held, avg, last = position
    for _, _, side, qty, price in fills:
        if side == "BUY":
            avg = (avg * held + qty * price) / (held + qty)
            held += qty
        else:
            held -= qty
            if held <= 0:
                held, avg = 0, 0.0
        last = price
    return [held, avg, last]


def _update_positions(key, batches, state):
    """Positions of one account after its new fills, a row for each ticker filled.

    The state holds, by ticker, the position before the latest hour of fills and
    those fills, so a late fill is applied at its own (ts, seq).  With a ticker in
    the key, all fills are of that ticker.
    """
    account, *only = key
    tickers = json.loads(state.get[0]) if state.exists else {}
    new = {}
    for pdf in batches:
        for ticker, ts, seq, side, q, p in zip(only * len(pdf) if only else pdf["ticker"], pdf["ts"], pdf["seq"],
                                               pdf["side"], pdf["qty"], pdf["price"]):
            new.setdefault(ticker, []).append([pd.Timestamp(ts).value // 1000, int(seq), str(side).upper(), int(q), float(p)])
    rows = []
    for ticker, fills in new.items():
        settled, recent = tickers.get(ticker, ([0, 0.0, None], []))
        recent = sorted(recent + fills, key=lambda fill: fill[:2])
        rows.append((account, ticker, *_apply_fills(settled, recent)))
        cut = recent[-1][0] - LATE_MICROS
        tickers[ticker] = [_apply_fills(settled, [fill for fill in recent if fill[0] < cut]),
                           [fill for fill in recent if fill[0] >= cut]]
    state.update((json.dumps(tickers),))
    yield pd.DataFrame(rows, columns=POSITION_SCHEMA.fieldNames())


def stream_positions(history: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Position updates per (account, ticker) from a stream of order records.

    Exact repeats within the lateness are dropped, filled records become
    fills, and each account's state is kept across batches in the checkpoint.
    Emits the current position of every (account, ticker) touched by a batch.
    """
    h = history.withColumn("_cts", F.to_timestamp(F.substring("create_time", 1, 19)))
    h = h.withWatermark("_cts", lateness).dropDuplicatesWithinWatermark(ORDER_COLUMNS)
    f = order_fills(h.select(*ORDER_COLUMNS), dedupe=False)
    return f.groupBy("account_id").applyInPandasWithState(
        _update_positions, POSITION_SCHEMA, _STATE, "update", GroupStateTimeout.NoTimeout)


def write_batch_once(df: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Write a micro-batch's rows to ``folder`` unless a committed copy exists."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/_SUCCESS")
    if done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        return
    df.write.mode("append").format(fmt).save(folder)


def start_changelog(updates: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each batch's updated rows, tagged with the batch id, to a
    Parquet changelog; the latest row per key is the current state."""
    def write(df, batch_id):
        # One folder per batch; a replayed batch whose folder was committed
        # is skipped, so it is not written twice.
        write_batch_once(df, f"{path}/batch_id={batch_id}")

    w = updates.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("update")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return w.start()


def current_positions(spark, path: str) -> DataFrame:
    """Latest row per (account, ticker) of the changelog, open positions only."""
    from pyspark.sql import Window

    c = spark.read.parquet(path)
    w = Window.partitionBy("account_id", "ticker").orderBy(F.col("batch_id").desc())
    latest = c.withColumn("_k", F.row_number().over(w)).where("_k = 1")
    return latest.where(F.col("qty") > 0).select("account_id", "ticker", "qty", "avg_cost", "last_price")
