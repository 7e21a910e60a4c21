"""Trade alerts and the whole live path on streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsmith.functions.time import NY, local_date, market_phase
from barsmith.operators.joins import with_pause_state
from barsmith.streaming.orders import write_batch_once


def alert_filter(signals: DataFrame, flags: DataFrame, holidays: DataFrame, tz: str = NY) -> DataFrame:
    """Signals not paused, in the regular phase and on a trading day, with a
    one-line message.  Takes a batch, or one micro-batch of a stream."""
    s = with_pause_state(signals, flags)
    full = F.broadcast(holidays.where(~F.col("early_close")).select(F.col("holiday_date").alias("_hd")))
    s = s.withColumn("_d", local_date("ts", tz))
    s = s.join(full, s["_d"] == full["_hd"], "left_anti")
    s = s.where(~F.col("paused") & (market_phase("ts", tz) == "regular") & F.dayofweek("_d").between(2, 6))
    msg = F.format_string("%s signal: %s at %.4f", F.col("side"), F.col("ticker"), F.col("price"))
    return s.select("ticker", "ts", "side", "price", msg.alias("message"))


def start_alerts(signals: DataFrame, flags: DataFrame, holidays: DataFrame, path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append alerts as JSON lines, one folder per micro-batch (each alert once)."""
    def write(df, batch_id):
        df = df.persist()
        write_batch_once(alert_filter(df, flags, holidays), f"{path}/batch_id={batch_id}", "json")
        df.unpersist()

    w = signals.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return w.start()


def start_live_decision(spark: SparkSession, signals: DataFrame, cash: DataFrame, snapshots: DataFrame,
                        flags: DataFrame, holidays: DataFrame, lists: DataFrame, path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Whole live path per micro-batch: signals are checked against the
    balance and holdings of the accounts that trade their ticker (order intents)
    and the ones
    allowed by the pause switch and the calendar become alerts.  Both tables
    are appended under ``path`` (``intents``, ``alerts``), tagged by batch."""
    from barsmith.plans.live import order_intents

    def write(df, batch_id):
        # One folder per batch and table; a replayed batch already committed
        # is skipped.
        df = df.persist()
        write_batch_once(order_intents(df, cash, snapshots, lists), f"{path}/intents/batch_id={batch_id}")
        write_batch_once(alert_filter(df, flags, holidays), f"{path}/alerts/batch_id={batch_id}")
        df.unpersist()

    w = signals.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return w.start()
