"""5-minute bars maintained from a stream of 1-minute bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsmith.functions.time import bucket_start


def stream_resample(bars: DataFrame, interval_seconds: int = 300, watermark: str = "10 minutes") -> DataFrame:
    """Resampled OHLCV from a stream of clean 1-minute bars.

    Repeated (ticker, ts) rows within the watermark are dropped; a bucket is
    emitted once, in append mode, when the watermark passes its end.  Bars
    behind the watermark may be dropped.
    """
    b = bars.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(["ticker", "ts"])
    b = b.withColumn("bucket", bucket_start("ts", interval_seconds))
    g = b.groupBy("ticker", F.window("ts", f"{interval_seconds} seconds")).agg(
        F.min_by("open", "ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"), F.sum("volume").alias("volume"))
    return g.select("ticker", F.col("window.start").alias("ts"), "open", "high", "low", "close", "volume")


def start_resample(bars: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                   interval_seconds: int = 300, watermark: str = "10 minutes") -> StreamingQuery:
    """Run :func:`stream_resample` into a Parquet table."""
    w = (stream_resample(bars, interval_seconds, watermark).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return w.start(path)
