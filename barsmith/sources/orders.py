"""The bot's order history: fills, appends and typed reads."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions.time import NY

ORDER_COLUMNS = ["order_id", "account_id", "code", "trd_side", "order_type", "order_status",
                 "qty", "price", "dealt_qty", "dealt_avg_price", "last_err_msg", "create_time"]

ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("account_id", T.LongType()),
    T.StructField("code", T.StringType()), T.StructField("trd_side", T.StringType()),
    T.StructField("order_type", T.StringType()), T.StructField("order_status", T.StringType()),
    T.StructField("qty", T.LongType()), T.StructField("price", T.DoubleType()),
    T.StructField("dealt_qty", T.LongType()), T.StructField("dealt_avg_price", T.DoubleType()),
    T.StructField("last_err_msg", T.StringType()), T.StructField("create_time", T.StringType()),
])


def parse_create_time(c="create_time", tz: str = NY) -> Column:
    """``yyyy-MM-dd HH:mm:ss  |  SSS ms`` or ``yyyy-MM-dd HH:mm:ss.SSS`` (New
    York wall time) to a UTC instant."""
    c = F.col(c) if isinstance(c, str) else c
    base = F.try_to_timestamp(F.substring(c, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss"))
    ms_bar = F.regexp_extract(c, r"\|\s*(\d+)\s*ms", 1)
    frac = F.regexp_extract(c, r"^.{19}\.(\d+)", 1)
    ms = (F.when(ms_bar != "", ms_bar.cast("long"))
          .when(frac != "", F.rpad(F.substring(frac, 1, 3), 3, "0").cast("long"))
          .otherwise(F.lit(0)))
    local = F.timestamp_micros(F.unix_micros(base) + ms * 1000)
    return F.to_utc_timestamp(local, tz)


def plain_ticker(code: str = "code") -> Column:
    """Text after the first '.', or the whole code without one, upper-cased."""
    return F.upper(F.expr(f"substr({code}, instr({code}, '.') + 1)"))


def order_fills(history: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct filled records as fills: account_id, seq, ts, ticker, side, qty, price.

    ``dedupe=False`` skips the exact-repeat removal (streams drop repeats
    within a watermark instead)."""
    h = history.select(*ORDER_COLUMNS)
    h = h.distinct() if dedupe else h
    h = h.where(F.upper("order_status").contains("FILLED") & (F.col("dealt_qty") > 0))
    return h.select("account_id", F.col("order_id").alias("seq"),
                    parse_create_time("create_time").alias("ts"),
                    plain_ticker("code").alias("ticker"), F.col("trd_side").alias("side"),
                    F.col("dealt_qty").alias("qty"), F.col("dealt_avg_price").alias("price"))


def read_order_history(spark: SparkSession, path: str) -> DataFrame:
    """The JSON-array history file(s) as a typed table; missing means empty.
    Adds ``created_ts`` parsed from ``create_time``."""
    if not _exists(spark, path):
        df = spark.createDataFrame([], ORDER_SCHEMA)
    else:
        df = spark.read.schema(ORDER_SCHEMA).option("multiLine", True).json(path)
    return df.select(*ORDER_COLUMNS, parse_create_time("create_time").alias("created_ts"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _array_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of one JSON array that holds a task's records."""
    lead = "["
    for batch in batches:
        lines = []
        for record in batch.column("value").to_pylist():
            lines.append(lead + record)
            lead = ","
        yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["value"])
    if lead == ",":
        yield pa.RecordBatch.from_arrays([pa.array(["]"])], ["value"])


def append_orders(batch: DataFrame, path: str) -> None:
    """Append order records to the history folder as new JSON-array files.

    Earlier files are never rewritten; each task of an append writes one file
    holding one JSON array of its records (the bot's own file format).
    """
    records = batch.select(F.to_json(F.struct(*ORDER_COLUMNS), {"ignoreNullFields": "false"}).alias("value"))
    records.mapInArrow(_array_lines, "value string").write.mode("append").text(path)
