"""Raw minute bars: import, validation, cleaning, quality report and scans.

Raw rows arrive as daily CSV files (``.../YYYY/MM/YYYY-MM-DD.csv[.gz]``) with
epoch-nanosecond ``window_start``.  A day's file may carry late rows and
corrections for earlier days, whole files may be delivered twice, and prices
can be NULL or NaN.  ``clean_bars`` turns that into one trusted bar per
``(ticker, ts)``: the row from the latest delivery wins.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions.numeric import nan_to_null
from barsmith.functions.time import local_date, ns_to_ts, utc_date

# Column order of the delivered CSV files (prices are open, close, high, low).
RAW_CSV_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("transactions", T.LongType()),
])

BAR_COLUMNS = ["ticker", "ts", "open", "high", "low", "close", "volume"]
CLEAN_COLUMNS = BAR_COLUMNS + ["transactions"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
STORED_COLUMNS = ["ticker", "volume", "open", "close", "high", "low",
                  "window_start", "transactions", "date"]


def delivery_date(source_file) -> Column:
    """The ``YYYY-MM-DD`` delivery day in a file path, NULL when absent."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    d = F.regexp_extract(c, r"(\d{4}-\d{2}-\d{2})\.csv(\.gz)?$", 1)
    return F.when(d != "", F.to_date(d))


def normalize_ticker(c="ticker") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def normalize_raw(raw: DataFrame) -> DataFrame:
    """Trim and upper-case tickers, convert time, turn NaN into NULL.

    Keeps ``source_file`` (as ``delivered`` date too) when present.
    """
    cols = [normalize_ticker("ticker").alias("ticker"),
            ns_to_ts("window_start").alias("ts")]
    cols += [nan_to_null(c).alias(c) for c in PRICE_COLUMNS + ["volume"]]
    cols.append(F.col("transactions").cast("long").alias("transactions"))
    if "source_file" in raw.columns:
        cols += [F.col("source_file"), delivery_date("source_file").alias("delivered")]
    else:
        cols.append(F.lit(None).cast("date").alias("delivered"))
    return raw.select(*cols)


def invalid_reason(df: DataFrame) -> Column:
    """Comma-separated reasons a normalized bar is unusable, NULL when valid."""
    checks = [
        (F.col("open").isNull(), "null_open"),
        (F.col("high").isNull(), "null_high"),
        (F.col("low").isNull(), "null_low"),
        (F.col("close").isNull(), "null_close"),
        (F.col("high") < F.col("low"), "high_below_low"),
        (F.col("volume").isNull(), "null_volume"),
        (F.col("volume") < 0, "negative_volume"),
    ]
    parts = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in checks]
    r = F.concat_ws(",", *parts)
    return F.when(r != "", r)


def is_valid(df: DataFrame) -> Column:
    """True for a normalized bar with all prices, high >= low and a
    non-negative volume."""
    return (F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull()
            & F.col("close").isNotNull() & (F.col("high") >= F.col("low"))
            & F.col("volume").isNotNull() & (F.col("volume") >= 0))


def quarantine_bars(raw: DataFrame) -> DataFrame:
    """Normalized raw rows that fail validation, with a ``reason``."""
    n = normalize_raw(raw)
    return n.withColumn("reason", invalid_reason(n)).where(F.col("reason").isNotNull())


def _pick_latest(valid: DataFrame) -> DataFrame:
    """One row per (ticker, ts): latest delivery, then the greatest
    (volume, close, open, high, low, transactions), NULLs lowest.

    A hash aggregate over ``max(struct)`` combines map-side, so repeated
    deliveries shrink before the shuffle and no key is sorted as a whole.
    """
    best = F.max(F.struct(
        F.col("delivered").alias("d"), "volume", "close", "open", "high", "low",
        "transactions")).alias("b")
    return (valid.groupBy("ticker", "ts").agg(best)
            .select("ticker", "ts", "b.open", "b.high", "b.low", "b.close",
                    "b.volume", "b.transactions"))


def clean_bars(raw: DataFrame) -> DataFrame:
    """Validated, normalized, deduplicated bars: one row per (ticker, ts).

    Columns: ticker, ts, open, high, low, close, volume, transactions.
    Invalid rows never reach the result; see :func:`quarantine_bars`.
    """
    n = normalize_raw(raw)
    return _pick_latest(n.where(is_valid(n)))


def working_bars(bars: DataFrame) -> DataFrame:
    """The seven working columns of clean bars."""
    return bars.select(*BAR_COLUMNS)


def bar_quality_report(raw: DataFrame) -> DataFrame:
    """Defect counts per normalized ticker for a raw delivery.

    Two aggregations keyed by ticker and (ticker, ts, row) combine map-side;
    the per-row duplicate count keys on the whole row, so a hot ticker is
    spread over many keys before the final per-ticker sum.
    """
    nt = normalize_ticker("ticker")
    ts = ns_to_ts("window_start")
    cols_all = ["ticker", "volume", "open", "close", "high", "low",
                "window_start", "transactions", "source_file"]
    # NaN == NaN and NULL == NULL for the duplicate test: group on the raw
    # values (Spark groups NaN with NaN and NULL with NULL).
    per_row = (raw.select(*cols_all)
               .groupBy(*cols_all).agg(F.count("*").alias("n")))
    repeats = (per_row.groupBy(normalize_ticker("ticker").alias("ticker"))
               .agg(F.sum(F.col("n") - 1).alias("repeat_rows")))

    # Rows of one key that differ outside source_file (raw ticker text
    # included); NaN groups with NaN and NULL with NULL.
    content = ["ticker", "volume", "open", "close", "high", "low",
               "window_start", "transactions"]
    per_key = (raw.select(nt.alias("key"), ts.alias("ts"), *content)
               .groupBy("key", "ts")
               .agg(F.count_distinct(F.struct(*content)).alias("v")))
    conflicts = (per_key.where(F.col("v") > 1)
                 .groupBy(F.col("key").alias("ticker"))
                 .agg(F.count("*").alias("conflict_keys")))

    def isbad(c):
        return F.col(c).isNull() | F.isnan(F.col(c))

    late = delivery_date("source_file") > local_date(ts)
    base = (raw.groupBy(nt.alias("ticker"))
            .agg(F.count("*").alias("rows"),
                 F.count_if(isbad("open") | isbad("high") | isbad("low") | isbad("close")).alias("null_price_rows"),
                 F.count_if(F.col("volume").isNull()).alias("null_volume_rows"),
                 F.count_if(F.col("high") < F.col("low")).alias("bad_range_rows"),
                 F.count_if(F.col("volume") == 0).alias("zero_volume_rows"),
                 F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
                 F.count_if(F.col("ticker") != nt).alias("odd_ticker_rows")))
    return (base.join(repeats, "ticker", "left").join(conflicts, "ticker", "left")
            .select("ticker", "rows",
                    F.coalesce("repeat_rows", F.lit(0)).cast("long").alias("repeat_rows"),
                    F.coalesce("conflict_keys", F.lit(0)).cast("long").alias("conflict_keys"),
                    "null_price_rows", "null_volume_rows", "bad_range_rows",
                    "zero_volume_rows", "late_rows", "odd_ticker_rows"))


# ----------------------------------------------------------------------------
# Scans


def raw_in_range(raw: DataFrame, start, end) -> DataFrame:
    """Raw rows whose bar time falls in ``[start, end)`` (UTC), written on
    ``window_start`` itself so the predicate reaches the Parquet scan.

    ``ts = floor(window_start / 1000)`` microseconds, so ``ts >= s`` exactly
    when ``window_start >= 1000 * s`` (and likewise for ``end``); all
    deliveries of a kept (ticker, ts) stay, so cleaning is unchanged.
    """
    import datetime as dt

    def ns(x):
        t = x if isinstance(x, dt.datetime) else dt.datetime.fromisoformat(str(x))
        if t.tzinfo is None:
            t = t.replace(tzinfo=dt.timezone.utc)
        return int(round(t.timestamp() * 1_000_000)) * 1000

    return raw.where((F.col("window_start") >= F.lit(ns(start))) & (F.col("window_start") < F.lit(ns(end))))


def scan_bars(bars: DataFrame, tickers, start, end) -> DataFrame:
    """Working bars of the requested tickers with ``start <= ts < end``.

    ``tickers`` is a list of symbols or a one-column DataFrame of them (for
    long request lists); matching upper-cases the request.  ``start`` and
    ``end`` are UTC instants (``datetime`` or text).  The range filter is
    written on ``ts`` so Parquet statistics and date partitions prune it.
    """
    rng = (F.col("ts") >= F.lit(start).cast("timestamp")) & (F.col("ts") < F.lit(end).cast("timestamp"))
    if "date" in bars.columns:
        # A table partitioned by UTC date: the same range on the partition
        # column prunes whole folders.
        rng = rng & F.col("date").between(utc_date(F.lit(start).cast("timestamp")),
                                          utc_date(F.lit(end).cast("timestamp")))
    b = bars.where(rng)
    if isinstance(tickers, DataFrame):
        req = tickers.select(F.upper(F.col(tickers.columns[0])).alias("ticker")).distinct()
        b = b.join(req, "ticker", "left_semi")
    else:
        wanted = sorted({str(t).upper() for t in tickers})
        if not wanted:
            return b.where(F.lit(False)).select(*BAR_COLUMNS)
        b = b.where(F.col("ticker").isin(wanted))
    return b.select(*BAR_COLUMNS)


# ----------------------------------------------------------------------------
# Import of CSV files


def read_bar_files(spark: SparkSession, paths: Iterable[str] | str) -> DataFrame:
    """Read delivered CSV files (plain or gzip) with the fixed schema.

    ``paths`` are files, globs or folders; folders are searched recursively
    for ``*.csv`` and ``*.csv.gz``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        return spark.createDataFrame([], RAW_CSV_SCHEMA)
    return (spark.read.schema(RAW_CSV_SCHEMA)
            .option("header", True).option("enforceSchema", False)
            .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv*")
            .option("nanValue", "NaN").option("mode", "FAILFAST")
            .csv(paths))


def to_stored(raw: DataFrame, exact: bool = False) -> DataFrame:
    """Raw CSV rows as stored: UTC timestamp, NaN prices as NULL, date key.
    Ticker text is kept exactly as delivered.  ``exact`` stores prices as
    ``decimal(18,6)`` and volume as a whole number."""
    ts = ns_to_ts("window_start")
    price_t = "decimal(18,6)" if exact else "double"
    vol = nan_to_null("volume")
    return raw.select(
        "ticker", (F.round(vol).cast("long") if exact else vol).alias("volume"),
        *[nan_to_null(c).cast(price_t).alias(c) for c in ["open", "close", "high", "low"]],
        ts.alias("window_start"), F.col("transactions").cast("long").alias("transactions"),
        utc_date(ts).alias("date"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _table_parts(spark: SparkSession, path: str) -> tuple[dict[int, list[str]], int]:
    """Finished parts of a bar table by generation, and the highest generation begun (-1: none)."""
    fs, top = _fs(spark, path)
    folders = lambda p: [st.getPath() for st in fs.listStatus(p) if st.isDirectory()] if fs.exists(p) else []
    finished, highest = {}, -1
    for generation in folders(top):
        if generation.getName().startswith("generation="):
            number = int(generation.getName().split("=", 1)[1])
            highest = max(highest, number)
            parts = [str(p) for p in folders(generation) if fs.exists(_fs(spark, f"{p}/_SUCCESS")[1])]
            if parts:
                finished[number] = parts
    return finished, highest


def read_bar_table(spark: SparkSession, path: str) -> DataFrame:
    """The current content of a bar table: the finished parts of its newest generation."""
    finished, _ = _table_parts(spark, path)
    if not finished:
        return spark.createDataFrame([], STORED_SCHEMA)
    parts = finished[max(finished)]
    table = spark.read.schema(STORED_SCHEMA).option("basePath", os.path.dirname(parts[0])).parquet(*parts)
    return table.select(*STORED_COLUMNS)


def write_bars(stored: DataFrame, path: str, replace: bool = False, part: str | None = None) -> None:
    """Append to (or replace) the bar table, partitioned by UTC date.

    The table folder holds generations, and these hold one part for each
    write.  Append adds a part to the newest generation; replace starts a new
    one, so earlier files are never deleted.  Reads see finished parts only,
    so a write that fails changes nothing.  A named ``part`` that is already
    finished is not written again.

    Rows are split into ranges of date, ticker and time, so a large date is
    written by several tasks and Parquet statistics prune all three.
    """
    finished, highest = _table_parts(stored.sparkSession, path)
    generation = highest + 1 if replace or not finished else max(finished)
    folder = f"{path.rstrip('/')}/generation={generation}/part={part or uuid.uuid4().hex[:12]}"
    if part and any(done.endswith("/part=" + part) for done in finished.get(generation, [])):
        return
    order = ["date", "ticker", "window_start"]
    (stored.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("append").partitionBy("date").parquet(folder))


def _existing(spark: SparkSession, patterns: list[str]) -> list[str]:
    """Keep only glob patterns that match at least one file."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in patterns:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        st = fs.globStatus(path)
        if st is not None and len(st) > 0:
            out.append(p)
    return out


STORED_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("volume", T.DoubleType()),
    T.StructField("open", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("transactions", T.LongType()),
    T.StructField("date", T.DateType()),
])


def import_bar_files(spark: SparkSession, root: str, table_path: str, mode: str = "append",
                     patterns: list[str] | None = None) -> DataFrame:
    """Import every ``*.csv``/``*.csv.gz`` below ``root`` (or below the
    folders in ``patterns``) into the bar table.

    ``mode`` is ``append`` (adds rows; a rerun duplicates them, as delivered)
    or ``replace`` (empties the table first).  Returns the stored table.
    """
    if mode not in ("append", "replace"):
        raise ValueError("mode must be 'append' or 'replace'")
    pats = _existing(spark, patterns if patterns is not None else [root])
    raw = read_bar_files(spark, pats) if pats else spark.createDataFrame([], RAW_CSV_SCHEMA)
    write_bars(to_stored(raw), table_path, replace=(mode == "replace"))
    return read_bar_table(spark, table_path)


def month_folders(as_of: _dt.date, months: int) -> list[str]:
    """``YYYY/MM`` of the ``months`` calendar months ending with ``as_of``'s."""
    out = []
    y, m = as_of.year, as_of.month
    for _ in range(months):
        out.append(f"{y:04d}/{m:02d}")
        m -= 1
        if m == 0:
            y, m = y - 1, 12
    return out


def recent_month_globs(root: str, as_of: _dt.date, months: int) -> list[str]:
    """File patterns for the last ``months`` months; 0 means files directly
    under ``root``."""
    r = root.rstrip("/")
    if months <= 0:
        return [f"{r}/*.csv", f"{r}/*.csv.gz"]
    return [f"{r}/{ym}" for ym in month_folders(as_of, months)]


def import_recent_months(spark: SparkSession, root: str, table_path: str,
                         as_of: _dt.date, months: int, mode: str = "replace") -> DataFrame:
    """Import only the last ``months`` month folders; missing months are skipped."""
    return import_bar_files(spark, root, table_path, mode,
                            patterns=recent_month_globs(root, as_of, months))


# ----------------------------------------------------------------------------
# Upsert of a later delivery


def upsert_bars(existing: DataFrame, batch_raw: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Merge a later raw delivery into a clean bar table.

    Keys present among the batch's valid rows take the batch's chosen row;
    other keys keep the existing row.  Rerunning with the same batch gives
    the same table.  Invalid batch rows are left out; with ``quarantine``,
    they are written to that new folder with their reason.
    """
    if quarantine is not None:
        quarantine_bars(batch_raw).write.parquet(quarantine)
    fresh = clean_bars(batch_raw)
    kept = existing.join(fresh.select("ticker", "ts"), ["ticker", "ts"], "left_anti")
    return kept.select(*CLEAN_COLUMNS).unionByName(fresh.select(*CLEAN_COLUMNS))


def new_bars(bars: DataFrame, existing: DataFrame) -> DataFrame:
    """Clean bars whose (ticker, ts) the existing table does not hold yet."""
    return bars.join(existing.select("ticker", "ts"), ["ticker", "ts"], "left_anti")


def export_table(df: DataFrame, path: str, fmt: str = "csv", mode: str = "errorifexists") -> None:
    """Write any result as CSV with a header or as JSON lines (refuses an
    existing path unless another ``mode`` is given)."""
    w = df.write.mode(mode)
    if fmt == "csv":
        w.option("header", True).csv(path)
    elif fmt == "json":
        w.json(path)
    elif fmt == "parquet":
        w.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt}")
