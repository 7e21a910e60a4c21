"""A folder of tables that are kept current day by day.

Each update writes the days it changes as a new version and then names them in
``commits``.  Readers take every day from its newest committed version, so an
update is seen as a whole or not at all, untouched days stay as they are, and no
file is ever changed or removed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.sources.bars import _fs

#: Tables of the store, with the order of their rows inside a day.
TABLES = {
    "bars": ("ticker string, ts timestamp, open double, high double, low double, close double, volume double, "
             "transactions long", ["ticker", "ts"]),
    "daily_features": ("ticker string, open double, close double, high double, low double, volume long, return double, "
                       "hl_range double, vwap double, intraday_vol double", ["ticker"]),
    "rejected": ("ticker string, ts timestamp, open double, high double, low double, close double, volume double, "
                 "transactions long, source_file string, delivered date, reason string", ["ticker", "ts"]),
}


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def stored_days(spark: SparkSession, store: str, table: str) -> dict[dt.date, str]:
    """The newest committed version of each day of a table; calendar days bound its size."""
    if not _exists(spark, f"{store}/commits"):
        return {}
    commits = spark.read.schema("table string, date date, version string").parquet(f"{store}/commits")
    rows = commits.where(F.col("table") == table).groupBy("date").agg(F.max("version").alias("version")).collect()
    return {r.date: r.version for r in rows}


def read_stored(spark: SparkSession, store: str, table: str, days: Iterable[dt.date] | None = None) -> DataFrame:
    """Current rows of a table with their ``date``, of all days or of ``days`` only."""
    versions = stored_days(spark, store, table)
    chosen = versions if days is None else set(days) & set(versions)
    paths = [f"{store}/{table}/version={versions[day]}/date={day}" for day in sorted(chosen)]
    schema = TABLES[table][0] + ", date date"
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema + ", version string").option("basePath", f"{store}/{table}").parquet(*paths)
    return rows.drop("version")


def replace_days(store: str, tables: dict[str, tuple[DataFrame, list[dt.date]]]) -> None:
    """Write whole days of several tables and commit them together.

    ``tables`` maps a table's name to its new rows with their ``date`` and to the
    days they replace; a day without rows is not allowed.  Rows are dealt out by
    ranges, so several tasks write a large day and Parquet statistics prune it.
    """
    tables = {name: found for name, found in tables.items() if found[1]}
    if not tables:
        return
    spark = next(iter(tables.values()))[0].sparkSession
    latest = max((v for t in TABLES for v in stored_days(spark, store, t).values()), default="00000000")
    version = f"{int(latest[:8]) + 1:08d}-{uuid.uuid4().hex[:8]}"
    for name, (rows, _) in tables.items():
        order = ["date", *TABLES[name][1]]
        (rows.repartitionByRange(*order).sortWithinPartitions(*order)
         .write.partitionBy("date").parquet(f"{store}/{name}/version={version}"))
    days = [(name, day, version) for name, (_, changed) in tables.items() for day in changed]
    # One file, which appears when the write is complete.
    (spark.createDataFrame(days, "table string, date date, version string").coalesce(1)
     .write.mode("append").parquet(f"{store}/commits"))
