"""The bot's text logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.series import forward_fill

LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")
LINE = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) - (DEBUG|INFO|WARNING|ERROR|CRITICAL) - (?s)(.*)$"


#: Lines of one log file that are scanned together when lines are matched with the entry they follow.
BLOCK_LINES = 1 << 16


def _log_time(line):
    """New York wall time of a shaped line; an impossible date gives null."""
    t = F.regexp_extract(line, LINE, 1)
    return F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss,SSS")).cast("timestamp_ntz")


def filter_logs(lines: DataFrame, levels=("INFO", "ERROR", "CRITICAL"), col: str = "value") -> DataFrame:
    """Lines containing any of ``levels`` anywhere (case-sensitive), split
    into ``log_time`` (New York wall time), ``level`` and ``message`` when
    shaped ``time - LEVEL - message``; other kept lines keep the whole text
    as message.  An impossible date gives a null time."""
    v = F.col(col)
    keep = reduce(lambda a, b: a | b, [v.contains(lv) for lv in levels])
    shaped = v.rlike(LINE)
    keys = [c for c in ("log_file", "line_no") if c in lines.columns]
    return lines.where(keep).select(
        *keys,
        F.when(shaped, _log_time(v)).alias("log_time"),
        F.when(shaped, F.regexp_extract(v, LINE, 2)).alias("level"),
        F.when(shaped, F.regexp_extract(v, LINE, 3)).otherwise(v).alias("message"))


def log_incidents(lines: DataFrame, levels=("ERROR", "CRITICAL"), block_lines: int = BLOCK_LINES) -> DataFrame:
    """Entries of ``levels`` with the lines that follow them, such as tracebacks.

    A line shaped ``time - LEVEL - message`` starts an entry; all other lines
    of ``lines (log_file, line_no, value)`` belong to the latest entry before
    them, or to none.  ``details`` joins an entry's further lines with line
    feeds.  Long files are scanned in blocks of ``block_lines``.
    """
    v = F.col("value")
    entry = F.struct("line_no", F.regexp_extract(v, LINE, 2).isin(*levels).alias("chosen"))
    marked = lines.select("log_file", "line_no", "value", F.timestamp_micros("line_no").alias("_at"),
                          F.when(v.rlike(LINE), entry).alias("_entry"))
    owned = forward_fill(marked, ["log_file"], ["_entry"], ts="_at", block_micros=block_lines).where("_entry.chosen")
    first = F.col("line_no") == F.col("_entry.line_no")
    found = owned.groupBy("log_file", F.col("_entry.line_no").alias("entry_no")).agg(
        F.max(F.when(first, v)).alias("value"),
        F.array_sort(F.collect_list(F.when(~first, F.struct("line_no", "value")))).alias("more"))
    return found.select(
        "log_file", F.col("entry_no").alias("line_no"), _log_time(v).alias("log_time"),
        F.regexp_extract(v, LINE, 2).alias("level"), F.regexp_extract(v, LINE, 3).alias("message"),
        F.size("more").cast("long").alias("detail_lines"), F.array_join("more.value", "\n").alias("details"))


def read_logs(spark, paths) -> DataFrame:
    """Text log files as ``(log_file, line_no, value)`` rows, numbered from 1.

    Each file is read whole and split into lines, so numbering follows the
    file (logs are rotated, which bounds a file's size)."""
    df = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("log_file"), "value")
    lines = df.select("log_file", F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")))
    return lines.select("log_file", (F.col("pos") + 1).cast("long").alias("line_no"), F.col("col").alias("value"))
