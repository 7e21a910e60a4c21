"""Skew-safe ordered series per key.

Indicators such as SMA, EMA or lagged comparisons run along a ticker's whole
history.  A plain ``Window.partitionBy("ticker")`` sends each ticker to one
task, and one ticker may hold a large share of all bars.  Instead each series
gets a global row index computed from per-(key, day) counts (a small table),
and is cut into chunks of ``chunk_rows`` rows.  Each chunk also receives the
``halo`` rows that precede it, so a row-based window of up to ``halo + 1``
rows (or a recursion that forgets its seed within ``halo`` rows) is evaluated
exactly inside the chunk; halo copies are dropped afterwards.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions.recurrences import AffineScan
from barsmith.functions.time import DAY_MICROS

CHUNK_ROWS = 1 << 16
RN, CHUNK, HALO = "_rn", "_chunk", "_halo"


def with_row_index(df: DataFrame, keys: list[str], ts: str = "ts", tiebreak=(),
                   block_micros: int = DAY_MICROS, block_col: str | None = None) -> DataFrame:
    """Add ``_rn``: 0-based position of each row in its key's order.

    Rows are ordered by ``ts`` then ``tiebreak``; the order must be total
    within a key.  Work per task is bounded by one key-block (a day by
    default; use smaller blocks when ``keys`` is empty); the only key-wide
    window runs over the per-block count table.
    """
    if block_col is not None:
        # An existing column that never decreases along ``ts`` (such as the
        # session date) keeps the partitioning of earlier session windows.
        blk, d = block_col, df
    else:
        blk = "_blk"
        d = df.withColumn(blk, F.floor(F.unix_micros(F.col(ts)) / block_micros))
    # Position inside the block first; the block counts and the join back
    # then reuse that (key, block) partitioning, so only the small table of
    # block offsets moves again.
    wr = Window.partitionBy(*keys, blk).orderBy(ts, *tiebreak)
    d = d.withColumn("_pos", F.row_number().over(wr) - 1)
    counts = d.groupBy(*keys, blk).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(blk)
    offsets = counts.select(*keys, blk, (F.sum("_n").over(w) - F.col("_n")).alias("_off"))
    d = d.join(offsets, [*keys, blk])
    d = d.withColumn(RN, F.col("_off") + F.col("_pos")).drop("_off", "_pos")
    return d if block_col is not None else d.drop(blk)


def chunk_size(halo: int, chunk_rows: int | None = None) -> int:
    return max(chunk_rows or CHUNK_ROWS, 4 * (halo + 1))


def with_chunks(df: DataFrame, halo: int, chunk_rows: int | None = None) -> DataFrame:
    """Add ``_chunk`` and ``_halo``; the last ``halo`` rows of each chunk are
    copied into the next chunk with ``_halo`` true."""
    size = chunk_size(halo, chunk_rows)
    c = F.floor(F.col(RN) / size)
    pos = F.col(RN) % size
    own = F.struct(c.alias("k"), F.lit(False).alias("h"))
    nxt = F.struct((c + 1).alias("k"), F.lit(True).alias("h"))
    tags = F.when(F.lit(halo > 0) & (pos >= size - halo), F.array(own, nxt)).otherwise(F.array(own))
    return (df.withColumn("_tag", F.explode(tags))
            .withColumn(CHUNK, F.col("_tag.k")).withColumn(HALO, F.col("_tag.h"))
            .drop("_tag"))


def series_window(keys: list[str]) -> Window:
    """Ordered window over one chunk of a key's series."""
    return Window.partitionBy(*keys, CHUNK).orderBy(RN)


def drop_halo(df: DataFrame) -> DataFrame:
    return df.where(~F.col(HALO)).drop(CHUNK, HALO)


def ema_halo(*spans: int, tol: float = 1e-18) -> int:
    """Rows after which an EMA's seed weight (1-a)^k is below ``tol``."""
    out = 1
    for s in spans:
        a = 2.0 / (s + 1)
        out = max(out, int(math.ceil(math.log(tol) / math.log(1 - a))) + 1)
    return out


def _blocks(df: DataFrame, ts: str, block_micros: int, block_col: str | None):
    if block_col is not None:
        return df, block_col
    return df.withColumn("_blk", F.floor(F.unix_micros(F.col(ts)) / block_micros)), "_blk"


def forward_fill(df: DataFrame, keys: list[str], cols: list[str], ts: str = "ts",
                 tiebreak=(), block_micros: int = DAY_MICROS, block_col: str | None = None) -> DataFrame:
    """Replace NULLs in ``cols`` by the latest earlier non-NULL value of the key.

    Exact two-level scan over time blocks (a day by default): fill inside
    each (key, block), then carry each block's last value forward over the
    small table of blocks.  A task holds one key-block at a time.
    """
    keys = list(keys)
    d, blk = _blocks(df, ts, block_micros, block_col)
    order = [F.col(ts), *[F.col(t) for t in tiebreak]]
    w = Window.partitionBy(*keys, blk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        d = d.withColumn(c, F.last(c, ignorenulls=True).over(w))
    rank = F.struct(*order)
    last = d.groupBy(*keys, blk).agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), rank)).alias("_c_" + c) for c in cols])
    wc = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(*keys, blk, *[F.last("_c_" + c, ignorenulls=True).over(wc).alias("_c_" + c) for c in cols])
    d = d.join(carry, [*keys, blk], "left")
    for c in cols:
        d = d.withColumn(c, F.coalesce(F.col(c), F.col("_c_" + c))).drop("_c_" + c)
    return d if block_col is not None else d.drop(blk)


def previous(df: DataFrame, keys: list[str], col: str, out: str, ts: str = "ts", tiebreak=(),
             block_micros: int = DAY_MICROS, block_col: str | None = None) -> DataFrame:
    """``out`` = ``col`` of the previous row of the key (NULL on the first),
    computed per (key, block) with the previous block's last value carried in."""
    keys = list(keys)
    d, blk = _blocks(df, ts, block_micros, block_col)
    order = [F.col(ts), *[F.col(t) for t in tiebreak]]
    w = Window.partitionBy(*keys, blk).orderBy(*order)
    d = d.withColumn(out, F.lag(col).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    last = d.groupBy(*keys, blk).agg(F.max_by(col, F.struct(*order)).alias("_lastv"))
    wc = Window.partitionBy(*keys).orderBy(blk)
    carry = last.select(*keys, blk, F.lag("_lastv").over(wc).alias("_carry"))
    d = d.join(carry, [*keys, blk], "left")
    d = d.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out))).drop("_first", "_carry")
    return d if block_col is not None else d.drop(blk)


def running(df: DataFrame, keys: list[str], specs: dict, ts: str = "ts", tiebreak=(),
            block_micros: int = DAY_MICROS, block_col: str | None = None) -> DataFrame:
    """Inclusive running aggregates per key in (ts, tiebreak) order.

    ``specs`` maps an output name to ``(fn, column)`` with fn ``sum``,
    ``min`` or ``max``.  Exact two-level scan: a running aggregate inside
    each (key, time block) plus the aggregate of all earlier blocks, read
    from the small table of block totals.
    """
    keys = list(keys)
    d, blk = _blocks(df, ts, block_micros, block_col)
    order = [F.col(ts), *[F.col(t) for t in tiebreak]]
    w = Window.partitionBy(*keys, blk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    fns = {"sum": F.sum, "min": F.min, "max": F.max}
    for out, (fn, c) in specs.items():
        d = d.withColumn(out, fns[fn](c).over(w))
    tot = d.groupBy(*keys, blk).agg(*[fns[fn](c).alias("_t_" + out) for out, (fn, c) in specs.items()])
    wc = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = tot.select(*keys, blk, *[fns[fn]("_t_" + out).over(wc).alias("_t_" + out)
                                     for out, (fn, c) in specs.items()])
    d = d.join(carry, [*keys, blk], "left")
    for out, (fn, c) in specs.items():
        t = F.col("_t_" + out)
        if fn == "sum":
            v = F.col(out) + F.coalesce(t, F.lit(0))
        elif fn == "min":
            v = F.when(t.isNull(), F.col(out)).otherwise(F.least(F.col(out), t))
        else:
            v = F.when(t.isNull(), F.col(out)).otherwise(F.greatest(F.col(out), t))
        d = d.withColumn(out, v).drop("_t_" + out)
    return d if block_col is not None else d.drop(blk)


def running_sum_min(df: DataFrame, keys: list[str], col: str, sum_out: str, min_out: str, ts: str = "ts",
                    tiebreak=(), block_micros: int = DAY_MICROS) -> DataFrame:
    """Running sum of ``col`` and the running minimum of that running sum,
    per key, in one two-level scan: each block contributes its total and the
    minimum of its local prefix sums to the carries of later blocks."""
    keys = list(keys)
    d, blk = _blocks(df, ts, block_micros, None)
    order = [F.col(ts), *[F.col(t) for t in tiebreak]]
    w = Window.partitionBy(*keys, blk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_ls", F.sum(col).over(w))
    d = d.withColumn("_lm", F.min("_ls").over(w))
    tot = d.groupBy(*keys, blk).agg(F.sum(col).alias("_T"), F.min("_ls").alias("_m"))
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    tot = tot.withColumn("_cs", F.coalesce(F.sum("_T").over(before), F.lit(0)))
    tot = tot.withColumn("_cm", F.min(F.col("_cs") + F.col("_m")).over(before))
    d = d.join(tot.select(*keys, blk, "_cs", "_cm"), [*keys, blk], "left")
    s = F.col("_cs") + F.col("_ls")
    m = F.col("_cs") + F.col("_lm")
    d = d.withColumn(sum_out, s).withColumn(min_out, F.when(F.col("_cm").isNull(), m).otherwise(F.least(m, F.col("_cm"))))
    return d.drop("_ls", "_lm", "_cs", "_cm", blk)


def _steps_before(df: DataFrame, run: list[str], order: list[str], factor: str, add: str) -> DataFrame:
    """Add ``_f`` and ``_a``: all earlier rows of the row's ``run`` as one step.

    Runs lie whole in a partition, sorted, and pass through in batches.
    """
    d = df.withColumn("_run", F.xxhash64(*run)).repartition(*run).sortWithinPartitions(*run, *order)

    def scan(batches):
        state = AffineScan()
        for batch in batches:
            runs, f, a = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_run", factor, add))
            f, a = state.before(runs, f, a)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(f), pa.array(a)], [*batch.schema.names, "_f", "_a"])

    schema = T.StructType([*d.schema.fields, T.StructField("_f", T.DoubleType()), T.StructField("_a", T.DoubleType())])
    return d.mapInArrow(scan, schema).drop("_run")


def affine_scan(df: DataFrame, keys: list[str], factor: str, add: str, out: str, ts: str = "ts", tiebreak=(),
                block_micros: int = DAY_MICROS) -> DataFrame:
    """``out``: the value of ``v -> factor * v + add`` before each row, from 0 at a key's first row.

    Steps compose to steps, so each (key, block) is reduced to one, and the value
    at its start comes from the small table of blocks.  A task holds no more than
    a batch of rows.  ``factor`` and ``add`` are double columns without nulls.
    """
    keys, order = list(keys), [ts, *tiebreak]
    d = df.withColumn("_blk", F.floor(F.unix_micros(F.col(ts)) / block_micros))
    d = _steps_before(d, [*keys, "_blk"], order, factor, add)
    whole = F.struct((F.col(factor) * F.col("_f")).alias("bf"), (F.col(factor) * F.col("_a") + F.col(add)).alias("ba"))
    blocks = d.groupBy(*keys, "_blk").agg(F.max_by(whole, F.struct(*order)).alias("_t")).select(*keys, "_blk", "_t.*")
    starts = _steps_before(blocks, keys, ["_blk"], "bf", "ba").select(*keys, "_blk", F.col("_a").alias("_v"))
    return (d.join(starts, [*keys, "_blk"]).withColumn(out, F.col("_f") * F.col("_v") + F.col("_a"))
            .drop("_blk", "_f", "_a", "_v"))
