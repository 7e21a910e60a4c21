"""Shards of bounded size by extendible hashing.

A directory of hash prefixes names the shards.  A bucket over the byte limit
splits on its next hash bit; all others stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.session import materialize

#: Bits added to oversized buckets in each pass over the remaining rows.
STEP = 8


def assign_shards(docs: DataFrame, limit: int = 64 << 20) -> DataFrame:
    """The shard of every row of ``docs (doc_id, text)``, none over ``limit`` bytes of text.

    Returns ``doc_id, text_key, n_bytes, shard`` and ``shard_bytes``.
    ``shard`` is the bucket's hash prefix in binary digits.  Ids and texts are
    hashed together, so rows that share an id still spread.

    A text longer than the limit cannot be divided and forms a shard alone,
    named by its hash.  Rows with the same hash cannot be told apart by
    bits: such repeated rows are dealt out by number, as ``prefix+number``.
    Null texts have no bytes; an empty table gives no rows; extra columns are
    ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    rows = materialize(rows.withColumn("hash", F.xxhash64("doc_id", "text_key")), "sizes")
    repeat = F.row_number().over(Window.partitionBy("hash").orderBy("n_bytes"))
    done = [rows.where(F.col("n_bytes") > limit)
            .withColumn("shard", F.concat(F.lit("="), F.hex("hash"), F.lit("-"), repeat.cast("string")))]
    rows = rows.where(F.col("n_bytes") <= limit)
    bits = F.lpad(F.bin("hash"), 64, "0")
    for depth in range(STEP, 65, STEP):
        cells = rows.groupBy(F.substring(bits, 1, depth).alias("cell")).agg(F.sum("n_bytes").alias("bytes"))
        first = depth - STEP if depth > STEP else 0
        levels = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(first), F.lit(depth))).alias("depth"))
        bucket = F.expr("substring(cell, 1, depth)")
        fits = (levels.groupBy(bucket.alias("shard")).agg(F.sum("bytes").alias("total"))
                .where(F.col("total") <= limit).select("shard"))
        leaves = (levels.withColumn("shard", bucket).join(fits, "shard").groupBy("cell")
                  .agg(F.min(F.struct("depth", "shard"))["shard"].alias("shard")))
        placed = rows.withColumn("cell", F.substring(bits, 1, depth)).join(leaves, "cell", "left").drop("cell")
        placed = materialize(placed, "placed")
        done.append(placed.where("shard IS NOT NULL"))
        rows = placed.where("shard IS NULL").drop("shard")
        if rows.isEmpty():
            break
    else:
        fit = F.floor(F.lit(limit) / F.greatest("n_bytes", F.lit(1)))
        done.append(rows.withColumn("shard", F.concat(bits, F.lit("+"), F.floor((repeat - 1) / fit).cast("string"))))
    out = reduce(DataFrame.unionByName, done).drop("hash")
    total = out.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return out.join(total, "shard").select("doc_id", "text_key", "n_bytes", "shard", "shard_bytes")
