"""Exact duplicates, with frequent texts split off before the shuffle.

A Misra-Gries summary names the texts that may hold a large share of all rows.
Their winners are counted exactly and broadcast, so the rows of such a text are
decided where they are read; only the other rows are shuffled by text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.session import materialize

#: Frequent texts at most; the size of the broadcast table.
FREQUENT = 256
#: Counters of the summary: a text with over 1/1000 of all rows is always found.
COUNTERS = 4096


def _winner(rows: str = "*") -> list[Column]:
    # The bitwise complement turns the order of ids round without overflow; nulls come last.
    return [F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("id"))).alias("best"),
            F.count(rows).alias("group_size")]


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """The document that stays for every row of ``docs (doc_id, text)``.

    Texts are equal when they are identical without white space.  Of equal
    texts the one with most characters stays, then the smallest doc_id.
    Returns ``doc_id, text_key, keep_id, group_size, kept, text_sha256``;
    ``text_key`` hashes the whole text, to tell apart rows that share an id.

    Null, empty and blank texts are equal to each other.  A row repeated with
    the same id and text is one document: all its repetitions are marked
    alike.  Rows without an id stay only where no equal text has one.  Extra
    columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                       F.length(text).cast("long").alias("n_chars"),
                       F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256).alias("text_sha256"))
    rows = materialize(rows, "digests")
    frequent = (rows.agg(F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {COUNTERS})").alias("top"))
                .select(F.explode("top").alias("top")).select(F.col("top.item").alias("text_sha256")))
    winners = (rows.join(F.broadcast(frequent), "text_sha256").groupBy("text_sha256").agg(*_winner())
               .where("group_size > 1"))
    winners = materialize(winners, "winners")
    decided = rows.join(F.broadcast(winners), "text_sha256")
    same = Window.partitionBy("text_sha256")
    best, size = _winner()
    others = (rows.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti")
              .select("*", F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("id"))).over(same).alias("best"),
                      F.count("*").over(same).alias("group_size")))
    keep = F.bitwise_not(F.col("best.id"))
    return decided.select(*others.columns).union(others).select(
        "doc_id", "text_key", keep.alias("keep_id"), "group_size",
        (F.col("doc_id").eqNullSafe(keep) & (F.col("n_chars") == F.col("best.n_chars"))).alias("kept"), "text_sha256")
