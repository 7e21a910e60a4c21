"""Bounded samples of labelled documents, for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(modulus: int) -> Column:
    """CRC-32 of the document id's digits, modulo ``modulus``: a split that never changes."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int | None) -> DataFrame:
    """``docs`` joined with at most ``limit`` rows of ``labels (doc_id, label)``, picked by hashed id.

    Rows without an id or label are left out; of several labels the largest
    counts.  Only the picked ids are broadcast; texts are not shuffled.  Without a
    ``limit``, ``labels`` must be a bounded sample already.
    """
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    picked = known if limit is None else known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.join(F.broadcast(picked), "doc_id")
