"""Removal of lines that many documents share.

The distinct lines' hashes are dealt into shards.  Each shard is a minimal
perfect hash with a small fingerprint and a count per line, a few bytes each.
Documents look their lines up in these arrays as a stream of hashes, so lines
are neither joined nor sorted by content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.line_index import Slots, build
from barsmith.llm.words import WordHasher, list_array, text_blocks
from barsmith.session import materialize

#: Distinct lines for each shard of the index: about 1 MB of arrays.
SHARD_LINES = 1 << 18
#: A line in over 1/4096 of all (document, line) pairs is looked up where the document is read.
COMMON_LINES = 4096

INDEX = "shard long, sizes array<long>, bits binary, fingerprints binary, counts binary"


def _distinct_lines(min_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            keys = [np.unique(own[used]) for own, used in _line_keys(hasher, batch.column("text"), min_bytes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"),
                 list_array(np.concatenate(keys or [np.zeros(0, np.uint64)]).view(np.int64),
                            np.array([len(k) for k in keys], np.int64))], ["doc_id", "text_key", "keys"])

    return run


def _line_keys(hasher: WordHasher, texts: pa.Array, min_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row's line hashes, and which lines have ``min_bytes`` bytes at least."""
    for _, _, data, starts in text_blocks(texts):
        hashes, lengths, rows = hasher.lines(data, starts)
        for a, b in zip(rows[:-1], rows[1:]):
            yield hashes[a:b], lengths[a:b] >= min_bytes


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by shard become one row of arrays for each shard."""
    def packed(shard, parts):
        keys, counts = (np.concatenate(x) for x in zip(*parts))
        keys = keys.view(np.uint64)
        sizes, bits = build(keys)
        slots = Slots(sizes, bits).of(keys)
        prints, numbers = np.zeros(len(keys), np.uint16), np.zeros(len(keys), np.uint16)
        prints[slots] = (keys >> np.uint64(48)).astype(np.uint16)
        numbers[slots] = np.minimum(counts, 0xFFFF)
        return pa.RecordBatch.from_pylist([{"shard": shard, "sizes": sizes, "bits": np.packbits(bits).tobytes(),
                                            "fingerprints": prints.tobytes(), "counts": numbers.tobytes()}],
                                          pa.schema([("shard", pa.int64()), ("sizes", pa.list_(pa.int64())),
                                                     ("bits", pa.binary()), ("fingerprints", pa.binary()),
                                                     ("counts", pa.binary())]))

    shard, parts = None, []
    for batch in batches:
        shards, keys, counts = (batch.column(k).to_numpy() for k in ("shard", "line", "documents"))
        cuts = np.flatnonzero(np.diff(shards)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(shards)]):
            if a == b:
                continue
            if parts and shards[a] != shard:
                yield packed(shard, parts)
                parts = []
            shard = int(shards[a])
            parts.append((keys[a:b], counts[a:b]))
    if parts:
        yield packed(shard, parts)


def index_lines(counts: DataFrame, shards: int) -> DataFrame:
    """The sharded index of ``counts (line, documents)``, one row of arrays for each shard."""
    rows = counts.select(F.pmod("line", F.lit(shards)).alias("shard"), "line", "documents")
    return rows.repartition("shard").sortWithinPartitions("shard").mapInArrow(_index_shards, INDEX)


def _look_up(min_documents: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = prints = counts = None
        for batch in batches:
            sizes = batch.column("sizes")
            heads = np.flatnonzero(sizes.is_valid().to_numpy(zero_copy_only=False))
            keys = batch.column("line").fill_null(0).to_numpy().view(np.uint64)
            common = np.zeros(batch.num_rows, bool)
            for a, b in zip([-1, *heads], [*heads, batch.num_rows]):
                if a >= 0:
                    levels = sizes[a].as_py()
                    bits = np.frombuffer(batch.column("bits")[a].as_buffer(), np.uint8)
                    slots = Slots(levels, np.unpackbits(bits, count=sum(levels)).astype(bool))
                    prints, counts = (np.frombuffer(batch.column(k)[a].as_buffer(), np.uint16).copy()
                                      for k in ("fingerprints", "counts"))
                if b > a + 1 and slots is not None:
                    own = keys[a + 1:b]
                    at = slots.of(own)
                    common[a + 1:b] = ((at >= 0) & (prints[at] == (own >> np.uint64(48)).astype(np.uint16))
                                       & (counts[at] >= min_documents))
            out = batch.select(["doc_id", "text_key", "line"]).filter(pa.array(common))
            if out.num_rows:
                yield out

    return run


def common_lines(lines: DataFrame, index: DataFrame, shards: int, min_documents: int) -> DataFrame:
    """Of ``lines (doc_id, text_key, line)``, those that the index counts in enough documents.

    Each shard's arrays arrive before the lines to look up, which then stream
    past them: memory holds one shard at a time.
    """
    heads = index.select("shard", F.lit(0).alias("order"), F.lit(None).cast("long").alias("doc_id"),
                         F.lit(None).cast("long").alias("text_key"), F.lit(None).cast("long").alias("line"),
                         "sizes", "bits", "fingerprints", "counts")
    asked = lines.select(F.pmod("line", F.lit(shards)).alias("shard"), F.lit(1).alias("order"), "doc_id", "text_key",
                         "line")
    return (heads.unionByName(asked, allowMissingColumns=True).repartition("shard")
            .sortWithinPartitions("shard", "order")
            .mapInArrow(_look_up(min_documents), "doc_id long, text_key long, line long"))


def _without(common: np.ndarray, min_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found = batch.column("found")
            cuts, found = found.offsets.to_numpy(), found.values.to_numpy().view(np.uint64)
            lengths, dropped, texts, digests = [], [], [], []
            keys = _line_keys(hasher, batch.column("text"), min_bytes)
            for i, (text, (own, used)) in enumerate(zip(batch.column("text"), keys)):
                drop = used & (np.isin(own, common) | np.isin(own, found[cuts[i]:cuts[i + 1]]))
                kept = text.as_py() or ""
                if drop.any():
                    kept = "\n".join([x for x, gone in zip(kept.split("\n"), drop.tolist()) if not gone])
                lengths.append(len(own))
                dropped.append(int(drop.sum()))
                texts.append(kept)
                digests.append(hashlib.sha256(kept.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(dropped, pa.int64()),
                 pa.array(digests, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "kept_sha256", "text"])

    return run


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_bytes: int = 1) -> DataFrame:
    """``docs (doc_id, text)`` without the lines found in at least ``min_documents`` rows.

    Lines are compared trimmed and with A-Z folded; lines shorter than
    ``min_bytes`` stay.  Returns ``doc_id, n_lines`` (before dropping),
    ``n_dropped, kept_sha256`` and the remaining ``text``.

    A null or empty text is one empty line and stays empty.  A repeated row
    counts as another document.  Null ids are kept.  Extra columns are ignored;
    an empty table gives no rows.
    """
    text = F.col("text").cast("string")
    ids = [F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key")]
    rows = docs.select(*ids, text.alias("text"))
    lines = materialize(rows.mapInArrow(_distinct_lines(min_bytes), "doc_id long, text_key long, keys array<long>"),
                        "lines").select("doc_id", "text_key", F.explode("keys").alias("line"))
    counts = materialize(lines.groupBy("line").agg(F.count("*").alias("documents")), "counts")
    distinct, pairs = counts.agg(F.count("*"), F.sum("documents")).first()
    shards = 1 + distinct // SHARD_LINES
    hot = counts.where(F.col("documents") > max(min_documents - 1, (pairs or 0) // COMMON_LINES)).select("line")
    index = materialize(index_lines(counts, shards), "line_index")
    asked = lines.join(F.broadcast(hot), "line", "left_anti")
    found = (common_lines(asked, index, shards, min_documents).groupBy("doc_id", "text_key")
             .agg(F.collect_set("line").alias("found")))
    joined = rows.alias("d").join(found.alias("f"), F.col("d.doc_id").eqNullSafe(F.col("f.doc_id"))
                      & (F.col("d.text_key") == F.col("f.text_key")), "left")
    hashes = np.array([r.line for r in hot.collect()], np.int64).view(np.uint64)
    return (joined.select("d.doc_id", "text", F.coalesce("found", F.array().cast("array<long>")).alias("found"))
            .mapInArrow(_without(hashes, min_bytes), "doc_id long, n_lines long, n_dropped long, kept_sha256 string, text string"))
