"""Near duplicates by b-bit MinHash, with exact confirmation of every link.

A document's set holds its distinct five-word shingles.  Equal sets form one
class, so copies never become pairs.  MinHash bands propose classes that may
be similar; the low bits of all minima, packed into a few longs, then estimate
each pair's similarity by bit counts, corrected for chance agreement.  Pairs
that could still reach the threshold are compared on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.components import connected_components
from barsmith.llm.words import WordHasher, list_array, mix, text_blocks
from barsmith.session import materialize

SHINGLE = 5
BAND_ROWS = 6
BANDS = 21
#: Minima whose low bits form the signature; 16 longs for each retained bit.
MINIMA = 1024
LOW_BITS = 2
#: Standard deviations that an estimate may fall short before a pair is dropped: once in 30,000 at the threshold.
SLACK = 4.0
#: Members of a bucket that one task compares with the bucket's strays.
PART = 1000

_SKETCH = ("doc_id long, text_key long, n_shingles long, class long, bands array<long>, planes array<long>")


def shingle_sets(hasher: WordHasher, data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row; fewer than five words are one shingle."""
    words, rows = hasher.words(data, starts)
    factors = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(words) - SHINGLE + 1)
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        total += words[k:k + n] * factors[k]
    total = mix(total)
    for a, b in zip(rows[:-1], rows[1:]):
        if b - a >= SHINGLE:
            yield np.unique(total[a:b - SHINGLE + 1])
        elif b > a:
            yield mix((words[a:b] * factors[:b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
        else:
            yield words[:0]


def _class_of(shingles: np.ndarray) -> int:
    digest = hashlib.blake2b(shingles.tobytes(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    random = mix(np.arange(1000, 1000 + MINIMA, dtype=np.uint64))
    factors = (random >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    salts = mix(np.arange(1, BAND_ROWS * BANDS + 1, dtype=np.uint64)) | np.uint64(1)
    weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
    for batch in batches:
        sizes, classes, minima = [], [], []
        for _, _, data, starts in text_blocks(batch.column("text")):
            for s in shingle_sets(hasher, data, starts):
                sizes.append(len(s))
                classes.append(_class_of(s) if len(s) else 0)
                low = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
                x = (s >> np.uint64(32)).astype(np.uint32)
                for k in range(0, len(x), 64):
                    np.minimum(low, (x[k:k + 64, None] * factors).min(axis=0), out=low)
                minima.append(low)
        if not sizes:
            continue
        low = np.array(minima)
        parts = (mix(low[:, :BAND_ROWS * BANDS].astype(np.uint64)) * salts).reshape(len(low), BANDS, BAND_ROWS)
        bands = mix(parts.sum(axis=2, dtype=np.uint64)).view(np.int64)
        # The factors are odd, so the lowest bits would repeat those of the shingle; take the bits above them.
        bits = [((low >> np.uint32(8 + k)) & np.uint32(1)).astype(np.uint64) for k in range(LOW_BITS)]
        planes = np.concatenate([(b.reshape(len(low), -1, 64) * weights).sum(axis=2, dtype=np.uint64) for b in bits], 1)
        sizes = np.array(sizes, np.int64)
        used = sizes > 0
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("text_key"), pa.array(sizes),
            pa.array(np.array(classes, np.int64), mask=~used),
            list_array(bands[used].ravel(), np.where(used, BANDS, 0)),
            list_array(planes.view(np.int64)[used].ravel(), np.where(used, planes.shape[1], 0)),
        ], ["doc_id", "text_key", "n_shingles", "class", "bands", "planes"])


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Per row: set size, class of equal sets, band keys and packed low bits.

    ``text_key`` hashes the text, to tell apart rows that share a ``doc_id``.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                       F.col("text").cast("string"))
    return rows.mapInArrow(_sketch, _SKETCH)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for _, _, data, starts in text_blocks(batch.column("text")):
            sets = [s for s in shingle_sets(hasher, data, starts) if len(s)]
            if sets:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_class_of(s) for s in sets], pa.int64()),
                     list_array(np.concatenate(sets).view(np.int64), np.array([len(s) for s in sets]))],
                    ["class", "shingles"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of common shingles of each pair."""
    for batch in batches:
        sides = []
        for name in ("set_a", "set_b"):
            lists = batch.column(name)
            sides.append((lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()))
        (x, i), (y, j) = sides
        shared = [len(np.intersect1d(x[i[k]:i[k + 1]], y[j[k]:j[k + 1]], assume_unique=True))
                  for k in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(shared, pa.int64())], ["a", "b", "shared"])


def similarity_estimate(a: Column, b: Column) -> Column:
    """Jaccard similarity estimated from two packed signatures.

    Unequal minima still agree in ``LOW_BITS`` bits with probability
    2^-LOW_BITS; the estimate takes that share out.
    """
    longs = MINIMA // 64
    differ = F.lit(0)
    for i in range(longs):
        planes = [a[k * longs + i].bitwiseXOR(b[k * longs + i]) for k in range(LOW_BITS)]
        differ = differ + F.bit_count(reduce(Column.bitwiseOR, planes))
    chance = 0.5 ** LOW_BITS
    return (1 - differ / F.lit(MINIMA) - chance) / (1 - chance)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two classes can reach the threshold.

    Shingles that no other candidate has (``own``) cannot be shared, which
    bounds the intersection exactly; the signature estimate gets its slack.
    """
    col = lambda side, name: F.col(f"{side}.{name}")
    most = F.least(col(a, "n") - col(a, "own"), col(b, "n") - col(b, "own"))
    bound = 100 * most >= percent * (col(a, "n") + col(b, "n") - most)
    t, chance = percent / 100, 0.5 ** LOW_BITS
    agree = t + (1 - t) * chance
    floor = t - SLACK * (agree * (1 - agree) / MINIMA) ** 0.5 / (1 - chance)
    return bound & (similarity_estimate(col(a, "planes"), col(b, "planes")) >= floor)


def _possible(pairs: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """Of ``pairs (a, b)``, those that can still reach the threshold."""
    return (pairs.join(facts.alias("x"), F.col("a") == F.col("x.class"))
            .join(facts.alias("y"), F.col("b") == F.col("y.class"))
            .where(_may_link("x", "y", percent)).select("a", "b"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of ``pairs (a, b)``, those whose full sets reach the threshold."""
    both = (pairs.join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("set_b")), "b")
            .join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("set_a")), "a"))
    counted = both.select("a", "b", "set_a", "set_b").mapInArrow(_shared, "a long, b long, shared long")
    size = sets.select("class", F.size("shingles").alias("n"))
    return (counted.join(size.toDF("a", "n_a"), "a").join(size.toDF("b", "n_b"), "b")
            .where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared")))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Component of similar documents for every row of ``docs (doc_id, text)``.

    Documents are linked when ``100 * intersection >= percent * union`` of
    their shingle sets.  Returns ``doc_id, text_key, n_shingles,
    component_id`` (the smallest doc_id reachable over links, itself included)
    and ``kept`` (``doc_id`` is ``component_id``).

    Null and empty texts and texts of white space have no shingles and are
    linked with nothing.  Repeated rows fall into one class.  A null doc_id
    takes part, but names a component only if no other id does, and is kept
    only then.  Extra columns are ignored; an empty table gives no rows.

    Bands miss a pair at 85 % similarity with a probability of 5e-5, and
    likelier ones below that.  Each bucket first links its members to its most
    central one; only members that this leaves in other components are
    compared further, so large groups do not turn into all their pairs.
    """
    sketch = materialize(sketch_documents(docs), "sketch")
    classes = (sketch.where("n_shingles > 0").groupBy("class")
               .agg(F.min("doc_id").alias("doc_id"), F.max(F.struct("doc_id", "text_key")).alias("row"),
                    F.first("n_shingles").alias("n"), F.first("bands").alias("bands"),
                    F.first("planes").alias("planes")))
    classes = materialize(classes, "classes")
    members = classes.select("class", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = materialize(members.join(shared, "bucket"), "buckets")
    central = members.groupBy("class").agg(F.sum("members").alias("rank"))

    candidates = classes.join(central, "class")
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))
    texts = rows.alias("d").join(
        candidates.select("row.*").alias("r"),
        F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("d.text_key") == F.col("r.text_key")), "left_semi")
    sets = materialize(texts.select("text").mapInArrow(_sets, "class long, shingles array<long>").dropDuplicates(["class"]), "sets")
    own = (sets.select("class", F.explode("shingles").alias("shingle")).groupBy("shingle")
           .agg(F.count("*").alias("df"), F.min("class").alias("class")).where("df = 1")
           .groupBy("class").agg(F.count("*").alias("own")))
    facts = materialize(candidates.join(own, "class", "left")
                        .select("class", "n", "rank", "planes", "bands", F.coalesce("own", F.lit(0)).alias("own")), "facts")

    hubs = (members.join(facts.select("class", "rank"), "class").groupBy("bucket")
            .agg(F.max(F.struct("rank", "class"))["class"].alias("hub")))
    stars = (members.join(hubs, "bucket").where("class != hub")
             .select(F.greatest("class", "hub").alias("a"), F.least("class", "hub").alias("b")).distinct())
    links = materialize(_confirmed(_possible(stars, facts, percent), sets, percent), "links")
    roots = connected_components(links)

    # Members outside their bucket's main component may still be linked with others than the hub.
    placed = members.select("bucket", "class").join(roots.toDF("class", "root"), "class", "left").select(
        "bucket", "class", F.coalesce("root", "class").alias("root"))
    placed = materialize(placed.join(facts.select("class", "n", "own", "planes", "bands"), "class"), "placed")
    main = (placed.groupBy("bucket", "root").agg(F.count("*").alias("size"), F.min("n").alias("least"))
            .groupBy("bucket").agg(F.max(F.struct("size", "root"))["root"].alias("main"), F.min("least").alias("least"),
                                   F.count("*").alias("roots"), F.ceil(F.sum("size") / PART).alias("parts")).where("roots > 1"))
    most = F.col("n") - F.col("own")
    strays = (placed.join(main, "bucket").where("root != main")
              .where(100 * most >= percent * (F.col("n") + F.greatest(F.col("least") - most, F.lit(0))))
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    # The members of a large bucket are dealt over parts; its strays go to each of them.
    others = (placed.join(main.select("bucket", "parts"), "bucket")
              .withColumn("part", F.pmod(F.xxhash64("class"), F.col("parts"))))
    # A pair that meets in several buckets comes out of its first one alone.
    first = F.array_intersect("x.bands", "y.bands")[0] == F.col("x.bucket")
    rest = (strays.alias("x").join(others.alias("y"), (F.col("x.bucket") == F.col("y.bucket"))
                                   & (F.col("x.part") == F.col("y.part")) & (F.col("x.root") != F.col("y.root"))
                                   & _may_link("x", "y", percent) & first)
            .select(F.greatest("x.class", "y.class").alias("a"), F.least("x.class", "y.class").alias("b")).distinct())
    more = materialize(_confirmed(rest, sets, percent), "links")
    roots = connected_components(roots.toDF("a", "b").union(more))

    named = classes.select("class", "doc_id").join(roots.toDF("class", "root"), "class", "left").select(
        "class", "doc_id", F.coalesce("root", "class").alias("root"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "root").select("class", "component_id")
    out = sketch.select("doc_id", "text_key", "n_shingles", "class").join(named, "class", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "text_key", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"))
