"""Phrases whose words stand together more often than apart, by the stripes pattern.

A stripe belongs to a prefix of one to three words and counts the words that
follow it.  Tasks build the stripes of their texts and Spark adds them up element
by element, so that a frequent prefix is shared out by its next words.  The sum of
a stripe is the frequency of its prefix; its elements are the prefix's extensions.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.words import WordHasher, mix, spread, text_blocks
from barsmith.session import materialize

LONGEST = 4
#: Bytes of text whose stripes are built together.
BLOCK = 1 << 20
#: Bits of the filter of frequent pairs at most: 64 MB.  More pairs than it can tell apart cost time, not results.
MOST_BITS = 1 << 29

_BREAKS = np.zeros(256, bool)
_BREAKS[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
_GAPS = _BREAKS.copy()
_GAPS[[9, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of a run of texts: where they lie, their hashes, and which follow each other in one piece."""

    def __init__(self, hasher: WordHasher, data: np.ndarray, starts: np.ndarray, langs: np.ndarray):
        self.data = _LOWER[data]
        self.begins, self.ends, rows = hasher.spans(self.data, starts)
        n = len(self.begins)
        self.row = np.repeat(np.arange(len(starts) - 1), np.diff(rows))
        breaks = np.zeros(len(data) + 1, np.int32)
        np.cumsum(_BREAKS[data], out=breaks[1:])
        self.joined = np.zeros(n, bool)
        self.joined[:-1] = (breaks[self.ends[:-1]] == breaks[self.begins[1:]]) & (self.row[:-1] == self.row[1:])
        self.hashes = hasher.hashes(self.data, self.begins, self.ends)
        self.prefix = mix(self.hashes + langs[self.row])
        self.pairs = self.extended(self.prefix, np.arange(n), 1)

    def extended(self, prefix: np.ndarray, at: np.ndarray, step: int) -> np.ndarray:
        """Hashes of prefixes that begin at the words ``at``, with the word ``step`` places on."""
        return mix(prefix * _STEP + self.hashes[np.minimum(at + step, len(self.hashes) - 1)])

    def texts(self, at: np.ndarray, shown: np.ndarray | bool = True) -> pa.Array:
        """The words at these places, or '' where they are not ``shown``."""
        at = np.minimum(at, len(self.ends) - 1)
        sizes = np.where(shown, self.ends[at] - self.begins[at], 0)
        offsets = np.zeros(len(at) + 1, np.int64)
        np.cumsum(sizes, out=offsets[1:])
        data = self.data[spread(self.begins[at], sizes)]
        return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _seeds(langs: pa.Array) -> np.ndarray:
    """A hash of each language name."""
    return np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little")
                     for x in langs.to_pylist()], np.uint64)


def _blocks(batches, hasher):
    """Words of each run of texts, with their languages."""
    for batch in batches:
        lang, text = batch.columns
        names = lang.dictionary_encode()
        seeds = _seeds(names.dictionary)[names.indices.to_numpy()]
        for first, last, data, starts in text_blocks(text, BLOCK):
            if len(data):
                yield lang.slice(first, last - first), Words(hasher, data, starts, seeds[first:last])


def _count_pairs(batches):
    hasher = WordHasher(_GAPS)
    for _, words in _blocks(batches, hasher):
        pairs, counts = np.unique(words.pairs[words.joined], return_counts=True)
        for k in range(0, len(pairs), 1 << 16):
            yield pa.record_batch([pairs[k:k + (1 << 16)].view(np.int64), counts[k:k + (1 << 16)]], ["pair", "n"])


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A bit for each hash of a pair of words: set if a pair with that hash occurs ``least`` times."""
    pairs = (texts.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least).select("pair"))
    pairs = materialize(pairs, "pairs")
    bits = int(np.clip(1 << (16 * pairs.count()).bit_length(), 1 << 16, MOST_BITS))
    slot = F.col("pair").bitwiseAND(F.lit(bits - 1)) + 1
    rows = (pairs.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    found = np.zeros(bits // 8, np.uint8)
    for bucket, part in rows:
        found[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(part, np.uint8)
    return found


def _stripes(lang: pa.Array, words: Words, frequent: np.ndarray):
    """Stripes of one run of texts; words that follow in no frequent pair are counted together under ''."""
    slots = words.pairs & np.uint64(8 * len(frequent) - 1)
    follows = words.joined & ((frequent[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
    at, prefix = np.arange(len(words.begins)), words.prefix
    for order in range(1, LONGEST):
        more = follows[at + order - 1]
        longer = words.extended(prefix, at, order)
        keys, first, counts = np.unique(np.where(more, longer, prefix), return_index=True, return_counts=True)
        by_prefix = np.argsort(prefix[first], kind="stable")
        first, counts = first[by_prefix], counts[by_prefix]
        place = at[first]
        heads = np.flatnonzero(np.concatenate([[True], prefix[first[1:]] != prefix[first[:-1]]])) if len(first) else first
        begin = place[heads]
        text = words.texts(begin)
        for k in range(1, order):
            text = pc.binary_join_element_wise(text, words.texts(begin + k), pa.scalar(" ", pa.large_string()))
        after = words.texts(place + order, more[first])
        offsets = pa.array(np.append(heads, len(first)).astype(np.int32))
        stripe = pa.MapArray.from_arrays(offsets, after.cast(pa.string()), pa.array(counts))
        names = lang.take(pa.array(words.row[begin]))
        batch = pa.record_batch([names, pa.array(np.full(len(heads), order, np.int32)), text.cast(pa.string()), stripe],
                                ["lang", "words", "prefix", "stripe"])
        for k in range(0, len(batch), 1 << 14):
            yield batch.slice(k, 1 << 14)
        at, prefix = at[more], longer[more]


def merged_stripes(texts: DataFrame, least: int) -> DataFrame:
    """All stripes of ``texts (lang, text)``, an element a row: ``lang, words, prefix, next, n``.

    ``words`` counts the words of the prefix.  Elements below ``least`` may be
    counted under the next word ''; the sum of each stripe is exact.
    """
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_pairs(texts, least))

    def stripes(batches):
        hasher = WordHasher(_GAPS)
        for lang, words in _blocks(batches, hasher):
            yield from _stripes(lang, words, frequent.value)

    return (texts.mapInArrow(stripes, "lang string, words int, prefix string, stripe map<string, long>")
            .select("lang", "words", "prefix", F.explode("stripe").alias("next", "n"))
            .groupBy("lang", "words", "prefix", "next").agg(F.sum("n").alias("n")))


def _part(first, length) -> F.Column:
    return F.array_join(F.slice("parts", first, length), " ")


def phrase_collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The phrases of each language whose parts seldom occur apart.

    Words of ``docs (lang, text)`` stand between spaces, tabs, ends of lines and
    the marks ``.,;:!?``; a phrase has two to four words with only spaces and tabs
    between them and occurs ``least`` times or more.  Each way to cut it in two gives a
    score, two million times its frequency over the sum of its parts'; the lowest
    counts.  Phrases that lie in a longer one with 80 % of their frequency are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the frequencies of the phrase
    and of its two parts, and the number of words in the language.

    Texts without a language are taken as ``und``; null and empty texts have no
    words.  Repeated rows count each time.  Phrases with equal scores are ordered
    by frequency, then by their bytes.  Extra columns are ignored; a table without
    frequent phrases gives no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    stripes = materialize(merged_stripes(texts, least), "stripes")
    totals = stripes.groupBy("lang", "words", "prefix").agg(F.sum("n").alias("f"))
    sizes = totals.where("words = 1").groupBy("lang").agg(F.sum("f").alias("n"))
    found = (stripes.where((F.col("next") != "") & (F.col("n") >= least))
             .select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), F.col("n").alias("a"),
                     (F.col("words") + 1).alias("words")))
    found = materialize(found, "phrases")

    # Every part of a frequent phrase is a frequent phrase or word itself.
    known = found.select("lang", "phrase", F.col("a").alias("f")).union(
        totals.where((F.col("words") == 1) & (F.col("f") >= least)).select("lang", "prefix", "f"))
    parts = found.withColumn("parts", F.split("phrase", " "))
    cuts = parts.select("lang", "phrase", "a", "parts", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"),
                       _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    score = F.expr("(2000000BD * cast(a AS decimal(20, 0))) div (cast(l AS decimal(20, 0)) + cast(r AS decimal(20, 0)))")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = (parts.where("words > 2")
             .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
             .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
             .select("lang", _part(F.col("first"), F.col("size")).alias("phrase"), "a")
             .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    whole = scored.join(inner, ["lang", "phrase"], "left").where(
        "longer IS NULL OR 100BD * longer < 80BD * a").select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (whole.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
