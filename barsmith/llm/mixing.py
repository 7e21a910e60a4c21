"""Mixing a corpus to target weights by iterative proportional fitting.

Token counts of all (source, language, topic) cells are raked: scaled to the
target of each source, then of each language, then of each topic, until all
agree.  Sources can be many, so their cells stay in Spark, a row for each; the
(language, topic) pairs are raked on the driver.  A cell's weight is the number of copies expected of its documents, so
the sample's expected shares are the targets and its size is the corpus's.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.topics import assign_topics, fit_topics, topic_scores, topic_sums, word_buckets
from barsmith.session import materialize

TOPICS = 8
#: Documents that the topics start from, about, and passes over all documents that follow.
TOPIC_SAMPLE, TOPIC_PASSES = 3000, 2
#: Passes over the sources at most, and the miss of a target share at which they end.
PASSES, CLOSE = 50, 1e-6
#: Default targets are token shares to this power: large groups shrink, small ones grow.
TEMPER = 0.7
MARGINS = ("source", "lang", "topic")


def with_topics(docs: DataFrame, topics: int = TOPICS) -> DataFrame:
    """``doc_id, text_key, source, lang, tokens`` and ``topic`` of every row; missing names are empty."""
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in MARGINS[:2]]
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), *names,
                       F.col("text").cast("string"))
    share = TOPIC_SAMPLE / max(1, docs.count())
    picked = rows.where(F.pmod(F.xxhash64("doc_id", F.lit("topics")), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = picked.select("text").limit(2 * TOPIC_SAMPLE).mapInArrow(word_buckets, "buckets array<long>, counts array<long>")
    scores = fit_topics(sample.toArrow(), topics)
    for _ in range(TOPIC_PASSES):
        sums = np.zeros(scores.size)
        for r in rows.select("text").mapInArrow(topic_sums(scores), "slot long, n double").groupBy("slot").agg(F.sum("n")).collect():
            sums[r[0]] = r[1]
        scores = topic_scores(sums.reshape(scores.shape))
    return rows.mapInArrow(assign_topics(scores), "doc_id long, text_key long, source string, "
                           "lang string, tokens long, topic long").withColumn("topic", F.col("topic").cast("string"))


def rake(mass: np.ndarray, groups: list[np.ndarray], targets: list[np.ndarray], passes: int = 500) -> np.ndarray:
    """Weight of each cell so that the weighted ``mass`` has the ``targets`` shares in every margin.

    ``groups`` numbers each cell's value in each margin.  Where empty cells
    rule out some target, the last pass's compromise is returned.
    """
    weights = np.ones(len(mass))
    for _ in range(passes):
        worst = 0.0
        for group, target in zip(groups, targets):
            now = np.bincount(group, weights * mass, len(target))
            step = np.where(now > 0, target * (weights * mass).sum() / np.maximum(now, 1e-300), 1)
            worst = max(worst, np.abs(step - 1).max(initial=0))
            weights *= step[group]
        if worst < 1e-9:
            break
    return weights


def _source_pass(factors: np.ndarray, scales: bool):
    """Function for ``mapInArrow`` that scales each source to its target, with its pairs weighted by ``factors``.

    Gives the ``scale`` of each source, or the scaled mass of each pair.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(factors))
        for batch in batches:
            if not len(batch):
                continue
            cells = batch.column("cells")
            sizes, flat = cells.value_lengths().to_numpy(), cells.flatten()
            pairs = flat.field("pair").to_numpy()
            mass = flat.field("n").to_numpy() * factors[pairs]
            now = np.add.reduceat(mass, np.cumsum(sizes) - sizes)
            scale = np.where(now > 0, batch.column("target").to_numpy() / np.maximum(now, 1e-300), 0)
            if scales:
                yield pa.RecordBatch.from_arrays([batch.column("source_cell"), pa.array(scale)], ["source_cell", "scale"])
            else:
                total += np.bincount(pairs, mass * np.repeat(scale, sizes), len(factors))
        if not scales:
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["pair", "n"])

    return run


def _targets(value: Column, now: Column, own: Mapping[str, float] | None) -> Column:
    """Target of a group, before all are scaled to sum to 1."""
    if not own:
        return F.pow(now, F.lit(TEMPER))
    target = F.lit(max(0.0, 1 - sum(own.values())))
    return F.coalesce(F.try_element_at(F.create_map(*(F.lit(x) for kv in own.items() for x in (kv[0], float(kv[1])))), value), target)


def mix_documents(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, seed: int = 0) -> DataFrame:
    """Sampling weight and drawn copies of every row of ``docs (doc_id, text, source, lang)``.

    ``targets`` maps ``source``, ``lang`` or ``topic`` to the token share of
    each value; values not named share what is left.  A margin without targets
    gets its own token shares to the power ``TEMPER``.  Returns ``doc_id,
    text_key, source, lang, topic, tokens, weight, probability, copies,
    selected``.  ``copies`` is ``weight`` rounded up or down at random: rare
    documents repeat so that others need not be dropped for them.  A document
    is ``selected``, with ``probability``, if it has a copy.

    The draw depends on the id, the text and ``seed`` alone, so it repeats
    exactly, and repeated rows are drawn alike.  Null names form a group of
    their own.  Texts without words have no tokens to weigh and follow their
    cell.  Extra columns are ignored; an empty table gives no rows.
    """
    rows = materialize(with_topics(docs), "topics")
    targets = targets or {}
    # Values without a target of their own share one only where others are named.
    groups = [F.when(F.col(m).isin(list(targets[m])), F.col(m)) if targets.get(m) else F.col(m) for m in MARGINS]
    rows = rows.select("*", *(g.alias(f"{m}_group") for m, g in zip(MARGINS, groups)))
    keys = [f"{m}_group" for m in MARGINS]
    cells = materialize(rows.groupBy(*keys).agg(F.sum("tokens").cast("double").alias("n")).where("n > 0"), "cells")
    pairs = cells.groupBy(*keys[1:]).agg(F.sum("n").alias("n")).orderBy(*keys[1:]).collect()
    spark = docs.sparkSession
    numbered = spark.createDataFrame([(r[0], r[1], k) for k, r in enumerate(pairs)], "lang_cell string, topic_cell string, pair long")
    same = [F.col(f"{m}_group").eqNullSafe(F.col(f"{m}_cell")) for m in MARGINS]
    sources = (cells.join(F.broadcast(numbered), same[1:]).groupBy(F.col("source_group").alias("source_cell"))
               .agg(F.collect_list(F.struct("pair", "n")).alias("cells"), F.sum("n").alias("n"))
               .withColumn("target", _targets(F.col("source_cell"), F.col("n"), targets.get("source"))))
    sources = materialize(sources, "sources")
    sums = sources.agg(F.sum("n"), F.sum("target")).first()
    sources = sources.withColumn("target", F.col("target") / F.lit(sums[1] or 1.0))
    factors = _pair_factors(sources, pairs, targets)
    scales = materialize(sources.mapInArrow(_source_pass(factors, True), "source_cell string, scale double"), "scales")
    table = spark.createDataFrame([(r[0], r[1], float(f * sums[0])) for r, f in zip(pairs, factors)],
                                  "lang_cell string, topic_cell string, factor double")
    rows = (rows.join(scales, same[0], "left").join(F.broadcast(table), same[1:], "left")
            .withColumn("weight", F.coalesce(F.col("scale") * F.col("factor"), F.lit(1.0))))
    draw = F.pmod(F.xxhash64("doc_id", "text_key", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    copies = F.floor(F.col("weight") + draw)
    return rows.select(
        "doc_id", "text_key", *MARGINS, "tokens", "weight", F.least("weight", F.lit(1.0)).alias("probability"),
        copies.alias("copies"), (copies > 0).alias("selected"))


def _pair_factors(sources: DataFrame, pairs: list, targets: Mapping[str, Mapping[str, float]]) -> np.ndarray:
    """Factor of each (language, topic) pair with which all margins meet their targets once sources are scaled to theirs."""
    mass, groups, wanted = np.array([r.n for r in pairs], float), [], []
    for k, margin in enumerate(MARGINS[1:]):
        values = {v: i for i, v in enumerate(dict.fromkeys(r[k] for r in pairs))}
        group, own = np.array([values[r[k]] for r in pairs], np.int64), targets.get(margin)
        rest = max(0.0, 1 - sum(own.values())) if own else 0.0
        target = np.array([own.get(v, rest) for v in values]) if own else np.bincount(group, mass, len(values)) ** TEMPER
        groups.append(group)
        wanted.append(target / max(target.sum(), 1e-300))
    factors, miss = np.ones(len(pairs)), 0.0
    for _ in range(PASSES if pairs else 0):
        now = np.zeros(len(pairs))
        for r in sources.mapInArrow(_source_pass(factors, False), "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n")).collect():
            now[r.pair] = r.n
        miss = max(np.abs(np.bincount(g, now, len(t)) - t).max() for g, t in zip(groups, wanted))
        if miss < CLOSE:
            return factors
        factors *= rake(now, groups, wanted)
    if miss >= CLOSE:
        warnings.warn(f"the targets exclude each other: a share misses its target by {miss:.2g}", stacklevel=3)
    return factors
