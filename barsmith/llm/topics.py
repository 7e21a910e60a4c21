"""Topics as a mixture of word distributions over hashed words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from barsmith.llm.words import WordHasher, list_array, text_blocks

BUCKETS = 1 << 12


def word_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct word buckets of each text, with their counts."""
    hasher = WordHasher()
    for batch in batches:
        ids, counts = [], []
        for *_, data, starts in text_blocks(batch.column("text")):
            words, rows = hasher.words(data, starts)
            for a, b in zip(rows[:-1], rows[1:]):
                found = np.bincount((words[a:b] % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
                ids.append(np.flatnonzero(found))
                counts.append(found[ids[-1]])
        if ids:
            sizes = np.array([len(x) for x in ids])
            yield pa.RecordBatch.from_arrays([list_array(np.concatenate(ids), sizes),
                                              list_array(np.concatenate(counts), sizes)], ["buckets", "counts"])


def fit_topics(rows: pa.Table, topics: int, passes: int = 20) -> np.ndarray:
    """Log probability of each word bucket in each topic.

    Documents and word distributions are assigned to each other in turn.  A
    bucket counts relative to its share of all words, so that the most frequent
    words do not decide alone.
    """
    table = np.zeros((len(rows), BUCKETS), np.float32)
    for k, (ids, counts) in enumerate(zip(rows["buckets"], rows["counts"])):
        table[k, ids.values.to_numpy()] = np.sqrt(counts.values.to_numpy())
    member = np.random.default_rng(0).integers(0, topics, len(table))
    scores = np.zeros((BUCKETS, topics), np.float32)
    for _ in range(passes):
        scores = topic_scores(np.stack([table[member == k].sum(axis=0) for k in range(topics)], 1))
        now = (table @ scores).argmax(axis=1)
        if (now == member).all():
            break
        member = now
    return scores


def topic_scores(sums: np.ndarray) -> np.ndarray:
    """Log probability of each word bucket in each topic, relative to its share of all words."""
    every = np.log(sums.sum(axis=1) + 0.5) - np.log(sums.sum() + 0.5 * BUCKETS)
    sums = sums + 0.5
    return (np.log(sums) - np.log(sums.sum(axis=0)) - every[:, None]).astype(np.float32)


def topic_sums(scores: np.ndarray):
    """Function for ``mapInArrow`` that assigns each text a topic and adds up the topics' words: ``slot, n``.

    A slot is a word bucket of a topic, so a task gives a fixed number of rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, topics = WordHasher(), scores.shape[1]
        total = np.zeros(BUCKETS * topics)
        for batch in batches:
            for first, last, data, starts in text_blocks(batch.column("text")):
                words, rows = hasher.words(data, starts)
                buckets = (words % np.uint64(BUCKETS)).astype(np.int64)
                sums = np.zeros((len(words) + 1, topics))
                np.cumsum(scores[buckets], axis=0, out=sums[1:])
                topic = (sums[rows[1:]] - sums[rows[:-1]]).argmax(axis=1)
                owner = np.repeat(np.arange(last - first), np.diff(rows))
                pairs, counts = np.unique(owner * BUCKETS + buckets, return_counts=True)
                total += np.bincount(pairs % BUCKETS * topics + topic[pairs // BUCKETS], np.sqrt(counts), len(total))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

    return run


def assign_topics(scores: np.ndarray):
    """Function for ``mapInArrow`` that replaces ``text`` by its number of words and its topic."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            tokens, topics = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for *_, data, starts in text_blocks(batch.column("text")):
                words, rows = hasher.words(data, starts)
                sums = np.zeros((len(words) + 1, scores.shape[1]))
                np.cumsum(scores[(words % np.uint64(BUCKETS)).astype(np.int64)], axis=0, out=sums[1:])
                tokens.append(np.diff(rows))
                topics.append((sums[rows[1:]] - sums[rows[:-1]]).argmax(axis=1))
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(np.concatenate(tokens)), pa.array(np.concatenate(topics))],
                [*names, "tokens", "topic"])

    return run
