"""Document quality by a factorisation machine.

Inputs are a text's hashed words, statistics of its structure and its stored
length.  Every pair of inputs interacts through short factor vectors; the
square of their sum less the sum of their squares gives all pairs at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.sampling import id_remainder, labelled_sample
from barsmith.llm.words import WordHasher, list_array, text_blocks

BUCKETS = 1 << 14
FACTORS = 6
#: Byte classes whose shares describe a text: upper case, digits, symbols, marks, white space, beyond ASCII.
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>@^_~=+/\\{}[]", ".,;:!?'\"()-", " \t\n\x0b\f\r")
STATISTICS = len(CLASSES) + 7
#: Labelled documents that the model is fitted on, at most.
SAMPLE = 8000


def _class_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[128:] = len(CLASSES) + 1
    for k, chars in enumerate(CLASSES):
        table[[ord(c) for c in chars]] = k + 1
    return table


def text_features(texts: pa.Array, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For a run of rows: distinct word buckets, each row's first (one more than rows), and the statistics."""
    hasher, table = WordHasher(), _class_table()
    for first, last, data, starts in text_blocks(texts):
        n = last - first
        words, rows = hasher.words(data, starts)
        counts = np.diff(rows)
        pairs = np.repeat(np.arange(n), counts) * BUCKETS + (words % np.uint64(BUCKETS)).astype(np.int64)
        pairs = np.unique(pairs)
        cuts = np.searchsorted(pairs, np.arange(n + 1) * BUCKETS)
        size = np.maximum(np.diff(starts), 1)
        stats = np.empty((n, STATISTICS))
        classes = np.repeat(np.arange(n), np.diff(starts)) * 8 + table[data]
        stats[:, :len(CLASSES) + 1] = np.bincount(classes, minlength=8 * n).reshape(n, 8)[:, 1:len(CLASSES) + 2] / size[:, None]
        k = len(CLASSES) + 1
        stats[:, k] = np.log1p(counts)
        stats[:, k + 1] = np.diff(cuts) / np.maximum(counts, 1)
        stats[:, k + 2] = size / np.maximum(counts, 1)
        repeats = np.append(False, words[1:] == words[:-1])[:len(words)]
        repeats[rows[:-1][counts > 0]] = False  # a text's first word follows none
        same = np.append(0, np.cumsum(repeats))
        stats[:, k + 3] = (same[rows[1:]] - same[rows[:-1]]) / np.maximum(counts, 1)
        breaks = np.flatnonzero(data == 10)
        stats[:, k + 4] = np.diff(np.searchsorted(breaks, starts)) / np.maximum(counts, 1)
        stats[:, k + 5] = np.log1p(lengths[first:last])
        yield pairs % BUCKETS, cuts, stats


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch.column("n_chars").to_numpy(zero_copy_only=False)
        found, counts, stats = [], [], []
        for words, cuts, own in text_features(batch.column("text"), lengths):
            found.append(words)
            counts.append(np.diff(cuts))
            stats.append(own)
        if found:
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), list_array(np.concatenate(found), np.concatenate(counts)),
                 pa.array(np.concatenate(stats).tolist(), pa.list_(pa.float64()))], ["label", "words", "statistics"])


@dataclass(frozen=True)
class QualityModel:
    """Linear weights and factors of all inputs; statistics follow the word buckets."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    means: np.ndarray
    scales: np.ndarray

    def scores(self, words: np.ndarray, cuts: np.ndarray, statistics: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row."""
        x = self.standard(statistics)
        counts = np.diff(cuts)
        value = 1 / np.sqrt(np.maximum(counts, 1))[:, None]
        table = np.concatenate([self.weights[:, None], self.factors, self.factors ** 2], 1)
        sums = np.zeros((len(words) + 1, table.shape[1]))
        np.cumsum(table[words], axis=0, out=sums[1:])
        sums = sums[cuts[1:]] - sums[cuts[:-1]]
        own = self.factors[BUCKETS:]
        linear = sums[:, 0] * value[:, 0] + x @ self.weights[BUCKETS:]
        total = sums[:, 1:1 + FACTORS] * value + x @ own
        squares = sums[:, 1 + FACTORS:] * value ** 2 + x ** 2 @ own ** 2
        z = self.bias + linear + 0.5 * (total ** 2 - squares).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def standard(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip((statistics - self.means) / self.scales, -4, 4) / 2


def fit(rows: pa.Table, passes: int = 12, rate: float = 0.1, decay: float = 1e-4) -> QualityModel:
    """Train on a table of ``label, words, statistics`` by adaptive gradient descent; no rows give 0.5 for every text."""
    size = BUCKETS + STATISTICS
    random = np.random.default_rng(0)
    stats = np.array(rows["statistics"].to_pylist()).reshape(len(rows), STATISTICS)
    means = stats.mean(axis=0) if len(rows) else np.zeros(STATISTICS)
    scales = stats.std(axis=0) + 1e-6 if len(rows) else np.ones(STATISTICS)
    model = QualityModel(0.0, np.zeros(size), random.normal(0, 0.02, (size, FACTORS)), means, scales)
    x, dense = model.standard(stats), np.arange(BUCKETS, size)
    w, v, bias = model.weights, model.factors, 0.0
    seen_w, seen_v, seen_b = np.full(size, 1e-2), np.full(v.shape, 1e-2), 1e-2
    inputs = []
    for label, found, own in zip(rows["label"].to_pylist(), rows["words"], x):
        words = found.values.to_numpy()
        inputs.append((np.concatenate([words, dense]),
                       np.concatenate([np.full(len(words), 1 / max(1, len(words)) ** 0.5), own]), label))
    for _ in range(passes):
        for k in random.permutation(len(inputs)):
            ids, value, label = inputs[k]
            factors = v[ids]
            total = value @ factors
            z = bias + value @ w[ids] + 0.5 * (total @ total - ((factors * value[:, None]) ** 2).sum())
            error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - label
            slope = error * value + decay * w[ids]
            slopes = error * (value[:, None] * total - factors * (value ** 2)[:, None]) + decay * factors
            seen_b += error ** 2
            seen_w[ids] += slope ** 2
            seen_v[ids] += slopes ** 2
            bias -= rate * error / seen_b ** 0.5
            w[ids] -= rate * slope / np.sqrt(seen_w[ids])
            v[ids] -= rate * slopes / np.sqrt(seen_v[ids])
    return QualityModel(float(bias), w, v, means, scales)


def _inputs(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    stored = F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")
    length = F.greatest(F.coalesce(stored, F.length(text), F.lit(0)).cast("double"), F.lit(0.0))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), length.alias("n_chars"))


def train_quality_model(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> QualityModel:
    """Fit on at most ``limit`` rows of ``labels (doc_id, label)``, 1 for good and 0 for bad documents."""
    rows = labelled_sample(_inputs(docs), labels, limit).select("label", "text", "n_chars")
    return fit(rows.mapInArrow(_features, "label int, words array<long>, statistics array<double>").toArrow())


def _score(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("n_chars").to_numpy(zero_copy_only=False)
            scores = [model.scores(*x) for x in text_features(batch.column("text"), lengths)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(scores or [np.zeros(0)]))], ["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Quality of every row of ``docs (doc_id, text)``, from its whole text: ``doc_id, score, predicted``.

    ``score`` is the probability of a good document, ``predicted`` 1 from 0.5
    on.  Null and empty texts are scored by their statistics alone.  A missing
    or null ``n_chars`` counts as the text's length.  Repeated rows and rows
    without an id are scored like others; extra columns are ignored; an empty
    table gives no rows.
    """
    found = _inputs(docs).mapInArrow(_score(model), "doc_id long, score double")
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_of_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on labels whose id remainder modulo 3 is not 1 and score all documents; ``held_out`` marks the others."""
    known = labels.where(id_remainder(3) != 1).select("doc_id", F.col("quality").alias("label"))
    found = score_quality(docs, train_quality_model(docs, known))
    return found.select("doc_id", F.coalesce(id_remainder(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")
