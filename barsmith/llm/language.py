"""Language identification by averaged subword embeddings.

A text is the mean embedding of its hashed byte 3- and 4-grams; a linear
softmax on top names the language.  Both are linear, so a trained model folds
into one table with a score for each subword and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.sampling import id_remainder, labelled_sample
from barsmith.llm.words import BLOCK_BYTES, list_array, text_blocks

BUCKETS = 1 << 15
DIMENSIONS = 16
#: Labelled documents that the model is fitted on, at most.
SAMPLE = 2400
#: Rows of each language at least, if it has them.
LEAST_EACH = 60
UNKNOWN = "und"


def subwords(data: np.ndarray, size: int) -> np.ndarray:
    """Bucket of the ``size``-gram starting at each byte, with A-Z folded and white space alike."""
    fold = np.arange(256, dtype=np.uint32)
    fold[65:91] += 32
    fold[9:14] = 32
    codes = fold[data]
    n = max(0, len(codes) - size + 1)
    total = np.full(n, size, np.uint32)
    for k in range(size):
        total = (total ^ codes[k:k + n]) * np.uint32(0x01000193)
    total ^= total >> np.uint32(15)
    return (total * np.uint32(0x2C1B3C6D)) >> np.uint32(17)


def _pieces(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and subwords, a bounded part of a text at a time."""
    for row, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
        for at in range(a, b, BLOCK_BYTES):
            for size in (3, 4):
                yield row, subwords(data[at:min(b, at + BLOCK_BYTES + size - 1)], size)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, counts = [], []
        for first, last, data, starts in text_blocks(batch.column("text")):
            totals = {}
            for row, ids in _pieces(data, starts):
                totals[row] = totals.get(row, 0) + np.bincount(ids, minlength=BUCKETS)
            for row in range(last - first):
                total = totals.get(row, np.zeros(1, int))
                used = np.flatnonzero(total)
                found.append(used.astype(np.int32))
                counts.append(total[used].astype(np.int32))
        if found:
            sizes = np.array([len(x) for x in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), list_array(np.concatenate(found), sizes),
                 list_array(np.concatenate(counts), sizes)], ["label", "subwords", "counts"])


@dataclass(frozen=True)
class LanguageModel:
    """Score of each subword for each language, softmax temperature and rejection limit."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        logits = (means + self.bias) / self.temperature
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def fit(rows: pa.Table, passes: int = 5, rate: float = 0.5, precision: float = 0.99) -> LanguageModel:
    """Train on a table of ``label, subwords, counts`` by stochastic gradient descent.

    A fifth of the rows is held back to set the temperature, by likelihood,
    and the least score whose predictions reach ``precision``.
    """
    labels = rows["label"].to_pylist()
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0, 0.0)
    random = np.random.default_rng(0)
    data = [(ids.values.to_numpy(), (n := counts.values.to_numpy()) / max(1, n.sum()), languages.index(label))
            for label, ids, counts in zip(labels, rows["subwords"], rows["counts"])]
    random.shuffle(data)
    held, train = data[:len(data) // 5], data[len(data) // 5:]
    embed = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weight = np.zeros((DIMENSIONS, len(languages)))
    weight += random.normal(0, 0.1, weight.shape)
    bias = np.zeros(len(languages))
    for step in range(passes):
        pace = rate * (1 - step / passes)
        for k in random.permutation(len(train)):
            ids, shares, label = train[k]
            mean = shares @ embed[ids]
            e = np.exp((z := mean @ weight + bias) - z.max())
            error = e / e.sum()
            error[label] -= 1
            back = weight @ error
            weight -= pace * np.outer(mean, error)
            bias -= 0.1 * pace * error
            # Subwords are rare, so each moves by far more than its share of the mean.
            embed[ids] -= pace * 50 * np.outer(shares, back)
    model = LanguageModel(languages, (embed @ weight).astype(np.float32), bias, 1.0, 0.0)
    if not held:
        return model
    means = np.array([shares @ model.scores[ids] for ids, shares, _ in held])
    labels = np.array([label for *_, label in held])

    def at(t: float) -> np.ndarray:
        return LanguageModel(languages, model.scores, bias, t, 0.0).probabilities(means)

    temperature = min(np.geomspace(0.1, 10, 41), key=lambda t: -np.log(at(t)[np.arange(len(held)), labels] + 1e-12).sum())
    found = at(temperature)
    order = np.argsort(-found.max(axis=1), kind="stable")
    right = np.cumsum((found.argmax(axis=1) == labels)[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    least = float(found.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return LanguageModel(languages, model.scores, bias, float(temperature), least if len(good) < len(order) else 0.0)


def train_language_model(docs: DataFrame, limit: int = SAMPLE, least: int = LEAST_EACH) -> LanguageModel:
    """Fit on a sample of ``docs (doc_id, text, lang)`` in which every language has its part.

    The sample has about ``limit`` rows, the same number for each language that
    has enough, and grows where that would be under ``least`` for each.
    """
    named = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL")
    sizes = named.groupBy(F.col("lang").alias("label")).agg(F.count("*").alias("rows"))
    each = max(least, limit // max(1, sizes.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / float(1 << 30)
    labels = (named.select("doc_id", F.col("lang").alias("label"), draw.alias("draw")).join(sizes, "label")
              .where(F.col("draw") * F.col("rows") < each).select("doc_id", "label"))
    rows = labelled_sample(docs.select("doc_id", F.col("text").cast("string")), labels, None)
    return fit(rows.select("label", "text")
               .mapInArrow(_features, "label string, subwords array<int>, counts array<int>").toArrow())


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for first, last, data, starts in text_blocks(batch.column("text")):
                total = np.zeros((last - first, len(model.languages)))
                n = np.zeros((last - first, 1))
                for row, ids in _pieces(data, starts):
                    total[row] += model.scores[ids].sum(axis=0)
                    n[row] += len(ids)
                found = model.probabilities(total / np.maximum(n, 1))
                names += [model.languages[k] for k in found.argmax(axis=1)]
                scores += found.max(axis=1).tolist()
            letters = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool)
            scores = np.where(letters, np.array(scores), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n if ok else UNKNOWN for n, ok in zip(names, letters)], pa.string()),
                 pa.array(scores), pa.array(scores < model.least_score)], ["doc_id", "lang_pred", "score", "rejected"])

    return run


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every row of ``docs (doc_id, text)``, from its whole text.

    Returns ``doc_id, lang_pred, score`` (0 to 1) and ``rejected``: the score is
    below the model's calibrated limit.  Texts that are null or have no letter
    get ``und`` with score 0.  Repeated rows and rows without an id are scored
    like others; extra columns are ignored; an empty table gives no rows.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), letters).mapInArrow(
        _predict(model), "doc_id long, lang_pred string, score double, rejected boolean")


def language_of_documents(docs: DataFrame) -> DataFrame:
    """Fit on the rows whose id remainder modulo 4 is not 2 and identify all; ``held_out`` marks the others."""
    known = docs.where(id_remainder(4) != 2)
    found = identify_language(docs, train_language_model(known))
    return found.select("doc_id", F.coalesce(id_remainder(4) == 2, F.lit(False)).alias("held_out"),
                        "lang_pred", "score", "rejected")
