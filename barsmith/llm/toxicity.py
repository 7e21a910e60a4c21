"""Toxicity by a weighted grammar of finite-state transducers.

The first transducer maps words to symbols: insult, threat, target, negation,
reported speech.  The second tracks whether a clause is negated or reports
someone's words, the third whether it addresses a person.  Their composition
reads each clause once and puts out the kind of attack it contains, so a word
counts by its clause and not by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.sampling import id_remainder, labelled_sample
from barsmith.llm.words import WordHasher, list_array, mix, text_blocks
from barsmith.session import materialize

INSULT, THREAT, TARGET, NEGATION, REPORT, CLAUSE_END = range(1, 7)

#: Words of each symbol in English, German, French and Spanish.
WORDS = {
    INSULT: "idiot idiots stupid moron morons trash disgusting pathetic worthless scum clown loser losers dumb "
            "imbecile vermin dumm abschaum ekelhaft versager trottel imbécile ordure minable crétin connard "
            "imbécil estúpido basura asqueroso escoria",
    THREAT: "kill killed killing hurt hurting murder murdered destroy strangle stab shoot beat töten getötet umbringen "
            "umgebracht ermorden erschlagen schlagen tuer tuerai assassiner frapper frapperai étrangler matar mataré "
            "mataremos asesinar golpear golpearé estrangular",
    TARGET: "you your yourself du dich ihr euch tu te t toi vous tú ti usted ustedes",
    NEGATION: "not never nobody cannot aren isn ain wasn weren don doesn didn wouldn couldn shouldn nicht kein keine nie pas jamais nunca jamás",
    REPORT: "said says wrote quoted called sagte schrieb zitierte dit écrit cité dijo escribió citó",
}
#: Bytes of a word's stem.  Where endings vary, texts repeat a stem and not a word; a stem met once is chance.
STEM = 6
#: Attacks of one scope and kind that count in a text; more say little about whether it is toxic.
MOST = 3
#: Labelled documents that words and weights are learned from, at most.
SAMPLE = 12000

SCOPES = ("plain", "negated", "reported")
KINDS = ("insult", "targeted insult", "targeted threat")
#: Weight of each scope and kind before any label is seen.
PRIOR = np.array([[1.0, 1.5, 1.5], [0.5, 0.8, 0.5], [0.5, 0.5, 0.5]]).ravel()


def scope_transducer() -> dict:
    """(state, symbol) to (state, output): marks what follows a negation or a verb of saying in its clause."""
    steps = {}
    for state in range(len(SCOPES)):
        for symbol in (INSULT, THREAT, TARGET):
            steps[state, symbol] = state, (symbol, state)
        steps[state, NEGATION] = 1, None
        steps[state, REPORT] = 2, None
        steps[state, CLAUSE_END] = 0, (CLAUSE_END, 0)
    return steps


def clause_transducer() -> dict:
    """(state, scoped symbol) to (state, kind of attack).

    State 1 means that a person is addressed.  From 2 on, a threat waits for
    the person it is aimed at; the state keeps the threat's scope.
    """
    steps = {}
    for scope in range(len(SCOPES)):
        for state in range(2 + len(SCOPES)):
            aimed = int(state == 1)
            steps[state, (TARGET, scope)] = 1, (state - 2) * len(KINDS) + 2 if state > 1 else None
            steps[state, (INSULT, scope)] = state, scope * len(KINDS) + aimed
            steps[state, (THREAT, scope)] = (1, scope * len(KINDS) + 2) if aimed else (2 + scope, None)
            steps[state, (CLAUSE_END, scope)] = 0, None
    return steps


def compose(first: dict, second: dict) -> dict:
    """The transducer that feeds the output of ``first`` to ``second``; no output leaves ``second`` where it is."""
    states = {state for state, _ in second}
    out = {}
    for (a, symbol), (a_next, middle) in first.items():
        for b in states:
            b_next, result = second[b, middle] if middle is not None else (b, None)
            out[(a, b), symbol] = (a_next, b_next), result
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon sorted by word hash, and the weight of each scope and kind."""

    hashes: np.ndarray
    symbols: np.ndarray
    strengths: np.ndarray
    weights: np.ndarray
    bias: float


def _separators() -> np.ndarray:
    letters = np.zeros(256, bool)
    letters[65:91] = letters[97:123] = letters[128:] = True
    return ~letters


def _word_hashes(words: list[str]) -> np.ndarray:
    hasher = WordHasher(_separators())
    column = pa.array(words, pa.string())
    return np.concatenate([hasher.words(data, starts)[0] for *_, data, starts in text_blocks(column)])


def _stems(hasher: WordHasher, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the first letters of each longer word, told apart from those of whole words; 0 for short words."""
    found = mix(hasher.hashes(data, begins, np.minimum(ends, begins + STEM)) + np.uint64(STEM))
    return np.where(ends - begins > STEM, found, np.uint64(0))


def lexicon(learned: dict[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, symbols and strengths of the listed words and the ``learned`` insults."""
    entries = {h: (INSULT, strength) for h, strength in learned.items()}
    for symbol, words in WORDS.items():
        entries |= {int(h): (symbol, 1.0) for h in _word_hashes(words.split())}
    order = sorted(entries)
    return (np.array(order, np.uint64), np.array([entries[h][0] for h in order]),
            np.array([entries[h][1] for h in order]))


def attacks(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Summed strength of each scope and kind of attack, for each text."""
    hasher, steps = WordHasher(_separators()), compose(scope_transducer(), clause_transducer())
    ends = np.zeros(256, bool)
    ends[[ord(c) for c in ".,;:!?\n|"]] = True
    likely = np.zeros(1 << 16, bool)
    likely[(model.hashes & np.uint64(0xFFFF)).astype(int)] = True
    out = np.zeros((len(texts), len(PRIOR)))
    for first, last, data, starts in text_blocks(texts):
        begins, stops, rows = hasher.spans(data, starts)
        words = hasher.hashes(data, begins, stops)
        # A word that is not listed itself may have a stem that is.
        stems = _stems(hasher, data, begins, stops)
        listed = likely[(words & np.uint64(0xFFFF)).astype(np.int64)]
        listed[listed] = np.isin(words[listed], model.hashes)
        words = np.where(listed, words, stems)
        at = np.flatnonzero(likely[(words & np.uint64(0xFFFF)).astype(np.int64)])
        place = np.minimum(np.searchsorted(model.hashes, words[at]), len(model.hashes) - 1)
        # A single letter is a word only where an apostrophe follows: the French t', not the end of "don't".
        elided = data[np.minimum(stops[at], len(data) - 1)] == ord("'")
        known = (model.hashes[place] == words[at]) & ((stops[at] - begins[at] > 1) | elided)
        at, place = at[known], place[known]
        owners = np.searchsorted(rows, at, "right") - 1
        _, same, times = np.unique(owners * len(model.hashes) + place, return_inverse=True, return_counts=True)
        counted = listed[at] | (times[same] > 1)
        at, place, owners = at[counted], place[counted], owners[counted]
        attacking = at[model.symbols[place] <= THREAT]
        if not len(attacking):
            continue
        marks = np.flatnonzero(ends[data])
        clauses = np.searchsorted(marks, begins[at])
        chosen = np.isin(owners, np.searchsorted(rows, attacking, "right") - 1)
        state, clause, owner = (0, 0), -1, -1
        for row, where, k in zip(owners[chosen].tolist(), clauses[chosen].tolist(), place[chosen].tolist()):
            if row != owner or where != clause:
                state, owner, clause = steps[state, CLAUSE_END][0], row, where
            state, kind = steps[state, int(model.symbols[k])]
            if kind is not None:
                out[first + row, kind] += model.strengths[k]
    return out


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words and repeated stems of each text, and a few minima that near copies share."""
    hasher, factors = WordHasher(_separators()), mix(np.arange(1, 8, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        words, minima = [], []
        for *_, data, starts in text_blocks(batch.column("text")):
            begins, ends, rows = hasher.spans(data, starts)
            found, stems = hasher.hashes(data, begins, ends), _stems(hasher, data, begins, ends)
            for a, b in zip(rows[:-1], rows[1:]):
                own = found[a:b]
                n = max(1, len(own) - 2) if len(own) else 0
                triples = own[:n] * factors[0]
                for k in (1, 2):
                    triples[:len(own) - k] += own[k:k + n] * factors[k]
                stem, times = np.unique(stems[a:b], return_counts=True)
                words.append(np.unique(np.concatenate([own, stem[(times > 1) & (stem > 0)]])))
                minima.append((triples[:, None] * factors[3:]).min(axis=0) if n else np.zeros(4, np.uint64))
        if words:
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), list_array(np.concatenate(words).view(np.int64), np.array([len(w) for w in words])),
                 list_array(np.concatenate(minima).view(np.int64), np.full(len(minima), 4))],
                ["label", "words", "minima"])


def learn_insults(labels: np.ndarray, words: list[np.ndarray], minima: np.ndarray) -> dict[int, float]:
    """Words that toxic texts hold far more often than chance allows over the whole vocabulary.

    Of near copies, which share a minimum, one text counts.
    """
    seen, chosen = set(), []
    for i, own in enumerate(minima.tolist()):
        keys = {(k, x) for k, x in enumerate(own)}
        if not keys & seen:
            chosen.append(i)
        seen |= keys
    if not chosen or not 0 < (rate := labels[chosen].mean()) < 1:
        return {}
    flat = np.concatenate([words[i] for i in chosen])
    toxic = np.repeat(labels[chosen], [len(words[i]) for i in chosen])
    vocabulary, at = np.unique(flat, return_inverse=True)
    total, bad = np.bincount(at), np.bincount(at, toxic)
    share = bad / total
    surprise = bad * np.log(share / rate, where=bad > 0, out=np.zeros(len(bad)))
    clean = total - bad
    surprise += clean * np.log((1 - share) / (1 - rate), where=clean > 0, out=np.zeros(len(bad)))
    found = (share > 0.6) & (surprise > np.log(len(vocabulary) / 0.05))
    strength = np.log((bad + 0.5) / (clean + 0.5)) - np.log(rate / (1 - rate))
    return dict(zip(vocabulary[found].tolist(), np.clip(strength[found] / 4, 0.3, 1.2).tolist()))


def _counts(model: ToxicityModel):
    """Function for ``mapInArrow`` that replaces ``text`` by its attacks of each scope and kind."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.minimum(attacks(batch.column("text"), model), MOST)
            yield pa.RecordBatch.from_arrays([batch.column("label"), list_array(found.ravel(), np.full(len(found), len(PRIOR)))],
                                             ["label", "attacks"])

    return run


def fit_weights(labels: np.ndarray, x: np.ndarray, passes: int = 400, pull: float = 2.0) -> tuple[np.ndarray, float]:
    """Weight of each scope and kind of attack, and the bias, by logistic regression pulled towards the prior."""
    prior, weights, bias = 5 * PRIOR, 5 * PRIOR, -3.0
    if not len(labels):
        return weights, bias
    scale = len(labels) / 4 * (x ** 2).mean(axis=0).sum() + pull
    for _ in range(passes):
        error = 1 / (1 + np.exp(-(x @ weights + bias))) - labels
        weights = np.maximum(weights - (x.T @ error + pull * (weights - prior)) / scale, 0)
        bias -= error.mean()
    return weights, float(min(bias, -1.0))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``limit`` rows of ``labels (doc_id, label)``, 1 for toxic documents.

    Insults are learned from the words of the texts, then the weights from
    the attacks that the tasks count with them; no text leaves the tasks.
    """
    rows = materialize(labelled_sample(docs.select("doc_id", F.col("text").cast("string")), labels, limit)
                       .select(F.col("label").cast("int"), "text"), "labelled")
    table = rows.mapInArrow(_sample, "label int, words array<long>, minima array<long>").toArrow()
    words = [w.values.to_numpy().view(np.uint64) for w in table["words"]]
    minima = np.array(table["minima"].to_pylist(), np.int64).reshape(-1, 4)
    learned = learn_insults(np.array(table["label"].to_pylist(), float), words, minima)
    model = ToxicityModel(*lexicon(learned), 5 * PRIOR, -3.0)
    found = rows.mapInArrow(_counts(model), "label int, attacks array<double>").toArrow()
    x = np.array(found["attacks"].to_pylist(), float).reshape(-1, len(PRIOR))
    return replace(model, **dict(zip(("weights", "bias"), fit_weights(np.array(found["label"].to_pylist(), float), x))))


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = np.minimum(attacks(batch.column("text"), model), MOST) @ model.weights + model.bias
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-z)))], ["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every row of ``docs (doc_id, text)``, from its whole text: ``doc_id, score, predicted``.

    ``score`` is the probability of a toxic document, ``predicted`` 1 from 0.5
    on.  Of each kind of attack, the first ``MOST`` count.  Null and empty texts and texts without an attack share the lowest
    score.  Repeated rows and rows without an id are scored like others; extra
    columns are ignored; an empty table gives no rows.
    """
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _score(model), "doc_id long, score double")
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_of_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on labels whose id remainder modulo 5 is not 0 and score all documents; ``held_out`` marks the others."""
    known = labels.where(id_remainder(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    found = score_toxicity(docs, train_toxicity_model(docs, known))
    return found.select("doc_id", F.coalesce(id_remainder(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")
