"""Text to vocabulary pieces and back, by the likeliest segmentation.

The pieces lie in a double-array trie over UTF-8 bytes, with a space for the
white space marker.  Viterbi search finds the segmentation with the highest
sum of log scores.  It runs over all distinct words of a block at once, since
a place where no piece may continue divides a text without loss.  Characters
without a piece become byte pieces, so decoding restores every text exactly.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.words import WordHasher, list_array, spread, text_blocks

MARKER = "▁"
#: Longer runs without a certain cut are searched one at a time.
LONG = 48
BLOCK = 1 << 22


@dataclass(frozen=True)
class Trie:
    """Child of node s for byte b: ``base[s] + b + 1``, if ``check`` there is s; ``piece`` is -1 inside a piece."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


def build_trie(pieces: dict[bytes, int]) -> Trie:
    """Double-array trie of ``pieces``, each with its number."""
    root: dict = {}
    for text, number in pieces.items():
        node = root
        for b in text:
            node = node.setdefault(b + 1, {})
        node[0] = number
    size = 1 << 12
    base, check, piece = [0] * size, [-1] * size, [-1] * size
    check[0] = 0
    # Slots below 258 do not suit every byte, so the search starts behind them.
    free = roomy = 258
    todo = deque([(0, root)])
    while todo:
        at, node = todo.popleft()
        piece[at] = node.pop(0, -1)
        if not node:
            continue
        codes = sorted(node)
        # Single children fill the gaps; larger families start where the array is still roomy.
        slot = first = free if len(codes) == 1 else roomy
        while True:
            if slot + 258 >= len(check):
                grow = len(check)
                base += [0] * grow
                check += [-1] * grow
                piece += [-1] * grow
            if check[slot] < 0 and all(check[slot - codes[0] + c] < 0 for c in codes):
                break
            slot += 1
        if len(codes) > 1 and slot - first > 32:
            roomy = slot
        base[at] = slot - codes[0]
        for c in codes:
            check[base[at] + c] = at
            todo.append((base[at] + c, node[c]))
        while check[free] >= 0:
            free += 1
    return Trie(np.array(base), np.array(check), np.array(piece))


class Vocabulary:
    """Pieces with log scores, their trie, and which byte pairs occur inside a piece.

    ``pieces`` lists (id, text, log score); ``byte_ids`` has the piece of each
    single byte.
    """

    def __init__(self, pieces: list[tuple[int, str, float]], byte_ids: list[int]):
        texts = {text.replace(MARKER, " ").encode(): (number, score) for number, text, score in pieces}
        self.trie = build_trie({text: number for text, (number, _) in texts.items()})
        size = 1 + max([*byte_ids, *(number for number, *_ in pieces)])
        self.byte_ids = np.array(byte_ids)
        self.scores = np.zeros(size)
        self.joined = np.zeros((256, 256), bool)
        spelled = [b""] * size
        for b, number in enumerate(byte_ids):
            spelled[number] = bytes([b])
        for text, (number, score) in texts.items():
            self.scores[number] = score
            spelled[number] = text
            for a, b in zip(text, text[1:]):
                self.joined[a, b] = True
        self.joined[:, 0x80:0xC0] = True
        self.fallback = min((score for *_, score in pieces), default=0.0) - 10
        self.lengths = np.array([len(x) for x in spelled])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model file.

    A model of merges stores ranks instead of log probabilities; pieces then
    get the log of Zipf's law at their rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in plain])
    if (scores == np.round(scores)).all():
        scores = -np.log(2.7 - scores)
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return Vocabulary([(i, model.id_to_piece(i), s) for i, s in zip(plain, scores.tolist())], byte_ids)


def _steps(lead: np.ndarray) -> np.ndarray:
    """Bytes of the character that starts with ``lead``."""
    return 1 + (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0) + (lead >= 0xF0)


def segment(vocabulary: Vocabulary, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of each word ``data[begin:end]``, one word after another, and their number for each word."""
    trie, lengths = vocabulary.trie, ends - begins
    width = int(lengths.max(initial=0))
    text = np.zeros((len(begins), width + 4), np.int64)
    text[np.repeat(np.arange(len(begins)), lengths), spread(np.zeros(len(begins), np.int64), lengths)] = \
        data[spread(begins, lengths)]
    best = np.full((len(begins), width + 4), -np.inf)
    best[:, 0] = 0
    back = np.zeros((len(begins), width + 4), np.int64)
    for start in range(width):
        rows = np.flatnonzero((lengths > start) & (best[:, start] > -np.inf))
        if not len(rows):
            continue
        score = best[rows, start]
        steps = _steps(text[rows, start])
        worse = score + vocabulary.fallback > best[rows, start + steps]
        best[rows[worse], start + steps[worse]] = score[worse] + vocabulary.fallback
        back[rows[worse], start + steps[worse]] = -steps[worse]
        node = np.zeros(len(rows), np.int64)
        for end in range(start, width):
            child = trie.base[node] + text[rows, end] + 1
            inside = (trie.check[child] == node) & (end < lengths[rows])
            rows, node, score = rows[inside], child[inside], score[inside]
            if not len(rows):
                break
            piece = trie.piece[node]
            total = np.where(piece >= 0, score + vocabulary.scores[piece], -np.inf)
            better = total > best[rows, end + 1]
            best[rows[better], end + 1] = total[better]
            back[rows[better], end + 1] = piece[better] + 1
    found = np.full((len(begins), width), -1, np.int64)
    at, rows, spelled = lengths.copy(), np.arange(len(begins)), np.zeros(len(begins), np.int64)
    for column in range(width - 1, -1, -1):
        rows = rows[at[rows] > 0]
        if not len(rows):
            break
        piece = back[rows, at[rows]]
        left = np.where(spelled[rows] > 0, spelled[rows], np.maximum(-piece, 0))
        single = left > 0
        found[rows, column] = np.where(single, vocabulary.byte_ids[text[rows, at[rows] - 1]], piece - 1)
        spelled[rows] = np.maximum(left - 1, 0)
        at[rows] -= np.where(single, 1, vocabulary.lengths[np.maximum(piece - 1, 0)])
    used = found >= 0
    return found[used], used.sum(axis=1)


def segment_long(vocabulary: Vocabulary, word: bytes) -> list[int]:
    """Best pieces of one word of any length, in memory proportional to it."""
    trie, scores = vocabulary.trie, vocabulary.scores
    best, back = [0.0] + [-np.inf] * len(word), [0] * (len(word) + 1)
    for start, lead in enumerate(word):
        if best[start] == -np.inf:
            continue
        end = start + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
        if best[start] + vocabulary.fallback > best[end]:
            best[end], back[end] = best[start] + vocabulary.fallback, start - end
        node = 0
        for end in range(start, len(word)):
            child = trie.base[node] + word[end] + 1
            if trie.check[child] != node:
                break
            node = child
            if (piece := trie.piece[node]) >= 0 and best[start] + scores[piece] > best[end + 1]:
                best[end + 1], back[end + 1] = best[start] + scores[piece], int(piece) + 1
    found, at = [], len(word)
    while at:
        if back[at] > 0:
            found.append(back[at] - 1)
            at -= int(vocabulary.lengths[back[at] - 1])
        else:
            first = at + back[at]
            found += [int(vocabulary.byte_ids[b]) for b in reversed(word[first:at])]
            at = first
    return found[::-1]


def encode_block(vocabulary: Vocabulary, hasher: WordHasher, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all rows of a text block, and their number for each row.

    Each text gets a leading space, as the vocabulary marks the start of a word.
    """
    n = len(starts) - 1
    spaced = np.full(len(data) + n, 0x20, np.uint8)
    own = np.ones(len(spaced), bool)
    own[starts[:-1] + np.arange(n)] = False
    spaced[own] = data
    starts = starts + np.arange(n + 1)
    cut = np.ones(len(spaced) + 1, bool)
    cut[1:-1] = ~vocabulary.joined.ravel()[spaced[:-1].astype(np.int64) * 256 + spaced[1:]]
    cut[starts] = True
    cuts = np.flatnonzero(cut)
    begins, ends = cuts[:-1], cuts[1:]
    _, first, which = np.unique(hasher.hashes(spaced, begins, ends), return_index=True, return_inverse=True)
    begins_once, ends_once = begins[first], ends[first]
    short = ends_once - begins_once <= LONG
    pieces, counts = [], np.zeros(len(first), np.int64)
    order = []
    for low, high in ((0, 8), (8, 16), (16, LONG)):
        group = np.flatnonzero((ends_once - begins_once > low) & (ends_once - begins_once <= high))
        found, counts[group] = segment(vocabulary, spaced, begins_once[group], ends_once[group])
        pieces.append(found)
        order.append(group)
    for k in np.flatnonzero(~short):
        found = segment_long(vocabulary, spaced[begins_once[k]:ends_once[k]].tobytes())
        counts[k] = len(found)
        pieces.append(np.array(found, np.int64))
        order.append(np.array([k]))
    order = np.concatenate(order)
    at = np.zeros(len(first), np.int64)
    at[order] = np.cumsum(counts[order]) - counts[order]
    numbers = np.concatenate([[0], np.cumsum(counts[which])])
    rows = numbers[np.searchsorted(begins, starts)]
    return np.concatenate(pieces)[spread(at[which], counts[which])], np.diff(rows)


def decode_block(vocabulary: Vocabulary, pieces: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text bytes of rows of ``counts`` pieces, and each row's start (one more than rows), without leading spaces."""
    lengths = vocabulary.lengths[pieces]
    data = vocabulary.bytes[spread(vocabulary.starts[pieces], lengths)]
    ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
    keep = np.ones(len(data), bool)
    keep[ends[:-1][counts > 0]] = False
    return data[keep], ends - np.concatenate([[0], np.cumsum(counts > 0)])


def _encode(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold=False)
        for batch in batches:
            for first, last, data, starts in text_blocks(batch.column("text"), BLOCK):
                pieces, counts = encode_block(vocabulary, hasher, data, starts)
                text, again = decode_block(vocabulary, pieces, counts)
                if len(text) == len(data) and np.array_equal(text, data) and np.array_equal(again, starts):
                    same = np.ones(last - first, bool)
                else:
                    same = np.array([np.array_equal(text[a:b], data[c:d]) for a, b, c, d in
                                     zip(again, again[1:], starts, starts[1:])])
                known = batch.column("text").slice(first, last - first).is_valid().to_numpy(zero_copy_only=False)
                sizes = np.where(known, counts, 0)
                ids = pieces[np.repeat(known, counts)].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, last - first) for c in batch.columns[:-1]), pa.array(sizes, pa.int64()),
                     list_array(ids, sizes), pa.array(same)],
                    [*batch.schema.names[:-1], "n_tokens", "token_ids", "round_trip"])

    return run


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``n_tokens, token_ids`` and ``round_trip`` for every row of ``docs (doc_id, text)``, with its ``text_key``.

    ``round_trip`` tells whether decoding the ids gives the whole text again.
    A null text has no tokens; an empty one has the piece of its leading space.
    Repeated rows are encoded alike; extra columns are ignored; an empty table
    gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))
    return rows.mapInArrow(_encode(vocabulary), "doc_id long, text_key long, n_tokens long, token_ids array<int>, "
                                                "round_trip boolean")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The ``text`` of every row of ``encoded (doc_id, token_ids)``; no tokens give an empty text, null ids a null one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for ids in batch.column("token_ids"):
                pieces = ids.values.to_numpy().astype(np.int64) if ids.is_valid else None
                texts.append(None if pieces is None else
                             decode_block(vocabulary, pieces, np.array([len(pieces)]))[0].tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")).mapInArrow(
        run, "doc_id long, text string")
