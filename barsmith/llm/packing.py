"""Training sequences of a fixed size, by harmonic packing.

Every document is cut into pieces whose lengths fit reciprocal shares of a
sequence: 1/1, 1/2, 1/3 and so on.  A sequence takes pieces of one share only
and is full after a fixed number of them, so each task fills sequences alone,
without knowing what the others hold.  What is left in half-filled sequences
goes to fewer tasks, until one has all the rest.
"""

from __future__ import annotations

import base64
import itertools
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.session import materialize

SCHEMA = "doc_id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long"
#: Bytes of ids from half-filled sequences that one task of the next pass takes; it leaves less than 1 MB.
LOOSE = 64 << 20
#: Padding, in tokens, that is worth as much as leaving a document uncut once more.
CUT_COST = 8.0

#: How byte-level vocabularies of this kind split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space; a pre-token never spans the begin of such a run.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_REMEMBERED = 1 << 20


def load_ranks(path: str) -> dict[bytes, int]:
    """Token ids by their bytes, from a file with a base64 token and its id on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Tokens(dict):
    """Little-endian 32-bit ids of texts, with those of frequent words remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken
        super().__init__()
        self.encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, chunk: str) -> bytes:
        ids = self[chunk] = array("I", self.encode(chunk)).tobytes()
        return ids

    def of(self, text: str) -> bytes:
        """Ids of the whole text."""
        ids = b"".join(map(self.__getitem__, _CHUNKS.findall(text)))
        if len(self) > _REMEMBERED:
            self.clear()
        return ids


def cutting_plan(capacity: int, cut_cost: float = CUT_COST) -> tuple[np.ndarray, np.ndarray]:
    """How to cut the last ``n`` tokens of a document, for every ``n`` up to ``capacity``.

    Returns the length of the first piece and its class, the number of such
    pieces in a sequence.  Following the plan, padding and cuts cost least.
    """
    sizes = np.unique(capacity // np.arange(1, capacity + 1))
    classes = capacity // sizes
    cost = np.zeros(capacity + 1)
    length, kind = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
    for n in range(1, capacity + 1):
        taken = np.minimum(sizes, n)
        costs = capacity / classes - taken + np.where(taken < n, cut_cost + cost[n - taken], 0)
        best = int(np.argmin(costs))
        cost[n], length[n], kind[n] = costs[best], taken[best], classes[best]
    return length, kind


Piece = tuple[int, int, bytes, int]


def _cut(doc_id: int, tokens: bytes, plan: tuple[np.ndarray, np.ndarray]) -> Iterator[Piece]:
    at, n = 0, len(tokens) // 4
    while at < n:
        size = int(plan[0][min(n - at, len(plan[0]) - 1)])
        yield doc_id, at, tokens[4 * at:4 * (at + size)], n
        at += size


class Sequences:
    """Fills one sequence of each class at a time."""

    def __init__(self, plan: tuple[np.ndarray, np.ndarray], first: int):
        self.plan, self.numbers, self.open = plan, itertools.count(first), {}

    def placed(self, pieces: Iterable[Piece]) -> list[tuple]:
        """The pieces as rows of one new sequence."""
        number, offset, rows = next(self.numbers), 0, []
        for piece in pieces:
            rows.append((*piece, number, offset))
            offset += len(piece[2]) // 4
        return rows

    def add(self, piece: Piece) -> list[tuple]:
        """Rows of the sequence that this piece completes, if it does."""
        size = len(piece[2]) // 4
        kind = int(self.plan[1][size])
        held = self.open.setdefault(kind, [])
        held.append(piece)
        return self.placed(self.open.pop(kind)) if len(held) == kind else []

    def loose(self) -> list[tuple]:
        """Rows of the pieces in half-filled sequences, without a place."""
        return [(*p, None, None) for held in self.open.values() for p in held]

    def joined(self, capacity: int) -> list[tuple]:
        """The same pieces laid end to end and cut where a sequence ends.

        The last sequence is cut at powers of two, which need no padding.
        """
        pieces = [p for kind in sorted(self.open) for p in self.open[kind]]
        left, rows = sum(len(p[2]) // 4 for p in pieces), []
        pieces.reverse()
        while left:
            room = capacity if left >= capacity else 1 << left.bit_length() - 1
            left -= room
            taken = []
            while room:
                doc_id, start, tokens, total = pieces.pop()
                size = min(room, len(tokens) // 4)
                taken.append((doc_id, start, tokens[:4 * size], total))
                if 4 * size < len(tokens):
                    pieces.append((doc_id, start + size, tokens[4 * size:], total))
                room -= size
            rows += self.placed(taken)
        return rows


def _batches(rows: Iterable[list[tuple]]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "tokens", "doc_tokens", "sequence_id", "offset"]
    held = []
    for some in itertools.chain(rows, [None]):
        held += some or []
        if held and (some is None or len(held) >= 4096):
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
            held = []


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Packs the token ids of ``docs (doc_id, text)`` into sequences of at most ``capacity`` ids.

    ``ranks`` is the vocabulary (:func:`load_ranks`); ``end_id`` follows each
    document.  Returns a row for each piece of a document: ``doc_id``,
    ``start`` (its document's ids before it), ``tokens`` (little-endian unsigned
    32-bit ids), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Pad sequences to ``capacity``, except those whose length is a power of two.

    Null and empty texts are the end id alone.  Rows that share an id are packed
    each on its own.  Names of special tokens in a text are ordinary text.  Extra
    columns are ignored; an empty table gives no rows.
    """
    plan = cutting_plan(capacity)
    end = np.array([end_id], "<u4").tobytes()

    def first_number(level: int) -> int:
        return level << 56 | TaskContext.get().partitionId() << 32

    def encoded(batches):
        tokens, filled = Tokens(ranks), Sequences(plan, first_number(0))
        pieces = (piece for batch in batches for doc_id, text in zip(*(c.to_pylist() for c in batch.columns))
                  for piece in _cut(doc_id, tokens.of(text or "") + end, plan))
        yield from _batches(map(filled.add, pieces))
        yield from _batches([filled.loose()])

    def refilled(level: int, last: bool):
        def fill(batches):
            filled = Sequences(plan, first_number(level))
            pieces = (p for b in batches for p in zip(*(c.to_pylist() for c in b.columns)))
            yield from _batches(map(filled.add, pieces))
            yield from _batches([filled.joined(capacity) if last else filled.loose()])
        return fill

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    packed, found, tasks = materialize(docs.mapInArrow(encoded, SCHEMA), "packed"), None, 2
    for level in itertools.count(1):
        placed = packed.where("sequence_id IS NOT NULL")
        found = placed if found is None else found.union(placed)
        if tasks == 1:
            return found
        loose = packed.where("sequence_id IS NULL").select("doc_id", "start", "tokens", "doc_tokens")
        tasks = (loose.agg(F.sum(F.length("tokens"))).first()[0] or 0) // LOOSE + 1
        packed = materialize(loose.repartition(tasks, "doc_id", "start").mapInArrow(refilled(level, tasks == 1), SCHEMA), "packed")
