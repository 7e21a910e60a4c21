"""How differently the sources of a language use its words.

The counts of each word in each source form a matrix that is mostly empty.  A
k2-tree stores it: each level halves both sides, and only quadrants with a count
have children.  Two sources are compared by walking their rows of the tree
together.  Where both are empty, every word has the same price, so the quadrant
is counted and not visited.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.words import WordHasher, mix, spread, text_blocks
from barsmith.session import materialize

#: Shares of a group's words are counted in billionths.
UNIT = 1_000_000_000
#: Words of a language that one tree holds on average.
COLUMNS = 1 << 14
#: Bytes of text whose words are counted together.
BLOCK = 1 << 24
#: Pairs of quadrants that a walk looks at together.
FRONTIER = 1 << 17

_GAPS = np.zeros(256, bool)
_GAPS[:128] = [not chr(c).isalpha() for c in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _count_terms(batches):
    """Occurrences and documents of each word by language and source; '' stands for the group itself."""
    hasher = WordHasher(_GAPS)
    for batch in batches:
        group = pa.StructArray.from_arrays(batch.columns[:2], ["lang", "source"])
        keys = pa.array([f"{len(a)} {a}{b}" for a, b in zip(*(c.to_pylist() for c in batch.columns[:2]))]).dictionary_encode()
        of_row = keys.indices.to_numpy()
        _, example = np.unique(of_row, return_index=True)
        none = np.zeros(len(example), np.int64)
        yield _counted(group, example, pa.array([""] * len(example), pa.large_string()), none, none)
        for first, last, data, starts in text_blocks(batch.column(2), BLOCK):
            data = _LOWER[data]
            begins, ends, rows = hasher.spans(data, starts)
            hashes = hasher.hashes(data, begins, ends)
            row = first + np.repeat(np.arange(last - first), np.diff(rows))
            _, place, n = np.unique(mix(hashes + row.astype(np.uint64)), return_index=True, return_counts=True)
            _, at, same, docs = np.unique(mix(hashes[place] + of_row[row[place]].astype(np.uint64)), return_index=True,
                                          return_inverse=True, return_counts=True)
            total = np.bincount(same, n, len(at)).astype(np.int64)
            at = place[at]
            sizes = ends[at] - begins[at]
            offsets = np.append(0, np.cumsum(sizes)).astype(np.int64)
            terms = pa.Array.from_buffers(pa.large_string(), len(at), [
                None, pa.py_buffer(offsets), pa.py_buffer(data[spread(begins[at], sizes)])])
            for k in range(0, len(at), 1 << 16):
                part = slice(k, k + (1 << 16))
                yield _counted(group, row[at[part]], terms[part], total[part], docs[part])


def _counted(group: pa.StructArray, rows: np.ndarray, terms: pa.Array, n: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    lang, source = group.take(pa.array(rows)).flatten()
    return pa.record_batch([lang, source, terms.cast(pa.string()), pa.array(n), pa.array(docs)],
                           ["lang", "source", "term", "n", "docs"])


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference of two shares over the second, rounded down."""
    return (p - q) * (p - q) // q


class CountTree:
    """A k2-tree of the cells of a matrix, with ``2 ** depth`` rows and columns.

    ``children[level][node]`` holds the four quadrants of a node, -1 for an empty
    one; the last level's quadrants are the cells, as places in ``values``.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, depth: int):
        self.depth, self.children = depth, []
        order = np.argsort(rows << depth | columns)
        nodes, self.values = (rows << depth | columns)[order], values[order]
        for _ in range(depth):
            rows, columns = nodes >> depth, nodes & (1 << depth) - 1
            above, parent = np.unique((rows >> 1) << depth | columns >> 1, return_inverse=True)
            quadrants = np.full((len(above) + 1, 4), -1, np.int32)  # the last row serves empty nodes
            quadrants[parent, 2 * (rows & 1) + (columns & 1)] = np.arange(len(nodes))
            self.children.insert(0, quadrants)
            nodes = above


def pair_divergence(tree: CountTree, empty: np.ndarray, columns: int) -> np.ndarray:
    """Divergence of every row from every other, summed over ``columns`` columns.

    ``empty`` is the share of a word that the row lacks.
    """
    n = len(empty)
    total, visited = np.zeros(n * n, np.int64), np.zeros(n * n, np.int64)
    root = np.zeros(1, np.int32)
    # Row ranges of two nodes over the same columns, and the nodes themselves.
    stack = [(0, root, root, root, root)]
    halves = np.arange(8, dtype=np.int32)
    row_a, row_b, column = halves >> 2, halves >> 1 & 1, halves & 1
    while stack:
        level, a, b, in_a, in_b = stack.pop()
        if level == tree.depth:
            p, q = np.where(in_a < 0, empty[a], tree.values[in_a]), np.where(in_b < 0, empty[b], tree.values[in_b])
            np.add.at(total, a * n + b, divergence(p, q))
            visited += np.bincount(a * n + b, minlength=n * n)
            continue
        in_a = tree.children[level][in_a][:, 2 * row_a + column].ravel()
        in_b = tree.children[level][in_b][:, 2 * row_b + column].ravel()
        a, b = (2 * a[:, None] + row_a).ravel(), (2 * b[:, None] + row_b).ravel()
        last = (n - 1) >> (tree.depth - level - 1)
        used = np.flatnonzero(((in_a >= 0) | (in_b >= 0)) & (a <= last) & (b <= last))
        for k in range(0, len(used), FRONTIER):
            part = used[k:k + FRONTIER]
            stack.append((level + 1, a[part], b[part], in_a[part], in_b[part]))
    return (total + (columns - visited) * divergence(empty[:, None], empty[None, :]).ravel()).reshape(n, n)


def _compare(key, cells, groups):
    """Partial divergence of all pairs of a language's sources, over the words of one tree."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])
    if not cells.num_rows:
        return schema.empty_table()
    sources, empty = groups.column("source").to_pylist(), groups.column("empty").to_numpy()
    number = {s: i for i, s in enumerate(sources)}
    rows = np.array([number[s] for s in cells.column("source").to_pylist()], np.int64)
    terms = cells.column("term").combine_chunks().dictionary_encode()
    columns = terms.indices.to_numpy().astype(np.int64)
    depth = int(max(len(sources), len(terms.dictionary), 2) - 1).bit_length()
    found = pair_divergence(CountTree(rows, columns, cells.column("p").to_numpy(), depth), empty, len(terms.dictionary))
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    source = pa.array(sources, pa.string())
    return pa.table([pa.array([key[0].as_py()] * len(a), pa.string()), source.take(pa.array(a)), source.take(pa.array(b)),
                     pa.array(found[a, b])], schema=schema)


def _share(count: str, words: str, terms: str) -> F.Column:
    """Smoothed share of a word in billionths, at least 1, without rounding on the way."""
    return F.expr(f"1 + ({UNIT}BD * cast({count} + 1 AS decimal(20, 0))) div cast({words} + {terms} AS decimal(20, 0))")


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Differences in word use between the sources of each language of ``docs (text, lang, source)``.

    Words are runs of letters; those in at least ``least_docs`` documents of a
    language count.  A source's share of a word is smoothed, so that no word has
    the share 0.  Returns ``lang, source, part, item, value, rank``.  In part
    ``pair`` the item is another source and the value the divergence of this
    source's shares from it, over all words.  In part ``term`` the item is a word
    more frequent here than in the whole language, up to rank ``top``.

    Null texts, languages and sources count as ''.  Sources without words take
    part, with equal shares of all words.  Repeated rows count each time.  Equal
    values are ranked by their item's bytes.  Extra columns are ignored; an empty
    table gives no rows.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = materialize(rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
                         .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "terms")
    everywhere = Window.partitionBy("lang", "term")
    cells = (counts.where("term != ''")
             .select("lang", "source", "term", "n", F.sum("docs").over(everywhere).alias("docs"),
                     F.sum("n").over(everywhere).alias("lang_n"),
                     (F.col("source") == F.min("source").over(everywhere)).cast("long").alias("first"))
             .where(F.col("docs") >= least_docs).drop("docs"))
    cells = materialize(cells, "cells")
    langs = cells.groupBy("lang").agg(F.sum("n").alias("lang_words"), F.sum("first").alias("terms"))
    groups = (counts.where("term = ''").select("lang", "source")
              .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0, ["words", "lang_words", "terms"]))
    groups = materialize(groups, "groups")
    cells = (cells.join(groups, ["lang", "source"])
             .select("lang", "source", "term", _share("n", "words", "terms").alias("p"),
                     _share("lang_n", "lang_words", "terms").alias("q"),
                     F.expr(f"pmod(xxhash64(term), 1 + terms div {COLUMNS})").alias("tree")))

    trees = groups.where("terms > 0").select(
        "lang", "source", _share("0", "words", "terms").alias("empty"),
        F.explode(F.expr(f"sequence(0L, terms div {COLUMNS})")).alias("tree"))
    pairs = (cells.select("lang", "tree", "source", "term", "p").groupBy("lang", "tree")
             .cogroup(trees.groupBy("lang", "tree"))
             .applyInArrow(_compare, "lang string, source string, item string, value long"))
    # Languages without words still name all pairs of their sources.
    bare = groups.where("terms = 0").select("lang", "source")
    bare = (bare.join(bare.withColumnRenamed("source", "item"), "lang").where("source != item")
            .withColumn("value", F.lit(0).cast("long")))
    pairs = pairs.union(bare.select(*pairs.columns)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (cells.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    ranked = pairs.withColumn("rank", F.row_number().over(order))
    return (ranked.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))
