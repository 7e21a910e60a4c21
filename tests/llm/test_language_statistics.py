"""Source audit, phrase mining and packing on small tables against plain Python."""

import collections
import itertools
import os
import re
import zlib

import numpy as np
import pytest

from barsmith.llm import packing, queries
from barsmith.llm.packing import cutting_plan, load_ranks, pack_documents
from barsmith.llm.phrases import phrase_collocations
from barsmith.llm.source_audit import source_divergence
from barsmith.session import prepare

ODD = [None, "", " \t\n", "one", "one", "One two\nthree\n", "x" * 70000, "日本語 🎉 ▁ é", "!!! ### 123", "a\x0bb\x0cc\r"]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, rows):
    """Documents made up for a test, with extra columns that operators use as names of their own."""
    prepare(spark)
    return spark.createDataFrame([(i, t, lang, source, "x", 1, "y", 2) for i, t, lang, source in rows],
                                 "doc_id long, text string, lang string, source string, term string, n long, phrase string, "
                                 "start long")


def random_texts(count, words, seed):
    """Sentences made up from few words with uneven frequencies, so that phrases repeat."""
    random = np.random.default_rng(seed)
    vocabulary = np.array(["the", "The", "of", "cat", "Émile", "émile", "new", "york", "city", "a1b", "x-y", "sat"])
    marks = np.array([" ", " ", " ", " ", "  ", "\t", ". ", "\n", ", "])
    weights = 1 / np.arange(1, len(vocabulary) + 1)
    texts = []
    for _ in range(count):
        chosen = random.choice(vocabulary, words, p=weights / weights.sum())
        texts.append("".join(w + m for w, m in zip(chosen, random.choice(marks, words))))
    return texts


def phrases_in_python(rows, least, top):
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        covered = collections.Counter()
        for p, a in found.items():
            for part in {p[i:j] for i, j in itertools.combinations(range(len(p) + 1), 2)} - {p}:
                covered[part] = max(covered[part], a)
        scored = []
        for p, a in found.items():
            if 100 * covered[p] < 80 * a:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -s)
                   for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("least, top", [(5, 1000), (30, 7)])
def test_phrases_equal_plain_python(spark, least, top):
    texts = random_texts(60, 200, 1) + ODD
    rows = [(i, t, [None, "en", "de", "und"][i % 4], "s") for i, t in enumerate(texts)]
    got = phrase_collocations(documents(spark, rows), least, top).collect()
    assert sorted(map(tuple, got)) == phrases_in_python(rows, least, top) and len(got) > 6


def divergence_in_python(rows, least, top):
    rows = [tuple(x or "" for x in r[1:]) for r in rows]
    counts, docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    result = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 1000000000 * (count[t] + 1) // total for t in kept}

        whole, by_source = shares(sum(groups.values(), collections.Counter())), {s: shares(c) for s, c in groups.items()}
        for s, p in by_source.items():
            pairs = [(o, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in by_source.items() if o != s]
            terms = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept if groups[s][t] and p[t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                result += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(result)


def test_divergence_equals_plain_python(spark, monkeypatch):
    """Several trees for a language, sources without words, and a language without any."""
    random = np.random.default_rng(2)
    texts = random_texts(50, 60, 3) + [" ".join("abcdefghijklmnopq"[x] * 3 for x in random.integers(0, 17, 40)) for _ in range(40)]
    rows = [(i, t, ["en", None, "de"][i % 3], f"s{i * i % 7}" if i % 5 else None) for i, t in enumerate(texts + ODD)]
    rows += [(900, None, "fr", "a"), (901, "12 34", "fr", "b"), (902, "", "en", "blank")]
    monkeypatch.setattr("barsmith.llm.source_audit.COLUMNS", 4)
    got = source_divergence(documents(spark, rows), 3, 5).collect()
    assert sorted(map(tuple, got)) == divergence_in_python(rows, 3, 5)


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS))


def test_every_token_is_packed_once(spark, ranks, monkeypatch):
    """Sequences have no gap, almost no padding, and give back the ids of the reference tokenizer."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    monkeypatch.setattr(packing, "LOOSE", 30000)
    texts = random_texts(150, 90, 4) + random_texts(3, 9000, 5) + ODD + ["it's  \n 'll <|endoftext|>　\x1c x"]
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)]).repartition(5)
    got = pack_documents(docs, ranks, 512).toPandas()
    got["length"] = got.tokens.str.len() // 4
    for i, rows in got.sort_values("start").groupby("doc_id"):
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [1]
        assert b"".join(rows.tokens) == np.array(ids, "<u4").tobytes() and set(rows.doc_tokens) == {len(ids)}
        assert list(rows.start) == [0, *np.cumsum(rows.length)[:-1]]
    assert got.doc_id.nunique() == len(texts)
    for _, rows in got.sort_values("offset").groupby("sequence_id"):
        assert list(rows.offset) == [0, *np.cumsum(rows.length)[:-1]]
    sizes = got.groupby("sequence_id").length.sum()
    padding = (512 - sizes)[sizes & (sizes - 1) != 0]
    assert sizes.max() <= 512 and padding.sum() < 0.01 * sizes.sum()


def test_cutting_plan_covers_every_length():
    length, kind = cutting_plan(2048)
    for n in range(1, 2049):
        left, pieces = n, 0
        while left:
            assert 0 < length[left] <= 2048 // kind[left]
            left, pieces = left - length[left], pieces + 1
        assert pieces <= 5


def test_packed_checksums(spark, data_dir, ranks):
    """Each piece's checksum is that of its ids."""
    folder, tokens = os.path.join(data_dir, "sf0.001"), packing.Tokens(ranks)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    ids = {i: tokens.of(t or "") + b"\1\0\0\0" for i, t in texts.items()}
    got = queries.packed_sequences(spark, folder).collect()
    assert sum(r.length for r in got) == sum(map(len, ids.values())) / 4
    assert all(zlib.crc32(ids[r.doc_id][4 * r.start:4 * (r.start + r.length)]) == r.ids_crc32 for r in got)


@pytest.mark.parametrize("operator", [phrase_collocations, source_divergence, lambda d: pack_documents(d, {b"a": 0})])
def test_empty_tables(spark, operator):
    assert operator(documents(spark, []).limit(0)).count() == 0
