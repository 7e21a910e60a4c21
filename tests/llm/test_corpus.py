"""Corpus operators on small tables against plain Python, and on odd and empty tables."""

import collections
import itertools
import os
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barsmith.llm import line_index, queries, statements
from barsmith.llm.exact_dedup import exact_duplicates
from barsmith.llm.language import language_of_documents
from barsmith.llm.line_dedup import drop_common_lines
from barsmith.llm.mixing import mix_documents, rake
from barsmith.llm import near_dedup
from barsmith.llm.near_dedup import near_duplicates
from barsmith.llm.pieces import Vocabulary, decode_documents, encode_documents, load_vocabulary
from barsmith.llm.quality_model import quality_of_documents, text_features
from barsmith.llm.quality_rules import quality_verdicts
from barsmith.llm.sharding import assign_shards
from barsmith.llm.topics import assign_topics, fit_topics, topic_scores, topic_sums, word_buckets
from barsmith.llm.toxicity import (CLAUSE_END, INSULT, NEGATION, PRIOR, TARGET, ToxicityModel, attacks, clause_transducer,
                                   compose, lexicon, scope_transducer, toxicity_of_documents)
from barsmith.llm.words import WordHasher, text_blocks
from barsmith.session import prepare

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, class string, label string"


def table(spark, texts, ids=None):
    """Documents made up for a test, with extra columns that operators use as names of their own."""
    prepare(spark)
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None if n % 5 == 4 else "en", "a" if n % 3 else None, n, "x", "y", "z")
                                  for n, (i, t) in enumerate(zip(ids, texts))], SCHEMA)


LONG = " ".join(f"word{i % 977} Über{i}" for i in range(20000))
ODD = [None, "", " \t\n", "one", "one", "One two\nthree\n", "x" * 70000, LONG, LONG, "日本語 🎉 ▁ é", "!!! ### 123", "a\x0bb\x0cc\r"]


def labels(spark, toxic=True):
    rows = [(i, i % 2, i % 2) for i in range(12)] + [(3, None, None), (None, 1, 1), (3, 0, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


OPERATORS = {
    "line dedup": lambda s, d: drop_common_lines(d, 2),
    "exact dedup": lambda s, d: exact_duplicates(d),
    "mixing": lambda s, d: mix_documents(d),
    "language": lambda s, d: language_of_documents(d),
    "toxicity": lambda s, d: toxicity_of_documents(d, labels(s)),
    "near dedup": lambda s, d: near_duplicates(d),
    "quality rules": lambda s, d: quality_verdicts(d),
    "pieces": lambda s, d: encode_documents(d, small_vocabulary()),
    "sharding": lambda s, d: assign_shards(d, 1000),
    "quality model": lambda s, d: quality_of_documents(d, labels(s)),
}


def small_vocabulary():
    pieces = ["▁", "▁a", "a", "b", "ab", "abc", "c", "▁▁", "é", "▁wo", "rd", "bc", "aa"]
    return Vocabulary([(256 + i, p, -1.0 - (i * 7 % 5)) for i, p in enumerate(pieces)], list(range(256)))


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, name):
    """Every row comes back once, whatever its columns hold; no rows give none."""
    docs = table(spark, ODD, [0, 1, 2, 3, 3, None, 6, 7, 7, 9, None, 11])
    got = OPERATORS[name](spark, docs).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r.doc_id) for r in docs.collect())
    if "score" in got[0].__fields__:
        assert all(0 <= r.score <= 1 for r in got)
    assert OPERATORS[name](spark, docs.limit(0)).count() == 0


@pytest.mark.parametrize("query, sql", [(queries.common_lines_dropped, statements.COMMON_LINES_DROPPED),
                                        (queries.exact_copies, statements.EXACT_COPIES)])
def test_equals_statement(spark, data_dir, query, sql):
    folder = os.path.join(data_dir, "sf0.01")
    duck = duckdb.connect()
    duck.execute(f"create view documents as select * from '{folder}/documents.parquet'")
    want = duck.sql(sql)
    got = query(spark, folder).select(*want.columns).collect()
    assert sorted(map(tuple, got)) == sorted(want.fetchall())


def test_line_index_is_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    slots = line_index.Slots(*line_index.build(np.unique(keys))).of(np.unique(keys))
    assert sorted(slots) == list(range(len(slots)))


def test_word_hashes_do_not_depend_on_place():
    texts = ["Ab cd", "", "cd  ab\n", "x" * 200000 + " cd", None, "ab"]
    hasher, found = WordHasher(piece=64), []
    for _, _, data, starts in text_blocks(pa.array(texts), 7):
        words, rows = hasher.words(data, starts)
        found += [list(words[a:b]) for a, b in zip(rows, rows[1:])]
    ab, cd = found[0]
    assert found[1] == found[4] == [] and found[2] == [cd, ab] and found[3][1] == cd and found[5] == [ab]
    whole = WordHasher()
    for _, _, data, starts in text_blocks(pa.array(texts)):
        assert whole.words(data, starts)[0].tolist() == [w for f in found for w in f]


def shingles(text):
    words = WORD.findall(text.lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("part", [near_dedup.PART, 3])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, part):
    """Chains and a group of edited copies, against links between all pairs; small parts split every bucket."""
    monkeypatch.setattr(near_dedup, "PART", part)
    random = np.random.default_rng(3)
    base = [f"w{x}" for x in random.integers(0, 10000, 300)]
    texts = []
    for _ in range(60):
        copy = list(base)
        for at in random.integers(0, 300, random.integers(0, 12)):
            copy[at] = f"n{random.integers(0, 10000)}"
        texts.append(" ".join(copy))
    texts += [" ".join(f"v{x}" for x in random.integers(0, 10000, 80)) for _ in range(40)] + ["", "a b", "A  b", "a b c"]
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in near_duplicates(table(spark, texts), 85).collect()}
    assert got == {i: (root[i], len(sets[i])) for i in range(len(texts))}


def test_quality_counts_equal_plain_python(spark):
    texts = [*ODD[:6], "a b c a b c d", "a b a b a b", "# x\n# x\n\n# x <|>", "to be or not to be or not " * 9]
    got = {r.doc_id: r for r in quality_verdicts(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        count = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_small_languages_are_kept(spark):
    """Clean texts of a language with 1 % of the words, and of one with a single document in a script of its own.

    The texts are made up: each language has a few frequent words among many rare ones.
    """
    random = np.random.default_rng(5)

    def text(frequent, letters, n):
        rare = ["".join(w) for w in random.choice(list(letters), (n, 7))]
        return " ".join(np.where(random.random(n) < 0.6, rare, random.choice(frequent, n)))

    docs = [(i, text("the of and to in".split(), "abcdefgh", 2000), "en") for i in range(400)]
    docs += [(1000 + i, text("og det er til som".split(), "klmnoprs", 400), "da") for i in range(20)]
    docs += [(2000, text("של את על".split(), "אבגדהוזח", 400), "he")]
    docs += [(3000, text("the of and to in".split(), "abcdefgh", 400), "da"), (3001, "| 12 # 7 % " * 40, "he"),
             (3002, text(["zz"], "tuvwxyz", 400), "da")]
    prepare(spark)
    got = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(docs, "doc_id long, text string, lang string")).collect()}
    assert [i for i, kept in got.items() if not kept] == [3001, 3002]


def test_pieces_have_the_best_score_and_decode_exactly(spark):
    vocabulary = small_vocabulary()
    texts = ["abcabc", "aab  abc", "wo word é▁", "ü" * 60 + "ab" * 40, "abc" * 30]
    docs = table(spark, texts)
    encoded = encode_documents(docs, vocabulary).cache()
    spelled = {bytes(vocabulary.bytes[s:s + n]).decode("latin-1"): vocabulary.scores[i] for i, (s, n) in enumerate(
        zip(vocabulary.starts, vocabulary.lengths)) if i > 255}
    for r in encoded.collect():
        text = (" " + texts[r.doc_id]).encode().decode("latin-1")
        if not text.isascii():
            continue
        best = [0.0] + [-1e9] * len(text)
        for a, b in itertools.combinations(range(len(text) + 1), 2):
            score = spelled.get(text[a:b], vocabulary.fallback if b == a + 1 else -1e9)
            best[b] = max(best[b], best[a] + score)
        assert abs(best[-1] - sum(vocabulary.scores[t] if t > 255 else vocabulary.fallback for t in r.token_ids)) < 1e-6
    assert {r.doc_id: r.text for r in decode_documents(encoded, vocabulary).collect()} == dict(enumerate(texts))


def test_public_vocabulary_round_trip(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")
                              if os.path.isdir(os.path.join(data_dir, "odd")) else f"{data_dir}/sf0.001/documents.parquet")
    prepare(spark)
    assert encode_documents(docs, load_vocabulary(queries.vocabulary_file())).where("NOT round_trip").count() == 0


def test_shards_fit_and_split_only_when_needed(spark):
    docs = table(spark, ["x" * (i % 50) for i in range(3000)] + ["y" * 900] * 3 + ["z" * 60] * 50,
                 [*range(3000), 1, 1, 1, *[2] * 50])
    got = assign_shards(docs, 500).toPandas()
    assert got[got.n_bytes <= 500].shard_bytes.max() <= 500
    assert (got[got.n_bytes > 500].groupby("shard").size() == 1).all()
    sums = got[got.shard.str.fullmatch("[01]+")].groupby("shard").n_bytes.sum()
    for shard in sums.index:
        assert got[got.shard.str.startswith(shard[:-1])].n_bytes.sum() > 500


def test_raking_meets_all_targets():
    mass = np.array([40.0, 10, 30, 20])
    groups, targets = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])], [np.array([0.6, 0.4]), np.array([0.5, 0.5])]
    weighted = mass * rake(mass, groups, targets)
    for group, target in zip(groups, targets):
        assert np.allclose(np.bincount(group, weighted) / weighted.sum(), target)


def mixed(spark, sizes, targets=None):
    """Mixture of made-up documents, ``sizes`` of them from each source."""
    prepare(spark)
    rows = [(1000 * k + i, "one two three", f"s{k}", "en") for k, n in enumerate(sizes) for i in range(n)]
    return mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), targets).toPandas()


def test_rare_sources_reach_their_target(spark):
    got = mixed(spark, [900, 100], {"source": {"s0": 0.5, "s1": 0.5}})
    assert np.allclose(got.groupby("source").weight.sum(), [500, 500])
    assert np.allclose(got.groupby("source").copies.sum(), [500, 500], atol=60)


def test_each_of_many_sources_has_a_target(spark):
    got = mixed(spark, [2] * 300 + [20])
    sums = got.groupby("source").weight.sum()
    assert np.allclose(sums.drop("s300"), sums["s0"]) and np.isclose(sums["s300"] / sums["s0"], 10 ** 0.7)


def test_clause_grammar():
    """An insult counts by its clause: aimed, negated, or neither after the clause ends."""
    steps, state, found = compose(scope_transducer(), clause_transducer()), (0, 0), []
    for symbol in (INSULT, CLAUSE_END, TARGET, INSULT, CLAUSE_END, NEGATION, INSULT, CLAUSE_END, INSULT):
        state, kind = steps[state, symbol]
        found += [kind] if kind is not None else []
    assert found == [0, 1, 3, 0]


def test_threats_before_and_after_the_person():
    """A threat counts wherever its clause names the person; the sentences are made up for the test."""
    aimed = ["I will kill you", "you I will kill", "ich werde dich töten", "umbringen werde ich dich", "je vais te tuer",
             "je vais tuer vous tous", "je vais t'attraper et frapper", "te voy a matar", "voy a matar a usted"]
    aimed += ["I killed you", "I will murder you", "te mataré", "usted, te mataremos"]
    others = ["they kill time", "to kill time, you wait", "don't kill it", "T cells kill viruses"]
    found = attacks(pa.array([*aimed, *others, "I will not kill you"]), ToxicityModel(*lexicon({}), 5 * PRIOR, -3.0))
    assert found[:, 2].tolist() == [1] * len(aimed) + [0] * (len(others) + 1)
    assert found[-1].tolist() == [0, 0, 0, 0, 0, 1, 0, 0, 0]


def test_contracted_negation():
    """A denied insult weighs less than the insult; the sentences are made up for the test."""
    found = attacks(pa.array(["you aren't stupid", "you stupid"]), ToxicityModel(*lexicon({}), 5 * PRIOR, -3.0)) @ PRIOR
    assert found[0] < found[1]


def test_a_text_is_scored_by_itself(spark):
    """The row before it leaves a text's quality statistics alone."""
    alone, after = (np.concatenate([s for *_, s in text_features(pa.array(t), np.ones(len(t)))])[-1]
                    for t in (["b c d"], ["a b", "", "b c d"]))
    assert (alone == after).all()


def test_every_language_is_learned(spark):
    """Many small languages, each made up with letters of its own, beside a large one."""
    random, prepared = np.random.default_rng(7), prepare(spark)
    rows = [(1000 * k + i, " ".join("".join(random.choice([chr(0x4E00 + 5 * k + x) for x in range(5)], 4)) for _ in range(30)), f"l{k}")
            for k in range(230) for i in range(60 if k == 0 else 8)]
    got = language_of_documents(prepared.createDataFrame(rows, "doc_id long, text string, lang string")).toPandas()
    assert (got.lang_pred == "l" + (got.doc_id // 1000).astype(str)).mean() > 0.95 and got.lang_pred.nunique() > 220


def test_topics_follow_all_documents():
    """A subject that the first scores have never seen gets a topic of its own."""
    texts = pa.array(["red green blue"] * 50 + ["one two three"] * 50 + ["north south east"] * 50)
    hashed = pa.table({k: v for k, v in zip(["buckets", "counts"], next(word_buckets(iter([pa.record_batch([texts[:100]], ["text"])]))).columns)})
    scores = fit_topics(hashed, 4)
    for _ in range(2):
        slots, n = next(topic_sums(scores)(iter([pa.record_batch([texts], ["text"])]))).columns
        sums = np.zeros(scores.size)
        sums[slots.to_numpy()] = n.to_numpy()
        assert np.isclose(sums.sum(), 450)
        scores = topic_scores(sums.reshape(scores.shape))
    found = next(assign_topics(scores)(iter([pa.record_batch([texts], ["text"])]))).column("topic").to_numpy()
    assert len({tuple(set(found[k:k + 50])) for k in (0, 50, 100)}) == 3


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, known = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    share = lambda rows, right: rows.where("held_out").agg(F.avg(F.expr(right).cast("int"))).first()[0]
    assert share(queries.languages(spark, folder).join(docs, "doc_id"), "lang = lang_pred") > 0.99
    assert share(queries.quality(spark, folder).join(known, "doc_id"), "predicted = quality") > 0.98
    toxic = queries.toxicity(spark, folder).join(known, "doc_id")
    assert share(toxic.where("toxic = 1"), "predicted = 1") > 0.75
    assert share(toxic.where("toxic = 0"), "predicted = 0") > 0.99
