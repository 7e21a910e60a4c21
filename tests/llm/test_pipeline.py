"""Each stage of the corpus pipeline on small tables that the test makes up."""

import collections

import numpy as np
import pytest

import corpus_pipeline as P
from barsmith.session import prepare

SCHEMA = "doc_id long, text string, lang string, source string, row string, id long, key string, text_key long, copies int"


def prose(seed, words=120):
    random = np.random.default_rng(seed)
    rare = ["".join(w) for w in random.choice(list("abcdefghinorst"), (words, 6))]
    return " ".join(np.where(random.random(words) < 0.5, rare, random.choice("the of and to in".split(), words)))


GOOD = [prose(i) for i in range(60)]


def table(spark, rows):
    """Documents with extra columns that a stage might use as names of its own."""
    prepare(spark)
    return spark.createDataFrame([(i, t, "en", f"s{n % 3}", "r", n, "k", n, 7) for n, (i, t) in enumerate(rows)], SCHEMA)


def kept(spark, stage, rows):
    docs = table(spark, rows)
    got = dict(P.STAGES)[stage](spark, docs, "")
    assert got.columns == docs.columns
    return sorted((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in got.collect())


def test_quality_stage(spark):
    bad = [(100, None), (101, ""), (102, "too short"), (103, "# | 12 $ " * 80), (104, "one two three " * 60)]
    good = [*enumerate(GOOD), (0, GOOD[0]), (None, GOOD[1])]
    assert kept(spark, "quality rules", good + bad) == sorted((-1 if i is None else i, t) for i, t in good)


def test_exact_stage(spark):
    rows = [(1, "a b"), (2, "a  b"), (3, "ab"), (4, "A b"), (5, None), (6, ""), (7, "c"), (7, "c"), (7, "d")]
    assert kept(spark, "exact duplicates", rows) == [(2, "a  b"), (4, "A b"), (5, ""), (7, "c"), (7, "d")]


def test_near_stage(spark):
    edited = GOOD[0].replace(" the ", " a ", 1)
    rows = [(5, GOOD[0]), (3, edited), (4, GOOD[1]), (4, GOOD[1]), (8, None), (9, "")]
    assert kept(spark, "near duplicates", rows) == sorted([(3, edited), (4, GOOD[1]), (8, ""), (9, "")])


def test_mixture_stage(spark):
    rows = list(enumerate(GOOD))
    drawn = collections.Counter(kept(spark, "mixture", rows))
    assert set(drawn) <= set(rows) and 40 <= sum(drawn.values()) <= 80


def test_last_stage_gives_back_every_text(spark):
    rows = [(1, GOOD[0]), (2, None), (3, ""), (3, ""), (4, "É 🎉")]
    got = dict(P.STAGES)["vocabulary pieces"](spark, table(spark, rows), "")
    assert sorted(r.doc_id for r in got.collect()) == [1, 2, 3, 3, 4] and got.where("NOT round_trip").count() == 0


@pytest.mark.parametrize("stage", [name for name, _ in P.STAGES])
def test_empty_table(spark, stage):
    assert dict(P.STAGES)[stage](spark, table(spark, [(1, "a")]).limit(0), "").count() == 0


def test_whole_run(spark, tmp_path):
    """Of 60 documents with copies, edits and junk, the good ones come through once before they are mixed."""
    rows = [*enumerate(GOOD), *((200 + i, t) for i, t in enumerate(GOOD)), (400, GOOD[3] + " end"), (401, "# | 12 $ " * 80)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id for r in P.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert 35 <= len(got) <= 60 and got <= set(range(60))
