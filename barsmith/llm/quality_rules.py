"""Quality rules from the shape of a text's characters and words.

A document's histograms of character classes and of common words are compared
with those of the corpus's languages by Jensen-Shannon distance.  Prose lies
close to its own language; tables, symbol noise and shouting do not.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.session import materialize

SPACE = r"[\x20\x09-\x0D]"
#: Removed from a text one after another; what each step removes is one class.
CLASSES = {"lower": r"\p{Ll}+", "upper": r"[\p{Lu}\p{Lt}]+", "other_letter": r"[\p{L}\p{M}]+", "space": SPACE + "+",
           "symbol": r"[#*$%&|<>]+", "digit": r"\p{N}+", "stop": r"[.,]+"}
#: Languages with this share of all words, 50 at most, are references for every document, whatever its own language.
LEAST_SHARE = 0.02
#: Any other language with this many words is a reference for its own documents.
LEAST_WORDS = 5000
#: Common words for each language: those of up to so many characters with this share of its words at least.
COMMON, COMMON_CHARS, COMMON_SHARE = 16, 5, 0.002


@dataclass(frozen=True)
class Limits:
    """Largest distances of a document that is kept."""

    characters: float = 0.18
    words: float = 0.3
    #: Fewer words than this are judged by their characters alone.
    min_words: int = 100


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    trimmed = F.trim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE + "+"))


def repeated_words(words: Column) -> Column:
    """Number of ``words`` inside three-word windows that occur twice or more.

    Sorting the windows puts equal ones side by side; their positions, sorted
    again, give the words covered without counting overlaps twice.
    """
    def repeated(windows: Column) -> Column:
        numbered = F.sort_array(F.arrays_zip(windows.alias("h"), F.sequence(F.lit(1), F.size(windows)).alias("i")))
        return _let(numbered, lambda s: F.transform(
            F.filter(s, lambda x, k: F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False))), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def rest(first: int) -> Column:
        return F.slice(words, F.lit(first), F.greatest(F.size(words) - 2, F.lit(0)))

    pairs = F.zip_with(rest(1), rest(2), lambda a, b: F.xxhash64(a, b))
    return _let(F.zip_with(pairs, rest(3), lambda a, b: F.xxhash64(a, b)), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
                .otherwise(_let(F.sort_array(repeated(h)), covered)))


def common_words(docs: DataFrame) -> tuple[list[str], DataFrame]:
    """The most frequent words of each language of ``docs (text, lang)``, counted over all rows.

    Those of large languages come as one list; each smaller language with
    enough words has a row ``own_lang, own_words, own_shares`` of a table.
    """
    words = docs.select("lang", F.explode(_words(F.coalesce(F.col("text"), F.lit("")))).alias("word"))
    # Longer words count together, so that each language's total is exact.
    short = F.when(F.length("word") <= COMMON_CHARS, F.col("word"))
    counts = words.groupBy("lang", short.alias("word")).agg(F.count("*").alias("n"))
    counts = materialize(counts, "words")
    languages = _references(counts.groupBy("lang").agg(F.sum("n").alias("total")))
    totals = {r.lang: r.total for r in languages.where("large").collect()}
    frequent = reduce(or_, (F.col("lang").eqNullSafe(F.lit(lang)) & (F.col("n") >= COMMON_SHARE * total)
                            for lang, total in totals.items()), F.lit(False))
    found: dict[str | None, list[str]] = {}
    for r in counts.where(frequent & F.col("word").isNotNull()).orderBy(F.desc("n"), "word").collect():
        if r.word.isalpha():
            found.setdefault(r.lang, []).append(r.word)
    small = languages.where("NOT large").select(F.col("lang").alias("own_lang"), "total")
    rank = F.row_number().over(Window.partitionBy("own_lang").orderBy(F.desc("n"), "word"))
    own = (counts.where(F.col("word").rlike(r"^[\p{L}\p{M}]+$"))
           .join(F.broadcast(small), F.col("lang").eqNullSafe(F.col("own_lang")))
           .where(F.col("n") >= COMMON_SHARE * F.col("total")).withColumn("rank", rank).where(F.col("rank") <= COMMON)
           .groupBy("own_lang").agg(F.sort_array(F.collect_list(F.struct("word", (F.col("n") / F.col("total")).alias("share")))).alias("x"))
           .select("own_lang", F.col("x.word").alias("own_words"), F.col("x.share").alias("own_shares")))
    return sorted({w for words in found.values() for w in words[:COMMON]}), materialize(own, "own_words")


def _references(totals: DataFrame) -> DataFrame:
    """Rows of ``totals (lang, total)`` whose language has words enough to be a reference; ``large`` ones are for all documents."""
    every = F.sum("total").over(Window.partitionBy())
    return totals.withColumn("large", F.col("total") >= LEAST_SHARE * every).where(F.col("large") | (F.col("total") >= LEAST_WORDS))


def measure(docs: DataFrame, common: list[str], own: DataFrame) -> DataFrame:
    """Counts and histograms of every row of ``docs (doc_id, text, lang)``.

    ``characters`` has a count for each class; ``bins`` and ``counts`` number
    the common words found, with all other words as bin 0.  Documents of the
    languages in ``own`` also get their distance from that language's words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    out = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "lang", text.alias("text"))
    left, seen = F.col("text"), []
    for name, pattern in CLASSES.items():
        out = out.withColumn(f"without_{name}", F.regexp_replace(left, pattern, ""))
        seen.append(F.length(left) - F.length(f"without_{name}"))
        left = F.col(f"without_{name}")
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x, F.lit(" \t\n\x0b\f\r")) != "")
    out = (out.withColumn("words", _words(F.col("text"))).withColumn("characters", F.array(*seen, F.length(left)))
           .withColumn("histogram", _histogram(F.col("words"), common))
           .join(F.broadcast(own), F.col("lang").eqNullSafe(F.col("own_lang")), "left"))
    return out.select(
        "doc_id", "text_key", "lang", F.size("words").cast("long").alias("n_words"),
        (F.length("text") - F.col("characters")[3]).cast("long").alias("word_chars"),
        F.col("characters")[4].cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"), "characters", "histogram.*",
        F.when(F.col("own_words").isNotNull() & (F.size("words") > 0), _own_distance()).alias("own_word_distance"))


def _histogram(words: Column, common: list[str]) -> Column:
    number = F.map_from_arrays(F.array(*map(F.lit, common)), F.array(*(F.lit(i + 1) for i in range(len(common)))))
    found = F.transform(F.filter(words, lambda w: w.isin(common)), lambda w: F.try_element_at(number, w))

    def counted(found: Column) -> Column:
        bins = F.array_distinct(found)
        ends = F.transform(bins, lambda b: F.array_position(found, b))
        counts = _let(ends, lambda s: F.transform(
            s, lambda p, k: F.coalesce(F.get(s, k + 1), F.size(found) + F.lit(1).cast("long")) - p))
        return F.struct(F.concat(F.array(F.lit(0)), bins).alias("bins"),
                        F.concat(F.array((F.size(words) - F.size(found)).cast("long")), counts).alias("counts"))

    if not common:
        return F.struct(F.array(F.lit(0)).alias("bins"), F.array(F.size(words).cast("long")).alias("counts"))
    return _let(F.sort_array(found), counted)


def _own_distance() -> Column:
    """Distance between the histogram of ``own_words`` in ``words`` and their ``own_shares``, each with the rest as bin 0."""
    def with_rest(shares: Column) -> Column:
        return _let(shares, lambda s: F.concat(F.array(1 - F.aggregate(s, F.lit(0.0), lambda a, b: a + b)), s))

    found = F.filter("words", lambda w: F.array_contains(F.col("own_words"), w))
    shares = _let(found, lambda f: F.transform("own_words", lambda c: F.size(F.filter(f, lambda w: w == c)) / F.size("words")))
    return _distance(F.sequence(F.lit(0), F.size("own_words")), with_rest(shares), F.array(with_rest(F.col("own_shares"))))


def language_references(measured: DataFrame, common: list[str]) -> tuple[list[list[float]], list[list[float]], DataFrame]:
    """Shares of the character classes and of the common words for each large language.

    The table has ``ref_lang, large`` of every reference, and as
    ``own_characters`` the classes of those that are not large.

    A character class has its median share among the language's documents, so
    noise in a minority of them does not shift what counts as usual.
    """
    used = measured.where("n_words > 0")
    length = F.aggregate("characters", F.lit(0), lambda a, b: a + b)
    medians = [F.percentile_approx(F.col("characters")[i] / length, 0.5).alias(f"c{i}")
               for i in range(len(CLASSES) + 1)]
    languages = materialize(_references(used.groupBy("lang").agg(F.sum("n_words").alias("total"), *medians)), "languages")
    sizes = languages.where("large").orderBy("lang").collect()
    bins = (used.select("lang", F.explode(F.arrays_zip("bins", "counts")).alias("x")).groupBy("lang", "x.bins")
            .agg(F.sum("x.counts").alias("n")).where(F.col("lang").isNull() | F.col("lang").isin(
                [r.lang for r in sizes if r.lang is not None])).collect())
    counts = {(r.lang, r.bins): r.n for r in bins}
    characters = [[r[f"c{i}"] / sum(r[f"c{j}"] for j in range(len(CLASSES) + 1)) for i in range(len(CLASSES) + 1)]
                  for r in sizes]
    words = [[counts.get((r.lang, b), 0) / r.total for b in range(len(common) + 1)] for r in sizes]
    every = reduce(add, (F.col(f"c{i}") for i in range(len(CLASSES) + 1)))
    own = F.when(~F.col("large"), F.array(*(F.col(f"c{i}") / every for i in range(len(CLASSES) + 1))))
    return characters, words, languages.select(F.col("lang").alias("ref_lang"), "large", own.alias("own_characters"))


def _distance(bins: Column, shares: Column, references: Column) -> Column:
    """Least Jensen-Shannon distance, 0 to 1, between a sparse histogram and an array of references."""
    def term(p: Column, q: Column) -> Column:
        # What the bin adds, less what it would add if the document had nothing in it.
        own = F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
        other = F.when(q > 0, q * F.log2(2 * q / (p + q))).otherwise(0.0)
        return (own + other - q) / 2

    def to(reference: Column) -> Column:
        terms = F.zip_with(bins, shares, lambda b, p: term(p, F.get(reference, b)))
        return F.aggregate(terms, F.lit(0.5), lambda a, b: a + b)

    nearest = F.array_min(F.transform(references, to))
    return F.sqrt(F.greatest(nearest, F.lit(0.0)))


def _table(rows: list[list[float]]) -> Column:
    return F.array(*(F.array(*map(F.lit, r)) for r in rows))


def quality_verdicts(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Counts, distances and verdict for every row of ``docs (doc_id, text, lang)``.

    Returns ``doc_id, text_key, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, character_distance, word_distance`` and
    ``kept``.  A document fails at once with under 50 words or with more than
    half of them in repeated three-word windows; else both distances to the
    nearest language, its own or a large one, must stay within ``limits``.  If
    its ``lang`` has too few words to compare with, ``word_distance`` is null
    and the characters decide, with all letters alike as it may have a script
    of its own.

    Null, empty and blank texts have no words, null distances, and fail.  Rows
    without a language count as a language of their own.  Repeated rows are
    judged alike, extra columns are ignored, and an empty table gives no rows.
    """
    common, own = common_words(docs)
    rows = materialize(measure(docs, common, own), "measured")
    characters, words, languages = language_references(rows, common)
    if not characters:
        characters, words = [[0.0] * (len(CLASSES) + 1)], [[0.0] * (len(common) + 1)]
    rows = rows.join(F.broadcast(languages), F.col("lang").eqNullSafe(F.col("ref_lang")), "left")
    length = F.aggregate("characters", F.lit(0), lambda a, b: a + b)
    all_classes = F.sequence(F.lit(0), F.lit(len(CLASSES)))
    seen = F.when(F.col("large").isNotNull(), F.col("characters")).otherwise(
        F.transform("characters", lambda c, i: F.when(i == 0, c + F.col("characters")[2]).when(i == 2, 0).otherwise(c)))
    shares = F.transform(seen, lambda c: c / length)
    by_characters = _distance(all_classes, shares, _table(characters))
    own_characters = F.when(F.col("own_characters").isNotNull(), _distance(all_classes, shares, F.array("own_characters")))
    by_words = _distance(F.col("bins"), F.transform("counts", lambda c: c / F.col("n_words")), _table(words))
    some = F.col("n_words") > 0
    comparable = F.coalesce("large", F.lit(False)) | F.col("own_word_distance").isNotNull()
    rows = (rows.withColumn("character_distance", F.when(some, F.least(by_characters, own_characters)))
            .withColumn("word_distance", F.when(some & comparable, F.least(by_words, "own_word_distance")))
            .withColumn("base_failed", (F.col("n_words") < 50)
                        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))
    near = ((F.col("character_distance") <= limits.characters)
            & ((F.col("n_words") < limits.min_words) | F.col("word_distance").isNull()
               | (F.col("word_distance") <= limits.words)))
    return rows.select("doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "character_distance", "word_distance",
                       (~F.col("base_failed") & near).alias("kept"))
