"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before kept, as a written table,
and returns their columns; the last returns the vocabulary pieces of each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.exact_dedup import exact_duplicates
from barsmith.llm.mixing import mix_documents
from barsmith.llm.near_dedup import near_duplicates
from barsmith.llm.pieces import encode_documents, load_vocabulary
from barsmith.llm.quality_rules import quality_verdicts
from barsmith.llm.queries import vocabulary_file
from barsmith.session import materialize, prepare
from barsmith.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document as one value, beside its id and a hash of its text, so that no column can clash with ours."""
    return docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))


def _decided(docs: DataFrame, chosen: DataFrame, once: bool = False) -> DataFrame:
    """Rows of ``docs`` whose id and text are among ``chosen (doc_id, text_key)``; ``once`` drops repeated rows."""
    rows = _keyed(docs).alias("d").join(
        chosen.alias("c"), F.col("d.id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.key") == F.col("c.text_key")), "left_semi")
    return (rows.dropDuplicates(["id", "key"]) if once else rows).select("row.*")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep.

    Null, empty and short texts go.  Repeated rows are judged alike; an empty
    table stays empty.
    """
    prepare(spark)
    return _decided(docs, quality_verdicts(docs).where("kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each exact text.

    Texts that differ in white space alone are equal.  Of a row that repeats
    with its id and text one stays; null texts count as empty.
    """
    prepare(spark)
    return _decided(docs, exact_duplicates(docs).where("kept"), once=True)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates.

    Null and empty texts are similar to nothing and stay, repeated rows once.
    """
    prepare(spark)
    return _decided(docs, near_duplicates(docs).where("kept"), once=True)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sample drawn for the target shares of sources, languages and topics.

    A document of a rare group comes as several equal rows.  Null names form
    groups of their own; repeated rows are drawn alike.
    """
    prepare(spark)
    drawn = (mix_documents(docs).where("selected").groupBy("doc_id", "text_key").agg(F.max("copies").cast("int").alias("copies")))
    rows = _keyed(docs).alias("d").join(
        drawn.alias("c"), F.col("d.id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.key") == F.col("c.text_key")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Vocabulary pieces of each document, in place of its text and names.

    Null and empty texts have no pieces; repeated rows are encoded each.
    """
    prepare(spark)
    return encode_documents(docs, load_vocabulary(vocabulary_file()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("mixture", mixed_documents),
    ("vocabulary pieces", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``, each written before the next reads it."""
    docs = read_table(prepare(spark), folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
