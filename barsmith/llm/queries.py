"""The corpus operators over a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.exact_dedup import exact_duplicates
from barsmith.llm.language import language_of_documents
from barsmith.llm.line_dedup import drop_common_lines
from barsmith.llm.mixing import mix_documents
from barsmith.llm.near_dedup import near_duplicates
from barsmith.llm.packing import load_ranks, pack_documents
from barsmith.llm.phrases import phrase_collocations
from barsmith.llm.pieces import encode_documents, load_vocabulary
from barsmith.llm.quality_model import quality_of_documents
from barsmith.llm.quality_rules import quality_verdicts
from barsmith.llm.sharding import assign_shards
from barsmith.llm.source_audit import source_divergence
from barsmith.llm.toxicity import toxicity_of_documents
from barsmith.session import prepare
from barsmith.sources.tables import read_table

PIECES = "piece_bpe_32k.model"
RANKS = "byte_bpe_50k.tiktoken"


def vocabulary_file() -> str:
    """The piece vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES)


def common_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share: line counts and digest of the rest."""
    return drop_common_lines(read_table(prepare(spark), folder, "documents"), 10, 1).drop("text")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with equal text stays."""
    return exact_duplicates(read_table(prepare(spark), folder, "documents"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and draw of each document, for tempered source, language and topic shares."""
    return mix_documents(read_table(prepare(spark), folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, by a model fitted on three quarters of them."""
    return language_of_documents(read_table(prepare(spark), folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a grammar fitted on four fifths of the labels."""
    return toxicity_of_documents(read_table(prepare(spark), folder, "documents"), read_table(spark, folder, "labels"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Component of each document over links of 85 % shared five-word shingles."""
    return near_duplicates(read_table(prepare(spark), folder, "documents"), 85)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of each document, and whether the quality rules keep it."""
    return quality_verdicts(read_table(prepare(spark), folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary pieces of each document, and whether they decode to the same text."""
    return encode_documents(read_table(prepare(spark), folder, "documents"), load_vocabulary(vocabulary_file()))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of each document, none over 64 MB of text."""
    return assign_shards(read_table(prepare(spark), folder, "documents"), 64 << 20)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, by a model fitted on two thirds of the labels."""
    return quality_of_documents(read_table(prepare(spark), folder, "documents"), read_table(spark, folder, "labels"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's word use is from every other source of its language, and the 200 words that mark it."""
    return source_divergence(read_table(prepare(spark), folder, "documents"), 3, 200)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most often, for their frequency."""
    return phrase_collocations(read_table(prepare(spark), folder, "documents"), 30, 2000)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each piece of each document in training sequences of 2048 tokens, with a checksum of its ids."""
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    packed = pack_documents(read_table(prepare(spark), folder, "documents"), ranks)
    return packed.select("doc_id", "start", (F.length("tokens") / 4).cast("long").alias("length"),
                         F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
