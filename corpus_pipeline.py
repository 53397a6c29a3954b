"""Prepare a text corpus for training: from documents to token ids in five stages.

Each stage takes (spark, docs, source_dir) and returns the documents that go on,
with the same columns; the last returns tokens.  Between stages the documents are
written as Parquet, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, language, lines, mixing, near_dedup
from strata.llm.common import WORD, documents, ensure_checkpoint_dir

MIN_LANGUAGE_SCORE = 0.4
BLOCK_WORDS = 512


def with_length(docs: DataFrame) -> DataFrame:
    """Keep the column ``n_chars`` true after a change of text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble no learned language."""
    model = language.train(docs)
    known = language.identify(docs, model).where(
        (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return docs.join(known.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of each group of similar lines, and drop documents that have no word left."""
    rest = lines.drop_repeated_lines(docs).select(docs.columns)
    return with_length(rest.where(F.col("text").rlike(WORD)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = near_dedup.group_near_duplicates(docs).where("doc_id = component_id")
    return docs.join(groups.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace the documents by the blocks that a weighted mix of their sources takes."""
    return with_length(mixing.mixed_texts(docs, mixing.mix_sources(docs, block_words=BLOCK_WORDS)))


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each text, with the bytes they decode to and each token's offset in them."""
    return bpe.tokenise(docs)


STAGES = [
    ("keep known languages", keep_known_languages),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near-duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode tokens", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the intermediate tables stay in the
    session's checkpoint folder."""
    ensure_checkpoint_dir(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex[:12]}"
    docs = documents(spark, source_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
