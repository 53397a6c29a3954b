"""Ready-made corpus jobs over a folder of tables; each takes (spark, source_dir).

They run an operator on the whole table ``documents`` and add the counts and
digests by which two results can be compared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (bpe, credentials, exact_dedup, language, mixing, near_dedup, neighbours, personal, quality,
                        ranked_search, repeats)
from strata.llm.common import checkpointed, documents


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_columns(found: DataFrame, spans: str, counted: tuple[str, ...], fixed: tuple[str, ...]) -> DataFrame:
    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    own = of(*fixed)
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in counted]
    return found.select("doc_id", *counts, F.sha2(_joined(own), 256).alias("base_sha256"),
                        _joined(F.col(spans)).alias("spans"))


def find_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document, with a digest of those found by pattern alone."""
    kinds = ("assign", "access", "hex")
    return _span_columns(credentials.scan_secrets(documents(spark, source_dir)), "secrets", kinds, kinds)


def encode_and_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    tokens = bpe.decode_ids(bpe.encode_texts(documents(spark, source_dir)))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("bytes", 256).alias("decoded_sha256"))


def mix_by_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of its sources takes."""
    mix = mixing.mix_sources(documents(spark, source_dir))
    return (mix.documents.join(mix.taken(), "id", "left")
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken")))


def drop_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, from a new digest index."""
    index = f"digest_index_{uuid.uuid4().hex[:12]}"
    exact_dedup.create_index(spark, index)
    try:
        result = checkpointed(exact_dedup.add_to_index(documents(spark, source_dir), index))
    finally:
        spark.sql(f"DROP TABLE {index}")
    return result.withColumnRenamed("digest", "text_sha256")


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document, with a digest of what fixed patterns find."""
    fixed = ("email", "ip", "card", "phone")
    return _span_columns(personal.find_personal_data(documents(spark, source_dir)), "spans", fixed, fixed)


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, source_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.train(docs.where(~F.col("held_out") & F.col("lang").isNotNull()))
    return (language.identify(docs, model)
            .select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"),
                    "lang_pred", "score", "ambiguous"))


def group_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles; the smallest id stays."""
    groups = near_dedup.group_near_duplicates(documents(spark, source_dir), words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether its quality lets it stay."""
    scored = quality.score_quality(documents(spark, source_dir))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats text found elsewhere, and a digest of the rest."""
    rest = repeats.remove_repeats(documents(spark, source_dir))
    n_removed = F.aggregate("removed", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    return rest.select("doc_id", "n_bytes", n_removed.cast("long").alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def rank_for_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    items = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    return ranked_search.rank_documents(documents(spark, source_dir), items).select(
        F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def find_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one, by inner product."""
    vectors = spark.read.parquet(f"{source_dir.rstrip('/')}/embeddings.parquet")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
