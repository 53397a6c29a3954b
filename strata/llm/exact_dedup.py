"""Exact dedup against a persistent digest index.

The index is a table of one row per distinct text, bucketed and sorted by the
text's digest.  A batch of documents is reduced to one row per digest, and a
sort-merge anti-join against the index, whose side needs no shuffle, leaves the
digests that are new.  These are appended in the same buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import checkpointed, without_white_space


def create_index(spark: SparkSession, table: str, buckets: int = 64, id_type: str = "bigint") -> None:
    """Create the index table unless it exists; choose ``buckets`` for its final size."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest STRING, keep_id {id_type}) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS")


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest, n_chars); texts that differ in white space alone share a digest.

    NULL counts as the empty text.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    return docs.select(docs[id_col].alias("id"), F.sha2(without_white_space(text), 256).alias("digest"),
                       F.char_length(text).alias("n_chars"))


def add_to_index(docs: DataFrame, table: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Append the new texts of ``docs`` to the index and say which documents stay.

    One row per document: id, keep_id, group_size, kept and digest.  Of equal texts
    in a batch the longest original stays, then the smallest id; a text that an
    earlier batch brought keeps that batch's document.  ``group_size`` counts the
    batch's documents.  Adding a batch again changes nothing.
    """
    spark = docs.sparkSession
    rows = checkpointed(digests(docs, id_col, text_col))
    longest = rows.groupBy("digest").agg(F.max("n_chars").alias("n_chars"), F.count("*").alias("group_size"))
    first = rows.groupBy("digest", "n_chars").agg(F.min("id").alias("keep_id"))
    groups = checkpointed(longest.join(first, ["digest", "n_chars"]).select("digest", "keep_id", "group_size"))

    buckets = int(next(r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()
                       if r.col_name == "Num Buckets"))
    new = groups.join(spark.table(table).hint("merge"), "digest", "left_anti").select("digest", "keep_id")
    (new.repartition(buckets, "digest").write.mode("append").format("parquet")
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(table))

    stays = groups.select("digest", "group_size").join(spark.table(table), "digest")
    return (rows.join(stays, "digest")
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    (F.col("id") == F.col("keep_id")).alias("kept"), "digest"))
