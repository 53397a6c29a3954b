"""Helpers shared by the text operators."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Space and the control characters tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Keep the cluster's checkpoint folder; a local session without one gets its own."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is not None:
        return
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        shared = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(shared)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, keep it in the shared checkpoint folder and go on from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def without_white_space(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


KEY_BITS = 1 << 23
BITMAP_BITS = 1 << 15  # of one row of bitmap_construct_agg


def mark_likely(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``df`` with a column ``_likely``: false only where ``key`` is not among ``keys``.

    The keys become bitmaps of KEY_BITS bits together, 1 MB however many they are, so
    they can always be broadcast.  Rows that can't match then skip a later shuffle.
    """
    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(KEY_BITS))

    bitmaps = (keys.select(slot(keys.columns[0]).alias("slot"))
               .groupBy(F.floor(F.col("slot") / BITMAP_BITS).alias("_part"))
               .agg(F.bitmap_construct_agg(F.col("slot") % BITMAP_BITS).alias("_bits")))
    place = slot(key) % BITMAP_BITS
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    hit = byte.bitwiseAND(F.call_function("shiftleft", F.lit(1), (place % 8).cast("int"))) != 0
    return (df.withColumn("_part", F.floor(slot(key) / BITMAP_BITS)).join(F.broadcast(bitmaps), "_part", "left")
            .select(*df.columns, F.coalesce(hit, F.lit(False)).alias("_likely")))
