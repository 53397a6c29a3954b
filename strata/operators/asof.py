"""As-of join: attach to each row the version of its key that was valid at the row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_ROWS = 1_000_000


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, time: str, since: str,
               slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``rows`` with the columns of the latest version whose ``since`` is not after ``time``.

    ``versions`` has the column ``key``, ``since`` and further columns, with one row per key
    and ``since``.  Each row comes back once.  The version's columns are NULL where none had
    begun, or where the row's key or time is NULL.

    Both sides are put into one sequence per key and the last version is carried forward, so
    rows and versions are never paired.  The rows of a key with more than ``slice_rows`` are
    dealt out to several sequences, each with all versions of that key.  Rows that are equal
    in every column stay in one sequence.
    """
    values = [c for c in versions.columns if c != key]
    clash = set(values) & set(rows.columns)
    if clash:
        raise ValueError(f"columns on both sides: {', '.join(sorted(clash))}")
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    hot = (rows.where(known).groupBy(F.col(key).alias("_hot")).agg(F.count("*").alias("n"))
           .where(F.col("n") > slice_rows).select("_hot", F.ceil(F.col("n") / slice_rows).alias("_slices")))
    slices = F.coalesce("_slices", F.lit(1).cast("long"))

    left = (rows.where(known).join(hot, F.col(key) == F.col("_hot"), "left")
            .select(F.col(key).alias("_key"), F.pmod(F.xxhash64(*rows.columns), slices).alias("_slice"),
                    F.col(time).alias("_at"), F.lit(1).alias("_turn"), F.struct(*rows.columns).alias("_row")))
    right = (versions.where(F.col(key).isNotNull() & F.col(since).isNotNull())
             .join(hot, F.col(key) == F.col("_hot"), "left")
             .select(F.col(key).alias("_key"), F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("_slice"),
                     F.col(since).alias("_at"), F.lit(0).alias("_turn"), F.struct(*values).alias("_version")))
    sequence = Window.partitionBy("_key", "_slice").orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    joined = (left.unionByName(right, allowMissingColumns=True)
              .withColumn("_version", F.last("_version", ignorenulls=True).over(sequence))
              .where("_turn = 1").select("_row.*", *[F.col("_version")[c].alias(c) for c in values]))
    return joined.unionByName(rows.where(~known), allowMissingColumns=True)
