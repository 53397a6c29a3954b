"""Dense surrogate keys that are unique by construction.

``monotonically_increasing_id`` is unique but sparse (partition id in the upper
bits).  After the ids are staged, one small aggregate gives the row count of
every input partition; prefix sums of those counts turn each id into a dense
index.  The aggregate has one row per partition, so the offsets table that is
broadcast back is bounded by the partition count, not by the data.  Nothing
passes through the driver or a Python worker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1
# Each scope (a load day, a stream batch) owns 2**40 keys.
SCOPE_BITS = 40


def with_row_ids(df: DataFrame, id_col: str = "_row_id") -> DataFrame:
    """Attach sparse unique ids; stage the result before calling :func:`dense_keys`."""
    return df.withColumn(id_col, F.monotonically_increasing_id())


def dense_keys(staged: DataFrame, key_col: str, scope: int = 0,
               id_col: str = "_row_id") -> DataFrame:
    """Replace the staged sparse ids with keys ``scope * 2**40 + 0..n-1``.

    ``staged`` must be read from storage so the ids are fixed.  Keys are
    non-negative bigints, unique within the scope and across scopes.  The
    running sum over per-partition counts runs in one task, but that table has
    one row per input partition, so its size is bounded by the partition
    count; it is then broadcast back.
    """
    if scope < 0 or scope >= (1 << (63 - SCOPE_BITS)):
        raise ValueError(f"key scope out of range: {scope}")
    part = F.shiftrightunsigned(F.col(id_col), _ROW_BITS)
    idx = F.col(id_col).bitwiseAND(F.lit(_ROW_MASK))
    counts = staged.select(part.alias("_pid"), idx.alias("_idx")).groupBy("_pid") \
        .agg((F.max("_idx") + 1).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint"))
    limit = F.lit(1 << SCOPE_BITS)
    offs = offs.withColumn("_off", F.when(F.col("_off") + F.col("_n") <= limit, F.col("_off")).otherwise(
        F.raise_error(F.lit("more rows than one key scope holds")).cast("bigint"))).select("_pid", "_off")
    base = scope << SCOPE_BITS
    return (staged.withColumn("_pid", part)
            .join(F.broadcast(offs), "_pid", "left")
            .withColumn(key_col, F.lit(base) + F.col("_off") + idx)
            .drop("_pid", "_off", id_col))
