"""DataFrame to DataFrame transforms used by the curation jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dedup(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """Keep one row per key: the first in ``order_by``.

    ``row_number() = 1`` is planned as a ``WindowGroupLimit`` that drops rows
    before the shuffle's sort, so only the winning rows travel.  NULL keys form
    one group, as in ``PARTITION BY``.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def flatten(df: DataFrame, array_col: str, keep: list[str], alias: str = "item") -> DataFrame:
    """One row per array element (lateral unnest); empty and NULL arrays give none."""
    return df.select(*keep, F.explode(array_col).alias(alias))


def flatten_with_position(df: DataFrame, array_col: str, keep: list[str], alias: str = "item") -> DataFrame:
    """As :func:`flatten`, with the element's position in ``pos``."""
    return df.select(*keep, F.posexplode(array_col).alias("pos", alias))


def fill_nulls(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULL by a per-column default; empty strings stay as they are."""
    return df.select(*[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
                       for c in df.columns])


def front(df: DataFrame, exprs: list[Column], exclude: list[str]) -> DataFrame:
    """``SELECT exprs, * EXCEPT (exclude)``: rewritten columns first, the rest in order."""
    return df.select(*exprs, *[c for c in df.columns if c not in set(exclude)])


def preview(df: DataFrame, n: int | None = 10, order_by: list[str | Column] | None = None) -> DataFrame:
    """All rows (``n=None``), or the first ``n`` in a stable order.

    The default order is every column in table order, ascending, NULLs last,
    which Spark plans as a distributed top-k (``TakeOrderedAndProject``).
    """
    if n is None:
        return df
    keys = order_by if order_by is not None else df.columns
    return df.orderBy(*[_c(k).asc_nulls_last() if isinstance(k, str) else k for k in keys]).limit(n)


def partition_counts(df: DataFrame, column: str, limit: int | None = None, name: str = "rows") -> DataFrame:
    """Rows per value of ``column``, earliest first, optionally only the first ``limit``."""
    out = df.groupBy(column).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(column).asc_nulls_last())
    return out.limit(limit) if limit is not None else out


def combine(frames: list[DataFrame], distinct: bool = False) -> DataFrame:
    """``UNION ALL`` by column name, or ``UNION DISTINCT`` (NULLs equal)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct() if distinct else out
