"""Derived views of the dated customer history: validity intervals, latest rows, changes.

All three are window computations partitioned by customer, so each task sees
one customer's versions; a customer holds at most a few rows per business
date, so no partition grows with the data beyond the number of dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.asof import join_as_of
from strata.operators.transforms import dedup

VALUE_COLUMNS = ["name", "age", "profession"]


def _value_order():
    return [F.col("datadt").asc(), *[F.col(c).asc_nulls_first() for c in VALUE_COLUMNS]]


def _values():
    return F.struct(*[F.col(c) for c in VALUE_COLUMNS])


def scd2_intervals(history: DataFrame) -> DataFrame:
    """One row per customer version: valid_from, valid_to (next version's start), is_current.

    Rows are ordered per custno by datadt, then name, age, profession (NULLs
    first); a version is a maximal run of equal values.  NULL custno rows and
    exact repeats within a date are left out.
    """
    rows = history.where(F.col("custno").isNotNull()).select("custno", *VALUE_COLUMNS, "datadt").distinct()
    w = Window.partitionBy("custno").orderBy(*_value_order())
    prev = F.lag(_values()).over(w)
    starts = rows.withColumn("_new", prev.isNull() | ~(prev.eqNullSafe(_values()))).where("_new")
    wv = Window.partitionBy("custno").orderBy(*_value_order())
    nxt = F.lead("datadt").over(wv)
    return starts.select("custno", *VALUE_COLUMNS, F.col("datadt").alias("valid_from"),
                         nxt.alias("valid_to"), nxt.isNull().alias("is_current"))


def sales_with_customer(sales: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each sale with the customer's details as they were on its day, NULL if none were known yet."""
    # Of several versions that begin on one day only the last is ever valid.
    lasting = intervals.where("valid_to IS NULL OR valid_to > valid_from")
    return join_as_of(sales.select("txnno", "txndt", "custno", "amount"),
                      lasting.select("custno", *VALUE_COLUMNS, "valid_from"), "custno", "txndt", "valid_from")


def latest_per_customer(history: DataFrame) -> DataFrame:
    """Each non-NULL custno's row with the greatest datadt (ties: first by value order)."""
    rows = history.where(F.col("custno").isNotNull())
    return dedup(rows, ["custno"], [F.col("datadt").desc(), *[F.col(c).asc_nulls_first() for c in VALUE_COLUMNS]]) \
        .select("custno", *VALUE_COLUMNS, "datadt")


def changes_by_date(history: DataFrame) -> DataFrame:
    """Per business date: customers sent, and how many were new, changed or unchanged.

    The previous record of a customer on date D is its last row before D in
    the interval order; it is unchanged when some row of D equals it.
    """
    rows = history.where(F.col("custno").isNotNull()).select("custno", "datadt", _values().alias("v")).distinct()
    per_date = rows.groupBy("custno", "datadt").agg(F.max("v").alias("_last"))
    w = Window.partitionBy("custno").orderBy("datadt")
    per_date = per_date.withColumn("_prev", F.lag("_last").over(w))
    marked = rows.join(per_date, ["custno", "datadt"]).groupBy("custno", "datadt").agg(
        F.max(F.col("_prev").isNull().cast("int")).alias("_is_new"),
        F.max(F.col("v").eqNullSafe(F.col("_prev")).cast("int")).alias("_same"))
    cls = F.when(F.col("_is_new") == 1, "new").when(F.col("_same") == 1, "unchanged").otherwise("changed")
    classed = marked.select("datadt", cls.alias("c"))
    return classed.groupBy("datadt").agg(
        F.count(F.lit(1)).alias("sent"), F.count(F.when(F.col("c") == "new", 1)).alias("new"),
        F.count(F.when(F.col("c") == "changed", 1)).alias("changed"),
        F.count(F.when(F.col("c") == "unchanged", 1)).alias("unchanged")).orderBy("datadt")
