"""Clean sales as a star schema: one fact table with keys into four dimension tables.

A dimension only ever grows.  Members keep their keys from build to build, also when no sale
refers to them any more, so reports and extracts made from an earlier build stay valid.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.context import Run
from strata.functions.keys import dense_keys, with_row_ids
from strata.operators.local import rows_frame
from strata.operators.tables import TableSpec, append, ensure_table, replace_table

# The first column of a dimension is its key; the others identify a member, NULLs included.
DIMENSIONS = (
    TableSpec("dim_customer", (("customer_key", "bigint"), ("custno", "bigint"))),
    TableSpec("dim_product", (("product_key", "bigint"), ("category", "string"), ("product", "string"))),
    TableSpec("dim_store", (("store_key", "bigint"), ("state", "string"), ("city", "string"))),
    TableSpec("dim_date", (("date_key", "bigint"), ("txndt", "date"))))
FACT_SPEC = TableSpec("sales_fact", (
    ("txnno", "decimal(38,9)"), ("amount", "double"), *[d.columns[0] for d in DIMENSIONS]),
    comment="one row per store sale")


def _equal(columns: list[str]) -> Column:
    """Whether each column equals the one of the same name with ``_`` before it; NULLs are equal."""
    return reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])


def _marks(columns: list[str]) -> list[Column]:
    return [F.col(c).alias(f"_{c}") for c in columns]


def add_members(run: Run, sales: DataFrame, spec: TableSpec) -> DataFrame:
    """Give every new member of a dimension the next free key; returns the whole dimension."""
    table = ensure_table(run.spark, run.curated(spec.name), spec)
    key, *columns = spec.column_names
    known = run.spark.table(table)
    new = run.stage(with_row_ids(sales.select(columns).distinct().subtract(known.select(columns))), spec.name)
    free = known.agg(F.coalesce(F.max(key) + 1, F.lit(0))).first()[0]
    append(dense_keys(new, key).withColumn(key, F.col(key) + F.lit(free)), table)
    return run.spark.table(table)


def build_star(run: Run, sales: DataFrame) -> DataFrame:
    """Add the members that ``sales`` bring to the dimensions, then replace the fact table.

    A build that stops can be started again: members that were added keep their keys.
    """
    facts = sales
    for spec in DIMENSIONS:
        key, *columns = spec.column_names
        members = add_members(run, sales, spec)
        facts = facts.join(members.select(key, *_marks(columns)), _equal(columns), "left")
    table = run.curated(FACT_SPEC.name)
    replace_table(facts, table, FACT_SPEC)
    return run.spark.table(table)


def stage_star(run: Run) -> dict[str, DataFrame]:
    """Copies of the five tables as they are now, by table name."""
    return {s.name: run.stage(run.spark.table(run.curated(s.name)), s.name) for s in (*DIMENSIONS, FACT_SPEC)}


def compare_builds(run: Run, sales: DataFrame, before: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, rows added since ``before``, members whose key changed or is gone, and
    sales whose key leads to no member or to a wrong one."""
    now = {s.name: run.spark.table(run.curated(s.name)) for s in (*DIMENSIONS, FACT_SPEC)}
    facts = now[FACT_SPEC.name]
    values = [c for spec in DIMENSIONS for c in spec.column_names[1:]]
    # Every dimension is checked against these rows, so the large join is made once.
    keyed = run.stage(facts.drop("amount").join(sales.select("txnno", *values), "txnno"), "keyed_sales")

    reports = []
    for spec in DIMENSIONS:
        columns, was, members = spec.column_names, before[spec.name], now[spec.name]
        added = members.select(columns[1:]).subtract(was.select(columns[1:]))
        orphans = keyed.join(members.select(_marks(columns)), _equal(columns), "left_anti")
        reports.append((spec.name, members.count(), added.count(), was.subtract(members).count(), orphans.count()))
    added = facts.select("txnno").subtract(before[FACT_SPEC.name].select("txnno"))
    reports.append((FACT_SPEC.name, facts.count(), added.count(), 0, 0))
    return rows_frame(run.spark, reports, "table_name string, rows bigint, rows_added bigint, keys_changed bigint, "
                                          "orphans bigint")
