"""One trusted record per customer, from the master file and all dated extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.context import Run
from strata.functions import full_name
from strata.operators.tables import TableSpec, replace_table
from strata.plans.customers import stage_all_extracts

GOLDEN_SPEC = TableSpec("customer_golden", (
    ("custno", "bigint"), ("fullname", "string"), ("age", "bigint"), ("profession", "string"),
    ("last_sent", "date"), ("in_master", "boolean")), cluster_by=("custno",),
    comment="latest known details of every customer")


def latest_details(consumers: DataFrame, sent: DataFrame) -> DataFrame:
    """The latest value of each detail that isn't NULL, so details may come from different rows.

    ``sent`` has the columns of ``consumers`` and ``datadt``.  The master file counts as older than
    any date.  Of several values of one date, the highest age and the first text are taken.
    """
    rows = sent.unionByName(consumers.select([c for c in sent.columns if c != "datadt"]), allowMissingColumns=True)
    daily = rows.where("custno IS NOT NULL").groupBy("custno", "datadt").agg(
        F.min(full_name("firstname", "lastname", " ")).alias("fullname"), F.max("age").alias("age"),
        F.min("profession").alias("profession"))
    # A struct is never NULL, and one that holds a NULL date comes before all others.
    latest = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("datadt")))
    return daily.groupBy("custno").agg(
        latest("fullname").alias("fullname"), latest("age").alias("age"),
        F.coalesce(latest("profession"), F.lit("not provided")).alias("profession"),
        F.max("datadt").alias("last_sent"), F.bool_or(F.col("datadt").isNull()).alias("in_master"))


def customer_golden_record(run: Run, consumers: DataFrame, files: list[str],
                           landing_root: str | None = None) -> DataFrame:
    """Replace the table of trusted records from the master file and every accepted extract date."""
    shaped, _ = stage_all_extracts(run, files, landing_root)
    table = run.curated(GOLDEN_SPEC.name)
    replace_table(latest_details(consumers, shaped.select("_sent.*", "datadt")), table, GOLDEN_SPEC)
    return run.spark.table(table)
