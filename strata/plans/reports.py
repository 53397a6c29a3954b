"""Reports over curated sales, web orders and mobile activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL = 4  # map cells per degree


def sales_report(sales: DataFrame) -> DataFrame:
    """Sales per month, state and category, with subtotals and the amount of a year before.

    ``level`` names what a row groups by: category (month, state and category), state
    (month and state), month, or all.  A NULL in the data is a group of its own.  The
    months before are matched after the grouping, among the report's own rows.
    """
    by = ("month", "state", "category")
    grouped = (sales.withColumn("month", F.trunc("txndt", "month"))
               .groupingSets([by, by[:2], by[:1], ()], *by)
               .agg(F.grouping_id().alias("_without"), F.count("*").alias("sales"), F.sum("amount").alias("amount"),
                    F.count_distinct("custno").alias("customers")))
    level = (F.when(F.col("_without") == 0, "category").when(F.col("_without") == 1, "state")
             .when(F.col("_without") == 3, "month").otherwise("all"))
    report = grouped.select(level.alias("level"), *by, "sales", "amount", "customers")
    before = report.select(F.col("level").alias("_level"), F.add_months("month", 12).alias("_month"),
                           F.col("state").alias("_state"), F.col("category").alias("_category"),
                           F.col("amount").alias("amount_year_ago"))
    same = ((F.col("level") == F.col("_level")) & (F.col("month") == F.col("_month"))
            & F.col("state").eqNullSafe(F.col("_state")) & F.col("category").eqNullSafe(F.col("_category")))
    return report.join(before, same, "left").select(*report.columns, "amount_year_ago")


def channel_summary(consumers: DataFrame, sales: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer number found anywhere: what was bought in stores and on the web.

    Each source is summed up per customer before the three meet, so a customer with very
    many sales is added up in many tasks.
    """
    prices = F.transform("products", lambda p: p["productprice"])
    known = consumers.select("custno").distinct().withColumn("in_master", F.lit(True))
    stores = sales.groupBy("custno").agg(F.count("*").alias("store_sales"), F.sum("amount").alias("store_amount"),
                                         F.max("txndt").alias("last_sale"))
    web = orders.groupBy(F.col("customerid").alias("custno")).agg(
        F.sum(F.greatest(F.size("products"), F.lit(0))).alias("web_items"),
        F.sum(F.aggregate(prices, F.lit(0).cast("long"), lambda total, p: total + F.coalesce(p, F.lit(0)))).alias("web_amount"))
    every = known.unionByName(stores, allowMissingColumns=True).unionByName(web, allowMissingColumns=True)
    first = lambda c, default: F.coalesce(F.max(c), F.lit(default).cast(every.schema[c].dataType)).alias(c)
    return every.where("custno IS NOT NULL").groupBy("custno").agg(
        first("in_master", False), first("store_sales", 0), first("store_amount", 0), F.max("last_sale").alias("last_sale"),
        first("web_items", 0), first("web_amount", 0))


def activity_map(events: DataFrame) -> DataFrame:
    """Distinct events per quarter-degree map cell and activity, with the first and last time.

    ``cell_lon`` and ``cell_lat`` are the cell's south-west corner.  Events without a
    position are left out.
    """
    corner = lambda c: (F.floor(F.col(c) * CELL) / CELL).alias(f"cell_{c}")
    return (events.where("lon IS NOT NULL AND lat IS NOT NULL").groupBy(corner("lon"), corner("lat"), "activity")
            .agg(F.count_distinct("txnno").alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def retention_cohorts(sales: DataFrame) -> DataFrame:
    """Customers won in each month, and how many of them buy in each month from then on.

    A purchase has a customer, a day and no negative amount.  Every cohort has a row for
    each month up to the last with any purchase, also where nobody came back.  Sales are
    added up per customer and month first, so one customer's many sales are split over
    tasks and no later step sees more than a row a month of them.
    """
    monthly = (sales.where("custno IS NOT NULL AND txndt IS NOT NULL AND (amount IS NULL OR amount >= 0)")
               .groupBy("custno", F.trunc("txndt", "month").alias("month")).agg(F.sum("amount").alias("amount")))
    since = F.months_between("month", "cohort_month").cast("long")
    cells = (monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("custno")))
             .groupBy("cohort_month", since.alias("months_since"))
             .agg(F.count("*").alias("active"), F.sum("amount").alias("amount"), F.max("month").alias("month")))
    # From here on there is at most one row for each pair of months.
    gap = (F.months_between(F.max("month").over(Window.partitionBy()), "cohort_month")).cast("long")
    months = (cells.withColumn("gap", gap).where("months_since = 0")
              .select("cohort_month", F.col("active").alias("customers"),
                      F.explode(F.sequence(F.lit(0).cast("long"), "gap")).alias("months_since")))
    return months.join(cells, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "customers", F.coalesce("active", F.lit(0)).alias("active"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"))
