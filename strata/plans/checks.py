"""Data-quality checks and reports on raw and curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import file_date
from strata.operators.local import rows_frame

CONSUMER_COLUMNS = ["custno", "firstname", "lastname", "age", "profession"]
POS_CONTENT = ["txnno", "txndt", "custno", "amt", "category", "product", "city", "state", "spendby"]


def consumer_duplicate_keys(consumers: DataFrame) -> DataFrame:
    """Customer numbers (NULL is one value) with two or more raw rows, and how they differ.

    Exact copies are first folded into one row with a count (a partial
    aggregate before the shuffle), then each key's distinct rows are compared
    with the key's highest age.
    """
    per_row = consumers.groupBy(*CONSUMER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("custno")
    per_row = per_row.withColumn("_max_age", F.max("age").over(w))
    agg = per_row.groupBy("custno").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("age").alias("ages"), F.max("age").alias("max_age"),
        F.count(F.when(F.col("age").eqNullSafe(F.col("_max_age")), 1)).alias("_at_top"))
    return agg.where("rows >= 2").select(
        "custno", F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
        F.col("ages").cast("bigint"), "max_age", (F.col("_at_top") >= 2).alias("tied_top"))


def pos_repeated_transactions(pos: DataFrame) -> DataFrame:
    """Transaction numbers held by two or more sale rows, with file spread and sameness.

    Rows are the same when the smallest and largest content (NULLs equal) of
    the key agree, which needs no second distinct aggregate; the one distinct
    count (files) is planned as a two-phase aggregate.
    """
    content = F.struct(*[F.col(c) for c in POS_CONTENT if c != "txnno"])
    return (pos.groupBy("txnno").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("src_file").alias("files"),
        F.min("src_file").alias("first_file"), F.max("src_file").alias("last_file"),
        F.min(content).alias("_lo"), F.max(content).alias("_hi"))
        .where("copies >= 2")
        .select("txnno", F.col("copies").cast("bigint"), F.col("files").cast("bigint"), "first_file",
                "last_file", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content")))


def file_business_dates(files: DataFrame, col: str = "file_name") -> DataFrame:
    """Business date from each distinct file name's last eight characters, with a validity flag."""
    names = files.select(col).distinct()
    d = file_date(F.col(col))
    return names.select(col, d.alias("business_date"), d.isNotNull().alias("valid"))


def online_key_check(orders: DataFrame, items_day: DataFrame, furniture: DataFrame) -> DataFrame:
    """Surrogate keys of one day: present, non-negative, unique, and reused by the furniture table.

    Each figure is one aggregate over its table; only the six numbers reach
    the driver.
    """
    spark = orders.sparkSession
    items = orders.select(F.explode("products")).count()
    k = items_day.agg(F.count(F.lit(1)).alias("keyed"), F.count_distinct("transsk").alias("distinct_keys"),
                      F.count(F.when(F.col("transsk").isNull() | (F.col("transsk") < 0), 1)).alias("bad_keys")
                      ).collect()[0]
    furniture_rows = furniture.count()
    missing = furniture.join(items_day.select(F.col("transsk").cast("bigint").alias("transk")), "transk",
                             "left_anti").count()
    row = (items, k["keyed"], k["distinct_keys"], k["bad_keys"], furniture_rows, missing)
    return rows_frame(spark, [tuple(int(v) for v in row)],
                                 "items bigint, keyed bigint, distinct_keys bigint, bad_keys bigint, "
                                 "furniture bigint, furniture_missing bigint")


def birth_year_counts(curated_consumers: DataFrame) -> DataFrame:
    """Curated customers per birth year (NULL one group), with default and NULL-name counts."""
    return curated_consumers.groupBy("yearofbirth").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("profession") == "not provided", 1)).alias("not_provided"),
        F.count(F.when(F.col("fullname").isNull(), 1)).alias("null_names"))


def item_count(orders: DataFrame) -> int:
    return orders.select(F.explode("products")).count()


def category_variants(pos: DataFrame, columns: tuple[str, ...] = ("category", "spendby")) -> DataFrame:
    """Spellings of a store-sale value that differ only by case or surrounding blanks.

    One row per (column, folded value, stored variant) where the folded value
    has two or more variants: rows counts the sales with that variant and
    share its part of the folded value's sales.  Nothing is changed; the
    report shows what a later folding step would merge.
    """
    frames = []
    for c in columns:
        counts = pos.groupBy(F.col(c).alias("variant")).agg(F.count(F.lit(1)).alias("rows")) \
            .where(F.col("variant").isNotNull()).withColumn("folded", F.lower(F.trim(F.col("variant"))))
        w = Window.partitionBy("folded")
        counts = counts.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn("_total", F.sum("rows").over(w))
        frames.append(counts.where("_n >= 2").select(
            F.lit(c).alias("column_name"), "folded", "variant", F.col("rows").cast("bigint"),
            (F.col("rows") / F.col("_total")).alias("share")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


LATENESS_BUCKETS = ((0, 0, "same_day"), (1, 7, "within_week"), (8, 31, "within_month"), (32, None, "later"))


def late_arrivals(pos: DataFrame) -> DataFrame:
    """Per landing date (the date in the file name): sales by how many days after the sale they landed.

    Buckets are same_day, within_week (1-7 days), within_month (8-31), later
    (32 or more), early (landed before the sale date) and no_date (NULL or
    unreadable sale date); rows counts the sales in each, max_days the
    largest lag.  It sizes how far back a daily correction has to reach.
    """
    landed = F.try_to_date(F.regexp_extract("src_file", r"(\d{8})(\.[A-Za-z0-9]+)?$", 1), "yyyyMMdd")
    sold = F.try_to_date(F.col("txndt"), "M-d-yyyy")
    lag = F.datediff(landed, sold)
    bucket = F.when(lag.isNull(), F.lit("no_date")).when(lag < 0, F.lit("early"))
    for lo, hi, name in LATENESS_BUCKETS:
        cond = (lag >= lo) if hi is None else lag.between(lo, hi)
        bucket = bucket.when(cond, F.lit(name))
    rows = pos.select(landed.alias("loaddt"), bucket.alias("lateness"), lag.alias("_lag"))
    return rows.groupBy("loaddt", "lateness").agg(F.count(F.lit(1)).alias("rows"),
                                                  F.max("_lag").cast("bigint").alias("max_days"))
