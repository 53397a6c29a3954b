"""Daily curation: raw tables into curated tables, all stamped with one load time.

Blocks: customers (full refresh), web items (partition replace) with the
furniture table (truncate and reload from the same stage), store sales
(clustered append) and mobile activity (year tables).  Each block validates
and stages its rows before it touches its target, so a failing block leaves
its table unchanged and blocks already done stay done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.context import Run
from strata.functions import (clamp_date, code_digits, code_letters, combine_ts, dense_keys, full_name,
                              geo_point, parse_date, year_of, year_of_birth)
from strata.functions.keys import with_row_ids
from strata.operators.tables import (TableSpec, append, append_by_position, create_like, delete_where,
                                     ensure_table, insert, reload, replace_partition,
                                     replace_table, table_exists)
from strata.operators.transforms import dedup
from strata.operators.local import rows_frame

EPOCH = dt.date(1970, 1, 1)

CONSUMER_FULL_SPEC = TableSpec("consumer_full_load", (
    ("custno", "bigint"), ("fullname", "string"), ("age", "bigint"), ("yearofbirth", "bigint"),
    ("profession", "string"), ("loadts", "timestamp"), ("loaddt", "date")))

ONLINE_PART_SPEC = TableSpec("trans_online_part", (
    ("transsk", "decimal(38,9)"), ("customerid", "bigint"), ("productname", "string"),
    ("productcategory", "string"), ("productprice", "bigint"), ("productidint", "bigint"),
    ("prodidstr", "string"), ("loadts", "timestamp"), ("loaddt", "date")),
    partition_by=("loaddt",), properties={"require_partition_filter": "false"})

FURNITURE_TABLE = "trans_online_part_furniture"
STAGED_ITEM_COLUMNS = ["transk", "customerid", "productname", "productcategory", "productprice",
                       "prodidint", "prodidstr", "loadts", "loaddt"]

POS_CLUSTER_SPEC = TableSpec("trans_pos_part_cluster", (
    ("txnno", "decimal(38,9)"), ("txndt", "date"), ("custno", "bigint"), ("amount", "double"),
    ("category", "string"), ("product", "string"), ("city", "string"), ("state", "string"),
    ("spendby", "string"), ("loadts", "timestamp"), ("loaddt", "date")),
    partition_by=("loaddt",), cluster_by=("custno", "txnno"),
    comment="store sales by load date, sorted by customer and transaction")

CONFORMED_SALES_SPEC = TableSpec("conformed_sales", (
    ("txnno", "decimal(38,9)"), ("txndt", "date"), ("custno", "bigint"), ("amount", "double"),
    ("category", "string"), ("product", "string"), ("city", "string"), ("state", "string"),
    ("spendby", "string"), ("lines", "bigint")), comment="one row per store sale, for analysis")

MOBILE_PREFIX = "trans_mobile_autopart_"
DEFAULT_YEARS = (2021, 2022, 2023)
MOBILE_SHARD_SPEC = TableSpec("trans_mobile_autopart", (
    ("txnno", "decimal(38,9)"), ("dt", "date"), ("ts", "timestamp"),
    ("geo_coordinate", "struct<lon:double,lat:double>"), ("net", "string"), ("provider", "string"),
    ("activity", "string"), ("postal_code", "bigint"), ("town_name", "string"),
    ("loadts", "timestamp"), ("loaddt", "date"), ("ingest_date", "date")),
    partition_by=("ingest_date",), hidden=("ingest_date",))
MOBILE_WRITE_COLUMNS = ["txnno", "dt", "ts", "geo_coordinate", "net", "provider", "activity",
                        "postal_code", "town_name", "loadts", "loaddt"]
MOBILE_RAW_COLUMNS = ["txnno", "dt", "hour", "long", "lat", "net", "provider", "activity",
                      "postal_code", "town_name"]
MOBILE_DROPPED_TABLE = "trans_mobile_dropped"


# --------------------------------------------------------------------------- customers
def shape_consumers(run: Run, consumers: DataFrame) -> DataFrame:
    """One row per custno (NULL custno is one group): the highest age, NULL ages last.

    Ties on age are broken by the other columns so the choice is repeatable;
    every column of a kept row comes from one input row.
    """
    best = dedup(consumers, ["custno"], [F.col("age").desc_nulls_last(), F.col("firstname").asc_nulls_last(),
                                         F.col("lastname").asc_nulls_last(), F.col("profession").asc_nulls_last()])
    return best.select(
        "custno", full_name("firstname", "lastname", " ").alias("fullname"), "age",
        year_of_birth("age", run.as_of).alias("yearofbirth"),
        F.coalesce(F.col("profession"), F.lit("not provided")).alias("profession"),
        run.load_ts_col().alias("loadts"), run.as_of_col().alias("loaddt"))


def consumer_full_refresh(run: Run, consumers: DataFrame) -> DataFrame:
    """Rebuild ``consumer_full_load`` entirely from the raw customer master."""
    table = run.curated(CONSUMER_FULL_SPEC.name)
    replace_table(shape_consumers(run, consumers), table, CONSUMER_FULL_SPEC)
    run.log_write(CONSUMER_FULL_SPEC.name, "curated", run.spark.table(table).count(), "overwrite")
    return run.spark.table(table)


# --------------------------------------------------------------------------- web items
def key_scope(day: dt.date) -> int:
    """Key range owner for a load day: keys of different days never collide."""
    return (day - EPOCH).days


def shape_items(run: Run, orders: DataFrame) -> DataFrame:
    """One row per array element (empty and NULL arrays give none), product code split."""
    items = orders.select("customerid", F.explode("products").alias("p"))
    return items.select(
        "customerid", F.col("p.productname").alias("productname"),
        F.col("p.productcategory").alias("productcategory"), F.col("p.productprice").alias("productprice"),
        code_digits(F.col("p.productid")).alias("prodidint"), code_letters(F.col("p.productid")).alias("prodidstr"),
        run.load_ts_col().alias("loadts"), run.as_of_col().alias("loaddt"))


def stage_items(run: Run, orders: DataFrame, scope: int | None = None) -> DataFrame:
    """Flatten, stage once and give every item a dense non-negative key ``transk``.

    The stage fixes the row ids, so the keys are the same for every table fed
    from the returned frame.
    """
    staged = run.stage(with_row_ids(shape_items(run, orders)), "online_items")
    keyed = dense_keys(staged, "transk", key_scope(run.as_of) if scope is None else scope)
    return keyed.select(*STAGED_ITEM_COLUMNS)


def online_items_daily_load(run: Run, orders: DataFrame, staged_items: DataFrame | None = None) -> DataFrame:
    """Replace partition ``loaddt`` of ``trans_online_part`` with the day's items."""
    items = staged_items if staged_items is not None else stage_items(run, orders)
    table = ensure_table(run.spark, run.curated(ONLINE_PART_SPEC.name), ONLINE_PART_SPEC)
    out = items.select(F.col("transk").cast("decimal(38,9)").alias("transsk"), "customerid", "productname",
                       "productcategory", "productprice", F.col("prodidint").alias("productidint"),
                       "prodidstr", "loadts", "loaddt")
    replace_partition(out, table, {"loaddt": run.as_of})
    run.log_write(ONLINE_PART_SPEC.name, "curated", items.count(), "replace_partition")
    return run.spark.table(table).where(F.col("loaddt") == F.lit(run.as_of))


def furniture_items_reload(run: Run, staged_items: DataFrame, category: str = "Furniture") -> DataFrame:
    """Empty and refill the single-category table from the staged items (exact match)."""
    table = run.curated(FURNITURE_TABLE)
    create_like(staged_items.select(*STAGED_ITEM_COLUMNS), table)
    rows = staged_items.where(F.col("productcategory") == F.lit(category))
    reload(rows, table)
    run.log_write(FURNITURE_TABLE, "curated", run.spark.table(table).count(), "truncate_reload")
    return run.spark.table(table)


def furniture_items_restore(run: Run) -> DataFrame:
    """Put all rows of the furniture table back into the web-item table.

    The tables name their columns differently, so columns are matched by position.
    """
    table = run.curated(ONLINE_PART_SPEC.name)
    append_by_position(run.spark.table(run.curated(FURNITURE_TABLE)), table)
    return run.spark.table(table)


# --------------------------------------------------------------------------- store sales
def shape_pos(run: Run, raw: DataFrame, loaddt=None, loadts=None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Curated sale rows: parsed date (strict), product default, load stamps.

    ``carry`` names extra input columns kept at the end (such as ``src_file``).
    """
    return raw.select(
        "txnno", parse_date("txndt").alias("txndt"), "custno", F.col("amt").alias("amount"), "category",
        F.coalesce(F.col("product"), F.lit("NA")).alias("product"), "city", "state", "spendby",
        (loadts if loadts is not None else run.load_ts_col()).alias("loadts"),
        (loaddt if loaddt is not None else run.as_of_col()).alias("loaddt"), *carry)


def pos_clustered_append(run: Run, raw: DataFrame, rerun: str = "append") -> DataFrame:
    """Append curated sales to ``trans_pos_part_cluster`` (or replace the day with
    ``rerun='replace'``), range-clustered on custno, txnno.  Returns the rows added."""
    if rerun not in ("append", "replace"):
        raise ValueError("rerun must be 'append' or 'replace'")
    staged = run.stage(shape_pos(run, raw), "pos_rows")
    table = ensure_table(run.spark, run.curated(POS_CLUSTER_SPEC.name), POS_CLUSTER_SPEC)
    part = {"loaddt": run.as_of}
    if rerun == "replace":
        replace_partition(staged, table, part, POS_CLUSTER_SPEC)
    else:
        append(staged, table, POS_CLUSTER_SPEC, static_partition=part)
    run.log_write(POS_CLUSTER_SPEC.name, "curated", staged.count(),
                  "replace_partition" if rerun == "replace" else "append")
    return staged


def conform_sales(run: Run, raw: DataFrame) -> DataFrame:
    """Each store sale once, with one spelling per category and payment method.

    Of a transaction's lines the one from the latest landing file stays; within a file,
    the first by its values.  ``lines`` tells how many were sent.  Replaces the table.
    """
    plain = lambda c: F.lower(F.trim(c)).alias(c)
    sales = shape_pos(run, raw, carry=("src_file",)).select(
        "txnno", "txndt", "custno", "amount", plain("category"), "product", "city", "state", plain("spendby"),
        "src_file")
    landed = F.try_to_date(F.regexp_extract("src_file", r"(\d{8})(\.[A-Za-z0-9]+)?$", 1), "yyyyMMdd")
    values = [c for c, _ in CONFORMED_SALES_SPEC.columns if c not in ("txnno", "lines")]
    latest = dedup(sales, ["txnno"], [landed.desc_nulls_last(), F.desc("src_file"),
                                      *[F.asc_nulls_last(c) for c in values]])
    lines = raw.groupBy("txnno").agg(F.count("*").alias("lines"))
    table = run.curated(CONFORMED_SALES_SPEC.name)
    replace_table(latest.join(lines, "txnno"), table, CONFORMED_SALES_SPEC)
    return run.spark.table(table)


# --------------------------------------------------------------------------- mobile
def route_mobile(raw: DataFrame, years: tuple[int, ...], as_of) -> DataFrame:
    """Route each raw mobile row to a year table, or mark it dropped with a reason.

    Rows of every listed year but the last go by ``year(dt)``.  For the last
    year, a date after ``as_of`` is first replaced by ``as_of`` and the row goes
    there when that date falls in the last year.  Adds ``_bucket`` (year text
    or ``dropped``), ``_clamped``, ``_reason`` and the routed ``_dt``.
    """
    years = tuple(sorted(years))
    last = years[-1]
    as_of = as_of if isinstance(as_of, Column) else F.lit(as_of)
    y = year_of("dt")
    clamped = clamp_date("dt", as_of)
    early = y.isin(list(years[:-1])) if len(years) > 1 else F.lit(False)
    to_last = year_of(clamped) == F.lit(last)
    bucket = (F.when(early, y.cast("string"))
              .when(to_last, F.lit(str(last)))
              .otherwise(F.lit("dropped")))
    routed_dt = F.when(early, F.col("dt")).otherwise(clamped)
    reason = F.when(F.col("dt").isNull(), F.lit("null_date")).otherwise(F.concat(F.lit("year_"), y.cast("string")))
    return raw.select(
        "*", bucket.alias("_bucket"), routed_dt.alias("_dt"),
        (~early & to_last & (F.col("dt") > as_of)).alias("_clamped"), reason.alias("_reason"))


def shape_mobile(run: Run, routed: DataFrame, loadts=None, loaddt=None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Year-table rows: timestamp from date and time, point from longitude and latitude.

    Rows routed to no table also keep their raw values.
    """
    dropped = F.col("_bucket") == "dropped"
    return routed.select(
        F.col("_bucket").alias("table_suffix"), F.col("txnno").cast("decimal(38,9)").alias("txnno"),
        F.col("_dt").alias("dt"), combine_ts(F.col("_dt"), F.col("hour")).alias("ts"),
        geo_point("long", "lat").alias("geo_coordinate"), "net", "provider", "activity",
        F.col("postal_code").cast("bigint").alias("postal_code"), "town_name",
        (loadts if loadts is not None else run.load_ts_col()).alias("loadts"),
        (loaddt if loaddt is not None else run.as_of_col()).alias("loaddt"),
        "_clamped", "_reason", *[F.when(dropped, F.col(c)).alias(f"_raw_{c}") for c in MOBILE_RAW_COLUMNS], *carry)


def shard_table(run: Run, year) -> str:
    return run.curated(f"{MOBILE_PREFIX}{year}")


def ensure_shards(run: Run, years) -> None:
    for y in years:
        ensure_table(run.spark, shard_table(run, y), MOBILE_SHARD_SPEC.with_name(f"{MOBILE_PREFIX}{y}"))


def dropped_rows(staged: DataFrame) -> DataFrame:
    """The raw columns of rows routed to no table, with the reason."""
    return staged.where(F.col("table_suffix") == "dropped").select(
        *[F.col(f"_raw_{c}").alias(c) for c in MOBILE_RAW_COLUMNS], F.col("_reason").alias("reason"))


def mobile_year_shard_load(run: Run, raw: DataFrame, years: tuple[int, ...] = DEFAULT_YEARS,
                           rerun: str = "append") -> DataFrame:
    """Curate mobile rows into ``trans_mobile_autopart_<year>`` tables.

    The raw table is read once: rows are routed, shaped and staged partitioned
    by target, then each year table appends only its own staged partition
    (pruned read) by named columns into the hidden ingestion-day partition.
    Dropped rows go to a side table.  With ``rerun='replace'`` the rows take the place
    of all that the run's day left before.  Returns the shard rows with
    ``table_suffix`` and flat ``lon``/``lat``.
    """
    if rerun not in ("append", "replace"):
        raise ValueError("rerun must be 'append' or 'replace'")
    years = tuple(sorted(years))
    staged = run.stage(shape_mobile(run, route_mobile(raw, years, run.as_of)), "mobile_rows",
                       partition_by=["table_suffix"])
    ensure_shards(run, years)
    for y in years:
        rows = staged.where(F.col("table_suffix") == str(y))
        insert(rows, shard_table(run, y), columns=MOBILE_WRITE_COLUMNS,
               static_partition={"ingest_date": run.as_of}, overwrite=rerun == "replace")
    counts = {r["table_suffix"]: r["count"] for r in staged.groupBy("table_suffix").count().collect()}
    for y in years:
        run.log_write(f"{MOBILE_PREFIX}{y}", "curated", counts.get(str(y), 0),
                      "replace_partition" if rerun == "replace" else "append")
    dropped = dropped_rows(staged)
    side = run.curated(MOBILE_DROPPED_TABLE)
    if not table_exists(run.spark, side):
        create_like(dropped.withColumn("loadts", run.load_ts_col()), side)
    elif rerun == "replace":
        delete_where(run.spark, side, F.to_date("loadts") == run.as_of_col())
    append(dropped.withColumn("loadts", run.load_ts_col()), side)
    run.last_mobile_counts = counts
    return flat_points(staged.where(F.col("table_suffix") != "dropped"))


def flat_points(df: DataFrame) -> DataFrame:
    """Year-table rows with the point as ``lon`` and ``lat`` columns."""
    cols = [c for c in ["table_suffix", "txnno", "dt", "ts"] if c in df.columns]
    rest = [c for c in ["net", "provider", "activity", "postal_code", "town_name", "loadts", "loaddt", "src_file"]
            if c in df.columns]
    return df.select(*cols, F.col("geo_coordinate.lon").alias("lon"), F.col("geo_coordinate.lat").alias("lat"),
                     *rest)


def shard_counts(staged_or_routed: DataFrame, years: tuple[int, ...] = DEFAULT_YEARS) -> DataFrame:
    """Rows and clamped rows per year table plus the dropped bucket."""
    spark = staged_or_routed.sparkSession
    bucket = "table_suffix" if "table_suffix" in staged_or_routed.columns else "_bucket"
    agg = staged_or_routed.groupBy(F.col(bucket).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_clamped"), 1)).alias("clamped"))
    names = rows_frame(spark, [(str(y),) for y in sorted(years)] + [("dropped",)], "bucket string")
    return (names.join(agg, "bucket", "left")
            .select("bucket", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("clamped", F.lit(0)).cast("bigint").alias("clamped")))


# --------------------------------------------------------------------------- daily run
def curation_daily_run(run: Run, consumers: DataFrame, orders: DataFrame, pos: DataFrame,
                       mobile: DataFrame, years: tuple[int, ...] = DEFAULT_YEARS,
                       rerun: str = "append") -> DataFrame:
    """All curation blocks with one load time; one row per curated table written.

    To repeat a day, pass ``rerun='replace'``: its sales and mobile rows are then replaced
    too, not added again.
    """
    written = []
    cons = consumer_full_refresh(run, consumers)
    written.append((CONSUMER_FULL_SPEC.name, cons.count()))
    items = stage_items(run, orders)
    online_items_daily_load(run, orders, items)
    written.append((ONLINE_PART_SPEC.name, items.count()))
    furn = furniture_items_reload(run, items)
    written.append((FURNITURE_TABLE, furn.count()))
    added = pos_clustered_append(run, pos, rerun)
    written.append((POS_CLUSTER_SPEC.name, added.count()))
    mobile_year_shard_load(run, mobile, years, rerun)
    for y in sorted(years):
        written.append((f"{MOBILE_PREFIX}{y}", int(run.last_mobile_counts.get(str(y), 0))))
    return rows_frame(run.spark, written, "table_name string, rows_written bigint")
