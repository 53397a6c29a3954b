"""Runnable jobs over a folder of landing tables (``<name>.parquet`` per table).

Each job takes ``(spark, source_dir)``, runs in its own namespaces under the
session's scratch location, and returns the DataFrame it is about: the table
it wrote or the report it computed.  Parameters default to the values of the
sample curation run (load time 2023-09-10 10:23:10 UTC).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import SAMPLE_LOAD_TS, Run
from strata.operators.tables import create_like, delete_where, insert, read_shards, read_table, set_properties
from strata.operators.transforms import combine, front, preview
from strata.plans import analytics, baskets, checks, curation, forecast, profile, reports, repurchase, warehouse
from strata.plans.curation import DEFAULT_YEARS, MOBILE_PREFIX
from strata.sources import extract
from strata.operators.local import rows_frame

log = logging.getLogger(__name__)

WALK_IN_CUSTOMER = 4000000000
SECOND_DAY_TS = dt.datetime(2023, 9, 11, 8, 0, 0, tzinfo=dt.timezone.utc)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _run(spark: SparkSession, load_ts=SAMPLE_LOAD_TS) -> Run:
    return Run.isolated(spark, load_ts)


# --------------------------------------------------------------------------- customers
def rebuild_consumers(spark: SparkSession, source_dir: str, load_ts=SAMPLE_LOAD_TS) -> DataFrame:
    return curation.consumer_full_refresh(_run(spark, load_ts), table(spark, source_dir, "consumer_raw"))


def birth_year_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.birth_year_counts(rebuild_consumers(spark, source_dir))


def duplicate_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.consumer_duplicate_keys(table(spark, source_dir, "consumer_raw"))


def customer_table_preview(spark: SparkSession, source_dir: str, n: int | None = 10) -> DataFrame:
    return preview(table(spark, source_dir, "consumer_raw"), n)


# --------------------------------------------------------------------------- web items
def _online(spark, source_dir, load_ts=SAMPLE_LOAD_TS):
    run = _run(spark, load_ts)
    orders = table(spark, source_dir, "online_orders")
    items = curation.stage_items(run, orders)
    day = curation.online_items_daily_load(run, orders, items)
    furniture = curation.furniture_items_reload(run, items)
    return run, orders, day, furniture


def load_online_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _online(spark, source_dir)[2]


def reload_furniture_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _online(spark, source_dir)[3]


def check_online_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    _, orders, day, furniture = _online(spark, source_dir)
    return checks.online_key_check(orders, day, furniture)


def online_rerun_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day 1 once, day 2 twice, then day 2 with an empty batch: rows per loaddt after each step."""
    orders = table(spark, source_dir, "online_orders")
    day1 = _run(spark, dt.datetime(2023, 9, 9, 10, 23, 10, tzinfo=dt.timezone.utc))
    day2 = day1.with_load_ts(SAMPLE_LOAD_TS)
    frames = []
    steps = [(day1, orders), (day2, orders), (day2, orders), (day2, orders.where(F.lit(False)))]
    for i, (run, batch) in enumerate(steps, start=1):
        curation.online_items_daily_load(run, batch)
        t = run.spark.table(run.curated(curation.ONLINE_PART_SPEC.name))
        counts = run.stage(t.groupBy("loaddt").agg(F.count(F.lit(1)).alias("rows")), f"step{i}")
        frames.append(counts.select(F.lit(i).cast("bigint").alias("step"), "loaddt",
                                    F.col("rows").cast("bigint")))
    return combine(frames)


def online_filtered_read(spark: SparkSession, source_dir: str, days=(dt.date(2023, 9, 10),)) -> DataFrame:
    """Two daily loads into a table marked as requiring a partition filter; read chosen days."""
    orders = table(spark, source_dir, "online_orders")
    run1 = _run(spark, dt.datetime(2023, 9, 9, 10, 23, 10, tzinfo=dt.timezone.utc))
    curation.online_items_daily_load(run1, orders)
    run2 = run1.with_load_ts(SAMPLE_LOAD_TS)
    curation.online_items_daily_load(run2, orders)
    name = run2.curated(curation.ONLINE_PART_SPEC.name)
    set_properties(spark, name, {"require_partition_filter": "true"})
    return read_table(spark, name, {"loaddt": list(days)})


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_top_products(table(spark, source_dir, "online_orders"))


def impute_product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    out, acc = analytics.impute_categories(table(spark, source_dir, "online_orders"))
    log.info("category imputation: held-out accuracy %.4f", acc)
    return out


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.basket_pairs(baskets.baskets(table(spark, source_dir, "online_orders")))


def suggest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.recommend(_run(spark), table(spark, source_dir, "online_orders"))[0]


# --------------------------------------------------------------------------- store sales
def _pos(spark, source_dir, load_ts=SAMPLE_LOAD_TS):
    run = _run(spark, load_ts)
    added = curation.pos_clustered_append(run, table(spark, source_dir, "pos_txn"))
    return run, added


def append_pos_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pos(spark, source_dir)[1]


def lookup_customer_sales(spark: SparkSession, source_dir: str, custno: int = WALK_IN_CUSTOMER,
                          loaddt_range: tuple | None = None) -> DataFrame:
    run, _ = _pos(spark, source_dir)
    t = read_table(spark, run.curated(curation.POS_CLUSTER_SPEC.name))
    out = t.where(F.col("custno") == F.lit(custno))
    if loaddt_range is not None:
        out = out.where(F.col("loaddt").between(F.lit(loaddt_range[0]), F.lit(loaddt_range[1])))
    return out


def delete_pos_rows(spark: SparkSession, source_dir: str,
                    predicate: str = f"custno = {WALK_IN_CUSTOMER} OR amount < 0") -> DataFrame:
    run, _ = _pos(spark, source_dir)
    name = run.curated(curation.POS_CLUSTER_SPEC.name)
    delete_where(spark, name, predicate)
    return spark.table(name)


def conformed_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return curation.conform_sales(_run(spark), table(spark, source_dir, "pos_txn"))


def report_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_report(conformed_sales(spark, source_dir))


def follow_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.retention_cohorts(conformed_sales(spark, source_dir))


def profile_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ("pos_txn", "online_orders", "mobile_txn", "consumer_raw", "cust_extract_lines")
    return profile.landing_profile({n: table(spark, source_dir, n) for n in names})


def summarise_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.channel_summary(table(spark, source_dir, "consumer_raw"), conformed_sales(spark, source_dir),
                                   table(spark, source_dir, "online_orders"))


def forecast_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.forecast_sales(_run(spark), conformed_sales(spark, source_dir))[0]


def score_repurchases(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark)
    return repurchase.score_customers(run, curation.conform_sales(run, table(spark, source_dir, "pos_txn")))[0]


def repeated_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.pos_repeated_transactions(table(spark, source_dir, "pos_txn"))


def sales_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.late_arrivals(table(spark, source_dir, "pos_txn"))


def distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_customers_by_month(table(spark, source_dir, "pos_txn"))


def amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.amount_quantiles(table(spark, source_dir, "pos_txn"))


# --------------------------------------------------------------------------- mobile
def _mobile(spark, source_dir, load_ts=SAMPLE_LOAD_TS, years=DEFAULT_YEARS):
    run = _run(spark, load_ts)
    rows = curation.mobile_year_shard_load(run, table(spark, source_dir, "mobile_txn"), years)
    return run, rows


def load_mobile_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mobile(spark, source_dir)[1]


def mobile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark)
    routed = curation.route_mobile(table(spark, source_dir, "mobile_txn"), DEFAULT_YEARS, run.as_of)
    return curation.shard_counts(routed, DEFAULT_YEARS)


def mobile_dropped(spark: SparkSession, source_dir: str) -> DataFrame:
    run, _ = _mobile(spark, source_dir)
    return spark.table(run.curated(curation.MOBILE_DROPPED_TABLE)).drop("loadts")


def mobile_ingest_day(spark: SparkSession, source_dir: str, day: dt.date = dt.date(2023, 9, 10)) -> DataFrame:
    """Two shard loads on consecutive days, then the rows written on ``day``."""
    run, _ = _mobile(spark, source_dir)
    curation.mobile_year_shard_load(run.with_load_ts(SECOND_DAY_TS), table(spark, source_dir, "mobile_txn"))
    frames = []
    for y in DEFAULT_YEARS:
        t = read_table(spark, curation.shard_table(run, y), {"ingest_date": [day]}, include_hidden=True)
        frames.append(front(t, [F.lit(str(y)).alias("table_suffix")], ["ingest_date"]))
    return curation.flat_points(combine(frames))


def mobile_union_all(spark: SparkSession, source_dir: str, suffixes=None) -> DataFrame:
    run, _ = _mobile(spark, source_dir)
    return curation.flat_points(read_shards(spark, run.curated_db, MOBILE_PREFIX, suffixes))


def mobile_union_distinct(spark: SparkSession, source_dir: str, suffixes=None) -> DataFrame:
    return mobile_union_all(spark, source_dir, suffixes).drop("table_suffix").distinct()


def map_mobile_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.activity_map(mobile_union_all(spark, source_dir))


# --------------------------------------------------------------------------- daily run
def daily_curation(spark: SparkSession, source_dir: str, load_ts=SAMPLE_LOAD_TS) -> DataFrame:
    run = _run(spark, load_ts)
    return curation.curation_daily_run(
        run, table(spark, source_dir, "consumer_raw"), table(spark, source_dir, "online_orders"),
        table(spark, source_dir, "pos_txn"), table(spark, source_dir, "mobile_txn"))


def repeat_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate two days, then the second again: rows per table and load time."""
    sources = [table(spark, source_dir, t) for t in ("consumer_raw", "online_orders", "pos_txn", "mobile_txn")]
    day1 = _run(spark, dt.datetime(2023, 9, 9, 10, 23, 10, tzinfo=dt.timezone.utc))
    curation.curation_daily_run(day1, *sources)
    curation.curation_daily_run(day1.with_load_ts(SAMPLE_LOAD_TS), *sources)
    again = day1.with_load_ts(dt.datetime(2023, 9, 10, 15, tzinfo=dt.timezone.utc))
    curation.curation_daily_run(again, *sources, rerun="replace")
    return warehouse.rows_by_load(again)


def reconcile_raw_curated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units read from each raw source against rows the daily run wrote."""
    written = {r["table_name"]: r["rows_written"] for r in daily_curation(spark, source_dir).collect()}
    consumers = table(spark, source_dir, "consumer_raw").count()
    items = checks.item_count(table(spark, source_dir, "online_orders"))
    sales = table(spark, source_dir, "pos_txn").count()
    mobile = table(spark, source_dir, "mobile_txn").count()
    mob_written = sum(v for k, v in written.items() if k.startswith(MOBILE_PREFIX))
    rows = [("consumer_full_load", consumers, written["consumer_full_load"]),
            ("trans_online_part", items, written["trans_online_part"]),
            ("trans_online_part_furniture", items, written["trans_online_part_furniture"]),
            ("trans_pos_part_cluster", sales, written["trans_pos_part_cluster"]),
            (f"{MOBILE_PREFIX}*", mobile, mob_written)]
    return rows_frame(spark, [(n, int(s), int(w), int(s - w)) for n, s, w in rows],
                                 "curated_table string, source_units bigint, written bigint, not_written bigint")


# --------------------------------------------------------------------------- extract checks
def extract_file_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract.file_checks(table(spark, source_dir, "cust_extract_lines"))


def extract_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed extract lines, set aside in a table of their own."""
    run = _run(spark)
    bad = extract.quarantine(table(spark, source_dir, "cust_extract_lines"))
    name = create_like(bad, run.raw("cust_extract_quarantine"))
    insert(bad, name, overwrite=True)
    return spark.table(name)


def extract_repeated_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract.repeated_customers(table(spark, source_dir, "cust_extract_lines"))


def sale_value_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.category_variants(table(spark, source_dir, "pos_txn"))


def extract_file_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.file_business_dates(table(spark, source_dir, "cust_extract_lines"))
