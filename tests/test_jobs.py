"""Jobs over the given tables against their reference SQL, and laws of those without SQL."""

import pytest
from pyspark.sql import functions as F

from strata.plans import analytics, jobs

CASES = [
    (jobs.rebuild_consumers, "curated_customers"),
    (jobs.birth_year_counts, "birth_year_counts"),
    (jobs.duplicate_customer_keys, "duplicate_customer_keys"),
    (jobs.repeated_transactions, "repeated_transactions"),
    (jobs.append_pos_sales, "curated_sales"),
    (jobs.lookup_customer_sales, "walk_in_sales"),
    (jobs.delete_pos_rows, "sales_after_delete"),
    (jobs.mobile_counts, "mobile_shard_counts"),
    (jobs.mobile_dropped, "mobile_dropped"),
    (jobs.load_mobile_shards, "mobile_year_rows"),
    (jobs.mobile_union_all, "mobile_year_rows"),
    (jobs.mobile_ingest_day, "mobile_year_rows"),
    (jobs.mobile_union_distinct, "mobile_distinct_rows"),
    (jobs.extract_file_dates, "file_business_dates"),
    (jobs.customer_table_preview, "customer_preview"),
]


def test_online_keys(spark, odd):
    r = jobs.check_online_keys(spark, odd).collect()[0]
    assert r.keyed == r.items == r.distinct_keys and r.bad_keys == 0 and r.furniture_missing == 0
    assert r.furniture > 0


def test_furniture_reuses_keys(spark, sf):
    furn = jobs.reload_furniture_items(spark, sf)
    assert furn.where(F.col("productcategory") != "Furniture").count() == 0
    assert furn.columns[0] == "transk" and dict(furn.dtypes)["transk"] == "bigint"


def test_online_rerun_idempotence(spark, sf):
    items = jobs.table(spark, sf, "online_orders").select(F.explode("products")).count()
    got = {(r.step, r.loaddt.day): r.rows for r in jobs.online_rerun_steps(spark, sf).collect()}
    assert got == {(1, 9): items, (2, 9): items, (2, 10): items, (3, 9): items, (3, 10): items, (4, 9): items}


def test_filtered_read(spark, sf):
    df = jobs.online_filtered_read(spark, sf)
    assert [r.loaddt.day for r in df.select("loaddt").distinct().collect()] == [10]


def test_daily_run_and_reconciliation(spark, odd):
    rec = {r.curated_table: r for r in jobs.reconcile_raw_curated(spark, odd).collect()}
    consumers = jobs.table(spark, odd, "consumer_raw")
    assert rec["consumer_full_load"].not_written == consumers.count() - consumers.select("custno").distinct().count()
    assert rec["trans_pos_part_cluster"].not_written == 0
    dropped = {r.bucket: r.rows for r in jobs.mobile_counts(spark, odd).collect()}["dropped"]
    assert rec["trans_mobile_autopart_*"].not_written == dropped


def test_approx_distinct_within_bound(spark, odd):
    pos = jobs.table(spark, odd, "pos_txn")
    month = F.trunc(F.to_date("txndt", "M-d-yyyy"), "month").alias("month")
    exact = {r.month: r.n for r in pos.groupBy(month).agg(F.count_distinct("custno").alias("n")).collect()}
    for r in jobs.distinct_customers_by_month(spark, odd).collect():
        assert abs(r.est_customers - exact[r.month]) <= 0.05 * max(exact[r.month], 1)


def test_quantiles_within_rank_bound(spark, odd):
    pos = jobs.table(spark, odd, "pos_txn")
    groups = {}
    for r in pos.select("category", "amt").where("amt IS NOT NULL").collect():
        groups.setdefault(r.category, []).append(r.amt)
    for r in jobs.amount_quantiles(spark, odd).collect():
        vals = sorted(groups.get(r.category, []))
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not vals:
                assert v is None
                continue
            n = len(vals)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_top_products_bounds(spark, odd):
    orders = jobs.table(spark, odd, "online_orders")
    names = orders.select(F.explode("products").alias("p")).select("p.productname")
    total = names.count()
    exact = {r.productname: r["count"] for r in names.where("productname IS NOT NULL").groupBy("productname").count().collect()}
    top = jobs.top_products(spark, odd).collect()
    assert [r.rank for r in top] == list(range(1, 21))
    kth = sorted(exact.values(), reverse=True)[19]
    listed = {r.productname for r in top}
    for r in top:
        assert abs(r.est_items - exact[r.productname]) <= 0.001 * total
        assert exact[r.productname] >= kth - 0.002 * total
    for name, c in exact.items():
        if c > kth + 0.002 * total:
            assert name in listed


def test_category_imputation_accuracy(spark, odd):
    out, acc = analytics.impute_categories(jobs.table(spark, odd, "online_orders"))
    assert acc >= 0.95
    items = jobs.table(spark, odd, "online_orders").select(F.explode("products").alias("p"))
    missing = items.where("p.productcategory IS NULL AND p.productname IS NOT NULL").count()
    assert out.count() == missing and out.where("predicted_category IS NULL").count() == 0


def test_category_variants(spark, odd):
    out = jobs.sale_value_variants(spark, odd)
    pos = jobs.table(spark, odd, "pos_txn")
    for r in out.collect():
        n = pos.where(F.col(r.column_name) == r.variant).count()
        assert n == r.rows and r.folded == r.variant.strip().lower()
    shares = out.groupBy("column_name", "folded").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares)


def test_repeated_customers_brute_force(spark, sf):
    import csv
    lines = jobs.table(spark, sf, "cust_extract_lines").collect()
    from strata.sources.files import name_date
    seen = {}
    for r in lines:
        if r.line_no == 1 or name_date(r.file_name) is None:
            continue
        fields = next(csv.reader([r.line]))
        if len(fields) != 5 or not fields[0].lstrip("+-").isdigit():
            continue
        if fields[3] and not fields[3].lstrip("+-").isdigit():
            continue
        seen.setdefault((name_date(r.file_name), int(fields[0])), []).append(r.line)
    want = {k: len(v) for k, v in seen.items() if len(v) >= 2}
    got = {(r.business_date, r.custno): r.rows for r in jobs.extract_repeated_customers(spark, sf).collect()}
    assert got == want


def test_late_arrivals_brute_force(spark, odd):
    import datetime as dt
    import re
    got = {(r.loaddt, r.lateness): (r.rows, r.max_days) for r in jobs.sales_lateness(spark, odd).collect()}
    want = {}
    for r in jobs.table(spark, odd, "pos_txn").select("src_file", "txndt").collect():
        m = re.search(r"(\d{8})(\.[A-Za-z0-9]+)?$", r.src_file)
        landed = dt.datetime.strptime(m.group(1), "%Y%m%d").date()
        try:
            mo, d, y = (int(x) for x in r.txndt.split("-"))
            lag = (landed - dt.date(y, mo, d)).days
        except (AttributeError, ValueError):
            lag = None
        if lag is None:
            b = "no_date"
        elif lag < 0:
            b = "early"
        elif lag == 0:
            b = "same_day"
        elif lag <= 7:
            b = "within_week"
        elif lag <= 31:
            b = "within_month"
        else:
            b = "later"
        rows, mx = want.get((landed, b), (0, None))
        want[(landed, b)] = (rows + 1, lag if mx is None or (lag is not None and lag > mx) else mx)
    assert got == want


def test_pos_rerun_modes(spark, run):
    from decimal import Decimal

    from strata.plans import curation
    # Made-up raw sale rows for the test.
    raw = spark.createDataFrame(
        [(Decimal(1), "09-03-2023", 10, 1.5, "a", None, "c", "s", "cash"),
         (Decimal(2), "9-3-2023", None, -2.0, "b", "p", "c", "s", " cash")],
        "txnno decimal(38,9), txndt string, custno bigint, amt double, category string, product string, "
        "city string, state string, spendby string")
    table = run.curated(curation.POS_CLUSTER_SPEC.name)
    curation.pos_clustered_append(run, raw)
    curation.pos_clustered_append(run, raw)
    assert spark.table(table).count() == 4
    added = curation.pos_clustered_append(run, raw, rerun="replace")
    assert added.count() == 2 and spark.table(table).count() == 2
    assert {r.product for r in spark.table(table).collect()} == {"NA", "p"}
    bad = spark.createDataFrame([(Decimal(3), "13-45-2023", 1, 1.0, "a", "p", "c", "s", "cash")], raw.schema)
    with pytest.raises(Exception):
        curation.pos_clustered_append(run, bad)
    assert spark.table(table).count() == 2


def test_flatten_items_golden(spark, run):
    from strata.plans import curation
    # Made-up web orders for the test: two furniture items, an empty and a NULL array.
    orders = spark.createDataFrame(
        [(4000015, [("Table", "Furniture", 440, "34P"), ("Chair", "Furniture", 440, "42A")]), (1, []), (2, None)],
        "customerid bigint, products array<struct<productname:string, productcategory:string, "
        "productprice:bigint, productid:string>>")
    day = curation.online_items_daily_load(run, orders)
    got = sorted((r.customerid, r.productname, r.productidint, r.prodidstr) for r in day.collect())
    assert got == [(4000015, "Chair", 42, "a"), (4000015, "Table", 34, "p")]
    assert day.select("transsk").distinct().count() == 2
