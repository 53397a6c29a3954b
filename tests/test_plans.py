"""Physical plan checks: pruning reaches the scan, dedup limits before the shuffle, no Python UDFs."""

from strata.context import open_partitions
from strata.plans import analytics, checks, curation, jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_uses_group_limit(spark, run, sf):
    p = plan(curation.shape_consumers(run, jobs.table(spark, sf, "consumer_raw")))
    assert "WindowGroupLimit" in p


def test_partition_filter_reaches_scan(spark, sf):
    df = jobs.online_filtered_read(spark, sf)
    p = plan(df)
    assert "PartitionFilters: [isnotnull(loaddt" in p and "2023-09-10" in p


def test_column_pruning_on_lookup(spark, sf):
    p = plan(jobs.lookup_customer_sales(spark, sf).select("txnno"))
    assert "PushedFilters: [IsNotNull(custno), EqualTo(custno,4000000000)]" in p
    assert "ReadSchema: struct<txnno:decimal(38,9),custno:bigint>" in p


def test_no_python_udfs(spark, run, sf):
    frames = [curation.shape_pos(run, jobs.table(spark, sf, "pos_txn")),
              curation.shape_items(run, jobs.table(spark, sf, "online_orders")),
              curation.shape_mobile(run, curation.route_mobile(jobs.table(spark, sf, "mobile_txn"), (2021, 2022, 2023),
                                                               run.as_of)),
              checks.consumer_duplicate_keys(jobs.table(spark, sf, "consumer_raw")),
              analytics.approx_top_products(jobs.table(spark, sf, "online_orders"))]
    for df in frames:
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_keys_and_reports_stay_in_the_jvm(spark, run, sf):
    from strata.functions import dense_keys
    from strata.functions.keys import with_row_ids
    staged = run.stage(with_row_ids(curation.shape_items(run, jobs.table(spark, sf, "online_orders"))), "k")
    for df in (dense_keys(staged, "transk"), curation.shard_counts(
            curation.route_mobile(jobs.table(spark, sf, "mobile_txn"), (2021, 2022, 2023), run.as_of))):
        p = plan(df)
        assert "ExistingRDD" not in p and "PythonRDD" not in p


def test_open_partitions_need_no_sort(spark, run):
    table = run.curated("by_part")
    spark.sql(f"CREATE TABLE {table} (id bigint, part bigint) USING parquet PARTITIONED BY (part)")
    p = lambda: spark.sql(f"EXPLAIN INSERT INTO {table} SELECT id, id % 3 FROM range(9)").first()[0]
    assert "Sort" in p()
    with open_partitions(spark, 4):
        assert "Sort" not in p()
    assert "Sort" in p()


def test_stage_keeps_rows_of_more_partitions_than_open(spark, run):
    rows = spark.range(0, 600, 1, 2).selectExpr("id", "id % 30 AS part")
    assert sorted(run.stage(rows, "parts", ["part"]).collect()) == sorted(rows.collect())


def test_only_dropped_mobile_rows_keep_raw_values(spark, run):
    raw = spark.sql("""SELECT id AS txnno, date(concat(2018 + id * 4, '-03-04')) AS dt, '07:08:09' AS hour, 1D AS long,
                       2D AS lat, '4G' AS net, 'p' AS provider, 'a' AS activity, 5L AS postal_code, 't' AS town_name
                       FROM range(2)""")
    shaped = curation.shape_mobile(run, curation.route_mobile(raw, (2021, 2022, 2023), run.as_of))
    assert [tuple(r) for r in shaped.select("table_suffix", "_raw_txnno", "_raw_net").sort("txnno").collect()] == [
        ("dropped", 0, "4G"), ("2022", None, None)]
