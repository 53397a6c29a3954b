"""Repeated days, restored rows and clean sales."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from strata.operators.tables import (MergeConflict, PartitionFilterRequired, TableSpec, append, append_by_position,
                                     drop_tables, ensure_table, read_table, set_properties,
                                     table_exists, upsert)
from strata.operators.transforms import combine
from strata.plans import curation, customers, jobs
from strata.sources.extract import repeated_customers

D1, D2 = dt.date(2023, 9, 9), dt.date(2023, 9, 10)
SALES = "txnno decimal(38,9), txndt string, custno bigint, amt double, category string, product string, " \
        "city string, state string, spendby string, src_file string"


def test_append_by_position_ignores_names_and_checks_columns(spark, run):
    t = ensure_table(spark, run.curated("amounts"), TableSpec("amounts", (("id", "bigint"), ("amount", "double"))))
    append_by_position(spark.sql("SELECT 1 AS amount, 2 AS id"), t)
    assert [tuple(r) for r in spark.table(t).collect()] == [(1, 2.0)]
    with pytest.raises(AnalysisException):
        append_by_position(spark.sql("SELECT 1 AS id"), t)
    with pytest.raises(AnalysisException):
        append_by_position(spark.sql("SELECT DATE'2023-09-09' AS id, 1D AS amount"), t)
    assert spark.table(t).count() == 1
    drop_tables(spark, [t, run.curated("never_made")])
    assert not table_exists(spark, t)


def test_required_partition_filter_takes_an_empty_set(spark, run):
    t = ensure_table(spark, run.curated("days"), TableSpec("days", (("id", "bigint"), ("d", "date")),
                                                           partition_by=("d",)))
    append(spark.createDataFrame([(1, D1), (2, D2)], "id bigint, d date"), t)
    set_properties(spark, t, {"require_partition_filter": "true"})
    assert read_table(spark, t, {"d": []}).count() == 0
    assert [r.id for r in read_table(spark, t, {"d": [D2]}).collect()] == [2]
    for predicate in ("true", "id = 1"):
        with pytest.raises(PartitionFilterRequired):
            read_table(spark, t, predicate)


def test_mobile_day_can_be_replaced(spark, run, sf):
    raw = jobs.table(spark, sf, "mobile_txn")
    curation.mobile_year_shard_load(run.with_load_ts("2023-09-09T10:00:00+00:00"), raw)
    curation.mobile_year_shard_load(run, raw)
    tables = [curation.shard_table(run, y) for y in curation.DEFAULT_YEARS] + [run.curated(curation.MOBILE_DROPPED_TABLE)]
    counts = lambda: [spark.table(t).count() for t in tables]
    before = counts()
    curation.mobile_year_shard_load(run, raw, rerun="replace")
    assert counts() == before
    curation.mobile_year_shard_load(run, raw.limit(0), rerun="replace")
    assert counts() == [n // 2 for n in before]


def test_clean_sales_take_the_latest_line(spark, run):
    # Made-up sales: one transaction sent in two files, twice in the later one.
    sale = lambda n, amt, category, day: (Decimal(n), "01-23-2021", 5, amt, category, None, "a", "b", "Cash ",
                                          f"landing/pos/r000/sales_{day}.csv")
    raw = spark.createDataFrame([sale(1, 9.0, " Team Sports", "20210124"), sale(1, 8.0, "x", "20210125"),
                                 sale(1, 7.0, "TEAM sports ", "20210125"), sale(2, 1.0, None, "20210124")], SALES)
    got = curation.conform_sales(run, raw).orderBy("txnno").select("amount", "category", "product", "spendby", "lines")
    assert [tuple(r) for r in got.collect()] == [(7.0, "team sports", "NA", "cash", 3), (1.0, None, "NA", "cash", 1)]


def test_clean_sales_cover_every_line(spark, odd):
    raw, clean = jobs.table(spark, odd, "pos_txn"), jobs.conformed_sales(spark, odd)
    assert clean.agg(F.sum("lines")).first()[0] == raw.count()
    assert clean.count() == raw.select("txnno").distinct().count()


def test_sameness_of_repeated_customers_is_that_of_their_fields(spark, run):
    # Made-up customers: both lack a last name, so their curated names are equal (NULL).
    sent = spark.createDataFrame([(1, "Ann", None, 30, None), (1, "Bob", None, 30, None)],
                                 "custno bigint, firstname string, lastname string, age bigint, profession string")
    rows = customers.shape_customers(sent.withColumn("_sent", F.struct(*sent.columns)), D2, ("_sent",))
    assert not customers.rows_per_date(rows).first()["identical"]


def test_merged_state_equals_merging_date_by_date(spark, run):
    # Made-up extracts: repeats within a date before and after a customer is known, and rows without a number.
    day = lambda d: dt.date(2023, 9, d)
    sent = {day(1): [(1, "a", 30), (2, "b", 40), (2, "b", 41), (None, "n", 1)],
            day(2): [(1, "a2", 31), (1, "a3", 32), (3, "c", 20)],
            day(3): [(2, "b3", 42), (3, "c", 21), (4, "d", None), (4, None, 5), (None, "n", 1)],
            day(4): [(3, "x", 1), (3, "x", 1)], day(5): [(4, "d5", 6)]}
    frames = {d: spark.createDataFrame([(*r, "p", d) for r in rows], customers.CURRENT_SPEC.ddl().replace("`", ""))
              for d, rows in sent.items()}
    table = ensure_table(spark, run.curated(customers.CURRENT_SPEC.name), customers.CURRENT_SPEC)
    merged = []
    for d, rows in frames.items():
        try:
            upsert(table, rows, "custno", "datadt", customers.UPDATE_COLUMNS)
            merged.append(d)
        except MergeConflict:
            pass
    every = combine(list(frames.values())).withColumn("_sent", F.struct("name", "age"))
    per_date = customers.rows_per_date(every).cache()
    assert customers.conflict_free_dates(list(sent), per_date) == merged
    at_once = customers.merged_state(every.where(F.col("datadt").isin(merged)),
                                     per_date.where(F.col("datadt").isin(merged)))
    key = lambda r: tuple(map(str, r))
    assert sorted(at_once.collect(), key=key) == sorted(spark.table(table).collect(), key=key)
    lines = spark.createDataFrame([("c_20230909", 2, '7,"Ann",Lee,30,cook'), ("c_20230909", 3, "7,Ann,Lee,30,cook")],
                                  "file_name string, line_no bigint, line string")
    assert repeated_customers(lines).first()["identical"]
