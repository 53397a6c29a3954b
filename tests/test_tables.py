import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.tables import (MergeConflict, PartitionFilterRequired, TableSpec, append, create_like,
                                     delete_where, ensure_table, range_keys, read_shards, read_table, reload, replace_partition,
                                     replace_table, set_properties, upsert)
from strata.operators.transforms import combine, dedup, fill_nulls, flatten, front, partition_counts, preview

D1, D2 = dt.date(2023, 9, 8), dt.date(2023, 9, 9)
CUST = TableSpec("cust", (("custno", "bigint"), ("name", "string"), ("age", "bigint"), ("profession", "string"),
                          ("datadt", "date")), partition_by=("datadt",))


def cust_rows(spark, rows):
    return spark.createDataFrame(rows, "custno bigint, name string, age bigint, profession string, datadt date")


def test_ensure_table_keeps_rows(spark, run):
    t = ensure_table(spark, run.curated("cust"), CUST)
    append(cust_rows(spark, [(1, "a", 3, "p", D1)]), t)
    ensure_table(spark, t, CUST)
    assert spark.table(t).count() == 1


def test_replace_partition_rerun_and_empty_batch(spark, run):
    t = ensure_table(spark, run.curated("cust"), CUST)
    day1 = cust_rows(spark, [(1, "a", 3, "p", D1)])
    day2 = cust_rows(spark, [(2, "b", 4, "q", D2), (3, "c", 5, "r", D2)])
    replace_partition(day1, t, {"datadt": D1})
    replace_partition(day2, t, {"datadt": D2})
    replace_partition(day2, t, {"datadt": D2})
    assert sorted(r.custno for r in spark.table(t).collect()) == [1, 2, 3]
    replace_partition(day2.limit(0), t, {"datadt": D2})
    assert [r.custno for r in spark.table(t).collect()] == [1]


def test_rows_are_dealt_out_by_narrow_keys(spark, run):
    rows = cust_rows(spark, [(1, "a" * 1000, 3, "p", D1), (1, "b" * 1000, 3, "p", D1)])
    keys = rows.select(*range_keys(rows, ensure_table(spark, run.curated("cust"), CUST))).collect()
    assert {tuple(k[:2]) for k in keys} == {(D1, 1)} and len({k[2] for k in keys}) == 2
    assert all(len(str(tuple(k))) < 100 for k in keys)


def test_upsert_moves_rows_between_partitions(spark, run):
    t = ensure_table(spark, run.curated("cust"), CUST)
    append(cust_rows(spark, [(1, "a", 30, "p", D1), (2, "b", 40, "q", D1)]), t)
    src = run.stage(cust_rows(spark, [(2, "b2", None, "q2", D2), (3, "c", 50, "r", D2), (None, "n", 1, "x", D2)]), "s")
    upsert(t, src, "custno", "datadt", ["name", "age", "profession", "datadt"])
    got = {(r.custno, r.datadt): (r.name, r.age) for r in spark.table(t).collect()}
    assert got == {(1, D1): ("a", 30), (2, D2): ("b2", None), (3, D2): ("c", 50), (None, D2): ("n", 1)}
    # every day-1 row matched: day 1 is left with no rows and no stale copy
    src2 = run.stage(cust_rows(spark, [(1, "a3", 31, "p", D2)]), "s2")
    upsert(t, src2, "custno", "datadt", ["name", "age", "profession", "datadt"])
    assert spark.table(t).where(F.col("datadt") == D1).count() == 0
    assert spark.table(t).count() == 4


def test_upsert_conflict_leaves_target(spark, run):
    t = ensure_table(spark, run.curated("cust"), CUST)
    append(cust_rows(spark, [(1, "a", 30, "p", D1)]), t)
    src = run.stage(cust_rows(spark, [(1, "x", 1, "p", D2), (1, "y", 2, "p", D2)]), "s")
    with pytest.raises(MergeConflict):
        upsert(t, src, "custno", "datadt", ["name", "age", "profession", "datadt"])
    assert [(r.custno, r.name) for r in spark.table(t).collect()] == [(1, "a")]


def test_upsert_unmatched_duplicates_all_inserted(spark, run):
    t = ensure_table(spark, run.curated("cust"), CUST)
    src = run.stage(cust_rows(spark, [(5, "x", 1, "p", D2), (5, "x", 1, "p", D2)]), "s")
    upsert(t, src, "custno", "datadt", ["name", "age", "profession", "datadt"])
    assert spark.table(t).count() == 2


def test_delete_where_keeps_unknown(spark, run):
    t = ensure_table(spark, run.curated("cust"), CUST)
    append(cust_rows(spark, [(1, "a", 30, "p", D1), (2, "b", None, "q", D1), (3, "c", 10, "r", D2)]), t)
    delete_where(spark, t, "age > 20")
    assert sorted(r.custno for r in spark.table(t).collect()) == [2, 3]
    delete_where(spark, t, F.col("datadt") == F.lit(D2))
    assert [r.custno for r in spark.table(t).collect()] == [2]


def test_require_partition_filter(spark, run):
    t = ensure_table(spark, run.curated("cust"), CUST)
    append(cust_rows(spark, [(1, "a", 30, "p", D1), (2, "b", 3, "q", D2)]), t)
    assert read_table(spark, t).count() == 2
    set_properties(spark, t, {"require_partition_filter": "true"})
    with pytest.raises(PartitionFilterRequired):
        read_table(spark, t)
    with pytest.raises(PartitionFilterRequired):
        read_table(spark, t, "age > 1")
    assert [r.custno for r in read_table(spark, t, {"datadt": [D2]}).collect()] == [2]


def test_clone_empty_and_reload(spark, run):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "a bigint, b string")
    t = create_like(df, run.curated("mart"))
    assert spark.table(t).count() == 0
    reload(df, t)
    reload(df.where("a = 1"), t)
    assert [r.a for r in spark.table(t).collect()] == [1]


def test_read_shards_by_prefix(spark, run):
    spec = TableSpec("s", (("v", "bigint"),))
    for suffix, vals in (("2021", [1, 2]), ("2022", [2])):
        t = ensure_table(spark, run.curated(f"shard_{suffix}"), spec)
        append(spark.createDataFrame([(v,) for v in vals], "v bigint"), t)
    all_rows = read_shards(spark, run.curated_db, "shard_")
    assert sorted((r.table_suffix, r.v) for r in all_rows.collect()) == [("2021", 1), ("2021", 2), ("2022", 2)]
    assert read_shards(spark, run.curated_db, "shard_", ["2022"]).count() == 1
    assert combine([all_rows.drop("table_suffix")], distinct=True).count() == 2


def test_transforms(spark):
    df = spark.createDataFrame([(1, 30, "a"), (1, 41, "b"), (1, None, "c"), (2, None, None)],
                               "k bigint, age bigint, p string")
    best = dedup(df, ["k"], [F.col("age").desc_nulls_last()])
    assert sorted((r.k, r.age) for r in best.collect()) == [(1, 41), (2, None)]
    assert fill_nulls(df, {"p": "na"}).where("p = 'na'").count() == 1
    assert front(df, [F.col("p").alias("p2")], ["p"]).columns == ["p2", "k", "age"]
    assert partition_counts(df, "k").collect()[0]["rows"] == 3
    assert [r.k for r in preview(df, 2).collect()] == [1, 1]
    arr = spark.createDataFrame([(1, [1, 2]), (2, []), (3, None)], "id int, xs array<int>")
    assert flatten(arr, "xs", ["id"]).count() == 2


def test_rows_frame_literals(spark):
    import datetime as dt

    from strata.operators.local import rows_frame
    ts = dt.datetime(2023, 9, 10, 10, 23, 10, tzinfo=dt.timezone.utc)
    df = rows_frame(spark, [("it's", None, ts, dt.date(2023, 9, 8), True), (None, 7, None, None, False)],
                    "a string, b bigint, c timestamp, d date, e boolean")
    assert df.dtypes == [("a", "string"), ("b", "bigint"), ("c", "timestamp"), ("d", "date"), ("e", "boolean")]
    rows = df.collect()
    assert rows[0].a == "it's" and rows[0].c == dt.datetime(2023, 9, 10, 10, 23, 10) and rows[1].b == 7
    empty = rows_frame(spark, [], "a string, b bigint")
    assert empty.count() == 0 and empty.columns == ["a", "b"]


def test_delete_matches_names_like_spark_and_keeps_null_partitions(run):
    spec = TableSpec("deletes", (("k", "int"), ("d", "date")), partition_by=("d",))
    table = ensure_table(run.spark, run.curated("deletes"), spec)
    rows = run.spark.sql("SELECT * FROM VALUES (1, DATE'2023-01-01'), (2, DATE'2023-01-01'), (1, NULL), (3, NULL) AS t(k, d)")
    append(rows, table)
    delete_where(run.spark, table, "K = 1")
    assert sorted(r.k for r in run.spark.table(table).collect()) == [2, 3]
    delete_where(run.spark, table, "D = DATE'2023-01-01'")
    assert [r.k for r in run.spark.table(table).collect()] == [3]


def test_delete_with_two_partition_columns(run):
    spec = TableSpec("sales_by_file", (("k", "int"), ("d", "date"), ("f", "string")), partition_by=("d", "f"))
    table = ensure_table(run.spark, run.curated(spec.name), spec)
    append(run.spark.sql("SELECT * FROM VALUES (1, DATE'2023-01-01', 'a'), (2, DATE'2023-01-01', 'b'), (1, NULL, 'a'), "
                         "(3, DATE'2023-01-01', NULL), (4, NULL, NULL) AS t(k, d, f)"), table)
    delete_where(run.spark, table, "k = 1")
    assert sorted(r.k for r in run.spark.table(table).collect()) == [2, 3, 4]
    delete_where(run.spark, table, "f = 'b'")
    delete_where(run.spark, table, "d IS NULL")
    assert [r.k for r in run.spark.table(table).collect()] == [3]


CLUSTERED = TableSpec("clustered", (("txn", "int"), ("cust", "int"), ("d", "date")), partition_by=("d",),
                      cluster_by=("cust", "txn"))


def customers_per_file(table):
    return [r.n for r in table.groupBy(F.input_file_name()).agg(F.count_distinct("cust").alias("n")).collect()]


def test_rewrites_keep_the_clustering(run):
    table = ensure_table(run.spark, run.curated("clustered"), CLUSTERED)
    rows = run.spark.range(40000).selectExpr("CAST(id AS INT) AS txn", "CAST(id * 7919 % 400 AS INT) AS cust",
                                             "DATE'2023-01-01' AS d")
    append(rows, table, CLUSTERED)
    before = max(customers_per_file(run.spark.table(table)))
    delete_where(run.spark, table, "txn % 10 = 0")
    after = customers_per_file(run.spark.table(table))
    assert len(after) > 1 and before < 150 and max(after) < 150


@pytest.mark.parametrize("step", ["overwrite_partitions", "drop_partitions"])
def test_stopped_merge_is_finished_later(run, monkeypatch, step):
    from strata.operators import tables

    t = ensure_table(run.spark, run.curated("cust"), CUST)
    append(cust_rows(run.spark, [(1, "a", 30, "p", D1), (2, "b", 40, "q", D1)]), t)
    src = cust_rows(run.spark, [(1, "a2", 31, "p", D2), (2, "b2", 41, "q", D2)])
    with monkeypatch.context() as stop:
        stop.setattr(tables, step, lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upsert(t, src, "custno", "datadt", ["name", "age", "profession", "datadt"])
    ensure_table(run.spark, t, CUST)
    assert sorted((r.custno, r.name, r.datadt) for r in run.spark.table(t).collect()) == [(1, "a2", D2), (2, "b2", D2)]
    upsert(t, src, "custno", "datadt", ["name", "age", "profession", "datadt"])
    assert run.spark.table(t).count() == 2


def test_failed_replacement_leaves_the_old_table(run):
    spec = TableSpec("mart", (("a", "bigint"),))
    t = run.curated("mart")
    replace_table(run.spark.range(3).toDF("a"), t, spec)
    bad = run.spark.range(3).select(F.raise_error(F.lit("made-up fault")).cast("bigint").alias("a"))
    for write in (lambda: replace_table(bad, t, spec), lambda: reload(bad, t)):
        with pytest.raises(Exception, match="made-up fault"):
            write()
        assert run.spark.table(t).count() == 3
    replace_table(run.spark.table(t).where("a > 0"), t, spec)
    assert sorted(r.a for r in run.spark.table(t).collect()) == [1, 2]


def test_stopped_replacement_is_finished_later(run, monkeypatch):
    from strata.operators import tables

    spec = TableSpec("mart", (("a", "bigint"), ("d", "date")), partition_by=("d",))
    t = run.curated("mart")
    old, new = (run.spark.sql(f"SELECT CAST({i} AS BIGINT) AS a, DATE'2023-01-0{i}' AS d") for i in (1, 2))
    replace_table(old, t, spec)
    with monkeypatch.context() as stop:
        stop.setattr(tables, "ensure_table", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            replace_table(new, t, spec)
    assert [r.a for r in run.spark.table(ensure_table(run.spark, t, spec)).collect()] == [2]


def test_large_partition_is_written_by_several_tasks(run):
    spec = TableSpec("wide", (("k", "int"), ("d", "date")), partition_by=("d",))
    table = ensure_table(run.spark, run.curated("wide"), spec)
    append(run.spark.range(20000).selectExpr("CAST(id AS INT) AS k", "DATE'2023-01-01' AS d"), table)
    delete_where(run.spark, table, "k % 10 = 0")
    left = run.spark.table(table)
    assert left.count() == 18000 and len(left.inputFiles()) > 1


def test_replacement_writes_its_rows_once(run, monkeypatch):
    from strata.operators import tables

    spec = TableSpec("mart", (("a", "bigint"),), comment="it's a mart", properties={"team": "sales"})
    t = run.curated("mart")
    monkeypatch.setattr(tables, "insert", lambda *a, **k: 1 / 0)
    for n in (3, 5):
        replace_table(run.spark.range(n).toDF("a"), t, spec)
        assert run.spark.table(t).columns == ["a"] and run.spark.table(t).count() == n
    props = tables.properties(run.spark, t)
    assert props["team"] == "sales" and tables.REPLACES_PROPERTY not in props
    assert run.spark.catalog.getTable(t.replace("`", "")).description == "it's a mart"
    assert tables.stored_changes(run.spark, t) == []


def test_replacement_stopped_before_it_takes_over_is_finished_later(run, monkeypatch):
    from strata.operators import tables

    spec = TableSpec("mart", (("a", "bigint"),))
    t = run.curated("mart")
    replace_table(run.spark.range(3).toDF("a"), t, spec)
    with monkeypatch.context() as stop:
        stop.setattr(tables, "_take_over", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            replace_table(run.spark.range(5).toDF("a"), t, spec)
    assert run.spark.table(ensure_table(run.spark, t, spec)).count() == 5


def test_large_writes_get_more_tasks(run, monkeypatch):
    from strata.operators import tables

    rows = run.stage(run.spark.range(20000).toDF("a"), "many")
    usual = tables.write_parallelism(run.spark)
    assert tables.write_parallelism(run.spark, rows) == usual
    monkeypatch.setattr(tables, "BYTES_PER_TASK", 1000)
    assert tables.write_parallelism(run.spark, rows.where("a > 5")) > 2 * usual
