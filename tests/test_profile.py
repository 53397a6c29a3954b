"""The landing profile against a plain count over the same rows."""

import math

import pytest

from strata.operators import tables
from strata.plans import jobs, profile


def plain(values, kind):
    """(rows, nulls, distinct, spellings, blanks, longest, lowest, highest) of a column."""
    known = [v for v in values if v is not None]
    base = (len(values), len(values) - len(known), len({"nan" if v != v else v for v in known}))
    if kind == "text":
        folded = [v.strip(" ").lower() for v in known]
        return (*base, len(set(folded)), folded.count(""), max(map(len, known), default=None), None, None)
    if kind == "number" and known:
        order = sorted(map(float, known), key=lambda v: (math.isnan(v), v))
        return (*base, None, None, None, order[0], order[-1])
    return (*base, None, None, None, None, None)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_profile_equals_plain_counts(spark, request, folder):
    tables = request.getfixturevalue(folder)
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.profile_landing(spark, tables).collect()}
    kind = lambda t: {"string": "text", "date": "other"}.get(t, "number")
    expected = {}
    for name in ("pos_txn", "online_orders", "mobile_txn", "consumer_raw", "cust_extract_lines"):
        df = jobs.table(spark, tables, name)
        rows = df.collect()
        for column, dtype in df.dtypes:
            if column != "products":
                expected[name, column] = plain([r[column] for r in rows], kind(dtype))
        if name == "online_orders":
            items = [p for r in rows for p in r.products or []]
            for field in df.schema["products"].dataType.elementType:
                expected[name, f"products.{field.name}"] = plain(
                    [p and p[field.name] for p in items], kind(field.dataType.simpleString()))
    assert found == expected


def test_long_decimals_stay_exact(spark):
    df = spark.sql("SELECT CAST(v AS decimal(38,9)) AS v FROM VALUES ('1.000000001'), ('1.000000002') AS t(v)")
    assert profile.column_profile(df, "t").first().distinct_values == 2


def test_odd_numbers_and_empty_tables(spark):
    rows = [(0.0, " A"), (-0.0, "a"), (float("nan"), "  "), (float("nan"), None), (None, "")]
    df = spark.createDataFrame(rows, "x double, t string")
    x, t = sorted(profile.column_profile(df, "t").collect(), key=lambda r: r.column_name)[::-1]
    assert tuple(x)[2:8] == (5, 1, 2, None, None, None) and x.lowest == 0 and math.isnan(x.highest)
    assert tuple(t)[2:] == (5, 1, 4, 2, 2, 2, None, None)
    none = {r.column_name: tuple(r)[2:] for r in profile.column_profile(df.where("false"), "t").collect()}
    assert none == {"x": (0, 0, 0, None, None, None, None, None), "t": (0, 0, 0, 0, 0, None, None, None)}


def test_large_tables_are_profiled_by_more_tasks(spark, workdir, monkeypatch):
    spark.range(5000).selectExpr("id", "CAST(id AS string) AS t").write.parquet(f"{workdir}/t")
    df = spark.read.parquet(f"{workdir}/t")
    monkeypatch.setattr(tables, "BYTES_PER_TASK", 1000)
    seen, collect = [], type(df).collect
    monkeypatch.setattr(type(df), "collect", lambda self: seen.append(
        int(spark.conf.get("spark.sql.shuffle.partitions"))) or collect(self))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    rows = profile.landing_profile({"t": df}).collect()
    assert [r.distinct_values for r in rows] == [5000, 5000]
    assert max(seen) > 2 * int(before) and spark.conf.get("spark.sql.shuffle.partitions") == before
