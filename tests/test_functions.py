import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import (clamp_date, code_digits, code_letters, combine_ts, dense_keys, file_date, full_name,
                              geo_point, parse_date, random_key, year_of_birth)
from strata.functions.keys import with_row_ids
from strata.sources.files import relative_path

AS_OF = dt.date(2023, 9, 10)


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr.alias("v")).collect()]


def test_product_code_split(spark):
    codes = [("34P",), ("42A",), ("4B2A",), ("007",), (None,), ("12É",), ("34p",), ("P34",)]
    got = spark.createDataFrame(codes, "c string").select(code_digits("c").alias("d"), code_letters("c").alias("l")).collect()
    assert [(r.d, r.l) for r in got] == [(34, "p"), (42, "a"), (42, "ba"), (7, "na"), (None, "na"), (12, "na"),
                                         (34, "p"), (34, "p")]


def test_code_without_digit_raises_or_is_null(spark):
    df = spark.createDataFrame([("XYZ",)], "c string")
    with pytest.raises(Exception):
        df.select(code_digits("c")).collect()
    assert df.select(code_digits("c", strict=False)).collect()[0][0] is None


def test_full_name_null_part(spark):
    assert one(spark, full_name("a", "b"), [("Ada", None), ("Ada", "Lovelace")], "a string, b string") == \
        [None, "Ada Lovelace"]
    assert one(spark, full_name("a", "b", ","), [("x", "y")], "a string, b string") == ["x,y"]


def test_year_of_birth(spark):
    assert one(spark, year_of_birth("age", AS_OF), [(30,), (None,)], "age bigint") == [1993, None]


def test_parse_sale_dates(spark):
    assert one(spark, parse_date("s"), [("06-05-2011",), ("6-5-2011",), (None,)], "s string") == \
        [dt.date(2011, 6, 5), dt.date(2011, 6, 5), None]
    with pytest.raises(Exception):
        one(spark, parse_date("s"), [("02-30-2011",)], "s string")
    assert one(spark, parse_date("s", strict=False), [("02-30-2011",)], "s string") == [None]


def test_combine_date_and_time(spark):
    got = one(spark, combine_ts("d", "t"), [(dt.date(2022, 3, 4), "07:08:09"), (None, "07:08:09")],
              "d date, t string")
    assert got == [dt.datetime(2022, 3, 4, 7, 8, 9), None]


def test_clamp_future_dates(spark):
    got = one(spark, clamp_date("d", AS_OF), [(dt.date(2024, 1, 1),), (AS_OF,), (None,)], "d date")
    assert got == [AS_OF, AS_OF, None]


def test_geo_point(spark):
    df = spark.createDataFrame([(80.25, 13.0), (190.0, 0.0), (None, 1.0)], "lon double, lat double")
    got = [r[0] for r in df.select(geo_point("lon", "lat")).collect()]
    assert (got[0].lon, got[0].lat) == (80.25, 13.0)
    assert (got[1].lon, got[1].lat) == (-170.0, 0.0)
    assert got[2] is None
    with pytest.raises(Exception):
        spark.createDataFrame([(0.0, 91.0)], "lon double, lat double").select(geo_point("lon", "lat")).collect()


def test_file_business_date(spark):
    names = [("customers_20230908",), ("customers_20230908.csv",), ("x_20230231",), ("x_2023091",)]
    assert one(spark, file_date("f"), names, "f string") == [dt.date(2023, 9, 8), None, None, None]


def test_random_keys_non_negative(spark):
    keys = [r[0] for r in spark.range(2000).select(random_key()).collect()]
    assert all(k >= 0 for k in keys) and len(set(keys)) == 2000


def test_dense_keys_unique_and_dense(spark, run):
    staged = run.stage(with_row_ids(spark.range(0, 5000, numPartitions=7)), "ids")
    keys = sorted(r.k for r in dense_keys(staged, "k", scope=3).collect())
    base = 3 << 40
    assert keys == list(range(base, base + 5000))


def test_relative_path_tests_prefixes_only(spark):
    paths = [("file:/land/pos/a.csv",), ("/land/pos/a.csv",), ("file:/landing/a.csv",), ("hdfs://n/land/a.csv",), (None,)]
    for root in ("/land", "file:/land/"):
        assert one(spark, relative_path(F.col("p"), root), paths, "p string") == [
            "pos/a.csv", "pos/a.csv", "file:/landing/a.csv", "hdfs://n/land/a.csv", None]
    assert one(spark, relative_path(F.col("p"), "hdfs://n/land"), paths, "p string")[3] == "a.csv"
    assert "regexp" not in str(relative_path(F.col("p"), "/land"))
