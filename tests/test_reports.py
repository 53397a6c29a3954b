"""Reports, as-of joins, baskets, suggestions and forecasts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.operators.asof import join_as_of
from strata.plans import baskets, forecast, jobs

CASES = [(jobs.conformed_sales, "conformed_sales", ()), (jobs.report_sales, "sales_report", ("conformed_sales",)),
         (jobs.summarise_channels, "channel_summary", ("conformed_sales",)), (jobs.product_pairs, "basket_pairs", ()),
         (jobs.follow_cohorts, "cohorts", ("conformed_sales",)),
         (jobs.map_mobile_activity, "activity_map", ("mobile_year_rows",))]


@pytest.mark.parametrize("slice_rows", [10, 10**6])
def test_as_of_join_equals_brute_force(spark, slice_rows):
    draw = random.Random(5)
    day = lambda: dt.date(2023, 1, 1) + dt.timedelta(days=draw.randrange(40))
    # Customer 1 has most rows; some rows have no customer or no day, and one is repeated.
    rows = [(i, draw.choice([1, 1, 1, 1, 2, 3, None]), draw.choice([day(), day(), day(), None])) for i in range(300)]
    rows.append(rows[0])
    versions = sorted({(c, day()) for c in (1, 2, 4, None) for _ in range(6)}, key=str)
    versions = [(c, d, None if i % 5 == 0 else f"v{i}") for i, (c, d) in enumerate(versions)]
    got = join_as_of(spark.createDataFrame(rows, "id int, cust int, at date"),
                     spark.createDataFrame(versions, "cust int, since date, name string"), "cust", "at", "since", slice_rows)

    def valid(cust, at):
        begun = [v for v in versions if cust is not None and at is not None and v[0] == cust and v[1] <= at]
        return max(begun, key=lambda v: v[1])[1:] if begun else (None, None)

    assert got.columns == ["id", "cust", "at", "since", "name"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(*r, *valid(*r[1:])) for r in rows], key=str)


def orders_frame(spark, orders):
    item = "array<struct<productname string, productcategory string, productprice bigint, productid string>>"
    return spark.createDataFrame([(c, None if names is None else [(n, "c", 1, "1A") for n in names])
                                  for c, names in orders], f"customerid bigint, products {item}")


def test_suggestions_are_new_to_the_customer_and_learned_from_baskets(spark, run):
    # Made-up orders: products come in sets of five that are bought together, one product sells to everyone.
    draw = random.Random(3)
    orders = [(None, ["p0"]), (7, None), (8, []), (9, [None])]
    for c in range(100, 700):
        group = c % 12
        names = draw.sample([f"p{group * 5 + i}" for i in range(5)], 3)
        orders += [(c, [*names[:2], "bag"]), (c, [*names, names[0]])]
    suggested, test = baskets.recommend(run, orders_frame(spark, orders))
    bought = {}
    for c, names in orders:
        bought.setdefault(c, set()).update(names or [])
    got = {}
    for r in suggested.collect():
        got.setdefault(r.customerid, {})[r["rank"]] = r.productname
    assert set(got) == set(range(100, 700))
    for c, ranked in got.items():
        assert sorted(ranked) == list(range(1, 11)) and len(set(ranked.values())) == 10
        assert not set(ranked.values()) & bought[c]
        assert {ranked[1], ranked[2]} == {f"p{c % 12 * 5 + i}" for i in range(5)} - bought[c]
    assert test.hidden == 600 and test.suggested > 1.5 * test.best_sellers


def test_few_products_give_few_suggestions(spark, run):
    suggested, _ = baskets.recommend(run, orders_frame(spark, [(1, ["a", "b"]), (2, ["c"]), (3, ["a", "b", "c"])]))
    assert sorted((r.customerid, r["rank"]) for r in suggested.collect()) == [(1, 1), (2, 1), (2, 2)]


def test_candidates_are_ranked_where_their_customer_is(spark, run):
    suggested, _ = baskets.recommend(run, orders_frame(spark, [(1, ["a", "b"]), (2, ["c"]), (3, ["a", "b", "c"])]))
    made, _, _ = suggested._jdf.queryExecution().executedPlan().toString().partition("Generate inline")
    assert "Window" in made and "Exchange hashpartitioning" not in made


def sales_frame(spark, per_day):
    rows = [(c, d) for (c, d), n in per_day.items() for _ in range(n)]
    return spark.createDataFrame(rows, "category string, txndt date")


def test_forecast_learns_weekdays(spark, run):
    first = dt.date(2022, 1, 3)
    # Made-up sales: one category sells on weekends only, the other three times as much then.
    per_day = {}
    for i in range(400):
        day = first + dt.timedelta(days=i)
        weekend = day.weekday() >= 5
        per_day["toys", day], per_day["tools", day] = 9 * weekend, 3 + 6 * weekend
    sales = sales_frame(spark, per_day).union(spark.createDataFrame([(None, first), ("toys", None)], "c string, d date"))
    history = forecast.daily_sales(sales)
    assert {(r.category, r.day): r.sales for r in history.collect()} == {
        k: n for k, n in per_day.items() if k[1] <= max(d for (_, d), m in per_day.items() if m)}
    ahead, errors = forecast.forecast_sales(run, sales)
    assert errors.forecast < 0.7 * errors.baseline
    got = ahead.collect()
    assert len(got) == 56 and min(r.txndt for r in got) == first + dt.timedelta(days=400)
    assert min(r.est_sales for r in got) >= 0


def test_forecast_of_a_short_or_empty_history(spark, run):
    ahead, _ = forecast.forecast_sales(run, sales_frame(spark, {("toys", dt.date(2022, 1, 3)): 2}))
    assert [r.est_sales for r in ahead.collect()] == [2.0] * 28
    assert forecast.forecast_sales(run, spark.createDataFrame([], "category string, txndt date"))[0].count() == 0
