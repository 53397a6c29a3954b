"""Trusted customer records, the star schema of sales, and the chance of another purchase."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from strata.operators.tables import delete_where
from strata.plans import golden, repurchase, star

FIELDS = "custno bigint, firstname string, lastname string, age bigint, profession string"
SALES = "txnno decimal(38,9), txndt date, custno bigint, amount double, category string, product string, " \
        "city string, state string"


def test_trusted_record_equals_brute_force(spark):
    draw = random.Random(11)
    # Made-up customers with few different values, so that dates hold several of them, and many NULLs.
    person = lambda: (draw.choice([1, 2, 3, 4, None]), draw.choice(["Ann", "ann", "Éva", None]),
                      draw.choice(["Lee", " Lee", None]), draw.choice([20, 30, None]), draw.choice(["cook", "Cook", None, None]))
    days = [dt.date(2023, 9, d) for d in (1, 2, 3)]
    master = [person() for _ in range(6)] + [(5, None, None, None, None)]
    sent = [(*person(), draw.choice(days)) for _ in range(14)] * 2
    got = golden.latest_details(spark.createDataFrame(master, FIELDS), spark.createDataFrame(sent, f"{FIELDS}, datadt date"))

    rows = [(*r, dt.date.min) for r in master] + sent
    expected = set()
    for c in {r[0] for r in rows} - {None}:
        own = [(r[5], r[1] and r[2] and f"{r[1]} {r[2]}", r[3], r[4]) for r in rows if r[0] == c]

        def latest(i, choose):
            known = [r for r in own if r[i] is not None]
            return choose(r[i] for r in known if r[0] == max(k[0] for k in known)) if known else None

        last = max(r[0] for r in own)
        expected.add((c, latest(1, min), latest(2, max), latest(3, min) or "not provided",
                      None if last == dt.date.min else last, any(r[0] == dt.date.min for r in own)))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_dimension_members_keep_their_keys(spark, run):
    day = dt.date(2023, 9, 1)
    sale = lambda n, cust, category, at=day: (Decimal(n), at, cust, 1.0, category, "p", None, "s")
    first = spark.createDataFrame([sale(1, 7, "a"), sale(2, None, "a"), sale(3, 7, None), sale(4, 9, "A")], SALES)
    # Customer 9 has no sales any more, sale 2 has got a customer, and two sales are new.
    then = spark.createDataFrame([sale(1, 7, "a"), sale(2, 8, "a"), sale(3, 7, None), sale(5, None, "b", None),
                                  sale(6, 7, "a")], SALES)
    star.build_star(run, first)
    before = star.stage_star(run)
    for _ in range(2):
        star.build_star(run, then)
        report = {r[0]: tuple(r)[1:] for r in star.compare_builds(run, then, before).collect()}
        assert report == {"dim_customer": (4, 1, 0, 0), "dim_product": (4, 1, 0, 0), "dim_store": (1, 0, 0, 0),
                          "dim_date": (2, 1, 0, 0), "sales_fact": (5, 2, 0, 0)}
    facts = spark.table(run.curated("sales_fact"))
    for spec in star.DIMENSIONS:
        members = spark.table(run.curated(spec.name))
        key = spec.column_names[0]
        assert members.select(key).distinct().count() == members.count()
        assert facts.where(F.col(key).isNull()).count() == 0
    delete_where(spark, run.curated("dim_customer"), "custno = 7")
    lost = {r.table_name: r for r in star.compare_builds(run, then, before).collect()}["dim_customer"]
    assert (lost.keys_changed, lost.orphans) == (1, 3)


def test_repurchase_score_tells_regular_customers_from_lost_ones(spark, run):
    # Made-up customers: a third buys every month, a third once only, a third stopped a year ago.
    first, draw = dt.date(2021, 1, 1), random.Random(2)
    rows = []
    for c in range(300):
        months = {0: range(30), 1: [draw.randrange(30)], 2: range(18)}[c % 3]
        rows += [(c, first + dt.timedelta(days=30 * m + draw.randrange(30)), 1.0) for m in months]
    rows += [(None, first, 1.0), (7, None, 1.0), (999, first, -5.0), (1, first, None)]
    scored, errors = repurchase.score_customers(run, spark.createDataFrame(rows, "custno bigint, txndt date, amount double"))
    score = {r.custno: r.score for r in scored.collect()}
    assert set(score) == set(range(300)) and all(0 <= s <= 1 for s in score.values())
    assert min(score[c] for c in range(0, 300, 3)) > 0.5 > max(score[c] for c in range(2, 300, 3))
    assert errors.score < 0.7 * errors.mean


def test_repurchase_score_of_a_short_or_empty_history(spark, run):
    sales = spark.createDataFrame([(1, dt.date(2023, 9, 1), 2.0)], "custno bigint, txndt date, amount double")
    assert [tuple(r) for r in repurchase.score_customers(run, sales)[0].collect()] == [(1, 0.5)]
    assert repurchase.score_customers(run, sales.limit(0))[0].count() == 0
