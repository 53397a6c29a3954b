"""What web customers buy together, and what to suggest to each of them."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.context import Run
from strata.functions import dense_keys
from strata.functions.keys import with_row_ids
from strata.operators.tables import write_parallelism

log = logging.getLogger(__name__)

NEIGHBOURS = 50  # products that each product speaks for
PRIOR = 5.0      # baskets added to observed and expected counts, so that rare pairs say little
PURCHASES_PER_TASK = 50_000  # each speaks for up to NEIGHBOURS products, which then fit in a task's memory
WEIGHTS = (0.0, 0.25, 0.5, 1.0)


def baskets(orders: DataFrame) -> DataFrame:
    """customerid and names: the distinct product names of each order that has any, sorted."""
    names = F.filter(F.transform("products", lambda p: p["productname"]), lambda n: n.isNotNull())
    return orders.select("customerid", F.array_sort(F.array_distinct(names)).alias("names")).where(F.size("names") > 0)


def basket_pairs(found: DataFrame) -> DataFrame:
    """Pairs of products that share a basket: how many, both confidences and the lift.

    A basket gives its own pairs only, and these are counted before they are shuffled.
    """
    total = found.count()
    held = found.select(F.explode("names").alias("name")).groupBy("name").agg(F.count("*").alias("n"))
    pairs = (found.select("names", F.posexplode("names").alias("at", "product_a"))
             .select("product_a", F.explode(F.slice("names", F.col("at") + 2, F.size("names"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets")))
    return (pairs.join(held.toDF("product_a", "n_a"), "product_a").join(held.toDF("product_b", "n_b"), "product_b")
            .select("product_a", "product_b", "baskets", (F.col("baskets") / F.col("n_a")).alias("confidence_ab"),
                    (F.col("baskets") / F.col("n_b")).alias("confidence_ba"),
                    (F.col("baskets") * F.lit(float(total)) / F.col("n_a") / F.col("n_b")).alias("lift")))


@dataclass
class HeldOutTest:
    """Of ``hidden`` purchases, how many the suggestions and the best sellers found."""

    hidden: int
    suggested: int
    best_sellers: int


def _bought(found: DataFrame) -> DataFrame:
    return found.select("customerid", F.explode("names").alias("name")).distinct()


def _ranked_sellers(run: Run, bought: DataFrame) -> DataFrame:
    """name, place (from 0, most buyers first) and popularity of every product."""
    sellers = bought.groupBy("name").agg(F.log(F.count("*")).alias("popularity")).orderBy(F.desc("popularity"), "name")
    return run.stage(dense_keys(run.stage(with_row_ids(sellers), "sellers"), "place"), "ranked_sellers")


def _neighbours(found: DataFrame, sellers: DataFrame) -> DataFrame:
    """own, place and affinity: the products that each product speaks for, and itself, which it rules out."""
    pairs = basket_pairs(found).select("product_a", "product_b", F.log(
        (F.col("baskets") + PRIOR) / (F.col("baskets") / F.col("lift") + PRIOR)).alias("affinity")).where("affinity > 0")
    both = pairs.union(pairs.select("product_b", "product_a", "affinity")).toDF("own_name", "name", "affinity")
    strongest = Window.partitionBy("own_name").orderBy(F.desc("affinity"), "name")
    near = both.withColumn("_n", F.row_number().over(strongest)).where(F.col("_n") <= NEIGHBOURS)
    placed = near.join(sellers.select("name", "place"), "name").join(
        sellers.select(F.col("name").alias("own_name"), F.col("place").alias("own")), "own_name")
    return placed.select("own", "place", "affinity").union(
        sellers.select("place", "place", F.lit(float("-inf"))))


def _candidates(run: Run, found: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """customerid, place, popularity and affinity of the products worth ranking for each customer; and all products.

    They are the products bought with one of the customer's own, and as many best sellers
    as surely hold ``k`` that the customer has not bought.  Customers are dealt out once, with
    what they bought; their many candidates are then made, summed up and ranked where they are.
    """
    bought = run.stage(_bought(found), "bought")
    sellers = _ranked_sellers(run, bought)
    near = run.stage(_neighbours(found, sellers), "neighbours")
    tasks = max(write_parallelism(run.spark), bought.count() // PURCHASES_PER_TASK + 1)
    customers = (bought.join(sellers, "name").select("customerid", "place").repartition(tasks, "customerid")
                 .groupBy("customerid").agg(F.collect_list("place").alias("owned")))
    nothing = F.lit(None).cast("long")
    best = F.sequence(F.lit(0).cast("long"), F.size("owned") + F.lit(k - 1).cast("long"))
    sources = F.concat(F.transform("owned", lambda p: F.struct(p.alias("own"), nothing.alias("best"))),
                       F.transform(best, lambda p: F.struct(nothing.alias("own"), p.alias("best"))))
    worth = (customers.select("customerid", F.inline(sources)).join(near, "own", "left")
             .groupBy("customerid", F.coalesce("place", "best").alias("place"))
             .agg(F.sum(F.coalesce("affinity", F.lit(0.0))).alias("affinity")).where(F.col("affinity") > float("-inf")))
    return worth.join(sellers.select("place", "popularity"), "place"), sellers


def _score(weight: float, popularity="popularity", affinity="affinity") -> Column:
    return F.col(popularity) + weight * F.col(affinity)


def _top(candidates: DataFrame, sellers: DataFrame, weight: float, k: int) -> DataFrame:
    order = Window.partitionBy("customerid").orderBy(_score(weight).desc(), "place")
    return (candidates.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k)
            .join(sellers.select("place", "name"), "place").select("customerid", "rank", F.col("name").alias("productname")))


def _hide_one(run: Run, found: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """One random product of each customer with two or more, and the baskets without it."""
    drawn = F.min_by("name", F.xxhash64("customerid", "name", F.lit(seed)))
    hidden = run.stage(_bought(found).groupBy("customerid").agg(F.count("*").alias("n"), drawn.alias("hidden"))
                       .where("n > 1").drop("n"), "hidden")
    rest = found.join(hidden, "customerid", "left").select("customerid", F.when(
        F.col("hidden").isNull(), F.col("names")).otherwise(F.array_remove("names", F.col("hidden"))).alias("names"))
    return hidden, run.stage(rest.where(F.size("names") > 0), "without_hidden")


def _hits(candidates: DataFrame, sellers: DataFrame, hidden: DataFrame, k: int) -> dict[float, int]:
    """For every weight, how many hidden purchases are among their customer's first ``k``.

    A purchase is among them if fewer than ``k`` candidates rank ahead of it, so nothing is sorted.
    """
    sought = hidden.join(sellers, F.col("hidden") == F.col("name")).select("customerid", F.col("place").alias("sought"))
    customer = Window.partitionBy("customerid")
    of_sought = lambda c: F.max(F.when(F.col("place") == F.col("sought"), F.col(c))).over(customer)
    rows = (candidates.join(sought, "customerid")
            .select("*", of_sought("popularity").alias("_popularity"), of_sought("affinity").alias("_affinity"))
            .where("_popularity IS NOT NULL"))

    def ahead(weight: float) -> Column:
        score, reached = _score(weight), _score(weight, "_popularity", "_affinity")
        return F.count_if((score > reached) | ((score == reached) & (F.col("place") < F.col("sought"))))

    found = rows.groupBy("customerid").agg(*[ahead(w).alias(f"w{i}") for i, w in enumerate(WEIGHTS)])
    counts = found.agg(*[F.count_if(F.col(f"w{i}") < k) for i in range(len(WEIGHTS))]).first()
    return dict(zip(WEIGHTS, counts))


def recommend(run: Run, orders: DataFrame, k: int = 10) -> tuple[DataFrame, HeldOutTest]:
    """``k`` products for each web customer that they have not bought, best first.

    Products rank by how many customers bought them, raised by how much more often than
    chance they share baskets with the customer's own.  How much that counts is chosen on
    purchases hidden for the purpose; others, hidden before, then test the choice.
    """
    found = run.stage(baskets(orders).where("customerid IS NOT NULL"), "baskets")
    test, rest = _hide_one(run, found, 1)
    choice, less = _hide_one(run, rest, 2)
    tried = _hits(*_candidates(run, less, k), choice, k)
    weight = max(WEIGHTS, key=lambda w: (tried[w], -w))
    tested = _hits(*_candidates(run, rest, k), test, k)
    result = HeldOutTest(test.count(), tested[weight], tested[0.0])
    log.warning("recommendations: %d of %d hidden purchases suggested (weight %s), %d by best sellers alone",
                result.suggested, result.hidden, weight, result.best_sellers)
    return _top(*_candidates(run, found, k), weight, k), result
