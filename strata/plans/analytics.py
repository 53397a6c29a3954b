"""Approximate summaries and category imputation over whole tables.

Sketch aggregates (HyperLogLog++, quantile summaries, frequent items) merge
per-task partial states, so a group's work never gathers its rows in one
task and the result size is bounded by the sketch, not by the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import parse_date

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers_by_month(pos: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per sale month (NULL dates form one row), exact row count."""
    month = F.trunc(parse_date("txndt"), "month").alias("month")
    return pos.groupBy(month).agg(
        F.approx_count_distinct("custno", rsd).cast("double").alias("est_customers"),
        F.count(F.lit(1)).alias("rows"))


def amount_quantiles(pos: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of ``amt`` per category (rank error 1/accuracy)."""
    q = F.percentile_approx("amt", list(QUANTILES), accuracy)
    out = pos.groupBy("category").agg(F.count("amt").alias("n"), q.alias("_q"))
    return out.select("category", F.col("n").cast("bigint"),
                      *[F.col("_q")[i].cast("double").alias(f"p{int(round(p * 100))}") for i, p in enumerate(QUANTILES)])


def approx_top_products(orders: DataFrame, k: int = 20, max_items_tracked: int = 100000) -> DataFrame:
    """The ``k`` most bought product names by item count from a frequent-items sketch."""
    names = orders.select(F.explode("products").alias("p")).select(F.col("p.productname").alias("name")) \
        .where(F.col("name").isNotNull())
    top = names.agg(F.expr(f"approx_top_k(name, {int(k)}, {int(max_items_tracked)})").alias("top"))
    items = top.select(F.posexplode("top").alias("pos", "e"))
    return items.select((F.col("pos") + 1).cast("bigint").alias("rank"), F.col("e.item").alias("productname"),
                        F.col("e.count").cast("double").alias("est_items"))


# --------------------------------------------------------------------------- imputation
@dataclass
class CategoryModel:
    """Label votes learned from labelled items, backed off from full name to product type.

    ``by_name`` holds the most frequent label per product name, ``by_type`` the
    most frequent label per product type (the name without its first word,
    which is the brand), and ``fallback`` the most frequent label overall.
    """

    by_name: DataFrame
    by_type: DataFrame
    fallback: str | None


def _product_type(name):
    return F.regexp_replace(F.trim(name), r"^\S+\s+", "")


def _top_label(df: DataFrame, key: str) -> DataFrame:
    votes = df.groupBy(key, "label").agg(F.count(F.lit(1)).alias("_n"))
    best = votes.groupBy(key).agg(F.max_by("label", F.struct(F.col("_n"), F.col("label"))).alias("label"))
    return best


def fit_category_model(labelled: DataFrame) -> CategoryModel:
    """Learn from items with (productname, label)."""
    base = labelled.select("productname", "label", _product_type(F.col("productname")).alias("ptype"))
    fallback_row = base.groupBy("label").count().orderBy(F.col("count").desc(), F.col("label")).first()
    return CategoryModel(_top_label(base, "productname").withColumnRenamed("label", "_by_name"),
                         _top_label(base, "ptype").withColumnRenamed("label", "_by_type"),
                         fallback_row["label"] if fallback_row else None)


def predict_category(model: CategoryModel, items: DataFrame, out_col: str = "predicted_category") -> DataFrame:
    with_type = items.withColumn("_ptype", _product_type(F.col("productname")))
    joined = (with_type.join(model.by_name, "productname", "left")
              .join(model.by_type.withColumnRenamed("ptype", "_ptype"), "_ptype", "left"))
    pred = F.coalesce(F.col("_by_name"), F.col("_by_type"), F.lit(model.fallback))
    return joined.withColumn(out_col, pred).drop("_by_name", "_by_type", "_ptype")


def items_of(orders: DataFrame) -> DataFrame:
    return orders.select("customerid", F.explode("products").alias("p")).select(
        "customerid", F.col("p.productname").alias("productname"),
        F.col("p.productcategory").alias("productcategory"), F.col("p.productprice").alias("productprice"),
        F.col("p.productid").alias("productid"))


def held_out_accuracy(items: DataFrame, train_fraction: float = 0.8, seed: int = 7) -> float:
    """Accuracy on a random held-out share of labelled items of a model fit on the rest."""
    labelled = items.where(F.col("productcategory").isNotNull() & F.col("productname").isNotNull()) \
        .withColumn("label", F.col("productcategory")).withColumn("_u", F.rand(seed))
    train = labelled.where(F.col("_u") < train_fraction)
    test = labelled.where(F.col("_u") >= train_fraction)
    scored = predict_category(fit_category_model(train), test)
    row = scored.agg(F.avg((F.col("predicted_category") == F.col("label")).cast("double")).alias("acc")).first()
    return float(row["acc"]) if row["acc"] is not None else float("nan")


def impute_categories(orders: DataFrame, seed: int = 7) -> tuple[DataFrame, float]:
    """Predicted category for every item with a name but no category, and held-out accuracy."""
    items = items_of(orders).cache()
    acc = held_out_accuracy(items, seed=seed)
    labelled = items.where(F.col("productcategory").isNotNull() & F.col("productname").isNotNull()) \
        .withColumn("label", F.col("productcategory"))
    model = fit_category_model(labelled)
    missing = items.where(F.col("productcategory").isNull() & F.col("productname").isNotNull())
    out = predict_category(model, missing).select("customerid", "productname", "predicted_category")
    return out, acc
