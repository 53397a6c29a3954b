"""How likely each store customer is to buy again within 90 days."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.context import Run

log = logging.getLogger(__name__)

DAYS = 90        # how far ahead a purchase counts
PAST = 4         # earlier spans of DAYS days from which chances are learned
PRIOR = 20       # customers with the overall chance that are added to every group


@dataclass
class ScoreErrors:
    """Mean squared errors over the last ``DAYS`` days, scored from the purchases before them."""

    score: float
    mean: float


def _histories(purchases: DataFrame, origins: list[dt.date]) -> DataFrame:
    """custno, origin, often, quiet, back: what was known of a customer on each day of ``origins``.

    ``often`` and ``quiet`` are the magnitudes (powers of two) of the number of purchases and of
    the days since the last; ``back`` is 1 if the customer bought in the DAYS days that
    followed.  All origins are worked out in one pass, so sales are shuffled once, added up.
    """
    def known(origin: dt.date):
        past, day = F.col("txndt") <= F.lit(origin), F.col("txndt")
        ahead = ~past & (day <= F.lit(origin + dt.timedelta(days=DAYS)))
        quiet = F.datediff(F.lit(origin), F.max(F.when(past, day)))
        return F.struct(F.lit(origin).alias("origin"), F.floor(F.log2(F.count(F.when(past, 1)))).alias("often"),
                        F.floor(F.log2(quiet + 1)).alias("quiet"),
                        F.coalesce(F.max(ahead.cast("int")), F.lit(0)).alias("back"))

    return (purchases.groupBy("custno").agg(F.array(*map(known, origins)).alias("known"))
            .select("custno", F.inline("known")).where("quiet IS NOT NULL"))


def _score(histories: DataFrame, origins: list[dt.date], last: int) -> DataFrame:
    """Histories of ``origins[last]`` with ``score``, learned from the PAST origins before it."""
    learned = histories.where(F.col("origin").isin(origins[last + 1:last + 1 + PAST]))
    overall = learned.agg(F.avg("back")).first()[0]
    overall = F.lit(0.5 if overall is None else overall)
    chances = learned.groupBy("often", "quiet").agg(
        ((F.sum("back") + PRIOR * overall) / (F.count("*") + PRIOR)).alias("chance"))
    return (histories.where(F.col("origin") == F.lit(origins[last])).join(chances, ["often", "quiet"], "left")
            .withColumn("score", F.coalesce("chance", overall)))


def score_customers(run: Run, sales: DataFrame) -> tuple[DataFrame, ScoreErrors]:
    """custno and score, the estimated chance of a purchase in the 90 days after the last one of all.

    A purchase has a customer, a day and no negative amount.  Customers who bought about as often
    and as recently share the chance that such customers had in earlier spans of 90 days.
    Without any earlier span it is one half.  The errors are those of a held-out test: the last
    90 days, scored from the time before.
    """
    purchases = sales.where("custno IS NOT NULL AND txndt IS NOT NULL AND (amount IS NULL OR amount >= 0)")
    last = purchases.agg(F.max("txndt")).first()[0]
    if last is None:
        return purchases.select("custno", F.lit(0.5).alias("score")), ScoreErrors(0.0, 0.0)
    origins = [last - dt.timedelta(days=DAYS * i) for i in range(PAST + 2)]
    histories = run.stage(_histories(purchases, origins), "purchase_histories")
    test = _score(histories, origins, 1)
    found = test.agg(F.avg((F.col("score") - F.col("back")) ** 2).alias("score"), F.var_pop("back").alias("mean")).first()
    errors = ScoreErrors(found["score"] or 0.0, found["mean"] or 0.0)
    log.warning("repurchase score: mean squared error %.4f over the last %d days, %.4f by the mean outcome",
                errors.score, DAYS, errors.mean)
    return _score(histories, origins, 0).select("custno", "score"), errors
