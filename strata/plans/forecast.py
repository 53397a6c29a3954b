"""Daily sales per category: a history without gaps and a forecast fitted to it."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.context import Run

log = logging.getLogger(__name__)

DAYS = 28
LEVELS = (28, 91, 364)  # days whose mean may serve as a category's level; the first is the baseline
SEASON = 364            # days from which the weekdays' shares are taken
BLOCKS = 3              # past forecasts by which a method is chosen


@dataclass
class ForecastErrors:
    """Total absolute errors over the last ``DAYS`` days, forecast from the days before them."""

    forecast: float
    baseline: float


def daily_sales(sales: DataFrame) -> DataFrame:
    """category, day, sales: one row per category and day from the first sale of all to the last.

    Sales without a date or category are left out.
    """
    counted = (sales.where("txndt IS NOT NULL AND category IS NOT NULL")
               .groupBy("category", F.col("txndt").alias("day")).agg(F.count("*").alias("sales")))
    first, last = counted.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return counted
    days = counted.select("category").distinct().select(
        "category", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    return days.join(counted, ["category", "day"], "left").fillna(0, ["sales"])


def _methods() -> list[str]:
    return [f"mean{n}{by}" for n in LEVELS for by in ("", "_weekday")]


def _estimates(history: DataFrame, origin: dt.date) -> DataFrame:
    """category, day and an estimate by each method for the DAYS after ``origin``, from the days up to it."""
    past = history.where(F.col("day") <= F.lit(origin))
    recent = lambda n: F.col("day") > F.lit(origin - dt.timedelta(days=n))
    mean = lambda n: F.coalesce(F.avg(F.when(recent(n), F.col("sales"))), F.lit(0.0)).alias(f"mean{n}")
    levels = past.groupBy("category").agg(*[mean(n) for n in LEVELS])
    # All categories together tell the weekdays' shares; one alone may sell too little for that.
    days = past.where(recent(SEASON)).groupBy(F.dayofweek("day").alias("weekday")).agg(
        F.sum("sales").alias("n"), F.count("*").alias("days"))
    overall = days.agg(F.sum("n") / F.sum("days")).first()[0]
    share = days.select("weekday", (F.col("n") / F.col("days") / F.lit(overall or 1.0)).alias("share"))
    ahead = levels.withColumn("day", F.explode(F.sequence(F.lit(origin + dt.timedelta(days=1)),
                                                          F.lit(origin + dt.timedelta(days=DAYS)))))
    weighted = lambda n: (F.col(f"mean{n}") * F.coalesce("share", F.lit(1.0))).alias(f"mean{n}_weekday")
    return (ahead.withColumn("weekday", F.dayofweek("day")).join(share, "weekday", "left")
            .select("category", "day", *[c for n in LEVELS for c in (F.col(f"mean{n}"), weighted(n))]))


def _errors(history: DataFrame, origin: dt.date) -> dict[str, float]:
    """Total absolute error of each method over the days after ``origin``."""
    error = lambda m: F.coalesce(F.sum(F.abs(F.col(m) - F.col("sales"))), F.lit(0.0)).alias(m)
    return _estimates(history, origin).join(history, ["category", "day"]).agg(*map(error, _methods())).first().asDict()


def _choose(history: DataFrame, origin: dt.date) -> str:
    """The method with the smallest error over the last blocks of days up to ``origin``."""
    totals = dict.fromkeys(_methods(), 0.0)
    for block in range(1, BLOCKS + 1):
        for method, error in _errors(history, origin - dt.timedelta(days=DAYS * block)).items():
            totals[method] += error
    return min(totals, key=totals.get)


def forecast_sales(run: Run, sales: DataFrame) -> tuple[DataFrame, ForecastErrors]:
    """Expected sales per category on each of the 28 days after the last one, and the held-out errors.

    A category's level is its mean over one of several spans, with or without the
    weekdays' shares.  The method that forecast earlier blocks of 28 days best is used.
    """
    history = run.stage(daily_sales(sales), "daily_sales")
    last = history.agg(F.max("day")).first()[0]
    estimate = lambda method: F.greatest(F.col(method), F.lit(0.0)).alias("est_sales")
    if last is None:
        empty: Column = F.lit(0.0).alias("est_sales")
        return history.select("category", F.col("day").alias("txndt"), empty), ForecastErrors(0.0, 0.0)
    before = last - dt.timedelta(days=DAYS)
    held_out = _errors(history, before)
    errors = ForecastErrors(held_out[_choose(history, before)], held_out[_methods()[0]])
    log.warning("sales forecast: total absolute error %.1f over the last %d days, %.1f by the mean of the %d days before",
                errors.forecast, DAYS, errors.baseline, DAYS)
    return _estimates(history, last).select("category", F.col("day").alias("txndt"),
                                            estimate(_choose(history, last))), errors
