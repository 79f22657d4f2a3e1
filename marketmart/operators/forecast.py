"""Expected orders per region and day for the weeks after the last purchase.

Small regions have too few orders for a season of their own, so all regions share one: growth, weekday and
time of year are fitted to the daily totals.  Each region then has its own level, from its orders of the last
weeks set against the season of those days.  Days without orders count as zero.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 28
# Days that set a region's level.
LEVEL_DAYS = 84
# Bumps that make up the shape of a year, and how far the fit holds each one near the average.
YEAR_BUMPS = 52
BUMP_PENALTY = 1.0


def _features(days: np.ndarray) -> np.ndarray:
    """Per day number (since 1970): growth, weekday, and the bumps of the year that are near."""
    dates = days.astype("datetime64[D]")
    within = (dates - dates.astype("datetime64[Y]")).astype(int) / 365.25
    distance = np.abs(within[:, None] - np.arange(YEAR_BUMPS) / YEAR_BUMPS)
    distance = np.minimum(distance, 1 - distance) * YEAR_BUMPS
    return np.column_stack([np.ones(len(days)), days / 365.25 - 50, np.eye(7)[(days + 3) % 7], np.exp(-distance**2)])


def fit_season(days: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Coefficients of the log of the expected daily total, by penalised Poisson regression.

    Less than two years cannot tell growth from season; then the year has no shape.
    """
    x = _features(days)
    penalty = np.concatenate([[1e-6, 1e-3], np.full(7, 1e-2), np.full(YEAR_BUMPS, BUMP_PENALTY)])
    if days.max() - days.min() < 2 * 365:
        penalty[9:] = 1e9
    weights = np.zeros(x.shape[1])
    weights[0] = np.log(max(totals.mean(), 1e-3))
    for _ in range(30):
        expected = np.exp(np.clip(x @ weights, -20, 30))
        step = np.linalg.solve(x.T @ (x * expected[:, None]) + np.diag(penalty),
                               x.T @ (totals - expected) - penalty * np.r_[0, weights[1:]])
        weights = weights + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def region_order_forecast(orders: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per region and each of the next ``horizon`` days, the expected number of orders.

    ``orders`` has region and order_purchase_ts; rows without either are left out.  Every known region is in
    the result, with zeros if it had no order in the last ``LEVEL_DAYS`` days.
    """
    daily = (orders.where("region is not null and order_purchase_ts is not null")
             .groupBy("region", F.to_date("order_purchase_ts").alias("order_date")).agg(F.count(F.lit(1)).alias("n")))
    # One row per calendar day, however many orders there are.
    totals = daily.groupBy("order_date").agg(F.sum("n").alias("n")).toPandas()
    spark = orders.sparkSession
    if totals.empty:
        return spark.createDataFrame([], "region string, order_date date, expected_orders double")
    number = np.array(totals["order_date"], dtype="datetime64[D]").astype(int)
    days = np.arange(number.min(), number.max() + 1)
    counts = np.zeros(len(days))
    counts[number - days[0]] = totals["n"].to_numpy()
    around = np.arange(max(days[0], days[-1] - LEVEL_DAYS + 1), days[-1] + horizon + 1)
    season = np.exp(_features(around) @ fit_season(days, counts))
    past = around <= days[-1]
    day_one = dt.date(1970, 1, 1)
    recent = F.when(F.col("order_date") >= day_one + dt.timedelta(int(around[0])), F.col("n"))
    level = daily.groupBy("region").agg((F.coalesce(F.sum(recent), F.lit(0)) / float(season[past].sum())).alias("level"))
    ahead = F.array(*(F.struct(F.lit(day_one + dt.timedelta(int(d))).alias("order_date"), F.lit(float(x)).alias("season"))
                      for d, x in zip(around[~past], season[~past], strict=True)))
    return level.select("region", "level", F.inline(ahead)).select(
        "region", "order_date", (F.col("level") * F.col("season")).alias("expected_orders"))
