"""Expected revenue of each customer over the next year.

A customer orders at a rate of their own and may stop for good after any month. Rates vary over
customers by a gamma distribution, the chance to stop by a beta distribution. The likelihood of a
history depends only on the months since the first order, the months up to the last one and the
number of orders. The fit works on how often these three occur, large numbers of orders in steps of
a few percent, so what it reads does not grow with the number of customers.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.forecast import PLACEHOLDER_DATE
from martlake.session import checkpointed

HORIZON = 12
MONTH_DAYS = 30.4375
#: Typical orders that are added to a customer's own when the value of their orders is judged.
TYPICAL_ORDERS = 8


def log_gamma(x: np.ndarray | float) -> np.ndarray:
    """The logarithm of the gamma function for positive numbers, by Stirling's series from 8 upwards."""
    y = np.asarray(x, float) + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - sum(np.log(x + np.arange(8)[(...,) + (None,) * np.ndim(x)]))


class PurchaseModel:
    """Order rate and drop-out. Histories are arrays of ``months`` since the first order, of months up to the
    ``last`` one, and of ``orders`` after the first."""

    def __init__(self, parameters: np.ndarray):
        self.shape, self.rate, self.stop, self.stay = parameters

    def _ordered(self, orders: np.ndarray, months: np.ndarray) -> np.ndarray:
        of_rate = self.shape * np.log(self.rate) - (self.shape + orders) * np.log(self.rate + months)
        return log_gamma(self.shape + orders) - log_gamma(self.shape) + of_rate

    def _stayed(self, months: np.ndarray, stopped: int = 0) -> np.ndarray:
        both = self.stop + self.stay
        chance = log_gamma(self.stay + months) - log_gamma(self.stay) - log_gamma(both + months + stopped) + log_gamma(both)
        return chance + stopped * np.log(self.stop)

    def likelihood(self, months: np.ndarray, last: np.ndarray, orders: np.ndarray) -> np.ndarray:
        """The logarithm of the likelihood, but for what doesn't depend on the parameters."""
        total = self._ordered(orders, months) + self._stayed(months)
        for idle in range(int((months - last).max(initial=0))):
            active = np.minimum(last + idle, months)
            stopped = self._ordered(orders, active) + self._stayed(active, 1)
            total = np.where(active < months, np.logaddexp(total, stopped), total)
        return total

    def expected(self, months: np.ndarray, last: np.ndarray, orders: np.ndarray) -> np.ndarray:
        """Expected orders in the next ``HORIZON`` months."""
        stays = sum(np.exp(self._stayed(months + ahead)) for ahead in range(1, HORIZON + 1))
        return np.exp(self._ordered(orders + 1, months) - self.likelihood(months, last, orders)) * stays


def fit(months: np.ndarray, last: np.ndarray, orders: np.ndarray, customers: np.ndarray) -> np.ndarray:
    """The parameters of greatest likelihood, by a search along their logarithms, single and in pairs."""

    def loss(logs: np.ndarray) -> float:
        return -float(customers @ PurchaseModel(np.exp(logs)).likelihood(months, last, orders))

    axes = np.vstack([np.eye(4), [1, 1, 0, 0], [0, 0, 1, 1]])
    place, step = np.zeros(4), 1.0
    best = loss(place)
    while step > 0.01:
        improved = False
        for direction in (*axes, *-axes):
            other = np.clip(place + step * direction, -5, 7)
            if (value := loss(other)) < best - 1e-9:
                place, best, improved = other, value, True
        step = step if improved else step / 2
    return np.exp(place)


def clv_forecast(fact: DataFrame, customers: DataFrame, until: str | None = None) -> DataFrame:
    """One row per customer with orders up to ``until`` (default: the latest order): their orders so far, expected
    orders in the next twelve months, and expected revenue.

    The value of an order is the customer's own mean, drawn towards that of a typical order, so that one very
    large order isn't expected again. Orders on the placeholder date are left out.
    """
    dated = fact.where(F.col("order_date") != F.lit(PLACEHOLDER_DATE).cast("date"))
    end = F.lit(until or dated.agg(F.max("order_date")).first()[0]).cast("date")
    first, latest = F.min("order_date"), F.max("order_date")
    history = checkpointed(
        dated.where(F.col("order_date") <= end)
        .groupBy("customer_id")
        .agg(
            F.floor(F.datediff(end, first) / MONTH_DAYS).alias("months"),
            F.ceil(F.datediff(latest, first) / MONTH_DAYS).alias("last"),
            (F.count(F.lit(1)) - 1).alias("orders"),
            F.sum("revenue").cast("double").alias("revenue"),
            F.mean(F.log1p("revenue")).alias("log_value"),
        )
        .withColumn("last", F.least("last", "months"))
    )
    steps = F.round(F.pow(F.lit(2.0), F.round(F.log2("orders") * 16) / 16)).cast("long")
    coarse = F.when(F.col("orders") < 64, F.col("orders")).otherwise(steps)
    groups = history.groupBy("months", "last", coarse.alias("orders")).count().orderBy("months", "last", "orders").collect()
    if not groups:
        parameters = np.ones(4)
    else:
        parameters = fit(*np.array(groups, np.int64).T)

    @F.pandas_udf("double")
    def expected(months: pd.Series, last: pd.Series, orders: pd.Series) -> pd.Series:
        return pd.Series(PurchaseModel(parameters).expected(months.to_numpy(), last.to_numpy(), orders.to_numpy()))

    typical = math.exp(history.agg(F.mean("log_value")).first()[0] or 0.0)
    value = (F.lit(TYPICAL_ORDERS * typical) + F.col("revenue")) / (TYPICAL_ORDERS + 1 + F.col("orders"))
    return (
        history.withColumn("expected_orders", expected("months", "last", "orders"))
        .join(customers.select("customer_id", "segment"), "customer_id", "left")
        .select(
            "customer_id",
            "segment",
            (F.col("orders") + 1).alias("orders"),
            "expected_orders",
            (F.col("expected_orders") * value).alias("expected_revenue"),
        )
    )
