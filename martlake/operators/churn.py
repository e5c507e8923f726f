"""Probability that a customer does not buy again soon, learnt from an earlier point in time."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.forecast import PLACEHOLDER_DATE
from martlake.session import checkpointed

WINDOW_DAYS = 180
#: The model learns from the same season a year earlier.
LEARN_DAYS = 365
#: Older orders count alike, so that customers look the same whether the data reach back far or not.
HISTORY_DAYS = 365
SEGMENTS = ("consumer", "corporate", "home office")


def behaviour(fact: DataFrame, customers: DataFrame, at: dt.date) -> DataFrame:
    """What is known of each customer with orders up to the day ``at``, from these orders alone."""
    day = F.lit(at)
    known = fact.where((F.col("order_date") <= day) & (F.col("order_date") != F.lit(PLACEHOLDER_DATE).cast("date")))
    ago = F.datediff(day, "order_date")
    in_year = ago < HISTORY_DAYS
    totals = known.groupBy("customer_id").agg(
        F.min(ago).alias("recency_days"),
        F.max(ago).alias("tenure_days"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(in_year).alias("year_orders"),
        F.count_if(ago < WINDOW_DAYS).alias("recent_orders"),
        F.coalesce(F.sum(F.when(in_year, F.col("revenue"))).cast("double"), F.lit(0.0)).alias("year_revenue"),
    )
    recency, tenure = (F.least(c, F.lit(HISTORY_DAYS)) for c in ("recency_days", "tenure_days"))
    segment = F.lower(F.trim("segment"))
    return (
        totals.join(customers.select("customer_id", segment.alias("segment")), "customer_id", "left")
        .withColumns({
            "log_orders": F.log1p("year_orders"),
            "log_recent_orders": F.log1p("recent_orders"),
            "log_recency": F.log1p(recency),
            "log_tenure": F.log1p(tenure),
            "overdue": F.log1p(recency * (F.col("year_orders") + 1) / HISTORY_DAYS),
            "log_revenue": F.log1p("year_revenue"),
            **{f"is_{name.replace(' ', '_')}": F.coalesce((F.col("segment") == name).cast("double"), F.lit(0.0)) for name in SEGMENTS},
        })
    )


FEATURES = [
    "log_orders", "log_recent_orders", "log_recency", "log_tenure", "overdue", "log_revenue",
    *(f"is_{name.replace(' ', '_')}" for name in SEGMENTS),
]


def returned(fact: DataFrame, at: dt.date) -> DataFrame:
    """Customers with an order in the window after ``at``."""
    later = (F.col("order_date") > F.lit(at)) & (F.col("order_date") <= F.lit(at + dt.timedelta(WINDOW_DAYS)))
    return fact.where(later).select("customer_id").distinct().withColumn("returned", F.lit(1.0))


def churn_propensity(fact: DataFrame, customers: DataFrame, at: str | None = None) -> DataFrame:
    """One row per customer with orders up to ``at`` (default: the latest order): recency, orders and the probability
    of no order in the following 180 days.

    The model is fitted on the customers as they were a year before ``at``, and on who of them bought in
    the 180 days after that, so nothing after ``at`` takes part. Without such customers it can't tell: 0.5.
    """
    last = dt.date.fromisoformat(at) if at else fact.agg(F.max("order_date")).first()[0]
    if last is None:
        return fact.select("customer_id", F.lit(0).alias("recency_days"), F.lit(0).cast("long").alias("orders"), F.lit(0.0).alias("churn_probability"))
    before = last - dt.timedelta(LEARN_DAYS)
    known = fact.where(F.col("order_date") <= F.lit(last))
    past = checkpointed(
        behaviour(known, customers, before)
        .join(returned(known, before), "customer_id", "left")
        .withColumn("label", 1.0 - F.coalesce("returned", F.lit(0.0)))
        .select("label", *FEATURES)
    )
    now = behaviour(known, customers, last)
    found = past.agg(F.count(F.lit(1)), F.mean("label")).first()
    if found[0] and 0.0 < found[1] < 1.0:
        steps = [
            VectorAssembler(inputCols=FEATURES, outputCol="measures"),
            StandardScaler(inputCol="measures", outputCol="features", withMean=True),
            LogisticRegression(regParam=0.001, maxIter=50),
        ]
        scored = Pipeline(stages=steps).fit(past).transform(now)
        chance = F.get(vector_to_array("probability"), F.lit(1))
    else:  # all customers alike, or none to learn from
        scored, chance = now, F.lit(found[1] if found[0] else 0.5)
    return scored.select("customer_id", F.col("recency_days").cast("int").alias("recency_days"), "orders", chance.alias("churn_probability"))
