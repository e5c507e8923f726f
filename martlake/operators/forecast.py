"""Monthly revenue forecasts for product categories.

Each category has a level and all share one seasonal shape: single categories are too
noisy to tell their own season from chance. Everything works on monthly totals, so the
model costs nothing beyond the one aggregation of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.numeric import money_sum
from martlake.session import checkpointed

#: Upstream systems write this date where they have none.
PLACEHOLDER_DATE = "1900-01-01"
HORIZON = 12
#: Months after which a past month counts half as much for the level.
HALF_LIFE = 12
#: Weight, in months, of the assumption that a calendar month is like any other.
PRIOR_MONTHS = 2


def monthly_category_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """``category``, ``month`` (its first day) and exact ``revenue``; placeholder dates are left out."""
    per_product = (
        fact.where(F.col("order_date") != F.lit(PLACEHOLDER_DATE).cast("date"))
        .groupBy("product_id", F.trunc("order_date", "month").alias("month"))
        .agg(money_sum("revenue").alias("revenue"))
    )
    categories = products.select("product_id", "category")
    return per_product.join(categories, "product_id").groupBy("category", "month").agg(money_sum("revenue").alias("revenue"))


def revenue_forecast(fact: DataFrame, products: DataFrame, first_month: str = "2023-01") -> DataFrame:
    """Forecast and actual revenue of each category in the twelve months from ``first_month`` on.

    A calendar month's index is the mean ratio of its revenue to that of its category's surrounding
    history year; a category's level is the mean of its history without season, recent months first.
    Months of a category's history without sales count as zero.
    """
    monthly = checkpointed(monthly_category_revenue(fact, products))
    first = F.lit(f"{first_month}-01").cast("date")
    past = monthly.where(F.col("month") < first)
    months = past.groupBy("category").agg(F.min("month").alias("begin")).select(
        "category", F.explode(F.sequence("begin", F.add_months(first, -1), F.expr("interval 1 month"))).alias("month")
    )
    age = F.months_between(first, "month")
    history = months.join(past, ["category", "month"], "left").select(
        "category",
        F.month("month").alias("calendar_month"),
        age.alias("age"),
        F.floor((age - 1) / 12).alias("years_ago"),
        F.coalesce("revenue", F.lit(0)).cast("double").alias("revenue"),
    )
    yearly = history.groupBy("category", "years_ago").agg(F.mean("revenue").alias("usual"), F.count(F.lit(1)).alias("months"))
    ratios = history.join(yearly.where((F.col("months") == 12) & (F.col("usual") > 0)), ["category", "years_ago"])
    seasons = ratios.groupBy("calendar_month").agg(
        ((F.sum(F.col("revenue") / F.col("usual")) + PRIOR_MONTHS) / (F.count(F.lit(1)) + PRIOR_MONTHS)).alias("season")
    )
    season = F.coalesce("season", F.lit(1.0))
    weight = F.pow(F.lit(0.5), F.col("age") / HALF_LIFE)
    levels = (
        history.join(seasons, "calendar_month", "left")
        .groupBy("category")
        .agg((F.sum(weight * F.col("revenue")) / F.sum(weight * season)).alias("level"))
    )
    ahead = levels.withColumn("month", F.explode(F.transform(F.sequence(F.lit(0), F.lit(HORIZON - 1)), lambda i: F.add_months(first, i))))
    return (
        ahead.withColumn("calendar_month", F.month("month"))
        .join(seasons, "calendar_month", "left")
        .join(monthly, ["category", "month"], "left")
        .select(
            "category",
            F.date_format("month", "yyyy-MM").alias("year_month"),
            "revenue",
            F.greatest(F.col("level") * season, F.lit(0.0)).alias("forecast"),
        )
    )
