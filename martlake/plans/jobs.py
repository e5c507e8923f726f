"""Entry-point jobs over a loaded warehouse.

``run_all_analyses`` runs the twelve standard analyses against the warehouse
tables and writes each result as its own Parquet table. ``dashboard_refresh``
computes the KPI row and the five panel datasets for one year/region choice;
the year filter prunes the fact's ``order_year`` partitions and the region
test is pushed into the Parquet scan, so a refresh reads only its slice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import clv, cohorts, panels, revenue
from martlake.plans import warehouse
from martlake.session import work_folder


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, written to a work folder of their own and read from there."""
    spark = rows.sparkSession
    path = work_folder(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def standard_analyses(fact: DataFrame, customers: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The twelve warehouse analyses: six on revenue, three on cohorts, three on lifetime value.

    Seven of them need the same sums per customer, or lines per customer and month. These are
    stored first, so that the fact's lines are dealt out by customer once for each, not seven times.
    """
    months = _stored(cohorts.month_lines(fact), "customer-months")
    totals = _stored(clv.customer_totals(fact), "customer-totals")
    return {
        "monthly_revenue": revenue.monthly_revenue(fact, months),
        "revenue_by_category": revenue.revenue_by_category(fact, products),
        "revenue_by_region_segment": revenue.revenue_by_region_segment(fact),
        "top_products": revenue.top_products(fact, products),
        "quarterly_growth": revenue.quarterly_growth(fact),
        "discount_impact": revenue.discount_impact(fact),
        "cohort_retention": cohorts.cohort_retention(fact, months=months),
        "repeat_purchase_rate": cohorts.repeat_purchase_rate(fact, months),
        "order_intervals": cohorts.order_intervals(fact, totals=totals),
        "customer_lifetime_value": clv.customer_lifetime_value(fact, customers, totals=totals),
        "clv_by_segment": clv.clv_by_segment(fact, customers, totals),
        "high_value_profile": clv.high_value_profile(fact, customers, totals=totals),
    }


def _write_all(results: dict[str, DataFrame], out: str) -> DataFrame:
    counts = None
    for name, df in results.items():
        path = os.path.join(out, name)
        df.write.mode("overwrite").parquet(path)
        spark = df.sparkSession
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
        one = one.select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def run_all_analyses(spark: SparkSession, location: str, out: str) -> DataFrame:
    """Run the twelve analyses over the warehouse at ``location``; write each to
    ``out/<name>``; return each result's row count."""
    wh = warehouse.read_warehouse(spark, location)
    results = standard_analyses(wh["fact_transactions"], wh["dim_customers"], wh["dim_products"])
    return _write_all(results, out)


def dashboard_refresh(
    spark: SparkSession, location: str, out: str, year: int | None = None, region: str | None = None
) -> DataFrame:
    """Write the KPI row and panel datasets for one filter choice to ``out/<panel>``;
    return each dataset's row count."""
    wh = warehouse.read_warehouse(spark, location)
    return _write_all(panels.dashboard_panels(wh["fact_transactions"], wh["dim_products"], year, region), out)
