"""Every named query as a function of ``(spark, folder)``.

``folder`` holds the raw tables as Parquet (``retail_transactions.parquet``
and so on). Each function reads what it needs, builds the warehouse rows it
stands on (the fact with ``build_fact_transactions``, the dimensions with
``build_dim_*``) and returns the analysis as a lazy DataFrame. Parameters
keep their documented defaults: the dashboard panels use the default filter
choice (all years, all regions); ``dashboard_refresh`` shows one concrete
choice, year 2022 and region 'North', whose year prunes the fact's partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake import schemas
from martlake.operators import (
    affinity,
    approx,
    bridge,
    churn,
    clv,
    clv_forecast,
    cohorts,
    etl,
    forecast,
    generate,
    key_checks,
    panels,
    quality,
    recommendations,
    restatements,
    revenue,
    rfm,
    segments,
)
from martlake.plans import fact_merge, jobs, landed_orders, warehouse
from martlake.session import work_folder
from martlake.sources import csv_export, csv_lines, streams, tables
from martlake.streaming import csv_landing, daily_revenue, fact_stream, ingest_monitor, tier_changes

SLICE_YEAR = None
SLICE_REGION = None


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return etl.build_fact_transactions(tables.read_transactions(spark, folder))


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return etl.build_dim_customers(tables.read_customers(spark, folder))


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return etl.build_dim_products(tables.read_products(spark, folder))


def _slice(spark: SparkSession, folder: str) -> DataFrame:
    return panels.slice_transactions(_fact(spark, folder), SLICE_YEAR, SLICE_REGION)


# ---- load transforms ----


def build_fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact, partitioned by order year, and return the written table."""
    location = work_folder(spark, "fact")
    warehouse.write_table(_fact(spark, folder), location, warehouse.FACT, register=False)
    return warehouse.read_table(spark, location, warehouse.FACT)


def build_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _customers(spark, folder)


def build_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return _products(spark, folder)


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return etl.date_dimension(spark, tables.read_transactions(spark, folder))


def enrich_customers(spark: SparkSession, folder: str) -> DataFrame:
    return etl.enrich_customers(tables.read_customers(spark, folder))


def add_order_calendar(spark: SparkSession, folder: str) -> DataFrame:
    tx = tables.read_transactions(spark, folder)
    cols = ["order_id", "ingested_at", "order_date", *etl.order_calendar_columns().keys()]
    return etl.add_order_calendar(tx).select(cols)


def add_profit_margin(spark: SparkSession, folder: str) -> DataFrame:
    tx = tables.read_transactions(spark, folder)
    return etl.add_profit_margin(tx).select("order_id", "ingested_at", "revenue", "profit", "profit_margin")


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    return etl.drop_incomplete(tables.read_transactions(spark, folder))


def price_transactions(spark: SparkSession, folder: str) -> DataFrame:
    priced = etl.price_transactions(
        tables.read_transactions(spark, folder), tables.read_customers(spark, folder), tables.read_products(spark, folder)
    )
    return priced.drop("order_date")


# ---- revenue ----


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_revenue(_fact(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_by_category(_fact(spark, folder), _products(spark, folder))


def revenue_by_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_by_subcategory(_fact(spark, folder), _products(spark, folder))


def revenue_by_region_segment(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_by_region_segment(_fact(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.top_products(_fact(spark, folder), _products(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.top_products_per_category(_fact(spark, folder), _products(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.top_customers(_fact(spark, folder))


def quarterly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.quarterly_growth(_fact(spark, folder))


def discount_impact(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.discount_impact(_fact(spark, folder))


def discount_impact_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.discount_impact_by_category(_fact(spark, folder), _products(spark, folder))


def monthly_revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_revenue_by_region(_fact(spark, folder))


def yearly_revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.yearly_revenue_by_region(_fact(spark, folder))


def weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.weekly_revenue(_fact(spark, folder))


def weekday_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.weekday_revenue(_fact(spark, folder))


def running_revenue_ytd(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.running_revenue_ytd(_fact(spark, folder))


def yoy_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.yoy_monthly_growth(_fact(spark, folder))


def category_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.category_monthly_trend(_fact(spark, folder), _products(spark, folder))


def order_value_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.order_value_distribution(_fact(spark, folder))


def daily_revenue_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.daily_revenue_calendar(spark, _fact(spark, folder))


def region_segment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.region_segment_rollup(_fact(spark, folder))


# ---- cohorts ----


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_retention(_fact(spark, folder))


def cohort_retention_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_retention_by_region(_fact(spark, folder))


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_revenue(_fact(spark, folder))


def new_vs_returning_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.new_vs_returning_revenue(_fact(spark, folder))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.repeat_purchase_rate(_fact(spark, folder))


def order_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.order_intervals(_fact(spark, folder))


# ---- lifetime value ----


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return clv.customer_lifetime_value(_fact(spark, folder), _customers(spark, folder))


def clv_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return clv.clv_by_segment(_fact(spark, folder), _customers(spark, folder))


def high_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return clv.high_value_profile(_fact(spark, folder), _customers(spark, folder))


def value_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    return clv.value_tier_summary(_fact(spark, folder), _customers(spark, folder))


# ---- dashboard ----


def slice_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _slice(spark, folder)


def with_category(spark: SparkSession, folder: str) -> DataFrame:
    return panels.with_category(_slice(spark, folder), _products(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return panels.kpi_summary(_slice(spark, folder))


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return panels.revenue_trend(_slice(spark, folder))


def category_mix(spark: SparkSession, folder: str) -> DataFrame:
    return panels.category_mix(_slice(spark, folder), _products(spark, folder))


def region_performance(spark: SparkSession, folder: str) -> DataFrame:
    return panels.region_performance(_slice(spark, folder))


def segment_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return panels.segment_comparison(_slice(spark, folder))


def retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return panels.retention_matrix(_slice(spark, folder))


def kpi_by_year_region(spark: SparkSession, folder: str) -> DataFrame:
    return panels.kpi_by_year_region(_fact(spark, folder))


# ---- data quality ----


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_transactions(
        tables.read_transactions(spark, folder), tables.read_customers(spark, folder), tables.read_products(spark, folder)
    )


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_deliveries(tables.read_transactions(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    names = ["retail_customers", "retail_products", "retail_transactions", "transaction_csv_lines"]
    return quality.null_profile({n: tables.read_table(spark, folder, n) for n in names})


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return quality.load_rejects(tables.read_transactions(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(tables.read_transactions(spark, folder))


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_variants(
        {
            "retail_customers": tables.read_customers(spark, folder),
            "retail_transactions": tables.read_transactions(spark, folder),
        }
    )


def pricing_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.pricing_mismatches(tables.read_transactions(spark, folder), tables.read_products(spark, folder))


def acquisition_after_first_order(spark: SparkSession, folder: str) -> DataFrame:
    return quality.acquisition_after_first_order(_fact(spark, folder), _customers(spark, folder))


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customers_without_orders(_fact(spark, folder), _customers(spark, folder))


def fact_dimension_label_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fact_dimension_label_mismatch(_fact(spark, folder), _customers(spark, folder))



# ---- sources, sinks and warehouse jobs ----
# Jobs that write use fresh folders under the session's checkpoint folder.


def read_raw_transaction_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted lines, quarantined lines and counts per file, and return the accepted lines."""
    return csv_lines.load_csv_lines(tables.read_csv_lines(spark, folder), work_folder(spark, "csv-lines"))


def write_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    raw = {name: tables.read_table(spark, folder, name) for name in schemas.RAW_TABLES}
    return csv_export.write_raw_csv(raw, work_folder(spark, "raw-csv"))


def create_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    raw = {name: spark.read.parquet(tables.table_path(folder, name)) for name in schemas.RAW_TABLES}
    return warehouse.create_warehouse(spark, raw, work_folder(spark, "warehouse"))


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's raw tables; a folder without any first gets generated ones, in a folder of this run."""
    raw = folder if warehouse.raw_tables_present(spark, folder) else work_folder(spark, "generated")
    return warehouse.refresh_warehouse(spark, raw, work_folder(spark, "warehouse"))


# Revenue by order year and category, joining the fact to two dimensions.
WAREHOUSE_EXAMPLE_SQL = """
SELECT d.year AS order_year, p.category, count(*) AS orders, sum(f.revenue) AS revenue
FROM fact_transactions f
JOIN dim_products p ON f.product_id = p.product_id
JOIN dim_dates d ON f.order_date = d.date
WHERE f.region <> :excluded_region
GROUP BY d.year, p.category
"""


def query_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    location = work_folder(spark, "warehouse")
    warehouse.refresh_warehouse(spark, folder, location, generate_if_missing=False).collect()
    return warehouse.query_warehouse(spark, location, WAREHOUSE_EXAMPLE_SQL, {"excluded_region": "no such region"})


MERGE_CUTOFF = "2023-01-01 00:00:00"


def upsert_fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    location = work_folder(spark, "warehouse")
    deliveries = tables.read_transactions(spark, folder)
    cutoff = F.lit(MERGE_CUTOFF).cast("timestamp_ntz")
    fact_merge.merge_batch(location, deliveries.where(F.col("ingested_at") < cutoff), "initial")
    fact_merge.merge_batch(location, deliveries.where(F.col("ingested_at") >= cutoff), "update")
    return fact_merge.read_fact(spark, location)


def generate_customers(spark: SparkSession, folder: str) -> DataFrame:
    n = tables.read_customers(spark, folder).select("customer_id").distinct().count()
    return generate.generate_customers(spark, n)


def generate_products(spark: SparkSession, folder: str) -> DataFrame:
    n = tables.read_products(spark, folder).select("product_id").distinct().count()
    return generate.generate_products(spark, n)


def generate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Generate order lines, write them as CSV with the customers and products they name, and return them."""
    customers, products = tables.read_customers(spark, folder), tables.read_products(spark, folder)
    lines = generate.generate_transactions(customers, products)
    written = work_folder(spark, "generated")
    raw = {"retail_customers": customers, "retail_products": products, "retail_transactions": lines}
    csv_export.write_raw_csv(raw, written)
    path = csv_export.csv_folder(written, "retail_transactions")
    return csv_export.read_csv_table(spark, path, schemas.ORDER_LINE, "retail_transactions")


def generate_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Generate and write stand-in tables with as many customers, products and orders as the folder's tables have."""
    sizes = [
        rows.select(F.count_distinct(key)).first()[0]
        for rows, key in (
            (tables.read_customers(spark, folder), "customer_id"),
            (tables.read_products(spark, folder), "product_id"),
            (tables.read_transactions(spark, folder), "order_id"),
        )
    ]
    counts = warehouse.generate_raw_tables(spark, work_folder(spark, "generated"), *sizes)
    return counts.select(F.regexp_replace("table_name", "^retail_", "").alias("table_name"), "row_count")


# ---- approximate analyses ----


def approx_unique_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_unique_customers_by_month(_fact(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_fact(spark, folder), _products(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_products(_fact(spark, folder))


# ---- streaming jobs, run over the table until it is fully read ----


def _bounded_run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_transactions_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    run = work_folder(spark, "stream-fact")
    source = streams.stream_table(spark, folder, "retail_transactions", schemas.RAW_TRANSACTIONS)
    _bounded_run(fact_stream.start_fact_stream(source, run, f"{run}/_checkpoint", available_now=True))
    return fact_merge.read_fact(spark, run)


def streaming_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    run = work_folder(spark, "stream-monthly")
    source = streams.stream_table(spark, folder, "retail_transactions", schemas.RAW_TRANSACTIONS)
    _bounded_run(fact_stream.start_monthly_revenue_stream(source, run, f"{run}/_checkpoint", available_now=True))
    return fact_stream.read_monthly(spark, run)


def streaming_ingest_hourly(spark: SparkSession, folder: str) -> DataFrame:
    run = work_folder(spark, "stream-hourly")
    source = streams.stream_table(spark, folder, "retail_transactions", schemas.RAW_TRANSACTIONS)
    _bounded_run(ingest_monitor.start_ingest_monitor(source, run, f"{run}/_checkpoint", available_now=True))
    # The whole table has been read: every hour is final.
    return ingest_monitor.read_hours(spark, run, include_open=True)


def stream_csv_landing(spark: SparkSession, folder: str) -> DataFrame:
    run = work_folder(spark, "stream-csv")
    source = streams.stream_table(spark, folder, "transaction_csv_lines", schemas.CSV_LINES)
    _bounded_run(csv_landing.start_csv_landing(source, run, f"{run}/_checkpoint", available_now=True))
    return csv_landing.read_landed(spark, run)


def streaming_daily_revenue_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    run = work_folder(spark, "stream-daily")
    source = streams.stream_table(spark, folder, "retail_transactions", schemas.RAW_TRANSACTIONS)
    _bounded_run(daily_revenue.start_daily_revenue(source, run, f"{run}/_checkpoint", available_now=True))
    return daily_revenue.read_daily_revenue(spark, run)


def stream_value_tier_changes(spark: SparkSession, folder: str) -> DataFrame:
    run = work_folder(spark, "stream-tiers")
    source = streams.stream_table(spark, folder, "retail_transactions", schemas.RAW_TRANSACTIONS)
    _bounded_run(tier_changes.start_tier_stream(source, run, f"{run}/_checkpoint", available_now=True))
    # The whole table has been read: its last instant is complete.
    return tier_changes.read_tier_changes(spark, run, include_open=True)


# ---- entry points ----


def run_all_analyses(spark: SparkSession, folder: str) -> DataFrame:
    location = work_folder(spark, "warehouse")
    warehouse.refresh_warehouse(spark, folder, location, generate_if_missing=False).collect()
    return jobs.run_all_analyses(spark, location, work_folder(spark, "analyses"))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    location = work_folder(spark, "warehouse")
    warehouse.refresh_warehouse(spark, folder, location, generate_if_missing=False).collect()
    return jobs.dashboard_refresh(
        spark, location, work_folder(spark, "dashboard"), panels.EXAMPLE_YEAR, panels.EXAMPLE_REGION
    )


# ---- feed and concentration reports ----


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    return quality.correction_impact(tables.read_transactions(spark, folder))


def late_arrival_rate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrival_rate(tables.read_transactions(spark, folder))


def customer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.customer_concentration(_fact(spark, folder))


def region_moves(spark: SparkSession, folder: str) -> DataFrame:
    return quality.region_moves(_fact(spark, folder))


def revenue_as_reported(spark: SparkSession, folder: str) -> DataFrame:
    return restatements.revenue_as_reported(tables.read_transactions(spark, folder))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return bridge.revenue_bridge(_fact(spark, folder), _products(spark, folder))


# ---- marketing ----


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return recommendations.product_recommendations(_fact(spark, folder))


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.product_affinity(_fact(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_scores(_fact(spark, folder))


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.revenue_forecast(_fact(spark, folder), _products(spark, folder))


def customer_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return clv_forecast.clv_forecast(_fact(spark, folder), _customers(spark, folder))


def churn_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_propensity(_fact(spark, folder), _customers(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segments.customer_segments(_fact(spark, folder))


# ---- further loads and their checks ----


def load_landed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact of the feed and the landed CSV files, and return it."""
    lines, feed = tables.read_csv_lines(spark, folder), tables.read_transactions(spark, folder)
    return landed_orders.load_landed_orders(spark, lines, feed, work_folder(spark, "landed-orders"))


def check_warehouse_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse and check its declared keys."""
    location = work_folder(spark, "warehouse")
    warehouse.refresh_warehouse(spark, folder, location, generate_if_missing=False)
    return key_checks.check_keys(warehouse.read_warehouse(spark, location))
