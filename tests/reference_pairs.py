"""Pairs of (Spark query over a folder, reference SQL over the same tables)."""

from martlake.operators import affinity, bridge, clv, cohorts, etl, key_checks, panels, quality, recommendations, restatements, revenue, rfm
from martlake.plans import folder_queries as q
from martlake.sources import tables
from martlake.streaming import tier_changes


def _example_choice(panel):
    """A dashboard panel over the example year and region."""

    def run(spark, folder):
        fact = etl.build_fact_transactions(tables.read_transactions(spark, folder))
        sliced = panels.slice_transactions(fact, panels.EXAMPLE_YEAR, panels.EXAMPLE_REGION)
        products = etl.build_dim_products(tables.read_products(spark, folder))
        if panel in ("with_category", "category_mix"):
            return getattr(panels, panel)(sliced, products)
        if panel == "slice_transactions":
            return sliced
        return getattr(panels, panel)(sliced)

    return run


PAIRS = {
    "build_fact_transactions": (q.build_fact_transactions, etl.BUILD_FACT_TRANSACTIONS_SQL),
    "build_dim_customers": (q.build_dim_customers, etl.BUILD_DIM_CUSTOMERS_SQL),
    "build_dim_products": (q.build_dim_products, etl.BUILD_DIM_PRODUCTS_SQL),
    "enrich_customers": (q.enrich_customers, etl.ENRICH_CUSTOMERS_SQL),
    "add_order_calendar": (q.add_order_calendar, etl.ADD_ORDER_CALENDAR_SQL),
    "add_profit_margin": (q.add_profit_margin, etl.ADD_PROFIT_MARGIN_SQL),
    "drop_incomplete": (q.drop_incomplete, etl.DROP_INCOMPLETE_SQL),
    "date_dimension": (q.date_dimension, etl.DATE_DIMENSION_SQL),
    "price_transactions": (q.price_transactions, etl.PRICE_TRANSACTIONS_SQL),
    "product_affinity": (q.product_affinity, affinity.PRODUCT_AFFINITY_SQL),
    "product_recommendations": (q.product_recommendations, recommendations.PRODUCT_RECOMMENDATIONS_SQL),
    "revenue_bridge": (q.revenue_bridge, bridge.REVENUE_BRIDGE_SQL),
    "revenue_as_reported": (q.revenue_as_reported, restatements.REVENUE_AS_REPORTED_SQL),
    "stream_value_tier_changes": (q.stream_value_tier_changes, tier_changes.TIER_CHANGES_SQL),
    "rfm_scores": (q.rfm_scores, rfm.RFM_SCORES_SQL),
    "check_warehouse_keys": (q.check_warehouse_keys, key_checks.CHECK_KEYS_SQL),
    "monthly_revenue": (q.monthly_revenue, revenue.MONTHLY_REVENUE_SQL),
    "revenue_by_category": (q.revenue_by_category, revenue.REVENUE_BY_CATEGORY_SQL),
    "revenue_by_subcategory": (q.revenue_by_subcategory, revenue.REVENUE_BY_SUBCATEGORY_SQL),
    "revenue_by_region_segment": (q.revenue_by_region_segment, revenue.REVENUE_BY_REGION_SEGMENT_SQL),
    "top_products": (q.top_products, revenue.TOP_PRODUCTS_SQL),
    "top_products_per_category": (q.top_products_per_category, revenue.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "top_customers": (q.top_customers, revenue.TOP_CUSTOMERS_SQL),
    "quarterly_growth": (q.quarterly_growth, revenue.QUARTERLY_GROWTH_SQL),
    "discount_impact": (q.discount_impact, revenue.DISCOUNT_IMPACT_SQL),
    "discount_impact_by_category": (q.discount_impact_by_category, revenue.DISCOUNT_IMPACT_BY_CATEGORY_SQL),
    "monthly_revenue_by_region": (q.monthly_revenue_by_region, revenue.MONTHLY_REVENUE_BY_REGION_SQL),
    "yearly_revenue_by_region": (q.yearly_revenue_by_region, revenue.YEARLY_REVENUE_BY_REGION_SQL),
    "weekly_revenue": (q.weekly_revenue, revenue.WEEKLY_REVENUE_SQL),
    "weekday_revenue": (q.weekday_revenue, revenue.WEEKDAY_REVENUE_SQL),
    "running_revenue_ytd": (q.running_revenue_ytd, revenue.RUNNING_REVENUE_YTD_SQL),
    "yoy_monthly_growth": (q.yoy_monthly_growth, revenue.YOY_MONTHLY_GROWTH_SQL),
    "category_monthly_trend": (q.category_monthly_trend, revenue.CATEGORY_MONTHLY_TREND_SQL),
    "order_value_distribution": (q.order_value_distribution, revenue.ORDER_VALUE_DISTRIBUTION_SQL),
    "daily_revenue_calendar": (q.daily_revenue_calendar, revenue.DAILY_REVENUE_CALENDAR_SQL),
    "region_segment_rollup": (q.region_segment_rollup, revenue.REGION_SEGMENT_ROLLUP_SQL),
    "cohort_retention": (q.cohort_retention, cohorts.COHORT_RETENTION_SQL),
    "cohort_retention_by_region": (q.cohort_retention_by_region, cohorts.COHORT_RETENTION_BY_REGION_SQL),
    "cohort_revenue": (q.cohort_revenue, cohorts.COHORT_REVENUE_SQL),
    "new_vs_returning_revenue": (q.new_vs_returning_revenue, cohorts.NEW_VS_RETURNING_REVENUE_SQL),
    "repeat_purchase_rate": (q.repeat_purchase_rate, cohorts.REPEAT_PURCHASE_RATE_SQL),
    "order_intervals": (q.order_intervals, cohorts.ORDER_INTERVALS_SQL),
    "customer_lifetime_value": (q.customer_lifetime_value, clv.CUSTOMER_LIFETIME_VALUE_SQL),
    "clv_by_segment": (q.clv_by_segment, clv.CLV_BY_SEGMENT_SQL),
    "high_value_profile": (q.high_value_profile, clv.HIGH_VALUE_PROFILE_SQL),
    "value_tier_summary": (q.value_tier_summary, clv.VALUE_TIER_SUMMARY_SQL),
    "slice_transactions": (q.slice_transactions, panels.SLICE_TRANSACTIONS_SQL),
    "with_category": (q.with_category, panels.WITH_CATEGORY_SQL),
    "kpi_summary": (q.kpi_summary, panels.KPI_SUMMARY_SQL),
    "revenue_trend": (q.revenue_trend, panels.REVENUE_TREND_SQL),
    "category_mix": (q.category_mix, panels.CATEGORY_MIX_SQL),
    "region_performance": (q.region_performance, panels.REGION_PERFORMANCE_SQL),
    "segment_comparison": (q.segment_comparison, panels.SEGMENT_COMPARISON_SQL),
    "retention_matrix": (q.retention_matrix, panels.RETENTION_MATRIX_SQL),
    "kpi_by_year_region": (q.kpi_by_year_region, panels.KPI_BY_YEAR_REGION_SQL),
    "orphan_transactions": (q.orphan_transactions, quality.ORPHAN_TRANSACTIONS_SQL),
    "duplicate_deliveries": (q.duplicate_deliveries, quality.DUPLICATE_DELIVERIES_SQL),
    "null_profile": (q.null_profile, quality.NULL_PROFILE_SQL),
    "load_rejects": (q.load_rejects, quality.LOAD_REJECTS_SQL),
    "late_arrivals": (q.late_arrivals, quality.LATE_ARRIVALS_SQL),
    "label_variants": (q.label_variants, quality.LABEL_VARIANTS_SQL),
    "pricing_mismatches": (q.pricing_mismatches, quality.PRICING_MISMATCHES_SQL),
    "acquisition_after_first_order": (q.acquisition_after_first_order, quality.ACQUISITION_AFTER_FIRST_ORDER_SQL),
    "customers_without_orders": (q.customers_without_orders, quality.CUSTOMERS_WITHOUT_ORDERS_SQL),
    "fact_dimension_label_mismatch": (q.fact_dimension_label_mismatch, quality.FACT_DIMENSION_LABEL_MISMATCH_SQL),
    "correction_impact": (q.correction_impact, quality.CORRECTION_IMPACT_SQL),
    "late_arrival_rate": (q.late_arrival_rate, quality.LATE_ARRIVAL_RATE_SQL),
    "customer_concentration": (q.customer_concentration, revenue.CUSTOMER_CONCENTRATION_SQL),
    "region_moves": (q.region_moves, quality.REGION_MOVES_SQL),
}
PAIRS.update(
    {f"{name}_example_choice": (_example_choice(name), sql) for name, sql in panels.EXAMPLE_CHOICE_PANEL_SQL.items()}
)
