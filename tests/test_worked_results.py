"""All standard analyses and dashboard panels on eight order lines, with results worked out by hand.

The lines are made up to sit on the edges: ties when rounding, customers exactly on
a value threshold, a product that is not in the catalog, a quarter without orders
and two products of one name.
"""

import csv
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlake import schemas
from martlake.operators import etl, panels
from martlake.plans import jobs

CUSTOMERS = """
C1,Customer_1,North,Consumer,2021-01-01
C2,Customer_2,North,Consumer,2021-03-01
C3,Customer_3,South,Corporate,2021-02-10
C4,Customer_4,West,Home Office,2021-06-30
C5,Customer_5,East,Consumer,2021-12-31
"""
PRODUCTS = """
P1,Laptop,Electronics,Laptops,1000.00,600.00
P2,Chair,Furniture,Chairs,100.00,50.00
P3,Chair,Furniture,Chairs,200.00,140.00
"""
LINES = """
O1,2021-01-01,C1,P1,3,1000.00,0.00,3000.00,1800.00,1200.00,North,Consumer
O2,2021-01-01,C1,P2,2,100.00,0.10,180.00,100.00,80.00,North,Consumer
O3,2021-02-15,C1,P1,5,1000.00,0.20,4000.00,3000.00,1000.00,North,Consumer
O4,2021-01-20,C2,P1,6,1000.00,0.00,6000.00,3600.00,2400.00,North,Consumer
O5,2021-02-10,C3,P1,4,1000.00,0.00,4000.00,2400.00,1600.00,South,Corporate
O6,2022-01-02,C3,P3,5,200.00,0.00,1000.00,700.00,300.00,South,Corporate
O7,2021-07-04,C4,P3,4,200.00,0.25,600.00,560.00,40.00,West,Home Office
O8,2021-07-05,C4,P9,4,100.00,0.00,400.00,200.00,200.00,West,Home Office
"""

#: Expected rows by analysis, with the columns' names first; an empty field is NULL.
ANALYSES = {
    "monthly_revenue": """
year_month,total_orders,unique_customers,total_revenue,total_profit,avg_profit_margin,avg_order_value
2021-01,3,2,9180.00,3680.00,41.48,3060.00
2021-02,2,2,8000.00,2600.00,32.50,4000.00
2021-07,2,1,1000.00,240.00,28.34,500.00
2022-01,1,1,1000.00,300.00,30.00,1000.00
""",
    "revenue_by_category": """
category,orders,total_revenue,total_profit,avg_margin_pct
Electronics,4,17000.00,6200.00,36.25
Furniture,3,1780.00,420.00,27.04
""",
    "revenue_by_region_segment": """
region,segment,total_revenue,total_profit,customers,revenue_per_customer
North,Consumer,13180.00,4680.00,2,6590.00
South,Corporate,5000.00,1900.00,1,5000.00
West,Home Office,1000.00,240.00,1,1000.00
""",
    "top_products": """
product_id,product_name,category,orders,units_sold,total_revenue,avg_margin_pct
P1,Laptop,Electronics,4,18,17000.00,36.25
P3,Chair,Furniture,2,9,1600.00,18.34
P2,Chair,Furniture,1,2,180.00,44.44
""",
    "quarterly_growth": """
order_year,order_quarter,revenue,qoq_growth_pct
2021,1,17180.00,
2021,3,1000.00,-94.18
2022,1,1000.00,0.00
""",
    "discount_impact": """
discount_band,orders,avg_order_revenue,avg_margin_pct
1-10%,1,180.00,44.44
No Discount,5,2880.00,40.00
11-20%,1,4000.00,25.00
20%+,1,600.00,6.67
""",
    "cohort_retention": """
cohort_month,activity_month,cohort_size,active_customers,retention_rate_pct
2021-01,2021-01,2,2,100.00
2021-01,2021-02,2,1,50.00
2021-02,2021-02,1,1,100.00
2021-02,2022-01,1,1,100.00
2021-07,2021-07,1,1,100.00
""",
    "repeat_purchase_rate": """
year_month,total_customers,repeat_customers,repeat_rate_pct
2021-01,2,1,50.00
2021-02,2,0,0.00
2021-07,1,1,100.00
2022-01,1,0,0.00
""",
    "order_intervals": """
customer_id,avg_days_between_orders
C1,22.5
""",
    "customer_lifetime_value": """
customer_id,first_order,last_order,total_orders,total_revenue,avg_order_value,total_profit,lifetime_days,region,segment,annualised_revenue,value_tier
C1,2021-01-01,2021-02-15,3,7180.00,2393.33,2280.00,45,North,Consumer,58237.78,High Value
C2,2021-01-20,2021-01-20,1,6000.00,6000.00,2400.00,0,North,Consumer,6000.00,High Value
C3,2021-02-10,2022-01-02,2,5000.00,2500.00,1900.00,326,South,Corporate,5598.16,Medium Value
C4,2021-07-04,2021-07-05,2,1000.00,500.00,240.00,1,West,Home Office,365000.00,Low Value
""",
    "clv_by_segment": """
segment,customers,avg_clv,max_clv,segment_total_revenue
Consumer,2,6590.00,7180.00,13180.00
Corporate,1,5000.00,5000.00,5000.00
Home Office,1,1000.00,1000.00,1000.00
""",
    "high_value_profile": """
region,segment,high_value_customers,avg_order_value,avg_clv
North,Consumer,2,3295.00,6885.00
""",
}
PANELS = {
    "kpi_summary": """
total_revenue,total_profit,orders,unique_customers,avg_order_value
19180.00,6820.00,8,4,2397.50
""",
    "revenue_trend": """
year_month,revenue
2021-01,9180.00
2021-02,8000.00
2021-07,1000.00
2022-01,1000.00
""",
    "category_mix": """
category,revenue,share_pct
Electronics,17000.00,90.52
Furniture,1780.00,9.48
""",
    "region_performance": """
region,revenue
West,1000.00
South,5000.00
North,13180.00
""",
    "segment_comparison": """
segment,revenue,profit
Consumer,13180.00,4680.00
Corporate,5000.00,1900.00
Home Office,1000.00,240.00
""",
    "retention_matrix": """
cohort_month,activity_month,retention_pct
2021-01,2021-01,100.0
2021-01,2021-02,50.0
2021-02,2021-02,100.0
2021-02,2022-01,100.0
2021-07,2021-07,100.0
""",
}


def _table(spark, text, schema):
    names = schema.fieldNames()
    strings = spark.createDataFrame(list(csv.reader(text.strip().splitlines())), names)
    return strings.select(*(F.col(f.name).cast(f.dataType) for f in schema))


@pytest.fixture(scope="module")
def warehouse(spark):
    lines = _table(spark, LINES, schemas.ORDER_LINE)
    fact = etl.build_fact_transactions(lines.withColumn("ingested_at", F.lit("2022-02-01 00:00:00").cast("timestamp_ntz")))
    customers, products = _table(spark, CUSTOMERS, schemas.RAW_CUSTOMERS), _table(spark, PRODUCTS, schemas.RAW_PRODUCTS)
    return fact.cache(), etl.build_dim_customers(customers), etl.build_dim_products(products)


def _plain(value):
    """Numbers by value, everything else as text."""
    if isinstance(value, (dt.date, str)):
        return str(value)
    return None if value is None else Decimal(str(value)).normalize()


def _same(result, expected: str) -> None:
    names, *rows = csv.reader(expected.strip().splitlines())
    assert result.columns == names
    found = result.collect()
    kinds = [type(next((r[i] for r in found if r[i] is not None), "")) for i in range(len(names))]
    wanted = [
        tuple(None if v == "" else v if kind in (str, dt.date) else Decimal(v).normalize() for v, kind in zip(row, kinds))
        for row in rows
    ]
    assert sorted((tuple(map(_plain, r)) for r in found), key=repr) == sorted(wanted, key=repr)


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis(warehouse, name):
    _same(jobs.standard_analyses(*warehouse)[name], ANALYSES[name])


@pytest.mark.parametrize("name", PANELS)
def test_panel(warehouse, name):
    fact, _, products = warehouse
    _same(panels.dashboard_panels(fact, products)[name], PANELS[name])


def test_retention_inside_one_year_starts_its_cohorts_anew(warehouse):
    fact, _, products = warehouse
    found = panels.dashboard_panels(fact, products, year=2022)["retention_matrix"]
    _same(found, "cohort_month,activity_month,retention_pct\n2022-01,2022-01,100.0")


def test_cards_for_every_choice_of_year_and_region(warehouse):
    fact = warehouse[0]
    cards = {(r.order_year, r.region): (r.orders, r.unique_customers) for r in panels.kpi_by_year_region(fact).collect()}
    assert cards == {
        (None, None): (8, 4), (2021, None): (7, 4), (2022, None): (1, 1), (None, "North"): (4, 2), (None, "South"): (2, 1),
        (None, "West"): (2, 1), (2021, "North"): (4, 2), (2021, "South"): (1, 1), (2021, "West"): (2, 1), (2022, "South"): (1, 1),
    }
    (empty,) = panels.kpi_by_year_region(fact.where("false")).collect()
    assert tuple(empty) == (None, None, 0, 0, 0, 0, None)
