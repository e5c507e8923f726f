"""Edge rules of the load and the analyses on small rows built here (all made up for the test)."""

import datetime as dt
from decimal import Decimal as D

from martlake import schemas
from martlake.operators import cohorts, etl, panels, revenue

T0 = dt.datetime(2022, 1, 1, 10, 0)


def _line(order_id, day, customer="C1", product="P1", quantity=1, revenue="10.00", profit="4.00",
          discount="0.0000", region="North", segment="Consumer", at=T0, cost="6.00"):
    return (
        order_id,
        day,
        customer,
        product,
        quantity,
        D("10.00"),
        None if discount is None else D(discount),
        None if revenue is None else D(revenue),
        None if cost is None else D(cost),
        None if profit is None else D(profit),
        region,
        segment,
        at,
    )


def _feed(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_TRANSACTIONS)


def test_latest_delivery_copies_corrections_and_incomplete(spark):
    d = dt.date(2022, 3, 1)
    later = T0 + dt.timedelta(days=3)
    rows = [
        _line("O1", d),
        _line("O1", d),  # an exact resend
        _line("O2", d, revenue="10.00"),
        _line("O2", d, revenue="20.00", profit="14.00", at=later),  # a correction
        _line("O3", d),
        _line("O3", d, region=None, at=later),  # the latest delivery is incomplete
        _line("O4", d, revenue="0.00", profit="0.00"),  # dropped
        _line("O5", d, revenue="0.00", profit="-5.00"),  # kept, margin NULL
    ]
    fact = {r.order_id: r for r in etl.build_fact_transactions(_feed(spark, rows)).collect()}
    assert sorted(fact) == ["O1", "O2", "O5"]
    assert fact["O2"].revenue == D("20.00") and fact["O2"].profit_margin == D("70.00")
    assert fact["O5"].profit_margin is None
    assert fact["O1"].profit_margin == D("40.00")


def test_calendar_parts_use_iso_week_with_calendar_year(spark):
    rows = [_line("A", dt.date(2021, 1, 1)), _line("B", dt.date(2022, 1, 2)), _line("C", dt.date(1900, 1, 1))]
    fact = {r.order_id: r for r in etl.build_fact_transactions(_feed(spark, rows)).collect()}
    assert (fact["A"].order_year, fact["A"].order_week, fact["A"].order_day_of_week) == (2021, 53, 4)
    assert (fact["B"].order_year, fact["B"].order_week, fact["B"].order_day_of_week) == (2022, 52, 6)
    assert fact["C"].year_month == "1900-01"


def test_margin_rounds_half_even(spark):
    rows = [_line("A", dt.date(2022, 1, 3), revenue="800.00", profit="1.00")]
    (row,) = etl.build_fact_transactions(_feed(spark, rows)).collect()
    assert row.profit_margin == D("0.12")


def test_discount_band_edges(spark):
    d = dt.date(2022, 2, 1)
    rows = [_line(f"O{i}", d, discount=x) for i, x in enumerate(["0", "0.05", "0.10", "0.15", "0.20", "0.25", "1.00"])]
    bands = {r.discount_band: r.orders for r in revenue.discount_impact(etl.build_fact_transactions(_feed(spark, rows))).collect()}
    assert bands == {"No Discount": 1, "1-10%": 2, "11-20%": 2, "20%+": 2}


def test_cohort_laws(spark):
    rows = [
        _line("A1", dt.date(2022, 1, 5), customer="A"),
        _line("A2", dt.date(2022, 3, 5), customer="A"),
        _line("B1", dt.date(2022, 1, 9), customer="B"),
        _line("B2", dt.date(2022, 1, 9), customer="B"),
        _line("C1", dt.date(2022, 2, 1), customer="C"),
    ]
    fact = etl.build_fact_transactions(_feed(spark, rows))
    cells = cohorts.cohort_retention(fact).collect()
    for c in cells:
        if c.cohort_month == c.activity_month:
            assert c.retention_rate_pct == D("100.00")
    sizes = {c.cohort_month: c.cohort_size for c in cells}
    assert sum(sizes.values()) == 3
    repeat = {r.year_month: r.repeat_customers for r in cohorts.repeat_purchase_rate(fact).collect()}
    assert repeat["2022-01"] == 1


def test_empty_slice_and_region_value_that_looks_like_sql(spark):
    rows = [_line("A", dt.date(2022, 1, 5)), _line("B", dt.date(2022, 1, 6), region="South")]
    fact = etl.build_fact_transactions(_feed(spark, rows))
    sliced = panels.slice_transactions(fact, region="x' OR '1'='1")
    (kpi,) = panels.kpi_summary(sliced).collect()
    assert (kpi.total_revenue, kpi.total_profit, kpi.orders, kpi.unique_customers, kpi.avg_order_value) == (
        D("0.00"), D("0.00"), 0, 0, None
    )
    assert panels.revenue_trend(sliced).count() == 0
    cards = {(r.order_year, r.region) for r in panels.kpi_by_year_region(fact).collect()}
    assert (None, None) in cards and (2022, "South") in cards
