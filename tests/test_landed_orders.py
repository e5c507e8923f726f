"""Landed orders in the fact, and checks of the warehouse keys, on rows made up for these tests."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from martlake import schemas
from martlake.operators import etl, key_checks
from martlake.plans import landed_orders, warehouse
from martlake.sources import csv_lines, tables
from test_edge_rules import _feed, _line

HEADER = "order_id,order_date,customer_id,product_id,quantity,unit_price,discount,revenue,cost,profit,region,segment"


def landed(order, quantity=1, region="North", day="2022-05-01"):
    return f"{order},{day},C1,P1,{quantity},10.00,0.00,{quantity * 10}.00,6.00,4.00,{region},Consumer"


def test_last_accepted_line_wins_and_the_feed_comes_first(spark, tmp_path):
    lines = [
        ("b.csv", 1, HEADER),
        ("b.csv", 2, landed("WEB1", 5)),
        ("b.csv", 3, landed("WEB1", 7, day="soon")),  # rejected, so the line before it counts
        ("a.csv", 1, HEADER),
        ("a.csv", 9, landed("WEB1", 3)),
        ("a.csv", 10, landed("WEB2", 1)),
        ("a.csv", 11, landed("WEB2", 2, region="NA")),  # complete before, but not in its last line
        ("a.csv", 12, landed("ORD1", 9)),
        ("a.csv", 13, landed("ORD2", 9)),
        ("a.csv", 14, landed("WEB3", 4)),
    ]
    feed = _feed(spark, [_line("ORD1", dt.date(2022, 3, 1)), _line("ORD2", dt.date(2022, 3, 1), region=None)])
    for repeat in (1, 2):  # the same files again change nothing
        table = spark.createDataFrame(lines * repeat, schemas.CSV_LINES)
        fact = landed_orders.load_landed_orders(spark, table, feed, str(tmp_path / str(repeat)))
        assert fact.columns == landed_orders.LANDED_FACT_COLUMNS
        found = {r.order_id: (r.quantity, r.order_year, r.profit_margin) for r in fact.collect()}
        assert found == {
            "ORD1": (1, 2022, Decimal("40.00")),
            "WEB1": (5, 2022, Decimal("8.00")),
            "WEB3": (4, 2022, Decimal("10.00")),
        }
        rejected = spark.read.parquet(str(tmp_path / str(repeat) / "quarantine")).collect()
        assert {(r.line_no, r.reason) for r in rejected} == {(3, "invalid order_date")}


def test_the_feed_is_read_once_and_keeps_its_orders_without_a_delivery_time(spark, tmp_path, caplog):
    day = dt.date(2022, 3, 1)
    feed = _feed(spark, [_line("ORD1", day), _line("ORD2", day), _line("ORD3", day), _line(None, day)])
    undated = F.when(~F.col("order_id").isin("ORD2", "ORD3"), F.col("ingested_at"))
    feed.withColumn("ingested_at", undated).union(feed.where("order_id = 'ORD3'")).write.parquet(str(tmp_path / "feed"))
    feed = spark.read.parquet(str(tmp_path / "feed"))
    lines = [("a.csv", i, line) for i, line in enumerate([HEADER, *(landed(order, 9) for order in ("ORD1", "ORD2", "ORD3", "WEB1", "NA"))])]
    table = spark.createDataFrame(lines, schemas.CSV_LINES)
    with caplog.at_level("INFO", landed_orders.log.name):
        fact = landed_orders.load_landed_orders(spark, table, feed, str(tmp_path / "fact"))
    # ORD2 was never delivered with a time, so it is incomplete, but still the feed's.
    assert {r.order_id: r.quantity for r in fact.collect()} == {"ORD1": 1, "ORD3": 1, "WEB1": 9}
    assert "6 landed lines read, 3 landed orders loaded" in caplog.text
    accepted = csv_lines.parse_transaction_lines(table).accepted
    plan = landed_orders.landed_fact(accepted, feed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    nothing = landed_orders.load_landed_orders(spark, table.limit(0), feed, str(tmp_path / "none"))
    assert {r.order_id for r in nothing.collect()} == {"ORD1", "ORD3"}


def test_landed_orders_of_the_tables(spark, tiny_dir):
    lines, feed = tables.read_csv_lines(spark, tiny_dir), tables.read_transactions(spark, tiny_dir)
    location = tempfile.mkdtemp(prefix="martlake-landed-")
    fact = landed_orders.load_landed_orders(spark, lines, feed, location)
    latest = {}
    accepted = csv_lines.parse_transaction_lines(lines).accepted.collect()
    for row in sorted(accepted, key=lambda r: (r.file_name, r.line_no)):
        latest[row.order_id] = row
    complete = {
        k for k, r in latest.items() if k and None not in tuple(r) and not (r.revenue == 0 and r.profit == 0)
    }
    expected = complete | {r.order_id for r in etl.build_fact_transactions(feed).select("order_id").collect()}
    ids = [r.order_id for r in fact.select("order_id").collect()]
    assert len(ids) == len(set(ids)) and set(ids) == expected and complete


def test_planted_key_violations_are_counted(spark):
    day = dt.date(2022, 3, 1)
    feed = _feed(spark, [
        _line("O1", day, "C1", "P1"),
        _line("O2", day, "C9", "P1", revenue="20.00"),
        _line("O3", day, "C9", "p1", revenue="5.00"),
        _line("O4", day, "C1 ", "P1", revenue="1.00"),
    ])
    fact = etl.build_fact_transactions(feed)
    fact = fact.union(fact.where("order_id = 'O2'")).union(fact.where("order_id = 'O1'").selectExpr("null", *fact.columns[1:]))
    customers = [(c, "n", "North", "Consumer", day, "2022-03") for c in ("C1", "C2", "C2", "C2", None)]
    found = key_checks.check_keys({
        "fact_transactions": fact,
        "dim_customers": spark.createDataFrame(customers, schemas.DIM_CUSTOMERS),
        "dim_products": spark.createDataFrame([("P1", "n", "c", "s", Decimal(1), Decimal(1))], schemas.DIM_PRODUCTS),
        "dim_dates": spark.createDataFrame([], schemas.DIM_DATES),
    })
    assert {(r[0][:8], *r[1:]) for r in found.collect()} == {
        ("dim_cust", "customer_id", "primary", 5, 4, 1, None),
        ("dim_prod", "product_id", "primary", 1, 0, 0, None),
        ("dim_date", "date", "primary", 0, 0, 0, None),
        ("fact_tra", "order_id", "primary", 6, 3, 1, Decimal("50.00")),
        ("fact_tra", "customer_id", "foreign", 6, 4, 2, Decimal("46.00")),
        ("fact_tra", "product_id", "foreign", 6, 1, 1, Decimal("5.00")),
    }


def test_a_warehouse_can_be_created_after_a_query(spark, tiny_dir, tmp_path):
    """The views of a query carry the tables' names and must not be taken for earlier tables."""
    warehouse.refresh_warehouse(spark, tiny_dir, str(tmp_path / "first"))
    warehouse.query_warehouse(spark, str(tmp_path / "first"), "SELECT count(*) FROM fact_transactions").collect()
    raw = {name: tables.read_table(spark, tiny_dir, name) for name in schemas.RAW_TABLES}
    assert warehouse.create_warehouse(spark, raw, str(tmp_path / "second")).count() == len(warehouse.warehouse_columns())
    assert spark.table("fact_transactions").count() == 0
    assert warehouse.query_warehouse(spark, str(tmp_path / "second"), "SELECT count(*) AS n FROM fact_transactions").first().n == 0
