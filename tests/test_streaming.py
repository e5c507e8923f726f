"""Streaming jobs: any micro-batch split, stop and restart, each file once."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows_of, sql_rows
from martlake import schemas
from martlake.operators import etl, revenue
from martlake.plans import delivery_log, fact_merge
from martlake.sources import csv_lines, streams, tables
from martlake.streaming import csv_landing, daily_revenue, fact_stream, ingest_monitor, tier_changes


def _new_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _land_in_order(tx, landing, bounds):
    """Write the feed as one file per ingested_at range, oldest first."""
    edges = [None, *[F.lit(b).cast("timestamp_ntz") for b in bounds], None]
    for lo, hi in zip(edges, edges[1:]):
        part = tx
        if lo is not None:
            part = part.where(F.col("ingested_at") >= lo)
        if hi is not None:
            part = part.where(F.col("ingested_at") < hi)
        part.coalesce(1).write.mode("append").parquet(landing)


BOUNDS = ["2021-07-01", "2022-01-01", "2022-07-01", "2023-01-01", "2023-07-01", "2024-01-01"]


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_fact_stream_in_small_batches_with_a_restart(spark, tiny_dir):
    tx = tables.read_transactions(spark, tiny_dir)
    landing, location = _new_dir(), _new_dir()
    checkpoint = os.path.join(location, "_checkpoint")
    _land_in_order(tx.where(F.col("ingested_at") < F.lit("2022-07-01").cast("timestamp_ntz")), landing, BOUNDS[:2])
    src = streams.stream_parquet(spark, landing, schemas.RAW_TRANSACTIONS, max_files_per_trigger=1)
    _run(fact_stream.start_fact_stream(src, location, checkpoint, available_now=True))
    # Stopped; more files land; the job resumes from its checkpoint.
    _land_in_order(tx.where(F.col("ingested_at") >= F.lit("2022-07-01").cast("timestamp_ntz")), landing, BOUNDS[3:])
    src = streams.stream_parquet(spark, landing, schemas.RAW_TRANSACTIONS, max_files_per_trigger=2)
    _run(fact_stream.start_fact_stream(src, location, checkpoint, available_now=True))
    got = fact_merge.read_fact(spark, location)
    assert rows_of(got) == sql_rows(duck(tiny_dir), etl.BUILD_FACT_TRANSACTIONS_SQL)


def test_monthly_trend_stream_equals_batch(spark, tiny_dir):
    tx = tables.read_transactions(spark, tiny_dir)
    landing, location = _new_dir(), _new_dir()
    _land_in_order(tx, landing, BOUNDS)
    src = streams.stream_parquet(spark, landing, schemas.RAW_TRANSACTIONS, max_files_per_trigger=1)
    _run(fact_stream.start_monthly_revenue_stream(src, location, os.path.join(location, "_cp"), available_now=True))
    assert rows_of(fact_stream.read_monthly(spark, location)) == sql_rows(duck(tiny_dir), revenue.MONTHLY_REVENUE_SQL)


@pytest.mark.parametrize("start", [fact_stream.start_fact_stream, fact_stream.start_monthly_revenue_stream])
def test_streamed_new_orders_only_add_files(spark, tiny_dir, start):
    orders = etl.latest_deliveries(tables.read_transactions(spark, tiny_dir)).where("year(order_date) = 2022")
    landing, location = _new_dir(), _new_dir()
    files = []
    for part in (0, 1):
        orders.where(F.crc32("order_id") % 2 == part).coalesce(1).write.mode("append").parquet(landing)
        src = streams.stream_parquet(spark, landing, schemas.RAW_TRANSACTIONS)
        _run(start(src, location, os.path.join(location, "_cp"), available_now=True))
        found = os.listdir(os.path.join(location, "fact_transactions", "order_year=2022"))
        files.append({n for n in found if n.endswith(".parquet")})
    assert files[0] and files[0] < files[1]
    assert rows_of(fact_merge.read_fact(spark, location)) == rows_of(etl.fact_rows(orders))


def test_tier_changes_in_small_batches_with_a_restart_and_a_repeated_batch(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(tier_changes, "BATCHES_IN_BLOCK", 2)
    tx = tables.read_transactions(spark, tiny_dir)
    # The second cut is an instant of arrival whose deliveries come in two files.
    instant = tx.where("ingested_at > '2022-03-01'").agg(F.min("ingested_at")).first()[0]
    split = tx.where(F.col("ingested_at") == F.lit(instant).cast("timestamp_ntz"))
    landing, location = _new_dir(), _new_dir()
    checkpoint = os.path.join(location, "_checkpoint")

    def run():
        src = streams.stream_parquet(spark, landing, schemas.RAW_TRANSACTIONS, max_files_per_trigger=1)
        _run(tier_changes.start_tier_stream(src, location, checkpoint, available_now=True))

    _land_in_order(tx.where(F.col("ingested_at") <= F.lit(instant).cast("timestamp_ntz")), landing, BOUNDS[:2])
    run()
    split.coalesce(1).write.mode("append").parquet(landing)
    rest = tx.where(F.col("ingested_at") > F.lit(instant).cast("timestamp_ntz"))
    _land_in_order(rest, landing, BOUNDS[2:5])
    run()
    expected = sql_rows(duck(tiny_dir), tier_changes.TIER_CHANGES_SQL)
    assert rows_of(tier_changes.read_tier_changes(spark, location, include_open=True)) == expected
    last = tx.where("ingested_at >= '2023-07-01'")
    tier_changes.add_deliveries(location, last, max(tier_changes.TierStore(spark, location).done))
    assert rows_of(tier_changes.read_tier_changes(spark, location, include_open=True)) == expected


def test_a_correction_moves_an_order_to_another_customer(spark):
    # Deliveries made up for this test: order, customer, revenue, arrival; the last one is incomplete.
    feed = [("A", "x", 6000, 1), ("B", "y", 10, 1), ("A", "y", 1500, 2), ("A", "y", 1500, 2), ("A", None, 1500, 3), ("C", "x", 1, 3)]
    known = {"order_id": "o", "customer_id": "c", "revenue": "cast(r AS decimal(18,2))", "ingested_at": "timestamp_ntz '2022-01-01' + make_dt_interval(t)"}
    filler = {"string": "'-'", "date": "'2022-01-01'"}
    types = {f.name: f.dataType.simpleString() for f in schemas.RAW_TRANSACTIONS.fields}
    columns = [f"{known.get(name, f'cast({filler.get(kind, 1)} AS {kind})')} AS {name}" for name, kind in types.items()]
    rows = spark.createDataFrame(feed, "o string, c string, r int, t int").selectExpr(*columns)
    location = _new_dir()
    tier_changes.add_deliveries(location, rows, 0)
    found = tier_changes.read_tier_changes(spark, location, include_open=True).collect()
    high, medium, low = "High Value", "Medium Value", "Low Value"
    assert sorted((r.customer_id, r.changed_at.day - 1, r.old_tier, r.new_tier, float(r.total_revenue)) for r in found) == [
        ("x", 1, None, high, 6000), ("x", 2, high, None, 0), ("x", 3, None, low, 1),
        ("y", 1, None, low, 10), ("y", 2, low, medium, 1510), ("y", 3, medium, low, 10),
    ]


def test_deliveries_are_moved_once_to_follow_their_orders(spark, tiny_dir, monkeypatch):
    tx, location, plans, courses = tables.read_transactions(spark, tiny_dir), _new_dir(), [], tier_changes.customer_courses

    def noted(*args):
        found = courses(*args)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(tier_changes, "customer_courses", noted)
    cut = F.lit("2022-07-01").cast("timestamp_ntz")
    nothing = tx.withColumn("order_id", F.lit(None).cast("string"))
    for number, batch in enumerate([nothing, tx.where(F.col("ingested_at") < cut), tx.where(F.col("ingested_at") >= cut)]):
        tier_changes.add_deliveries(location, batch, number)
        if not number:
            assert tier_changes.read_tier_changes(spark, location, include_open=True).count() == 0
    batches = [plan for plan in plans if "InMemoryTableScan" in plan]
    assert len(batches) == 2 and not re.search(r"hashpartitioning\(order_id#\d+, ingested_at", "".join(batches))
    expected = sql_rows(duck(tiny_dir), tier_changes.TIER_CHANGES_SQL)
    assert rows_of(tier_changes.read_tier_changes(spark, location, include_open=True)) == expected


def test_a_stop_between_storing_and_publishing_is_made_good(spark, tiny_dir):
    tx = tables.read_transactions(spark, tiny_dir)
    location = _new_dir()
    cut = F.lit("2022-07-01").cast("timestamp_ntz")
    first, second = tx.where(F.col("ingested_at") < cut), tx.where(F.col("ingested_at") >= cut)
    fact_stream.publish_monthly(spark, location, 0, fact_merge.merge_batch(location, first, "stream-0"))
    fact_merge.merge_batch(location, second, "stream-1")  # stopped here
    fact_stream.publish_monthly(spark, location, 1, fact_merge.merge_batch(location, second, "stream-1"))  # repeated
    expected = sql_rows(duck(tiny_dir), revenue.MONTHLY_REVENUE_SQL)
    assert rows_of(fact_stream.read_monthly(spark, location)) == expected
    # A merge that only got as far as the log is made good by the next one.
    location = _new_dir()
    fact_merge.merge_batch(location, first.where("order_date > '2022-01-01'"), "stream-0")
    delivery_log.append_batch(location, first, "stream-1")
    fact_merge.merge_batch(location, second, "stream-2")
    assert rows_of(fact_merge.read_fact(spark, location)) == sql_rows(duck(tiny_dir), etl.BUILD_FACT_TRANSACTIONS_SQL)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_streams_do_not_depend_on_the_time_zone(spark, zone):
    # Order lines made up for this test; the third corrects the first, the last comes too late.
    feed = [
        [("A", "2022-03-13", "2022-03-13 02:30:00", 10), ("B", "2022-03-13", "2022-03-13 03:10:00", 5)],
        [("A", "2022-03-13", "2022-03-13 04:00:00", 7), ("C", "2022-03-30", "2022-03-30 12:00:00", 1)],
        [("D", "2022-03-31", "2022-03-31 12:00:00", 2)],
        [("E", "2022-03-01", "2022-04-01 12:00:00", 100)],
    ]
    landing, location = _new_dir(), _new_dir()
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for rows in feed:
            df = spark.createDataFrame(rows, "order_id string, d string, t string, r int")
            df = df.selectExpr(
                "order_id", "cast(d as date) as order_date", "cast(t as timestamp_ntz) as ingested_at",
                "cast(r as decimal(18,2)) as revenue",
            )
            for f in schemas.RAW_TRANSACTIONS.fields:
                if f.name not in df.columns:
                    df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
            df.select(schemas.column_names(schemas.RAW_TRANSACTIONS)).coalesce(1).write.mode("append").parquet(landing)
            src = streams.stream_parquet(spark, landing, schemas.RAW_TRANSACTIONS)
            _run(daily_revenue.start_daily_revenue(src, location, f"{location}/_cp", available_now=True))
        daily = [(str(r[0]), r[1], float(r[2])) for r in daily_revenue.read_daily_revenue(spark, location).collect()]
        assert daily == [("2022-03-13", 2, 12.0), ("2022-03-30", 1, 1.0), ("2022-03-31", 1, 2.0)]
        hours = ingest_monitor.ingest_hourly(spark.read.parquet(landing)).collect()
        assert [str(r.window_start) for r in hours][:3] == ["2022-03-13 02:00:00", "2022-03-13 03:00:00", "2022-03-13 04:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_hourly_monitor_stream_equals_batch_and_replays_once(spark, tiny_dir):
    tx = tables.read_transactions(spark, tiny_dir)
    landing, location = _new_dir(), _new_dir()
    _land_in_order(tx, landing, BOUNDS)
    src = streams.stream_parquet(spark, landing, schemas.RAW_TRANSACTIONS, max_files_per_trigger=1)
    _run(ingest_monitor.start_ingest_monitor(src, location, os.path.join(location, "_cp"), available_now=True))
    expected = sql_rows(duck(tiny_dir), ingest_monitor.STREAMING_INGEST_HOURLY_SQL)
    assert rows_of(ingest_monitor.read_hours(spark, location, include_open=True)) == expected
    # Re-applying an already applied batch (as after a failure) changes nothing.
    first = spark.read.parquet(landing).where(F.col("ingested_at") < F.lit(BOUNDS[0]).cast("timestamp_ntz"))
    ingest_monitor.apply_batch(spark, location, first, 0)
    assert rows_of(ingest_monitor.read_hours(spark, location, include_open=True)) == expected
    closed = ingest_monitor.read_hours(spark, location)
    last = tx.agg(F.max("ingested_at")).first()[0]
    assert closed.where(F.col("window_start") > F.lit(last)).count() == 0
    assert 0 < closed.count() < len(expected)


def test_an_hour_with_all_deliveries_is_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(ingest_monitor, "ROWS_IN_PART", 100, raising=False)
    # Deliveries made up for this test: 1,000 orders within one hour, each sent twice.
    types = {f.name: f.dataType.simpleString() for f in schemas.RAW_TRANSACTIONS.fields}
    known = {"order_id": "cast(id % 1000 AS string)", "revenue": "cast(2 AS decimal(18,2))"}
    known["ingested_at"] = "timestamp_ntz '2022-01-01 05:00:00' + make_dt_interval(0, 0, 0, id % 1000)"
    rows = spark.range(2000).selectExpr(*[f"{known.get(n, f'cast(NULL AS {kind})')} AS {n}" for n, kind in types.items()])
    location = _new_dir()
    ingest_monitor.apply_batch(spark, location, rows, 0)
    parts = spark.read.parquet(os.path.join(location, "partials")).groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in parts) == 1000 and max(r["count"] for r in parts) <= 200
    (hour,) = ingest_monitor.read_hours(spark, location, include_open=True).collect()
    assert tuple(hour)[1:] == (2000, 1000, 1000, 0, 2000)


def test_csv_landing_processes_each_file_once(spark, sf_dir):
    lines = tables.read_csv_lines(spark, sf_dir)
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    if len(files) < 2:
        pytest.skip("needs several landed files")
    landing, location = _new_dir(), _new_dir()
    checkpoint = os.path.join(location, "_cp")
    half = files[: len(files) // 2]
    lines.where(F.col("file_name").isin(half)).coalesce(1).write.mode("append").parquet(landing)
    src = streams.stream_parquet(spark, landing, schemas.CSV_LINES)
    _run(csv_landing.start_csv_landing(src, location, checkpoint, available_now=True))
    # The second drop repeats one already processed file: it must not be parsed again.
    again = lines.where(~F.col("file_name").isin(half) | (F.col("file_name") == half[0]))
    again.coalesce(1).write.mode("append").parquet(landing)
    src = streams.stream_parquet(spark, landing, schemas.CSV_LINES)
    _run(csv_landing.start_csv_landing(src, location, checkpoint, available_now=True))
    expected = rows_of(csv_lines.parse_transaction_lines(lines).accepted)
    assert rows_of(csv_landing.read_landed(spark, location)) == expected
    processed = csv_landing.read_processed(spark, location)
    assert processed.count() == processed.select("file_name").distinct().count()
    quarantine = csv_landing.read_quarantine(spark, location)
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_lines_of_a_file_in_several_batches(spark):
    """Made-up lines: a later batch brings more lines of a file, and lines of one whose header is still missing."""
    header = ",".join(csv_lines.ORDER_LINE_COLUMNS)

    def line(number):
        return f'W{number},2022-05-01,C1,"P\u20281",1,10.00,0.00,10.00,6.00,4.00,North,Consumer'

    location = _new_dir()
    first = [("a.csv", 1, ""), ("a.csv", 2, header), ("a.csv", 3, line(3)), ("a.csv", 4, "cut short")]
    second = [("a.csv", 3, line(3)), ("a.csv", 5, line(5)), ("a.csv", 6, header), ("b.csv", 7, line(7))]
    for number, rows in enumerate([first, second, second]):
        csv_landing.apply_batch(spark, location, spark.createDataFrame(rows, schemas.CSV_LINES), min(number, 1))
    assert {(r.order_id, r.product_id) for r in csv_landing.read_landed(spark, location).collect()} == {("W3", "P\u20281"), ("W5", "P\u20281")}
    rejected = {(r.file_name, r.line_no, r.reason) for r in csv_landing.read_quarantine(spark, location).collect()}
    assert rejected == {("a.csv", 4, "field count"), ("b.csv", 7, csv_landing.NO_HEADER)}
    assert {tuple(r) for r in csv_landing.read_processed(spark, location).collect()} == {("a.csv", 2, 1), ("b.csv", 0, 1)}
