"""Warehouse jobs: create, refresh (idempotent, no stale partitions), query, merge."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows_of, sql_rows
from martlake import schemas
from martlake.operators import clv, cohorts, etl, revenue
from martlake.plans import delivery_log, fact_merge, folder_queries, jobs, warehouse
from martlake.sources import csv_export, tables
from martlake.sources.tables import MissingColumnsError


def _new_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_create_warehouse_lists_declared_columns(spark, tiny_dir):
    raw = {n: spark.read.parquet(tables.table_path(tiny_dir, n)) for n in schemas.RAW_TABLES}
    location = _new_dir()
    listing = warehouse.create_warehouse(spark, raw, location)
    got = sorted(tuple(r) for r in listing.collect())
    assert got == sorted(warehouse.warehouse_columns())
    assert ("fact_transactions", "profit_margin", 20, "decimal(18,2)") in got
    for name in schemas.WAREHOUSE_TABLES:
        assert warehouse.read_table(spark, location, name).count() == 0


def test_create_warehouse_fails_before_writing_on_missing_column(spark, tiny_dir):
    raw = {n: spark.read.parquet(tables.table_path(tiny_dir, n)) for n in schemas.RAW_TABLES}
    raw["retail_products"] = raw["retail_products"].drop("unit_cost")
    location = _new_dir()
    with pytest.raises(MissingColumnsError):
        warehouse.create_warehouse(spark, raw, location)
    assert os.listdir(location) == []


def test_refresh_is_idempotent_and_equals_the_defining_queries(spark, tiny_dir):
    location = _new_dir()
    first = sorted(tuple(r) for r in warehouse.refresh_warehouse(spark, tiny_dir, location, False).collect())
    second = sorted(tuple(r) for r in warehouse.refresh_warehouse(spark, tiny_dir, location, False).collect())
    assert first == second
    con = duck(tiny_dir)
    fact = warehouse.read_table(spark, location, "fact_transactions")
    assert fact.columns == schemas.column_names(schemas.FACT_TRANSACTIONS)
    assert rows_of(fact) == sql_rows(con, etl.BUILD_FACT_TRANSACTIONS_SQL)
    assert rows_of(warehouse.read_table(spark, location, "dim_customers")) == sql_rows(con, etl.BUILD_DIM_CUSTOMERS_SQL)
    assert rows_of(warehouse.read_table(spark, location, "dim_dates")) == sql_rows(con, etl.DATE_DIMENSION_SQL)


def test_smaller_reload_leaves_no_stale_rows_or_partitions(spark, tiny_dir):
    location = _new_dir()
    warehouse.refresh_warehouse(spark, tiny_dir, location, False).collect()
    small = _new_dir()
    for name in schemas.RAW_TABLES:
        df = tables.read_table(spark, tiny_dir, name)
        if name == "retail_transactions":
            df = df.where(F.year("order_date") == 2022)
        df.write.parquet(tables.table_path(small, name))
    warehouse.refresh_warehouse(spark, small, location, False).collect()
    fact_dir = os.path.join(location, "fact_transactions")
    parts = sorted(p for p in os.listdir(fact_dir) if p.startswith("order_year="))
    assert parts == ["order_year=2022"]
    years = {r[0] for r in warehouse.read_table(spark, location, "fact_transactions").select("order_year").distinct().collect()}
    assert years == {2022}


def test_partial_raw_input_fails(spark, tiny_dir):
    partial = _new_dir()
    tables.read_customers(spark, tiny_dir).write.parquet(tables.table_path(partial, "retail_customers"))
    with pytest.raises(FileNotFoundError):
        warehouse.refresh_warehouse(spark, partial, _new_dir())


def test_missing_raw_input_is_generated_then_loaded(spark):
    raw = _new_dir()
    location = _new_dir()
    counts = {r.table_name: r.row_count for r in warehouse.refresh_warehouse(spark, raw, location).collect()}
    assert counts["dim_customers"] == 5000
    assert counts["dim_products"] == 500
    assert counts["fact_transactions"] == 50000
    assert counts["dim_dates"] == 1095


def test_query_warehouse_binds_values_as_parameters(spark, tiny_dir):
    location = _new_dir()
    warehouse.refresh_warehouse(spark, tiny_dir, location, False).collect()
    sql = "SELECT count(*) AS n FROM fact_transactions WHERE region = :region"
    assert warehouse.query_warehouse(spark, location, sql, {"region": "x' OR '1'='1"}).first().n == 0
    total = warehouse.query_warehouse(spark, location, "SELECT count(*) AS n FROM fact_transactions").first().n
    assert total == warehouse.read_table(spark, location, "fact_transactions").count()


@pytest.mark.parametrize("cutoffs", [["2022-06-01"], ["2021-03-01", "2022-01-01", "2023-06-01", "2024-01-01"]])
def test_merges_in_any_split_equal_the_full_build(spark, tiny_dir, cutoffs):
    tx = tables.read_transactions(spark, tiny_dir)
    location = _new_dir()
    bounds = [F.lit(c).cast("timestamp_ntz") for c in cutoffs]
    first = tx.where(F.col("ingested_at") < bounds[0])
    delivery_log.append_batch(location, first)
    for lo, hi in zip(bounds, bounds[1:] + [None]):
        batch = tx.where(F.col("ingested_at") >= lo)
        if hi is not None:
            batch = batch.where(F.col("ingested_at") < hi)
        delivery_log.append_batch(location, batch)
    expected = sql_rows(duck(tiny_dir), etl.BUILD_FACT_TRANSACTIONS_SQL)
    assert rows_of(delivery_log.read_fact(spark, location)) == expected
    # Merging the last batch again changes nothing.
    delivery_log.append_batch(location, tx.where(F.col("ingested_at") >= bounds[-1]))
    assert rows_of(delivery_log.read_fact(spark, location)) == expected
    compacted = _new_dir()
    delivery_log.compact(spark, location, compacted)
    assert rows_of(delivery_log.read_fact(spark, compacted)) == expected


def test_merge_only_adds_files_and_ignores_older_deliveries(spark, tiny_dir):
    tx = tables.read_transactions(spark, tiny_dir)
    location = _new_dir()
    newest = F.lit("2023-01-01").cast("timestamp_ntz")
    delivery_log.append_batch(location, tx.where(F.col("ingested_at") >= newest), "a")
    before = {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(location) for f in names}
    delivery_log.append_batch(location, tx, "b")
    after = {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(location) for f in names if "batch=a" in d}
    assert after == {f: before[f] for f in after} and after
    assert rows_of(delivery_log.read_fact(spark, location)) == sql_rows(duck(tiny_dir), etl.BUILD_FACT_TRANSACTIONS_SQL)


@pytest.mark.parametrize("cutoffs", [["2022-06-01"], ["2021-03-01", "2022-01-01", "2023-06-01"]])
def test_merged_fact_equals_the_full_build(spark, tiny_dir, cutoffs):
    tx = tables.read_transactions(spark, tiny_dir)
    location = _new_dir()
    at = F.col("ingested_at").cast("string")
    batches = [tx.where((at >= lo) & (at < hi)) for lo, hi in zip(["", *cutoffs], [*cutoffs, "9"])]
    for batch in reversed(batches):  # the newest first: later merges must not bring old versions back
        fact_merge.merge_batch(location, batch)
    expected = sql_rows(duck(tiny_dir), etl.BUILD_FACT_TRANSACTIONS_SQL)
    assert rows_of(fact_merge.read_fact(spark, location)) == expected
    fact_merge.merge_batch(location, batches[0])
    assert rows_of(fact_merge.read_fact(spark, location)) == expected


def test_a_merge_rewrites_only_the_years_it_touches(spark, tiny_dir):
    location = _new_dir()
    tx = tables.read_transactions(spark, tiny_dir)
    fact_merge.merge_batch(location, tx, "all")

    def files():
        found = {}
        for folder, _, names in os.walk(os.path.join(location, "fact_transactions")):
            found[os.path.basename(folder)] = {n for n in names if n.endswith(".parquet")}
        return found

    before, orders = files(), {r.order_id: r for r in fact_merge.read_fact(spark, location).collect()}
    later = F.lit("2030-01-01").cast("timestamp_ntz")
    odd = [o for o, r in orders.items() if r.order_year == 1900]
    moved, removed = [next(o for o, r in orders.items() if r.order_year == 2022 and r.order_month == m) for m in (1, 2)]
    corrected = etl.latest_deliveries(tx).where(F.col("order_id").isin(moved, removed, *odd)).withColumns({
        "ingested_at": later,
        "order_date": F.when(F.col("order_id") == moved, F.lit("2021-05-05").cast("date")).otherwise(F.col("order_date")),
        "region": F.when(F.col("order_id") == moved, F.col("region")),  # the others are incomplete now
    })
    assert odd and fact_merge.merge_batch(location, corrected, "fix") == [1900, 2021, 2022]
    after = files()
    assert after["order_year=2023"] == before["order_year=2023"] and after["order_year=2022"] != before["order_year=2022"]
    found = {r.order_id: r for r in fact_merge.read_fact(spark, location).collect()}
    assert set(found) == set(orders) - {removed, *odd} and found[moved].order_year == 2021
    plan = fact_merge.read_fact(spark, location).where("order_year = 2023")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan


def test_new_orders_only_add_files(spark, tiny_dir):
    location, path = _new_dir(), "fact_transactions/order_year=2022"
    orders = etl.latest_deliveries(tables.read_transactions(spark, tiny_dir)).where("year(order_date) = 2022")
    first = F.crc32("order_id") % 2 == 0
    fact_merge.merge_batch(location, orders.where(first), "first")
    before = {n for n in os.listdir(os.path.join(location, path)) if n.endswith(".parquet")}
    assert fact_merge.merge_batch(location, orders.where(~first), "second") == [2022]
    assert before and before < set(os.listdir(os.path.join(location, path)))
    assert rows_of(fact_merge.read_fact(spark, location)) == rows_of(etl.fact_rows(orders))


def test_exported_files_have_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(csv_export, "ROWS_IN_FILE", 100, raising=False)
    path = os.path.join(_new_dir(), "numbers")
    csv_export.write_csv(spark.range(1000).selectExpr("id", "'line\\nbreak' AS text").coalesce(1), path)
    found = spark.read.options(**csv_export.READ_OPTIONS).csv(path).groupBy(F.input_file_name()).count().collect()
    assert [r["count"] for r in found] == [100] * 10


def test_creating_a_warehouse_clears_the_earlier_location(spark, tiny_dir):
    raw = {n: tables.read_table(spark, tiny_dir, n) for n in schemas.RAW_TABLES}
    first, second = _new_dir(), _new_dir()
    warehouse.refresh_warehouse(spark, tiny_dir, first, False).collect()
    warehouse.create_warehouse(spark, raw, second)
    assert spark.read.schema(schemas.DIM_PRODUCTS).parquet(os.path.join(first, "dim_products")).count() == 0
    assert not [d for d in os.listdir(os.path.join(first, "fact_transactions")) if d.startswith("order_year=")]


def test_null_tokens_in_csv_input_are_missing_values(spark, tiny_dir):
    raw, location = _new_dir(), _new_dir()
    made = {n: tables.read_table(spark, tiny_dir, n) for n in schemas.RAW_TABLES}
    region = F.when(F.year("order_date") == 2022, "NA").otherwise(F.col("region"))
    made["retail_transactions"] = made["retail_transactions"].withColumn("region", region)
    csv_export.write_raw_csv(made, raw)
    warehouse.refresh_warehouse(spark, raw, location).collect()
    fact = warehouse.read_table(spark, location, "fact_transactions")
    assert fact.where("order_year = 2022").count() == 0 < fact.count()


def test_jobs_write_what_they_return(spark, tiny_dir):
    expected = sql_rows(duck(tiny_dir), etl.BUILD_FACT_TRANSACTIONS_SQL)
    fact = folder_queries.build_fact_transactions(spark, tiny_dir)
    assert rows_of(fact) == expected and "order_year=2022" in " ".join(fact.inputFiles())
    assert folder_queries.generate_transactions(spark, tiny_dir).count() == 50_000
    counts = {r.table_name: r.row_count for r in folder_queries.generate_raw_tables(spark, tiny_dir).collect()}
    orders = tables.read_transactions(spark, tiny_dir).select("order_id").distinct().count()
    assert set(counts) == {"customers", "products", "transactions"} and counts["transactions"] == orders
    loaded = {r.table_name: r.row_count for r in folder_queries.refresh_warehouse(spark, _new_dir()).collect()}
    assert loaded["fact_transactions"] == 50_000


def test_the_analyses_share_their_sums_per_customer(spark, tiny_dir):
    location, out = _new_dir(), _new_dir()
    warehouse.refresh_warehouse(spark, tiny_dir, location, False).collect()
    wh = warehouse.read_warehouse(spark, location)
    results = jobs.standard_analyses(wh["fact_transactions"], wh["dim_customers"], wh["dim_products"])
    per_customer = ["cohort_retention", "repeat_purchase_rate", "order_intervals"]
    per_customer += ["customer_lifetime_value", "clv_by_segment", "high_value_profile"]
    for name in per_customer:
        assert not [f for f in results[name].inputFiles() if "fact_transactions" in f], name
    assert jobs.run_all_analyses(spark, location, out).count() == 12
    con = duck(tiny_dir)
    for module, names in ((revenue, ["monthly_revenue"]), (cohorts, per_customer[:3]), (clv, per_customer[3:])):
        for name in names:
            written = spark.read.parquet(os.path.join(out, name))
            assert rows_of(written) == sql_rows(con, getattr(module, f"{name.upper()}_SQL")), name


def test_entry_jobs(spark, tiny_dir):
    assert folder_queries.run_all_analyses(spark, tiny_dir).count() == 12
    assert folder_queries.dashboard_refresh(spark, tiny_dir).count() > 0


def test_csv_export_round_trips(spark, tiny_dir):
    out = _new_dir()
    raw = {n: tables.read_table(spark, tiny_dir, n) for n in schemas.RAW_TABLES}
    # Made-up awkward values: spaces, quotes, commas, a line break, accents, an empty string.
    odd = spark.createDataFrame(
        [("C1", '  "Mc, Donald"\nJr ', "North ", "", None)],
        "customer_id string, customer_name string, region string, segment string, acquisition_date date",
    )
    raw["retail_customers"] = raw["retail_customers"].unionByName(odd)
    counts = {r.table_name: r.row_count for r in csv_export.write_raw_csv(raw, out).collect()}
    back = csv_export.read_raw_csv(spark, out)
    for name, df in raw.items():
        assert counts[name] == df.count()
        assert rows_of(back[name]) == rows_of(df)
    # A second export replaces the first.
    csv_export.write_raw_csv({"retail_customers": odd}, out)
    assert csv_export.read_raw_csv(spark, out)["retail_customers"].count() == 1
