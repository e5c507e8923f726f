"""Approximate answers stay within their stated error of the exact ones."""

from pyspark.sql import functions as F

from martlake.operators import approx, etl
from martlake.sources import tables


def _fact(spark, folder):
    return etl.build_fact_transactions(tables.read_transactions(spark, folder))


def test_distinct_customers_within_five_percent(spark, sf_dir):
    fact = _fact(spark, sf_dir)
    exact = {r[0]: r[1] for r in fact.groupBy("year_month").agg(F.count_distinct("customer_id")).collect()}
    got = {r.year_month: r.approx_customers for r in approx.approx_unique_customers_by_month(fact).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, sf_dir):
    fact = _fact(spark, sf_dir)
    products = etl.build_dim_products(tables.read_products(spark, sf_dir))
    got = {r.category: r for r in approx.approx_order_value_quantiles(fact, products).collect()}
    rows = fact.join(products, "product_id").select("category", F.col("revenue").cast("double")).collect()
    by_cat = {}
    for c, v in rows:
        by_cat.setdefault(c, []).append(v)
    assert set(got) == set(by_cat)
    for c, values in by_cat.items():
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[c], name)
            at_or_below = sum(1 for x in values if x <= v) / n
            below = sum(1 for x in values if x < v) / n
            assert below - 0.01 <= q <= at_or_below + 0.01


def test_heavy_hitters(spark, sf_dir):
    fact = _fact(spark, sf_dir)
    n = fact.count()
    exact = {r[0]: r[1] for r in fact.groupBy("product_id").count().collect()}
    got = {r.product_id: r.approx_lines for r in approx.approx_top_products(fact).collect()}
    for pid, c in exact.items():
        if c >= 0.011 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * n
