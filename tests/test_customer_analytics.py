"""Pairs, scores, forecasts and groups of customers: plain versions on rows made up here, and held-out periods."""

import datetime as dt
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake import session
from martlake.functions.quantiles import values_at_ranks
from martlake.operators import affinity, churn, clv_forecast, etl, forecast, recommendations, segments
from martlake.session import checkpointed
from martlake.sources import tables


@pytest.fixture(scope="module")
def retail(spark, sf_dir):
    fact = checkpointed(etl.build_fact_transactions(tables.read_transactions(spark, sf_dir)))
    customers = checkpointed(etl.build_dim_customers(tables.read_customers(spark, sf_dir)))
    return fact, customers, etl.build_dim_products(tables.read_products(spark, sf_dir))


def test_pairs_of_a_buyer_of_everything(spark, monkeypatch):
    monkeypatch.setattr(affinity, "BLOCK", 7)
    rng = random.Random(1)
    products = [f"P{i:02}" for i in range(60)]
    baskets = {f"C{i}": set(rng.choices(products, weights=range(60, 0, -1), k=rng.randrange(1, 12))) for i in range(200)}
    baskets["all"] = set(products)
    bought = [(c, p) for c, basket in baskets.items() for p in basket for _ in range(rng.randrange(1, 3))]
    found = affinity.product_affinity(spark.createDataFrame(bought, "customer_id string, product_id string"), 0.02).collect()
    single = Counter(p for basket in baskets.values() for p in basket)
    both = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    expected = {}
    for (a, b), n in both.items():
        if n * 50 >= len(baskets):
            expected[a, b], expected[b, a] = (single[a], n), (single[b], n)
    assert {(r.product_id, r.also_bought): (r.buyers, r.both_buyers) for r in found} == expected
    for r in found:
        assert r.confidence == pytest.approx(r.both_buyers / r.buyers)
        assert r.lift == pytest.approx(r.both_buyers * len(baskets) / r.buyers / single[r.also_bought])


@pytest.mark.parametrize(("front", "few"), [(1000, 100_000), (12, 100_000), (12, 0)])
def test_offers_to_buyers_of_little_and_of_almost_everything(spark, monkeypatch, front, few):
    monkeypatch.setattr(recommendations, "FRONT", front)
    monkeypatch.setattr(session, "FEW", few)
    rng = random.Random(4)
    products = [None, *(f"P{i:02}" for i in range(30))]
    baskets = {f"C{i}": set(rng.choices(products, weights=[9, *range(30, 0, -1)], k=rng.randrange(1, 9))) for i in range(1500)}
    baskets |= {"most": set(products[3:]), "half": set(products[:16]), "all": set(products), None: {None, *products[5:28]}}
    bought = [(c, p) for c, basket in baskets.items() for p in basket for _ in range(rng.randrange(1, 3))]
    fact = spark.createDataFrame(bought, "customer_id string, product_id string")
    buyers = Counter(p for basket in baskets.values() for p in basket)
    both = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket - {None}), 2))
    links = {}
    for (a, b), n in both.items():
        if n * 1000 >= len(baskets) - 1:
            links[a, b], links[b, a] = Fraction(n, buyers[a]), Fraction(n, buyers[b])
    expected = set()
    for customer, basket in baskets.items():
        offers = []
        for product in set(products) - basket:
            reasons = [(-links[p, product], p) for p in basket if (p, product) in links and customer]
            share, because_of = min(reasons, default=(0, None))
            offers.append((share, -buyers[product], product or "", product, because_of))
        expected |= {(customer, i, *offer[3:]) for i, offer in enumerate(sorted(offers, key=lambda x: x[:3])[:4], 1)}
    found = recommendations.product_recommendations(fact, 4)
    assert {(r.customer_id, r.rank, r.product_id, r.because_of) for r in found.collect()} == expected
    if front == 1000:  # once dealt out by customer, candidates don't move again
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"hashpartitioning\(customer_id#\d+, product_id", plan)


def test_values_at_ranks(spark):
    rng = random.Random(2)
    columns = {
        "a": [rng.randrange(-5, 5) for _ in range(999)],
        "b": [rng.choice([1, 10**15, -(10**17), rng.randrange(10**12)]) for _ in range(999)],
        "c": [7] * 999,
    }
    rows = spark.createDataFrame(list(zip(*columns.values())), "a long, b long, c long").repartition(5)
    ranks = [1, 2, 333, 500, 998, 999]
    assert values_at_ranks(rows, dict.fromkeys(columns, ranks)) == {c: [sorted(v)[r - 1] for r in ranks] for c, v in columns.items()}


def test_revenue_forecast_beats_last_year_and_ignores_the_future(retail):
    fact, _, products = retail
    rows = forecast.revenue_forecast(fact, products).collect()
    assert len(rows) == 12 * len({r.category for r in rows}) and all(r.forecast >= 0 for r in rows)
    past = {(r.category, r.month): float(r.revenue) for r in forecast.monthly_category_revenue(fact, products).collect()}
    last_year = error = 0.0
    for r in rows:
        month = dt.date.fromisoformat(f"{r.year_month}-01")
        last_year += abs(past.get((r.category, month.replace(year=month.year - 1)), 0.0) - float(r.revenue or 0))
        error += abs(r.forecast - float(r.revenue or 0))
    assert error < last_year
    later = F.when(F.col("order_date") >= "2023-01-01", F.col("revenue") * 9).otherwise(F.col("revenue"))
    changed = forecast.revenue_forecast(fact.withColumn("revenue", later.cast("decimal(18,2)")), products).collect()
    assert {(r.category, r.year_month): r.forecast for r in changed} == pytest.approx({(r.category, r.year_month): r.forecast for r in rows})


def test_customer_forecast_beats_last_year(retail):
    fact, customers, _ = retail
    year = F.year("order_date")
    actual = fact.groupBy("customer_id").agg(
        F.sum(F.when(year == 2022, F.col("revenue"))).cast("double").alias("before"),
        F.sum(F.when(year == 2023, F.col("revenue"))).cast("double").alias("after"),
    )
    predicted = clv_forecast.clv_forecast(fact, customers, "2022-12-31").join(actual, "customer_id").fillna(0.0).collect()
    assert sum(abs(r.expected_revenue - r.after) for r in predicted) < 0.95 * sum(abs(r.before - r.after) for r in predicted)
    # The expected number of orders is right on the whole, too.
    before = fact.where(year.between(2021, 2022)).select("customer_id").distinct()
    orders = fact.where(year == 2023).join(before, "customer_id", "left_semi").count()
    assert sum(r.expected_orders for r in predicted) == pytest.approx(orders, rel=0.15)


def test_purchase_model_on_made_up_customers():
    """Customers who order at different rates and stop at some time; the third year is predicted from the first two."""
    rng = np.random.default_rng(3)
    histories, later = Counter(), 0
    for _ in range(20_000):
        rate, leaves = rng.gamma(1.5, 1 / 3), rng.beta(1, 12)
        orders = rng.poisson(rate, 36) * np.cumprod(rng.random(36) > leaves)
        past = np.flatnonzero(orders[:24])
        histories[24, int(past[-1]) + 1 if len(past) else 0, int(orders[:24].sum())] += 1
        later += orders[24:].sum()
    months, last, orders, count = np.array([(*h, n) for h, n in histories.items()]).T
    model = clv_forecast.PurchaseModel(clv_forecast.fit(months, last, orders, count))
    assert count @ model.expected(months, last, orders) == pytest.approx(later, rel=0.05)


def test_churn_on_a_later_period(retail):
    fact, customers, _ = retail
    at = dt.date(2023, 6, 30)
    scores = churn.churn_propensity(fact, customers, str(at))
    rows = scores.join(churn.returned(fact, at), "customer_id", "left").collect()
    gone = [r.churn_probability for r in rows if r.returned is None]
    stayed = [r.churn_probability for r in rows if r.returned]
    assert sum(a > b for a in gone for b in stayed[::7]) / (len(gone) * len(stayed[::7])) > 0.6
    assert sum(r.churn_probability for r in rows) == pytest.approx(len(gone), rel=0.15)
    # Nothing after the day takes part.
    again = churn.churn_propensity(fact.where(F.col("order_date") <= F.lit(at)), customers, str(at)).collect()
    assert {r.customer_id: round(r.churn_probability, 6) for r in again} == {r.customer_id: round(r.churn_probability, 6) for r in rows}


def test_planted_groups_are_found_on_any_layout(spark):
    rng = random.Random(5)
    rows, group = [], {}
    for i in range(300):
        kind = i % 3
        orders, price, days = ((40, 900, 5), (3, 20, 20), (4, 5000, 500))[kind]
        for _ in range(orders + rng.randrange(2)):
            day = dt.date(2023, 12, 31) - dt.timedelta(days + rng.randrange(4))
            rows.append((f"C{i}", day, price + rng.randrange(9)))
        group[f"C{i}"] = kind
    rows.append(("C0", dt.date(1900, 1, 1), 5))
    fact = spark.createDataFrame(rows, "customer_id string, order_date date, revenue int")
    results = [segments.customer_segments(fact.repartition(n), 3).collect() for n in (1, 6)]
    assert sorted(results[0]) == sorted(results[1])
    assert len({(group[r.customer_id], r.cluster) for r in results[0]}) == 3
    assert {r.cluster for r in results[0] if group[r.customer_id] == 0} == {1}


def test_no_orders(spark, retail):
    fact, customers, products = retail
    none = fact.limit(0)
    assert recommendations.product_recommendations(none).count() == 0
    assert affinity.product_affinity(none).count() == forecast.revenue_forecast(none, products).count() == 0
    assert segments.customer_segments(none).count() == churn.churn_propensity(none, customers).count() == 0
    assert clv_forecast.clv_forecast(none, customers).count() == 0
