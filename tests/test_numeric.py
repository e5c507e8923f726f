"""Exact rounding of ratios against Python's decimal module."""

import decimal
import random

import pytest

from martlake.functions import numeric as N
from martlake.operators.etl import profit_margin

D = decimal.Decimal
decimal.getcontext().prec = 80


def _expected(n, d, scale, mode):
    if d == 0:
        return None
    rounding = decimal.ROUND_HALF_UP if mode == N.HALF_UP else decimal.ROUND_HALF_EVEN
    return (D(n) / D(d)).quantize(D(1).scaleb(-scale), rounding=rounding)


def _cases(seed=5, count=4000):
    rng = random.Random(seed)
    rows = [(D("1.25"), D("0.50")), (D("-1.25"), D("0.50")), (D("1.00"), D("800.00")), (D("0.00"), D("0.00"))]
    for _ in range(count):
        k = rng.choice([2, 6, 12, 15])
        a = D(rng.randint(-(10**k), 10**k)).scaleb(-2)
        b = D(rng.choice([0, rng.randint(-(10**k), 10**k), rng.randint(1, 500)])).scaleb(-2)
        rows.append((a, b))
    return rows


@pytest.mark.parametrize("mode", [N.HALF_UP, N.HALF_EVEN])
@pytest.mark.parametrize("scale", [0, 1, 2])
def test_rounded_ratio_is_exact(spark, mode, scale):
    rows = _cases()
    df = spark.createDataFrame(rows, "a decimal(18,2), b decimal(18,2)")
    got = df.select(N.rounded_ratio("a", "b", scale, mode, num_scale=2, den_scale=2, factor=100).alias("r")).collect()
    for (a, b), r in zip(rows, got):
        assert r.r == _expected(a * 100, b, scale, mode), (a, b)


def test_profit_margin_is_exact_including_huge_revenue(spark):
    rng = random.Random(9)
    rows = _cases(seed=11)
    # Near-ties and revenue beyond the one-division bound.
    for _ in range(500):
        r = D(rng.randint(10**15, 10**17)).scaleb(-2)
        rows.append((r / 8 + D("0.01"), r))
        rows.append((D(rng.randint(-(10**17), 10**17)).scaleb(-2), r))
    rows = [(a.quantize(D("0.01")), b.quantize(D("0.01"))) for a, b in rows]
    df = spark.createDataFrame(rows, "profit decimal(18,2), revenue decimal(18,2)")
    got = df.select(profit_margin().alias("m")).collect()
    for (p, r), m in zip(rows, got):
        assert m.m == _expected(p * 100, r, 2, N.HALF_EVEN), (p, r)
