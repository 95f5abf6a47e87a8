"""Properties over generated inputs: exact, partition-independent totals and half-to-even key rounding."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from cellarbook.functions.keys import int_key
from cellarbook.operators.revenue import revenue_total

prices = st.one_of(st.none(), st.integers(min_value=-50_000, max_value=90_000).map(lambda c: c / 100))
units = st.one_of(st.none(), st.integers(min_value=-5, max_value=2_000).map(float))


def exact_total(rows) -> float:
    total = Decimal(0)
    for price, qty in rows:
        if price is None:
            continue
        revenue = price * (qty if qty is not None else 0.0)
        total += Decimal(repr(revenue)).quantize(Decimal("1e-10"), rounding=ROUND_HALF_UP)
    return float(total.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(prices, units), max_size=40))
def test_total_is_exact_and_partition_independent(spark, rows):
    df = spark.createDataFrame(rows, "price double, qty double").selectExpr(
        "price * coalesce(qty, 0.0) AS chiffre_affaires"
    )
    one = revenue_total(df.coalesce(1)).collect()[0][0]
    many = revenue_total(df.repartition(5)).collect()[0][0]
    assert one == many == exact_total(rows)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=-2_000_000, max_value=2_000_000).map(lambda v: v / 4), min_size=1, max_size=30))
def test_int_key_rounds_half_to_even(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k double")
    got = [r[0] for r in df.select(int_key("k")).collect()]
    assert got == [round(k) for k in keys]
