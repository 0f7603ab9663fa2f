"""Property tests on generated inputs: the multiset difference equals a
Counter difference, and price sums equal exact decimal sums."""

from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.functions.money import price_sum, to_amount
from marketlens.operators.reconcile import table_diff

ROW = st.tuples(st.sampled_from(["a", "b", "İ", " a", None]), st.one_of(st.none(), st.integers(0, 3)))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(actual=st.lists(ROW, max_size=12), expected=st.lists(ROW, max_size=12))
def test_table_diff_is_counter_difference(spark, actual, expected):
    schema = "k string, v int"
    got = {(r.k, r.v, r.side): r.copies for r in table_diff(spark.createDataFrame(actual, schema), spark.createDataFrame(expected, schema)).collect()}
    a, e = Counter(actual), Counter(expected)
    want = {(*row, "actual_only"): n for row, n in (a - e).items()}
    want.update({(*row, "expected_only"): n for row, n in (e - a).items()})
    assert got == want


PRICE = st.decimals(min_value=0, max_value=5000, places=7, allow_nan=False, allow_infinity=False)


@SETTINGS
@given(prices=st.lists(st.one_of(st.none(), PRICE), max_size=30))
def test_price_sum_is_exact(spark, prices):
    df = spark.createDataFrame([(None if p is None else float(p),) for p in prices], "price double")
    got = df.agg(to_amount(price_sum("price")).alias("s")).collect()[0].s
    known = [p for p in prices if p is not None]
    assert got == (float(sum(known, Decimal(0))) if known else None)


def test_small_and_unusable_prices(spark):
    def total(prices):
        return spark.createDataFrame([(p,) for p in prices], "price double").agg(to_amount(price_sum("price")).alias("s")).first().s

    assert total([0.0004] * 10) == 0.004
    assert total([1.5, float("nan"), float("inf"), None]) == 1.5
    assert total([float("nan")]) is None
