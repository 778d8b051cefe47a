"""Totals with expected values written by hand: tiny, huge and cancelling amounts."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from paylens.operators.metrics import card_spend_by_city, category_totals, top_customers
from paylens.operators.totals import sum_exactly

TX = "customer string, amount double, category string, card_type string, location struct<city:string>"


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([4e-7, 4e-7, 1.0], 1.0000008),
        ([1e25, 1.0], 1e25),
        ([1e25, -1e25, 0.25], 0.25),
        ([0.1, 0.2], 0.3),
        ([13.5, -13.5], 0.0),
        ([9e16, 9e16, 0.5], 1.8e17),
        ([1e300, 2.0], 1e300),
        ([1.7e308, 1.0, -1.7e308], 1.0),
        ([123456789.01] * 3, 370370367.03),
        ([1e-20], 1e-20),
        ([5e-324, 5e-324], 1e-323),
        ([1e27, 1.0, -1e27, 1e-9], 1.000000001),
        ([-1e28, 3e-5, -2.5], -1e28),
        ([-1e20, 0.25, 1e20, -0.75], -0.5),
        ([None, 2.0], 2.0),
        ([None], None),
    ],
)
def test_total_is_exact_and_rounded_once(spark, amounts, total):
    rows = spark.createDataFrame([(a,) for a in amounts], "amount double")
    assert sum_exactly(rows).first().total_spent == total
    assert sum_exactly(rows.orderBy("amount").coalesce(1)).first().total_spent == total


def test_all_metrics_of_money_use_the_exact_total(spark):
    rows = [("ANA", a, "OCIO", "VISA", ("PORTO",)) for a in (4e-7, 4e-7, 1.0)] + [("EVA", 1e25, "NNN", "VISA", None)]
    tx = spark.createDataFrame(rows, TX)
    assert [tuple(r) for r in top_customers(tx).collect()] == [("EVA", 1e25), ("ANA", 1.0000008)]
    assert {r.city: r.total_spent for r in card_spend_by_city(tx).collect()} == {"PORTO": 1.0000008, None: 1e25}
    assert {r.category: r.total_spent for r in category_totals(tx).collect()} == {"OCIO": 1.0000008, "NNN": 1e25}


def test_totals_equal_sums_of_fractions(spark):
    chance = random.Random(5)
    groups = {
        g: [chance.choice((-1, 1)) * chance.random() * 10.0 ** chance.randint(low, high) for _ in range(60)]
        for g, (low, high) in enumerate([(-320, 300), (-4, 8), (8, 30), (-30, -2), (0, 3), (15, 18)])
    }
    rows = spark.createDataFrame([(g, a) for g, amounts in groups.items() for a in amounts], "g int, amount double")
    found = {r.g: r.total_spent for r in sum_exactly(rows.repartition(5), ["g"]).collect()}
    printed = rows.selectExpr("g", "cast(amount AS string) AS text").collect()
    assert found == {g: float(sum(Fraction(r.text) for r in printed if r.g == g)) for g in groups}
