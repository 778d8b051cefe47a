"""Descriptions that nearly meet a category rule. All descriptions are made up for this test."""

from __future__ import annotations

from paylens.functions.categories import categorize
from paylens.plans.gaps import find_gaps

FOUND = {
    "CAR INSURANCE": ("CAR INSURACE", "SEGUROS", 1),
    "RESTAURANT, ORDER": ("RESTAURANT", "OCIO", 0),
    "RENT 2009": ("RENT", "ARRENDAMIENTO", 0),
    "RENTS-" + "X" * 50_000: ("RENT", "ARRENDAMIENTO", 1),
    "CINÉMA": ("CINEMA", "OCIO", 1),
    "SHOPPING-MALL": ("SHOPPING MALL", "OCIO", 1),
    "SPORT\nCLUB": ("SPORTS", "OCIO", 1),
}
OTHERS = ["RENTED", "RENTAL CAR", "THE CINEMA", "GROCERIES", "-", "CINEMA", "", None]


def test_near_misses_are_found_with_their_money(spark):
    rows = [(text, amount) for text in [*FOUND, *OTHERS] for amount in (0.1, 0.2, None)]
    tx = spark.createDataFrame(rows, "description string, amount double").withColumn("category", categorize("description"))
    found = {row.description: tuple(row)[1:] for row in find_gaps(tx).collect()}
    assert found == {text: (*expected, 3, 0.3) for text, expected in FOUND.items()}


def test_no_transactions_have_no_gaps(spark):
    assert find_gaps(spark.createDataFrame([], "description string, amount double, category string")).isEmpty()
