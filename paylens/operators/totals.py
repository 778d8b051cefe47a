"""Exact sums of money for every amount that a double can hold.

An amount counts as the decimal number that it prints as. It is split into a
tier, which stands for a range of magnitudes, and a part, its whole number of
that tier's units: 10^(9 * tier - 6). Parts of a tier add up exactly, in any
order, and so do stored parts of earlier sums. A group holds at most 72 tiers,
and usually one: all amounts below a billion with up to six decimals are in
tier 0. Only the final total is rounded, once, to the nearest double.

Tiers hold the sum of at least a hundred billion amounts of their largest size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "decimal(38,0)"
# Whole numbers below this are exact as doubles.
_EXACT = 2.0**53


def amount_tier_and_part(amount: Column | str) -> tuple[Column, Column]:
    """The tier of an amount and its part there; null for null, NaN and infinities."""
    c = F.col(amount) if isinstance(amount, str) else amount
    size = F.abs(c)
    millionths = F.rint(c * 1e6)
    usual = (size < 1e9) & (millionths / 1e6 == c)
    text = c.cast("string")
    power = F.split_part(text, F.lit("E"), F.lit(2)).try_cast("int")
    # Without a power, the text has up to 19 decimals below a thousand, and up to 13 above.
    tier = F.coalesce(F.floor((power - 10) / 9), F.when(size < 1e3, -2).otherwise(-1)).cast("int")
    shift = (F.coalesce(power, F.lit(0)) - tier * 9 + 6).cast("string")
    digits = F.concat(F.split_part(text, F.lit("E"), F.lit(1)), F.lit("E"), shift)
    part = F.when(usual, millionths.cast("long").cast("decimal(28,0)")).otherwise(digits.try_cast("decimal(28,0)"))
    return F.when(usual, 0).when(size < float("inf"), tier), part


def _decimal_text(parts: Column, sign: int) -> Column:
    """Carry and text of the sum of tiers times ``sign``; the text is right when the carry is not negative."""
    tiers = F.map_from_entries(parts)
    lowest, highest = F.array_min(F.map_keys(tiers)), F.array_max(F.map_keys(tiers))
    base = F.lit(10**9).cast("decimal(10,0)")

    def add(state: Column, tier: Column) -> Column:
        part = F.coalesce(F.try_element_at(tiers, tier), F.lit(0).cast(PART))
        number = (state["carry"] + part * F.lit(sign)).cast(PART)
        digit = F.pmod(number, base).cast("decimal(10,0)")
        return F.struct(
            ((number - digit) / base).cast(PART).alias("carry"),
            F.concat(F.lpad(digit.cast("string"), 9, "0"), state["text"]).alias("text"),
        )

    start = F.struct(F.lit(0).cast(PART).alias("carry"), F.lit("").alias("text"))
    power = F.concat(F.lit("E"), (lowest * 9 - 6).cast("string"))
    return F.aggregate(
        F.sequence(lowest, highest),
        start,
        add,
        lambda s: F.struct(s["carry"].alias("carry"), F.concat(s["carry"].cast("string"), s["text"], power).alias("text")),
    )


def total_of_parts(parts: Column) -> Column:
    """The sum of an array of (tier, part), each tier once, rounded to the nearest double; null when empty."""
    first = parts[0]["part"]
    usual = (F.size(parts) == 1) & (parts[0]["tier"] == 0) & (F.abs(first) < _EXACT)
    positive, negative = _decimal_text(parts, 1), _decimal_text(parts, -1)
    exact = F.when(positive["carry"] >= 0, positive["text"].cast("double")).otherwise(-negative["text"].cast("double"))
    return F.when(F.size(parts) == 0, None).when(usual, first.cast("double") / 1e6).otherwise(exact)


def sum_exactly(
    rows: DataFrame,
    by: Sequence[Column | str] = (),
    amount: Column | str = "amount",
    name: str = "total_spent",
    also: Mapping[str, tuple[Column, Callable[[str], Column]]] | None = None,
) -> DataFrame:
    """Exact total of ``amount`` per group of ``by``, null for groups without any amount.

    ``also`` names further aggregates, each with the function that merges its
    partial values, such as ``{"transactions": (F.count("*"), F.sum)}``.
    """
    also = also or {}
    tier, part = amount_tier_and_part(amount)
    partial = rows.groupBy(*by, tier.alias("_tier")).agg(
        F.sum(part).alias("_part"), *[first.alias(column) for column, (first, _) in also.items()]
    )
    keys = [F.col(f"`{column}`") for column in partial.columns[: len(by)]]
    entry = F.struct(F.col("_tier").alias("tier"), F.col("_part").alias("part"))
    merged = partial.groupBy(*keys).agg(
        F.collect_list(F.when(F.col("_part").isNotNull(), entry)).alias("_parts"),
        *[merge(column).alias(column) for column, (_, merge) in also.items()],
    )
    return merged.select(*keys, *also, total_of_parts(F.col("_parts")).alias(name))
