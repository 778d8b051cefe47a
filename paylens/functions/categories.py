"""Spending categories assigned from the whole normalised description."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category rules: a category and the exact normalised descriptions that map to it.
# "CAR INSURACE" is spelled so on purpose; "CAR INSURANCE" falls to the default.
CATEGORY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("SEGUROS", ("CAR INSURACE", "HOME INSURANCE", "LIFE INSURANCE")),
    ("OCIO", ("CINEMA", "RESTAURANT", "SHOPPING MALL", "SPORTS")),
    ("ARRENDAMIENTO", ("LEASING", "RENT")),
)
DEFAULT_CATEGORY = "NNN"
LEISURE = "OCIO"


def categorize(
    description: Column | str,
    rules: tuple[tuple[str, tuple[str, ...]], ...] = CATEGORY_RULES,
    default: str = DEFAULT_CATEGORY,
) -> Column:
    """Map a normalised description to its category by whole-string equality.

    A null description, extra words or inner punctuation give ``default``.
    """
    d = F.col(description) if isinstance(description, str) else description
    expr = None
    for label, values in rules:
        cond = d.isin(*values)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
