"""Column expressions shared by every job; all run inside the JVM."""

from paylens.functions.categories import CATEGORY_RULES, DEFAULT_CATEGORY, LEISURE, categorize
from paylens.functions.location import nest_location
from paylens.functions.numbers import finite_or_null, parse_account, parse_decimal
from paylens.functions.text import normalize_text
from paylens.functions.times import parse_time

__all__ = [
    "CATEGORY_RULES",
    "DEFAULT_CATEGORY",
    "LEISURE",
    "categorize",
    "finite_or_null",
    "nest_location",
    "normalize_text",
    "parse_account",
    "parse_decimal",
    "parse_time",
]
