"""Rendering metric rows as topic messages: JSON objects or tuple text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# ISO-8601 local date-time, with a fraction only when the time has one.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def json_value(*columns: str) -> Column:
    """A JSON object of the named columns (timestamps as ISO-8601 text, nulls omitted)."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"timestampNTZFormat": JSON_TIMESTAMP_FORMAT})


def tuple_text(col: Column) -> Column:
    """Text of one tuple element: a null becomes ``null``; nothing is quoted or escaped.

    Doubles use Java's shortest round-trip form (``1.25E7``, ``4350.5``, ``80.0``),
    which is what a cast to string produces.
    """
    return F.coalesce(col.cast("string"), F.lit("null"))


def tuple_of(*parts: Column) -> Column:
    """``(a,b,...)`` from already rendered parts."""
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
