"""Lenient parsing of export times such as ``1/2/09 6:17`` into minute timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year hour:minute, optional :seconds, white space allowed around the text.
_TIME_PATTERN = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})\s+(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?\s*$"
_WHITE_SPACE = " \t\n\x0b\f\r"

# Two-digit years below this pivot are 20yy, the others 19yy.
TWO_DIGIT_YEAR_PIVOT = 50


def parse_time(col: Column | str) -> Column:
    """Parse ``M/d/yy H:mm`` leniently into a ``TIMESTAMP_NTZ`` on a whole minute.

    One or two digits for month, day, hour and minute, two or four for the
    year; trailing seconds are accepted (0-59) and dropped. Anything else, and
    dates or times that do not exist, give null rather than rolling over.
    No time zone is applied.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.when(c.rlike(_TIME_PATTERN), F.split(F.btrim(c, F.lit(_WHITE_SPACE)), r"[/:\s]+"))
    # As the one element of an array, the parts are split once and then read by position.
    return F.get(F.transform(F.array(parts), _timestamp), F.lit(0))


def _timestamp(parts: Column) -> Column:
    """The whole minute that month, day, year, hour, minute and perhaps seconds name; null if there is none."""
    month, day, year, hour, minute, seconds = (F.get(parts, F.lit(i)).cast("int") for i in range(6))
    century = F.when(F.length(F.get(parts, F.lit(2))) == 4, 0).when(year < TWO_DIGIT_YEAR_PIVOT, 2000).otherwise(1900)
    ts = F.try_make_timestamp_ntz(year + century, month, day, hour, minute, F.lit(0))
    return F.when(F.coalesce(seconds, F.lit(0)) < 60, ts)
