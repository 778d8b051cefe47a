"""Text clean-up for names, cities, card brands and descriptions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: space, tab, line breaks and other controls.
EDGE_CHARS = "".join(chr(c) for c in range(0x21))


def normalize_text(col: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends, upper-case, and turn empty text into null.

    Spark's plain ``trim`` only removes spaces, so tabs around a name would make
    a second customer; trimming the whole control range makes ``' Ana\\t'``,
    ``'ana'`` and ``'ANA'`` one value. Idempotent.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.upper(F.btrim(c, F.lit(EDGE_CHARS))), F.lit(""))
