"""Console previews of tables, results and micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

PREVIEW_ROWS = 10


def preview(df: DataFrame, n: int = PREVIEW_ROWS) -> None:
    """Print the first ``n`` rows; only those rows reach the driver."""
    df.show(n, truncate=False)


def print_rows(df: DataFrame) -> None:
    """Print every row of ``df``; the driver holds one partition at a time."""
    print(" | ".join(df.columns))
    for row in df.toLocalIterator():
        print(" | ".join(map(str, row)))
