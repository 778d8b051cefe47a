"""Ranges of doc_id that hold about as many documents each, for jobs that need documents in order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def doc_bounds(docs: DataFrame) -> list[float]:
    """First doc_id of every range but the first; there are as many ranges as shuffle partitions.

    Only the ids are read, and the driver gets one number per range. Unlike a
    range partitioner's own sampling, this does not run the steps before the
    shuffle twice.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if parts < 2:
        return []
    return sorted(set(docs.stat.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)))


def parts_of(doc_ids: pa.Array, bounds: list[float]) -> np.ndarray:
    """Number of the range of each id."""
    return np.searchsorted(np.array(bounds), doc_ids.to_numpy(zero_copy_only=False), side="right")
