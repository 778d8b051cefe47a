"""Stored tables that grow by whole steps: what counts is settled by one last file.

A step writes its rows into folders of its own, and then an entry in the
ledger, which is a single small file. Without that entry the rows do not
exist for any reader, so a stop between any two writes loses nothing and
counts nothing twice: the step is simply done again under a new name.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paylens.sources.tables import path_exists


@dataclass
class Ledger:
    """A ledger with entries of the columns ``ddl``, and the tables it settles, all under ``root``."""

    spark: SparkSession
    root: str
    ddl: str

    def entries(self) -> DataFrame:
        """Every entry, with the step that made it."""
        return self._read("ledger", self.ddl)

    def table(self, name: str, ddl: str) -> DataFrame:
        """The rows of a table from all steps that were finished."""
        done = self.entries().select("step").distinct()
        return self._read(name, ddl).join(done, "step", "left_semi").drop("step")

    def new_step(self) -> str:
        """A name that no other step has."""
        return f"step-{uuid.uuid4().hex}"

    def write(self, step: str, name: str, rows: DataFrame) -> DataFrame:
        """Add rows to a table, and return them as stored; they count once the step is finished."""
        path = f"{self.root}/{name}/step={step}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def finish(self, step: str, entries: DataFrame) -> None:
        """Enter a step, which makes its rows count. The entries must be few, as they are written as one file.

        Only finished entries come together in one task; whatever they are computed from stays spread over many.
        """
        entries.repartition(1).write.parquet(f"{self.root}/ledger/step={step}")

    def _read(self, name: str, ddl: str) -> DataFrame:
        path, full = f"{self.root}/{name}", f"{ddl}, step string"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(path)


def missing_from(rows: DataFrame, known: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose key is not in ``known``."""
    return rows.join(known.select(*key).distinct(), list(key), "left_anti").select(*rows.columns)
