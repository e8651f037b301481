"""A table made of saved pieces, each of which counts wholly or not at all.

A piece is first written to a folder of its own.  Only then does one small file in
the log name that folder, so a run that stops in between leaves the table as it
was.  Every piece has a name, and a name counts once: a job that runs again under
the same name finds its piece saved and adds nothing.

The pieces can be the chunks of a long job, the loads of a queue, or successive
versions of one table.  One job at a time may add to a log.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FILE_ROWS = 50_000
_ENTRY = "number bigint, name string, folder string"


class TableLog:
    """The pieces saved under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folders(self) -> dict[str, str]:
        """The folder of every piece by name, in the order they were added."""
        try:
            entries = self.spark.read.schema(_ENTRY).parquet(f"{self.root}/log").collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {e["name"]: e["folder"] for e in sorted(entries, key=lambda e: e["number"])}

    def register(self, name: str, folder: str) -> None:
        """Add the Parquet ``folder`` that some other job wrote, unless ``name`` is taken."""
        known = self.folders()
        if name not in known:
            self._enter(len(known) + 1, name, folder)

    def _enter(self, number: int, name: str, folder: str) -> None:
        entry = self.spark.range(0, 1, 1, 1).select(
            F.lit(number).cast("bigint").alias("number"), F.lit(name).alias("name"), F.lit(folder).alias("folder"))
        entry.write.mode("append").parquet(f"{self.root}/log")

    def _new_folder(self) -> str:
        return f"{self.root}/pieces/{uuid.uuid4().hex}"

    def add(self, name: str, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Save ``rows`` as the piece ``name``, unless it is saved already; returns the saved piece.

        With ``by``, rows with one value of that column can be read without opening the others' files.
        """
        folder = self.folders().get(name)
        if folder is None:
            folder = self._new_folder()
            # Rows of one value may be many: several files let several tasks read them.
            (rows.write if by is None else rows.write.partitionBy(by).option("maxRecordsPerFile", _FILE_ROWS)).parquet(folder)
            self.register(name, folder)
        return (self.spark.read if by is None else self.spark.read.schema(rows.schema)).parquet(folder)

    def add_each(self, pieces: Iterable[tuple[str, DataFrame]]) -> None:
        """Save new (name, rows) pieces one after the other, each before the next is asked for.

        The log is read once, so a piece costs the same however many there are.
        """
        for number, (name, rows) in enumerate(pieces, len(self.folders()) + 1):
            folder = self._new_folder()
            rows.write.parquet(folder)
            self._enter(number, name, folder)

    def read(self) -> DataFrame:
        """The rows of all pieces together."""
        return self.spark.read.parquet(*self.folders().values())

    def latest(self) -> DataFrame:
        """The piece added last: the current version, where each piece replaces the one before."""
        return self.spark.read.parquet(list(self.folders().values())[-1])
