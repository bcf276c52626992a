"""Stored tables that change together.

Each table is a set of parts, folders that are written once and never changed.  A commit names
the parts of all tables; readers use those of the latest commit.  So a job that stops half-way
leaves every table as it was, unchanged rows are never written again, and readers never see one
table's new rows next to another's old ones.  One writer at a time is assumed.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from newslens import storage


class Warehouse:
    """The tables under ``root`` as of the latest commit, and changes that aren't committed yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.parts: dict[str, list[str]] = {}
        latest, self.version = storage.latest_snapshot(spark, posixpath.join(root, "commits"))
        if latest is not None:
            for row in latest.orderBy("table_name", "part").collect():
                self.parts.setdefault(row["table_name"], []).append(row["part"])

    def read(self, table: str) -> DataFrame | None:
        """The table's rows; None while it has none."""
        paths = [posixpath.join(self.root, part) for part in self.parts.get(table, ())]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, table: str, rows: DataFrame, replace: bool = False) -> DataFrame | None:
        """Stores ``rows`` as a new part, instead of all others with ``replace``; returns them as
        stored, None if there are none.  Others see the part after the next commit."""
        part = posixpath.join(table, f"part-{uuid.uuid4().hex}")
        stored = storage.materialize(rows, table, path=posixpath.join(self.root, part))
        if replace:
            self.parts[table] = []
        if stored.isEmpty():
            return None
        self.parts.setdefault(table, []).append(part)
        return stored

    def commit(self) -> None:
        """Makes all changes visible at once."""
        rows = [(table, part) for table, parts in self.parts.items() for part in parts]
        named = self.spark.createDataFrame(rows, "table_name string, part string").coalesce(1)
        self.version += 1
        storage.write_parquet(named, posixpath.join(self.root, "commits", f"{storage.VERSION_COLUMN}={self.version}"))
