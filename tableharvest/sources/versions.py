"""Stored tables whose every change is one numbered commit.

A table is a folder with two parts::

    data/write=<random name>/ Parquet files that one writer wrote
    commits/<number>.json     what the commit adds, and whether it replaces all before it

Rows count from the moment their commit file exists.  That file is created only if no
other writer holds the number, so of two writers that start from the same version one
wins and the other learns of it.  A writer that stops half-way leaves data that no
commit names, and nobody reads it.  Any later session continues from the last commit.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tableharvest.sources import files


class VersionConflict(RuntimeError):
    """Another writer changed the table after the version that a change was computed from."""


class VersionedTable:
    """A table under ``root``, which must be storage that all executors and later sessions share."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_by: tuple[str, ...] = ()):
        self.spark, self.root, self.schema, self.partition_by = spark, root.rstrip("/"), schema, partition_by

    def version(self) -> int:
        """The number of the last commit, 0 before the first."""
        return max((int(name.split(".")[0]) for name in files.list_names(f"{self.root}/commits") if name.endswith(".json")), default=0)

    def read(self, version: int | None = None) -> DataFrame:
        """The rows as of ``version`` (the last one by default); none before the first commit."""
        folders: list[str] = []
        for number in range(version if version is not None else self.version(), 0, -1):
            commit = json.loads(files.read_small(f"{self.root}/commits/{number:012d}.json"))
            folders.append(f"{self.root}/data/write={commit['data']}")
            if commit["replaces"]:
                break
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data").parquet(*folders).select(*self.schema.names)

    def append(self, rows: DataFrame, computed_from: int | None = None) -> int:
        """Add ``rows`` and return the new version.

        Rows that follow from the table's own content name the version that they were
        ``computed_from``; if it is no longer the last one, ``VersionConflict`` is raised
        and nothing is added.
        """
        return self._commit(rows, False, computed_from)

    def replace(self, rows: DataFrame, computed_from: int | None = None) -> int:
        """Put ``rows`` in place of all earlier ones; older versions stay readable.  See ``append`` for ``computed_from``."""
        return self._commit(rows, True, computed_from)

    def _commit(self, rows: DataFrame, replaces: bool, computed_from: int | None) -> int:
        name = uuid.uuid4().hex
        writer = rows.select(*self.schema.names).write
        (writer.partitionBy(*self.partition_by) if self.partition_by else writer).parquet(f"{self.root}/data/write={name}")
        number = (self.version() if computed_from is None else computed_from) + 1
        entry = json.dumps({"data": name, "replaces": replaces})
        while not files.create_once(self.spark, f"{self.root}/commits/{number:012d}.json", entry):
            if computed_from is not None:
                raise VersionConflict(f"{self.root} has moved on from version {computed_from}")
            number += 1
        return number
