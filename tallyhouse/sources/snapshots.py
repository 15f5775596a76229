"""Versioned outputs that are replaced atomically, such as reports, models and streaming totals."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.errors import InputError
from tallyhouse.sources.files import read_metadata, write_note


@dataclass(frozen=True)
class Snapshot:
    """One version of an output, stored as a folder of named Parquet tables."""

    spark: SparkSession
    path: str
    version: int
    schemas: dict[str, Any] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read a table from this snapshot."""
        if name not in self.schemas:
            raise InputError(
                f"{self.path} has no {name}, only {', '.join(sorted(self.schemas))}."
            )
        schema = StructType.fromJson(self.schemas[name])
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table to this snapshot and read it back."""
        df.write.mode("overwrite").parquet(f"{self.path}/{name}")
        self.schemas[name] = df.schema.jsonValue()
        return self.read(name)


class SnapshotStore:
    """Snapshot storage that alternates between a ``blue`` and a ``green`` folder.

    A new version is written to the inactive folder and committed by writing its manifest.
    A failure at any point therefore leaves the previous version intact. This also avoids renames,
    which aren't atomic on object stores. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._folders = (f"{root}/blue", f"{root}/green")

    def current(self) -> Snapshot | None:
        """Return the latest committed snapshot, or None if there is none."""
        committed = [
            Snapshot(self._spark, folder, **manifest)
            for folder in self._folders
            if (manifest := read_metadata(self._spark, f"{folder}/_manifest"))
        ]
        return max(committed, key=lambda snapshot: snapshot.version, default=None)

    def read(self, name: str) -> DataFrame:
        """Read a table from the current snapshot."""
        current = self.current()
        if current is None:
            raise InputError(f"Nothing has been published at {self._root} yet.")
        return current.read(name)

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[Snapshot]:
        """Yield a new snapshot to write to, and commit it if the block exits without error.

        ``version`` must be greater than the current version, and defaults to the next number.
        """
        current = self.current()
        inactive = next(
            folder for folder in self._folders if not current or folder != current.path
        )
        if version is None:
            version = current.version + 1 if current else 0
        snapshot = Snapshot(self._spark, inactive, version)
        yield snapshot
        manifest = {"version": version, "schemas": snapshot.schemas}
        write_note(self._spark, f"{inactive}/_manifest", manifest)
