"""A merge-on-read table with one row per key, where each batch writes only its upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.ranking import keep_last

_BATCH_COLUMN = "_batch"


class ChangeLog:
    """A change log with one folder per batch. Retrying a batch overwrites its changes.

    Every ``period``-th batch also writes a full snapshot as of the previous batch, so a read scans
    at most ``period`` change folders. Folders that reads no longer need are reused.
    """

    def __init__(
        self, spark: SparkSession, root: str, key: str, period: int = 64
    ) -> None:
        self._spark = spark
        self._root = root
        self._key = key
        self._period = period

    def record(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """Write a batch's changed rows and read them back."""
        if batch_id and batch_id % self._period == 0:
            snapshot_df = self.latest(self.versions(batch_id - 1, changes))
            self._write(snapshot_df, batch_id - 1, self._whole_before(batch_id))
        self._write(changes, batch_id, self._changes_of(batch_id))
        return self._spark.read.schema(changes.schema).parquet(
            self._changes_of(batch_id)
        )

    def versions(self, batch_id: int, template_df: DataFrame) -> DataFrame:
        """Read row versions, including the latest for each key as of ``batch_id``.

        ``template_df`` supplies the schema. Filter to the keys of interest, then apply ``latest``.
        """
        start = max(0, batch_id - batch_id % self._period)
        folders = [self._changes_of(batch) for batch in range(start, batch_id + 1)]
        folders += [self._whole_before(start)] if start else []
        schema = template_df.withColumn(_BATCH_COLUMN, lit(0).cast("bigint")).schema
        return self._spark.read.schema(schema).parquet(*folders)

    def latest(self, versions: DataFrame) -> DataFrame:
        """Return the latest version for each key."""
        return keep_last(versions, self._key, _BATCH_COLUMN).drop(_BATCH_COLUMN)

    def _write(self, df: DataFrame, batch_id: int, folder: str) -> None:
        df.withColumn(_BATCH_COLUMN, lit(batch_id).cast("bigint")).write.parquet(
            folder, "overwrite"
        )

    def _changes_of(self, batch_id: int) -> str:
        return f"{self._root}/changes-{batch_id % (2 * self._period)}"

    def _whole_before(self, batch_id: int) -> str:
        return f"{self._root}/whole-{batch_id // self._period % 2}"
