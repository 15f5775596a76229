"""Stream Parquet files from a landing folder, and replay stored tables through it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.batches import split_into_batches
from tallyhouse.operators.cleaning import coerce_timestamp_column
from tallyhouse.session import settings
from tallyhouse.streaming.job import StreamJob

# Each state partition commits files in every batch, so small tables should use few partitions.
_MIN_ROWS_PER_PARTITION = 50_000
_MAX_ROWS_PER_PARTITION = 20_000_000


def read_inbox(
    spark: SparkSession,
    inbox_path: str,
    schema: StructType,
    max_batch_size: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Stream the files that arrive in ``inbox_path``, oldest first, using the given schema.

    ``max_batch_size``, such as ``500g``, spreads a backlog over several batches. ``date_formats``
    are Spark datetime patterns to accept for ``order_date`` in addition to ISO dates.
    """
    options = {"maxBytesPerTrigger": max_batch_size} if max_batch_size else {}
    stream = spark.readStream.schema(schema).options(**options).parquet(inbox_path)
    if not date_formats:
        return stream
    return stream.withColumn(
        "order_date", coerce_timestamp_column(stream, "order_date", date_formats)
    )


def replay(
    job: StreamJob,
    df: DataFrame,
    order_by: str,
    num_batches: int = 3,
    state_partitions: int | None = None,
) -> DataFrame:
    """Backfill a new job from a stored table, in ``order_by`` order, and return its result.

    Each batch is fully written before the job resumes from its checkpoint, so ordering is preserved
    regardless of file counts and modification times. ``state_partitions`` can't change once the
    checkpoint exists. The default is sized for ``df``, so set it higher if the stream is expected
    to grow beyond that.
    """
    inbox_path = f"{job.root}/inbox"
    conf = {
        "spark.sql.shuffle.partitions": state_partitions or _choose_state_partitions(df)
    }
    for batch_df in split_into_batches(df, order_by, num_batches):
        batch_df.write.mode("append").parquet(inbox_path)
        with settings(job.spark, conf):
            query = job.start(read_inbox(job.spark, inbox_path, df.schema))
        query.awaitTermination()
    return job.result()


def _choose_state_partitions(df: DataFrame) -> int:
    """Choose one partition per core, subject to the minimum and maximum rows per partition."""
    rows = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        rows // _MAX_ROWS_PER_PARTITION + 1,
        min(cores, rows // _MIN_ROWS_PER_PARTITION + 1),
    )
