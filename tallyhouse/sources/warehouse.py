"""Warehouse storage: plain Parquet tables for orders and three dimensions under one folder."""

from __future__ import annotations

import secrets
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, regexp_extract
from pyspark.sql.types import DateType, StructType

from tallyhouse.errors import InputError
from tallyhouse.functions.dates import date_literal, day_of, month_of
from tallyhouse.operators.joins import union_by_name
from tallyhouse.schemas import Shop
from tallyhouse.session import settings
from tallyhouse.sources.files import exists, has_data, read_metadata, write_note

_MONTH_COLUMN = "order_month"
_SORT_COLUMNS = (_MONTH_COLUMN, "customer_id", "order_id")

# Small Parquet pages let a customer lookup skip most of the data, even within one row group.
_ORDER_FILE_OPTIONS = {
    "maxRecordsPerFile": 10_000_000,
    "parquet.page.row.count.limit": 4096,
}

# Each task reads one whole file and writes one file, so a copy preserves the file layout.
_UNLIMITED_FILE_OPTIONS = {"maxRecordsPerFile": 0}
_ONE_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": 2**38,
    "spark.sql.files.openCostInBytes": 2**38,
}

# Spark adds a sort to partitioned writes unless concurrent output writers are enabled.
_SKIP_WRITE_SORT_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 2}

# Spark would otherwise run a union of single-partition DataFrames as one task.
_ONE_TASK_PER_PARTITION_CONF = {"spark.sql.unionOutputPartitioning": "false"}

# Each month compacted without a shuffle adds a scan to the plan; outlier dates can add thousands.
_UNSHUFFLED_MONTHS = 120


class Table:
    """A folder of Parquet files. A schema file, written last, marks the table as complete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._schema_note = f"{path}/_schema"

    def exists(self) -> bool:
        """Return whether the table exists and is complete."""
        return read_metadata(self.spark, self._schema_note) is not None

    def schema(self) -> StructType:
        """Return the table schema, with all fields nullable.

        Raises:
            InputError: The table hasn't been loaded, or its load didn't finish.
        """
        schema_json = read_metadata(self.spark, self._schema_note)
        if schema_json is None:
            raise InputError(
                f"There is no complete table at {self.path}. Run the load job first."
            )
        return StructType.fromJson(schema_json).toNullable()

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, filling missing columns with null."""
        return df.to(self.schema())

    def read(self) -> DataFrame:
        """Read the full table."""
        return self.spark.read.schema(self.schema()).parquet(self.path)

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table, unless it exists or an interrupted load left partial data."""
        if not self.exists() and not has_data(self.spark, self.path):
            write_note(self.spark, self._schema_note, schema.jsonValue())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema."""
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.parquet(self.path)
        write_note(self.spark, self._schema_note, df.schema.jsonValue())

    def append(self, df: DataFrame) -> None:
        """Append rows, conforming them to the existing schema."""
        # Use a random attempt id: Hadoop commits all task output that has the same id, including
        # output left by a killed job.
        attempt_conf = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(self.conform(df)).options(**attempt_conf).mode("append").parquet(
            self.path
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write


class OrdersTable(Table):
    """Orders, one row per id, partitioned by month and sorted by customer within each partition.

    Date filters use partition pruning. Customer filters skip files, row groups and pages using
    min/max statistics, since each covers a narrow range of customers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._staged = f"{path}_staged"
        self._staged_months_note = f"{self._staged}/_months"

    def read(self) -> DataFrame:
        return self._read_with_month().drop(_MONTH_COLUMN)

    def in_months(self, months: Collection[date]) -> DataFrame:
        """Read the orders in ``months``, each given as the first day of the month."""
        return (
            self._read_with_month()
            .filter(_month_partition_filter(months))
            .drop(_MONTH_COLUMN)
        )

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Read the orders from ``start_date`` to ``end_date``, inclusive."""
        return (
            self._read_with_month()
            .filter(col(_MONTH_COLUMN).between(start_date.replace(day=1), end_date))
            .filter(day_of("order_date").between(start_date, end_date))
            .drop(_MONTH_COLUMN)
        )

    def of_customer(self, customer_id: int) -> DataFrame:
        """Read the orders for one customer."""
        return self.read().filter(col("customer_id") == customer_id)

    def replace(self, df: DataFrame) -> None:
        self.recover()
        super().replace(df)

    def append(self, df: DataFrame) -> None:
        self.recover()
        super().append(df)

    def replace_months(self, months: Collection[date], df: DataFrame) -> None:
        """Overwrite the ``months`` partitions with ``df``, which may be derived from this table.

        Partition overwrites aren't atomic, so the new data is first staged next to the table.
        Until the copy finishes, reads of these months use the staged files. If the job is
        interrupted, the next write completes the copy.
        """
        self.recover()
        self._stage(self._writer(self.conform(df)))
        self.commit_staged(months)

    def stage_compacted(
        self, files_per_month: Mapping[date, int]
    ) -> tuple[DataFrame, DataFrame]:
        """Stage each month with its target file count; return the staged orders and file listing.

        The largest single-file months are coalesced without a shuffle, and the other single-file
        months share one shuffle. Readers see no change until ``commit_staged``.
        """
        self.recover()
        df = self._read_with_month()
        single_file_months = [
            month for month, count in files_per_month.items() if count == 1
        ]
        largest_months = self._largest(single_file_months, _UNSHUFFLED_MONTHS)
        parts = [
            df.filter(_month_partition_filter([month])).coalesce(1)
            for month in largest_months
        ]
        if other_months := sorted(set(single_file_months) - set(largest_months)):
            parts.append(
                df.filter(_month_partition_filter(other_months)).repartition(
                    _MONTH_COLUMN
                )
            )
        parts += [
            df.filter(_month_partition_filter([month])).repartitionByRange(
                count, *_SORT_COLUMNS
            )
            for month, count in files_per_month.items()
            if count > 1
        ]
        with settings(self.spark, _ONE_TASK_PER_PARTITION_CONF):
            self._stage(
                _sorted_month_writer(union_by_name(*parts)).options(
                    **_UNLIMITED_FILE_OPTIONS
                )
            )
        return self._scan(self._staged).drop(_MONTH_COLUMN), self._files_at(
            self._staged
        )

    def commit_staged(self, months: Collection[date]) -> None:
        """Overwrite the ``months`` partitions with the staged data."""
        write_note(
            self.spark,
            self._staged_months_note,
            [month.isoformat() for month in months],
        )
        self.recover()

    def files(self) -> DataFrame:
        """List the ``month``, ``path`` and ``bytes`` of every data file at the time of the call.

        Raises:
            InputError: The table hasn't been loaded, or its load didn't finish.
        """
        self.schema()
        self.recover()
        return self._files_at(self.path)

    def recover(self) -> None:
        """Complete an interrupted ``replace_months``. Call this before a read-modify-write."""
        months = self._staged_months()
        if not months:
            return
        writer = _month_writer(self._scan(self._staged)).options(
            **_UNLIMITED_FILE_OPTIONS
        )
        with settings(self.spark, _ONE_TASK_PER_FILE_CONF | _SKIP_WRITE_SORT_CONF):
            writer.option("partitionOverwriteMode", "dynamic").mode(
                "overwrite"
            ).parquet(self.path)
        for partition_dir in (
            f"{_MONTH_COLUMN}={month.isoformat()}" for month in months
        ):
            if not exists(self.spark, f"{self._staged}/{partition_dir}"):
                self._empty(partition_dir)
        write_note(self.spark, self._staged_months_note, [])

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Including the order id in the range key spreads skewed months and customers across tasks.
        with_month = df.withColumn(_MONTH_COLUMN, month_of("order_date"))
        return _sorted_month_writer(with_month.repartitionByRange(*_SORT_COLUMNS))

    def _stage(self, writer: DataFrameWriter) -> None:
        writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
            self._staged
        )

    def _files_at(self, path: str) -> DataFrame:
        reader = self.spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.parquet"
        )
        month = regexp_extract("path", f"/{_MONTH_COLUMN}=([^/]+)/[^/]+$", 1).try_cast(
            "date"
        )
        return reader.load(path).select(
            month.alias("month"), "path", col("length").alias("bytes")
        )

    def _largest(self, months: Collection[date], limit: int) -> list[date]:
        files_df = self._files_at(self.path).filter(
            col("month").isin(*map(date_literal, months))
        )
        month_sizes = files_df.groupBy("month").agg(F.sum("bytes").alias("bytes"))
        return [row.month for row in month_sizes.orderBy(desc("bytes")).take(limit)]

    def _empty(self, partition_dir: str) -> None:
        self.read().limit(0).write.mode("overwrite").parquet(
            f"{self.path}/{partition_dir}"
        )

    def _staged_months(self) -> list[date]:
        return [
            *map(
                date.fromisoformat,
                read_metadata(self.spark, self._staged_months_note) or (),
            )
        ]

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(
            self.schema().add(_MONTH_COLUMN, DateType())
        ).parquet(path)

    def _read_with_month(self) -> DataFrame:
        df = self._scan(self.path)
        months = self._staged_months()
        if not months:
            return df
        return df.filter(~_month_partition_filter(months)).unionByName(
            self._scan(self._staged)
        )


def _month_partition_filter(months: Collection[date]) -> Column:
    return col(_MONTH_COLUMN).isin(*map(date_literal, months))


def _sorted_month_writer(orders: DataFrame) -> DataFrameWriter:
    return _month_writer(orders.sortWithinPartitions(*_SORT_COLUMNS))


def _month_writer(sorted_orders: DataFrame) -> DataFrameWriter:
    return sorted_orders.write.partitionBy(_MONTH_COLUMN).options(**_ORDER_FILE_OPTIONS)


class Warehouse:
    """The warehouse tables under one root folder. Assumes a single writer.

    ``rejected_ids`` lists the orders whose first occurrence was invalid, for incremental loads.
    ``quarantine`` holds the input lines that a reseller load rejected.
    ``clean_export`` is the path where a full load exports the cleaned orders as CSV.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.orders = OrdersTable(spark, f"{root}/orders")
        self.customers = Table(spark, f"{root}/customers")
        self.products = Table(spark, f"{root}/products")
        self.inventory = Table(spark, f"{root}/inventory")
        self.rejected_ids = Table(spark, f"{root}/rejected_ids")
        self.quarantine = Table(spark, f"{root}/quarantine")
        self.clean_export = f"{root}/clean_orders.csv"

    def read(self) -> Shop:
        """Read the orders, customers, products and inventory tables."""
        tables = (self.orders, self.customers, self.products, self.inventory)
        return Shop(*(table.read() for table in tables))


def run_sql(
    shop: Shop, sql: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SQL query on the ``orders``, ``customers``, ``products`` and ``inventory`` views.

    ``parameters`` fill the ``:name`` placeholders. Spark binds them as values, never as SQL text.
    """
    for name, table in shop._asdict().items():
        table.createOrReplaceTempView(name)
    return shop.orders.sparkSession.sql(sql, args=dict(parameters or {}))
