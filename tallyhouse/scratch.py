"""Intermediate results that outlive a lost executor."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import InputError
from tallyhouse.sources.files import resolve_hadoop_path

_intermediate_tables: ContextVar[ExitStack | None] = ContextVar(
    "intermediate_tables", default=None
)


def get_application_folder(spark: SparkSession) -> str:
    """This application's folder in the shared storage that ``spark.checkpoint.dir`` names.

    Only a single-machine session may go without that setting; it gets a temporary folder.
    """
    context = spark.sparkContext
    shared = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not shared:
        if not context.master.startswith("local"):
            raise InputError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        shared = context.getCheckpointDir()
    return f"{shared.rstrip('/')}/tallyhouse/{context.applicationId}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path in the application's folder that nothing has used yet."""
    return f"{get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once into a scratch Parquet table and read that from here on."""
    if (intermediate := _intermediate_tables.get()) is not None:
        return intermediate.enter_context(temporary_table(rows, label))
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def workspace() -> Iterator[None]:
    """Remove, after the block, the tables that were materialized inside it."""
    with ExitStack() as intermediate, _track_intermediate_tables(intermediate):
        yield


def leaves_only_its_result[**P](
    operator: Callable[P, DataFrame],
) -> Callable[P, DataFrame]:
    """Make an operator materialize its result, and remove the tables it materialized on the way."""

    @wraps(operator)
    def run(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with ExitStack() as intermediate:
            with _track_intermediate_tables(intermediate):
                result = operator(*args, **kwargs)
            return materialize(result, operator.__name__)

    return run


@contextmanager
def _track_intermediate_tables(intermediate: ExitStack) -> Iterator[None]:
    outer = _intermediate_tables.set(intermediate)
    try:
        yield
    finally:
        _intermediate_tables.reset(outer)


@contextmanager
def temporary_table(rows: DataFrame, label: str = "temporary") -> Iterator[DataFrame]:
    """Like ``materialize``, for a job's own use: the folder made here is gone after the block."""
    own_folder = new_scratch_path(rows.sparkSession, label)
    table = _write_and_reload(rows, own_folder)
    try:
        yield table
    finally:
        file_system, location = resolve_hadoop_path(rows.sparkSession, own_folder)
        file_system.delete(location, True)


def _write_and_reload(rows: DataFrame, new_folder: str) -> DataFrame:
    rows.write.mode("errorifexists").parquet(new_folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(new_folder)


def materialize_as_literals(rows: DataFrame) -> DataFrame:
    """Compute a few rows, whose number the caller has bounded, into a table of literal values."""
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` cached inside the block. Lost blocks are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
