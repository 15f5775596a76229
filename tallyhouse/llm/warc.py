"""Write pages as WARC files, and read arbitrary WARC files as a table of chunks.

Tasks stream the files through Arrow's file systems, so the folder must be accessible to Arrow
from every executor: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    sha2,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.errors import InputError
from tallyhouse.llm.tables import join_annotations
from tallyhouse.llm.warc_records import (
    REVISIT,
    Chunk,
    CorruptArchiveError,
    read_chunks,
    write_page,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize
from tallyhouse.sources.files import exists, has_data, resolve_hadoop_path

_MANIFEST = "manifest"
_BATCH_BYTES = 1 << 22
_ROW_BYTES = 1 << 10
_BUFFER_BYTES = 1 << 20

_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "warc_headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    archive_bytes: int = 1 << 27,
    date: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per page to a new folder and return each file's ``path`` and ``records``.

    ``pages`` has ``page_id``, ``url`` and ``html``. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the smallest id gets a response record and the others get revisit records. Files
    roll over once they reach ``archive_bytes``. They become visible only when Spark commits the
    manifest, so orphan files from failed or retried tasks are never read. ``date`` is the capture
    time and defaults to now.

    - A null ``html`` becomes an empty payload. A null or empty URL is written as ``about:blank``,
      and characters that are invalid in a URI are percent-encoded.
    - Duplicate rows produce duplicate records. Rows with a null id are dropped.
    - Empty input produces a manifest with no archives.
    """
    spark = pages.sparkSession
    if has_data(spark, folder):
        raise InputError(f"{folder} isn't empty; archives go into a new folder.")
    payload = coalesce("html", lit("")).cast("binary")
    records = pages.where(col("page_id").isNotNull()).select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    write_fn = partial(
        _write_partition,
        folder=_qualify_path(spark, folder),
        archive_bytes=archive_bytes,
        date=f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    revisits = _find_revisits(
        records.where(octet_length("payload") >= min_revisit_bytes)
    )
    (
        join_annotations(records, revisits, ["page_id", "content"], "left")
        .select("page_id", "url", "payload", "original_id")
        .mapInArrow(write_fn, "name string, records bigint")
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .parquet(f"{folder}/{_MANIFEST}")
    )
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's ``path`` from the manifest, or else glob ``.warc`` and ``.warc.gz``.

    Manifest entries are relative to the folder, so it can be copied or moved. An uncommitted
    manifest raises ``InputError``.
    """
    manifest = f"{folder}/{_MANIFEST}"
    if exists(spark, manifest):
        if not exists(spark, f"{manifest}/_SUCCESS"):
            raise InputError(f"The archives in {folder} were never finished.")
        path = concat(lit(f"{_qualify_path(spark, folder)}/"), "name")
        return spark.read.parquet(manifest).select(path.alias("path"), "records")
    reader = spark.read.format("binaryFile")
    reader = reader.options(pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True)
    return reader.load(folder).select("path")


def read_archives(archives: DataFrame, chunk_bytes: int = 1 << 16) -> DataFrame:
    """Read payloads as one row per ``chunk_bytes``, without loading whole records into memory.

    Rows are keyed by ``record_id`` and 0-based ``chunk_no``, and ``data`` holds the payload slice.
    ``bytes_so_far`` and ``digest_so_far`` (base32 SHA-1) are cumulative through that chunk. The
    ``is_last`` row also has the ``warc_headers`` and ``http_headers``, keyed by lowercase name.
    An empty payload yields one row. A corrupt archive fails the job with its path in the error.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk needs at least one byte.")
    paths = archives.select("path").repartition(max(1, archives.count()))
    read_fn = partial(_read_partition, chunk_bytes=chunk_bytes)
    return paths.mapInArrow(read_fn, from_arrow_schema(_CHUNK_SCHEMA))


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record with the size and digest of its stored or referenced payload.

    Both are computed for stored payloads and read from the headers for revisits. ``intact`` is
    true if the digest matches the declared one, and null if no SHA-1 is declared.
    """
    warc = col("warc_headers")
    is_revisit = col("record_type") == REVISIT
    declared_digest = regexp_extract(
        upper(warc["warc-payload-digest"]), "^SHA1:([A-Z2-7]{32})$", 1
    )
    declared_digest = nullif(declared_digest, lit(""))
    declared_bytes = col("http_headers")["content-length"].try_cast("bigint")
    digest = when(is_revisit, declared_digest).otherwise(col("digest_so_far"))
    return chunks.where("is_last").select(
        "record_id",
        "record_type",
        warc["warc-target-uri"].alias("url"),
        warc["warc-refers-to"].alias("refers_to"),
        when(is_revisit, declared_bytes)
        .otherwise(col("bytes_so_far"))
        .alias("payload_bytes"),
        digest.alias("payload_digest"),
        (col("chunk_no") + 1).alias("chunks"),
        (digest == declared_digest).alias("intact"),
    )


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page id from a ``write_archives`` record id. Other record ids yield null."""
    return regexp_extract(record_id_col, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def _find_revisits(records: DataFrame) -> DataFrame:
    """Find pages that duplicate the payload of a page with a smaller id, comparing only digests."""
    digests = materialize(records.select("page_id", "content"), "page-digests")
    originals = (
        digests.groupBy("content")
        .agg(F.min("page_id").alias("original_id"), count("*").alias("pages"))
        .where(col("pages") > 1)
        .drop("pages")
    )
    matched = lookup(
        digests, materialize(originals, "originals"), "content", "page_id", "inner"
    )
    duplicates = matched.where(col("page_id") != col("original_id"))
    return materialize(duplicates.distinct(), "revisits")


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified folder path, so every task resolves it to the same location."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(hadoop_path).toString()


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path. Unlike Spark, Arrow needs percent-encoded URIs."""
    return FileSystem.from_uri(quote(path, safe="/:@") if ":/" in path else path)


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, archive_bytes: int, date: str
) -> Iterator[pa.RecordBatch]:
    pages = (
        (
            page_id.as_py(),
            url.as_py(),
            memoryview(payload.as_buffer()),
            original_id.as_py(),
        )
        for batch in batches
        for page_id, url, payload, original_id in zip(*batch.columns)
    )
    for first_page in pages:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        file_system, fs_path = _resolve_filesystem(f"{folder}/{file_name}")
        with file_system.open_output_stream(fs_path, None, _BUFFER_BYTES) as archive:
            for page in chain([first_page], pages):
                write_page(archive, *page, date)
                record_count += 1
                if archive.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"name": [file_name], "records": [record_count]})


def _read_partition(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for chunk in _read_file_chunks(path, chunk_bytes):
            rows.append({"path": path, **chunk._asdict()})
            buffered_bytes += len(chunk.data) + _ROW_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)


def _read_file_chunks(path: str, chunk_bytes: int) -> Iterator[Chunk]:
    file_system, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(
        file_system.open_input_stream(fs_path), _BUFFER_BYTES
    ) as archive:
        try:
            yield from read_chunks(archive, chunk_bytes)
        except (CorruptArchiveError, OSError) as error:
            raise CorruptArchiveError(f"{path} can't be read: {error}") from error
