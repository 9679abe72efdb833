"""Executor-side I/O for the download folder, which holds one JSON file per report.

Spark's built-in file source skips empty files and names that start with ``_`` or ``.``, and fails on any name containing
a colon. This module therefore lists the folder itself and opens each file individually, isolating errors per file.
"""

import uuid
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from math import ceil
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stationflow.errors import MissingDataError
from stationflow.functions.file_names import REPORT_SUFFIX
from stationflow.sources.filesystem import SharedPath
from stationflow.sources.scratch import materialize

# Archive of reports overwritten by a later run of the same download, with one subfolder per run.
_OVERWRITTEN_DIR = "_overwritten"
_BYTES_PER_TASK, _BYTES_PER_BATCH = 2**27, 2**23
_ENTRIES_PER_BATCH = 10_000

_LISTING_SCHEMA = pa.schema(
    [("path", pa.string()), ("size", pa.int64()), ("modified_ns", pa.int64())]
)
_CONTENTS_SCHEMA = pa.schema(
    [
        *_LISTING_SCHEMA,
        ("file_name", pa.string()),
        ("body", pa.binary()),
        ("read_error", pa.string()),
    ]
)
_WRITE_ERRORS_SCHEMA = pa.schema([("file_name", pa.string()), ("error", pa.string())])


def _escape_file_name(file_name: str) -> str:
    """Percent-encode an invalid file name and mark it with a leading ``%``. Needed because station names are free text."""
    return (
        "%" + quote(file_name, safe="")
        if "/" in file_name or "\0" in file_name
        else file_name
    )


def _unescape_file_name(stored_name: str) -> str:
    unescaped = unquote(stored_name[1:])
    return unescaped if _escape_file_name(unescaped) == stored_name else stored_name


def _resolve_existing_location(spark: SparkSession, folder: str) -> str:
    path = SharedPath(spark, folder)
    if not path.exists():
        raise MissingDataError(
            f"The report folder {folder} does not exist. Download reports first."
        )
    return path.location


def _open_location(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _to_listing_batches(
    root: str, entries: list[fs.FileInfo]
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(entries), _ENTRIES_PER_BATCH):
        chunk = entries[start : start + _ENTRIES_PER_BATCH]
        paths = [entry.path.removeprefix(root).lstrip("/") for entry in chunk]
        sizes = [entry.size if entry.is_file else None for entry in chunk]
        yield pa.record_batch(
            [paths, sizes, [entry.mtime_ns for entry in chunk]], schema=_LISTING_SCHEMA
        )


def _is_report(entry: fs.FileInfo) -> bool:
    return entry.is_file and entry.base_name.endswith(REPORT_SUFFIX)


def _list_files(
    location: str, with_overwritten: bool, ticks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List top-level reports. If ``with_overwritten`` is set, add a row with a null size for each archived run's subfolder."""
    filesystem, root = _open_location(location)
    for _ in ticks:
        entries = [
            entry
            for entry in filesystem.get_file_info(fs.FileSelector(root))
            if _is_report(entry)
        ]
        if with_overwritten:
            archived = filesystem.get_file_info(
                fs.FileSelector(f"{root}/{_OVERWRITTEN_DIR}", allow_not_found=True)
            )
            entries += [
                entry
                for entry in archived
                if entry.type == fs.FileType.Directory or _is_report(entry)
            ]
        yield from _to_listing_batches(root, entries)


def _list_subfolders(
    location: str, listings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each subfolder row into a recursive listing of its reports, passing file rows through."""
    filesystem, root = _open_location(location)
    for listing in listings:
        yield listing.filter(listing["size"].is_valid())
        for path in listing["path"].filter(listing["size"].is_null()).to_pylist():
            entries = filesystem.get_file_info(
                fs.FileSelector(f"{root}/{path}", allow_not_found=True, recursive=True)
            )
            yield from _to_listing_batches(
                root, [entry for entry in entries if _is_report(entry)]
            )


def _read_files(
    location: str, listings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _open_location(location)
    files, n_bytes = [], 0
    for file in (file for listing in listings for file in listing.to_pylist()):
        file["file_name"] = _unescape_file_name(file["path"].rpartition("/")[2])
        try:
            with filesystem.open_input_stream(
                f"{root}/{file['path']}", compression=None
            ) as stream:
                file["body"] = stream.read()
        except (OSError, ValueError) as exc:
            file["read_error"] = str(exc)
        files.append(file)
        if (n_bytes := n_bytes + file["size"]) >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(files, _CONTENTS_SCHEMA)
            files, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(files, _CONTENTS_SCHEMA)


def _read_contents(listing: DataFrame, location: str, *extra_columns: str) -> DataFrame:
    files = listing.mapInArrow(
        partial(_read_files, location), from_arrow_schema(_CONTENTS_SCHEMA)
    )
    landed_at = (
        "CAST(timestamp_micros(modified_ns DIV 1000) AS TIMESTAMP_NTZ) AS landed_at"
    )
    return files.selectExpr(
        "file_name", "string(body) AS body", landed_at, "read_error", *extra_columns
    )


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read each top-level ``.json`` file as ``(file_name, body, landed_at)``. The folder may be empty but must exist.

    Unreadable files have a null body and a ``read_error`` message.
    """
    location = _resolve_existing_location(spark, folder)
    trigger_df = spark.range(1, numPartitions=1)
    listing = materialize(
        trigger_df.mapInArrow(
            partial(_list_files, location, False), from_arrow_schema(_LISTING_SCHEMA)
        )
    )
    n_bytes = listing.selectExpr("coalesce(sum(size), 0)").first()[0]
    n_tasks = max(
        ceil(n_bytes / _BYTES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return _read_contents(listing.repartition(n_tasks, "path"), location)


def stream_reports(
    spark: SparkSession, folder: str, with_overwritten: bool = False
) -> DataFrame:
    """Stream the rows of :func:`read_reports`, emitting a file on arrival and when its size or modification time changes.

    Each micro-batch lists the folder, and stateful deduplication drops entries already seen. ``with_overwritten`` also
    includes the reports written by :func:`archive_overwritten`; only these have a non-null ``overwritten_run``.
    Archived runs are listed in parallel tasks.
    """
    location = _resolve_existing_location(spark, folder)
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    listings = ticks.mapInArrow(
        partial(_list_files, location, with_overwritten),
        from_arrow_schema(_LISTING_SCHEMA),
    )
    if with_overwritten:
        repartitioned = listings.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        listings = repartitioned.mapInArrow(
            partial(_list_subfolders, location), from_arrow_schema(_LISTING_SCHEMA)
        )
    extra_columns = (
        ["try_cast(split_part(path, '/', 2) AS BIGINT) AS overwritten_run"]
        if with_overwritten
        else []
    )
    return _read_contents(listings.dropDuplicates(), location, *extra_columns)


def _write_files(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _open_location(location)
    for row in (row for batch in batches for row in zip(*batch.columns)):
        subfolder, file_name, body = (value.as_py() for value in row)
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        try:
            if subfolder:
                filesystem.create_dir(root + subfolder)
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(body)
            filesystem.move(
                temp_path, f"{root}{subfolder}/{_escape_file_name(file_name)}"
            )
        except (OSError, ValueError) as exc:
            with suppress(OSError):
                filesystem.delete_file(temp_path)
            yield pa.record_batch(
                [[file_name], [str(exc)]], schema=_WRITE_ERRORS_SCHEMA
            )


def _write(files: DataFrame, folder: str, subfolder_expr: str) -> DataFrame:
    target = SharedPath(files.sparkSession, folder)
    target.make_folder()
    contents = files.select(
        F.expr(subfolder_expr).alias("subfolder"),
        "file_name",
        F.col("body").cast("binary"),
    )
    return materialize(
        contents.mapInArrow(
            partial(_write_files, target.location),
            from_arrow_schema(_WRITE_ERRORS_SCHEMA),
        )
    )


def write_reports(files: DataFrame, folder: str) -> DataFrame:
    """Write each ``body`` unchanged, as UTF-8, under its unique ``file_name``, creating the folder if needed.

    Each file is written atomically, so task retries and reruns are idempotent. Returns the ``file_name`` and
    ``error`` of each failed write.
    """
    return _write(files, folder, "''")


def archive_overwritten(files: DataFrame, folder: str) -> DataFrame:
    """Like :func:`write_reports`, but archive by ``run_id`` so that streaming readers do not miss overwritten reports."""
    return _write(files, folder, f"concat('/{_OVERWRITTEN_DIR}/', run_id)")
