"""A Spark data source that reads and writes WARC web archives.

The reader bin-packs files into partitions by size. Predicates on header columns are pushed down: a
task parses each record's headers, evaluates the filters, and decodes the block only if the record
matches and the schema includes `payload` or `http_head`. Files are not splittable, because record
boundaries cannot be reliably detected mid-file; writers therefore roll over to a new file by size.

Any string column outside `RECORD_SCHEMA`, such as `warc_ip_address`, maps to the header of the same
name with underscores replaced by dashes. A missing header is read as null.
"""

import operator
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from io import BufferedReader
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlake.llm.warc_records import (
    Headers,
    MalformedRecord,
    encode_record,
    scan_records,
)
from feedlake.sources.files import Location, resolve_arrow_file_system

# Maps column names to standard WARC header names.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
}
RECORD_SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + (
    ", content_length bigint, http_head binary, payload binary, file string, offset bigint"
)

_BLOCK_COLUMNS = ("http_head", "payload")
_LOCATION_COLUMNS = ("file", "offset")
_REQUIRED_COLUMNS = ("record_type", "record_id", "date")
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 256 << 10
_IN_PROGRESS_SUFFIX = ".open"

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, options: value in options
    or (None if None in options else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession, path: str, schema: str = RECORD_SCHEMA, **options: object
) -> DataFrame:
    """Read the records of a single file, or of all `.warc` and `.warc.gz` files under a directory.

    Records without a type are dropped. This enables filter pushdown for Python data sources on the
    session. Spark keeps one set of pushed filters per loaded source, so a query that scans the
    archives twice, such as a self-join, must call this function once per scan.

    Options:
        partition_bytes: Target total file size per partition; 32 MiB by default.
        skip_damaged: Keep the records before a file's first malformed record instead of failing.
    """
    _register_data_source(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    columns = StructType.fromDDL(schema).names
    read_schema = (
        schema if "record_type" in columns else f"{schema}, record_type string"
    )
    reader = spark.read.format("warc").schema(read_schema).options(**options)
    # Always push a filter; a query with none would inherit the previous query's pushed filters.
    return reader.load(Location(spark, path).qualified()).where(
        "record_type IS NOT NULL"
    )[columns]


def write_warc(records: DataFrame, path: str, **options: object) -> None:
    """Append one record per row to a directory, in new files committed once all tasks succeed.

    `record_type`, `record_id` and `date` are required. Other headers are omitted when null. The
    block is `http_head` followed by `payload`, with null treated as empty.

    Options:
        compression: "gzip" (the default) for one gzip member per record, or "none".
        file_bytes: The size at which a task rolls over to a new file; 128 MiB by default.
    """
    _register_data_source(records.sparkSession)
    writer = records.write.format("warc").mode("append").options(**options)
    writer.save(Location(records.sparkSession, path).qualified())


class WarcDataSource(datasource.DataSource):
    """Data source for the "warc" format. The path must use a URI scheme that PyArrow supports."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only appended to")
        return WarcWriter(self.options)


class WarcReader(datasource.DataSourceReader):
    """Plans partitions of whole files and reads the records that match the pushed filters."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self.schema = to_arrow_schema(schema)
        self.path = options["path"]
        self.partition_bytes = int(options.get("partition_bytes", 32 << 20))
        self.skip_damaged = options.get("skip_damaged", "false").lower() == "true"
        self.filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self.filters = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[datasource.InputPartition]:
        fs, base_path = resolve_arrow_file_system(self.path)
        entries = [fs.get_file_info(base_path)]
        if not entries[0].is_file:
            all_entries = fs.get_file_info(
                arrow_fs.FileSelector(base_path, recursive=True)
            )
            entries = [
                e
                for e in all_entries
                if e.is_file and e.path.endswith((".warc", ".warc.gz"))
            ]
        file_groups, group_bytes = [[]], 0
        for entry in sorted(entries, key=lambda entry: (-entry.size, entry.path)):
            if file_groups[-1] and group_bytes + entry.size > self.partition_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(entry.path)
            group_bytes += entry.size + _BUFFER_BYTES
        return [datasource.InputPartition(group) for group in file_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        fs, _ = resolve_arrow_file_system(self.path)
        rows, batch_bytes = [], 0
        for path in partition.value:
            for row in self._rows(fs, path):
                rows.append(row)
                batch_bytes += len(row.get("payload", b"")) + 1024
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, fs: arrow_fs.FileSystem, path: str) -> Iterator[dict]:
        columns = self.schema.names
        needs_block = any(name in columns for name in _BLOCK_COLUMNS)
        try:
            with BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
                for offset, headers, read_block in scan_records(file):
                    if all(
                        _evaluate_filter(predicate, headers)
                        for predicate in self.filters
                    ):
                        row = {name: _header_value(headers, name) for name in columns}
                        block = _split_block(headers, read_block) if needs_block else {}
                        yield {**row, **block, "file": path, "offset": offset}
        except MalformedRecord as error:
            if not self.skip_damaged:
                raise MalformedRecord(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes temporary files that readers ignore; commit renames those from successful attempts."""

    def __init__(self, options: dict[str, str]):
        compression = options.get("compression", "gzip")
        if compression not in ("gzip", "none"):
            raise ValueError(f"unknown compression {compression!r}")
        self.path = options["path"]
        self.file_bytes = int(options.get("file_bytes", 128 << 20))
        self.gzip_level, self.ending = (
            (1, ".warc.gz") if compression == "gzip" else (None, ".warc")
        )

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        fs, base_path = resolve_arrow_file_system(self.path)
        fs.create_dir(base_path)
        temp_paths, remaining_bytes = [], 0
        with ExitStack() as stack:
            for batch in iterator:
                for row in batch.to_pylist():
                    if remaining_bytes <= 0:
                        stack.close()
                        temp_paths.append(
                            f"{base_path}/{uuid4().hex}{self.ending}{_IN_PROGRESS_SUFFIX}"
                        )
                        stream = fs.open_output_stream(
                            temp_paths[-1], None, _BUFFER_BYTES
                        )
                        stack.enter_context(stream)
                        remaining_bytes = self.file_bytes
                    remaining_bytes -= stream.write(self._encode(row))
        return _WarcCommitMessage(temp_paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        fs, base_path = resolve_arrow_file_system(self.path)
        fs.create_dir(base_path)
        for message in messages:
            for temp_path in message.paths:
                fs.move(temp_path, temp_path.removesuffix(_IN_PROGRESS_SUFFIX))

    def _encode(self, row: dict) -> bytes:
        if not all(row.get(name) for name in _REQUIRED_COLUMNS):
            raise ValueError(f"every record needs {', '.join(_REQUIRED_COLUMNS)}")
        block = b"".join(row.pop(name, None) or b"" for name in _BLOCK_COLUMNS)
        headers = {
            _header_name(name): value
            for name, value in row.items()
            if value is not None and name not in ("content_length", *_LOCATION_COLUMNS)
        }
        return encode_record(headers, block, self.gzip_level)


def _register_data_source(spark: SparkSession) -> None:
    spark.dataSource.register(WarcDataSource)
    # Spark resolves Python sources via the calling thread's active session, unset in new threads.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


def _header_name(column: str) -> str:
    return HEADERS.get(column) or column.replace("_", "-").title()


def _header_value(headers: Headers, column: str) -> str | int | None:
    value = headers.get(_header_name(column).lower())
    return int(value) if column == "content_length" else value


def _split_block(
    headers: Headers, read_block: Callable[[], bytes]
) -> dict[str, bytes | None]:
    """Split an HTTP message into head and body. Return any other block whole as the payload."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return {"http_head": None, "payload": read_block()}
    head, separator, body = read_block().partition(b"\r\n\r\n")
    return {"http_head": head + separator, "payload": body}


def _is_header_filter(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_filter(predicate.child)
    null_filters = (datasource.IsNull, datasource.IsNotNull, datasource.EqualNullSafe)
    is_supported = isinstance(predicate, (*_COMPARISONS, *null_filters))
    return is_supported and predicate.attribute[0] not in (
        *_BLOCK_COLUMNS,
        *_LOCATION_COLUMNS,
    )


def _evaluate_filter(predicate: datasource.Filter, headers: Headers) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_filter(predicate.child, headers)
        return None if child_result is None else not child_result
    value = _header_value(headers, predicate.attribute[0])
    if isinstance(predicate, datasource.IsNull):
        return value is None
    if isinstance(predicate, datasource.IsNotNull):
        return value is not None
    if isinstance(predicate, datasource.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    return _COMPARISONS[type(predicate)](value, predicate.value)
