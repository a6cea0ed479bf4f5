"""The ``warc`` Spark data source, with one row per record in ``*.warc`` and ``*.warc.gz`` files.

Columns map to WARC headers. Standard headers use the short names in :data:`HEADERS`. Any other column maps to the
header of the same name with underscores replaced by dashes, and is read as a string unless the schema declares an
integral type. The following columns are special:

    headers      all headers, keyed by lowercase name (read-only)
    file         the archive path (read-only)
    block        the record's content block
    payload      the decoded body for an HTTP response, otherwise the raw content (read-only)
    http_status  the HTTP response status code (read-only)

Header filters are applied before a record's content is read, and content is read only if the schema includes one of
the last three columns. Use ``warc.read_warc`` to get a DataFrame that is safe to reuse.
"""

import io
import operator
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from tastemap.llm.warc_format import RecordReader, decode_response, pack_record
from tastemap.runtime.files import get_arrow_filesystem

# Maps column names to standard WARC header names.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}

DEFAULT_SCHEMA = (
    "record_type string, record_id string, date string, url string, content_type string, content_length bigint, "
    "payload_digest string, refers_to string, headers map<string, string>, file string, http_status int, "
    "payload binary"
)

_CONTENT_COLUMNS = {"block", "payload", "http_status"}
_SPECIAL_COLUMNS = {"headers", "file", *_CONTENT_COLUMNS}

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}

_BATCH_BYTES = 8 << 20
_HEADER_BYTES = 1024
_BUFFER_BYTES = 1 << 20

# A predicate on a record's headers, using SQL three-valued logic: True, False or None (unknown).
_HeaderPredicate = Callable[[Mapping[str, str]], bool | None]


class WarcDataSource(ds.DataSource):
    """Read options: ``partition_bytes`` and ``min_partitions``. Write options: ``compress`` and ``file_bytes``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return DEFAULT_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or choose a new folder."
            )
        return WarcWriter(self.options)


class WarcReader(ds.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self._uri, self._schema = options["path"], schema
        self._partition_bytes = int(options.get("partition_bytes", 128 << 20))
        self._min_partitions = int(options.get("min_partitions", 1))
        self._getters = {
            field.name: _make_header_getter(
                field.name, isinstance(field.dataType, IntegralType)
            )
            for field in schema
            if field.name not in _SPECIAL_COLUMNS
        }
        self._tests: list[_HeaderPredicate] = []

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        predicates = list(map(self._compile, filters))
        self._tests = list(filter(None, predicates))
        return [
            condition
            for condition, predicate in zip(filters, predicates)
            if not predicate
        ]

    def _compile(self, condition: ds.Filter) -> _HeaderPredicate | None:
        if isinstance(condition, ds.Not):
            predicate = self._compile(condition.child)
            return predicate and (
                lambda headers: (
                    None if (result := predicate(headers)) is None else not result
                )
            )
        if not (getter := self._getters.get(condition.attribute[0])):
            return None
        if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
            return lambda headers: (getter(headers) is None) == isinstance(
                condition, ds.IsNull
            )
        if compare := _COMPARISONS.get(type(condition)):
            return lambda headers: (
                None
                if (value := getter(headers)) is None
                else compare(value, condition.value)
            )
        return None

    def partitions(self) -> list[ds.InputPartition]:
        """Bin-pack whole files into partitions by size, since gzipped archives are not splittable."""
        filesystem, path = get_arrow_filesystem(self._uri)
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.path.endswith((".warc", ".warc.gz"))
            ]
        target_bytes = min(
            self._partition_bytes,
            sum(file.size for file in files) / self._min_partitions,
        )
        file_groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file_groups[-1] and group_bytes + file.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return list(map(ds.InputPartition, file_groups))

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(map(self._read_file, partition.value)):
            rows.append(row)
            batch_bytes += (
                _HEADER_BYTES
                + len(row.get("block", b""))
                + len(row.get("payload", b""))
            )
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _read_file(self, path: str) -> Iterator[dict]:
        needs_content = not _CONTENT_COLUMNS.isdisjoint(self._schema.names)
        with io.BufferedReader(
            get_arrow_filesystem(self._uri)[0].open_input_file(path), _BUFFER_BYTES
        ) as source:
            reader = RecordReader(source)
            try:
                for headers in reader:
                    if all(predicate(headers) for predicate in self._tests):
                        row = {
                            name: getter(headers)
                            for name, getter in self._getters.items()
                        }
                        content = (
                            _parse_content(headers, reader.block())
                            if needs_content
                            else {}
                        )
                        yield {**row, **content, "headers": headers, "file": path}
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


def _parse_content(headers: Mapping[str, str], block: bytes) -> dict:
    is_http = headers.get("content-type", "").startswith("application/http")
    status, payload = decode_response(block) if is_http else (None, block)
    return {"block": block, "http_status": status, "payload": payload}


def _header_name(column: str) -> str:
    return HEADERS.get(column) or column.replace("_", "-").title()


def _make_header_getter(
    column: str, is_integral: bool
) -> Callable[[Mapping[str, str]], str | int | None]:
    name = _header_name(column).lower()
    if not is_integral:
        return lambda headers: headers.get(name)
    return lambda headers: (
        int(text)
        if (text := headers.get(name, "")).removeprefix("-").isdecimal()
        else None
    )


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Write files with a temporary ``.open`` suffix, which is removed on commit for successful task attempts only."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._uri = options["path"]
        self._compress = options.get("compress", "true").lower() == "true"
        self._file_bytes = int(options.get("file_bytes", 256 << 20))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = get_arrow_filesystem(self._uri)
        path_prefix = f"{output_dir}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
        slices = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (
            self._pack(row) for batch_slice in slices for row in batch_slice.to_pylist()
        )
        paths = []
        for first_record in records:
            filesystem.create_dir(output_dir)
            paths.append(
                f"{path_prefix}-{len(paths):05d}.warc{'.gz' if self._compress else ''}"
            )
            with filesystem.open_output_stream(
                f"{paths[-1]}.open", buffer_size=_BUFFER_BYTES
            ) as sink:
                for record in chain([first_record], records):
                    sink.write(record)
                    if sink.tell() >= self._file_bytes:
                        break
        return _WarcCommitMessage(paths)

    def _pack(self, row: dict) -> bytes:
        header_columns = (
            name
            for name in row
            if name not in _SPECIAL_COLUMNS and name != "content_length"
        )
        headers = {
            _header_name(name): row[name]
            for name in header_columns
            if row[name] is not None
        }
        return pack_record(headers, row["block"] or b"", self._compress)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = get_arrow_filesystem(self._uri)
        filesystem.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(f"{path}.open", path)
        filesystem.open_output_stream(f"{output_dir}/_SUCCESS").close()
