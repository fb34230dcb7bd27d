"""The `warc` Spark data source.

Each column maps to the header of the same name, case-insensitively and with `_` in place of `-`:
`warc_type` is WARC-Type. The exceptions are `file` and the two parts of the content block,
`http_head` and `payload`. Blocks are read only if the schema includes one of those two columns,
and only for records that pass the filters.
"""

import heapq
import io
import math
import operator
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from barloom.llm import warc_records
from barloom.llm.storage import resolve_filesystem

HEADER_COLUMNS = (
    "file string, warc_type string, warc_record_id string, warc_date string, warc_target_uri string, "
    "warc_payload_digest string, warc_refers_to string, content_type string, content_length long"
)
BLOCK_COLUMNS = "http_head string, payload binary"

_BLOCK_COLUMN_NAMES = ("http_head", "payload")
_EXTENSIONS = tuple(
    f".{kind}{compression}"
    for kind in ("warc", "wat", "wet")
    for compression in ("", ".gz")
)
_ACRONYMS = {"warc", "id", "uri", "ip"}
_BATCH_BYTES = 4 * 2**20
_BUFFER_BYTES = 2**18
_BYTES_PER_HEADER = 1024

_FILTER_OPERATORS = {
    api.EqualTo: operator.eq,
    api.EqualNullSafe: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


class WarcSource(api.DataSource):
    """Data source for WARC archives.

    Read options: `partition_bytes`, `min_partitions`, `skip_corrupt` and `push_filters`.
    Write options: `file_bytes` and the compression `level`.

    Spark 4.1 retains the filters last pushed down to a loaded DataFrame and applies them to every
    other query on it. Filter pushdown is therefore opt-in, and `read_warc` enables it safely.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return f"{HEADER_COLUMNS}, {BLOCK_COLUMNS}"

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only ever added to: use the mode 'append'.")
        return WarcWriter(self.options)


class WarcReader(api.DataSourceReader):
    """Reads a single archive, or all archives under a directory recursively."""

    def __init__(self, schema: StructType, options: dict[str, str]) -> None:
        self.schema, self.path = schema, options["path"]
        self.numbers = {
            field.name for field in schema if isinstance(field.dataType, IntegralType)
        }
        self.partition_bytes = int(options.get("partition_bytes", 128 * 2**20))
        self.min_partitions = int(options.get("min_partitions", 1))
        self.skip_corrupt = options.get("skip_corrupt", "false").lower() == "true"
        self.takes_filters = options.get("push_filters", "false").lower() == "true"
        self.filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        """Push down filters on header columns, if enabled, and return the rest for Spark to evaluate."""
        if self.takes_filters:
            self.filters = [
                condition for condition in filters if self._is_on_headers(condition)
            ]
        return [condition for condition in filters if condition not in self.filters]

    def partitions(self) -> Sequence[api.InputPartition]:
        """Bin-pack the files into partitions of similar size, largest file first.

        Files are not splittable: any marker for the start of a record could also occur in a payload.
        """
        files = sorted(self._files(), key=lambda file: (-file.size, file.path))
        target_partitions = max(
            math.ceil(sum(file.size for file in files) / self.partition_bytes),
            self.min_partitions,
        )
        partition_heap = [
            (0, index, [])
            for index in range(max(min(target_partitions, len(files)), 1))
        ]
        for file in files:
            size, index, paths = partition_heap[0]
            paths.append(file.path)
            heapq.heapreplace(partition_heap, (size + file.size, index, paths))
        return [api.InputPartition(paths) for _, _, paths in partition_heap]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        n_bytes = 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            n_bytes += _BYTES_PER_HEADER + len(row.get("payload", b""))
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _files(self) -> list[fs.FileInfo]:
        filesystem, path = resolve_filesystem(self.path)
        if (path_info := filesystem.get_file_info(path)).is_file:
            return [path_info]
        listing = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        return [
            file for file in listing if file.is_file and file.path.endswith(_EXTENSIONS)
        ]

    def _rows(self, path: str) -> Iterator[dict]:
        def get_value(name: str, headers: warc_records.Headers) -> str | int | None:
            text = (
                path if name == "file" else headers.get(name.lower().replace("_", "-"))
            )
            if text is None or name not in self.numbers:
                return text
            return int(text) if text.removeprefix("-").isdecimal() else None

        def matches_filters(headers: warc_records.Headers) -> bool:
            return all(
                _evaluate_filter(
                    condition, get_value(_get_filter_column(condition), headers)
                )
                for condition in self.filters
            )

        header_columns = [
            name for name in self.schema.names if name not in _BLOCK_COLUMN_NAMES
        ]
        with io.BufferedReader(
            resolve_filesystem(self.path)[0].open_input_file(path), _BUFFER_BYTES
        ) as file:
            try:
                for headers, block in warc_records.read_records(
                    file, matches_filters, header_columns != self.schema.names
                ):
                    parts = (
                        ()
                        if block is None
                        else warc_records.split_block(headers, block)
                    )
                    yield {
                        name: get_value(name, headers) for name in header_columns
                    } | dict(zip(_BLOCK_COLUMN_NAMES, parts))
            except warc_records.CORRUPTION_ERRORS as error:
                if not self.skip_corrupt:
                    raise ValueError(f"{path} is corrupt: {error}") from error

    def _is_on_headers(self, condition: api.Filter) -> bool:
        if isinstance(condition, api.Not):
            return self._is_on_headers(condition.child)
        is_supported = type(condition) in (
            *_FILTER_OPERATORS,
            api.In,
            api.IsNull,
            api.IsNotNull,
        )
        return (
            is_supported
            and len(condition.attribute) == 1
            and _get_filter_column(condition) not in _BLOCK_COLUMN_NAMES
        )


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    """The paths of the files written by one successful task."""

    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes one gzip member per row. Staged files are renamed on commit, once all tasks have
    succeeded, so partial output from a lost executor is never read."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.file_bytes = int(options.get("file_bytes", 128 * 2**20))
        self.level = int(options.get("level", 3))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        members = chain.from_iterable(map(self._members, iterator))
        paths = []
        for first_member in members:
            paths.append(f"{output_dir}/{uuid.uuid4().hex}.warc.gz.draft")
            with filesystem.open_output_stream(
                paths[-1], compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    if file.tell() >= self.file_bytes:
                        break
        return WarcCommitMessage(paths)

    def commit(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, output_dir = resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            filesystem.move(path, path.removesuffix(".draft"))

    def _members(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        excluded_columns = (*_BLOCK_COLUMN_NAMES, "file", "content_length")
        column_to_header = {
            name: _column_to_header_name(name)
            for name in batch.schema.names
            if name not in excluded_columns
        }
        for row in batch.to_pylist():
            headers = {
                header: row[name]
                for name, header in column_to_header.items()
                if row[name] is not None
            }
            block = warc_records.join_block(row.get("http_head"), row.get("payload"))
            yield warc_records.gzip_record(headers, block, self.level)


def _column_to_header_name(column: str) -> str:
    return "-".join(
        word.upper() if word in _ACRONYMS else word.capitalize()
        for word in column.split("_")
    )


def _get_filter_column(condition: api.Filter) -> str:
    return (
        _get_filter_column(condition.child)
        if isinstance(condition, api.Not)
        else condition.attribute[0]
    )


def _evaluate_filter(condition: api.Filter, value: str | int | None) -> bool | None:
    """Evaluate a filter on a value using SQL three-valued logic, with None for UNKNOWN."""
    match condition:
        case api.Not():
            child_result = _evaluate_filter(condition.child, value)
            return None if child_result is None else not child_result
        case api.IsNull() | api.IsNotNull():
            return (value is None) == isinstance(condition, api.IsNull)
        case api.EqualNullSafe():
            return value == condition.value
        case _ if value is None or condition.value is None:
            return None
        case api.In():
            return value in condition.value or (
                None if None in condition.value else False
            )
    return _FILTER_OPERATORS[type(condition)](value, condition.value)
