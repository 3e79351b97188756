"""A Spark data source for web archives: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Predicates on header columns are pushed down to the reader, which parses each record's headers first and skips the
block if they do not match. The option ``payload=false`` skips every block. Reload the source for each query, or use
``archives.read_archives``, which documents why this is needed.

Each write commits an index of its files and their split offsets. Indexed directories are read only through their
indexes, so large files are split across tasks and files from failed attempts are ignored. Any other ``.warc`` or
``.warc.gz`` file is a single partition, because record boundaries cannot be detected reliably from mid-file.
"""

import io
import json
import operator
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import SparkSession, datasource

from ledgermatch.llm.files import resolve_filesystem
from ledgermatch.llm.warc_records import (
    encode_record,
    join_block,
    read_records,
    split_block,
)
from ledgermatch.workers import distribute_library

# Maps column names to WARC headers. Page-ID is an extension field specific to this library.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
    "page_id": "Page-ID",
}
SPLIT_BYTES = 32 << 20

_NUMERIC_COLUMNS = ("content_length", "page_id")
_SCHEMA = pa.schema(
    [
        (column, pa.int64() if column in _NUMERIC_COLUMNS else pa.string())
        for column in HEADERS
    ]
    + [
        ("other_headers", pa.map_(pa.string(), pa.string())),
        ("http_headers", pa.string()),
        ("payload", pa.binary()),
    ]
)
_LOWERCASE_HEADERS = {column: header.lower() for column, header in HEADERS.items()}
_INDEX_PREFIX = "_index-"
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 4096
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, members: value in members
    or (None if None in members else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_NULL_TESTS = (datasource.IsNull, datasource.IsNotNull)


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable filter pushdown, which is off by default for Python data sources."""
    distribute_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        headers = ", ".join(
            f"{column} {'bigint' if column in _NUMERIC_COLUMNS else 'string'}"
            for column in HEADERS
        )
        return f"{headers}, other_headers map<string, string>, http_headers string, payload binary"

    def reader(self, schema) -> "WarcReader":
        return WarcReader(
            self.options["path"], self.options.get("payload", "true").lower() == "true"
        )

    def writer(self, schema, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are never overwritten; use mode 'append'")
        return WarcWriter(
            self.options["path"], int(self.options.get("splitBytes", SPLIT_BYTES))
        )


@dataclass
class FileRange(datasource.InputPartition):
    path: str
    start: int
    end: int


def _value(headers: dict[str, str], column: str) -> str | int | None:
    text = headers.get(_LOWERCASE_HEADERS[column])
    if column in _NUMERIC_COLUMNS and text is not None:
        return int(text) if text.removeprefix("-").isdecimal() else None
    return text


def _evaluate_filter(
    condition: datasource.Filter, headers: dict[str, str]
) -> bool | None:
    """Evaluate a filter using SQL three-valued logic: a comparison with a missing header returns None."""
    if isinstance(condition, datasource.Not):
        result = _evaluate_filter(condition.child, headers)
        return None if result is None else not result
    value = _value(headers, condition.attribute[0])
    if isinstance(condition, _NULL_TESTS):
        return (value is None) == isinstance(condition, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


class WarcReader(datasource.DataSourceReader):
    def __init__(self, address: str, with_payload: bool = True):
        self.address = address
        self.with_payload = with_payload
        self.conditions: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        unsupported_filters = []
        for condition in filters:
            leaf = (
                condition.child if isinstance(condition, datasource.Not) else condition
            )
            is_supported = (
                isinstance(leaf, (*_COMPARISONS, *_NULL_TESTS))
                and leaf.attribute[0] in HEADERS
            )
            (self.conditions if is_supported else unsupported_filters).append(condition)
        return unsupported_filters

    def partitions(self) -> list[FileRange]:
        file_system, path = resolve_filesystem(self.address)
        path_info = file_system.get_file_info(path)
        files = (
            [path_info]
            if path_info.is_file
            else file_system.get_file_info(FileSelector(path, recursive=True))
        )
        ranges, indexed_dirs = [], set()
        for index in (
            file
            for file in files
            if file.base_name.startswith(_INDEX_PREFIX) and file.extension == "json"
        ):
            indexed_dirs.add(directory := index.path.rpartition("/")[0])
            with file_system.open_input_stream(index.path) as stream:
                for name, offsets in json.loads(stream.read()).items():
                    ranges += [
                        FileRange(f"{directory}/{name}", start, end)
                        for start, end in pairwise(offsets)
                    ]
        for file in files:
            is_archive = file.is_file and (
                path_info.is_file or file.base_name.endswith((".warc", ".warc.gz"))
            )
            if is_archive and file.path.rpartition("/")[0] not in indexed_dirs:
                ranges.append(FileRange(file.path, 0, file.size))
        return sorted(ranges, key=lambda split: (split.start - split.end, split.path))

    def read(self, partition: FileRange | None) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in self._rows(partition) if partition else ():
            rows.append(row)
            batch_bytes += len(row[-1] or b"")
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.record_batch(list(zip(*rows)), schema=_SCHEMA)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_SCHEMA)

    def _is_wanted(self, headers: dict[str, str]) -> bool:
        return all(
            _evaluate_filter(condition, headers) for condition in self.conditions
        )

    def _rows(self, partition: FileRange) -> Iterator[tuple]:
        mapped_headers = set(_LOWERCASE_HEADERS.values())
        with io.BufferedReader(
            resolve_filesystem(self.address)[0].open_input_file(partition.path), 1 << 18
        ) as file:
            records = read_records(
                file, partition.start, partition.end, self._is_wanted, self.with_payload
            )
            for headers, block in records:
                other_headers = [
                    pair for pair in headers.items() if pair[0] not in mapped_headers
                ]
                content = (None, None) if block is None else split_block(headers, block)
                yield *(
                    _value(headers, column) for column in HEADERS
                ), other_headers, *content


@dataclass
class WrittenFile(datasource.WriterCommitMessage):
    name: str
    cuts: list[int]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes one ``.warc.gz`` file per task. Rows may contain any subset of the data source's columns."""

    def __init__(self, address: str, split_bytes: int):
        self.address = address
        self.split_bytes = split_bytes

    def write(self, batches: Iterator[pa.RecordBatch]) -> WrittenFile:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 256)
            for row in batch.slice(i, 256).to_pylist()
        )
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        offsets = [0]
        size = 0
        if (first_row := next(rows, None)) is None:
            return WrittenFile(name, [])
        with self._create(name) as file:
            for row in chain([first_row], rows):
                if size - offsets[-1] >= self.split_bytes:
                    offsets.append(size)
                headers = {
                    header: row.get(column) for column, header in HEADERS.items()
                }
                headers.update(row.get("other_headers") or ())
                size += file.write(
                    encode_record(
                        headers, join_block(row.get("http_headers"), row.get("payload"))
                    )
                )
        return WrittenFile(name, [*offsets, size])

    def commit(self, messages: list[WrittenFile]) -> None:
        name = f"{_INDEX_PREFIX}{uuid.uuid4().hex}"
        with self._create(f"{name}.draft") as file:
            file.write(
                json.dumps(
                    {message.name: message.cuts for message in messages if message.cuts}
                ).encode()
            )
        file_system, directory = resolve_filesystem(self.address)
        file_system.move(f"{directory}/{name}.draft", f"{directory}/{name}.json")

    def _create(self, name: str) -> pa.NativeFile:
        file_system, directory = resolve_filesystem(self.address)
        file_system.create_dir(directory)
        return file_system.open_output_stream(
            f"{directory}/{name}", compression=None, buffer_size=1 << 20
        )
