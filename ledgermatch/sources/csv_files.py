"""Lossless CSV reading and writing, and the file layouts used to exchange gateway and ledger logs."""

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from pathlib import PurePath
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from ledgermatch.operators.joins import union_all
from ledgermatch.schemas import SchemaError
from ledgermatch.sources.folders import Location
from ledgermatch.sources.publishing import new_edition

# Quotes are doubled as in RFC 4180. A file with multiline fields is read by a single task, hence the row limit.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "maxRecordsPerFile": 1_000_000,
}

# With enforceSchema off, a file with a mismatched header fails the read instead of being mapped by position.
READ_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}

RAW_LINE = "raw_line"

# Matches a complete single-line record. Whitespace-only lines are excluded because the single-line reader drops them.
_CELL = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_COMPLETE_RECORD_PATTERN = rf'\A(?![\x00-\x20]++\z)(?:[^"]*+|{_CELL}(?:,{_CELL})*+)\z'


@dataclass(frozen=True)
class Upload:
    """An uploaded file's string columns, with ``raw_line`` set for rows that have the wrong number of fields.

    ``file_id`` is derived from the file's name and content, so it can be used to detect duplicate uploads.
    """

    cells: DataFrame
    file_id: str


@dataclass(frozen=True)
class FileLayout:
    """Layout of an exchange file: the CSV header and source table column for each field."""

    name: str
    headings: Mapping[str, str]
    time_column: str

    @property
    def cells(self) -> list[str]:
        return list(self.headings)

    def render(self, rows: DataFrame) -> DataFrame:
        """Map table columns to this layout's fields and cast them to strings."""
        source_columns = {"transaction_id": "gtw_txn_id", "ts": self.time_column}
        return rows.select(
            [
                col(source_columns.get(field, field)).cast("string").alias(field)
                for field in self.headings
            ]
        )


GATEWAY_FILE = FileLayout(
    "gateway_logs",
    {
        "transaction_id": "Transaction ID",
        "gateway_id": "Gateway ID",
        "amount": "Amount",
        "status": "Status",
        "ts": "Timestamp",
    },
    time_column="log_timestamp",
)

LEDGER_FILE = FileLayout(
    "transaction_logs",
    {
        "transaction_id": "Transaction ID",
        "account_id": "Account ID",
        "entry_type": "Type",
        "amount": "Amount",
        "status": "Status",
        "ts": "Timestamp",
    },
    time_column="created_at",
)


def write_csv(rows: DataFrame, folder: str, name: str) -> str:
    """Write ``rows`` as the CSV table ``name`` in ``folder``, overwriting any existing one, and return its path."""
    output_dir = Location(rows.sparkSession, str(folder))
    with new_edition(output_dir) as staging_dir:
        rows.write.options(**WRITE_OPTIONS).csv((staging_dir / name).path)
    return (output_dir / name).path


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as string columns, one task per file. Empty fields become null."""
    return spark.read.options(**READ_OPTIONS, multiLine=True).csv(str(path))


def with_headings(df: DataFrame, layout: FileLayout) -> DataFrame:
    return df.select(
        [col(field).alias(heading) for field, heading in layout.headings.items()]
    )


def write_cells(df: DataFrame, layout: FileLayout, folder: str) -> str:
    """Write string columns as CSV with the layout's headers and return the output path."""
    return write_csv(with_headings(df, layout), folder, layout.name)


def read_cells(spark: SparkSession, path: str, layout: FileLayout) -> DataFrame:
    """Read a CSV table written by ``write_cells``."""
    return _select_by_heading(read_csv(spark, path), layout)


def read_upload(spark: SparkSession, path: str | None, layout: FileLayout) -> Upload:
    """Read an exchange file or directory. Columns are matched by header, in any order; extra columns are ignored.

    The lines are first scanned in parallel. Files with one complete record per line are then split across tasks
    like plain text. Only files with line breaks or stray quotes in their fields must be parsed by a single task.
    """
    if not path:
        raise ValueError(f"no path was given for the {layout.name} file")
    headings = read_csv(spark, path).columns
    if missing := [
        heading for heading in layout.headings.values() if heading not in headings
    ]:
        raise SchemaError(f"{path} lacks the headings {missing}")
    files = _scan_lines(spark, [str(path)])
    file_id = f"{PurePath(str(path)).name}:{sum(int(file.checksum) for file in files) % 2**64:016x}"
    return Upload(
        _select_by_heading(_parse_files(spark, files, headings), layout, RAW_LINE),
        file_id,
    )


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` of each new file under ``folder``, recursively, without reading file contents."""
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", True)
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return reader.schema(schema).load(str(folder)).select("path")


def read_file_batch(batch_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Read a ``stream_files`` micro-batch, split as in ``read_upload``. Headers must match the layout exactly."""
    spark = batch_df.sparkSession
    files = _scan_lines(spark, [_escape_glob(file.path) for file in batch_df.collect()])
    return _select_by_heading(
        _parse_files(spark, files, layout.headings.values()), layout, RAW_LINE
    )


def _scan_lines(spark: SparkSession, paths: list[str]) -> list[Row]:
    """Return the ``file_path``, ``checksum`` and ``can_split`` flag of each non-empty file."""
    lines_by_file = spark.read.text(paths).groupBy("_metadata.file_path")
    is_record = col("value").rlike(_COMPLETE_RECORD_PATTERN)
    checksum = xxhash64("value").cast("decimal(28,0)")
    return lines_by_file.agg(
        every(is_record).alias("can_split"), F.sum(checksum).alias("checksum")
    ).collect()


def _parse_files(
    spark: SparkSession, files: list[Row], headings: Collection[str]
) -> DataFrame:
    dfs = [
        _configure_reader(spark.read, headings, multiline=not can_split).csv(paths)
        for can_split in (True, False)
        if (
            paths := [
                _escape_glob(unquote(file.file_path))
                for file in files
                if file.can_split == can_split
            ]
        )
    ]
    return union_all(
        dfs or [_configure_reader(spark.read, headings, multiline=False).csv([])]
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _configure_reader(reader, headings: Iterable[str], multiline: bool):
    schema = StructType(
        [StructField(name, StringType()) for name in (*headings, RAW_LINE)]
    )
    return reader.schema(schema).options(
        **READ_OPTIONS,
        multiLine=multiline,
        columnNameOfCorruptRecord=RAW_LINE,
        columnPruning=False,
    )


def _select_by_heading(
    rows: DataFrame, layout: FileLayout, *extra_columns: str
) -> DataFrame:
    return rows.select(
        *(col(heading).alias(field) for field, heading in layout.headings.items()),
        *extra_columns,
    )
