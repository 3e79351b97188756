"""Compressed token id storage with random access by document.

A *shard* is a file in the public Zstandard seekable format, so ``zstd -d`` decompresses it to a flat array of ids:

    one frame per document | skippable frame: token id width, document ids | skippable frame: seek table

The seek table stores each frame's compressed size, uncompressed size and checksum (the low 32 bits of its XXH64). Each
task writes a uniquely named shard, and ``manifest.json`` is committed last, listing the shards from successful task
attempts. Readers only open shards in the manifest, so orphaned files from lost executors are never read.
"""

import json
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from ledgermatch.llm.batches import sizes_to_offsets, iter_chunks
from ledgermatch.llm.corpus import read_table
from ledgermatch.llm.files import resolve_filesystem
from ledgermatch.llm.tokens import CHUNK_BYTES, ID, encoder_for, read_tokenizer
from ledgermatch.sources import scratch
from ledgermatch.sources.folders import Location
from ledgermatch.workers import distribute_library

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
MANIFEST = "manifest.json"

# Magic numbers and struct layouts of the seekable format. The first skippable frame is this module's custom index.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_INDEX_STRUCT = struct.Struct(
    "<II"
)  # bytes per token id, number of leading documents with a null doc_id

_SHARDS_SCHEMA = "number int, file string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, token_ids binary"
_BATCH_BYTES = 4 << 20


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, level: int = 1
) -> None:
    """Tokenize the documents and write them in ascending ``doc_id`` order to a folder with no existing manifest.

    Null ids sort first. Documents with duplicate ids are all written, ordered deterministically by text hash.
    """
    target = Location(docs.sparkSession, str(folder)).make_folder().absolute()
    if (target / MANIFEST).exists():
        raise FileExistsError(f"{folder} already holds token files")
    width = (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer).get_vocab().values()) < 1 << 16
        else 4
    )
    sort_keys = ["doc_id", xxhash64("text")]
    partitioned = docs.select(col("doc_id").cast("bigint"), "text").repartitionByRange(
        *sort_keys
    )
    distribute_library(docs.sparkSession)
    write_partition = partial(
        _write_shard, target.path, tokenizer, end_id, width, level
    )
    shards = sorted(
        partitioned.sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _SHARDS_SCHEMA)
        .collect()
    )
    token_offsets = sizes_to_offsets([shard.n_tokens for shard in shards]).tolist()
    manifest_entries = [
        dict(shard.asDict(), start=start) for shard, start in zip(shards, token_offsets)
    ]
    (target / MANIFEST).publish_text(json.dumps(manifest_entries))


def read_token_files(
    spark: SparkSession, folder: str, requested_docs: DataFrame | None = None
) -> DataFrame:
    """Read the ``doc_id``, ``start`` (global token offset) and ``token_ids`` of the stored documents.

    If ``requested_docs`` is given, only the frames for its ``doc_id`` values are read, and unknown ids are skipped. A
    checksum mismatch raises an error.
    """
    distribute_library(spark)
    source = Location(spark, str(folder)).absolute()
    shards = json.loads((source / MANIFEST).read_text())
    if requested_docs is None:
        shard_indices = spark.range(len(shards), numPartitions=max(len(shards), 1))
        return shard_indices.mapInArrow(
            partial(_read_shards, source.path, shards), _DOCUMENTS_SCHEMA
        )
    doc_ids = (
        requested_docs.select(col("doc_id").cast("bigint"))
        .dropna()
        .distinct()
        .orderBy("doc_id")
    )
    shards_with_ids = [shard for shard in shards if shard["first_id"] is not None]
    return doc_ids.mapInArrow(
        partial(_read_documents_by_id, source.path, shards_with_ids), _DOCUMENTS_SCHEMA
    )


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _write_shard(
    folder: str,
    tokenizer: str,
    end_id: int,
    width: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize and write a partition in one Python process to avoid passing token ids through the JVM."""
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.zst"
    file_system, path = resolve_filesystem(f"{folder}/{file_name}")
    encoder = encoder_for(tokenizer)
    compressor = zstandard.ZstdCompressor(level=level)
    entries, doc_ids, n_tokens = bytearray(), [], 0
    with file_system.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    ) as file:
        for batch in chain([first_batch], batches):
            doc_ids.append(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            encoded = (
                encoder.encode(texts, end_id)
                for texts in iter_chunks(batch["text"], CHUNK_BYTES)
            )
            for token_ids in chain.from_iterable(encoded):
                content = (
                    np.frombuffer(token_ids.as_buffer(), ID)
                    .astype(f"<u{width}")
                    .tobytes()
                )
                entries += _ENTRY.pack(
                    file.write(compressor.compress(content)),
                    len(content),
                    _checksum(content),
                )
                n_tokens += len(content) // width
        doc_ids, n_frames = np.concatenate(doc_ids), len(entries) // _ENTRY.size
        index = _INDEX_STRUCT.pack(width, n_frames - len(doc_ids)) + doc_ids.tobytes()
        entries += _ENTRY.pack(
            file.write(_SKIPPABLE.pack(_INDEX_MAGIC, len(index)) + index),
            0,
            _checksum(b""),
        )
        seek_table = entries + _FOOTER.pack(
            n_frames + 1, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        file.write(_SKIPPABLE.pack(_SEEK_TABLE_MAGIC, len(seek_table)) + seek_table)
    first_id, last_id = (doc_ids[0], doc_ids[-1]) if len(doc_ids) else (None, None)
    shard_stats = dict(
        first_id=first_id, last_id=last_id, n_documents=n_frames, n_tokens=n_tokens
    )
    columns = {
        column: pa.array([value], pa.int64()) for column, value in shard_stats.items()
    }
    yield pa.record_batch(
        {"number": pa.array([partition_id], pa.int32()), "file": [file_name], **columns}
    )


class ShardReader:
    """Random-access reader for one shard. Initialization reads only the trailing index and seek table frames."""

    def __init__(self, file: pa.NativeFile, start: int = 0):
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        n_frames, _, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, footer_offset))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the shard does not end in a seek table")
        seek_table = file.read_at(
            n_frames * _ENTRY.size, footer_offset - n_frames * _ENTRY.size
        )
        compressed_sizes, self._sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self._offsets = sizes_to_offsets(compressed_sizes)
        index = self._stored_frame(n_frames - 1)[_SKIPPABLE.size :]
        self._width, self.n_unnamed = _INDEX_STRUCT.unpack_from(index)
        self.doc_ids = np.frombuffer(index, "<i8", offset=_INDEX_STRUCT.size)
        self._starts = start + sizes_to_offsets(self._sizes) // self._width

    def read(self, frames: np.ndarray) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        doc_ids = pa.concat_arrays(
            [pa.nulls(self.n_unnamed, pa.int64()), pa.array(self.doc_ids)]
        )
        split_points = (
            np.flatnonzero(
                np.diff(sizes_to_offsets(self._sizes[frames])[:-1] // _BATCH_BYTES)
            )
            + 1
        )
        for chunk in np.split(frames, split_points):
            token_ids = pa.array(
                [self._token_ids(frame, decompressor) for frame in chunk], pa.binary()
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(chunk),
                    "start": self._starts[chunk],
                    "token_ids": token_ids,
                }
            )

    def _token_ids(self, frame: int, decompressor: zstandard.ZstdDecompressor) -> bytes:
        try:
            content = decompressor.decompress(self._stored_frame(frame))
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {frame} is damaged: {error}") from error
        if _checksum(content) != self._checksums[frame]:
            raise ValueError(f"frame {frame} is damaged: wrong checksum")
        return np.frombuffer(content, f"<u{self._width}").astype(ID).tobytes()

    def _stored_frame(self, frame: int) -> bytes:
        start, end = self._offsets[frame : frame + 2].tolist()
        return self._file.read_at(end - start, start)


def _read_shard(
    folder: str, manifest_entry: dict, doc_ids: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_filesystem(f"{folder}/{manifest_entry['file']}")
    with file_system.open_input_file(path) as file:
        reader = ShardReader(file, manifest_entry["start"])
        if doc_ids is None:
            yield from reader.read(np.arange(manifest_entry["n_documents"]))
        else:
            yield from reader.read(
                reader.n_unnamed + np.flatnonzero(np.isin(reader.doc_ids, doc_ids))
            )


def _read_shards(
    folder: str, shards: list[dict], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_idx in batch["id"].to_pylist():
            yield from _read_shard(folder, shards[shard_idx])


def _read_documents_by_id(
    folder: str, shards: list[dict], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    min_ids, max_ids = (
        np.array([shard[key] for shard in shards], np.int64)
        for key in ("first_id", "last_id")
    )
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        starts = np.searchsorted(doc_ids, min_ids)
        ends = np.searchsorted(doc_ids, max_ids, side="right")
        for shard_idx in np.flatnonzero(starts < ends):
            yield from _read_shard(
                folder, shards[shard_idx], doc_ids[starts[shard_idx] : ends[shard_idx]]
            )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's offset, token count and checksum."""
    folder = scratch.create_scoped_dir(spark, "tokens").path
    write_token_files(
        read_table(spark, data_dir, "documents"),
        folder,
        read_tokenizer(TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, folder).selectExpr(
        "doc_id",
        "start",
        f"length(token_ids) DIV {ID.itemsize} AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )
