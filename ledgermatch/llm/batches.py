"""Vectorized text processing inside Spark tasks, in chunks of a few megabytes that never split a text."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from ledgermatch.workers import distribute_library

CHUNK_BYTES = 2 << 20


def make_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Wrap ``batch_fn``, which maps a chunk of texts to one value each, in an Arrow UDF. Nulls become empty strings."""
    distribute_library(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and evaluate it twice.
    return arrow_udf(process_batch, return_type).asNondeterministic()


def iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices that exceed ``chunk_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    split_indices = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // chunk_bytes)) + 1
    )
    for start, end in zip([0, *split_indices], [*split_indices, len(texts)]):
        yield texts[start:end].fill_null("").cast(pa.string())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements in order and the parent list index of each."""
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), lists.value_lengths().to_numpy()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the non-empty words in order and the source text index of each."""
    words, text_indices = flatten(pc.ascii_split_whitespace(texts))
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, text_indices)
        if non_empty.all()
        else (words.filter(non_empty), text_indices[non_empty])
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes and the offsets delimiting each text."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
