"""Text tokenization using a tokenizer file from the ``tokenizers`` library.

Token ids are packed into one binary value per text, as little-endian unsigned 32-bit integers. Spark can shuffle, slice
and checksum these values without iterating over individual ids.

Most words in a corpus are repeats, so texts are split into fragments at boundaries that no token can span, and each
worker tokenizes only the fragments missing from its cache. The ids are identical to those from encoding the whole text.
"""

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgermatch.llm.batches import sizes_to_offsets, get_utf8_buffers, make_text_udf

ID = np.dtype("<u4")
CHUNK_BYTES = 3 << 20
MEMORY_BYTES = 40 << 20


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_BLANKS = _byte_mask(b" \n")
_MARKS = _byte_mask(b"!#$%&*,.:;?")
_LETTERS = _byte_mask(bytes(code for code in range(128) if chr(code).isalpha()))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = _byte_mask(b"\x80\x81\x9a\xa0\xc2")

_PROBE = (
    " It's 12 o'clock,  Ada.\n\nCafé prices: up?! a#b$c%d&e*f; x   y \n z, of the end. "
)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(
        encoding="utf-8"
    )


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Return each ``doc_id`` with the ``token_ids`` of its full text, followed by ``end_id``."""
    encode_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: encoder_for(tokenizer).encode(texts, end_id),
        "binary",
        CHUNK_BYTES,
    )
    return docs.select("doc_id", encode_udf("text").alias("token_ids"))


@lru_cache(maxsize=1)
def encoder_for(tokenizer: str) -> "Encoder":
    """Return this worker's encoder, whose fragment cache is reused across tasks."""
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs a task on every core.
    return Encoder(Tokenizer.from_str(tokenizer))


class Encoder:
    """A tokenizer wrapper that caches up to ``MEMORY_BYTES`` of fragments and their token ids.

    Splitting is disabled if it changes the ids of a probe text, for example when the tokenizer adds a prefix.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known = pa.array([], pa.string())
        self._known_ids = self._ask(self._known)
        probe = pa.array([_PROBE])
        self._may_cut = (
            self._ask(_split_into_fragments(probe)[0])
            .flatten()
            .equals(self._ask(probe).flatten())
        )

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        pa.default_memory_pool().release_unused()
        fragments, text_starts = (
            _split_into_fragments(texts)
            if self._may_cut
            else (texts, np.arange(len(texts) + 1))
        )
        dict_encoded = fragments.dictionary_encode()
        ids_per_fragment = self._recall(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        token_offsets = ids_per_fragment.offsets.to_numpy()[text_starts]
        ids = np.insert(
            ids_per_fragment.flatten().to_numpy(), token_offsets[1:], end_id
        ).astype(ID, copy=False)
        byte_offsets = (
            (token_offsets + np.arange(len(token_offsets))) * ID.itemsize
        ).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(texts),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
        )

    def _recall(self, fragments: pa.Array) -> pa.ListArray:
        """Return the ids of distinct fragments, tokenizing cache misses. On overflow, evict all other fragments."""
        fragment_indices = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(fragment_indices >= 0)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices[cache_hits]] = cache_hits
        cache_misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = pa.concat_arrays([self._known_ids, self._ask(cache_misses)])
        ids = self._known_ids.take(cache_indices)
        if self._known.nbytes + self._known_ids.nbytes > MEMORY_BYTES:
            self._known, self._known_ids = fragments, ids
        return ids

    def _ask(self, fragments: pa.Array, batch_size: int = 512) -> pa.ListArray:
        ids, sizes = [np.empty(0, ID)], []
        for start in range(0, len(fragments), batch_size):
            batch = (
                fragments[start : start + batch_size]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), ID))
            sizes.extend(map(len, encoded))
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes).astype(np.int32), np.concatenate(ids)
        )


def _split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the texts' fragments and an offsets array: each text's first fragment index, then the total count.

    A new fragment starts at each run of whitespace and at each punctuation mark that follows a letter.
    """
    data, text_offsets = get_utf8_buffers(texts)
    positions = np.flatnonzero(data[2:] < ord("@")) + 2
    current_bytes = data[positions]
    previous_bytes = data[positions - 1]
    after_space = (previous_bytes <= ord(" ")) | (
        (previous_bytes >= 0x80) & _WIDE_SPACE_BYTES[data[positions - 2]]
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[positions] = (_BLANKS[current_bytes] & ~after_space) | (
        _MARKS[current_bytes] & _LETTERS[previous_bytes]
    )
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    fragments = pa.Array.from_buffers(
        pa.string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]
    )
    return fragments, np.searchsorted(starts, text_offsets)
