"""Token counts and token IDs for full texts, using batch encoding in Arrow UDFs.

Each task batches its texts by byte size rather than row count. Texts are split into parts at safe
boundaries, where a space or newline follows a non-whitespace character. No token spans such a
boundary, so encoding the parts gives the same IDs as encoding the full text. Long texts therefore
reach the tokenizer incrementally, and repeated parts are served from a cache.
"""

import os
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from viewledger.llm.storage import ARROW_BATCH_BYTES, limit_arrow_batch_size

BatchEncoder = Callable[[list[str]], list[list[int]]]

# Fits a full Arrow batch plus the row that exceeded its limit, unless that row is very long.
BATCH_BYTES = ARROW_BATCH_BYTES * 5 // 4

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_CALL_BYTES = 1 << 10
_MEMORY_BYTES = 48 << 20
_MAX_VOCABULARY_BYTES = 128 << 20

# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_WHITESPACE_BYTES = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
# (separators, prefix) pairs in order of preference. The prefix is prepended to non-initial parts
# for tokenizers that mark the start of a text. The first rule to reproduce the probe's IDs is used.
_SPLIT_RULES = (*product((b" \n", b" "), ("", "a")), (b"", ""))
_PROBE_TEXT = (
    "It's one of the  best, \n in the end:\n\n1 000 cafés . . .\nf(x);\n}\nand so\non"
)


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Name the folder of the vocabulary files, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file to the executors."""
    file = Path(path)
    if file.suffix not in (".json", ".model"):
        raise ValueError(f"A vocabulary is a .json or .model file, not {path}.")
    if file.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary.")
    return spark.sparkContext.broadcast((file.suffix, file.read_bytes()))


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def with_token_counts(
    docs: DataFrame, vocabulary_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, using the given vocabulary file.

    No special tokens are added, and there is no truncation or padding. Special token strings within
    a text follow the tokenizer library's default handling. Null and empty texts have 0 tokens.
    Row order and other columns are preserved; an existing ``n_tokens`` column is overwritten.
    No shuffle is needed, and only the counts are returned from the Python workers.
    """
    limit_arrow_batch_size(docs.sparkSession)
    vocabulary_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = CachingEncoder(*vocabulary_broadcast.value, batch_bytes)
        for texts in batches:
            yield pa.array(encoder.lengths(texts))

    return docs.withColumn("n_tokens", count_tokens(sanitized_text()))


class CachingEncoder:
    """Per-task tokenizer with a size-bounded cache of encoded text parts."""

    def __init__(self, suffix: str, content: bytes, batch_bytes: int = BATCH_BYTES):
        if batch_bytes < 1:
            raise ValueError("A batch holds at least one byte.")
        self._encode_batch, self._widths = _load_tokenizer(suffix, content)
        self._batch_bytes = batch_bytes
        for separators, prefix in _SPLIT_RULES:
            self._is_separator = np.isin(np.arange(256), list(separators))
            self._lead = prefix
            self._known = pa.array([], pa.large_string())
            self._known_ids = pa.array([], _TOKEN_IDS_TYPE)
            if (
                next(self.ids(pa.array([_PROBE_TEXT]))).tolist()
                == self._encode_batch([_PROBE_TEXT])[0]
            ):
                break

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        lengths = np.zeros(len(texts), np.int64)
        for rows, counts, _, _ in self._batches(texts):
            lengths[rows] += counts
        return lengths

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token IDs of each text as a uint32 array."""
        empty = np.empty(0, np.uint32)
        current_row, chunks = 0, [empty]
        for rows, counts, id_lists, indices in self._batches(texts):
            ids = id_lists.take(indices).values.to_numpy()
            for row, row_ids in zip(rows, np.split(ids, np.cumsum(counts[:-1]))):
                while current_row < row:
                    yield np.concatenate(chunks)
                    current_row, chunks = current_row + 1, [empty]
                chunks.append(row_ids)
        for _ in range(current_row, len(texts)):
            yield np.concatenate(chunks)
            chunks = [empty]

    def _batches(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield (row indices, token counts, ID lists, each part's ID list index) per batch."""
        data, offsets = _get_data_and_offsets(texts)
        for part_offsets in self._cuts(data, offsets):
            parts = _build_string_array(data, part_offsets)
            row_splits = np.searchsorted(
                part_offsets, np.minimum(offsets, part_offsets[-1])
            )
            rows = np.flatnonzero(np.diff(row_splits))
            first_parts = row_splits[rows][offsets[rows] >= part_offsets[0]]

            indices = self._look_up(parts)
            indices[first_parts] = len(self._known) + np.arange(len(first_parts))
            id_lists = pa.concat_arrays(
                [self._known_ids, self._encode(parts.take(first_parts), "")]
            )
            lengths = id_lists.value_lengths().to_numpy()[indices]
            yield rows, np.add.reduceat(lengths, row_splits[rows]), id_lists, indices

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the part offsets of each batch, enlarging a batch only if it has no boundary."""
        start = offsets[0]
        window_bytes = self._batch_bytes
        while start < offsets[-1]:
            end = min(start + window_bytes, offsets[-1])
            is_boundary = np.zeros(end - start + 1, bool)
            is_boundary[0] = is_boundary[self._safe_boundaries(data[start:end])] = True
            is_boundary[offsets[(offsets >= start) & (offsets <= end)] - start] = True
            part_offsets = start + np.flatnonzero(is_boundary)
            if len(part_offsets) == 1:
                window_bytes *= 2
            else:
                yield part_offsets
                start = part_offsets[-1]
                window_bytes = self._batch_bytes

    def _safe_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets where a separator follows a non-whitespace character."""
        positions = np.flatnonzero(data[2:] <= 0x20) + 2
        prev_bytes = data[positions - 1]
        follows_printable = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
        follows_multibyte = (prev_bytes > 0x7F) & ~_MULTIBYTE_WHITESPACE_BYTES[
            data[positions - 2]
        ]
        return positions[
            self._is_separator[data[positions]]
            & (follows_printable | follows_multibyte)
        ]

    def _look_up(self, parts: pa.Array) -> np.ndarray:
        """Return the cache index of each part, encoding and caching any misses first."""
        while self._known.nbytes + self._known_ids.nbytes > _MEMORY_BYTES:
            # Evict the newer half, since frequent parts tend to be cached first.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        num_cached = len(self._known)
        dict_array = pa.concat_arrays([self._known, parts]).dictionary_encode()
        self._known = dict_array.dictionary
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._learn(self._known[num_cached:])]
        )
        return dict_array.indices[num_cached:].to_numpy().copy()

    def _learn(self, parts: pa.Array) -> pa.Array:
        """Encode parts that do not start a text.

        Tokenizer call overhead exceeds the cost of encoding a word. For lossless byte-level
        tokenizers, parts are therefore concatenated before encoding, and the resulting IDs are
        split back into parts using each token's byte length.
        """
        if self._widths is None or self._lead or not len(parts):
            return self._encode(parts, self._lead)
        data, offsets = _get_data_and_offsets(parts)
        data = data[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        is_merged = np.isin(offsets, self._safe_boundaries(data), kind="table")
        is_merged[1:] &= np.diff(offsets // _CALL_BYTES) == 0
        ids = self._encode(_build_string_array(data, offsets[~is_merged]), "").flatten()
        token_ends = np.cumsum(self._widths[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, offsets, side="right"), ids
        )

    def _encode(self, parts: pa.Array, prefix: str) -> pa.Array:
        """Return the token IDs of each part, using tokenizer calls of about ``_CALL_BYTES``."""
        num_prefix_tokens = len(self._encode_batch([prefix])[0])
        call_indices = _get_data_and_offsets(parts)[1][:-1] // _CALL_BYTES
        lengths, ids = [0], array("I")
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(call_indices, prepend=-1)), len(parts)]
        ):
            for part_ids in self._encode_batch(
                [prefix + part for part in parts[start:end].to_pylist()]
            ):
                lengths.append(len(part_ids) - num_prefix_tokens)
                ids.fromlist(part_ids[num_prefix_tokens:])
        return pa.ListArray.from_arrays(np.cumsum(lengths), np.array(ids, np.uint32))


def _load_tokenizer(
    suffix: str, content: bytes
) -> tuple[BatchEncoder, np.ndarray | None]:
    """Return a single-threaded batch encoder and the byte length of each token.

    The lengths are None unless the tokenizer is byte-level and lossless.
    """
    if suffix == ".model":
        from sentencepiece import SentencePieceProcessor

        return (
            partial(SentencePieceProcessor(model_proto=content).encode, num_threads=1),
            None,
        )

    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_lossless = (
        isinstance(tokenizer.pre_tokenizer, ByteLevel)
        and tokenizer.normalizer is None
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and all(
            token.content.isascii() and not (token.lstrip or token.rstrip)
            for token in added_tokens
        )
    )
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    byte_lengths = np.array([len(token or "") for token in tokens])
    if is_lossless and byte_lengths[encode_batch([_PROBE_TEXT])[0]].sum() == len(
        _PROBE_TEXT.encode()
    ):
        return encode_batch, byte_lengths
    return encode_batch, None


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and the ``len(values) + 1`` offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data_buffer or b"", np.uint8), offsets
