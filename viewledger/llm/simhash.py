"""SimHash near-duplicate detection with pigeonring candidate filtering.

Each fingerprint is split into a ring of m segments. If two fingerprints differ in at most d bits,
there is a start segment from which every chain of l consecutive segments differs in at most
l * d / m bits (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search",
2018). Each possible chain prefix is a bucket key. Candidate pairs within a bucket are pruned by the
per-chain distance limits before the full Hamming distance check, with no false negatives.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from viewledger.llm.components import label_components, local_connected_components
from viewledger.llm.storage import (
    limit_arrow_batch_size,
    broadcast_if_small,
    materialise,
)

HASH_SEED = 42

_BITS = 64
_KEY_SEGMENTS = 4
_CHUNK_BYTES = 1 << 18
_WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned SimHash of UTF-8 text by bitwise majority vote over shingle hashes."""
    bit_counts = np.zeros(_BITS, np.int64)
    shingle_count = 0
    for shingles in _iter_shingles(text, shingle_words):
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        shingle_count += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > shingle_count).tobytes())


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every shingle, including
    duplicates, contributes its XXH64 hash. Text with fewer than ``shingle_words`` words forms a
    single shingle; null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            text_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(np.array(fingerprints, np.uint64).view(np.int64))

    return simhash(text.cast("binary"))


@dataclass(frozen=True)
class SegmentRing:
    """Ring of 2d + 1 segments for matching fingerprints within d = ``max_distance`` bits."""

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < _BITS // 2:
            raise ValueError(
                f"The distance must lie between 0 and {_BITS // 2 - 1} bits."
            )

    @property
    def segments(self) -> int:
        return 2 * self.max_distance + 1

    def mask(self, segment: int) -> int:
        segment %= self.segments
        low, high = (
            _BITS * boundary // self.segments for boundary in (segment, segment + 1)
        )
        return (1 << high) - (1 << low)

    def budget(self, length: int) -> int:
        """Return the Hamming distance limit for ``length`` segments: 0, 0, 1, 1, 2 and so on."""
        return length * self.max_distance // self.segments

    def keys(self) -> list[tuple[int, int]]:
        """Return (start segment, mask of bits that must match) for each possible chain prefix."""
        prefix = range(min(_KEY_SEGMENTS, self.segments))
        return [
            (
                start,
                sum(
                    self.mask(start + offset)
                    for offset in prefix
                    if offset not in differing
                ),
            )
            for start in range(self.segments)
            for differing in combinations(prefix, self.budget(len(prefix)))
            if all(
                n <= self.budget(offset + 1) for n, offset in enumerate(differing, 1)
            )
        ]

    def chains(self) -> list[tuple[np.ndarray, int]]:
        """Return (masks by start segment, distance limit) for chains shorter than the ring."""
        starts = range(self.segments)
        return [
            (
                np.array(
                    [sum(map(self.mask, range(s, s + length))) for s in starts],
                    np.uint64,
                ),
                self.budget(length),
            )
            for length in range(1, self.segments)
            # The bucket key enforces limits of 0. For equal limits, the longest chain is strictest.
            if 0 < self.budget(length) < self.budget(length + 1)
        ]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null and blank texts share fingerprint 0 and are
    matched normally. Rows with duplicate IDs are fingerprinted independently. ``component_id`` is
    null only if every ID in the component is null. Other columns are ignored.

    Fingerprints are deduplicated before the search, and buckets with more than ``block_size``
    fingerprints are split across tasks. Texts are never shuffled.
    """
    components = _assign_components(
        docs, shingle_words, SegmentRing(max_distance), block_size
    )
    return components.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 512,
) -> DataFrame:
    """Keep one unmodified row per component found by :func:`find_near_duplicates`.

    The row with the smallest ``doc_id`` is kept (nulls last). Duplicate rows are reduced to one.
    """
    components = _assign_components(
        docs, shingle_words, SegmentRing(max_distance), block_size
    )
    first_doc = F.min(struct(isnull("doc_id"), "doc_id", "text_hash")).alias("first")
    retained_keys = components.groupBy("root").agg(first_doc).select("first.*")
    retained_keys = retained_keys.select(_row_key(col("text_hash")).alias("identity"))
    keyed_docs = docs.select(
        _row_key(xxhash64("text")).alias("identity"), struct("*").alias("row")
    )
    return (
        keyed_docs.join(retained_keys, "identity", "left_semi")
        .dropDuplicates(["identity"])
        .select("row.*")
    )


def find_fingerprint_links(
    nodes: DataFrame, ring: SegmentRing, block_size: int
) -> DataFrame:
    """Return edges between the distinct fingerprints in ``node``.

    The edges produce the same connected components as the full set of near-duplicate pairs.
    """
    bucket_keys = [
        struct(
            lit(start).cast("byte").alias("start"),
            xxhash64(lit(key_index), col("node").bitwiseAND(_to_signed(mask))).alias(
                "bucket"
            ),
        )
        for key_index, (start, mask) in enumerate(ring.keys())
    ]
    bucketed_nodes = nodes.select("node", inline(array(*bucket_keys)))
    block_counts = bucketed_nodes.groupBy("bucket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    skewed_buckets = materialise(
        block_counts.filter(col("blocks") > 1), "crowded-buckets"
    )

    # Split each skewed bucket into one tile per pair of blocks; other buckets form a single tile.
    num_blocks = coalesce("blocks", lit(1))
    own_block = pmod(xxhash64("node"), num_blocks)
    other_block = col("other")
    tile_id = xxhash64(
        "bucket", least(own_block, other_block), greatest(own_block, other_block)
    )
    tiles = (
        bucketed_nodes.join(
            broadcast_if_small(skewed_buckets, lit(32)), "bucket", "left"
        )
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .filter((own_block != other_block) | (num_blocks == 1))
        .select(tile_id.alias("tile"), "node", "start")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )

    def find_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in _rebatch_by_tile(batches):
            node, root = local_connected_components(*_find_close_pairs(ring, *columns))
            yield pa.record_batch({"node": node, "root": root})

    return tiles.mapInArrow(find_partition_links, "node long, root long")


def _assign_components(
    docs: DataFrame, shingle_words: int, ring: SegmentRing, block_size: int
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    node = fingerprint(col("text"), shingle_words).alias("node")
    fingerprints = docs.select("doc_id", xxhash64("text").alias("text_hash"), node)
    fingerprints = materialise(fingerprints, "fingerprints")
    nodes = materialise(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id")), "nodes"
    )
    return fingerprints.join(
        label_components(nodes, find_fingerprint_links(nodes, ring, block_size)), "node"
    )


def _row_key(text_hash: Column) -> Column:
    """Build a string join key. A struct key would be cast in the join, causing an extra shuffle."""
    return concat_ws(":", "doc_id", text_hash)


def _to_signed(bits: int) -> int:
    return bits - (1 << _BITS) if bits >> (_BITS - 1) else bits


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of shingles for each chunk of the text."""
    words, start, is_short = [], 0, True
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + _CHUNK_BYTES)
        end = separator.end() if separator else len(text)
        words += text[start:end].lower().split()
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
            words, is_short = words[len(words) - size + 1 :], False
        start = end
    if is_short and words:
        yield iter([b" ".join(words)])


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Regroup batches sorted by tile into column arrays so that no tile spans two batches."""
    remainder = [np.empty(0, np.int64)] * 3
    for batch in batches:
        columns = [
            np.concatenate([buffered, new.to_numpy()])
            for buffered, new in zip(remainder, batch.columns)
        ]
        last_tile_start = np.searchsorted(columns[0], columns[0][-1])
        yield [column[:last_tile_start] for column in columns]
        remainder = [column[last_tile_start:] for column in columns]
    yield remainder


def _find_close_pairs(
    ring: SegmentRing, tile: np.ndarray, node: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find close pairs by comparing rows at offsets 1, 2, ... in a tile, vectorised over tiles."""
    bits, chains = node.view(np.uint64), ring.chains()
    max_offsets = np.searchsorted(tile, tile, side="right") - np.arange(len(tile)) - 1
    rows = np.arange(len(tile))
    left, right = [node[:0]], [node[:0]]
    for offset in range(1, max_offsets.max(initial=0) + 1):
        rows = candidates = rows[max_offsets[rows] >= offset]
        diff_bits = bits[candidates] ^ bits[candidates + offset]
        for masks, limit in chains:
            within_limit = (
                np.bitwise_count(diff_bits & masks[start[candidates]]) <= limit
            )
            candidates = candidates[within_limit]
            diff_bits = diff_bits[within_limit]
        candidates = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
        left.append(node[candidates])
        right.append(node[candidates + offset])
    return np.concatenate(left), np.concatenate(right)
