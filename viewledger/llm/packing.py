"""Best-fit packing of documents into training sequences, splitting only those that are too long.

Executors split documents into pieces and count them. The packing plan is computed from the length
histogram, which has at most one row per possible length. The k-th piece of each length is then
assigned to the k-th slot of that length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    reduce,
    struct,
    when,
    xxhash64,
)

from viewledger.llm.configurations import Configuration, plan_sequences
from viewledger.llm.offsets import hash_bucket, with_offset
from viewledger.llm.storage import limit_arrow_batch_size, materialise
from viewledger.llm.tokens import CachingEncoder, broadcast_vocabulary, sanitized_text

_PIECES_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PIECES_DDL = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "offset",
)
_BATCH_TOKENS = 1 << 20


def split_into_pieces(
    docs: DataFrame, vocab_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each document, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Only documents over capacity are split, and only their first piece may be short. Each piece has
    ``doc_id``, its index ``piece``, its ``start`` in the document, its ``length``, and its ``ids``
    as little-endian unsigned 32-bit integers. Null or empty text produces only ``eos_id``. Each row
    is a separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    limit_arrow_batch_size(docs.sparkSession)
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocab_path)

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = CachingEncoder(*vocab_broadcast.value)
        for batch in batches:
            for doc_id, ids in zip(
                batch.column(0).to_pylist(), encoder.ids(batch.column(1))
            ):
                ids = np.append(ids, np.uint32(eos_id)).astype("<u4", copy=False)
                for piece_idx, end in enumerate(
                    reversed(range(len(ids), 0, -capacity))
                ):
                    start = max(end - capacity, 0)
                    yield doc_id, piece_idx, start, end - start, ids[
                        start:end
                    ].tobytes()

    def split_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_pieces(batches), max(1, _BATCH_TOKENS // capacity)):
            yield pa.record_batch(list(map(list, zip(*rows))), _PIECES_ARROW_SCHEMA)

    return docs.select(col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        split_docs, _PIECES_DDL
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, contiguous from 0.

    Every ``length`` must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset``
    columns are replaced, and all other columns are passed through. Pieces of equal length are
    ordered by a content hash, so the result is deterministic. Duplicate rows get separate slots.
    Empty input gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = col("length").cast("long").alias("length")
    df = pieces.select(struct("*").alias("row"), length)
    df = materialise(df.withColumn("hash", xxhash64("row")), "pieces")

    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )
    slots = df.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram, capacity))
    )

    bucket = hash_bucket(col("hash"), max(histogram.values(), default=0))
    ranked = with_offset(df, "rank", lit(1), col("length"), [bucket], ["hash"])
    slot_idx = col("rank") - col("first_rank")
    join_cond = (
        (ranked.length == slots.length)
        & (slot_idx >= 0)
        & (col("rank") < col("end_rank"))
    )
    # Safe to broadcast: the slot table is bounded by solver steps and capacity, not piece count.
    return ranked.join(broadcast(slots), join_cond).select(
        "row.*",
        expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        (col("offset") + slot_idx % col("per_sequence") * slots.length).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with concatenated ``ids``, ``doc_ids`` and ``lengths``.

    A trainer needs the lengths to mask attention across piece boundaries.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            reduce("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _build_slot_table(plan: Mapping[Configuration, int]) -> pa.Table:
    """Build one row per configuration and length, mapping a range of piece ranks to positions."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for configuration, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * n_sequences
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += n_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_FIELDS)).T
    return pa.table(dict(zip(_SLOT_FIELDS, columns)))
