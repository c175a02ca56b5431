"""Mix data sources to target weights by sampling blocks of tokens.

Each source's documents are concatenated in pseudorandom order and split into fixed-length blocks.
Each output shard samples its per-source slot counts from a multinomial distribution. A keyed
permutation maps a source's n-th slot to one of its blocks, and blocks are joined to slots by
index. Planning shuffles only ids and offsets; the text is joined in the final step.

A token here is a word: a run of characters other than ASCII whitespace.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from viewledger.llm.offsets import hash_bucket, with_offset
from viewledger.llm.storage import materialise

Source = str | None
Weights = Mapping[Source, float]

MAX_SOURCES = 100_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_AND_WHITESPACE_PATTERN = rf"{_WORD_PATTERN}[\x20\x09-\x0D]*"
_FEISTEL_ROUNDS = 6
_INSTALMENTS = 32


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size``, ``source_size`` and
    its source's ``target``. ``spans`` has one row per document and block: the block's ``shard``
    and ``slot``, the span's ``offset`` within the block, and the ``doc_id``, ``source``,
    ``epoch``, ``start`` and ``length`` of the sampled words.
    """

    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each, including repeats."""
        join_keys = ["stream", "position", "size"]
        usage_df = self.spans.groupBy(join_keys).agg(F.sum("length").alias("taken"))
        non_empty_df = self.documents.filter(col("size") > 0).join(
            usage_df, join_keys, "left"
        )
        empty_docs_df = self.documents.filter(col("size") == 0)
        return (
            non_empty_df.unionByName(empty_docs_df, allowMissingColumns=True)
            .fillna({"taken": 0})
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def taken_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per epoch in which it is sampled.

        Fully sampled documents are unchanged. For the rest, ``text`` contains only the sampled words.
        """
        sorted_spans = array_sort(collect_list(struct("start", "length"))).alias("runs")
        doc_epochs_df = self.spans.groupBy("identity", "position", "size", "epoch").agg(
            sorted_spans, (F.sum("length") == col("size")).alias("is_whole")
        )
        words = when(~col("is_whole"), _split_words(col("row.text")))
        span_texts = transform(
            "runs", lambda span: _extract_span_text(col("words"), span)
        )
        text = when(col("is_whole"), col("row.text")).otherwise(
            array_join(span_texts, "\n")
        )
        return (
            _join_document_rows(doc_epochs_df, docs)
            .withColumn("words", words)
            .select(col("row").withField("text", text).alias("row"))
            .select("row.*")
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, one row per block: ``shard``, ``slot``, ``source`` and ``text``."""
        span = struct("shard", "slot", "source", "offset", "start", "length")
        doc_spans_df = self.spans.groupBy("identity", "position").agg(
            collect_list(span).alias("spans")
        )
        spans_with_text = transform(
            "spans", lambda s: s.withField("text", _extract_span_text(col("words"), s))
        )
        sorted_spans = array_sort(collect_list(struct("offset", "text")))
        return (
            _join_document_rows(doc_spans_df, docs.select("doc_id", "source", "text"))
            .withColumn("words", _split_words(col("row.text")))
            .select(inline(spans_with_text))
            .groupBy("shard", "slot", "source")
            .agg(array_join(sorted_spans["text"], "\n").alias("text"))
        )


def compute_source_targets(
    sizes: Mapping[Source, int], weights: Weights, volume: float, max_epochs: float
) -> dict[Source, Fraction]:
    """Allocate ``volume`` times the total size by weight, capping each source at ``max_epochs``.

    A capped source's shortfall is redistributed among the others. Sources without a weight get 0.
    """
    caps = {source: Fraction(max_epochs) * size for source, size in sizes.items()}
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_words = Fraction(volume) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        targets[source] = min(
            caps[source], remaining_words * active_weights[source] / remaining_weight
        )
        remaining_words -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    volume: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` in which each ``source`` supplies its target, rounded to whole words.

    ``weights`` is a mapping, or a callable that builds one from the sources (in code point order,
    nulls last). Targets come from :func:`compute_source_targets`. An epoch samples each block of a
    source once, so no document contributes more than ``ceil(max_epochs)`` times its size. Blocks
    are full, except at the end of an epoch or of a source's target.

    A null source is treated as a regular source. Texts that are null or have no words have size 0
    and are never sampled. Each row is a separate document, even if its id is null or duplicated.
    Other columns are ignored. Empty input produces an empty mix. The result is deterministic for
    the same rows and seed, regardless of partitioning.
    """
    metadata_df = docs.select(
        "doc_id",
        col("source").cast("string").alias("source"),
        coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        _row_key().alias("identity"),
    )
    metadata_df = materialise(metadata_df, "sizes")
    totals = (
        metadata_df.groupBy("source")
        .agg(F.sum("size"), F.count("*"))
        .head(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"A mix weighs at most {MAX_SOURCES} sources.")
    totals.sort(key=lambda row: (row.source is None, row.source))
    sizes = {source: size for source, size, _ in totals}
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_source_targets(sizes, weights, volume, max_epochs)

    spark = docs.sparkSession
    source_lookup = pa.table(
        {
            "name": pa.array(sizes, pa.string()),
            "stream": pa.array(range(len(sizes)), pa.int64()),
            "source_size": pa.array(sizes.values(), pa.int64()),
            "target": pa.array(map(float, targets.values()), pa.float64()),
        }
    )
    join_condition = col("source").eqNullSafe(col("name"))
    metadata_df = metadata_df.join(
        broadcast(spark.createDataFrame(source_lookup)), join_condition
    ).drop("name")
    sort_hash = xxhash64(lit(seed), "identity")
    bucket = hash_bucket(sort_hash, max((count for _, _, count in totals), default=0))
    order_by = sort_hash, "identity"
    offsets_df = with_offset(
        metadata_df, "position", col("size"), col("stream"), [bucket], order_by
    )
    documents_df = materialise(offsets_df, "positions")

    schedule = BlockSchedule(
        np.array(list(sizes.values()), np.int64),
        np.array([round(target) for target in targets.values()], np.int64),
        block_words,
        shard_blocks,
        seed,
    )
    slots_df = spark.range(schedule.shards).mapInArrow(
        schedule.slot_batches, BlockSchedule.SLOTS
    )
    # Force a sort-merge join: Spark would size the slots from the small input range and broadcast them.
    return MixPlan(
        documents_df, _build_spans(documents_df, slots_df.hint("merge"), block_words)
    )


@dataclass(frozen=True)
class BlockSchedule:
    """Deterministic assignment of blocks to slots. Any task can compute any shard independently."""

    SLOTS = (
        "shard long, slot long, stream long, epoch long, block long, block_length long"
    )

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def draws(self) -> np.ndarray:
        """The total number of blocks drawn from each source."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * _ceil_div(self.sizes, self.block_words) + _ceil_div(
            remainder, self.block_words
        )

    @property
    def shards(self) -> int:
        return int(_ceil_div(self.draws.sum(), self.shard_blocks))

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's draw counts before ``shard`` and within it.

        Bisects the shard range down to ``shard``. Each left half samples its counts in batches from
        a multinomial over the range's remaining draws, so the totals are exact.
        """
        counts, low, high = self.draws, 0, self.shards
        prior_counts = np.zeros_like(counts)
        while high - low > 1:
            mid = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = np.zeros_like(counts)
            while unfilled_slots := (mid - low) * self.shard_blocks - left_counts.sum():
                remaining = counts - left_counts
                batch_size = min(
                    unfilled_slots, _ceil_div(remaining.sum(), _INSTALMENTS)
                )
                left_counts += np.minimum(
                    rng.multinomial(batch_size, remaining / remaining.sum()), remaining
                )
            if shard < mid:
                counts, high = left_counts, mid
            else:
                prior_counts = prior_counts + left_counts
                counts = counts - left_counts
                low = mid
        return prior_counts, counts

    def slots(self, shard: int) -> dict[str, np.ndarray]:
        prior_counts, counts = self.source_counts(shard)
        stream = np.repeat(np.arange(len(counts)), counts)
        draw_idx = (
            np.arange(len(stream)) + (prior_counts + counts - np.cumsum(counts))[stream]
        )
        size = self.sizes[stream]
        epoch, step = np.divmod(draw_idx, _ceil_div(size, self.block_words))

        # A source's partial block comes last in each epoch, so the word count before any draw is known.
        full_blocks = size // self.block_words
        block, is_full = step.copy(), step < full_blocks
        key = _splitmix64(
            _splitmix64(_splitmix64(np.full(len(stream), self.seed)) ^ stream) ^ epoch
        )
        block[is_full] = permute(step[is_full], full_blocks[is_full], key[is_full])
        remaining_words = (
            np.minimum(size, self.quotas[stream] - epoch * size)
            - step * self.block_words
        )
        return {
            "shard": np.full(len(stream), shard),
            "slot": np.random.default_rng([self.seed, shard, shard + 1]).permutation(
                len(stream)
            ),
            "stream": stream,
            "epoch": epoch,
            "block": block,
            "block_length": np.minimum(remaining_words, self.block_words),
        }

    def slot_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                yield pa.record_batch(self.slots(shard))


def permute(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map ``index`` through the pseudorandom permutation of ``range(count)`` determined by ``key``.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    half_bits = (np.frexp(count)[1].astype(np.int64) + 1) // 2
    result = index.copy()
    pending = np.arange(len(index))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                _splitmix64(_splitmix64(key[pending] + round_idx) ^ right) & mask
            )
        result[pending] = left << bits | right
        pending = pending[result[pending] >= count[pending]]
    return result


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64."""
    bits = values.view(np.uint64) + 0x9E3779B97F4A7C15
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return (bits ^ bits >> 31).view(np.int64)


def _ceil_div(values: np.ndarray, divisor: int) -> np.ndarray:
    return -(-values // divisor)


def _build_spans(
    documents_df: DataFrame, slots_df: DataFrame, block_words: int
) -> DataFrame:
    """Join the documents overlapping each block to the slots assigned that block."""
    doc_start = col("position")
    doc_end = col("position") + col("size")
    overlapping_blocks = sequence(
        expr(f"position div {block_words}"),
        expr(f"(position + size - 1) div {block_words}"),
    )
    block_start = col("block") * block_words
    span_start = greatest(doc_start, block_start)
    span_bounds = {
        "offset": span_start - block_start,
        "start": span_start - doc_start,
        "length": least(doc_end, block_start + col("block_length")) - span_start,
    }
    return (
        documents_df.filter(col("size") > 0)
        .withColumn("block", explode(overlapping_blocks))
        .join(slots_df, ["stream", "block"])
        .withColumns(span_bounds)
        .filter(col("length") > 0)
        .drop("block_length", "source_size", "target")
    )


def _row_key() -> Column:
    """Build a join key shared by interchangeable rows, hashing the text to keep the key small."""
    return concat_ws(":", "doc_id", xxhash64(isnull("source"), "source", "text"))


def _join_document_rows(plan_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``docs`` to ``plan_df`` on ``identity`` as a ``row`` struct, shuffling the text only once."""
    keyed_df = docs.select(_row_key().alias("identity"), struct("*").alias("row"))
    return (
        keyed_df.repartition("identity")
        .dropDuplicates(["identity"])
        .join(plan_df, "identity")
    )


def _split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_AND_WHITESPACE_PATTERN), 0)


def _extract_span_text(words: Column, span: Column) -> Column:
    span_text = array_join(F.slice(words, span["start"] + 1, span["length"]), "")
    return rtrim(span_text, lit(" \t\n\v\f\r"))
