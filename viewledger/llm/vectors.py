"""Shared vector index utilities: embedding validation, bounded sampling and the join by cell.

An index assigns each *member* (an indexed vector) to a cell and each *query* to the cells it must
probe. Members are ordered by cell and split into equal-sized blocks, so small cells share a block
and a skewed cell spans many. A query is sent once to each block that holds any of its cells, with
only those cells attached. A block with many queries is salted: it is replicated across several
*lanes*, each with a share of the queries. No task holds more than one block and one lane.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewledger.llm.storage import broadcast_if_small, materialise

BLOCK_VALUES = 1 << 20

_TILE_ROWS = 512
_VISITS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class Space:
    """The dimension and row count of the vectors eligible for indexing."""

    dimension: int
    rows: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "Space":
        """Infer the most common dimension among finite, non-zero vectors; the smallest on a tie."""
        by_dimension = vectors.where(_is_valid_embedding()).groupBy(
            F.size("embedding").alias("dimension")
        )
        most_common = by_dimension.count().orderBy(desc("count"), "dimension").first()
        return cls(*most_common) if most_common else cls(0, 0)

    def takes_part(self) -> Column:
        return coalesce(
            _is_valid_embedding() & (F.size("embedding") == self.dimension), lit(False)
        )

    def block_rows(self) -> int:
        return max(1, BLOCK_VALUES // self.dimension)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(dtype).reshape(len(vectors), -1)


def to_cell_lists(cells: np.ndarray) -> pa.Array:
    """Convert a matrix of cell ids to an Arrow list column."""
    offsets = np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]
    return pa.ListArray.from_arrays(offsets, cells.astype(np.int32).ravel())


def iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    size = max(size, 1)
    return (values[start : start + size] for start in range(0, len(values), size))


def iter_tiles(
    member_cells: np.ndarray, query_cells: pa.ChunkedArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each cell's queries and members, in tiles of bounded size.

    ``member_cells`` holds each member's cell, sorted. ``query_cells`` holds a cell list per query.
    """
    cells, starts, sizes = np.unique(
        member_cells, return_index=True, return_counts=True
    )
    cell_lists = query_cells.combine_chunks()
    query_rows = cell_lists.value_parent_indices().to_numpy()
    probed_cells = cell_lists.flatten().to_numpy()
    has_members = np.isin(probed_cells, cells)
    query_rows = query_rows[has_members]
    probed_cells = probed_cells[has_members]
    order = np.argsort(probed_cells, kind="stable")
    queries_by_cell = np.split(
        query_rows[order], np.searchsorted(probed_cells[order], cells[1:])
    )
    for rows, start, size in zip(queries_by_cell, starts, sizes):
        yield from product(
            iter_chunks(rows, _TILE_ROWS),
            iter_chunks(start + np.arange(size), _TILE_ROWS),
        )


def sample(df: DataFrame, total_rows: int, size: int) -> pa.Table:
    """Sample at most ``size`` of about ``total_rows`` rows, independently of partitioning."""
    row_hash = xxhash64(*df.columns)
    candidates = df.where(pmod(row_hash, lit(max(total_rows, 1))) < 2 * size)
    return candidates.orderBy(row_hash).limit(size).toArrow()


def join_by_cell(
    members: DataFrame,
    queries: DataFrame,
    n_cells: int,
    block_rows: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``compare(members, queries)`` on blocks and lanes of about ``block_rows`` rows each.

    Both inputs are materialised tables with a row hash in ``spread``; members have a ``cell`` and
    queries a list of ``cells``. Each query is paired with each member of its cells in exactly one
    call, in which the members are sorted by cell and ``cells`` is restricted to that block. Only
    one count per cell is collected to the driver.
    """
    cell_counts = members.groupBy("cell").count().toArrow()
    counts = np.zeros(n_cells, np.int64)
    counts[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    starts = np.cumsum(counts) - counts

    @arrow_udf("long")
    def assign_block(cells: pa.Array, row_hashes: pa.Array) -> pa.Array:
        cell_ids = cells.to_numpy()
        return pa.array(
            (starts[cell_ids] + row_hashes.to_numpy() % counts[cell_ids]) // block_rows
        )

    first_block = starts // block_rows
    n_blocks = np.where(
        counts > 0, (starts + counts - 1) // block_rows - first_block + 1, 0
    )
    routed_queries = _group_visits_by_block(queries, first_block, n_blocks)
    by_block = _group_visits_by_block(
        queries.select("spread", "cells"), first_block, n_blocks
    ).groupBy("block")
    lane_counts = by_block.agg(ceil(count("*") / block_rows).alias("lanes"))
    lane_counts = broadcast_if_small(materialise(lane_counts, "lanes"), lit(32))
    replicated_members = (
        members.withColumn("block", assign_block("cell", "spread"))
        .join(lane_counts, "block", "left")
        .withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
    )
    salted_queries = routed_queries.join(lane_counts, "block").withColumn(
        "lane", pmod("spread", "lanes")
    )

    def compare_group(block_members: pa.Table, lane_queries: pa.Table) -> pa.Table:
        if block_members.num_rows and lane_queries.num_rows:
            return compare(block_members.sort_by("cell"), lane_queries)
        return empty_result

    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    # Re-alias every column to avoid ambiguous references in a self-join.
    salted_queries = salted_queries.toDF(*salted_queries.columns)
    cogrouped = replicated_members.groupBy("block", "lane").cogroup(
        salted_queries.groupBy("block", "lane")
    )
    return cogrouped.applyInArrow(compare_group, schema)


def _group_visits_by_block(
    queries: DataFrame, first_block: np.ndarray, n_blocks: np.ndarray
) -> DataFrame:
    """Return one row per query and ``block``, with the ``cells`` it probes in that block."""
    passthrough_schema = queries.drop("cells").schema

    def route_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, cell = _flatten_lists(batch["cells"])
        # Blocks are ordered by cell, so sorting the cells gives one contiguous run per block.
        cell = (np.sort(row * len(n_blocks) + cell) - row * len(n_blocks)).astype(
            np.int32
        )
        row = row.repeat(n_blocks[cell])
        block = _concat_ranges(first_block[cell], first_block[cell] + n_blocks[cell])
        run_starts = np.flatnonzero(
            np.diff(row, prepend=-1) | np.diff(block, prepend=-1)
        )
        cell_lists = pa.ListArray.from_arrays(
            np.append(run_starts, len(row)), cell.repeat(n_blocks[cell])
        )
        routed = batch.select(passthrough_schema.names).take(row[run_starts])
        return routed.append_column("block", pa.array(block[run_starts])).append_column(
            "cells", cell_lists
        )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, cell = _flatten_lists(batch["cells"])
            max_fanout = int(np.bincount(row, n_blocks[cell]).max(initial=1))
            for chunk in iter_chunks(
                np.arange(len(batch)), _VISITS_PER_BATCH // max_fanout
            ):
                yield route_batch(batch.slice(chunk[0], len(chunk)))

    routing_schema = StructType.fromDDL("block long, cells array<int>")
    return queries.mapInArrow(
        route_batches, StructType([*passthrough_schema, *routing_schema])
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every element in a variable-length list column."""
    rows = np.arange(len(lists)).repeat(lists.value_lengths().to_numpy())
    return rows, lists.flatten().to_numpy()


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, end)``."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(ends - np.cumsum(lengths), lengths)


def _is_valid_embedding() -> Column:
    """Check that ``embedding`` is non-zero and has no null or non-finite component."""
    # Spark orders NaN above infinity, so checking the largest magnitude detects both.
    magnitude = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = ~exists("embedding", lambda component: component.isNull())
    return has_no_nulls & (magnitude > 0) & (magnitude < float("inf"))
