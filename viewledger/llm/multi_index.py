"""Near-duplicate detection for embeddings using an inverted multi-index.

Each half of a unit vector is quantised with its own codebook, and the two codes identify a cell in
their product grid. Each vector probes cells nearest first (the multi-sequence algorithm) until the
target recall is reached, and candidates in those cells are verified by exact cosine similarity.
The index is from Babenko and Lempitsky, "The Inverted Multi-Index" (2012).

Probe counts are calibrated on real pairs. Each vector keeps probing until it has found all its
matches in a random sample of the rows. With k such matches, its expected recall on the remaining
rows is k / (k + 1), which is sufficient in dense regions. For sparse regions, pilot queries are
run by brute force over all rows to set a minimum probe count for every vector.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    element_at,
    expr,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from viewledger.llm.components import label_components, local_connected_components
from viewledger.llm.storage import materialise
from viewledger.llm.vectors import (
    Space,
    iter_chunks,
    join_by_cell,
    to_matrix,
    sample,
    iter_tiles,
)

_VERIFIED_SCHEMA = "node long, root long, links long"
_CELL_ROWS = 32
_MAX_CODEWORDS = 1024
_POINTS_PER_CODEWORD = 16
_KMEANS_STEPS = 8
_PILOT_PAIRS = 2048
_PILOT_ROWS = 2048
_CHUNK_VALUES = 1 << 19
# Rounding components to this step makes costs exact in float64, so all tasks agree on them.
_QUANTISATION_STEP = 2.0**-24
# Exceeds the rounding error of a float32 cosine similarity.
_COSINE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class MultiIndex:
    """One codebook per vector half. Codes (i, j) map to cell ``i * size + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, size: int) -> "MultiIndex":
        return cls(
            *(_quantise(_fit_kmeans(half, size)) for half in _split_subvectors(points))
        )

    @property
    def size(self) -> int:
        return len(self.first)

    def traverse(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each point's nearest (home) cell, then its second nearest, and so on.

        With both halves' codewords sorted by distance, the next cell is always the lowest-cost one
        among the first unvisited cells of each grid row. This frontier is maintained for all points
        at once. Ties are broken by the smaller cell id.
        """
        row_cost, column_cost = self._half_costs(points)
        column_order = np.argsort(column_cost, axis=1, kind="stable")
        column_cost = np.take_along_axis(column_cost, column_order, axis=1)
        column_cost = np.pad(column_cost, ((0, 0), (0, 1)), constant_values=np.inf)
        n_visited = np.zeros(row_cost.shape, np.int32)
        frontier = row_cost + column_cost[:, :1]
        point_idx = np.arange(len(points))
        for _ in range(self.size**2):
            row = frontier.argmin(axis=1)
            step = n_visited[point_idx, row]
            yield row * self.size + column_order[point_idx, step]
            n_visited[point_idx, row] = step + 1
            frontier[point_idx, row] = (
                row_cost[point_idx, row] + column_cost[point_idx, step + 1]
            )

    def nearest_cells(self, points: np.ndarray, count: int) -> np.ndarray:
        chunks = iter_chunks(points, _CHUNK_VALUES // self.size)
        return np.vstack(
            [np.column_stack(list(islice(self.traverse(c), count))) for c in chunks]
        )

    def steps_to(
        self, points: np.ndarray, point_idx: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Return, for each point, a probe count guaranteed to cover all its target cells.

        ``cells[i]`` is a target of ``points[point_idx[i]]``.
        """
        row_cost, column_cost = self._half_costs(points)
        costs = (
            row_cost[point_idx, cells // self.size]
            + column_cost[point_idx, cells % self.size]
        )
        max_cost = np.full(len(points), -np.inf)
        np.maximum.at(max_cost, point_idx, costs)
        # For each grid row, the columns within max_cost sort before that row's remaining budget.
        merged = np.hstack([column_cost, max_cost[:, None] - row_cost])
        is_column = np.argsort(merged, axis=1, kind="stable") < self.size
        return is_column.cumsum(axis=1).sum(axis=1, where=~is_column)

    def visits(
        self, points: np.ndarray, last_cells: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the ``cells`` each point probes, up to and including its last cell."""
        points = np.hstack(_split_subvectors(points))
        last_centres = self._centres(last_cells)
        max_cost = (last_centres * (last_centres - 2 * points)).sum(
            axis=1, keepdims=True
        )
        costs = _codeword_distances(points, self._centres(cells))
        return (costs < max_cost) | (
            (costs == max_cost) & (cells <= last_cells[:, None])
        )

    def _centres(self, cells: np.ndarray) -> np.ndarray:
        return np.hstack(
            [self.first[cells // self.size], self.second[cells % self.size]]
        )

    def _half_costs(self, points: np.ndarray) -> list[np.ndarray]:
        return list(
            map(
                _codeword_distances,
                _split_subvectors(points),
                (self.first, self.second),
            )
        )

    def cells_needed(
        self, points: np.ndarray, threshold: float, recall: float, seed: int
    ) -> int:
        """Estimate the minimum probe count for pairs too rare to appear among the pilot queries.

        The hardest pairs lie exactly at the threshold, so synthetic neighbours are generated at
        that similarity: in random directions, and towards other points, which is how correlated
        vectors differ. Both sets must reach ``recall``; a pair counts if either side finds it.
        """
        rng = np.random.default_rng(seed)
        anchors = _l2_normalise(points[rng.integers(len(points), size=_PILOT_PAIRS)])

        def count_probes(noise: np.ndarray) -> int:
            noise = _l2_normalise(
                noise - anchors * np.einsum("ij,ij->i", noise, anchors)[:, None]
            )
            synthetic = threshold * anchors + math.sqrt(1 - threshold**2) * noise
            home_cells = next(self.traverse(anchors)), next(self.traverse(synthetic))
            found = np.zeros(len(anchors), bool)
            for count, cells in enumerate(
                zip(self.traverse(anchors), self.traverse(synthetic)), 1
            ):
                found |= (cells[0] == home_cells[1]) | (cells[1] == home_cells[0])
                if found.mean() >= recall:
                    return count
            return self.size**2

        return max(
            count_probes(rng.standard_normal(anchors.shape)),
            count_probes(rng.permutation(anchors)),
        )


class _ProbeSample:
    """Sampled vectors and their home cells, against which other rows are matched by brute force."""

    def __init__(self, index: MultiIndex, points: np.ndarray, threshold: float):
        self.index, self.threshold = index, threshold
        self.units = _l2_normalise(points).astype(np.float32)
        self.homes = index.nearest_cells(points, 1)[:, 0]

    def pairs(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each chunk of points with the chunk indices and sample indices of its matches."""
        for chunk in iter_chunks(points, 4 * _CHUNK_VALUES // len(self.units)):
            cosines = _l2_normalise(chunk).astype(np.float32) @ self.units.T
            match_idx = np.flatnonzero(cosines >= self.threshold - _COSINE_TOLERANCE)
            yield chunk, *np.divmod(match_idx, len(self.units))

    def partners(self, points: np.ndarray) -> np.ndarray:
        """Count the sampled vectors that each point matches."""
        counts = [
            np.bincount(row, minlength=len(chunk))
            for chunk, row, _ in self.pairs(points)
        ]
        return np.concatenate(counts)

    def steps(self, points: np.ndarray) -> np.ndarray:
        """Return the number of cells each point must probe to find all its sampled matches."""
        matches = self.pairs(points)
        steps = [
            self.index.steps_to(chunk, row, self.homes[col])
            for chunk, row, col in matches
        ]
        return np.concatenate(steps)


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_rows: int = 16_384,
    block_rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Two rows are linked if the index makes them a candidate pair and their double-precision cosine
    similarity is at least ``threshold``. ``n_links`` counts a row's direct links, ``component_id``
    is the smallest id in its connected component, and ``kept`` is true if that is the row's own id.
    Codebooks are fitted on at most ``sample_rows`` vectors. ``recall`` is the minimum expected
    fraction of a row's links that are found, regardless of local density. Exact duplicates and
    links to a sampled vector are always found.

    A vector has no links if it is null, zero, contains a null or non-finite component or does not
    have the most common dimension. Duplicate rows link to each other. A null id is never used as a
    component id and is not kept. Other columns are ignored. Empty input gives an empty result.

    Exact duplicates are first collapsed into one weighted vector. Tasks return link counts and
    node-to-root edges, never the full set of pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold is a cosine above 0.")
    space = Space.of(vectors)
    digest = array(*(xxhash64(lit(salt), "embedding") for salt in (0, 1)))
    df = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        "embedding",
        when(space.takes_part(), digest).alias("digest"),
    )
    if space.rows:
        distinct = (
            df.dropna(subset="digest")
            .groupBy("digest", "embedding")
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        )
        nodes = materialise(
            distinct.withColumn("node", monotonically_increasing_id()), "vectors"
        )
        block_rows = block_rows or space.block_rows()
        verified = _find_verified_links(
            nodes, threshold, recall, sample_rows, block_rows, seed
        )
        degrees = verified.groupBy("node").agg(F.sum("links").alias("links"))
        n_links = F.col("copies") - 1 + coalesce("links", lit(0))
        link_counts = nodes.join(degrees, "node", "left")
        link_counts = link_counts.select(
            "node", "first_id", "digest", n_links.alias("n_links")
        )
        df = df.join(
            label_components(link_counts, verified.select("node", "root")),
            "digest",
            "left",
        )
    else:
        df = df.withColumns(dict.fromkeys(("n_links", "component_id"), lit(None)))
    component_id = coalesce("component_id", "vec_id")
    return df.select(
        "vec_id",
        coalesce("n_links", lit(0)).cast("long").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(F.col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _find_verified_links(
    nodes: DataFrame,
    threshold: float,
    recall: float,
    sample_rows: int,
    block_rows: int,
    seed: int,
) -> DataFrame:
    """Return one row per task and linked ``node``, with its local ``links`` count and ``root``."""
    n_nodes = nodes.count()
    points = to_matrix(
        sample(nodes.select("embedding"), n_nodes, sample_rows)["embedding"]
    )
    size = min(
        math.isqrt(n_nodes // _CELL_ROWS),
        len(points) // _POINTS_PER_CODEWORD,
        _MAX_CODEWORDS,
    )
    index = MultiIndex.fit(points, max(size, 1))
    probe_sample = _ProbeSample(index, points, threshold)
    # Rows with few sampled matches cannot estimate their own recall, so use them as pilots.
    # Take them from the end of the sample because the first rows initialised the codewords.
    pilots = points[probe_sample.partners(points) * (1 - recall) < 1][-_PILOT_ROWS:]
    min_probes = max(
        _calibrate_probe_count(index, nodes, pilots, threshold, recall),
        index.cells_needed(points, threshold, recall, seed),
    )

    queries = nodes.select(
        "node", "copies", "embedding", F.col("digest")[0].alias("spread")
    )
    cell_cols = {"cell": F.col("cells")[0], "last": element_at("cells", -1)}
    indexed = materialise(
        _with_probe_cells(queries, probe_sample, min_probes).withColumns(cell_cols),
        "multi-index",
    )
    verified = join_by_cell(
        indexed.drop("cells"),
        indexed.drop("last"),
        index.size**2,
        block_rows,
        lambda index_block, query_block: _verify_block(
            index, index_block, query_block, threshold
        ),
        _VERIFIED_SCHEMA,
    )
    return materialise(verified, "verified")


def _calibrate_probe_count(
    index: MultiIndex,
    nodes: DataFrame,
    pilots: np.ndarray,
    threshold: float,
    recall: float,
) -> int:
    """Return the probe count at which a ``recall`` fraction of linked pilots reach ``recall``."""
    if not len(pilots):
        return 1
    pilot_sample = _ProbeSample(index, pilots, threshold)

    def compute_match_steps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for points, *pairs in pilot_sample.pairs(to_matrix(batch["embedding"])):
                home_cells = next(index.traverse(points))
                chunk_size = _CHUNK_VALUES // max(index.size, points.shape[1])
                for row, pilot in (
                    c.T for c in iter_chunks(np.column_stack(pairs), chunk_size)
                ):
                    steps = index.steps_to(
                        pilots[pilot], np.arange(len(row)), home_cells[row]
                    )
                    not_self = (pilots[pilot] != points[row]).any(axis=1)
                    yield pa.record_batch(
                        {"pilot": pilot[not_self], "steps": steps[not_self]}
                    )

    matches = nodes.select("embedding").mapInArrow(
        compute_match_steps, "pilot long, steps long"
    )
    percentile = expr(f"percentile_disc({recall}) WITHIN GROUP (ORDER BY steps)").alias(
        "steps"
    )
    probe_counts = (
        matches.groupBy("pilot").agg(percentile).toArrow()["steps"].to_numpy()
    )
    return (
        int(np.quantile(probe_counts, recall, method="higher"))
        if len(probe_counts)
        else 1
    )


def _with_probe_cells(
    queries: DataFrame, probe_sample: _ProbeSample, min_probes: int
) -> DataFrame:
    """Add the ``cells`` to probe: at least ``min_probes``, and enough for all sampled matches."""

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["embedding"])
            steps = np.maximum(probe_sample.steps(points), min_probes)
            # Bucket rows by probe count so that long traversals do not slow down short ones.
            buckets = np.ceil(np.log2(steps / min_probes))
            for bucket_rows in (
                np.flatnonzero(buckets == b) for b in np.unique(buckets)
            ):
                for rows in iter_chunks(
                    bucket_rows, _CHUNK_VALUES // steps[bucket_rows].max()
                ):
                    cells = probe_sample.index.nearest_cells(
                        points[rows], steps[rows].max()
                    )
                    cells = cells[np.arange(cells.shape[1]) < steps[rows, None]].astype(
                        np.int32
                    )
                    cell_lists = pa.ListArray.from_arrays(
                        np.append(0, steps[rows].cumsum()), cells
                    )
                    yield batch.take(rows).append_column("cells", cell_lists)

    cells_schema = StructType.fromDDL("cells array<int>")
    return queries.mapInArrow(add_cells, StructType([*queries.schema, *cells_schema]))


class _BlockSide:
    """The indexed side or the query side of one block, with a link count for each row."""

    def __init__(self, table: pa.Table):
        self.node = table["node"].to_numpy()
        self.copies = table["copies"].to_numpy()
        self.points = _rescale(to_matrix(table["embedding"]))
        self.norms = np.linalg.norm(self.points, axis=1)
        self.home = table["cell"].to_numpy()
        self.links = np.zeros(len(table), np.int64)


def _verify_block(
    index: MultiIndex, index_block: pa.Table, query_block: pa.Table, threshold: float
) -> pa.Table:
    members = _BlockSide(index_block)
    queries = _BlockSide(query_block)
    last_cells = index_block["last"].to_numpy()
    edges = [(members.node[:0], members.node[:0])]
    for q, m in iter_tiles(members.home, query_block["cells"]):
        dot_products = queries.points[q] @ members.points[m].T
        linked = (
            dot_products / np.outer(queries.norms[q], members.norms[m]) >= threshold
        )
        linked &= queries.node[q, None] != members.node[m]
        row_mask = linked.any(axis=1)
        column_mask = linked.any(axis=0)
        if not row_mask.any():
            continue
        q = q[row_mask]
        m = m[column_mask]
        linked = linked[np.ix_(row_mask, column_mask)]
        # Avoid double counting: a pair found from both sides counts only for the smaller query node.
        home_cells, home_idx = np.unique(queries.home[q], return_inverse=True)
        found_in_reverse = index.visits(members.points[m], last_cells[m], home_cells).T
        linked &= ~found_in_reverse[home_idx] | (
            queries.node[q, None] < members.node[m]
        )
        queries.links[q] += linked @ members.copies[m]
        members.links[m] += queries.copies[q] @ linked
        row, column = np.nonzero(linked)
        edges.append(
            local_connected_components(queries.node[q[row]], members.node[m[column]])
        )

    node, root = local_connected_components(*map(np.concatenate, zip(*edges)))
    links = np.zeros(len(node), np.int64)
    for side in (members, queries):
        has_links = side.links > 0
        links[np.searchsorted(node, side.node[has_links])] += side.links[has_links]
    return pa.table({"node": node, "root": root, "links": links})


def _rescale(points: np.ndarray) -> np.ndarray:
    """Scale each point by a power of two so that squaring cannot overflow. Preserves cosines."""
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])


def _l2_normalise(points: np.ndarray) -> np.ndarray:
    points = _rescale(points)
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    return points / np.where(norms > 0, norms, 1.0)


def _quantise(values: np.ndarray) -> np.ndarray:
    return np.round(values / _QUANTISATION_STEP) * _QUANTISATION_STEP


def _split_subvectors(points: np.ndarray) -> list[np.ndarray]:
    return np.array_split(_quantise(_l2_normalise(points)), 2, axis=1)


def _codeword_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, minus each point's squared norm."""
    return np.square(codebook).sum(axis=1) - 2 * points @ codebook.T


def _fit_kmeans(points: np.ndarray, size: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from the first points, which arrive in hash order."""
    codebook = points[:size].copy()
    for _ in range(_KMEANS_STEPS):
        chunks = iter_chunks(points, _CHUNK_VALUES // size)
        codes = np.concatenate(
            [_codeword_distances(c, codebook).argmin(axis=1) for c in chunks]
        )
        for code in np.unique(codes):
            codebook[code] = points[codes == code].mean(axis=0)
    return codebook
