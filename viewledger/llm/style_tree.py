"""Main text extraction from web pages using a per-site style tree.

All pages of a host are merged into one tree whose nodes are paths from the root. Template
boilerplate repeats the same child layouts and text blocks, which entropy measures can detect. The
method is from Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003).

Entropy cannot distinguish an article from comments or rotating ads, and a single-page site has no
repetition to measure. Node importance is therefore also weighted by markup heuristics.

The tree is a table with one row per node, built by aggregation, so a host's pages never have to be
collected in one place.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import batched
from statistics import fmean

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_sort,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewledger.llm.markup import content_weights, parse_page
from viewledger.llm.storage import (
    limit_arrow_batch_size,
    broadcast_if_small,
    materialise,
)

_OUTLINE_SCHEMA = """host string, layout long, content long,
    nodes array<struct<node: long, parent: long, is_plain: boolean, style: long>>,
    blocks array<struct<node: long, feature: long, chars: long, weight: double>>"""
_TEXTS_SCHEMA = (
    "page_id long, url string, layout long, nodes array<long>, texts array<string>"
)

_ATTENUATION = 0.9
# Pseudocount of unrelated pages used to smooth entropies, since small samples are weak evidence.
_PRIOR_PAGES = 3
# Presentation importance saturates at this many equally likely child layouts.
_DIVERSE_STYLES = 16
_BATCH_PAGES = 256


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, use_markup: bool = True
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_chars`` for each row of ``pages``.

    A branch is pruned if its importance is below ``threshold`` times that of the site's main node.
    The remaining blocks are joined with newlines in page order, with character references decoded
    and whitespace collapsed. If ``use_markup`` is false, importance is based on entropy alone.

    Null or empty ``html`` yields empty text. Pages without a host are treated as one site.
    Duplicate pages count once in the tree, but each gets an output row. Other columns are ignored.
    """
    host = regexp_extract("url", r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1)
    pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8("url").alias("url"),
        coalesce(lower(host), lit("")).alias("host"),
        make_valid_utf8(coalesce("html", lit(""))).alias("html"),
    )
    outlines = materialise(
        _map_pages(pages, _ParsedPage.outline, _OUTLINE_SCHEMA), "outlines"
    )
    noisy_nodes = materialise(
        find_noisy_nodes(outlines, build_style_tree(outlines, use_markup), threshold),
        "noise",
    )

    # Re-reading the pages is cheaper than materialising their text and usually avoids shuffling it.
    texts = _map_pages(pages, _ParsedPage.texts, _TEXTS_SCHEMA)
    texts = texts.join(
        broadcast_if_small(noisy_nodes, 48 + 8 * size("noisy")), "layout"
    )
    main_blocks = F.filter(
        "texts", lambda _, i: ~array_contains("noisy", col("nodes")[i])
    )
    extracted = texts.select(
        "page_id", "url", array_join(main_blocks, "\n").alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def build_style_tree(outlines: DataFrame, use_markup: bool) -> DataFrame:
    """Compute ``styles`` and ``presentation`` and ``content`` importance per host and node.

    Presentation importance is the entropy of a node's child layouts. Content importance is one
    minus the mean entropy of its text blocks' distribution across the site's pages.
    """
    pages = materialise(
        outlines.dropDuplicates(["layout", "content"]), "distinct-pages"
    )
    sites = pages.groupBy("host").agg(count("*").alias("site_pages"))

    frequency = col("count")
    entropy = log(F.sum(frequency)) - F.sum(frequency * log(frequency)) / F.sum(
        frequency
    )
    style_stats = (
        pages.select("host", inline("nodes"))
        .groupBy("host", "node", "style")
        .count()
        .groupBy("host", "node")
        .agg(count("*").alias("styles"), entropy.alias("style_entropy"))
    )
    weighted_chars = col("chars") * (col("weight") if use_markup else lit(1.0))
    content_stats = (
        pages.select("host", inline("blocks"))
        .groupBy("host", "node", "feature")
        .agg(
            count("*").alias("count"),
            F.sum("chars").alias("chars"),
            F.sum(weighted_chars).alias("mass"),
        )
        .groupBy("host", "node")
        .agg(
            avg(log(frequency)).alias("block_entropy"),
            (F.sum("mass") / F.sum("chars")).alias("weight"),
            F.sum("chars").alias("chars"),
        )
    )
    smoothed_page_count = col("site_pages") + _PRIOR_PAGES
    presentation = col("style_entropy") / log(
        least(smoothed_page_count, lit(_DIVERSE_STYLES))
    )
    content = col("weight") * (1 - col("block_entropy") / log(smoothed_page_count))
    tree = style_stats.join(content_stats, ["host", "node"], "left").join(
        materialise(sites, "sites"), "host"
    )
    importances = {
        "presentation": _round_importance(least(presentation, lit(1.0))),
        "content": _round_importance(content),
    }
    tree = tree.withColumns(importances).select(
        "host", "node", "styles", "chars", *importances
    )
    return materialise(tree, "style-tree")


def find_noisy_nodes(
    outlines: DataFrame, tree: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``noisy`` (boilerplate) nodes for each ``layout``, i.e. a page's set of nodes."""
    main_importance = F.max(
        struct((col("content") * col("chars")).alias("mass"), "content")
    )["content"]
    cutoffs = tree.groupBy("host").agg(
        (threshold * coalesce(main_importance, lit(0.0))).alias("bar")
    )
    node_struct = struct(
        "place", "node", "parent", "is_plain", "styles", "presentation", "content"
    )

    @arrow_udf("array<long>")
    def prune(layouts: pa.Array, cutoffs: pa.Array) -> pa.Array:
        noisy_nodes = [
            _prune_layout(nodes.as_py(), cutoff.as_py())
            for nodes, cutoff in zip(layouts, cutoffs)
        ]
        return pa.array(noisy_nodes, pa.list_(pa.int64()))

    return (
        outlines.dropDuplicates(["layout"])
        .select("layout", posexplode("nodes").alias("place", "element"))
        .select("layout", "place", "element.*")
        .join(tree.join(materialise(cutoffs, "bars"), "host"), "node")
        .groupBy("layout", "bar")
        .agg(array_sort(collect_list(node_struct)).alias("nodes"))
        .select("layout", prune("nodes", "bar").alias("noisy"))
    )


def _round_importance(importance: Column) -> Column:
    """Round a score so that order-dependent floating-point error in sums cannot break ties."""
    return F.round(importance, 9)


def _prune_layout(nodes: list[dict], cutoff: float) -> list[int]:
    """Return the IDs of a layout's noisy nodes. ``nodes`` must list parents before children.

    Plain body text inherits the status of its enclosing branch. A heading repeated across articles
    is therefore kept if the branch's composite importance (presentation and descendants) meets
    ``cutoff``.
    """
    child_scores = defaultdict(list)
    composite_scores = {}
    for node in reversed(nodes):
        scores = child_scores[node["node"]] + (
            [] if node["content"] is None else [node["content"]]
        )
        descendant_weight = _ATTENUATION ** node["styles"]
        score = (1 - descendant_weight) * node[
            "presentation"
        ] + descendant_weight * fmean(scores or [0.0])
        composite_scores[node["node"]] = score
        child_scores[node["parent"]].append(score)

    root = nodes[0]
    in_important_branch = {}
    noisy_nodes = []
    for node in nodes:
        inherits_importance = node["is_plain"] and in_important_branch[node["parent"]]
        is_important = node is not root and composite_scores[node["node"]] >= cutoff
        in_important_branch[node["node"]] = inherits_importance or is_important
        content = node["content"]
        if content is not None and (
            content == 0 or (content < cutoff and not inherits_importance)
        ):
            noisy_nodes.append(node["node"])
    return noisy_nodes


class _ParsedPage:
    """A parsed page whose elements are mapped to nodes in its site's style tree."""

    def __init__(self, page_id: int | None, url: str | None, host: str, html: str):
        self.page_id = page_id
        self.url = url
        self.host = host
        elements, self.blocks = parse_page(html)
        elements_with_text = {elements[0], *(block.element for block in self.blocks)}
        for element in reversed(elements):
            if element in elements_with_text:
                elements_with_text.add(element.parent)
        self.node_of = {None: _hash(host)}
        self.elements = {}
        for element in filter(elements_with_text.__contains__, elements):
            self.node_of[element] = _hash(element.step, self.node_of[element.parent])
            self.elements.setdefault(self.node_of[element], element)
        self.layout = _hash(str(list(self.elements)))

    def outline(self) -> tuple:
        nodes = [
            (
                node,
                self.node_of[element.parent],
                element.is_plain,
                _hash(str(element.children)),
            )
            for node, element in self.elements.items()
        ]
        blocks = [
            (self.node_of[block.element], _hash(block.text), len(block.text), weight)
            for block, weight in zip(self.blocks, content_weights(self.blocks))
        ]
        blocks = list(dict.fromkeys(blocks))
        return self.host, self.layout, _hash(str((nodes, blocks))), nodes, blocks

    def texts(self) -> tuple:
        nodes = [self.node_of[block.element] for block in self.blocks]
        return (
            self.page_id,
            self.url,
            self.layout,
            nodes,
            [block.text for block in self.blocks],
        )


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text.encode(), seed) >> 1


def _map_pages(
    pages: DataFrame, to_record: Callable[[_ParsedPage], tuple], schema: str
) -> DataFrame:
    limit_arrow_batch_size(pages.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        records = (
            to_record(_ParsedPage(*(value.as_py() for value in row))) for row in rows
        )
        for chunk in batched(records, _BATCH_PAGES):
            yield pa.record_batch(list(map(list, zip(*chunk))), arrow_schema)

    return pages.mapInArrow(parse_batches, schema)
