"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The outlines of all pages from a host are merged into one tree. A node's importance depends on how
much its *presentation* (its sequence of children) and *content* (its text blocks) vary across
pages; both are measured by entropy. Low-importance subtrees are then pruned from each page. Entropy
cannot detect user comments, which do vary, or boilerplate on single-page sites, so importance is
also weighted by the node's role in the markup and by the fraction of its text outside links.

The tree is a table with one row per node, built by aggregation, so no task holds an entire site.

Null or empty markup yields empty text. A page with no host in its ``url`` is treated as its own
site. All rows are returned, including duplicates and null ids; empty input yields empty output.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from voltreel.llm.batches import prepare_workers, slice_by_bytes
from voltreel.llm.corpus import sanitise_text
from voltreel.llm.page_outline import Outline, Role, hash_text
from voltreel.operators.joins import lookup_join
from voltreel.storage.scratch import materialize

# A subtree is pruned if its importance is below this fraction of the main content's importance.
THRESHOLD = 0.6
# A node with n presentation styles inherits ATTENUATION ** n of its importance from its children.
ATTENUATION = 0.9
# Importance multiplier for nodes outside the article, on pages whose markup identifies one.
OUTSIDE_ARTICLE_WEIGHT = 0.25

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)"
_NODE_FIELDS = {"key": pa.int64(), "parent": pa.int32(), "role": pa.int32()}
_OCCURRENCE_FIELDS = {
    "key": pa.int64(),
    "style": pa.int64(),
    "contents": pa.list_(pa.int64()),
    "characters": pa.int64(),
    "linked": pa.int64(),
}
_OUTLINE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "layout": pa.int64(),
        "nodes": pa.list_(pa.struct(_NODE_FIELDS)),
        "sightings": pa.list_(pa.struct(_OCCURRENCE_FIELDS)),
        "blocks": pa.list_(pa.struct({"node": pa.int32(), "text": pa.string()})),
    }
)


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` (retained blocks, space-joined in page order)."""
    outlines = materialize(parse_page_outlines(pages), compression="zstd")
    tree = materialize(build_style_tree(outlines))

    @arrow_udf("array<boolean>")
    def compute_keep_masks(layouts: pa.Array) -> pa.Array:
        masks = [
            flag_important_nodes(nodes, threshold) for nodes in layouts.to_pylist()
        ]
        return pa.array(masks, pa.list_(pa.bool_()))

    # Pages with the same layout share a keep mask, and only the masks are joined to the texts.
    layouts = outlines.select("layout", posexplode("nodes").alias("number", "node"))
    nodes = materialize(layouts.select("layout", "number", "node.*").distinct())
    scored = lookup_join(nodes, tree, ["key"])
    sorted_nodes = sort_array(
        collect_list(struct(*scored.drop("key", "layout").columns))
    )
    masks = scored.groupBy("layout").agg(sorted_nodes.alias("nodes"))
    masks = materialize(
        masks.select("layout", compute_keep_masks("nodes").alias("kept"))
    )

    texts = outlines.select("page_id", "url", "layout", "blocks")
    retained_blocks = F.filter("blocks", lambda block: col("kept")[block["node"]])
    return lookup_join(texts, masks, ["layout"]).select(
        "page_id", "url", array_join(retained_blocks["text"], " ").alias("text")
    )


def parse_page_outlines(pages: DataFrame) -> DataFrame:
    """Parse each row of ``page_id``, ``url`` and ``html`` into its nodes and text blocks."""
    prepare_workers(pages.sparkSession)
    return pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        regexp_extract(lower(sanitise_text("url")), _HOST_PATTERN, 1).alias("host"),
        sanitise_text("html"),
    ).mapInArrow(_parse_outline_batches, from_arrow_schema(_OUTLINE_SCHEMA))


def build_style_tree(outlines: DataFrame) -> DataFrame:
    """Aggregate outlines into ``presentation`` and ``content`` scores, one row per node ``key``.

    Logarithms use base ``m``, the number of pages containing the node. Presentation is the entropy
    of the node's styles. Content is one minus the mean entropy of its distinct blocks across
    pages, where a block found on ``c`` pages has entropy ``log c``. Both are smoothed as if there
    were one extra page unlike the others, because small samples are unreliable.
    """
    occurrences = outlines.select(inline("sightings"))
    n_pages = col("pages")
    style_stats = (
        occurrences.groupBy("key", "style")
        .agg(
            count("*").alias("pages"),
            count_if(col("characters") > 0).alias("with_text"),
            F.sum("characters").alias("characters"),
            F.sum("linked").alias("linked"),
        )
        .groupBy("key")
        .agg(
            count("*").alias("styles"),
            (F.sum(n_pages * log(n_pages)) / F.sum(n_pages)).alias("style_spread"),
            *(
                F.sum(name).alias(name)
                for name in ("pages", "with_text", "characters", "linked")
            ),
        )
    )
    content_stats = (
        occurrences.select("key", explode("contents").alias("block"))
        .groupBy("key", "block")
        .agg(count("*").alias("pages"))
        .groupBy("key")
        .agg(avg(log(n_pages)).alias("content_spread"))
    )
    link_density = least(zeroifnull(try_divide("linked", "characters")), lit(1.0))
    return style_stats.join(content_stats, "key", "left").select(
        "key",
        "styles",
        _diversity_score("style_spread", "pages").alias("presentation"),
        _diversity_score("content_spread", "with_text").alias("content"),
        (1 - link_density).alias("unlinked"),
        (col("characters") / n_pages).alias("size"),
    )


def flag_important_nodes(nodes: list[dict], threshold: float) -> list[bool]:
    """Return whether to keep each node's text, given the style tree rows of a page's nodes."""
    has_article = any(node["role"] == Role.ARTICLE and node["size"] for node in nodes)
    role_weights = {
        Role.ARTICLE: 1.0,
        Role.PLAIN: OUTSIDE_ARTICLE_WEIGHT if has_article else 1.0,
    }
    weights = [role_weights.get(node["role"], 0.0) for node in nodes]
    scores = [
        weight * node["unlinked"] * node["content"]
        for weight, node in zip(weights, nodes)
    ]

    # Bottom-up: score each subtree by the size-weighted mean of its parts and its style diversity.
    sizes = [node["size"] for node in nodes]
    weighted_scores = [score * size for score, size in zip(scores, sizes)]
    main_idx = max(
        range(len(nodes)), key=lambda i: (weighted_scores[i], weights[i] * sizes[i])
    )
    subtree_scores = [0.0] * len(nodes)
    for i, node in reversed(list(enumerate(nodes))):
        attenuation = ATTENUATION ** node["styles"] if sizes[i] > node["size"] else 1.0
        subtree_scores[i] = attenuation * weighted_scores[i] / (sizes[i] or 1)
        subtree_scores[i] += (1 - attenuation) * weights[i] * node["presentation"]
        if i and weights[i]:
            sizes[node["parent"]] += sizes[i]
            weighted_scores[node["parent"]] += sizes[i] * subtree_scores[i]

    # Top-down: keep the path to the main content, and prune other subtrees below the cutoff.
    cutoff = threshold * scores[main_idx]
    keep = [False] * len(nodes)
    while main_idx >= 0:
        keep[main_idx], main_idx = True, nodes[main_idx]["parent"]
    for i, node in enumerate(nodes):
        keep[i] = keep[i] or keep[node["parent"]] and subtree_scores[i] >= cutoff
    return [
        keep[i] and weights[i] > 0 and scores[i] >= cutoff for i in range(len(nodes))
    ]


def _diversity_score(spread_col: str, count_col: str) -> Column:
    similarity = zeroifnull(try_divide(spread_col, log(count_col)))
    # Round so that floating-point summation order cannot affect which nodes are kept.
    return F.round(1 - similarity * (1 - 1 / greatest(count_col, lit(1))), 6)


def _parse_outline_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["html"]):
            yield pa.RecordBatch.from_pylist(
                list(map(_parse_outline_row, batch[row_slice].to_pylist())),
                _OUTLINE_SCHEMA,
            )


def _parse_outline_row(page: dict) -> dict:
    outline = Outline(page["host"] or page["html"], page["html"])
    return {
        "page_id": page["page_id"],
        "url": page["url"],
        "layout": hash_text(str([node.key for node in outline.nodes])),
        "nodes": [(node.key, node.parent, int(node.role)) for node in outline.nodes],
        "sightings": [
            (
                node.key,
                hash_text(str(node.children)),
                list(node.contents),
                node.characters,
                node.linked_characters,
            )
            for node in outline.nodes
        ],
        "blocks": outline.blocks,
    }
