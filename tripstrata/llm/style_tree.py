"""Main text extraction from web pages using a site style tree.

The method follows Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). The DOM trees
of a host's pages are merged, so that each node represents the same position on all of them. A node's importance is
the entropy of its content and layout across pages, and low-importance branches are pruned from every page. Entropy
cannot distinguish rotating ads or comments from an article, and is uninformative for a single-page host, so the zone
declared by the markup bounds each node's importance.

The tree is a table with one row per node. It is built only from aggregations, so no task holds an entire host.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.llm.batches import (
    prepare_for_python_udf,
    iter_chunk_bounds,
    to_python_strings,
)
from tripstrata.llm.html_blocks import FURNITURE, PROSE, extract_blocks
from tripstrata.operators.frames import broadcast_if_small
from tripstrata.sources.workspace import materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
# A block's content features are its phrases, with numbers normalized, as in "© 2024 Name | All rights reserved".
_PHRASE_SEPARATOR = r" [|·•–—] "
_BLOCKS_SCHEMA = "array<struct<path: string, zone: string, style: bigint, text: string, link_share: double>>"
_ARROW_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "path": pa.string(),
            "zone": pa.string(),
            "style": pa.int64(),
            "text": pa.string(),
            "link_share": "f8",
        }
    )
)


@dataclass(frozen=True)
class PruningConfig:
    """Settings for pruning the style tree.

    A node is pruned if its importance is below ``threshold`` times the highest importance on the page. Entropy is
    only used for nodes that appear on at least ``min_pages`` distinct pages. The layout weight of a node with n
    distinct styles is ``1 - attenuation ** n``.
    """

    threshold: float = 0.35
    min_pages: int = 3
    attenuation: float = 0.9


def extract_main_text(
    pages: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` for each page, with its important blocks in order, one per line.

    Only ``page_id``, ``url`` and ``html`` are read, and IDs do not affect extraction. A null or empty page yields
    empty text. A page whose URL has no host is treated as its own site. Duplicate rows are preserved in the output
    but counted once in the tree, so they do not make an article look like a template. Pages are never truncated,
    nodes exactly at the threshold are kept, and empty input returns no rows.
    """
    parsed = _parse_pages(pages)
    outlines = _fingerprint_pages(parsed)
    layouts = outlines.select(
        "layout", F.explode("blocks.node").alias("node")
    ).distinct()
    scored = layouts.join(
        _compute_node_importance(outlines, pruning).where(F.col("zone") != FURNITURE),
        "node",
    )
    max_score = F.max("importance").over(Window.partitionBy("layout"))
    important = scored.withColumn("best", max_score).where(
        F.col("importance") >= pruning.threshold * F.col("best")
    )
    main_nodes = materialize(
        important.groupBy("layout").agg(F.collect_list("node").alias("important")),
        "layouts",
    )

    main_blocks = F.filter(
        "blocks", lambda block: F.array_contains("important", _node_id(block))
    )
    text = F.coalesce(F.array_join(main_blocks["text"], "\n"), F.lit(""))
    return parsed.join(broadcast_if_small(main_nodes), "layout", "left").select(
        "page_id", "url", text.alias("text")
    )


def build_site_style_tree(
    pages: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return one row per node that contains text, with its ``site``, ``path``, ``zone``, ``pages`` count and scores.

    ``content`` and ``presentation`` range from 0 (identical on all pages) to 1 (different on every page).
    ``importance`` combines them with the link density and the zone declared by the markup.
    """
    parsed = _parse_pages(pages)
    blocks = parsed.select("site", F.explode("blocks").alias("block"))
    node_paths = blocks.select(
        _node_id(F.col("block")).alias("node"), "site", "block.path"
    ).distinct()
    return node_paths.join(
        _compute_node_importance(_fingerprint_pages(parsed), pruning), "node"
    ).drop("node")


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Derive each page's ``site``, ``blocks`` and ``layout`` (a hash of its distinct node IDs)."""

    @F.arrow_udf(_BLOCKS_SCHEMA)
    def parse_blocks(html: pa.Array) -> pa.Array:
        chunks = (
            to_python_strings(html.slice(offset, length))
            for offset, length in iter_chunk_bounds(html)
        )
        return pa.concat_arrays(
            [
                pa.array(list(map(extract_blocks, chunk)), _ARROW_BLOCKS_TYPE)
                for chunk in chunks
            ]
        )

    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    site = F.coalesce(host, F.md5("html"), F.lit(""))
    input_df = prepare_for_python_udf(pages.select("page_id", "url", "html"))
    parsed = input_df.select(
        "page_id", "url", site.alias("site"), parse_blocks("html").alias("blocks")
    )
    return parsed.withColumn(
        "layout",
        F.xxhash64(F.sort_array(F.array_distinct(F.transform("blocks", _node_id)))),
    )


def _node_id(block: Column) -> Column:
    return F.xxhash64("site", block["path"], block["zone"])


def _fingerprint_pages(parsed: DataFrame) -> DataFrame:
    """Replace block text with phrase hashes. Pages that differ only in boilerplate text share a ``fingerprint``."""

    def hash_phrase(text: Column) -> Column:
        return F.struct(F.hash(text).alias("phrase"), F.length(text).alias("size"))

    def hash_block(block: Column) -> Column:
        phrases = F.transform(
            F.split(F.regexp_replace(block["text"], "[0-9]+", "0"), _PHRASE_SEPARATOR),
            hash_phrase,
        )
        passthrough_fields = (
            block[name].alias(name) for name in ("zone", "style", "link_share")
        )
        return F.struct(
            _node_id(block).alias("node"), *passthrough_fields, phrases.alias("phrases")
        )

    content_texts = F.filter("blocks", lambda block: block["zone"] != FURNITURE)["text"]
    page_hash = F.xxhash64("layout", content_texts).alias("fingerprint")
    return materialize(
        parsed.select(
            "layout", page_hash, F.transform("blocks", hash_block).alias("blocks")
        ),
        "outlines",
    )


def _compute_node_importance(outlines: DataFrame, pruning: PruningConfig) -> DataFrame:
    """Return ``zone``, ``pages``, ``content``, ``presentation`` and ``importance`` for each ``node``."""
    blocks = outlines.select("fingerprint", F.inline("blocks"))
    page_styles = blocks.groupBy("node", "zone", "fingerprint").agg(
        F.min("style").alias("style")
    )
    style_stats = (
        page_styles.groupBy("node", "zone", "style")
        .count()
        .groupBy("node", "zone")
        .agg(
            F.sum("count").alias("pages"),
            F.expr("count(*) AS styles"),
            F.expr("sum(count * ln(count)) AS sameness"),
        )
    )
    # A phrase that appears on k of a node's m pages has normalized entropy log k / log m.
    phrase_stats = (
        blocks.select("fingerprint", "node", "link_share", F.inline("phrases"))
        .groupBy("node", "phrase", "size")
        .agg(
            F.count_distinct("fingerprint").alias("holders"),
            F.max("link_share").alias("link_share"),
        )
        .groupBy("node")
        .agg(
            F.expr(
                "try_divide(sum(size * holders * ln(holders)), sum(size * holders)) AS spread"
            ),
            F.expr(
                "try_divide(sum(size * holders * link_share), sum(size * holders)) AS link_share"
            ),
        )
    )
    has_min_pages = F.col("pages") >= max(pruning.min_pages, 2)
    nodes = style_stats.join(phrase_stats, "node").withColumns(
        {
            "content": F.when(
                has_min_pages, F.expr("greatest(1 - spread / ln(pages), 0)")
            ).otherwise(1.0),
            "presentation": F.when(
                has_min_pages, F.expr("greatest(1 - sameness / pages / ln(pages), 0)")
            ).otherwise(1.0),
        }
    )
    layout_weight = 1 - F.pow(F.lit(pruning.attenuation), "styles")
    diversity = 1 - (1 - F.col("content")) * (1 - layout_weight * F.col("presentation"))
    importance = (
        F.when(F.col("zone") == FURNITURE, 0.0)
        .when(F.col("zone") == PROSE, (1 + diversity) / 2)
        .otherwise(diversity * (1 - F.col("link_share")))
    )
    return nodes.select(
        "node",
        "zone",
        "pages",
        "content",
        "presentation",
        F.round(importance, 9).alias("importance"),
    )
