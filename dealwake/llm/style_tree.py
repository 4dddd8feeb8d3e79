"""Main text extraction from web pages by comparing pages within each site.

The outlines of a host's pages are merged into one *site style tree* (Yi, Liu and Li, 2003). A node is important
if its child layout or its content varies across pages, both measured by entropy. Boilerplate that a site repeats
on every page has zero entropy and is pruned regardless of its markup.

Entropy misses two cases: single-page sites, and boilerplate that differs on every page, such as comments.
Nodes that the markup identifies as boilerplate, or that have high link density, therefore also get zero importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.llm.frames import Lookup
from dealwake.llm.page_outline import (
    ARTICLE,
    FORM,
    FURNITURE,
    MAIN,
    OUTLINE_SCHEMA,
    parse_outline,
)
from dealwake.llm.texts import decode_utf8, map_texts
from dealwake.workspace import materialize

# Captures the host of a URL, without a leading "www".
_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"

# Weight of zero-importance text, so that articles are still extracted from a site where they are all identical.
_BASE_WEIGHT = 0.05

_MAX_LINK_DENSITY = 0.6


def extract_main_text(pages: DataFrame, min_importance: float = 0.35) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's full ``html``.

    The article may span any containers within its ``article`` or ``main`` element, or the page if it has neither.
    A subtree is pruned if none of its nodes reaches ``min_importance``, relative to the article's own importance.
    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space.

    Null or empty pages and pages without an article yield empty text. A page without a host is scored in
    isolation. Duplicate pages count once in their site's tree and all get the same text. Null and duplicate ids
    are passed through, and other columns are ignored.
    """
    host = F.nullif(F.regexp_extract(F.lower("url"), _HOST, 1), F.lit(""))
    html_df = pages.select("page_id", "url", F.col("html").alias("text"))
    parsed = html_df.select(
        "page_id",
        "url",
        host.alias("host"),
        map_texts(_outlines, OUTLINE_SCHEMA).alias("outline"),
    )
    parsed = parsed.select("page_id", "url", "host", "outline.*").selectExpr(
        "*",
        "xxhash64(host, nodes.path) AS template",
        "array_distinct(transform(blocks, block -> struct(block.node, hash(block.text) AS text))) AS phrases",
    )
    parsed = materialize(parsed, compression="zstd")

    importance_lookup = _importance_by_template(parsed, build_site_style_trees(parsed))
    scored = importance_lookup.join_to(parsed, "left", spread_by="page_id")

    def prune_pages(outlines: pa.Array, importances: pa.Array) -> pa.Array:
        pairs = zip(outlines, importances, strict=True)
        keep_masks = [
            _Page(nodes.as_py(), scores.as_py()).kept(min_importance)
            for nodes, scores in pairs
        ]
        return pa.array(keep_masks, pa.list_(pa.bool_()))

    pruned = scored.withColumn(
        "kept",
        F.arrow_udf(prune_pages, "array<boolean>").asNondeterministic()(
            "nodes", "rates"
        ),
    )
    text_expr = "array_join(filter(blocks, block -> kept[block.node]).text, ' ')"
    return pruned.selectExpr("page_id", "url", f"{text_expr} AS text")


def _outlines(pages: list[bytes]) -> list[tuple]:
    return [parse_outline(decode_utf8(page).removeprefix("\ufeff")) for page in pages]


def build_site_style_trees(parsed: DataFrame) -> DataFrame:
    """Compute the ``importance`` (0 to 1) of each ``node`` shared by at least two distinct pages of a host.

    Presentation importance is the entropy of the node's styles. Content importance is one minus the mean entropy
    of its phrases across pages. Both use the page count as the logarithm base, and variation in either makes a
    node important. Only counts are shuffled by node, so a very large host does not cause task skew.
    """
    pages = (
        parsed.where("host IS NOT NULL")
        .selectExpr("host", "nodes.path", "nodes.style", "phrases")
        .distinct()
    )
    styles = pages.selectExpr("host", "inline(arrays_zip(path, style))")
    styles = styles.groupBy(F.xxhash64("host", "path").alias("node"), "style").count()
    presentation = styles.groupBy("node").agg(
        F.sum("count").alias("pages"),
        F.sum(F.col("count") * F.log("count")).alias("sameness"),
    )
    phrases = pages.selectExpr("host", "path", "inline(phrases)")
    phrases = phrases.selectExpr("xxhash64(host, path[node]) AS node", "text")
    content = (
        phrases.groupBy("node", "text")
        .count()
        .groupBy("node")
        .agg(F.avg(F.log("count")).alias("repetition"))
    )

    style_redundancy = F.col("sameness") / F.col("pages") / F.log("pages")
    content_redundancy = F.coalesce(F.col("repetition") / F.log("pages"), F.lit(1.0))
    nodes = presentation.where("pages > 1").join(content, "node", "left")
    return nodes.select(
        "node", (1 - style_redundancy * content_redundancy).alias("importance")
    )


def _importance_by_template(parsed: DataFrame, style_trees: DataFrame) -> Lookup:
    """Build a lookup of node importances (``rates``) per template, so a page's text is joined at most once."""
    templates = parsed.selectExpr("template", "host", "nodes.path").distinct()
    nodes = templates.select(
        "template", "host", F.posexplode("path").alias("place", "path")
    )
    scored = nodes.withColumn("node", F.xxhash64("host", "path")).join(
        style_trees, "node", "left"
    )
    importances = _collect_by_position(F.coalesce("importance", F.lit(1.0)))
    return Lookup(
        scored.groupBy("template").agg(importances.alias("rates")),
        "template",
        8 * F.size("rates") + 24,
    )


def _collect_by_position(value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct("place", value.alias("value"))))[
        "value"
    ]


class _Page:
    """A page's nodes with their importance scores from the site style tree."""

    def __init__(self, nodes: list[dict], importances: list[float]) -> None:
        self._nodes = nodes
        self._is_furniture = self._downwards(self._furniture())
        self._importances = [
            0.0 if pruned else score
            for pruned, score in zip(self._is_furniture, importances, strict=True)
        ]

    def kept(self, min_importance: float) -> list[bool]:
        """Return a mask of the nodes whose direct text belongs to the article."""
        indices = range(len(self._nodes))
        weights = [self._weight(idx, self._prose(idx)) for idx in indices]
        in_article = self._article(weights)
        top_idx = max(
            (idx for idx in indices if in_article[idx]), key=weights.__getitem__
        )
        threshold = min_importance * self._importances[top_idx] - 1e-9
        is_important = [
            not pruned and score >= threshold
            for pruned, score in zip(self._is_furniture, self._importances, strict=True)
        ]
        return [in_article[idx] and is_important[idx] for idx in indices]

    def _article(self, weights: list[float]) -> list[bool]:
        """Return a mask of the landmark containing the headline or, failing that, the highest-weighted text.

        Falls back to the whole page if there is no such landmark.
        """
        indices = range(len(self._nodes))
        in_landmark = self._downwards(
            [node["cue"] in (ARTICLE, MAIN) for node in self._nodes]
        )
        headline_weights = [
            self._weight(idx, self._nodes[idx]["headline_chars"]) for idx in indices
        ]
        anchor_weights = headline_weights if any(headline_weights) else weights
        anchor = max(
            indices,
            key=lambda idx: (
                in_landmark[idx] and anchor_weights[idx] > 0,
                anchor_weights[idx],
            ),
        )

        path_to_root = list(self._lineage(anchor))
        landmarks = (
            idx
            for cue in (ARTICLE, MAIN)
            for idx in path_to_root
            if self._nodes[idx]["cue"] == cue
        )
        if landmark := next(landmarks, None):
            return self._downwards([idx == landmark for idx in indices])

        # Treat an unnamed list of unnamed items as comments if it follows the headline and most of the text.
        totals = self._upwards(weights)
        main_children = {
            self._nodes[idx]["parent"]: idx
            for idx in path_to_root[:-1]
            if totals[idx] > 0.5 * totals[0]
        }
        comment_mask = [
            headline_weights[anchor] > 0
            and node["is_bare_list"]
            and idx > main_children.get(node["parent"], idx)
            for idx, node in enumerate(self._nodes)
        ]
        return [not is_comment for is_comment in self._downwards(comment_mask)]

    def _furniture(self) -> list[bool]:
        """Flag link lists and nodes marked up as boilerplate, unless they appear to wrap the whole article."""
        prose = self._upwards([self._prose(idx) for idx in range(len(self._nodes))])
        chars, link_chars = (
            self._upwards([node[field] for node in self._nodes])
            for field in ("chars", "link_chars")
        )
        article_signals = self._upwards(
            [node["headline_chars"] + (node["cue"] == MAIN) for node in self._nodes]
        )

        def is_boilerplate(idx: int, cue: int) -> bool:
            if cue in (FURNITURE, FORM):
                wraps_article = article_signals[idx] and prose[idx] > 0.5 * prose[0]
                return not (
                    wraps_article
                    or (cue == FORM and link_chars[idx] and prose[idx] > 0.9 * prose[0])
                )
            contains_article = (
                cue == ARTICLE or article_signals[idx] or prose[idx] > 0.5 * prose[0]
            )
            return (
                not contains_article
                and link_chars[idx] > _MAX_LINK_DENSITY * chars[idx]
            )

        return [
            is_boilerplate(idx, node["cue"]) for idx, node in enumerate(self._nodes)
        ]

    def _prose(self, idx: int) -> int:
        node = self._nodes[idx]
        return node["chars"] - node["link_chars"] - node["headline_chars"]

    def _weight(self, idx: int, num_chars: int) -> float:
        return (
            0.0
            if self._is_furniture[idx]
            else num_chars * (_BASE_WEIGHT + self._importances[idx])
        )

    def _lineage(self, idx: int) -> Iterator[int]:
        while idx:
            yield idx
            idx = self._nodes[idx]["parent"]
        yield 0

    def _upwards(self, values: list[float]) -> list[float]:
        """Sum ``values`` over each node's subtree, including the node itself."""
        totals = list(values)
        for idx in range(len(totals) - 1, 0, -1):
            totals[self._nodes[idx]["parent"]] += totals[idx]
        return totals

    def _downwards(self, flags: list[bool]) -> list[bool]:
        """Propagate each set flag to the node's descendants, in place."""
        for idx, node in enumerate(self._nodes):
            flags[idx] = flags[idx] or flags[node["parent"]]
        return flags
