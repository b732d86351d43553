"""Extract the main text of web pages by removing each site's template.

Every block-level subtree of every page is hashed, and Spark counts the distinct pages per host that
contain each hash. Subtrees that occur on many pages are treated as the host's template and removed.
Boilerplate that varies between pages, such as adverts and reader comments, cannot be detected this
way, so ``articles`` then handles it using the page's own markup and layout.

Counting shuffles only hashes, keyed by both host and hash, so a large host does not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.llm import arrays, markup
from arcloom.llm.articles import extract_article_text, find_marked_articles
from arcloom.llm.markup import Element
from arcloom.llm.runtime import store
from arcloom.operators.joins import lookup
from arcloom.sources.tasks import Batches, map_batches

# Broadcast up to this many template subtrees (16 MB). Above that, join them to the pages.
BROADCAST_SUBTREES = 2_000_000

_HOST_EXPR = r"lower(regexp_extract(url, r'^\s*(?:(?:[\w+.-]+:)?//)?(?:[^/?#@]*@)?([^/?#]*)', 1))"
_PAGE_SCHEMA = "page_id long, url string, text string, n_template_subtrees long"


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count and fraction of a host's pages on which a template subtree must occur.

    Thresholds are higher inside an element marked as the page's article, since articles often quote
    and copy each other. Pages with the same article are counted once.
    """

    min_pages: int = 3
    min_share: float = 0.1
    min_pages_in_article: int = 8
    min_share_in_article: float = 0.7


def extract_main_text(
    pages_df: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return ``(page_id, url, text, n_template_subtrees)`` for each ``(page_id, url, html)`` row.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space.
    Null or empty HTML produces empty text, and long pages are not truncated. Template removal is
    skipped for URLs without a host. Null ids and duplicate rows are passed through.
    """
    keyed_df = pages_df.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "coalesce(string(html), '') AS html",
    ).selectExpr(
        "page_id",
        "url",
        "make_valid_utf8(html) AS html",
        "xxhash64(page_id, url) AS page",
        f"IF({_HOST_EXPR} <> '', shiftrightunsigned(xxhash64({_HOST_EXPR}), 1), NULL) AS host",
    )
    page_subtrees_df = store(
        map_batches(
            keyed_df.filter("host IS NOT NULL").select("page", "host", "html"),
            _list_subtrees,
            "page long, host long, article long, subtrees array<long>",
        )
    ).rows
    templates = store(_find_template_keys(page_subtrees_df, thresholds))

    if templates["n"] <= BROADCAST_SUBTREES:
        template_keys = np.sort(templates.rows.toArrow()["subtree"].to_numpy())
        broadcast_keys = pages_df.sparkSession.sparkContext.broadcast(template_keys)
        return map_batches(
            keyed_df,
            partial(_extract_text_batches, shared=broadcast_keys),
            _PAGE_SCHEMA,
        )
    subtrees_df = page_subtrees_df.selectExpr("page", "explode(subtrees) AS subtree")
    matched_df = lookup(subtrees_df, templates.rows, "subtree")
    page_templates_df = matched_df.groupBy("page").agg(
        F.expr("sort_array(collect_set(subtree)) AS template")
    )
    return map_batches(
        lookup(keyed_df, page_templates_df, "page", "left"),
        _extract_text_batches,
        _PAGE_SCHEMA,
    )


def _find_template_keys(listed: DataFrame, thresholds: TemplateThresholds) -> DataFrame:
    """Return the keys of the subtrees that meet the template thresholds."""
    min_pages_expr = f"IF(subtree & 1 = 1, {thresholds.min_pages_in_article}, {thresholds.min_pages})"
    min_share_expr = f"IF(subtree & 1 = 1, {thresholds.min_share_in_article}, {thresholds.min_share})"
    host_counts_df = listed.groupBy("host").agg(
        F.countDistinct("article").alias("n_host")
    )
    subtree_counts_df = (
        listed.selectExpr("host", "article", "explode(subtrees) AS subtree")
        .groupBy("host", "subtree")
        .agg(F.countDistinct("article").alias("n"))
        .filter(f"n >= {min_pages_expr}")
    )
    return (
        lookup(subtree_counts_df, host_counts_df, "host")
        .filter(f"n >= {min_share_expr} * n_host")
        .select("subtree")
    )


def _subtree_keys(
    root: Element, articles: list[Element], host: int
) -> dict[Element, int]:
    """Key each block that has text by its hash and host. The low bit is set inside an article."""
    article_elements = {
        element for article in articles for element in article.elements()
    }
    return {
        element: (element.digest ^ host) & ~1 | (element in article_elements)
        for element in root.elements()
        if element.size and element.tag not in markup.INLINE_TAGS
    }


def _parse_pages(
    batch: pa.RecordBatch,
) -> Iterator[tuple[Element, list[Element], int | None]]:
    for html, host in zip(batch["html"].to_pylist(), batch["host"].to_pylist()):
        root = markup.parse(html)
        yield root, find_marked_articles(root), host


def _list_subtrees(batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches, "html"):
        digests, keys = [], []
        for root, articles, host in _parse_pages(batch):
            digests.append(
                max(articles or [root], key=lambda article: article.size).digest
            )
            keys.append(list(set(_subtree_keys(root, articles, host).values())))
        yield pa.record_batch(
            {
                "page": batch["page"],
                "host": batch["host"],
                "article": pa.array(digests, pa.int64()),
                "subtrees": pa.array(keys, pa.list_(pa.int64())),
            }
        )


def _extract_text_batches(batches: Batches, shared: Broadcast | None = None) -> Batches:
    """Extract text using sorted template keys from the ``shared`` broadcast or ``template`` column."""
    for batch in arrays.slice_batches(batches, "html"):
        texts, removed_counts = [], []
        for i, (root, articles, host) in enumerate(_parse_pages(batch)):
            template_keys = (
                shared.value if shared else np.array(batch["template"][i].as_py() or [])
            )
            element_keys = {} if host is None else _subtree_keys(root, articles, host)
            page_keys = np.fromiter(element_keys.values(), np.int64, len(element_keys))
            is_template = template_keys.searchsorted(
                page_keys, "right"
            ) > template_keys.searchsorted(page_keys)
            to_remove = {
                element
                for element, matched in zip(element_keys, is_template.tolist())
                if matched
            }
            removed_counts.append(
                root.delete(to_remove.__contains__) if to_remove else 0
            )
            texts.append(extract_article_text(root))
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": pa.array(texts, pa.string()),
                "n_template_subtrees": pa.array(removed_counts, pa.int64()),
            }
        )
