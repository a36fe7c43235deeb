"""Extract the main text of web pages by removing each site's template.

Element subtrees are hashed and counted per host, and those that recur on many of a host's pages
are removed. Frequency alone cannot detect page-specific boilerplate, such as reader comments, or
any boilerplate on a single-page host, so markup heuristics are applied as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.llm.html_outline import parse_outline
from siltworks.llm.ragged import Ragged, to_list_array, lengths_to_offsets
from siltworks.llm.tasks import Batches, Columns, map_partitions, map_texts
from siltworks.llm.text import sanitize_text
from siltworks.operators.joins import join_on
from siltworks.scratch import Workspace, workspace

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
_OUTLINE_SCHEMA = (
    "blocks array<string>, "
    "subtrees array<struct<digest: long, slot: long, in_content: boolean, first: int, end: int>>"
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Page frequency thresholds for classifying a subtree as part of a host's template.

    Outside marked content, a subtree must appear on at least ``min_pages`` pages and ``min_share``
    of the host's pages. Some slots, such as ads, rotate through a few subtrees. If recurring
    subtrees fill a slot at least ``rotating_fill`` of the time, ``rotating_share`` of the pages is
    enough. Inside ``article`` or ``main``, where a repeated passage may be a quotation,
    ``content_pages`` and ``content_share`` apply.
    """

    min_pages: int = 3
    min_share: float = 0.5
    rotating_fill: float = 0.8
    rotating_share: float = 0.01
    content_pages: int = 5
    content_share: float = 0.9


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    *,
    use_markup: bool = True,
) -> DataFrame:
    """Extract the main text from each row of ``pages(page_id, url, html)``.

    Returns ``page_id, url, text, n_template_blocks``. ``text`` contains the remaining blocks in
    document order, one per line, with character references decoded and whitespace collapsed.
    Scripts, styles and hidden elements are always excluded. ``use_markup`` also removes elements
    marked as menus, headers, footers, sidebars, notices, ads, forms or comments, and everything
    outside ``article`` or ``main`` on pages that have them.

    Null, empty and textless pages produce an empty string. Malformed or truncated HTML is parsed on
    a best-effort basis. Pages are deduplicated by content before counting, so duplicates never
    cause an article to be classified as a template. A page whose URL is null or has no host has no
    template. Null and duplicate IDs pass through, other columns are ignored, and empty input
    produces an empty result.
    """
    html_df = pages.select("page_id", "url", sanitize_text("html").alias("text"))
    parsed = map_texts(
        html_df, partial(_parse_outlines, use_markup), _OUTLINE_SCHEMA
    ).withColumns(
        {
            "host": F.nullif(
                F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit("")
            ),
            "content": F.xxhash64("blocks"),
        }
    )
    with workspace(pages.sparkSession) as scratch:
        outlines = scratch.result(parsed)
        templates = scratch.result(_detect_templates(outlines, thresholds, scratch))
    joined = join_on(outlines, templates, ["host"], "left").drop("host", "content")
    schema = f"{outlines.select('page_id', 'url').schema.toDDL()}, text string"
    return map_partitions(
        joined, _remove_template_blocks, f"{schema}, n_template_blocks long"
    )


def _parse_outlines(use_markup: bool, pages: pa.Array) -> Columns:
    outlines = [parse_outline(html, use_markup) for html in pages.to_pylist()]
    return {
        "blocks": [outline.blocks for outline in outlines],
        "subtrees": [outline.subtrees for outline in outlines],
    }


def _detect_templates(
    outlines: DataFrame, thresholds: TemplateThresholds, scratch: Workspace
) -> DataFrame:
    """Return each host's template subtree digests in a ``template`` array column.

    Each digest must appear on a minimum fraction of the host's pages, so the array size is bounded
    by a constant multiple of the average subtree count per page, regardless of the page count.
    """
    subtree_keys = F.arrays_zip(
        "subtrees.digest", "subtrees.slot", "subtrees.in_content"
    )
    by_content = outlines.filter("host IS NOT NULL").groupBy("host", "content")
    distinct_pages = scratch.spool(
        by_content.agg(F.min(F.sort_array(subtree_keys)).alias("subtrees"))
    )

    subtrees = F.col("subtrees")
    page_count = F.col("pages")
    distinct_subtrees = F.filter(
        subtrees, lambda subtree, i: ~subtree.eqNullSafe(F.get(subtrees, i - 1))
    )
    exploded = distinct_pages.select(
        "host", F.inline(distinct_subtrees).alias("digest", "slot", "in_content")
    )
    counts = scratch.spool(
        exploded.groupBy(*exploded.columns).agg(F.count("*").alias("pages"))
    )

    is_recurring = page_count >= thresholds.min_pages
    fill_ratio = F.sum(F.when(is_recurring, page_count)) / F.sum(page_count)
    slot_stats = counts.groupBy("host", "slot").agg(fill_ratio.alias("fill"))
    host_stats = distinct_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    candidates = join_on(
        join_on(counts.filter(is_recurring), slot_stats, ["host", "slot"]),
        host_stats,
        ["host"],
    )

    page_share = page_count / F.col("host_pages")
    is_rotating = (F.col("fill") >= thresholds.rotating_fill) & (
        page_share >= thresholds.rotating_share
    )
    is_content_template = (page_count >= thresholds.content_pages) & (
        page_share >= thresholds.content_share
    )
    is_template = F.when(F.col("in_content"), is_content_template).otherwise(
        (page_share >= thresholds.min_share) | is_rotating
    )
    return (
        candidates.filter(is_template)
        .groupBy("host")
        .agg(F.collect_list("digest").alias("template"))
    )


def _remove_template_blocks(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        blocks, block_offsets = _flatten_lists(batch["blocks"])
        subtrees, subtree_offsets = _flatten_lists(batch["subtrees"])
        digests, template_offsets = _flatten_lists(batch["template"])
        page_digests = Ragged(
            subtrees.field("digest").to_numpy(), subtree_offsets
        ).sequences()
        template_digests = Ragged(digests.to_numpy(), template_offsets).sequences()
        is_template_subtree = np.concatenate(
            list(map(np.isin, page_digests, template_digests))
        )

        # A block is in a template if more template subtrees have started than ended at its index.
        page_start = np.repeat(block_offsets[:-1], np.diff(subtree_offsets))
        start_counts, end_counts = (
            np.bincount(
                (page_start + boundary.to_numpy())[is_template_subtree],
                minlength=len(blocks) + 1,
            )
            for boundary in (subtrees.field("first"), subtrees.field("end"))
        )
        in_template = np.cumsum(start_counts - end_counts)[:-1] > 0
        keep_mask = ~in_template & blocks.is_valid().to_numpy(zero_copy_only=False)
        remaining = to_list_array(
            blocks.filter(keep_mask).cast(pa.string()),
            lengths_to_offsets(keep_mask)[block_offsets],
        )
        yield {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": pc.binary_join(remaining, "\n"),
            "n_template_blocks": Ragged(in_template, block_offsets).sums(),
        }


def _flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
