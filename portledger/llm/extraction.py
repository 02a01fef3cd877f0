"""Extract the main text of web pages by removing each site's template.

Each page is parsed once. Spark counts subtree hashes per host and removes the subtrees that recur. Markup heuristics
then remove boilerplate that frequency cannot detect, such as comments or the menu of a host with only two pages.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    expr,
    length,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from portledger.llm.frames import pack_row, unpack_row
from portledger.llm.page_outline import (
    HEADING_TAGS,
    LIST_TAGS,
    PROSE_TAGS,
    Outline,
    Subtree,
)
from portledger.llm.recurrence import (
    distinct_documents,
    find_key_positions,
    find_recurring_keys,
)
from portledger.llm.texts import decode_texts, map_texts
from portledger.llm.urls import url_host
from portledger.scratch import materialize

_SUBTREE_STRUCT = pa.struct(
    {"hash": pa.int64(), "first": pa.int32(), "end": pa.int32(), "guarded": pa.bool_()}
)
_PAGE_STRUCT = pa.struct(
    {
        "blocks": pa.list_(pa.string()),
        "subtrees": pa.list_(_SUBTREE_STRUCT),
        "core_first": pa.int32(),
        "core_end": pa.int32(),
        "is_marked": pa.bool_(),
    }
)
_PAGE_TYPE = from_arrow_type(_PAGE_STRUCT).simpleString()
# Link density above which a container is a menu, and the maximum number of blocks between a title and its body.
_MENU_LINK_SHARE, _BYLINE_BLOCKS = 0.7, 2


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for template detection. A subtree is template if it occurs on `min_pages` distinct pages of a host.

    Authors also repeat sentences, so a subtree of the article is removed only if it occurs on at least
    `min_pages_in_article` pages and at least `min_share_in_article` of the host's pages. These stricter thresholds
    also apply to containers in which only the first block recurs.
    """

    min_pages: int = 3
    min_pages_in_article: int = 5
    min_share_in_article: float = 0.7


def extract_main_text(
    pages_df: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    html: str = "html",
    url: str = "url",
) -> DataFrame:
    """Replace `html` with `text`, and add `n_chars`, `n_blocks` and `n_template_blocks` (recurring blocks removed).

    The text is the article's blocks in page order, joined by newlines, with character references decoded and
    whitespace collapsed. All rows are returned, and existing columns with the output names are overwritten. Null or
    empty HTML yields empty text. Pages without a host are grouped as one site. Pages of a site with identical
    subtrees, including duplicate rows, are counted once, and a semantically marked article that recurs in full is
    kept, so duplicates of a page do not cause its content to be removed as template.
    """
    outline = map_texts(
        lambda texts: pa.array(map(_parse_page, decode_texts(texts)), _PAGE_STRUCT),
        col(html),
        _PAGE_TYPE,
    )
    parsed_df = pack_row(
        pages_df, url=xxhash64(url), host=xxhash64(url_host(col(url))), page=outline
    )
    parsed_df = materialize(
        parsed_df.select(
            col("row").dropFields(html).alias("row"), "url", "host", "page.*"
        )
    )

    # A key's lowest bit flags the subtree as guarded (stricter thresholds) on that page. Counting ignores this bit.
    keyed_df = parsed_df.withColumn(
        "keys",
        expr("transform(subtrees, s -> xxhash64(host, s.hash) & -2 | int(s.guarded))"),
    )
    distinct_df = distinct_documents(keyed_df)
    unflagged_df = distinct_df.withColumn(
        "keys", expr("transform(keys, key -> key & -2)")
    )
    recurring_df = find_recurring_keys(unflagged_df, thresholds.min_pages)
    is_site_wide = (col("documents") >= thresholds.min_pages_in_article) & (
        col("share") >= thresholds.min_share_in_article
    )
    template_keys_df = recurring_df.select(
        explode(sequence("key", col("key") + is_site_wide.cast("int"))).alias("key")
    )

    annotated_df, positions = find_key_positions(
        keyed_df, col("keys"), distinct_df, template_keys_df, spread_by="url"
    )
    deleted_sql = "array_distinct(flatten(transform(places, p -> sequence(subtrees[p].first, subtrees[p].end - 1))))"
    remaining_sql = "array_except(transform(blocks, (block, place) -> if(block IS NULL, -1, place)), deleted || array(-1))"
    # Without semantic markup, the inferred core may turn out to be template, so fall back to the blocks outside it.
    selected_sql = """CASE
        WHEN size(core) > 0 THEN transform(core, place -> blocks[place])
        WHEN is_marked THEN blocks
        ELSE transform(others, place -> blocks[place])
    END"""
    cleaned_df = (
        annotated_df.withColumn("places", positions)
        .withColumn("deleted", expr(deleted_sql))
        .withColumn("others", expr(remaining_sql))
        .withColumn(
            "core",
            expr("filter(others, place -> place >= core_first AND place < core_end)"),
        )
        .withColumn("text", array_join(expr(selected_sql), "\n"))
    )
    counts = {
        "n_chars": length("text"),
        "n_blocks": size("blocks"),
        "n_template_blocks": size("deleted"),
    }
    return unpack_row(
        cleaned_df,
        {"text": col("text")}
        | {name: count.cast("long") for name, count in counts.items()},
    )


def _parse_page(html: str) -> tuple:
    """Parse HTML into `_PAGE_STRUCT` fields. Blocks excluded by markup are null; the core is the likely article span."""
    page = Outline(html)
    if not page.blocks:
        return [], [], 0, 0, False
    root = page.subtrees[-1]
    is_excluded = _coverage_mask(
        [subtree for subtree in page.subtrees if _is_boilerplate(subtree, root)],
        len(page.blocks),
    )
    cumulative_chars = [
        0,
        *accumulate(
            0 if excluded else len(block)
            for block, excluded in zip(page.blocks, is_excluded)
        ),
    ]
    candidates = [
        subtree
        for subtree in page.subtrees
        if cumulative_chars[subtree.end] > cumulative_chars[subtree.first]
    ]

    article = core = semantic_article = _find_semantic_article(
        candidates, cumulative_chars
    )
    sections = []
    if semantic_article:
        non_article = [
            Subtree("", 0, end=article.first),
            Subtree("", article.end, end=root.end),
        ]
        box_hashes = []
        for index in _headline_indices(page, article):
            is_excluded[index] = False
    else:
        article = max(
            candidates,
            key=lambda s: (s.prose_chars, s.tag not in LIST_TAGS),
            default=root,
        )
        inferred_span = _infer_article_span(candidates, article)
        core = inferred_span or root
        # Containers of the same kind as the article are sections of it, if a title or their name links them to it.
        if inferred_span or article.kind[2]:
            sections = [
                s
                for s in candidates
                if s.kind == article.kind and s.tag not in PROSE_TAGS and core.holds(s)
            ]
        unrelated = [
            subtree
            for subtree in candidates
            if not _is_article_related(article, subtree)
        ]
        non_article = [
            subtree
            for subtree in unrelated
            if subtree.link_chars > _MENU_LINK_SHARE * subtree.chars
        ]
        box_hashes = _hash_boxes_by_heading(page, unrelated)

    flagged_blocks = zip(
        page.blocks, is_excluded, _coverage_mask(non_article, len(page.blocks))
    )
    blocks = [
        None if excluded or outside else block
        for block, excluded, outside in flagged_blocks
    ]
    in_section = _coverage_mask(sections, len(page.blocks))
    guarded_flags = (
        _is_article_related(article, s) or s.tag in PROSE_TAGS and in_section[s.first]
        for s in page.subtrees
    )
    hashes = [
        (s.hasher.intdigest() - 2**63, s.first, s.end, guarded)
        for s, guarded in zip(page.subtrees, guarded_flags)
    ]
    return blocks, hashes + box_hashes, core.first, core.end, bool(semantic_article)


def _infer_article_span(candidates: list[Subtree], body: Subtree) -> Subtree | None:
    """Infer the span of an article without semantic markup, if the page title is in or just above `body`.

    `body` is the subtree with the most prose. The span includes every later container of the same kind as `body`,
    and standalone paragraphs alongside them.
    """
    titles = [
        s
        for s in candidates
        if s.tag == "h1" and body.first - _BYLINE_BLOCKS <= s.end and s.first < body.end
    ]
    if not titles or body.end - body.first < 2:
        return None
    sections = (
        s
        for s in candidates
        if s.kind == body.kind
        or s.tag in PROSE_TAGS | LIST_TAGS
        and s.kind[0] <= body.kind[0]
    )
    return Subtree(
        "",
        min(titles[-1].first, body.first),
        end=max(section.end for section in sections),
    )


def _is_article_related(article: Subtree, subtree: Subtree) -> bool:
    return subtree.has_title or article.holds(subtree) or subtree.holds(article)


def _is_boilerplate(subtree: Subtree, root: Subtree) -> bool:
    """Check for boilerplate, exempting forms and misnamed wrappers around the article or the title and most text."""
    contains_article = (
        subtree.has_article or subtree.has_title and 2 * subtree.chars > root.chars
    )
    return subtree.is_furniture and not (
        contains_article
        and subtree.tag in ("article", "div", "form", "main", "section")
    )


def _find_semantic_article(
    candidates: list[Subtree], cumulative_chars: list[int]
) -> Subtree | None:
    """Return the <article> with the page title, or else the one with the most text, falling back to <main>."""

    def rank_key(subtree: Subtree) -> tuple[bool, int]:
        return (
            subtree.has_title,
            cumulative_chars[subtree.end] - cumulative_chars[subtree.first],
        )

    article = max(
        (s for s in candidates if s.tag == "article"), key=rank_key, default=None
    )
    main = max((s for s in candidates if s.tag == "main"), key=rank_key, default=None)
    # An untitled <article> with a small share of the text is a teaser for another page.
    is_teaser = (
        article
        and not article.has_title
        and 4 * rank_key(article)[1] < cumulative_chars[-1]
    )
    return main if main and (is_teaser or not article) else article


def _headline_indices(page: Outline, article: Subtree) -> list[int]:
    """Return the block indices of the headings in the article's leading <header>, which count as article content."""
    leading_headers = (
        s
        for s in page.subtrees
        if s.tag == "header" and s.first == article.first and article.holds(s)
    )
    header = next(leading_headers, None)
    return (
        [s.first for s in page.subtrees if s.tag in HEADING_TAGS and header.holds(s)]
        if header
        else []
    )


def _hash_boxes_by_heading(
    page: Outline, subtrees: list[Subtree]
) -> list[tuple[int, int, int, bool]]:
    """Hash each non-article container by its first block: a "Comments" heading recurs, but the comments do not."""
    boxes = (box for box in subtrees if box.end - box.first > 1)
    return [
        (
            xxhash.xxh3_64_intdigest(page.blocks[box.first].encode()) - 2**63,
            box.first,
            box.end,
            True,
        )
        for box in boxes
    ]


def _coverage_mask(subtrees: list[Subtree], num_blocks: int) -> list[bool]:
    """Return one flag per block, true if any of the subtrees contains it."""
    deltas = [0] * (num_blocks + 1)
    for subtree in subtrees:
        deltas[subtree.first] += 1
        deltas[subtree.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]
