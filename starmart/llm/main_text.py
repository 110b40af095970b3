"""Main text extraction from web pages using tag-path ratios (based on Wu et al., 2013).

Blocks with the same root-to-leaf tag path have the same role in a page. Article paths contain long,
punctuated text, while boilerplate paths such as menus and notices don't. For each page:

1. Text length and punctuation are aggregated per path, as totals and as ratios per block.
2. These four features are combined into one score, weighted by the path's semantic markup.
3. Scores are smoothed over the path tree, so that headings, lists and tables inherit the score of
   the surrounding prose, while little of it propagates to other sections of the page.
4. Blocks whose path reaches a given fraction of the top score form the main text.

Pages are independent, so the job is a single scan with no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.page_blocks import (
    ARTICLE_WORDS,
    SECTION_TAGS,
    HEADING_TAGS,
    TextBlock,
    Element,
    parse_page,
)

# Sentence punctuation of Latin, CJK, Arabic and Indic scripts.
_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؛؟।]")

# Score multipliers for paths inside an element marked up as an article or as the main content.
_ARTICLE_WEIGHT, _MAIN_WEIGHT = 12, 3

# The section containing the headline gets the full article weight once it has this many blocks.
_ARTICLE_BLOCKS = 4

# Decay factors for scores propagating out of a section, into a section, and into a top-level section.
_OUTWARDS = 0.25
_INWARDS = 0.65
_INWARDS_FROM_TOP = 0.3


@dataclass(eq=False)
class _TagPath:
    """A tag path, with statistics for its own blocks and for its whole subtree."""

    tag: str
    parent: _TagPath | None = None
    divides: bool = False
    in_article: bool = False
    in_main: bool = False
    headline_weight: float = 1.0
    elements: int = 0
    blocks: int = 0
    length: int = 0
    punctuation: int = 0
    blocks_below: int = 0
    chars_below: int = 0
    link_chars_below: int = 0
    score: float = 0.0


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Replace the ``html`` column with each page's main ``text``, overwriting any existing ``text`` column.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines in document order. Null pages, empty pages and pages without an article produce an empty string.
    Pages are parsed in full regardless of length, depth or malformed markup. Paths with equal scores are kept
    or dropped together. Other columns and duplicate rows pass through, and empty input produces empty output.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py() or "", threshold) for html in html_batch),
            pa.string(),
            size=len(html_batch),
        )

    return pages.withColumn("text", extract_text_udf("html")).drop("html")


def extract_page_text(html: str, threshold: float = 0.4) -> str:
    """Return the text of the blocks whose path scores at least ``threshold`` times the page's top score."""
    elements, blocks = parse_page(html)
    path_by_element = _build_tag_paths(elements, blocks)
    paths = list(dict.fromkeys(path_by_element.values()))
    block_paths = [
        (block, path_by_element[block.holder])
        for block in blocks
        if block.holder in path_by_element
    ]
    _aggregate_path_stats(paths, block_paths)
    _score_paths(paths)
    _smooth_scores(paths)
    min_score = threshold * max(path.score for path in paths)
    return "\n".join(
        block.text
        for block, path in block_paths
        if path.score > 0 and path.score >= min_score
    )


def _build_tag_paths(
    elements: list[Element], blocks: list[TextBlock]
) -> dict[Element, _TagPath]:
    """Map each element that could contain main text to its tag path, parents first."""
    block_counts = Counter()
    char_counts = Counter()
    link_char_counts = Counter()
    headline_counts = Counter()
    for block in blocks:
        block_counts[block.holder] += 1
        char_counts[block.holder] += len(block.text)
        link_char_counts[block.holder] += block.link_chars
    for element in reversed(elements[1:]):
        headline_counts[element] += element.tag in ("h1", "main")
        for counter in (block_counts, char_counts, link_char_counts, headline_counts):
            counter[element.parent] += counter[element]

    root = elements[0]
    article_containers = _find_article_containers(elements, headline_counts)
    path_by_element = {root: _TagPath(root.tag)}
    path_by_key = {}
    for element in elements[1:]:
        # An element containing the headline and most of the text is a page wrapper, whatever its class or id.
        is_wrapper = (
            element in article_containers
            or headline_counts[element]
            and 2 * char_counts[element] > char_counts[root]
        )
        if (
            block_counts[element]
            and element.parent in path_by_element
            and (is_wrapper or not element.suspect)
        ):
            parent = path_by_element[element.parent]
            is_container = element.tag in ("div", "td") and block_counts[element] > 1
            is_section = element.tag in SECTION_TAGS or is_container
            is_menu = (
                block_counts[element] > 1
                and element.tag != "tr"
                and 2 * link_char_counts[element] > char_counts[element]
            )
            # Sections are identified by name. Unnamed containers are distinguished from their siblings by position.
            section_key = (
                element
                if is_container and not element.names
                else is_section and element.names
            )
            path_key = (parent, element.tag, is_menu, section_key)
            if path_key not in path_by_key:
                path_by_key[path_key] = _create_child_path(parent, element, is_section)
            path_by_element[element] = path_by_key[path_key]
            path_by_key[path_key].elements += 1
    return path_by_element


def _find_article_containers(
    elements: list[Element], headline_counts: Counter[Element]
) -> set[Element]:
    """Return any ``<main>`` elements, the ``<article>`` with a headline if there is exactly one, and their ancestors."""
    articles = [
        element
        for element in elements
        if element.tag == "article" and headline_counts[element]
    ]
    containers = {
        element
        for element in elements
        if element.tag == "main" or [element] == articles
    }
    for element in reversed(elements[1:]):
        if element in containers:
            containers.add(element.parent)
    return containers


def _create_child_path(
    parent: _TagPath, element: Element, is_section: bool
) -> _TagPath:
    markup_tokens = {element.tag, *element.names} if is_section else set()
    in_article = parent.in_article or bool(markup_tokens & ARTICLE_WORDS)
    return _TagPath(
        element.tag,
        parent,
        is_section,
        in_article,
        parent.in_main or bool(markup_tokens & {"content", "main"}),
    )


def _aggregate_path_stats(
    paths: list[_TagPath], block_paths: list[tuple[TextBlock, _TagPath]]
) -> None:
    for block, path in block_paths:
        path.blocks += 1
        path.length += len(block.text) - block.link_chars
        path.punctuation += len(_PUNCTUATION.findall(block.text))
        path.blocks_below += 1
        path.chars_below += len(block.text)
        path.link_chars_below += block.link_chars
    for path in reversed(paths[1:]):
        path.parent.blocks_below += path.blocks_below
        path.parent.chars_below += path.chars_below
        path.parent.link_chars_below += path.link_chars_below


def _score_paths(paths: list[_TagPath]) -> None:
    """Score each path by the geometric mean of its text length, punctuation count and their per-block ratios."""
    for path in paths[1:]:
        if (
            path.tag == "h1"
            and path.parent.parent
            and path.parent.chars_below > 2 * path.chars_below
        ):
            path.parent.headline_weight = _ARTICLE_WEIGHT * min(
                path.parent.blocks_below / _ARTICLE_BLOCKS, 1
            )
    for path in paths:
        path.headline_weight = max(
            path.headline_weight, (path.parent or path).headline_weight
        )
        if path.blocks:
            punctuation_count = path.punctuation + 1
            features = (
                path.length,
                path.length / path.blocks,
                punctuation_count,
                punctuation_count / path.blocks,
            )
            weight = (
                _ARTICLE_WEIGHT**path.in_article
                * _MAIN_WEIGHT**path.in_main
                * path.headline_weight
            )
            path.score = (
                weight
                * math.prod(features) ** (1 / len(features))
                * (_prose_share(path) > 0.5)
            )


def _smooth_scores(paths: list[_TagPath]) -> None:
    """Propagate scores up and then down the path tree, decaying them at section boundaries and link-heavy paths."""
    for path in reversed(paths[1:]):
        # A repeated section only wraps individual paragraphs or subsections, so it isn't a boundary.
        is_boundary = path.divides and path.elements == 1 and not path.parent.in_article
        path.parent.score = max(
            path.parent.score, path.score * (_OUTWARDS if is_boundary else 1)
        )
    # The headline closest to the prose may be just outside the prose's section.
    if headline := max(
        (path for path in paths if path.tag == "h1"),
        key=lambda path: path.parent.score,
        default=None,
    ):
        headline.score = min(
            headline.parent.score / _OUTWARDS, max(path.score for path in paths)
        )
    for path in paths[1:]:
        decay = 1 if path.tag in HEADING_TAGS else _prose_share(path)
        if path.divides and not path.parent.in_article:
            decay *= _INWARDS if path.parent.parent else _INWARDS_FROM_TOP
        path.score = max(path.score, path.parent.score * decay)


def _prose_share(path: _TagPath) -> float:
    """Return 1 if the subtree's link density is at most 50%, falling linearly to 0 at 100%."""
    return min(1.0, 2 * (1 - path.link_chars_below / max(path.chars_below, 1)))
