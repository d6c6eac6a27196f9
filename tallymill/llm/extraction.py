"""Extract the main text of web pages from the main content slot of their host's template."""

from __future__ import annotations

import itertools
import json
from collections import Counter, defaultdict
from collections.abc import Set

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import quote_identifier
from tallymill.llm.columns import exact_column, apply_text_kernel, with_struct_fields
from tallymill.llm.markup import (
    HEADING_TAGS,
    OPEN_CONTAINER,
    Block,
    Element,
    Page,
    kind,
)
from tallymill.llm.templates import (
    MAIN_CONTENT_SHARE,
    infer_templates,
    extract_host,
    positional_token,
)
from tallymill.operators.joins import lookup_join

_PAGE_LEVEL_TAGS = ("html", "body")
_HEADLINE_CONTAINER_SHARE = 0.2


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    *,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add ``text`` and ``has_template`` to each page. Templates are inferred from ``pages`` unless provided.

    The text consists of the headline, the blocks of the innermost main slot and, if the headline is outside that
    slot, the other blocks that follow the headline in their common ancestor. It excludes template boilerplate,
    link lists and elements marked up as menus, adverts, comments and so on. Character references are decoded,
    whitespace within a block is collapsed to one space, and blocks are separated by a blank line.

    If a page has no host, or its host has too few pages to infer a template, the main slot falls back to
    the container holding most of the page's text. Null or empty HTML yields an empty text, malformed HTML
    is parsed on a best-effort basis, and duplicate rows each get a result.
    """
    templates = (
        infer_templates(pages, url=url, html=html) if templates is None else templates
    )
    nested_df = pages.select(
        extract_host(exact_column(url)).alias("host"), F.struct("*").alias("page")
    )
    serialised_templates = templates.selectExpr(
        "host", "to_json(array(fixed_text, main_slots)) AS template"
    )
    joined_df = lookup_join(nested_df, serialised_templates, "host", "left")
    html_bytes = F.expr(f"coalesce(binary(page.{quote_identifier(html)}), X'')")
    extracted_df = with_struct_fields(
        joined_df,
        apply_text_kernel(_extract_batch, "text string", html_bytes, F.col("template")),
    )
    passthrough_cols = [
        f"page.{quote_identifier(name)}"
        for name in pages.columns
        if name.lower() not in ("text", "has_template")
    ]
    return extracted_df.selectExpr(
        *passthrough_cols, "text", "template IS NOT NULL AS has_template"
    )


def extract_page_text(
    page: Page, fixed_text: Set[int] = frozenset(), main_slots: Set[int] = frozenset()
) -> str:
    """Return the main text of one page, given the tokens of its template's boilerplate and main slots."""
    if not page.blocks:
        return ""
    region = _find_main_region(page, fixed_text, main_slots)
    region_blocks = [
        block for block in page.blocks if _contains_position(region, block.place)
    ]
    preceding, following = _find_surrounding_blocks(page, region, fixed_text)
    blocks = [
        block for block in preceding + region_blocks + following if not _is_menu(block)
    ]
    content_blocks = [block for block in blocks if block.token not in fixed_text]
    # If most of the article is classified as boilerplate, the host's pages are duplicates of each other.
    is_duplicate = 2 * sum(block.prose for block in content_blocks) < sum(
        block.prose for block in blocks
    )
    if is_duplicate:
        content_tokens = {block.element.token for block in content_blocks or blocks}
        content_blocks = [
            block
            for block in blocks
            if block.element.token in content_tokens or block.element.tag == "h1"
        ]
    return "\n\n".join(block.text for block in content_blocks)


def _extract_batch(
    sources: list[bytes], templates: list[str | None]
) -> list[list[str]]:
    parsed_templates = {
        template: list(map(set, json.loads(template or "[]")))
        for template in set(templates)
    }
    pages = (Page(source.decode(errors="replace")) for source in sources)
    return [
        [
            extract_page_text(page, *parsed_templates[template])
            for page, template in zip(pages, templates)
        ]
    ]


def _find_main_region(
    page: Page, fixed_text: Set[int], main_slots: Set[int]
) -> Element:
    """Return the innermost non-empty main slot, or its enclosing ``article``.

    A container with the headline and some body text takes precedence over a slot that is wider or lies elsewhere.
    """
    content_blocks = [
        block for block in page.blocks if block.token not in fixed_text
    ] or page.blocks
    headline = next(
        (block for block in content_blocks if block.element.tag == "h1"), None
    )
    prose_lengths = [0] * len(page.tokens)
    for block in content_blocks:
        prose_lengths[block.place] = 1 if block is headline else block.prose
    prefix_sums = list(itertools.accumulate(prose_lengths))
    containers_by_token = defaultdict(list)
    for element in page.elements:
        if kind(element.token) == OPEN_CONTAINER:
            containers_by_token[element.token].append(element)

    slots = []
    dense_containers = []
    headline_containers = []
    n_paragraphs = Counter(
        block.element.parent for block in content_blocks if block.element.tag == "p"
    )
    for token, containers in containers_by_token.items():
        for index, element in enumerate(containers):
            prose_length = prefix_sums[element.last] - prefix_sums[element.first]
            if (
                prose_length
                and positional_token(token, index, len(containers)) in main_slots
                and element.tag not in _PAGE_LEVEL_TAGS
            ):
                slots.append(element)
            is_fragment = len(containers) > 1 and (
                element.tag == "section" or n_paragraphs[element] < 2
            )
            if prose_length >= MAIN_CONTENT_SHARE * prefix_sums[-1] and not is_fragment:
                dense_containers.append(element)
            has_text = prose_length > (
                1
                if element.tag == "article"
                else max(1, _HEADLINE_CONTAINER_SHARE * prefix_sums[-1])
            )
            if headline and has_text and _contains_position(element, headline.place):
                headline_containers.append(element)

    ancestor = region = _innermost(slots or dense_containers)
    if headline_containers and not _contains_position(
        _innermost(headline_containers), region.first
    ):
        ancestor = region = _innermost(headline_containers)
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    return ancestor or region


def _innermost(elements: list[Element]) -> Element:
    return max(elements, key=lambda element: element.first)


def _is_menu(block: Block) -> bool:
    return block.element.tag not in HEADING_TAGS | {"p"} and 4 * block.prose <= len(
        block.text
    )


def _find_surrounding_blocks(
    page: Page, region: Element, fixed_text: Set[int]
) -> tuple[list[Block], list[Block]]:
    """Return the blocks before and after a region with no headline, from the headline to their common ancestor's end.

    Blocks after an ``article`` are excluded. If the headline is in a separate page section, only it is returned.
    """
    content_blocks = [
        block for block in page.blocks if block.token not in fixed_text
    ] or page.blocks
    headlines = [
        block
        for block in content_blocks
        if block.element.tag == "h1" and block.place < region.last
    ]
    if not headlines or _contains_position(region, headlines[-1].place):
        return [], []
    ancestor, in_separate_container = headlines[-1].element, False
    while not _contains_position(ancestor, region.first):
        ancestor, in_separate_container = (
            ancestor.parent,
            in_separate_container or kind(ancestor.token) == OPEN_CONTAINER,
        )
    if in_separate_container and ancestor.tag in _PAGE_LEVEL_TAGS:
        return headlines[-1:], []
    preceding = [
        block
        for block in page.blocks
        if headlines[-1].place <= block.place < region.first
    ]
    if region.tag == "article":
        return (
            preceding
            if ancestor is region.parent and ancestor.tag not in _PAGE_LEVEL_TAGS
            else headlines[-1:]
        ), []
    return preceding, [
        block for block in content_blocks if region.last < block.place < ancestor.last
    ]


def _contains_position(element: Element, position: int) -> bool:
    return element.first < position < element.last
