"""Main content extraction from web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Each element
is scored by its density of characters per tag, with a penalty for links. The element with the
largest sum of child densities is taken to contain the article. The minimum density on its path
to the body is the threshold for including additional content.

Density alone cannot distinguish text-heavy adverts or reader comments from article text, so
elements that the markup labels as boilerplate count as empty. Unlabelled comment threads outside
the main content are detected by structure: sibling posts that each start with a link and a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.llm.batches import limit_arrow_batch_size
from visitloom.llm.corpus import text_or_empty
from visitloom.llm.html_tree import BLOCK_TAGS, CONTAINER_TAGS, Element, parse

_BYLINE_LINKS = 2


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from the ``html`` column of each page, without a shuffle.

    Returns one row per input row: ``page_id``, ``url``, ``text`` and ``n_chars``. Ids and URLs are
    passed through unchanged, including nulls and duplicates.

    Text blocks appear in document order, one per line, with character references decoded and
    whitespace collapsed. Null or empty HTML, or a page without an article, yields an empty string.
    Malformed HTML of any length or depth is parsed in full. Density ties go to the first element.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py()) for page in html_batch], pa.string()
        )

    text = F.arrow_udf(extract_batch, "string")(
        F.make_valid_utf8(text_or_empty("html"))
    )
    extracted = limit_arrow_batch_size(pages).select(
        "page_id", "url", text.alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    elements = parse(html)
    measure_densities(elements)
    subtrees, threshold = _select_content_subtrees(elements)
    return "\n".join(
        block for subtree in subtrees for block in _blocks(subtree, threshold) if block
    )


def measure_densities(elements: list[Element]) -> None:
    """Compute each element's counts, density and density sum in place.

    ``elements`` must be in document order, starting with the body.
    """
    body = elements[0]
    for element in reversed(elements):
        own_chars = sum(
            len(" ".join(node.split()))
            for node in element.content
            if isinstance(node, str)
        )
        element.own_chars = 0 if element.boilerplate else own_chars
        element.chars += element.own_chars
        if element.is_link:
            element.link_chars = element.chars
        if parent := element.parent:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.tags += element.tags + 1
            parent.links += element.links + element.is_link

    page_link_ratio = max(body.link_chars, 1) / max(body.chars, 1)

    def compute_density(
        chars: int, tags: int = 0, link_chars: int = 0, links: int = 0
    ) -> float:
        if not chars:
            return 0.0
        tags = max(tags, 1)
        non_link_chars = max(chars - link_chars, 1)
        base = math.log(
            chars / non_link_chars * link_chars
            + max(page_link_ratio * chars, 1)
            + math.e
        )
        return (
            chars
            / tags
            * math.log(chars / max(link_chars, 1) * tags / max(links, 1), base)
        )

    for element in elements:
        element.density = compute_density(
            element.chars, element.tags, element.link_chars, element.links
        )
        # Treat an element's direct text as one additional child.
        element.density_sum = (
            0.0 if element.is_link else compute_density(element.own_chars)
        )
        if element.parent:
            element.parent.density_sum += element.density


def _select_content_subtrees(elements: list[Element]) -> tuple[list[Element], float]:
    """Return the article's subtrees in document order, and the density threshold."""
    headline = next(
        (e for e in elements if e.tag == "h1" and e.chars > e.link_chars), None
    )
    # If the headline is inside <article> or <main>, ignore candidates outside those elements.
    candidates = (
        [e for e in elements if e.in_article]
        if headline and headline.in_article
        else elements
    )
    best = max(candidates, key=lambda element: element.density_sum)
    threshold = min(element.density for element in best.path_to_body())
    main = _find_article_container(best, headline)

    subtrees = []
    stack = [elements[0]]
    main_path = set(main.path_to_body())
    while stack:
        element = stack.pop()
        if element in main_path and element is not main:
            stack += reversed(element.children())
        elif element in (main, headline) or element.density >= threshold:
            subtrees.append(element)
    _mark_comments_as_boilerplate(elements[0], main)
    return subtrees, threshold


def _mark_comments_as_boilerplate(body: Element, main: Element) -> None:
    """Mark posts in comment threads outside the main content as boilerplate."""

    def is_post(element: Element) -> bool:
        tags = [child.tag for child in element.children()]
        has_post_structure = set(tags[:2]) == {
            "a",
            "time",
        } and not BLOCK_TAGS.isdisjoint(tags[2:])
        return (
            has_post_structure
            and element.tag not in ("article", "p")
            and element not in main_path
        )

    stack = [body]
    main_path = set(main.path_to_body())
    while stack:
        element = stack.pop()
        if element is main or element.boilerplate:
            continue
        children = element.children()
        posts = [child for child in children if is_post(child)]
        if len(posts) > 1:
            for post in posts:
                post.boilerplate = True
        stack += children


def _find_article_container(best: Element, headline: Element | None) -> Element:
    """Return the container of ``best``, or the headline's if that bounds the article better."""

    def find_container(element: Element) -> Element:
        # A paragraph or inline element is only ever part of an article, so use its container.
        containers = [
            ancestor
            for ancestor in element.path_to_body()
            if ancestor.tag in CONTAINER_TAGS
        ]
        return next(
            (ancestor for ancestor in containers if ancestor.tag == "article"),
            containers[0],
        )

    main = find_container(best)
    headline_container = find_container(headline) if headline else main
    if main in headline_container.path_to_body():
        has_most_text = 2 * headline_container.chars > main.chars - main.link_chars
        return (
            headline_container
            if headline_container.tag == "article" or has_most_text
            else main
        )
    can_expand = (
        headline_container.parent is not None
        and headline_container.links - main.links <= _BYLINE_LINKS
    )
    return (
        headline_container
        if headline_container in main.path_to_body() and can_expand
        else main
    )


def _blocks(root: Element, threshold: float) -> Iterator[str]:
    """Yield the text of each block under ``root``, skipping boilerplate and link lists."""
    fragments: list[str] = []
    stack: list[Element | str | None] = [None, root]
    while stack:
        node = stack.pop()
        if node is None:
            yield " ".join("".join(fragments).split())
            fragments.clear()
        elif isinstance(node, str):
            fragments.append(node)
        else:
            boundary = [None] if node.tag in BLOCK_TAGS else []
            is_menu = (
                node.tag in CONTAINER_TAGS | {"ul", "ol"}
                and node.links > 1
                and 2 * node.link_chars > node.chars
                and node.density < threshold
            )
            content = [] if node.boilerplate or is_menu else node.content
            stack += [*boundary, *reversed(content), *boundary]
