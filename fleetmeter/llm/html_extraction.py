"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and little link text. The node with the highest sum of child densities is the
main content node, and the minimum density on its path to the body is the threshold. A sibling container must meet
the threshold to be included, and a link-heavy container inside the article must meet it to be retained.

Markup only provides hints. Nodes it identifies as boilerplate count as links and are never returned, and the main
content node is expected to contain the lead text after the headline.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetmeter.llm.arrays import ArrowColumn
from fleetmeter.llm.html_furniture import (
    find_headline,
    mark_boilerplate,
    find_orphaned_headings,
)
from fleetmeter.llm.html_tree import PROSE_TAGS, Node, Page, parse_page, path, within
from fleetmeter.llm.tasks import Columns, make_chunked_udf

# Weight applied to the density sum of nodes that do not contain the lead text.
_DISTANT_WEIGHT = 0.05
# The lead is the first text run after the headline with at least this many non-link characters.
_MIN_LEAD_CHARS = 80
# Minimum number of links for a list or table to count as a menu; a div or section needs only one.
_MIN_MENU_LINKS = 3

Densities = dict[Node, float]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of `html` for every row, including duplicates and rows with nulls.

    Character references are decoded, whitespace within a block is collapsed, and blocks (also split at line
    breaks) are joined with newlines in document order. Malformed markup is parsed on a best-effort basis, with no
    length or depth limit. The text is empty if `html` is null or has no main text. Ties for the main content node
    go to the first node. Other columns are ignored, and empty input gives empty output. Requires no shuffle.
    """
    extract_udf = make_chunked_udf(
        pages.sparkSession, _extract_text_batch, "text string"
    )
    return pages.select(
        "page_id", "url", extract_udf(col("html"))["text"].alias("text")
    )


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    nodes, headline = page.nodes, find_headline(page)
    mark_boilerplate(nodes, headline)
    densities = compute_text_densities(page)
    main_node = find_main_content_node(nodes, densities, headline)
    threshold = min(densities[node] for node in path(main_node))

    article = list(
        within(nodes, set(_parts(main_node, headline, densities, threshold)))
    )
    protected = {*path(main_node), *path(headline)}
    menus = {
        node
        for node in article
        if densities[node] < threshold
        and node not in protected
        and _is_menu_candidate(node)
    }
    for node in within(article, menus):
        node.is_furniture = True
    orphaned_headings = find_orphaned_headings(nodes) - protected
    return "\n".join(
        run.text
        for run in article
        if run.text and not run.is_furniture and run.parent not in orphaned_headings
    )


def compute_text_densities(page: Page) -> Densities:
    """Aggregate subtree counts in place, counting boilerplate as links, and return each node's composite density."""
    for node in reversed(page.nodes[1:]):
        if node.is_furniture:
            node.link_chars, node.link_tags, node.menu_chars = node.chars, node.tags, 0
        parent = node.parent
        parent.chars += node.chars
        parent.tags += node.tags + bool(node.tag)
        parent.link_chars += node.link_chars
        parent.link_tags += node.link_tags
        parent.menu_chars += node.menu_chars
    return {node: composite_density(node, page.nodes[0]) for node in page.nodes}


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, weighted by the node's inverse link density. Zero counts are treated as one."""
    if node.plain_chars <= 0:
        return 0.0
    num_tags = max(node.tags, 1)
    scaled_link_chars = node.chars / node.plain_chars * node.link_chars
    expected_link_chars = max(body.link_chars, 1) / body.chars * node.chars
    inverse_link_density = (
        node.chars / max(node.link_chars, 1) * num_tags / max(node.link_tags, 1)
    )
    return (
        node.chars
        / num_tags
        * math.log(
            inverse_link_density,
            math.log(max(scaled_link_chars + expected_link_chars, 1) + math.e),
        )
    )


def find_main_content_node(
    nodes: list[Node], densities: Densities, headline: Node | None = None
) -> Node:
    """Return the first node with the highest weighted sum of child densities.

    Comments or a sidebar can outscore a short article, so only ancestors of the lead text get full weight. If an
    `article` element contains both the headline and the lead, nodes outside it are excluded.
    """
    lead_ancestors = _get_lead_ancestors(nodes, headline)
    candidates = within(nodes, {lead_ancestors[-1]}) if lead_ancestors else nodes
    weights = dict.fromkeys(lead_ancestors, 1.0)
    return max(
        candidates,
        key=lambda node: weights.get(node, _DISTANT_WEIGHT)
        * sum(map(densities.get, node.children)),
    )


def _extract_text_batch(pages: ArrowColumn) -> Columns:
    return {"text": [extract_page_text(html or "") for html in pages.to_pylist()]}


def _get_lead_ancestors(nodes: list[Node], headline: Node | None) -> list[Node]:
    """Return the path from the lead text run up to the headline's enclosing `article`, or to the body."""
    if not headline:
        return []
    root = next((node for node in path(headline) if node.tag == "article"), nodes[0])
    subtree = list(within(nodes, {root}))
    runs = [
        node
        for node in subtree[subtree.index(headline) :]
        if node.text and node.parent is not headline
    ]
    ancestors = list(
        path(
            max(
                runs,
                key=lambda run: min(run.plain_chars, _MIN_LEAD_CHARS),
                default=None,
            )
        )
    )
    return ancestors[: ancestors.index(root) + 1] if ancestors else []


def _parts(
    main_node: Node, headline: Node | None, densities: Densities, threshold: float
) -> Iterator[Node]:
    """Yield subtree roots covering the main node, its headline and `article`, and siblings that continue its text."""
    main_path = list(path(main_node))
    headline_path = set(path(headline or main_node))
    common_ancestors = [node for node in main_path if node in headline_path]
    articles = [node for node in common_ancestors if node.tag == "article"]
    if articles:
        yield articles[0 if headline else -1]
        return
    root = next(
        node for node in common_ancestors if node.tag not in PROSE_TAGS | {"li"}
    )
    path_nodes = headline_path.union(main_path)
    path_indices = [
        index for index, child in enumerate(root.children) if child in path_nodes
    ]
    for index, child in enumerate(root.children):
        # The body is not an article container, so after the main node include only its direct text and prose.
        is_content = (
            root.parent
            or root is main_node
            or index <= path_indices[-1]
            or child.text
            or child.tag in PROSE_TAGS
        )
        if is_content and not (headline and index < path_indices[0]):
            yield child
    if root.parent:
        siblings = root.parent.children
        for sibling in siblings[siblings.index(root) + 1 :] if headline else siblings:
            if _is_content_continuation(root, sibling, densities[sibling] >= threshold):
                yield sibling


def _is_content_continuation(root: Node, sibling: Node, is_dense: bool) -> bool:
    """Return whether `sibling` continues the content of `root`.

    Matches further sections, the rest of `main`, and dense containers with the same tag and class or with more prose.
    """
    if root.parent.tag == "main":
        return is_dense or sibling.tag != "div" or not sibling.menu_chars
    paragraph_chars = sum(
        child.plain_chars for child in sibling.children if child.tag == "p"
    )
    is_same_style = bool(root.style) and (sibling.tag, sibling.style) == (
        root.tag,
        root.style,
    )
    return root.tag == sibling.tag == "section" or (
        is_dense and (is_same_style or paragraph_chars > root.plain_chars)
    )


def _is_menu_candidate(node: Node) -> bool:
    """Return whether a node is mostly link-heavy lines, or has some and a label that suggests boilerplate.

    Links within sentences do not count.
    """
    if node.is_doubtful and node.menu_chars * 5 > node.plain_chars:
        return True
    min_links = (
        1
        if node.tag in ("div", "section") or not (node.tag or node.parent.parent)
        else _MIN_MENU_LINKS
    )
    return node.menu_chars > node.plain_chars and node.link_tags >= min_links
