"""Markup-based heuristics for detecting a page's headline and boilerplate."""

import re
from collections import defaultdict
from itertools import islice

from fleetmeter.llm.html_tree import (
    HEADING_TAGS,
    Node,
    Page,
    with_ancestors,
    path,
    within,
    split_identifier,
)

# A headline candidate must introduce at least this fraction of the text of the heading that introduces the most.
_HEADLINE_SHARE = 0.2
_SUBHEADINGS = HEADING_TAGS - {"h1"}
_CONTAINER_TAGS = {"article", "div", "section"}
_ENTRY_TAGS = _CONTAINER_TAGS | {"li"}
_WRAPPER_TAGS = _CONTAINER_TAGS | {"form", "main", "table", "td"}
# Matches whole lines that introduce comments, ads or related content.
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"(\d+|readers?'?|user) (comments?|replies|responses)|comments( \(\d+\))?|leave a (comment|reply)"
    r"|advertisement|sponsored( content| links)?|related (articles|posts|stories)",
    re.IGNORECASE,
)
# Matches whole lines that start or end a user comment.
_BYLINE_PATTERN = re.compile(
    r".{1,50} (commented|replied|said|says|wrote)( on .{1,30})?:?|reply", re.IGNORECASE
)
_BYLINE_DEPTH = 5


def find_headline(page: Page) -> Node | None:
    """Return the `h1`, or other heading quoted in the page title, that introduces the article rather than the site."""
    scopes = _map_boilerplate_ancestors(page.nodes)
    title_headings = {
        node
        for node in page.nodes
        if node.tag in HEADING_TAGS and _is_quoted_in_title(node, page.title)
    }
    chars_by_heading, current_heading = {}, None
    for node in page.nodes:
        if node.tag == "h1" or node in title_headings:
            scope = scopes[node]
            if (
                not scope.parent
                or scope.tag in _WRAPPER_TAGS
                or (node in title_headings and _is_content_header(scope))
            ):
                current_heading, chars_by_heading[node] = node, 0
                active_scopes = (
                    {scope, scopes[scope.parent]} if scope.tag == "header" else {scope}
                )
        elif current_heading and scopes[node] in active_scopes:
            chars_by_heading[current_heading] += node.plain_chars
    min_chars = max(_HEADLINE_SHARE * max(chars_by_heading.values(), default=0), 1)
    content_chars = sum(
        node.plain_chars for node in page.nodes if not scopes[node].parent
    )
    candidates = (
        node
        for node, chars in chars_by_heading.items()
        if chars >= min_chars
        and (not scopes[node].parent or chars >= _HEADLINE_SHARE * content_chars)
    )
    return max(
        candidates,
        key=lambda node: (node in title_headings, not scopes[node].parent),
        default=None,
    )


def mark_boilerplate(nodes: list[Node], headline: Node | None) -> None:
    """Set `is_furniture` on nodes the markup identifies as boilerplate, except the headline and its ancestors."""
    protected = set(path(headline or _find_content_wrapper(nodes)))
    for node in protected:
        node.is_furniture = False
    for node in nodes:
        node.is_furniture = node.is_furniture and not _has_heading_anchor_id(node)
    for detector in (
        _find_labelled_boilerplate,
        _find_captioned_boilerplate,
        _find_comment_threads,
        _find_trailing_comment_articles,
    ):
        if boilerplate := detector(nodes, protected) - protected:
            for node in within(nodes, boilerplate):
                node.is_furniture = True


def _map_boilerplate_ancestors(nodes: list[Node]) -> dict[Node, Node]:
    """Map each node to its scope: the nearest boilerplate ancestor (including itself), or the body if none exists."""
    scopes = {nodes[0]: nodes[0]}
    for node in nodes[1:]:
        scopes[node] = node if node.is_furniture else scopes[node.parent]
    return scopes


def _is_quoted_in_title(heading: Node, title: str) -> bool:
    return any(run.text and f" {run.text} " in f" {title} " for run in heading.children)


def _is_content_header(node: Node) -> bool:
    return (
        node.tag == "header"
        and node.parent.tag in _CONTAINER_TAGS
        and not any(child.link_tags for child in node.children)
    )


def _find_content_wrapper(nodes: list[Node]) -> Node:
    """Return the fallback for a missing headline: the `main` element, a form wrapping all text, or the body."""
    nodes_with_text = with_ancestors(nodes, {node for node in nodes if node.text})
    node = nodes[0]
    while (
        len(children := [child for child in node.children if child in nodes_with_text])
        == 1
        and node.tag != "form"
    ):
        node = children[0]
    return next(
        (main for main in nodes if main.tag == "main"),
        node if node.tag == "form" else nodes[0],
    )


def _find_labelled_boilerplate(nodes: list[Node], _: set[Node]) -> set[Node]:
    return {node for node in nodes if node.is_furniture}


def _has_heading_anchor_id(node: Node) -> bool:
    """Return whether a container's id matches its opening subheading.

    Such an id (e.g. on a section about cookies) is a link target, not a boilerplate label.
    """
    if not (
        node.anchor
        and node.tag in _CONTAINER_TAGS
        and node.children
        and node.children[0].tag in _SUBHEADINGS
    ):
        return False
    return any(
        split_identifier(run.text) == split_identifier(node.anchor)
        for run in node.children[0].children
    )


def _find_captioned_boilerplate(nodes: list[Node], spared: set[Node]) -> set[Node]:
    """Find containers that start with a boilerplate caption, and caption headings with the next container or list."""
    boilerplate = set()
    for parent in nodes:
        for index, child in enumerate(parent.children):
            line = child.children[0] if len(child.children) == 1 else child
            if _BOILERPLATE_CAPTION_PATTERN.fullmatch(line.text):
                if (
                    index == 0
                    and parent.tag in _CONTAINER_TAGS
                    and parent not in spared
                ):
                    boilerplate.add(parent)
                for next_sibling in parent.children[index + 1 : index + 2]:
                    if (
                        child.tag in _SUBHEADINGS
                        and next_sibling.tag in _CONTAINER_TAGS | {"ol", "ul"}
                        and child not in spared
                    ):
                        boilerplate |= {child, next_sibling}
    return boilerplate


def _find_comment_threads(nodes: list[Node], _: set[Node]) -> set[Node]:
    """Find unlabelled comments: siblings with the same tag and class that each have a byline or reply prompt."""
    sibling_groups = defaultdict(set)
    for run in nodes:
        if run.text and _BYLINE_PATTERN.fullmatch(run.text):
            containers = (
                node
                for node in islice(path(run), _BYLINE_DEPTH)
                if len(node.children) > 1
            )
            if (comment := next(containers, None)) and comment.tag in _ENTRY_TAGS:
                sibling_groups[comment.parent, comment.tag, comment.style].add(comment)
    if not (
        comments := {
            comment
            for group in sibling_groups.values()
            if len(group) > 1
            for comment in group
        }
    ):
        return set()
    # A page containing only a thread is a forum page, so the thread is its main content.
    thread_nodes = set(within(nodes, comments))
    other_runs = (
        node
        for node in nodes
        if node.text and node not in thread_nodes and not node.is_furniture
    )
    return (
        comments
        if any(
            node.plain_chars and node.parent.tag not in HEADING_TAGS
            for node in other_runs
        )
        else set()
    )


def _find_trailing_comment_articles(nodes: list[Node], spared: set[Node]) -> set[Node]:
    """Find comments marked up as nested `article` elements in an article's trailing container.

    They are treated as content if they make up at least half of the article, as in a live blog.
    """
    article = next(
        (node for node in reversed(nodes) if node.tag == "article" and node in spared),
        None,
    )
    if not article or article.children[-1].tag not in ("div", "section"):
        return set()
    nested = {node for node in article.children[-1].children if node.tag == "article"}
    nested_chars, total_chars = (
        sum(node.chars for node in within(nodes, roots))
        for roots in (nested, {article})
    )
    return nested if 2 * nested_chars < total_chars else set()


def find_orphaned_headings(nodes: list[Node]) -> set[Node]:
    """Find subheadings followed only by boilerplate within their container."""
    if not (containers := {node.parent for node in nodes if node.tag in _SUBHEADINGS}):
        return set()
    nodes_with_text = with_ancestors(
        nodes, {node for node in nodes if node.text and not node.is_furniture}
    )
    nodes_with_boilerplate = with_ancestors(
        nodes, {node for node in nodes if node.is_furniture}
    )
    orphaned_headings = set()
    for container in containers:
        precedes_boilerplate = False
        for child in reversed(container.children):
            if precedes_boilerplate and child.tag in _SUBHEADINGS:
                orphaned_headings.add(child)
            elif child in nodes_with_text:
                break
            precedes_boilerplate = child.tag not in _SUBHEADINGS and (
                precedes_boilerplate or child in nodes_with_boilerplate
            )
    return orphaned_headings
