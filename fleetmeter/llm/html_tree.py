"""Parse a page's visible body into a tree of blocks, with the counts needed to compute text density."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by layout and purpose.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE_TAGS = HEADING_TAGS | {"blockquote", "dl", "figure", "ol", "p", "pre", "ul"}
_BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form header hgroup "
    "legend li main menu nav section summary table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = {"body", "head", "html"}
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
# Elements with optional end tags: tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Words in a class, id or ARIA role that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus footer "
    "gdpr masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Words that only describe a container's position or shape. They are ignored when matching boilerplate labels.
_LAYOUT_WORDS = set(
    "area articles bar block bottom box button buttons container form global header icons inline item left links list "
    "main page panel posts primary right secondary section site slot stories thread top unit wrap wrapper".split()
)
# Words that distinguish an article header from the page header.
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_PAGE_HEADER_WORDS = {
    "container",
    "global",
    "header",
    "main",
    "page",
    "site",
    "top",
    "wrap",
    "wrapper",
}
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME_PATTERN = re.compile(r"\d[a-zA-Z]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# A text run is link-heavy if at least this fraction of its characters is link text.
_LINK_DENSITY_THRESHOLD = 0.7
# A div with a text input after at most this many blocks is treated as a form, even without a form tag.
_PROMPT_BLOCKS = 2


@dataclass(eq=False, slots=True)
class Node:
    """A block element or, if `tag` is empty, a text run including its inline elements.

    `is_furniture` flags boilerplate. `is_doubtful` is set if a label contains a boilerplate word, even among other
    words. `menu_chars` counts the characters in link-heavy runs.
    """

    tag: str
    parent: "Node | None"
    style: str = ""
    is_furniture: bool = False
    is_doubtful: bool = False
    anchor: str = ""
    text: str = ""
    children: list["Node"] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    menu_chars: int = 0

    @property
    def plain_chars(self) -> int:
        return self.chars - self.link_chars


class Page(NamedTuple):
    """A page's title and its nodes in document order, starting with the body."""

    title: str
    nodes: list[Node]


def parse_page(html: str) -> Page:
    """Parse HTML into a `Page`. Accepts any string, including malformed markup."""
    builder = _TreeBuilder()
    # Treat marked sections as comments, as browsers do; the standard library parser raises on unknown ones.
    builder.feed(html.replace("<![", "<!-["))
    # Flush trailing text. Calling close() would take quadratic time on an unterminated tag.
    builder.feed("\n")
    builder.end_run()
    return Page(" ".join("".join(builder.title_parts).split()), builder.nodes)


def within(nodes: list[Node], roots: set[Node]) -> Iterator[Node]:
    """Yield the roots and their descendants in document order."""
    subtree_nodes = set(roots)
    for node in nodes:
        if node in subtree_nodes or node.parent in subtree_nodes:
            subtree_nodes.add(node)
            yield node


def with_ancestors(nodes: list[Node], leaves: set[Node]) -> set[Node]:
    """Return `leaves` and all their ancestors."""
    result = set(leaves)
    for node in reversed(nodes[1:]):
        if node in result:
            result.add(node.parent)
    return result


def path(node: Node | None) -> Iterator[Node]:
    """Yield the node and its ancestors up to the body."""
    while node:
        yield node
        node = node.parent


def split_identifier(name: str) -> set[str]:
    return {word.lower() for word in _WORD_PATTERN.findall(name)}


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    unseen: bool
    labelled: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", None)]
        self.title_parts = []
        self._stack = [_OpenElement("body", self.nodes[0], False)]
        self._open = Counter()
        self._begin_run()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        self._imply_ends(tag)
        _, block, is_hidden, in_inline_boilerplate = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        if (
            _is_text_input(tag, attributes)
            and not is_hidden
            and block.tag == "div"
            and len(block.children) <= _PROMPT_BLOCKS
        ):
            block.is_furniture = True
        if tag in _VOID_TAGS or (
            tag == "a" and attributes and attributes.keys() <= {"id", "name"}
        ):
            if tag in ("br", "hr") and not is_hidden:
                self.end_run()
            return
        labels = _extract_labels(attributes) if attributes else []
        words = set().union(*labels)
        is_hidden = (
            is_hidden
            or tag in _NON_TEXT_TAGS
            or bool(attributes and _is_hidden(attributes))
        )
        has_boilerplate_label = any(map(_is_boilerplate_label, labels)) and not (
            self._open["pre"] or self._open["code"]
        )
        if tag not in _BLOCK_TAGS:
            in_inline_boilerplate = in_inline_boilerplate or (
                has_boilerplate_label and block.tag not in HEADING_TAGS
            )
            self._tags += not is_hidden
            self._links += tag == "a" and not is_hidden
        elif not is_hidden:
            self.end_run()
            in_article = (
                self._open["article"]
                or self._open["main"]
                or not words.isdisjoint(_ARTICLE_WORDS)
            )
            is_header = tag == "header" or any(
                {"header"} <= label <= _PAGE_HEADER_WORDS for label in labels
            )
            is_declared_boilerplate = (
                has_boilerplate_label or (is_header and not in_article)
            ) and tag not in HEADING_TAGS
            is_boilerplate = (
                in_inline_boilerplate
                or is_declared_boilerplate
                or tag in _BOILERPLATE_TAGS
            )
            has_boilerplate_word = not words.isdisjoint(_BOILERPLATE_WORDS)
            block = self._add(
                Node(
                    tag,
                    block,
                    attributes.get("class", ""),
                    is_boilerplate,
                    has_boilerplate_word,
                    attributes.get("id", ""),
                )
            )
            in_inline_boilerplate = False
        self._stack.append(_OpenElement(tag, block, is_hidden, in_inline_boilerplate))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open[tag]:
            if tag in ("p", "br"):
                self.end_run()
            return
        closed_tag = None
        while closed_tag != tag:
            if self._stack[-1].block is not self._stack[-2].block:
                self.end_run()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._parts.append(data)
            self._unlabelled = self._unlabelled or not (
                self._stack[-1].labelled or data.isspace()
            )
            if self._open["a"]:
                self._linked.append(data)
        elif self._stack[-1].tag == "title" and not self._open["svg"]:
            self.title_parts.append(data)

    def end_run(self) -> None:
        """Flush the buffered text run into a node.

        A run is boilerplate only if all of its text is labelled as such, so labels never remove words from a sentence.
        """
        if text := " ".join("".join(self._parts).split()):
            link_chars = len(" ".join("".join(self._linked).split()))
            run = self._add(
                Node(
                    "",
                    self._stack[-1].block,
                    is_furniture=not self._unlabelled,
                    text=text,
                )
            )
            run.chars, run.tags, run.link_chars, run.link_tags = (
                len(text),
                self._tags,
                link_chars,
                self._links,
            )
            run.menu_chars = (
                len(text) if link_chars >= _LINK_DENSITY_THRESHOLD * len(text) else 0
            )
        self._begin_run()

    def _begin_run(self) -> None:
        self._parts, self._linked, self._tags, self._links, self._unlabelled = (
            [],
            [],
            0,
            0,
            False,
        )

    def _add(self, node: Node) -> Node:
        node.parent.children.append(node)
        self.nodes.append(node)
        return node

    def _imply_ends(self, tag: str) -> None:
        if tag == "a" and self._open["a"]:
            self.handle_endtag("a")
        if (
            tag in _BLOCK_TAGS
            and self._open["p"]
            and not any(self._open[name] for name in _NON_TEXT_TAGS)
        ):
            self.handle_endtag("p")
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open[name] for name in tags_to_close):
            nearest = next(
                entry.tag
                for entry in reversed(self._stack)
                if entry.tag in tags_to_close or entry.tag in scope_tags
            )
            if nearest in tags_to_close:
                self.handle_endtag(nearest)


def _extract_labels(attributes: dict[str, str]) -> list[set[str]]:
    """Split each class, id and role into a set of words, skipping auto-generated names."""
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    return [
        split_identifier(name)
        for name in names
        if not _GENERATED_NAME_PATTERN.search(name)
    ]


def _is_boilerplate_label(label: set[str]) -> bool:
    """Return whether a label consists of boilerplate words, ignoring layout and article words.

    For example, `ad-slot` and `cookieBanner` match, but `related-work` and `has-sidebar` do not.
    """
    return (
        bool(keywords := label - _LAYOUT_WORDS - _ARTICLE_WORDS)
        and keywords <= _BOILERPLATE_WORDS
    )


def _is_text_input(tag: str, attributes: dict[str, str]) -> bool:
    return tag == "textarea" or (
        tag == "input" and attributes.get("type", "text") in ("email", "search", "text")
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return hidden or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
