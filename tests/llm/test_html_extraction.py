"""Tests for main text extraction across page layouts. All pages are synthetic."""

import html
import math
import re
from random import Random
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmeter.llm import html_extraction
from fleetmeter.llm.html_extraction import (
    compute_text_densities,
    extract_main_text,
    find_main_content_node,
    extract_page_text,
)
from fleetmeter.llm.html_tree import parse_page
from fleetmeter.llm.queries import load, page_main_texts
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import data_dir, frame, rows

BLOCKS = [
    "The headline",
    random_text(1, 80),
    "Short.",
    random_text(2, 40),
    random_text(3, 120),
]
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
PARTS = {
    "title": f"<h1>{BLOCKS[0]}</h1>",
    "body": "".join(PARAGRAPHS),
    "opening": "".join(PARAGRAPHS[:2]),
    "rest": "".join(PARAGRAPHS[2:]),
    "bare": "<br><br>".join(BLOCKS[1:]),
    "divs": "".join(f"<div>{block}</div>" for block in BLOCKS[1:]),
    "links": "<ul>"
    + "".join(f"<li><a href=/{n}>{random_text(n, 3)}</a>" for n in range(10, 18))
    + "</ul>",
    "noise": random_text(4, 25),
    "remarks": "".join(
        f"<div><div><a href=/u>user{n}</a> wrote:</div><p>{random_text(n, 90)}</p></div>"
        for n in range(20, 26)
    ),
    "subtitle": f"<h2>{BLOCKS[0]}</h2>",
    "chatter": "".join(
        f"<div><b>anna</b><p>{random_text(n, 60)}</p></div>" for n in range(30, 60)
    ),
}
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{links}</nav></header><main><article><header>{title}</header>{opening}"
    "<aside>{noise}</aside>{rest}<footer>{noise}</footer></article><section id=comments>{remarks}</section></main>",
    "labelled": "<div class='page has-sidebar'><div class=cookieBanner>{noise}</div><div class=post>{title}"
    "<div class=text>{opening}<div class=ad-slot>{noise}</div>{rest}</div></div><div class=comment-list>{remarks}",
    "unlabelled": "<div>{noise}</div><div>{links}</div><div><div>{title}{body}</div><div><h3>More</h3>{links}</div>"
    "</div><div><h3>6 answers</h3>{remarks}</div><div><p>{noise}</p><a href=/>Imprint</a></div>",
    "sections": "<div>{links}</div><div>{title}<div class=x1y>{opening}</div>{links}<div class=x1y>{rest}</div></div>",
    "table": "<table><tr><td>{noise}<tr><td>{links}<td>{title}{bare}<tr><td><a href=/>Home</a> {noise}</table>",
    "two headers": "<div id=header>{noise}</div><div><div class=post-header>{title}</div><div>{body}</div></div>",
    "blocks": "<div>{links}</div><div>{title}{divs}{links}</div><form><p>{noise}</p><button>Send</button></form>",
    "all in a form": "<form><div>{links}</div><div>{title}{body}<p hidden>{noise}</p></div></form>",
    "wrapper": "<div class=layout-sidebar-left><div class=sidebar>{noise}</div><div>{title}{body}</div></div>",
    "flat": "{links}{title}{body}<script>document.write('<p>x</p>')</script><style>p {{}}</style><!-- {noise} -->",
    "headline in a section": "<nav>{links}</nav><main><section>{title}{opening}</section><section>{rest}</section>",
    "boxes around an advert": "<div><div>{title}{opening}</div><div class=ad>{noise}</div><div>{rest}</div></div>",
    "wrapper in main": "<main><div class=content-sidebar><article>{title}{body}</article><aside>{noise}</aside>",
    "wrapper under a logo": "<div><h1>Site</h1></div><div class=content-sidebar><article>{title}{body}</article>",
    "state in a class": "<main>{title}<div class='content ad-free'>{body}</div></main>",
    "long thread": "<div>{links}</div><div><div>{title}{body}</div><div>{chatter}</div></div>",
    "captioned thread": "<article>{title}{body}<section><h2>Comments</h2>{chatter}</section></article>",
    "counted thread": "<div>{title}<div>{body}</div><h3>30 comments</h3><div>{chatter}</div></div>",
    "nested articles": "<article>{title}{body}<section><article><p>{noise}</p></article></section></article>",
    "heading of a form": "<main>{title}{body}<div><h3>Write to us</h3><form><input></form></div></main>",
    "captioned advert": "<article>{title}{opening}<div><span>Sponsored</span><p>{noise}</p></div>{rest}</article>",
    "field without a form": "<article>{title}{opening}<div><p>{noise}</p><input type=email></div>{rest}</article>",
    "open anchor": "<a href=#top>Skip</a><div>{links}</div><div><a name=top>{title}{body}</div>",
}
# Layouts where the headline can only be identified from the page title.
TITLED_LAYOUTS = {
    "logo above": "<div><h1>Site</h1>{links}</div><div>{noise}</div><div>{subtitle}{body}</div><div>{noise}</div>",
    "thread beside": "<div>{links}</div><div><div>{subtitle}{body}</div><div>{chatter}</div></div>",
    "all in a form": "<form><div>{links}</div><div>{subtitle}{body}</div></form>",
    "own header": "<header><h1>Site</h1>{links}</header><section><header>{title}</header>{body}</section>",
}
# Article markup that resembles boilerplate or comments. Each template has four paragraph placeholders.
BOILERPLATE_LOOKALIKES = [
    "<section id=social-impact><h2>Impact</h2>{}{}</section><section id=related-work>{}{}</section>",
    "<section id=binary-search>{}{}{}</section><section id=cookies><h2>Cookies</h2>{}</section>",
    "<div class='article-body js-share-selection'>{}{}{}{}</div>",
    "{}<p>The dose is <mark class=search-hit>not</mark> safe, <span class=notice>ever</span>.</p>{}{}{}",
    "<h2><span id=Social_history>Social history</span></h2>{}{}<h2><span id=Search>Search</span></h2>{}{}",
    "<ol><li><b>Step 1:</b>{}<li><b>Step 2:</b>{}<li><b>Step 3:</b>{}<li><b>Step 4:</b>{}</ol>",
    "<div><b>1901</b>{}</div><div><b>1950</b>{}</div><div><b>1999</b>{}{}</div>",
    "<div class=qa><p>Q:</p>{}{}</div><div class=qa><p>Q:</p>{}{}</div>",
    "<article><time>10:05</time>{}{}</article><article><time>10:20</time>{}{}</article>",
    "<div><article><time>10:05</time>{}{}</article><article><time>10:20</time>{}{}</article></div>",
    "<div><h3><a href=/a>First pick</a></h3>{}{}</div><div><h3><a href=/b>Second pick</a></h3>{}{}</div>",
]
FRAGMENTS = '< > </ <! <![ <? & &# &#x9999999; -- ]]> a p h1 li td div nav body script = " / word'.split()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{LAYOUTS[layout].format(**PARTS)}</body></html>"
    assert extract_page_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize("layout", LAYOUTS | TITLED_LAYOUTS)
def test_handles_title_with_headline_and_site_name(layout):
    body = (LAYOUTS | TITLED_LAYOUTS)[layout].format(**PARTS)
    assert (
        extract_page_text(f"<title>{BLOCKS[0]} | Site</title>{body}").split("\n")
        == BLOCKS
    )


@pytest.mark.parametrize("element", ["article", "main", "div"])
@pytest.mark.parametrize("ending", BOILERPLATE_LOOKALIKES)
def test_keeps_article_text_that_resembles_boilerplate(element, ending):
    content = f"<h1>Title</h1>{{}}{{}}{ending}".format(
        *(f"<p>{random_text(seed, 50)}</p>" for seed in range(6))
    )
    actual = extract_page_text(
        f"<div>{PARTS['links']}</div><{element}>{content}</{element}><div class=ad>{PARTS['noise']}</div>"
    )
    assert "".join(actual.split()) == "".join(re.sub("<.*?>", "", content).split())


@pytest.mark.parametrize("seed", range(20))
def test_densities_and_main_content_node_match_brute_force(seed):
    def generate_markup(depth: int) -> str:
        if depth and rng.random() < 0.8:
            return f"<div>{''.join(generate_markup(depth - 1) for _ in range(rng.randint(2, 4)))}</div>"
        tags = rng.choices("abi", k=rng.randint(1, 4))
        return (
            "<p>"
            + "".join(f"<{tag}>{'x' * rng.randint(1, 60)}</{tag}>" for tag in tags)
            + "</p>"
        )

    def get_counts(element: ElementTree.Element) -> tuple[int, int, int, int]:
        chars = len("".join(element.itertext()))
        links = element.findall(".//a")
        return (
            chars,
            len(element.findall(".//*")),
            sum(len(link.text) for link in links),
            len(links),
        )

    def compute_density(element: ElementTree.Element) -> float:
        (chars, tags, link_chars, links), (body_chars, _, body_link_chars, _) = (
            get_counts(element),
            get_counts(body),
        )
        if chars == link_chars:
            return 0
        base = math.log(
            max(
                chars / (chars - link_chars) * link_chars
                + max(body_link_chars, 1) / body_chars * chars,
                1,
            )
            + math.e
        )
        return (
            chars
            / tags
            * math.log(chars / max(link_chars, 1) * tags / max(links, 1))
            / math.log(base)
        )

    rng = Random(seed)
    markup = f"<body>{generate_markup(3)}{generate_markup(3)}</body>"
    body = ElementTree.fromstring(markup)
    page = parse_page(markup)
    elements = [
        element for element in body.iter() if element.tag in ("body", "div", "p")
    ]
    blocks = [node for node in page.nodes if node.tag]
    densities = compute_text_densities(page)
    assert [densities[block] for block in blocks] == pytest.approx(
        list(map(compute_density, elements))
    )
    density_sums = [
        (
            compute_density(element)
            if element.tag == "p"
            else sum(map(compute_density, element))
        )
        for element in elements
    ]
    assert blocks.index(
        find_main_content_node(page.nodes, densities)
    ) == density_sums.index(max(density_sums))


@pytest.mark.parametrize(
    "layout", ["unlabelled", "sections", "table", "blocks", "long thread"]
)
def test_extraction_depends_on_text_density(monkeypatch, layout):
    monkeypatch.setattr(html_extraction, "composite_density", lambda node, body: 0.0)
    assert extract_page_text(LAYOUTS[layout].format(**PARTS)).split("\n") != BLOCKS


def test_selects_first_densest_container_without_hints():
    page = "<div>{noise}</div><div>{links}</div><div>{body}{links}</div><div><p>{noise}</p>{links}</div>"
    assert extract_page_text(page.format(**PARTS)).split("\n") == BLOCKS[1:]
    containers = (f"<div>{f'<p>{letter * 50}</p>' * 9}</div>" for letter in "ab")
    assert extract_page_text("".join(containers)).split("\n") == ["a" * 50] * 9


def test_extracts_form_wrapped_page_without_headline():
    assert (
        extract_page_text(
            "<form><div>{links}</div><div>{body}</div></form>".format(**PARTS)
        ).split("\n")
        == BLOCKS[1:]
    )


def test_keeps_comment_like_steps_and_prefers_short_article_to_long_sidebar():
    steps = "".join(f"<li><b>Step {i}:</b><p>{random_text(i, 30)}" for i in range(3))
    article = (
        f"<div><h1>Recipe</h1><p>{random_text(5, 30)}<ol>{steps}</ol><p>Enjoy.</div>"
    )
    sidebar = "".join(f"<p>{random_text(seed, 60)}" for seed in range(10, 15))
    blocks = extract_page_text(f"<div>{sidebar}{PARTS['links']}</div>{article}").split(
        "\n"
    )
    assert (blocks[0], blocks[2], blocks[-1], len(blocks)) == (
        "Recipe",
        "Step 0:",
        "Enjoy.",
        9,
    )


def test_handles_inline_markup_entities_and_whitespace():
    page = """<article><h2> A &amp;amp; <i>B</i>&#233; </h2><p>un<b>broken
        <a href="x>y">linked</a>\t1 < 2<p>next<br>line<ul><li>one<li><a href=/>two</a></ul>
        <table><td>cell</table>tail"""
    assert (
        extract_page_text(page)
        == "A &amp; Bé\nunbroken linked 1 < 2\nnext\nline\none\ntwo\ncell\ntail"
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([" ", *FRAGMENTS])))
def test_accepts_arbitrary_input(fragments):
    assert all(
        block == block.strip()
        for block in extract_page_text("".join(fragments)).split("\n")
    )


def test_drops_unterminated_tag():
    assert (
        extract_page_text("<p>R&D " + "<a " * 50_000)
        == extract_page_text("R&D")
        == "R&D"
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(0, 300_000)
    records = [
        (0, "a", None),
        (1, "b", ""),
        (2, "c", "<nav>menu</nav>"),
        (3, "d", "<div>" * 20_000 + long_text),
    ]
    pages_df = with_conflicting_columns(
        frame(
            spark,
            "page_id long, url string, html string",
            [*records, *[(None, None, "plain")] * 2],
        )
    )
    expected = [
        *[(None, None, "plain")] * 2,
        (0, "a", ""),
        (1, "b", ""),
        (2, "c", ""),
        (3, "d", long_text),
    ]
    assert (
        rows(extract_main_text(pages_df.withColumn("text", pages_df.url))) == expected
    )
    assert rows(extract_main_text(pages_df.limit(0))) == []


def test_extracts_exact_article_text_from_sample_pages(spark):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1]),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (page_id, url, extract_article(page))
        for page_id, url, page in rows(load(spark, data_dir("sf0.1"), "pages"))
    ]
    assert rows(page_main_texts(spark, data_dir("sf0.1"))) == [
        (*row, len(row[2])) for row in expected
    ]
