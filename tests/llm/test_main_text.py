"""Tests for main text extraction on synthetic HTML pages."""

import html
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closebell.llm import queries
from closebell.llm.dom import parse_html
from closebell.llm.main_text import extract_main_text
from closebell.llm.tree_matching import (
    Block,
    layout_of,
    parse_layout,
    simple_tree_matching,
)
from closebell.llm.wrapper import (
    MIN_CONSTANT_TEXT_RATIO,
    ConstantText,
    Slot,
    build_extraction_rule,
    assign_slot_ids,
)
from tests.llm.samples import prose, table
from tests.support import collect_sorted_rows, sort_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_main_texts_locally(*pages: str) -> list[str]:
    """Extract the main text of each page of one site, aggregating in plain Python instead of Spark."""
    trees = list(map(parse_html, pages))
    layouts, block_ids = zip(*map(layout_of, trees))
    leaves_by_page = [
        list(zip(ids, (node for node in nodes if node.text)))
        for ids, nodes in zip(block_ids, trees)
    ]
    most_common_layout = max(
        layouts, key=lambda layout: (layouts.count(layout), len(layout), layout)
    )
    slot_ids = {
        layout: assign_slot_ids(layout, most_common_layout, 0)
        for layout in set(layouts)
    }
    distinct_pages = {
        (layout, *(re.sub("[0-9]", "", leaf.text) for _, leaf in leaves)): leaves
        for layout, leaves in zip(layouts, leaves_by_page)
    }
    page_counts = Counter()
    text_counts = defaultdict(Counter)
    for (layout, *_), leaves in distinct_pages.items():
        page_counts.update({slot_ids[layout][block] for block, _ in leaves})
        for block, text, link_chars in {
            (block, leaf.text, leaf.link_chars) for block, leaf in leaves
        }:
            text_counts[slot_ids[layout][block]][text, link_chars] += 1

    def aggregate_slot(slot_id: int) -> Slot:
        texts = [
            ConstantText(hash(text), n, n * len(text), n * link_chars)
            for (text, link_chars), n in text_counts[slot_id].items()
        ]
        constants = [
            text
            for text in texts
            if text.pages >= max(2, MIN_CONSTANT_TEXT_RATIO * page_counts[slot_id])
        ]
        return Slot(
            page_counts[slot_id],
            sum(text.chars for text in texts),
            sum(text.link_chars for text in texts),
            constants,
        )

    rules = [
        build_extraction_rule(
            layout, dict(enumerate(map(aggregate_slot, slot_ids[layout])))
        )
        for layout in layouts
    ]
    return [
        " ".join(
            leaf.text
            for block, leaf in leaves
            if is_content[block] and hash(leaf.text) not in template_hashes
        )
        for leaves, (is_content, template_hashes) in zip(leaves_by_page, rules)
    ]


def tree(page: str) -> Block:
    return parse_layout(layout_of(parse_html(page))[0])[0]


def make_paragraphs(seed: int) -> list[str]:
    return [prose(100 * seed + index, 30) for index in range(2 + seed % 4)]


def make_paragraphs_html(seed: int) -> str:
    return "".join(f"<p>{paragraph}" for paragraph in make_paragraphs(seed))


def unmarked_page(seed: int) -> str:
    """Build a page with no semantic markup to identify the article."""
    return (
        f"<div><div>The Daily Example</div>{'<div class=x>Closed on Sundays</div>' * (seed % 2)}</div>"
        f"<div class='c{seed}'>{make_paragraphs_html(seed)}<p>Tell a friend!</div>"
        f"<table><tr><td>{seed} visitors<td><a href=/{seed}>{prose(seed, 9)}</a></table><div>Printed daily.</div>"
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&nbsp;\n c<b>d</b>e<br>f<p>g</div>h",
            "a&b <i> é cde f g h",
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script><!-- c --><p>a<span hidden>b</span> c",
            "a c",
        ),
        (
            "<header>h</header><nav>n</nav><article><header><h1>T</h1></header>a<footer>f</footer></article>x",
            "T a",
        ),
        (
            "<main><h1>T</h1><p>a<div class='top-ad'>b</div><form>c</form><aside>d</aside><p>e</main>",
            "T a e",
        ),
        (
            "<article>a<section id=comments><article>b</article></section></article>",
            "a",
        ),
        (
            "<div class=cookieNotice>c</div><div class='has-sidebar'><h1>Title</h1><p>a text</div>",
            "Title a text",
        ),
        (
            "<nav>n</nav><article class='tag-social'><header><h1>Title</h1></header><p>a</article>",
            "Title a",
        ),
        (
            "<form><main><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></main></form>",
            "a b c d",
        ),
        (
            "<ul><li class=ad>a<li>b</ul><div role=navigation>c</div><p class=header-ad style='display: none'>d",
            "b",
        ),
        (
            "<div><a href=/>Home</a> <a href=/x>More</a></div><p>see <a href=/y>this</a> text",
            "see this text",
        ),
        ("<p>a<button><div>b</div></button> c <a href='cut off", "a c"),
        pytest.param("<p>AT&T" + "<a " * 100_000, "AT&T", id="endless tag"),
        ("<nav>only a menu</nav>", ""),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param(
            "<div>" * 5000 + "<nav>n</nav><div class=has-sidebar><main>a</main></div>x",
            "a",
            id="deep main",
        ),
        (
            "<article><h1>Title</h1><div class='entry-content has-comments'>a</div></article>",
            "Title a",
        ),
        (
            "<nav>n</nav><article class='post category-social'><h2>Title</h2><p>a</article>",
            "Title a",
        ),
        (
            "<article><p>long part<section id=related-work><h2>R</h2><p>a b</section></article>",
            "long part R a b",
        ),
        (
            "<article>a<div class=comment-list><p>far more than the article has</div><div id=x-ad>b</div></article>",
            "a",
        ),
    ],
)
def test_extracts_main_text_from_single_page(page, expected):
    assert extract_main_texts_locally(page) == [expected]


def test_tree_matching_preserves_order_and_requires_matching_parents():
    left = tree("<dl><dt>x</dl><ul><li>x<p>y</ul><div><h3>z</h3></div>")
    right = tree("<ul><li>x<p>y</ul><dl><dt>x</dl><section><h3>z</h3></section>")
    assert [block.tag for block in simple_tree_matching(left, right)] == [
        "body",
        "ul",
        "li",
        "#text",
        "p",
        "#text",
    ]


TAGS = st.sampled_from(["div", "ul"])
NESTED = st.recursive(
    st.just("x"),
    lambda inner: st.builds(
        "<{0}>{1}</{0}>".format, TAGS, st.lists(inner, max_size=5).map("".join)
    ),
    max_leaves=12,
)


@settings(max_examples=300)
@given(*[st.lists(NESTED, max_size=6).map("".join).map(tree)] * 2)
def test_tree_matching_size_equals_brute_force_maximum(left, right):
    def count_max_matches(lefts: list[Block], rights: list[Block]) -> int:
        if not lefts or not rights:
            return 0
        gain = lefts[0].label == rights[0].label and 1 + count_max_matches(
            lefts[0].children, rights[0].children
        )
        return max(
            gain + count_max_matches(lefts[1:], rights[1:]),
            count_max_matches(lefts[1:], rights),
            count_max_matches(lefts, rights[1:]),
        )

    matches = simple_tree_matching(left, right)
    assert len(matches) == count_max_matches([left], [right])
    for left_block, right_block in matches.items():
        positions = [
            right_block.children.index(matches[child])
            for child in left_block.children
            if child in matches
        ]
        assert left_block.label == right_block.label and positions == sorted(
            set(positions)
        )


def test_tree_matching_finds_matches_far_from_diagonal():
    shared = "<h2>a</h2><p>b</p>" * 300
    prefix = "<h3>c</h3><pre>d</pre>" * 200
    suffix = "<h4>e</h4><div>f</div>" * 200
    assert (
        len(simple_tree_matching(tree(prefix + shared), tree(shared + suffix)))
        == 1 + 2 * 600
    )


def test_learns_template_without_semantic_markup():
    assert extract_main_texts_locally(*map(unmarked_page, range(6))) == [
        " ".join(make_paragraphs(seed)) for seed in range(6)
    ]
    assert "Tell a friend!" in extract_main_texts_locally(unmarked_page(0))[0]


def test_removes_boilerplate_inside_articles_but_keeps_repeated_quotation():
    def make_page(seed: int) -> str:
        return f"<article>{make_paragraphs_html(seed)}{'<p>A saying.' * (seed < 5)}<p>Share this.</article>"

    assert extract_main_texts_locally(*map(make_page, range(8))) == [
        " ".join(make_paragraphs(seed) + ["A saying."] * (seed < 5))
        for seed in range(8)
    ]


def test_duplicate_and_near_duplicate_articles_are_not_treated_as_template():
    article_text = " ".join(make_paragraphs(1))
    assert (
        extract_main_texts_locally(*[f"<div>{make_paragraphs_html(1)}</div>"] * 9)
        == [article_text] * 9
    )
    versions = [
        f"<article>{make_paragraphs_html(1)}<p>v{number}</article>"
        for number in range(9)
    ]
    assert extract_main_texts_locally(*versions) == [
        f"{article_text} v{number}" for number in range(9)
    ]


@pytest.mark.parametrize("counters", [("17", "18"), ("some", "many")])
def test_recrawled_page_returns_article_without_changed_counter(counters):
    crawls = [
        f"<div>{make_paragraphs_html(1)}</div><div class=x>{counter} visitors</div>"
        for counter in counters
    ]
    assert extract_main_texts_locally(*crawls) == [" ".join(make_paragraphs(1))] * 2


@pytest.mark.parametrize("pages", [1, 2, 4, 5, 40])
def test_keeps_heading_shared_by_all_articles(pages):
    recipes = [
        f"<article><h1>Dish {n}</h1><h2>Ingredients</h2>{make_paragraphs_html(n)}</article>"
        for n in range(pages)
    ]
    assert extract_main_texts_locally(*recipes) == [
        " ".join([f"Dish {seed} Ingredients", *make_paragraphs(seed)])
        for seed in range(pages)
    ]


def test_prefers_varying_slots_over_boilerplate_article_element():
    pages = [
        f"<article><h1>About</h1><p>We print daily.</article><div>{make_paragraphs_html(seed)}</div>"
        for seed in range(3)
    ]
    assert extract_main_texts_locally(*pages) == [
        " ".join(make_paragraphs(seed)) for seed in range(3)
    ]


def test_extracts_long_pages_of_alternating_blocks_in_full():
    blocks = [
        [f"{page}-{index}" for index in range(1500 + 500 * page)] for page in range(3)
    ]
    pages = [
        "".join(f"<h2>{block}</h2><p>{block}." for block in page) for page in blocks
    ]
    assert extract_main_texts_locally(*pages) == [
        " ".join(f"{block} {block}." for block in page) for page in blocks
    ]


FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> <nav> <main> <article> <h1> <svg/> <![x <!-- <? < &#x x y".split()


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map(" ".join),
        min_size=1,
        max_size=4,
    )
)
def test_malformed_html_returns_whitespace_normalized_text(pages):
    assert all(
        text == " ".join(text.split()) for text in extract_main_texts_locally(*pages)
    )


def test_large_host_uses_one_wrapper_and_edge_case_rows_are_preserved(
    spark, as_if_large
):
    urls = [f"HTTPS://user@News.example:{port}/a" for port in range(300)]
    site_rows = [
        (seed, url, unmarked_page(seed), " ".join(make_paragraphs(seed)))
        for seed, url in enumerate(urls)
    ]
    edge_case_rows = [
        (1000, None, "<p>Same<p>one", "Same one"),
        (1001, "no url", "<p>Same<p>two", "Same two"),
        (1002, "http://b.example", None, ""),
        (1003, "http://b.example", "", ""),
        (
            1004,
            "http://b.example",
            "<div>" * 5000 + "<article>Deep</article><p>x",
            "Deep",
        ),
        *[(None, "http://c.example", "<p>Twice", "Twice")] * 2,
    ]
    result_df = extract_main_text(table(spark, PAGE_SCHEMA, site_rows + edge_case_rows))
    assert collect_sorted_rows(result_df) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in site_rows + edge_case_rows
    )
    assert extract_main_text(table(spark, PAGE_SCHEMA, [])).collect() == []


def test_spark_extraction_matches_local_reference(spark):
    rng = random.Random(0)
    fragments = [
        *FRAGMENTS,
        "<p>some longer text",
        "<div>a constant notice</div>",
        "7",
        "8",
    ]
    prefixes = ["".join(rng.choices(fragments, k=8)) for _ in range(60)]
    sites = [
        [
            prefix + " ".join(rng.choices(fragments, k=9))
            for _ in range(rng.randint(1, 8))
        ]
        for prefix in prefixes
    ]
    pages = [
        (f"//{site_id}.example", *pair)
        for site_id, site_pages in enumerate(sites)
        for pair in zip(site_pages, extract_main_texts_locally(*site_pages))
    ]
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    assert collect_sorted_rows(
        extract_main_text(table(spark, PAGE_SCHEMA, rows))
    ) == sort_rows((n, url, text) for n, url, _, text in rows)


def test_wrapper_extracts_same_articles_without_semantic_markup(spark, data_root):
    pages_df = queries.read_table(spark, str(data_root / "sf0.1"), "pages")
    stripped_html = F.regexp_replace(
        F.regexp_replace("html", "<(/?)(article|nav|footer|h1)>", "<$1div>"),
        ' class="[^"]*"',
        "",
    )
    assert collect_sorted_rows(
        extract_main_text(pages_df.withColumn("html", stripped_html))
    ) == collect_sorted_rows(extract_main_text(pages_df))


def test_sample_matches_article_element_text(spark, sample, sample_sql):
    def get_article_text(page: str) -> str:
        markup = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    expected = [
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in sample_sql("from pages")
    ]
    assert collect_sorted_rows(queries.extract_articles(spark, sample)) == sort_rows(
        expected
    )
