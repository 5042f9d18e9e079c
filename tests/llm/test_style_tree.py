import html
import math
import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenstep.llm import queries
from evenstep.llm.html_blocks import Page
from evenstep.llm.style_tree import (
    ImportanceConfig,
    extract_main_text,
    build_site_trees,
)
from tests.helpers import assert_result, collect_rows, sample_dir
from tests.llm.made_up import collect_by_id, pages, make_prose, query_sample_tables


def story(seed):
    return [make_prose((seed, i), 20) for i in range(3)]


def paragraphs(lines):
    return "".join(f"<p>{line}</p>" for line in lines)


def make_unmarked_page(seed, motto="Fresh news every day."):
    """Build a page with no semantic markup identifying the article."""
    inner_html = (
        f"{paragraphs(story(seed))}<div class=k>Tell a friend about this page.</div>"
    )
    return f"<div>{motto}</div><div>{inner_html}</div><div><p>Run by volunteers.<p>Write to us.</div>"


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<p>a <b>b</b>c\n\t d<p>&lt;e&gt; &amp;amp; &#233;&#x1F9B6;&copy",
            ["a bc d", "<e> &amp; é\U0001f9b6©"],
        ),
        (
            '<title>t</title><script>x="</p><p>y"</script ><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul><table><tr><td>e<td>f<tr><td>g</table>h<br>i",
            list("abcdefghi"),
        ),
        ('<a title="x > y" href=#>1 < 2</a> <3 </nothing></div>', ["1 < 2 <3"]),
        (
            "a<button>b<div>c</div></button><div hidden>d</div><p style='display: none'>e</p><svg/>f",
            ["a", "f"],
        ),
        ("<span>a<span hidden>b<span>c</span>d</span>&nbsp; e</span>&nbsp;", ["a e"]),
        (
            "a<a hidden href=x>b<a>c</a>d</a><em style='display:none'>e</em><img hidden>f",
            ["af"],
        ),
        (
            "<p>a <i class=ad>b <i>c</i></i> d<pre>e <i class=comment>f</i></pre>",
            ["a ", "b c", " d", "e f"],
        ),
        ("a<script>never closed", ["a"]),
        (f"a&#{'9' * 5000};b<div class='", ["a\ufffdb"]),
        (f"{'<div>' * 5000}deep{'<a ' * 5000}", ["deep"]),
    ],
    ids=range(11),
)
def test_parses_text_blocks_from_malformed_html(source, expected):
    assert [block.text for block in Page(source).blocks] == expected


def test_parser_handles_arbitrary_markup():
    html_tokens = "< > </ <!-- --> = ' \" &# ; a <p> </p> <li> <td> <svg> </svg> <main> <h1> <script> </div> <article> <form>"

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.sampled_from([*html_tokens.split(), " ", "<div hidden>"]), max_size=40
        )
    )
    def assert_valid_blocks(fragments):
        page = Page("".join(fragments))
        assert all(
            block.element in page.elements and block.text == block.text.strip()
            for block in page.blocks
        )

    assert_valid_blocks()


@pytest.mark.usefixtures("as_if_huge")
def test_removes_templates_per_site_using_only_repetition(spark):
    rows = [(i, f"http://hot.test/{i}", make_unmarked_page(i)) for i in range(60)]
    rows += [
        (
            100 + i,
            f"http://small.test/{i}",
            make_unmarked_page(i, motto=make_prose(i, 8)),
        )
        for i in range(3)
    ]
    texts = collect_by_id(
        extract_main_text(
            pages(spark, rows), ImportanceConfig(furniture_weight=1, outside_weight=1)
        ),
        "text",
    )
    expected = {i: story(i) for i in range(60)} | {
        100 + i: [make_prose(i, 8), *story(i)] for i in range(3)
    }
    assert texts == {page_id: "\n".join(lines) for page_id, lines in expected.items()}


def test_removes_page_specific_boilerplate_using_markup_hints(spark):
    # The comments and adverts are synthetic test data.
    def make_page(i):
        return f"""<body class="has-sidebar"><form><header><h1>Site {i}</h1></header><nav><a href=/>Menu {i}</a></nav>
        <div class="sidebar-left"><article><header><h1>Title</h1></header><div class="ad-slot">Offer {i}</div>
        {paragraphs(story(i))}<section id="comments"><article><p>{make_prose(i, 90)}</article></section></article>
        <div>Unmarked teaser {i}</div></div><div class="cookie">Notice {i}</div><footer>Footer {i}</footer></form>"""

    rows = [
        (i, f"http://{'many' if i else 'single'}.test/{i}", make_page(i))
        for i in range(6)
    ]
    texts = collect_by_id(extract_main_text(pages(spark, rows)), "text")
    assert texts == {i: "\n".join(["Title", *story(i)]) for i in range(6)}


@pytest.mark.parametrize(
    "template",
    [
        "<div id=q>{advert}</div><div id=r><h1>{title}</h1><div class=s>{story}</div></div><div class=t><p>{reply}",
        "<table><tr><td>{advert}<td><h1>{title}</h1>{story}<td><p>{reply}</table>",
        "<div>{advert}</div><div><h1>{title}</h1>{story}<div><a href=x>{advert}</a></div></div><div>{reply}</div>",
    ],
    ids=["classes", "table", "bare"],
)
def test_detects_unmarked_article_by_fraction_of_important_text(spark, template):
    def make_page(i):
        return template.format(
            advert=f"Offer {i}",
            title=f"Title {i}",
            story=paragraphs(story(i)),
            reply=make_prose(i, 6),
        )

    rows = [
        (i, f"http://{'many' if i else 'single'}.test/{i}", make_page(i))
        for i in range(6)
    ]
    texts = collect_by_id(extract_main_text(pages(spark, rows)), "text")
    assert texts == {i: "\n".join([f"Title {i}", *story(i)]) for i in range(6)}


# Synthetic sites. The expected text for each page is its title, its article body, and the extra lines listed here.
MISLEADING_MARKUP = {
    "wrap": (
        '<div class="content-sidebar-wrap"><div class="post"><h1>{title}</h1>{story}</div>{sidebar}</div>',
        [],
    ),
    "open": (
        '<article class="post comments-open"><h2>{title}</h2>{story}</article>{sidebar}',
        [],
    ),
    "form": (
        '<form id="aspnetForm">{sidebar}<div class="post"><h1>{title}</h1>{story}</div></form>',
        [],
    ),
    "nested": (
        '<main><form><div class="menu-push"><div><h2>{title}</h2>{story}</div></div></form></main>',
        [],
    ),
    "margins": (
        '<div class="page-ad-margins"><h1>{title}</h1>{story}<div class="ad">{teaser}</div></div>',
        [],
    ),
    "title outside": (
        "<main><h2>{title}</h2><article>{story}</article></main>{sidebar}",
        [],
    ),
    "reply in main": (
        "<main><div class=x><h1>{title}</h1>{story}</div><div class=y><p>{teaser}</div></main>",
        [],
    ),
    "sections": (
        "<div><h1>{title}</h1><section>{story}</section><section><p>{title}</section></div>",
        ["{title}"],
    ),
    "thread": ('<h1>{title}</h1>{story}<div id="comments">{thread}</div>', []),
    "anchors": (
        '<article><h1>{title}</h1>{story}<section id="related-work"><p>{teaser}</section>'
        '<h2 id="social-impact">Social impact</h2><p>{title}</article>',
        ["{teaser}", "Social impact", "{title}"],
    ),
    "inline": (
        '<article><h1>{title}</h1>{story}<p><b class="ad">Buy</b> {title} <span class="ad">{teaser}</span> {title}'
        '<a hidden href="/">Skip</a> <i class="share">Share</i></p></article>',
        ["{title} {title}"],
    ),
    **{
        f"depth{depth}": (
            "<div>" * depth
            + '<h1>{title}</h1>{story}<div class="comments"><div><p>{teaser}</div>',
            [],
        )
        for depth in (100, 5000)
    },
}
UNMARKED_TEMPLATES = {
    "main": (
        "<main><p>Follow us for daily deals.</p><article><h1>{title}</h1>{story}<div>Send us your tips.</div></article>"
        "<p>Copyright Example Ltd.</p></main>",
        [],
    ),
    "counter": (
        "<article><h1>{title}</h1>{story}<div>This page has been read {i}00 times since May.</div>",
        [],
    ),
    "closing": (
        "<main><h1>{title}</h1>{story}<p>Follow us for daily deals.</p><p>Copyright Example Ltd.</p>",
        [],
    ),
    "headings": (
        "<div><h1>{title}</h1>{story}<h3>Sources</h3><ul><li>{teaser}</ul><h3>About us</h3><div>We are three.</div>",
        ["Sources", "{teaser}"],
    ),
}


def find_mismatched_sites(spark, sites, config, sizes=(20,)):
    rows, expected = [], []
    for name, n_pages, i in (
        (name, n, i) for name in sites for n in sizes for i in range(n)
    ):
        fields = {
            "i": i,
            "title": make_prose((i, "title"), 4),
            "teaser": make_prose((i, "teaser"), 8),
        }
        fields |= {
            "story": paragraphs(story(i)),
            "thread": paragraphs(make_prose((i, n), 30) for n in range(9, 50)),
        }
        template, extra_lines = sites[name]
        source = template.format(
            **fields,
            sidebar=f"<div class=sidebar><p>{fields['teaser']}<p>Archive</div>",
        )
        rows.append((len(rows), f"http://{name}.{n_pages}.test/{i}", source))
        expected.append(
            (
                name,
                "\n".join([fields["title"], *story(i), *extra_lines]).format(**fields),
            )
        )
    texts = collect_by_id(extract_main_text(pages(spark, rows), config), "text")
    return {
        name for page_id, (name, text) in enumerate(expected) if texts[page_id] != text
    }


def test_extracts_main_content_despite_misleading_markup_at_any_depth(spark):
    assert (
        find_mismatched_sites(
            spark, MISLEADING_MARKUP, ImportanceConfig(), sizes=(1, 20)
        )
        == set()
    )


def test_entropy_detects_boilerplate_without_markup_hints(spark):
    assert find_mismatched_sites(spark, UNMARKED_TEMPLATES, ImportanceConfig()) == set()
    assert find_mismatched_sites(
        spark, UNMARKED_TEMPLATES, ImportanceConfig(min_pages=10**9)
    ) == set(UNMARKED_TEMPLATES)


def test_articles_with_small_shared_vocabulary_are_not_treated_as_boilerplate(spark):
    articles = [
        [
            make_prose(i, 5, 20),
            make_prose(-i - 1, 600, 20).replace(".\n", " ").replace(".", ""),
        ]
        for i in range(20)
    ]
    template = "<form><div><h1>{}</h1><p>{}</p><div>Follow us for daily deals.</div></div></form>"
    rows = [
        (i, "http://scores.test/", template.format(*lines))
        for i, lines in enumerate(articles)
    ]
    assert collect_by_id(extract_main_text(pages(spark, rows)), "text") == dict(
        enumerate(map("\n".join, articles))
    )


def random_tree(rng, depth):
    """Generate a random element tree as (words, children), where each child is a (label, subtree) pair."""
    labels = rng.sample(["div", "section", "ul"], rng.randint(0, 3) * (depth > 0))
    children = [(label, random_tree(rng, depth - 1)) for label in labels]
    children += [
        ("p", (make_prose(rng.random(), 9, 40).split(), []))
        for _ in range(rng.randint(0, 2))
    ]
    return make_prose(rng.randrange(3), 5).split() * rng.randint(0, 2), children


def render_html(tree):
    return " ".join(tree[0]) + "".join(
        f"<{label}>{render_html(child)}</{label}>" for label, child in tree[1]
    )


def reference_style_tree(host, trees):
    styles = defaultdict(dict)
    word_counts = defaultdict(Counter)
    stack = [(page, (host,), tree) for page, tree in enumerate(trees)]
    while stack:
        page, path, (node_words, children) = stack.pop()
        styles[path][page] = tuple(
            label for label, _ in groupby(label for label, _ in children)
        )
        word_counts[path].update((page, word) for word in node_words)
        stack += ((page, (*path, label), child) for label, child in children)
    for path, style_by_page in styles.items():
        n_pages, style_counts = (
            len(style_by_page),
            Counter(style_by_page.values()).values(),
        )
        doc_frequencies = Counter(
            (word, k) for (_, word), n in word_counts[path].items() for k in range(n)
        ).values()

        def entropy(probabilities):
            return (
                -sum(p * math.log(p, n_pages) for p in probabilities)
                if n_pages >= 3
                else 0
            )

        content_importance = (
            1
            - sum(n * entropy([1 / n] * n) for n in doc_frequencies)
            / sum(doc_frequencies)
            if doc_frequencies
            else None
        )
        yield path, (
            n_pages,
            len(style_counts),
            entropy([n / n_pages for n in style_counts]) if n_pages >= 3 else 1,
            content_importance,
        )


@pytest.mark.usefixtures("as_if_huge")
def test_importance_scores_match_reference_style_tree(spark):
    rng, rows, expected = random.Random(0), [], {}
    for host, n_pages in (("hot.test", 150), ("small.test", 5), ("single.test", 1)):
        trees_by_html = {
            render_html(tree): tree
            for tree in (random_tree(rng, 3) for _ in range(n_pages))
        }
        rows += [
            (None, f"http://{host}/", source)
            for source in [*trees_by_html, *list(trees_by_html)[:3]]
        ]
        expected.update(reference_style_tree(host, trees_by_html.values()))
    nodes = {
        node: fields
        for node, *fields in collect_rows(build_site_trees(pages(spark, rows)))
    }

    def get_node_path(node):
        return (*get_node_path(nodes[node][0]), nodes[node][1]) if node else ()

    assert {
        get_node_path(node): pytest.approx(tuple(fields[2:]), abs=1e-8)
        for node, fields in nodes.items()
    } == expected


def test_repeatedly_crawled_page_keeps_its_unique_content(spark):
    def make_page(i, crawl_id, extra_html=""):
        return f"<div class=ad>Offer {crawl_id}</div><div class=s>{paragraphs(story(i))}{extra_html}</div><div>Imprint.</div>"

    rows = [(i, "http://a.test/", make_page(i, i)) for i in range(4)]
    rows += [
        (10 + i, "http://a.test/", make_page(10, i, "<ul><li>Only here.</ul>"))
        for i in range(5)
    ]
    expected = {i: story(i) for i in range(4)} | {
        10 + i: [*story(10), "Only here."] for i in range(5)
    }
    assert collect_by_id(extract_main_text(pages(spark, rows)), "text") == {
        i: "\n".join(lines) for i, lines in expected.items()
    }


def test_handles_edge_cases_duplicates_and_very_long_pages(spark):
    long_page_lines = [f"Paragraph {i}." for i in range(30_000)]
    cases = [
        (1, None, None, ""),
        (2, "no host", "", ""),
        (None, None, "bare \U0001f9b6 text", "bare \U0001f9b6 text"),
        (3, "http://b.test/", "<nav>only a menu</nav>", ""),
        (
            4,
            "http://c.test/",
            "<div><a href=a>One</a> <a href=b>Two</a></div><p>Prose.",
            "Prose.",
        ),
        (
            7,
            "http://d.test/",
            f"<p>Lead.<ul><li>{'<li>'.join(long_page_lines[:9])}</ul>",
            "\n".join(["Lead.", *long_page_lines[:9]]),
        ),
        (8, "http://wide.test/", f"{'<div class=ad>x</div>' * 20_000}<p>End.", "End."),
        (
            5,
            "http://long.test/",
            paragraphs(long_page_lines),
            "\n".join(long_page_lines),
        ),
        *[(6, "http://copies.test/", "<div>The same page.</div>", "The same page.")]
        * 4,
    ]
    result_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert_result(
        result_df, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )


def test_handles_empty_input(spark):
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_extracts_articles_from_sample_pages(spark):
    def extract_article(source):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", source, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        page_id: extract_article(source)
        for page_id, source in query_sample_tables("SELECT page_id, html FROM pages")
    }
    assert collect_by_id(queries.main_texts(spark, sample_dir()), "text") == expected
