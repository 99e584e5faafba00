"""Tests for main text extraction and template removal. All pages and URLs are synthetic."""

import random
import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import random_words, with_clashing_columns
from tripframe.llm import queries
from tripframe.llm.html_outline import parse_outline
from tripframe.llm.site_templates import (
    TemplateThreshold,
    extract_main_text,
    find_templates,
)

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "< </ > p a li td nav article svg form h1 br x &# = ' -- !".split()


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        (" \n", ""),
        ("bare 1 < 2 text", "bare 1 < 2 text"),
        (
            "<p>a\n\t b&nbsp;&amp;&#233;&#x41;&lt;p&gt;</p><P>un<b>bro</b>ken",
            "a b &éA<p>\nunbroken",
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>c -->a',
            "a",
        ),
        ('<p title="a > b">a<br>b</p></div></span><p>c<img alt="x', "a\nb\nc"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a\nb\nc\nd\ne"),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f",
            "a",
        ),
        (
            '<div class="ad">x</div><div id="cookieBanner">x</div><div class="loaded">a</div>',
            "a",
        ),
        ('<p class="notice">x<p>a<button>x</button><span hidden>x</span> b', "a b"),
        (
            "<p>x</p><article><header><h1>t</h1></header>a<footer>x</footer></article>x",
            "t\na",
        ),
        (
            '<article>a<section id="comments"><article>x</article></section>b</article>',
            "a\nb",
        ),
        ("<p>x</p><main><p>a</p></main><aside><article>x</article></aside>", "a"),
        (
            '<form><div class="with-sidebar"><h1>t</h1><p>all of it</p></div></form>',
            "t\nall of it",
        ),
        ('<div class="header"><h1>x</h1></div><p>the story</p>', "the story"),
        (
            '<div><a href="/">x</a> | <a href="/">y</a></div><p>see <a href="/">a</a></p>',
            "see a",
        ),
        ('<h1><a href="/">t</a></h1><p>a</p>', "t\na"),
        (
            "<div><header><h1>site</h1></header></div><main><header><h1>t</h1></header>a",
            "t\na",
        ),
        (
            "<div>x</div><div><div><h1>t</h1>by me</div><p>the story</div>y",
            "x\nt\nby me\nthe story\ny",
        ),
        (
            "<article><div><h1>t</h1>most</div>a</article><article>x</article>",
            "t\nmost\na\nx",
        ),
        (
            "<div><h1>s</h1>the longer</div><div><h1>t</h1>a</div>",
            "s\nthe longer\nt\na",
        ),
        ("<p>a</p><div><h3>12 Comments:</h3><p>x</p><p>xx</p></div>", "a"),
        ("<p>a</p><div><div><div><h4>Most read</h4></div><p>x</div><p>b</div>", "a\nb"),
        ("<p>a</p><div><h2>Comments on it</h2>b</div>", "a\nComments on it\nb"),
        ("<article>a<section><h2>Comments</h2>b</section></article>", "a\nComments\nb"),
        ("<body><h2>Recent posts</h2><p>a</p></body>", "Recent posts\na"),
        (
            "<p>a<svg/>b<svg><title>x</title><text>x</text></svg></p><script>never closed",
            "ab",
        ),
        ("<p>&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", "� A"),
    ],
    ids=lambda value: str(value)[:24],
)
def test_strips_markup_and_explicit_boilerplate_from_single_page(html, text):
    assert parse_outline(html).text_without(set()) == text


@pytest.mark.parametrize("opening", ["<main>", '<div role="article">', "<body>"])
def test_keeps_all_sections_of_an_article(opening):
    first, second = "a" * 600, "b" * 500
    html = f"{opening}<section><h1>T</h1><p>{first}</section><section><h2>U</h2><p>{second}"
    assert parse_outline(html).text_without(set()) == f"T\n{first}\nU\n{second}"


ARTICLE_HTML = "<h1>T</h1><p>story</p>"


@pytest.mark.parametrize("comments", [0, 1, 80])
@pytest.mark.parametrize(
    "wrapper", ["form", 'div class="with-sidebar"', 'div id="sidebar-wrap"']
)
@pytest.mark.parametrize(
    "story",
    [
        ARTICLE_HTML,
        f"<main><article>{ARTICLE_HTML}</article></main>",
        "<article><h2>T</h2><p>story</article>",
    ],
)
def test_extracts_wrapped_article_regardless_of_comment_count(story, wrapper, comments):
    comments_html = (
        '<div class="comments">'
        + "<p>a comment that is longer than the story" * comments
    )
    html = f"<{wrapper}>{story}</{wrapper.split()[0]}>{comments_html}"
    assert parse_outline(html).blocks == ["T", "story"]


@pytest.mark.parametrize(
    "html",
    [
        '<article class="post category-social"><h2>T</h2><p>story</p></article>',
        '<p>motto</p><article class="post social-media"><h2>T</h2><p>story</p></article>',
        '<h1>T</h1><article class="post has-comments"><p>story</p></article>',
        '<h1>T</h1><article class="post comments-open"><p>story</p></article>',
        '<div class="layout-sidebar"><h2>T</h2><p>story</p><form><p>Search</form></div>',
        f'<div class="sidebar"><article>{ARTICLE_HTML}</article></div>',
        f'<div class="content sidebar">{ARTICLE_HTML}</div><div class="comments wide"><p>first!',
        f'<div class="widget">{ARTICLE_HTML}</div><div class="ad"><p>Buy',
        '<article class="post comments"><h2>T</h2><p>story</p></article>',
        '<p>motto</p><article><h2><a href="/t">T</a></h2><p>story</p></article>',
        f'<div class="site-header"><h1>Site</h1><p>motto</p></div>{ARTICLE_HTML}',
        f"<main>{ARTICLE_HTML}</main><article>Other story</article>",
        f"<article><h2>Other story</h2><p>teaser</p></article><main>{ARTICLE_HTML}</main>",
        f'<main>{ARTICLE_HTML}<article><h2><a href="/2">Other story</a></h2><p>teaser</article></main>',
        f'<div>{ARTICLE_HTML}</div><article><a href="/2">Other story</a></article>',
        f'<article>{ARTICLE_HTML}</article><article class="related-post"><p>Other story</article>',
        '<p>T</p><p>story</p><div class="comments-area"><article><p>first!</article></div>',
        f'{ARTICLE_HTML}<div class="comments-area"><article><p>first!</article></div>',
        f"<article>{ARTICLE_HTML}<section><h2>3 Comments</h2><article>first!</article></section>",
        f"<article>{ARTICLE_HTML}<section><h2>Comments</h2><article>first!</article>Log in</section>",
        f"<article>{ARTICLE_HTML}<h2>Comments</h2><article>first!</article><article>second</article>",
        f"<article>{ARTICLE_HTML}<div><h3>Comments (1)</h3><p>first!</p></div></article>",
    ],
)
def test_extracts_only_the_article_despite_class_names_teasers_and_comments(html):
    assert parse_outline(html).blocks == ["T", "story"]


@pytest.mark.parametrize(
    "html",
    [
        '<h1>Site</h1><p>motto</p><article><h2><a href="/t">T</a></h2><p>story</p></article>',
        '<main><h1>Blog</h1><p>motto</p><article><h2><a href="/t">T</a></h2><p>story<p>more',
        "<div><h1>T</h1>story</div><article>Other story</article>",
        "<div><p>T</p><p>story</p></div><article><h3>Other story</h3></article>",
        f"<main><p>motto</p></main><article>{ARTICLE_HTML}</article>",
        f"<h1>Site</h1><p>motto</p><form>{ARTICLE_HTML}</form>",
    ],
)
def test_keeps_article_when_markup_is_ambiguous(html):
    assert "T\nstory" in parse_outline(html).text_without(set())


def test_keeps_linked_headings_in_main_content():
    html = f'<main>{ARTICLE_HTML}<h2><a href="#a">Part one</a></h2><p>more</p><p><a href="/">Home</a>'
    assert parse_outline(html).blocks == ["T", "story", "Part one", "more"]


def test_parses_large_and_deeply_nested_pages_without_truncation():
    assert parse_outline("<div>" * 100_000 + "a" + "</p>" * 100_000).blocks == ["a"]
    assert (
        parse_outline("<p><b>a<br>" * 50_000 + "<a <" * 50_000).blocks == ["a"] * 50_000
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_non_empty_trimmed_blocks(parts):
    assert all(
        block and block == block.strip()
        for block in parse_outline("".join(parts)).blocks
    )


def story(seed):
    return [" ".join(random_words(3 * seed + i, 12)) for i in range(3)]


def unmarked_page(blocks):
    """Build a page whose markup does not distinguish the template from the article."""
    body = "".join(f"<p>{block}</p>" for block in blocks)
    return (
        f'<div id="x{len(body)}"><div>Daily Example</div><div>Since 1999</div></div>'
        f"<div>{body}<div>Tell a friend</div></div>All rights reserved"
    )


def collect_texts(df):
    return [row.text for row in df.orderBy("page_id").collect()]


def test_recurring_subtrees_are_removed_per_host(spark, any_limits):
    base_urls = [
        "https://News.example/",
        "http://user@www.news.example:80?",
        "news.example/",
    ]
    rows = [(i, f"{base_urls[i % 3]}{i}", unmarked_page(story(i))) for i in range(12)]
    # One article is duplicated many times, and one sentence appears in two articles.
    rows += [
        (12 + i, f"{base_urls[0]}copy{i}", unmarked_page(story(0))) for i in range(20)
    ]
    rows.append((32, base_urls[0], unmarked_page([story(1)[0], "more"])))
    rows += [
        (33, "https://other.example/", unmarked_page(["a"])),
        (34, None, unmarked_page(["b"])),
    ]
    expected = ["\n".join(story(i)) for i in [*range(12), *[0] * 20]] + [
        f"{story(1)[0]}\nmore"
    ]
    expected += [
        f"Daily Example\nSince 1999\n{x}\nTell a friend\nAll rights reserved"
        for x in "ab"
    ]
    assert (
        collect_texts(extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)))
        == expected
    )


def test_article_blocks_are_removed_only_if_shared_by_nearly_all_articles(spark):
    def make_page(page_id):
        catchphrase = "<p>As I always say</p>" * (page_id % 2)
        return f"<article><h1>{page_id}</h1>{catchphrase}<div>Tell a friend</div></article>"

    pages = spark.createDataFrame(
        [(i, "https://a.example/", make_page(i)) for i in range(10)], PAGE_SCHEMA
    )
    new_pages = spark.createDataFrame(
        [(1, "https://a.example/new", make_page(11))], PAGE_SCHEMA
    )
    assert collect_texts(extract_main_text(pages))[:2] == ["0", "1\nAs I always say"]
    assert collect_texts(extract_main_text(new_pages, find_templates(pages))) == [
        "11\nAs I always say"
    ]


def test_article_revisions_are_not_treated_as_template(spark):
    cases = [("a", unmarked_page(story(i)), story(i)) for i in range(1, 8)]
    for i in range(3):
        revision = [*story(0), f"Updated {i}"]
        cases.append(("a", unmarked_page(revision), revision))
    for i in range(6):
        revision = [*story(0), f"Views {i}"]
        cases.append(("b", "<article><p>" + "<p>".join(revision), revision))
        edited = ["T", *story(0), " ".join(random_words(50 + i, 40))]
        cases.append(("c", "<article><h1>T</h1><p>" + "<p>".join(edited[1:]), edited))
    rows = [
        (i, f"https://{host}.example/{i}", html)
        for i, (host, html, _) in enumerate(cases)
    ]
    extracted = extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA))
    assert collect_texts(extracted) == ["\n".join(blocks) for _, _, blocks in cases]


def test_templates_match_brute_force_subtree_counts(spark):
    rng = random.Random(0)

    def random_tree(depth):
        if depth == 0 or rng.random() < 0.3:
            return " ".join(random_words(rng.getrandbits(40), 2))
        return tuple(random_tree(depth - 1) for _ in range(rng.randint(2, 3)))

    def to_html(tree):
        return (
            f"<p>{tree}"
            if type(tree) is str
            else f"<div>{''.join(map(to_html, tree))}</div>"
        )

    def get_subtrees(tree):
        return {tree} if type(tree) is str else {tree}.union(*map(get_subtrees, tree))

    def get_content_blocks(tree, template):
        if tree in template or type(tree) is str:
            return [] if tree in template else [tree]
        return [
            block for child in tree for block in get_content_blocks(child, template)
        ]

    widgets, rows, expected_sizes, expected_texts = (
        [random_tree(3) for _ in range(12)],
        [],
        {},
        [],
    )
    for host, num_pages in [
        ("a.example", 2),
        ("b.example", 9),
        ("c.example", 30),
        ("d.example", 61),
    ]:
        probs, trees = [rng.random() * 0.7 for _ in widgets], []
        for _ in range(num_pages):
            children = [
                widget for widget, prob in zip(widgets, probs) if rng.random() < prob
            ]
            children += story(rng.getrandbits(40))
            trees.append(tuple(rng.sample(children, len(children))))
        counts = Counter(subtree for tree in trees for subtree in get_subtrees(tree))
        template = {
            subtree
            for subtree, count in counts.items()
            if count >= max(3, num_pages * 0.3)
        }
        rows += [(f"https://{host}/", to_html(tree)) for tree in trees]
        expected_texts += [
            "\n".join(get_content_blocks(tree, template)) for tree in trees
        ]
        expected_sizes |= {host: len(template)} if template else {}

    pages = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], PAGE_SCHEMA
    )
    templates = find_templates(pages, in_layouts=TemplateThreshold(pages=100, share=1))
    assert {
        row.host: len(row.template) for row in templates.collect()
    } == expected_sizes and len(expected_sizes) == 3
    assert collect_texts(extract_main_text(pages, templates)) == expected_texts


def test_templates_are_removed_per_layout_within_a_host(spark, any_limits):
    cases = []
    for i in range(32):
        layout_id, text = i % 4, "\n".join(story(i))
        body = "".join(f"<p>{block}</p>" for block in story(i))
        menu = f"<div>Menu {layout_id}</div>"
        footer = f"<div>Imprint {layout_id}</div>"
        cases += [
            (f"https://skeletons.example/{i}", "<div>" * layout_id + menu + body, text),
            (f"https://folders.example/{layout_id}/{i}", menu + body, text),
            (
                f"https://editions.example/{i}",
                f'<html lang="x-{layout_id}">{menu}{body}',
                text,
            ),
            (f"https://frames.example/{i}", menu + body + footer, text),
            (
                f"https://mixed.example/{i}/",
                "<div>" * i + f"<article>{body}Subscribe",
                text,
            ),
            (f"https://mixed.example/{i}/short", f"<p>Note {i}", f"Note {i}"),
        ]
        # Neither a passage on half of a section's pages nor article revisions count as template.
        passage = ["As I always say"] * (i % 8 == 0)
        for section, blocks in [
            (f"blog{layout_id}", [str(i), *passage]),
            ("old", [*story(99), str(i)]),
        ]:
            html = f"<h1>{blocks[0]}</h1>" + "".join(
                f"<p>{block}" for block in blocks[1:]
            )
            cases.append(
                (f"https://mixed.example/{section}/{i}", html, "\n".join(blocks))
            )
    pages = spark.createDataFrame(
        [(i, url, html) for i, (url, html, _) in enumerate(cases)], PAGE_SCHEMA
    )
    assert collect_texts(extract_main_text(pages)) == [text for _, _, text in cases]


def test_preserves_rows_and_columns_for_null_empty_and_duplicate_pages(spark):
    rows = [(None, None, None), (1, "", ""), *[(2, "https://a.example", "<p>a")] * 4]
    pages = with_clashing_columns(spark.createDataFrame(rows, PAGE_SCHEMA)).selectExpr(
        "*", "1 AS Text"
    )
    extracted = extract_main_text(pages)
    assert extracted.columns == [*pages.columns[:-1], "text"]
    assert collect_texts(extracted) == ["", "", "a", "a", "a", "a"]
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []


def test_extracts_article_text_from_sample_pages(spark, samples):
    sample_dir, expected = str(samples / "sf0.1"), {}
    for page in spark.read.parquet(f"{sample_dir}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            " ".join(unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected[page.page_id] = (page.url, text, len(text))
    assert {
        row[0]: row[1:] for row in queries.page_texts(spark, sample_dir).collect()
    } == expected
