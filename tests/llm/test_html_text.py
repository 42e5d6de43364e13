"""Tests for main-text extraction from synthetic HTML pages with various layouts."""

import codecs
import html
import re

import pytest

from tallyhouse.llm.html_text import extract_main_text, main_text
from tallyhouse.llm.queries import page_texts
from tests.llm.support import prose
from tests.support.compare import assert_same_rows

ONE, TWO, OTHER = (" ".join(prose(60, seed).split()) for seed in range(3))
BODY = (
    f"<p>{ONE}</p><h2>Part</h2><ul><li>a<li>b</ul><p>{TWO}</p><p><a href=x>More</a></p>"
)
ARTICLE = f"Title {ONE} Part a b {TWO} More"
LINKS = "<ul>" + "<li><a href=/x>Some other, quite long story.</a></li>" * 30 + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><h1>Title</h1>{BODY}
        <div class="ad-slot">{OTHER}</div><form><p>Sign up!</p></form></article>
        <section id=comments>{f"<article><p>{OTHER}</p></article>" * 9}</section></main>
        <aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>""",
        f"""<div class=cookieNotice><p>{OTHER}</p></div><div class=post><h1>Title</h1>
        <div class=text>{BODY}</div></div><div class=sidebar><p>{OTHER}</p></div>""",
        f"""<div class=a>{LINKS}</div><div class=b><h1>Title</h1>{BODY}<div class=e>Buy now!</div>
        </div><div class=c>{"<div class=f><p>Nice post, thanks.</p></div>" * 5}</div>
        <div class=d>All rights reserved.</div>""",
        f"<div>{LINKS}</div><div><h1>Title</h1>{BODY}</div><div>All rights reserved.</div>",
        f"""<table><tr><td>{LINKS}</td><td><h1>Title</h1>{BODY}</td></tr>
        <tr><td>All rights reserved.</td></tr></table>""",
        f"""<form><div class=has-sidebar><article><header><h1><a href=x>Title</a></h1></header>
        <section>{BODY}</section></article><div role=complementary>{OTHER}</div></div></form>""",
        f"<title>Site</title><h1>Title</h1>{BODY}<div>Contact us.</div><script>a='<p>b'</script>",
    ],
    ids=["semantic", "named", "opaque", "nameless", "table", "wrapped", "flat"],
)
def test_extracts_article_across_layouts(page):
    assert extract_main_text(page) == ARTICLE


@pytest.mark.parametrize(
    ("tag", "names"),
    [
        ("div", "content has-sidebar"),
        ("div", "layout--no-sidebar"),
        ("div", "post comments-open tag-cookies"),
        ("article", "category-social tag-ads"),
    ],
)
def test_state_and_topic_classes_do_not_mark_article_as_boilerplate(tag, names):
    page = f"""<nav>{LINKS}</nav><{tag} class="{names}"><h2>Title</h2>{BODY}</{tag}>
    <div class="category-sidebar no-print"><p>{OTHER}</p></div>"""
    assert extract_main_text(page) == ARTICLE


@pytest.mark.parametrize(
    "names", ["content-sidebar-wrap", "sidebar-content", "mainAndSidebar"]
)
def test_extracts_article_from_content_and_sidebar_wrapper(names):
    page = f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><div class="{names}">
    <div class=b><h2>Title</h2>{BODY}</div><div class=sidebar><p>{OTHER * 9}</p></div></div>"""
    assert extract_main_text(page) == ARTICLE


@pytest.mark.parametrize(
    "frame",
    [
        f"<div class=sidebar-content><p>{OTHER * 9}</p></div>",
        f"<div class=sidebar-content><div class=sidebar-title>Us</div><p>{OTHER * 9}</p></div>",
        f"<div class=comment-content><p>{OTHER * 9}</p><div class=comment>Reply</div></div>",
    ],
    ids=["bare", "titled", "comment"],
)
def test_excludes_sidebar_and_comment_content(frame):
    assert (
        extract_main_text(f"<div class=b><h2>Title</h2>{BODY}</div>{frame}") == ARTICLE
    )


NAV = f"<nav>{LINKS}</nav>"
NOTICE = "<div class=small>All rights reserved, by us.</div>"
BYLINE_BLOCK = f"<div class=by>Jo, 2 days ago</div><p>{OTHER}</p>"
NAMED_LAYOUTS = {
    "side wrapper": f"""{NAV}<div class=right-sidebar><article><h2>Title</h2>{BODY}</article>
        <div class=widget><h3>About</h3><p>{OTHER}</p></div></div>{NOTICE}""",
    "layout": f"""<div class=header><h1>Site</h1></div><div class="layout sidebar-left">
        <div class=sidebar>{LINKS}</div><div class=post><h2>Title</h2>{BODY}</div></div>{NOTICE}""",
    "blog widget": f"""{NAV}<div class="widget Blog"><div class=post><h3>Title</h3>
        <div class=post-body>{BODY}</div></div></div><div class=widget>{LINKS}</div>{NOTICE}""",
    "own header": f"{NAV}<article><header><h2>Title</h2></header>{BODY}</article>{NOTICE}",
    "subjects": f"""<article><h1>Title</h1><section id=social-history><p>{ONE}</p></section>
        <section id=related-work><h2 id=side-effects>Part</h2><ul><li>a<li>b</ul><p>{TWO}</p>
        </section><p><a href=x>More</a></p></article>""",
    "comment list": f"""<div class=post><h1>Title</h1>{BODY}
        <ol class=commentlist>{f"<li>{BYLINE_BLOCK}</li>" * 4}</ol></div>""",
    "responses": f"""<main><h1>Title</h1>{BODY}<div class=responses><h3>9 responses</h3>
        {f"<div class=one><p>{OTHER}</p></div>" * 9}</div></main>""",
    "many comments": f"""<main><div class=post><h1>Title</h1>{BODY}</div>
        <div id=comments>{f"<article>{BYLINE_BLOCK}</article>" * 300}</div></main>""",
    "one comment": f"""<div class=post><h1>Title</h1>{BODY}
        <ol class=commentlist><li><p>{OTHER}</p></li></ol></div>""",
    "advert": f"<article><h1>Title</h1>{BODY}<div class=ad-slot>{OTHER}</div></article>",
}


@pytest.mark.parametrize("name", NAMED_LAYOUTS)
def test_class_and_id_hints_keep_article_and_drop_comments(name):
    assert extract_main_text(NAMED_LAYOUTS[name]) == ARTICLE


def test_obfuscated_names_keep_article_with_at_most_one_boilerplate_block():
    def obfuscate_names(page):
        pattern = r"""(?:(?<=class=)|(?<=id=))(?:"[^"]*"|[\w-]+)"""
        return re.sub(pattern, lambda match: codecs.encode(match[0], "rot13"), page)

    texts = {
        name: extract_main_text(obfuscate_names(page))
        for name, page in NAMED_LAYOUTS.items()
    }
    with_boilerplate = {"layout": f"Site {ARTICLE}"}
    with_boilerplate |= dict.fromkeys(["one comment", "advert"], f"{ARTICLE} {OTHER}")
    assert texts == dict.fromkeys(NAMED_LAYOUTS, ARTICLE) | with_boilerplate


@pytest.mark.parametrize(
    "rest",
    [
        f"<div class=body>{f'<div class=block><p>{TWO}</p></div>' * 3}</div>",
        f"<p>{TWO}</p><div class=body>{f'<div class=block><p>{TWO}</p></div>' * 5}</div>",
        f"<p>{TWO}</p>{f'<section><p>{TWO}</p></section>' * 5}",
        f"<p>{TWO}</p><ol>{f'<li><p>{TWO}</p></li>' * 3}</ol>",
        f"<p>{TWO}</p>{f'<section><h2>Part</h2><p>{TWO}</p></section>' * 3}",
        f"<p>{TWO}</p>{f'<div class=quote>{BYLINE_BLOCK}</div>' * 3}<p>{ONE}</p>",
    ],
    ids=[
        "boxed paragraphs",
        "long lead",
        "untitled sections",
        "list",
        "sections",
        "quotes",
    ],
)
def test_keeps_repeated_sibling_blocks_within_article(rest):
    page = f"<article><h1>Title</h1><p>{ONE}</p>{rest}</article>"
    assert extract_main_text(page) == " ".join(re.sub("<[^>]*>", " ", page).split())


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"<div class='layout sidebar-left'><div class=a><p>{ONE}<p>{TWO}</div></div>",
            [ONE, TWO],
        ),
        (
            f"<main><h1>T</h1><p>{ONE}<div class=a>{f'<p>{TWO}' * 9}</div>",
            ["T", ONE, *[TWO] * 9],
        ),
        (
            f"<main><article><h1>T</h1><p>{ONE}</article><div class=a>{f'<p>{TWO}' * 9}",
            ["T", ONE],
        ),
        (
            f"<div><h1>T</h1><p>{ONE}<p>{TWO}</div><div id=a>{f'<div class=b>{OTHER}</div>' * 9}",
            ["T", ONE, TWO],
        ),
    ],
    ids=[
        "untitled post",
        "lead beside a long body",
        "prose beside the article",
        "bare comments",
    ],
)
def test_dom_structure_separates_article_from_adjacent_content(page, expected):
    assert extract_main_text(page) == " ".join(expected)


def test_ad_only_page_returns_empty_text():
    assert (
        extract_main_text(f"{NAV}<div class=ad>{OTHER}</div><article></article>") == ""
    )


def test_ignores_form_unless_it_wraps_whole_page():
    page = f"<form><nav>{LINKS}</nav><div class=b><h2>Title</h2>{BODY}</div><footer>{OTHER}"
    assert extract_main_text(page) == ARTICLE
    assert (
        extract_main_text(f"<nav>{LINKS}</nav><form><h2>Join</h2><p>{OTHER}</form>")
        == ""
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a&amp;b &#233;&#x1F600;\n\t&lt;p&gt; wo<i>r</i>d<br>next",
            "a&b é😀 <p> word next",
        ),
        ("<article><p><b>a<br><p>b</b></p><p>c<!-- d --></article><footer>e", "a b c"),
        ("<p>a<span hidden>x</span><button>y</button> b<span class=ad>z</span>", "a b"),
        (
            "<article>a<blockquote>b</blockquote><table><tr><td>1<td>2</table></article>",
            "a b 1 2",
        ),
        (f"<div>{OTHER[:200]}</div><article><h1>Hi</h1><p>Hi</p></article>", "Hi Hi"),
        (f"<nav>{LINKS}</nav><article></article><footer>{OTHER}</footer>", ""),
        ("</p></div><![if x]><![ 3<p>1 < 2<a href='", "1 < 2"),
        ("<div><b>" * 20_000 + "deep" + "</i></b>" * 20_000, "deep"),
    ],
    ids=range(8),
)
def test_decodes_entities_and_handles_malformed_html(page, expected):
    assert extract_main_text(page) == expected


def test_main_text_handles_edge_case_pages(spark):
    long_page = f"<p>{ONE}" * 5000
    rows = [(None, 0), ("", 0), ("plain", 0), ("plain", 0), (long_page, 0)]
    pages_df = spark.createDataFrame(rows, "html string, text int")
    expected = [[""], [""], ["plain"], ["plain"], [" ".join([ONE] * 5000)]]
    assert_same_rows(pages_df.select(main_text()), expected)
    assert pages_df.limit(0).select(main_text()).collect() == []


def test_sample_page_texts_match_article_elements(spark, sample):
    expected = []
    for page in spark.read.parquet(f"{sample}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(page_texts(spark, sample), expected)
