"""Tests for main-text extraction on synthetic page layouts and the sample crawl."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stakewatch.llm import queries, tables
from stakewatch.llm.html_extraction import (
    extract_text,
    extract_main_text,
    smooth,
    two_means_threshold,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    assert_conflicting_columns_preserved,
    make_df,
    generate_text,
    with_conflicting_columns,
)

BLOCKS = [
    "A title",
    generate_text(70, 1),
    "Short.",
    generate_text(90, 2),
    generate_text(40, 3),
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE = TITLE + PARAGRAPHS
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
ASIDE = generate_text(80, 4)
SOCIAL_WIDGETS = "".join(
    f"<div><span><b>{n}</b> <i>likes</i></span></div>" for n in range(5)
)
FRAGMENTS = [
    " ",
    *"<p> </p> <div> </div> <article> <a> <svg> <li> <p/> <! <![ <? < > & ba".split(),
]

LAYOUTS = {
    "semantic": f"""<header>{ASIDE}</header><nav>{MENU}</nav><main><article>{ARTICLE}
        <aside>{ASIDE}</aside><section id="comments"><article><p>{ASIDE}</article></section>
        </article><form><p>{ASIDE}</form></main><footer>{ASIDE}</footer>""",
    "named": f"""<body class="sidebar-left"><div class="cookie-notice">{ASIDE}</div>
        <div class="page has-sidebar"><div>{ARTICLE}<p class="ad">{ASIDE}</div>
        <div class="sidebar">{ASIDE}</div></div>""",
    "in a form": f"""<body><form><nav>{MENU}</nav><article>{ARTICLE}</article>
        <footer>{ASIDE}</footer></form>""",
    "in a frame": f"""<div class="content-sidebar-wrap"><div>{ARTICLE}</div>
        <div class="sidebar">{ASIDE}</div><ol id="comments">{f"<li>{ASIDE}" * 5}</ol></div>""",
    "in a frame named for its header": f"""<div class="site header-fixed"><nav>{MENU}</nav>
        <article>{ARTICLE}</article></div>""",
    "in an unclosed menu": f"<nav>{MENU}<article>{ARTICLE}</article><footer>{ASIDE}</footer>",
    "open for comments": f'<article class="post comments-open">{ARTICLE}</article>{SOCIAL_WIDGETS}',
    "named in camel case": f"""<div id="mainContent">{ARTICLE}</div>
        <div id="userComments"><p>{ASIDE}<p>{ASIDE}</div><p class="cookieBanner">{ASIDE}""",
    "comments as articles": f"""<article>{ARTICLE}</article>
        <section><h2>Comments (2)</h2>{f"<article><p>{ASIDE}</article>" * 2}</section>""",
    "comments under a heading": f"<div>{ARTICLE}</div><div><h3>2 Kommentare</h3><p>{ASIDE}</div>",
    "long comments with titles": f"""<div>{ARTICLE}</div>
        <div id="comments">{f"<article><h1>Re: title</h1><p>{ASIDE}</article>" * 5}</div>""",
    "title in the main header": f"<header>Site</header><main><header>{TITLE}</header>{PARAGRAPHS}",
    "title in a named header": f'<div><header class="entry-header">{TITLE}</header>{PARAGRAPHS}',
    "hidden by style": f"""<article>{ARTICLE}<p style="DISPLAY : none">{ASIDE}
        <p style="visibility:hidden">{ASIDE}</article>""",
    "unmarked": f"<body><div>{MENU}{SOCIAL_WIDGETS}</div><div>{ARTICLE}</div><div>{SOCIAL_WIDGETS}{MENU}</div>",
    "flat": f"<body>{SOCIAL_WIDGETS}{MENU}{ARTICLE}{MENU}{SOCIAL_WIDGETS}</body>",
    "table": f"<table><tr><td>{MENU}{SOCIAL_WIDGETS}<td>{ARTICLE}<td>{SOCIAL_WIDGETS}</table>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_main_text(LAYOUTS[layout]) == " ".join(BLOCKS)


def test_excludes_forms_and_sidebars_even_with_titles():
    assert (
        extract_main_text(f"<nav>{MENU}</nav><form><h1>Sign in</h1><p>{ASIDE}</form>")
        == ""
    )
    sidebar = (
        f"<div class='sidebar'><h1>About</h1><p>{ASIDE}</p><nav>{MENU}</nav></div>"
    )
    assert extract_main_text(f"{sidebar}<div>{ARTICLE}</div>") == " ".join(BLOCKS)
    assert extract_main_text(f"{sidebar}<article><p>Short.</article>") == "Short."


def test_preserves_article_section_titled_comments():
    page = f"<article>{ARTICLE}<section><h2>Comments</h2><p>{ASIDE}</section></article>"
    assert extract_main_text(page) == " ".join([*BLOCKS, "Comments", ASIDE])


@pytest.mark.parametrize("listing", ["<pre>{}</pre>", "<div><code>{}</code></div>"])
def test_preserves_comments_in_highlighted_code(listing):
    code = listing.format('total = 0 <span class="token comment"># so far</span>')
    page = f'<article>{ARTICLE}{code}<p>End. <span class="comments">3 comments</span></article>'
    assert extract_main_text(page) == " ".join([*BLOCKS, "total = 0 # so far", "End."])


def test_strips_markup_and_decodes_html_entities():
    page = """<title>Tab</title><style>p {}</style><script>let end = "</p>";</script><article>
        <header><h1>Fish &amp;\n chips</h1></header><!-- note --><p>un<b>broken&#33;<br>1 &lt; 2
        <span hidden>unseen</span><button>Share</button><p>caf&eacute; &amp;amp; <![odd]>end"""
    assert extract_main_text(page) == "Fish & chips unbroken! 1 < 2 café &amp; end"


@pytest.mark.parametrize("repeats", [1, 100_000])
@pytest.mark.parametrize(
    "unfinished", ['<a href="/next', "<a ", "</p", "<!-- a> b", "<?php "]
)
def test_drops_truncated_markup_at_end_of_page(unfinished, repeats):
    assert (
        extract_main_text(f"<article><p>Fish &amp; chips{unfinished * repeats}")
        == "Fish & chips"
    )


@pytest.mark.parametrize("ending", ["1 < 2", "1 <", "<3", "R&D"])
def test_preserves_trailing_text_that_resembles_markup(ending):
    assert extract_main_text(f"<p>{ending}") == ending


def test_gaussian_smoothing_and_two_means_threshold_match_reference():
    values = np.random.default_rng(0).exponential(size=30)
    distances = np.abs(np.arange(-3, 33)[:, None] - np.arange(30))
    kernel = np.exp(-(distances**2) / 2) * (distances <= 3)
    assert smooth(values, 1.0) == pytest.approx(
        np.pad(values, 3) @ kernel / kernel.sum(axis=0)
    )

    def squared_error(threshold):
        return sum(
            cluster.var() * len(cluster)
            for cluster in (values[values < threshold], values[values >= threshold])
        )

    assert two_means_threshold(values) == min(np.sort(values)[1:], key=squared_error)


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = extract_main_text("".join(fragments) + "&#" + "9" * 5000)
    assert text == " ".join(text.split())


def test_extract_text_handles_edge_case_pages(spark):
    expected = {
        None: "",
        "": "",
        MENU: "",
        "😀": "😀",
        f"{'<div>' * 5000}{LONG_TEXT}": LONG_TEXT,
    }
    rows = [*enumerate(expected), *[(None, "😀")] * 2]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "page_id LONG, html STRING, text INT")
    )
    result_df = extract_text(pages_df)
    assert_conflicting_columns_preserved(result_df)
    assert_same_rows(
        result_df["page_id", "text", "n_chars"].collect(),
        ((page_id, expected[page], len(expected[page])) for page_id, page in rows),
    )
    assert extract_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    pages_df = tables.read_pages(spark, sample_dir)
    texts = dict(queries.page_texts(spark, sample_dir)["page_id", "text"].collect())
    for page in pages_df.collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        assert (
            texts[page.page_id].split()
            == html.unescape(re.sub("<.*?>", " ", article)).split()
        )
