"""Tests for HTML main-text extraction. All pages, including reader comments, are synthetic."""

import html
import itertools
import math
import random
import re
import statistics
from collections import Counter

import numpy as np
import pytest

from clickmill.llm import html_text
from tests.llm.corpus import generate_prose, read_table_rows, with_conflicting_columns
from tests.support import collect_multiset, make_df, get_executed_plan

A, B, C, OTHER = (" ".join(generate_prose(seed, 60).split()) for seed in range(4))
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
ARTICLE_HTML = f"<h1>Title</h1><p>{A}<p>Yes.<h2>Part</h2><p>{B}</p><ul><li>One<li>Two</ul><p>{C}</p>"
EXPECTED_BLOCKS = ["Title", A, "Yes.", "Part", B, "One", "Two", C]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article><p>{OTHER * 9}</article></section></main>"
    f"<aside>{OTHER}</aside><footer>{OTHER}</footer>",
    "named": f'<body class="has-sidebar nav-open"><div class=cookieNotice>{OTHER}</div>'
    f'<div class="post tag-social">{ARTICLE_HTML}<div class="ad-slot">{OTHER}</div></div>'
    f"<div id=sidebar><p>{OTHER}</div><form><p>{OTHER}</p><button>Send</button></form>",
    "unnamed": f"<div>{MENU}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{MENU}</div>"
    '<div>&copy; Site <a href="/t">Terms</a></div>',
    "unnamed with comments": f"<div><p>{OTHER}</div>{MENU}<main><div>{ARTICLE_HTML}</div><div>"
    + f'<div><a href="/u">Reader</a><p>{OTHER}</p></div>' * 5
    + "</div></main>",
    "nested comments": f"<article>{ARTICLE_HTML}<article><p>{OTHER}</p></article></article>",
    "title apart": f"{MENU}<div><h1>Title</h1></div><div>{ARTICLE_HTML.split('</h1>')[1]}</div>",
    "in two parts": f"{MENU}<div class=text>{ARTICLE_HTML.split('<ul>')[0]}</div><div>Buy now!</div>"
    f"<div class=text><ul>{ARTICLE_HTML.split('<ul>')[1]}</div>",
    "table": f"<table><tr><td>Menu{MENU}<td>{ARTICLE_HTML}<tr><td>{MENU}&copy; Site</table>",
    "flat": f'{MENU}{ARTICLE_HTML}{MENU}<div>&copy; Site <a href="/t">Terms</a></div>',
    "in a form": f"<form><nav>{MENU}</nav><div>{ARTICLE_HTML}</div><footer>{OTHER}</footer></form>",
    "in a named wrapper": f"<nav>{MENU}</nav><div class=sidebar-layout><article>{ARTICLE_HTML}</article>"
    f"<aside>{OTHER}</aside></div><footer>{OTHER}</footer>",
    "unread": f'<title>T</title><script>var p = "<p>{OTHER}</p>";</script><!-- {OTHER} -->'
    f'<article>{ARTICLE_HTML}<p hidden>{OTHER}</p><div style="display: none">x</div>{MENU}</article>',
    "sections": f"{MENU}<div><div><h1>Title</h1></div><div><p>{A}</div><div><p>Yes.</div><div>"
    f"<h2>Part</h2><p>{B}</p><ul><li>One<li>Two</ul></div><div>{C}</div></div>{MENU}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_same_article_from_every_layout(layout):
    assert html_text.extract_page_text(LAYOUTS[layout]).split("\n\n") == EXPECTED_BLOCKS


def test_handles_entities_whitespace_and_inline_markup():
    page = "<article><header><h1> A &amp;\n B</h1></header><p>x<b>y</b>&nbsp;&#233;<br>z &lt;p&gt;"
    page += '<p><a href="/s">Source</a></p></i></div>end'
    assert html_text.extract_page_text(page) == "A & B\n\nxy é z <p>\n\nSource\n\nend"


LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{n}</a>' for n in ("Salt", "Flour", "Eggs"))
    + "</ul>"
)
COMMENT = f'<div><a href="/u">Reader</a><p>{OTHER}</p></div>'
FOOTER = '<div>&copy; Site <a href="/t">Terms</a></div>'

ARTICLES = {
    "short in a form": (
        f"<form><h1>Title</h1><p>{A[:250]}</p></form>",
        ["Title", A[:250]],
    ),
    "untitled in a form": (f"{MENU}<form><p>{A}<p>{B}</form>", [A, B]),
    "named like furniture": (
        f"<article><h1>Title</h1><section id=related-work><h2 id=social-history>Past</h2><p>{A}"
        "</section><h2 id=Market_share>Share</h2><pre>x <span class=comment># why</span></pre>"
        "</article>",
        ["Title", "Past", A, "Share", "x # why"],
    ),
    "open for comments": (
        f'{MENU}<article class="post comments-open">{ARTICLE_HTML}</article>',
        EXPECTED_BLOCKS,
    ),
    "shareable": (
        f'{MENU}<h1>Title</h1><div class="post-body share-enabled"><p>{A}<p>{B}</div>{FOOTER}',
        ["Title", A, B],
    ),
    "ingredients within": (
        f"{MENU}<div><h1>Title</h1><p>{A}</p>{LINKS}<p>{B}</div>",
        ["Title", A, "Salt", "Flour", "Eggs", B],
    ),
    "ingredients last": (
        f"<article><h1>Title</h1><p>{A}<h2>You need</h2>{LINKS}</article>",
        ["Title", A, "You need", "Salt", "Flour", "Eggs"],
    ),
    "lead apart": (
        f"{MENU}<div class=intro><h1>Title</h1><p>A lead.</div><div class=text><p>{A}<p>{B}</div>",
        ["Title", "A lead.", A, B],
    ),
    "unmarked comments": (
        f"{MENU}<div>{ARTICLE_HTML}{COMMENT * 7}</div>",
        EXPECTED_BLOCKS,
    ),
    "nothing but a comment": (
        f"{MENU}<div class=comment><p>{A}<p>Yes.</div>",
        [A, "Yes."],
    ),
    "tied regions": (f"<div><p>{A}</div>{MENU}<div><p>{A[::-1]}</div>", [A]),
}

OPENING_HOURS = "".join(
    f"<li><b>Day <i>{n}</i></b> <u><i>nine</i> to <i>five</i></u>" for n in range(60)
)

# Only text-to-tag ratios distinguish content from boilerplate on these pages.
NON_SEMANTIC_LAYOUTS = {
    "a long table of hours": f"<div><ul>{OPENING_HOURS}</ul></div>{MENU}<div><p>{A}<p>{B}</div>",
    "hours beside the text": f"<div><p>{A}<p>{B}</div><div><ul>{OPENING_HOURS}</ul></div>",
    "a menu without links": f"<div><p>Home<p>News<p>Shop</div><div><p>{A}<p>{B}</div>{FOOTER}",
}


@pytest.mark.parametrize("name", ARTICLES)
def test_preserves_content_regardless_of_length_or_element_names(name):
    page, expected_blocks = ARTICLES[name]
    assert html_text.extract_page_text(page).split("\n\n") == expected_blocks


@pytest.mark.parametrize("name", NON_SEMANTIC_LAYOUTS)
def test_density_clustering_selects_content_without_semantic_markup(name, monkeypatch):
    assert html_text.extract_page_text(NON_SEMANTIC_LAYOUTS[name]).split("\n\n") == [
        A,
        B,
    ]
    monkeypatch.setattr(html_text, "dense_lines", lambda ratios, sigma: ratios > 0)
    assert html_text.extract_page_text(NON_SEMANTIC_LAYOUTS[name]).split("\n\n") != [
        A,
        B,
    ]


def test_smoothing_excludes_isolated_teaser_from_dense_cluster():
    ratios = np.array([0, 0, 0, 0, 60, 0, 0, 0, 0, 300, 400, 5, 350, 300, 2, 0, 0, 0])
    assert np.flatnonzero(html_text.dense_lines(ratios, 1.0)).tolist() == [
        9,
        10,
        12,
        13,
    ]
    assert html_text.dense_lines(ratios, 0.01)[4]


@pytest.mark.parametrize("seed", range(20))
def test_ratios_smoothing_and_threshold_match_reference(seed):
    rng, sigma = random.Random(seed), 0.5 + seed / 10
    sizes = [
        (rng.choice([3, 20, 500]), rng.randrange(9), rng.randrange(4))
        for _ in range(30)
    ]
    page = "".join(
        f"<p>{'<i></i>' * i}{'x' * x}<a href=/>{'y' * y}</a></p>" for x, y, i in sizes
    )
    ratios = [n_plain / (2 + n_inline) for n_plain, _, n_inline in sizes]
    assert html_text.Page(page).ratios.tolist() == pytest.approx(ratios)

    def gaussian_smooth(center):
        window = [
            n for n in range(len(ratios)) if abs(n - center) <= math.ceil(3 * sigma)
        ]
        weights = [math.exp(-(((n - center) / sigma) ** 2) / 2) for n in window]
        return statistics.fmean([math.log1p(ratios[n]) for n in window], weights)

    def within_cluster_variance(threshold):
        clusters = [
            [value for value in smoothed if (value > threshold) == above]
            for above in (False, True)
        ]
        return sum(len(cluster) * statistics.pvariance(cluster) for cluster in clusters)

    smoothed = [gaussian_smooth(center) for center in range(len(ratios))]
    threshold = min(
        ((a + b) / 2 for a, b in itertools.pairwise(sorted(smoothed))),
        key=within_cluster_variance,
    )
    assert html_text.dense_lines(np.array(ratios), sigma).tolist() == [
        min(value, math.log1p(ratio)) > threshold or ratio == max(ratios)
        for value, ratio in zip(smoothed, ratios)
    ]


def test_handles_edge_cases_and_very_long_pages(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        "just  text": "just text",
        '<p>cut <a href="/' + "<a " * 50_000: "cut",
        f"&#{'9' * 5000};&#{'0' * 5000}65;": "\ufffdA",
        "<![bogus[ x ]]><p>a</p><": "a\n\n<",
        "<div>" * 50_000 + "deep" + "</span>" * 50_000: "deep",
        f"<p>{A}" * 5000: "\n\n".join([A] * 5000),
    }
    rows = [(None, None, page) for page in expected] * 2
    schema = "page_id long, url string, html string"
    result = html_text.extract_main_text(
        with_conflicting_columns(make_df(spark, schema, rows))
    )
    assert "Exchange" not in get_executed_plan(result)
    assert collect_multiset(result) == Counter(
        (None, None, expected[page], len(expected[page])) for *_, page in rows
    )
    assert html_text.extract_main_text(make_df(spark, schema, [])).collect() == []


def test_extracts_article_text_from_dataset_pages(spark, data_dir):
    def extract_article(page):
        inner_html = re.sub(
            "</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    result = html_text.run_main_text(spark, f"{data_dir}/sf0.1")
    pages = read_table_rows(data_dir, "pages", "sf0.1")
    assert collect_multiset(result, "page_id", "url", "text") == Counter(
        (page["page_id"], page["url"], extract_article(page["html"])) for page in pages
    )
