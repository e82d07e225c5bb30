import html
import re
from itertools import product

import numpy as np
import pytest

from airtally.llm import queries
from airtally.llm.html_extraction import MainTextExtractor
from airtally.llm.page_layouts import SyntheticPage, generate_labelled_pages
from airtally.llm.page_outline import Outline
from airtally.llm.tree_model import Forest, TreeModel
from tests.llm.samples import generate_text, read_sample_rows, with_conflicting_columns
from tests.support import collect_sorted_rows

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 45)
OTHER = generate_text(3, 60)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About</a></ul>'
BODY_HTML = f"<h1>A headline</h1><p>{FIRST}<p>Yes.<h2>Part two</h2><ul><li>one<li>two</ul><p>{SECOND}"
EXPECTED_MAIN_TEXT = "\n\n".join(
    ["A headline", FIRST, "Yes.", "Part two", "one", "two", SECOND]
)
HANDWRITTEN_PAGES = [
    f"<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{BODY_HTML}</article>"
    f'<section class="comments"><h2>Replies</h2><article><p>{OTHER * 4}</p></article></section>'
    f"</main><aside><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>",
    f'<div id="cookieNotice"><p>{OTHER}</p></div><div id="header">Site{MENU_HTML}</div>'
    f'<div class="wrap"><div class="post-body">{BODY_HTML}<div class="ad-slot">{OTHER}</div></div>'
    f'<div class="sidebar"><h3>About</h3><p>{OTHER}</p></div></div><div id="footer">© Site</div>',
    f"<div>{MENU_HTML}</div><div><div>{BODY_HTML}</div><div>{MENU_HTML}</div></div><div>© Site, all year</div>",
    f"<table><tr><td>{MENU_HTML}</td><td>{BODY_HTML}</td></tr><tr><td>© Site</td></tr></table>",
    f"<nav>{MENU_HTML}</nav>{BODY_HTML}<form><label>Write to us</label><input></form><footer>© Site</footer>",
    f"<article>{BODY_HTML}<aside>{OTHER}</aside><div id=comments><p>{OTHER}</p></div></article>",
    f"<div><p>{OTHER}</p></div><article>{BODY_HTML}</article><section><p>{OTHER * 9}</p></section>",
    f"<form><div class=menu>{MENU_HTML}</div><div id=content>{BODY_HTML}</div></form>",
    BODY_HTML,
]


@pytest.fixture(scope="module")
def extractor(spark) -> MainTextExtractor:
    return MainTextExtractor.fit(generate_labelled_pages(spark))


def test_message_passing_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    parent = np.array([0, 0, 1, 1, 0, 5, 5])
    edge_type = rng.integers(0, 2, 7)
    forest = Forest(
        parent, np.array([0, 1, 2, 2, 1, 0, 1]), edge_type, np.arange(7)[None]
    )
    model = TreeModel(rng.normal(size=(7, 3)), rng.normal(size=(2, 3, 3)))
    expected = np.zeros((7, 3))
    children = np.flatnonzero(parent != np.arange(7))
    for states in map(np.array, product(range(3), repeat=7)):
        edge_scores = model.pairwise[
            edge_type[children], states[parent[children]], states[children]
        ]
        expected[np.arange(7), states] += np.exp(
            model.unary[np.arange(7), states].sum() + edge_scores.sum()
        )
    assert model.marginals(forest)[0] == pytest.approx(
        expected / expected.sum(axis=1, keepdims=True)
    )


def test_block_level_accuracy_on_held_out_layouts(extractor):
    pages = [SyntheticPage(seed) for seed in range(100_000, 100_400)]
    texts = extractor.main_texts([page.html for page in pages])
    actual, expected = (
        {
            (page_index, block)
            for page_index, text in enumerate(page_texts)
            for block in text.split("\n\n")
        }
        for page_texts in (texts, [page.text for page in pages])
    )
    assert len(actual & expected) / len(actual | expected) > 0.97


@pytest.mark.parametrize("page", HANDWRITTEN_PAGES, ids=range(len(HANDWRITTEN_PAGES)))
def test_extracts_main_text_from_handwritten_pages(extractor, page):
    assert extractor.main_texts([page]) == [EXPECTED_MAIN_TEXT]


def test_query_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<.*?>", "", b)).split()
            for b in re.split("<p>|</h1>", article)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_main_texts(spark, sample_dir)) == sorted(
        expected
    )


def test_outline_contains_only_visible_text():
    page = (
        "<title>t</title><style>p{}</style><script>a='</p>'</script></b></div><!-- c -->"
        "<p>a&amp;b&#233;&nbsp; <b>c</b>d<br>e<span hidden>f<span>g</span></span> 1 < 2"
        '<div style="display: none"><p>h</p></div><select><option>i</select><p><i hidden>j</p>k'
    )
    assert Outline(page).texts == ["a&bé cd e 1 < 2", "k"]
    assert Outline(f"<P title='>'>&#{'9' * 5_000};{'<a b=' * 50_000}").texts == [
        "\ufffd"
    ]


def test_handles_edge_case_rows(spark, extractor):
    long_page = f"<article><h1>T</h1>{f'<p>{SECOND}' * 5_000}</article>"
    nested_page = f"{'<div>' * 3_000}<article>{BODY_HTML}</article>"
    rows = [
        (None, BODY_HTML),
        (1, None),
        (2, ""),
        (3, '<![x ]><a href="'),
        (4, long_page),
        (5, nested_page),
        (5, nested_page),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    texts = [
        text
        for _, text in collect_sorted_rows(
            extractor.extract(pages_df), "page_id", "text"
        )
    ]
    assert texts[:4] == [EXPECTED_MAIN_TEXT, "", "", ""]
    assert texts[4:] == [
        "\n\n".join(["T", *[SECOND] * 5_000]),
        EXPECTED_MAIN_TEXT,
        EXPECTED_MAIN_TEXT,
    ]
    assert extractor.extract(pages_df.limit(0)).collect() == []


def test_custom_training_labels_change_extracted_text(spark):
    render_page = "<article><p>{}</p></article><aside>{}</aside>".format
    rows = [
        (render_page(generate_text(seed, 30), f"note {seed}"), f"note {seed}")
        for seed in range(40)
    ]
    custom_extractor = MainTextExtractor.fit(
        spark.createDataFrame([*rows, (None, None)], "html string, text string")
    )
    assert custom_extractor.main_texts([render_page(FIRST, "a note")]) == ["a note"]
