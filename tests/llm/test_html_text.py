import re
from html import unescape
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fraglens.llm import queries
from fraglens.llm.html_blocks import page_blocks
from fraglens.llm.html_text import (
    bundled_labelled_pages,
    extract_main_text,
    fit_block_classifier,
)
from fraglens.workspace import create_literal_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

# Synthetic article and surrounding boilerplate.
LONG_PARAGRAPH = "The river rose through the night and by morning had covered the lower meadow and the path beside it."
ARTICLE = (
    f"<h1>High water</h1><p>{LONG_PARAGRAPH}<p>It fell.<h2>After</h2>"
    f"<p>See <a href=/map>the map</a> first.<ul><li>Boots</ul><p>{LONG_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"High water\n{LONG_PARAGRAPH}\nIt fell.\nAfter\nSee the map first.\nBoots\n{LONG_PARAGRAPH}"
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>Rivers and lakes</a><li><a href=/b>Contact</a></ul>"
USER_COMMENT_HTML = "<p>I remember a flood much worse than this one, when the water came right up to the church door.</p>"
LAYOUTS = [
    f"<header>Site</header><nav>{MENU}</nav><article>{ARTICLE}</article>"
    f"<aside>{USER_COMMENT_HTML}</aside><footer>{USER_COMMENT_HTML}</footer>",
    f"<div id=cookieBanner>{USER_COMMENT_HTML}</div><div class=menu>{MENU}</div><div class='post'>{ARTICLE}</div>"
    f"<div class=comments>{USER_COMMENT_HTML * 9}</div>",
    f"<div>{MENU}</div><div>{ARTICLE}</div><div>{MENU}</div><div>All rights reserved</div>",
    f"<form><div>{MENU}</div><main>{ARTICLE}</main><div class=footer>{USER_COMMENT_HTML}</div></form>",
    f"<main><article>{ARTICLE}<form>{USER_COMMENT_HTML}<button>Send</button></form><div class=ad-slot>{USER_COMMENT_HTML}</div></article>"
    f"<section id=comments><article>{USER_COMMENT_HTML * 5}</article></section></main><div>{USER_COMMENT_HTML}</div>",
    f"<p>River Watch</p>{MENU}{ARTICLE}{MENU}<p>All rights reserved</p>",
    f"{MENU}<div>{ARTICLE.replace('<h2>', '</div><div><h2>')}</div>{MENU}",
    f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{MENU}</table>",
]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_block_classifier(bundled_labelled_pages(spark))


def pages(spark, htmls: list[str | None]):
    return create_literal_df(spark, enumerate(htmls), "page_id bigint, html string")


def extract_texts(spark, classifier, htmls: list[str | None]) -> list[str]:
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages(spark, htmls), classifier), "page_id", "text"
        )
    ]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>a<b>b</b> \n c&nbsp;&amp;lt; &#233;&#x1F600; &copy</P>d<br/>e",
            ["ab c &lt; é😀 ©", "d", "e"],
        ),
        (
            "<title>t</title><script>if (a<b) x='</p>'</SCRIPT ><style>p{}</style><!-- <p>x --><p>1 < 2",
            ["1 < 2"],
        ),
        (
            "<p title='a>b' hidden>x</p><div style='display: none'><p>y</div><select><option>z</select>kept",
            ["kept"],
        ),
        ("<p>cut off <a href='x", ["cut off"]),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A �"]),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
    ],
    ids=["references", "scripts", "hidden", "cut", "overlong", "deep"],
)
def test_page_blocks_extracts_visible_text(html, texts):
    assert [block.text for block in page_blocks(html)] == texts


def test_word_count_and_link_density():
    (block,) = page_blocks("<p>four <a href=x>is <b>in</b></a> <a name=y>eight...</a>")
    assert (block.n_words, block.link_density) == (4, 0.25)


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" &#;x-!", "<p>", "</p>", "<a href>", "<article>", "<nav>", "<h1>"]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(parts):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in page_blocks("".join(parts))
    )


def test_extracts_article_from_unseen_layouts(spark, classifier):
    assert extract_texts(spark, classifier, LAYOUTS) == [ARTICLE_TEXT] * len(LAYOUTS)


def test_keeps_plain_block_in_article_tag_regardless_of_adjacent_blocks(
    spark, classifier
):
    links = "<nav><a href=/>Up</a></nav>", f"<nav><a href=/>{LONG_PARAGRAPH}</a></nav>"
    boilerplate = [
        "",
        *links,
        "<aside>Note</aside>",
        f"<aside>{LONG_PARAGRAPH}</aside>",
    ]
    cases = list(
        product(
            boilerplate,
            ("p", "h1", "h3"),
            ("Yes", "It fell again", LONG_PARAGRAPH),
            boilerplate,
        )
    )
    htmls = [
        f"{before}<article><{tag}>{text}</{tag}></article>{after}"
        for before, tag, text, after in cases
    ]
    assert extract_texts(spark, classifier, htmls) == [text for _, _, text, _ in cases]


def test_handles_edge_case_pages(spark, classifier):
    htmls = [
        None,
        "",
        f"<nav>{MENU}</nav>",
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
        "<article>" + f"<p>{LONG_PARAGRAPH}" * 20_000,
    ]
    assert extract_texts(spark, classifier, htmls) == [
        "",
        "",
        "",
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
        "\n".join([LONG_PARAGRAPH] * 20_000),
    ]
    assert extract_texts(spark, classifier, []) == []
    assert_conflicting_columns_preserved(
        extract_main_text(
            with_conflicting_columns(pages(spark, [LONG_PARAGRAPH])), classifier
        )
    )


def test_classifier_learns_from_custom_labels(spark):
    rows = [(LAYOUTS[2], "Home\nRivers and lakes\nContact"), (None, None)]
    link_labels_df = create_literal_df(spark, rows, "html string, text string")
    assert extract_texts(
        spark,
        fit_block_classifier(link_labels_df),
        [f"<a href=/>Link</a><p>{LONG_PARAGRAPH}"],
    ) == ["Link"]
    assert extract_texts(
        spark, fit_block_classifier(link_labels_df.limit(0)), LAYOUTS[:1]
    ) == [ARTICLE_TEXT]


def test_extracts_sample_articles_without_shuffle(spark, tables):
    expected = []
    for page_id, url, html in collect_sorted_rows(queries.read(spark, tables, "pages")):
        parts = re.split(
            r"<[^>]*>", html.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            " ".join(unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    result_df = queries.page_texts(spark, tables)
    assert "Exchange" not in get_executed_plan(result_df)
    assert_same_rows(result_df, expected)
