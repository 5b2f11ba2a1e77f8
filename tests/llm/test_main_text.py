"""All pages, notices and reader comments here are made up for the tests."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabledger.llm.main_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    extract_page,
    propagate_labels,
    main_text,
)
from tests.llm.support import physical_plan, table, with_clashing_columns

ENGLISH_PARAGRAPH = " ".join(
    ["The ferry to the island is late in the winter, and it was full of people."] * 3
)
GERMAN_PARAGRAPH = " ".join(
    ["Die Fähre ist im Winter nicht pünktlich, und das ist auch gut so."] * 4
)
USER_COMMENT = " ".join(
    ["I think that this is the best of all the things that you have written."] * 4
)
MENU = "<ul>" + "<li><a href='/x'>Home and garden</a>" * 3 + "</ul>"


@pytest.mark.parametrize(
    "surroundings",
    [
        f"<header><h1>Site</h1>{MENU}</header>",
        f"<aside><article><p>{USER_COMMENT}</p></article></aside>",
        f"<div id='cookieNotice'>{USER_COMMENT}</div>",
        f"<section class='reader-comments'><h2>Comments</h2><p>{USER_COMMENT}</section>",
        f"<form><p>{USER_COMMENT}</p><button>Send</button></form>",
        f"<script>var a = '</p>{USER_COMMENT}';</script><style>p {{}}</style><!-- <p>{USER_COMMENT}</p> -->",
        f"<div style='display: none'>{USER_COMMENT}</div><p hidden>{USER_COMMENT}</p>",
        f"<footer>&copy; {USER_COMMENT}</footer>",
        MENU,
    ],
)
@pytest.mark.parametrize("container", ["article", "div"])
def test_removes_boilerplate_around_and_inside_article(surroundings, container):
    inner = f"<h1>Ferries</h1><p>{ENGLISH_PARAGRAPH}<p>Short.<p>{GERMAN_PARAGRAPH}</p>{surroundings}<p>{ENGLISH_PARAGRAPH}</p>"
    if surroundings.startswith("<header"):
        inner = inner.replace(surroundings, "")
    page = f"<title>T</title><body>{surroundings}<{container}>{inner}</{container}>{surroundings}"
    assert extract_page(page).split("\n") == [
        "Ferries",
        ENGLISH_PARAGRAPH,
        "Short.",
        GERMAN_PARAGRAPH,
        ENGLISH_PARAGRAPH,
    ]


def test_prefers_article_element_unless_it_is_a_teaser():
    page = f"<main><div>{USER_COMMENT}</div><article>{{}}</article><div>Buy now</div></main>"
    assert extract_page(page.format(ENGLISH_PARAGRAPH)) == ENGLISH_PARAGRAPH
    assert extract_page(
        f"<p>{ENGLISH_PARAGRAPH}</p><article>Read next</article>{MENU}"
    ).startswith(ENGLISH_PARAGRAPH)


def test_falls_back_to_text_heuristics_without_semantic_markup():
    keywords = (
        "ferry island winter tickets cheap booking timetable harbour deck cabin luggage"
    )
    blocks = [
        "Log in",
        MENU,
        "Print",
        ENGLISH_PARAGRAPH,
        "Indeed.",
        GERMAN_PARAGRAPH,
        "Back",
        keywords,
        "Imprint",
    ]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert extract_page(page).split("\n") == [
        ENGLISH_PARAGRAPH,
        "Indeed.",
        GERMAN_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([GOOD, SHORT, SHORT, GOOD], [GOOD] * 4),
        ([GOOD, SHORT, BAD], [GOOD, BAD, BAD]),
        ([BAD, NEAR_GOOD, BAD], [BAD] * 3),
        ([SHORT, NEAR_GOOD, SHORT, GOOD], [BAD, GOOD, GOOD, GOOD]),
    ],
)
def test_ambiguous_blocks_inherit_adjacent_labels(labels, expected):
    assert propagate_labels(labels, edge=BAD) == expected


@pytest.mark.parametrize(
    ("inner", "expected"),
    [
        (
            "<p> caf&eacute;\n\t&amp;lt; &#x1F600;&nbsp; b<b>ol</b>d </p>",
            "café &lt; 😀 bold",
        ),
        ("<p><b>one<br><p>two<br>lines<br> <br>three", "one\ntwo lines\nthree"),
        ("<header><h1>Title</h1><p>By someone</p></header>Body", "Title\nBody"),
        (
            "<p>See <a href='/a'>this</a> page</p><![odd]></i><p>a < b",
            "See this page\na < b",
        ),
        ("<p>cut off <a href='/som", "cut off"),
    ],
)
def test_decodes_entities_and_tolerates_malformed_html(inner, expected):
    page = f"<div class='has-sidebar'><article class='comments-open'>{inner}"
    assert extract_page(page) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <a <!-- --> <![ ]> &# 9 ; x <script> </ > \0".split())
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    assert "\n\n" not in extract_page("".join(fragments))


def test_main_text_handles_edge_case_pages_without_shuffle(spark):
    deeply_nested_page = "<div>" * 5000 + f"<p>{ENGLISH_PARAGRAPH}" * 5000
    pages = [
        None,
        "",
        MENU,
        deeply_nested_page,
        "<p>Hi",
        "<p>Hi",
        f"<p>&#{'9' * 5000};",
    ]
    pages_df = with_clashing_columns(
        table(spark, [(page,) for page in pages], "html string")
    )
    result_df = pages_df.select(main_text("html"))
    expected = ["", "", "", "\n".join([ENGLISH_PARAGRAPH] * 5000), "Hi", "Hi", "�"]
    assert [text for (text,) in result_df.collect()] == expected
    assert "Exchange" not in physical_plan(result_df)
    assert pages_df.limit(0).select(main_text("html")).collect() == []
