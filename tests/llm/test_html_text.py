"""Test main text extraction on synthetic pages outside the decision tree's training set."""

import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from clickmere.errors import NoTrainingData
from clickmere.llm.decision_tree import Split, fit_tree
from clickmere.llm.html_blocks import text_blocks
from clickmere.llm.html_text import (
    default_block_tree,
    extract_main_text,
    fit_block_tree,
)
from clickmere.llm.queries import page_main_texts
from clickmere.llm.tables import read_table
from tests.comparison import final_plan
from tests.llm.corpus import prose
from tests.rows import collect_sorted_tuples

PAGES_SCHEMA = "page_id long, html string"
ARTICLE = [
    "A title",
    prose(1, 70),
    "Yes.",
    "A subtitle",
    prose(2, 20),
    prose(3, 45),
    "The end.",
]
BODY = "<h1>{}</h1><p>{}<p>{}</p><h2>{}</h2><p>{}</p><p>{}</p><p>{}</p>".format(
    *ARTICLE
)
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>All our news</a><li><a href=/b>Shop</a></ul>"
NOISE = prose(9, 40, "south")

LAYOUTS = [
    f"<header><h1>Site</h1>{MENU}</header><article>{BODY}</article><footer><p>{NOISE}</footer>",
    f"<div id=cookieBanner><p>{NOISE}</div><main>{BODY}<div class='ad-slot'>{NOISE}</div></main>",
    f"<div>{MENU}</div><div>{BODY}</div><div><h3>More</h3>{MENU}</div><div>© A firm, 2020</div>",
    f"<div class=c>{BODY}</div><div class=comments><h3>Replies</h3>{f'<p>{NOISE}</p>' * 30}</div>",
    f"<article>{BODY}<section id=comments><article><p>{NOISE}</p></article></section></article>",
    f"<form id=all>{MENU}<div class=with-sidebar><div>{BODY}</div><aside><p>{NOISE}</aside></form>",
    f"<table><tr><td>{MENU}<td>{BODY}<td><a href=/x>Buy this now</a></table><div>Imprint</div>",
    f"<div class=x1><p>We use cookies here.</p></div><div class=x2>{BODY}</div><p>{NOISE[:90]}</p>",
    f"<nav>{MENU}</nav>{BODY}<form><p>{NOISE}</p><input name=q><button>Send</button></form>",
    f"<div class=a><p>{NOISE}</p></div><article>{BODY}</article><div class=b><p>{NOISE}</p></div>",
    f"<div>{MENU}<div>{BODY}</div><div>{f'<div><b>Ann</b><p>{NOISE}</p></div>' * 9}</div></div>",
    BODY,
]


@pytest.fixture(scope="module")
def tree(spark):
    return default_block_tree(spark)


def extract_page_texts(frame, tree, pages):
    extracted = extract_main_text(frame(PAGES_SCHEMA, list(enumerate(pages))), tree)
    return [text for _, text in collect_sorted_tuples(extracted, "page_id", "text")]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<P> a\n\t<B>b</b>c<br>d <br> <br>e", ["a bc d", "e"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&zz; 1 < 2",
            ["<p> &amp; é😀 &zz; 1 < 2"],
        ),
        ("&#" + "0" * 5_000 + "65;&#" + "9" * 5_000 + ";", ["A\ufffd"]),
        (
            '<script>"</p>no"</script >x<style>p{}</style><!-- <p>no --><title>no</title>',
            ["x"],
        ),
        ("""<p title="a > b" data-x='<p>'>x</p><p class=it's>y""", ["x", "y"]),
        ("<p>a<svg><path/><text>no</text></svg>b<div hidden><p>no</div>c", ["ab", "c"]),
        ("</div></p>a<script src=x />b<script>never closed <p>no", ["ab"]),
        ("a<!-- never closed <p>no", ["a"]),
        (
            "<p>a<span hidden>n<span>o</span>!</span>b<i style='DISPLAY: none'>no<p>c",
            ["ab", "c"],
        ),
        ("<x-card><p>a <x-term>b</x-term> <o:p>c</o:p></x-card>d", ["a b c", "d"]),
        ("<div hidden data-from=/a/>no</div>a<div hidden/>b", ["a", "b"]),
    ],
    ids=range(11),
)
def test_blocks_contain_only_visible_text(html, texts):
    assert [block["text"] for block in text_blocks(html)] == texts


def test_link_density_counts_words_in_links():
    first, second = text_blocks(
        "<p>a <a href=x>b <i>c</i> d</a></p><p><a name=top>e</a>"
    )
    assert (first["words"], first["link_density"], second["link_density"]) == (
        4,
        0.75,
        0,
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "<a ", '<a b="', "</p>", "<!--", "<", "<script", "&#1"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert text_blocks("start<hr>" + unit * 100_000)[0]["text"] == "start"


@pytest.mark.parametrize(
    "unit", ["<article>x", "<form><h1>x", "<div class=post>x", "<main><h2>x"]
)
def test_parses_deeply_nested_regions_in_linear_time(unit):
    assert len(text_blocks(unit * 30_000)) == 30_000


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\"& x", "<p", "</p>", "<nav>", "<li>", "<br>", "<a href"]
        )
    )
)
@settings(deadline=None)
def test_blocks_have_normalised_whitespace_and_valid_link_density(fragments):
    for block in text_blocks("".join(fragments)):
        assert (
            block["text"].split(" ") == block["text"].split()
            and 0 <= block["link_density"] <= 1
        )


def test_fit_tree_recovers_labelling_rule():
    words, links = np.divmod(np.arange(100.0), 10)
    tree = fit_tree(
        {"words": words, "links": links}, (words > 4) & (links < 8), 5, min_leaf=2
    )
    assert tree == Split("words", 4.5, False, Split("links", 7.5, True, False))


def test_extracts_article_from_every_layout(frame, tree):
    assert extract_page_texts(frame, tree, LAYOUTS) == ["\n".join(ARTICLE)] * len(
        LAYOUTS
    )


def test_tree_learns_neighbour_features_from_custom_labels(frame):
    def make_labelled_page(seed):
        boilerplate = prose(seed, 8)
        main_text = prose(-seed - 100, 8)
        return (
            f"<p>{boilerplate}<p><a href=x>{prose(0, 8)}</a><p>{main_text}<p>{boilerplate}",
            main_text,
        )

    labelled = frame(
        "html string, main_text string",
        [*map(make_labelled_page, range(20)), (None, None)],
    )
    html, expected = make_labelled_page(50)
    assert extract_page_texts(frame, fit_block_tree(labelled), [html]) == [expected]
    with pytest.raises(NoTrainingData):
        fit_block_tree(labelled.limit(0))


def test_handles_edge_case_pages_and_column_name_collisions(frame, tree):
    lines = [prose(seed, 20) for seed in range(20_000)]
    large_page = "<article>" + "".join(f"<p>{line}" for line in lines)
    assert extract_page_texts(frame, tree, [None, "", MENU, large_page]) == [
        "",
        "",
        "",
        "\n".join(lines),
    ]

    pages = frame(PAGES_SCHEMA, [(None, "<article><p>é😀")] * 2)
    pages = pages.withColumns(dict.fromkeys(["text", "blocks", "row"], lit("mine")))
    extracted = extract_main_text(pages, tree)
    assert (
        collect_sorted_tuples(extracted, "blocks", "text", "n_chars")
        == [("mine", "é😀", 2)] * 2
    )
    assert extract_main_text(pages.limit(0), tree).isEmpty()
    plan = final_plan(extracted)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_query_returns_article_text_for_every_page(spark, data_dir):
    def extract_article(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        lines = (
            " ".join(unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = collect_sorted_tuples(
        read_table(spark, data_dir, "pages"), "page_id", "html"
    )
    actual = collect_sorted_tuples(page_main_texts(spark, data_dir), "page_id", "text")
    assert actual == [(page_id, extract_article(html)) for page_id, html in pages]
