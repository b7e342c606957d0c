"""Test the default block classifier on synthetic pages with common layouts."""

import pytest

from clickmere.llm.html_text import default_block_tree, extract_main_text
from tests.llm.corpus import prose
from tests.rows import make_frame, collect_sorted_tuples

LINES = ["A title", prose(1, 70), "Yes.", prose(2, 20), prose(3, 45), "The end."]
TITLE = f"<h1>{LINES[0]}</h1>"
PARAGRAPHS = [f"<p>{line}</p>" for line in LINES[1:]]
TEXT = "".join(PARAGRAPHS)
START = "".join(PARAGRAPHS[:3])
REST = "".join(PARAGRAPHS[3:])
BODY = TITLE + TEXT

MENU = "<ul><li><a href=/>Home</a><li><a href=/a>All our news</a><li><a href=/b>Shop</a></ul>"
NOISE = prose(9, 40, "south")
REMARK = f"<p>{prose(8, 40, 'south')}</p>"
TEASER = f"<article><h3><a href=/x>Other story</a></h3><p>{NOISE[:120]}</p></article>"

PAGES = {
    "subjects among the classes": f"""
        {MENU}<article class='post tag-social category-ads'>{BODY}</article>
        <div id=comments>{REMARK * 9}</div>""",
    "states among the classes": f"""
        {MENU}{TITLE}<div class='text has-sidebar no-ads'>{TEXT}</div><aside>{REMARK}</aside>""",
    "wrapper outweighed by comments": f"""
        <div class=layout-sidebar>{MENU}<article>{BODY}</article></div>
        <div class=comments>{REMARK * 20}</div>""",
    "wrapper named like an article": f"""
        <div class=single-post>{REMARK}{MENU}<article>{BODY}</article>{REMARK}</div>""",
    "menu never closed": f"<nav>{MENU}<article>{BODY}</article><footer>{NOISE}",
    "teasers beside the article": f"{MENU}<article>{BODY}</article><div>{TEASER * 3}</div>",
    "teasers as the only articles": f"{MENU}<div>{BODY}</div><div>{TEASER * 3}</div>",
    "comments as nested articles": f"<article>{BODY}{f'<article>{REMARK}</article>' * 3}</article>",
    "comments under a heading": f"<div>{BODY}<h3>Comments</h3><p class=comment>{NOISE}</p></div>",
    "unnamed comments": f"<main><div>{BODY}</div><div><h2>Views</h2>{REMARK * 4}</div></main>",
    "title in a header": f"<header>{MENU}</header><main><header>{TITLE}</header>{TEXT}</main>",
    "title as a link": f"{MENU}<article><h1><a href=/self>{LINES[0]}</a></h1>{TEXT}</article>",
    "title below the site's name": f"""
        <header><h1>Site</h1></header>{MENU}<div><h2>{LINES[0]}</h2>{TEXT}</div>
        <div>{REMARK * 2}</div>""",
    "sections": f"""
        {MENU}<div>{TITLE}<section>{START}</section><section>{REST}</section></div><div>Imprint""",
    "article split by an advert": f"""
        <article>{TITLE}<div class=article-body>{START}</div><div class=ad>{NOISE}</div>
        <div class=article-body>{REST}</div></article>""",
    "unnamed text split by an advert": f"""
        {MENU}<main>{TITLE}<div>{START}</div><div class=ad>{NOISE}</div><div>{REST}</div></main>""",
    "paragraphs as divisions": f"""
        {MENU}<div>{TITLE}<div>{"</div><div>".join(LINES[1:])}</div></div><div>© A firm</div>""",
    "paragraphs by line breaks": f"""
        <table><tr><td>{MENU}<td>{TITLE}{"<br><br>".join(LINES[1:])}</table><div>Imprint</div>""",
    "inline adverts": f"""
        <article>{BODY}<ins class=adsbygoogle>Buy now</ins><span class=ad>{NOISE}</span>""",
    "roles": f"<div role=dialog>{REMARK}</div><div role=main>{BODY}</div><div>{REMARK * 30}</div>",
    "blog theme": f"""
        <body class='single post-1'><header id=masthead><nav>{MENU}</nav></header>
        <div id=content><main><article class='post hentry'>
        <header class=entry-header>{TITLE}</header>
        <div class=entry-content>{TEXT}<div><h3>Share this:</h3>{MENU}</div></div>
        <footer class=entry-footer>Posted in news</footer></article>
        <div id=comments><ol><li><article>{REMARK}</article></ol></div></main>
        <div class=widget-area>{REMARK}</div></div>""",
    "meaningless names": f"""
        <div class=a1>{MENU}</div><div class=a2>{NOISE}</div>
        <div class=a3><div class=a4>{BODY}</div><div class=a5><h3>Popular</h3>{MENU}</div></div>
        <div class=a6><h3>3 replies</h3>{f"<div><a href=/u>Bob</a>{REMARK}</div>" * 3}</div>
        <div class=a7>© A firm · <a href=/p>Privacy</a></div>""",
}
SHORT_PAGES = {
    "main element": f"<div>{REMARK}</div><main>{TITLE}<p>Yes.</p></main><div>{REMARK}</div>",
    "main id": f"{MENU}<div id=main>{TITLE}<p>Yes.</p></div><div id=side>{REMARK}</div>",
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = make_frame(
        spark, "layout string, html string", list((PAGES | SHORT_PAGES).items())
    )
    return dict(
        collect_sorted_tuples(
            extract_main_text(pages, default_block_tree(spark)), "layout", "text"
        )
    )


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_full_article_without_boilerplate(extracted, layout):
    assert extracted[layout].split("\n") == LINES


@pytest.mark.parametrize("layout", SHORT_PAGES)
def test_prefers_short_article_over_longer_boilerplate(extracted, layout):
    assert extracted[layout] == "A title\nYes."
