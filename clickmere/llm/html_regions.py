"""Detect page regions from element tags, attributes and word counts.

*Boilerplate* (``in_furniture``) is anything marked up as a menu, advert, comment or similar. The
*article* is the page's main article, as opposed to teasers for others; a page may have none. The
*core* is the smallest container that holds the bulk of the text. All three are classifier features.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from enum import Enum
from itertools import pairwise
from operator import attrgetter

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = frozenset("blockquote caption dd dt figcaption li p pre td th".split())
# Tags that structure the text itself, as opposed to layout containers.
TEXT_TAGS = HEADING_TAGS | PROSE_TAGS - {"td"} | frozenset("dl figure ol ul".split())
FURNITURE = frozenset("aside dialog footer form header menu nav".split())
# The root element has an empty tag name.
ROOT_TAGS = frozenset(["", "html", "body"])

# Keywords in class, id, role and itemprop attributes that indicate an article or boilerplate.
ARTICLE_HINTS = frozenset("article entry post story".split())
ADVERT_HINTS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_HINTS = ADVERT_HINTS | frozenset(
    "alert alertdialog aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer discussion footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup recommended "
    "related replies reply respond share sharing sidebar signup social subscribe toolbar topbar "
    "trending widget".split()
)
MAIN_IDS = frozenset("content main main-content maincontent".split())
# Words after these qualifiers do not describe the element itself, e.g. has-sidebar or tag-social.
QUALIFIERS = frozenset("category has no tag with without".split())

# The core needs CORE_SHARE of the non-link words, or TITLED_SHARE if it contains the title and
# at least TITLED_CORE_WORDS words.
CORE_SHARE, TITLED_SHARE = 0.6, 0.15
TITLED_CORE_WORDS = 40
# The core expands to include the title if that adds at most this ratio of link to non-link words.
EXPANSION_LINK_DENSITY = 0.1

Kind = Enum("Kind", "PLAIN MAIN ARTICLE HEADER FURNITURE")

_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_get_word_count = attrgetter("words")


@dataclass(eq=False)
class Element:
    """An HTML element. ``words`` and ``links`` count its subtree's non-link and link body words."""

    tag: str
    parent: Element | None = None
    kind: Kind = Kind.PLAIN
    unseen: bool = False
    own_words: int = 0
    own_links: int = 0
    words: int = 0
    links: int = 0
    has_title: bool = False
    in_furniture: bool = False
    in_article: bool = False
    in_core: bool = False


def extract_hints(attributes: Mapping[str, str]) -> set[str]:
    """Extract lowercase keywords from an element's class, id, role and itemprop attributes."""
    hints = set()
    for attribute in ("class", "id", "role", "itemprop"):
        for name in attributes.get(attribute, "").split():
            for word in map(str.lower, _NAME_WORD_PATTERN.findall(name)):
                if word in QUALIFIERS:
                    break
                hints.add(word)
    return hints


def classify_element(tag: str, attributes: Mapping[str, str]) -> Kind:
    """Classify an element by its tag and attributes."""
    if tag in ROOT_TAGS:
        return Kind.PLAIN
    hints = extract_hints(attributes)
    if boilerplate_markers := {tag} & FURNITURE | hints & BOILERPLATE_HINTS:
        return Kind.HEADER if boilerplate_markers == {"header"} else Kind.FURNITURE
    if tag == "article" or (hints & ARTICLE_HINTS and tag not in TEXT_TAGS):
        return Kind.ARTICLE
    if (
        "main" in (tag, attributes.get("role"))
        or attributes.get("id", "").lower() in MAIN_IDS
    ):
        return Kind.MAIN
    return Kind.PLAIN


def mark_regions(elements: list[Element]) -> None:
    """Set the ``in_*`` flags on a page's elements, given in document order with the root first."""
    _resolve_nested_kinds(elements)
    _mark_boilerplate(elements, spared=_find_page_wrappers(elements))

    main_elements = [e for e in elements if e.kind is Kind.MAIN and e.words]
    core = _find_content_core(
        _get_subtree(
            elements, max(main_elements, key=_get_word_count, default=elements[0])
        )
    )
    if article := _find_main_article(elements, core):
        core = _find_content_core(article)
    for element in article:
        element.in_article = True
    for element in _get_subtree(elements, core):
        element.in_core = True


def attach_headings(blocks: list[Element]) -> None:
    """Assign headings to the region they introduce, given each text block's marked element.

    A title directly above content inherits its region. A subheading followed only by links and
    boilerplate, such as a row of share buttons, is marked as boilerplate.
    """
    text_follows = False
    for block, next_block in reversed(list(pairwise(blocks))):
        is_content = next_block.in_core or next_block.in_article
        text_follows |= is_content and next_block.words > 0
        if block.tag == "h1" and next_block.tag not in HEADING_TAGS:
            block.in_article |= next_block.in_article
            block.in_core |= next_block.in_core
        elif block.tag in HEADING_TAGS - {"h1"} and is_content and not text_follows:
            block.in_furniture |= (
                next_block.in_furniture or next_block.tag not in HEADING_TAGS
            )


def _resolve_nested_kinds(elements: list[Element]) -> None:
    """Reclassify headers within content as plain, and nested articles (comments) as boilerplate."""
    in_content, in_article = set(), set()
    for element in elements:
        if element.kind is Kind.HEADER and element.parent in in_content:
            element.kind = Kind.PLAIN
        if element.tag == "article" and element.parent in in_article:
            element.kind = Kind.FURNITURE
        if element.parent in in_content or element.kind in (Kind.ARTICLE, Kind.MAIN):
            in_content.add(element)
        if element.parent in in_article or element.tag == "article":
            in_article.add(element)


def _find_page_wrappers(elements: list[Element]) -> set[Element]:
    """Find elements that look like boilerplate but contain the title and most of the text."""
    titled = set()
    for element in reversed(elements):
        if element in titled or element.tag == "h1" or element.kind is Kind.MAIN:
            titled |= {element, element.parent}
    candidates = {
        e for e in titled if e and _looks_like_boilerplate(e) and e.tag != "header"
    }
    if not candidates:
        return candidates
    _mark_boilerplate(elements, spared=())
    if any(
        e.kind in (Kind.ARTICLE, Kind.MAIN) and e.has_title and e.words
        for e in elements
    ):
        return set()
    _mark_boilerplate(elements, spared=candidates)
    return {e for e in candidates if 2 * e.words > elements[0].words}


def _looks_like_boilerplate(element: Element) -> bool:
    return element.kind in (Kind.HEADER, Kind.FURNITURE)


def _mark_boilerplate(elements: list[Element], spared: Collection[Element]) -> None:
    """Flag boilerplate except ``spared``, then roll up the remaining word counts and titles."""
    for element in elements:
        is_boilerplate = _looks_like_boilerplate(element) and element not in spared
        element.in_furniture = is_boilerplate or bool(
            element.parent and element.parent.in_furniture
        )
        element.has_title = element.tag == "h1" and not element.in_furniture
        is_body = not element.in_furniture and element.tag not in HEADING_TAGS
        element.words, element.links = (
            (element.own_words, element.own_links) if is_body else (0, 0)
        )
    for element in elements[:0:-1]:
        element.parent.words += element.words
        element.parent.links += element.links
        element.parent.has_title |= element.has_title


def _find_main_article(elements: list[Element], core: Element) -> list[Element]:
    """Return the elements of the page's main article, or an empty list if there is none."""

    def is_candidate(element: Element) -> bool:
        if element.tag == "article":
            return element.has_title or element.words > 0
        return element.words > TITLED_SHARE * elements[0].words

    def rank(element: Element) -> tuple[bool, bool]:
        return element.has_title, element.tag == "article"

    articles = [e for e in elements if e.kind is Kind.ARTICLE and is_candidate(e)]
    if not articles:
        return []
    best = max(articles, key=lambda element: (rank(element), element.words))
    if not best.has_title:
        is_outside_titled_core = core.has_title and best not in _get_subtree(
            elements, core
        )
        sibling_words = sum(e.words for e in articles if e.parent is best.parent)
        if is_outside_titled_core or best.words < CORE_SHARE * sibling_words:
            return []
    same_rank = (
        e
        for e in _get_subtree(elements, best)
        if e.kind is Kind.ARTICLE and rank(e) == rank(best)
    )
    *_, innermost = (
        e for e in same_rank if e is best or e.words > CORE_SHARE * best.words
    )
    return _get_subtree(elements, innermost)


def _find_content_core(subtree: list[Element]) -> Element:
    total_words = subtree[0].words

    def is_candidate(element: Element) -> bool:
        if element.has_title and element.words >= TITLED_CORE_WORDS:
            return element.words >= TITLED_SHARE * total_words
        is_untitled_section = element.tag == "section" and not element.has_title
        return element.words >= CORE_SHARE * total_words and not is_untitled_section

    containers = (e for e in reversed(subtree) if e.tag not in TEXT_TAGS and e.words)
    core = expanded = min(
        filter(is_candidate, containers), key=_get_word_count, default=subtree[0]
    )
    while not expanded.has_title and expanded is not subtree[0]:
        expanded = expanded.parent
    is_link_heavy = expanded.links - core.links > EXPANSION_LINK_DENSITY * (
        expanded.words - core.words
    )
    return (
        expanded
        if expanded.has_title and expanded.tag not in ROOT_TAGS and not is_link_heavy
        else core
    )


def _get_subtree(elements: list[Element], root: Element) -> list[Element]:
    """Return ``root`` and all its descendants in document order."""
    subtree = {root: None}
    for element in elements:
        if element.parent in subtree:
            subtree[element] = None
    return list(subtree)
