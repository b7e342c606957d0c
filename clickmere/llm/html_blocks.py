"""Split an HTML page into flat text blocks in a single pass, tolerating malformed markup."""

import re
from collections import Counter
from html import unescape

from clickmere.llm.html_regions import (
    ADVERT_HINTS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    attach_headings,
    extract_hints,
    classify_element,
    mark_regions,
)

BLOCK_FIELDS = """
    text string, words int, link_density double, is_prose boolean, is_heading boolean,
    in_article boolean, in_furniture boolean, in_core boolean"""

# Tags grouped by their effect on text extraction; all other tags only delimit blocks.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|noframes|iframe"
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# These elements are implicitly closed by the next sibling with the same tag.
SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

_ATTRIBUTE_LIST_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:-->|\Z))
            | (?P<raw>{RAW_TEXT_TAG_PATTERN})(?=[\s/>]) {_ATTRIBUTE_LIST_PATTERN}
              (?: (?<=/)> | .*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z) )
            | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_LONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def text_blocks(html: str) -> list[dict]:
    """Return a ``BLOCK_FIELDS`` record for each run of visible text between block-level tags."""
    parser, pos = _PageParser(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        parser.add_text(html[pos : markup.start()])
        pos = markup.end()
        if markup["tag"]:
            parser.add_tag(
                markup["tag"].lower(), markup["attributes"], bool(markup["closing"])
            )
    parser.add_text(html[pos:])
    return parser.finish()


def _unescape_html(text: str) -> str:
    """Decode HTML entities, truncating decimal character references to eight significant digits.

    Python refuses to parse integers with thousands of digits, and eight digits already exceed
    the Unicode range.
    """
    return unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text))


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


class _PageParser:
    """Collects blocks while tracking the open elements, then marks the regions of the page."""

    def __init__(self):
        self.current = Element("")
        self.elements = [self.current]
        self.open_tags = Counter()
        self.blocks = []
        self.parts, self.link_words = [], 0
        self.in_link = self.after_break = False
        # Tag and nesting depth of the open inline element being skipped as hidden or an advert.
        self.muted_tag, self.muted_depth = None, 0

    def add_text(self, text: str) -> None:
        if text and not self.current.unseen and not self.muted_depth:
            self.parts.append(_unescape_html(text) if "&" in text else text)
            self.link_words += len(self.parts[-1].split()) if self.in_link else 0
            self.after_break = self.after_break and text.isspace()

    def add_tag(self, tag: str, raw_attributes: str, is_closing: bool) -> None:
        attributes = _parse_attributes(raw_attributes) if raw_attributes else {}
        # A trailing slash in an unquoted URL is part of the URL, not a self-closing marker.
        is_self_closing = raw_attributes.endswith("/") and not any(
            value and raw_attributes.endswith(value) for value in attributes.values()
        )
        is_empty = tag in VOID_TAGS or is_self_closing
        if tag == "br" and not self.after_break:
            self.parts.append(" ")
            self.after_break = True
        elif self._is_inline(tag):
            if not is_empty:
                self._add_inline(tag, attributes, is_closing)
        else:
            if tag not in NON_TEXT_TAGS and not self.current.unseen:
                self._end_block()
            if is_closing:
                self._close(tag)
            elif not is_empty:
                self._open(tag, attributes)

    def finish(self) -> list[dict]:
        self._end_block()
        mark_regions(self.elements)
        attach_headings([element for element, *_ in self.blocks])
        return [
            {
                "text": text,
                "words": n_words,
                "link_density": n_link_words / n_words,
                "is_prose": element.tag in PROSE_TAGS,
                "is_heading": element.tag in HEADING_TAGS,
                "in_article": element.in_article,
                "in_furniture": element.in_furniture,
                "in_core": element.in_core,
            }
            for element, text, n_words, n_link_words in self.blocks
        ]

    def _is_inline(self, tag: str) -> bool:
        """Return whether ``tag`` is inline. Custom tags are inline only in prose or headings."""
        is_custom = ("-" in tag or ":" in tag) and not self.open_tags[tag]
        return tag in INLINE_TAGS or (
            is_custom and self.current.tag in PROSE_TAGS | HEADING_TAGS
        )

    def _add_inline(
        self, tag: str, attributes: dict[str, str], is_closing: bool
    ) -> None:
        if tag == "a":
            self.in_link = not is_closing and "href" in attributes
        if self.muted_depth:
            if tag == self.muted_tag:
                self.muted_depth += -1 if is_closing else 1
        elif attributes and not is_closing:
            if _is_hidden(attributes) or extract_hints(attributes) & ADVERT_HINTS:
                self.muted_tag, self.muted_depth = tag, 1

    def _end_block(self) -> None:
        if words := "".join(self.parts).split():
            n_link_words = min(self.link_words, len(words))
            self.blocks.append(
                (self.current, " ".join(words), len(words), n_link_words)
            )
            self.current.own_words += len(words) - n_link_words
            self.current.own_links += n_link_words
        self.parts, self.link_words, self.muted_depth = [], 0, 0

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        ends_paragraph = self.current.tag == "p" and tag not in NON_TEXT_TAGS
        if ends_paragraph or (self.current.tag == tag and tag in SIBLING_CLOSED_TAGS):
            self._close(self.current.tag)
        skip_text = (
            self.current.unseen or tag in NON_TEXT_TAGS or _is_hidden(attributes)
        )
        self.current = Element(
            tag, self.current, classify_element(tag, attributes), skip_text
        )
        self.elements.append(self.current)
        self.open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its open descendants."""
        remaining = self.open_tags[tag] - 1
        while self.open_tags[tag] > max(remaining, 0):
            self.open_tags[self.current.tag] -= 1
            self.current = self.current.parent
        self.in_link = False
