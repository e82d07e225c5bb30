"""Parse a web page into an outline: a tree of block elements with text blocks as leaves."""

import re
from collections import defaultdict
from html import unescape

# Block elements that contain text, and container elements that hold other blocks.
TEXT_TAGS = (
    "p h1 h2 h3 h4 h5 h6 li dt dd td th pre caption figcaption address summary legend"
).split()
BOX_TAGS = (
    "div article main section nav aside header footer form fieldset dialog menu details center "
    "ul ol dl table thead tbody tfoot tr blockquote figure hgroup"
).split()
PAGE, TEXT = 0, 1
TAG_CODES = {tag: code for code, tag in enumerate([*TEXT_TAGS, *BOX_TAGS], start=2)}
# Void elements (no end tag) and document-level elements.
SKIPPED_TAGS = set(
    "area base col embed img input link meta source track wbr html head body".split()
)
# Elements whose content is not rendered as page text.
RAW_TEXT_TAGS = "script style title textarea noscript iframe".split()
NON_RENDERED_TAGS = set(
    "template svg object canvas audio video select button datalist".split()
)
# Open elements that a start tag implicitly closes. Any block also closes a paragraph or heading.
CLOSED_BY_BLOCK_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keyword groups matched against an element's class, id or role. Each group's weight is learned.
HINT_WORDS = {
    "story": "article content main post entry story body text prose blog".split(),
    "clutter": (
        "ad ads advert advertisement adsbygoogle sponsor sponsored promo banner cookie cookies "
        "consent gdpr notice alert popup modal newsletter subscribe signup login search share "
        "sharing social related recommended popular trending comment comments reply replies "
        "respond discussion widget breadcrumb breadcrumbs pagination pager tags byline meta "
        "copyright legal disclaimer"
    ).split(),
    "edge": (
        "nav navbar navigation menu sidebar side aside rail complementary footer foot bottom "
        "contentinfo"
    ).split(),
    "top": "header head masthead top topbar logo".split(),
}
HINT_BITS = {
    word: 1 << bit for bit, words in enumerate(HINT_WORDS.values()) for word in words
}
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Unterminated markup matches to the end of the page, so the input is never rescanned.
MARKUP_PATTERN = re.compile(
    rf"""<(?: !-(?=-).*?(?:--!?>|\Z)
            | ({"|".join(RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
            | (/?[a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?
            | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")
NODE_FIELDS = ("parent", "depth", "tag", "hints", "characters", "link_characters")


class Outline:
    """The parsed block tree of an HTML page.

    `nodes` holds `NODE_FIELDS` tuples in document order, and `texts` the text of each `TEXT` node.
    Unclosed and unmatched tags are tolerated. Entities are decoded and whitespace is collapsed.
    """

    def __init__(self, html: str):
        self.nodes: list[tuple[int, ...]] = [(0, 0, PAGE, 0, 0, 0)]
        self.texts: list[str] = []
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._open_count: dict[str, int] = defaultdict(int)
        self._parts: list[str] = []
        self._in_link, self._link_characters = False, 0
        self._unseen_tag, self._unseen_depth = "", 0
        tokens = MARKUP_PATTERN.split(html.removeprefix("﻿"))
        self._add_text(tokens[0])
        for tag, raw_attrs, text in zip(tokens[2::4], tokens[3::4], tokens[4::4]):
            if tag and tag[0] == "/":
                self._end_tag(tag[1:].lower())
            elif tag:
                self._start_tag(tag.lower(), raw_attrs)
            if text:
                self._add_text(text)
        self._end_text()

    def _start_tag(self, tag: str, raw_attrs: str) -> None:
        attrs = ATTRIBUTE_PATTERN.findall(raw_attrs)
        has_content = not raw_attrs.endswith("/")
        if self._unseen_depth:
            self._unseen_depth += tag == self._unseen_tag and has_content
        elif tag == "br":
            self._parts.append(" ")
        elif tag == "hr":
            self._end_text()
        elif tag in TAG_CODES:
            self._start_block(tag, attrs)
        elif tag in NON_RENDERED_TAGS or tag not in SKIPPED_TAGS and _is_hidden(attrs):
            self._unseen_tag, self._unseen_depth = tag, int(has_content)
        elif tag == "a":
            self._in_link = True

    def _end_tag(self, tag: str) -> None:
        if self._unseen_depth and (
            self._unseen_tag in NON_RENDERED_TAGS or not self._open_count[tag]
        ):
            self._unseen_depth -= tag == self._unseen_tag
        elif tag == "a":
            self._in_link = False
        elif tag in TAG_CODES:
            self._unseen_depth = 0
            self._end_text()
            if self._open_count[tag]:
                while self._end_block() != tag:
                    pass

    def _add_text(self, text: str) -> None:
        if not self._unseen_depth:
            text = (
                unescape(OVERLONG_CHAR_REF_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            self._link_characters += len(text) if self._in_link else 0

    def _start_block(self, tag: str, attrs: list) -> None:
        self._end_text()
        while self._open[-1][0] in CLOSED_BY_BLOCK_TAGS or self._open[-1][
            0
        ] in IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._end_block()
        parent, node = self._open[-1][1], None
        if parent is not None and not _is_hidden(attrs):
            node = len(self.nodes)
            self.nodes.append(
                (
                    parent,
                    len(self._open),
                    TAG_CODES[tag],
                    _extract_hint_bits(attrs),
                    0,
                    0,
                )
            )
        self._open.append((tag, node))
        self._open_count[tag] += 1

    def _end_block(self) -> str:
        tag, _ = self._open.pop()
        self._open_count[tag] -= 1
        self._in_link = False
        return tag

    def _end_text(self) -> None:
        if not self._parts:
            return
        text = " ".join("".join(self._parts).split())
        parent = self._open[-1][1]
        if text and parent is not None:
            link_characters = min(self._link_characters, len(text))
            self.nodes.append(
                (parent, len(self._open), TEXT, 0, len(text), link_characters)
            )
            self.texts.append(text)
        self._parts, self._link_characters = [], 0


def _extract_hint_bits(attrs: list) -> int:
    bits = 0
    for name, value in attrs:
        if name.lower() in ("class", "id", "role", "itemprop"):
            for word in NAME_WORD_PATTERN.findall(value):
                bits |= HINT_BITS.get(word.lower(), 0)
    return bits


def _is_hidden(attrs: list) -> bool:
    for name, value in attrs:
        if (
            name.lower() == "hidden"
            or name.lower() == "style"
            and HIDDEN_STYLE_PATTERN.search(value)
        ):
            return True
    return False
