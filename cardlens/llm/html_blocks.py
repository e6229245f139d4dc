"""Parse an HTML page into a flat list of text blocks, with features derived from the markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by how they affect text flow.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

# Tags, and words in a class, id, role or itemprop attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Tags and words that indicate main content; more specific ones rank higher.
_CONTENT_RANKS = {
    "main": 1,
    "content": 1,
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
}
# A name containing one of these, such as "post-title", indicates a part of the content rather than its container.
_DETAIL_WORDS = frozenset(
    "author byline card date heading headline image info link list meta teaser title".split()
)
# Generic words that carry no signal but are often concatenated with one that does, as in "cookiebar" or "sitefooter".
_LAYOUT_WORDS = frozenset(
    "area bar block body bottom box container left page panel right section site slot text top wrap wrapper".split()
)
_KNOWN_WORD = "|".join(
    sorted({*_BOILERPLATE_WORDS, *_CONTENT_RANKS, *_DETAIL_WORDS, *_LAYOUT_WORDS})
)
_COMPOUND = re.compile(f"({_KNOWN_WORD})({_KNOWN_WORD})")
# Content markup without a headline is trusted only if it contains at least this share of the page's non-link words.
_MIN_CONTENT_SHARE = 0.2
# Class names that describe an element's topic or context rather than its role.
_INCIDENTAL_NAME = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_WORD = re.compile(r"\w\S*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Input that makes HTMLParser fail: marked sections, and numeric character references too long to convert.
_MARKED_SECTION = re.compile(r"<!\[")
_LONG_NUMBER = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Block(NamedTuple):
    """A run of text between two block boundaries.

    ``link_density`` is the fraction of words inside links; separators such as ``|`` do not lower it.
    ``content_rank`` is 2 inside an article, 1 inside a main area and 0 otherwise; ``content_gap`` is how far that is
    below the best rank on the page. ``heading_rank`` is 6 in ``h1``, 1 in ``h6`` and 0 outside headings.
    ``in_furniture`` is 1 inside boilerplate and 0 otherwise.
    """

    text: str
    n_words: int
    link_density: float
    heading_rank: int
    in_furniture: int
    content_rank: int
    content_gap: int


@dataclass(slots=True, eq=False)
class _BoilerplateElement:
    """An element marked as boilerplate. It is reclassified as a wrapper if it contains the page's main content."""

    outer: _BoilerplateElement | None
    outer_rank: int
    may_be_wrapper: bool
    is_header: bool
    is_wrapper: bool = False
    applies: bool = True


class _Scope(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    tag: str = ""
    hidden: bool = False
    linked: bool = False
    heading_rank: int = 0
    content_rank: int = 0
    furniture: _BoilerplateElement | None = None


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, with character references decoded and whitespace collapsed.

    Accepts any string. Unclosed elements are closed with their parent, and unmatched end tags are ignored.
    """
    parser = _BlockParser()
    parser.feed(
        _LONG_NUMBER.sub(
            r"&#\1", _MARKED_SECTION.sub("<! [", html.removeprefix("\ufeff"))
        )
    )
    return parser.finish()


def _tokenize_names(names: str) -> set[str]:
    """Split attribute values into lowercase words, adding both parts of any compound of two known words."""
    words = {
        word.lower() for word in _NAME_WORD.findall(_INCIDENTAL_NAME.sub("", names))
    }
    return words.union(
        *(compound.groups() for compound in map(_COMPOUND.fullmatch, words) if compound)
    )


def _best_content_rank(blocks: list[Block]) -> int:
    """Return the highest content rank whose blocks contain an ``h1`` headline or enough of the non-link words."""
    word_counts, h1_ranks = Counter(), set()
    for block in blocks:
        word_counts[block.content_rank] += block.n_words * (1 - block.link_density)
        if block.heading_rank == len(_HEADING_TAGS) and block.link_density < 1:
            h1_ranks.add(block.content_rank)
    min_words = _MIN_CONTENT_SHARE * word_counts.total()
    return max(
        (
            rank
            for rank, n_words in word_counts.items()
            if rank in h1_ranks or n_words >= min_words
        ),
        default=0,
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._scopes, self._n_open = [_Scope()], Counter()
        self._furniture: list[_BoilerplateElement] = []
        self._pieces: list[str] = []
        self._n_linked_words, self._block_scope = 0, None
        self._blocks: list[tuple[str, int, int, _Scope]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._close("a")
        elif tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            self._end_block()
            if tag not in _VOID_TAGS:
                self._close_implied(tag)
        if tag not in _VOID_TAGS:
            self._scopes.append(
                self._scope(tag, {name: value or "" for name, value in attrs})
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        scope = self._scopes[-1]
        if not scope.hidden:
            self._pieces.append(data)
            if scope.linked:
                self._n_linked_words += len(data.split())
            if self._block_scope is None and not data.isspace():
                self._block_scope = scope

    def finish(self) -> list[Block]:
        # If the page is truncated inside a tag or comment, close() would emit the buffered fragment as text.
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._end_block()
        for element in self._furniture:
            element.applies = not element.is_wrapper or (
                element.outer is not None and element.outer.applies
            )
        blocks = [
            Block(
                text,
                n_words,
                link_density=(
                    n_linked / max(len(_WORD.findall(text)), n_linked)
                    if n_linked
                    else 0.0
                ),
                heading_rank=scope.heading_rank,
                in_furniture=int(
                    scope.furniture is not None and scope.furniture.applies
                ),
                content_rank=scope.content_rank,
                content_gap=0,
            )
            for text, n_words, n_linked, scope in self._blocks
        ]
        best_rank = _best_content_rank(
            [block for block in blocks if not block.in_furniture]
        )
        return [
            (
                b._replace(content_gap=best_rank - b.content_rank)
                if b.content_rank < best_rank
                else b
            )
            for b in blocks
        ]

    def _scope(self, tag: str, attrs: dict[str, str]) -> _Scope:
        _, hidden, linked, heading_rank, rank, boilerplate = self._scopes[-1]
        hidden = hidden or tag in _NON_TEXT_TAGS
        words = set()
        if attrs:
            hidden = (
                hidden
                or "hidden" in attrs
                or bool(_INVISIBLE_STYLE.search(attrs.get("style", "")))
            )
            if tag not in _INLINE_TAGS and tag not in ("html", "body"):
                # A heading's id is usually generated from its text, so it does not indicate the element's role.
                hint_attrs = (
                    ("class", "role")
                    if tag in _HEADING_TAGS
                    else ("class", "id", "role", "itemprop")
                )
                words = _tokenize_names(
                    " ".join(attrs.get(name, "") for name in hint_attrs)
                )

        if (
            tag in _BOILERPLATE_TAGS
            or tag == "form"
            or attrs.get("role") == "search"
            or words & _BOILERPLATE_WORDS
        ):
            is_header = rank > 0 and {tag, *words} & _BOILERPLATE_WORDS == {"header"}
            boilerplate = _BoilerplateElement(
                boilerplate, rank, tag not in _BOILERPLATE_TAGS, is_header
            )
            self._furniture.append(boilerplate)
            hints = {tag}
        else:
            hints = (
                {tag}
                if words & _DETAIL_WORDS or tag == "p" or tag in _HEADING_TAGS
                else {tag, *words}
            )
        rank = max([rank, *(_CONTENT_RANKS.get(hint, 0) for hint in hints)])
        if tag in _HEADING_TAGS:
            heading_rank = 7 - int(tag[1])
            # A heading in an article's own header is content, not boilerplate.
            if boilerplate is not None and boilerplate.is_header:
                boilerplate = boilerplate.outer
        if tag in ("main", "h1"):
            wrapper = boilerplate
            while (
                wrapper
                and wrapper.may_be_wrapper
                and not wrapper.is_wrapper
                and wrapper.outer_rank < rank
            ):
                wrapper.is_wrapper, wrapper = True, wrapper.outer
        return _Scope(
            tag,
            hidden,
            linked or (tag == "a" and "href" in attrs),
            heading_rank,
            rank,
            boilerplate,
        )

    def _close_implied(self, start_tag: str) -> None:
        """Close the elements whose end tag may be omitted before ``start_tag``."""
        self._close("p")
        for depth in range(len(self._scopes) - 1, max(len(self._scopes) - 9, 0), -1):
            tag = self._scopes[depth].tag
            if tag not in _INLINE_TAGS:
                if start_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                    self._close(tag)
                return

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag = self._scopes.pop().tag
            self._n_open[closed_tag] -= 1

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            self._blocks.append(
                (" ".join(words), len(words), self._n_linked_words, self._block_scope)
            )
        self._pieces, self._n_linked_words, self._block_scope = [], 0, None
