"""Parse an HTML page into visible text lines, each annotated with its markup context."""

import re
from collections import Counter
from html import unescape
from itertools import count
from typing import NamedTuple

# Block elements start a new line, prose elements contain body text, and void elements are empty.
BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
PROSE_ELEMENTS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Element names and class, id and role keywords that mark text as boilerplate.
# Frame (layout) elements may also wrap the whole page, so an article inside one is still content.
FRAME_ELEMENTS = frozenset("form header".split())
FRAME_WORDS = frozenset(
    "banner header masthead menu nav navbar navigation search".split()
)
ASIDE_ELEMENTS = frozenset("aside button dialog footer label menu nav select".split())
ASIDE_WORDS = frozenset(
    """ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer modal newsletter notice popup promo related replies
    share sidebar social sponsor sponsored subscribe widget""".split()
)
# A class or id marks boilerplate only if it consists entirely of the keywords above and these
# positional or generic qualifiers: "site-footer" does, but "comments-open" and "related-work" don't.
QUALIFIER_WORDS = frozenset(
    """area article bar block bottom box buttons container entry form global icons inner item items
    layout left links list main outer page panel post posts primary reader right secondary section
    site slot top unit user wrap wrapper""".split()
)
# Elements and keywords that, like frames, may also denote a wrapper around the whole page.
WRAPPER_WORDS = frozenset(
    "aside complementary modal share sidebar social widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])
          (?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
        | (/?)([a-z][^\s/>]*+)((?:[^=>]++|=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|=)*+)(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<!\S)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_KNOWN_WORDS = FRAME_WORDS | ASIDE_WORDS | QUALIFIER_WORDS


class Line(NamedTuple):
    """A block's text, with flags for in-article, prose, boilerplate (``marked``) and link-only.

    ``wrapper`` is the id of the innermost element that marks the line as boilerplate, if that
    element could contain the article.
    """

    text: str
    in_article: bool
    prose: bool
    marked: bool
    link: bool
    wrapper: int


class _ElementContext(NamedTuple):
    element: str = ""
    in_article: bool = False
    prose: bool = False
    framed: bool = False
    aside: bool = False
    wrapper: int = 0


def parse_html_lines(html: str) -> list[Line]:
    """Return the text blocks in document order, with entities decoded and whitespace collapsed.

    Tolerates unclosed and unmatched tags, and runs in time linear in the page size.
    """
    parser, position = _LineParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, closing_slash, element, attributes = match.groups()
        if closing_slash:
            parser.close(element.lower())
        elif element:
            parser.open(element.lower(), attributes)
    parser.add_text(html[position:])
    parser.end_line()
    return parser.lines


class _LineParser:
    def __init__(self):
        self.lines: list[Line] = []
        self._places = [_ElementContext()]
        self._open = Counter()
        self._parts: list[str] = []
        self._first: _ElementContext | None = None
        self._only_links = True
        self._elements = count(1)

    def add_text(self, text: str) -> None:
        context = self._places[-1]
        if text.strip():
            if self._first and (context.aside or context.framed) != self._is_marked():
                # An inline ad or button must not split its paragraph or mark it as boilerplate.
                if not self._is_marked():
                    return
                self.end_line()
            self._first = self._first or context
            self._only_links &= self._open["a"] > 0
        self._parts.append(unescape(text))

    def end_line(self) -> None:
        if self._first and (text := " ".join("".join(self._parts).split())):
            flags = self._first.in_article, self._first.prose, self._is_marked()
            self.lines.append(Line(text, *flags, self._only_links, self._first.wrapper))
        self._parts, self._first, self._only_links = [], None, True

    def open(self, element: str, attributes: str) -> None:
        if element in BLOCK_ELEMENTS:
            self.end_line()
            if element != "br" and self._open["p"]:
                self.close("p")
            if (
                element in PROSE_ELEMENTS - {"blockquote"}
                and self._places[-1].element == element
            ):
                self.close(element)
        if element not in VOID_ELEMENTS:
            self._places.append(
                _build_child_context(
                    self._places[-1], element, attributes, next(self._elements)
                )
            )
            self._open[element] += 1

    def close(self, element: str) -> None:
        if element in BLOCK_ELEMENTS:
            self.end_line()
        while self._open[element]:
            closed = self._places.pop().element
            self._open[closed] -= 1
            if closed == element:
                break

    def _is_marked(self) -> bool:
        return self._first.aside or self._first.framed


def _build_child_context(
    parent: _ElementContext, element: str, attributes: str, element_id: int
) -> _ElementContext:
    words = (
        _extract_attribute_words(attributes)
        if attributes and element not in ("html", "body")
        else set()
    )
    if element == "main":
        return _ElementContext(element, in_article=True)
    is_article = element == "article"
    is_headline = parent.in_article and "header" in (element, *words)
    is_frame = not is_headline and (
        element in FRAME_ELEMENTS or not FRAME_WORDS.isdisjoint(words)
    )
    aside_markers = ASIDE_ELEMENTS.intersection([element]) | ASIDE_WORDS.intersection(
        words
    )
    is_definite_boilerplate = (
        parent.aside and not parent.wrapper
    ) or not aside_markers <= WRAPPER_WORDS
    return _ElementContext(
        element,
        parent.in_article or is_article,
        element in PROSE_ELEMENTS or (parent.prose and element not in BLOCK_ELEMENTS),
        (parent.framed or is_frame) and not is_article,
        parent.aside or bool(aside_markers),
        (
            0
            if is_definite_boilerplate
            else element_id if is_frame or aside_markers else parent.wrapper
        ),
    )


def _extract_attribute_words(attributes: str) -> set[str]:
    values = " ".join(
        value.strip("\"'") for value in _ATTRIBUTE_PATTERN.findall(attributes)
    ).lower()
    tokenized_names = (re.findall("[a-z]+", name) for name in values.split())
    return {
        word
        for words in tokenized_names
        if _KNOWN_WORDS.issuperset(words)
        for word in words
    }
