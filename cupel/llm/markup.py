"""Tokenise HTML into tags and text runs, each classified by its context in the page.

The tokeniser makes a single pass and tolerates malformed input. It tracks a stack of open elements
instead of building a DOM tree.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# HTML elements grouped by their effect on text layout. Unlisted elements are treated as inline.
RAW_TEXT_ELEMENTS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote br caption dd dl dt figcaption figure hgroup hr li ol p pre summary table "
    "tbody td tfoot th thead tr ul".split()
)
CONTAINERS = frozenset(
    "article aside body center details dialog div fieldset footer form head header html main menu "
    "nav section".split()
)
# Elements with optional end tags, mapped to the open elements that they implicitly close.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate indicators: element names, and keywords in a class, id or role attribute.
BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related share sharing "
    "sidebar social sponsor sponsored subscribe".split()
)
# Names with these prefixes (e.g. "has-sidebar") describe an element's content, not its role.
QUALIFIERS = frozenset("category has no tag with".split())

_BLOCK_ELEMENTS = TEXT_BLOCKS | CONTAINERS
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<name>[A-Za-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in RAW_TEXT_ELEMENTS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Python rejects integer strings with thousands of digits, so long numeric character references
# are truncated. Eight digits already exceed the maximum code point.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    """A tag or a run of decoded `text`, spanning offsets `start` to `end` of the page.

    For both tags and text, `kind` can be `furniture` (boilerplate), `inset` (boilerplate embedded
    in prose) or `article` (main content). Other tags are `landmark` (the element that marks the
    article), `container`, `block`, `link` or `inline`. Other text is `outside` if the page marks
    an article, and `link` or `plain` if it does not. `name` is the tag name for block-level tags,
    empty for other tags, and the name of the enclosing block for text.
    """

    kind: str
    name: str
    text: str | None
    start: int
    end: int

    @property
    def is_furniture(self) -> bool:
        return self.kind in ("furniture", "inset")


class Block(NamedTuple):
    """A line of page text with the indices of its first and last tokens."""

    text: str
    first: int
    last: int


def tokenise(page: str, use_landmarks: bool = True) -> list[Token]:
    """Split a page into tokens, skipping comments, scripts and styles.

    If `use_landmarks` is false, the page is parsed as if it did not mark its article.
    """
    open_elements = _OpenElements(use_landmarks)
    tokens = []
    position = 0
    while position < len(page):
        match = _MARKUP.search(page, position)
        start, end = match.span() if match else (len(page), len(page))
        if start > position:
            text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", page[position:start]))
            tokens.append(Token(*open_elements.around_text(), text, position, start))
        position = end
        if not match or not match["name"]:
            continue
        name = match["name"].lower()
        attribute_text = match["attributes"]
        if name not in RAW_TEXT_ELEMENTS:
            kind = (
                open_elements.close(name)
                if match["closing"]
                else open_elements.open(name, attribute_text)
            )
            tokens.append(
                Token(kind, name if name in _BLOCK_ELEMENTS else "", None, start, end)
            )
        elif not match["closing"] and not attribute_text.endswith("/"):
            position = _RAW_TEXT_END[name].search(page, end).end()
    if any(
        token.kind == "article" and token.text and token.text.strip()
        for token in tokens
    ):
        default_kinds = ("plain", "link")
        return [
            t._replace(kind="outside") if t.text and t.kind in default_kinds else t
            for t in tokens
        ]
    return tokens


def blocks(tokens: Sequence[Token]) -> Iterator[Block]:
    """Yield each block of non-boilerplate text, with whitespace collapsed to single spaces."""
    text_indices: list[int] = []
    for index, token in enumerate([*tokens, Token("block", "br", None, 0, 0)]):
        if token.text is not None and not token.is_furniture:
            text_indices.append(index)
        elif token.text is None and token.name and text_indices:
            if text := " ".join("".join(tokens[i].text for i in text_indices).split()):
                yield Block(text, text_indices[0], text_indices[-1])
            text_indices = []


@dataclass(slots=True)
class _Element:
    """An open element. `zone`, if set, is the token kind inherited by its contents."""

    name: str
    kind: str
    zone: str | None
    block: str
    holds_prose: bool = False


class _OpenElements:
    """The stack of open elements. `open` and `close` return the token kind of the tag."""

    def __init__(self, use_landmarks: bool):
        self._landmarks = use_landmarks
        self._stack = [_Element("", "container", None, "body")]
        self._open: Counter[str] = Counter()

    def around_text(self) -> tuple[str, str]:
        top = self._stack[-1]
        return top.zone or ("link" if self._open["a"] else "plain"), top.block

    def open(self, name: str, attribute_text: str) -> str:
        if name in _BLOCK_ELEMENTS and name != "br":
            while (
                block := self._stack[-1].block
            ) == "p" or block in IMPLIED_END_TAGS.get(name, ()):
                self.close(block)
        parent = self._stack[-1]
        parent.holds_prose |= name == "p"
        kind, zone = self._place(name, _parse_attributes(attribute_text), parent)
        if name not in VOID_ELEMENTS and not attribute_text.endswith("/"):
            block = name if name in _BLOCK_ELEMENTS else parent.block
            self._stack.append(_Element(name, kind, zone, block))
            self._open[name] += 1
        return kind

    def close(self, name: str) -> str:
        kind = self._stack[-1].zone or _default_tag_kind(name)
        depth = self._open[name]
        while depth and self._open[name] == depth:
            closed = self._stack.pop()
            self._open[closed.name] -= 1
            kind = closed.kind
        return kind

    def _place(
        self, name: str, attributes: dict[str, str], parent: _Element
    ) -> tuple[str, str | None]:
        """Classify a new element, returning its tag kind and its zone."""
        markers = self._furniture_marks(name, attributes)
        in_boilerplate = parent.zone in ("furniture", "inset")
        is_main = name == "main" or attributes.get("role") == "main"
        # Some sites wrap the whole page in a form. An article inside other boilerplate is a teaser.
        is_article = name == "article" and (
            not in_boilerplate or self._open["form"] > 0
        )
        if (is_main or is_article) and not markers & {"comment", "hidden"}:
            return "landmark", "article" if self._landmarks else None
        if parent.zone == "article" and self._open["article"]:
            markers.discard("header")
        if markers and not in_boilerplate:
            zone = "inset" if parent.zone or parent.holds_prose else "furniture"
            return zone, zone
        return parent.zone or _default_tag_kind(name), parent.zone

    def _furniture_marks(self, name: str, attributes: dict[str, str]) -> set[str]:
        markers = {name} & BOILERPLATE_ELEMENTS
        if not attributes or name in ("html", "body"):
            return markers
        if "hidden" in attributes or _DISPLAY_NONE.search(attributes.get("style", "")):
            markers.add("hidden")
        # Skip headings and code: their ids and classes come from heading text or syntax highlighting.
        if name not in HEADINGS and not self._open["pre"] and not self._open["code"]:
            for label in " ".join(
                attributes.get(key, "") for key in ("class", "id", "role")
            ).split():
                parts = [part.lower() for part in _NAME_PART.findall(label)]
                if parts and parts[0] not in QUALIFIERS:
                    markers |= BOILERPLATE_KEYWORDS.intersection(parts)
        return markers


def _parse_attributes(text: str) -> dict[str, str]:
    return {key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(text)}


def _default_tag_kind(name: str) -> str:
    if name in _BLOCK_ELEMENTS:
        return "block" if name in TEXT_BLOCKS else "container"
    return "link" if name == "a" else "inline"
