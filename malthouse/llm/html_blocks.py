"""Split a web page into leaf blocks: the runs of text between block-level tags, each with its DOM element."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# HTML tag sets: block-level elements, void elements, and elements whose content is not page text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "iframe noembed noframes noscript script select style svg template textarea title".split()
)
# Maps a start tag to the open elements it implicitly closes, since HTML makes their end tags optional.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Matches a comment, declaration or tag. Unterminated markup extends to the end of the page.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>? | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in SKIPPED_TAGS
}


@dataclass(eq=False)
class Element:
    """An HTML element. ``names`` holds its class, id and role tokens, and ``box`` is its nearest block element."""

    tag: str
    names: tuple[str, ...] = ()
    parent: "Element | None" = field(default=None, repr=False)

    def __post_init__(self):
        self.box = (
            self if self.parent is None or self.tag in BLOCK_TAGS else self.parent.box
        )
        self.in_link = (
            self.tag == "a" or self.parent is not None and self.parent.in_link
        )


@dataclass
class TextBlock:
    """Whitespace-normalized text. ``element`` contains all of it, and ``linked`` is the fraction inside links."""

    text: str
    element: Element
    linked: float

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.linked)


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Extract a page's text blocks in order, in linear time. Malformed HTML is handled roughly as in a browser."""
    parser, pos = _ParserState(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        parser.add_text(html[pos : match.start()])
        pos = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag not in SKIPPED_TAGS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = _END_TAG_PATTERNS[tag].search(html, pos)
            pos = end_match.end() if end_match else len(html)
    parser.add_text(html[pos:])
    parser.end_block()
    return parser.blocks


class _ParserState:
    """Tracks the blocks parsed so far and the currently open elements."""

    def __init__(self):
        self.blocks: list[TextBlock] = []
        self.current = Element("html")
        self.open_tags = Counter()
        self.pieces: list[tuple[str, Element]] = []

    def add_text(self, text: str) -> None:
        if text:
            self.pieces.append((unescape(text), self.current))

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                block_tag := self.current.box.tag
            ) == "p" or block_tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.close(block_tag)
            self.close("head")
        if tag == "br":
            self.add_text(" ")
        if tag not in VOID_TAGS:
            self.current = Element(
                tag,
                _extract_name_tokens(attributes) if attributes else (),
                self.current,
            )
            self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close an open element. An inline element's end tag never closes a block."""
        if tag in BLOCK_TAGS:
            self.end_block()
        while self.open_tags[tag] and (
            tag in BLOCK_TAGS or self.current.box is not self.current
        ):
            closed_tag, self.current = self.current.tag, self.current.parent
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(fragment for fragment, _ in self.pieces).split()):
            parents = {
                element for fragment, element in self.pieces if not fragment.isspace()
            }
            link_chars = sum(
                len(fragment.strip())
                for fragment, element in self.pieces
                if element.in_link
            )
            container = parents.pop() if len(parents) == 1 else self.current.box
            self.blocks.append(
                TextBlock(text, container, min(1.0, link_chars / len(text)))
            )
        self.pieces = []


def _extract_name_tokens(attributes: str) -> tuple[str, ...]:
    tokens = []
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role", "itemprop"):
            tokens += map(str.lower, _NAME_PART_PATTERN.findall(value))
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            tokens.append("hidden")
    return tuple(tokens)
