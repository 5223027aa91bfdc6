"""Parse the block structure of an HTML page, tolerating malformed markup as a browser does."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from shelfmark.llm.attribute_cues import is_separate_inline

TEXT = "#text"

# Elements that don't interrupt a text run. They become nodes only if hidden or marked as ads.
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt
    ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
INLINE_VOID_TAGS = frozenset({"img", "source", "wbr"})
# Void elements, and elements whose tags carry no structural information.
EMPTY_TAGS = frozenset(
    "area base body col embed head hr html input link meta param track".split()
)
# Elements whose content is neither parsed as markup nor rendered as text.
RAW_TEXT_TAGS = frozenset(
    "iframe noscript script style svg template textarea title".split()
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes. Any block element closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "option": {"option"},
    **{heading: {"p", *HEADING_TAGS} for heading in ("p", *HEADING_TAGS)},
}

# Each alternative also matches markup truncated by the end of input, so nothing is scanned twice.
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*+>?",
    re.DOTALL,
)


@dataclass(slots=True)
class Node:
    """An element, or a text run with HTML entities decoded and whitespace collapsed."""

    tag: str
    parent: int
    attributes: str = ""
    text: str = ""
    link_chars: int = 0
    # Separators between this text and adjacent text. Can be empty only next to an inline element.
    before: str = " "
    after: str = " "


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order. The first node is the root, with parent -1."""
    state, position = _ParserState(), 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            state.add_text(html[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            state.in_link = not closing and "href" in attributes.lower()
        if tag in INLINE_TAGS:
            if closing:
                state.close_inline(tag)
            elif tag not in INLINE_VOID_TAGS:
                state.open_inline(tag, attributes)
        elif tag == "br":
            state.add_text(" ")
        elif tag in RAW_TEXT_TAGS:
            if not closing and not attributes.endswith("/"):
                end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                    html, position
                )
                position = end_tag.start() if end_tag else len(html)
        else:
            state.end_text()
            if closing:
                state.close(tag)
            elif tag not in EMPTY_TAGS:
                state.open(tag, attributes)
    state.add_text(html[position:])
    state.end_text()
    return state.nodes


class _ParserState:
    """Tracks the parsed nodes, the stack of open elements and the current text buffer."""

    def __init__(self):
        self.nodes = [Node("body", -1)]
        self.in_link = False
        self._open, self._open_tags = [0], Counter()
        self._text = []
        self._link_chars = 0
        self._gap = " "

    def add_text(self, raw: str) -> None:
        self._text.append(text := unescape(raw))
        if self.in_link:
            self._link_chars += len(text)

    def end_text(self, gap: str = " ") -> None:
        if self._text:
            raw = "".join(self._text)
            if text := " ".join(raw.split()):
                before = " " if raw[0].isspace() else self._gap
                after = " " if raw[-1].isspace() else gap
                link_chars = min(self._link_chars, len(text))
                self.nodes.append(
                    Node(TEXT, self._open[-1], "", text, link_chars, before, after)
                )
                if (
                    self.nodes[self._open[-1]].tag not in INLINE_TAGS
                ):  # Inline nodes may be dropped later.
                    self._gap = after
            elif raw:
                self._gap = " "
            self._text, self._link_chars = [], 0
        self._gap = gap or self._gap

    def open(self, tag: str, attributes: str) -> None:
        tags_to_close = IMPLIED_END_TAGS.get(tag, ("p",))
        depth = len(self._open) - 1
        if self.nodes[self._open[depth]].tag in INLINE_TAGS:
            depth -= 1
        while self.nodes[self._open[depth]].tag in tags_to_close:
            self.close(self.nodes[self._open[depth]].tag)
            depth -= 1
        self._push(tag, attributes)

    def open_inline(self, tag: str, attributes: str) -> None:
        """Open an inline node if needed, including inside a same-tag node so end tags stay paired."""
        if self._open_tags[tag] or attributes and is_separate_inline(attributes):
            self.end_text(gap="")
            self._push(tag, attributes)

    def close_inline(self, tag: str) -> None:
        if self._open_tags[tag]:
            self.end_text(gap="")
            self.close(tag)

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Unmatched end tags are ignored."""
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _push(self, tag: str, attributes: str) -> None:
        self.nodes.append(Node(tag, self._open[-1], attributes))
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag
