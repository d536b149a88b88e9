"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

import html
import re
from collections import Counter
from typing import NamedTuple

TEXT = "#text"

# Elements that start a new block. All other known elements are inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav"
    " ol p pre section summary table td th tr ul".split()
)
# Raw text elements, elements whose content is never page text, and void elements.
_RAW_TAGS = ("script", "style", "textarea", "title")
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript object select svg template"
    " video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
CONTROL_TAGS = frozenset(["button", "input", "select", "textarea"])

_PARAGRAPH_TAGS = frozenset(["p", "h1", "h2", "h3", "h4", "h5", "h6"])
# Open elements that each start tag implicitly closes, in addition to paragraphs.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Elements whose ID is usually an anchor derived from their topic, and the keywords that indicate
# an ID describes page layout instead.
_LINK_TARGETS = _PARAGRAPH_TAGS | {"section"}
_LAYOUT_WORDS = frozenset(
    "ad ads advert area article articles banner bar block body box buttons comment comments consent"
    " container content disqus footer form header icons links list main menu nav navigation"
    " newsletter panel popup post posts section share sidebar sponsored stories story thread widget"
    " wrapper".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_RAW_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_ADVERT_NAME = re.compile(
    r"(?<![a-z])(ads?|adsbygoogle|advert(isement)?s?|sponsored)(?![a-z])"
)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


class Node(NamedTuple):
    """An element or text block in the parsed tree.

    Attributes:
        parent: Index of the parent node, or -1 for the root.
        name: The element's classes, ID and role. Text blocks use those of the inline element they
            start in.
        text: Text with character references decoded and whitespace collapsed. Empty for elements.
        link_chars: Approximate number of characters inside links.
    """

    parent: int
    depth: int
    tag: str
    name: str = ""
    text: str = ""
    link_chars: int = 0


def parse_page(page: str | None) -> list[Node]:
    """Return the visible nodes of a page in document order, starting with the root.

    Nesting depth is unlimited. Inline ads have no node of their own for a model to classify, so
    those identified by class, ID or role are dropped here.
    """
    page = page or ""
    builder = _TreeBuilder()
    position = 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            builder.add_text(page[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            builder.close(tag.lower())
        elif tag:
            tag = tag.lower()
            builder.open(tag, attributes)
            is_self_closing = attributes.endswith("/") and (
                tag != "script" or builder.open_tags["svg"]
            )
            if tag in _RAW_ENDS and not is_self_closing:
                position = _RAW_ENDS[tag].search(page, position).end()
    builder.add_text(page[position:])
    builder.end_block()
    return builder.nodes


def _describe_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's name (classes, ID and role) and whether it is hidden."""
    values = {
        key: a or b or c for key, a, b, c in _ATTRIBUTE.findall(attributes.lower())
    }
    if tag in _LINK_TARGETS:
        id_words = re.findall("[a-z]+", values.get("id", ""))
        if len(id_words) > (tag == "section") and _LAYOUT_WORDS.isdisjoint(id_words):
            del values["id"]
    name = " ".join(values[key] for key in ("class", "id", "role") if key in values)
    is_hidden = "hidden" in values or values.get("type") == "hidden"
    return name, is_hidden or bool(_HIDING_STYLE.search(values.get("style", "")))


class _TreeBuilder:
    """Builds the node list. Hidden elements and their descendants have index -1 on the stack."""

    def __init__(self):
        self.nodes = [Node(-1, 0, "body")]
        self.stack = [("", 0, False)]
        self.open_tags = Counter()
        self.pieces = []
        self.link_chars = 0
        self.in_link = False
        self.inline_name = ""

    def add_text(self, text: str) -> None:
        if self.stack[-1][1] >= 0 and (self.pieces or not text.isspace()):
            if "&" in text:
                text = html.unescape(_OVERLONG_CHAR_REFERENCE.sub("�", text))
            self.pieces.append(text)
            if self.in_link:
                self.link_chars += len(text.strip())

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self._add(TEXT, self.inline_name, text, min(self.link_chars, len(text)))
        self.pieces, self.link_chars, self.inline_name = [], 0, ""

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        name, is_hidden = (
            _describe_element(tag, attributes) if attributes else ("", False)
        )
        # Treat custom elements as blocks unless they appear within inline text.
        in_text = self.pieces or self.stack[-1][0] in _PARAGRAPH_TAGS
        is_block = tag in BLOCK_TAGS or ("-" in tag and not in_text)
        if is_block or tag in ("br", "hr"):
            self._end_shown_block()
        if is_block and tag not in ("button", "label"):
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                self.stack[-1][0] in _PARAGRAPH_TAGS
                or self.stack[-1][0] in tags_to_close
            ):
                self._pop()

        if name and in_text and not is_block:
            is_hidden |= bool(_ADVERT_NAME.search(name))
        is_visible = not is_hidden and self.stack[-1][1] >= 0
        is_empty = tag in _VOID_TAGS or tag in _RAW_ENDS or attributes.endswith("/")
        if is_visible and is_block:
            self._push(tag, self._add(tag, name))
        elif is_visible and tag in CONTROL_TAGS:
            self._add(tag, name)
        elif is_visible and not is_empty:
            self.in_link |= tag == "a" and "href" in attributes.lower()
            self.inline_name = (
                self.inline_name if self.pieces else name or self.inline_name
            )
        if (not is_visible or tag in _HIDDEN_TAGS) and not is_empty:
            self._push(tag, -1)

    def close(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if self.open_tags[tag]:
            while self._pop() != tag:
                continue
        elif tag in BLOCK_TAGS:
            self._end_shown_block()
        elif not self.pieces:
            self.inline_name = ""

    def _end_shown_block(self) -> None:
        if self.stack[-1][1] >= 0:
            self.end_block()

    def _add(self, *fields: str | int) -> int:
        parent = self.stack[-1][1]
        self.nodes.append(Node(parent, self.nodes[parent].depth + 1, *fields))
        return len(self.nodes) - 1

    def _push(self, tag: str, node_idx: int) -> None:
        self.stack.append((tag, node_idx, self.in_link))
        self.open_tags[tag] += 1

    def _pop(self) -> str:
        """Close the innermost element and any unclosed link inside it, and return its tag."""
        self._end_shown_block()
        tag, _, was_in_link = self.stack.pop()
        self.open_tags[tag] -= 1
        self.in_link &= was_in_link
        return tag
