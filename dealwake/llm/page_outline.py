"""Parse a web page into an outline of containers and text blocks, tolerating malformed HTML as a browser does."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# Container types inferred from the markup. FURNITURE marks boilerplate.
PLAIN, ARTICLE, MAIN, FORM, FURNITURE = range(5)

OUTLINE_SCHEMA = """struct<
    nodes: array<struct<path: bigint, parent: int, cue: int, style: bigint, chars: int, link_chars: int,
                        headline_chars: int, is_bare_list: boolean>>,
    blocks: array<struct<node: int, text: string>>>"""

# HTML elements grouped by their role in text extraction: skipped, void (no end tag), inline, and text block.
# Any other element is a container.
_SKIPPED_TAGS = set(
    "title script style noscript template svg iframe object select textarea button audio video canvas".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_TEXT_BLOCK_TAGS = {
    "p",
    "li",
    "dt",
    "dd",
    "pre",
    "blockquote",
    "caption",
    "figcaption",
    "th",
    *_HEADING_TAGS,
}
_IMPLIED_TAGS = {"html", "head", "body"}

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_AUTO_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in class names, ids and roles, that commonly indicate boilerplate.
_BOILERPLATE_TAGS = {"nav", "aside", "footer", "menu", "dialog"}
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
_NAME_TOKEN_REGEX = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Class names with these prefixes describe an element's features or topic rather than its role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_DIGITS = re.compile(r"\d+")


def parse_outline(html: str) -> tuple[list[tuple], list[tuple[int, str]]]:
    """Parse HTML into nodes and text blocks matching ``OUTLINE_SCHEMA``.

    Parents precede their children, and blocks are in document order.

    A node's ``path`` is a hash of the tags, classes and positions from the root, so it is stable across pages that
    share a template. ``style`` is a hash of its sequence of children. Character counts exclude descendant nodes.
    ``is_bare_list`` is true for a ``div`` with no class, id or role that contains only two or more such ``div`` elements.
    """
    parser = _OutlineParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return [node.summary() for node in parser.nodes], parser.blocks


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


@dataclass
class _Node:
    label: str
    path: int
    parent: int
    cue: int
    children: list[str] = field(default_factory=list)
    labels: Counter = field(default_factory=Counter)
    chars: int = 0
    link_chars: int = 0
    headline_chars: int = 0

    def summary(self) -> tuple:
        is_bare_list = (
            len(self.children) > 1
            and {self.label, *self.children} == {"div"}
            and not self.chars
        )
        style = _hash(" ".join(self.children))
        return (
            self.path,
            self.parent,
            self.cue,
            style,
            self.chars,
            self.link_chars,
            self.headline_chars,
            is_bare_list,
        )


class _OutlineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [_Node("", 0, 0, PLAIN)]
        self.blocks: list[tuple[int, str]] = []
        # One entry per open element: (tag, index of the node that owns its text, whether the text is hidden).
        self._stack = [("", 0, False)]
        self._open: Counter = Counter()
        self._pieces: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_TAGS or tag in _VOID_TAGS:
            self.handle_data("" if tag in _INLINE_TAGS else " ")
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        _, node_index, is_parent_hidden = self._stack[-1]
        if not (is_hidden or is_parent_hidden or tag in _INLINE_TAGS):
            self.end_block()
            self._end_implied(tag)
            node_index = self._enter(tag, attributes, self._stack[-1][1])
        self._stack.append((tag, node_index, is_hidden or is_parent_hidden))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open[tag]:
            self.handle_data(" " if tag in ("p", "br") else "")
            return
        while True:
            current_tag, _, is_hidden = self._stack[-1]
            if not is_hidden and current_tag not in _INLINE_TAGS:
                self.end_block()
            self._stack.pop()
            self._open[current_tag] -= 1
            if current_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        _, node_index, is_hidden = self._stack[-1]
        if not is_hidden:
            self._pieces.append(data)
            node = self.nodes[node_index]
            num_chars = len(data.strip())
            node.chars += num_chars
            if self._open["h1"]:
                node.headline_chars += num_chars
            elif self._open["a"]:
                node.link_chars += num_chars

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append((self._stack[-1][1], text))
        self._pieces.clear()

    def _end_implied(self, tag: str) -> None:
        if self._open["p"]:
            self.handle_endtag("p")
        while self._stack[-1][0] in _AUTO_CLOSE_RULES.get(tag, ()):
            self.handle_endtag(self._stack[-1][0])

    def _enter(self, tag: str, attributes: dict[str, str], parent_index: int) -> int:
        """Register an element and return its node index. Text blocks with no class, id or role use the parent node."""
        parent = self.nodes[parent_index]
        names = (
            " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            ).split()
            if attributes
            else []
        )
        label = ".".join([tag, *sorted(_DIGITS.sub("", name) for name in names)])
        parent.children.append(label)
        if label in _TEXT_BLOCK_TAGS:
            return parent_index
        parent.labels[label] += 1
        path = _hash(f"{label}#{parent.labels[label]}", parent.path)
        self.nodes.append(
            _Node(label, path, parent_index, self._cue(tag, attributes, names))
        )
        return len(self.nodes) - 1

    def _cue(self, tag: str, attributes: dict[str, str], names: list[str]) -> int:
        semantic_names = " ".join(
            name for name in names if not name.startswith(_MODIFIER_PREFIXES)
        )
        words = {word.lower() for word in _NAME_TOKEN_REGEX.findall(semantic_names)}
        is_page_header = (
            tag == "header" or words in ({"header"}, {"site", "header"})
        ) and not (self._open["article"] or self._open["main"])
        if tag in _BOILERPLATE_TAGS or is_page_header or words & _BOILERPLATE_KEYWORDS:
            return FURNITURE
        role = attributes.get("role", tag)
        return {"article": ARTICLE, "main": MAIN, "form": FORM, "search": FORM}.get(
            role, PLAIN
        )
