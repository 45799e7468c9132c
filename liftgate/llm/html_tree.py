"""A lenient HTML parser that inserts the start and end tags implied by the HTML standard."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Set
from html import unescape
from typing import NamedTuple

# Formatting elements implicitly closed with a block are reopened after it. The standard caps the
# number of equivalent elements that can be reopened.
MAX_REOPENED_DUPLICATES = 3


def tags(names: str) -> frozenset[str]:
    """Split whitespace-separated tag names into a set."""
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADINGS = tags("h1 h2 h3 h4 h5 h6")
LISTS = tags("dir menu ol ul")
CELLS = tags("td th")
ROW_GROUPS = tags("tbody tfoot thead")
TABLE_PARTS = CELLS | ROW_GROUPS | tags("caption tr")
BLOCKS = (HEADINGS | LISTS) | tags(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr legend li listing main nav p pre search section summary "
    "table xmp"
)
_VOID = tags("area base br col embed hr img input link meta param source track wbr")
_RAW_TEXT = tags("iframe noembed noframes noscript script style textarea title xmp")
_FORMATTING = tags("a b big code em font i nobr s small strike strong tt u")
_FOREIGN = tags("math svg")
_SCOPES = CELLS | tags("caption object table template")
_TABLE_FRAME = ROW_GROUPS | tags("table tr")
_STRUCTURE = (
    BLOCKS | TABLE_PARTS | _FOREIGN | tags("audio button canvas object template video")
)

# Maps a start tag to (tags it implicitly closes, scope boundary tags). The nearest matching open
# element is closed unless a boundary is reached first.
_IMPLIED_ENDS = {
    "a": (tags("a"), _STRUCTURE),
    "li": (tags("li"), _SCOPES | LISTS),
    "option": (tags("option"), _STRUCTURE),
    "table": (tags("table"), _SCOPES),
    **dict.fromkeys(["dd", "dt"], (tags("dd dt"), _SCOPES | tags("dl"))),
    **dict.fromkeys(["rp", "rt"], (tags("rp rt"), _STRUCTURE)),
    **dict.fromkeys(HEADINGS, (HEADINGS, _STRUCTURE)),
}

# Possessive quantifiers prevent backtracking, so even malformed markup is scanned in linear time.
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


class Element(NamedTuple):
    """An HTML tree node whose children are elements and text strings."""

    tag: str
    attributes: dict[str, str]
    children: list[Element | str]

    def find_all(
        self, target_tags: Set[str], skipped: Set[str] = frozenset()
    ) -> Iterator[Element]:
        """Yield matching descendants in document order, pruning subtrees with a ``skipped`` tag."""
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, Element) and node.tag not in skipped:
                if node.tag in target_tags:
                    yield node
                stack += node.children[::-1]


def parse_html(html: str, style_key_fn: Callable[[Element], Hashable]) -> Element:
    """Parse any string as HTML and return the ``body``, which also includes the head's content.

    ``style_key_fn`` must return equal keys only for elements that all style rules treat the same.
    """
    html = html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", "")
    builder, position = _TreeBuilder(style_key_fn), 0
    while match := _MARKUP.search(html, position):
        builder.text(_decode_entities(html[position : match.start()]))
        position = match.end()
        is_end_tag, name, attributes = match.groups()
        if name is None:
            continue
        tag = name.lower()
        if is_end_tag:
            builder.end(tag)
            continue
        is_open = builder.start(
            tag, _parse_attributes(attributes), attributes.endswith("/")
        )
        if tag in ("pre", "textarea") and html.startswith("\n", position):
            position += 1
        if is_open and tag in _RAW_TEXT:
            end = _RAW_TEXT_ENDS[tag].search(html, position).start()
            raw_text, position = html[position:end], end
            builder.text(
                _decode_entities(raw_text) if tag in ("textarea", "title") else raw_text
            )
    builder.text(_decode_entities(html[position:]))
    return builder.body


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


class _TreeBuilder:
    """Tree builder that applies the HTML parsing rules to a stack of open elements.

    The stack is indexed by tag, so the cost of each rule is independent of the tree depth.
    """

    def __init__(self, style_key_fn: Callable[[Element], Hashable]) -> None:
        self.body = Element("body", {}, [])
        self._look_of = style_key_fn
        self._open: list[Element | None] = [self.body]
        self._depths: dict[str, list[int]] = {}
        self._interrupted: list[Element] = []

    def text(self, content: str) -> None:
        if content and not (self._open[-1].tag in _TABLE_FRAME and content.isspace()):
            self._reopen()
            self._insert(content)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> bool:
        """Handle a start tag and return whether its element remains open."""
        if tag == "body":
            self.body.attributes.update(attributes | self.body.attributes)
        if tag in ("html", "head", "body", "colgroup"):
            return False
        if tag in TABLE_PARTS and not self._prepare_table(tag):
            return False
        if tag in _IMPLIED_ENDS:
            self._close(*_IMPLIED_ENDS[tag])
        if tag == "a":
            self._forget(tag)
        if tag in BLOCKS:
            self._close({"p"}, _SCOPES)
        elif tag not in TABLE_PARTS:
            self._reopen()
        if tag in _SCOPES:
            self._interrupted.clear()
        element = Element(tag, attributes, [])
        self._insert(element, fits_table=tag in TABLE_PARTS)
        if tag in _VOID or self_closing and (tag in _FOREIGN or self._depth(_FOREIGN)):
            return False
        self._push(element)
        return True

    def end(self, tag: str) -> None:
        if self._forget(tag):
            return
        if tag == "br" or tag == "p" and not self._depth({"p"}, _SCOPES):
            self.start(tag, {})
        is_table_tag = tag in TABLE_PARTS or tag == "table"
        boundary_tags = (
            set() if tag == "template" else {"table"} if is_table_tag else _SCOPES
        )
        depth = self._depth(HEADINGS if tag in HEADINGS else {tag}, boundary_tags)
        if not depth:
            return
        if tag in _STRUCTURE or self._depth(BLOCKS) < depth:
            self._close_from(depth)
        else:
            # Close only the misnested inline element, leaving the blocks inside it open.
            self._unlist(tag)
            self._open[depth] = None

    def _prepare_table(self, tag: str) -> bool:
        """Close or insert elements to give a table part a valid parent.

        Return ``False`` if no table is open.
        """
        if not self._depth({"table"}):
            return False
        parent_tags = {"table"}
        if tag == "tr" or tag in CELLS:
            parent_tags = _TABLE_FRAME - {tag}
        self._pop_from(self._depth(parent_tags) + 1)
        if tag in CELLS and self._open[-1].tag != "tr":
            self.start("tr", {})
        return True

    def _insert(self, node: Element | str, fits_table: bool = False) -> None:
        """Insert a node. Content between cells is reparented to the table and rendered first."""
        is_misplaced = self._open[-1].tag in _TABLE_FRAME and not fits_table
        self._open[self._depth({"table"}) if is_misplaced else -1].children.append(node)

    def _close(self, target_tags: Set[str], boundary_tags: Set[str]) -> None:
        if depth := self._depth(target_tags, boundary_tags):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        """Close the element at ``depth`` and queue its open formatting elements for reopening.

        Formatting does not carry across table boundaries.
        """
        closed = self._pop_from(depth)
        if any(element.tag in _SCOPES for element in closed):
            self._interrupted.clear()
        elif len(closed) > 1:
            formatting = [
                element for element in closed[1:] if element.tag in _FORMATTING
            ]
            style_counts, to_reopen = Counter(), []
            for element in reversed(formatting + self._interrupted):
                style_counts[style_key := self._look_of(element)] += 1
                to_reopen += [element] * (
                    style_counts[style_key] <= MAX_REOPENED_DUPLICATES
                )
            self._interrupted = to_reopen[::-1]

    def _push(self, element: Element) -> None:
        self._depths.setdefault(element.tag, []).append(len(self._open))
        self._open.append(element)

    def _pop_from(self, depth: int) -> list[Element]:
        """Pop and return the elements from ``depth`` onward, dropping trailing ``None`` slots."""
        closed = [element for element in self._open[depth:] if element]
        for element in closed:
            self._unlist(element.tag)
        del self._open[depth:]
        while self._open[-1] is None:
            self._open.pop()
        return closed

    def _unlist(self, tag: str) -> None:
        self._depths[tag].pop()
        if not self._depths[tag]:
            del self._depths[tag]

    def _reopen(self) -> None:
        for tag, attributes, _ in self._interrupted:
            element = Element(tag, attributes, [])
            self._insert(element)
            self._push(element)
        self._interrupted.clear()

    def _forget(self, tag: str) -> bool:
        """Remove the innermost ``tag`` element awaiting reopening and return whether one existed."""
        for index in reversed(range(len(self._interrupted))):
            if self._interrupted[index].tag == tag:
                del self._interrupted[index]
                return True
        return False

    def _depth(
        self, target_tags: Set[str], boundary_tags: Set[str] = frozenset()
    ) -> int:
        """Return the depth of the nearest matching open element, or 0 if none is in scope."""
        if self._open[-1].tag in target_tags:
            return len(self._open) - 1
        depth = max(
            [self._depths[tag][-1] for tag in self._depths.keys() & target_tags],
            default=0,
        )
        return (
            0
            if depth and boundary_tags and self._depth(boundary_tags) > depth
            else depth
        )
