"""Extract the visible text from HTML pages, using a text-browser style layout."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame

from liftgate.llm.batches import with_text_columns
from liftgate.llm.html_styles import MatchState, StyleSheet, Viewport, make_style_key_fn
from liftgate.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    TABLE_PARTS,
    Element,
    parse_html,
    tags,
)

COLUMN_GAP = 2

# Maximum spans allowed by the HTML standard.
_SPAN_LIMITS = {"colspan": 1000, "rowspan": 65_534}

# Tags grouped by how the default browser style sheet renders them.
_NON_RENDERED_TAGS = tags(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript object rp script "
    "style template title video"
)
_BLANK_LINE_TAGS = HEADINGS | tags("blockquote dl figure hr listing p pre table xmp")
_LINE_BREAK_TAGS = BLOCKS | TABLE_PARTS | tags("option textarea")
_PREFORMATTED_TAGS = tags("listing pre textarea xmp")
_INDENTED_TAGS = tags("blockquote dd")

# CSS ``display`` values treated as block-level and as inline, respectively.
_BLOCK_DISPLAYS = tags("block flex flow-root grid list-item table table-row")
_INLINE_DISPLAYS = tags(
    "contents inline inline-block inline-flex inline-grid table-cell"
)
_VISIBLE_VALUES = tags("initial visible")

_ZERO = re.compile(r"(?:0++\.?0*+|\.0++)[a-z%]*+")
_RELATIVE_SIZE = re.compile(r"[\d.]++(?:em|ex|ch|%)|inherit|larger|smaller|unset")
_WHITE_SPACE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")


class Screen(NamedTuple):
    """Page layout settings. The three limits only reduce whitespace and never drop text.

    Attributes:
        viewport: Viewport size used to evaluate media queries.
        column_width: Maximum column width, so that one wide cell cannot add padding to every row.
        table_width: Maximum alignment offset. Cells starting beyond it are appended unaligned.
        nesting: Maximum depth to which lists, block quotes and tables are indented or aligned.
    """

    viewport: Viewport = Viewport()
    column_width: int = 60
    table_width: int = 400
    nesting: int = 32


DESKTOP = Screen()


def extract_text(
    pages: DataFrame, html: str = "html", screen: Screen = DESKTOP
) -> DataFrame:
    """Add each page's ``title`` and visible ``text`` as columns, without a shuffle.

    Paragraphs, headings, lists and tables are separated by blank lines, and other blocks by line
    breaks. List items are bulleted or numbered and indented by depth, table cells are aligned in
    columns, and whitespace is preserved in preformatted text.

    Non-rendered elements such as scripts and styles are excluded, as is content hidden by the
    ``hidden`` attribute, a closed ``details`` or the page's own CSS. That CSS can also switch
    elements between block and inline layout; external style sheets are not fetched. Malformed
    markup and arbitrarily deep nesting are supported. A null or empty page yields empty text, and
    a missing title yields null.

    Pages are not truncated, duplicate rows are processed independently, and empty input produces
    empty output.
    """

    def extract_batch(raw_pages: list[bytes]) -> dict[str, object]:
        decoded = (raw_page.decode(errors="replace") for raw_page in raw_pages)
        titles, texts = zip(*(render_page(page, screen) for page in decoded))
        return {"title": titles, "text": texts}

    return with_text_columns(pages, extract_batch, "title string, text string", html)


def render_page(html: str, screen: Screen = DESKTOP) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    body = parse_html(html, make_style_key_fn(html))
    texts_by_tag = {"title": [], "style": []}
    for element in body.find_all(texts_by_tag.keys(), skipped={"svg", "template"}):
        if screen.viewport.matches(element.attributes.get("media", "")):
            texts_by_tag[element.tag].append("".join(element.children))
    sheet = StyleSheet("".join(texts_by_tag["style"]), screen.viewport)
    match_state = MatchState()
    # Always render html and body: pages that hide them rely on a script to unhide them.
    for root in Element("html", {}, []), body:
        _, match_state = sheet.cascade(root, match_state)
    layout = _FlowLayout(sheet, screen)
    stack = [layout.add_children(body, _InheritedStyle(match_state))]
    while stack:
        if subgenerator := next(stack[-1], None):
            stack.append(subgenerator)
        else:
            stack.pop()
    return (
        _collapse_whitespace(texts_by_tag["title"][0])
        if texts_by_tag["title"]
        else None
    ), "\n".join(layout.finish())


def _collapse_whitespace(text: str) -> str:
    return _WHITE_SPACE.sub(" ", text).strip(" ")


class _InheritedStyle(NamedTuple):
    """Style state inherited by an element's children, plus its own CSS ``display`` value."""

    matched: MatchState
    display: str | None = None
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    has_size: bool = True


class _Cell(NamedTuple):
    """A table cell's rendered lines and its half-open column range ``[first, end)``."""

    first: int
    end: int
    lines: list[str]


class _FlowLayout:
    """Line layout for a single box: the page, a list item, a block quote or a table cell.

    Tree traversal methods are generators that yield nested calls instead of recursing.
    :func:`render_page` runs them on an explicit stack (a trampoline) to avoid the recursion limit.
    """

    def __init__(self, sheet: StyleSheet, screen: Screen) -> None:
        self._sheet, self._screen = sheet, screen
        self._lines: list[str] = []
        self._pieces: list[str] = []

    def finish(self) -> list[str]:
        """Flush pending text and return the lines, without leading or trailing blank lines."""
        self._end_line()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def add_children(self, parent: Element, inherited: _InheritedStyle) -> Iterator:
        """Lay out an element's children."""
        step = -1 if "reversed" in parent.attributes else 1
        item_number = _list_start_number(parent) if parent.tag == "ol" else 0
        for child in _visible_children(parent):
            if isinstance(child, str):
                self._add_text(child, inherited)
            elif (style := self._style(child, inherited)) is None:
                continue
            elif child.tag == "li" and style.display not in _INLINE_DISPLAYS:
                item_number = _parse_int_attribute(child, "value", item_number)
                yield self._add_box(
                    child, style, f"{item_number}. " if parent.tag == "ol" else "- "
                )
                item_number += step
            else:
                yield self._add_element(child, style)

    def _add_element(self, element: Element, style: _InheritedStyle) -> Iterator:
        tag = element.tag
        if tag == "br":
            self._end_line(blank_after=not self._pieces)
        elif style.display in _INLINE_DISPLAYS and tag in BLOCKS and tag != "table":
            # Use spaces in place of the margins that would separate these boxes in a browser.
            self._add_text(" ", style)
            yield self.add_children(element, style)
            self._add_text(" ", style)
        elif tag not in _LINE_BREAK_TAGS and style.display not in _BLOCK_DISPLAYS:
            yield self.add_children(element, style)
        else:
            needs_blank_line = (
                tag in _BLANK_LINE_TAGS or tag in LISTS and not style.in_list
            )
            self._end_line(needs_blank_line)
            if tag == "table":
                yield self._add_table(element, style)
            elif tag in _INDENTED_TAGS:
                yield self._add_box(element, style, "  ")
            else:
                content_style = style._replace(in_list=True) if tag in LISTS else style
                yield self.add_children(element, content_style)
            self._end_line(needs_blank_line)

    def _add_text(self, text: str, inherited: _InheritedStyle) -> None:
        if not (inherited.visible and inherited.has_size):
            text = " "
        if inherited.preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self._end_line()
        else:
            text = _WHITE_SPACE.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def _add_box(
        self, element: Element, style: _InheritedStyle, marker: str
    ) -> Iterator:
        """Lay out an element with ``marker`` on its first line and a matching hanging indent."""
        self._end_line()
        if self._screen.nesting == 0:
            self._add_text(marker, style)
            yield self.add_children(element, style)
            self._end_line()
            return
        yield (box_layout := self._inner()).add_children(element, style)
        for line in box_layout.finish():
            self._lines.append(line and marker + line)
            marker = " " * len(marker)

    def _add_table(self, table: Element, style: _InheritedStyle) -> Iterator:
        row_tags = ROW_GROUPS | {"tr"}
        non_row_nodes = [
            node
            for node in table.children
            if isinstance(node, str) or node.tag not in row_tags
        ]
        yield self.add_children(table._replace(children=non_row_nodes), style)
        self._end_line()
        visible_parts = self._shown(table, style, row_tags)
        sorted_parts = sorted(
            visible_parts,
            key=lambda part: (part[0].tag != "thead", part[0].tag == "tfoot"),
        )
        rows, rowspan_ends = [], {}
        for part, part_style in sorted_parts:
            styled_rows = [(part, part_style)]
            if part.tag in ROW_GROUPS:
                styled_rows = self._shown(part, part_style, {"tr"})
                rowspan_ends = {}
            for row, row_style in styled_rows:
                yield self._add_row(row, row_style, rows, rowspan_ends)
        self._lines += _align_table_rows(rows, self._screen)

    def _add_row(
        self,
        row: Element,
        style: _InheritedStyle,
        rows: list[list[_Cell]],
        rowspan_ends: dict[int, int],
    ) -> Iterator:
        """Append the row's cells to ``rows``, skipping columns occupied by an earlier rowspan."""
        row_index, column = len(rows), 0
        rows.append([])
        for cell, cell_style in self._shown(row, style, CELLS):
            if self._screen.nesting == 0:
                yield self.add_children(cell, cell_style)
                self._pieces += [" " * COLUMN_GAP] * bool(self._pieces)
                continue
            while rowspan_ends.get(column, 0) > row_index:
                column += 1
            end = column + _span(cell, "colspan")
            if (rowspan := _span(cell, "rowspan")) > 1:
                rowspan_ends |= dict.fromkeys(range(column, end), row_index + rowspan)
            yield (cell_layout := self._inner()).add_children(cell, cell_style)
            rows[-1].append(_Cell(column, end, cell_layout.finish()))
            column = end
        self._end_line()

    def _shown(
        self, parent: Element, inherited: _InheritedStyle, target_tags: set[str]
    ) -> Iterator[tuple[Element, _InheritedStyle]]:
        """Yield ``(child, style)`` for each displayed child whose tag is in ``target_tags``."""
        for child in parent.children:
            if isinstance(child, Element) and child.tag in target_tags:
                if style := self._style(child, inherited):
                    yield child, style

    def _inner(self) -> _FlowLayout:
        return _FlowLayout(
            self._sheet, self._screen._replace(nesting=self._screen.nesting - 1)
        )

    def _end_line(self, blank_after: bool = False) -> None:
        if self._pieces:
            line = (
                "".join(self._pieces).replace("\xa0", " ").replace("\xad", "").rstrip()
            )
            self._pieces.clear()
            if line or self._lines:
                self._lines.append(line)
        if blank_after and self._lines and self._lines[-1]:
            self._lines.append("")

    def _style(
        self, element: Element, inherited: _InheritedStyle
    ) -> _InheritedStyle | None:
        """Return an element's computed style, or ``None`` if it is not rendered."""
        tag, attributes, _ = element
        if tag in _NON_RENDERED_TAGS or tag == "dialog" and "open" not in attributes:
            return None
        is_styled = self._sheet or "style" in attributes or "hidden" in attributes
        if not (is_styled or tag in _PREFORMATTED_TAGS or inherited.display):
            return inherited
        declarations, match_state = self._sheet.cascade(element, inherited.matched)
        display = declarations.get(
            "display", "none" if "hidden" in attributes else None
        )
        if display == "none" or _ZERO.fullmatch(declarations.get("opacity", "")):
            return None
        font_size = declarations.get("font-size", "inherit")
        inherits_zero_size = not inherited.has_size and _RELATIVE_SIZE.fullmatch(
            font_size
        )
        visibility = declarations.get("visibility", "inherit")
        white_space = declarations.get(
            "white-space", "pre" if tag in _PREFORMATTED_TAGS else "inherit"
        )
        return _InheritedStyle(
            match_state,
            display,
            (
                inherited.visible
                if visibility in ("inherit", "unset")
                else visibility in _VISIBLE_VALUES
            ),
            (
                inherited.preformatted
                if white_space == "inherit"
                else white_space.startswith("pre")
            ),
            inherited.in_list,
            has_size=not (inherits_zero_size or _ZERO.fullmatch(font_size)),
        )


def _visible_children(parent: Element) -> list[Element | str]:
    """Return all children, or only the first ``summary`` for a closed ``details`` element."""
    if parent.tag != "details" or "open" in parent.attributes:
        return parent.children
    elements = (child for child in parent.children if isinstance(child, Element))
    return [child for child in elements if child.tag == "summary"][:1]


def _align_table_rows(rows: list[list[_Cell]], screen: Screen) -> Iterator[str]:
    """Yield aligned table lines, starting each column after the widest cell that precedes it."""
    offsets = [0]
    non_empty_cells = (cell for row in rows for cell in row if cell.lines)
    for first, end, lines in sorted(non_empty_cells, key=lambda cell: cell.end):
        offsets += offsets[-1:] * (end + 1 - len(offsets))
        min_offset = (
            offsets[first]
            + min(max(map(_display_width, lines)), screen.column_width)
            + COLUMN_GAP
        )
        offsets[end] = min(max(offsets[end], min_offset), screen.table_width)
    for row in rows:
        cells = [cell for cell in row if cell.lines]
        for texts in zip_longest(*(cell.lines for cell in cells)):
            fragments, line_width = [], 0
            for cell, text in zip(cells, texts):
                if text:
                    padding = max(
                        offsets[cell.first] - line_width, COLUMN_GAP if fragments else 0
                    )
                    fragments += " " * padding, text
                    line_width += padding + _display_width(text)
            yield "".join(fragments)


def _display_width(text: str) -> int:
    """Return the terminal width: wide East Asian characters count as 2, combining marks as 0."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _list_start_number(ordered_list: Element) -> int:
    n_items = sum(
        isinstance(node, Element) and node.tag == "li" for node in ordered_list.children
    )
    return _parse_int_attribute(
        ordered_list, "start", n_items if "reversed" in ordered_list.attributes else 1
    )


def _span(cell: Element, name: str) -> int:
    """Return a cell's clamped span. A ``rowspan`` of 0 extends to the end of the row group."""
    span = _parse_int_attribute(cell, name, 1)
    limit = _SPAN_LIMITS[name]
    return limit if (name, span) == ("rowspan", 0) else min(max(span, 1), limit)


def _parse_int_attribute(element: Element, name: str, default: int) -> int:
    match = name in element.attributes and re.match(
        r"\s*-?[0-9]{1,9}", element.attributes[name]
    )
    return int(match[0]) if match else default
