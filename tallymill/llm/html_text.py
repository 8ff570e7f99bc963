"""Extract visible text from HTML pages, preserving block, list and table layout as a text browser would."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from tallymill.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    TreeBuilder,
)

# Block elements separated by a blank line, and elements that only need their own line.
_BLANK_LINE_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
_LINE_BREAK_TAGS = BLOCK_TAGS | frozenset("caption option".split())
_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-row".split()
)

_WHITE_SPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_NUMBER = re.compile(r"\s*(-?\d{1,9})(?!\d)")
_CELL_GAP = 2

# Limits on padded cell width and colspan. Wider content is not truncated; it shifts the rest of its row to the right.
_MAX_COLUMN_WIDTH = 80
_MAX_COLUMN_SPAN = 100


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Replace the HTML ``column`` with the page's ``title`` and visible ``text``, without a shuffle.

    Boilerplate is not removed, and malformed markup is repaired rather than rejected. Null HTML yields nulls, a page
    with no visible text yields an empty string, and a page with no title yields a null title. Rows are processed
    independently, and other columns pass through.
    """
    rendered = arrow_udf(_render_pages, "title string, text string")(
        col(column).cast("string")
    )
    nested_df = pages.select(struct("*").alias("row"), rendered.alias("page"))
    row = (
        col("row")
        .withField("title", col("page.title"))
        .withField("text", col("page.text"))
    )
    return (
        nested_df.select(row.alias("row"))
        .select("row.*")
        .drop(*{column} - {"title", "text"})
    )


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    page = TreeBuilder(html)
    return page.title and " ".join(page.title.split()), _render_nodes(
        page.root.children
    )


def _render_pages(pages: pa.Array) -> pa.Array:
    contents = (page.as_py() for page in pages.cast(pa.large_binary()))
    rendered = [
        None if content is None else render(content.decode(errors="replace"))
        for content in contents
    ]
    return pa.array(rendered, pa.struct({"title": pa.string(), "text": pa.string()}))


class _TextBuilder:
    """Accumulates rendered text. Spaces and line breaks are deferred until the next write so they can be collapsed."""

    def __init__(self, in_item: bool):
        self.parts, self.in_item = [], in_item
        self._breaks, self._space = 0, False

    def add(self, children: list, markers: "_Markers | None" = None) -> None:
        for child in children:
            if isinstance(child, Element):
                self._add_element(child, markers)
            else:
                self._add_text(*child)

    def _add_element(self, element: Element, markers: "_Markers | None") -> None:
        tag, margin = element.tag, self._margin(element)
        self._breaks = max(self._breaks, margin)
        if tag == "br":
            self._breaks += 1
        elif tag == "table":
            self._write(_render_table(element))
        elif tag == "li" and margin:
            self._write(
                _indent(
                    _render_nodes(element.children, True),
                    markers.next(element) if markers else "* ",
                )
            )
        elif tag in ("blockquote", "dd") and margin:
            self._write(_indent(_render_nodes(element.children), "  "))
        else:
            self.add(
                element.children, _Markers(element) if tag in LIST_TAGS else markers
            )
        self._breaks = max(self._breaks, margin)
        self._space |= element.display == "table-cell"

    def _margin(self, element: Element) -> int:
        """Return the number of line breaks required before and after the element."""
        if not (
            element.display in _BLOCK_DISPLAYS
            if element.display
            else element.tag in _LINE_BREAK_TAGS
        ):
            return 0
        return (
            2
            if element.tag in _BLANK_LINE_TAGS
            and not (self.in_item and element.tag in LIST_TAGS)
            else 1
        )

    def _add_text(self, text: str, white_space: str) -> None:
        preserve_spaces = white_space in ("break-spaces", "pre", "pre-wrap")
        for i, line in enumerate(
            text.split("\n") if preserve_spaces or white_space == "pre-line" else [text]
        ):
            self._breaks += i > 0
            if preserve_spaces:
                self._write(line)
            else:
                line = _WHITE_SPACE.sub(" ", line)
                self._space |= line.startswith(" ")
                self._write(line.strip(" "))
                self._space |= line.endswith(" ")

    def _write(self, text: str) -> None:
        if text:
            if self.parts:
                self.parts.append("\n" * self._breaks or " " * self._space)
            self.parts.append(text)
            self._breaks, self._space = 0, False


class _Markers:
    """Generates the item markers (bullets or numbers) for one list."""

    def __init__(self, element: Element):
        self.ordered = element.tag == "ol"
        self.step = -1 if "reversed" in element.attributes else 1
        self.number = _get_int_attribute(
            element,
            "start",
            1 if self.step > 0 else len(list(_iter_child_elements(element, {"li"}))),
        )

    def next(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return f"{number}. " if self.ordered else "* "


def _render_nodes(children: list, in_item: bool = False) -> str:
    builder = _TextBuilder(in_item)
    builder.add(children)
    return "".join(builder.parts)


def _indent(text: str, marker: str) -> str:
    return text and marker + re.sub(r"\n(?!\n)", "\n" + " " * len(marker), text)


def _render_table(table: Element) -> str:
    """Render a table as aligned columns, preceded by its caption and any other content outside the cells."""
    groups = list(_iter_child_elements(table, ROW_GROUP_TAGS))
    groups.sort(key=lambda group: ("thead", "tbody", "tfoot").index(group.tag))
    containers = [
        table,
        *groups,
        *(row for group in groups for row in _iter_child_elements(group, {"tr"})),
    ]
    grid_tags = ROW_GROUP_TAGS | CELL_TAGS | {"tr"}
    non_grid_nodes = [
        child
        for parent in containers
        for child in parent.children
        if getattr(child, "tag", None) not in grid_tags
    ]
    rows = [row for group in groups for row in _iter_grid_rows(group)]
    offsets = _compute_column_offsets([cell for row in rows for cell in row])
    lines = [preamble] if (preamble := _render_nodes(non_grid_nodes)) else []
    for row in rows:
        for segments in zip_longest(
            *(cell_lines for _, _, cell_lines in row), fillvalue=""
        ):
            parts, width = [], -_CELL_GAP
            for (start_col, _, _), segment in zip(row, segments):
                if segment:
                    start = max(offsets[start_col], width + _CELL_GAP)
                    parts.append(" " * (start - max(width, 0)) + segment)
                    width = start + _display_width(segment)
            lines.append("".join(parts))
    return "\n".join(lines)


def _iter_grid_rows(group: Element) -> Iterator[list[tuple[int, int, list[str]]]]:
    """Yield each row's non-empty cells as ``(start column, exclusive end column, lines)`` tuples."""
    occupied_until = {}
    for row_index, row in enumerate(_iter_child_elements(group, {"tr"})):
        cells, start_col = [], 0
        for cell in _iter_child_elements(row, CELL_TAGS):
            while occupied_until.get(start_col, 0) > row_index:
                start_col += 1
            end_col = start_col + min(
                max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMN_SPAN
            )
            rowspan = _get_int_attribute(cell, "rowspan", 1) or len(group.children)
            occupied_until.update(
                dict.fromkeys(range(start_col, end_col), row_index + rowspan)
            )
            if text := _render_nodes(cell.children):
                cells.append((start_col, end_col, text.split("\n")))
            start_col = end_col
        yield cells


def _compute_column_offsets(cells: list[tuple[int, int, list[str]]]) -> list[int]:
    """Return each column's start offset, leaving room for every cell before the next column begins."""
    offsets = [0]
    for start_col, end_col, lines in sorted(cells, key=lambda cell: cell[1]):
        offsets.extend([offsets[-1]] * (end_col + 1 - len(offsets)))
        offsets[end_col] = max(
            offsets[end_col],
            offsets[start_col]
            + min(max(map(_display_width, lines)), _MAX_COLUMN_WIDTH)
            + _CELL_GAP,
        )
    return offsets


def _display_width(text: str) -> int:
    """Return the width in terminal columns: two for wide East Asian characters, zero for combining marks."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _iter_child_elements(parent: Element, tags: frozenset | set) -> Iterator[Element]:
    return (
        child
        for child in parent.children
        if isinstance(child, Element) and child.tag in tags
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute) or "")
    return int(match[1]) if match else default
