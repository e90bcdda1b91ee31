"""Render web pages as plain text, preserving their layout.

All visible text is kept, including navigation. Blocks start on a new line, paragraphs are separated
by a blank line, list items get a marker and indentation, and table cells are padded into columns.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, repeat

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetloom.llm.batches import as_strings, add_arrow_columns
from fleetloom.llm.html_tree import (
    BLOCKS,
    LISTS,
    PARAGRAPHS,
    PREFORMATTED,
    Element,
    parse,
)

# Maximum padded width of a cell and of a row. Wider content shifts later cells to the right.
MAX_COLUMN_WIDTH, MAX_TABLE_WIDTH = 60, 400
_MAX_SPAN, _GUTTER = 100, 2
_WHITE_SPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")


def extract_text(df: DataFrame, *, html: str = "html") -> DataFrame:
    """Add ``title`` and ``text`` columns with each page's title and full visible text.

    Excludes scripts, styles, templates, embedded media and their fallbacks, closed dialogs, and
    content hidden by the ``hidden`` attribute or an inline ``display`` or ``visibility`` style.
    Stylesheets are not applied. Malformed markup is repaired as in a browser.

    Null or empty pages yield empty text and a null title. The title is also null if the page has
    none. Duplicate rows get the same text, and an empty DataFrame stays empty. No shuffle is
    required.
    """

    def render_batch(pages: pa.Array) -> list:
        return list(zip(*map(render, as_strings(pages))))

    return add_arrow_columns(
        df, [html], "title string, text string", lambda: render_batch
    )


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    root, title = parse(html)
    return title, "\n".join(_TextBox().lines_of(root)).strip("\n")


class _TextBox:
    """Line renderer for one layout box: a page, list item, blockquote or table cell."""

    def __init__(self, preformatted: bool = False, in_list: bool = False):
        self._preformatted = preformatted
        self._in_list = in_list
        self._lines = []
        self._inline = []
        self._spaced = False
        self._numbers: Iterator[int | None] = repeat(None)

    def lines_of(self, element: Element) -> list[str]:
        self._add_all(element.children)
        self._end_line()
        return self._lines

    def _add_all(self, nodes: list) -> None:
        for node in nodes:
            if isinstance(node, str):
                self._inline.append(node)
            elif node.tag == "br":
                self._end_line(even_if_empty=True)
            elif node.tag in BLOCKS or node.tag == "option":
                self._add_all(node.strays)
                needs_spacing = node.tag in PARAGRAPHS and not (
                    self._in_list and node.tag in LISTS
                )
                self._end_block(needs_spacing)
                self._add_block(node)
                self._end_block(needs_spacing)
            else:
                self._add_all(node.children)

    def _add_block(self, block: Element) -> None:
        if block.tag in LISTS:
            outer_numbers = self._numbers
            start = _parse_int_attribute(block, "start", 1)
            self._numbers = count(start) if block.tag == "ol" else repeat(None)
            self._add_all(block.children)
            self._numbers = outer_numbers
        elif block.tag == "li":
            number = next(self._numbers)
            if number is not None:
                number = _parse_int_attribute(block, "value", number)
                self._numbers = count(number + 1)
            lines = _TextBox(self._preformatted, in_list=True).lines_of(block)
            self._emit(_indent_lines(lines, "- " if number is None else f"{number}. "))
        elif block.tag in ("blockquote", "dd"):
            self._emit(
                _indent_lines(_TextBox(self._preformatted).lines_of(block), "  ")
            )
        elif block.tag in PREFORMATTED:
            self._emit(_TextBox(preformatted=True).lines_of(block))
        elif block.tag == "table":
            self._emit(_render_table(block))
        else:
            self._add_all(block.children)

    def _end_line(self, even_if_empty: bool = False) -> None:
        text, self._inline = "".join(self._inline), []
        if not self._preformatted:
            text = _WHITE_SPACE.sub(" ", text).strip(" ")
        if text or even_if_empty:
            self._emit(text.replace("\xa0", " ").removesuffix("\n").split("\n"))

    def _end_block(self, needs_spacing: bool) -> None:
        if self._inline:
            self._end_line()
        self._spaced |= needs_spacing

    def _emit(self, lines: list[str]) -> None:
        if lines:
            if self._spaced and self._lines and self._lines[-1] and lines[0].strip(" "):
                self._lines.append("")
            self._lines += (line.rstrip(" ") for line in lines)
            self._spaced = False


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*([-+]?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _indent_lines(lines: list[str], marker: str) -> list[str]:
    return [(" " * len(marker) if i else marker) + line for i, line in enumerate(lines)]


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a fixed-width font."""
    if line.isascii():
        return len(line)
    n_wide = sum(unicodedata.east_asian_width(char) in "WF" for char in line)
    return len(line) + n_wide - sum(map(bool, map(unicodedata.combining, line)))


def _render_table(table: Element) -> list[str]:
    lines, rows = [], []
    for child in sorted(
        table.children, key=lambda node: {"thead": 0, "tfoot": 2}.get(node.tag, 1)
    ):
        if child.tag == "caption":
            lines += _TextBox().lines_of(child)
        else:
            rows += _layout_cells(child)
    offsets = _compute_column_offsets(rows)
    for cells in rows:
        fragments = defaultdict(list)
        widths = defaultdict(lambda: -_GUTTER)
        for column, _, cell_lines in cells:
            for line_idx, line in enumerate(cell_lines):
                start = max(offsets[column], widths[line_idx] + _GUTTER)
                fragments[line_idx].append(
                    " " * (start - max(widths[line_idx], 0)) + line
                )
                widths[line_idx] = start + _display_width(line)
        lines += map("".join, fragments.values())
    return lines


def _layout_cells(section: Element) -> list[list[tuple[int, int, list[str]]]]:
    """Return each row's cells as (start column, exclusive end column, lines) tuples."""
    rows, occupied_until = [], {}
    for row_idx, row in enumerate(section.children):
        cells, col = [], 0
        for cell in row.children:
            while occupied_until.get(col, 0) > row_idx:
                col += 1
            colspan, rowspan = (
                min(max(_parse_int_attribute(cell, attr, 1), 1), _MAX_SPAN)
                for attr in ("colspan", "rowspan")
            )
            if rowspan > 1:
                occupied_until.update(
                    dict.fromkeys(range(col, col + colspan), row_idx + rowspan)
                )
            cells.append((col, col + colspan, _TextBox().lines_of(cell)))
            col += colspan
        rows.append(cells)
    return rows


def _compute_column_offsets(
    rows: list[list[tuple[int, int, list[str]]]],
) -> dict[int, int]:
    """Compute column start offsets so that each cell ends before the next column begins."""
    cells_by_end = defaultdict(list)
    for cells in rows:
        for start, stop, lines in cells:
            cells_by_end.setdefault(start, [])
            if width := max(map(_display_width, lines), default=0):
                cells_by_end[stop].append(
                    (start, min(width, MAX_COLUMN_WIDTH) + _GUTTER)
                )
    offsets, offset = {}, 0
    for column in sorted(cells_by_end):
        required = max(
            (offsets[start] + width for start, width in cells_by_end[column]), default=0
        )
        offsets[column] = offset = min(max(offset, required), MAX_TABLE_WIDTH)
    return offsets
