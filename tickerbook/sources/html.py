"""Extracting the member-list tables from landed page bodies.

The parsing runs in Python workers through ``mapInArrow``: each page body is
parsed once with the standard library's ``html.parser`` and every kept row of
the two wanted tables comes out as one output row. The header grid (rowspan
and colspan) is flattened in the same pass and carried on every row as the
``columns`` array, so zipping data rows with their headers needs no join.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import count, repeat, takewhile

import pyarrow as pa

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.functions.text import UNICODE_WHITESPACE, snake_case

# The parser ships to the Python workers by value, so they need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLE_IDS = ("constituents", "changes")

# The largest spans that HTML knows.
MOST_COLUMNS, MOST_ROWS = 1000, 65534

ROWS_SCHEMA = "page_id bigint, table_id string, row_no int, kind string, cells array<string>, columns array<string>"

_ARROW_SCHEMA = pa.schema(
    [
        pa.field("page_id", pa.int64()),
        pa.field("table_id", pa.string()),
        pa.field("row_no", pa.int32()),
        pa.field("kind", pa.string()),
        pa.field("cells", pa.list_(pa.string())),
        pa.field("columns", pa.list_(pa.string())),
    ]
)


class _Cell:
    __slots__ = ("tag", "parts", "rowspan", "colspan")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.parts: list[str] = []
        self.rowspan = _span(attrs.get("rowspan"), MOST_ROWS)
        self.colspan = _span(attrs.get("colspan"), MOST_COLUMNS)

    @property
    def text(self) -> str:
        return "".join(self.parts).strip(UNICODE_WHITESPACE)


def _span(value: str | None, most: int) -> int:
    """How many columns or rows a cell covers: the digits that its attribute starts with, at least 1 and at most ``most``."""
    digits = re.match(r"[ \t\n\f\r]*([0-9]{1,9})", value or "")
    return min(max(1, int(digits[1])), most) if digits else 1


class _TableParser(HTMLParser):
    """Collects the rows of the first table with each wanted id.

    Rows of tables nested inside a wanted table are not rows of it, but their
    text belongs to the enclosing cell. Omitted ``</td>`` and ``</tr>`` close
    when the next cell, row or the table itself starts or ends.
    """

    def __init__(self, wanted: tuple[str, ...]):
        super().__init__(convert_charrefs=True)
        self.wanted = set(wanted)
        self.tables: dict[str, list[list[_Cell]]] = {}
        self.depth = 0
        self.active: str | None = None
        self.active_depth = 0
        self.row: list[_Cell] | None = None
        self.cell: _Cell | None = None

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        if tag == "table":
            self.depth += 1
            table_id = attrs.get("id")
            if self.active is None and table_id in self.wanted and table_id not in self.tables:
                self.active = table_id
                self.active_depth = self.depth
                self.tables[table_id] = []
            return
        if self.active is None or self.depth != self.active_depth:
            return
        if tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = []
            self.cell = _Cell(tag, attrs)
        elif tag in ("tbody", "thead", "tfoot"):
            self._close_row()

    def handle_endtag(self, tag):
        if tag == "table":
            if self.active is not None and self.depth == self.active_depth:
                self._close_row()
                self.active = None
            self.depth = max(0, self.depth - 1)
            return
        if self.active is None or self.depth != self.active_depth:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.parts.append(data)

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append(self.cell)
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None and self.active is not None:
            self.tables[self.active].append(self.row)
        self.row = None


def _column_names(header: list[list[_Cell]]) -> list[str]:
    """One name per column of a header: the different texts above it, from the top, joined by a space.

    A column remembers its texts and the first row in which it is free again.
    """
    texts: defaultdict[int, dict[str, None]] = defaultdict(dict)
    free_from: defaultdict[int, int] = defaultdict(int)
    for number, cells in enumerate(header):
        for cell in cells:
            left = next(column for column in count() if free_from[column] <= number)
            for column in range(left, left + cell.colspan):
                texts[column][cell.text] = None
                free_from[column] = number + cell.rowspan
    return [" ".join(texts[column]) for column in range(max(texts, default=-1) + 1)]


def parse_tables(html: str | None, wanted: tuple[str, ...] = TABLE_IDS) -> list[tuple[str, int, str, list[str], list[str]]]:
    """Kept rows of the wanted tables: ``(table_id, row_no, kind, cells, columns)``.

    Leading rows holding any ``th`` are header rows (all their cells); every
    later row holding a ``td`` is a data row (its ``td`` cells only); other
    rows are dropped. ``columns`` is the flattened raw header text per position.
    """
    if not html:
        return []
    parser = _TableParser(wanted)
    parser.feed(html)
    parser.close()
    parser._close_row()
    found = []
    for table_id, rows in sorted(parser.tables.items(), key=lambda table: wanted.index(table[0])):
        header = list(takewhile(lambda row: any(cell.tag == "th" for cell in row), rows))
        data = ([cell for cell in row if cell.tag == "td"] for row in rows[len(header) :])
        kept = [*zip(repeat("header"), header), *zip(repeat("data"), filter(None, data))]
        columns = _column_names(header)
        found += [(table_id, i, kind, [cell.text for cell in row], columns) for i, (kind, row) in enumerate(kept)]
    return found


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("page_id").to_pylist()
        bodies = batch.column("html").to_pylist()
        rows = {name: [] for name in _ARROW_SCHEMA.names}
        for page_id, body in zip(ids, bodies):
            for table_id, row_no, kind, cells, columns in parse_tables(body):
                rows["page_id"].append(page_id)
                rows["table_id"].append(table_id)
                rows["row_no"].append(row_no)
                rows["kind"].append(kind)
                rows["cells"].append(cells)
                rows["columns"].append(columns)
        yield pa.RecordBatch.from_pydict(rows, schema=_ARROW_SCHEMA)


def table_rows(pages: DataFrame) -> DataFrame:
    """Every kept row of the wanted tables in status-200 page bodies.

    Columns: ``page_id, table_id, row_no, kind, cells, columns``.
    """
    bodies = pages.where((F.col("status") == 200) & F.col("html").isNotNull()).select("page_id", "html")
    return bodies.mapInArrow(_parse_batches, ROWS_SCHEMA)


def header_positions(rows: DataFrame) -> DataFrame:
    """One snake-case column name per header position of each extracted table."""
    first_header = rows.where((F.col("kind") == "header") & (F.col("row_no") == 0))
    return first_header.select("page_id", "table_id", F.posexplode("columns").alias("position", "raw")).select(
        "page_id", "table_id", F.col("position").cast("int").alias("position"), snake_case("raw").alias("header")
    )


def table_records(rows: DataFrame) -> DataFrame:
    """Data rows zipped with their headers into ``record`` maps.

    Rows whose width differs from the header are dropped; a table without a
    header gives no records; a repeated header name keeps the later cell.
    """
    data = rows.where((F.col("kind") == "data") & (F.size("columns") > 0) & (F.size("cells") == F.size("columns")))
    names = F.transform("columns", lambda c: snake_case(c))
    keep = F.expr(
        "filter(sequence(0, size(columns) - 1), i -> NOT array_contains(slice(_names, i + 2, size(columns)), _names[i]))"
    )
    zipped = data.withColumn("_names", names).withColumn("_keep", keep)
    record = F.map_from_arrays(
        F.transform("_keep", lambda i: F.col("_names")[i]),
        F.transform("_keep", lambda i: F.col("cells")[i]),
    )
    return zipped.select("page_id", "table_id", "row_no", record.alias("record"))
