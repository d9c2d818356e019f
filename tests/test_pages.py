"""Member-list pages: choosing changed responses and extracting their tables.

Every page body and company here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

from tickerbook.sources import html
from tickerbook.sources.pages import changed_snapshots
from tickerbook.schemas import PAGE_SNAPSHOTS, REFRESH_STATE

CHANGES_TABLE = """
<table id="changes">
  <tr><th rowspan="2">Effective Date</th><th colspan="2">Added</th><th colspan="2">Removed</th><th rowspan="2">Reason</th></tr>
  <tr><th>Ticker</th><th>Security</th><th>Ticker</th><th>Security</th></tr>
  <tr><td>January 8, 2024</td><td> BBB </td><td><a href="#">B &amp; Co</a></td><td>CCC</td><td>C Inc.</td><td>Size</td></tr>
  <tr><td>January 11, 2024</td><td></td><td></td><td>DDD</td><td>D Inc.</td><td>Merger</td></tr>
  <tr><td>XXX</td><td>too short</td></tr>
</table>
"""

CONSTITUENTS_TABLE = """
<table class="box"><tr><td>unrelated</td></tr></table>
<table id="constituents">
<tr><th>Symbol</th><th>Security</th><th>GICS Sector</th><th>GICS Sub-Industry</th><th>Headquarters Location</th><th>Date added</th><th>CIK</th><th>Founded</th>
<tr><td><a href="/q/AAA">AAA</a><td>Alpha<sup>[1]</sup><td>Energy<td>Oil<td>Town, State<td>2020-01-02<td>0000000001<td>2013 (1888)
<tr><td>BB.B</td><td>Beta <table><tr><td>inner</td></tr></table></td><td>Energy</td><td>Gas</td><td>City, State</td><td></td><td>0000000002</td><td>1901</td></tr>
</table>
"""


def test_rows_headers_and_records_of_the_changes_table():
    rows = html.parse_tables(CHANGES_TABLE)
    kinds = [(table, no, kind) for table, no, kind, _, _ in rows]
    assert kinds == [("changes", 0, "header"), ("changes", 1, "header"), ("changes", 2, "data"), ("changes", 3, "data"), ("changes", 4, "data")]
    columns = rows[0][4]
    assert columns == ["Effective Date", "Added Ticker", "Added Security", "Removed Ticker", "Removed Security", "Reason"]
    assert rows[2][3] == ["January 8, 2024", "BBB", "B & Co", "CCC", "C Inc.", "Size"]
    assert rows[4][3] == ["XXX", "too short"]


def test_omitted_closing_tags_and_nested_tables():
    rows = html.parse_tables(CONSTITUENTS_TABLE)
    data = [cells for _, _, kind, cells, _ in rows if kind == "data"]
    assert data[0] == ["AAA", "Alpha[1]", "Energy", "Oil", "Town, State", "2020-01-02", "0000000001", "2013 (1888)"]
    assert data[1][0] == "BB.B" and data[1][1] == "Beta inner" and len(data[1]) == 8


def test_missing_table_gives_no_rows():
    assert html.parse_tables("<html><body><table id='other'><tr><td>x</td></tr></table></body></html>") == []
    assert html.parse_tables(None) == []


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_SNAPSHOTS)


def test_records_drop_rows_of_the_wrong_width(spark):
    pages = _pages(spark, [(1, "u", dt.datetime(2024, 1, 2), 200, dt.datetime(2024, 1, 1), CHANGES_TABLE + CONSTITUENTS_TABLE)])
    rows = html.table_rows(pages)
    headers = {r["position"]: r["header"] for r in html.header_positions(rows).where("table_id = 'changes'").collect()}
    assert [headers[i] for i in range(6)] == ["effective_date", "added_ticker", "added_security", "removed_ticker", "removed_security", "reason"]
    records = html.table_records(rows).where("table_id = 'changes'").orderBy("row_no").collect()
    assert [r["row_no"] for r in records] == [2, 3]
    assert records[0]["record"]["added_security"] == "B & Co"
    assert records[1]["record"]["added_ticker"] == ""


def test_repeated_header_name_keeps_the_later_cell(spark):
    body = "<table id='changes'><tr><th>A</th><th>A</th></tr><tr><td>1</td><td>2</td></tr></table>"
    rows = html.table_rows(_pages(spark, [(1, "u", dt.datetime(2024, 1, 2), 200, None, body)]))
    assert html.table_records(rows).first()["record"] == {"a": "2"}


def test_changed_snapshots_skips_304_errors_and_stale_copies(spark):
    t = dt.datetime
    pages = _pages(
        spark,
        [
            (1, "u", t(2024, 1, 1), 304, None, None),
            (2, "u", t(2024, 1, 2), 500, None, "<h1>Error</h1>"),
            (3, "u", t(2024, 1, 3), 200, t(2023, 6, 1), "<p>stale</p>"),
            (4, "u", t(2024, 1, 4), 200, t(2024, 1, 3), "<p>new</p>"),
            (5, "v", t(2024, 1, 4), 200, t(2023, 1, 1), "<p>old</p>"),
        ],
    )
    markers = spark.createDataFrame([("u", t(2023, 12, 1)), ("v", t(2023, 12, 1))], REFRESH_STATE)
    got = changed_snapshots(pages, markers).collect()
    assert [(r["url"], r["page_id"]) for r in got] == [("u", 4)]


def test_a_table_whose_write_stopped_is_not_there(spark, tmp_path):
    from tickerbook.sources.store import exists

    (tmp_path / "table" / "_temporary").mkdir(parents=True)
    assert not exists(spark, str(tmp_path / "table")) and not exists(spark, str(tmp_path / "none"))
    spark.range(0).write.mode("overwrite").parquet(str(tmp_path / "table"))
    assert exists(spark, str(tmp_path / "table"))


def test_range_dates_are_coerced(spark):
    from tickerbook.functions.dates import coerce_range_dates

    rows = spark.createDataFrame([("2024-01-02", "not a date"), (None, "2024-01-05")], "first_date string, last_date string")
    got = coerce_range_dates(rows).collect()
    assert got[0]["first_date"] == dt.datetime(2024, 1, 2) and got[0]["last_date"] is None
    assert got[1]["first_date"] is None and got[1]["last_date"] == dt.datetime(2024, 1, 5)


def test_header_columns_skip_places_taken_from_above():
    page = (
        '<table id="changes"><tr><th rowspan=2>A<th colspan=2>B<th rowspan=3>C'
        "<tr><th>x<th>B<tr><th>deep<th>y<th><table><tr><td>in</table>z<tr><td>1<td>2<td>3<td>4</table>"
    )
    rows = html.parse_tables(page)
    assert rows[0][4] == ["A deep", "B x y", "B inz", "C"]
    assert [r[2] for r in rows] == ["header", "header", "header", "data"]
