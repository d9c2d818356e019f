"""Recognizing the columns of a page's tables by the values they hold, whatever their headers say."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.functions.text import strip_ws
from tickerbook.sources.html import header_positions

#: The text columns that a page's table can hold, by the table's id.
KNOWN_COLUMNS = {
    "constituents": ["symbol", "security", "gics_sector", "gics_sub_industry", "headquarters_location", "date_added", "cik", "founded"],
    "changes": ["effective_date", "added_ticker", "added_security", "removed_ticker", "removed_security", "reason"],
}

MATCHED = "page_id long, table_id string, position int, matched_column string, score long"


def assign(scores: list[dict[str, int]]) -> list[tuple[str | None, int]]:
    """For each position the column it gets when the scores' sum is greatest, and its score there.

    Each column is given once at most. A position gets none if its score would be
    0, or if another way to reach the same sum gives it something else. Sets of
    columns given so far are bits of a number; best sums are built from both ends.
    """
    columns = sorted({column for row in scores for column in row})
    choices = [[(0, None, 0), *((1 << columns.index(c), c, n) for c, n in row.items() if n > 0)] for row in scores]
    before, after = [{0: 0}], [{}]
    for options in choices:
        reached: dict[int, int] = {}
        for given, total in before[-1].items():
            for bit, _, score in options:
                if not given & bit:
                    reached[given | bit] = max(reached.get(given | bit, 0), total + score)
        before.append(reached)
    rest = dict.fromkeys(range(1 << len(columns)), 0)
    after = [rest]
    for options in reversed(choices):
        rest = {given: max(score + rest[given | bit] for bit, _, score in options if not given & bit) for given in rest}
        after.append(rest)
    best, found = after[-1][0], []
    for options, given_before, rest in zip(choices, before, after[-2::-1]):
        ways = {
            (column, score)
            for bit, column, score in options
            for given, total in given_before.items()
            if not given & bit and total + score + rest[given | bit] == best
        }
        found.append(ways.pop() if len(ways) == 1 else (None, 0))
    return found


def _assign_rows(batches):
    for batch in batches:
        rows = {field.split()[0]: [] for field in MATCHED.split(", ")}
        for table in batch.to_pylist():
            positions = sorted({s["position"] for s in table["scores"]})
            scores = [{s["column"]: s["n"] for s in table["scores"] if s["position"] == p} for p in positions]
            for position, (column, score) in zip(positions, assign(scores)):
                for name, value in zip(rows, (table["page_id"], table["table_id"], position, column, score)):
                    rows[name].append(value)
        kinds = (pa.int64(), pa.string(), pa.int32(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(rows.values(), kinds)], list(rows))


def match_page_columns(rows: DataFrame, companies: DataFrame, changes: DataFrame) -> DataFrame:
    """Each header position of the pages' tables with the known column whose stored values it shares most.

    ``rows`` are the tables' extracted rows. A position and a known column score
    one for each different text that both hold.
    """
    known = [
        stored.select(F.lit(table).alias("table_id"), F.explode(F.array(*[F.struct(F.lit(c).alias("column"), strip_ws(c).alias("text")) for c in KNOWN_COLUMNS[table]])).alias("_v"))
        for table, stored in (("constituents", companies), ("changes", changes))
    ]
    values = known[0].union(known[1]).select("table_id", "_v.*").where("text != ''").distinct()
    whole = rows.where((F.col("kind") == "data") & (F.size("cells") == F.size("columns")))
    texts = whole.select("page_id", "table_id", F.posexplode("cells").alias("position", "cell")).select(
        "page_id", "table_id", "position", strip_ws("cell").alias("text")
    )
    # Pages repeat each other's texts, so equal ones are merged before the join.
    scores = texts.where("text != ''").distinct().join(values, ["table_id", "text"]).groupBy("page_id", "table_id", "position", "column").agg(F.count("*").alias("n"))
    tables = scores.groupBy("page_id", "table_id").agg(F.collect_list(F.struct("position", "column", "n")).alias("scores"))
    matched = tables.mapInArrow(_assign_rows, MATCHED)
    return header_positions(rows).join(matched, ["page_id", "table_id", "position"], "left").select(
        "page_id", "table_id", "position", "header", "matched_column", F.coalesce("score", F.lit(0)).cast("long").alias("score")
    )
