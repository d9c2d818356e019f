"""Landed fetches of the member-list pages: picking what changed and loading it.

Pages arrive as a table of landed HTTP responses. A response is applied only
when it is a 200 with a body whose ``Last-Modified`` is later than the marker
stored for its url; the constituents and change-log tables are then replaced
from its body, and the marker advances only after both writes succeed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.schemas import INDEX_CHANGES, INDEX_COMPANIES
from tickerbook.sources.html import table_records, table_rows


def candidate_snapshots(pages: DataFrame) -> DataFrame:
    """Responses that can carry new content: status 200, a body and a Last-Modified."""
    return pages.where(
        (F.col("status") == 200) & F.col("html").isNotNull() & F.col("last_modified").isNotNull()
    )


def changed_snapshots(pages: DataFrame, markers: DataFrame) -> DataFrame:
    """Per url, the newest response later than the stored marker.

    Ties on Last-Modified go to the later fetch, then the larger page id. Urls
    whose responses are all old, 304s or errors give no row. The choice is a
    maximum over a struct, aggregated map-side.
    """
    fresh = candidate_snapshots(pages).join(
        markers.select("url", F.col("last_modified").alias("_marker")), "url", "left"
    ).where(F.col("_marker").isNull() | (F.col("last_modified") > F.col("_marker")))
    best = fresh.groupBy("url").agg(F.max(F.struct("last_modified", "fetched_at", "page_id")).alias("_best"))
    return best.select(
        "url",
        F.col("_best.page_id").alias("page_id"),
        F.col("_best.fetched_at").alias("fetched_at"),
        F.col("_best.last_modified").alias("last_modified"),
    )


def snapshot_tables(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The raw constituents and change-log rows held by page bodies, with their page id."""
    records = table_records(table_rows(pages))
    rec = F.col("record")
    companies = records.where(F.col("table_id") == "constituents").select(
        "page_id",
        *[F.try_element_at(rec, F.lit(f.name)).alias(f.name) if f.name != "registry_date" else F.lit(None).cast("date").alias(f.name) for f in INDEX_COMPANIES.fields],
    )
    changes = records.where(F.col("table_id") == "changes").select(
        "page_id",
        F.col("row_no").cast("bigint").alias("id"),
        *[
            F.try_element_at(rec, F.lit(f.name)).alias(f.name)
            for f in INDEX_CHANGES.fields
            if f.name not in ("id", "date_added")
        ],
        F.lit(None).cast("date").alias("date_added"),
    )
    return companies, changes


def newest_complete(pages: DataFrame) -> DataFrame:
    """Per url, the newest response whose body holds rows of both index tables: ``url, page_id, last_modified``.

    Ties on Last-Modified go to the later fetch, then the larger page id.
    """
    rows = table_rows(candidate_snapshots(pages)).where("kind = 'data'").select("page_id", "table_id").distinct()
    whole = rows.groupBy("page_id").count().where(F.col("count") == 2)
    best = pages.join(whole, "page_id", "left_semi").groupBy("url").agg(
        F.max(F.struct("last_modified", "fetched_at", "page_id")).alias("_best")
    )
    return best.select("url", "_best.page_id", "_best.last_modified")


def index_tables(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The constituents and changes of several pages together, each change with an id of its own."""
    companies, changes = snapshot_tables(pages)
    # Changes are numbered per page.
    return companies.drop("page_id"), changes.withColumn("id", F.xxhash64("page_id", "id")).drop("page_id")
