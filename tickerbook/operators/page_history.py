"""What successive versions of the member-list pages say about the index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerbook.functions.dates import utc_date
from tickerbook.functions.text import WHITESPACE_CLASS, snake_case, strip_ws, ticker_key
from tickerbook.operators.cleaning import clean_changes
from tickerbook.operators.common import not_broadcast
from tickerbook.operators.graph import connected_components
from tickerbook.operators.membership import expand_to_sessions
from tickerbook.session import written
from tickerbook.sources.html import table_records, table_rows
from tickerbook.sources.pages import candidate_snapshots

COMPARED_FIELDS = ("gics_sector", "gics_sub_industry", "cik")


def _one_per_time(pages: DataFrame) -> DataFrame:
    """Of several pages with one url and time, the one with the largest id."""
    last = pages.groupBy("url", "time").agg(F.max("page_id").alias("page_id"))
    return pages.join(last, ["url", "time", "page_id"], "left_semi")


def _constituents(pages: DataFrame) -> DataFrame:
    """``url, time, ticker, fields`` of each member a page lists; its last record counts."""
    records = table_records(table_rows(pages)).where("table_id = 'constituents'")
    values = [F.coalesce(F.try_element_at("record", F.lit(f)), F.lit("")).alias(f) for f in COMPARED_FIELDS]
    listed = records.select(
        "page_id", "row_no", ticker_key(F.try_element_at("record", F.lit("symbol"))).alias("ticker"), F.struct(*values).alias("fields")
    ).where("ticker IS NOT NULL")
    named = listed.join(pages.select("page_id", "url", "time"), "page_id")
    return named.groupBy("url", "time", "ticker").agg(F.max_by("fields", "row_no").alias("fields"))


def page_versions(snapshots: DataFrame, revisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The versions of each url's page, one per time: landed pages, and older saved revisions.

    Landed pages are timed by their Last-Modified and go before a revision of the same time.
    """
    landed = _one_per_time(
        candidate_snapshots(snapshots).select("page_id", "url", F.col("last_modified").alias("time"), "status", "html")
    )
    saved = _one_per_time(_as_pages(revisions)).join(landed.select("url", "time"), ["url", "time"], "left_anti")
    return landed, saved


def _as_pages(revisions: DataFrame) -> DataFrame:
    return revisions.where("html IS NOT NULL").select(
        F.col("revision_id").alias("page_id"), "url", F.col("saved_at").alias("time"), F.lit(200).alias("status"), "html"
    )


def stale_constituent_fields(snapshots: DataFrame, revisions: DataFrame) -> DataFrame:
    """Members whose sector, sub-industry or CIK changed from one version of a page to the next that lists them."""
    landed, saved = page_versions(snapshots, revisions)
    # A ticker's rows are bounded by the number of versions of one page.
    versions = Window.partitionBy("url", "ticker").orderBy("time")
    pairs = _constituents(landed).unionByName(_constituents(saved)).select(
        "url",
        "ticker",
        F.lag("fields").over(versions).alias("old"),
        F.col("fields").alias("new"),
        F.lag("time").over(versions).alias("old_time"),
        F.col("time").alias("new_time"),
    )
    compared = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f"old.{f}").alias("old_value"), F.col(f"new.{f}").alias("new_value")) for f in COMPARED_FIELDS]
    )
    return (
        pairs.where("old_time IS NOT NULL AND old != new")
        .select("url", "ticker", F.inline(compared), "old_time", "new_time")
        .where("old_value != new_value")
    )


def listed_members(pages: DataFrame) -> DataFrame:
    """``page_id, ticker``: the symbols in each page's constituents table, those of short rows included."""
    rows = table_rows(pages).where("table_id = 'constituents' AND kind = 'data'")
    column = F.array_position(F.transform("columns", snake_case), "symbol").cast("int")
    symbol = F.when(column > 0, F.get("cells", column - 1))
    return rows.select("page_id", ticker_key(symbol).alias("ticker")).where("ticker IS NOT NULL").distinct()


def counted_pages(snapshots: DataFrame, members: DataFrame) -> DataFrame:
    """The landed pages that list a member and are newer than every page of their url fetched before."""
    fetched = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    newest_before = F.max("last_modified").over(fetched.rowsBetween(Window.unboundedPreceding, -1))
    return (
        candidate_snapshots(snapshots)
        .select("page_id", "url", "fetched_at", "last_modified")
        .join(members, "page_id", "left_semi")
        .withColumn("_newest", newest_before)
        .where("_newest IS NULL OR last_modified > _newest")
        .drop("_newest")
    )


def unlogged_changes(snapshots: DataFrame, changes: DataFrame) -> DataFrame:
    """Members that joined or left between two landed pages of a url without an entry in the change log.

    Pages are taken as fetched; one that lists no member, or is no newer than a
    page before it, is passed over.
    """
    members = written(listed_members(candidate_snapshots(snapshots)), "members")
    fetched = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    steps = (
        counted_pages(snapshots, members)
        .select(
            "page_id",
            "url",
            F.lag("page_id").over(fetched).alias("_before"),
            F.lag("fetched_at").over(fetched).alias("seen_before"),
            F.col("fetched_at").alias("seen_at"),
        )
        .where("_before IS NOT NULL")
    )
    now = steps.join(members, "page_id").withColumn("_now", F.lit(True))
    before = steps.join(members.withColumnRenamed("page_id", "_before"), "_before").withColumn("_now", F.lit(False))
    moved = (
        now.unionByName(before)
        .groupBy("page_id", "url", "ticker", "seen_before", "seen_at")
        .agg(F.bool_or("_now").alias("_now"), F.bool_and("_now").alias("_only_now"))
        .where("_now = _only_now")
        .withColumn("action", F.when(F.col("_now"), "added").otherwise("removed"))
    )
    cleaned = clean_changes(changes, "dash")
    logged = cleaned.select("effective_date", F.lit("added").alias("action"), F.col("added_ticker").alias("ticker")).union(
        cleaned.select("effective_date", F.lit("removed"), "removed_ticker")
    )
    same = (
        (moved["ticker"] == logged["ticker"])
        & (moved["action"] == logged["action"])
        & (logged["effective_date"] > utc_date(moved["seen_before"]))
        & (logged["effective_date"] <= utc_date(moved["seen_at"]))
    )
    return moved.join(logged, same, "left_anti").select("page_id", "url", "ticker", "action", "seen_before", "seen_at")


def constituent_history(snapshots: DataFrame, revisions: DataFrame) -> DataFrame:
    """From when to when each ticker was listed under one sector and sub-industry: one row per unbroken run of versions.

    Versions are the counted landed pages and the saved revisions that list a
    member. Short rows count, their absent cells being empty.
    """
    saved = _as_pages(revisions)
    rows = written(
        _listed_sectors(candidate_snapshots(snapshots)).withColumn("saved", F.lit(False))
        .union(_listed_sectors(saved).withColumn("saved", F.lit(True))),
        "listed",
    )
    landed = counted_pages(snapshots, rows.where("NOT saved")).select("url", F.col("last_modified").alias("time"), F.lit(False).alias("saved"), "page_id")
    older = saved.join(rows.where("saved"), "page_id", "left_semi").select("url", "time", F.lit(True).alias("saved"), "page_id")
    # Of equal times a landed page counts, else the last revision. A url's versions are few enough for one window.
    chosen = landed.union(older).groupBy("url", "time").agg(F.max(F.struct((~F.col("saved")).alias("landed"), "page_id")).alias("_page"))
    in_time = Window.partitionBy("url").orderBy("time")
    versions = chosen.select(
        "url",
        "time",
        (~F.col("_page.landed")).alias("saved"),
        "_page.page_id",
        F.row_number().over(in_time).alias("version"),
        F.lead("time").over(in_time).alias("until"),
    )
    of_ticker = Window.partitionBy("url", "ticker").orderBy("version")
    sector = F.struct("gics_sector", "gics_sub_industry")
    goes_on = (F.lag("version").over(of_ticker) == F.col("version") - 1) & (F.lag(sector).over(of_ticker) == sector)
    runs = (
        versions.join(rows, ["saved", "page_id"])
        .withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
        .withColumn("_run", F.sum("_new").over(of_ticker))
    )
    return runs.groupBy("url", "ticker", "_run", "gics_sector", "gics_sub_industry").agg(
        F.min("time").alias("valid_from"), F.max_by("until", "version").alias("valid_to")
    ).drop("_run")


def _listed_sectors(pages: DataFrame) -> DataFrame:
    """``page_id, ticker, gics_sector, gics_sub_industry`` of each page's members; a ticker's last row counts."""
    rows = table_rows(pages).where("table_id = 'constituents' AND kind = 'data'")
    names = F.transform("columns", snake_case)

    def cell(name: str) -> Column:
        # The last column of a name counts.
        position = F.size("columns") - F.array_position(F.reverse(names), name).cast("int")
        return F.when(F.array_contains(names, name), F.get("cells", position))

    text = lambda name: F.coalesce(cell(name), F.lit("")).alias(name)
    listed = rows.select("page_id", "row_no", ticker_key(cell("symbol")).alias("ticker"), F.struct(text("gics_sector"), text("gics_sub_industry")).alias("_s"))
    last = listed.where("ticker IS NOT NULL").groupBy("page_id", "ticker").agg(F.max_by("_s", "row_no").alias("_s"))
    return last.select("page_id", "ticker", "_s.*")


def sectors_by_session(history: DataFrame, timeline: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each member session with the sector valid at the end of that day, from the period that began last."""
    first, last = calendar.select(F.min("date")).scalar(), calendar.select(F.max("date")).scalar()
    periods = history.select(
        "*", F.greatest(utc_date("valid_from"), first).alias("_from"), F.coalesce(utc_date("valid_to"), F.date_add(last, 1)).alias("_to")
    )
    dated = periods.select(
        F.col("ticker"), F.col("_from").alias("valid_from"), F.least("_to", F.date_add(last, 1)).alias("valid_to"),
        F.struct((-F.unix_micros("valid_from")).alias("age"), "url", "gics_sector", "gics_sub_industry").alias("period"),
    )
    valid = expand_to_sessions(dated, calendar, ("period",)).groupBy("ticker", "date").agg(F.min("period").alias("period"))
    return timeline.select("date", "ticker").join(not_broadcast(valid), ["ticker", "date"], "left").select(
        "date", "ticker", "period.gics_sector", "period.gics_sub_industry"
    )


def company_identities(snapshots: DataFrame, revisions: DataFrame) -> DataFrame:
    """One row per company with all tickers and CIKs it was listed under.

    Listings that share a CIK, or both ticker and name, are of one company, also
    through other listings.
    """
    pages = [p.select("page_id", "url", "time", "status", "html") for p in page_versions(snapshots, revisions)]
    listings = _identified(pages[0]).unionByName(_identified(pages[1]))
    # Nodes are names (ticker and name) and CIKs; each listing links its own two.
    seen = written(
        listings.groupBy("ticker", "name", "cik").agg(F.min("time").alias("first"), F.max("time").alias("last"))
        .withColumn("node", F.to_json(F.array("ticker", "name"))),
        "listings",
    )
    links = seen.where("cik IS NOT NULL").select(F.col("node").alias("a"), F.col("cik").alias("b"))
    company = connected_components(links)
    named = seen.join(company, "node", "left").withColumn("company", F.coalesce("root", "node"))
    firsts = named.groupBy("company", "ticker").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.collect_set("cik").alias("ciks"))
    return firsts.groupBy("company").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("first", "ticker"))), lambda t: t["ticker"]).alias("tickers"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ciks")))).alias("ciks"),
        F.min("first").alias("first_listed"),
        F.max("last").alias("last_listed"),
    ).drop("company")


def _identified(pages: DataFrame) -> DataFrame:
    """``ticker, name, cik, time`` of each record of the pages' constituents tables."""
    records = table_records(table_rows(pages)).where("table_id = 'constituents'")
    value = lambda name: F.coalesce(F.try_element_at("record", F.lit(name)), F.lit(""))
    unmarked = F.regexp_replace(strip_ws(value("security")), f"({WHITESPACE_CLASS}*\\[[^\\[\\]]*\\])+$", "")
    number = F.ltrim(value("cik"), F.lit("0"))
    return records.select(
        "page_id", ticker_key(value("symbol")).alias("ticker"), F.lower(strip_ws(unmarked)).alias("name"), F.when(number.rlike("^[0-9]+$"), number).alias("cik")
    ).where("ticker IS NOT NULL").join(pages.select("page_id", "time"), "page_id").drop("page_id")
