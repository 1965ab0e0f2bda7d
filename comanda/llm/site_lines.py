"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.sources.snapshots import materialize

SPACES = " \t\n\x0b\x0c\r"


def _lines(text):
    return F.split(text, "\n")


def _key(line):
    return F.xxhash64(F.btrim(line, F.lit(SPACES)))


def _is_blank(line):
    return F.btrim(line, F.lit(SPACES)) == ""


def drop_site_lines(
    docs: DataFrame, id_col: str = "doc_id", site_col: str = "source", text_col: str = "text",
    *, ratio: float = 0.05, min_pages: int = 3, dropped_col: str | None = None,
) -> DataFrame:
    """``docs`` with the lines gone that stand on more than ``ratio`` of their site's pages.

    A line's frequency is the number of its site's pages that contain it,
    divided by all pages of the site. Lines are compared without white space
    around them; one on fewer than ``min_pages`` pages is no boilerplate. The
    page with the smallest id keeps the line, so no text is lost altogether and
    the first of many copies of a page stays whole. Columns and rows stay as
    they are but for the text; ``dropped_col`` names a column for the
    number of lines removed, which replaces one of that name. Null texts stay null, blank lines stay, and pages
    without a site or an id stay whole. Rows that repeat an id count as pages of
    their own and keep the same lines.

    Counts are summed up in each task before the shuffle, so a site may hold
    any part of the rows. The lines found are few (a site has at most its mean
    number of lines a page divided by ``ratio``) and are stored before the join,
    so that Spark sees their size: it broadcasts them if they are small, and
    else joins by site.
    """
    page = docs.select(F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.col(text_col).alias("text")).where(
        "id is not null and site is not null and text is not null")
    keys = F.array_distinct(F.transform(F.filter(_lines("text"), lambda x: ~_is_blank(x)), _key))
    counts = page.select("id", "site", F.explode(keys).alias("line")).groupBy("site", "line").agg(
        F.count("*").alias("pages"), F.min("id").alias("first")).where(F.col("pages") >= min_pages)
    totals = page.groupBy("site").agg(F.count("*").alias("total"))
    common = counts.join(totals, "site").where(F.col("pages") > ratio * F.col("total"))
    by_site = materialize(common.groupBy("site").agg(F.collect_list(F.struct("line", "first")).alias("common")), "site_lines")

    row = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.col(text_col).alias("text"))
    others = F.transform(F.filter("common", lambda c: c["first"] != F.col("id")), lambda c: c["line"])
    found = F.array_intersect(F.transform(_lines("text"), _key), others)
    joined = row.join(by_site, "site", "left").withColumn("found", found)
    left = F.filter(_lines("text"), lambda x: _is_blank(x) | ~F.array_contains("found", _key(x)))
    cleaned = joined.withColumn("left", F.when(F.size("found") > 0, left))
    text = F.when(F.col("left").isNull(), F.col("text")).otherwise(F.array_join("left", "\n"))
    columns = [text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns if c != dropped_col]
    if dropped_col:
        columns.append(F.coalesce(F.size(_lines("text")) - F.size("left"), F.lit(0)).alias(dropped_col))
    return cleaned.select(*columns)
