"""Fixity audit of web archives by Merkle trees.

Records are hashed and lie in ordered ranges of byte offsets. A range's digest
covers its records' offsets, lengths and digests in order, and each higher
range covers the digests of the ranges in it, up to one root for an archive. To
compare two replicas, roots are compared first, and only branches that differ
are followed down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.operators.ranking import running_within
from comanda.sources.snapshots import materialize

#: Bytes of an archive that one leaf covers, and ranges that a higher one covers.
SPAN = 1 << 20
FANOUT = 16


def archive_records(pages: DataFrame, archive: Column, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """Pages as WARC response records ``(archive, id, length, record)``.

    Null URLs and bodies count as empty.
    """
    body = F.coalesce(F.col(body_col), F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(F.col(url_col), F.lit("")),
        F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    record = F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))
    rows = pages.select(archive.alias("archive"), F.col(id_col).alias("id"), record.alias("record"))
    return rows.select("archive", "id", F.octet_length("record").cast("long").alias("length"), "record")


def digest(record: Column | str) -> Column:
    """A record's digest; a null record has that of no bytes."""
    record = F.col(record) if isinstance(record, str) else record
    return F.sha2(F.coalesce(record.cast("binary"), F.lit("").cast("binary")), 256)


def with_offsets(records: DataFrame) -> DataFrame:
    """Records with the ``offset`` at which each begins if an archive's records
    follow each other in the order of their ids.

    Digest records first and leave their bytes behind: all rows are sorted here.
    An archive that holds most records is worked on by many tasks.
    """
    ends = running_within(records, ["archive"], ["id", *(c for c in records.columns if c not in ("archive", "id"))], {"offset": (F.col("length"), "sum")})
    return ends.withColumn("offset", F.col("offset") - F.col("length"))


def _above(nodes: DataFrame, place: Column, content: Column) -> DataFrame:
    """One node for each range, over all in it in order."""
    whole = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", content.alias("content")))), lambda x: x["content"]), "\n")
    return nodes.groupBy("archive", place.alias("range")).agg(F.sha2(whole, 256).alias("digest"))


def merkle_levels(digests: DataFrame, height: int) -> list[DataFrame]:
    """Trees over record digests: nodes ``(archive, range, digest)`` of each level, leaves first."""
    content = F.concat_ws(" ", "offset", F.coalesce(F.col("length").cast("string"), F.lit("")), "digest")
    levels = [_above(digests.withColumn("place", F.col("offset")), F.floor(F.col("offset") / SPAN), content)]
    for _ in range(height):
        below = levels[-1].withColumn("place", F.col("range"))
        levels.append(_above(below, F.floor(F.col("range") / FANOUT), F.concat_ws(" ", "range", "digest")))
    return levels


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records in which two replicas differ, given as ``(archive, offset, length, digest)``.

    Returns ``archive``, ``offset``, ``length`` and ``digest`` in the first
    replica and ``other_length`` and ``other_digest`` in the second, and
    ``problem``: ``changed``, ``missing`` (not in the second) or ``extra`` (only
    there). Repeated rows with one place are compared one by one in the order of
    their digests. Empty replicas are allowed; other columns are ignored. Rows
    without an archive or offset can't be placed and are left out.
    """
    sides = [
        materialize(r.where("archive is not null and offset is not null").select(
            "archive", F.col("offset").cast("long").alias("offset"), F.col("length").cast("long").alias("length"), "digest"), "record_digests")
        for r in (first, second)]
    end = max(s.agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0] for s in sides)
    height = 0
    while end // SPAN >= FANOUT**height:
        height += 1
    trees = [[materialize(level, "merkle_level") for level in merkle_levels(s, height)] for s in sides]
    differing = None
    for a, b in zip(reversed(trees[0]), reversed(trees[1])):
        if differing is not None:
            parents = differing.withColumnRenamed("range", "parent")
            a, b = (x.withColumn("parent", F.floor(F.col("range") / FANOUT)).join(parents, ["archive", "parent"], "left_semi") for x in (a, b))
        both = a.select("archive", "range", "digest").join(b.select("archive", "range", F.col("digest").alias("other")), ["archive", "range"], "full")
        differing = materialize(both.where(~F.col("digest").eqNullSafe(F.col("other"))).select("archive", "range"), "differing_ranges")
    place = Window.partitionBy("archive", "offset").orderBy("digest", "length")
    a, b = (
        s.withColumn("range", F.floor(F.col("offset") / SPAN)).join(differing, ["archive", "range"], "left_semi")
        .select("archive", "offset", "length", "digest", F.row_number().over(place).alias("nth")) for s in sides)
    b = b.withColumnRenamed("length", "other_length").withColumnRenamed("digest", "other_digest")
    same = F.col("digest").eqNullSafe(F.col("other_digest")) & F.col("length").eqNullSafe(F.col("other_length"))
    problem = F.when(F.col("other_digest").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("changed")
    return a.join(b, ["archive", "offset", "nth"], "full").where(~same).select(
        "archive", "offset", "length", "digest", "other_length", "other_digest", problem.alias("problem"))
