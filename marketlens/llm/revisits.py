"""Resolving not-modified captures of a web archive.

A crawler that gets "304 Not Modified" stores a revisit record without a body.
Its content is that of the latest earlier full response for the same URL.  The
revisit's validators, entity tag or else modification date, must agree with that
response; then the headers that a 304 may update replace the stored ones.

The as-of join sorts responses and revisits together by URL and time.  Ranges of
this order, not URLs, are the unit of work, so a URL with very many captures
spreads over many tasks.  Where a range ends inside a URL, its last response is
handed on to the following ranges; that table has at most two rows per range.

Defined results: records are equal in URL if :func:`canonical_url` is.  Of
records with equal times the smaller id is earlier, NULL ids first.  Revisits
without URL or time, or without an earlier response, have state ``missing``;
with disagreeing validators ``changed``; with no validator to compare, or equal
ones, ``resolved``.  Repeated revisits give a row each.  Other columns are
ignored; an empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import keep

#: Headers that describe the stored body or one connection; a 304 response does not update them.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """The URL without scheme, ``www.``, default port, fragment and final slash
    of the path, its host in lower case."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    plain = F.regexp_replace(plain, r"^(?i:https?:)?//", "")
    host = F.lower(F.regexp_extract(plain, r"^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)?$", ""), r"^www\d*\.", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    return F.concat(host, path, F.regexp_extract(plain, r"^[^?]*(.*)$", 1))


def header(headers: Column, name: str) -> Column:
    """The first value of a header, whatever its case; NULL if there is none."""
    return F.filter(headers, lambda h: F.lower(h["name"]) == name)[0]["value"]


def merged_headers(stored: Column, update: Column) -> Column:
    """The stored headers, replaced by those of the update that may replace them."""
    none = F.array().cast("array<struct<name:string,value:string>>")
    lower = lambda hs: F.transform(F.coalesce(hs, none), lambda h: F.struct(
        F.lower(h["name"]).alias("name"), h["value"].alias("value")))
    allowed = F.filter(lower(update), lambda h: h["name"].isNotNull() & ~h["name"].isin(*FIXED_HEADERS))
    names = F.transform(allowed, lambda h: h["name"])
    return F.concat(F.filter(lower(stored), lambda h: ~F.coalesce(F.array_contains(names, h["name"]), F.lit(False))), allowed)


def _agree(stored: Column, update: Column) -> Column:
    """Whether the validators allow the stored body for this revisit."""
    weak = lambda hs: F.regexp_replace(header(hs, "etag"), r"^W/", "")
    dated = header(stored, "last-modified") == header(update, "last-modified")
    return F.coalesce(weak(stored) == weak(update), dated, F.lit(True))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit of ``records`` (record_id, url, time, kind, headers):
    (record_id, url, time, state, original_id, original_time, headers).

    ``kind`` is ``response`` or ``revisit``; ``headers`` is an array of (name,
    value).  Bodies stay where they are: ``original_id`` names the record with it.
    """
    spark = records.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = records.select("record_id", "url", "time", "kind", "headers", canonical_url(F.col("url")).alias("site"))
    placed = rows.where("site IS NOT NULL AND time IS NOT NULL AND kind IN ('response', 'revisit')")
    ranged = keep(placed.repartitionByRange(parts, "site", "time", "record_id").withColumn("part", F.spark_partition_id()), "revisit-ranges")

    full = F.when(F.col("kind") == "response", F.struct("time", "record_id", "headers"))
    order = Window.partitionBy("site", "part").orderBy("time", "record_id", F.col("kind").asc())
    inside = ranged.withColumn("original", F.last(full, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    # Only a URL on the edge of a range has more than one part.
    ends = ranged.groupBy("site", "part").agg(F.max_by(full, F.when(full.isNotNull(), F.struct("time", "record_id"))).alias("last"))
    split = ends.groupBy("site").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("site")
    before = Window.partitionBy("site").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.join(split, "site").select("site", "part", F.last("last", ignorenulls=True).over(before).alias("handed"))
    found = inside.where("kind = 'revisit'").join(handed, ["site", "part"], "left").withColumn(
        "original", F.coalesce("original", "handed"))

    lost = rows.where("kind = 'revisit' AND (site IS NULL OR time IS NULL)").withColumn(
        "original", F.lit(None).cast(found.schema["original"].dataType))
    return reduce(DataFrame.unionByName, [x.select("record_id", "url", "time", "headers", "original") for x in (found, lost)]).select(
        "record_id", "url", "time",
        F.when(F.col("original").isNull(), "missing").when(_agree(F.col("original.headers"), F.col("headers")), "resolved")
        .otherwise("changed").alias("state"),
        F.col("original.record_id").alias("original_id"), F.col("original.time").alias("original_time"),
        F.when(F.col("original").isNotNull() & _agree(F.col("original.headers"), F.col("headers")),
               merged_headers(F.col("original.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"))
