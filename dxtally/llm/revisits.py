"""Resolve not-modified revisits of a web archive to the response they stand for.

A crawler that asks for a page again may be told that it hasn't changed. The archive
then holds a revisit record with headers but no content. Each revisit is joined, as of
its time, to the latest earlier full response (status 200) of the same canonical URL.
If the revisit's validators (ETag, else Last-Modified) agree with the response's,
the response's headers are updated by those that a 304 answer may change.

Records are sorted over all tasks by URL and time, so a URL with a third of all
records spreads over many tasks. What a task needs from those before it is one
response, taken from a table with one row per task.

Expected columns: ``record_id, url, fetched_at, status`` and ``headers``, a map with lower-case names.
Results for odd rows: a revisit without URL or time has the outcome ``no_response``;
one without validators is taken to agree; records of the same time aren't earlier;
of responses at the same time the one with the largest ``record_id`` counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dxtally.llm.staging import stage

#: Headers that describe the stored content or one connection; a 304 answer can't change them.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
]
#: Query parameters that say where a visitor came from, not which page is meant.
TRACKING = "utm_[a-z]+|ref|fbclid|gclid"


def canonical_url(url: Column) -> Column:
    """Host in small letters without ``www.``, path without a last slash, no scheme, default port, fragment or tracking."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, "^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda x: (x != "") & ~x.rlike(f"^({TRACKING})(=|$)")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def _agree(old: Column, new: Column) -> Column:
    """Whether two sets of headers validate the same content; ETags are compared without their weakness mark."""
    tag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    modified = F.coalesce(old["last-modified"] == new["last-modified"], new["last-modified"].isNull())
    return F.when(new["etag"].isNotNull(), F.coalesce(tag(old) == tag(new), F.lit(False))).otherwise(modified)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit (status 304): its id, URL and time, ``refers_to``, ``outcome`` and merged ``headers``.

    ``outcome`` is ``resolved``, ``changed`` (the validators disagree) or ``no_response``.
    """
    rows = records.where("status in (200, 304)").select("record_id", canonical_url(F.col("url")).alias("page"), "url", "fetched_at", "status", "headers")
    # At equal times revisits come first, so that the response before them is an earlier one.
    order = ["page", "fetched_at", F.col("status").desc(), "record_id"]
    placed = stage(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()), "captures")
    full = (F.col("status") == 200) & F.col("page").isNotNull() & F.col("fetched_at").isNotNull()
    response = F.struct("page", "fetched_at", "record_id", "headers")
    rank = F.struct("page", "fetched_at", "record_id")
    edges = placed.groupBy("part").agg(F.max_by(F.when(full, response), F.when(full, rank)).alias("last"))
    before = edges.select("part", F.last("last", ignorenulls=True).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    inside = Window.partitionBy("part", "page").orderBy("fetched_at", F.col("status").desc(), "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = placed.withColumn("own", F.last(F.when(full, response), ignorenulls=True).over(inside)).where("status = 304").join(F.broadcast(before), "part")
    earlier = F.coalesce("own", F.when(F.col("before.page") == F.col("page"), F.col("before")))
    found = found.withColumn("earlier", F.when(F.col("fetched_at").isNotNull(), earlier))
    known = F.col("earlier.record_id").isNotNull()
    agrees = known & _agree(F.coalesce("earlier.headers", F.create_map().cast("map<string,string>")), F.coalesce("headers", F.create_map().cast("map<string,string>")))
    changed = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda name, _: ~name.isin(FIXED_HEADERS))
    old = F.map_filter(F.coalesce("earlier.headers", F.create_map().cast("map<string,string>")), lambda name, _: ~F.array_contains(F.map_keys(changed), name))
    return found.select(
        "record_id", "url", "fetched_at", F.col("earlier.record_id").alias("refers_to"),
        F.when(~known, "no_response").when(agrees, "resolved").otherwise("changed").alias("outcome"),
        F.when(agrees, F.map_concat(old, changed)).otherwise(F.col("headers")).alias("headers"),
    )


def attach_content(resolved: DataFrame, records: DataFrame, content: str = "content") -> DataFrame:
    """Give each resolved revisit the content of the response that it refers to; null for others."""
    known = records.where("status = 200 and record_id is not null").groupBy("record_id").agg(F.max(content).alias(content))
    target = F.when(F.col("outcome") == "resolved", F.col("refers_to"))
    return resolved.withColumn("_target", target).join(known.withColumnRenamed("record_id", "_target"), "_target", "left").drop("_target")
