"""Resolving not-modified revisits in web archives.

A revisit record says that a page had not changed since an earlier capture and
holds no body. It is joined, as of its time, to the latest earlier full response
of the same canonical URL. The validators of both are compared, and the headers
that a not-modified answer may renew are merged into the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.tables import saved

#: Query parameters that only track where a visitor came from.
TRACKING = r"(?:utm_[a-z]+|gclid|fbclid)"

#: Header fields that a not-modified answer leaves as stored (RFC 9111, section 3.2).
NOT_RENEWED = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te",
    "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """A key for a page whatever form its URL takes.

    Drops scheme, ``www.``, default ports, fragment, tracking parameters, index
    file names and closing slashes; lower-cases the host; sorts parameters. Whatever may name
    another page stays, such as an ``.html`` ending.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"(?i)^(?:https?:)?//", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1)
    path = F.regexp_replace(path, r"(?i)/+(?:index\.[a-z]+)?$", "")
    asked = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(rf"(?i)^{TRACKING}(?:=|$)"))
    return F.concat(host, path, F.when(F.size(asked) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(asked), "&"))).otherwise(""))


def lowered(headers: Column) -> Column:
    """Header fields under lower-case names; of names that differ in case only, the first counts."""
    names = F.array_distinct(F.transform(F.map_keys(headers), F.lower))
    values = F.transform(names, lambda n: F.element_at(F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == n), 1)["value"])
    return F.coalesce(F.map_from_arrays(names, values), F.create_map().cast("map<string,string>"))


def merged_headers(stored: Column, renewed: Column) -> Column:
    """The stored fields, renewed where a not-modified answer may do so."""
    allowed = F.map_filter(renewed, lambda name, _: ~name.isin(NOT_RENEWED))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(allowed, name)), allowed)


def validators_agree(stored: Column, revisit: Column) -> Column:
    """Whether the strongest validator that both sides have is equal; null if they share none."""
    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")

    return F.coalesce(tag(stored) == tag(revisit), stored["last-modified"] == revisit["last-modified"])


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join every revisit to the response it refers to.

    ``records`` has ``record_id``, ``kind`` (``response`` or ``revisit``), ``url``, ``fetched_at``,
    ``digest`` (of the payload), ``headers`` (a map) and ``body``. Returns one row per revisit: ``record_id``,
    ``url``, ``fetched_at``, ``page`` (canonical URL), ``response_id``, ``outcome``, ``headers`` and ``body``.
    ``outcome`` is ``resolved``; ``unchecked`` if the two share no validator; ``changed`` if their
    validators or digests differ, and ``missing`` if no response is earlier or URL or time is null:
    these two keep their own headers and get no body. Of responses at one time the largest ``record_id``
    counts. A response that is repeated counts once, and of different ones with one id, page and time that of the largest
    digest and body. A revisit that is repeated comes out repeated. Other columns of ``records`` are left out.

    A page's records are cut by day. A day's latest response is carried to the page's next
    days in a small table, so the captures of a busy page are spread over its days.
    """
    headers = lowered(F.col("headers"))
    known = records.select("record_id", "kind", "url", "fetched_at", "digest", "body", headers.alias("headers"),
                           canonical_url(F.col("url")).alias("page"), F.to_date("fetched_at").alias("day"))
    responses, revisits = known.where("kind = 'response'"), known.where("kind = 'revisit'")

    latest = F.struct(F.col("fetched_at").alias("at"), F.col("record_id").alias("id"))
    response = F.when(F.col("kind") == "response", latest)
    timed = known.where("kind IN ('response', 'revisit') AND page IS NOT NULL AND day IS NOT NULL").select(
        "page", "day", "kind", "record_id", "fetched_at", response.alias("response"))
    days = timed.groupBy("page", "day").agg(F.max("response").alias("last"))
    earlier_days = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("page", "day", F.max("last").over(earlier_days).alias("carried"))
    same_day = Window.partitionBy("page", "day").orderBy(F.unix_micros("fetched_at")).rangeBetween(Window.unboundedPreceding, -1)
    found = timed.withColumn("today", F.max("response").over(same_day)).where("kind = 'revisit'").join(carried, ["page", "day"])
    links = saved(found.select("record_id", "page", "fetched_at", F.coalesce("today", "carried").alias("found"))
                  .select("record_id", "page", "fetched_at", F.col("found.id").alias("response_id"), F.col("found.at").alias("response_at")).distinct(), "revisit-links")

    one = F.max_by(F.struct(F.col("headers").alias("stored"), F.col("digest").alias("stored_digest"), F.col("body").alias("stored_body")), F.struct("digest", "body"))
    place = [F.col("record_id").alias("response_id"), "page", F.col("fetched_at").alias("response_at")]
    source = responses.where("page IS NOT NULL AND fetched_at IS NOT NULL").groupBy(*place).agg(one.alias("source")).select("response_id", "page", "response_at", "source.*")
    joined = revisits.drop("body").join(links, ["record_id", "page", "fetched_at"], "left").join(source, ["response_id", "page", "response_at"], "left")
    agree = F.coalesce(F.when(F.col("digest") != F.col("stored_digest"), False), validators_agree(F.col("stored"), F.col("headers")),
                       F.when(F.col("digest") == F.col("stored_digest"), True))
    outcome = F.when(F.col("response_id").isNull(), "missing").when(agree, "resolved").when(~agree, "changed").otherwise("unchecked")
    taken = F.col("outcome").isin("resolved", "unchecked")
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched_at", "page", "response_id", "outcome",
        F.when(taken, merged_headers(F.col("stored"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        F.when(taken, F.col("stored_body")).alias("body"))
