"""Resolving web archive records that only say "not modified".

A crawler that asks for a page it knows may get the answer 304: the page is
as it was.  The archive then holds a revisit record with a few headers and no
body.  It stands for the latest full response that was captured earlier under
the same URL, provided that the validators (ETag, Last-Modified) agree.  The
headers of the two are merged as HTTP caches do it.

Finding that response is an as-of join.  Captures are grouped by URL and
period, so that a URL with very many captures is spread over many groups; the
latest response of each period is carried on to the later ones.  Bodies take
no part: a resolved record names the record that holds its body.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoloom.llm.text import ascii_lower

PERIOD_SECONDS = 3600
# Headers of a 304 answer that say nothing about the stored page: those of the
# connection, and those that describe the form of the body.
NOT_MERGED = (
    "connection", "content-encoding", "content-length", "content-range", "keep-alive", "proxy-authenticate",
    "proxy-authentication-info", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade")


# Host, without user, ``www.``, last dot and default port, then path and query.
URL_PARTS = r"(?is)^https?://(?:[^/?#@]*@)?(?:www\.)?([^/?#]*?)\.?(?::(?:80|443)?)?(?=[/?#]|\z)([^#]*)"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def canonical_url(url: Column) -> Column:
    """What captures of one page have in common: the host in lower case
    without ``www.`` and default port, the path and the query.  Null if there
    is no host."""
    part = lambda i: F.regexp_extract(F.btrim(url), URL_PARTS, i)
    slash = lambda p: F.when(p["tail"].startswith("/"), "").otherwise("/")
    joined = lambda p: F.when(p["host"] != "", F.concat(ascii_lower(p["host"]), slash(p), p["tail"]))
    return _once(F.struct(part(1).alias("host"), part(2).alias("tail")), joined)


def header(headers: Column, name: str) -> Column:
    """The value of the first header with that name, or null."""
    return F.get(F.filter(headers, lambda h: ascii_lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, fresh: Column) -> Column:
    """``stored`` with each header that ``fresh`` brings anew, except those
    that must not change."""
    names = lambda hs: F.transform(hs, lambda h: ascii_lower(h["name"]))
    per_hop = F.split(ascii_lower(F.coalesce(header(fresh, "connection"), F.lit(""))), r"[\s,]+")
    barred = F.concat(F.array(*map(F.lit, NOT_MERGED)), per_hop)
    new = _once(barred, lambda b: F.filter(fresh, lambda h: ~F.coalesce(F.array_contains(b, ascii_lower(h["name"])), F.lit(True))))
    old = lambda known: F.filter(stored, lambda h: ~F.coalesce(F.array_contains(known, ascii_lower(h["name"])), F.lit(False)))
    return _once(new, lambda n: F.concat(_once(names(n), old), n))


def _agrees(revisit: Column, response: Column) -> Column:
    """Whether the validators that the revisit has are those of the response.
    An ETag is the stronger one and decides alone."""
    tag = lambda h: F.regexp_replace(header(h, "etag"), r"^\s*W/", "")
    date = lambda h: header(h, "last-modified")
    return F.coalesce(
        F.when(tag(revisit).isNotNull(), F.coalesce(tag(revisit) == tag(response), F.lit(False))),
        F.when(date(revisit).isNotNull(), F.coalesce(date(revisit) == date(response), F.lit(False))), F.lit(True))


def resolved(records: DataFrame, period: int = PERIOD_SECONDS) -> DataFrame:
    """One row per revisit of ``records``: ``record_id``, ``url``,
    ``captured``, ``outcome``, ``body_of`` (the record that has its body) and
    the merged ``headers``.

    ``records`` has ``record_id``, ``url``, ``captured`` (seconds), ``type``
    (``response`` or ``revisit``), ``status`` and ``headers``, a list of
    structs of ``name`` and ``value``; further columns are ignored.  Full
    responses are those with status 200.  ``outcome`` is ``resolved``,
    ``changed`` if the validators differ, or ``unknown`` if there is no earlier
    response; in these two cases ``body_of`` is null and the headers are the
    revisit's own.  A revisit without URL or time is unknown.  Of responses
    captured in the same second the one with the largest id counts.  Repeated
    revisits are resolved each.
    """
    none = F.array().cast(records.schema["headers"].dataType)
    full = (F.col("type") == "response") & (F.col("status") == 200)
    rows = records.select(
        "record_id", "url", "captured", "type", canonical_url(F.col("url")).alias("page"),
        F.floor(F.col("captured") / period).alias("period"), F.coalesce("headers", none).alias("headers"), full.alias("full"))
    rows = rows.filter((F.col("type") == "revisit") | F.col("full"))
    placed = F.col("page").isNotNull() & F.col("captured").isNotNull()
    latest = F.max(F.when(F.col("full"), F.struct("captured", "record_id", "headers")))
    periods = rows.filter(placed).groupBy("page", "period").agg(latest.alias("last"))
    earlier = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    periods = periods.select("page", "period", F.max("last").over(earlier).alias("carried"))
    within = Window.partitionBy("page", "period").orderBy("captured").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.filter(placed).withColumn("near", latest.over(within)).filter("type = 'revisit'")
    found = found.join(periods, ["page", "period"]).withColumn("response", F.coalesce("near", "carried"))
    unplaced = rows.filter(~placed & (F.col("type") == "revisit"))
    every = found.unionByName(unplaced, allowMissingColumns=True)
    agrees = _agrees(F.col("headers"), F.col("response.headers"))
    outcome = F.when(F.col("response").isNull(), "unknown").when(agrees, "resolved").otherwise("changed")
    every = every.withColumn("outcome", outcome)
    ok = F.col("outcome") == "resolved"
    return every.select(
        "record_id", "url", "captured", "outcome", F.when(ok, F.col("response.record_id")).alias("body_of"),
        F.when(ok, merged_headers(F.col("response.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"))
