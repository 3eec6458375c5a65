"""Judge page URLs by rules on hosts and paths, and by a list of known URLs.

A blocked Bloom filter of the listed URLs lets few others pass: each URL belongs
to one block of 256 bits, so looking it up reads one row of a small table that
every task holds. What passes is joined with the list itself, which removes the
filter's false positives.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlake.llm.bloom import mark_possible
from searchlake.session import materialize


class Rule(NamedTuple):
    """``action`` (allow or block) for a host with its subdomains and the paths that start with ``path``."""

    action: str
    host: str
    path: str = "/"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty for null and for text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return tuple(F.coalesce(x, F.lit("")) for x in (_lower(F.regexp_extract(url, parts, 1)),
                                                    F.regexp_extract(url, parts, 2)))


def canonical_url(url: Column) -> Column:
    """Host without ``www.``, path without a closing slash, and the query without tracking parameters."""
    host, path = url_parts(url)
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_\w+|ref|fbclid|gclid)(=|$)")))
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""),
                    F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def listed_urls(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """``pages (canonical, ...)`` with ``is_listed``: whether ``listed (url)`` has the URL in canonical form."""
    urls = materialize(listed.where("url is not null").select(canonical_url(F.col("url")).alias("canonical"))
                       .where("canonical <> ''").distinct(), "listed-urls")
    probed = mark_possible(pages, "canonical", urls)
    exact = probed.where("_possible").join(urls.withColumn("_found", F.lit(True)), "canonical", "left") \
        .select(*pages.columns, F.coalesce("_found", F.lit(False)).alias("is_listed"))
    return exact.union(probed.where("not _possible").select(*pages.columns, F.lit(False).alias("is_listed")))


def filter_urls(pages: DataFrame, rules: list[Rule], listed: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict, canonical)`` for each row of ``pages (page_id, url)``.

    The longest rule that fits decides. Where none does, ``rule`` is null and URLs
    of ``listed (url)`` are blocked. Null URLs and text without ``://`` have an
    empty host and path and are allowed.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"),
                         F.coalesce(canonical_url(F.col("url")), F.lit("")).alias("canonical"))
    rule, action = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = F.col("path").startswith(r.path) & ((F.col("host") == r.host) | F.col("host").endswith("." + r.host))
        rule, action = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.action).otherwise(action)
    judged = parts.withColumns({"rule": rule, "verdict": action})
    columns = ["page_id", "host", "path", "rule", "verdict", "canonical"]
    rest = listed_urls(judged.where("verdict is null"), listed) \
        .withColumn("verdict", F.when(F.col("is_listed"), "block").otherwise("allow"))
    return judged.where("verdict is not null").select(columns).union(rest.select(columns))
