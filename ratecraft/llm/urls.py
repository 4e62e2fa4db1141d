"""URL filter: host and path rules, then a list of blocked URLs.

The list's canonical URLs fill a blocked Bloom filter. URLs that pass it may be
listed, and an exact hash join removes the false positives. A null URL, or one without ``://``, has an
empty host and path, fits no rule and is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.id_filter import mark_listed
from ratecraft.llm.text import stored

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/")]
UPPER, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, UPPER, SMALL), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """Host without www or m, and path without an end slash; no scheme or query."""
    return F.concat(F.regexp_replace(host(url), r"^(www|m)\.", ""), F.regexp_replace(path(url), "/+$", ""))


def judge_urls(pages: DataFrame, listed: DataFrame, rules=RULES) -> DataFrame:
    """Give every page its host, path, longest fitting rule and verdict.

    ``listed`` has a column ``url``; pages that no rule fits are blocked if
    their canonical URL is listed.
    """
    def fits(rule):
        _, name, start = rule
        return ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(start)

    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    rule = F.coalesce(*[F.when(fits(r), F.lit(r[1] + r[2])) for r in ordered])
    ruled = F.coalesce(*[F.when(fits(r), F.lit(r[0])) for r in ordered])
    urls = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                        canonical(F.col("url")).alias("canonical"))
    urls = urls.withColumns({"rule": rule, "ruled": ruled})
    block = stored(listed.select(canonical(F.col("url")).alias("canonical"))
                   .filter("canonical != ''").distinct(), "listed-urls")
    tested = mark_listed(urls, "canonical", block).withColumn("maybe", F.col("ruled").isNull() & F.col("maybe_listed"))
    tested = stored(tested.select("page_id", "host", "path", "rule", "ruled", "canonical", "maybe"),
                    "tested-urls")
    hits = (tested.filter("maybe").join(block.withColumn("listed", F.lit(True)), "canonical", "left"))
    columns = ["page_id", "host", "path", "rule"]
    return (tested.filter("not maybe").select(*columns, F.coalesce("ruled", F.lit("allow")).alias("verdict"))
            .unionByName(hits.select(*columns, F.when(F.col("listed"), "block").otherwise("allow")
                                     .alias("verdict"))))
