"""URL allow and block lists that hold for all addresses of a page, by DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL_TAG = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH_TAG = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH_URL = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""

# Places at which the urls of one host look up its rules.
HOST_PLACES = 64


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty for a null url or one without it."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def url_host(url: Column) -> Column:
    """The url's host with A-Z in lower case; empty without a scheme."""
    return F.translate(F.regexp_extract(after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The url's path, without query and fragment; empty without a scheme."""
    return F.regexp_extract(after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def url_address(url: Column) -> Column:
    """Host, path and query: what stays the same over http and https and for any fragment."""
    query = F.regexp_extract(after_scheme(url), r"^[^?#]*(\?[^#]*)", 1)
    return F.nullif(F.concat(url_host(url), url_path(url), query), F.lit(""))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``ruling`` to a table with ``host`` and ``path``; null where no rule fits.

    ``rules`` has ``(host, path, verdict)``, the verdict being allow or block.
    A rule fits its host and all subdomains when the url's path starts with the
    rule's. The longest wins, then allow over block. Rules are looked up once
    per host, by those of its suffixes that are no longer than any rule's host.
    """
    labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    parts = F.split("host", r"\.")
    tail = F.slice(parts, -F.least(F.size(parts), F.lit(labels)), labels) if labels else F.array().cast("array<string>")
    suffixes = F.transform(tail, lambda _, i: F.array_join(F.slice(tail, i + 1, max(labels, 1)), "."))
    hosts = urls.select("host").distinct().select(F.col("host").alias("of_host"), F.explode(suffixes).alias("suffix"))
    fits = F.struct(F.length(F.concat("host", "path")).alias("length"), (F.col("verdict") == "allow").alias("allow"),
                    F.concat("host", "path").alias("rule"), F.col("path").alias("start"))
    by_host = hosts.join(rules, hosts["suffix"] == rules["host"]).groupBy("of_host").agg(
        F.collect_list(fits).alias("fits"))
    best = F.array_max(F.filter("fits", lambda r: F.startswith(F.col("path"), r["start"])))
    # One host may hold much of the table, so its urls meet its rules in several places.
    place = F.pmod(F.xxhash64(*urls.columns), F.lit(HOST_PLACES))
    by_host = by_host.withColumn("at_place", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_PLACES - 1).cast("long"))))
    matched = urls.withColumn("of_place", place).join(
        by_host, (F.col("host") == F.col("of_host")) & (F.col("of_place") == F.col("at_place")), "left").withColumn("best", best)
    ruling = F.when(F.col("best.allow"), "allow").when(~F.col("best.allow"), "block")
    return matched.select(*urls.columns, F.col("best.rule").alias("rule"), ruling.alias("ruling"))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(url, target)`` for the canonical link and the refresh redirect that a page's HTML names."""
    html, url = F.col(html_col), F.col(url_col)
    found = F.array(F.regexp_extract(F.regexp_extract(html, CANONICAL_TAG, 0), HREF, 1),
                    F.regexp_extract(F.regexp_extract(html, REFRESH_TAG, 0), REFRESH_URL, 1))
    target = F.replace("target", F.lit("&amp;"), F.lit("&"))
    scheme = F.regexp_extract("url", "^[^:]*:", 0)
    site = F.concat(scheme, F.lit("//"), url_host(F.col("url")))
    folder = F.regexp_replace(url_path(F.col("url")), "[^/]*$", "")
    whole = (F.when(target.contains("://"), target).when(target.startswith("//"), F.concat(scheme, target))
             .when(target.startswith("/"), F.concat(site, target)).otherwise(F.concat(site, folder, target)))
    return pages.select(url.alias("url"), F.explode(found).alias("target")).filter(
        "target != ''").select("url", whole.alias("target"))


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row of ``pages``.

    A page that a rule fits gets the rule's verdict. Any other page shares the
    fate of its aliases, the addresses connected to it by ``links`` (redirects
    and canonical links, ``(url, target)``): allowed if a rule allows one of
    them, else blocked if a rule blocks one, else allowed.

    A null or malformed url has no host and no aliases and is allowed. Repeated
    rows are judged alike; other columns are ignored; an empty table or no links
    at all are fine.
    """
    rows = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"), url_address(F.col(url_col)).alias("address"))
    judged = match_rules(rows, rules)
    if links is not None:
        ends = links.select(F.explode(F.array("url", "target")).alias("url")).select(
            url_address(F.col("url")).alias("node"), url_host(F.col("url")).alias("host"),
            url_path(F.col("url")).alias("path")).filter("node is not null").distinct()
        roots = connected_components(links.select(url_address(F.col("url")), url_address(F.col("target"))))
        members = match_rules(ends, rules).join(roots, "node")
        fate = members.groupBy("root").agg(F.min("ruling").alias("mildest"))
        # "allow" sorts before "block": the smallest ruling of a component wins.
        fate = fate.filter("mildest is not null").join(roots, "root").select("node", F.col("mildest").alias("fate"))
        judged = judged.join(fate, judged["address"] == fate["node"], "left")
    else:
        judged = judged.withColumn("fate", F.lit(None).cast("string"))
    return judged.select("id", "host", "path", "rule", F.coalesce("ruling", "fate", F.lit("allow")).alias("verdict"))
