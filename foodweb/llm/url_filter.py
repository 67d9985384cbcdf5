"""Judges web pages by rules on their URLs, and carries a decision over to other addresses of the same page.

Pages say themselves which addresses are theirs: by a canonical link, or by a redirect in a refresh header. These
links join addresses to groups. A page without a rule of its own follows its group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foodweb.llm.components import connected_components
from foodweb.llm.staging import staged

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["'][^"'>]*?url\s*=\s*["']?([^"'>\s]+)"""


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to the path; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]], field: int) -> Column:
    """Of the longest rule that fits, its address (field 1) or action (field 0); null if none fits.

    A rule such as ("block", "example.net/en/") fits its host and all subdomains, on paths that start like its own. Of
    equally long rules an allowing one wins.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule[1]), rule[0] == "allow")):
        own_host, slash, own_path = rule[1].partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        found = F.when(fits, F.lit(rule[field])).otherwise(found)
    return found


def followed_address(url: Column, target: Column) -> Column:
    """Where `target` leads from the page at `url`: itself if absolute, else completed from the page's address."""
    scheme, site = F.regexp_extract(url, "^([^:/?#]*:)//", 1), F.regexp_extract(url, "^([^:/?#]*://[^/?#]*)", 1)
    folder = F.coalesce(F.nullif(F.regexp_extract(url_path(url), "^(.*/)", 1), F.lit("")), F.lit("/"))
    return (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target).when(target.startswith("//"), F.concat(scheme, target))
            .when(target.startswith("/"), F.concat(site, target)).when(target.startswith("#"), url)
            .when(target.startswith("?"), F.concat(F.regexp_extract(url, "^([^?#]*)", 1), target)).otherwise(F.concat(site, folder, target)))


def declared_addresses(url: Column, html: Column) -> Column:
    """The addresses that a page names as its own, made absolute: of its canonical link and of its refresh redirect."""
    link = F.when(F.contains(F.lower(html), F.lit("canonical")), F.nullif(F.regexp_extract(html, _CANONICAL, 1), F.lit("")))
    refresh = F.when(F.contains(F.lower(html), F.lit("http-equiv")), F.nullif(F.regexp_extract(html, _REFRESH, 1), F.lit("")))
    return F.transform(F.array_compact(F.array(link, refresh)), lambda target: followed_address(url, target))


def plain_path(url: Column) -> Column:
    """The path without the steps `.` and `..`."""
    path = url_path(url)
    step = lambda done, part: (F.when(part == "..", F.slice(done, F.lit(1), F.greatest(F.lit(1), F.size(done) - 1)))
                               .when(part == ".", done).otherwise(F.concat(done, F.array(part))))
    kept = F.array_join(F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step), "/")
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(kept, F.when(path.rlike(r"/\.\.?$"), "/").otherwise(""))).otherwise(path)


def address_key(url: Column) -> Column:
    """One key for spellings of an address that always lead to the same page: scheme, fragment, dots and a final slash."""
    query = F.coalesce(F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1), F.lit(""))
    return F.when(url.contains("://"), F.concat(url_host(url), F.regexp_replace(plain_path(url), "/$", ""), query))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """page_id, host, path, rule and verdict for each row of `pages` (page_id, url, html).

    `rule` is the address of the longest rule that fits the url, and `verdict` its action. Without such a rule, a
    page is allowed if any address of its group is allowed by a rule, else blocked if any is blocked, else allowed.
    A null url, or one without `://`, has an empty host and path, is in no group and so is allowed.
    """
    url, target = F.col("url"), F.col("target")
    named = lambda address: F.struct(address_key(address).alias("target"), matching_rule(url_host(address), plain_path(address), rules, 0).alias("target_action"))
    judged = staged(pages.select("page_id", "url", declared_addresses(url, F.col("html")).alias("targets"))
                    .select("page_id", url_host(url).alias("host"), url_path(url).alias("path"),
                            matching_rule(url_host(url), url_path(url), rules, 1).alias("rule"),
                            matching_rule(url_host(url), url_path(url), rules, 0).alias("action"),
                            address_key(url).alias("node"), F.transform("targets", named).alias("targets")), "urls")
    links = judged.select("node", F.inline("targets")).where("target is not null and node is not null")
    groups = connected_components(links.select(F.col("node").alias("a"), target.alias("b")))
    # What the rules say about any address of a group, whether it is a page here or only named by one.
    said = judged.select("node", "action").unionByName(links.select(target.alias("node"), F.col("target_action").alias("action")))
    said = said.where("node is not null and action is not null").distinct()
    by_group = (said.join(groups, "node", "left").groupBy(F.coalesce("component", "node").alias("group"))
                .agg(F.min("action").alias("group_action")))  # "allow" comes before "block"
    open_pages = judged.where("action is null and node is not null").join(groups, "node", "left")
    followed = open_pages.withColumn("group", F.coalesce("component", "node")).join(by_group, "group", "left")
    columns = ["page_id", "host", "path", "rule"]
    return (judged.where("action is not null or node is null").select(*columns, F.coalesce("action", F.lit("allow")).alias("verdict"))
            .unionByName(followed.select(*columns, F.coalesce("group_action", F.lit("allow")).alias("verdict"))))
