"""URL filters: allow and block rules that also reach the other addresses of a page."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The tags in which a page names addresses; one that is not closed before the next tag is left out.
_TAGS = r"(?i)<(?:link|meta|base)\b[^<>]*+>"
#: What a page says about its address: a canonical link, or a redirect in its head.
_CANONICAL = r"""(?is)\A<link\b(?=.*\brel\s*+=\s*+["']?canonical\b).*\bhref\s*+=\s*+["']?([^"'\s>]+)"""
_REDIRECT = r"""(?is)\A<meta\b(?=.*\bhttp-equiv\s*+=\s*+["']?refresh\b).*\burl\s*+=\s*+["']?([^"'\s>]+)"""
#: What relative links of a page start from, if not from its address.
_BASE = r"""(?is)\A<base\b.*\bhref\s*+=\s*+["']?([^"'\s>]+)"""
_SCHEME = r"\A[A-Za-z][A-Za-z0-9+.\-]*:"
#: Query parameters that only track where a visitor came from.
_TRACKING = r"(?i)(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&#]*&?"


class Rule(NamedTuple):
    """Allows or blocks all addresses of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def rule(verdict: str, place: str) -> Rule:
    """A rule from text such as ``example.org/es/``."""
    host, slash, path = place.partition("/")
    return Rule(verdict, host, slash + path)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty without ``://``."""
    found = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def without_dots(path: Column) -> Column:
    """A path that starts with a slash, with its ``.`` and ``..`` carried out."""
    closed = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")

    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    parts = F.split(F.substr(closed, F.lit(2)), "/")
    whole = F.concat(F.lit("/"), F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/"))
    return F.when(path.contains("/."), whole).otherwise(path)


def absolute_url(target: Column, page: Column) -> Column:
    """The address that ``target`` means in a page; NULL if it stays in the page or is no web address."""
    own = F.regexp_extract(target, r"(?s)\A([^?#]*)", 1)
    rest = F.regexp_extract(target, r"(?s)\A[^?#]*(.*)", 1)
    site = F.regexp_extract(page, r"(?s)\A(.*?://[^/?#]*)", 1)
    folder = F.regexp_replace(path_of(page), r"(?<![^/])[^/]*+\z", "")
    path = F.when(own.startswith("/"), own).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), own))
    return (
        F.when(target.rlike(_SCHEME + "//"), target)
        .when((target == "") | target.startswith("#") | target.rlike(_SCHEME), None)
        .when(target.startswith("//"), F.concat(F.regexp_extract(page, r"(?s)\A(.*?:)//", 1), target))
        .when(target.startswith("?"), F.concat(site, path_of(page), target))
        .otherwise(F.concat(site, without_dots(path), rest))
    )


def canonical_url(url: Column) -> Column:
    """The address that sites redirect this one to as a rule.

    It has no scheme, ``www.`` or ``m.``, no fragment, no tracking parameters,
    and no ``index.html``, ``.html`` or slash at the end of its path.
    """
    bare = F.regexp_replace(url, r"(?s)#.*", "")
    bare = F.regexp_replace(F.regexp_replace(bare, _TRACKING, ""), r"(?<![?&])[?&]++\z", "")
    query = F.regexp_extract(bare, r"(?s)(\?.*)\z", 1)
    path = F.regexp_replace(F.rtrim(path_of(bare), F.lit("/")), r"(?i)(?:/index)?(?:\.html?)?\z", "")
    return F.concat(F.regexp_replace(host_of(url), r"\A(?:www|m)\.", ""), path, query)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its place and verdict; of equally long ones the first."""
    best = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in best]
    found = [F.when(f, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
             for f, r in zip(fits, best)]
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def named_addresses(pages: DataFrame) -> DataFrame:
    """The ``url`` of each page with an array of the addresses that it names as its own, ``named``.

    Whole tags are taken out of a page first and read one by one, so a page of
    unclosed ones takes linear time. Each step is a column of its own, which
    keeps Spark from working it out again wherever it is used.
    """

    def first(pattern: str) -> Column:
        found = F.transform("tags", lambda tag: F.regexp_extract(tag, pattern, 1))
        return F.get(F.filter(found, lambda address: address != ""), 0)

    tags = pages.select("url", F.regexp_extract_all("html", F.lit(_TAGS), F.lit(0)).alias("tags"))
    found = tags.select("url", first(_BASE).alias("base"), F.array_compact(F.array(first(_CANONICAL), first(_REDIRECT))).alias("targets"))
    based = found.select("url", "targets", F.coalesce(absolute_url(F.col("base"), F.col("url")), "url").alias("base"))
    absolute = F.transform("targets", lambda target: absolute_url(target, F.col("base")))
    return based.select("url", F.array_compact(absolute).alias("named"))


def filter_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The verdict on every row of ``pages`` (page_id, url, html).

    A rule that fits an address decides on it. Any other address takes part in
    the fate of its aliases: addresses linked by a canonical link, by a redirect
    in the page or by the usual redirects of sites (see :func:`canonical_url`)
    form a group, and one blocked address blocks the group. Relative links start
    from the page's address or its ``base``. An explicit allow
    comes before that: it keeps the addresses that it fits. The rest is allowed.

    ``rules`` is a short list written into the query. Only addresses that differ
    from their canonical form, or name another one, are linked.

    A NULL url, or one without ``://``, has an empty host and path, fits no rule
    and has no aliases. Rows that repeat get the same verdict. Other columns are
    ignored.
    """
    judged = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))

    address = F.concat(F.lit("//"), canonical_url(F.col("url")))
    links = named_addresses(judged.where("host <> ''")).select(
        F.col("url").alias("a"),
        F.explode(F.concat(F.array(address), F.coalesce("named", F.array().cast("array<string>")))).alias("b"),
    )
    links = stored(links, "page-links")
    # An address that only one page leads to links nothing, unless it is judged itself.
    named = links.where(F.col("b").contains("://") & ~F.col("b").startswith("//"))
    links = links.union(named.select("b", F.concat(F.lit("//"), canonical_url(F.col("b")))))
    shared = links.groupBy("b").agg(F.min("a").alias("least"), F.max("a").alias("most")).where("least <> most OR b NOT LIKE '//%'")
    groups = connected_components(links.join(shared.select("b"), "b").select("a", "b"))

    url = F.col("node")
    fate = matching_rule(host_of(url), path_of(url), rules)
    blocked = groups.where(fate["verdict"] == "block").select("component").distinct()
    aliases = groups.join(blocked, "component").select(F.col("node").alias("url")).distinct()
    return judged.drop("html").join(aliases.withColumn("blocked", F.lit(True)), "url", "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("blocked"), "block"), F.lit("allow")).alias("verdict"),
    )
