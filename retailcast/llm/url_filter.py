"""URL filters whose block decisions follow redirects and canonical links.

Rules name a host and a path. A rule fits its host and all subdomains where the
page's path starts with the rule's; the longest fitting rule decides. Pages
without a rule take the decision of their aliases: addresses that redirect to
each other or name each other as canonical form one group. If any of the group
is allowed by a rule, the page is allowed; else, if any is blocked, it is
blocked; else it is allowed.

A url that is null or has no ``://`` has an empty host and path and no aliases.
Repeated pages are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.llm.columns import let
from retailcast.llm.components import connected_components
from retailcast.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query fields that say where a reader came from, not what the page is.
TRACKING = r"(?<=[?&])(?:utm_[a-z]++|ref|gclid|fbclid)=[^&]*+&?"
# A link or meta element with what makes it an alias, then the address in it.
CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or number sign."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to a question mark or number sign."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """One name for the spellings of an address: without scheme, fragment,
    tracking fields and final slash. Null if the url has no host."""
    query = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    name = F.concat(host(url), F.regexp_replace(path(url), "/$", ""), F.regexp_replace(query, "[?&]$", ""))
    return F.when(host(url) != "", name)


def resolve(url: Column, link: Column) -> Column:
    """The full address of a link in a page: relative paths start at the folder of
    the page's path, queries alone at the path. Null for links of other kinds."""
    site = F.regexp_extract(url, r"^((?s:.*?)://[^/?#]*)", 1)
    target, query = F.regexp_extract(link, r"^[^?#]*", 0), F.regexp_extract(link, r"[?#].*$", 0)
    steps = F.split(F.concat(F.regexp_extract(path(url), r"^(?s:.*)/", 0), target), "/")
    # Each ".." takes back the step before it, if there is one.
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(
        step.isin("", "."), done).otherwise(F.array_append(done, step)))
    relative = F.concat(site, F.lit("/"), F.array_join(walked, "/"), query)
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
            .when(link.startswith("//"), F.concat(F.lit("http:"), link))
            .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
            .when(link.startswith("/"), F.concat(site, link))
            .when(target == "", F.concat(site, path(url), query))
            .otherwise(relative))


def links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Alias edges in pages: canonical links and redirects by a meta element.
    Relative addresses are resolved against the page's url."""
    def target(pattern: str) -> Column:
        found = F.regexp_extract(F.col(html), pattern, 1)
        return F.when(found != "", resolve(F.col(url), found))

    ends = pages.where(F.col(html).rlike("(?i)canonical|http-equiv")).select(
        F.col(url).alias("a"), F.explode(F.array(target(CANONICAL), target(REFRESH))).alias("b"))
    return ends.dropna()


def decide(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``verdict`` of the longest fitting rule, null without one,
    to a table with ``host`` and ``path``.

    Rules are matched to the distinct hosts first; of two rules of equal length
    the allowing one wins.
    """
    suffixes = let(F.split("host", r"\."), lambda parts: F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), ".")))
    size = F.length("rule_host") + F.length("rule_path")
    fitting = (addresses.select("host").distinct().withColumn("rule_host", F.explode(suffixes))
               .join(rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict"), "rule_host")
               .groupBy("host").agg(F.collect_set(F.struct(
                   size.alias("size"), (F.col("verdict") == "allow").alias("allows"), "rule_host", "rule_path", "verdict")).alias("rules")))
    best = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["rule_path"])))
    return addresses.join(fitting, "host", "left").withColumn("best", best).withColumn(
        "rule", F.concat("best.rule_host", "best.rule_path")).withColumn("verdict", F.col("best.verdict")).drop("best", "rules")


def judge(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None,
          url: str = "url", html: str = "html", keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """A row for each page: the columns in ``keep``, ``host``, ``path``, ``rule``
    (the one that decided, if any), ``verdict`` and ``by_alias``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block);
    ``redirects`` may add edges as pairs of urls, ``a`` and ``b``.
    """
    edges = links(pages, url, html)
    if redirects is not None:
        edges = edges.union(redirects.select("a", "b"))
    edges = materialize(edges, "alias-edges")
    groups = connected_components(edges.select(address(F.col("a")).alias("a"), address(F.col("b")).alias("b")))
    ends = edges.select(F.explode(F.array("a", "b")).alias("u")).distinct()
    known = decide(ends.select(address(F.col("u")).alias("node"), host(F.col("u")).alias("host"), path(F.col("u")).alias("path")), rules)
    votes = groups.join(known, "node").groupBy("component").agg(
        F.max(F.col("verdict") == "allow").alias("allowed"), F.max(F.col("verdict") == "block").alias("blocked"))
    inherited = groups.join(votes, "component").select("node", (F.col("blocked") & ~F.col("allowed")).alias("alias_blocked"))
    judged = decide(pages.select(*keep, host(F.col(url)).alias("host"), path(F.col(url)).alias("path"),
                                 address(F.col(url)).alias("node")), rules)
    by_alias = F.coalesce(F.col("verdict").isNull() & F.col("alias_blocked"), F.lit(False))
    return judged.join(inherited, "node", "left").select(
        *keep, "host", "path", "rule",
        F.when(by_alias, "block").otherwise(F.coalesce("verdict", F.lit("allow"))).alias("verdict"), by_alias.alias("by_alias"))
