"""URL rules that reach a page's aliases.

Pages are aliases if redirects or canonical links connect them, directly or through
other addresses.  A rule blocks or allows the addresses it fits; a block then also
holds for their aliases that no rule fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.batches import apart, written
from tillcraft.llm.components import connected_components

# (verdict, host, start of the path)
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

# Query parameters that say where a visitor came from, not which page is shown.
TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    after = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    return F.coalesce(F.translate(after, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """(text, verdict) of the longest rule that fits a host or a parent of it and starts the path."""
    rule = verdict = F.lit(None).cast("string")
    for decision, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        rule = F.when(fits, domain + start).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def address(url: Column) -> Column:
    """The address that a site's usual redirects lead to.

    Scheme, ``www.`` and ``m.``, a closing slash or ``.html``, the fragment and
    tracking parameters do not matter.
    """
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(?:/|/index\.html?|\.html?)$", "")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.concat_ws("&", F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^{TRACKING}="))))
    return F.when(F.instr(url, "://") > 0, F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def links_of(html: Column, url: Column) -> Column:
    """Addresses that a page names as its canonical one or forwards to."""
    def attribute(tag: Column, pattern: str) -> Column:
        return F.regexp_extract(tag, pattern, 1)

    canonical = F.transform(
        F.filter(F.regexp_extract_all(html, F.lit(r"(?i)(<link\b[^>]*>)")), lambda t: t.rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b")),
        lambda t: attribute(t, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)"))
    forward = F.transform(
        F.filter(F.regexp_extract_all(html, F.lit(r"(?i)(<meta\b[^>]*>)")), lambda t: t.rlike(r"(?i)\bhttp-equiv\s*=\s*[\"']?refresh\b")),
        lambda t: attribute(t, r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)"))
    site = F.regexp_extract(url, r"^([^/?#]*://[^/?#]*)", 1)
    whole = F.transform(F.concat(canonical, forward),
                        lambda link: F.when(link.startswith("//"), F.concat(F.lit("http:"), link))
                        .when(link.startswith("/"), F.concat(site, link)).otherwise(link))
    return F.coalesce(F.filter(whole, lambda link: F.instr(link, "://") > 0), F.array().cast("array<string>"))


def alias_groups(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page`` and ``component`` of every page that has an alias: the smallest page id among them.

    Each page is linked to the smallest page at each address that it stands for or
    names, so an address that very many pages name adds one edge a page.
    """
    named = F.array_union(F.array(F.col(url)), links_of(F.col(html), F.col(url)))
    places = written(pages.where(F.col(page_id).isNotNull() & F.col(url).isNotNull())
                     .select(F.col(page_id).alias("page"), F.explode(named).alias("link"))
                     .select("page", address(F.col("link")).alias("address")).where("address is not null").distinct(),
                     "addresses")
    first = places.groupBy("address").agg(F.min("page").alias("first"), F.max("page").alias("last")).where("first < last")
    edges = places.join(first, "address").select("page", "first")
    return connected_components(edges, "page", "first").withColumnRenamed("id", "page")


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, page_id: str = "page_id",
          url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    A page that a rule fits gets the longest rule's verdict.  Any other page is
    blocked if a rule blocks one of its aliases and none of them is allowed by a
    rule; without aliases it is allowed.  A null url has an empty host and path, no
    rule and no aliases.  Columns of ``pages`` named like an added one are replaced.
    """
    rules = RULES if rules is None else rules
    return apart(pages, [page_id, url, html], lambda rows: _judged(rows, rules, page_id, url, html))


def _judged(pages: DataFrame, rules: list[tuple[str, str, str]], page_id: str, url: str, html: str) -> DataFrame:
    judged = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": rule, "verdict": verdict})
    groups = written(alias_groups(pages, page_id, url, html), "aliases")
    decisions = (judged.where("verdict is not null").select(F.col(page_id).alias("page"), "verdict")
                 .join(groups, "page").groupBy("component").agg(F.min("verdict").alias("reached")))
    inherited = (groups.join(decisions, "component").groupBy("page").agg(F.min("reached").alias("reached"))
                 .withColumnRenamed("page", "alias_of"))
    return (judged.join(inherited, judged[page_id] == inherited["alias_of"], "left")
            .withColumn("verdict", F.coalesce("verdict", "reached", F.lit("allow"))).drop("alias_of", "reached"))
