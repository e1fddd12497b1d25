"""URL filter: rules first, then what is known of a page's host.

Rules such as ``block example.com/en/`` judge the pages they fit. Every other
page is judged by the reputation of its host, learnt from pages with a known
outcome. A host has few of these, so its share of bad pages is shrunk towards
that of its registered domain, that towards its suffix, and that towards all
pages. How strongly each level pulls is estimated from the data: beta-binomial
priors, whose concentration follows from how much the members of a group differ
beyond chance. A host is blocked if even the lower bound of its share is high.
Doubt about a group's own share is passed on to its members, so a host without
evidence of its own or nearby is not blocked.

Everything is built from DataFrame functions. Outcomes are summed per host
before they are shuffled, so a host with very many pages costs no more than
others, and what is joined to the pages is one row per host.

Null urls and urls without ``://`` have an empty host and path, which no rule
fits; their host is judged like any other. Repeated pages count once each.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import staged

#: The least and greatest correlation of outcomes within a group: a prior then
#: weighs as much as 999 pages at most, and as much as 0.001 at least.
CORRELATION = (0.001, 0.999)


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, in lower case."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: Column, long_suffixes: Sequence[str] = ()) -> Column:
    """The suffix and one label before it. Suffixes are the last label, or one of ``long_suffixes`` like ``co.uk``."""
    short = F.substring_index(host, ".", -2)
    return F.when(short.isin(*long_suffixes), F.substring_index(host, ".", -3)).otherwise(short) if long_suffixes else short


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.

    ``rules`` holds pairs of a verdict and ``host/path``. A rule fits its host
    and all hosts below it, if the path starts with the rule's. Of rules with
    the same length, the one with the longer host counts. All rules become one
    expression, which suits some hundreds of them."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, pattern in sorted(rules, key=lambda r: (len(r[1]), r[1].index("/"))):  # later ones take precedence
        name, slash, start = pattern.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, pattern).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _correlation(members: DataFrame, group: str) -> float:
    """How alike the outcomes of one member are, beyond its group's share.

    With correlation c, a member's bad pages vary by n p (1 - p) (1 + (n - 1) c);
    c solves this for the sum over all members of all groups. As p comes from
    the same members, squares are scaled up by n / (n - 1) for a group of n."""
    known, bad = F.col("known"), F.col("bad")
    members = members.where("known > 0")
    shares = members.groupBy(group).agg(((F.sum("bad") + 0.5) / (F.sum("known") + 1)).alias("_p"), F.count("*").alias("_n")).where("_n > 1")
    spread = F.col("_p") * (1 - F.col("_p"))
    more, pairs = members.join(shares, group).agg(
        F.sum(F.pow(bad - known * F.col("_p"), 2) * F.col("_n") / (F.col("_n") - 1) - known * spread), F.sum(known * (known - 1) * spread)).first()
    return min(max(more / pairs if pairs else 0.1, CORRELATION[0]), CORRELATION[1])


def host_reputation(outcomes: DataFrame, long_suffixes: Sequence[str] = (), deviations: float = 3.0) -> DataFrame:
    """One row per host of ``outcomes`` (``host``, ``bad``): ``host``, ``known`` pages, ``risk``
    (the expected share of bad pages) and ``risk_bound``, ``deviations`` standard deviations below it. At 3, the
    share is above the bound with 90 % probability at least, whatever its distribution (Cantelli's inequality).

    ``bad`` is null for pages with unknown outcome. Hosts with such pages only
    have the risk of their domain, and an unknown domain that of its suffix."""
    domain = registered_domain(F.col("host"), long_suffixes)
    suffix = F.when(F.instr("domain", ".") > 0, F.expr("substring(domain, instr(domain, '.') + 1)")).otherwise(F.col("domain"))
    level = outcomes.groupBy("host").agg(
        F.count("bad").cast("double").alias("known"), F.coalesce(F.sum(F.col("bad").cast("double")), F.lit(0.0)).alias("bad"))
    levels = []
    for key, group, name in (("host", "domain", domain), ("domain", "suffix", suffix), ("suffix", "world", F.lit("all"))):
        level = staged(level.withColumn(group, name), key)
        alike = _correlation(level, group)
        levels.append((key, group, level, 1 / alike - 1))
        once = 1 / (1 + (F.col("known") - 1) * alike)  # pages of one member tell less about the group than as many members would
        level = level.groupBy(group).agg(F.sum(F.col("known") * once).alias("known"), F.sum(F.col("bad") * once).alias("bad"))

    _, known, bad = level.first() or ("all", 0.0, 0.0)
    share = (bad + 0.5) / (known + 1)
    prior, doubt = F.lit(share), F.lit(share * (1 - share) / (known + 2))
    groups = None
    for key, group, level, weight in reversed(levels):
        total = F.col("known") + weight
        rated = ((level if groups is None else level.join(groups, group)).withColumn("risk", (F.col("bad") + weight * prior) / total)
                 .withColumn("variance", F.col("risk") * (1 - F.col("risk")) / (total + 1) + F.pow(weight / total, 2) * doubt))
        groups = rated.select(key, F.col("risk").alias("prior"), F.col("variance").alias("doubt"))
        prior, doubt = F.col("prior"), F.col("doubt")
    return rated.select("host", F.col("known").cast("long").alias("known"), "risk", (F.col("risk") - deviations * F.sqrt("variance")).alias("risk_bound"))


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], outcomes: DataFrame | None = None, highest_risk: float = 0.5) -> DataFrame:
    """``pages`` (with ``url``) and ``host``, ``path``, ``rule``, ``verdict``, ``risk`` and ``risk_bound``.

    Hosts get their reputation from the pages that a rule judges, and from
    ``outcomes`` (``url``, and ``bad``: whether the page turned out to be bad)
    if there are any. It judges the pages that no rule fits: ``block`` if
    ``risk_bound`` is above ``highest_risk``, else ``allow``. Columns of
    ``pages`` with one of the new names are replaced."""
    new = ("host", "path", "rule", "verdict", "risk", "risk_bound")
    parsed = pages.select(*(c for c in pages.columns if c not in new), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    parsed = parsed.select("*", rule.alias("rule"), verdict.alias("_ruled"))
    seen = parsed.select("host", (F.col("_ruled") == "block").alias("bad"))
    if outcomes is not None:
        seen = seen.unionByName(outcomes.select(url_host(F.col("url")).alias("host"), "bad"))
    known = host_reputation(seen)
    by_host = F.when(F.col("risk_bound") > highest_risk, "block").otherwise("allow")
    return (parsed.join(known.drop("known"), "host", "left")
            .select(*parsed.drop("host", "path", "rule", "_ruled").columns, "host", "path", "rule",
                    F.coalesce("_ruled", by_host).alias("verdict"), "risk", "risk_bound"))
