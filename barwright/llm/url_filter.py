"""URL filter: rules first, then the paths that the rules' decisions suggest.

Each host's paths form a tree of segments.  Segments that vary from page to page
(numbers, identifiers) become wildcards.  Sibling branches with the same kind of
name are judged together where their share of blocked pages is alike.  A page that
no rule decides is blocked if the branches above it are: each branch's share of
blocked pages, among those that the rules decided, is smoothed towards that of the
branch above, and a host's first segments towards even odds.  A branch without
decided pages is as the one above it, however many names there are beside it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Allow or block, and a host suffix with the beginning of a path.
Rule = tuple[str, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A-Z only) and the path; both empty without ``://``."""
    after = F.when(url.contains("://"), F.substring_index(F.substr(url, F.locate("://", url) + 3), "#", 1))
    after = F.coalesce(F.substring_index(after, "?", 1), F.lit(""))
    host = F.substring_index(after, "/", 1)
    path = F.substr(after, F.length(host) + 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def matching_rule(host: Column, path: Column, rules: Iterable[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text and as verdict; null where none does.

    A rule fits its host and all subdomains, if the page's path starts with the rule's.
    """
    text = verdict = F.lit(None).cast("string")
    for action, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        of, slash, start = rule.partition("/")
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(slash + start)
        text, verdict = F.when(fits, F.lit(rule)).otherwise(text), F.when(fits, F.lit(action)).otherwise(verdict)
    return text, verdict


def template(segment: Column) -> Column:
    """A path segment with what varies replaced: digits as ``*``, a long or mixed name as ``*`` altogether."""
    name = F.regexp_replace(segment, "[0-9]+", "*")
    return F.when(name.rlike(r"[*].*[*]") | (F.length(segment) > 40), "*").otherwise(name)


def kind(name: Column) -> Column:
    """What sibling branches must share to merge: wildcards and the length of short names."""
    return F.when(name.contains("*"), name).when(F.length(name) <= 3, F.concat(F.lit("short"), F.length(name))).otherwise("name")


def judge(
    pages: DataFrame, rules: Iterable[Rule], smoothing: float = 4, alike: float = 0.15, most_blocked: float = 0.5
) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity) of every page.

    ``verdict`` is the rule's, else ``block`` where the page's ``template`` has a
    smoothed share of blocked pages, ``purity``, above ``most_blocked``.  Branches are
    judged together where their shares differ by less than ``alike``; ``smoothing`` is how many pages the
    share above counts for.

    A null or malformed url has an empty host and path.  Repeated rows come back
    repeated.  An empty table gives an empty result.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    segments = F.split(F.regexp_replace("path", "^/+", ""), "/+")
    whole = F.array_join(F.transform(segments, template), "/")
    rows = rows.select("*", rule.alias("rule"), verdict.alias("ruled"), whole.alias("template"))
    tree = _shares(rows, smoothing, alike).select(F.col("host").alias("h"), F.col("template").alias("t"), "purity")
    found = rows.join(tree, (F.col("host") == F.col("h")) & (F.col("template") == F.col("t")), "left")
    purity = F.coalesce("purity", F.lit(0.5))
    blocked = F.when(purity > most_blocked, "block").otherwise("allow")
    return found.select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", blocked).alias("verdict"), "template", purity.alias("purity")
    )


def _shares(rows: DataFrame, smoothing: float, alike: float) -> DataFrame:
    """(host, template, purity) of the templates at or below a branch with decided pages."""
    leaves = rows.groupBy("host", "template").agg(F.count("ruled").alias("decided"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    names = F.split("template", "/")
    branches = leaves.select("*", names.alias("names"), F.posexplode(names).alias("depth", "name")).withColumns({
        "above": F.array_join(F.slice("names", F.lit(1), F.col("depth")), "/"), "kind": kind(F.col("name")),
    })
    node = ["host", "depth", "above", "name", "kind"]
    counts = [F.sum(c).alias(c) for c in ("decided", "blocked")]
    nodes = branches.groupBy(*node).agg(*counts).where("decided > 0")
    # Siblings of one kind whose shares fall into the same band are one branch.
    own = (F.col("blocked") + smoothing / 2) / (F.col("decided") + smoothing)
    nodes = nodes.withColumn("band", F.floor(own / alike))
    group = ["host", "depth", "above", "kind", "band"]
    merged = nodes.select(*node, "band").join(nodes.groupBy(*group).agg(*counts), group)
    line = F.array_sort(F.collect_list(F.struct("depth", "decided", "blocked")))
    smoothed = F.aggregate(line, F.lit(0.5), lambda p, b: (b["blocked"] + smoothing * p) / (b["decided"] + smoothing))
    return branches.select("template", *node).join(merged, node).groupBy("host", "template").agg(smoothed.alias("purity"))
