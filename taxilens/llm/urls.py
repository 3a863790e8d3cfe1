"""Judge web addresses by rules, and where no rule fits, by learned path templates.

The paths of each host form a tree.  Where a node has many small branches whose
labels agree, they are variable and become one wildcard, and so do single pages;
all other branches keep their names.  Templates of a host whose labelled pages are blocked about equally
often are merged.  A template is blocked when the smoothed share of blocked
pages among its labelled ones on that host exceeds one half.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.scratch import saved

#: Action by address prefix; a prefix is a host, which stands for its subdomains too, and a path.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Stands for a segment that varies; no segment holds a slash.
OPEN = "/"
#: Branches of a node from which on small ones may be variable.
MANY_BRANCHES = 20
#: Share of blocked pages that a template without labels is taken to have, and the labelled pages that this is worth.
PRIOR, PRIOR_WEIGHT = 0.5, 4.0
#: Standard errors within which two shares count as similar.
SIMILAR = 1.96


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of ``url``; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns({"host": F.translate(part(1), upper, upper.lower()), "path": part(2)})


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, as a struct of ``rule`` and ``verdict``."""
    found = []
    for action, prefix in sorted(rules, key=lambda r: -len(r[1])):
        host, slash, path = prefix.partition("/")
        own = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        fits = own & F.startswith("path", F.lit(slash + path))
        found.append(F.when(fits, F.struct(F.lit(prefix).alias("rule"), F.lit(action).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def path_templates(pages: DataFrame) -> DataFrame:
    """Each address's ``template``: its path with variable segments as ``*``, learned for each host.

    ``pages`` has ``host``, ``path`` and ``blocked``, the label of a page, null
    where it has none.  Equal addresses count as one.  Returns one row for each
    address: ``host``, ``path``, ``template``, and how many of its pages are
    ``labelled`` and ``blocked``.

    A segment's node is the path before it.  Segments that vary at their depth
    of the host are left open in it, so that pages below different ids meet.
    What is left of a path that no other address shares is ``*`` or ``**``.
    """
    labels = [F.count("blocked").alias("labelled"), F.count_if("blocked").alias("blocked")]
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    addresses = saved(pages.groupBy("host", "path").agg(*labels).withColumn("segments", segments), "addresses")
    address = ["host", "path", "labelled", "blocked"]
    left = F.size("segments") - 1 - F.col("depth")
    steps = addresses.select(*address, "segments", F.posexplode("segments").alias("depth", "segment"))
    steps = steps.select(*address, "depth", "segment", left.alias("left"))
    common = named_branches(steps, ["host", "depth"])
    known = F.when(F.col("n").isNull(), OPEN).otherwise(F.col("segment"))
    in_order = lambda *columns: F.array_sort(F.collect_list(F.struct("depth", "segment", *columns))).alias("steps")
    paths = steps.join(common, ["host", "depth", "segment"], "left").groupBy(*address).agg(in_order(known.alias("known")))
    before = lambda depth: F.xxhash64(F.slice(F.col("steps.known"), F.lit(1), depth))
    placed = F.transform("steps", lambda s: F.struct(s["depth"], s["segment"], before(s["depth"]).alias("node")))
    left = F.size("steps") - 1 - F.col("depth")
    steps = saved(
        paths.select(*address, "steps", F.inline(placed)).select(*address, "depth", "segment", "node", left.alias("left")), "steps"
    )
    node = ["host", "depth", "node"]
    named = steps.join(named_branches(steps, node), [*node, "segment"], "left").groupBy(*address).agg(in_order("n"))
    alone = F.array_position(F.transform("steps", lambda s: F.coalesce(s["n"] == 1, F.lit(False))), True).cast("int")
    shown = F.when(alone > 0, alone).otherwise(F.size("steps"))
    names = F.transform("steps", lambda s: F.concat(F.lit("/"), F.when(s["n"].isNull(), "*").otherwise(s["segment"])))
    rest = F.size("steps") - shown
    rest = F.when(rest == 0, "").when(rest == 1, "/*").otherwise("/**")
    template = F.concat(F.array_join(F.slice(names, F.lit(1), shown), ""), rest)
    roots = addresses.where(F.size("segments") == 0).select(*address, F.lit("").alias("template"))
    return named.select(*address, template.alias("template")).union(roots)


def named_branches(steps: DataFrame, node: list[str]) -> DataFrame:
    """The branches of each node that keep their name, with their number of addresses ``n``.

    A branch of a node with many branches keeps its name when it has at least
    as many addresses as the node has branches, or when most of its labels say
    otherwise than most of its siblings' labels.
    """
    branches = steps.groupBy(*node, "segment").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("left") > 0).alias("deeper"),
        F.sum("labelled").alias("labelled"),
        F.sum("blocked").alias("blocked"),
    )
    shared = (F.col("n") > 1) | (F.col("deeper") > 0)
    nodes = branches.groupBy(*node).agg(
        F.count_if(shared).alias("branches"), F.sum("labelled").alias("all"), F.sum("blocked").alias("all_blocked")
    )
    siblings = 2 * (F.col("all_blocked") - F.col("blocked")) > F.col("all") - F.col("labelled")
    differs = (F.col("labelled") > 0) & ((2 * F.col("blocked") > F.col("labelled")) != siblings)
    large = (F.col("branches") < MANY_BRANCHES) | (F.col("n") >= F.col("branches"))
    return branches.where(shared).join(nodes, node).where(large | differs).select(*node, "segment", "n")


def merge_similar(counts: pd.DataFrame) -> pd.DataFrame:
    """Pool the labels of a host's templates whose shares of blocked pages do not differ significantly.

    ``counts`` has a row for each pair of ``labelled`` (above 0) and ``blocked``
    pages, and the number of ``templates`` with that pair.  The result adds
    ``share``, the smoothed share of blocked pages in the pair's pool.
    """
    counts = counts.assign(_own=counts["blocked"] / counts["labelled"]).sort_values(["_own", "labelled"])
    pool, pools = [0, 0], []
    for n, k, templates in zip(counts["labelled"], counts["blocked"], counts["templates"], strict=True):
        if pool[0]:
            both = (pool[1] + k) / (pool[0] + n)
            error = (both * (1 - both) * (1 / pool[0] + 1 / n)) ** 0.5
            if abs(pool[1] / pool[0] - k / n) > SIMILAR * error:
                pool = [0, 0]
        pool[0] += int(n * templates)
        pool[1] += int(k * templates)
        pools.append(pool)
    shares = [(k + PRIOR_WEIGHT * PRIOR) / (n + PRIOR_WEIGHT) for n, k in pools]
    return counts.drop(columns="_own").assign(share=shares)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, labels: DataFrame | None = None) -> DataFrame:
    """The verdict on each page's ``url``: ``allow`` or ``block``.

    ``pages`` has ``page_id`` and ``url``.  A rule's verdict also labels its
    page for the templates.  ``labels`` gives further labelled pages, in
    ``pages`` or not, as ``url`` and ``blocked`` (boolean; null is no label);
    they count for their template, and rules stay above them.  Labels count on
    their own host only; pages of a template without labels there are allowed.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (null: none fits),
    ``verdict``, ``template`` and ``purity`` (the template's smoothed share of
    blocked pages).
    """
    ruled = with_host_and_path(pages.select("page_id", "url")).drop("url").withColumn("_found", matching_rule(rules))
    ruled = ruled.select("page_id", "host", "path", "_found.rule", F.col("_found.verdict").alias("_ruled"))
    evidence = ruled.select("host", "path", (F.col("_ruled") == "block").alias("blocked"))
    if labels is not None:
        evidence = evidence.union(with_host_and_path(labels.select("url", "blocked")).select("host", "path", "blocked"))
    addresses = saved(path_templates(evidence), "templates")
    sums = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    own = addresses.groupBy("host", "template").agg(*sums).where("labelled > 0")
    pair = ["host", "labelled", "blocked"]
    pooled = (
        own.groupBy(*pair)
        .agg(F.count("*").alias("templates"))
        .groupBy("host")
        .applyInPandas(merge_similar, "host string, labelled long, blocked long, templates long, share double")
    )
    shares = own.join(pooled, pair).select("host", "template", "share")
    purity = addresses.join(shares, ["host", "template"], "left").select(
        "host", "path", "template", F.coalesce("share", F.lit(PRIOR)).alias("purity")
    )
    verdict = F.coalesce("_ruled", F.when(F.col("purity") > 0.5, "block").otherwise("allow"))
    return ruled.join(purity, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity"
    )
