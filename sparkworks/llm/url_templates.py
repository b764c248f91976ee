"""Block or allow web addresses by rules and, where no rule fits, by the template of their path.

The paths of each host form a tree.  Segments that vary (they hold digits, or their place has many
values for its rows) become wildcards, so addresses made from one template meet in one leaf.
Addresses that a rule decides are the labels: branches whose shares of blocked labels do not differ
more than chance allows are merged, and a template is blocked when its smoothed share is high.  At a
wildcard the share among its different values must be high too: one blocked value, however common,
says nothing about the others.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.session import written

LEAST_DEPTH = 3             # segments kept apart at least; rules on deeper paths need more
PRIOR_LABELS = 2.0          # weight of the assumption that half of the labels are blocked
LEAST_PURITY = 0.9          # smoothed share of blocked labels, and of blocked values, from which a template is blocked
DEVIATIONS = 2.0            # branches closer than this many standard deviations are alike

WILDCARD, MERGED = "/*", "/+"   # names of branches; no segment holds a slash

Rule = tuple[str, str, str]  # verdict, host, start of the path

RULES: list[Rule] = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and for addresses without ://."""
    host = F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER)
    path = F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as struct(rule, verdict); null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _segments(path: Column, depth: int) -> list[Column]:
    """The first segments of a path; empty where it has ended."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return [F.coalesce(F.get(segments, F.lit(i)), F.lit("")) for i in range(depth)]


def _standing_values(tree: DataFrame, above: list[str], segment: str) -> DataFrame:
    """The values of a segment that stay branches of their own: (*above, segment).

    A value stands out if its rows are at least the square root of all rows at its place.  The others
    vary if they are at least as many as the square root of their rows: names and titles go on like
    that as a table grows, while languages or sections soon have all been seen."""
    values = tree.where((F.col(segment) != "") & ~F.col(segment).rlike("[0-9]")).groupBy(*above, segment).agg(F.sum("rows").alias("own"))
    values = values.join(values.groupBy(*above).agg(F.sum("own").alias("all")), above).withColumn("out", F.col("own") * F.col("own") >= F.col("all"))
    others = values.where(~F.col("out")).groupBy(*above).agg((F.count("*") * F.count("*") >= F.sum("own")).alias("vary"))
    return values.join(others, above, "left").where(F.col("out") | ~F.col("vary")).select(*above, segment)


def blocked_paths(urls: DataFrame, depth: int) -> DataFrame:
    """Hosts and first segments (s0, s1, ...) of the paths whose template is blocked.

    ``urls`` has host, the segments and the number ``blocked`` (1, 0 or null for unlabelled)."""
    segments = [f"s{i}" for i in range(depth)]
    leaf = [f"t{i}" for i in range(depth)]
    tree = written(urls.groupBy("host", *segments).agg(
        F.count("*").alias("rows"), F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked")), "path-segments")
    for i in range(depth):  # from the root down: values that vary share one branch
        above = ["host", *leaf[:i]]
        standing = _standing_values(tree, above, segments[i]).withColumn("stands", F.lit(True))
        tree = tree.join(standing, [*above, segments[i]], "left").withColumn(
            leaf[i], F.when(F.col("stands") | (F.col(segments[i]) == ""), F.col(segments[i])).otherwise(WILDCARD)).drop("stands")
        tree = written(tree, "path-templates")
    for i in reversed(range(depth)):  # from the leaves up: labelled branches with like labels become one
        around = ["host", *leaf[:i], *leaf[i + 1:]]
        branch = (tree.where(F.col(leaf[i]) != WILDCARD).groupBy(*around, leaf[i])
                  .agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("k")).where("n > 0"))
        share = (F.col("pool_k") + PRIOR_LABELS / 2) / (F.col("pool_n") + PRIOR_LABELS)
        alike = (branch.join(branch.groupBy(*around).agg(F.sum("n").alias("pool_n"), F.sum("k").alias("pool_k"), F.count("*").alias("branches")), around)
                 .where("branches > 1")
                 .where(F.abs(F.col("k") / F.col("n") - share) <= DEVIATIONS * F.sqrt(share * (1 - share) / F.col("n")))
                 .select(*around, leaf[i], F.lit(True).alias("alike")))
        tree = tree.join(alike, [*around, leaf[i]], "left").withColumn(
            leaf[i], F.when(F.col("alike") & (F.col(leaf[i]) != ""), F.lit(MERGED)).otherwise(F.col(leaf[i]))).drop("alike")
    tree = written(tree, "merged-templates")
    pure = lambda bad, clean: (bad + PRIOR_LABELS / 2) / (bad + clean + PRIOR_LABELS) >= LEAST_PURITY
    bad, clean = F.col("blocked"), F.col("labelled") - F.col("blocked")
    counts = [F.sum(bad).alias("bad"), F.sum(clean).alias("clean")]
    blocked = pure(F.col("bad"), F.col("clean"))
    for s, t in zip(segments, leaf):
        counts += [F.count_distinct(F.when(n > 0, F.col(s))).alias(f"{name}_{s}") for name, n in (("bad", bad), ("clean", clean))]
        blocked &= (F.col(t) != WILDCARD) | pure(F.col(f"bad_{s}"), F.col(f"clean_{s}"))
    templates = tree.where("labelled > 0").groupBy("host", *leaf).agg(*counts).where(blocked)
    return tree.join(templates, ["host", *leaf], "left_semi").select("host", *segments)


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict (allow or block).

    ``pages`` has page_id and url; other columns are ignored.  Null urls and those without :// have
    an empty host and path and are allowed, as is every template without labels."""
    depth = max([LEAST_DEPTH, *(1 + len([s for s in start.split("/") if s]) for _, _, start in rules)])  # one more than the deepest rule
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    fits = rule_for(F.col("host"), F.col("path"), rules)
    urls = urls.select("*", fits.alias("fits"), *(s.alias(f"s{i}") for i, s in enumerate(_segments(F.col("path"), depth))))
    urls = urls.withColumn("blocked", F.when(F.col("fits").isNotNull(), (F.col("fits.verdict") == "block").cast("int")))
    templates = blocked_paths(urls, depth).withColumn("template_blocked", F.lit(True))
    own = F.when(F.col("template_blocked"), "block").otherwise("allow")
    return (urls.join(templates, ["host", *(f"s{i}" for i in range(depth))], "left")
            .select("page_id", "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", own).alias("verdict")))


def pages_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for the address of every row of ``pages``."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), RULES)
