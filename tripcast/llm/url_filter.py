"""URL filtering by host rules and by templates of each host's paths.

A host's paths form a tree of segments. Segments that vary from page to page (numbers, and words
below a node where most pages have one of their own) become wildcards, so that pages of one kind
share a template. Segments that a rule names stay, as its pages say nothing about their siblings.
Templates are then judged by the pages whose verdict is known: sibling branches whose shares of
allowed pages do not differ significantly are judged together, and a branch is rejected when its
smoothed share of allowed pages is low. All tree work runs on counts per template.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.rows import stored
from tripcast.sources.tables import read_table

# verdict, host and start of the path; a rule also holds for all subdomains
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/")]
SIGNIFICANT = 2.0    # standard errors by which a share must differ from what is expected
LEAST_PAGES = 1 + int(SIGNIFICANT**2)  # below a node; with fewer, no share differs significantly from a half
PRIOR_PAGES = 4.0    # weight of the even prior in the smoothed share
LEAST_PURITY = 0.3   # templates with a smaller smoothed share of allowed pages are rejected


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    lower = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(lower, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))) \
            .otherwise(found)
    return found


def named_segments(host: Column, path: Column, rules=RULES) -> Column:
    """How many of a path's first segments stand whole in a rule for its host."""
    starts = {(rule_host, rule_path[:k + 1]) for _, rule_host, rule_path in rules
              for k, c in enumerate(rule_path) if k and c == "/"}
    named = F.lit(0)
    for rule_host, start in sorted(starts, key=lambda s: (s[1].count("/"), s)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & F.concat(path, F.lit("/")).startswith(start)
        named = F.when(fits, start.count("/") - 1).otherwise(named)
    return named


def _segments(path: Column, named: Column) -> Column:
    """All segments of a path, unnamed ones with digits as wildcards."""
    parts = F.split(F.regexp_replace(path, "^/", ""), "/")
    return F.transform(parts, lambda s, k: F.when((k >= named) & s.rlike("[0-9]"), F.lit("*")).otherwise(s))


def judged_templates(paths: DataFrame) -> DataFrame:
    """Purity of each host's templates from ``paths`` (host, segments, named, pages, allowed, blocked).

    Returns host, segments and purity, the smoothed share of allowed pages. The words below a node
    vary if significantly more than half of the pages there have one that no other page has.
    """
    tree = paths.withColumn("template", F.col("segments"))
    deepest = tree.agg(F.max(F.size("template"))).first()[0] or 0
    for level in range(1, deepest + 1):
        parent = F.slice("template", 1, level - 1)
        word = F.get("template", F.lit(level - 1))
        free = (F.size("template") >= level) & (F.col("named") < level)
        words = tree.filter(F.size("template") >= level) \
            .groupBy("host", parent.alias("parent"), word.alias("word"), (free & (word != "*")).alias("free")).agg(F.sum("pages").alias("pages"))
        own = F.when(F.col("free"), F.col("pages")).otherwise(0)
        nodes = stored(words.groupBy("host", "parent").agg(F.sum("pages").alias("below"), F.sum(own).alias("all"), F.count_if(own == 1).alias("single"))
                       .filter(F.col("below") >= LEAST_PAGES), "tree_nodes")
        if nodes.isEmpty():
            break  # nor can any node further down vary
        varied = nodes.filter(F.col("single") / F.nullif("all", F.lit(0)) - 0.5 > SIGNIFICANT * F.sqrt(0.25 / F.nullif("all", F.lit(0)))) \
            .select("host", "parent", F.lit(True).alias("varies"))
        if varied.isEmpty():
            continue
        general = F.concat(parent, F.array(F.lit("*")), F.slice("template", F.lit(level + 1), F.size("template")))
        tree = stored(tree.withColumn("parent", parent).join(varied, ["host", "parent"], "left")
                      .withColumn("template", F.when(free & F.col("varies"), general).otherwise(F.col("template")))
                      .drop("parent", "varies"), "template_tree")
    branches = tree.groupBy("host", "template").agg(F.sum("allowed").alias("good"), F.sum("blocked").alias("bad")) \
        .withColumn("parent", F.slice("template", 1, F.greatest(F.size("template") - 1, F.lit(0))))
    siblings = branches.groupBy("host", "parent").agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    n, all_n = F.col("good") + F.col("bad"), F.col("all_good") + F.col("all_bad")
    share = F.col("all_good") / F.nullif(all_n, F.lit(0))
    error = F.sqrt(share * (1 - share) / F.nullif(n, F.lit(0)))
    alike = F.coalesce(F.abs(F.col("good") / F.nullif(n, F.lit(0)) - share) <= SIGNIFICANT * error, F.lit(False))
    purity = lambda good, n: (good + PRIOR_PAGES / 2) / (n + PRIOR_PAGES)
    judged = branches.join(siblings, ["host", "parent"]).select(
        "host", "template", F.when(alike, purity(F.col("all_good"), all_n)).otherwise(purity(F.col("good"), n)).alias("purity"))
    return tree.select("host", "segments", "template").join(judged, ["host", "template"]).select("host", "segments", "purity")


def judge_urls(pages: DataFrame, rules=RULES, labels: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict of every row.

    A rule's verdict stands; other pages are blocked if their template is rejected. Templates are
    judged by the pages that rules decide and by ``labels`` (page_id, good), which say of some pages
    whether they are good. A page that any label calls bad counts as bad. A template of which nothing
    is known is allowed, as are pages without a URL.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")) \
        .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)) \
        .withColumn("named", named_segments(F.col("host"), F.col("path"), rules)) \
        .withColumn("segments", _segments(F.col("path"), F.col("named")))
    known = F.col("found.verdict")
    if labels is not None:
        urls = urls.join(labels.groupBy("page_id").agg(F.min("good").alias("good")), "page_id", "left")
        known = F.coalesce(known, F.when(F.col("good"), "allow").when(~F.col("good"), "block"))
    counts = stored(urls.groupBy("host", "segments").agg(
        F.max("named").alias("named"), F.count_distinct("path").alias("pages"),
        F.count_if(known == "allow").alias("allowed"), F.count_if(known == "block").alias("blocked")), "templates")
    rejected = stored(judged_templates(counts).filter(F.col("purity") < LEAST_PURITY)
                      .select("host", "segments", F.lit(True).alias("rejected")), "rejected_templates")
    return urls.join(rejected, ["host", "segments"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("rejected"), "block"), F.lit("allow")).alias("verdict"))


def filtered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all crawled pages."""
    return judge_urls(read_table(spark, folder, "pages"))
