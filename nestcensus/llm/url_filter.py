"""URL filter: explicit rules first, then labelled purity of path templates.

The paths of each host form a tree. Segments that look like identifiers, and segments
that are rare among many siblings, become wildcards; the result is a path's template.
Replacing a template's literal segments from the end gives its ancestors. A template whose
share of bad labels cannot be told from its parent's is merged into the parent. Pages are
blocked where the smoothed share of bad labels of their merged template is too high. Only
DataFrame functions are used.

Defined cases: null urls and urls without ``://`` have an empty host and path and share one
template. Templates without labels take the overall share. Repeated pages are judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcensus.llm.common import stored, table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ``host/path`` prefixes and what to do with them; the longest that fits decides.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Numbers, dates, hexadecimal and very long names, with or without a file ending.
IDENTIFIER = r"^([0-9][0-9_.-]*|[0-9a-fA-F-]{8,}|.{40,})(\.[A-Za-z]{1,5})?$"


@dataclass(frozen=True)
class TemplateLimits:
    """When segments become wildcards, branches merge and templates are blocked."""

    siblings: int = 20          # a parent with this many different children ...
    rare_share: float = 0.01    # ... generalises those that hold less than this share of its pages
    deviations: float = 2.0     # branches within so many standard deviations of their parent merge
    prior_labels: float = 10.0  # weight of the overall share when a template's share is smoothed
    max_bad_share: float = 0.5


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the page's or a parent domain and whose path starts the page's."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def path_templates(paths: DataFrame, limits: TemplateLimits) -> DataFrame:
    """``host, path, template`` (array of segments, variable ones as ``*``) of distinct paths with ``pages``."""
    shaped = paths.select("host", "path", "pages", F.transform(
        F.filter(F.split("path", "/"), lambda s: s != ""),
        lambda s: F.when(s.rlike(IDENTIFIER), F.lit("*")).otherwise(s)).alias("shape"))
    steps = shaped.select("host", "path", "pages", "shape", F.posexplode_outer("shape").alias("depth", "segment")).withColumn(
        "parent", F.slice("shape", 1, F.coalesce("depth", F.lit(0))))
    children = steps.where("segment <> '*'").groupBy("host", "parent", "segment").agg(F.sum("pages").alias("n"))
    parents = children.groupBy("host", "parent").agg(F.count("*").alias("siblings"), F.sum("n").alias("total")).where(
        F.col("siblings") >= limits.siblings)
    rare = children.join(parents, ["host", "parent"]).where(F.col("n") < limits.rare_share * F.col("total")).select(
        "host", "parent", "segment", F.lit(True).alias("rare"))
    return steps.join(rare, ["host", "parent", "segment"], "left").groupBy("host", "path").agg(
        F.sort_array(F.collect_list(F.when(F.col("depth").isNotNull(), F.struct(
            "depth", F.when(F.col("rare"), F.lit("*")).otherwise(F.col("segment")).alias("s"))))).alias("t")).select(
        "host", "path", F.transform("t", lambda x: x["s"]).alias("template"))


def template_purity(pages: DataFrame, limits: TemplateLimits) -> DataFrame:
    """``host, path, template, labelled, bad_share`` for pages with ``bad`` (1, 0 or null: no label)."""
    paths = stored(pages.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")), "url_paths")
    literals = F.size(F.filter("template", lambda s: s != "*"))
    # The template's k-th ancestor has its last k literal segments replaced.
    levels = path_templates(paths, limits).select("host", "path", "template", F.explode(F.sequence(F.lit(0), literals)).alias("level"))
    kept = F.col("literals") - F.col("level")
    before = lambda i: F.size(F.filter(F.slice("template", 1, i + 1), lambda s: s != "*"))
    chain = stored(levels.withColumn("literals", literals).select(
        "host", "path", "level", F.concat(F.lit("/"), F.array_join(F.transform(
            "template", lambda s, i: F.when(before(i) <= kept, s).otherwise(F.lit("*"))), "/")).alias("node")), "url_templates")
    counts = paths.select("host", "path", "labelled", "bad")
    nodes = chain.join(counts, ["host", "path"]).groupBy("host", "node").agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    overall = paths.agg((F.sum("bad") / F.greatest(F.sum("labelled"), F.lit(1))).alias("p")).first()["p"] or 0.0
    steps = chain.join(nodes, ["host", "node"]).groupBy("host", "path").agg(
        F.sort_array(F.collect_list(F.struct("level", "node", "labelled", "bad"))).alias("steps"))

    def differs(x: Column, i: Column) -> Column:
        parent = F.get("steps", i + 1)
        share = parent["bad"] / F.greatest(parent["labelled"], F.lit(1))
        spread = F.sqrt(x["labelled"] * share * (1 - share))
        return parent.isNull() | (F.abs(x["bad"] - x["labelled"] * share) > limits.deviations * spread)

    merged = steps.select("host", "path", F.get(F.filter("steps", differs), F.lit(0)).alias("m"))
    return merged.select("host", "path", F.col("m.node").alias("template"), F.col("m.labelled").alias("labelled"), (
        (F.col("m.bad") + limits.prior_labels * overall) / (F.col("m.labelled") + limits.prior_labels)).alias("bad_share"))


def filter_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str] = RULES,
                limits: TemplateLimits = TemplateLimits()) -> DataFrame:
    """Per page: ``host, path, rule, verdict`` and the template with its labels.

    ``labels`` has ``page_id`` and ``bad`` (1 or 0) for some pages.
    """
    known = labels.groupBy("page_id").agg(F.max("bad").alias("bad"))
    placed = stored(pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
                    .join(known, "page_id", "left"), "url_pages")
    purity = template_purity(placed, limits)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = F.create_map(*[F.lit(x) for item in rules.items() for x in item]) if rules else F.lit(None).cast("map<string,string>")
    judged = F.when(F.col("bad_share") > limits.max_bad_share, F.lit("block")).otherwise(F.lit("allow"))
    return placed.join(purity, ["host", "path"]).withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(F.try_element_at(ruled, F.col("rule")), judged).alias("verdict"),
        "template", "labelled", "bad_share")


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every row of ``pages``; a page counts as bad if its label says low quality or toxic."""
    labels = table(spark, folder, "labels").select(
        F.col("doc_id").alias("page_id"), F.greatest(1 - F.col("quality"), F.col("toxic")).alias("bad"))
    return filter_urls(table(spark, folder, "pages"), labels)
