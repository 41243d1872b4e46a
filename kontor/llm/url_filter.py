"""URL verdicts from hand-written rules and learned path templates.

Each host's paths form a tree of segments. Level by level, a segment stays in
the template only if its labelled URLs differ clearly from those of its
siblings; variable segments (numbers, names) and branches that behave alike
merge into one wildcard. A template grows as long as its labelled URLs disagree,
however deep that is. Its share of blocked URLs, smoothed towards its host's and
all hosts', decides about the URLs without a rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.storage import stored
from kontor.llm.urls import host_of, path_of
from kontor.sources.tables import read_table

# Verdict, then host and path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
CLEARLY = 4.0  # twice the log likelihood that telling a branch from its siblings has to gain
SMOOTHING = 5.0  # URLs that the wider share counts for
BLOCKED_SHARE = 0.8  # of a rejected template, smoothed


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits a URL, as ``rule`` and ``verdict``.

    A rule fits its own host and all subdomains, where the path starts with its path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda x: len(x[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def share(blocked: str, labelled: str, wider: Column | str) -> Column:
    wider = F.col(wider) if isinstance(wider, str) else wider
    return (F.col(blocked) + SMOOTHING * wider) / (F.col(labelled) + SMOOTHING)


def gain(blocked: Column, labelled: Column, all_blocked: Column, all_labelled: Column) -> Column:
    """Twice the log likelihood gained by giving a branch a share of its own (the G statistic)."""
    def fit(some: Column, of: Column) -> Column:
        return sum((sign * F.when(n > 0, n * F.log(n)).otherwise(0.0) for sign, n in ((1, some), (1, of - some), (-1, of))), F.lit(0.0))

    return 2 * (fit(blocked, labelled) + fit(all_blocked - blocked, all_labelled - labelled) - fit(all_blocked, all_labelled))


def path_templates(paths: DataFrame) -> DataFrame:
    """Add ``template`` to rows of ``host``, ``path``, ``urls``, ``labelled`` and ``blocked`` (counts)."""
    sums = [F.sum(c).alias(c) for c in ("labelled", "blocked")]
    disagree = (F.col("blocked") > 0) & (F.col("blocked") < F.col("labelled"))
    grows = paths.groupBy("host").agg(*sums).select("host", disagree.alias("grows"))
    rows = paths.join(grows, "host").withColumn("template", F.lit(""))
    level = 0
    while True:
        rows = stored(rows, "path_templates")
        part = F.get(F.split(F.ltrim(F.col("path"), F.lit("/")), "/"), F.lit(level))
        rows = rows.withColumn("part", F.when(F.col("grows"), part))
        branches = rows.where("part is not null").groupBy("host", "template", "part").agg(*sums)
        if branches.isEmpty():
            return rows.drop("part", "grows")
        siblings = branches.groupBy("host", "template").agg(
            F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"), F.count(F.lit(1)).alias("siblings"))
        # Among many siblings some differ by chance, so each has to gain more.
        apart = gain(*map(F.col, ("blocked", "labelled", "all_blocked", "all_labelled"))) >= CLEARLY + 2 * F.log("siblings")
        named = branches.join(siblings, ["host", "template"]).withColumn(
            "longer", F.concat("template", F.lit("/"), F.when(apart, F.col("part")).otherwise("*")))
        grows = named.groupBy("host", "longer").agg(*sums).select("host", "longer", disagree.alias("still"))
        steps = named.select("host", "template", "part", "longer").join(grows, ["host", "longer"])
        rows = rows.join(steps, ["host", "template", "part"], "left").select(
            *paths.columns, F.coalesce("still", F.lit(False)).alias("grows"), F.coalesce("longer", "template").alias("template"))
        level += 1


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """A verdict for every URL of ``pages``.

    Returns ``page_id``, ``host``, ``path``, the ``rule`` that decided (or null),
    ``verdict`` (``allow`` or ``block``), and for URLs without a rule the path
    ``template`` and its smoothed ``blocked_share``. URLs that a rule decides are
    the labelled examples of the templates.

    One row per row of ``pages``. A null URL, or one without ``://``, has an
    empty host and path and is judged with the others of this kind; with no
    examples at all every URL without a rule is allowed.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("by_rule", rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.col("by_rule.verdict")
    paths = urls.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("urls"), F.count(verdict).alias("labelled"), F.count_if(verdict == "block").alias("blocked"))
    paths = path_templates(paths)
    everywhere = paths.agg(F.sum("blocked"), F.sum("labelled")).first()
    overall = F.lit((everywhere[0] or 0) / max(1, everywhere[1] or 0))
    hosts = paths.groupBy("host").agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("n")).select(
        "host", share("b", "n", overall).alias("host_share"))
    templates = paths.groupBy("host", "template").agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("n")).join(
        hosts, "host").select("host", "template", share("b", "n", "host_share").alias("blocked_share"))
    judged = paths.select("host", "path", "template").join(templates, ["host", "template"])
    free = F.col("by_rule").isNull()
    return urls.join(judged, ["host", "path"]).select(
        "page_id", "host", "path", "by_rule.rule",
        F.coalesce(verdict, F.when(F.col("blocked_share") >= BLOCKED_SHARE, "block").otherwise("allow")).alias("verdict"),
        F.when(free, F.col("template")).alias("template"), F.when(free, F.col("blocked_share")).alias("blocked_share"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts for all crawled pages."""
    return judge_urls(read_table(spark, root, "pages"))
