"""Judge URLs by rules, and the hosts no rule covers by trust spread over links.

Hosts of allowed pages are trusted seeds and hosts of blocked pages distrusted ones.
Trust follows links (a trusted host's links point to good hosts), distrust runs against
them (who links to bad hosts is bad), both as personalised PageRank over host edges. A
host is also tied to its parent domains, so sites of one owner share their standing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.words import stored

LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85
RANKS = ("trust", "distrust")
STEPS_STORED = 4


@dataclass(frozen=True)
class Rule:
    """A verdict for pages of host and its subdomains whose path starts with path."""

    verdict: str
    host: str
    path: str


RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for NULL."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def domains(host: Column) -> Column:
    """The host and its parent domains, longest first: a.b.c, b.c, c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def fit_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add rule and verdict of the longest rule that fits host and path, else NULL.

    rules: verdict, host, path. Each distinct host finds the rules of its domains once.
    """
    of_host = (pages.select("host").distinct().withColumn("domain", F.explode(domains(F.col("host"))))
               .join(rules.withColumnRenamed("host", "domain"), "domain")
               .groupBy("host").agg(F.sort_array(F.collect_set(F.struct(
                   (F.length("domain") + F.length("path")).alias("length"), F.concat("domain", "path").alias("rule"),
                   "path", "verdict")), asc=False).alias("rules")))
    best = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    return (pages.join(of_host, "host", "left").withColumn("best", best)
            .withColumns({"rule": F.col("best.rule"), "ruled": F.col("best.verdict")}).drop("rules", "best"))


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight) between different hosts, from links and parent domains."""
    linked = (pages.where("html IS NOT NULL AND host <> ''")
              .select(F.col("host").alias("source"), F.explode(F.array_distinct(
                  F.transform(F.regexp_extract_all("html", F.lit(LINK), 1), lower_ascii))).alias("target"))
              .groupBy("source", "target").agg(F.count("*").cast("double").alias("weight")))
    family = (pages.select("host").where("host <> ''").distinct()
              .withColumn("domain", F.explode(F.filter(domains(F.col("host")), lambda d: F.instr(d, ".") > 0))))
    up = family.select(F.col("host").alias("source"), F.col("domain").alias("target"), F.lit(1.0).alias("weight"))
    down = up.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    return linked.unionByName(up).unionByName(down).where("source <> target")


def spread_trust(links: DataFrame, seeds: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """(host, trust, distrust): personalised PageRank of both kinds of seeds.

    seeds: host, trust and distrust, each adding up to 1. Trust goes along the links and
    distrust against them, until no host is newly reached and no rank still moves by more
    than tolerance of itself. Ranks are written to the shared folder every STEPS_STORED steps.
    """
    def shares(frm: str, to: str, name: str) -> DataFrame:
        total = links.groupBy(F.col(frm).alias("host")).agg(F.sum("weight").alias("total"))
        return (links.groupBy(F.col(frm).alias("host"), F.col(to).alias("to")).agg(F.sum("weight").alias("weight"))
                .join(total, "host").select("host", "to", (F.col("weight") / F.col("total")).alias(name)))

    def step(ranks: DataFrame) -> DataFrame:
        moved = arcs.join(ranks, "host").select(
            F.col("to").alias("host"), (F.col("trust") * F.col("trust_share") * DAMPING).alias("trust"),
            (F.col("distrust") * F.col("distrust_share") * DAMPING).alias("distrust"))
        return moved.unionByName(start).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))

    forward = shares("source", "target", "trust_share").withColumn("distrust_share", F.lit(0.0))
    backward = shares("target", "source", "distrust_share").withColumn("trust_share", F.lit(0.0))
    arcs = stored(forward.unionByName(backward), "url-arcs")
    start = seeds.select("host", *[(F.col(c) * (1 - DAMPING)).alias(c) for c in RANKS])
    # Ranks grow from the seeds' own share, so what is still to come is below DAMPING / (1 - DAMPING) of a step.
    rest = tolerance * (1 - DAMPING) / DAMPING
    ranks, moving = start, True
    while moving:
        before = ranks.select("host", *[F.col(c).alias(f"{c}_before") for c in RANKS])
        for _ in range(STEPS_STORED):
            ranks = step(ranks)
        ranks = stored(ranks, "url-ranks")
        moves = [F.col(c) - F.coalesce(f"{c}_before", F.lit(0.0)) > rest * STEPS_STORED * F.col(c) for c in RANKS]
        moving = not ranks.join(before, "host", "left").where(moves[0] | moves[1]).isEmpty()
    return ranks


def judge_urls(pages: DataFrame, rules: DataFrame, threshold: float = 1.0) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust for each row of pages (page_id, url, html).

    The longest fitting rule decides. Else a page is blocked when its host's distrust
    exceeds its trust times threshold. Hosts that no evidence reaches, and pages without a
    host, are allowed. Repeated rows each get a row; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = stored(fit_rules(parts.drop("html"), rules), "url-rules")
    votes = (ruled.where("ruled IS NOT NULL AND host <> ''").groupBy("host")
             .agg(F.count_if(F.col("ruled") == "allow").alias("trust"), F.count_if(F.col("ruled") == "block").alias("distrust")))
    total = votes.agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")).first()
    seeds = stored(votes.select("host", (F.col("trust") / F.lit(float(total.trust or 1))).alias("trust"),
                                (F.col("distrust") / F.lit(float(total.distrust or 1))).alias("distrust")), "url-seeds")
    ranks = spread_trust(host_links(parts), seeds)
    bad = F.coalesce(F.col("distrust") > F.col("trust") * threshold, F.lit(False))
    return (ruled.join(ranks, "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", F.when(bad, "block").otherwise("allow")).alias("verdict"), "trust", "distrust"))


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for all pages under the standing rules."""
    rules = spark.createDataFrame([(r.verdict, r.host, r.path) for r in RULES], "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)
