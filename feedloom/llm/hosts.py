"""Verdicts on page addresses: rules first, then trust along links.

Rules name a host and a path. Where none fits, the host's place in the link
graph decides: trust flows from hosts that rules allow along their links,
distrust flows from hosts that rules block against the direction of links, to
those that link to them. A host is trusted by the share of the links to it that
come from trusted hosts, and distrusted by the share of its own links that go
to distrusted ones; neither depends on how many other hosts there are.

Everything is expressed with built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import saved
from feedloom.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAMPING = 0.85
ROUNDS = 20
TOLERANCE = 1e-3
# A host is blocked if its distrust exceeds its trust by this much; a host of
# which rules block every page starts with a distrust of 1.
THRESHOLD = 0.5

# (verdict, host, path)
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def host_of(url: Column) -> Column:
    """What stands between the first :// and the path, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """(size, rule, verdict) of the longest rule that fits, else null. A rule
    fits its host and all hosts below it if the path starts with its path."""
    fits = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(start),
            F.struct(F.lit(len(name + start)).alias("size"), F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, start in rules
    ]
    return F.array_max(F.array(*fits))


def host_links(pages: DataFrame) -> DataFrame:
    """(a, b, share, blame): hosts that link to another one, the share of
    a's links that go to b and the share of b's that come from a. Links
    without a host stay on the page's own and do not count."""
    found = F.regexp_extract_all("html", F.lit(r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1))
    links = pages.where("host != ''").select(F.col("host").alias("a"), F.explode(found).alias("b"))
    links = links.select("a", F.translate("b", UPPER, LOWER).alias("b")).where("a != b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    given, got = (links.groupBy(end).agg(F.sum("n").alias(total)) for end, total in (("a", "given"), ("b", "got")))
    return links.join(given, "a").join(got, "b").select("a", "b", (F.col("n") / F.col("given")).alias("share"), (F.col("n") / F.col("got")).alias("blame"))


def propagate(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust), each from 0 to 1: what a host starts with or,
    if that is more, the damped average over its ``links``."""
    links, seen = saved(links, "host-links", [F.count(F.lit(1)).alias("n")])
    start = seeds.select("host", "trust", "distrust")
    if not seen["n"]:
        return start
    start = saved(start, "host-seeds")
    scores = start
    for _ in range(ROUNDS):
        trust = links.join(scores, F.col("a") == F.col("host")).groupBy(F.col("b").alias("to")).agg(F.sum(F.col("trust") * F.col("blame")).alias("trust"))
        distrust = links.join(scores, F.col("b") == F.col("host")).groupBy(F.col("a").alias("to")).agg(F.sum(F.col("distrust") * F.col("share")).alias("distrust"))
        none = F.lit(0.0)
        flows = (
            start.select("host", "trust", "distrust", none.alias("before"))
            .unionByName(trust.select(F.col("to").alias("host"), (DAMPING * F.col("trust")).alias("trust"), none.alias("distrust"), none.alias("before")))
            .unionByName(distrust.select(F.col("to").alias("host"), none.alias("trust"), (DAMPING * F.col("distrust")).alias("distrust"), none.alias("before")))
            .unionByName(scores.select("host", none.alias("trust"), none.alias("distrust"), (F.col("trust") + F.col("distrust")).alias("before")))
        )
        now = flows.groupBy("host").agg(*[F.max(c).alias(c) for c in ("trust", "distrust", "before")])
        change = F.max(F.abs(F.col("trust") + F.col("distrust") - F.col("before"))).alias("change")
        scores, seen = saved(now, "host-scores", [change])
        scores = scores.drop("before")
        if seen["change"] is None or seen["change"] < TOLERANCE:
            break
    return scores


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, threshold: float = THRESHOLD) -> DataFrame:
    """A verdict, allow or block, for every page.

    Needs ``page_id``, ``url`` and ``html``; other columns are not read.
    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (the longest that fits, else null), ``verdict`` and the host's ``trust``
    and ``distrust``. A url that is null or has no :// has an empty host and
    path, fits no rule and is allowed. A null html has no links.
    """
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    pages = pages.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    share = lambda verdict: (F.count_if(F.col("found.verdict") == verdict) / F.count(F.lit(1)))
    seeds = pages.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    scores = propagate(seeds, host_links(pages))
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    return pages.drop("html").join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(distrust - trust >= threshold, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every row of the pages table."""
    return judge_pages(read_table(spark, folder, "pages"))
