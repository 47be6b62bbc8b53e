"""Judging URLs by host and path rules and, where none fits, by what the rules say of similar URLs of the host.

Paths of a host form a tree.  Segments that few of its URLs share are variable and become ``*``, which leaves a few path
templates.  URLs under a rule label their templates.  Sibling templates whose blocked shares differ no more than chance
explains are merged, and a template is rejected when its smoothed blocked share is high and its labels come from many of the
segments behind its ``*``: a few labelled sections say nothing about the others.  A page that opens a section, such as ``/de`` where the
rules speak of ``/de/``, follows the pages below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.context import bounded_broadcast
from gridcast.llm.common import read, stored

SUPPORT = 5  # URLs that share a fixed segment of a path, at least
MANY = 100  # distinct segments from which a branch counts as one of names or numbers; there a fixed one has SUPPORT times the mean
SECTIONS = 10  # different labelled segments behind a template's * from which they speak for the others
PRIOR = 10  # labelled URLs that the host's own share counts for in a template
CHANCE = 2.0  # standard errors within which siblings count as alike
REJECT = 0.8  # smoothed blocked share from which a template is rejected


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path; both are empty for a null url or one without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of the ``rules(verdict, host/path)`` that fits, and its verdict; null without one.  Meant for short lists."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        site, slash, start = text.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def templates(urls: DataFrame) -> DataFrame:
    """``urls(host, path, ...)`` with ``template``, its parent ``branch``, and ``section``: the path up to its first variable segment."""
    parts = F.split(F.regexp_replace("path", "^/", ""), "/")
    rows = urls.withColumn("parts", parts).withColumn("template", F.lit("")).withColumn("branch", F.lit(""))
    # No segment beyond this level is shared often enough to be a fixed one.
    shared = rows.select("host", F.posexplode("parts").alias("level", "part")).groupBy("host", "level", "part").agg(F.count(F.lit(1)).alias("n"))
    last = shared.filter(F.col("n") >= SUPPORT).agg(F.max("level")).first()[0]
    levels = 0 if last is None else last + 1
    for level in range(levels):
        part = F.get("parts", F.lit(level))
        seen = rows.filter(part.isNotNull()).groupBy("host", "template", part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
        total = seen.groupBy("host", "template").agg(F.avg("n").alias("mean"), F.count(F.lit(1)).alias("segments"))
        often = (F.col("n") >= SUPPORT) & ((F.col("segments") <= MANY) | (F.col("n") >= SUPPORT * F.col("mean")))
        fixed = stored(seen.join(total, ["host", "template"]).filter(often).select(
            F.col("host").alias("h"), F.col("template").alias("t"), F.col("part").alias("fixed")), "fixed")
        step = F.concat("template", F.lit("/"), F.coalesce("fixed", F.lit("*")))
        rows = (rows.join(bounded_broadcast(fixed), (F.col("host") == F.col("h")) & (F.col("template") == F.col("t")) & (part == F.col("fixed")), "left")
                .withColumn("branch", F.when(part.isNotNull(), F.col("template")).otherwise(F.col("branch")))
                .withColumn("template", F.when(part.isNotNull(), step).otherwise(F.col("template"))).drop("h", "t", "fixed"))
        if level % 4 == 3:
            rows = stored(rows, "levels")  # keeps the plan short for deep paths
    rest = F.size("parts") - levels
    rows = (rows.withColumn("branch", F.when(rest > 0, F.concat("template", F.repeat(F.lit("/*"), rest - 1))).otherwise(F.col("branch")))
            .withColumn("template", F.concat("template", F.repeat(F.lit("/*"), F.greatest(rest, F.lit(0))))))
    variable = F.array_position(F.split("template", "/"), "*").cast("int") - 1  # the template begins with a slash
    return rows.withColumn("section", F.when(variable > 0, F.array_join(F.slice("parts", F.lit(1), F.greatest(variable, F.lit(0))), "/"))).drop("parts")


def told(rows: DataFrame) -> DataFrame:
    """``host, template`` of the templates whose labels come from SECTIONS different sections or more."""
    sections = rows.filter("verdict IS NOT NULL AND section IS NOT NULL").select("host", "template", "section").distinct()
    return sections.groupBy("host", "template").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= SECTIONS).select("host", "template")


def rejected(rows: DataFrame) -> DataFrame:
    """``host, template`` of the templates to reject, from ``rows(host, template, branch, verdict)`` of which some have a verdict."""
    labelled = F.count("verdict")
    blocked = F.count(F.when(F.col("verdict") == "block", 1))
    counts = rows.groupBy("host", "branch", "template").agg(labelled.alias("n"), blocked.alias("bad"))
    of_host, siblings = Window.partitionBy("host"), Window.partitionBy("host", "branch")
    share = F.sum("bad").over(siblings) / F.greatest(F.sum("n").over(siblings), F.lit(1))
    error = F.sqrt(F.greatest(F.col("share") * (1 - F.col("share")), F.lit(1e-6)) / F.greatest("n", F.lit(1)))
    alike = (F.col("n") == 0) | (F.abs(F.col("bad") / F.greatest("n", F.lit(1)) - F.col("share")) <= CHANCE * error)
    merged = Window.partitionBy("host", "branch", "alike")
    prior = (F.sum("bad").over(of_host) + 1) / (F.sum("n").over(of_host) + 2)
    both = counts.withColumn("share", share).withColumn("alike", alike).withColumn("prior", prior)
    n = F.when(F.col("alike"), F.sum("n").over(merged)).otherwise(F.col("n"))
    bad = F.when(F.col("alike"), F.sum("bad").over(merged)).otherwise(F.col("bad"))
    return both.withColumn("purity", (bad + PRIOR * F.col("prior")) / (n + PRIOR)).filter(F.col("purity") >= REJECT).select("host", "template")


def closed(rows: DataFrame) -> DataFrame:
    """``host, template`` of the pages that open a section whose own pages are blocked."""
    below = rows.filter("branch != '' AND NOT contains(branch, '*')").select(
        "host", F.col("branch").alias("template"), F.regexp_replace("branch", "/[^/]*$", "").alias("branch"), "verdict")
    labelled = below.filter("verdict IS NOT NULL").select("host", "template").distinct()
    return rejected(below).join(labelled, ["host", "template"])


def judge(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages(page_id, url)``.

    The longest rule that fits decides; else a url is blocked if its template is rejected, and allowed otherwise.  Null and
    malformed urls have an empty host and path and are judged together.
    """
    host, path = split_url(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    rows = stored(templates(rows.withColumn("rule", rule).withColumn("verdict", verdict)), "templates")
    bad = rejected(rows).join(told(rows), ["host", "template"]).union(closed(rows)).distinct().select(F.col("host").alias("h"), F.col("template").alias("t"))
    found = rows.join(bounded_broadcast(stored(bad, "rejected")), (F.col("host") == F.col("h")) & (F.col("template") == F.col("t")), "left")
    own = F.when(F.col("t").isNotNull(), "block").otherwise("allow")
    return found.select("page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "template")


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages to fetch, by a short list of rules for hosts and languages and by what they tell of the other URLs."""
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
    return judge(read(spark, sf_dir, "pages"), rules)
