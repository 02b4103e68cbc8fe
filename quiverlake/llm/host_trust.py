"""Allow or block urls by rules and, where none fits, by trust spread over links between hosts.

Hosts that rules allow are trusted and hosts that rules block are distrusted. Personalised
PageRank carries trust along links and distrust against them: who is linked from trusted
hosts gains trust, who links to bad hosts gains distrust. A subdomain and its parent domain
count as linked in both directions, as they share an owner, up to the domain of two labels. Only Spark's own functions are used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiverlake.llm.storage import saved

DAMPING = 0.85
#: Ranks are settled once so many steps reach no new host and move no more than this share of all rank.
STEPS, TOLERANCE = 5, 0.01


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty if there is none."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _by_rule(rules: Iterable[tuple[str, str, str]], value) -> Column:
    """The value of the longest rule that fits host and path, else null."""
    found = F.lit(None).cast("string")
    for host, path, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.lit(value(host, path, verdict))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts, ``src, dst, n``: those in the pages' html, and those of each domain with its parent, also where no page is theirs."""
    hosts = pages.select(url_host(F.col("url")).alias("src"), "html")
    target = F.explode(F.regexp_extract_all("html", F.lit(r"(?i)<a\s[^>]*?href\s*=\s*[\"']?(https?://[^\"'\s>]+)"), F.lit(1)))
    linked = hosts.where("src <> '' and html like '%://%'").select("src", target.alias("url"))
    linked = linked.select("src", url_host(F.col("url")).alias("dst")).groupBy("src", "dst").agg(F.count("*").alias("n"))
    names = hosts.select("src").where("src <> ''").distinct()
    labels = names.where(~F.col("src").rlike(r"\A[0-9.]+(:[0-9]*)?\z")).select(F.split("src", r"\.").alias("labels")).where("size(labels) > 2")
    domains = labels.select("labels", F.explode(F.expr("sequence(1, size(labels) - 2)")).alias("k"))
    domain = lambda k: F.array_join(F.slice("labels", k, F.size("labels")), ".")
    parents = domains.select(domain(F.col("k")).alias("src"), domain(F.col("k") + 1).alias("dst")).distinct().withColumn("n", F.lit(1).cast("bigint"))
    both = parents.union(parents.select("dst", "src", "n"))
    return linked.union(both).where("src <> dst and src <> '' and dst <> ''").groupBy("src", "dst").agg(F.sum("n").alias("n"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of several kinds at once: ``kind, host, rank``.

    Each kind has its own ``links`` (kind, src, dst, n) and ``seeds`` (kind, host, weight). Every host
    that links lead to gets a rank, however far it is from the seeds.
    """
    key = ["kind", "host"]
    out = links.groupBy("kind", "src").agg(F.sum("n").alias("all"))
    shares = links.join(out, ["kind", "src"]).select("kind", F.col("src").alias("host"), "dst", (F.col("n") / F.col("all")).alias("share"))
    shares = saved(shares)
    start = seeds.select(*key, ((1 - DAMPING) * F.col("weight")).alias("rank"))
    ranks = seeds.select(*key, F.col("weight").cast("double").alias("rank"))
    while True:
        before = ranks.select(*key, F.col("rank").alias("was"))
        for _ in range(STEPS):
            passed = shares.join(ranks, key).select("kind", F.col("dst").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"))
            ranks = passed.union(start).groupBy(*key).agg(F.sum("rank").alias("rank"))
        ranks = saved(ranks)
        moved = F.sum(F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("was", F.lit(0.0))))
        settled = (F.count_if(F.isnull("was")) == 0) & (moved <= TOLERANCE * F.coalesce(F.sum("rank"), F.lit(0.0)))
        if all(kind.settled for kind in ranks.join(before, key, "full").groupBy("kind").agg(settled.alias("settled")).collect()):
            return ranks


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], threshold: float = 0.5) -> DataFrame:
    """Judge every page's url: ``page_id, host, path, rule, verdict, distrust``.

    ``rules`` holds (host, path, allow or block). A rule fits its host and all subdomains if the
    url's path starts with the rule's; the longest wins. Elsewhere a host is blocked if distrust makes up
    more than ``threshold`` of all that reached it. Hosts that nothing reached, and urls that
    are null or have no ``://``, are allowed.
    """
    rules = tuple(rules)
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = urls.withColumn("rule", _by_rule(rules, lambda h, p, v: h + p)).withColumn("ruled", _by_rule(rules, lambda h, p, v: v))
    known = judged.where("ruled is not null and host <> ''").groupBy("host", "ruled").agg(F.count("*").alias("weight"))
    seeds = saved(known.select(F.col("ruled").alias("kind"), "host", "weight"))
    links = saved(host_links(pages))
    forth = links.select(F.lit("allow").alias("kind"), "src", "dst", "n")
    back = links.select(F.lit("block").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    ranks = spread(forth.union(back), seeds)
    distrust = F.sum(F.when(F.col("kind") == "block", F.col("rank")).otherwise(0.0)) / F.sum("rank")
    ranks = saved(ranks.groupBy("host").agg(distrust.alias("distrust")))
    verdict = F.coalesce("ruled", F.when(F.col("distrust") > threshold, "block").otherwise("allow"))
    return judged.join(ranks, "host", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "distrust")
