"""Judges web pages by rules, and by what their hosts link to."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.sources.storage import saved

LINK = r"""(?i)href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty if there is none."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (like ``example.org/en/``) that fits; null if none does.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def spread(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 30, settled: float = 1e-4) -> DataFrame:
    """Personalised PageRank: (kind, host, rank) from ``seeds`` (kind, host, share) over ``edges`` (kind, source, target, share).

    Each kind spreads by itself. It ends after ``rounds`` rounds, or when ranks move by less than ``settled`` in all.
    """
    restart = seeds.select("kind", "host", ((1 - damping) * F.col("share")).alias("rank"))
    ranks = saved(restart, "hosts")
    for done in range(0, rounds, 3):
        now = ranks
        for _ in range(3):
            sent = edges.join(now.withColumnRenamed("host", "source"), ["kind", "source"]).select("kind", F.col("target").alias("host"), (damping * F.col("rank") * F.col("share")).alias("rank"))
            now = sent.union(restart).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        now = saved(now, "hosts")
        moved = now.union(ranks.withColumn("rank", -F.col("rank"))).groupBy("kind", "host").agg(F.abs(F.sum("rank")).alias("d")).agg(F.sum("d")).first()[0]
        ranks = now
        if (moved or 0) < settled:
            break
    return ranks


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for every row of ``pages`` (page_id, url, html, any other columns).

    ``rules`` gives allow or block for each rule. Where no rule fits, the host decides: trust starts at the hosts of allowed
    pages and follows links; distrust starts at those of blocked pages and goes against links, to hosts that
    link there. Each page that a rule fits brings in the same amount, whatever the rule says, so the two can be compared: a host is blocked if it
    has more distrust than trust, and one that neither reaches is allowed. A null url has an empty host and path, a null page no links.
    Repeated rows are judged alike and count as often as they occur. No pages give no rows.
    """
    if wrong := set(rules.values()) - {"allow", "block"}:
        raise ValueError(f"not a verdict: {sorted(wrong)}")
    read = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    verdict = F.lit(None).cast("string")
    for rule, said in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(said)).otherwise(verdict)
    read = read.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)).withColumn("ruled", verdict)

    links = pages.select(host_of(F.col("url")).alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
    links = links.select("source", lower_ascii(F.col("target")).alias("target")).where("source <> target AND source <> ''")
    links = saved(links.groupBy("source", "target").agg(F.count("*").alias("n")), "hosts")
    both = links.select(F.lit("allow").alias("kind"), "source", "target", "n").union(links.select(F.lit("block"), F.col("target"), F.col("source"), "n"))
    edges = share_of(both, ["kind", "source"])
    seeds = read.where("ruled IS NOT NULL AND host <> ''").groupBy(F.col("ruled").alias("kind"), "host").agg(F.count("*").alias("n"))
    ranks = spread(saved(edges, "hosts"), saved(share_of(seeds, []), "hosts"))
    rank = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0))
    known = saved(ranks.groupBy("host").agg(rank("allow").alias("trust"), rank("block").alias("distrust")), "hosts")
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    by_host = F.when(distrust > trust, F.lit("block")).otherwise(F.lit("allow"))
    return read.join(known, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))


def share_of(counts: DataFrame, keys: list[str]) -> DataFrame:
    """``counts`` with column n turned into share, its part of the sum for ``keys``, or of the whole sum."""
    if not keys:
        return counts.withColumn("share", F.col("n") / F.lit(counts.agg(F.sum("n")).first()[0])).drop("n")
    return counts.join(counts.groupBy(*keys).agg(F.sum("n").alias("total")), keys).withColumn("share", F.col("n") / F.col("total")).drop("n", "total")
