"""URL filter by host reputation, shrunk from labelled page outcomes.

A host with few labelled pages says little about itself, so its share of good pages is
drawn towards that of its registered domain, which is drawn towards its suffix, which is
drawn towards the whole corpus. Each step is a beta-binomial posterior. How strongly a level
draws is estimated from the labels by the method of moments. A host is blocked when even the
upper end of its posterior's credible interval lies below the wanted share of good pages.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.session import materialize


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, and for the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


HOST_SHARES = 16  # join keys over which a host's pages are dealt

# Common suffixes of two labels, for callers without a full list. A last label is always a suffix.
TWO_LABEL_SUFFIXES = ["ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "com.au", "com.br", "com.cn", "com.mx", "org.uk"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url.cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(text, pattern, 2)


def site_levels(df: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """Add the registered ``domain`` and the ``suffix`` of every ``host`` (unique in ``df``).

    ``suffixes`` has the rules of the public suffix list in its column ``suffix``: names such as
    ``co.uk``, ``*.ck`` for every name below, ``!www.ck`` for exceptions; comment lines don't count.
    The longest rule that fits wins, exceptions first. Without one the last label is the suffix."""
    if suffixes is None:
        suffixes = df.sparkSession.createDataFrame([(s,) for s in TWO_LABEL_SUFFIXES], "suffix string")
    rules = (suffixes.select(F.lower(F.trim("suffix")).alias("rule"))
             .where(~F.col("rule").startswith("//") & (F.col("rule") != "")).distinct())
    longest = rules.agg(F.max(F.size(F.split("rule", r"\."))).alias("n")).first()["n"] or 1
    endings = []
    for n in range(1, longest + 1):
        ending = F.substring_index("host", ".", -n)
        names = [(ending, 0, n)]
        if n > 1:
            names += [(F.concat(F.lit("*."), F.substring_index("host", ".", 1 - n)), 0, n),
                      (F.concat(F.lit("!"), ending), 1, n - 1)]
        enough = F.size(F.split("host", r"\.")) >= n
        endings += [F.struct(F.when(enough, name).alias("rule"), F.lit(first).alias("first"), F.lit(labels).alias("labels"))
                    for name, first, labels in names]
    fitting = (df.select("host", F.inline(F.array(*endings))).join(rules, "rule")
               .groupBy("host").agg(F.max(F.struct("first", "labels"))["labels"].alias("_labels")))
    return (df.join(fitting, "host", "left").withColumn("_labels", F.coalesce("_labels", F.lit(1)))
            .withColumns({"domain": F.expr("substring_index(host, '.', -_labels - 1)"),
                          "suffix": F.expr("substring_index(host, '.', -_labels)")}).drop("_labels"))


def _strength(groups: DataFrame) -> float:
    """How strongly a level's groups (``n``, ``good``) are drawn towards their ``prior``, in pages."""
    prior = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), F.col("prior")))
    # Under a beta-binomial with correlation r, n (k/n - m)^2 / (m (1 - m)) is 1 + (n - 1) r on average.
    spread = F.col("n") * F.pow(F.col("good") / F.col("n") - prior, 2) / (prior * (1 - prior))
    excess, weight = groups.agg(F.sum(spread - 1), F.sum(F.col("n") - 1)).first()
    r = min(0.999, max(1e-3, excess / weight if weight else 0.0))
    return (1 - r) / r


def _shrunk(groups: DataFrame, *keep: str) -> DataFrame:
    """Posterior mean of each group, as the prior of the level below."""
    strength = _strength(groups)
    return groups.select(*keep, ((F.col("good") + strength * F.col("prior")) / (F.col("n") + strength)).alias("mean"))


def host_reputation(hosts: DataFrame, outcomes: DataFrame, z: float = 1.64, suffixes: DataFrame | None = None) -> DataFrame:
    """Posterior share of good pages for every row of ``hosts`` (column ``host``, unique).

    ``outcomes`` holds labelled pages: ``host`` and ``good`` (boolean; missing ones are left
    out). Returns ``host``, ``labelled``, ``mean``, ``low`` and ``high``, the ends of the
    interval of ``z`` standard deviations. A host without labels gets its domain's mean, or
    its suffix's, or the corpus's. Without any label all means are one half. For ``suffixes`` see
    :func:`site_levels`.
    """
    by_host = materialize(site_levels(outcomes.where("host is not null and good is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("good").cast("long")).alias("good")), suffixes), "hosts")
    total = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    n, good = by_host.agg(*total).first()
    corpus = ((good or 0) + 1) / ((n or 0) + 2)
    suffixes = _shrunk(by_host.groupBy("suffix").agg(*total).withColumn("prior", F.lit(corpus)), "suffix")
    domains = _shrunk(by_host.groupBy("domain", "suffix").agg(*total)
                      .join(suffixes.withColumnRenamed("mean", "prior"), "suffix"), "domain")
    strength = _strength(by_host.join(domains.withColumnRenamed("mean", "prior"), "domain"))
    known = (site_levels(hosts.select("host"), suffixes).join(by_host.select("host", "n", "good"), "host", "left")
             .join(domains.withColumnRenamed("mean", "of_domain"), "domain", "left")
             .join(suffixes.withColumnRenamed("mean", "of_suffix"), "suffix", "left"))
    labelled = F.coalesce("n", F.lit(0))
    prior = F.coalesce("of_domain", "of_suffix", F.lit(corpus))
    mean = (F.coalesce("good", F.lit(0)) + strength * prior) / (labelled + strength)
    reach = z * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("labelled") + strength + 1))
    return (known.select("host", labelled.alias("labelled"), mean.alias("mean"))
            .select("host", "labelled", "mean", F.greatest(F.lit(0.0), F.col("mean") - reach).alias("low"),
                    F.least(F.lit(1.0), F.col("mean") + reach).alias("high")))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], id_col: str = "page_id",
               url_col: str = "url", least_good: float = 0.5, z: float = 1.64,
               suffixes: DataFrame | None = None) -> DataFrame:
    """Allow or block every page: by the longest rule that fits its URL, else by its host's
    reputation among ``outcomes`` (``url`` and ``good``).

    Returns one row per page: the id column, ``host``, ``path``, ``rule`` (or null),
    ``verdict``, and the reputation's ``mean`` and ``high``. A page without a host is judged
    like an unknown host. Repeated rows are judged each, URLs of any length whole, and further columns
    of ``pages`` are left out. An empty table gives an empty result. ``suffixes`` tells where domains are
    registered (see :func:`site_levels`).
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    labelled = outcomes.select(url_parts(F.col("url"))[0].alias("host"), F.col("good").cast("boolean").alias("good"))
    reputation = host_reputation(parts.select("host").distinct(), labelled, z, suffixes)
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    learned = F.when(F.col("high") < least_good, "block").otherwise("allow")
    # A host may hold a large part of all pages: its pages are dealt over several join keys.
    parts = parts.withColumn("_deal", F.pmod(F.xxhash64(id_col, "path"), F.lit(HOST_SHARES)))
    reputation = reputation.withColumn("_deal", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_SHARES - 1).cast("long"))))
    return parts.join(reputation, ["host", "_deal"]).select(
        id_col, "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "mean", "high")
