import hashlib
from collections import defaultdict

from tabml.llm import exact, hosts


def test_exact_duplicates_equal_brute_force(spark):
    docs = [(i, t) for i, t in enumerate(["Same text", "same TEXT", "É", "é", "", None, "long " * 9000] * 7)]
    docs += [(None, "no id"), (None, "same text")]
    groups = defaultdict(list)
    norm = {t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "") for _, t in docs}
    for i, t in docs:
        groups[norm[t]].append(i)
    want = sorted(((i, keep := max((x for x in groups[norm[t]] if x is not None), default=None),
                    len(groups[norm[t]]), i == keep, hashlib.sha256(norm[t].encode()).hexdigest())
                   for i, t in docs), key=repr)
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, norm string").repartition(4)
    assert sorted(map(tuple, exact.exact_duplicates(df).collect()), key=repr) == want
    assert exact.exact_duplicates(df.limit(0)).count() == 0


RULES = [hosts.Rule("allow", "com", "/"), hosts.Rule("block", "shop.com", "/en/")]


def test_urls_split_and_longest_rule_wins(spark):
    urls = ["HTTP://A.Shop.com/en/x?q=1", "https://shop.com/fr#x", "http://myshop.com/en/", "http://b.org?x/y",
            "no scheme", None, "a://b://c/d", "http://x.com"]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    none = spark.createDataFrame([], "url string, good boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge_urls(df, none, RULES).collect()}
    assert got == {0: ("a.shop.com", "/en/x", "shop.com/en/", "block"), 1: ("shop.com", "/fr", "com/", "allow"),
                   2: ("myshop.com", "/en/", "com/", "allow"), 3: ("b.org", "", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("b:", "//c/d", None, "allow"),
                   7: ("x.com", "", None, "allow")}
    assert hosts.judge_urls(df.limit(0), none, RULES).count() == 0


def test_reputation_shrinks_and_blocks_on_evidence(spark):
    """Held-out quality of made-up hosts is told from few labels."""
    labels = [(f"http://h{i}.good{i % 5}.org/", True) for i in range(200)]
    labels += [(f"http://h{i}.spam{i % 5}.org/", False) for i in range(200)] + [("http://h1.good1.org/", None)]
    outcomes = spark.createDataFrame(labels, "url string, good boolean")
    pages = spark.createDataFrame([(1, "http://new.spam1.org/"), (2, "http://new.good1.org/"),
                                   (3, "http://unknown.net/"), (4, "http://h1.spam1.org/")], "page_id long, url string")
    got = {r.page_id: r for r in hosts.judge_urls(pages, outcomes, []).collect()}
    assert [got[i].verdict for i in (1, 2, 3, 4)] == ["block", "allow", "allow", "block"]
    assert got[1].mean < 0.2 < 0.4 < got[3].mean < 0.6 < 0.8 < got[2].mean


def test_domains_follow_the_given_suffix_list(spark):
    rules = ["// a comment", "uk", "co.uk", " gov.uk", "", "*.ck", "!www.ck", "a.b.example"]
    want = {"x.y.gov.uk": ("y.gov.uk", "gov.uk"), "gov.uk": ("gov.uk", "gov.uk"), "x.bbc.uk": ("bbc.uk", "uk"),
            "a.shop.any.ck": ("shop.any.ck", "any.ck"), "a.www.ck": ("www.ck", "ck"), "www.ck": ("www.ck", "ck"), "ck": ("ck", "ck"),
            "p.q.a.b.example": ("q.a.b.example", "a.b.example"), "p.c.b.example": ("b.example", "example"), "": ("", ""),
            "l." * 5000 + "com": ("l.com", "com")}
    df = spark.createDataFrame([(h,) for h in want], "host string")
    listed = spark.createDataFrame([(r,) for r in rules], "suffix string")
    assert {r.host: (r.domain, r.suffix) for r in hosts.site_levels(df, listed).collect()} == want
    common = {r.host: r.domain for r in hosts.site_levels(df.union(spark.createDataFrame([("a.b.co.uk",)], "host string"))).collect()}
    assert common["a.b.co.uk"] == "b.co.uk" and common["x.y.gov.uk"] == "gov.uk"


def test_reputation_means_equal_a_plain_computation(spark):
    """Posterior means from corpus to suffix, domain and host, written out for made-up labels."""
    counts = {"a.x.org": (9, 8), "b.x.org": (4, 0), "c.y.org": (6, 6), "d.z.net": (5, 1)}
    rows = [(h, i < good) for h, (n, good) in counts.items() for i in range(n)]

    def shrink(groups, priors):  # name: (n, good); name: prior mean
        excess = weight = 0.0
        for g, (n, good) in groups.items():
            m = min(max(priors[g], 1e-4), 1 - 1e-4)
            excess, weight = excess + n * (good / n - m) ** 2 / (m * (1 - m)) - 1, weight + n - 1
        r = min(0.999, max(1e-3, excess / weight))
        return {g: (good + (1 - r) / r * priors[g]) / (n + (1 - r) / r) for g, (n, good) in groups.items()}

    suffixes = shrink({"org": (19, 14), "net": (5, 1)}, dict.fromkeys(("org", "net"), 16 / 26))
    domains = shrink({"x.org": (13, 8), "y.org": (6, 6), "z.net": (5, 1)}, {d: suffixes[d[2:]] for d in ("x.org", "y.org", "z.net")})
    want = shrink(counts, {h: domains[h[2:]] for h in counts}) | {"new.x.org": domains["x.org"], "new.org": suffixes["org"], "new.de": 16 / 26}
    got = hosts.host_reputation(spark.createDataFrame([(h,) for h in want], "host string"),
                                spark.createDataFrame(rows, "host string, good boolean")).collect()
    assert {r.host: round(r["mean"], 12) for r in got} == {h: round(m, 12) for h, m in want.items()}
