"""URL rules and host reputations over stated pages."""

from orderlake.llm import url_reputation
from orderlake.llm.url_reputation import Rule

PAGES = "page_id long, url string, host string, rule long"


def judged(spark, urls, **options):
    rows = [(i, url, "own", 7) for i, url in enumerate(urls)]
    out = url_reputation.judge_urls(spark, spark.createDataFrame(rows, PAGES), **options).collect()
    assert len(out) == len(urls)
    return {urls[r.page_id]: (r.host, r.path, r.rule, r.verdict) for r in out}


def test_parts_and_rules(spark):
    want = {
        "http://Blog.Example.ORG/es/1?x=/en/": ("blog.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/17#top": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://badexample.org/es/2": ("badexample.org", "/es/2", "org/", "allow"),
        "x://a.com/de/://b.org/": ("a.com", "/de/://b.org/", "com/de/", "block"),
        "x://É.com/fr/": ("É.com", "/fr/", "com/fr/", "allow"),
        "x://com/FR/": ("com", "/FR/", None, "allow"),
        "x://a.org": ("a.org", "", None, "allow"),
        "x://a.org?q#f": ("a.org", "", None, "allow"),
        "no scheme/org/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "x://a\nb.net/c\nd": ("a\nb.net", "/c\nd", None, "allow"),
        "x://long.net/" + "y" * 200_000: ("long.net", "/" + "y" * 200_000, None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judged(spark, list(want)) == want


def test_bad_hosts_are_blocked_and_small_ones_follow_their_neighbours(spark):
    rules = (Rule("block", "net/bad/"), Rule("allow", "net/good/"), Rule("block", "org/bad/"), Rule("allow", "org/good/"))
    urls = [f"x://worst.a.net/bad/{i}" for i in range(200)] + [f"x://fine{h}.b.org/good/{i}" for h in range(9) for i in range(40)]
    urls += [f"x://spam{h}.c.net/bad/{i}" for h in range(12) for i in range(30)] + ["x://once.b.org/bad/1"]
    asked = ["x://worst.a.net/", "x://fine1.b.org/", "x://once.b.org/", "x://new.c.net/", "x://new.b.org/", "x://elsewhere.com/"]
    verdicts = {url: v[3] for url, v in judged(spark, urls + asked, rules=rules).items() if url in asked}
    assert verdicts == dict(zip(asked, ["block", "allow", "allow", "block", "allow", "allow"]))


def test_hosts_fall_into_domains(spark):
    hosts = ["a.b.co.uk", "b.co.uk", "x.y.z.com", "com", ""]
    frame = spark.createDataFrame([(h,) for h in hosts], "host string")
    got = frame.select("host", url_reputation.registered_domain(frame.host).alias("d"), url_reputation.host_suffix(frame.host).alias("s")).collect()
    assert {r.host: (r.d, r.s) for r in got} == {
        "a.b.co.uk": ("b.co.uk", "co.uk"), "b.co.uk": ("b.co.uk", "co.uk"), "x.y.z.com": ("z.com", "com"), "com": ("com", "com"), "": ("", ""),
    }


def test_no_pages(spark):
    assert url_reputation.judge_urls(spark, spark.createDataFrame([], PAGES)).count() == 0
