"""Page verdicts against plain Python versions of the rules and of the link ranks."""

from collections import Counter, defaultdict

import numpy as np

from zonepulse.llm import url_trust

SCHEMA = "page_id long, url string, html string, host string, verdict string, value double"


def pages(spark, rows):
    return spark.createDataFrame([(i, url, html, "x", "y", 1.0) for i, (url, html) in enumerate(rows)], SCHEMA).repartition(3)


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c < "\x80" else c for c in host), slash + path


def rule(host, path):
    fits = [(len(r), r, v) for r, v in url_trust.RULES for h, _, p in [r.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return max(fits)[1:] if fits else (None, None)


def test_rules_follow_host_and_path(spark):
    urls = [None, "", "no-scheme.net/en/", "://", "http://", "http://a.net", "http://a.net/", "HTTP://A.Example.NET/en/1?x=/y", "http://example.net/en",
            "http://example.net/en/", "http://notexample.net/en/", "https://x.example.com/de/?q", "https://x.example.com/DE/", "http://org/fr/", "http://b.org/fr/a#b/c",
            "http://b.org?x/fr/", "http://É.org/fr/", "http://net/a://b/", "a\nb://c.net/x\ny", "http://net.de/", "http://a.net:80/", "http://u@b.org/fr/" + "z" * 5000]
    found = {r["page_id"]: r for r in url_trust.judge_pages(pages(spark, [(u, None) for u in urls])).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        host, path = split(url)
        name, verdict = rule(host, path)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, name), url
        if verdict:
            assert found[i]["verdict"] == verdict


def rank(seeds, links):
    hosts = sorted({h for pair in links for h in pair} | set(seeds))
    out = defaultdict(Counter)
    for (a, b), n in links.items():
        out[a][b] += n
    move = np.zeros((len(hosts), len(hosts)))
    for i, h in enumerate(hosts):
        for b, n in (out[h] or {h: 1}).items():
            move[hosts.index(b), i] = n / sum((out[h] or {h: 1}).values())
    base = np.array([seeds.get(h, 0.0) for h in hosts])
    return dict(zip(hosts, np.linalg.solve(np.eye(len(hosts)) - 0.85 * move, 0.15 * base)))


def test_trust_and_distrust_follow_links(spark):
    # Invented sites: farm links to blocked shops only, friend is linked from an allowed site.
    a = lambda *hosts: "".join(f"<p><a class=x HREF='https://{h}/page'>t</a> <a href=/own>o</a>" for h in hosts)
    rows = [("http://farm.info/", a("bad.net", "worse.NET")), ("http://farm.info/2", a("bad.net")), ("http://bad.net/", a("farm.info")),
            ("http://worse.net/", None), ("http://good.org/fr/1", a("friend.info", "friend.info", "good.org")), ("http://friend.info/", "<a href=//good.org>g</a>"),
            ("http://alone.info/", ""), ("http://mixed.example.com/de/1", None), *[(f"http://mixed.example.com/en/{i}", None) for i in range(3)]]
    found = url_trust.judge_pages(pages(spark, rows)).collect()
    links = {("farm.info", "bad.net"): 2, ("farm.info", "worse.net"): 1, ("bad.net", "farm.info"): 1, ("good.org", "friend.info"): 2, ("friend.info", "good.org"): 1}
    trust = rank({"good.org": 1.0}, links)
    distrust = rank({"bad.net": 1.0, "worse.net": 1.0, "mixed.example.com": 0.25}, {(b, a): n for (a, b), n in links.items()})
    for r in found:
        assert abs(r["trust"] - trust.get(r["host"], 0.0)) < 2e-3 and abs(r["distrust"] - distrust.get(r["host"], 0.0)) < 2e-3
    verdicts = {r["host"] + r["path"]: r["verdict"] for r in found}
    assert verdicts["farm.info/"] == verdicts["farm.info/2"] == "block"
    assert {verdicts[p] for p in ("friend.info/", "alone.info/", "mixed.example.com/en/1")} == {"allow"}


def test_no_pages_no_verdicts(spark):
    assert url_trust.judge_pages(pages(spark, [])).collect() == []
