"""URL verdicts against a plain loop over the list."""

from __future__ import annotations

from cohortlens.llm import url_filter

RULES = [
    ("com", "/", "allow"),
    ("shop.com", "/en/", "block"),
    ("www.shop.com", "/en/", "allow"),
    ("org", "/e", "block"),
    ("whole.org", "", "allow"),
    ("twice.org", "/x", "allow"),
    ("twice.org", "/x", "block"),
]
URLS = [
    None,
    "",
    "no-scheme.com/en/",
    "http://",
    "https://Shop.COM/en/a?x=1#y",
    "https://www.shop.com/en/a",
    "https://a.www.shop.com/en/",
    "https://myshop.com/en/",
    "https://shop.com",
    "https://shop.com?q=/en/",
    "https://shop.com/EN/",
    "http://any.org/english",
    "http://whole.org/e",
    "http://a.whole.org",
    "http://twice.org/xyz",
    "http://a.net/b://c.com/",
    "http://com/" + "long/" * 5000,
    "http://a\nb.com/\nc",
    "https://shop.com/en/a",
    "https://shop.com/en/a",
]


def plain_verdict(url, rules=RULES):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, rest = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:]
        path = rest[: min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])]
    fits = [
        (len(h + p), len(h), v, h + p)
        for h, p, v in rules
        if host and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_verdicts_equal_a_plain_loop(spark):
    listed = spark.createDataFrame([*RULES, (None, "/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame(
        [(None if i == 3 else i // 2, url, "h", "clash") for i, url in enumerate(URLS)],
        "page_id long, url string, host string, entry string",
    )
    found = url_filter.judge_urls(pages, listed).collect()
    expected = [(None if i == 3 else i // 2, *plain_verdict(url)) for i, url in enumerate(URLS)]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_long_lists_and_full_filters_give_the_same_verdicts(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BROADCAST_ENTRIES", 10)
    monkeypatch.setattr(url_filter, "MAX_BLOCKS", 2)
    listed = spark.range(500).selectExpr("concat('h', id, '.com') host", "'/' path", "'block' verdict")
    pages = spark.range(1000).selectExpr("id page_id", "concat('http://h', id, '.com/p') url")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, listed).collect()}
    assert verdicts == {i: "block" if i < 500 else "allow" for i in range(1000)}


def test_a_list_with_many_depths_and_path_lengths(spark):
    rules = [(".".join(["d"] * (1 + i % 7) + ["net"]), "/" + "x" * (i * 5 % 83), "block" if i % 3 else "allow") for i in range(400)]
    urls = [f"http://{'d.' * (i % 11)}net/{'x' * (i * 7 % 97)}" for i in range(500)]
    listed = spark.createDataFrame(sorted(set(rules)), "host string, path string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {row.page_id: tuple(row)[1:] for row in url_filter.judge_urls(pages, listed).collect()}
    assert found == {i: plain_verdict(url, rules) for i, url in enumerate(urls)}


def test_empty_tables(spark):
    listed = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert url_filter.judge_urls(pages.where("false"), listed).count() == 0
    row = url_filter.judge_urls(pages, listed.where("false")).first()
    assert (row.host, row.rule, row.verdict) == ("a.com", None, "allow")
