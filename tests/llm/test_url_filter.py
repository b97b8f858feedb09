from uptake.llm.url_filter import filter_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def judge(host, path):
    fitting = [(len(h + p), a, h + p) for h, p, a in RULES
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (max(fitting)[2], max(fitting)[1]) if fitting else (None, "allow")


def test_longest_rule_decides(spark):
    urls = {
        "http://Example.ORG/es/1?a#b": ("example.org", "/es/1"), "https://a.b.example.org/en/17": ("a.b.example.org", "/en/17"),
        "https://a.b.example.org/en/27": ("a.b.example.org", "/en/27"), "http://notexample.org/es/": ("notexample.org", "/es/"),
        "http://x.com/de/": ("x.com", "/de/"), "http://x.com/de": ("x.com", "/de"), "http://x.com#/fr/": ("x.com", ""),
        "http://org": ("org", ""), "no scheme org/": ("", ""), None: ("", ""), "": ("", ""),
        "http://É.ORG/": ("É.org", "/"), "a://b://c/": ("b:", "//c/"), "http://x.net/\n/es/": ("x.net", "/\n/es/"),
        "http://" + "a." * 3000 + "org/": ("a." * 3000 + "org", "/"),
    }
    rows = [(i, url, "rule of the page") for i, url in enumerate([*urls, *urls])]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    found = {(r.page_id, r.url, r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, rules).collect()}
    assert found == {(i, url, *urls[url], *judge(*urls[url])) for i, url, _ in rows}


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, action string")
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert [(r.rule, r.verdict) for r in filter_urls(pages, rules, default="block").collect()] == [(None, "block")]
    assert filter_urls(pages.limit(0), rules).count() == 0
