import time

from ledgerlake.llm.extraction import extract_main_text, main_texts
from ledgerlake.llm.url_reputation import filter_urls, host_reputation

# Pages, hosts and outcomes here are made up for the tests.
PAGE = ('<!DOCTYPE html><html><head><title>T{0}</title><style>p{{}}</style><script>var t="</p>";</script></head><body><nav><ul><li><a href="/a">Home</a></li></ul></nav>'
        '<!-- ad --><div class="ad">Buy {0}</div><{1}><h1>Title {0}</h1><p><b>First&nbsp;part {0} &amp;\n more<br><p>Shared line.</p>{2}</{1}>'
        '<div id="comments"><p>Nice {0}</p></div><form><p>Your name</p></form><footer>&copy; Site {0}</footer>')


def test_article_without_surroundings():
    pages = [PAGE.format(i, "article", f"<p>Body text number {i} that is long enough to count.</p>" * i) for i in range(4)]
    for i, text in enumerate(main_texts(pages)):
        assert text == "\n\n".join([f"Title {i}", f"First part {i} & more", "Shared line.", *[f"Body text number {i} that is long enough to count."] * i])


def test_region_is_induced_without_an_article_element():
    other = "<div class=intro><p>Welcome to our site, which has been online for many years now.</p></div>"
    pages = [other + PAGE.format(i, "div", f"<p>{'abcdefgh'[i] * 90} {i}</p>") for i in range(5)]
    texts = main_texts(pages)
    assert all("Welcome" not in t and "Shared line." in t and f"Title {i}" in t for i, t in enumerate(texts))


def test_layout_words_on_body_and_article_do_not_hide_the_page():
    pages = [f'<html class="nav"><body class="right-sidebar page-{i}" id="menu"><div class="sidebar"><p>Aside {i}</p></div><p>Our site</p><main role="search">'
             f'<article class="post has-comments comments"><h1>Title {i}</h1><p>Body text number {i}.</p></article></main></body></html>' for i in range(4)]
    assert main_texts(pages) == [f"Title {i}\n\nBody text number {i}." for i in range(4)]


def test_nothing_beside_the_longest_part_is_lost():
    long = ["abcdefgh"[i] * 300 for i in range(4)]
    entry = "<article><h1>Title {0}</h1><p>Lead {0}</p><div class='entry'><p>{1}</p><p>{1}</p></div><p>Always the same.</p></article>"
    outside = "<main><h1>Title {0}</h1><article><p>{1}</p></article></main>"
    items = "<div class='post'><h1>Title {0}</h1><p>Before {0}</p><ul><li>{1}</li><li>{1}</li></ul><p>After {0}</p></div>"
    table = "<div class='post'><p>Always the same.</p><table><tr><td>{1}</td></tr></table></div>"
    cell = "<table><tr><td class='left'>Links</td><td class='text'><h1>Title {0}</h1><p>{1}</p></td></tr></table>"
    wanted = {entry: "Title {0}|Lead {0}|{1}|{1}|Always the same.", outside: "Title {0}|{1}", items: "Title {0}|Before {0}|{1}|{1}|After {0}",
              table: "Always the same.|{1}", cell: "Title {0}|{1}"}
    for page, text in wanted.items():
        pages = [f"<html><body><div class='top'>Our site</div>{page.format(i, t)}</body></html>" for i, t in enumerate(long)]
        assert main_texts(pages) == [text.format(i, t).replace("|", "\n\n") for i, t in enumerate(long)]


def test_equal_pages_and_short_articles():
    header, article = "<div class='top'>Our site</div>", "<article><h1>Title {0}</h1><p>Text {0}</p></article>"
    assert main_texts([header + article.format(1)] * 3) == ["Title 1\n\nText 1"] * 3
    pages = [f"{header}{article.format(i)}<div class='x'><p>{'abcd'[i] * 500}</p></div>" for i in range(4)]
    assert main_texts(pages) == [f"Title {i}\n\nText {i}" for i in range(4)]
    copies = [f"{header}<div class='post'><p>{t * 50}</p><p>{t}</p></div>" for t in "aaab"]
    assert main_texts(copies) == [f"{t * 50}\n\n{t}" for t in "aaab"]


def test_words_of_layout_inside_an_article():
    inside = ("<section class='related-work'><h2>Related work</h2><p>Earlier {0}</p></section><p class='search'>Search {0}</p><div class='ad'>Buy</div>"
              "<div class='comment-list'><p>Nice {0}</p></div><div class='search-hints'><p>Type here</p></div><p title='hidden gem' data-hidden='1'>Gem</p><p hidden>No</p>")
    pages = [f"<body><article><h1>Title {i}</h1>{inside.format(i)}</article></body>" for i in range(3)]
    assert main_texts(pages) == [f"Title {i}\n\nRelated work\n\nEarlier {i}\n\nSearch {i}\n\nGem" for i in range(3)]


def test_deep_wide_and_broken_pages_take_time_in_proportion():
    deep = ["<div>" * 20_000 + f"deep {i}" + "</div>" * 20_000 for i in range(2)]
    wide = ["<ul>" + "".join(f"<li><p>{i} {j}</p></li>" for j in range(2_000)) + "</ul>" for i in range(2)]
    start = time.process_time()
    assert main_texts(deep) == ["deep 0", "deep 1"]
    assert [t.count("\n\n") for t in main_texts(wide)] == [1_999] * 2
    for part in ("<a title=\"x' ", "<a '", "<script", "<!", "<a b=\"'>", "</div", "<p class=", "&#"):
        main_texts([f"<p>kept</p>{part * 50_000}"])
    assert time.process_time() - start < 30


def test_long_lists_are_matched_like_short_ones():
    for rows in (20, 600):
        menu = "".join(f"<div><p>Rule {j}</p></div>" for j in range(rows))
        pages = [f"<div class='rules'>{'' if i else '<div><ul></ul></div>'}{menu}</div><div class='post'><p>Text {i}</p></div>" for i in range(4)]
        assert main_texts(pages) == [f"Text {i}" for i in range(4)]


def test_copies_share_groups_with_other_pages(spark):
    page = "<div class='top'>Our site</div><div class='post'><p>{0} and more</p></div>"
    rows = [(i, "h", page.format("copy" if i % 3 else f"page {i}")) for i in range(600)]
    out = extract_main_text(spark.createDataFrame(rows, "page_id long, host string, html string"), "host", "html").collect()
    assert {r.page_id: r.text for r in out} == {i: f"{'copy' if i % 3 else f'page {i}'} and more" for i in range(600)}


def test_every_page_has_a_row(spark):
    rows = [(1, "h", None, "x"), (2, "h", "", "x"), (3, "h", "plain", "x"), (4, None, "<p>a</p><p>b", "x"), (4, None, "<p>a</p><p>b", "x"), (5, "k", "</div></p><<a < b>>", "x"),
            (6, "k", "<script>never closed", "x"), (7, "z", "<p>" * 300 + "deep", "x")]
    out = extract_main_text(spark.createDataFrame(rows, "page_id long, host string, html string, text string"), "host", "html")
    got = sorted((r.page_id, r.text) for r in out.collect())
    assert [g[0] for g in got] == [1, 2, 3, 4, 4, 5, 6, 7]
    assert [g[1] for g in got[:5]] == ["", "", "plain", "a\n\nb", "a\n\nb"] and got[6][1] == "" and got[7][1] == "deep"


def test_rules_and_parts(spark):
    urls = ["https://WWW.Shop.NET/x?q#f", "http://a.example.net/en/1", "http://notexample.net/en/1", "https://example.com/de/", "https://xorg/fr/", "ftp://b.org/fr/1?u=://z", "nothing", None, "a://", "http://h.com?x/y", "://c.net/p"]
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    none = spark.createDataFrame([], "host string, bad boolean")
    frame = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, path string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(frame, "url", rules, none).collect()}
    assert got == {
        0: ("www.shop.net", "/x", "net/", "block"), 1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("notexample.net", "/en/1", "net/", "block"),
        3: ("example.com", "/de/", "example.com/de/", "block"), 4: ("xorg", "/fr/", None, "allow"), 5: ("b.org", "/fr/1", "org/fr/", "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("h.com", "", None, "allow"), 10: ("c.net", "/p", "net/", "block"),
    }


def test_reputation_shrinks_small_hosts_and_blocks_proven_ones(spark):
    seen = [("bad.one.com", True)] * 60 + [("good.one.com", False)] * 60 + [("few.two.com", True)] + [("ok.two.com", False)] * 50 + [("x.three.com", None), (None, True)]
    outcomes = spark.createDataFrame(seen, "host string, bad boolean")
    means = {r.name: r.mean for r in host_reputation(outcomes).collect() if r.level == "host"}
    assert means["bad.one.com"] > 0.9 and means["good.one.com"] < 0.1 and means["few.two.com"] < 1 and len(means) == 4
    urls = spark.createDataFrame([("http://bad.one.com/",), ("http://few.two.com/",), ("http://new.two.com/",), ("http://new.org/",)], "url string")
    verdicts = {r.host: r.verdict for r in filter_urls(urls, "url", {}, outcomes).collect()}
    assert verdicts == {"bad.one.com": "block", "few.two.com": "allow", "new.two.com": "allow", "new.org": "allow"}


def test_domains_under_suffixes_of_several_labels(spark):
    seen = [("www.bad.co.uk", True)] * 80 + [("a.good.co.uk", False)] * 80 + [("x.one.com", False)] * 5 + [("co.uk", False), ("host", False)]
    levels = {(r.level, r.name): r.mean for r in host_reputation(spark.createDataFrame(seen, "host string, bad boolean")).collect()}
    assert {n for level, n in levels if level == "domain"} == {"bad.co.uk", "good.co.uk", "one.com", "co.uk", "host"}
    assert {n for level, n in levels if level == "suffix"} == {"co.uk", "com", "host"}
    assert levels["domain", "bad.co.uk"] > 0.9 and levels["domain", "good.co.uk"] < 0.1
