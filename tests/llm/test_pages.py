from patmill.llm import block_labeller, url_trust

RULES = {"com/": "allow", "a.com/x/": "block", "b.a.com/x/": "allow", "net/es/": "block"}


def judged(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as rule", "2 as host", "3 as rank")
    return {r.page_id: r for r in url_trust.judge(pages, RULES).collect()}


def test_longest_rule_wins_and_odd_urls(spark):
    urls = ["http://A.com/x/1?q", "http://b.a.com/x/1", "http://c.b.a.com/x/", "http://xa.com/x/", "http://a.com", "//a.com/x/", None, "ftp://u.net/es/#f"]
    rows = judged(spark, [(i, u, None) for i, u in enumerate(urls)])
    assert [rows[i]["rule"] for i in range(8)] == ["a.com/x/", "b.a.com/x/", "b.a.com/x/", "com/", None, None, None, "net/es/"]
    assert [rows[i].host for i in (0, 5, 6)] == ["a.com", "", ""] and rows[0].path == "/x/1" and rows[7].path == "/es/"
    assert judged(spark, []) == {}


def test_distrust_goes_back_to_hosts_that_link_to_blocked_pages(spark):
    bad = [(i, f"http://bad.net/es/{i}", "") for i in range(20)]
    rows = judged(spark, [*bad, (50, "http://farm.org/", '<a href="http://bad.net/es/1">'), (51, "http://fine.org/", '<a href="/x">')])
    assert rows[50].verdict == "block" and rows[51].verdict == "allow" and rows[0].verdict == "block"


def test_labeller_on_unseen_pages():
    weights = block_labeller.trained()
    pages = [block_labeller.example_page(seed) for seed in range(5000, 5100)]
    found = block_labeller.main_texts([html for html, _ in pages], weights)
    assert sum(text == main for text, (_, main) in zip(found, pages)) >= 95


def test_text_after_a_self_closed_drawing_stays():
    assert [x[1] for x in block_labeller.read_blocks("<p>One <svg class='i'/> two <svg><path/><text>no</text></svg>words</p>")] == ["One two words"]


def test_deeply_nested_pages_take_bounded_work_per_block():
    blocks = block_labeller.read_blocks("<article>" + "<b class='x-y z'><p>word</p>" * 3000)
    assert len(blocks) == 3000 and max(len(path) for path, _, _ in blocks) < 10


def test_extraction_of_odd_pages(spark):
    page = ("<html><head><title>T</title><script>var t='</p>'</script></head><body><nav><ul><li><a>Home</a></ul></nav>"
            "<article><h1>A &amp; B</h1><p>One\n  <b>two</b><p>Three &eacute;" + "<p>more words here" * 30 + "</article><footer>&copy; x</footer>")
    rows = spark.createDataFrame([(1, "u", page), (1, "u", page), (2, None, None), (3, "v", " "), (4, "w", "<p")],
                                 "page_id long, url string, html string").selectExpr("*", "'x' as text")
    found = block_labeller.extract(rows).collect()
    expected = "\n".join(["A & B", "One two", "Three é", *["more words here"] * 30])
    assert [r.text for r in found if r.page_id == 1] == [expected] * 2
    assert all(r.n_chars == len(r.text) for r in found) and len(found) == 5
    assert block_labeller.extract(rows.limit(0)).count() == 0
