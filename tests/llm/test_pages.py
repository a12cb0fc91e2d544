import re

from edgetables.llm import main_text, url_rules
from edgetables.llm.example_pages import example_pages
from edgetables.llm.html_blocks import blocks_of


def test_blocks_survive_broken_markup():
    texts = lambda html: [block.text for block in blocks_of(html)]
    assert texts("<p><b>One &amp;\n two<br>three<p>four</p></b></i><ul><li>a<li>b</ul>") == ["One & two three", "four", "a", "b"]
    assert texts('<script>var t="</p>";</script><style>p{}</style><!-- no --><div>yes') == ["yes"]
    assert texts(None) == texts("") == texts("<p> </p>") == []


def test_visible_text_is_kept():
    texts = lambda html: [block.text for block in blocks_of(html)]
    assert texts("<p>So <math><mi>x</mi><mspace/><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.</p>") == ["So x=2 holds."]
    assert texts("<html><head><title>T</title><meta name=a><script>s</script><noscript><img src=i></noscript><p>First<p>Second") == ["First", "Second"]
    assert texts("<head><title>T</title>\n Plain text <b>and</b> more") == ["Plain text and more"]
    assert texts('<article><svg class="icon"/><p>One</p><svg><path d="M0"/><title/>no</svg><math/><p>Two</p></article>') == ["One", "Two"]


def test_field_finds_held_out_articles():
    field = main_text.train(example_pages())
    pages = [blocks_of(page) for page in example_pages(200, seed=77)]
    right = sum(field.main_blocks(page) == [b for b in page if main_text.is_main(b)] for page in pages)
    assert right >= 180


def test_pages_keep_their_rows(spark):
    html = "<nav><a href='/'>Home</a> <a href='/b'>More</a></nav><article><h1>A title</h1><p>Some text &eacute; here.</p></article><footer>&copy; us</footer>"
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (1, html)], "page_id long, html string")
    rows = sorted((r["page_id"], r["text"]) for r in main_text.extract_main_text(pages).collect())
    assert rows == [(1, "A title\nSome text é here.")] * 2 + [(2, ""), (3, "")]


def test_longest_rule_decides(spark):
    listed = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr", "allow"), ("a.org", "/", "block")]
    urls = [None, "", "no scheme", "http://x.NET/a", "https://www.Example.net/en/1?x=://y", "https://badexample.com/de/", "http://b.example.com/de/#t",
            "http://a.org/fr/", "http://a.org/fr", "http://a.org", "x://net/?/", "http://ÄB.net/é", "http://.net/", "http://b.example.com/de/#t"]

    def judged(url):
        if url is None or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(-len(h + p), h + p, v) for h, p, v in listed if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return host, path, *(min(fits)[1:] if fits else (None, "allow"))

    pages = spark.createDataFrame([(i % 13, url) for i, url in enumerate(urls)], "page_id long, url string")
    rules = spark.createDataFrame(listed, "host string, path string, verdict string")
    key = lambda row: [str(x) for x in row]
    got = sorted(map(tuple, url_rules.judge_urls(pages, rules).collect()), key=key)
    assert got == sorted([(i % 13, *judged(url)) for i, url in enumerate(urls)], key=key)
    many = rules.union(spark.range(5000).selectExpr("concat('h', id, '.example')", "'/'", "'block'"))
    assert sorted(map(tuple, url_rules.judge_urls(pages, many).collect()), key=key) == got
