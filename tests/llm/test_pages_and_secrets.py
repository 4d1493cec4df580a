"""Page text, address judging and secret scanning on small made-up inputs."""

import html
import pickle
import random
import re
import string
from functools import reduce

from sluice.llm.page_text import (
    LEVEL_NAMES,
    Reader,
    aligned,
    expression,
    extracted,
    main_text,
    page_texts,
    parsed,
    settled,
    wrapper_of,
    wrappers,
)
from sluice.llm.secret_scan import length_cuts, pattern_spans, randomness, secrets
from sluice.llm.url_filter import UrlFilter, judged, read_terms

PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><ul><li><a href=x>{0}</a></ul>
</nav><div class="cookie-notice">We use cookies {0}</div><{1}><h1>Title {0}</h1><p>First <b>bold</b>&amp;&nbsp;more<br>text {0}
<p>Second {0}<ul><li>one<li>two</ul><div class="ad">Buy {0}</div><form><p>Mail</p></form><script>var t="</p>";</script>
<!-- hidden --><section id="comments"><p>Nice {0}!</p></section></{2}><aside>Side {0}</aside><footer>&copy; {0}</footer></body>"""


def text(n):
    return f"Title {n}\nFirst bold& more text {n}\nSecond {n}\none\ntwo"


def test_main_text_with_and_without_an_article_element(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(i, "article", "article"), 0) for i in range(5)]
    rows += [(i, f"http://b.example/{i}", PAGE.format(i, 'div class="c1"', "div"), 0) for i in range(5, 10)]
    rows += [(10, None, None, 0), (11, "http://a.example/x", "", 0), (12, "http://c.example/", "plain < text", 0)]
    got = {r.page_id: r for r in extracted(spark.createDataFrame(
        rows, "page_id long, url string, html string, path int")).collect()}
    assert {i: got[i].text for i in range(10)} == {i: text(i) for i in range(10)}
    assert got[10].text == got[11].text == "" and got[12].text == "plain < text" and got[12].n_chars == 12


def test_wrapper_is_the_same_however_pages_are_spread(spark):
    rows = [(i, "http://b.example/", PAGE.format(i, 'div class="c1"', "div")) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("'b' AS host", "html")
    one, many = (wrappers(pages.repartition(n)).collect() for n in (1, 8))
    assert one == many and len(one) == 1
    assert "(<h1>#TEXT</>)" in one[0].wrapper and "(<li>#TEXT</>)+" in one[0].wrapper and pickle.loads(one[0].reader).path[-1] == "div c1"


def test_odd_markup():
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"
    assert main_text("<p title=it's>one</p><p>isn't</p><p title='a>b'>two") == "one\nisn't\ntwo"
    assert main_text("<p>open <b") == "open <b"


def test_elements_around_the_article_are_kept():
    article = "<article><p>A long paragraph of the article itself.</p></article>"
    plain = article.replace("article>", "div>")
    side = "<nav>Home</nav><div class=sidebar>Side</div>"
    pages = [
        f'<body class="has-sidebar">{side}{plain}</body>', f'<body class="sidebar">{side}{plain}</body>',
        f'<main class="with-nav">{side}{plain}</main>', f'<article class="social">{side}{plain}</article>',
        f'<body><div class="navigation layout">{side}{article}</div></body>',
        f'<body><form id="form1">{side}{article}</form></body>', f"<body><form>{side}{plain}</form></body>",
        f'<body><svg class="icon" />{side}{article}<svg><text>Logo</text></svg></body>',
    ]
    for page in pages:
        assert main_text(page) == "A long paragraph of the article itself.", page
    comments = f"<body><div><p>Short post.</p></div><section id=comments>{article}</section></body>"
    assert main_text(comments) == "Short post."


def test_names_that_say_something_else_stay_in_the_article():
    page = ('<article><h2 id="form-of-government">Government</h2><p>It costs <span class="share-price">12.40</span> now.</p>'
            '<section id="search-algorithms"><p>Sorted lists.</p></section><div class="share-buttons">Tweet</div>'
            '<div class="adBanner top">Buy</div><div id="comments-3">First!</div></article>')
    assert main_text(page) == "Government\nIt costs 12.40 now.\nSorted lists."


def wrapper_for(*pages):
    return settled(reduce(aligned, (wrapper_of(parsed(p)) for p in pages)))


def test_wrapper_stays_small_when_every_page_has_its_own_names():
    page = '<body><div class="w{0}x">{0}</div><div class="text"><p>A long paragraph about {0}.</p></div></body>'
    names = ["".join(chr(97 + int(c)) for c in str(i)) for i in range(2000)]
    body = next(wrapper_for(*map(page.format, names)).inner)
    assert len(list(body.inner)) <= 2 * LEVEL_NAMES
    assert sum(x.characters for x in body.inner) == sum(map(len, names))


def test_alignment_keeps_order_and_finds_optional_and_repeated_groups():
    wrapper = wrapper_for("<h1>A</h1><h2>a</h2><p>b</p><h2>c</h2><p>d</p><hr><pre>x</pre>", "<h1>A</h1><h2>a</h2><p>b</p>")
    assert expression(wrapper) == "(<>(<h1>A</>)((<h2>#TEXT</>)?(<p>#TEXT</>)?)*(<pre>x</>)?</>)"


def test_article_in_an_element_named_after_its_title():
    page = "<body><div class=top>Site</div><div id=about-{0}><p>A long paragraph about {0}.</p><p>More {0}.</p></div></body>"
    names = ["apples", "pears", "plums"]
    reader = Reader.of(wrapper_for(*map(page.format, names)))
    assert reader.path == ["body", "div *"]
    assert [main_text(page.format(n), reader) for n in names] == [f"A long paragraph about {n}.\nMore {n}." for n in names]


def test_a_frame_on_most_pages_is_a_frame_on_all():
    page = "<body><form><div class=entry><p>{0}</p></div></form><div class=comments>{1}</div><nav>{1}</nav></body>"
    pages = [page.format(f"A long paragraph, number {i}.", "x") for i in range(5)] + [page.format("Short.", "Nice! " * 9)]
    reader = Reader.of(wrapper_for(*pages))
    assert [main_text(p, reader) for p in pages] == [*(f"A long paragraph, number {i}." for i in range(5)), "Short."]


def test_deep_and_long_pages_and_an_empty_table(spark):
    schema = "page_id long, url string, html string"
    rows = [(i, "http://a.example/", "<div>" * 900 + f"deep {i}" + "</div>" * 900) for i in range(3)]
    rows += [(5, "http://b.example/", "<article>" + "<p>word word</p>" * 100_000)] * 2
    got = [(r.page_id, r.text) for r in extracted(spark.createDataFrame(rows, schema)).collect()]
    long = "\n".join(["word word"] * 100_000)
    assert sorted(got) == [(0, "deep 0"), (1, "deep 1"), (2, "deep 2"), (5, long), (5, long)]
    assert extracted(spark.createDataFrame([], schema)).collect() == []


def test_page_texts_equal_a_plain_reading_of_the_article(spark, odd):
    def plain(page):
        article = re.search(r"<article>(.*?)</article>", page or "", re.DOTALL)
        pieces = re.split(r"</?(?:h\d|p|ul|li|div)\b[^>]*>", article[1] if article else "")
        texts = (" ".join(html.unescape(re.sub(r"<[^>]+>", "", x)).split()) for x in pieces)
        return "\n".join(filter(None, texts))

    pages = spark.read.parquet(f"{odd}/pages.parquet").collect()
    got = [(r.page_id, r.url, r.text, r.n_chars) for r in page_texts(spark, odd).collect()]
    expected = [(r.page_id, r.url, plain(r.html), len(plain(r.html))) for r in pages]
    assert sorted(got, key=str) == sorted(expected, key=str) and any(t for _, _, t, _ in got)


def test_addresses(spark):
    rows = {
        "http://A.Example.NET/en/1?q": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/fr/1": ("a.example.net", "/fr/1", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.org/casino": ("x.org", "/casino", None, "block"),
        "http://x.org/casinos": ("x.org", "/casinos", None, "allow"),
        "http://cheap-pills.example.com": ("cheap-pills.example.com", "", None, "block"),
        "http://cheap.cheap.com/": ("cheap.cheap.com", "/", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    got = judged(spark.createDataFrame([(i, u) for i, u in enumerate(rows)], "page_id long, url string")).collect()
    assert [tuple(r)[1:] for r in sorted(got, key=lambda r: r.page_id)] == list(rows.values())


def test_terms_from_another_file(spark, tmp_path):
    (tmp_path / "terms").write_text("# two terms\nstrict Shop\nsoft  red hat\n\nsoft tea\n")
    own = UrlFilter(**read_terms(tmp_path / "terms"))
    urls = ["http://a.com/shop", "http://a.com/shops", "http://a.com/tea/red hat", "http://a.com/tea/tea", "http://casino.com/"]
    got = judged(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), own).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block", "allow", "block", "allow", "allow"]


def test_patterns():
    # Made-up credentials.
    key = "AKIA" + "Z" * 16
    line = f'é API_KEY: "abc.def" token=abc {key} {"0f" * 12} PASSWORD = {"a1" * 13}'
    assert [(line[s:e], k) for s, k, e in pattern_spans(line)] == [
        ('API_KEY: "abc.def', 0), (key, 1), ("0f" * 12, 2), (f'PASSWORD = {"a1" * 13}', 0), ("a1" * 13, 2)]


def test_random_tokens_are_added_and_words_are_not(spark):
    draw = random.Random(2)  # made-up tokens
    tokens = ["".join(draw.choices(string.ascii_letters + string.digits, k=40)) for _ in range(200)]
    words = ["Internationalization2Configuration3Settings"] * 50 + ["donaudampfschifffahrtsgesellschaft"] * 50
    rows = [(i, f"text {t} end") for i, t in enumerate(tokens + words)] + [(900, None), (901, "")]
    got = {r.doc_id: r for r in secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(got[i].spans == "random:5:45" for i in range(200)) >= 180
    assert not any(got[i].spans for i in [*range(200, 300), 900, 901])
    assert randomness("donaudampfschifffahrt") is None
    assert length_cuts({0: {0: 1000, 10: 900, 30: 2, 40: 2}})[0] > 10


def test_a_secret_in_many_documents_is_reported_in_each(spark):
    draw = random.Random(3)  # made-up tokens
    tokens = ("".join(draw.choices(string.ascii_letters + string.digits, k=40)) for _ in range(100))
    token = next(t for t in tokens if 0.1 < randomness(t) < 0.4)
    docs = spark.createDataFrame([(i, f"text {token} end") for i in range(300)], "doc_id long, text string")
    assert {r.spans for r in secrets(docs).collect()} == {"random:5:45"}


def test_secrets_behind_prefixes_and_paths_are_found_in_whole(spark):
    draw = random.Random(4)  # made-up keys
    lower, letters = string.ascii_lowercase + string.digits, string.ascii_letters
    kinds = [("sk_live_", lower, ""), ("reset/", lower, "/now"), ("", letters, ""), ("", letters + string.digits + "+/", "")]
    rows = [(i, f"see {before}{''.join(draw.choices(signs, k=40))}{after} end")
            for i, (before, signs, after) in enumerate(kinds * 100)]
    rows += [(i, "read some-long-name/of_ordinary-lower-words and AnotherOrdinaryNameOfTwoCases") for i in range(400, 500)]
    got = {r.doc_id: r.spans for r in secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for kind, (before, _, _) in enumerate(kinds):
        start = 4 + len(before)
        assert sum(got[i] == f"random:{start}:{start + 40}" for i in range(kind, 400, 4)) >= 90
    assert not any(got[i] for i in range(400, 500))
