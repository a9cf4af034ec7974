"""Quality rules, quality classifier, URL lists and page texts."""

import random
import re
from collections import Counter

import pytest

from preciario.llm import html_text, quality, rules, urls
from preciario.llm.labelled_pages import labelled_pages


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    seen, copies = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated)


def test_measures_equal_plain_ones(make_docs, odd_texts):
    chance = random.Random(1)
    texts = odd_texts + ["".join(chance.choice(["a ", "b ", "c\n", "é# "]) for _ in range(40)) for _ in range(200)]
    found = rules.build_ledger(make_docs(texts)).orderBy("doc_id").collect()
    assert [tuple(r[m] for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) for r in found] == [plain_measures(t) for t in texts]


def test_policies_and_ablation(make_docs):
    words = " ".join(f"word{i}" for i in range(60))
    ledger = rules.build_ledger(make_docs([words, "short", "again and " * 50, " ".join(f"w{i}$$$" for i in range(60)), None]))
    kept = [r.doc_id for r in ledger.where(rules.passes(rules.WEB_TEXT)).collect()]
    assert kept == [0]
    assert sorted(r.doc_id for r in ledger.where(rules.passes(rules.BASE)).collect()) == [0, 3]
    effect = {r.rule: (r.rejected, r.rejected_alone) for r in rules.ablation(ledger, rules.BASE).collect()}
    assert effect == {"few_words": (2, 2), "repeated_words": (1, 1)}


def test_filters_return_documents_as_they_were(make_docs):
    docs = make_docs([" ".join(f"word{i}" for i in range(60)), None]).withColumnRenamed("lang", "failures")
    kept = rules.keep_passing(docs, rules.WEB_TEXT)
    assert kept.schema == docs.schema and [r.doc_id for r in kept.collect()] == [0]


def test_classifier_ranks_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train(docs, labels)
    found = quality.score(docs, model, ["doc_id"]).join(labels, "doc_id").where(quality.held_out()).collect()
    good, bad = ([r.score for r in found if r.quality == q] for q in (1, 0))
    assert good and bad
    assert sum(g > b for g in good for b in bad) >= 0.95 * len(good) * len(bad)
    assert sum(g >= quality.THRESHOLD for g in good) >= 0.97 * len(good)
    assert sum(b < quality.THRESHOLD for b in bad) >= 0.7 * len(bad)


def test_classifier_without_labels_or_texts(make_docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = make_docs(["some text", None, ""])
    assert [r.score for r in quality.score(docs, quality.train(docs, labels)).collect()] == [0.5] * 3
    assert quality.keep_good(make_docs([]), quality.train(make_docs([]), labels)).count() == 0


def test_a_tiny_share_still_draws_documents(spark):
    docs = spark.range(20_000_000).withColumnRenamed("id", "doc_id")
    # As if these were part of a table of 4e13 documents, of which 20 million are wanted.
    assert 2 <= docs.where(quality.drawn(40_000_000_000_000, 20_000_000, 2)).count() <= 30
    assert docs.limit(9).where(quality.drawn(9, 20_000, 1)).count() == 9


RULES = [urls.Rule("block", "net"), urls.Rule("allow", "example.net", "/en/"), urls.Rule("block", "Example.com", "/de/"), urls.Rule("allow", "org", "/fr/")]


def plain_verdict(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fitting = [r for r in RULES if (host == r.host.lower() or host.endswith("." + r.host.lower())) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: (len(r.host), len(r.path)), default=None)
    return host, path, best.verdict if best else "allow"


def test_url_rules_equal_plain_matching(spark, monkeypatch):
    chance = random.Random(2)
    hosts, paths = ["a.example.net", "EXAMPLE.com", "notexample.com", "x.org", "net", "", "b.net.", "a.com:80"], ["", "/", "/en/1", "/en", "/de/?q", "/fr/x#y", "?a://b/", "//en/"]
    given = [None, "", "no address"] + [f"http{chance.choice(['', 's'])}://{h}{p}" for h in hosts for p in paths]
    pages = spark.createDataFrame(list(enumerate(given)), "page_id long, url string")
    found = urls.judge_urls(pages, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.verdict) for r in found] == [plain_verdict(u) for u in given]
    # A list too long for a trie is joined, with the same result.
    monkeypatch.setattr(urls, "TRIE_RULES", 3)
    assert urls.judge_urls(pages, RULES).orderBy("page_id").collect() == found


def test_a_million_rules(spark):
    numbers = spark.range(1_000_000)
    rules_table = numbers.selectExpr("if(id % 2 = 0, 'block', 'allow') verdict", "concat('h', id, '.com') host", "'/' path")
    pages = spark.createDataFrame([(7, "http://a.h7.com/x"), (8, "http://h8.com/"), (9, "http://h.com/"), (10, None), (8, "http://h8.com/")], "host long, url string")
    found = urls.judge_by_table(pages.withColumnRenamed("host", "page_id"), rules_table).collect()
    assert sorted((r.page_id, r.rule, r.verdict) for r in found if r.rule) == [(7, "h7.com/", "allow"), (8, "h8.com/", "block"), (8, "h8.com/", "block")]
    assert sorted(r.page_id for r in found if not r.rule) == [9, 10]


def test_blocking_wins_a_tie():
    both = [urls.Rule("block", "a.com"), urls.Rule("allow", "a.com")]
    assert {urls.match(urls.build_trie(r), "a.com", "/").verdict for r in (both, both[::-1])} == {"block"}


# A made-up page with what surrounds an article, tags left open, and character references.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<div class="cookie-banner"><p>We use cookies to make this site better for everyone who reads it.</p></div>
<nav><ul><li><a href="/a">Home</a></ul></nav><!-- ad --><div class="layout"><aside>Popular: long lines of text that go on for quite a while here.</aside>
<article><h1>Title &amp; more</h1><p>A <b>bold
 word<p>Second&nbsp;part &#233;<ul><li>one<li>two</ul><div class="ad">Buy now the very best thing.</div>
<form><label>Mail</label><button>Go</button></form><p>Last.</p></article></div><footer><p>&copy; Somebody</p></footer></body>"""


def test_main_text_of_pages(spark):
    given = [PAGE, None, "", "only text", "<p", PAGE[: PAGE.index("Second") + 6]]
    pages = spark.createDataFrame(list(enumerate(given)), "page_id long, html string")
    found = [r.text for r in html_text.extract_text(pages).orderBy("page_id").collect()]
    assert found[0] == "Title & more\nA bold word\nSecond part é\none\ntwo\nLast."
    assert found[1:5] == ["", "", "only text", ""]
    assert found[5] == "Title & more\nA bold word\nSecond"


def test_text_behind_an_empty_drawing_stays():
    potentials = html_text.train(labelled_pages())
    for drawing in ("<svg/>", '<svg class="icon" />', "<svg hidden/>", "<MATH a='/'/>", "<svg class=icon/></svg>", '<svg a="/"><text>unseen</text></svg>'):
        page = f"<body><article><p>Before {drawing}it.</p><p>Behind it.</p></article></body>"
        assert html_text.main_text(page, potentials) == "Before it.\nBehind it.", drawing


def test_text_directly_in_the_body_is_judged_by_itself():
    potentials = html_text.train(labelled_pages())
    text = "Long ago some people wrote their pages by hand,<br>and nothing but breaks<br><br>parted the lines of what they had to say."
    said = " ".join(text.replace("<br>", " ").split())
    links = '<a href="/">Home</a> | <a href="/next">Next page</a>'
    nav, footer = '<nav><ul><li><a href="/a">News</a></ul></nav>', "<footer><p>By somebody</p></footer>"
    for page, found in {
        f"<html><body bgcolor=white>{text}</body></html>": [said],
        f"<body>{links}<hr><h1>Title</h1>{text}<hr>{links}</body>": ["Title", said],
        f"<h1>Title</h1>{text}<p>More.<h2>Part</h2>{text}": ["Title", said, "More.", "Part", said],
        f"<body class=popup>{nav}{text}{footer}</body>": [said],
        f"<body>{f'{links}<hr>' * 60}{text}</body>": [said],
        f"<body>{f'{text}<hr>' * 60}{links}</body>": [said] * 60,
        f"<body>{nav}<article><p>{text}</article>{links}</body>": [said],
        "<body>It works!</body>": ["It works!"],
    }.items():
        assert html_text.main_text(page, potentials).split("\n") == found, page[:200]


def test_ids_of_headings_and_sections_are_ordinary_words():
    potentials = html_text.train(labelled_pages())
    text = "<p>Here is a longer paragraph, which tells in full sentences what this part is about.</p>"
    for name in ("contact", "search", "reviews", "tags", "privacy", "author", "popular-music", "notice-period", "history"):
        page = f'<body><nav><a href=/>Home</a></nav><article><h1>T</h1>{text}<section id="{name}"><h2>Part</h2>{text}</section><h2 id="{name}">Next</h2>{text}</article><footer>End</footer>'
        assert html_text.main_text(page, potentials).split("\n")[::2] == ["T", "Part", "Next"], name
    for comments in ('<section id="comments">', '<div id="comments">', '<section class="comments">'):
        page = f"<body><article><h1>T</h1>{text}{comments}<h2>Said</h2>{text}</article>"
        assert len(html_text.main_text(page, potentials).split("\n")) == 2, comments


def test_text_beside_a_menu_is_judged_by_itself():
    potentials = html_text.train(labelled_pages())
    text = "Long ago some people wrote their pages by hand, and nothing but breaks parted the lines."
    for tag in ("div", "div class=wrapper", "center", "main"):
        page = f'<body><{tag}><nav><ul><li><a href="/a">News</a></ul></nav><h1>Title</h1>{text}<footer><p>By somebody</p></footer></{tag.split()[0]}></body>'
        assert html_text.main_text(page, potentials) == f"Title\n{text}", tag


def test_marginals_equal_enumeration():
    """Sum-product against the sum over all labellings of a small tree."""
    from itertools import product

    potentials = html_text.train(labelled_pages())
    page = html_text.parse("<body><div class=post><p>Some words</p><nav>x</nav></div><p>More</p></body>")
    totals = [0.0] * len(page.parents)
    for kinds in product(range(3), repeat=len(page.parents)):
        weight = 1.0 if kinds[0] == html_text.FRAME else 1e-6
        for node in range(1, len(kinds)):
            weight *= potentials.child[kinds[page.parents[node]]][kinds[node]]
            for feature in page.features[node]:
                weight *= potentials.seen.get(feature, (1, 1, 1))[kinds[node]]
        for node, kind in enumerate(kinds):
            totals[node] += weight * (kind == html_text.CONTENT)
        whole = weight if kinds == (0,) * len(kinds) else whole + weight
    assert html_text.content_marginals(page, potentials) == pytest.approx([t / whole for t in totals])
