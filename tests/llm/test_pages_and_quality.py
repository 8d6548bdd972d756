"""Web archives, main text, quality rules and the quality classifier."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from panelcast.llm import jobs, main_text, quality_model, quality_rules, web_archive
from tests.llm.conftest import words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PAGES = "page_id long, url string, html string, digest string"


def test_archives_round_trip(spark):
    long = "<p>" + "the same content " * 20 + "</p>"
    rows = [(i, f"http://h.example/{i}", [long, "short", None, "", f"<b>é {i}</b>" * 30][i % 5], "x") for i in range(40)]
    rows.append((50, None, long + "\r\n\r\n", None))
    archives = web_archive.write_archives(spark.createDataFrame(rows, PAGES).repartition(3))
    got = {r.page_id: r for r in web_archive.read_archives(archives, with_payload=True).collect()}
    assert len(got) == len(rows)
    for page, _, html, _ in rows:
        data, first = (html or "").encode(), 0 if html == long else page
        r = got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if page == first else ("revisit", first))
        assert bytes(r.payload) == (data if page == first else b"")


def test_archive_of_one_small_record():
    frames = b"".join(web_archive.compress([web_archive.record(1, "u", b"a", 1, "d", None)]))
    assert frames[:4] == web_archive.DICTIONARY_FRAME.to_bytes(4, "little")


def test_main_text_of_one_page():
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a>menu</a></nav>
    <div class="cookie-notice">We use</div><article><h1>Title &amp; more</h1><p>One <b>bold<br>word</b>
    <p>Two&nbsp;&#233;<div class="share">Share</div><ul><li>x<li>y</ul></article><footer>&copy;</footer>"""
    assert main_text.main_text(page) == "Title & more\n\nOne bold word\n\nTwo é\n\nx\n\ny"
    assert main_text.main_text("<p>a < b</p>plain<p>c") == "a < b\n\nplain\n\nc"
    assert main_text.main_text(None) == main_text.main_text("<!-- open") == ""


def test_layout_names_do_not_hide_the_article():
    text = main_text.main_text
    assert text('<main class="has-sidebar"><p>Story</p></main>') == "Story"
    assert text('<main class="sidebar"><p>Story</p></main>') == "Story"
    assert text('<div class="content no-sidebar"><p>Story</p></div>') == "Story"
    assert text('<div class="banner"><article class="social"><div class="article-header"><h1>Title</h1></div>'
                '<p>Story</p></article></div>') == "Title\n\nStory"
    assert text('<main><article><p>Story</p></article><div class="comments"><article>Reply</article></div></main>') == "Story"
    assert text('<div class="cookie-notice">We use</div><div class="post ad">Buy</div><p>Story</p>') == "Story"


def test_articles_keep_their_own_text():
    text = main_text.main_text
    assert text("<body><form id=f><div><p>Whole page in a form</p></div></form></body>") == "Whole page in a form"
    assert text("<form><nav>menu</nav><article><p>Story</p><form><p>Sign up</p></form></article></form>") == "Story"
    assert text('<article><h2 id="sharing">Sharing</h2><p data-id="notice">Read on</p></article>') == "Sharing\n\nRead on"
    assert text('<article><div class="header"><h1>Title</h1></div><p>Story</p></article>') == "Title\n\nStory"
    assert text("<p data-x=it's>Don't stop here.</p><p>End") == "Don't stop here.\n\nEnd"
    assert text("<p data-x=it's>Stop here.</p><p title='a>b' hidden>End") == "Stop here.\n\nEnd"
    assert text('<p title="open>Text</p>') == "Text"


def test_recurring_subtrees_are_deleted(spark):
    body = lambda i: " ".join(words(i, 60))
    rows = [(i, f"http://a.example/{i}", f"<body><div><span>Site motto</span></div><p>{body(i)}</p></body>", "") for i in range(15)]
    rows += [(99, "http://b.example/", "<body><div><span>Site motto</span></div><p>Alone and long enough to read</p></body>", ""),
             (100, None, None, None)]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(got[i] == body(i) for i in range(15))
    assert got[99].startswith("Site motto") and got[100] == ""


def test_template_is_judged_by_different_pages(spark):
    """Many copies of one page aren't template; a box on few of a large host's pages is."""
    body = lambda i: " ".join(words(i, 60))
    copied = f"<body><article><div>{body(500)}</div><div>{body(501)}</div><div>{body(502)}</div><div>{body(503)}</div></article></body>"
    rows = [(i, f"http://a.example/{i}", copied, "") for i in range(30)]
    rows += [(100 + i, f"http://b.example/{i}", "<body>" + "<div><span>Section motto</span></div>" * (i < 12)
              + f"<p>{body(i)}</p></body>", "") for i in range(100)]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(got[i] == "\n\n".join(body(k) for k in range(500, 504)) for i in range(30))
    assert all(got[100 + i] == body(i) for i in range(100))


def test_menus_and_boxes_go_by_their_structure(spark):
    """Menus and adverts, made up for the test, have other words on every page and no telling names."""
    body = lambda i: "</p><p>".join(" ".join(words(100 * i + k, 40)) for k in range(3))
    menu = lambda i: "".join(f'<li><a href="/{w}">{w}</a></li>' for w in words(i, 4 + i % 3))
    page = lambda i: (f'<body><div class="q"><ul>{menu(i)}</ul></div><div class="k">{" ".join(words(i + 50, 5))}</div>'
                      f'<div class="z"><p>{body(i)}</p></div></body>')
    rows = [(i, f"http://a.example/{i}", page(i), "") for i in range(15)] + [(99, "http://b.example/", page(99), "")]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(got[i] == body(i).replace("</p><p>", "\n\n") for i in range(15))
    assert got[99].startswith(words(99, 4)[0])


def test_template_counts_match_a_plain_count(spark):
    """The subtrees deleted from each page against a count over all pages in memory."""
    box = lambda i: f'<div><span>Motto {i % 3}</span></div><div class="k">{words(i, 2)[0]}</div>'
    rows = [(i, f"http://h{i % 2}.example/{i}", f"<body>{box(i)}<p>{' '.join(words(i % 40, 50))}</p></body>", "") for i in range(60)]
    pages_of = {}
    for _, url, html, _ in rows:
        for key in main_text.subtree_keys(html):
            pages_of.setdefault((url.split("/")[2], key), set()).add(html)
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, PAGES), min_pages=9).collect()}
    for i, url, html, _ in rows:
        template = {k for k in main_text.subtree_keys(html) if len(pages_of[url.split("/")[2], k]) >= 9}
        assert template and got[i] == main_text.main_text(html, frozenset(template))


def test_quality_measures(documents):
    for r in quality_rules.judge(documents).join(documents.select("doc_id", "text").distinct(), "doc_id").collect():
        text = r.text or ""
        w = WORD.findall(text)
        windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        repeated = {k for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert tuple(r.measures) == (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text),
                                     len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))


def test_bad_host_loses_its_documents(spark):
    good = lambda i: " ".join(words(i, 30))
    rows = [(i, good(i), f"host{i % 5}") for i in range(100)]
    rows += [(200 + i, "too short" if i else good(999), "bad") for i in range(60)] + [(300, "short", "new"), (301, good(5), "new")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality_rules.judge(df).where("kept").collect()}
    assert kept == {*range(100), 301}
    assert {r.doc_id for r in quality_rules.keep_good(df).collect()} == kept


def test_classifier_on_held_out_texts(spark):
    """Clean texts against shouted and littered ones, all made up for the test."""
    r = random.Random(4)
    spoil = [lambda w: [x.upper() + "!!" for x in w], lambda w: [x + "%%" for x in w], lambda w: [w[0]] * len(w)]
    rows = []
    for i in range(400):
        w = words(i, r.randint(5, 60))
        rows.append((i, " ".join(w if i % 4 else r.choice(spoil)(w)), int(i % 4 > 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality_model.fit(df.where("doc_id < 250"))
    scored = df.where("doc_id >= 250").withColumn("score", model.score(df["text"])).collect()
    assert sum((x.score >= 0.5) == (x.label == 1) for x in scored) >= 0.97 * len(scored)
    assert 0 <= spark.createDataFrame([(None,)], "text string").select(model.score(F.col("text"))).first()[0] <= 1


def test_classifier_tells_words_apart(spark):
    """Two invented vocabularies with equal shapes; labels of held-out rows never reach the model."""
    r = random.Random(8)
    vocabularies = [["".join(r.choices("abcdefgh", k=5)) for _ in range(60)] for _ in range(2)]
    rows = [(i, " ".join(r.choices(vocabularies[i % 2], k=12)), i % 2) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality_model.fit(df.where("doc_id < 200"))
    scored = df.where("doc_id >= 200").withColumn("score", model.score(F.col("text"))).collect()
    assert sum((x.score >= 0.5) == (x.label == 1) for x in scored) >= 0.97 * len(scored)


def test_dual_coordinate_descent_finds_the_least_loss():
    """No small change of the weights lowers the hinge loss and penalty that the solver minimises."""
    import numpy as np
    r = np.random.default_rng(3)
    rows = [np.sort(r.choice(12, 4, replace=False)) for _ in range(60)]
    signs = np.where([3 in x or r.random() < 0.2 for x in rows], 1.0, -1.0)
    scale, cost = r.normal(size=12), np.full(60, 0.5)
    x = np.zeros((60, 13))
    for i, row in enumerate(rows):
        x[i, row], x[i, 12] = scale[row], 1

    def loss(w):
        return w @ w / 2 + (cost * np.maximum(0, 1 - signs * (x @ w))).sum()

    found = quality_model.dual_coordinate_descent(rows, scale, signs, cost, rounds=3000, tolerance=1e-9)
    assert all(loss(found) <= loss(found + r.normal(scale=s, size=13)) + 1e-6 for s in (1e-3, 1e-2, 0.1, 1) for _ in range(200))


def test_held_out_labels_change_nothing(spark, tmp_path):
    from zlib import crc32
    docs = [(i, " ".join(words(i, 20)).upper() if i % 4 == 0 else " ".join(words(i, 20)), "x") for i in range(120)]
    scores = []
    for k, wrong in enumerate((False, True)):
        labels = [(i, int((i % 4 > 0) != (wrong and crc32(str(i).encode()) % 3 == 1)), 0) for i in range(120)]
        spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/{k}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{k}/labels.parquet")
        scores.append(sorted(jobs.quality_scores(spark, f"{tmp_path}/{k}").collect()))
    assert scores[0] == scores[1]


def test_empty_tables(spark, no_documents):
    pages = spark.createDataFrame([], PAGES)
    assert web_archive.read_archives(web_archive.write_archives(pages)).count() == 0
    assert main_text.extract(pages).count() == 0
    assert quality_rules.judge(no_documents).count() == quality_rules.keep_good(no_documents).count() == 0
