"""Url filter, page extraction and vector groups on small made-up rows."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshift.llm import extraction, urls, vectors


def test_main_text_leaves_out_furniture():
    page = ("<title>no</title><body><header>top</header><main><header><h1>T &amp; t</h1></header><p>a<b>b</b>\n c<br>d"
            "<div class='ad-box'>x</div><ul><li>one<li>two</ul><p hidden>no</p><section id=comments><p>c</section></main><footer>f")
    assert extraction.main_text(page) == "T & t\nab c d\none\ntwo"
    assert extraction.main_text(None) == extraction.main_text("") == extraction.main_text("<script>var a = '<p>x</p>'</script>") == ""
    assert extraction.main_text("<p>" * 3000 + "deep") == "deep"


def test_site_templates_are_deleted_by_host(spark):
    box = "<div><p>Read our house rules</p></div>"
    rows = [(i, f"http://A.example/{i}", f"<body>{box}<p>text {i}</p>") for i in range(12)]
    rows += [(50, "http://b.example/", f"<body>{box}<p>text</p>"), (51, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.main_text for r in extraction.extract_text(pages).collect()}
    assert got == {i: f"text {i}" for i in range(12)} | {50: "Read our house rules\ntext", 51: ""}


def test_a_page_stored_many_times_keeps_its_text(spark):
    rows = [(i, "http://a.example/1", "<body><div><p>The whole story</p></div>") for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert [r.main_text for r in extraction.extract_text(pages).collect()] == ["The whole story"] * 12


def test_names_and_forms_do_not_remove_the_article():
    story = "".join(f"<p>Sentence {i} tells a story about rivers and stones.</p>" for i in range(5))
    text = "\n".join(f"Sentence {i} tells a story about rivers and stones." for i in range(5))
    for page in ('<div class="content has-sidebar">{}</div>', '<form action="/">{}</form>', '<div title="the hidden story">{}</div>',
                 '<div class="search">{}</div>', '<form><div id=menu>x</div><main>{}</main></form>'):
        assert extraction.main_text(page.format(story)) == text
    assert extraction.main_text(f"{story}<div class='user-comments'>{story}</div>") == text


def test_an_article_on_many_pages_is_no_template(spark):
    story = "".join(f"<p>Sentence {i} tells a story about rivers and stones.</p>" for i in range(5))
    rows = [(i, f"http://a.example/{i}", f"<body><div class=x><ul><li>Home<li>All posts</ul></div><div>{story}<p>Copy {i}</p></div>") for i in range(12)]
    pages = spark.createDataFrame([(*r, "mine", "mine") for r in rows], "page_id long, url string, html string, host string, templates string")
    got = extraction.extract_text(pages)
    assert got.columns == [*pages.columns, "main_text"]
    assert all(r.main_text.startswith("Sentence 0") and r.main_text.endswith(f"Copy {r.page_id}") and r.host == "mine" for r in got.collect())
    assert extraction.extract_text(pages.limit(0)).count() == 0


def test_broken_markup_is_read_in_linear_time():
    started = time.process_time()
    assert extraction.main_text("<p>a</p>" + "</b>" * 100_000) == "a"
    assert time.process_time() - started < 2


def test_trees_learn_from_given_labels(spark):
    # Made-up urls: long numeric paths are spam.
    rows = [(f"http://site{i % 9}.org/{'9' * 12 if i % 2 else 'story'}/{i}", "block" if i % 2 else "allow", "mine") for i in range(400)]
    labelled = spark.createDataFrame(rows, "url string, verdict string, url_prediction string")
    pages = labelled.select("url", F.col("verdict").alias("tree_verdict"), "url_prediction")
    got = urls.filter_urls(pages, urls.RULES, labelled=labelled)
    assert got.columns == [*pages.columns, "host", "path", "rule", "verdict"]
    assert all(r.verdict == r.tree_verdict for r in got.collect())
    assert urls.filter_urls(pages.limit(0), urls.RULES).count() == 0


def test_longest_rule_decides(spark):
    rows = [("http://WWW.example.com/en/1?x=/fr/",), ("http://m.example.com/en/",), ("https://example.com/de",), ("http://notexample.net/es/",),
            ("http://a.com",), ("no url",), (None,), ("x\ny://\u00c9A.com/p\nq?r",)]
    got = urls.filter_urls(spark.createDataFrame(rows, "url string"), urls.RULES).collect()
    assert [(r.host, r.path, r.rule) for r in got] == [
        ("www.example.com", "/en/1", "www.example.com/en/"), ("m.example.com", "/en/", "example.com/en/"), ("example.com", "/de", "com/"),
        ("notexample.net", "/es/", "net/es/"), ("a.com", "", None), ("", "", None), ("", "", None), ("\u00c9a.com", "/p\nq", "com/")]
    assert [r.verdict for r in got[:4]] == ["allow", "block", "allow", "block"]
    assert all(r.verdict in ("allow", "block") for r in got)


def _decide(url):
    """Host, path and rule of a url by plain text search."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url[url.index("://") + 3:]
    rest = rest[:min([rest.index(c) for c in "?#" if c in rest], default=len(rest))]
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path
    fits = []
    for rule in urls.RULES:
        name, _, start = rule.partition("/")
        if host.split(".")[-len(name.split(".")):] == name.split(".") and path.startswith("/" + start):
            fits.append(rule)
    return host, path, max(fits, key=len, default=None)


def test_rules_match_a_plain_search(spark):
    hosts = ["example.com", "WWW.example.com", "a.www.example.com", "badexample.com", "com", "x.net", "net", "É.net", "x.org", "", "net."]
    ends = ["", "/", "/en/", "/en", "/EN/1", "/es/a?b=/fr/", "/fr/#x", "?/es/", "#/es/", "/es/http://a.com/en/", "/de/\n/es/"]
    made = [start + host + end for start in ("http://", "\nx://", "://", "") for host in hosts for end in ends] + [None]
    got = urls.filter_urls(spark.createDataFrame([(u,) for u in made], "url string"), urls.RULES).collect()
    assert len(got) == len(made)
    for r in got:
        assert (r.host, r.path, r.rule) == _decide(r.url)
        assert r.verdict == urls.RULES[r.rule] if r.rule else r.verdict in (urls.ALLOW, urls.BLOCK)


def test_urls_without_a_rule_are_not_blocked_for_their_suffix(spark):
    made = [(f"http://site{i % 7}.net/{lang}/{i}",) for i in range(400) for lang in ("es", "en", "de", "it")]
    got = urls.filter_urls(spark.createDataFrame(made, "url string"), urls.RULES)
    assert {(r.rule, r.verdict) for r in got.select("rule", "verdict").distinct().collect()} == {("net/es/", urls.BLOCK), (None, urls.ALLOW)}


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 32))
    rows = [base[i % 40] + rng.normal(size=32) * 0.12 for i in range(240)] + [base[0]] * 5
    labels = [int(i % 40 % 3) for i in range(240)] + [0] * 5
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [None] * 32, 1), (904, base[0].tolist(), None), (905, [], 1)]
    table = spark.createDataFrame([(i, v.tolist(), n) for i, (v, n) in enumerate(zip(rows, labels))] + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(table).collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    found = np.array([got[i][0] for i in range(len(rows))])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.9 * linked.sum()
    assert all(got[i] == (0, i) for i, *_ in odd)
    assert all(got[i][1] == got[0][1] for i in range(240, 245))
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("shared, count", [(2.0, 200), (2.0, 20_000), (0.0, 200), (0.0, 50_000)])
def test_similar_pairs_are_found_in_dense_and_large_labels(spark, shared, count):
    """Pairs of cosine 0.95 in one label, whose other vectors have a mean cosine of 0.8 (shared 2) or 0."""
    rng = np.random.default_rng(7)
    own = rng.normal(size=(count // 2, 64))
    noise = 0.22 if not shared else 0.5
    rows = np.concatenate([own, own + noise * rng.normal(size=own.shape)]) + shared
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    planted = (unit[:count // 2] * unit[count // 2:]).sum(1) >= 0.93
    assert planted.mean() > 0.9
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.component_id for r in vectors.near_duplicate_vectors(table).collect()}
    together = np.array([got[i] == got[i + count // 2] for i in range(count // 2)])
    assert together[planted].mean() >= 0.97
