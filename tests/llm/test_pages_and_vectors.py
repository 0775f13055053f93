"""Page and vector operators against brute-force versions, on small rows made up for the tests."""

import numpy as np
import pytest

from labelspark.llm import main_text, neighbours, url_filter, vector_dedup
from labelspark.llm.frames import start
from labelspark.llm.labelled_pages import labelled_pages


@pytest.fixture(scope="module")
def vectors():
    """Random vectors with near and exact copies, and some without a direction."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1500, 20))
    x[100:200] = x[:100] + rng.normal(size=(100, 20)) * 0.1
    x[200:240] = x[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    return x, [*rows, (2000, None, "x"), (2001, [0.0] * 20, "x"), (2002, [float("nan")] * 20, "x"), (2003, [1.0, None], None),
               (2004, [], "x"), (2005, [float("inf")] * 20, "x")]


def test_similar_vectors(spark, vectors):
    x, rows = vectors
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, True)
    least = np.arange(len(x))
    while ((step := np.where(near, least[None, :], len(x)).min(axis=1)) != least).any():
        least = step
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, key string")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"])
           for r in vector_dedup.near_duplicates(table, start(spark, "t")).collect()}
    assert got == {i: (int(n) - 1, int(c), bool(i == c)) for i, (n, c) in enumerate(zip(near.sum(axis=1), least))} | {
        i: (0, i, True) for i in range(2000, 2006)}


def test_nearest_neighbours(spark, vectors):
    x, rows = vectors
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, key string")
    found = neighbours.nearest_neighbours(table, "vec_id % 50 = 0", start(spark, "t")).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        own = own.sort_values("rank")
        assert own["score"].is_monotonic_increasing and np.allclose(own["score"], distance[own["vec_id"]], rtol=0, atol=1e-12)
        hits += len(set(own["vec_id"]) & set(np.lexsort((np.arange(len(x)), distance))[:10].tolist()))
    assert len(found) == 300 and hits >= 270


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(few, "vec_id = 0", start(spark, "t")).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"])] == [
        (1, 1, 1.0), (2, 2, 2.0), (3, 3, 3.0)]
    none = few.where("vec_id > 9")
    assert neighbours.nearest_neighbours(none, "true", start(spark, "t")).count() == 0
    assert vector_dedup.near_duplicates(none, start(spark, "t")).count() == 0


def test_url_rules(spark):
    rules = (url_filter.site_rule("net", "/", "block"), url_filter.site_rule("a.net", "/en/", "allow"),
             *url_filter.GENERAL_RULES)
    urls = {"http://x.NET/q": ("x.net", "/q", "net/", "block"), "http://x.a.net/en/1?casino": ("x.a.net", "/en/1", "a.net/en/", "allow"),
            "http://ba.net/en/": ("ba.net", "/en/", "net/", "block"), "http://x.net": ("x.net", "", None, "allow"),
            "https://casino-x.org/#a": ("casino-x.org", "/", "*casino*", "block"), "x.net/": ("", "", None, "allow"),
            "": ("", "", None, "allow"), None: ("", "", None, "allow"), "ftp://h?u=http://x.net/": ("h", "", None, "allow")}
    pages = spark.createDataFrame([(u, "r", "t") for u in urls for _ in range(2)], "url string, rule string, token string")
    got = url_filter.judge(pages, rules, start(spark, "t")).collect()
    assert len(got) == 2 * len(urls)
    assert all((r["host"], r["path"], r["_rule"], r["verdict"]) == urls[r["url"]] for r in got)


PAGE = """<!DOCTYPE html><html><head><title>Nope</title><style>p{}</style><script>var a="</p>";</script></head><body>
<div id="cookie-banner" class="notice"><p>We use cookies.</p></div><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav>
<div class="post-content"><h1>A &amp; B</h1><p>First   part, which goes on <b>for</b> a while<br>and then ends.<p>Second&nbsp;part.
<div class="advert">Buy this now</div></div><section id="comments"><div class="comment"><p>I disagree with all of it.</p></div></section>
<footer>&copy; 2020</footer>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, PAGE, "t"), (2, None, "t"), (3, "", "t"), (4, "<<p <", None)], "page_id long, html string, text string")
    got = {r["page_id"]: r["_text"] for r in main_text.extract(pages).collect()}
    assert got[1] == "A & B\n\nFirst part, which goes on for a while and then ends.\n\nSecond part."
    assert got[2] == got[3] == ""


def test_model_is_right_on_held_out_pages():
    pages = labelled_pages()
    model = main_text.train(pages[:400])
    right = total = 0
    for page in pages[400:]:
        blocks, runs = main_text.parse(page)
        truth, belief = main_text._states(blocks), main_text.Model.marginals(model, blocks, runs)
        for block, text, _ in runs:
            right += len(text) * ((truth[block] == main_text.ARTICLE) == (belief[block][main_text.ARTICLE] >= 0.5))
            total += len(text)
    assert right / total > 0.97
