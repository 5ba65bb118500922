"""Page text, URL verdicts, vector links and credentials. All pages and secrets are made up for the tests."""

import random

from gridhouse.llm.credentials import find_credentials
from gridhouse.llm.page_text import extract_main_text
from gridhouse.llm.url_filter import filter_urls
from gridhouse.llm.vector_dedup import near_duplicate_vectors


def test_main_text(spark):
    page = '<title>T</title><nav>menu</nav><article><h1>A &amp; B</h1><p>one<br>two<p>three <b>four</b></article><footer>foot</footer>'
    plain = "<div>this notice stands on every page here</div><p>text{} of its own</p>"
    rows = [(0, "http://a.b/1", page), (1, "http://a.b/2", None), (2, None, "")] + [(3 + k, "http://c.d/x", plain.format(k)) for k in range(3)]
    found = {r.page_id: r.text for r in extract_main_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {0: "A & B\none two\nthree four", 1: "", 2: "", 3: "text0 of its own", 4: "text1 of its own", 5: "text2 of its own"}


def test_repeats_decide_beside_tags(spark):
    notice, quote = "please read our terms before you go on", "a quote that some of the articles have"
    body = "<article><p>{}</p><p>story {} has words of its own and some more of them</p></article>"
    teaser = "<article>read more</article><div>this notice stands on every page here</div><div>text{} is the main part</div>"
    rows = [(k, "http://a.b/x", body.format(notice, k)) for k in range(4)]
    rows += [(10 + k, "http://c.d/x", teaser.format(k)) for k in range(3)]
    rows += [(20 + k, f"http://e.f/{k}", body.format(notice, 0)) for k in range(4)]
    rows += [(30 + k, "http://g.h/x", body.format(quote if k < 3 else "other", k)) for k in range(6)]
    found = {r.page_id: r.text for r in extract_main_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    story = "story {} has words of its own and some more of them"
    assert [found[k] for k in range(4)] == [story.format(k) for k in range(4)]
    assert [found[10 + k] for k in range(3)] == [f"read more\ntext{k} is the main part" for k in range(3)]
    assert {found[20 + k] for k in range(4)} == {f"{notice}\n{story.format(0)}"}
    assert [found[30 + k] for k in range(6)] == [f"{quote if k < 3 else 'other'}\n{story.format(k)}" for k in range(6)]


def test_url_rules(spark):
    urls = ["http://WWW.x.com/a?b", "x.com/a", None, "http://x.com", "http://bad.x.com/en/1#t"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule) for r in filter_urls(pages, {"com/": "allow", "x.com/en/": "block"}).collect()}
    assert found == {0: ("www.x.com", "/a", "com/"), 1: ("", "", None), 2: ("", "", None), 3: ("x.com", "", None), 4: ("bad.x.com", "/en/1", "x.com/en/")}


def test_vector_links(spark):
    rng = random.Random(1)
    base = [rng.gauss(0, 1) for _ in range(32)]
    near = [[x + rng.gauss(0, 0.01) for x in base] for _ in range(40)]
    rows = [(k, v, 1) for k, v in enumerate(near)] + [(50, near[0], 1), (51, base, 2), (52, base, None), (53, [0.0] * 32, 1), (54, None, 1), (55, [float("nan")] * 32, 1)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert found == {k: (40, 0) if k <= 50 else (0, k) for k in [*range(40), *range(50, 56)]}


def test_credentials(documents):
    rows = [(1, 'é token = "abcdef1" AKIA' + "Q" * 16), (2, "password: abc"), (3, None), (4, "user=joe then Ab3" + "xY7z" * 6)]
    found = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.n_linked, r.spans) for r in find_credentials(documents(rows)).collect()}
    assert found[1] == (1, 1, 0, 0, "assign:2:18,access:20:40") and found[2][:4] == found[3][:4] == (0, 0, 0, 0)
    assert found[4] == (0, 0, 0, 2, "identifier:0:8,secret:14:41")


def test_all_parts_of_a_credential(documents):
    secret = "Ab3" + "xY7z" * 6
    rows = [(1, f"login=reader host=db1.example.com {secret} account=billing"), (2, f"login=reader\n\nhost=db1.example.com {secret}{' .' * 101} user=far")]
    found = {r.doc_id: [s.split(":")[0] for s in r.spans.split(",")] for r in find_credentials(documents(rows)).collect()}
    assert found == {1: ["identifier", "endpoint", "secret", "identifier"], 2: ["endpoint", "secret"]}
