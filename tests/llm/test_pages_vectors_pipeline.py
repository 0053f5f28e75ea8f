"""Page text, nearest neighbours and the corpus pipeline on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from meterwise.llm import languages, nearest, page_text
from meterwise.llm.components import connected_components

ARTICLE = "<h1>Title</h1><p>A first &amp; long\n paragraph, with <b>bold</b> words.</p><p>Short.</p>"
PAGE = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=x>Home</a></nav>{0}"
        "<div class='ad'>Buy this now.</div><footer>&copy; us</footer></body></html>")
WANT = "Title\n\nA first & long paragraph, with bold words.\n\nShort."


@pytest.fixture(scope="module")
def model():
    return page_text.fit([PAGE.format(f"<article>{ARTICLE}<p>More text number {k}.</p></article>") for k in range(60)])


def test_main_text(model):
    assert page_text.main_text(PAGE.format(f"<article>{ARTICLE}</article>"), model) == WANT
    inner = f"<article>{ARTICLE}<div class='comments'><p>Nice one.</p></div><aside><p>See also.</p></aside></article>"
    assert page_text.main_text(PAGE.format(inner), model) == WANT
    assert page_text.main_text(None, model) == "" == page_text.main_text("", model)
    assert page_text.main_text("<div>" * 5000 + "deep", model) in ("", "deep")


@pytest.mark.parametrize(("start", "end"), [
    ("<body class='has-sidebar'>", "</body>"), ("<body class='single comments-open'><form action=x>", "</form></body>"),
    ("<body><div class='elementor-widget'>", "</div></body>"), ("<body><form><div id='no-ads'><div class='widget'>", "</div></div></form></body>")])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_names_of_elements_around_the_text_do_not_hide_it(model, start, end, tag):
    inner = f"<{tag}>{ARTICLE}</{tag}>"
    remarks = "<div class='comments'><article class='comment'><p>Nice one.</p></article></div>"
    wrapped = PAGE.format(inner + remarks).replace("<body>", start).replace("</body>", end)
    assert page_text.main_text(wrapped, model) == WANT
    around_text = PAGE.format(start.replace("<body", "<div") + inner + end.replace("</body>", "</div>") + remarks)
    if tag != "div" or "comments" not in start:  # an unmarked part of a page that is named after comments holds comments
        assert page_text.main_text(around_text, model) == WANT
    assert page_text.main_text(PAGE.format(f"<main><div class='widget'>{inner}</div></main>"), model) == WANT


def test_parts_beside_the_text_stay_hidden(model):
    long = "<p>A remark of some length, longer than the text.</p>" * 9
    for part in (f"<div class='comments'>{long}</div>", f"<footer>{long}</footer>", f"<aside><article>{long}</article></aside>"):
        assert page_text.main_text(PAGE.format(f"<article>{ARTICLE}</article>{part}"), model) == WANT
    assert page_text.main_text(PAGE.format(""), model) == ""


def test_page_rows_keep_their_other_columns(spark, model):
    rows = [(1, "u", PAGE.format(f"<article>{ARTICLE}</article>"), "old"), (1, "u", None, None), (None, None, "", "x")]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), model)
    assert sorted(r.text for r in got.collect()) == ["", "", WANT]
    assert page_text.train_content_model(got.limit(0)) == page_text.ContentModel()


def test_nearest_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1500, 16))
    points[:400] = points[0]  # a large group of copies
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (None, [1.0] * 16), rows[500]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in nearest.nearest_neighbours(frame, frame.where("vec_id % 50 = 0 or vec_id > 9000"), shard_vectors=400).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 50))
    recall = []
    for q, found in got.items():
        away = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(1500), away)) if i != q][:10]
        recall.append(len({i for i, _ in found} & set(best)) / 10)
        assert all(abs(s - away[i]) < 1e-9 for i, s in found) and q not in dict(found)
    assert np.mean(recall) >= 0.9
    assert [i for i, _ in got[50]] == list(range(10))
    few = nearest.nearest_neighbours(frame.where("vec_id in (1, 600, 700)"), frame.where("vec_id = 600"))
    assert {r.vec_id for r in few.collect()} == {1, 700}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1100)] + [(5, 5), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(1000, 1100)]}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_language_sample_of_rows_without_id(spark):
    rows = [(None, f"{word} number {k}", word) for word in ("one", "two") for k in range(400)]
    model = languages.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), fit_texts=40)
    assert model is not None and model.languages == ["one", "two"]


def test_pages_without_any_mark():
    usual = page_text.fit([PAGE.format(f"<div>{ARTICLE}</div>")] * 5)
    assert usual.weights == page_text.ContentModel().weights
    assert page_text.main_text(PAGE.format(f"<div>{ARTICLE}</div>"), usual) == WANT


def test_neighbours_decide_about_blocks_that_say_nothing_themselves():
    text = "".join(f"<p>A sentence that is long enough to be the text of a page, number {k}.</p>" for k in range(4))
    links = "".join(f"<div><a href=x>Some linked words {k}</a></div>" for k in range(4))
    page = f"<body><div>{text}Plain words</div><div>{links}Other words</div></body>"
    usual = page_text.ContentModel()
    assert page_text.main_text(page, usual).split("\n\n")[4:] == ["Plain words"]
    alone = page_text.ContentModel(agree=((1.0, 1.0), (1.0, 1.0)))  # no message says anything
    assert "Plain words" not in page_text.main_text(page, alone)
