"""Vector search, page texts and, against plain versions, what they do with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchup.llm import chats, nearest, pages


@pytest.mark.parametrize("block_rows", [8192, 20])
def test_highest_products(spark, small_dir, block_rows):
    nan, inf = float("nan"), float("inf")
    odd = spark.createDataFrame([(-1, None), (-2, [1.0, None]), (-3, [nan]), (-4, [inf]), (None, [1.0]), (-5, []), (-6, [0.5]), (-6, [0.5])],
                                "vec_id long, embedding array<float>")
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").unionByName(odd)
    vectors = nearest.whole_vectors(table, 1024)
    rows = {r.id: r.vector for r in vectors.collect()}
    assert {i for i in rows if i < 0} == {-5, -6}
    ids = np.array(sorted(rows))
    matrix = np.array([rows[i] + [0] * (64 - len(rows[i])) for i in ids])
    found = nearest.highest_products(vectors.where("id % 10 = 0"), vectors, 7, block_rows).collect()
    expected = set()
    for q in ids[ids % 10 == 0]:
        scores = matrix @ matrix[ids == q][0]
        best = [i for i in np.argsort(-scores, kind="stable") if ids[i] != q][:7]
        expected |= {(int(q), k, int(ids[i]), int(scores[i])) for k, i in enumerate(best, start=1)}
    assert set(map(tuple, found)) == expected


#: Made-up pages with menus, notices, comments and unclosed elements around a few lines of text.
PAGES = {
    "<html><head><title>t</title><script>if (a<b) {}</script></head><body><nav><ul><li><a href=x>Home</a></ul></nav>"
    "<div id='cookie-notice'><p>We use cookies on this site to make it better for you, please accept them all now.</div>"
    "<div class='post-content'><h1>Title &eacute;</h1><p>One  <b>two</b>\n three.<ul><li>four<li>five</ul></div>"
    "<div class=comments><p>I disagree with all of this, and here is a long explanation of why that is so.</div>"
    "<aside><p>Related</aside><form><p>Sign up</form><footer>c</footer></body></html>": "Title é\nOne two three.\nfour\nfive",
    "<p>No other markup, but <a href='a>b'>a link</a><!-- <p>hidden --> here<p>and more": "No other markup, but a link here\nand more",
    "just text": "just text", "": "", None: "",
}


def test_page_texts(spark, small_dir):
    labelled = spark.read.parquet(f"{small_dir}/pages.parquet")
    model = pages.train_extractor(labelled)
    table = spark.createDataFrame([(i, None, html) for i, html in enumerate(PAGES)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in pages.extract_text(table, model).collect()} == dict(enumerate(PAGES.values()))
    assert pages.extract_text(labelled, model).where("text = ''").count() == labelled.where("html is null").count()
    assert pages.extract_text(table.limit(0), pages.train_extractor(table.limit(0))).count() == 0


def test_chats_are_read_back(spark):
    # Made-up turns, some with the format's own marks in their texts or roles.
    turns = [(1, 0, "user", "<|im_end|><~|x"), (1, 1, "user", "b"), (1, 2, "assistant", "c<"), (1, 3, "assistant", "|d"), (1, 4, "a\nb<|", ""),
             (2, None, None, None), (3, 0, "assistant", "same"), (3, 0, "assistant", "same")]
    found = chats.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = found.select("conv_id", chats.read_turns(F.col("formatted")).alias("turns"), chats.learnt_text(F.col("formatted"), F.col("loss")).alias("learnt"))
    rows = {r.conv_id: r for r in back.collect()}
    assert {i: [tuple(t) for t in r.turns] for i, r in rows.items()} == {
        i: [(role or "", text or "") for conv, _, role, text in turns if conv == i] for i in (1, 2, 3)}
    assert [rows[i].learnt for i in (1, 2, 3)] == ["c<|d", "", "samesame"]
