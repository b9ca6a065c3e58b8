"""Main text: exact marginals, held-out pages with and without helpful markup, odd pages."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from snapledger.llm.page_text import CONTENT, OTHER, PageTree, extract_text, learn_pages
from tests.llm.rows import prose


def page(i: int, article: str = "article", menu: str = "nav", extra: str = "") -> tuple[str, str]:
    """A made-up page and its main text."""
    blocks = [prose(i, 5), prose(i + 1, 60), prose(i + 2, 3), prose(i + 3, 25)]
    body = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{b}" for b in blocks[1:])
    links = "".join(f"<li><a href='/{w}'>{w}</a>" for w in prose(i + 4, 6).split())
    end = article.split()[0]
    html = (f"<html><head><title>{blocks[0]}</title><script>var t='</p>';</script></head><body>"
            f"<{menu}><ul>{links}</ul></{menu.split()[0]}><{article}>{body}{extra}</{end}>"
            f"<footer>&copy; {prose(i + 5, 12)}</footer></body></html>")
    return html, "\n".join(blocks)


def pages_frame(spark, htmls):
    return spark.createDataFrame([(i, f"http://{i}", h) for i, h in enumerate(htmls)],
                                 "page_id long, url string, html string")


def test_held_out_pages(spark):
    model = learn_pages(pages_frame(spark, [page(10 * i)[0] for i in range(60)]))
    comments = f"<div class='comments'><h3>Comments</h3><p>{prose(5, 40)}</p></div>"
    held_out = [
        *[page(5000 + 10 * i) for i in range(20)],
        *[page(6000 + 10 * i, "div class='post'", "div id='topMenu'") for i in range(10)],
        *[page(7000 + 10 * i, "main", "header") for i in range(10)],
        *[page(8000 + 10 * i, extra=comments) for i in range(10)]]
    df = pages_frame(spark, [html for html, _ in held_out]).withColumn("text", F.lit("old"))
    out = extract_text(df, model)
    assert out.columns == ["page_id", "url", "html", "text"][:2] + ["text"]
    got = {r.page_id: r.text for r in out.collect()}
    assert [got[i] for i in range(len(held_out))] == [text for _, text in held_out]


def test_odd_pages(spark):
    htmls = [None, "", "   ", "plain words alone", "<p>a &amp; b &lt;i&gt; caf&eacute; &am",
             "<article>" + "<div>" * 20 + "deep" + "</p></b>", "<script>only code", "<!-- <p>x -->",
             "<article><p>" + "long text " * 50_000, "<article>one<br>two\n\n three<hr>four</article>"]
    df = pages_frame(spark, htmls + htmls[-1:])
    texts = [r.text for r in extract_text(df, learn_pages(df)).orderBy("page_id").collect()]
    assert texts == ["", "", "", "plain words alone", "a & b <i> café &am", "deep", "", "",
                     ("long text " * 50_000).strip(), "one two three\nfour", "one two three\nfour"]
    nested = pages_frame(spark, ["<div>" * 20_000 + "x"])
    assert extract_text(nested, learn_pages(df)).count() == 1
    assert extract_text(df.limit(0), learn_pages(df.limit(0))).count() == 0


def test_marginals_are_exact(spark):
    """Messages give what adding up every combination of states gives."""
    model = learn_pages(pages_frame(spark, [page(10 * i)[0] for i in range(5)]))
    tree = PageTree("<body><div class='ad'>a b c</div><main><p>d e f g h</p>i</main>")
    n = len(tree.looks)
    sums = [[0.0] * 3 for _ in range(n)]
    for rest in itertools.product(range(3), repeat=n - 1):
        states = (0, *rest)
        chance = 1.0
        for i in range(1, n):
            above = states[tree.parents[i]]
            chance *= (model.potentials(tree.looks[i])[above][states[i]]
                       * model.steps[above][states[i]])
        for i, state in enumerate(states):
            sums[i][state] += chance
    for got, row in zip(model.marginals(tree.parents, tree.looks), sums):
        assert all(abs(g - x / sum(row)) < 1e-9 for g, x in zip(got, row))
    by_text = {t: m for t, m in zip(tree.texts, model.marginals(tree.parents, tree.looks)) if t}
    assert by_text["a b c"][OTHER] > 0.5 and by_text["d e f g h"][CONTENT] > 0.5
