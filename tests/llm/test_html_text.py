"""Article extraction on made-up pages of several templates, regular and broken."""

from __future__ import annotations

import json
import random

from areastats.llm.html_text import host_wrappers, main_text, page_texts, page_tokens

SCHEMA = "page_id long, url string, html string, _page string, host string"
WORDS = "river stone window garden letter morning paper market bridge winter".split()


def sentence(rng, size=14):
    return " ".join(rng.choice(WORDS) for _ in range(size)).capitalize() + "."


def semantic_page(rng, title, blocks):
    """Marked up by purpose, with everything around and inside the article that does not belong to it."""
    inner = "".join(f"<p>{b}</p>" if i % 3 else f"<p><i>{b[:5]}</i>{b[5:]}<br>" for i, b in enumerate(blocks[1:]))
    return (
        f"<!doctype html><html lang=en><head><title>{title}</title><style>p{{}}</style></head><body><header><a href='/'>Home</a> Site</header>"
        f"<nav><ul><li>{sentence(rng)}<li>Two</ul></nav><div class='ad-box'>{sentence(rng, 60)}</div>"
        f"<article class=\"post\"><header><h1>{blocks[0]}</h1><span>by nobody</span></header><!-- <p>old</p> -->{inner}"
        f"<aside>{sentence(rng)}</aside><form>Subscribe <input></form><script>var a = '</p>';</script></article>"
        f"<section id=comments><article><p>{sentence(rng, 90)}</p></article></section><footer>{sentence(rng)}</footer>"
    )


def plain_page(rng, title, blocks):
    """Nothing but nested boxes: only the varying text tells the article from the template."""
    body = "".join(f"<p>{b}</p>" for b in blocks[1:])
    return (
        f"<html><body><div><div>All rights belong to somebody or other, says the template.</div><div><a href=x>{sentence(rng)}</a></div>"
        f"<section><h2>{blocks[0]}</h2><div>Reading time is short</div>{body}</section></div></body></html>"
    )


def made_up_pages():
    rng = random.Random(8)
    rows = []
    for i in range(90):
        blocks = [sentence(rng, 5)] + [sentence(rng, rng.randrange(3, 30)) for _ in range(rng.randrange(1, 9))]
        make, host = (semantic_page, "news.example.org") if i % 3 else (plain_page, "PLAIN.example.org:8080")
        rows.append((i, f"https://{host}/{i}?x=//y", make(rng, "t", blocks), "\n\n".join(blocks)))
    return rows


def test_articles_of_all_templates(spark):
    rows = made_up_pages()
    odd = [
        (100, None, None, ""), (101, "", "", ""), (102, "not an address", "no markup &amp; all text\n\n here", "no markup & all text here"),
        (103, "http://one.example/", "<article><p>a &lt;b&gt;&nbsp; c<b>d</b><table><tr><td>1<td>2<tr><td>3</table><ul><li>x<li>y", "a <b> cd\n\n1 2\n\n3\n\nx\n\ny"),
        (104, "http://two.example/", "<div class=menu>Menu</div><p>cut <a href='/of", "cut"),
        (105, "http://news.example.org/x", "<p>Another template.</p>", "Another template."),
        (106, "http://news.example.org/y", "<html><body><article class='post'></article></body></html>", ""),
        (106, "http://news.example.org/y", "<html><body><article class='post'></article></body></html>", ""),
    ]
    table = spark.createDataFrame([(i, u, h, "own", "own") for i, u, h, _ in rows + odd], SCHEMA).repartition(7)
    result = page_texts(table)
    assert result.columns == ["page_id", "url", "_page", "host", "text"]
    assert sorted((r["page_id"], r["text"]) for r in result.collect()) == sorted((i, t) for i, _, _, t in rows + odd)
    assert page_texts(table.limit(0)).collect() == []


def test_wrapper_does_not_grow_with_pages(spark):
    rows = [(i, u, h, "", "") for i, u, h, _ in made_up_pages()]
    small, large = (
        {r["host"]: (r["pages"], r["wrapper"]) for r in host_wrappers(spark.createDataFrame(part, SCHEMA).repartition(5)).collect()}
        for part in (rows, rows * 4)
    )
    assert small.keys() == large.keys() == {"news.example.org", "plain.example.org"}
    for host, (pages, wrapper) in large.items():
        assert pages == 4 * small[host][0]
        assert len(wrapper) < 1.3 * len(small[host][1])
        body = json.dumps(json.loads(wrapper))
        assert '"p"' in body


def test_very_long_and_deep_pages():
    long = "<article>" + "<p>word</p>" * 50_000
    assert main_text(long, None).count("word") == 50_000
    for depth in (150, 300, 20_000):
        deep = "<article>" + "<div>" * depth + "text" + "</div>" * depth + "<p>end</p></article><p>after</p>"
        assert main_text(deep, None) == "text\n\nend"
    assert list(page_tokens("a</b>c")) == [(0, "a"), (0, "c")]
