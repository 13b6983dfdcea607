"""Main text of web pages, found with a wrapper that is inferred for every host.

Pages of a host are filled into the same few templates.  Aligning their token streams one
after another gives a union-free regular expression of the template: tokens that all
pages have, groups that some lack (optional) or repeat, and slots whose text differs.  The
wrapper shows which element holds the article; texts that never differ belong to the template.

Wrappers of parts of a host are aligned like pages, so each task infers its own, and these
are merged in two steps.  A host with a third of all pages is spread over all tasks.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.operators.reuse import materialized

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|noscript|iframe|textarea|title)\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|</?[a-z][^>]*(?:>|\Z)",
    re.I | re.S,
)
MARKS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CLOSES_P = HEADINGS | frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form header hr main menu nav ol p pre section table ul".split()
)
BLOCKS = CLOSES_P | frozenset("body dd dt html li summary tr tbody thead tfoot caption".split())
CELLS = frozenset(("br", "td", "th"))
#: Elements that a new one of the same kind ends, and the elements beyond which it does not reach.
SIBLINGS = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "body": (("head",), ()), "tr": (("tr", "td", "th"), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
}

#: Elements, and words in their class, id or role, that surround an article or interrupt it.
ASIDE_TAGS = frozenset("nav footer aside form button menu dialog head template svg select object".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion related reply replies"
    " respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
HEADER_WORDS = frozenset(("header",))
#: Elements within elements; what lies deeper counts as part of the last of them.
DEEPEST = 200
#: Items of one level of a wrapper; templates with more kinds are folded to one item of each kind.
LEVEL_ITEMS = 150
#: Pages that must agree before a text counts as part of the template.
AGREEING_PAGES = 3


# ------------------------------------------------------------------ tokens


def page_tokens(html: str) -> Iterator[tuple[int, str]]:
    """``(1, label)`` where an element starts, ``(-1, label)`` where it ends and ``(0, text)`` between, well nested.

    A label is the tag with the words of its class, id and role.  Comments, scripts, styles and the like are left out.
    Missing end tags are put in; end tags without a start are ignored.
    """
    stack: list[tuple[str, str]] = []
    deeper: Counter[str] = Counter()

    def close(upto: int) -> Iterator[tuple[int, str]]:
        while len(stack) > upto:
            yield -1, stack.pop()[1]

    def innermost(tags: Iterable[str], beyond: Iterable[str] = ()) -> int | None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in tags:
                return i
            if stack[i][0] in beyond:
                return None
        return None

    at = 0
    for found in TOKEN.finditer(html):
        if found.start() > at:
            yield 0, html[at : found.start()]
        at = found.end()
        tag = found[3]
        if not tag:
            continue
        tag = tag.lower()
        if found[2]:
            if deeper[tag]:
                deeper[tag] -= 1
                continue
            place = innermost((tag,))
            if place is not None:
                yield from close(place)
            continue
        if tag in CLOSES_P and (place := innermost(("p",), ("td", "th", "table", "button"))) is not None:
            yield from close(place)
        if tag in SIBLINGS:
            own, beyond = SIBLINGS[tag]
            while (place := innermost(own, beyond)) is not None:
                yield from close(place)
        label = tag
        if found[4] and "=" in found[4]:
            words = {w.lower() for m in MARKS.finditer(found[4]) for w in WORDS.findall(m[2] or m[3] or m[4] or "")}
            label = " ".join([tag, *sorted(words)])
        if len(stack) == DEEPEST and tag not in VOID:
            deeper[tag] += 1
            continue
        yield 1, label
        if tag in VOID:
            yield -1, label
        else:
            stack.append((tag, label))
    if at < len(html):
        yield 0, html[at:]
    yield from close(0)


def is_aside(label: str) -> bool:
    """Whether an element is no part of an article."""
    tag, *words = label.split(" ")
    return tag in ASIDE_TAGS or (tag not in ("html", "body", "main") and not ASIDE_WORDS.isdisjoint(words))


def is_header(label: str) -> bool:
    tag, *words = label.split(" ")
    return tag == "header" or (tag not in HEADINGS and not HEADER_WORDS.isdisjoint(words))


# ------------------------------------------------------------------ wrappers

# An item of a wrapper is [label, children, optional, repeated, pages, characters, text]: an element, a group
# "(" of neighbours that repeat together, or a text "#".  ``text`` is the checksum of a text that all pages agree on.
LABEL, CHILDREN, OPTIONAL, REPEATED, PAGES, CHARS, TEXT = range(7)


def page_wrapper(html: str) -> list:
    """The wrapper of a single page: its elements and texts, with repeated neighbours folded into one."""
    root: list = ["", [], False, False, 1, 0, None]
    stack, links = [root], 0
    for kind, value in page_tokens(html):
        if kind > 0:
            item = [value, [], False, False, 1, 0, None]
            stack[-1][CHILDREN].append(item)
            stack.append(item)
            links += value.split(" ", 1)[0] == "a"
        elif kind < 0:
            item = stack.pop()
            item[CHILDREN] = folded(item[CHILDREN])
            links -= value.split(" ", 1)[0] == "a"
        elif text := value.strip():
            stack[-1][CHILDREN].append(["#", [], False, False, 1, 0 if links else len(text), zlib.crc32(text.encode())])
    root[CHILDREN] = folded(root[CHILDREN])
    return root


def merged_item(a: list, b: list, same_page: bool = False, repeated: bool = False) -> list:
    """One item for two that align; ``repeated`` if they are neighbours."""
    pages = max(a[PAGES], b[PAGES]) if same_page else a[PAGES] + b[PAGES]
    children = aligned(a[CHILDREN], b[CHILDREN], same_page) if a[CHILDREN] or b[CHILDREN] else []
    text = a[TEXT] if a[TEXT] == b[TEXT] else None
    return [a[LABEL], children, a[OPTIONAL] or b[OPTIONAL], repeated or a[REPEATED] or b[REPEATED], pages, a[CHARS] + b[CHARS], text]


def folded(items: list[list]) -> list[list]:
    """Neighbours of the same kind, or runs of up to three kinds that recur at once, as one repeated item."""
    out: list[list] = []
    for item in items:
        if out and out[-1][LABEL] == item[LABEL]:
            out[-1] = merged_item(out[-1], item, True, True)
        else:
            out.append(item)
    for size in (2, 3):
        if len(out) < 2 * size:
            continue
        items, out, at = out, [], 0
        while at < len(items):
            run = items[at : at + size]
            kinds = [i[LABEL] for i in run]
            end = at + size
            while len(run) == size and [i[LABEL] for i in items[end : end + size]] == kinds:
                run = [merged_item(a, b, True, True) for a, b in zip(run, items[end : end + size])]
                end += size
            if end > at + size:
                out.append(["(" + ",".join(kinds), run, False, True, max(i[PAGES] for i in run), 0, None])
                at = end
            else:
                out.append(items[at])
                at += 1
    return out


def aligned(a: list[list], b: list[list], same_page: bool = False) -> list[list]:
    """Align two levels of a template: what both have is merged, what one lacks becomes optional."""
    kinds_a, kinds_b = [i[LABEL] for i in a], [i[LABEL] for i in b]
    if kinds_a == kinds_b:
        return [merged_item(x, y, same_page) for x, y in zip(a, b)]
    # Longest common subsequence of the two levels.
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if kinds_a[i] == kinds_b[j] else max(best[i + 1][j], best[i][j + 1])
    out: list[list] = []
    i = j = 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and kinds_a[i] == kinds_b[j]:
            out.append(merged_item(a[i], b[j], same_page))
            i, j = i + 1, j + 1
        elif j == len(b) or (i < len(a) and best[i + 1][j] >= best[i][j + 1]):
            out.append([*a[i][:OPTIONAL], True, *a[i][REPEATED:]])
            i += 1
        else:
            out.append([*b[j][:OPTIONAL], True, *b[j][REPEATED:]])
            j += 1
    if len(out) > LEVEL_ITEMS:
        kinds: dict[str, list] = {}
        for item in out:
            kinds[item[LABEL]] = merged_item(kinds[item[LABEL]], item, True, True) if item[LABEL] in kinds else item
        out = list(kinds.values())
    return out


def content_rule(wrapper: list) -> str:
    """Where pages with this wrapper keep their article, as JSON.

    ``main`` holds the labels from the outermost element to the one with the article: an ``article``,
    else a ``main``, else the smallest that holds most of the varying text outside of links.  ``fixed``
    lists the checksums of template texts in an element of the last sort, headings excepted.
    """
    pages = wrapper[PAGES]
    differs = any(i[TEXT] is None for i, _ in _texts(wrapper))

    def mass(item: list) -> int:
        if item[LABEL] == "#":
            return item[CHARS] if item[TEXT] is None or not differs else 0
        return 0 if is_aside(item[LABEL]) else sum(map(mass, item[CHILDREN]))

    for wanted in ("article", "main"):
        found = [(mass(i), path) for i, path in _elements(wrapper) if wanted in i[LABEL].split(" ") and not any(map(is_aside, path))]
        if found:
            return json.dumps({"main": max(found, key=lambda f: f[0])[1], "fixed": []})
    item, path = wrapper, []
    while True:
        inner = [i for child in item[CHILDREN] for i in (child[CHILDREN] if child[LABEL].startswith("(") else [child])]
        inner = [i for i in inner if i[LABEL] != "#" and not i[REPEATED] and i[LABEL].split(" ")[0] in BLOCKS - {"p", "li"}]
        top = max(inner, key=mass, default=None)
        if top is None or 10 * mass(top) < 7 * mass(item) or not mass(top):
            break
        item, path = top, [*path, top[LABEL]]
    fixed = [i[TEXT] for i, within in _texts(item) if i[TEXT] is not None and i[PAGES] >= AGREEING_PAGES and HEADINGS.isdisjoint(within)]
    return json.dumps({"main": path, "fixed": sorted(set(fixed)) if differs and pages >= AGREEING_PAGES else []})


def _elements(item: list, path: tuple[str, ...] = ()) -> Iterator[tuple[list, tuple[str, ...]]]:
    for child in item[CHILDREN]:
        if child[LABEL] != "#":
            inner = path if child[LABEL].startswith("(") else (*path, child[LABEL])
            if inner != path:
                yield child, inner
            yield from _elements(child, inner)


def _texts(item: list, within: tuple[str, ...] = ()) -> Iterator[tuple[list, tuple[str, ...]]]:
    for child in item[CHILDREN]:
        if child[LABEL] == "#":
            yield child, within
        else:
            yield from _texts(child, (*within, child[LABEL].split(" ")[0]))


# ------------------------------------------------------------------ pages


def main_text(html: str, rule: str | None) -> str:
    """The article of a page: its blocks, two line breaks between them.

    ``rule`` comes from :func:`content_rule`.  A page that lacks the element named there is read by
    the rule of its own wrapper.
    """
    for known in (rule, None):
        found = json.loads(known or content_rule(page_wrapper(html)))
        text = _article(html, found["main"], set(found["fixed"]))
        if text is not None:
            return text
    return ""


def _article(html: str, main: list[str], fixed: set[int]) -> str | None:
    blocks: list[str] = []
    parts: list[str] = []
    path: list[str] = []
    inside = asides = headers = headings = 0
    met = not main

    def end_block() -> None:
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            blocks.append(text)
        parts.clear()

    for kind, value in page_tokens(html):
        if not kind:
            if (inside or not main) and not asides and (not headers or headings) and not (fixed and zlib.crc32(value.strip().encode()) in fixed):
                parts.append(value)
            continue
        tag = value.split(" ", 1)[0]
        if tag in BLOCKS:
            end_block()
        elif tag in CELLS:
            parts.append(" ")
        if kind > 0:
            path.append(value)
            if inside or not main:
                asides += is_aside(value)
                headers += is_header(value)
                headings += tag in HEADINGS
            elif path == main:
                inside, met = len(path), True
        else:
            if inside == len(path):
                inside = 0
            elif inside or not main:
                asides -= is_aside(value)
                headers -= is_header(value)
                headings -= tag in HEADINGS
            path.pop()
    end_block()
    return "\n\n".join(blocks) if met else None


# ------------------------------------------------------------------ Spark

WRAPPERS = "host string, pages long, wrapper string"
#: Hosts whose wrappers a task keeps at once while it reads pages.
OPEN_HOSTS = 1000
#: Parts in which the wrappers of a host are merged first.
PARTS = 16


def host_of(url: str | Column) -> Column:
    """Host of an address in lower case, without user and port; '' if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1)), F.lit(""))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of every host: ``host``, its ``pages`` and the ``wrapper`` as JSON."""

    def row(host: str, wrapper: list) -> dict:
        return {"host": host, "pages": wrapper[PAGES], "wrapper": json.dumps(wrapper, separators=(",", ":"))}

    def batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, pa.schema([("host", pa.string()), ("pages", pa.int64()), ("wrapper", pa.string())]))

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list] = {}
        for found in batches:
            for host, html in zip(found.column("host").to_pylist(), found.column("html").to_pylist()):
                page = page_wrapper(html or "")
                known[host] = merged_wrapper(known[host], page) if host in known else page
                if len(known) > OPEN_HOSTS:
                    yield batch([row(*item) for item in known.items()])
                    known = {}
        if known:
            yield batch([row(*item) for item in known.items()])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host = wrapper = None
        for found in batches:
            done = []
            for name, text in zip(found.column("host").to_pylist(), found.column("wrapper").to_pylist()):
                other = json.loads(text)
                if name == host:
                    wrapper = merged_wrapper(wrapper, other)
                    continue
                if wrapper is not None:
                    done.append(row(host, wrapper))
                host, wrapper = name, other
            if done:
                yield batch(done)
        if wrapper is not None:
            yield batch([row(host, wrapper)])

    own = pages.select(host_of("url").alias("host"), "html").mapInArrow(infer, WRAPPERS)
    part = F.pmod(F.xxhash64("wrapper"), F.lit(PARTS))
    for keys in (["host", part], ["host"]):
        own = own.repartition(*keys).sortWithinPartitions(*keys, "wrapper").mapInArrow(merge, WRAPPERS)
    return own


def merged_wrapper(a: list, b: list) -> list:
    """The wrapper of the pages of both."""
    return ["", aligned(a[CHILDREN], b[CHILDREN]), False, False, a[PAGES] + b[PAGES], 0, None]


def page_texts(pages: DataFrame) -> DataFrame:
    """All columns of ``pages`` (``url``, ``html`` and any others) but ``html``, with the article's ``text`` (in place of any column of that name).

    Menus, headers, footers, sidebars, notices, adverts, forms, comments and scripts are left out; headings
    in the header of an article stay.  White space within a block becomes one space, blocks are two line breaks apart.
    A missing or empty page, or one without an article's text, gives ''.  Pages without a host share one wrapper.
    """

    def rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batches:
            rule = pa.array([content_rule(json.loads(w)) for w in found.column("wrapper").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([found.column("host"), found.column("pages"), rule], ["host", "pages", "rule"])

    known = materialized(host_wrappers(pages).mapInArrow(rules, "host string, pages long, rule string"))
    total = known.agg(F.sum("pages")).first()[0] or 0
    # At most a thousand hosts can hold a thousandth of the pages each.
    frequent = F.col("pages") * 1000 >= total
    host, rest = host_of("url"), F.xxhash64("url", "html").cast("string")
    busy = F.broadcast(known.where(frequent).select(F.col("host").alias("_busy"), F.col("rule").alias("_rule")))
    others = known.where(~frequent).select(F.col("host").alias("_host"), F.col("rule").alias("_other"))
    others_of_page = [F.col(f"`{c}`") for c in pages.columns if c not in ("html", "text")]
    kept = pages.select(F.struct(*others_of_page).alias("_page"), "url", "html")
    ruled = kept.join(busy, host == F.col("_busy"), "left")
    # Pages of busy hosts already have their rule and are dealt out evenly.
    ruled = ruled.join(others, F.when(F.col("_rule").isNull(), host).otherwise(F.concat(F.lit("/"), rest)) == F.col("_host"), "left")

    @F.pandas_udf("string")
    def text(html: pd.Series, rule: pd.Series) -> pd.Series:
        return pd.Series([main_text(h or "", r) for h, r in zip(html, rule)], dtype=object)

    return ruled.select("_page.*", text("html", F.coalesce("_rule", "_other")).alias("text"))
