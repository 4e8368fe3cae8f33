"""Main text of web pages: what fills the slots of a host's page template.

A page's text comes in blocks, such as headings, paragraphs and list items. The
tokens of a page are its blocks, told apart by the elements around them and by their
place among the blocks of such elements, counted from either end. Tokens that occur on the same
pages of a host form a class. Classes on most pages nest, from the most widespread
inwards, into the host's template: menus, notices, adverts. All other blocks fill its
slots and are the main text, whatever elements hold them.

A template must leave at least as much text in its slots as it takes away. So an
article that stands on many pages of its host is never taken for a template. Menus,
adverts, forms, comments and the like that differ from page to page are told by their tags and names.

Occurrences are folded into hashes, so no task ever holds the pages of a host together.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlab.llm.rows import as_records, field, text_of
from factorlab.plans.common import write_result

MOST_PAGES = 0.8  # share of a host's pages that a token of its template is on
LEAST_PAGES = 4  # different pages that show a template; with fewer, one article in several versions would look like it
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements inside a line of text; all others separate blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
LEFT_OUT = frozenset("head nav header footer aside form button menu dialog".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies footer header menu nav navbar navigation newsletter notice notices popup promo related share sidebar social "
    "sponsor sponsored subscribe widget".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 html body article main".split())
# Names such as has-sidebar or no-menu describe the page around an element, not the element.
STATES = frozenset("has have with without no not is hide show".split())
PLACE = np.int64(0x1E3779B97F4A7C15)  # any large odd number, to tell the places of equal blocks apart


def left_out(name: str) -> bool:
    """Whether a class or role names a part of the page that is not its article."""
    words = re.split(r"[_-]+", name)
    return not LEFT_OUT_NAMES.isdisjoint(words) and STATES.isdisjoint(words)


def parts(page: str) -> Iterator[tuple[str, tuple[str, ...], bool]]:
    """Pieces of text with the marks (tag and classes) of their open elements, and whether to leave them out.

    An empty text marks the border of a block. A closing tag closes everything
    opened since its element; one without an opening tag is passed over.
    """
    stack: list[tuple[str, str, bool]] = []
    marks: tuple[str, ...] = ()
    hidden = False
    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            yield page[at:m.start()], marks, hidden
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            yield "", marks, hidden
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is None:
                continue
            del stack[depth:]
        elif tag in VOID or m[4] == "/" or m[4].endswith((" /", "\"/", "'/")):  # in href=/ the slash is a value
            continue
        else:
            if tag in ("p", "li") and stack and stack[-1][0] == tag:
                stack.pop()  # these close by themselves
            names = " ".join(a or b or c for a, b, c in NAMES.findall(m[4])).lower() if m[4] else ""
            drop = tag in LEFT_OUT or bool(names) and tag not in HEADINGS and any(map(left_out, names.split()))
            stack.append((tag, f"{tag}.{names}" if names else tag, drop))
        marks = tuple(s[1] for s in stack)
        main = max((i for i, s in enumerate(stack) if s[0] == "main"), default=0)
        hidden = any(s[2] for s in stack[main:])  # the main element counts even inside a form or a named wrapper
    if at < len(page):
        yield page[at:], marks, hidden


def blocks(page: str) -> Iterator[tuple[str, str, bool]]:
    """Each block of text that isn't left out: the elements around it, its text, and whether it is all links.

    Numbers in the elements' names don't count, since they often number the page. Headings are never links.
    """
    text: list[str] = []
    around: tuple[str, ...] = ()
    linked = True
    for piece, marks, hidden in chain(parts(page), [("", (), False)]):
        if piece and not hidden:
            if not text:
                around, linked = marks, True
            text.append(piece)
            linked = linked and (piece.isspace() or any(m.partition(".")[0] == "a" for m in marks))
        elif not piece and text:
            found = " ".join(html.unescape("".join(text)).split())
            if found:
                tags = [(m, m.partition(".")[0]) for m in around]
                path = [re.sub(r"\d+", "0", m) for m, tag in tags if tag not in INLINE and tag not in ("html", "body")]
                yield ">".join(path), found, linked and not any(re.fullmatch("h[1-6]", tag) for _, tag in tags)
            text = []


def tokens(found: list[tuple[str, str, bool]]) -> tuple[np.ndarray, np.ndarray]:
    """Each block's two tokens: one with its place from the first block of its path on, one from the last."""
    keys = np.array([int.from_bytes(blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
                     for path, text, _ in found], np.int64)
    total, seen = Counter(path for path, *_ in found), Counter()
    first = np.empty(len(found), np.int64)
    last = np.empty(len(found), np.int64)
    for i, (path, *_) in enumerate(found):
        first[i], last[i] = seen[path], seen[path] - total[path]
        seen[path] += 1
    return keys + first * PLACE, keys + last * PLACE


def host_of(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^/?#]*://([^/?#]*)", 1), F.lit("")))


def templates(pages: DataFrame, host: Column, page: Column) -> DataFrame:
    """Tokens of each host's template: host, template. Copies of a page count once.

    ``length`` is a block's text with the space that follows it, 0 if it is all
    links, and negative for tokens placed from the last block on.
    """

    @F.arrow_udf("array<struct<token: long, length: long>>")
    def page_tokens(texts: pa.Array) -> pa.Array:
        keys, lengths, ends = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [0]
        for text in texts.to_pylist():
            found = list(blocks(text))
            length = np.array([0 if linked else len(t) + 1 for _, t, linked in found], np.int64)
            keys += tokens(found)
            lengths += [length, -length]
            ends.append(ends[-1] + 2 * len(found))
        rows = pa.StructArray.from_arrays([np.concatenate(keys), np.concatenate(lengths)], ["token", "length"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    found = pages.select(host.alias("host"), F.xxhash64(page).alias("page"), page_tokens(page).alias("tokens"))
    found = write_result(pages.sparkSession, found.dropDuplicates(["host", "page"]), "page-tokens")
    prose = F.aggregate("tokens", F.lit(0).cast("long"), lambda total, t: total + F.greatest(t["length"], F.lit(0)))
    hosts = found.groupBy("host").agg(F.count("*").alias("pages"), F.avg(prose).alias("prose")).where(F.col("pages") >= LEAST_PAGES)

    # The pages that a token is on, folded into one number, are its occurrence vector.
    vectors = found.select("host", "page", F.inline("tokens")).groupBy("host", "token").agg(
        F.count("*").alias("times"), F.bit_xor("page").alias("vector"), F.first("length").alias("length"))
    often = vectors.where(F.col("times") >= MOST_PAGES * LEAST_PAGES).join(hosts, "host").where(
        F.col("times") >= MOST_PAGES * F.col("pages"))
    taken = F.greatest(F.sum(F.greatest("length", F.lit(0))), F.sum(F.greatest(-F.col("length"), F.lit(0))))
    classes = often.groupBy("host", "prose", "times", "vector").agg(
        F.collect_list(F.struct("token", "length")).alias("members"), taken.alias("taken"))
    inwards = Window.partitionBy("host").orderBy(F.desc("times"), "vector")
    nested = classes.withColumn("valid", 2 * F.sum("taken").over(inwards) <= F.col("prose"))
    # Links that a host repeats are its menus, also where the text beside them is an article.
    kept = F.filter("members", lambda m: F.col("valid") | (m["length"] == 0))
    return nested.groupBy("host").agg(F.flatten(F.collect_list(kept["token"])).alias("template"))


def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Each row with its page's main text: record, main_text.

    Character references are decoded, and white space becomes one space. Null,
    empty and text-free pages give an empty text. Pages without a URL count as one host.
    """
    known = write_result(pages.sparkSession, templates(
        pages, host_of(F.col(url_col)), F.coalesce(F.col(html_col), F.lit(""))), "templates")

    @F.arrow_udf("string")
    def slots(page: pa.Array, template: pa.Array) -> pa.Array:
        out = []
        for text, known_tokens in zip(page.to_pylist(), template.to_pylist()):
            found = list(blocks(text))
            if known_tokens:
                fixed = np.isin(tokens(found), known_tokens).any(axis=0)
                found = [b for b, f in zip(found, fixed) if not f]
            out.append(" ".join(t for _, t, _ in found))
        return pa.array(out, pa.string())

    rows = as_records(pages).withColumn("host", host_of(field(url_col))).join(known, "host", "left")
    return rows.select("record", slots(text_of(html_col), "template").alias("main_text"))
