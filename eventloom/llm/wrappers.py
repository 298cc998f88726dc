"""Main text of web pages, found with wrappers that are inferred from the pages of a host.

A page is read as a stream of text blocks, each labelled with the elements around it. The streams of one host are
aligned one after the other with what is known so far: equal labels stay, blocks that only some pages have are added
in their place, and neighbours that repeat become repeated groups. The result is a regular expression without
alternatives in which every part may be missing, the host's wrapper. Each scan task infers a wrapper for the hosts it meets, and these are aligned
with each other in the same way, so a host with most of the pages is still read by all tasks.

Each part of a wrapper is a slot. Text that most of the different pages with a slot have there belongs to the template, and
text that varies is content. Where the article lies in the content is decided for each page, so a
host may use several templates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm.texts import stored

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9]*)((?:"[^"]*"|'[^']*'|[^'">])*+)(?:>|\Z)|</?[a-z][^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.DOTALL | re.IGNORECASE)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements that don't end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that surround blocks, and so make up a label.
CONTAINERS = frozenset("article aside blockquote body button details dialog div dl fieldset figure footer form header head main menu nav ol section table ul".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that never hold an article; a header does inside one.
APART = frozenset("head nav aside footer button menu dialog".split())
#: Names that hint at something else than the article, unless the article's heading lies in the same element.
HINTS = frozenset(
    "head nav aside footer header form button menu dialog ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus gdpr login menubar navbar navigation newsletter notice popup promo related replies search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split())
#: Longest group of labels that is recognised as repeated.
LONGEST_GROUP = 3
#: Different pages that must share a text before it can belong to the template.
LEAST_PAGES = 3
GROUPING = re.compile(r"[()+]")

Block = tuple[str, str, int]


def blocks(html: str) -> Iterator[Block]:
    """(label, text, characters in links) of each block with text, in page order."""
    open_: list[tuple[str, str]] = []
    leaf, parts, linked, in_link, at = "", [], 0, False, 0

    def block() -> Iterator[Block]:
        nonlocal parts, linked
        if text := " ".join(unescape("".join(parts)).split()):
            yield "/".join([label for _, label in open_] + [leaf]), text, linked
        parts, linked = [], 0

    for m in MARKUP.finditer(html):
        if m.start() > at:
            parts.append(html[at:m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            in_link = not m[2]
        elif tag == "br":
            parts.append(" ")
        elif tag and tag not in INLINE:
            yield from block()
            leaf = "" if m[2] else tag
            if tag in CONTAINERS:
                leaf = ""
                if not m[2]:
                    names = re.findall(r"[a-z0-9_-]+", " ".join("".join(x) for x in NAMED.findall(m[4])).lower())
                    open_.append((tag, ".".join([tag, *names])))
                elif any(t == tag for t, _ in open_):
                    while open_.pop()[0] != tag:
                        pass
    parts.append(html[at:])
    yield from block()


def with_groups(labels: list[str]) -> tuple[list[str], list[int]]:
    """The labels with neighbours that repeat written once, as ``(a b)+``, and how many labels each part stands for."""
    sizes = [1] * len(labels)
    for size in range(1, LONGEST_GROUP + 1):
        out, out_sizes, i = [], [], 0
        while i < len(labels):
            group, n = labels[i:i + size], 1
            while labels[i + n * size:i + (n + 1) * size] == group:
                n += 1
            repeated = n > 1 and len(group) == size
            end = i + (n * size if repeated else 1)
            out.append(f"({' '.join(group)})+" if repeated else labels[i])
            out_sizes.append(sum(sizes[i:end]))
            i = end
        labels, sizes = out, out_sizes
    return labels, sizes


def once(parts: list[str]) -> list[str]:
    """The parts of a wrapper without their marks of repetition."""
    return [GROUPING.sub("", p) for p in parts]


def aligned(wrapper: list[str], other: list[str]) -> list[str]:
    """The wrapper widened so that it also accepts what ``other`` accepts."""
    parts = []
    for kind, a, b, c, d in SequenceMatcher(None, once(wrapper), once(other), autojunk=False).get_opcodes():
        parts += [max(x, y, key=len) for x, y in zip(wrapper[a:b], other[c:d])] if kind == "equal" else wrapper[a:b] + other[c:d]
    return parts


@lru_cache(10_000)
def slots_of(labels: tuple[str, ...], wrapper: tuple[str, ...]) -> list[int]:
    """The slot of each label of a page that the wrapper accepts."""
    slots, at, known = [], -1, once(wrapper)
    for part, size in zip(*with_groups(list(labels))):
        at = known.index(GROUPING.sub("", part), at + 1)
        slots += [at] * size
    return slots


def placed(html: str | None, wrapper: tuple[str, ...]) -> list[tuple[int, int, Block]]:
    """(slot, key of slot and text, block) of each block of a page."""
    found = list(blocks(html or ""))
    return [(slot, xxhash.xxh64_intdigest(block[1], slot) - (1 << 63), block)
            for slot, block in zip(slots_of(tuple(b[0] for b in found), wrapper), found)]


def _of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known: dict[str, list[str]] = {}
    seen: set[tuple[str, ...]] = set()
    for batch in batches:
        for host, html in zip(batch["host"], batch["html"]):
            parts = with_groups([label for label, _, _ in blocks(html or "")])[0]
            if (key := (host, *parts)) not in seen:
                seen.add(key)
                known[host] = aligned(known.get(host, []), parts)
    yield pd.DataFrame({"host": list(known), "wrapper": list(known.values())}, dtype=object)


def _of_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Align wrappers that come sorted by host; one host's is held at a time."""
    host, whole = None, []
    for batch in batches:
        for row in batch.itertuples(index=False):
            if host is not None and row.host != host:
                yield pd.DataFrame({"host": [host], "wrapper": [whole]})
                whole = []
            host, whole = row.host, aligned(whole, list(row.wrapper))
    if host is not None:
        yield pd.DataFrame({"host": [host], "wrapper": [whole]})


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty for null and for what is no URL."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def inferred_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) for each host of ``pages``, which has the columns host and html."""
    fields = "host string, wrapper array<string>"
    partial = pages.select("host", "html").mapInPandas(_of_pages, fields)
    return partial.distinct().repartition("host").sortWithinPartitions("host", "wrapper").mapInPandas(_of_wrappers, fields)


def with_template(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add to each wrapper its template, the keys of texts that most pages share, and its menus, the slots that hold mostly links.

    Pages with the same text count once.
    """
    def shown(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, html, wrapper in zip(batch["host"], batch["html"], batch["wrapper"]):
                found = placed(html, tuple(wrapper))
                page = xxhash.xxh64_intdigest("\n".join(text for _, _, (_, text, _) in found)) - (1 << 63)
                rows += [(host, slot, key, page, len(text), linked) for slot, key, (_, text, linked) in found]
            yield pd.DataFrame(rows, columns=["host", "slot", "key", "page", "size", "linked"])

    read = pages.join(wrappers, "host").select("host", "html", "wrapper")
    rows = stored(read.mapInPandas(shown, "host string, slot int, key long, page long, size long, linked long"), "page-blocks")
    slots = rows.groupBy("host", "slot").agg(F.count_distinct("page").alias("pages"), F.sum("size").alias("size"), F.sum("linked").alias("linked"))
    shared = rows.groupBy("host", "slot", "key").agg(F.count_distinct("page").alias("sharing")).where(F.col("sharing") >= LEAST_PAGES)
    template = shared.join(slots, ["host", "slot"]).where(2 * F.col("sharing") > F.col("pages")).groupBy("host").agg(F.collect_set("key").alias("template"))
    menus = slots.where(2 * F.col("linked") > F.col("size")).groupBy("host").agg(F.collect_set("slot").alias("menus"))
    return (wrappers.join(template, "host", "left").join(menus, "host", "left")
            .select("host", "wrapper", F.coalesce("template", F.array().cast("array<long>")).alias("template"),
                    F.coalesce("menus", F.array().cast("array<int>")).alias("menus")))


@lru_cache(10_000)
def elements(label: str) -> list[list[str]]:
    """The elements around a block, each with its names."""
    return [x.split(".") for x in label.split("/")[:-1]]


@lru_cache(10_000)
def standing(label: str) -> tuple[bool, bool]:
    """Whether a block can belong to an article, and whether the page marks it as one."""
    inside = False
    for element, *_ in elements(label):
        inside |= element in ARTICLE
        if element in APART or element == "header" and not inside:
            return False, inside
    return True, inside


def hinted(name: str, marked: bool) -> bool:
    """Whether an element's name hints at something else than the article.

    Inside a marked article only whole names count, as authors name their sections freely there ("related-work").
    """
    return name in HINTS or not marked and not HINTS.isdisjoint(re.findall("[a-z]+", name))


@lru_cache(10_000)
def beside(label: str, heading: str) -> bool:
    """Whether a block lies in an element that hints at something else, and that ``heading`` does not lie in."""
    own, trusted, marked = elements(label), elements(heading), standing(label)[1]
    shared = next((n for n, (a, b) in enumerate(zip(own, trusted)) if a != b), min(len(own), len(trusted)))
    return any(hinted(name, marked) for element, *names in own[shared:]
               for name in (names if element in ("body", "header", *ARTICLE) else [element, *names]))


def article(html: str | None, wrapper: tuple[str, ...], template: set[int], menus: set[int]) -> str:
    """The main text of one page.

    If the page marks its article, all in it counts, also what other pages repeat, and what lies elsewhere is none.
    Otherwise the template's texts and slots with mostly links are left out.
    The first main heading, or the longest block without one, shows which elements hold the article.
    """
    possible = [(slot, key, *block) for slot, key, block in placed(html, wrapper) if standing(block[0])[0]]
    chosen = [b for b in possible if standing(b[2])[1]] or [b for b in possible if b[0] not in menus and b[1] not in template]
    if not chosen:
        return ""
    heading = next((b for b in chosen if b[2].endswith("/h1")), None) or max(chosen, key=lambda b: len(b[3]))
    return "\n".join(text for _, _, label, text, _ in chosen if not beside(label, heading[2]))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages``.

    Blocks are joined by a line feed, with single spaces inside. A null or empty page gives an empty text. Pages
    without a host share a wrapper.
    """
    @F.pandas_udf("string")
    def extracted(html: pd.Series, wrapper: pd.Series, template: pd.Series, menus: pd.Series) -> pd.Series:
        return pd.Series([article(page, tuple(w), set(t), set(m)) for page, w, t, m in zip(html, wrapper, template, menus)], dtype=object)

    read = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    # Stored, so that their size is known when the joins are planned and pages are not shuffled for few hosts.
    wrappers = stored(inferred_wrappers(read), "page-wrappers")
    known = stored(with_template(read, wrappers), "page-slots")
    return read.join(known, "host").select("page_id", "url", extracted("html", "wrapper", "template", "menus").alias("text"))
