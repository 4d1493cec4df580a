"""Extracting the main text of web pages with wrappers inferred per host.

Pages of one host come from few templates. A wrapper describes them as a regular
expression without alternatives: elements in page order, some optional, some in
groups that recur, with slots where text varies. It is inferred by aligning the
tokens of one page after another with what is known so far. An element that only
one side has becomes optional. An element that turns up again after others have
passed shows that these recur together, so they become one repeated group. Text
that differs becomes a slot. Since what recurs is always joined, an element has one
place in its level, and a page is matched in one pass.

Names that only one page has, such as an id made from a title, say nothing of the
host. Elements with such names are aligned with each other by tag alone, which also
keeps wrappers small.

The wrapper tells where a host keeps its articles: in an element that says so, or
else in the smallest element that holds most of the varying text. Every page is
matched with its host's wrapper, and the text that falls to this element is taken in
order, block by block. Menus, headers, footers, sidebars, notices, adverts, forms,
comments and code are known by tag, role or name, and go where most of the host's
pages agree. An element so marked that holds most of a page's text, as a form
around the whole page does, is a frame and stays. A page that lacks its host's
element is read as a host of its own.

Every page takes part in its host's wrapper and every page is extracted in whole.
Each task joins the pages it reads into one wrapper a host, and these small wrappers
are joined in turn, so no task holds the pages of a large host. Null or empty pages,
and pages without main text, give an empty text. Null addresses share one wrapper.
Repeated rows are extracted each, and an empty table gives an empty result.
"""

from __future__ import annotations

import html
import pickle
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.corpus import read_table
from sluice.operators.sizing import DEFAULT_BROADCAST_BYTES

# Share of a host's varying text that the main element must hold.
MAIN_SHARE = 0.6
# Names that one level of a wrapper tells apart; elements with rarer names are then known by tag.
LEVEL_NAMES = 256
# Hosts whose wrappers a task holds before it hands them on.
HELD_HOSTS = 1000
# Levels of nested elements. Deeper ones are put beside each other, as browsers do.
NESTING = 200
# Groups that the wrappers of one host are joined in before they become one.
JOINS = 64

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/>])[^>]*/>|<(script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?][^>]*>""", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(id|class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# Elements that end when the next of their kind begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SIDE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
SIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "form", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promotion", "related", "replies",
    "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
MAIN_KEYS = ("article", "main")
# Elements that hold a page's text whatever their names say.
FRAMES = {"html", "body", *MAIN_KEYS}
# Words that may stand beside those in a side element's name. A name with any other word, such
# as "share-price" or "has-sidebar", says something else.
PLACES = {
    "area", "bar", "block", "bottom", "box", "btn", "button", "buttons", "container", "content", "fixed", "global",
    "group", "header", "icon", "icons", "inner", "item", "items", "left", "link", "links", "list", "mobile", "outer",
    "overlay", "page", "panel", "posts", "primary", "right", "row", "secondary", "section", "site", "slot", "sticky",
    "teaser", "thread", "top", "unit", "wrap", "wrapper",
}
# Side parts that consist of articles of their own.
LISTS = {"comment", "comments", "disqus", "replies", "related"}


@dataclass
class Element:
    """An element of a page."""

    key: str
    side: bool = False
    parts: list = field(default_factory=list)  # elements, and text as str


@dataclass
class Node:
    """An element of a wrapper, which stands for all page elements aligned with it."""

    key: str
    text: str = ""  # its own text, as long as all agree
    slot: bool = False  # its own text varies
    characters: int = 0  # of its own text, in all
    times: int = 1  # page elements aligned here
    parents: int = 1  # elements of the level above that have it
    sides: int = 0  # page elements marked as no main text
    # What is in it, in page order. Several nodes in one group recur together.
    groups: list[dict[str, Node]] = field(default_factory=list)

    @property
    def side(self) -> bool:
        return 2 * self.sides > self.times

    @property
    def repeated(self) -> bool:
        return self.times > self.parents

    @property
    def inner(self) -> Iterator[Node]:
        return (x for group in self.groups for x in group.values())

    def match(self, part: Element) -> Node | None:
        """The node that stands for an element of the page."""
        for key in (part.key, by_tag(part.key, part.side)):
            for group in self.groups:
                if key in group:
                    return group[key]
        return None


def element(tag: str, attributes: str) -> Element:
    """A new element, keyed by tag and names; ``side`` if these say it is no main text."""
    found = NAMES.findall(attributes) if "=" in attributes else []
    # Numbers in an id name one page, not its kind.
    names = [re.sub(r"\d+", "0", a or b or c) if name.lower() == "id" else a or b or c for name, a, b, c in found]
    side = tag in SIDE_TAGS or tag not in FRAMES and names_side(names)
    return Element(" ".join([tag, *names]), side)


def said(names: Iterable[str]) -> list[set[str]]:
    """The words of each of an element's names."""
    return [{w.lower() for w in WORDS.findall(part) if not w.isdigit()} for name in names for part in name.split()]


def names_side(names: Iterable[str]) -> bool:
    """True if one of the names says that the element is no main text, and nothing else."""
    return any(words & SIDE_NAMES and words <= SIDE_NAMES | PLACES for words in said(names))


def marked(x: Element | Node) -> bool:
    """True if an element says that it holds the main text."""
    return not x.side and not set(x.key.lower().split()).isdisjoint(MAIN_KEYS)


def keep_frames(root: Element) -> None:
    """Take the side mark from elements that hold most of the page's text.

    These are forms, and whatever is around the marked article.
    """
    held: list[tuple[int, list[Element]]] = []
    above: list[Element] = []

    def size(x: Element) -> int:
        total = 0
        for part in x.parts:
            if isinstance(part, str):
                total += len(part.strip())
                continue
            if part.side:
                above.append(part)
            n = size(part)
            if above and (part.key.split()[0] == "form" or marked(part)):
                held.append((n, above[:]))
            if part.side:
                above.pop()
            else:
                total += n
        return total

    seen = size(root)
    most, frames = max(held, key=lambda x: x[0], default=(0, []))
    if most and most >= MAIN_SHARE * (most + seen) and not any(words & LISTS for x in frames for words in said(x.key.split()[1:])):
        for x in frames:
            x.side = False


def parsed(page: str) -> Element:
    """The page's elements. Missing end tags are supplied and stray ones ignored."""
    root = Element("")
    open_, at = [("", root)], 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            open_[-1][1].parts.append(page[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == tag), 0)
            if depth:
                del open_[depth:]
            continue
        if tag in EMPTY:
            open_[-1][1].parts.append(" ")
            continue
        if tag not in INLINE:  # a new block ends an open paragraph, with what is open in it
            for i in range(len(open_) - 1, 0, -1):
                name = open_[i][0]
                if name == "p" or name in ENDS.get(tag, ()):
                    del open_[i:]
                elif name not in INLINE:
                    break
        new = element(tag, m[4])
        # A header belongs to an article if it stands in one.
        new.side |= tag == "header" and not any(t in MAIN_KEYS for t, _ in open_)
        if len(open_) > NESTING:
            open_.pop()
        open_[-1][1].parts.append(new)
        open_.append((tag, new))
    if at < len(page):
        open_[-1][1].parts.append(page[at:])
    keep_frames(root)
    return root


def by_tag(key: str, side: bool) -> str:
    """The key of elements whose own names are too rare to tell them apart."""
    tag, *names = key.split() or [""]
    return " ".join([tag, *sorted({n.lower() for n in names} & set(MAIN_KEYS)), "side *" if side else "*"])


def fit(groups: list[dict[str, Node]], new: dict[str, Node], place: int) -> int:
    """Align a group that comes at ``place`` or later with ``groups``; returns where it went.

    Groups that the new one spans, or that it returns to after they have passed, recur together.
    """
    known = [i for i, group in enumerate(groups) if any(key in group for key in new)]
    if not known:
        groups.insert(place, new)
        return place
    first, last = known[0], max(known[-1], place - 1)
    into = groups[first]
    for group in groups[first + 1:last + 1]:
        into.update(group)
    del groups[first + 1:last + 1]
    for key, node in new.items():
        if key in into:
            into[key].parents += node.parents
            aligned(into[key], node)
        else:
            into[key] = node
    return first


def without_names(node: Node, rare: set[str]) -> None:
    """Align the nodes below ``node`` whose keys are ``rare`` with each other by tag."""
    old, node.groups, place = node.groups, [], 0
    for group in old:
        for key, x in group.items():
            if key in rare:
                x.key = by_tag(key, x.side)
        together: list[dict[str, Node]] = []
        for x in group.values():
            fit(together, {x.key: x}, len(together))
        place = fit(node.groups, {k: x for g in together for k, x in g.items()}, place) + 1


def bounded(node: Node) -> bool:
    """Keep a level small; True if it changed."""
    if sum(map(len, node.groups)) <= 2 * LEVEL_NAMES:
        return False
    named = sorted((x for x in node.inner if not x.key.endswith("*")), key=lambda x: (x.parents, x.characters, x.key))
    without_names(node, {x.key for x in named[:-LEVEL_NAMES]})
    return True


def aligned(wrapper: Node, other: Node) -> Node:
    """``wrapper`` extended so that it also describes what ``other`` does."""
    wrapper.slot |= other.slot or wrapper.text != other.text
    wrapper.characters += other.characters
    wrapper.times += other.times
    wrapper.sides += other.sides
    place = 0
    for group in other.groups:
        place = fit(wrapper.groups, group, place) + 1
        if bounded(wrapper):
            place = len(wrapper.groups)
    return wrapper


def wrapper_of(page: Element) -> Node:
    """The wrapper of one page, whose elements are aligned with those before them."""
    text = "".join(x for x in page.parts if isinstance(x, str)).strip()
    out = Node(page.key, text, characters=len(text), sides=int(page.side))
    place, before = 0, set()
    for part in page.parts:
        if isinstance(part, str):
            continue
        one = wrapper_of(part)
        one.parents = int(part.key not in before)
        before.add(part.key)
        place = fit(out.groups, {part.key: one}, place) + 1
        if bounded(out):
            place = len(out.groups)
    return out


def settled(wrapper: Node) -> Node:
    """``wrapper`` with names that only one of several pages has replaced by tags."""
    if wrapper.times > 1:
        without_names(wrapper, {x.key for x in wrapper.inner if x.parents == 1 and " " in x.key})
    for x in wrapper.inner:
        settled(x)
    return wrapper


def expression(wrapper: Node) -> str:
    """The wrapper as a regular expression over elements and text slots."""

    def one(x: Node, grouped: bool) -> str:
        mark = {(False, False): "", (True, False): "?", (False, True): "+", (True, True): "*"}[
            grouped or x.parents < wrapper.times, x.repeated and not grouped]
        return expression(x) + mark

    own = "#TEXT" if wrapper.slot or wrapper.repeated and wrapper.characters else wrapper.text
    inner = "".join(one(*group.values(), False) if len(group) == 1 else f"({''.join(one(x, True) for x in group.values())})*"
                    for group in wrapper.groups)
    return f"(<{wrapper.key}>{own}{inner}</>)"


def varying(wrapper: Node) -> int:
    """Characters in the slots of a wrapper that may be main text."""
    if wrapper.side:
        return 0
    own = wrapper.characters if wrapper.slot or wrapper.repeated else 0
    return own + sum(map(varying, wrapper.inner))


def main_path(wrapper: Node) -> list[str]:
    """Keys from the root to the node that holds the host's main text."""

    def named(at: Node, path: list[str]) -> Iterator[tuple[int, list[str]]]:
        for x in at.inner:
            if not x.side:
                if marked(x):
                    yield varying(x), [*path, x.key]
                yield from named(x, [*path, x.key])

    best = max(named(wrapper, []), key=lambda x: (x[0], len(x[1])), default=(0, []))
    if best[1]:
        return best[1]
    path, at, total = [], wrapper, varying(wrapper)
    while inner := [x for x in at.inner if not x.side and x.key.split()[0] not in INLINE]:
        most = max(inner, key=varying)
        if most.repeated or varying(most) < MAIN_SHARE * max(total, 1):
            break
        path, at = [*path, most.key], most
    return path


@dataclass
class Reader:
    """What it takes to read a host's pages: the wrapper, and the way to its main text."""

    wrapper: Node
    path: list[str]

    @classmethod
    def of(cls, wrapper: Node) -> Reader:
        return cls(wrapper, main_path(wrapper))

    def packed(self) -> bytes:
        """The reader as bytes, without what lies beside the path and without fixed texts."""
        at = self.wrapper
        for key in self.path:
            at.groups = [{key: next(x for x in at.inner if x.key == key)}]
            at = at.groups[0][key]
        todo = [self.wrapper]
        while todo:
            node = todo.pop()
            node.text = ""
            todo += node.inner
        return pickle.dumps(self)

    def main(self, root: Element) -> list[tuple[Element, Node]]:
        """The page's elements that fall to the main node, each with that node."""
        found = [(root, self.wrapper)]
        for key in self.path:
            pairs = ((x, node.match(x)) for at, node in found for x in at.parts if isinstance(x, Element))
            found = [(x, node) for x, node in pairs if node and node.key == key]
        return found


def blocks(at: Element, node: Node) -> Iterator[str]:
    """The text of each block of an element matched with ``node``, in page order."""
    pieces: list[str] = []

    def walk(x: Element, node: Node | None) -> Iterator[str]:
        for part in x.parts:
            if isinstance(part, str):
                pieces.append(part)
                continue
            its = node and node.match(part)
            if part.side and (not its or its.side):
                continue
            inline = part.key.split()[0] in INLINE
            if not inline:
                yield from flush()
            yield from walk(part, its)
            if not inline:
                yield from flush()

    def flush() -> Iterator[str]:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield text

    yield from walk(at, node)
    yield from flush()


def main_text(page: str | None, reader: Reader | None = None) -> str:
    """The main text of a page, read with its host's wrapper or else with its own."""
    root = parsed(page or "")
    found = reader.main(root) if reader else []
    return "\n".join(b for x in found or Reader.of(wrapper_of(root)).main(root) for b in blocks(*x))


def wrappers(pages: DataFrame) -> DataFrame:
    """``of`` (a host), its ``wrapper`` as an expression, and the packed ``reader`` of its pages."""

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Node] = {}

        def held() -> pd.DataFrame:
            out = pd.DataFrame({"host": list(found), "wrapper": [pickle.dumps(w) for w in found.values()]}, dtype=object)
            found.clear()
            return out

        for batch in batches:
            for host, page in zip(batch["host"], batch["html"], strict=True):
                one = wrapper_of(parsed(page or ""))
                found[host] = aligned(found[host], one) if host in found else one
                if len(found) > HELD_HOSTS:
                    yield held()
        yield held()

    def joined(group: Iterable[bytes]) -> Node:
        # In a fixed order, so that a task that runs again gives the same wrapper.
        return reduce(aligned, map(pickle.loads, sorted(group)))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [pickle.dumps(joined(group["wrapper"]))]})

    def describe(group: pd.DataFrame) -> pd.DataFrame:
        wrapper = settled(joined(group["wrapper"]))
        return pd.DataFrame({"of": [group["host"].iloc[0]], "wrapper": [expression(wrapper)],
                             "reader": [Reader.of(wrapper).packed()]})

    kept = "host string, wrapper binary"
    parts = pages.select("host", "html").mapInPandas(infer, kept)
    parts = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(JOINS))).applyInPandas(join, kept)
    return parts.groupBy("host").applyInPandas(describe, "of string, wrapper string, reader binary")


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page."""

    @F.pandas_udf("string")
    def read(html: pd.Series, reader: pd.Series) -> pd.Series:
        known = {r: pickle.loads(r) for r in reader.unique()}
        return pd.Series([main_text(h, known[r]) for h, r in zip(html, reader, strict=True)], dtype=object)

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    readers = wrappers(pages).select("of", "reader").checkpoint()
    size = readers.agg(F.sum(F.octet_length("reader") + F.octet_length("of"))).first()[0] or 0
    if size <= DEFAULT_BROADCAST_BYTES:
        readers = F.broadcast(readers)
    found = pages.join(readers, F.col("host") == F.col("of"))
    return found.select("page_id", "url", read("html", "reader").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extracted(read_table(spark, folder, "pages"))
