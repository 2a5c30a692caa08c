"""Main text of web pages, with the template of each host found from its pages.

The pages of a host are aligned with each other into a wrapper (see
``wrappers``): elements that only some pages have are optional, those in a row
are repeated, and texts that differ are slots.  A text that most pages have in
the same place of the wrapper is part of the host's template.  The slots show
where the article is: the smallest element around them is the main group.
Template text outside that group is left out; inside it all text belongs to the
article, also a heading that every article has.  Menus, adverts, comments and
the like are known by their elements and names.

Every task aligns the pages that it reads and hands on one wrapper for each
host, so pages are never gathered by host and a host may have any number of them.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonkit.llm.arrays import slices
from seasonkit.llm.tables import stored
from seasonkit.llm.wrappers import Part, fixed_blocks, from_bytes, merge, page_tree, to_bytes

# A tag's attributes are read in one pass; if a quote is never closed, the tag ends at the next bracket.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?=>)|[^>]*+)>", re.DOTALL
)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "input", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr", "td", "th",
}
VOID = {"area", "base", "col", "embed", "hr", "link", "meta", "param", "source", "track"}
# Elements that hold something other than the article.
ASIDE_TAGS = {"nav", "footer", "aside", "button", "select", "menu", "dialog", "head"}
# Words of classes, ids and roles that say so.  A name counts only if all of its words are
# among these and the words for parts of a page, so "ad-hoc-queries" or "market-share" don't.
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "comment", "comments", "disqus", "promoted", "replies", "share", "sharing",
    "sponsor", "sponsored",
}
# Words that say so where the element does not hold most of the page's text,
FRAME_NAMES = {
    "banner", "breadcrumb", "breadcrumbs", "complementary", "consent", "contentinfo", "cookie", "cookies", "footer", "gdpr",
    "masthead", "modal", "nav", "navbar", "navigation", "newsletter", "popup", "privacy", "sidebar", "signup", "subscribe", "toolbar",
}
# and words that parts of an article have as well.
UNCLEAR_NAMES = {"header", "menu", "notice", "promo", "recommended", "related", "search", "social", "widget"}
PART_WORDS = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "inner", "item", "items", "left", "links",
    "list", "main", "news", "outer", "page", "panel", "right", "section", "side", "site", "slot", "top", "wrap", "wrapper",
}
# Elements that can be the main group.
CONTAINERS = {"html", "body", "div", "section", "article", "main", "center", "form"}
# Elements that set text apart from an article that lies in the body itself.
OUTER = {"div", "section", "center", "form", "ul", "ol", "table"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements whose names say what their text is about, or that hold the whole page.
NEVER_ASIDE = {"html", "body", "article", "main"} | HEADINGS

# Elements further in count as text of the last one, as in browsers.
MAX_DEPTH = 512

_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}


class Element(NamedTuple):
    number: int  # in the page
    name: str
    words: tuple[str, ...]  # of its class, id and role


class Block(NamedTuple):
    path: tuple[Element, ...]
    text: str
    linked: int = 0  # characters in links
    fixed: bool = False  # part of the host's template


@functools.lru_cache(maxsize=10_000)
def aside_words(names: str) -> tuple[str, ...]:
    """The words of those classes, ids and roles that name a part of the page beside the article."""
    out: list[str] = []
    for name in names.split():
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
        telling = [word for word in words if word in ASIDE_NAMES or word in FRAME_NAMES or word in UNCLEAR_NAMES]
        if telling and all(word in telling or word in PART_WORDS for word in words):
            out += telling
    return tuple(out)


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, each with its path of elements."""
    stack: list[Element] = []
    blocks: list[Block] = []
    pieces: list[str] = []
    links: list[str] = []
    in_link = False

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            linked = len(" ".join(html.unescape("".join(links)).split())) if links else 0
            blocks.append(Block(tuple(stack), text, linked))
        pieces.clear()
        links.clear()

    def leave(names: set[str], within: tuple[str, ...] = ()) -> None:
        for i in range(len(stack) - 1, -1, -1):
            name = stack[i].name
            if name in names:
                del stack[i:]
                return
            if name in within:
                return

    at, end_of_tags = 0, page.rfind(">") + 1
    too_deep: Counter[str] = Counter()
    while (token := _TOKEN.search(page, at, end_of_tags)) is not None:
        pieces.append(page[at : token.start()])
        if in_link:
            links.append(pieces[-1])
        at = token.end()
        closing, name, attributes = token.groups()
        if name is None:
            if token.group().startswith("<!--") and not token.group().endswith("-->"):
                at = len(page)  # a comment that never ends
            continue
        name = name.lower()
        if name in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in INLINE:
            if name in ("br", "td", "th"):
                pieces.append(" ")
            elif name == "a":
                in_link = not closing
            continue
        end_block()
        if closing and too_deep[name]:
            too_deep[name] -= 1
        elif closing:
            leave({name})
        elif len(stack) >= MAX_DEPTH:
            too_deep[name] += name not in VOID
        elif name not in VOID:
            leave({"p"}, ("div", "article", "section", "td", "li"))
            leave(_CLOSES.get(name, set()), ("ul", "ol", "dl", "table", "select"))
            named = " ".join("".join(x) for x in _NAME.findall(attributes)) if attributes else ""
            stack.append(Element(token.start(), name, aside_words(named) if named else ()))
    pieces.append(page[at:])
    end_block()
    return blocks


def without_asides(blocks: list[Block]) -> list[Block]:
    """The blocks that no menu, notice, advert or the like holds.

    Names are taken at their word only where the text bears them out: an element
    around the page's title or most of its text is no aside, and one with an
    unclear name is an aside only if it holds little but links and template text."""
    blocks = [block for block in blocks if all(element.name not in ASIDE_TAGS for element in block.path)]
    titled: set[int] = set()
    size: Counter[int] = Counter()
    prose: Counter[int] = Counter()
    total = 0
    for block in blocks:
        if not block.path:
            continue
        own = 0 if block.fixed else len(block.text) - block.linked
        total += own
        for element in block.path:
            size[element.number] += len(block.text)
            prose[element.number] += own
        if block.path[-1].name == "h1" and not block.fixed:
            titled.update(element.number for element in block.path)

    def apart(element: Element, inside: bool) -> bool:
        number, name, words = element
        if name in NEVER_ASIDE or number in titled:
            return False
        if not ASIDE_NAMES.isdisjoint(words):
            return True
        if not FRAME_NAMES.isdisjoint(words) or name == "form" or (name == "header" and not inside):
            return inside and name == "form" or 2 * prose[number] <= total
        return not UNCLEAR_NAMES.isdisjoint(words) and 2 * prose[number] <= size[number]

    known: dict[int, bool] = {}

    def is_aside(path: tuple[Element, ...]) -> bool:
        inside = False
        for element in path:
            if element.number not in known:
                known[element.number] = apart(element, inside)
            if known[element.number]:
                return True
            inside = inside or element.name in ("article", "main")
        return False

    return [block for block in blocks if not is_aside(block.path)]


def main_group(blocks: list[Block]) -> tuple[Element, ...]:
    """Path of the smallest container around the blocks; an article is not divided."""
    group = list(commonprefix([block.path[:-1] for block in blocks]))
    while group and group[-1].name not in CONTAINERS:
        group.pop()
    whole = next((i for i, element in enumerate(group) if element.name in ("article", "main")), len(group))
    return tuple(group[: whole + 1])


def article_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks without the template text that lies outside the article.

    A text longer than all that differs counts as part of the article too, so
    that a host made up of near-copies keeps its text."""
    varied = [i for i, block in enumerate(blocks) if not block.fixed]
    longest = max(range(len(blocks)), key=lambda i: len(blocks[i].text), default=0)
    if varied and len(blocks[longest].text) > sum(len(blocks[i].text) for i in varied):
        varied = sorted([*varied, longest])
    group = main_group([blocks[i] for i in varied])
    depth = len(group)
    kept = [block.path[:depth] == group for block in blocks]
    if varied and (not group or group[-1].name in ("html", "body")):
        # The article has no element of its own: it begins and ends with text that differs.
        for i in [*range(varied[0]), *range(varied[-1] + 1, len(blocks))]:
            kept[i] = OUTER.isdisjoint(element.name for element in blocks[i].path)
    for i in range(len(blocks) - 2, -1, -1):  # a heading belongs to what follows it
        around = blocks[i].path[:-1]
        if kept[i + 1] and blocks[i].path and blocks[i].path[-1].name in HEADINGS and blocks[i + 1].path[: len(around)] == around:
            kept[i] = True
    return [block for block, keep in zip(blocks, kept, strict=True) if keep]


def _tree(blocks: list[Block]) -> Part:
    texts = [int.from_bytes(blake2b(block.text.encode("utf-8", "replace"), digest_size=8).digest()) for block in blocks]
    return page_tree([[(element.number, element.name) for element in block.path] for block in blocks], texts)


def extract(page: str, wrapper: Part | None = None) -> str:
    """The article's blocks, joined by line ends."""
    blocks = page_blocks(page)
    if wrapper is None or wrapper.pages < 2:
        return "\n".join([block.text for block in without_asides(blocks)])
    fixed = fixed_blocks(_tree(blocks), wrapper)
    kept = without_asides([block._replace(fixed=i in fixed) for i, block in enumerate(blocks)])
    return "\n".join([block.text for block in (article_blocks(kept) if any(block.fixed for block in kept) else kept)])


# Wrappers are broadcast to the pages up to this size; beyond it pages meet them by a shuffle.
BROADCAST_BYTES = 32 << 20
# Wrappers that a task holds before it hands them on.
_HOSTS = 2_000


def _wrappers_of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align the pages of each host that the task reads."""
    held: dict[int, Part] = {}

    def done() -> pa.RecordBatch:
        columns = [pa.array(list(held), pa.int64()), pa.array(map(to_bytes, held.values()), pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["host", "wrapper"])

    for batch in slices(batches):
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
            tree = _tree(page_blocks(page.as_py()))
            if host in held:
                merge(held[host], tree)
            else:
                held[host] = tree
        if len(held) > _HOSTS:
            yield done()
            held.clear()
    yield done()


def _merged(wrappers: pd.DataFrame) -> pd.DataFrame:
    first, *others = map(from_bytes, wrappers["wrapper"])
    for other in others:
        merge(first, other)
    return pd.DataFrame({"host": wrappers["host"][:1], "wrapper": [to_bytes(first)]})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper (``host``, ``wrapper``) of every host; ``pages`` has the columns ``host`` and ``html``.

    The wrappers of one host from different tasks are merged in two steps, so
    that no task has to hold very many of them."""
    schema = "host long, wrapper binary"
    parts = pages.mapInArrow(_wrappers_of_pages, schema).withColumn("share", F.pmod(F.xxhash64("wrapper"), F.lit(64)))
    return parts.groupBy("host", "share").applyInPandas(_merged, schema).groupBy("host").applyInPandas(_merged, schema)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = functools.lru_cache(maxsize=500)(from_bytes)
    for batch in slices(batches):
        out = []
        for page, wrapper in zip(batch.column("_html"), batch.column("_wrapper"), strict=True):
            text = page.as_py()
            out.append(extract(text, known(wrapper.as_py()) if wrapper.is_valid else None) if text else "")
        names = [n for n in batch.schema.names if n[0] != "_"]
        yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(out, pa.string())], names=[*names, "text"])


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html", id_column: str = "page_id") -> DataFrame:
    """The article text of every page.

    Returns the id and url columns and ``text``, one line for each block,
    however long the page is.  A
    null or empty page has an empty text.  Pages without a url, or the only one
    of their host, are judged by their own elements.  Repeated pages give
    repeated rows; other columns are ignored.
    """
    name = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^[a-zA-Z][^:/]*://([^/?#]*)", 1))
    host = F.when(name != "", F.xxhash64(name))
    source = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("_html"), host.alias("_host"))
    hosted = source.select(F.col("_host").alias("host"), F.col("_html").alias("html")).filter("host IS NOT NULL AND html != ''")
    wrappers = stored(host_wrappers(hosted)).select(F.col("host").alias("_host"), F.col("wrapper").alias("_wrapper"))
    # A page without a host meets no wrapper; a key of its own keeps such pages from sharing one task.
    source = source.withColumn("_host", F.coalesce("_host", F.xxhash64("id", F.lit("no host"))))
    size = wrappers.agg(F.coalesce(F.sum(F.length("_wrapper")), F.lit(0))).first()[0]
    wrappers = F.broadcast(wrappers) if size <= BROADCAST_BYTES else wrappers
    joined = source.join(wrappers, "_host", "left").select("id", "url", "_html", "_wrapper")
    kind = pages.schema[id_column].dataType.simpleString()
    out = joined.mapInArrow(_texts, f"id {kind}, url string, text string")
    return out.select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text")
