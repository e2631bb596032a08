"""Main text of web pages, with one consensus path per host.

Each page names the container that holds its article: an ``<article>`` with nearly
all of the page's own text, or else the deepest container that leaves out only links
and what most of the host's pages repeat. Its path of tags and classes is a vote; the path with
most votes on a host is then used for all of the host's pages, so that a page with
little text is read like its neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import read_table, stored

TAG = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)"
    r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?=>)|[^>]*+)(?:>|\Z))",
    re.S,
)
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
RAW = frozenset("script style textarea title noscript template iframe xmp noembed noframes".split())
#: End tag of each raw element. Whatever else looks like a tag inside it, such as ``i<n`` in a script, is its text.
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|\Z)", re.I) for tag in RAW}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("body div section article main td center".split())
BLOCKS = CONTAINERS | frozenset(
    "html head address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
SKIPPED = frozenset("head nav footer aside menu button select dialog svg math object audio video canvas".split())
#: Elements that can be set apart from the article by an everyday word in their class or id.
PARTS = CONTAINERS | frozenset("ul ol dl table fieldset details header figure".split())
NEVER_PARTS = frozenset("html body article main p h1 h2 h3 h4 h5 h6".split())
#: Words in a class, id or role that hint at something other than the article.
SKIPPED_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar"
    " navigation menu breadcrumb breadcrumbs sidebar complementary footer contentinfo masthead cookie cookies consent"
    " gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login share sharing social"
    " comment comments disqus respond reply replies related recommended recommendations widget widgets pagination"
    " pager search form copyright disclaimer toolbar hidden".split()
)
#: Those of them that articles hardly use for parts of their own.
CLEAR_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement sponsored breadcrumb breadcrumbs sidebar complementary contentinfo"
    " masthead gdpr newsletter comment comments disqus pagination pager".split()
)
HEADER_WORDS = frozenset("header topbar".split())
ARTICLE_WORDS = frozenset("article entry post story".split())
#: Part of a page's text that its article's container must hold.
MOST_TEXT = 0.75
#: A part with an everyday word in its class or id is left out if it has fewer characters, or is mostly links.
LITTLE_TEXT = 200
MOSTLY_LINKS = 0.5


class Block(NamedTuple):
    """A run of text: the container and the doubtful part around it, and how many characters are in links."""

    box: int
    text: str
    linked: int
    part: int


class Part(NamedTuple):
    """An element whose name hints that it isn't the article's: the one around it, and what the hint is.

    A clear hint, such as a form or a class for comments, counts unless the element holds the article.
    """

    around: int
    by_class: bool
    id_words: frozenset[str]
    clear: bool


class Element:
    """An open element: its tag, whether its text is skipped or a link, and the container and doubtful part around it."""

    __slots__ = ("tag", "skipped", "linked", "box", "part")

    def __init__(self, tag: str, skipped: bool, linked: bool, box: int, part: int):
        self.tag, self.skipped, self.linked, self.box, self.part = tag, skipped, linked, box, part


def _words(name: str) -> frozenset[str]:
    return frozenset(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())) - {""}


def _step(tag: str, attributes: str) -> tuple[str, bool, bool, bool, frozenset[str], bool]:
    """The element's step in a path (numbers in classes don't count), whether it is skipped, and whether it is a header.

    Then come the hints that it is another part than the article: whether its class
    has an everyday word of such parts, the words of an id that has one, and whether
    its tag or class says so clearly.
    """
    named, skipped, classes, ids, role = "", tag in SKIPPED, frozenset(), frozenset(), frozenset()
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "class":
            named = ".".join(sorted(re.sub(r"\d+", "", value.lower()).split()))
            classes = _words(re.sub(r"\b(?:has|with|no)-[\w-]+", " ", value))
            skipped = skipped or "hidden" in value.lower().split()
        elif name == "id":
            ids = _words(value)
        elif name == "role":
            role = _words(value)
        elif name == "hidden" or name == "aria-hidden" and value == "true":
            skipped = True
        elif name == "style" and re.search(r"display\s*:\s*none", value):
            skipped = True
    clear = tag == "form"
    if tag in BLOCKS and tag not in NEVER_PARTS:
        skipped = skipped or bool(role & SKIPPED_WORDS)
        clear = clear or bool(classes & CLEAR_WORDS)
    by_class = tag in PARTS and tag not in NEVER_PARTS and bool(classes & SKIPPED_WORDS)
    by_id = tag in PARTS and tag not in NEVER_PARTS and bool(ids & SKIPPED_WORDS)
    words = classes | ids | role
    header = tag == "header" or tag == "div" and bool(words & HEADER_WORDS) and not words & ARTICLE_WORDS
    return f"{tag}.{named}" if named else tag, skipped, header, by_class, ids if by_id else frozenset(), clear


def _without_other_parts(blocks: list[Block], parts: list[Part], titles: list[int]) -> list[Block]:
    """``blocks`` without the doubtful parts that also look like something else than article text.

    An id made from the title of its part says what the text is about, not what kind of part it is.
    A part that holds the page's main title (``titles`` are the parts around these) and some text,
    or all text there is, holds the article.
    """
    titled_parts = set()
    for part in titles:
        while part:
            titled_parts.add(part)
            part = parts[part].around
    everything = sum(len(block.text) for block in blocks)
    size, linked, title = [0] * len(parts), [0] * len(parts), [""] * len(parts)
    for block in blocks:
        part = block.part
        while part:
            size[part] += len(block.text)
            linked[part] += block.linked
            title[part] = title[part] or block.text
            part = parts[part].around
    out = [False] * len(parts)
    for i, part in enumerate(parts[1:], 1):
        if part.clear or size[i] == everything:
            whole = size[i] == everything or i in titled_parts and size[i] >= LITTLE_TEXT
            out[i] = out[part.around] or not whole
            continue
        titled = not part.by_class and part.id_words <= _words(title[i]) and not part.id_words <= SKIPPED_WORDS
        other = not titled and (size[i] < LITTLE_TEXT or bool(part.id_words & CLEAR_WORDS))
        out[i] = out[part.around] or other or linked[i] >= MOSTLY_LINKS * size[i]
    return [block for block in blocks if not out[block.part]]


def read_page(html: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """Text blocks and containers of a page, without the parts that are never an article.

    A container is ``(the one around it, its path)``; container 0 is the page. Unclosed and stray tags are read as browsers do.
    """
    blocks: list[Block] = []
    boxes: list[tuple[int, str]] = [(-1, "")]
    parts: list[Part] = [Part(0, False, frozenset(), False)]
    titles: list[int] = []
    open_: list[Element] = [Element("", False, False, 0, 0)]
    pieces: list[str] = []
    links: list[str] = []

    def end_block() -> None:
        if pieces:
            if text := " ".join("".join(pieces).split()):
                blocks.append(Block(open_[-1].box, text, len(" ".join("".join(links).split())), open_[-1].part))
            pieces.clear()
            links.clear()

    at = 0
    while match := TAG.search(html, at):
        closing, tag = match[1], (match[2] or "").lower()
        if match.start() > at and not open_[-1].skipped:
            pieces.append(unescape(html[at : match.start()]))
            if open_[-1].linked:
                links.append(pieces[-1])
        at = match.end()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
        if tag in BLOCKS:
            end_block()
        if closing:
            found = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag), 0)
            if found and (tag in BLOCKS or not any(e.tag in BLOCKS for e in open_[found + 1 :])):
                del open_[found:]
            continue
        if tag in RAW:
            end = RAW_END[tag].search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID:
            continue
        if tag in BLOCKS:
            while len(open_) > 1 and (open_[-1].tag == "p" or open_[-1].tag == tag and tag in ("li", "dt", "dd", "tr", "td")):
                open_.pop()
            if any(e.tag == "p" for e in open_[-4:]):  # inline elements left open inside a paragraph
                del open_[next(i for i, e in enumerate(open_) if e.tag == "p") :]
        if tag == "a" and open_[-1].tag == "a":  # a link ends where the next one starts
            open_.pop()
        step, skipped, header, by_class, id_words, clear = _step(tag, match[3])
        around = open_[-1]
        if header:
            skipped = skipped or not any(e.tag in ("article", "main") for e in open_)
        box, part = around.box, around.part
        if (by_class or id_words or clear) and not (skipped or around.skipped):
            parts.append(Part(part, by_class, id_words, clear))
            part = len(parts) - 1
        if tag in CONTAINERS and not (skipped or around.skipped):
            boxes.append((box, f"{boxes[box][1]}>{step}"))
            box = len(boxes) - 1
        if tag == "h1" and not around.skipped:
            titles.append(part)
        linked = around.linked or tag == "a" and "href" in match[3].lower()
        open_.append(Element(tag, skipped or around.skipped, linked, box, part))
    if not open_[-1].skipped:
        pieces.append(unescape(html[at:]))
    end_block()
    return _without_other_parts(blocks, parts, titles) if len(parts) > 1 else blocks, boxes


def article_paths(html: str | None) -> tuple[list[str], dict[int, int]]:
    """Paths of the containers that may be the article's, from the widest down, and the texts that narrower ones leave out.

    Each container has nearly all text of the one before. The texts are given by
    hash, with the number of the last container that holds them; links are not among
    them. An ``<article>`` is the only choice, and nothing around a ``<main>`` is one.
    A page without text has no paths.
    """
    blocks, boxes = read_page(html or "")
    size = [0] * len(boxes)
    for block in blocks:
        size[block.box] += len(block.text)
    for box in range(len(boxes) - 1, 0, -1):
        size[boxes[box][0]] += size[box]
    if not size[0]:
        return [], {}
    chain = [0]
    for box in range(1, len(boxes)):
        inner = boxes[box][0] == chain[-1] and not re.search(r">article[^>]*$", boxes[chain[-1]][1])
        if inner and size[box] >= MOST_TEXT * size[chain[-1]]:
            chain.append(box)
    named = [i for i, box in enumerate(chain) if re.search(r">(article|main)(\.[^>]*)?$", boxes[box][1])]
    chain = chain[named[-1] if named else 0 :]
    within = [-1] * len(boxes)
    for box in range(len(boxes)):
        within[box] = chain.index(box) if box in chain else within[boxes[box][0]] if box else -1
    left: dict[int, int] = {}
    for block in blocks:
        if 0 <= within[block.box] < len(chain) - 1 and block.linked < MOSTLY_LINKS * len(block.text):
            key = _hash(block.text)
            left[key] = min(left.get(key, len(chain)), within[block.box])
    return [boxes[box][1] for box in chain], left


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def article_path(html: str | None) -> str | None:
    """Path of the container that holds the page's article, judged by this page alone; none if the page has no text."""
    paths, left = article_paths(html)
    return paths[min(left.values(), default=-1)] if paths else None


def page_text(html: str | None, path: str | None) -> str:
    """Text of the containers at ``path``; of the page's own article where it has no such container."""
    blocks, boxes = read_page(html or "")
    if path is None or not any(p == path for _, p in boxes):
        path = article_path(html) or ""
    inside = [p == path for _, p in boxes]
    for box in range(1, len(boxes)):
        inside[box] = inside[box] or inside[boxes[box][0]]
    return "\n".join(block.text for block in blocks if inside[block.box])


def host(url: Column) -> Column:
    """Host name of a URL in lower case; null where there is none."""
    found = F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)
    return F.when(found != "", F.lower(found))


def _paths(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = [
            (name, _hash(html), paths, list(left), list(left.values()))
            for name, html in zip(frame["host"], frame["html"])
            for paths, left in [article_paths(html)]
            if paths
        ]
        yield pd.DataFrame(rows, columns=["host", "page", "paths", "text", "step"])


def _texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = [page_text(h, p if isinstance(p, str) else None) for h, p in zip(frame["html"], frame["path"])]
        yield frame[["page_id", "url"]].assign(text=texts)


def host_paths(pages: DataFrame) -> DataFrame:
    """The path with most votes on each host: ``host, path``. Among equals, the first in order.

    A page votes for the narrowest container that leaves out no text of its own. Text
    on half of the host's pages, and on more than one, isn't a page's own; equal pages count once.
    """
    schema = "host string, page long, paths array<string>, text array<long>, step array<int>"
    found = pages.where(F.col("host").isNotNull()).select("host", "html").mapInPandas(_paths, schema)
    found = stored(found, "page-paths")
    left = found.where(F.size("text") > 0).select("host", "page", F.inline(F.arrays_zip("text", "step")))
    sizes = found.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    on = left.groupBy("host", "text").agg(F.count_distinct("page").alias("n"))
    common = on.where("n > 1").join(sizes, "host").where("2 * n >= pages").select("host", "text")
    own = left.join(common, ["host", "text"], "left_anti").groupBy("host", "page").agg(F.min("step").alias("_step"))
    chosen = found.where(F.size("text") > 0).join(own, ["host", "page"], "left")
    chosen = chosen.select("host", F.element_at("paths", F.coalesce(F.col("_step") + 1, F.size("paths"))).alias("path"))
    only = found.where(F.size("text") == 0).select("host", F.element_at("paths", -1).alias("path"))
    votes = only.union(chosen).groupBy("host", "path").agg(F.count("*").alias("votes"))
    first = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), "path"))
    return votes.withColumn("rank", first).where("rank = 1").select("host", "path")


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of each page: ``page_id, url, text, n_chars``.

    ``pages`` has ``page_id, url, html``. Null and empty pages, and pages without
    an article, have an empty text. Pages without a host are read by their own path.
    """
    named = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    paths = stored(host_paths(named), "host-paths").withColumnRenamed("host", "_host")
    joined = named.join(paths, F.col("host") == F.col("_host"), "left")
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    texts = joined.select("page_id", "url", "html", "path").mapInPandas(_texts, schema)
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def extract_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all web pages."""
    return extract_pages(read_table(spark, data_dir, "pages"))
