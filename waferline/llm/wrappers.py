"""Main text of web pages by wrapper induction.

Pages of one host share a layout. The trees of a few of them are laid over each other by simple tree matching:
the most pairs of equal elements that keep the order of the siblings. The merged tree tells where the text that varies from page
to page lies, which is the content, and which texts within it are the same on nearly every page, which belong to
the layout. Each page is then matched with its host's tree and read at that place.
"""

from __future__ import annotations

import functools
import json
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waferline.llm.batches import free_name, portions, stored
from waferline.llm.pages import Block, parse
from waferline.operators.core import broadcast_if_small

#: Pages of a host that its tree is made of, at most.
SAMPLE = 12
#: A text belongs to the layout if this share of the pages has it, and so many pages at least.
CONSTANT, LEAST_PAGES = 0.8, 4
#: Elements and names of elements that hold no part of an article.
ASIDE_TAGS = frozenset("nav footer aside form menu dialog search".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu"
    " breadcrumb breadcrumbs sidebar footer cookie cookies consent notice notices popup modal newsletter subscribe signup login"
    " share sharing social related recommended comment comments respond disqus pagination pager toolbar search".split()
)
HEADINGS = frozenset("h1 h2 h3".split())


def set_aside(block: Block) -> bool:
    return block.tag in ASIDE_TAGS or not block.names.isdisjoint(ASIDE_NAMES)


class Shapes:
    """Numbers for trees of symbols, in which equal siblings count once, and how two such trees match."""

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.trees: list[tuple[str, tuple[int, ...]]] = []
        self.known: dict[tuple[int, int], tuple[int, tuple]] = {}

    def number(self, symbol: str, children) -> int:
        tree = symbol, tuple(dict.fromkeys(children))
        if tree not in self.numbers:
            self.numbers[tree] = len(self.trees)
            self.trees.append(tree)
        return self.numbers[tree]

    def of(self, block: Block) -> int:
        """Number the whole tree of a block."""
        block.shape = self.number(block.symbol, [self.of(c) for c in block.children])
        return block.shape

    def match(self, a: int, b: int) -> tuple[int, tuple]:
        """Number of matched elements of two trees, and the pairs of children (as numbers) matched for it."""
        if (a, b) in self.known:
            return self.known[a, b]
        (symbol, left), (other, right) = self.trees[a], self.trees[b]
        if symbol != other:
            return 0, ()
        best = [[(0, ())] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, x in enumerate(left, 1):
            for j, y in enumerate(right, 1):
                size = self.match(x, y)[0]
                both = best[i - 1][j - 1]
                paired = (both[0] + size, (both[1], (x, y))) if size else both
                best[i][j] = max(paired, best[i - 1][j], best[i][j - 1], key=lambda found: found[0])
        size, chain = best[-1][-1]
        pairs = []
        while chain:
            chain, pair = chain
            pairs.append(pair)
        self.known[a, b] = size + 1, tuple(pairs)
        return self.known[a, b]


class Place:
    """An element of a host's tree. ``texts``: the pages that have each text there; ``constant``: texts of the layout."""

    def __init__(self, block: Block | None = None):
        self.tag, self.symbol = (block.tag, block.symbol) if block else ("", "")
        self.aside = block is not None and set_aside(block)
        self.main = block is not None and (block.tag in ("article", "main") or "main" in block.names)
        self.children: list[Place] = []
        self.size, self.shape = 0, 0
        self.content, self.constant = False, frozenset()

    def renumber(self, shapes: Shapes) -> int:
        self.shape = shapes.number(self.symbol, [c.renumber(shapes) for c in self.children])
        return self.shape

    def add(self, block: Block, shapes: Shapes) -> None:
        """Lay a block of the same symbol over this place; what matches no element yet becomes one."""
        self.size += sum(len(p[0]) - p[1] for p in block.parts if not isinstance(p, Block))
        found = pairing(self, block, shapes)
        for child in block.children:
            place = found.get(child.shape)
            if place is None:
                place = found[child.shape] = Place(child)
                place.shape = child.shape
                self.children.append(place)
            place.add(child, shapes)

    def whole(self) -> int:
        """Characters of text outside links, here and below, without what is set aside."""
        return 0 if self.aside else self.size + sum(c.whole() for c in self.children)

    def below(self) -> Iterator[Place]:
        if not self.aside:
            yield self
            for c in self.children:
                yield from c.below()

    def written(self) -> list:
        return [self.symbol, self.content, sorted(self.constant), [c.written() for c in self.children]]

    @staticmethod
    def read(row: list) -> Place:
        place = Place()
        place.symbol, place.content, place.constant = row[0], row[1], frozenset(row[2])
        place.children = [Place.read(c) for c in row[3]]
        return place


def pairing(place: Place, block: Block, shapes: Shapes) -> dict[int, Place]:
    """The child of ``place`` that the children of ``block`` of each shape match."""
    by_shape = {c.shape: c for c in reversed(place.children)}
    return {b: by_shape[a] for a, b in shapes.match(place.shape, block.shape)[1] if a in by_shape}


def _content(root: Place) -> Place:
    """The element that holds the article: one marked so, else the innermost that holds most of the text and its heading."""
    total = root.whole()
    marked = max((p for p in root.below() if p.main), key=Place.whole, default=None)
    if marked and marked.whole() * 5 >= total:
        inner = [p for p in marked.below() if p.tag == "article" and p.whole() * 5 >= marked.whole() * 4]
        return inner[0] if inner else marked
    place = root
    while place.children and not any(c.tag in HEADINGS for c in place.children):
        inner = max(place.children, key=Place.whole)
        if inner.whole() * 5 < place.whole() * 3 or not inner.children:
            break
        place = inner
    return place


def read(page: Block, root: Place, shapes: Shapes) -> list[tuple[Place | None, str]] | None:
    """The texts of a page's content with their places in the host's tree; None if the page lacks the content's place."""
    found, present = [], False

    def walk(block: Block, place: Place | None, inside: bool) -> None:
        nonlocal present
        if place and place.content:
            inside = present = True
        elif inside and set_aside(block):
            return
        if not inside and place is None:
            return
        pairs = pairing(place, block, shapes) if place else {}
        for part in block.parts:
            if isinstance(part, Block):
                walk(part, pairs.get(part.shape), inside)
            elif inside and not (place and part[0] in place.constant):
                found.append((place, part[0]))

    walk(page, root, False)
    return found if present else None


def induce(pages: list[Block], shapes: Shapes) -> Place:
    """The tree of pages of one layout, with the place of the content and the texts there that belong to the layout."""
    root = Place(Block("root"))
    for page in pages:
        shapes.of(page)
        root.renumber(shapes)
        root.add(page, shapes)
    root.renumber(shapes)
    _content(root).content = True
    # Copies of one article agree in its own text too, so only one of them counts.
    seen, count, texts = set(), 0, defaultdict(Counter)
    for page in pages:
        found = set(read(page, root, shapes) or ())
        size = sum(len(t) for _, t in found)
        if size and 2 * sum(len(t) for _, t in found if t in seen) < size:
            count += 1
            seen |= {t for _, t in found}
            for place, text in found:
                texts[place][text] += 1
    for place, counts in texts.items():
        if place and count >= LEAST_PAGES:
            place.constant = frozenset(t for t, n in counts.items() if n >= CONSTANT * count)
    return root


@functools.lru_cache(maxsize=1)
def _shapes() -> Shapes:
    return Shapes()


@functools.lru_cache(maxsize=200)
def _tree(written: str) -> Place:
    """A host's tree, numbered; remembered in each worker process."""
    root = Place.read(json.loads(written))
    root.renumber(_shapes())
    return root


def main_text(page: str, written: str | None = None) -> str:
    """The article of a page, its blocks joined by two line feeds, by its host's tree or else its own."""
    if len(_shapes().known) > 200_000:  # forget now and then, so that memory stays bounded
        _shapes.cache_clear()
        _tree.cache_clear()
    shapes, block = _shapes(), parse(page)
    shapes.of(block)
    found = read(block, _tree(written), shapes) if written else None
    if found is None:
        found = read(block, induce([block], shapes), shapes) or []
    return "\n\n".join(text for _, text in found)


def host_trees(pages: DataFrame, host: str) -> DataFrame:
    """(host, wrapper): the tree of each host, as JSON, from at most ``SAMPLE`` of its pages, picked by hash."""
    key = F.xxhash64("url")
    picks = pages.filter(F.col(host).isNotNull()).groupBy(host, F.pmod(key, F.lit(SAMPLE)).alias("slot")).agg(F.min(key).alias("pick"))
    picked = pages.withColumn("pick", key).join(broadcast_if_small(stored(picks.select("pick", "slot"), "picked_pages")), "pick", "left_semi")
    # Pages of one address count once.
    chosen = picked.groupBy(host, "pick").agg(F.first("html").alias("html"))

    def learn(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        rows = sorted(zip(group.column("pick").to_pylist(), group.column("html").to_pylist()))[:SAMPLE]
        root = induce([parse(h or "") for _, h in rows], Shapes())
        return pa.table({host: [key[0].as_py()], "wrapper": [json.dumps(root.written())]})

    schema = T.StructType([T.StructField(host, T.StringType()), T.StructField("wrapper", T.StringType())])
    return chosen.groupBy(host).applyInArrow(learn, schema)


def with_main_text(pages: DataFrame) -> DataFrame:
    """The pages (page_id, url, html) with columns ``text``, the article, and ``n_chars``, its length in characters.

    A null or empty page, and one without an article, has an empty text. Pages without a host in their url, and those
    that lack the content's place in their host's tree, are read by their own layout alone. Rows that repeat are each answered. Other
    columns stay, except for ones named ``text`` or ``n_chars``.
    """
    host, wrapper = free_name(pages, "host"), free_name(pages, "wrapper")
    name = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/?#]*//([^/?#]+)", 1))
    pages = pages.withColumn(host, F.when(name != "", name))
    # A host's tree is small, and pages aren't moved unless there are very many hosts.
    trees = stored(host_trees(pages.select(host, "url", "html"), host), "wrappers").withColumnRenamed("wrapper", wrapper)
    joined = pages.join(broadcast_if_small(trees), host, "left")
    kept = [f for f in pages.schema.fields if f.name not in (host, "html", "text", "n_chars")]
    schema = T.StructType([*kept, T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "html"):
            found = [main_text(h or "", w) for h, w in zip(batch.column("html").to_pylist(), batch.column(wrapper).to_pylist())]
            columns = [batch.column(f.name) for f in kept] + [pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return joined.select(*[F.col(f"`{f.name}`") for f in kept], "html", wrapper).mapInArrow(extract, schema)
