"""Main text of web pages by wrapper induction.

Pages of one host are brought together, and the block elements of neighbouring
pages are aligned by simple tree matching.  Aligned elements with equal text are
the host's template; text that differs, or has no partner, fills its slots.  The
host's content region is its article or main element or, without one, the smallest
container of all varying text.  A page's main text is all text of that region
except for elements that are never part of an article (menus, adverts, forms,
reader comments and the like).

Inside an article only an element's tag or an unmistakable class name tells that it
is no part of it.  A vaguer name, such as ``related-work``, counts only if the
element is also part of the template.  Other text that pages share inside the region
stays: it belongs to each article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Different pages aligned together, and their characters; a host's pages beyond either form further groups.
GROUP, GROUP_CHARS = 64, 16_000_000
#: Rows whose pages wait for their group, since copies of a page add none to it.
GROUP_ROWS = 10_000

#: No part can run back over text it has read, so the time is in proportion to the page.  What isn't closed ends with the page.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*+(?:>|\Z).*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:\"[^\"]*+\"|'[^']*+'|[^>])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++))?""")
BLOCKS = frozenset("html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold a page or its article whatever their class, id or role says of the layout.
FRAME = frozenset("html body main article".split())
#: Parts of a text: what stands beside them belongs to the same text, so none is a content region.
PARTS = frozenset("p h1 h2 h3 h4 h5 h6 header ul ol li dl dt dd blockquote pre figure figcaption details summary".split())
TABLE = frozenset("table thead tbody tfoot tr td th".split())
NEVER = frozenset("head nav footer aside form button select dialog menu".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LAYOUT = (r"(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|alert|newsletter|subscribe|signup"
          r"|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|topbar|comments?|replies|disqus|share|sharing|social|related|popup|modal"
          r"|contentinfo|complementary|search)")
#: Words beside a layout word that leave its meaning as it is: ``comment-list`` is one of comments, ``related-work`` may be a chapter.
BESIDE = (r"(?:list|box|slot|links?|posts?|articles?|stories|section|container|wrapper|wrap|area|block|widget|form|bar|buttons?|icons?|unit"
          r"|content|inner|body|site|page|reader|user|top|bottom|left|right|inline|\d+)")
ASIDE = re.compile(rf"(?:^|[\s_-]){LAYOUT}(?:$|[\s_-])", re.I)
CERTAIN = re.compile(rf"(?:^|\s)(?:{BESIDE}[_-])*+{LAYOUT}(?:[_-](?:{BESIDE}|{LAYOUT}))*+(?:$|\s)", re.I)


class Node:
    """A block element: its label, its text and child elements in page order, and whether it can't be content.

    ``doubtful`` elements are left out only where they belong to the template.
    """

    __slots__ = ("doubtful", "inside", "kids", "label", "skip", "structure", "tag")

    def __init__(self, tag: str, label: str, skip: bool = False, doubtful: bool = False, inside: bool = False):
        self.tag, self.label, self.skip, self.doubtful, self.inside, self.kids = tag, label, skip, doubtful, inside, []

    def blocks(self) -> list[Node]:
        return [k for k in self.kids if isinstance(k, Node) and not k.skip]

    def text(self) -> str:
        return "".join(k for k in self.kids if isinstance(k, str)).strip()


def _element(tag: str, attributes: str, parent: Node) -> Node:
    """A new element; ``parent`` tells whether it stands inside an article."""
    hints = {k.lower(): v.strip("\"'") for k, v in reversed(ATTRIBUTE.findall(attributes))} if attributes else {}
    names = [hints.get(k, "") for k in ("class", "id", "role")]
    hidden = ("hidden" in hints or hints.get("aria-hidden", "").lower() == "true"
              or "display:none" in hints.get("style", "").replace(" ", "").lower())
    named = tag not in FRAME and any(map(ASIDE.search, names))
    certain = named and (not parent.inside or tag not in PARTS and any(map(CERTAIN.search, names)))
    skip = hidden or certain or tag in NEVER or tag == "header" and not parent.inside
    label = f"{tag}.{hints['class']}" if hints.get("class") and tag not in FRAME else tag
    return Node(tag, label, skip, parent.doubtful or named, parent.inside or tag in ("article", "main"))


def parse(page: str) -> Node:
    """The page's block elements; inline tags are dissolved and unclosed elements end where HTML ends them."""
    root = Node("", "")
    stack, at, opened = [root], 0, Counter()

    def close() -> None:
        opened[stack.pop().tag] -= 1

    for m in TOKEN.finditer(page):
        if m.start() > at:
            stack[-1].kids.append(html.unescape(page[at:m.start()]))
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            stack[-1].kids.append(" ")
        if tag not in BLOCKS and tag not in NEVER or tag in VOID and tag != "hr":
            continue
        if m[2]:
            if opened[tag]:
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        ends = CLOSES.get(tag, {"p"})
        if stack[-1].tag == "p" or stack[-1].tag in ends:
            close()
            if stack[-1].tag in ends and tag == "tr":
                close()
        node = _element(tag, m[4], stack[-1])
        stack[-1].kids.append(node)
        if tag != "hr" and not m[4].endswith("/"):
            stack.append(node)
            opened[tag] += 1
    if at < len(page):
        stack[-1].kids.append(html.unescape(page[at:]))
    return root


class Table:
    """The best matchings, in order, of the first so many of some children with the first so many of others.

    ``weights`` has, for each structure among the children ``x``, the places in ``y``'s sorted structures of those that it
    can be matched with, and what each such match is worth.  Only a band around the diagonal is filled.  It is widened until
    every matching that leaves it must pass over so many children that it is worse than the one found.
    """

    def __init__(self, x: list[int], y: list[int], weights: dict[int, tuple[np.ndarray, np.ndarray]]):
        self.x, self.weights = x, weights
        different, self.places = np.unique(y, return_inverse=True)
        self.line = np.zeros(len(different), np.int32)
        most = np.zeros(len(different), np.int32)
        for places, worth in weights.values():
            most[places] = np.maximum(most[places], worth)
        n, m, self.reach = len(x), len(y), 16
        # What the children are worth at most if the given number of them, the least ones, are passed over.
        left_x, left_y = ([*np.cumsum(np.sort(w)[::-1])[::-1].tolist(), 0] for w in (np.array([weights[s][1].max() for s in x]), most[self.places]))
        while True:
            self.below, self.above = self.reach + max(0, n - m), self.reach + max(0, m - n)
            self.step = math.isqrt(n) + 1
            self.saved, row = {}, np.zeros(m + 1, np.int32)
            for i in range(0, n, self.step):
                self.saved[i] = self._part(i, row)
                for _ in self._rows(i, row):
                    pass
            self.size = int(row[m])
            if self.reach >= min(n, m) or self.size > min(left_x[self.below + 1], left_y[self.above + 1]):
                break
            self.reach *= 2

    def _part(self, i: int, row: np.ndarray) -> tuple[int, np.ndarray]:
        """The part of row ``i`` inside the band, with one value before it."""
        start = max(0, i - self.below - 1)
        return start, row[start:i + self.above + 1].copy()

    def _rows(self, i: int, row: np.ndarray) -> Iterator[int]:
        """Turns row ``i`` into each of the next rows, up to the next one saved."""
        for k in range(i + 1, min(i + self.step, len(self.x)) + 1):
            start, end = max(1, k - self.below), min(len(row) - 1, k + self.above) + 1
            places, worth = self.weights[self.x[k - 1]]
            self.line[places] = worth
            best = np.maximum(row[start:end], row[start - 1:end - 1] + self.line[self.places[start - 1:end - 1]])
            self.line[places] = 0
            best[0] = max(best[0], row[start - 1])
            np.maximum.accumulate(best, out=row[start:end])
            yield k

    def pairs(self) -> Iterator[tuple[int, int]]:
        """The places of matched children, from the last to the first; of equally good matchings, the one of the earliest children."""
        i, j = len(self.x), len(self.places)
        for first in sorted(self.saved, reverse=True):
            start, part = self.saved[first]
            row = np.zeros(len(self.places) + 1, np.int32)
            row[start:start + len(part)] = part
            parts = [(start, part), *(self._part(k, row) for k in self._rows(first, row))]

            def best(i: int, j: int) -> int:
                start, part = parts[i - first]
                return part[j - start] if 0 <= j - start < len(part) else -1

            while i > first and j:
                if best(i, j) == best(i - 1, j):
                    i -= 1
                elif best(i, j) == best(i, j - 1):
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    yield i, j


class Structures:
    """The structures of elements: their labels and those of the elements inside, without text.  Equal ones have one number.

    How well two elements match depends on nothing else, so any two structures are compared once.
    """

    def __init__(self):
        self.known: dict[tuple[str, tuple[int, ...]], int] = {}
        self.labels, self.kids, self.elements = [], [], []
        self.sizes: dict[tuple[int, int], int] = {}

    def add(self, page: Node) -> None:
        nodes, work = [], [page]
        while work:
            nodes.append(work.pop())
            work += nodes[-1].blocks()
        for node in reversed(nodes):
            kids = tuple(k.structure for k in node.blocks())
            node.structure = self.known.setdefault((node.label, kids), len(self.labels))
            if node.structure == len(self.labels):
                self.labels.append(node.label)
                self.kids.append(kids)
                self.elements.append(1 + sum(self.elements[k] for k in kids))

    def _children(self, a: int, b: int) -> tuple[list[tuple[int, int]], list[int], list[int]]:
        """Places of children that are matched at once, and those of the others that have a partner of their label.

        Childless elements at either end that agree in label, and equal ones at the start, never make a matching smaller.
        """
        x, y = self.kids[a], self.kids[b]
        start, end, short = 0, 0, min(len(x), len(y))
        while start < short and x[start] == y[start] and not self.kids[x[start]]:
            start += 1
        while end < short - start and x[-1 - end] == y[-1 - end] and not self.kids[x[-1 - end]]:
            end += 1
        while start < short - end and x[start] == y[start]:
            start += 1
        pairs = [*((i, i) for i in range(start)), *((len(x) - i, len(y) - i) for i in range(1, end + 1))]
        labels = {self.labels[s] for s in x[start:len(x) - end]} & {self.labels[s] for s in y[start:len(y) - end]}
        return pairs, *([i for i in range(start, len(z) - end) if self.labels[z[i]] in labels] for z in (x, y))

    def _table(self, a: int, b: int, i: list[int], j: list[int]) -> Generator[tuple[int, int], None, Table]:
        """The table of the children at places ``i`` and ``j``; yields pairs of structures whose size it needs."""
        x, y = [self.kids[a][k] for k in i], [self.kids[b][k] for k in j]
        partners: dict[str, list[tuple[int, int]]] = {}
        for place, s in enumerate(sorted(set(y))):
            partners.setdefault(self.labels[s], []).append((place, s))
        weights = {}
        for s in set(x):
            own = partners[self.labels[s]]
            for _, t in own:
                if s != t and (s, t) not in self.sizes:
                    yield s, t
            weights[s] = np.array([p for p, _ in own]), np.array([self.elements[s] if s == t else self.sizes[s, t] for _, t in own], np.int32)
        return Table(x, y, weights)

    def _size(self, a: int, b: int) -> Generator[tuple[int, int], None, None]:
        """Finds the size of the largest matching of two different structures with one label."""
        pairs, i, j = self._children(a, b)
        size = 1 + sum(self.elements[self.kids[a][k]] for k, _ in pairs)
        if i:
            size += (yield from self._table(a, b, i, j)).size
        self.sizes[a, b] = size

    def align(self, a: Node, b: Node) -> Iterator[tuple[Node, Node]]:
        """Simple tree matching of two elements with one label: the pairs of the largest matching.

        Children match in order, whatever their number.
        """
        work = [(a, b)]
        while work:
            a, b = work.pop()
            yield a, b
            x, y = a.blocks(), b.blocks()
            if a.structure == b.structure:
                work += zip(x, y, strict=True)
                continue
            pairs, i, j = self._children(a.structure, b.structure)
            work += ((x[p], y[q]) for p, q in pairs)
            if len(i) == len(j) == 1:
                work.append((x[i[0]], y[j[0]]))
            elif i:
                work += ((x[i[p]], y[j[q]]) for p, q in self._solved(self._table(a.structure, b.structure, i, j)).pairs())

    def _solved(self, table: Generator[tuple[int, int], None, Table]) -> Table:
        open_tables = [table]
        while True:
            try:
                open_tables.append(self._size(*next(open_tables[-1])))
            except StopIteration as done:
                open_tables.pop()
                if not open_tables:
                    return done.value


class Places:
    """The places of a group's elements, each known by the labels from the root down, with the text found there.

    Place 0 is the root, and every place has a greater number than the one around it.
    """

    def __init__(self):
        self.known: dict[tuple[int, str], int] = {}
        self.around, self.labels, self.varying, self.total = [0], [""], [0], [0]

    def add(self, page: Node, constant: set[int]) -> None:
        work = [(page, 0)]
        while work:
            node, place = work.pop()
            n = len(node.text())
            self.total[place] += n
            self.varying[place] += 0 if id(node) in constant else n
            for kid in node.blocks():
                at = self.known.setdefault((place, kid.label), len(self.labels))
                if at == len(self.labels):
                    for column, value in ((self.around, place), (self.labels, kid.label), (self.varying, 0), (self.total, 0)):
                        column.append(value)
                work.append((kid, at))

    def path(self, place: int) -> list[int]:
        """The places from the root, which is left out, to ``place``."""
        found = []
        while place:
            found.append(place)
            place = self.around[place]
        return found[::-1]

    def region(self) -> list[str]:
        """Labels from the root to the element that holds the text of the pages' articles."""
        for place in range(len(self.labels) - 1, 0, -1):
            self.varying[self.around[place]] += self.varying[place]
            self.total[self.around[place]] += self.total[place]
        votes = self.varying if self.varying[0] else self.total
        marked = [label in ("article", "main") and self.total[place] > 0 for place, label in enumerate(self.labels)]
        outermost = [0] * len(self.labels)  # the outermost marked place that holds each place
        for place in range(1, len(self.labels)):
            outermost[place] = outermost[self.around[place]] or (place if marked[place] else 0)
        if any(marked):
            most = max(filter(None, outermost), key=lambda p: (votes[p], self.total[p], -p))
            whole = [p for p, own in enumerate(outermost) if marked[p] and own == most and votes[p] == votes[most]]
            return [self.labels[p] for p in self.path(whole[-1] if votes[most] else most)]
        place = max((p for p, n in enumerate(votes) if n == votes[0]), default=0) if votes[0] else 0
        return [self.labels[p] for p in self._container(self.path(place), votes)]

    def _container(self, path: list[int], votes: list[int]) -> list[int]:
        """The path's last element, or the nearest one around it, that can hold a whole text.

        A table cell can if there are blocks with text in it, as where a table lays out the page.
        """
        filled = {self.around[p] for p in range(1, len(votes)) if votes[p]}
        tags = [self.labels[p].partition(".")[0] for p in path]
        end = next((k for k, tag in enumerate(tags) if tag in PARTS), len(path))
        while end and tags[end - 1] in TABLE and not (tags[end - 1] == "td" and path[end - 1] in filled):
            end -= 1
        return path[:end]


def _at(page: Node, region: list[str]) -> list[Node]:
    """The page's elements at a place, in page order."""
    nodes = [page]
    for label in region:
        nodes = [k for n in nodes for k in n.blocks() if k.label == label]
    return nodes


def _marked(page: Node) -> list[Node]:
    """The page's outermost article and main elements, in page order."""
    found, work = [], [page]
    while work:
        node = work.pop()
        if node.tag in ("article", "main"):
            found.append(node)
        else:
            work += node.blocks()[::-1]
    return found


def _template(node: Node, constant: set[int]) -> bool:
    """Whether all text of the element is ``constant``."""
    work = [node]
    while work:
        part = work.pop()
        if id(part) not in constant and part.text():
            return False
        work += part.blocks()
    return True


def block_texts(node: Node, constant: set[int] = frozenset()) -> Iterator[str]:
    """The text of each block under the element, white space collapsed; blocks without text are left out.

    So are doubtful elements with none but ``constant`` text.
    """
    run: list[str] = []
    work = [(node, iter([*node.kids, None]))]
    while work:
        owner, kids = work[-1]
        kid = next(kids)
        if isinstance(kid, str):
            run.append(kid)
            continue
        if text := " ".join("".join(run).split()):
            yield text
        run = []
        if kid is None:
            work.pop()
        elif not kid.skip and not (kid.doubtful and not owner.doubtful and _template(kid, constant)):
            work.append((kid, iter([*kid.kids, None])))


def main_texts(pages: list[str]) -> list[str]:
    """The main text of each of some pages of one host.  Copies of a page count once."""
    trees = {page: parse(page) for page in pages}
    different, places, shared, structures = list(trees.values()), Places(), set(), Structures()
    for page in different:
        structures.add(page)
    for page, other in zip(different, different[1:] + different[:1], strict=True):
        same = [(p, q) for p, q in structures.align(page, other) if p.text() == q.text()] if page is not other else []
        shared.update(id(n) for pair in same for n in pair)
        places.add(page, {id(p) for p, _ in same})
    region = places.region()
    texts = {page: "\n\n".join(t for node in _at(tree, region) or _marked(tree) or [tree] for t in block_texts(node, shared)) for page, tree in trees.items()}
    return [texts[page] for page in pages]


def _host_groups(batches: Iterator[pa.RecordBatch], html_column: str) -> Iterator[tuple[list[pa.RecordBatch], list[str]]]:
    """Rows of one host, as slices of the batches, with their pages; a group ends only with its host or when it is full."""
    slices, pages, different, chars, current = [], [], set(), 0, None
    for batch in batches:
        hosts, start = batch.column("__host").to_pylist(), 0
        for i, page in enumerate(batch.column(html_column)):
            full = len(different) >= GROUP or chars >= GROUP_CHARS or len(pages) >= GROUP_ROWS
            if pages and (hosts[i] != current or full):
                yield [*slices, batch.slice(start, i - start)], pages
                slices, pages, different, chars, start = [], [], set(), 0, i
            current, text = hosts[i], page.as_py() or ""
            if text not in different:
                different.add(text)
                chars += len(text)
            pages.append(text)
        slices.append(batch.slice(start))
    if pages:
        yield slices, pages


def extract_main_text(pages: DataFrame, host: str, html_column: str, into: str = "text") -> DataFrame:
    """``pages`` with the main text added as column ``into``; a null page has an empty text.

    Pages are range-partitioned by host and then by a hash of the row's other columns, so a host with many pages is
    spread over many tasks, small hosts stay whole, and copies of one page are mixed with the host's other pages.
    Rows are neither dropped nor merged.
    """
    if html_column == into:
        raise ValueError(f"the text can't replace the pages in column {into}")
    keep = [c for c in pages.columns if c != into]
    others = [F.col(c) for c in keep if c != html_column and "map" not in pages.schema[c].dataType.simpleString()]
    ordered = pages.select(*keep, F.col(host).alias("__host"), F.xxhash64(*(others or [F.col(html_column)])).alias("__order"))
    ordered = ordered.repartitionByRange("__host", "__order").sortWithinPartitions("__host", "__order")
    schema = pages.select(*keep, F.lit("").alias(into)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[pa.RecordBatch] = []
        texts: list[str] = []

        def finished() -> list[pa.RecordBatch]:
            return pa.Table.from_batches(ready).select(keep).append_column(into, pa.array(texts, pa.string())).combine_chunks().to_batches()

        for slices, group in _host_groups(batches, html_column):
            ready += [s for s in slices if s.num_rows]
            texts += main_texts(group)
            if len(texts) >= 1000 or sum(map(len, group)) >= GROUP_CHARS:
                yield from finished()
                ready, texts = [], []
        if texts:
            yield from finished()

    return ordered.mapInArrow(run, schema)
