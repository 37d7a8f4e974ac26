"""Main text of web pages, told from the template of their host.

Pages of one host come from one template. Its wrapper is the most frequent
page shape, a tree of elements in which equal neighbours are one. Every other
shape is aligned with it by simple tree matching, so the same slot is found
again on pages where something stands before it or is missing. Text that
fills a slot of most different pages is template. The other slots vary; the
content element is the lowest one around those with running text, and text
elsewhere counts only where it is a heading or paragraph of its own. Parts
that say what they are, such as menus or adverts, are left out as well.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.session import scratch_path

#: Text is template when it fills the same slot of so many different pages of a host, and of this share of them.
MIN_CONSTANT_PAGES, MIN_CONSTANT_SHARE = 3, 0.75
#: A slot helps to find the content element when it has this share of the text that varies.
MIN_SLOT_SHARE = 0.05
_MAX_DEPTH = 48

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|select)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|$)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+|[^<>]*+)>"
    r"|<[!?/][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements of running text.
_PROSE = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
#: Elements that end when another of their group starts.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class Asides(NamedTuple):
    """What parts that are not main text are called."""

    #: Elements that never hold main text, and those that do only inside an article.
    tags: frozenset[str] = frozenset("nav footer aside form menu button dialog".split())
    outside: frozenset[str] = frozenset(["header"])
    #: Words of which a class, id or role of such parts has one.
    names: frozenset[str] = frozenset(
        "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
        "consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice "
        "notification pager pagination popup promo promoted promotion related replies reply search share sharing sidebar "
        "signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
    )
    #: Words that may stand beside it; with any other word the name is that of a topic, as in "related-work".
    neutral: frozenset[str] = frozenset(
        "area articles bar block bottom bottoms box buttons container content form global group inner item items left link "
        "links list main module outer page panel posts primary right row secondary section site slot stories text thread top "
        "unit wrap wrapper".split()
    )

    def include(self, tag: str, attributes: dict[str, str], inside: bool) -> bool:
        """Whether an element, ``inside`` an article or not, is such a part."""
        if tag in self.tags or (tag in self.outside and not inside):
            return True
        if not attributes or tag in ("html", "body"):
            return False
        if "hidden" in attributes or attributes.get("aria-hidden") == "true" or _NOT_SHOWN.search(attributes.get("style", "")):
            return True
        names = f"{attributes.get('class', '')} {attributes.get('role', '')}"
        if tag not in _PROSE:  # the id of a heading is often made from its words
            names += " " + attributes.get("id", "")
        for name in names.split():
            words = {word.lower() for word in _WORD.findall(name)}
            others = words - self.names
            if (len(others) < len(words) and others <= self.neutral | self.outside) or (not inside and words & self.outside):
                return True
        return False


class Page(NamedTuple):
    """Block elements in page order, each with its parent and label, and runs of text with the element around them."""

    parents: list[int]
    labels: list[str]
    blocks: list[tuple[int, str]]


def read_page(source: str, asides: Asides = Asides()) -> Page:
    """Elements and text of a page, without scripts, styles and parts that name themselves as something else.

    Unclosed and stray tags are put up with. Character references are
    decoded, and white space in a block becomes one space.
    """
    page = Page([-1], [""], [])
    stack: list[tuple[str, int, int, bool, bool]] = [("", 0, 0, False, False)]
    parts: list[str] = []

    def flush() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                page.blocks.append((stack[-1][1], text))
            parts.clear()

    def close(tags: Iterable[str], depth: int = 256) -> None:
        for back in range(1, min(len(stack), depth)):
            if stack[-back][0] in tags:
                del stack[-back:]
                return

    at = 0
    for match in _MARKUP.finditer(source):
        if match.start() > at and not stack[-1][3]:
            parts.append(source[at : match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag in ("br", "hr", "img"):
            parts.append(" ")
        if tag not in _INLINE:
            flush()
        if match["end"]:
            close((tag,))
            continue
        if tag in _VOID or match["attributes"].endswith("/") and tag in _INLINE:
            continue
        if tag not in _INLINE:
            close(("p",), 16)
        if tag in _ENDS:
            close(_ENDS[tag], 8)
        _, element, depth, aside, inside = stack[-1]
        written = match["attributes"]
        attributes = {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(written)} if written else {}
        if not aside and asides.include(tag, attributes, inside):
            aside = True
            flush()
        if tag not in _INLINE and not aside and depth < _MAX_DEPTH:
            # Names with digits often number a page.
            kind = [name for name in attributes.get("class", "").split() if not any(map(str.isdigit, name))]
            page.parents.append(element)
            page.labels.append(".".join([tag, *kind]))
            element, depth = len(page.labels) - 1, depth + 1
        stack.append((tag, element, depth, aside, inside or tag in ("article", "main")))
    if not stack[-1][3]:
        parts.append(source[at:])
    flush()
    return page


def _children(parents: list[int]) -> list[list[int]]:
    children: list[list[int]] = [[] for _ in parents]
    for node, parent in enumerate(parents[1:], 1):
        children[parent].append(node)
    return children


def _kinds(labels: list[str], children: list[list[int]], known: dict, fold: bool = False) -> list[int]:
    """A number for each node, the same for equal subtrees; ``fold`` counts equal neighbours once."""
    kinds = [0] * len(labels)
    for node in range(len(labels) - 1, -1, -1):
        below = [kinds[child] for child in children[node]]
        key = labels[node], *(kind for i, kind in enumerate(below) if not (fold and i and kind == below[i - 1]))
        kinds[node] = known.setdefault(key, len(known))
    return kinds


def fold_page(page: Page) -> tuple[str, list[int]]:
    """The shape of a page, with equal neighbours as one, and the node of the shape for each element.

    A shape is written as one line for each node, its parent and its label.
    """
    children = _children(page.parents)
    kinds = _kinds(page.labels, children, {}, fold=True)
    nodes, below, lines = [0] * len(kinds), [[]], ["-1 "]
    for element, node in enumerate(nodes):
        place, last = -1, None
        for child in children[element]:
            if kinds[child] != last:
                place, last = place + 1, kinds[child]
            if place == len(below[node]):
                below[node].append(len(lines))
                lines.append(f"{node} {page.labels[child]}")
                below.append([])
            nodes[child] = below[node][place]
    return "\n".join(lines), nodes


def read_shape(shape: str) -> tuple[list[int], list[str]]:
    """Parents and labels of the nodes of a shape."""
    pairs = [line.split(" ", 1) for line in shape.split("\n")]
    return [int(parent) for parent, _ in pairs], [label for _, label in pairs]


def match_trees(shape: str, wrapper: str) -> list[int]:
    """For each node of a shape the node of the wrapper that it is aligned with, or -1.

    Simple tree matching: nodes match only below matching parents, with equal
    labels and in the same order, and as many as possible do.
    """
    (parents, labels), (other_parents, other_labels) = read_shape(shape), read_shape(wrapper)
    children, others, known = _children(parents), _children(other_parents), {}
    kinds, other_kinds = _kinds(labels, children, known), _kinds(other_labels, others, known)
    sizes = [1] * len(parents)
    for node in range(len(parents) - 1, 0, -1):
        sizes[parents[node]] += sizes[node]
    memory: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def weigh(a: int, b: int) -> int:
        if kinds[a] == other_kinds[b]:
            return sizes[a]
        return match(a, b)[0] if labels[a] == other_labels[b] else 0

    def match(a: int, b: int) -> tuple[int, list[tuple[int, int]]]:
        if (a, b) in memory:
            return memory[a, b]
        left, right, pairs = children[a], others[b], []
        start, end = 0, 0
        shorter = min(len(left), len(right))
        while start < shorter and kinds[left[start]] == other_kinds[right[start]]:
            start += 1
        while end < shorter - start and kinds[left[-1 - end]] == other_kinds[right[-1 - end]]:
            end += 1
        pairs = [*zip(left[:start], right[:start]), *zip(left[len(left) - end :], right[len(right) - end :])]
        left, right = left[start : len(left) - end], right[start : len(right) - end]
        best = [[0] * (len(right) + 1)]
        for x in left:
            above, row = best[-1], [0]
            for j, y in enumerate(right):
                row.append(max(above[j + 1], row[j], above[j] + weigh(x, y)))
            best.append(row)
        weight = 1 + sum(sizes[x] for x, _ in pairs) + best[-1][-1]
        i, j = len(left), len(right)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((left[i], right[j]))
        memory[a, b] = weight, pairs
        return memory[a, b]

    aligned, todo = [-1] * len(parents), [(0, 0)]
    while todo:
        a, b = todo.pop()
        aligned[a] = b
        todo += match(a, b)[1]
    return aligned


class Slots(NamedTuple):
    """For each node of a page's shape: its slot, the wrapper's node at or above it, and whether it is running text."""

    names: list[str]
    above: list[int]
    prose: list[bool]


@lru_cache(maxsize=256)
def find_slots(shape: str, wrapper: str) -> Slots:
    """Slots of a shape. Nodes that the wrapper lacks have their way down from its nearest node as slot."""
    parents, labels = read_shape(shape)
    slots = Slots([], [], [label.split(".")[0] in _PROSE for label in labels])
    for node, match in enumerate(match_trees(shape, wrapper)):
        slots.names.append(str(match) if match >= 0 else f"{slots.names[parents[node]]}/{labels[node]}")
        slots.above.append(match if match >= 0 else slots.above[parents[node]])
        slots.prose[node] |= node > 0 and slots.prose[parents[node]]
    return slots


@lru_cache(maxsize=256)
def _inside(wrapper: str, content: int) -> frozenset[int]:
    """The nodes of the content element."""
    found = {content}
    for node, parent in enumerate(read_shape(wrapper)[0]):
        if parent in found:
            found.add(node)
    return frozenset(found)


def content_element(wrapper: str, varying: dict[int, int]) -> int:
    """The lowest node of a wrapper around all slots that matter, given how many characters vary in each.

    These are the slots of running text, or all slots on hosts that keep most
    of their text elsewhere.
    """
    parents, labels = read_shape(wrapper)
    prose = {slot: size for slot, size in varying.items() if labels[slot].split(".")[0] in _PROSE}
    chosen = prose if 2 * sum(prose.values()) >= sum(varying.values()) else varying
    least = MIN_SLOT_SHARE * sum(chosen.values())
    common: list[int] | None = None
    for slot in (slot for slot, size in chosen.items() if size >= least):
        way = []
        while slot >= 0:
            way.append(slot)
            slot = parents[slot]
        way.reverse()
        common = way if common is None else [a for a, b in zip(common, way) if a == b]
    # Text beside a lone paragraph, such as the heading above it, belongs to the same element.
    while common and len(common) > 1 and labels[common[-1]].split(".")[0] in _PROSE:
        common.pop()
    return common[-1] if common else 0


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - 2**63


def _key(slot: str, text_digest: int) -> int:
    return _digest(f"{slot}\n{text_digest}")


class Template(NamedTuple):
    """Wrapper of a host, its content element, and hashes of its template text with the slot."""

    wrapper: str = "-1 "
    content: int = 0
    texts: frozenset[int] = frozenset()


def main_text(source: str | None, template: Template = Template(), asides: Asides = Asides()) -> str:
    """The text of a page that is not template text, blocks joined by an empty line.

    A page without text, empty or null gives an empty text. A page without
    the content element keeps all text that is not template text.
    """
    page = read_page(source or "", asides)
    shape, nodes = fold_page(page)
    slots, inside = find_slots(shape, template.wrapper), _inside(template.wrapper, template.content)
    everywhere = str(template.content) not in slots.names
    return "\n\n".join(
        text
        for element, text in page.blocks
        if (everywhere or slots.above[nodes[element]] in inside or slots.prose[nodes[element]])
        and _key(slots.names[nodes[element]], _digest(text)) not in template.texts
    )


def learn_templates(pages: DataFrame, asides: Asides = Asides()) -> DataFrame:
    """``wrapper``, ``content`` and template ``texts`` of each ``host`` with enough different pages.

    All pages count, copies of a page once.
    """
    spark = pages.sparkSession

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for source in batch["html"]:
                page = read_page(source.as_py(), asides)
                shape, nodes = fold_page(page)
                found = sorted({(nodes[element], _digest(text), len(text)) for element, text in page.blocks})
                node, text, size = map(list, zip(*found)) if found else ([], [], [])
                rows.append((_digest(repr((shape, found))), shape, node, text, size))
            copy, shape, node, text, size = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch["host"], pa.array(copy, pa.int64()), pa.array(shape, pa.string()), pa.array(node, pa.list_(pa.int32())),
                 pa.array(text, pa.list_(pa.int64())), pa.array(size, pa.list_(pa.int32()))],
                ["host", "copy", "shape", "node", "text", "size"])

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("text", pa.int64()), ("slot", pa.int32()), ("size", pa.int32())]))
        for batch in batches:
            filled = []
            for shape, wrapper, *found in zip(*(batch[name].to_pylist() for name in ("shape", "wrapper", "node", "text", "size"))):
                slots = find_slots(shape, wrapper)
                filled.append([
                    {"text": _key(slots.names[node], text), "slot": slots.above[node], "size": size} for node, text, size in zip(*found)
                ])
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(filled, kind)], ["host", "filled"])

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content = [
                content_element(wrapper, {part["slot"]: part["size"] for part in varying or ()})
                for wrapper, varying in zip(batch["wrapper"].to_pylist(), batch["varying"].to_pylist())
            ]
            kept = [batch[name] for name in ("host", "wrapper", "texts")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(content, pa.int32())], ["host", "wrapper", "texts", "content"])

    schema = "host string, copy long, shape string, node array<int>, text array<long>, size array<int>"
    path, filled_path = scratch_path(spark, "page-shapes"), scratch_path(spark, "page-slots")
    found = pages.where("html is not null").select("host", "html").mapInArrow(read, schema).where(F.size("node") > 0)
    found.dropDuplicates(["host", "copy"]).write.parquet(path)
    different = spark.read.schema(schema).parquet(path)
    shapes = different.groupBy("host", "shape").agg(F.count("*").alias("n"))
    hosts = shapes.groupBy("host").agg(F.sum("n").alias("n_pages"), F.max_by("shape", F.struct("n", "shape")).alias("wrapper"))
    hosts = hosts.where(F.col("n_pages") >= MIN_CONSTANT_PAGES)

    slots = "host string, filled array<struct<text:long,slot:int,size:int>>"
    different.join(hosts, "host").select("host", "shape", "wrapper", "node", "text", "size").mapInArrow(fill, slots).select(
        "host", F.inline("filled")
    ).groupBy("host", "text", "slot").agg(F.count("*").alias("n"), F.sum("size").alias("size")).write.parquet(filled_path)
    counts = spark.read.parquet(filled_path).join(hosts.select("host", "n_pages"), "host")
    constant = (F.col("n") >= MIN_CONSTANT_PAGES) & (F.col("n") >= MIN_CONSTANT_SHARE * F.col("n_pages"))
    texts = counts.where(constant).groupBy("host").agg(F.collect_list("text").alias("texts"))
    sizes = counts.where(~constant).groupBy("host", "slot").agg(F.sum("size").alias("size"))
    varying = sizes.groupBy("host").agg(F.collect_list(F.struct("slot", "size")).alias("varying"))
    learnt = hosts.join(texts, "host", "left").join(varying, "host", "left").select("host", "wrapper", "texts", "varying")
    return learnt.mapInArrow(choose, "host string, wrapper string, texts array<long>, content int")


def extract_main_text(pages: DataFrame, asides: Asides = Asides()) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its ``n_chars`` for every page.

    The host is taken from the address; pages without one share a template.
    Every row gives a row, repeated ones too; an empty table gives an empty
    one. Other columns are left out.
    """
    spark = pages.sparkSession
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    placed = pages.select("page_id", "url", "html", F.coalesce(host, F.lit("")).alias("host"))
    path = scratch_path(spark, "templates")
    templates = learn_templates(placed, asides)
    templates.write.parquet(path)
    templates = spark.read.schema(templates.schema).parquet(path)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, template = None, Template()
        for batch in batches:
            texts = []
            for row, source in enumerate(batch["html"]):
                if (of_row := batch["host"][row].as_py()) != host:
                    host, wrapper = of_row, batch["wrapper"][row].as_py()
                    template = Template()
                    if wrapper is not None:
                        template = Template(wrapper, batch["content"][row].as_py(), frozenset(batch["texts"][row].as_py() or ()))
                texts.append(main_text(source.as_py(), template, asides))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    types = dict(placed.dtypes)
    joined = placed.join(templates, "host", "left").select("page_id", "url", "html", "host", "wrapper", "content", "texts")
    return joined.mapInArrow(extract, f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
