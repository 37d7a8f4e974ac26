"""Page templates: tree matching against its definition, content without any list of names, and names that are topics."""

import html
import random
import re

import pytest

from mercator.llm import pages

NO_NAMES = pages.Asides(frozenset(), frozenset(), frozenset(), frozenset())
SCHEMA = "page_id long, url string, html string, host string, texts string"


def _random_shape(rng, size):
    """Nodes under random earlier ones, written in the order in which shapes are."""
    lines, todo = ["-1 "], [0]
    while todo and len(lines) < size:
        node = todo.pop(0)
        for _ in range(rng.randint(1, 3)):
            todo.append(len(lines))
            lines.append(f"{node} {rng.choice('ab')}")
    return "\n".join(lines)


def _most_matches(a, b):
    """The definition of simple tree matching, on trees as (label, children)."""
    if a[0] != b[0]:
        return 0
    best = [[0] * (len(b[1]) + 1) for _ in range(len(a[1]) + 1)]
    for i, x in enumerate(a[1], 1):
        for j, y in enumerate(b[1], 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + _most_matches(x, y))
    return 1 + best[-1][-1]


def _tree(shape):
    parents, labels = pages.read_shape(shape)
    nodes = [(label, []) for label in labels]
    for node, parent in enumerate(parents[1:], 1):
        nodes[parent][1].append(nodes[node])
    return nodes[0]


def test_tree_matching_finds_the_most_matches():
    rng = random.Random(4)
    for _ in range(300):
        shape, wrapper = _random_shape(rng, rng.randint(1, 14)), _random_shape(rng, rng.randint(1, 14))
        aligned = pages.match_trees(shape, wrapper)
        used = [node for node in aligned if node >= 0]
        (parents, labels), (other_parents, other_labels) = pages.read_shape(shape), pages.read_shape(wrapper)
        for node, match in enumerate(aligned[1:], 1):
            assert match < 0 or (labels[node] == other_labels[match] and aligned[parents[node]] == other_parents[match])
        assert len(set(used)) == len(used) == _most_matches(_tree(shape), _tree(wrapper))


def test_equal_neighbours_are_one_node():
    shape, nodes = pages.fold_page(pages.read_page("<ul><li><p>a</p></li><li><p>b</p></li><li>c</li></ul>"))
    assert pages.read_shape(shape)[1] == ["", "ul", "li", "li", "p"]
    assert nodes == [0, 1, 2, 4, 2, 4, 3]


@pytest.mark.parametrize("asides", [pages.Asides(), NO_NAMES])
def test_given_pages_give_exactly_their_article(spark, data_root, asides):
    table = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")

    def article(source):
        inner = re.search("<article>(.*?)</article>", source or "<article></article>", re.DOTALL)[1]
        blocks = re.split(r"</?(?:p|h1)\b[^>]*>", inner.replace("<br>", " "))
        words = (" ".join(html.unescape(re.sub("<!--.*?-->|<[^>]+>", "", block, flags=re.DOTALL)).split()) for block in blocks)
        return "\n\n".join(filter(None, words))

    expected = {row.page_id: article(row.html) for row in table.collect()}
    # Template needs three different pages of a host; without lists of names the others keep all their text.
    few = table.groupBy(pages.F.regexp_extract("url", "://([^/?#]*)", 1).alias("host")).count().where("count < 4")
    small = {row.host for row in few.collect()} if asides is NO_NAMES else set()
    found = [row for row in pages.extract_main_text(table, asides).collect() if not any(host in (row.url or "") for host in small)]
    assert found and all(row.text == expected[row.page_id] for row in found)


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ('<h2 id="related-work">Related work</h2><p>One', "Related work\n\nOne"),
        ('<h2 id="search-algorithms">Searching</h2><p>One', "Searching\n\nOne"),
        ('<section class="notice-of-meeting"><p>We meet.</section>', "We meet."),
        ('<p>See <a title="the hidden cost">this page</a>.', "See this page."),
        ('<p>One<div class="cookie-banner">Yes?</div><div id="related-posts">Two</div><p hidden>Three', "One"),
        ('<div class="ad-slot-1">Buy</div><div style="display: none">x</div><p>One', "One"),
    ],
)
def test_names_of_topics_are_no_asides(source, text):
    assert pages.main_text(source) == text


def test_wrapper_finds_content_without_names_where_parts_are_missing(spark):
    rows = []
    for i in range(12):
        ad = f"<div>Offer {i}</div>" if i % 3 else ""
        more = f"<blockquote><p>Quote {i}</p></blockquote>" if i % 4 == 0 else ""
        body = f"<main><h1>Title {i}</h1><div>By {i}</div><p>{f'words {i} ' * 30}</p>{more}<p>End {i}</p></main>"
        rows.append((i, "http://a.example/", f"<ul><li>Menu {i}<li>Same</ul>{ad}{body}<div>Seen {i} times</div>", "x", "y"))
    found = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, SCHEMA), NO_NAMES).collect()}
    for i in range(12):
        quote = f"Quote {i}\n\n" if i % 4 == 0 else ""
        assert found[i] == f"Title {i}\n\nBy {i}\n\n{f'words {i} ' * 30}".rstrip() + f"\n\n{quote}End {i}"


def test_odd_pages(spark):
    """Null, empty, very long, deep and repeated pages beside columns with clashing names; an empty table."""
    long, deep = "<p>word" * 50_000, "<div>" * 3000 + "deep"
    rows = [(1, None, None), (1, None, None), (2, "x", ""), (3, "http://a.example", long), (4, "http://a.example", deep)]
    table = spark.createDataFrame([(*row, "h", "t") for row in rows], SCHEMA)
    found = sorted((r.page_id, r.text, r.n_chars) for r in pages.extract_main_text(table).collect())
    assert found == [(1, "", 0), (1, "", 0), (2, "", 0), (3, "\n\n".join(["word"] * 50_000), 299_998), (4, "deep", 4)]
    assert pages.extract_main_text(table.limit(0)).count() == 0
