"""Main text of web pages. All pages here are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

from chargegrid.llm.dom import read_page
from chargegrid.llm.page_text import Node, extract_text, match, merge, read_layout, slots_of
from pyspark.sql import functions as F
from tests.llm.samples import sentence


def _texts(spark, rows):
    """``rows`` of (url, html), numbered from 0, with columns whose names the operator uses inside."""
    frame = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "page_id long, url string, html string")
    frame = frame.withColumns({name: F.lit("x") for name in ("host", "layout", "slots", "title", "text", "n_chars")})
    found = extract_text(frame).collect()
    assert all(row.n_chars == len(row.text) for row in found)
    assert sorted((row.page_id, row.url) for row in found) == [(k, url) for k, (url, _) in enumerate(rows)]
    return [row.text for row in sorted(found, key=lambda row: row.page_id)]


def test_marked_pages_keep_their_article_only(spark):
    rng = random.Random(1)
    rows, expected = [], []
    for k in range(12):
        title, *parts = [sentence(rng, rng.randint(3, 30)) for _ in range(4)]
        rows.append((
            f"https://News.example.com/{k}?a=b",
            f"""<!doctype html><title>{title}</title><style>p {{}}</style><body class="has-sidebar">
            <header><a href=/>Home</a> {sentence(rng, 5)}</header><nav><ul><li><a href=x>{sentence(rng, 2)}</a></ul></nav>
            <div class="cookieNotice">{sentence(rng, 9)}</div>
            <div class="page with-sidebar"><article><header class=entry-header><h1>{title}</h1></header>
            <p>{parts[0]} &lt;b&gt;&nbsp;&amp;&#233;\n\t <b>bold</b>er<br>line<p>{parts[1]}<script>var a = "</p><p>no";</script>
            <p>Subscribe to our letter for more of this!</p><div class=ad-slot>{sentence(rng, 9)}</div><ul><li>{parts[2]}</ul>
            <form><label>Name</label><button>Send</button></form></article>
            <section id=comments><article><p>{sentence(rng, 40)}</p></article></section></div>
            <aside><p>{sentence(rng, 20)}</aside><footer>{sentence(rng, 9)}</footer>""",
        ))
        expected.append("\n\n".join([title, f"{parts[0]} <b> &é bolder line", parts[1], parts[2]]))
    assert _texts(spark, rows) == expected


def test_pages_without_marks_keep_what_varies(spark):
    rng = random.Random(2)
    rows, expected = [], []
    for k in range(10):
        body = [sentence(rng, 20) for _ in range(1 + k % 3)]
        extra = "<ul><li><a href=1>More of this</a><li><a href=2>And that</a></ul>" if k % 2 else ""
        rows.append((
            f"http://old.example.org/{k}",
            f"<title>{k}</title><div>The Old Paper, since 1901</div>{extra}<div><p>{'<p>'.join(body)}</div><div>All rights reserved</div>",
        ))
        expected.append("\n\n".join(body))
    assert _texts(spark, rows) == expected


def test_copies_are_no_template(spark):
    copy = "<title>One</title><article><h1>One</h1><p>The same story again.</p></article>"
    rows = [("http://a.example.com/", copy)] * 30 + [("http://a.example.com/2", "<title>Two</title><article>Another</article>")]
    assert _texts(spark, rows) == ["One\n\nThe same story again."] * 30 + ["Another"]


def test_odd_pages(spark):
    long = "word " * 300_000
    pages = {
        None: "",
        "": "",
        "  \n ": "",
        "no markup at all": "no markup at all",
        "<p>open <b>ended": "open ended",
        "a < b &amp; c": "a < b & c",
        "<nav>menu</nav>": "",
        "<script>x</script>": "",
        f"<p>{long}</p>": long.strip(),
        "<div>" * 3000 + "deep": "deep",
        "<select><option>1<article>x</article>": "",
        "<div><button>never closed</div><p>after</p>": "after",
        "<div class='post with-sidebar'>text</div><div class='sidebar'>other</div>": "text",
    }
    hosts = [None, "", "not a url", *(f"http://h{k}.example.com" for k in range(len(pages)))]
    assert _texts(spark, list(zip(hosts, pages, strict=False))) == list(pages.values())[: len(hosts)]
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_text(empty).count() == 0


def _tree(rng, depth=0):
    return Node(rng.choice("ab") if depth else "r", [_tree(rng, depth + 1) for _ in range(rng.randint(0, 3 if depth < 2 else 0))])


def _largest(a, b):
    """The size of the largest match, by trying all ways to pair children in order."""
    best = 0
    for n in range(1, min(len(a.children), len(b.children)) + 1):
        for ours in combinations(a.children, n):
            for theirs in combinations(b.children, n):
                if all(x.label == y.label for x, y in zip(ours, theirs, strict=True)):
                    best = max(best, sum(map(_largest, ours, theirs)))
    return 1 + best


def test_tree_matching_is_the_largest_and_a_merged_tree_holds_all():
    rng = random.Random(3)
    for _ in range(100):
        trees = [_tree(rng) for _ in range(4)]
        assert match(trees[0], trees[1])[0] == _largest(trees[0], trees[1])
        wrapper = read_layout(trees[0].write())
        for tree in trees[1:]:
            merge(wrapper, tree)
        labels = [node.label for node in wrapper.walk()]
        for tree in trees:
            slots = slots_of(wrapper, tree)
            assert [labels[slot] for slot in slots] == [node.label for node in tree.walk()]
            assert slots == sorted(set(slots))


def test_long_runs_of_equal_containers_share_a_place():
    some, more = (read_page("<ul>" + "<li><div>a</div>" * n + "</ul><p>b") for n in (5, 7))
    assert some.layout == more.layout
    assert more.containers == [2, 3, 4, 5, 6, 6, 6, 0]
