"""Alignment of pages into wrappers, and page text that depends on it.  All pages are made up."""

from __future__ import annotations

import random
import time

import pytest

from seasonkit.llm.main_text import _tree, extract, page_blocks
from seasonkit.llm.wrappers import fixed_blocks, from_bytes, merge, to_bytes


def tree(page):
    return _tree(page_blocks(page))


def wrapper_of(pages):
    first, *others = map(tree, pages)
    for other in others:
        merge(first, other)
    return first


def drawn(part, pages):
    """A wrapper as a regular expression over elements: ``?`` optional, ``+`` repeated."""
    inner = " ".join(drawn(x, part.pages) for x in part.parts)
    mark = "+" * part.repeated + "?" * (part.pages < pages)
    return f"{part.name}({inner}){mark}" if inner else f"{part.name}{mark}"


def test_mismatches_become_optional_and_repeated_parts():
    pages = ["<div><h1>a</h1><p>x</p></div>", "<div><h1>b</h1><p>x</p><p>y</p><ul><li>1</ul></div>", "<div><h1>c</h1><ul><li>1<li>2</ul></div>"]
    assert drawn(wrapper_of(pages), 3) == "page(div(h1(#text) p(#text)+? ul(li(#text)+)?))"


def test_rounds_of_parts_become_a_group():
    steps = lambda n: "<div>" + "".join(f"<h2>Step {i}</h2><p>Do {i}.</p><p>Then {i}.</p>" for i in range(n)) + "</div>"
    assert drawn(wrapper_of([steps(3), steps(1), steps(5)]), 3) == "page(div(h2+p(h2(#text) p(#text)+)+))"


def test_merging_in_any_grouping_finds_the_same_template():
    rng = random.Random(5)
    pages = []
    for i in range(60):
        extra = rng.choice(["", "<div class=ad>Buy</div>", "<table><tr><td>1</table>"])
        body = "".join(f"<p>text {i} {j}</p>" for j in range(rng.randint(1, 6)))
        pages.append(f"<body><div>My site</div>{extra}<div><h1>Title {i}</h1>{body}</div><div><ul><li>Imprint<li>Help</ul></div></body>")
    whole = wrapper_of(pages)
    parts = [wrapper_of(pages[i::7]) for i in range(7)]
    rng.shuffle(parts)
    joined = from_bytes(to_bytes(parts[0]))
    for part in parts[1:]:
        merge(joined, from_bytes(to_bytes(part)))
    for page in pages:
        blocks = page_blocks(page)
        for wrapper in (whole, joined):
            assert {blocks[i].text for i in fixed_blocks(tree(page), wrapper)} == {"My site", "Imprint", "Help"}


def test_a_wrapper_stays_small():
    rng = random.Random(1)
    tags = ["div", "section", "ul", "table", "figure", "pre", "h2", "h3"]
    pages = ["<body>" + "".join(f"<{t}>{i} {j}</{t}>" for j, t in enumerate(rng.choices(tags, k=60))) + "</body>" for i in range(400)]
    assert len(to_bytes(wrapper_of(pages))) < 1_000_000


def test_odd_markup_is_read_in_linear_time():
    start = time.time()
    for page in ('<a title="' + "x' \"" * 1000, "<a " + '"' * 100_001, "<a" * 200_000, "<p>" * 50_000 + "x", '<a "' * 50_001 + ">", "<h2>a</h2><div>b</div>" * 5_000, "<div>x" * 5_000, "<!--" * 50_000 + "<p>"):
        extract(page, wrapper_of([page, page]) if len(page) < 200_000 else None)
    assert time.time() - start < 60


@pytest.mark.parametrize("n", [1, 12])
@pytest.mark.parametrize(
    ("inside", "stays"),
    [
        ('<div class="market-share">Shares of {0}</div>', True),
        ('<section id="ad-hoc-queries">Queries {0}</section>', True),
        ('<div class="cookie-notice">We use cookies</div>', False),
        ('<div class="newsletter-box">Get news {0}</div>', False),
        ('<div class="sidebar">See {0}</div>', False),
        ('<div class="related-links"><a href="/a">Other {0}</a></div>', False),
        ('<p class="advert">Buy {0}</p>', False),
        ('<div class="breadcrumbs"><a href="/">Home</a></div>', False),
        ('<ul class="menu"><li><a href="/x">Item {0}</a></ul>', False),
    ],
)
@pytest.mark.parametrize("around", ["article", "main"])
def test_parts_inside_the_article(around, inside, stays, n):
    page = f"<body><{around}><h1>Title {{0}}</h1>{inside}<p>A longer text about {{0}}, with some words.</p></{around}></body>"
    pages = [page.format(i) for i in range(n)]
    found = extract(pages[0], wrapper_of(pages)).split("\n")
    assert len(found) == 2 + stays and found[0] == "Title 0" and found[-1].startswith("A longer text")
