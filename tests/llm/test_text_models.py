"""Tokenizers, quality score, mixing and page text against libraries and plain versions."""

from __future__ import annotations

import base64
import os
import random
import re

import pytest
import tiktoken
from tokenizers import Tokenizer, models

from seasonkit.llm.byte_bpe import SPLIT, ByteBpe
from seasonkit.llm.main_text import extract_main_text
from seasonkit.llm.queries import document_quality
from seasonkit.llm.source_mixing import mix_sources, share_budget
from seasonkit.llm.token_counts import SPACE, UnigramCounter

TEXTS = ["", " ", "Hello  world's 123 tests!\n\n  x", "éà ü 日本語 🙂🙂", "a" * 3000, "ab" * 700 + "!?" * 500, "\x00  <|endoftext|>"]


def test_byte_bpe_equals_tiktoken():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    bpe, rng = ByteBpe(ranks), random.Random(1)
    for text in [*TEXTS, *("".join(rng.choices("abcdehilnorst  é1!", k=200)) for _ in range(100)), "".join(rng.choices("etaoins", k=4000))]:
        ids = bpe.encode(text)
        assert list(memoryview(ids).cast("I")) == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


@pytest.mark.parametrize("seed", range(4))
def test_unigram_counts_equal_library(seed):
    rng = random.Random(seed)
    pieces = {SPACE: -3.0, **{c: -float(rng.randint(2, 5)) for c in "abc"}}
    for _ in range(40):  # whole scores, so that ties are common
        piece = rng.choice(["", SPACE]) + "".join(rng.choices("abc", k=rng.randint(1, 5)))
        pieces[piece] = -float(rng.randint(2, 12))
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], unk_id=0, byte_fallback=False))
    counter = UnigramCounter([("<unk>", 0.0), *pieces.items()], byte_pieces=False)
    for _ in range(200):
        text = SPACE + "".join(rng.choices(f"aabbcc{SPACE}x", k=rng.randint(1, 40)))
        assert counter.count(text) == len(library.encode(text).ids), text


def test_quality_score_on_held_out_labels(spark, sf001):
    scored = document_quality(spark, sf001).filter("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    rows = scored.select("quality", "predicted").collect()
    assert sum(r.quality == r.predicted for r in rows) >= 0.95 * len(rows) > 0


def test_shortages_go_to_siblings_first():
    capacity = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    assert share_budget(200, capacity, {}) == pytest.approx({("a", "x"): 10, ("a", "y"): 90, ("b", "z"): 100})
    assert share_budget(1800, capacity, {}) == pytest.approx({("a", "x"): 10, ("a", "y"): 890, ("b", "z"): 900})
    assert sum(share_budget(9999, capacity, {}).values()) == pytest.approx(2010)


def test_mixture_meets_budgets(spark):
    rows = [(i, " ".join(["w"] * (i % 9 + 1)), "en" if i % 4 else None, "big" if i % 10 else "small") for i in range(2000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    chosen = mix_sources(documents, ["lang", "source"], {("en",): 2}, budget_share=0.5).toPandas()
    total = sum(i % 9 + 1 for i in range(2000))
    assert abs(chosen.n_tokens.sum() - total / 2) < 50
    assert abs(chosen[chosen.lang == "en"].n_tokens.sum() - total / 3) < 30
    assert not chosen.duplicated(["doc_id", "epoch"]).any()
    assert mix_sources(documents.limit(0), ["lang", "source"], {}).count() == 0


def test_mixture_keeps_sources_with_odd_names(spark):
    names = ["a\x1fb", "\x7f", 'q"\\/', "\u2028é🙂", "\t\n", "", None]
    documents = spark.createDataFrame([(i, "some words", name) for i, name in enumerate(names)], "doc_id long, text string, source string")
    chosen = mix_sources(documents, ["source"], {}, max_epochs=1).collect()
    assert {r.doc_id: r.source for r in chosen} == dict(enumerate(names))


def test_main_text(spark):
    """Made-up pages with the usual surroundings of an article."""
    page = (
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>'
        '<div class="cookie-notice">Accept</div><article><h1>Title {0}</h1><p>One &amp;\n two<br>three<p>Four <b>{0}</b></p></article>'
        '<div id="comments"><p>Nice!</p></div><aside>More</aside><footer>&copy; x</footer></body></html>'
    )
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(12)] + [(12, None, page.format(12)), (13, "x", None), (14, "y", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got == {**{i: f"Title {i}\nOne & two three\nFour {i}" for i in range(13)}, 13: "", 14: ""}
    assert extract_main_text(pages.limit(0)).count() == 0


def main_texts(spark, pages):
    """The main text of each page, all of one host."""
    rows = [(i, f"https://a.example/{i}", page) for i, page in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in extract_main_text(frame).orderBy("page_id").collect()]


@pytest.mark.parametrize("n", [2, 9, 10, 30])
def test_main_text_keeps_what_every_article_has(spark, n):
    page = "<body><nav>Menu</nav><article><h1>Dish {0}</h1><h2>Ingredients</h2><p>Take {0} eggs.</p><div>Serve hot.</div></article></body>"
    assert main_texts(spark, [page.format(i) for i in range(n)]) == [f"Dish {i}\nIngredients\nTake {i} eggs.\nServe hot." for i in range(n)]


def test_main_text_finds_the_template_beside_names_of_single_pages(spark):
    """Ids and classes that only one page has don't hide what the pages share."""
    page = (
        '<body class="post-{0}"><div id="top-{0}">My site</div><div class="text {0}"><h2 id="about-{0}">About {0}</h2><p id="{0}">Text of {0}.</p></div>'
        '<div id="end-{0}">All rights reserved</div></body>'
    )
    names = ["apples", "pears", "plums", "figs"]
    assert main_texts(spark, [page.format(x) for x in names]) == [f"About {x}\nText of {x}." for x in names]


@pytest.mark.parametrize("n", [1, 12])
@pytest.mark.parametrize(
    "page",
    [
        "<h1>Title {0}</h1><div class=content><p>{1}</p></div>",
        "<div>Lead {0}</div><div class=content><p>{1}</p><p>{1}</p></div><div>Second part {0}</div>",
        "<div><p>{1}</p></div><article>Note {0}</article>",
        "<div><h2>Steps</h2><div><p>{1}</p><p>End {0}</p></div></div>",
    ],
)
def test_main_text_keeps_all_parts_of_an_article(spark, page, n):
    """Text beside the largest element stays; what all pages have around it goes."""
    pages = [page.format(i, f"Long text {i}. " * 20) for i in range(n)]
    around = "<body><div>My site</div>{}<div><ul><li>Imprint</ul></div></body>" if n > 1 else "<body>{}</body>"
    want = [re.sub(r"(<[^>]*>)+", "\n", x).replace(" \n", "\n").strip() for x in pages]
    assert main_texts(spark, [around.format(x) for x in pages]) == want


def test_main_text_of_near_copies(spark):
    page = "<body><div>Printed on day {}</div><div><p>The same long text on both pages.</p></div></body>"
    assert main_texts(spark, [page.format(i) for i in range(2)]) == [f"Printed on day {i}\nThe same long text on both pages." for i in range(2)]


@pytest.mark.parametrize(
    ("page", "want"),
    [
        ('<article><div class="post-header"><h1>Title {0}</h1></div><div class="notice">Note {0}</div><p>Text {0}</p></article>', "Title {0}|Note {0}|Text {0}"),
        ('<div class="elementor-widget"><h1>Title {0}</h1></div><div class="elementor-widget"><p>Text {0}</p></div>', "Title {0}|Text {0}"),
        ('<div class="page comments-open"><h1>Title {0}</h1><h2 id="search-trees">Trees</h2><p>Text {0}</p></div>', "Title {0}|Trees|Text {0}"),
        ('<form id="page"><p>A text {0}</p></form><div class="related"><a href="/x">Other text {0}</a></div>', "A text {0}"),
        ('<article><p>Text {0}</p><div class="share-bar">Send {0}</div><div id="comments"><p>Nice {0}!</p></div></article>', "Text {0}"),
    ],
)
@pytest.mark.parametrize("n", [1, 12])
def test_main_text_judges_names_by_the_text(spark, page, want, n):
    pages = [f"<body>{page.format(i)}</body>" for i in range(n)]
    assert main_texts(spark, pages) == [want.format(i).replace("|", "\n") for i in range(n)]
