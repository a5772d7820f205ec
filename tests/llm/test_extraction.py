"""Tests for main text extraction from synthetic pages, with and without semantic markup."""

import re
from html import unescape
from random import Random

import pytest

from isopleth.llm import queries
from isopleth.llm.extraction import extract_main_text
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, html in collect_rows(
        queries.read_table(spark, sample_dir, "pages")
    ):
        fragments = re.split("<[^>]*>", re.search("(?s)<article>.*</article>", html)[0])
        text = "\n".join(
            filter(
                None, (" ".join(unescape(fragment).split()) for fragment in fragments)
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(
        queries.main_texts(spark, sample_dir).drop("n_boilerplate_chars"), expected
    )


@pytest.mark.parametrize("shard_bytes", [30_000, 2**22])
def test_detects_repeated_boilerplate_without_semantic_markup(table, shard_bytes):
    rng = Random(0)
    notice, quotation, *adverts = (
        generate_text(rng, n_words) for n_words in (20, 15, 9, 9)
    )
    menu = "".join(
        f"<div><a href='/{name}'>{name}</a></div>" for name in ("Home", "News", "Shop")
    )
    articles = [
        [generate_text(rng, 30), *[quotation] * (n % 9 == 0), "Yes."[: n % 2 * 4]]
        for n in range(150)
    ]
    articles += [articles[1]] * 3

    def render_page(n, paragraphs):
        body = "".join(f"<p>{text}" for text in paragraphs)
        return f"{menu}<div>{adverts[n % 2]}</div><div>{body}</div><div>{notice} #{n}</div>"

    rows = [
        (n, f"https://Site.example/{n}", render_page(n, text))
        for n, text in enumerate(articles)
    ]
    rows.append((-1, "https://other.example/", f"<div>{notice}</div>"))
    expected = [(n, "\n".join(filter(None, text))) for n, text in enumerate(articles)]
    actual_df = extract_main_text(table(PAGE_SCHEMA, rows), shard_bytes=shard_bytes)
    assert_rows_equal(actual_df.select("page_id", "text"), [*expected, (-1, notice)])


def test_removes_unmarked_comments_and_link_lists_but_keeps_all_sections(table):
    rng, rows, expected = Random(0), [], []
    for n in range(12):
        title, first, caption, second, teaser, *comments = (
            generate_text(rng, 20) for _ in range(9)
        )
        replies = "".join(f"<div class=c><p>{text}</p></div>" for text in comments)
        html = (
            f"<div class=x><a href=/{n}>{teaser}</a></div><div class=y><h1>{title}</h1>"
            f"<div class=s><p>{first} {first}</p><div>{caption}</div></div><div>Buy now</div>"
            f"<div class=s><p>{second}</p></div></div><div class=z><h3>Replies</h3>{replies}</div>"
        )
        rows.append((n, "//a.example", html))
        expected.append((n, f"{title}\n{first} {first}\n{caption}\n{second}"))
    assert_rows_equal(
        extract_main_text(table(PAGE_SCHEMA, rows)).select("page_id", "text"), expected
    )


def test_removes_site_wide_boilerplate_but_keeps_duplicated_articles(table):
    rng = Random(0)
    boilerplate = generate_text(rng, 12)
    article = generate_text(rng, 40)
    texts = [generate_text(rng, 40) for _ in range(9)]
    rows = [
        (n, "//a.example", f"<article><p>{text}<p>{boilerplate}")
        for n, text in enumerate(texts)
    ]
    rows += [
        (n, "//b.example", f"<p>{n}</p><article>{article}</article>") for n in range(9)
    ]
    actual_df = extract_main_text(table(PAGE_SCHEMA, rows)).select("page_id", "text")
    assert_rows_equal(actual_df, [*enumerate(texts), *enumerate([article] * 9)])


@pytest.mark.parametrize("sizes", [{}, {"shard_pages": 2}, {"shard_bytes": 500}])
def test_counts_repeated_blocks_per_host_regardless_of_sharding(table, sizes):
    rng = Random(0)
    advert, boilerplate, intro = (generate_text(rng, 12) for _ in range(3))
    rows, expected = [], []

    def add_page(host, html, text, n_boilerplate_chars):
        expected.append((len(rows), text, n_boilerplate_chars))
        rows.append((len(rows), f"//{host}.example/{len(rows)}", html))

    for n in range(30):
        text, rare_advert = generate_text(rng, 40), advert * (n < 2)
        add_page(
            "rare",
            f"<div>{rare_advert}</div><div><p>{text}</div>",
            text,
            len(rare_advert),
        )
        add_page("wide", f"<article><p>{text}<p>{boilerplate}", text, len(boilerplate))
    # Occurrences on other hosts or on pages with identical blocks do not count as repeats.
    add_page(
        "other", f"<div>{advert}</div><div><p>{text}</div>", f"{advert}\n{text}", 0
    )
    text = generate_text(rng, 40)
    for n in range(20):
        duplicate_html = f"<!-- {n // 2} --><div>{intro}</div><div><p>{text}</div>"
        add_page("wide", duplicate_html, f"{intro}\n{text}", 0)
    add_page("blank", None, "", 0)
    actual_df = extract_main_text(table(PAGE_SCHEMA, rows), **sizes)
    assert_rows_equal(
        actual_df.select("page_id", "text", "n_boilerplate_chars"), expected
    )


def test_keeps_short_title_preceded_by_many_tags(table):
    rows = [
        (n, "//a.example", "<div>" * 20 + f"<article><h1>T{n}</h1>x{n} y{n} z")
        for n in range(9)
    ]
    actual_df = extract_main_text(table(PAGE_SCHEMA, rows)).select("text")
    assert_rows_equal(actual_df, [(f"T{n}\nx{n} y{n} z",) for n in range(9)])


def test_handles_edge_case_rows_and_malformed_html(table):
    long_text = generate_text(Random(0), 200_000)
    cases = {
        None: "",
        "": "",
        "<nav>Only a menu</nav>": "",
        "1 < 2 &amp;&nbsp;3\t&gt; &#x1F30D;": "1 < 2 & 3 > 🌍",
        "<title>T</title><script>'</p>'</script><STYLE>p{}</STYLE>a": "a",
        "<!-- <p>x -->a<b>b</b><br>c": "ab\nc",
        "<p title='a>b'>kept<div hidden>no</div><form>no<input></form>": "kept",
        "<p>kept<p>too<a href='cut": "kept\ntoo",
        "<header>no</header><article><header><h1>A</h1>By me</header>B</article>": "A\nB",
        "<div class='has-sidebar'>Text<div id=userComments><article>First!</article></div>": "Text",
        "<div class=ad>never closed<article>Rescued</article><footer>no": "Rescued",
        "<p>beside</p><main><ul><li>one<li>two</ul><aside>no</aside></main>": "one\ntwo",
        "<div>" * 5000 + long_text: long_text,
    }
    rows = [(None, None, html) for html in cases] * 2
    actual_df = extract_main_text(
        with_conflicting_columns(table(PAGE_SCHEMA, rows))
    ).select("text", "n_chars")
    assert_rows_equal(actual_df, [(text, len(text)) for text in cases.values()] * 2)


def test_empty_input_returns_no_rows(table):
    assert collect_rows(extract_main_text(table(PAGE_SCHEMA, []))) == []
