"""Main text from pages. All hand-written pages here are made up for the tests."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tarnworks.llm.arrays import RaggedArray, splitmix64
from tarnworks.llm.boilerplate import RepeatSettings
from tarnworks.llm.datasets import SCHEMAS, read_corpus
from tarnworks.llm.host_totals import COUNTS_SCHEMA, ShardCounts, aggregate_shard_counts
from tarnworks.llm.html_blocks import parse_blocks
from tarnworks.llm.html_extraction import extract_main_text
from tarnworks.llm.queries import page_texts
from tarnworks.llm.suffix_array import SuffixArray
from tests.comparing import assert_rows
from tests.llm.made_up import LONG_TEXT, generate_prose


def make_unlabelled_page(paragraphs, page_id):
    """Build a page with no semantic markup, so boilerplate can only be detected by repetition."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    menu = "".join(
        f"<div class=q>{item}</div>" for item in ("Start", "Shop", "Help", "About us")
    )
    return (
        f"<div class=a>{menu}</div><div class=b>{generate_prose(900 + (page_id % 3 if page_id else 9), 20)}</div>"
        f"<div class=c>{body}</div><div class=d>{generate_prose(901, 40)} Visitor {page_id}</div>"
    )


def pages_sharing(pages, length, window=1, breaks=()):
    tokens = RaggedArray.of(
        splitmix64(np.array(sum(pages, []), np.int64)), np.array(list(map(len, pages)))
    )
    suffix_array = SuffixArray(tokens, length, window, np.array(breaks, np.int64))
    return suffix_array.pages_sharing(suffix_array.page_counts).tolist()


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), min_size=1, max_size=5),
    st.integers(1, 7),
)
def test_suffix_array_matches_brute_force_search(pages, length):
    ngram_sets = [
        {tuple(page[start : start + length]) for start in range(len(page) - length + 1)}
        for page in pages
    ]

    def max_page_count(page, pos):
        covering_ngrams = (
            tuple(page[start : start + length])
            for start in range(max(pos - length + 1, 0), pos + 1)
        )
        return max(
            1,
            *(
                sum(ngram in ngram_set for ngram_set in ngram_sets)
                for ngram in covering_ngrams
            ),
        )

    assert pages_sharing(pages, length) == [
        max_page_count(page, n) for page in pages for n in range(len(page))
    ]


@given(st.lists(st.integers(0, 50), min_size=6, max_size=60))
def test_sparse_suffix_array_covers_whole_blocks_and_interior_of_long_repeats(repeat):
    pages = [[101, *repeat, 102], [103, 104, *repeat, 105]]
    size = len(repeat)
    as_block = pages_sharing(
        pages, 6, window=6, breaks=[1, size + 1, size + 4, 2 * size + 4]
    )
    assert as_block == [1, *[2] * size, 1, 1, 1, *[2] * size, 1]
    inside_block = pages_sharing(pages, 6, window=6)
    assert (
        set(inside_block[6 : size - 4]) <= {2}
        and inside_block[0] == inside_block[size + 1] == 1
    )


def test_detects_block_shared_by_two_pages_of_a_host_regardless_of_sharding(frame):
    def make_page(page_id):
        teaser = (
            generate_prose(700 + page_id, 20)
            if page_id >= 34
            else generate_prose(500 + page_id // 2, 20)
        )
        return f"<div class=c><p>{generate_prose(page_id, 60)}</div><div class=t>{teaser}</div>"

    pages = frame(
        SCHEMAS["pages"],
        *((n, f"http://a.example/{n}", make_page(n)) for n in range(40)),
    )
    expected = [
        (page_id, generate_prose(page_id, 60), int(page_id < 34))
        for page_id in range(40)
    ]
    for settings in (RepeatSettings(), RepeatSettings(shard_pages=1)):
        assert_rows(
            extract_main_text(pages, settings).select(
                "page_id", "text", "n_repeated_blocks"
            ),
            expected,
        )


def test_detects_repeated_notice_with_variable_middle_word(frame):
    def make_page(page_id):
        notice = f"{generate_prose(300 + page_id // 2, 8)} day{page_id} {generate_prose(400 + page_id // 2, 8)}"
        return f"<div class=c><p>{generate_prose(page_id, 60)}</div><div class=t>{notice}</div>"

    pages = frame(
        SCHEMAS["pages"],
        *((n, f"http://site{n // 2}.example/{n}", make_page(n)) for n in range(40)),
    )
    expected = [(page_id, generate_prose(page_id, 60), 1) for page_id in range(40)]
    assert_rows(
        extract_main_text(pages).select("page_id", "text", "n_repeated_blocks"),
        expected,
    )


def test_counts_and_totals_serialize_to_under_three_bytes_per_ngram(spark):
    shard_counts = ShardCounts(
        splitmix64(np.arange(20_000)), np.ones(20_000), buckets=2
    )
    counts_table = shard_counts.to_table(host=1, shard=1)
    totals_table = aggregate_shard_counts(
        spark.createDataFrame(counts_table, COUNTS_SCHEMA)
    ).toArrow()
    assert shard_counts.totals(totals_table).tolist() == [1] * 20_000
    assert counts_table.nbytes + totals_table.nbytes < 3 * 20_000


def test_pages_are_parsed_and_shuffled_once(spark, sample_dir, capsys):
    extracted = page_texts(spark, sample_dir)
    extracted.collect()
    extracted.explain()
    assert (
        capsys.readouterr().out.split("== Initial Plan ==")[0].count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize("repeats", [RepeatSettings(), RepeatSettings(shard_pages=30)])
def test_repeat_detection_removes_boilerplate_but_keeps_quotes_and_duplicates(
    frame, repeats, no_broadcast
):
    articles = [
        [generate_prose(n, 60), generate_prose(800, 30), generate_prose(100 + n, 10)]
        for n in range(90)
    ]
    articles[1] = articles[2]
    rows = [
        (n, f"https://Shop.example/{n}", make_unlabelled_page(article, n))
        for n, article in enumerate(articles)
    ]
    extracted = extract_main_text(frame(SCHEMAS["pages"], *rows), repeats)
    assert_rows(
        extracted.select("page_id", "text"), enumerate(map("\n".join, articles))
    )


def test_removes_unlabelled_comments_and_notices_but_keeps_sections(frame):
    def make_page_with_comments(page_id):
        comments = (
            f"<div class=y><b>user{n}</b><p>{generate_prose(50 * page_id + n, 15)}</div>"
            for n in range(page_id % 4)
        )
        article = f"<h1>Title {page_id}</h1><p>{generate_prose(-page_id, 80)}<p class=n>{generate_prose(999, 12)}"
        return f"<div class=w>{article}</div><div class=x>{''.join(comments)}</div>"

    sections = [generate_prose(n, 60 - n) for n in range(3)]
    sectioned_page = f"<div class=i>{sections[0]}</div><div class=s>{sections[1]}</div><div class=s>{sections[2]}</div>"
    rows = [
        (page_id, "http://a.example/", make_page_with_comments(page_id))
        for page_id in range(1, 12)
    ]
    extracted = extract_main_text(
        frame(SCHEMAS["pages"], *rows, (0, "http://b.example/", sectioned_page))
    )
    expected = [
        "\n".join(sections),
        *(
            f"Title {page_id}\n{generate_prose(-page_id, 80)}"
            for page_id in range(1, 12)
        ),
    ]
    assert_rows(extracted.select("page_id", "text"), enumerate(expected))


def test_repeats_are_counted_per_host(frame):
    template = f"<p>{generate_prose(1, 30)}</p><p>%s</p>"
    urls = [
        "http://a.example/1",
        "http://a.example/2",
        "http://b.example/1",
        None,
        None,
    ]
    pages = frame(
        SCHEMAS["pages"],
        *(
            (n, url, template % generate_prose(10 + n, 20))
            for n, url in enumerate(urls)
        ),
    )
    expected = [
        (
            generate_prose(10 + n, 20)
            if n < 2
            else f"{generate_prose(1, 30)}\n{generate_prose(10 + n, 20)}"
        )
        for n in range(5)
    ]
    assert_rows(extract_main_text(pages).select("page_id", "text"), enumerate(expected))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a <b>b</b>c &amp;amp; &#233;&nbsp;\n d<p>e<br>f",
            ["a bc &amp; é d", "e", "f"],
        ),
        (
            '<script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no --><p title="a>b">1 < 2</p><!-- open',
            ["1 < 2"],
        ),
        (
            "<header>site</header><nav>menu</nav><form>search</form><p>text<button>Like</button></p>",
            ["text"],
        ),
        (
            '<div class="top-ad">buy</div><div id=comments><article>reply</article></div><p hidden>x</p>',
            [],
        ),
        (
            '<body class="sidebar"><form><div class="has-sidebar"><main><header>title</header>a',
            ["title", "a"],
        ),
        (
            '<ul><li><a href="/">Home</a> | <a href="/b">B</a><li>see <a href="/c">this</a></ul>',
            ["see this"],
        ),
        ("<div>" * 5000 + "deep</span></div><p <", ["deep"]),
    ],
    ids=range(7),
)
def test_parses_markup_leniently(page, expected):
    assert [
        block.text for block in parse_blocks(page) if not block.furniture
    ] == expected


def test_handles_edge_case_rows(frame):
    duplicate = (4, "http://a.example/", f"<p>{generate_prose(1, 40)}</p>")
    rows = [
        (1, None, None),
        (None, "no url", ""),
        (3, "http://a.example/", f"<p>{LONG_TEXT}"),
        duplicate,
        duplicate,
    ]
    pages = frame(SCHEMAS["pages"], *rows).withColumns({"text": lit(0), "host": lit(0)})
    texts = [
        "",
        "",
        " ".join(LONG_TEXT.split()),
        generate_prose(1, 40),
        generate_prose(1, 40),
    ]
    expected = [
        (*row[:2], text, len(text)) for row, text in zip(rows, texts, strict=True)
    ]
    assert_rows(
        extract_main_text(pages).select("page_id", "url", "text", "n_chars"), expected
    )
    assert extract_main_text(pages.limit(0)).count() == 0


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (row.page_id, extract_article(row.html))
        for row in read_corpus(spark, sample_dir, "pages").collect()
    ]
    assert_rows(page_texts(spark, sample_dir).select("page_id", "text"), expected)
