"""Tests for article extraction from HTML. All pages are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import extraction
from patronage.llm.articles import extract_article_blocks, infer_wrapper
from patronage.llm.extraction import extract_articles
from patronage.llm.markup import tokenize
from patronage.support.small import create_small_df
from tests.compare import assert_same_rows
from tests.llm.samples import generate_text, with_conflicting_columns, words

LAYOUTS = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><script>var t = "</p>";</script></head><body>
        <header><h1>The site</h1></header><nav>{menu}</nav><!-- ad --><div class="ad">{advert}</div>
        <main><article><header><h1>{title}</h1></header>{paragraphs}<div class="share-box">{advert}</div>
        <form><p>{advert}</p></form><section id="comments">{comments}</section></article></main>
        <aside><article><p>{advert}</p></article></aside><footer>{advert}</footer>""",
    "named": """<div class="page sidebar-layout"><div class="topMenu">{menu}</div><div id="cookie_bar">{advert}</div>
        <div class="post post-{number}"><h1>{title}</h1><div class="text">{paragraphs}</div></div>
        <div class="sidebar"><p>{advert}</p></div><div class="comment-list">{comments}</div></div>""",
    "unnamed": """<div class="a">{menu}</div><div class="b">{notice}</div><div class="c">{advert}</div>
        <div class="d"><h1>{title}</h1>{paragraphs}<div class="e">Thank you for reading</div>{menu}</div>
        <div class="f">{comments}</div><div class="g">{advert}</div>""",
    "table": """<form><table><tr><td class="l">{menu}<td class="m"><h1>{title}</h1>{paragraphs}
        <td class="r">{advert}<tr><td>{notice}</table></form>""",
}


def make_page(layout, page_id):
    """Return a page's HTML and its expected article blocks."""
    blocks = [
        generate_text(6, page_id),
        *[generate_text(40, (page_id, i)) for i in range(1 + page_id % 5)],
    ]
    comments = [
        f"<div><h4>{name}</h4><p>{generate_text(60, name)}</p></div>"
        for name in words(page_id % 7, -page_id)
    ]
    html = LAYOUTS[layout].format(
        number=page_id,
        title=blocks[0],
        paragraphs="".join(f"<p>{block}" for block in blocks[1:]),
        menu="<ul>"
        + "".join(
            f"<li><a href='/{word}'>{word}</a>"
            for word in words(3 + page_id % 4, page_id)
        )
        + "</ul>",
        advert=generate_text(15, f"advert {page_id}"),
        notice=generate_text(300, "notice"),
        comments="".join(comments),
    )
    return html, blocks


def extracted(*pages):
    return extract_article_blocks([tokenize(html) for html in pages])


def infer_wrapper_string(*pages):
    return (
        str(infer_wrapper([tokenize(html) for html in pages])[0])
        .removeprefix("<body>")
        .removesuffix("</>")
    )


def test_mismatches_become_slots_optional_groups_and_repeated_groups():
    first = "<h1>Books</h1><p>by Ann</p><ul><li>A</ul>"
    second = "<h1>Books</h1><ul><li>B<li>C</ul><div>End</div>"
    assert (
        infer_wrapper_string(first) == "<h1>'Books'</><p>'by Ann'</><ul><li>'A'</></>"
    )
    assert (
        infer_wrapper_string(first, second)
        == "<h1>'Books'</>(<p>'by Ann'</>)?<ul>(<li>#text</>)+</>(<div>'End'</>)?"
    )


def test_infers_nested_repeated_groups():
    pages = "<h2>a</h2><p>b<p>c<h2>d</h2><p>e", "<h2>f</h2><p>g", ""
    assert infer_wrapper_string(*pages[:2]) == "(<h2>#text</>(<p>#text</>)+)+"
    assert infer_wrapper_string(*pages) == "(<h2>#text</>(<p>#text</>)+)*"


@pytest.mark.parametrize("layouts", [[name] for name in LAYOUTS] + [list(LAYOUTS)])
def test_extracts_article_without_boilerplate(layouts):
    pages, articles = zip(
        *[make_page(layout, page_id) for page_id in range(12) for layout in layouts]
    )
    assert extracted(*pages) == list(articles)


def test_detecting_boilerplate_notice_requires_multiple_pages():
    html, blocks = make_page("unnamed", 1)
    assert (
        extracted(html)
        != [blocks]
        == extracted(*[make_page("unnamed", page_id)[0] for page_id in range(1, 6)])[:1]
    )


def test_duplicate_articles_are_not_treated_as_boilerplate():
    pages = [
        f"<div>{page_id}</div><article><h1>Same</h1><p>Same text</p></article>"
        for page_id in range(9)
    ]
    assert extracted(*pages) == [["Same", "Same text"]] * 9


def test_handles_character_references_whitespace_and_malformed_html():
    html = """<ARTICLE><h1> A &amp; B &amp</h1><p><b>one<br><p title="a > b">t<i>w</i>o\n\t&lt;p&gt; &#233;&#x41; 1 < 2
        </p></span>loose <a href=x>link</a><br>on<br> <br>next<style>p{}</style><p hidden>no<p>&amp;lt;<p>cut <a hr"""
    assert extracted(html) == [
        ["A & B &", "one", "two <p> éA 1 < 2", "loose link on", "next", "&lt;", "cut"]
    ]


def test_replaces_invalid_character_references():
    assert extracted(f"<p>a&#{'9' * 5_000};b&#xD800;") == [["a\ufffdb\ufffd"]]


def test_preserves_deeply_nested_text():
    assert extracted("<article>" + "<div>x" * 3_000) == [["x"] * 3_000]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [
                    *'<>/ x"=',
                    *"<p> <div> </div> <li> <h1> <main> <article> <nav>".split(),
                ]
            )
        )
    )
)
def test_arbitrary_markup_yields_non_empty_normalized_blocks(pages):
    for blocks in extracted(*map("".join, pages)):
        assert all(block and block == " ".join(block.split()) for block in blocks)


@pytest.mark.parametrize("max_bytes", [1, 12_000])
def test_oversized_cohort_shares_one_wrapper(monkeypatch, max_bytes):
    monkeypatch.setattr(extraction, "MAX_COHORT_BYTES", max_bytes)
    pages, articles = zip(
        *[make_page(layout, page_id) for page_id in range(12) for layout in LAYOUTS]
    )
    ids = range(len(pages))
    tokens = extraction._tokenize_and_compress(pa.array(pages, pa.binary()))
    cohort = pa.record_batch(
        {
            "page_id": ids,
            "url": list(map(str, ids)),
            "tokens": tokens,
            "cohort": [0] * len(ids),
        }
    )
    texts = pa.Table.from_batches(extraction._extract_partition([cohort]))[
        "text"
    ].to_pylist()
    assert texts == ["\n\n".join(blocks) for blocks in articles]


def test_handles_multiple_hosts_cohorts_and_edge_case_pages(spark, as_if_huge):
    rows, expected = [], []

    def add_page(page_id, url, html, blocks):
        rows.append((page_id, url, html))
        expected.append((page_id, url, "\n\n".join(blocks), len("\n\n".join(blocks))))

    for i in range(200):
        layout = "unnamed" if i < 140 else list(LAYOUTS)[i % 4]
        add_page(i, f"https://{layout}.example.org/{i}?a=b", *make_page(layout, i))
    long_article = [f"{i} 🙂" for i in range(30_000)]
    add_page(
        300, "example.com", "<article><p>" + "<p>".join(long_article), long_article
    )
    add_page(301, None, None, [])
    add_page(302, "", "<nav>menu</nav><article></article><div>advert</div>", [])
    for _ in range(2):
        add_page(None, None, "plain  text", ["plain text"])
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )
    assert_same_rows(extract_articles(pages_df, pages_per_wrapper=40), expected)
    assert extract_articles(pages_df.limit(0)).collect() == []
