"""Tests for boilerplate removal with site style trees. All pages here are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_records, read_table_records
from tests.llm.corpus import preserves_conflicting_columns, prose, table
from tramlake.llm import queries
from tramlake.llm.dom import Page
from tramlake.llm.style_tree import extract_main_text, merge_style_trees

MENU = "".join(f'<a href="/{word}">{word}</a> ' for word in prose(0, 6).split())
LEGAL = prose(1, 150)
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>"
        "</header>{body}<div class=share-bar>{teaser}</div></article><section id=comments>"
        "<article>{comment}</article></section></main><aside>{teaser}</aside><footer>{legal}"
    ),
    "nameless": (
        "<div>{menu}</div><div>We use cookies since {number}</div><div><h1>{title}</h1>{body}</div>"
        "<div><a href=/>{teaser}</a></div><div><p>{legal}</p></div>"
    ),
    "opaque": (
        "<form><div class=xa>{legal}</div><div class='xb has-sidebar'><div class=xc>"
        "<h1>{title}</h1>"
        "<div class=xd>{body}</div><p class=xe>Tell your friends</p></div><div class=xf><div>"
        "{comment}</div></div></div></form>"
    ),
    "flat": "<ul><li><a href=/>{teaser}</a></ul><h1>{title}</h1>{body}<p>{menu}",
    "blog": (
        "<div class=site-header>{teaser}</div><div class='post tag-social'><div class=post-header>"
        "<h2>{title}</h2></div><div class=entry>{body}</div></div><div class=commentList>{comment}"
    ),
    "tables": (
        "<table><tr><td>{menu}<td><h2>{title}</h2>{body}<td>Buy now<tr><td>{legal}</table>"
        "<div hidden>{teaser}</div>"
    ),
}


def page(layout, page_number):
    title, *paragraphs = (
        prose(100 * page_number + n + 10, 5 + 20 * n)
        for n in range(2 + page_number % 4)
    )
    html = LAYOUTS[layout].format(
        menu=MENU,
        legal=LEGAL,
        number=page_number,
        title=title,
        body="".join(f"<p>{paragraph}" for paragraph in [*paragraphs, "The end."]),
        teaser=prose(5000 + page_number, 8),
        comment=prose(6000 + page_number, 25),
    )
    return (
        f"https://{layout}.example/{page_number}",
        html,
        " ".join([title, *paragraphs, "The end."]),
    )


def blocks(html):
    return [block.text for block in Page(html, 0).blocks]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a<b>b</b>\n c<br>d<p>e", ["ab c d", "e"]),
        (
            "<script>x = '</p>'</script><style>p{}</style><!-- <p>no --><title>no</title>a",
            ["a"],
        ),
        (
            '<a title="1 > 0">x &lt; y &amp;amp; &#233;</a> 1 < 2',
            ["x < y &amp; é 1 < 2"],
        ),
        pytest.param(f"a&#{'9' * 5000};b", ["a\ufffdb"], id="endless character number"),
        ("</div></p>a</span>b<UL><LI>c<li>d</ul><p class='", ["ab", "c", "d"]),
    ],
)
def test_parsed_text_matches_browser_rendering(html, expected):
    assert blocks(html) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <div> </div> <td> <li> <nav> <b> </b> </a> x".split())
    )
)
def test_preserves_text_with_arbitrary_tag_nesting(tokens):
    assert "".join(blocks("".join(tokens))).replace(" ", "") == "x" * tokens.count("x")


def test_extracts_articles_from_every_layout(spark):
    pages = [
        page(layout, page_number) for layout in LAYOUTS for page_number in range(12)
    ]
    rows = collect_records(
        extract_main_text(table(spark, "pages", [(0, *row[:2]) for row in pages]))
    )
    assert {row["url"]: row["text"] for row in rows} == {
        url: text for url, _, text in pages
    }
    assert preserves_conflicting_columns(rows)


def test_removes_boilerplate_from_rare_layouts_on_large_host(spark):
    pages = [page("nameless", page_number)[1:] for page_number in range(12)]
    pages += [(f"<div class=xa>{MENU}</div><div class=xb>{prose(7)}</div>", prose(7))]
    pages += [
        (
            f"<h1 class=xc>Copied</h1><div class=xd>{prose(8)}</div>",
            f"Copied {prose(8)}",
        )
    ] * 2
    pages += [
        (f"<article>{prose(seed)}</article>", prose(seed))
        for seed in range(9000, 10_300)
    ]
    rows = [
        (page_id, "https://large.example/", html)
        for page_id, (html, _) in enumerate(pages)
    ]
    extracted = collect_records(extract_main_text(table(spark, "pages", rows)))
    mismatched_ids = sorted(
        row["page_id"] for row in extracted if row["text"] != pages[row["page_id"]][1]
    )
    assert len(extracted) == len(pages) and mismatched_ids == []


def test_entropy_distinguishes_template_from_content(spark):
    bodies = [f"<div>same</div><div>{prose(n)}{'<p>' * n}" for n in range(3)]
    rows = [(None, "http://A.example:80/", html) for html in bodies]
    tree_df = merge_style_trees(table(spark, "pages", rows))
    assert_same_rows(
        tree_df.filter("depth = 1").select("styles", "presentation"),
        [(1, 0.0), (3, 1.0)],
    )
    repeated_text_score = 1 - 0.792481250360578
    assert_same_rows(
        tree_df.filter("depth = 2").select("content"), [(repeated_text_score,), (1.0,)]
    )


def test_extracts_expected_text_from_edge_case_pages(spark):
    long_text = prose(2, 200_000)
    cases = [
        ("http://odd.example/", None, ""),
        ("http://odd.example/", "", ""),
        ("http://odd.example/", "<nav>menu</nav><footer>legal</footer>", ""),
        (None, "<nav>menu</nav><p>alone", "alone"),
        ("not a url", f"<p>{long_text}</p>", long_text),
        ("http://deep.example/", "<div>" * 3000 + "deep", "deep"),
        *[
            (
                "http://copies.example/",
                "<div>Menu</div><article>story</article>",
                "story",
            )
        ]
        * 9,
    ]
    extracted_df = extract_main_text(
        table(spark, "pages", [(None, *case[:2]) for case in cases])
    )
    assert_same_rows(
        extracted_df.select("url", "text"), [(url, text) for url, _, text in cases]
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for row in read_table_records(sample_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", row["html"])[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)
