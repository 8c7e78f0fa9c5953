import html
import re
from collections import Counter

import pytest

from flowgauge.llm.main_text import extract_main_text, extract_article_text
from flowgauge.llm.queries import page_texts
from tests.llm.site_builder import SyntheticSite
from tests.llm.support import COLLIDING_COLUMNS, generate_text, table
from tests.support import collect_by_key, load_pandas

# Synthetic test pages.
PARAGRAPHS = [generate_text(seed, 60) for seed in range(3)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
COMMENTS = "".join(
    f'<div class="qe"><b>Ann</b><p>{generate_text(seed, 24)}</p></div>'
    for seed in (6, 7, 8)
)
LAYOUTS = {
    "landmarks": f"""<header><h2>Site</h2><nav><ul>{LINKS}</ul></nav></header><main><article><header><h1>Title</h1>
        </header>{BODY}<aside>{generate_text(5)}</aside><footer>Filed under news.</footer></article></main>
        <form><label>{generate_text(6)}</label></form><footer>{generate_text(7)}</footer>""",
    "named boxes": f"""<div id="cookieNotice">{generate_text(5)}</div><div class="wrap has-sidebar"><div class="post">
        <h1>Title</h1><div class="ad-slot">{generate_text(6, 20)}</div>{BODY}</div><div class="sidebar">{generate_text(7)}</div>""",
    "nameless boxes": f"""<div><ul>{LINKS}</ul></div><div><div><h1>Title</h1>{BODY}</div><div><p>Buy now, pay later.</p>
        <p>Our other sites</p></div></div><div>We use cookies, as all do. By staying, you agree.</div>""",
    "meaningless names": f"""<div class="qa"><p>{generate_text(5, 25)}</p></div><div class="qb"><h1>Title</h1>
        <div class="qc">{BODY}</div></div><div class="qd">{COMMENTS}</div>""",
    "long comments": f"""<article class="has-comments"><h1>Title</h1>{BODY}</article><section id="comments">
        {"".join(f"<article><p>{generate_text(seed, 300)}</p></article>" for seed in (5, 6, 7))}</section>""",
    "one big form": f'<form><div class="menu">Start | Help</div><div><h1><a href="/">Title</a></h1>{BODY}</div></form>',
    "layout table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{BODY}<tr><td class=foot>Imprint.</table>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_article_text(page).split("\n") == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize(
    ("naming", "least_exact"),
    [("tags", 1), ("words", 1), ("codes", 0.9), ("nothing", 0.9)],
)
def test_exact_match_rate_on_generated_layouts(naming, least_exact):
    """Without descriptive markup or a headline, a longer notice can outscore a single-paragraph article."""
    sites = [SyntheticSite(seed, naming) for seed in range(300)]
    assert sum(
        extract_article_text(site.html).split("\n") == site.blocks for site in sites
    ) >= least_exact * len(sites)


def test_removes_nested_comments_with_bylines_and_keeps_article_entries():
    def extract_blocks(label: str, intro: str) -> list[str]:
        entries = "".join(
            f"<div>{label}<p>{paragraph}</p></div>" for paragraph in PARAGRAPHS
        )
        return extract_article_text(
            f"<article><h1>Title</h1><p>{intro}</p><div>{entries}</div></article>"
        ).split("\n")

    labelled_blocks = [
        block for paragraph in PARAGRAPHS for block in ("Label", paragraph)
    ]
    assert extract_blocks('<a href="/ann">Label</a> wrote', generate_text(9)) == [
        "Title",
        generate_text(9),
    ]
    assert (
        extract_blocks("<b>Label</b>", generate_text(9))
        == extract_blocks("<h2>Label</h2>", generate_text(9))
        == ["Title", generate_text(9), *labelled_blocks]
    )
    assert extract_blocks("<time>Label</time>", "") == ["Title", *labelled_blocks]


def test_keeps_linked_paragraph_and_removes_comments_with_the_only_article_tag():
    comments = (
        f'<div class="comments"><article><p>{generate_text(5, 900)}</p></article></div>'
    )
    page = f'<div>{BODY}<p><a href="/source">Read the study.</a></p></div>{comments}'
    assert extract_article_text(page).split("\n") == [*PARAGRAPHS, "Read the study."]


def test_handles_block_elements_entities_and_malformed_html():
    page = """<script>var end = "</p>";</script><style>p{}</style><article><h2>A &amp; B&#33;</h2><!-- <p>no</p> -->
        <p><b>un<i>closed</i>,\n  bold<br><p>a <a href="/">link</a>&nbsp;in &lt;plain&gt; text<p hidden>unseen</p>
        <ul><li>one<li>two</ul><table><tr><td>1<td>2</table>tail &am<![odd]></article></div>"""
    assert (
        extract_article_text(page)
        == "A & B!\nunclosed, bold\na link in <plain> text\none\ntwo\n1\n2\ntail &am"
    )


def test_handles_edge_case_rows(spark):
    nested_html = "<div><span>" * 20_000 + "deep down" + "</b>" * 20_000
    long_text = generate_text(1, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav><footer>{generate_text(1)}</footer>"),
        (None, "bare text"),
        (4, nested_html),
    ]
    rows += [
        (5, f"<p>{long_text}"),
        (6, "<p>twice"),
        (6, "<p>twice"),
        (7, f"<p>&#{'9' * 5000};<"),
    ]
    result_df = extract_main_text(
        table(
            spark,
            [(*row, "old") for row in rows],
            "page_id LONG, html STRING, text STRING",
        )
    )
    expected_texts = [
        "",
        "",
        "",
        "bare text",
        "deep down",
        long_text,
        "twice",
        "twice",
        "\N{REPLACEMENT CHARACTER}<",
    ]
    expected = Counter(zip((row[0] for row in rows), expected_texts))
    assert Counter((row.page_id, row.text) for row in result_df.collect()) == expected
    assert result_df.columns == ["page_id", "text", *COLLIDING_COLUMNS]
    assert extract_main_text(table(spark, [], "html STRING")).collect() == []


def test_job_extracts_article_from_each_sample_page(spark, larger_data_dir):
    actual = collect_by_key(page_texts(spark, larger_data_dir), "page_id")
    for page in load_pandas(larger_data_dir, "pages").itertuples():
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        expected_text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert tuple(actual[page.page_id]) == (
            page.page_id,
            page.url,
            expected_text,
            len(expected_text),
        )
