"""Tests for main text extraction. All HTML pages are synthetic."""

import pytest

from tallyhouse.llm.main_text import extract_main_text, main_text
from tests.llm.support import documents

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town, with its mills and yards, stood in water."
SECOND = "Nobody was hurt. The council, which had met twice that week, now promises a higher wall by spring."
COMMENT_TEXT = (
    "I remember the last flood well, and I said so then. Nobody listened, of course!"
)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World", "Sport", "Weather")
)
ARTICLE_TEXT = f"Flood\n{FIRST_PARAGRAPH}\nAftermath\n{SECOND}"
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><h2>Aftermath</h2><p>{SECOND}</p>"

LAYOUTS = {
    "semantic tags": f"""<!DOCTYPE html><html><head><title>Flood</title><style>p{{margin:0}}</style></head><body>
        <header><h1>The Daily Post</h1></header><nav><ul>{NAV_LINKS_HTML}</ul></nav><script>var t="<p>no</p>"</script>
        <main><article><header><h1>Flood</h1></header>{BODY_HTML}<div class="share">Share this, please.</div></article>
        <section id="comments">{f"<article><p>{COMMENT_TEXT}</p></article>" * 9}</section></main>
        <aside><p>{COMMENT_TEXT}</p></aside><form><p>Sign up, today.</p></form><footer>All rights reserved.</footer>""",
    "named boxes": f"""<div class="page has-sidebar"><div class="cookieNotice">{COMMENT_TEXT}</div><div class="post">
        <h1>Flood</h1><div class="entry">{BODY_HTML}<div class="ad-slot">{COMMENT_TEXT}</div></div></div>
        <div class="comment_list">{f"<p>{COMMENT_TEXT}</p>" * 5}</div><div style="display: none">{COMMENT_TEXT}</div></div>""",
    "nameless boxes": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div class="x">We use cookies, sorry.</div>
        <div class="y"><h1><a href="/flood">Flood</a></h1>{BODY_HTML}<ul>{NAV_LINKS_HTML}</ul></div>
        <div class="z"><div><p>{COMMENT_TEXT}</p></div><div><p>Me too.</p></div></div><div>Imprint, terms.</div>""",
    "numbered boxes": f"""<div class="c1"><p>We use cookies, sorry.</p></div><div class="c2"><h1>Flood</h1>
        <div class="c3">{BODY_HTML}</div></div><div class="c4">{f"<div><p>{COMMENT_TEXT}</p></div>" * 12}</div>""",
    "replies beside the text": f"<div><h1>Flood</h1>{BODY_HTML}<div>{f'<div><p>{COMMENT_TEXT}</p></div>' * 3}</div></div>",
    "sections": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</p></section>
        <section><h2>Aftermath</h2><p>{SECOND}</p></section></div>""",
    "table layout": f"""<TABLE><TR><TD class=left><UL>{NAV_LINKS_HTML}</UL><TD class=middle><H1>Flood</H1>
        <P><B>{FIRST_PARAGRAPH}<BR><H2>Aftermath</H3><P>{SECOND}<TR><TD class=low>Imprint, terms.</TABLE></div>""",
    "page inside a form": f"<form><ul>{NAV_LINKS_HTML}</ul><main><h1>Flood</h1>{BODY_HTML}</main><button>Send</button></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_preserves_lists_quotes_and_tables_inside_article():
    page = f"<div><p>{FIRST_PARAGRAPH}<ul><li>sand<li>bags</ul><blockquote><p>Never again</blockquote><table><tr><td>3<td>m"
    assert main_text(page) == f"{FIRST_PARAGRAPH}\nsand\nbags\nNever again\n3\nm"


def test_handles_html_entities_whitespace_and_inline_markup():
    page = '<p> Fish &amp;amp;\n\t<i>chi</i>ps&nbsp;&#233;<!-- <p>no --> 1 < 2<br><a href="a>b">x</a> &lt;b&gt; </p>'
    assert main_text(page) == "Fish &amp; chips é 1 < 2 x <b>"


@pytest.mark.parametrize("junk", ["<div>", "<a ", '<p x="', "<svg>", "</b>", "<!--"])
def test_handles_long_runs_of_malformed_markup(junk):
    assert main_text(f"<p>{FIRST_PARAGRAPH}</p>" + junk * 30_000) == FIRST_PARAGRAPH


def test_returns_non_null_text_for_every_row(spark):
    sources = [
        None,
        "",
        f"<ul>{NAV_LINKS_HTML}</ul>",
        "no markup",
        BODY_HTML * 3000,
        BODY_HTML * 3000,
    ]
    pages_df = documents(
        spark,
        [(None, html, 1) for html in sources],
        "page_id long, html string, text int",
    )
    long_text = "\n".join([FIRST_PARAGRAPH, "Aftermath", SECOND] * 3000)
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == pages_df.columns
    assert [row.text for row in extracted_df.collect()] == [
        "",
        "",
        "",
        "no markup",
        long_text,
        long_text,
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
