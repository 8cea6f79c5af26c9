"""Test main text extraction across HTML layouts. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from onblock.llm.html_text import extract_main_text, main_text
from tests.llm.corpus import random_words, table
from tests.rows import values

ONE, TWO, THREE, CHATTER = (
    ", ".join(random_words(seed, 30)) + "." for seed in range(4)
)
ARTICLE = (
    f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><h2>Part</h2><p>{TWO}</p><p>{THREE}</p>"
)
TEXT = "\n".join(["Title", ONE, "Short.", "Part", TWO, THREE])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{w}">{w}</a>' for w in random_words(9, 40))
    + "</ul>"
)
COMMENTS = f"<div><b>Reader</b><p>{CHATTER}</p></div>" * 12

LAYOUTS = {
    "bare": ARTICLE,
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE}
        <footer>Filed under things</footer></article><section id=comments>{COMMENTS}</section>
        </main><aside><p>{CHATTER}</p></aside><footer>© Site</footer>""",
    "classes": f"""<div class="cookie-notice"><p>{CHATTER}</p></div><div class="page has-sidebar">
        <div class=post>{ARTICLE}<div class='ad slot'>Buy, buy, buy</div></div>
        <div class=sidebar><p>{CHATTER}</p></div><div class=commentList>{COMMENTS}</div></div>""",
    "unmarked": f"""<div class=a>{LINKS}</div><div class=b>We use biscuits.</div>
        <div class=c>{ARTICLE}<div>{LINKS}</div></div><div class=d>{COMMENTS}</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td colspan=2>All rights reserved</table>",
    "form": f"<form><div>{LINKS}</div><div>{ARTICLE}</div><button>Send</button></form>",
    "split": f"""<div>{LINKS}</div><div><h1>Title</h1><div class=x><p>{ONE}</p><p>Short.</p></div>
        <div><a href=/shop>Buy now</a></div><h2>Part</h2>
        <div class=x><p>{TWO}</p><p>{THREE}</p></div></div>""",
    "sections": f"""<article><header><h1>Title</h1></header><section><p>{ONE}<p>Short.</section>
        <section><h2>Part</h2><ul><li>{TWO}<li>{THREE}</ul><form>Name</form></section></article>""",
    "breaks": f"<div>{LINKS}</div><div>{TEXT.replace(chr(10), '<br><br>')}</div>",
    "deep": "<div>" * 5000 + ARTICLE,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<!DOCTYPE html><head><title>T</title><script>a="</p>"<b</script><style>p{}</style>'
    assert main_text(f"{head}</head><body class=sidebar-left>{LAYOUTS[layout]}") == TEXT


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a &amp;lt; &#x1F6EB;&copy\t b\n</p>", "a &lt; \U0001f6eb© b"),
        (
            "<p>un<b>believ</b>able <a href='x>y'>link</a>, 1 < 2</p>",
            "unbelievable link, 1 < 2",
        ),
        ("<p>a<!-- <p>b --><span hidden>c</span><svg><text>d</text></svg>e", "ae"),
        ("<p>a<span hidden><span>b</span>c</span>d", "ad"),
        ("<p>cut <a href='x", "cut"),
        (f"<p>&#{'9' * 5000};", "�"),
        (f"<nav>{LINKS}</nav><article></article><footer>Nothing here</footer>", ""),
    ],
)
def test_strips_markup_and_decodes_character_references(source, text):
    assert main_text(source) == text


TAGS = "p div a li td nav span svg script article h1 br form".split()
HTML_FRAGMENTS = [
    fmt.format(tag) for tag in TAGS for fmt in ("<{}>", "</{}>", "<{} href class=ad>")
]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS, "<a href>", "<", "<!--", "&", '"', " ", "x", "y, z"]
        )
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_preserves_all_input_rows(spark):
    rows = [(1, "u", ARTICLE), (1, "u", ARTICLE), (2, None, None), (None, "", "")]
    rows.append((3, "long", "<p>word" * 30_000))
    extracted_df = extract_main_text(
        table(spark, rows, "page_id long, url string, html string")
    )
    assert values(extracted_df, "page_id", "url", "text") == [
        (None, "", ""),
        (1, "u", TEXT),
        (1, "u", TEXT),
        (2, None, ""),
        (3, "long", "\n".join(["word"] * 30_000)),
    ]
