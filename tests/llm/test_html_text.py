"""The HTML pages in these tests are synthetic, and some are intentionally malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratesmith.llm import queries
from ratesmith.llm.html_text import extract_main_text, main_text
from tests.llm.support import make_documents, read_rows, with_clashing_columns
from tests.support import assert_same_rows

FIRST_PARAGRAPH = "The river rose overnight, flooding the lower town, and the bridge was closed until further notice."
SECOND_PARAGRAPH = "By noon, volunteers had filled sandbags, moved the archive, and opened the school as a shelter."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS_HTML = "".join(
    f"<li><a href='/{n}'>Section {n}, news, sport, and weather</a>" for n in range(12)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><article>{ARTICLE_HTML}<aside>{FIRST_PARAGRAPH}</aside></article><footer>{SECOND_PARAGRAPH}</footer>",
        f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>Copyright, all of it</div>",
        f"<div class='page has-sidebar'><div class=post>{ARTICLE_HTML}</div><div id=readerComments>{ARTICLE_HTML * 9}</div></div>",
        f"<form><main><p>{FIRST_PARAGRAPH}<div class='ad'>Buy, buy, buy</div><p>{SECOND_PARAGRAPH}<button>Share</button></main></form>",
        f"<div class=text-with-sidebar><article><h1></h1>{ARTICLE_HTML}</article><div>{ARTICLE_HTML * 5}</div></div>",
        f"<div class=post><header><h1>{FIRST_PARAGRAPH}</h1></header><div class=body><p>{SECOND_PARAGRAPH}</div></div>",
        f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}</table>",
        f"<div class=part><p>{FIRST_PARAGRAPH}</div><div><ul>{NAV_LINKS_HTML}</ul></div><div class=part><p>{SECOND_PARAGRAPH}</div>",
        f"<article><section><p>{FIRST_PARAGRAPH}</section><ul>{NAV_LINKS_HTML}</ul><section><p>{SECOND_PARAGRAPH}</section></article>",
        f"<div class=cookie-notice>{FIRST_PARAGRAPH}</div>{ARTICLE_HTML}<script>s = '</p><p>x'</script><!-- <p>y --><p hidden>z",
    ],
)
def test_extracts_main_text_from_various_layouts(page):
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"


def test_decodes_entities_normalises_whitespace_and_separates_blocks():
    page = "<article><h1>A &amp; B</h1><p title='>'>un<b>bro</b>ken\n a &lt; b<br>c < d&#33;<p>.<ul><li>x<li>y"
    assert main_text(page) == "A & B\n\nunbroken a < b c < d!\n\n.\n\nx\n\ny"


def test_extracts_full_articles_from_corpus(spark, medium_dir):
    expected = []
    for page in read_rows(medium_dir, "pages"):
        parts = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", " ", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.html_extraction(spark, medium_dir).collect(), expected)


def test_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>only a menu</nav>", ""),
        *[("plain 😀", "plain 😀")] * 2,
        ("<article><p>tie one</article><article><p>tie two</article>", "tie one"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>x" * 20_000 + "<a b='" * 20_000, "\n\n".join("x" * 20_000)),
        ("&#" + "9" * 9_000 + ";", "�"),
    ]
    df = with_clashing_columns(
        make_documents(
            spark, [(page, "old") for page, _ in cases], "html string, text string"
        )
    )
    actual = extract_main_text(df).select("text", "n_chars", "value").collect()
    assert_same_rows(actual, [(text, len(text), "kept") for _, text in cases])
    assert extract_main_text(df.limit(0)).collect() == []


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <b> </b> <div> </div> <li> <td> <tr> </body> <article> <h1> < > x".split()
        )
    )
)
def test_malformed_html_yields_whitespace_normalised_blocks(fragments):
    assert all(
        block == " ".join(block.split())
        for block in main_text("".join(fragments)).split("\n\n")
    )
