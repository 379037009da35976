"""Extract the main text of a web page by scoring its DOM tree.

Each paragraph is scored by its length and comma count, and the score is propagated to its ancestors. A container's
score is discounted by its link density. The highest-scoring container is kept, along with related siblings.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from ratesmith.llm.rows import with_derived_columns
from ratesmith.llm.words import iter_text_chunks

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary td th".split()
)
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote dl figure header hgroup ol p pre table ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article body center details div hr main section tbody tfoot thead tr".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer form menu nav".split())
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    "tr": {"tr"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS | {"p"}),
}

# Keywords in a class, id or role attribute that indicate boilerplate or content.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies reply share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry main post story".split())
_CONTENT_KEYWORDS = _ARTICLE_KEYWORDS | frozenset("body content text".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+)>?
    | <[!?/][^>]*+>?
    | (?P<text>.[^<]*+)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_LAYOUT_CLASS = re.compile(r"(?<![^\s_-])(?:has|with|and|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_CONTENT_SCORE_BONUS = 25
_HEADLINE_MULTIPLIER = 3
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)


class _Element:
    def __init__(self, tag: str, raw_attrs: str, parent: "_Element | None"):
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        names = _LAYOUT_CLASS.sub(
            "",
            " ".join(
                attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
            ),
        )
        self.tag = tag
        self.parent = parent
        self.style_class = attrs.get("class")
        self.words = {word.lower() for word in _NAME_WORD.findall(names)}
        self.is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        self.is_link = (tag == "a" and "href" in attrs) or bool(
            parent and parent.is_link
        )
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.article = self if tag == "article" else parent and parent.article
        self.is_in_story = bool(
            {tag, *self.words} & _ARTICLE_KEYWORDS or parent and parent.is_in_story
        )
        self.has_blocks = self.wraps_content = self.is_dropped = self.is_kept = False
        self.length = self.link_length = self.points = 0

    @property
    def link_density(self) -> float:
        return self.link_length / max(self.length, 1)

    @property
    def score(self) -> float:
        has_content_hint = self.tag in ("article", "main") or bool(
            self.words & _CONTENT_KEYWORDS
        )
        boost = (
            _HEADLINE_MULTIPLIER if self.tag == "article" and self.wraps_content else 1
        )
        return (
            boost
            * (self.points + _CONTENT_SCORE_BONUS * has_content_hint)
            * (1 - self.link_density)
            if self.points
            else 0.0
        )

    def is_furniture(self) -> bool:
        if self.wraps_content:
            return False
        if (
            self.tag == "header" or "header" in self.words
        ) and not self.parent.is_in_story:
            return True
        return (
            self.is_hidden
            or self.tag in _BOILERPLATE_TAGS
            or self.tag in _CONTROL_TAGS
            or bool(self.words & _BOILERPLATE_KEYWORDS)
        )


class _TextRun(NamedTuple):
    """A text fragment with its enclosing element and block number."""

    block_number: int
    element: _Element
    text: str


def _parse_html(page: str) -> tuple[list[_Element], list[_TextRun]]:
    """Return elements and text runs in document order, handling unclosed and unmatched tags as browsers do."""
    elements, runs, block_number = [_Element("body", "", None)], [], 0
    current, open_by_tag = elements[0], defaultdict(list)

    def close_element(element: _Element) -> None:
        nonlocal current
        while current is not element.parent:
            current = open_by_tag[current.tag].pop().parent

    for match in _MARKUP.finditer(page):
        tag = (match["tag"] or "").lower()
        if match["text"] or tag == "br":
            text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", match["text"] or " "))
            runs.append(_TextRun(block_number, current, text))
        elif match["closing"]:
            block_number += tag == "p" or (
                tag in _BLOCK_TAGS and bool(open_by_tag[tag])
            )
            if open_by_tag[tag] and (
                tag in _BLOCK_TAGS or open_by_tag[tag][-1].block is current.block
            ):
                close_element(open_by_tag[tag][-1])
        elif tag and tag not in ("html", "head", "body"):
            block_number += tag in _BLOCK_TAGS
            while tag in _BLOCK_TAGS and (
                current.block.tag == "p"
                or tag in _IMPLICITLY_CLOSED_BY.get(current.block.tag, ())
            ):
                close_element(current.block)
            if tag not in _VOID_TAGS and not (
                tag in _CONTROL_TAGS and match["attributes"].endswith("/")
            ):
                current = _Element(tag, match["attributes"], current)
                elements.append(current)
                open_by_tag[tag].append(current)
    return elements, runs


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Mark boilerplate such as menus and ads. Wrappers of the main content are exempt, regardless of tag or class."""
    for element in elements[:0:-1]:
        is_landmark = element.tag == "main" or (
            element.tag == "h1" and element.article is not None
        )
        element.parent.wraps_content |= element.wraps_content or is_landmark
        element.parent.has_blocks |= element.has_blocks or element.tag in _BLOCK_TAGS
    for element in elements[1:]:
        element.is_dropped = element.parent.is_dropped or element.is_furniture()


def _score_blocks(runs: list[_TextRun]) -> Iterator[tuple[_Element, str]]:
    """Yield ``(element, text)`` for each text block, adding its score to the enclosing containers in place."""
    for _, block in groupby(
        (run for run in runs if not run.element.is_dropped),
        lambda run: run.block_number,
    ):
        block = list(block)
        if not (text := " ".join("".join(run.text for run in block).split())):
            continue
        element = block[0].element.block
        element.length += len(text)
        element.link_length += min(
            sum(len(run.text.strip()) for run in block if run.element.is_link),
            len(text),
        )
        is_paragraph = (
            element.tag in _PARAGRAPH_TAGS or element.tag in ("div", "blockquote")
        ) and not element.has_blocks
        ancestor = (
            element.parent
            if is_paragraph and not element.words & _CONTENT_KEYWORDS
            else element
        )
        for weight in _ANCESTOR_SCORE_WEIGHTS:
            if ancestor:
                ancestor.points += weight * (
                    1 + text.count(",") + min(len(text) / 100, 3)
                )
                ancestor = ancestor.parent
        yield element, text


def _is_content_fragment(element: _Element) -> bool:
    """Return whether a container is part of an article, list or data table, or contains all of its parent's text."""
    is_in_article = element.article not in (None, element)
    return (
        is_in_article
        or element.tag in ("dd", "li", "tbody", "tr")
        or element.length == element.parent.length
    )


def _should_include_sibling(sibling: _Element, best: _Element) -> bool:
    if sibling.link_density > 1 / 3:
        return False
    has_high_score = sibling.points >= max(10, best.points / 5)
    if best.tag in ("article", "main"):
        return has_high_score and sibling.tag == best.tag
    has_same_tag_and_class = sibling.style_class and (
        sibling.tag,
        sibling.style_class,
    ) == (best.tag, best.style_class)
    return (
        has_high_score
        or has_same_tag_and_class
        or sibling.tag in _PROSE_TAGS
        or sibling.tag == best.tag == "section"
    )


def main_text(page: str) -> str:
    """Return the page's main content as text blocks in document order, separated by blank lines."""
    elements, runs = _parse_html(page)
    _mark_boilerplate(elements)
    blocks = list(_score_blocks(runs))
    for element in elements[:0:-1]:
        element.parent.length += element.length
        element.parent.link_length += element.link_length

    best = max(elements, key=lambda element: element.score)
    if not best.score:
        return ""
    best.is_kept = True
    while best.parent and _is_content_fragment(best):
        best = best.parent
        best.is_kept = True
    for element in elements[1:]:
        is_menu = (
            element.tag in ("div", "ol", "section", "table", "ul")
            and element.link_density > 2 / 3
        )
        is_related_sibling = element.parent is best.parent and _should_include_sibling(
            element, best
        )
        element.is_kept |= is_related_sibling or (
            element.parent.is_kept and not is_menu
        )
    return "\n\n".join(text for element, text in blocks if element.is_kept)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text``, the page's main content, and ``n_chars``, its length in code points.

    Menus, page headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are removed.
    Character references are decoded, and whitespace within a block is collapsed to a single space.

    Pages of any length or depth are parsed in full, and rows are processed independently. Null, empty and
    boilerplate-only pages produce an empty string. If containers tie on score, the first is selected.
    """

    @arrow_udf("string")
    def extract_text_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(map(main_text, chunk), pa.string())
                for chunk in iter_text_chunks(batch)
            ]
        )

    extracted = extract_text_udf(html_column)
    return with_derived_columns(
        pages,
        extracted,
        lambda text: {"text": text, "n_chars": length(text).cast("long")},
    )
