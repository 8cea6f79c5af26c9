"""Extract the main text of web pages by scoring their element tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
a weight that decreases at every level. An element's score is then discounted by its link density.
The best container and its related siblings are kept, minus any nested menus, adverts and comments.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from onblock.llm.batches import Columns, map_slices, to_strings
from onblock.llm.documents import text_or_empty
from onblock.llm.html_tree import HEADINGS, Block, Element, Page

# Boilerplate markers: tags, ARIA roles, and tokens in classes and ids.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_ROLES = set(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment comments consent cookie cookies copyright discussion disclaimer disqus foot footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget widgets""".split()
)
# Class and id tokens that indicate article content, and prefixes of state classes ("has-sidebar").
_ARTICLE_WORDS = {"article", "articlebody", "content", "entry", "main", "post", "story"}
_STATE_WORDS = {"category", "has", "no", "tag", "with", "without"}

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GROUPING_TAGS = {"blockquote", "dl", "figure", "ol", "ul"}
_TEXT_TAGS = HEADINGS | _GROUPING_TAGS | {"p", "pre", "table"}
_PARAGRAPH_TAGS = HEADINGS | {
    "address",
    "caption",
    "dd",
    "dt",
    "figcaption",
    "li",
    "p",
    "pre",
}
_NON_MENU_TAGS = _PARAGRAPH_TAGS | {"td", "th", "tr"}
_COMMAS = ",،、，"
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_MENU_LINK_DENSITY = 0.7


def _attribute_tokens(element: Element) -> set[str]:
    names = " ".join(
        element.attributes.get(key, "") for key in ("class", "id", "itemprop")
    )
    tokenized = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names.split()
    )
    return {
        word for words in tokenized if _STATE_WORDS.isdisjoint(words) for word in words
    }


def _boilerplate_markers(element: Element) -> set[str]:
    markers = {element.tag} & _BOILERPLATE_TAGS
    if element.attributes and element.tag not in HEADINGS:
        markers |= {element.attributes.get("role")} & _BOILERPLATE_ROLES
        markers |= _attribute_tokens(element) & _BOILERPLATE_WORDS
    return markers


def _is_inline_boilerplate(element: Element) -> bool:
    # Exempt <pre>, because syntax-highlighted code has spans of class "comment".
    return element.parent.tag != "pre" and bool(_boilerplate_markers(element))


def _is_landmark(element: Element) -> bool:
    return (
        element.tag in ("article", "main") or element.attributes.get("role") == "main"
    )


def _subtree_totals(page: Page, counts: Counter) -> Counter:
    """Roll up per-element counts into subtree totals, updating `counts` in place."""
    for element in reversed(page.elements[1:]):
        if element in counts:
            counts[element.parent] += counts[element]
    return counts


def _count_characters(page: Page, blocks: list[Block]) -> tuple[Counter, Counter]:
    total_chars, link_chars = Counter(), Counter()
    for block in blocks:
        total_chars[block.element] += len(block.text)
        link_chars[block.element] += block.link_chars
    return _subtree_totals(page, total_chars), _subtree_totals(page, link_chars)


def _non_boilerplate_blocks(page: Page, headline_counts: Counter) -> list[Block]:
    """Return the blocks outside boilerplate elements such as menus, adverts and comments.

    Markers are ignored on an article's own header and on elements that wrap the whole article,
    because some sites put the article in a form or leave a menu unclosed.
    """
    chars, link_chars = _count_characters(page, page.blocks)
    non_link_chars = chars - link_chars
    body = page.elements[0]
    landmarks = _subtree_totals(page, Counter(filter(_is_landmark, page.elements)))
    boilerplate, article_elements = set(), set()
    for element in page.elements[1:]:
        markers = _boilerplate_markers(element)
        if element.parent in article_elements or _is_landmark(element):
            article_elements.add(element)
            if headline_counts[element]:
                markers.discard("header")
        if markers and 2 * non_link_chars[element] > non_link_chars[body]:
            is_long = non_link_chars[element] > 500
            if (headline_counts[element] or element.tag == "form") and (
                landmarks[element] or is_long
            ):
                markers = set()
        if markers or element.parent in boilerplate:
            boilerplate.add(element)
    return [block for block in page.blocks if block.element not in boilerplate]


def _points(blocks: list[Block], ancestor_weights: Sequence[float]) -> Counter:
    scores = Counter()
    for text, link_chars, element in blocks:
        length = len(text) - link_chars
        block_score = (
            min(length / 25, 1) + min(length / 100, 3) + sum(map(text.count, _COMMAS))
        )
        ancestor = element.parent if element.tag in _PARAGRAPH_TAGS else element
        for weight in ancestor_weights:
            if ancestor:
                scores[ancestor] += weight * block_score
                ancestor = ancestor.parent
    return scores


class _ScoredPage:
    """A page with boilerplate removed, and the metrics used to rank its containers."""

    def __init__(self, page: Page) -> None:
        self.elements = page.elements
        headlines = [element for element in page.elements if element.tag == "h1"]
        self.headed = {headline.parent for headline in headlines}
        self.headlines = _subtree_totals(page, Counter(headlines))
        self.blocks = _non_boilerplate_blocks(page, self.headlines)
        self.chars, link_chars = _count_characters(page, self.blocks)
        self.density = {
            element: link_chars[element] / size for element, size in self.chars.items()
        }
        raw_scores = _points(self.blocks, _ANCESTOR_SCORE_WEIGHTS)
        self.scores = Counter(
            {
                node: score * (1 - self.density[node])
                for node, score in raw_scores.items()
            }
        )

    def merit(self, element: Element) -> float:
        """Return an element's score, boosted if it is marked as an article or has an <h1> child."""
        has_article_token = not _ARTICLE_WORDS.isdisjoint(_attribute_tokens(element))
        markup_boost = 3 if _is_landmark(element) else 1.5 if has_article_token else 1
        return (
            self.scores[element] * markup_boost * (3 if element in self.headed else 1)
        )

    def wrapper(self, element: Element) -> Element:
        """Return the outermost ancestor that adds no other text, or that is a list or quotation."""
        while (parent := element.parent) and element.tag != "article":
            if (
                self.chars[parent] > self.chars[element]
                and parent.tag not in _GROUPING_TAGS
            ):
                break
            element = parent
        return element

    def continuations(self, container: Element, best_score: float) -> Iterator[Element]:
        """Yield the siblings that contain the article's headline or more of its paragraphs.

        Siblings are scored on their direct paragraphs only, because a comment thread has none.
        """
        siblings = [
            node
            for node in self.chars
            if node.parent is container.parent and node is not container
        ]
        direct_scores = _points(self.blocks, [1]) if siblings else {}
        threshold = max(
            min(_MIN_SIBLING_SCORE, best_score), _SIBLING_SCORE_RATIO * best_score
        )
        high_scoring = {
            self.wrapper(node)
            for node, score in direct_scores.items()
            if score >= threshold
        }
        for sibling in siblings:
            same_class = sibling.attributes.get(
                "class", ""
            ) == container.attributes.get("class")
            if sibling.tag == container.tag:
                is_content = same_class or sibling in high_scoring
            else:
                is_content = not _is_landmark(container) and (
                    sibling.tag in _TEXT_TAGS or sibling in high_scoring
                )
            if is_content or (
                self.headlines[sibling] and not self.headlines[container]
            ):
                yield sibling

    def article(self) -> list[Block]:
        """Return the blocks of the best container and related siblings, excluding link lists."""
        best = max(self.scores, key=self.merit, default=None)
        if not self.scores[best]:
            return []
        container = best
        while container and container.tag != "article":
            container = container.parent
        container = container or self.wrapper(best)
        menus = {
            node
            for node, density in self.density.items()
            if density > _MENU_LINK_DENSITY
        }
        selected = {container} | set(
            self.continuations(container, self.scores[best])
        ) - menus
        for element in self.elements:
            if element.parent in selected and (
                element not in menus or element.tag in _NON_MENU_TAGS
            ):
                selected.add(element)
        return [block for block in self.blocks if block.element in selected]


def main_text(source: str) -> str:
    """Return a page's article text in order, one block per line, with whitespace collapsed."""
    page = Page(source.removeprefix("\ufeff"), _is_inline_boilerplate)
    return "\n".join(block.text for block in _ScoredPage(page).article())


def _extract(batch: pa.RecordBatch) -> Columns:
    texts = [main_text(source) for source in to_strings(batch["html"])]
    return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the article `text` for each row, with HTML entities decoded.

    The text is empty if `html` is null or contains no article. A line break ends a block. Ties
    between containers go to the first one. Duplicate rows are preserved. No shuffle is required.
    """
    input_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    return map_slices(
        input_df, _extract, "page_id long, url string, text string", sized_by="html"
    )
