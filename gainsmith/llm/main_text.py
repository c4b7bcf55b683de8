"""Extract article text from web pages using a template inferred for each host.

Text that matches the template is removed. Menus and adverts also vary from page to page, so the
remaining slots are restricted to one region: the one with the most distinct prose across the host.
"""

import functools
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainsmith.llm.markup import REGION_TAGS, Block, Element, Page, parse_page
from gainsmith.llm.shuffles import with_join_hint, stored
from gainsmith.llm.templates import Slot, Template, infer_host_templates, tokenize_page
from gainsmith.operators.joins import skew_safe_join

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
# Text inside <article> counts as template text only if at least this many distinct articles have it.
_MIN_IN_ARTICLE_EVIDENCE = 12
# A region nested in the article is dropped if its prose share is below the first threshold, or if
# its distinct-text ratio, relative to that of the article's region, is below the second.
_MIN_PROSE_SHARE = 0.3
_MIN_RELATIVE_NOVELTY = 0.25


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _with_descendants(page: Page, roots: set[Element]) -> set[Element]:
    result = set(roots)
    for element in page.elements:
        if element.parent in result:
            result.add(element)
    return result


def _find_boilerplate(page: Page) -> set[Element]:
    """Return boilerplate subtrees, ignoring flagged regions that wrap a title and most prose."""
    prose_offsets = [0, *accumulate(block.prose for block in page.blocks)]
    title_indices = [
        i for i, block in enumerate(page.blocks) if block.element.tag == "h1"
    ]

    def is_wrapper(element: Element) -> bool:
        has_title = bisect_left(title_indices, element.start) < bisect_left(
            title_indices, element.end
        )
        has_most_prose = (
            2 * (prose_offsets[element.end] - prose_offsets[element.start])
            > prose_offsets[-1]
        )
        return element.tag in REGION_TAGS and has_title and has_most_prose

    flagged = {element for element in page.elements if element.is_furniture}
    return _with_descendants(
        page, {element for element in flagged if not is_wrapper(element)}
    )


class _PageLayout:
    """A page aligned with its host's template. Slots the template lacks use page-level statistics.

    A *frame* is a region that occurs at most once per page. Each element is assigned to its nearest
    enclosing frame.
    """

    def __init__(self, page: Page, template: Template) -> None:
        self.page, self.tokens = page, tokenize_page(page)
        template_evidence = template.nested(list(self.tokens.values()))
        boilerplate = _find_boilerplate(page)
        self.in_article = _with_descendants(
            page, {e for e in page.elements if e.tag == "article"}
        )
        self.elements = [
            element for element in page.elements if element not in boilerplate
        ]
        self.blocks = [
            block
            for block in page.blocks
            if block.element not in boilerplate
            and template_evidence.get(self.tokens[block], 0)
            < (_MIN_IN_ARTICLE_EVIDENCE if block.element in self.in_article else 1)
        ]

        token_counts = Counter(self.tokens.values())
        prose_chars = Counter()
        for block in self.blocks:
            prose_chars[self.tokens[block.element]] += block.prose
        self.slots, self.frames = {}, {}
        for element in self.elements:
            token = self.tokens[element]
            slot = template.slots.get(token) or Slot(
                1, token_counts[token], prose_chars[token], 0, 0
            )
            is_frame = element.tag in REGION_TAGS and slot.occurrences == slot.pages
            self.slots[element] = slot
            self.frames[element] = (
                element if is_frame else self.frames.get(element.parent, element)
            )

    def richest_frame(self) -> Element:
        """Return the frame with the most prose, preferring frames inside ``<article>``.

        Each slot's prose is divided by its parent's occurrence count, so a list of reader comments
        has the same weight as a single comment.
        """
        weights = Counter()
        for element in {
            self.tokens[element]: element for element in self.elements
        }.values():
            parent_count = self.slots[element.parent or element].occurrences
            weights[self.frames[element]] += self.slots[element].prose / parent_count
        return max(
            weights, key=lambda frame: (frame in self.in_article, weights[frame])
        )

    def intruders(self, main_frame: Element) -> set[Element]:
        """Return frames to exclude: link-heavy, repetitive, or records after the main content."""
        text_counts, distinct_counts, prose_chars, total_chars, record_counts = (
            Counter() for _ in range(5)
        )
        for element in self.elements:
            frame, slot = self.frames[element], self.slots[element]
            text_counts[frame] += slot.texts
            distinct_counts[frame] += slot.distinct_texts
            is_record = element is not frame and element.end - element.start > 1
            record_counts[frame] += is_record and element.tag in (*REGION_TAGS, "li")
        main_end = 0
        for block in self.blocks:
            frame = self.frames[block.element]
            prose_chars[frame] += block.prose
            total_chars[frame] += len(block.text)
            main_end = block.element.start if frame is main_frame else main_end
        main_novelty = distinct_counts[main_frame] / max(text_counts[main_frame], 1)
        return {
            frame
            for frame in set(self.frames.values()).difference(
                _iter_ancestors(main_frame)
            )
            if prose_chars[frame] < _MIN_PROSE_SHARE * total_chars[frame]
            or distinct_counts[frame]
            < _MIN_RELATIVE_NOVELTY * main_novelty * text_counts[frame]
            or (record_counts[frame] and frame.start > main_end)
        }

    def article(self) -> list[Block]:
        """Return the title and blocks of the main frame, or of its enclosing ``<article>``."""
        main_frame = self.richest_frame()
        region = next(
            (
                element
                for element in _iter_ancestors(main_frame)
                if element.tag == "article"
            ),
            main_frame,
        )
        region_elements = _with_descendants(self.page, {region})
        content_elements = region_elements - _with_descendants(
            self.page, self.intruders(main_frame)
        )
        blocks = [block for block in self.blocks if block.element in content_elements]
        titles = [block for block in self.blocks if block.element.tag == "h1"]
        if not blocks or any(title.element in region_elements for title in titles):
            return blocks
        return [title for title in titles if title.element.end <= region.start][
            -1:
        ] + blocks


def extract_article(source: str | None, template: Template) -> str:
    """Return the article text of one page, with blocks separated by blank lines."""
    return "\n\n".join(
        block.text for block in _PageLayout(parse_page(source), template).article()
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's ``html``.

    Templates are joined on host, and are broadcast if their measured size is small enough.

    Null or empty html yields empty text, as does a page without an article. Pages are never
    truncated. If the url is null or has no host, or the host has fewer than three distinct pages,
    only the page's own markup is used. Ties between regions go to the first one.
    Every row is returned, including rows with null or duplicate ids. Other columns are ignored.
    Empty input yields an empty result.
    """
    hostname = F.regexp_extract(F.lower(F.trim("url")), _HOST_PATTERN, 1)
    host_hash = F.when(hostname != "", F.xxhash64(hostname)).alias("host")
    pages = pages.select("page_id", "url", "html", host_hash)
    templates = with_join_hint(
        stored(infer_host_templates(pages)), F.octet_length("template")
    )

    def extract_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        parse_template = functools.lru_cache(maxsize=1024)(Template.parse)
        for batch in batches:
            texts = [
                extract_article(html.as_py(), parse_template(template.as_py()))
                for html, template in zip(*batch)
            ]
            yield pa.array(texts, pa.string())

    text = F.arrow_udf(extract_batches, "string")("html", "template")
    return skew_safe_join(pages, templates, ["host"]).select(
        "page_id", "url", text.alias("text")
    )
