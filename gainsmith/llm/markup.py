"""Parse a possibly malformed HTML page into block elements and the text directly inside each."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import Self

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)
           | [!?][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that divide a page into regions.
REGION_TAGS = {
    "article",
    "body",
    "center",
    "div",
    "form",
    "html",
    "main",
    "section",
    "td",
}
# Tags, and words in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header label menu nav select svg template".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe
    toolbar widget""".split()
)
_BLOCK_TAGS = {*HEADING_TAGS, *REGION_TAGS} | set(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer
    header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that a start tag implicitly closes. Any block tag also closes a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the page's blocks from ``start`` to ``end`` (exclusive)."""

    tag: str
    names: str
    parent: Self | None
    is_furniture: bool
    start: int
    end: int = 0


@dataclass(eq=False, slots=True)
class Block:
    """A run of text between block tags. ``prose`` is the number of characters outside links."""

    element: Element
    text: str
    prose: int


def _describe_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's class, id and role words, and whether it is boilerplate or hidden."""
    attrs = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(identifiers)]
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
    return " ".join(words), is_boilerplate and tag not in ("html", "body", "main")


@dataclass
class Page:
    """Elements and text blocks in document order. The first element is the root."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("", "", None, False, 0)]
    )
    blocks: list[Block] = field(default_factory=list)


class _PageBuilder:
    """Builds a page from its text and tags, closing elements as a browser would."""

    def __init__(self) -> None:
        self.page = Page()
        self.current = self.page.elements[0]
        self.open_tags = Counter()
        self.parts = []
        self.linked = 0
        self.in_link = False
        # Tag and nesting depth of the inline boilerplate being skipped, such as a button.
        self.skipped, self.skipped_depth = None, 0

    def text(self, text: str) -> None:
        if not self.skipped:
            self.parts.append(text := html.unescape(text))
            self.linked += self.in_link and len(text)

    def end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            self.page.blocks.append(
                Block(self.current, text, max(len(text) - self.linked, 0))
            )
        self.parts, self.linked = [], 0

    def close(self) -> str:
        element, self.current = self.current, self.current.parent
        element.end = len(self.page.blocks)
        self.open_tags[element.tag] -= 1
        return element.tag

    def inline_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == self.skipped:
            self.skipped_depth += -1 if is_end_tag else 1
            self.skipped = tag if self.skipped_depth else None
        elif tag == "br":
            self.parts.append(" ")
        elif not (
            is_end_tag or self.skipped or tag in _VOID_TAGS or attributes.endswith("/")
        ) and (_describe_element(tag, attributes)[1]):
            self.skipped, self.skipped_depth = tag, 1
        elif tag == "a":
            self.in_link = not is_end_tag and "href" in attributes.lower()

    def block_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        self.end_block()
        if is_end_tag:
            while self.open_tags[tag] and self.close() != tag:
                pass
            # Unclosed inline boilerplate ends with its enclosing block.
            self.skipped = self.skipped if self.skipped in ("svg", "template") else None
            return
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (open_tag := self.current.tag) == "p"
            or open_tag in HEADING_TAGS
            or open_tag in tags_to_close
        ):
            self.close()
        if tag not in _VOID_TAGS:
            names, is_boilerplate = (
                _describe_element(tag, attributes)
                if attributes
                else ("", tag in _BOILERPLATE_TAGS)
            )
            # A <header> inside an <article> contains the title, so it is not boilerplate.
            is_boilerplate &= not (tag == "header" and self.open_tags["article"])
            self.current = Element(
                tag, names, self.current, is_boilerplate, len(self.page.blocks)
            )
            self.page.elements.append(self.current)
            self.open_tags[tag] += 1


def parse_page(source: str | None) -> Page:
    """Parse a full HTML page, discarding scripts, styles, comments and the ``<title>``.

    Character references are decoded, and whitespace and line breaks within a block are collapsed to
    single spaces. Unclosed elements are closed with their parent. Unmatched end tags are ignored.
    """
    builder = _PageBuilder()
    *parts, trailing_text = _MARKUP_PATTERN.split((source or "").removeprefix("\ufeff"))
    for text, _, slash, tag, attributes in zip(*[iter(parts)] * 5):
        if text:
            builder.text(text)
        if tag:
            tag = tag.lower()
            handle_tag = builder.block_tag if tag in _BLOCK_TAGS else builder.inline_tag
            handle_tag(tag, bool(slash), attributes)
    builder.text(trailing_text)
    builder.end_block()
    while builder.current:
        builder.close()
    return builder.page
