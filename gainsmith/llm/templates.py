"""Infer each host's page template from equivalence classes (Arasu and Garcia-Molina, 2003).

A token is a block-level tag or a text block, identified by its DOM path. Its occurrence vector
holds its count in each page of the host. Tokens emitted by the same part of a template have the
same vector, so Spark groups frequent tokens by a fingerprint of that vector. The classes that are
consistently ordered and properly nested form the template, and the gaps in it are its slots.
"""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple, Self

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainsmith.llm.markup import Block, Element, Page, parse_page
from gainsmith.llm.shuffles import stored
from gainsmith.operators.joins import skew_safe_join

_OCCURRENCE_COLUMNS = (
    "host",
    "page",
    "content",
    "token",
    "role",
    "prose",
    "place",
    "times",
)
_OCCURRENCE_BATCH_SIZE = 50_000


def _hash_token(description: str, parent_role: int) -> int:
    return xxhash.xxh3_64_intdigest(description, parent_role) >> 1


def tokenize_page(page: Page) -> dict[Element | Block, int]:
    """Map every element and block to its token, in page order. An element's token is its *role*.

    Unnamed ``div`` and ``td`` elements that contain other blocks are identified by sibling order.
    """
    parents = {element.parent for element in page.elements}
    sibling_counts = Counter()
    roles, tokens, next_block = {None: 0}, {}, 0
    for element in (*page.elements, None):
        for block in page.blocks[next_block : element and element.start]:
            tokens[block] = _hash_token(f">{block.text}", roles[block.element])
        if element:
            names = "" if element.tag in ("html", "body") else element.names
            if not names and element.tag in ("div", "td") and element in parents:
                sibling_counts[element.parent] += 1
                names = sibling_counts[element.parent]
            roles[element] = _hash_token(
                f"{element.tag} {names}", roles[element.parent]
            )
            tokens[element], next_block = roles[element], element.start
    return tokens


class Slot(NamedTuple):
    """Statistics for one role across a host's pages. Duplicate texts count once in ``prose``."""

    pages: int
    occurrences: int
    prose: int
    texts: int
    distinct_texts: int


@dataclass(frozen=True)
class Template:
    """A host's equivalence classes, in descending order of support, and its frequent roles.

    Each class lists its tokens by average position. ``evidence`` is the approximate number of
    distinct articles the class appeared with (capped at about 64), so duplicate pages add none.
    """

    classes: list[list[int]] = field(default_factory=list)
    evidence: list[int] = field(default_factory=list)
    slots: dict[int, Slot] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str | None) -> Self:
        """Parse a ``template`` from :func:`infer_host_templates`; null gives an empty template."""
        if text is None:
            return cls()
        parsed = json.loads(text)
        slots = {role: Slot(*counts) for role, *counts in parsed["slots"]}
        return cls(parsed["classes"], parsed["evidence"], slots)

    def nested(self, tokens: list[int]) -> dict[int, int]:
        """Return the evidence for each token of the classes that are valid on a page.

        A valid class occurs in full and in order, and each occurrence either lies within one gap
        of any other class or encloses complete occurrences of it. If two classes interleave, the
        one with lower support is dropped.
        """
        valid_classes = dict(enumerate(self.classes))
        while (
            conflict_id := _find_nesting_conflict(tokens, valid_classes)
        ) is not None:
            del valid_classes[conflict_id]
        return {
            token: self.evidence[class_id]
            for class_id, members in valid_classes.items()
            for token in members
        }


def _find_nesting_conflict(
    tokens: list[int], classes: dict[int, list[int]]
) -> int | None:
    """Return the id of an improperly nested class, or None, using stack-based bracket matching."""
    positions = {
        token: (class_id, pos)
        for class_id, members in classes.items()
        for pos, token in enumerate(members)
    }
    expected = []
    for class_id, pos in filter(None, map(positions.get, tokens)):
        if pos and (class_id, pos) not in expected:
            return class_id
        if pos and (innermost := expected.pop()) != (class_id, pos):
            return max(class_id, innermost[0])
        if pos + 1 < len(classes[class_id]):
            expected.append((class_id, pos + 1))
    return expected[-1][0] if expected else None


def _extract_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per page and distinct token.

    ``content`` is a bitmask with a single bit set, chosen by the hash of the page's longest block.
    """
    rows = []
    build_batch = lambda: pa.record_batch(
        [pa.array(c, pa.int64()) for c in zip(*rows)], _OCCURRENCE_COLUMNS
    )
    for batch in batches:
        for host, page_key, html in zip(*batch.columns):
            page = parse_page(html.as_py())
            tokens = tokenize_page(page)
            longest_block = max(
                page.blocks, key=lambda block: block.prose, default=None
            )
            page_fields = (
                host.as_py(),
                page_key.as_py(),
                1 << tokens.get(longest_block, 0) % 63,
            )
            token_counts = Counter(tokens.values())
            for position, (node, token) in enumerate(tokens.items()):
                if token in token_counts:
                    is_text = isinstance(node, Block)
                    role, prose = (
                        (tokens[node.element], node.prose) if is_text else (token, 0)
                    )
                    rows.append(
                        (
                            *page_fields,
                            token,
                            role,
                            prose,
                            position,
                            token_counts.pop(token),
                        )
                    )
            if len(rows) >= _OCCURRENCE_BATCH_SIZE:
                yield build_batch()
                rows.clear()
    if rows:
        yield build_batch()


def infer_host_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.2
) -> DataFrame:
    """Infer a ``template`` for each ``host`` that has one, from its ``page_id`` and ``html`` rows.

    A token is frequent if it appears in at least ``min_share`` of the host's pages, including
    ``min_pages`` with distinct articles. This bounds a template to a few times the average page
    size, regardless of the host's page count; earlier steps aggregate per token, not per host. A
    class must include a tag: recurring text with no markup of its own is duplicate content.
    """
    pages_with_host = pages.filter("host IS NOT NULL").select(
        "host", F.xxhash64("page_id"), "html"
    )
    occurrences = pages_with_host.mapInArrow(
        _extract_occurrences, ", ".join(f"{name} long" for name in _OCCURRENCE_COLUMNS)
    )
    token_stats = stored(
        occurrences.groupBy("host", "role", "token").agg(
            F.count("*").alias("pages"),
            F.sum("times").alias("occurrences"),
            F.sum(F.hash("page", "times")).alias("vector"),
            F.sum("place").alias("places"),
            F.max("prose").alias("prose"),
            F.bit_count(F.bit_or("content")).alias("evidence"),
        )
    )
    is_tag = F.col("token") == F.col("role")
    host_page_counts = token_stats.groupBy("host").agg(
        F.max("pages").alias("host_pages")
    )
    frequent_tokens = skew_safe_join(
        token_stats.filter(F.col("evidence") >= min_pages),
        host_page_counts,
        ["host"],
        "inner",
    ).filter(F.col("pages") >= min_share * F.col("host_pages"))

    ordered_tokens = F.sort_array(F.collect_list(F.struct("places", "token")))["token"]
    support_sort_key = F.struct("pages", F.size("tokens"), "tokens", "evidence")
    classes = (
        frequent_tokens.groupBy("host", "pages", "occurrences", "vector", "evidence")
        .agg(ordered_tokens.alias("tokens"), F.bool_or(is_tag).alias("has_tag"))
        .filter("has_tag")
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(support_sort_key), asc=False).alias("classes"))
    )

    text_stats = (
        token_stats.filter(~is_tag)
        .groupBy("host", "role")
        .agg(F.array(F.sum("prose"), F.sum("occurrences"), F.count("*")).alias("texts"))
    )
    empty_text_stats = F.lit([0, 0, 0]).cast("array<long>")
    slot = F.concat(
        F.array("role", "pages", "occurrences"), F.coalesce("texts", empty_text_stats)
    )
    slots = (
        skew_safe_join(frequent_tokens.filter(is_tag), text_stats, ["host", "role"])
        .groupBy("host")
        .agg(F.collect_list(slot).alias("slots"))
    )
    template = F.expr(
        "struct(classes.tokens AS classes, classes.evidence AS evidence, slots)"
    )
    return classes.join(slots, "host").select(
        "host", F.to_json(template).alias("template")
    )
