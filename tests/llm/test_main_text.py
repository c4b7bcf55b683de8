"""Test article extraction on synthetic sites, with and without semantic markup."""

import html
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gainsmith.llm import queries, shuffles
from gainsmith.llm.main_text import extract_main_text, extract_article
from gainsmith.llm.templates import Template
from tests.comparing import assert_same_rows
from tests.llm.corpora import prose, table

HTML_FRAGMENTS = "< > <p> </p> <div> </div> <nav> <article> <h1> <!-- & x ' =".split()
ADVERTS = [prose(Random(seed), 25) for seed in range(3)]


def pages(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


def make_non_semantic_page(rng, paragraphs, with_class_names):
    """Build an HTML page with no semantic markup identifying the article."""

    def div(class_name, inner_html):
        return (
            f'<div class="{class_name}">{inner_html}</div>'
            if with_class_names
            else f"<div>{inner_html}</div>"
        )

    links = "".join(
        f'<li><a href="/x">{prose(rng, 6)}</a>' for _ in range(rng.randint(3, 9))
    )
    comments = "".join(
        div("qq", f"<h4>{prose(rng, 2)}</h4><p>{prose(rng, 30)}</p>")
        for _ in range(rng.randint(0, 9))
    )
    title, *body = map(html.escape, paragraphs)
    article_html = (
        "".join(f"<p>{text}</p>" for text in body)
        + "<p>Tell your friends about us.</p>"
    )
    return "".join(
        [
            div("aa", f"<p>The Daily Example</p><ul>{links}</ul>"),
            div("bb", f"<p>{rng.choice(ADVERTS)}</p>"),
            div(
                "cc",
                f"<h1>{title}</h1>"
                + div("dd", article_html)
                + div("ee", "<h3>Yours" + comments),
            ),
            div("ff", f"<p>{prose(rng, 12)}</p>"),
        ]
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (None, ""),
        ("", ""),
        ("just text, 1 < 2", "just text, 1 < 2"),
        ("<p> a&amp;b&#233;\n &lt;i&gt;<br>c<p><b>d</b>e<p> </p>", "a&bé <i> c\n\nde"),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><P title="a>b">kept',
            "kept",
        ),
        ("<nav>menu</nav><footer>end</footer>", ""),
        (
            "<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>",
            "one\n\ntwo\n\na\n\nb",
        ),
        (
            "<header><h1>Site</h1></header><div>teaser that is longer than the story</div>"
            "<article><header><h1>Title</h1></header><p>one<button>Like</button></p>"
            "<div class='adBox'>buy</div><aside>see</aside><p hidden>no</p><form>ask</form>"
            "<p>two</p><section id=comments><article>first</article></section></article>",
            "Title\n\none\n\ntwo",
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>all in a form",
            "Title\n\nall in a form",
        ),
        ("<p>cut off <a href='x", "cut off"),
    ],
)
def test_extracts_article_from_single_page(source, text):
    assert extract_article(source, Template()) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None)
def test_malformed_html_yields_trimmed_non_empty_blocks(fragments):
    text = extract_article("".join(fragments), Template())
    assert not text or all(
        block and block == block.strip() for block in text.split("\n\n")
    )


def test_only_ordered_and_nested_equivalence_classes_are_valid():
    outer = [1, 2, 3]
    inner = [4, 5]
    overlapping = [6, 7]
    out_of_order = [8, 9]
    template = Template([outer, inner, overlapping, out_of_order], [9, 8, 7, 6])
    valid = template.nested([1, 4, 0, 5, 4, 5, 6, 2, 7, 9, 8, 3])
    assert valid == {1: 9, 2: 9, 3: 9, 4: 8, 5: 8}


@pytest.mark.parametrize("named", [True, False])
def test_site_template_locates_article_without_semantic_markup(
    spark, monkeypatch, named
):
    if not named:
        monkeypatch.setattr(shuffles, "_MAX_BROADCAST_BYTES", 0)
    rng, rows, expected = Random(1), [], []
    for page_id in range(60):
        body = [prose(rng, rng.randint(1, 60)) for _ in range(rng.randint(1, 6))]
        paragraphs = [prose(rng, 5), *body, *["A much-quoted line."] * (page_id % 2)]
        if page_id >= 40:
            paragraphs = ["One story", "copied to a third of the site & kept <whole>."]
        url = f"https://{rng.choice(['Example.org', 'example.org:443'])}/{page_id}"
        rows.append((page_id, url, make_non_semantic_page(rng, paragraphs, named)))
        expected.append((page_id, url, "\n\n".join(paragraphs)))
    assert_same_rows(extract_main_text(pages(spark, rows)), expected)
    assert not any(
        extract_article(row[2], Template()) == expected_row[2]
        for row, expected_row in zip(rows, expected)
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [f"paragraph {number}" for number in range(20_000)]
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (3, None, "<p>no url", "no url"),
        (None, "not a url", "<p>no id", "no id"),
        *[
            (
                4,
                "http://c.example/",
                "<h1>Same</h1><p>on every page",
                "Same\n\non every page",
            )
        ]
        * 5,
        (
            5,
            "http://b.example/",
            "<p>".join(["", *paragraphs]),
            "\n\n".join(paragraphs),
        ),
        (6, "http://b.example/", "<div>" * 5000 + "deep", "deep"),
    ]
    extracted_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert_same_rows(
        extracted_df, [(page_id, url, text) for page_id, url, _, text in cases]
    )
    assert extract_main_text(pages(spark, [])).count() == 0


def test_extracted_text_matches_article_element_on_sample_pages(spark, sample_dir):
    pages_df = queries.read_corpus_table(spark, sample_dir, "pages").select(
        "page_id", "html"
    )
    rows = queries.page_articles(spark, sample_dir).join(pages_df, "page_id").collect()
    assert len(rows) == pages_df.count()
    for row in rows:
        article_html = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            re.sub("<br?>", "", block)
            for block in re.split("</?(?:p|h1)>", article_html)
        )
        texts = (" ".join(html.unescape(block).split()) for block in blocks)
        assert (row.text, row.n_chars) == (
            (expected := "\n\n".join(filter(None, texts))),
            len(expected),
        )
