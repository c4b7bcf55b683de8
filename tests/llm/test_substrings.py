"""Test repeated-passage removal against hand-computed examples and a brute-force reference."""

from random import Random

import pytest

from gainsmith.llm import queries, shuffles
from gainsmith.llm.definitions import REPEATED_PASSAGE_CUTS_SQL
from gainsmith.llm.substrings import cut_repeated_passages, remove_repeated_passages
from tests.comparing import assert_same_rows
from tests.llm.corpora import assert_matches_sql, documents, make_unique_words, words_of


def reference_deduplicated_words(rows, window_size):
    sliding_windows = lambda words: [
        tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)
    ]
    min_doc_id = {}
    for doc_id, text in sorted(rows, reverse=True):
        min_doc_id.update(dict.fromkeys(sliding_windows(words_of(text)), doc_id))
    words_by_doc = {}
    for doc_id, text in rows:
        words = words_of(text)
        duplicate_starts = (
            i
            for i, window in enumerate(sliding_windows(words))
            if min_doc_id[window] < doc_id
        )
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        words_by_doc[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return words_by_doc


def test_worked_example_with_edge_case_rows(spark):
    rows = [
        (1, "a b c d e f"),
        (2, "x\ta  b\nc d\ny  é"),
        (3, "a b c d e f"),
        (4, "A b c, a b"),
        (5, "p q r p q r"),
        (6, "d e f a b c z b c d"),
        (7, "c d y"),
        (8, "k l m a b c"),
        (8, "k l m a b c"),
        (9, None),
        (10, ""),
        (None, "a b c"),
    ]
    assert_same_rows(
        cut_repeated_passages(documents(spark, rows), window_words=3),
        [
            (1, "a b c d e f", 6, 0, []),
            (2, "x\ty  é", 7, 4, [(1, 5)]),
            (3, "", 6, 6, [(0, 6)]),
            (4, "A b c, a b", 5, 0, []),
            (5, "p q r p q r", 6, 0, []),
            (6, "z ", 10, 9, [(0, 6), (7, 10)]),
            (7, "", 3, 3, [(0, 3)]),
            *[(8, "k l m ", 6, 3, [(3, 6)])] * 2,
            (9, None, 0, 0, []),
            (10, "", 0, 0, []),
            (None, "a b c", 3, 0, []),
        ],
    )


@pytest.mark.parametrize("cramped", [False, True])
def test_matches_brute_force_on_random_texts(spark, monkeypatch, cramped):
    if cramped:
        monkeypatch.setattr(shuffles, "_RECORDS_PER_CHUNK", 10)
        monkeypatch.setattr(shuffles, "_MAX_BROADCAST_BYTES", 0)
    rng = Random(5)
    doc_ids = rng.sample(range(-(2**62), 2**62 - 1), 152)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 80))) for _ in range(150)]
    long_doc = make_unique_words("w", 100_000)
    rows = list(
        zip(doc_ids, [*texts, " ".join(long_doc), " ".join(["new", *long_doc[-30:]])])
    )
    results = cut_repeated_passages(documents(spark, rows), window_words=12).collect()
    assert {
        row.doc_id: words_of(row.text) for row in results
    } == reference_deduplicated_words(rows, 12)
    assert all(
        row.n_words - row.n_removed == len(words_of(row.text)) for row in results
    )


def test_preserves_other_columns(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "a b c")])
    deduplicated_df = remove_repeated_passages(docs_df, window_words=2)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df, documents(spark, [(1, "a b"), (2, "c")]))


@pytest.mark.parametrize("rows", [[], [(1, "too short"), (2, "too short")]])
def test_empty_input_and_texts_shorter_than_window_are_unchanged(spark, rows):
    assert_same_rows(
        cut_repeated_passages(documents(spark, rows)).select("doc_id", "text"), rows
    )


def test_matches_reference_sql_on_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    cuts_df = queries.repeated_passage_cuts(spark, data_dir)
    assert_matches_sql(cuts_df, REPEATED_PASSAGE_CUTS_SQL, data_dir, "documents")
