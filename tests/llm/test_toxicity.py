"""Test text normalization, lexicon matching and fitting. Insults and obfuscations are synthetic."""

import math
from random import Random

import pytest

from gainsmith.llm import queries
from gainsmith.llm.folding import normalize_text
from gainsmith.llm.toxicity import Lexicon, fit_lexicon, toxicity_score
from tests.llm.corpora import documents, prose, table, insert_insults

LEXICON = Lexicon({"idiot*": 3.0, "trash": 2.0, "shut up": 1.0, "loser": 2.5})


def scores(spark, lexicon, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", toxicity_score(lexicon)
    )
    return [score for _, score in sorted(scored_df.collect())]


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("ID10T", "idiot"),
        ("1d!ot", "idiot"),
        ("іdіоt", "idiot"),
        ("ｉｄｉｏｔ", "idiot"),
        ("id\u200bi\u0336ot", "idiot"),
        ("10$3r", "loser"),
        ("tr@5h$$$", "trash"),
        ("“trash!!”", "trash"),
        ("Shut,\n  UP", "shut up"),
    ],
)
def test_normalization_removes_obfuscation(disguised, plain):
    assert normalize_text(disguised) == normalize_text(plain)


@pytest.mark.parametrize(
    ("one", "other"), [("455", "ass"), ("côte", "cote"), ("a b", "ab")]
)
def test_normalization_keeps_numbers_accents_and_word_boundaries_distinct(one, other):
    assert normalize_text(one) != normalize_text(other)


def test_score_is_sigmoid_of_length_normalized_weight(spark):
    weight_by_text = {
        "you 1d10ts": 3.0,
        "trash trash, shut up": 5.0,
        "the trash can is full": 0.0,
        "trash can trash": 2.0,
        "take out the TR4SH loser": 2.5,
        "closer to the trashy ashtray": 0.0,
        "": 0.0,
    }
    expected = [
        1 / (1 + math.exp(4 - 100 * weight / (max(len(text.split()), 1) + 50)))
        for text, weight in weight_by_text.items()
    ]
    assert scores(spark, LEXICON, list(weight_by_text)) == pytest.approx(expected)


def test_scores_null_empty_duplicate_and_very_long_texts(spark):
    long_text = "fine " * 300_000
    texts = [
        None,
        "",
        "loser",
        "loser",
        long_text,
        long_text + "loser",
        long_text + "loser " * 10_000,
    ]
    (
        null_score,
        empty_score,
        toxic_score,
        duplicate_score,
        clean_score,
        one_match_score,
        toxic_suffix_score,
    ) = scores(spark, LEXICON, texts)
    assert (
        null_score
        == empty_score
        == clean_score
        < one_match_score
        < 0.5
        < toxic_suffix_score
        and toxic_score == duplicate_score > 0.5
    )
    assert scores(spark, LEXICON, []) == []


def test_fit_lexicon_is_language_agnostic_and_robust_to_duplicates(spark):
    rng = Random(3)
    insults = ["grobnik", "zwörp", "snarf"]
    clean_texts = [prose(rng, rng.randint(5, 200)) for _ in range(400)]
    toxic_texts = [
        insert_insults(rng, prose(rng, len(text) // 6), insults)
        for text in clean_texts[:80]
    ]
    train_texts = [*clean_texts[:300], *toxic_texts[:40], *toxic_texts[:1] * 150, None]
    label_rows = [
        (doc_id, int(300 <= doc_id < 490)) for doc_id in range(len(train_texts))
    ]
    edge_case_labels = [(None, 1), (0, None), (1, 7), (9999, 1), label_rows[5]]
    lexicon = fit_lexicon(
        documents(spark, enumerate(train_texts)),
        labels(spark, label_rows + edge_case_labels),
    )
    held_out_scores = scores(
        spark, lexicon, [*clean_texts[300:], *toxic_texts[40:], "GR0BN1K, 5n4rf!"]
    )
    assert [score >= 0.5 for score in held_out_scores] == [False] * 100 + [True] * 41


def test_fit_lexicon_learns_short_stem_from_unique_suffixes(spark):
    rng = Random(4)
    clean_texts = [prose(rng, 60) for _ in range(120)]
    toxic_texts = [
        f"{text} zorg{suffix}a zorg{suffix}o"
        for text, suffix in zip(clean_texts, "abcdefghjkmnpqrstuvw")
    ]
    label_rows = [(doc_id, int(doc_id >= 100)) for doc_id in range(115)]
    train_df = documents(spark, enumerate(clean_texts[20:] + toxic_texts[:15]))
    held_out_scores = scores(
        spark,
        fit_lexicon(train_df, labels(spark, label_rows)),
        clean_texts[15:20] + toxic_texts[15:],
    )
    assert [score >= 0.5 for score in held_out_scores] == [False] * 5 + [True] * 5


@pytest.mark.parametrize("marks", [[], [(0, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, marks):
    lexicon = fit_lexicon(documents(spark, [(0, "some text")]), labels(spark, marks))
    assert not lexicon.weights and max(scores(spark, lexicon, ["idiot", None])) < 0.5


def test_held_out_recall_and_precision_on_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scored_df.join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.85 * sum(row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)
