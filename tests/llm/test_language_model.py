"""Test the interpolated n-gram model against a pure-Python reference implementation."""

import math
import zlib
from collections import Counter
from functools import partial
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gainsmith.llm import language_model, queries, shuffles
from gainsmith.llm.language_model import (
    score_with_interpolated_model,
    fit_mixture_weights,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, words_of

START, END = object(), object()


def trigrams(text):
    tokens = [START, START, *words_of(text, lower=True), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def reference_scores(rows, is_train):
    """Yield expected scores, giving equal weight to every estimate whose context was seen."""
    ngram_counts = Counter()
    context_counts = Counter()
    for doc_id, text in rows:
        for trigram in trigrams(text) if is_train(doc_id) else ():
            ngram_counts.update(trigram[start:] for start in range(3))
            context_counts.update(trigram[start:-1] for start in range(3))
    train_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    for doc_id, text in rows:
        known_tokens = base_score = score = 0
        for trigram in trigrams(text):
            suffixes = [
                trigram[start:]
                for start in range(3)
                if context_counts[trigram[start:-1]]
            ]
            estimates = [
                1 / (vocab_size + 1),
                *(
                    ngram_counts[ngram] / context_counts[ngram[:-1]]
                    for ngram in suffixes
                ),
            ]
            known_tokens += ngram_counts[trigram[2:]] > 0
            base_score += math.log10(
                (ngram_counts[trigram[2:]] + 1) / (train_tokens + vocab_size + 1)
            )
            score += math.log10(sum(estimates) / len(estimates))
        yield doc_id, is_train(doc_id), len(
            trigrams(text)
        ), known_tokens, train_tokens, base_score, score


def generate_markov_text(rng, length):
    """Generate text from a noisy second-order Markov chain."""
    words = [rng.randrange(9), rng.randrange(9)]
    while len(words) < length:
        likely_word = (words[-1] + 2 * words[-2]) % 9
        words.append(likely_word if rng.random() < 0.8 else rng.randrange(9))
    return " ".join(f"w{word}" for word in words)


def test_counts_and_interpolated_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shuffles, "_RECORDS_PER_CHUNK", 50)
    monkeypatch.setattr(language_model, "Packets", partial(shuffles.Packets, fan_out=3))
    rng = Random(1)
    texts = [
        " ".join(rng.choices("aAbcÉéxyz", k=rng.randint(0, 30))) for _ in range(60)
    ]
    rows = [
        *enumerate(
            [*texts, "unseen words a", None, "", generate_markov_text(rng, 50_000)]
        )
    ]
    rows += [
        (64, generate_markov_text(rng, 50_000)),
        (None, "a b"),
        (1, texts[1]),
        (1, "c c\n\tc"),
    ]
    is_train = F.col("doc_id") % 3 > 0
    scores_df = score_with_interpolated_model(
        documents(spark, rows), is_train, deleted_share=0, block_bytes=200
    )
    assert_same_rows(
        scores_df, reference_scores(rows, lambda doc_id: bool(doc_id and doc_id % 3))
    )


def test_expectation_maximisation_recovers_known_mixture_weights():
    estimates = np.array([[0.7, 0.1, 0], [0.2, 0.2, 0], [0.1, 0.7, 0]])
    token_counts = 1e7 * estimates @ [0.25, 0.75, 0]
    weights = fit_mixture_weights(
        estimates, token_counts, np.array([True, True, False])
    )
    assert weights == pytest.approx([0.25, 0.75, 0], abs=1e-3)


def test_held_out_cross_entropy_is_close_to_source_entropy(spark):
    rng = Random(2)
    docs_df = documents(
        spark, ((doc_id, generate_markov_text(rng, 300)) for doc_id in range(400))
    )
    held_out_df = score_with_interpolated_model(docs_df, F.col("doc_id") >= 100).filter(
        ~F.col("trains")
    )
    n_tokens, base_score, score = (
        held_out_df.groupBy().sum("n_tokens", "base_score", "score").first()
    )
    entropy = -sum(prob * math.log10(prob) for prob in [0.8 + 0.2 / 9, *[0.2 / 9] * 8])
    assert entropy < -score / n_tokens < entropy + 0.03 < 0.9 < -base_score / n_tokens


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_with_interpolated_model(
        documents(spark, [(1, "a b")]), F.lit(False), order=2
    )
    assert_same_rows(untrained_df, [(1, False, 3, 0, 0, 0.0, 0.0)])
    assert (
        score_with_interpolated_model(
            documents(spark, []), F.lit(True), order=1
        ).count()
        == 0
    )


def test_outperforms_unigram_baseline_on_held_out_sample_documents(spark, sample_dir):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.8
