"""Test the quadratic discriminant (QDA) model against the standard formula and held-out data."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gainsmith.llm import queries
from gainsmith.llm.labels import sample_labelled_docs
from gainsmith.llm.quality import (
    STATISTIC_NAMES,
    compute_document_statistics,
    fit_quality_model,
    quality_score,
)
from tests.llm.corpora import documents, junk, prose, table


def scores(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", quality_score(model)
    )
    return np.array([score for _, score in sorted(scored_df.collect())])


def labels(spark, rows):
    return table(spark, rows, "doc_id long, quality int")


def make_labelled_corpus(seed):
    rng = Random(seed)
    good_texts = [prose(rng, rng.randint(1, 400)) for _ in range(200)]
    return (
        good_texts + [junk(rng, rng.randint(40, 400)) for _ in range(60)],
        [1] * 200 + [0] * 60,
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, targets = make_labelled_corpus(1)
    label_rows = [*enumerate(targets), (None, 1), (3, None), (9999, 0)]
    return fit_quality_model(
        documents(spark, enumerate(texts)),
        labels(spark, label_rows),
        pooling=0.1,
        shrinkage=0.02,
    )


def test_document_statistics_are_independent_of_batching():
    texts = ["same same", "same", None, "", " \n", "A!! | b.", "é" * 40]
    batched = compute_document_statistics(pa.array(texts))
    unbatched = [
        compute_document_statistics(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert (
        batched.shape == (len(texts), len(STATISTIC_NAMES))
        and np.isfinite(batched).all()
    )
    assert np.array_equal(batched, unbatched)


def test_scores_match_reference_qda_formula(spark, model):
    (train_texts, targets), (test_texts, _) = make_labelled_corpus(
        1
    ), make_labelled_corpus(2)
    test_texts = [
        f"{good} {bad[: len(good) // 3]}"
        for good, bad in zip(test_texts, test_texts[200:])
    ]
    train_features = compute_document_statistics(pa.array(train_texts))
    test_features = compute_document_statistics(pa.array(test_texts))
    class_features = [train_features[np.array(targets) == label] for label in (0, 1)]
    class_covs = [np.cov(features.T, bias=True) for features in class_features]
    pooled_cov = sum(
        len(features) * cov for features, cov in zip(class_features, class_covs)
    ) / len(train_features)
    discriminants = []
    for features, cov in zip(class_features, class_covs):
        cov = 0.98 * (0.9 * cov + 0.1 * pooled_cov) + 0.02 * np.diag(
            train_features.var(axis=0) + 1e-6
        )
        centred = test_features - features.mean(axis=0)
        mahalanobis_sq = np.einsum("ij,jk,ik->i", centred, np.linalg.inv(cov), centred)
        discriminants.append(
            np.log(len(features) + 1) - (np.linalg.slogdet(cov)[1] + mahalanobis_sq) / 2
        )
    expected = np.exp(discriminants[1] - np.logaddexp(*discriminants))
    assert scores(spark, model, test_texts) == pytest.approx(expected, abs=1e-6)


def test_classifies_unseen_prose_and_junk(spark, model):
    texts, targets = make_labelled_corpus(2)
    assert np.array_equal(scores(spark, model, texts) >= 0.7, targets)


def test_scores_null_empty_duplicate_and_very_long_texts(spark, model):
    clean_text = prose(Random(4), 2000)
    null_score, empty_score, clean_score, duplicate_score, spam_score = scores(
        spark,
        model,
        [None, "", clean_text, clean_text, clean_text + " BUY!!" * 300_000],
    )
    assert (
        0 <= null_score == empty_score <= 1
        and clean_score == duplicate_score > 0.7 > spam_score >= 0
    )
    assert not len(scores(spark, model, []))


@pytest.mark.parametrize(("marks", "share"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_class_prior_when_a_class_is_missing(spark, marks, share):
    model = fit_quality_model(
        documents(spark, [(0, "a b"), (1, "c")]), labels(spark, marks)
    )
    assert not model.discriminates
    assert scores(spark, model, ["x", "Y!! Y!!"]) == pytest.approx([share, share])


def test_training_sample_is_capped_at_max_rows(spark):
    docs_df = documents(spark, ((doc_id, "text") for doc_id in range(50)))
    labels_df = labels(spark, ((doc_id, doc_id % 2) for doc_id in range(500)))
    assert (
        sample_labelled_docs(docs_df, labels_df, "quality", max_rows=20).count() == 20
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    rows = scored_df.join(
        queries.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted == row.quality for row in rows]) >= 0.97
