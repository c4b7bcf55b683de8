"""Test MinHash near-duplicate grouping against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gainsmith.llm import minhash as module
from gainsmith.llm import queries
from gainsmith.llm.definitions import NEAR_DUPLICATE_DOCUMENTS_SQL
from gainsmith.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_matches_sql,
    documents,
    make_unique_words,
    reference_connected_components,
    words_of,
)


def reference_duplicate_clusters(rows, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text, lower=True)
        n_shingles = max(len(words) - shingle_size + 1, bool(words))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size]) for i in range(n_shingles)
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return words


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    minhash = MinHash(shingle_words=1)
    match_rates = []
    for trial in range(40):
        words = make_unique_words(f"t{trial}-", size * 5 // 4)
        texts = pa.array([" ".join(words[:size]), " ".join(words[-size:])])
        match_rates.append(
            np.equal(*minhash.signatures(*minhash.shingles(texts))).mean()
        )
    assert np.mean(match_rates) == pytest.approx(3 / 5, abs=0.03)


def test_band_size_is_derived_from_false_negative_rate():
    assert (MinHash(similarity=0.85).band_bins, MinHash(similarity=0.8).band_bins) == (
        8,
        6,
    )
    with pytest.raises(ValueError, match="too few"):
        MinHash(similarity=0.1, bins=4)


def test_clusters_chains_and_shared_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "_HUB_GROWTH", 8)
    rng = Random(1)
    base_words = make_unique_words("base", 120)
    shared_passage = make_unique_words("passage", 70)
    texts = [apply_random_edits(rng, base_words, rng.randint(0, 6)) for _ in range(150)]
    texts += [
        shared_passage + make_unique_words(f"own{i}-", rng.randint(3, 25))
        for i in range(120)
    ]
    texts.append(make_unique_words("chain", 100))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    groups_df = find_near_duplicate_groups(documents(spark, rows), MinHash(3, 0.85))
    assert_same_rows(groups_df, reference_duplicate_clusters(rows, 3, 85))


def test_threshold_boundary_and_edge_case_rows(spark):
    at_threshold = make_unique_words("at", 20)
    below_threshold = make_unique_words("below", 19)
    long_doc = make_unique_words("long", 100_000)
    texts = [
        at_threshold,
        at_threshold[:17],
        below_threshold,
        below_threshold[:16],
        long_doc,
        [*long_doc[:90_000], *make_unique_words("end", 20_000)],
    ]
    rows = [*enumerate(map(" ".join, texts)), (6, None), (7, None), (8, ""), (9, " \n")]
    rows += [(10, "Word É"), (11, "wORD\tÉ É"), (12, "word é")]
    edge_case_rows = [(None, "Word É"), (10, "Word É"), (11, "wORD\tÉ É")]
    expected = reference_duplicate_clusters(rows, 1, 85)
    assert [root for _, _, root, _ in expected] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
        10,
        12,
    ]
    assert_same_rows(
        find_near_duplicate_groups(
            documents(spark, rows + edge_case_rows), MinHash(1, 0.85)
        ),
        [*expected, (None, 2, None, True), (10, 2, 10, True), (11, 2, 10, False)],
    )


def test_drop_near_duplicates_keeps_lowest_id_and_all_columns(spark):
    docs_df = documents(spark, [(2, "a b"), (1, "A  b"), (3, "a"), (4, None)])
    assert_same_rows(drop_near_duplicates(docs_df), docs_df.filter("doc_id != 2"))
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_matches_reference_sql_on_sample_corpus(spark, sample_dir):
    groups_df = queries.near_duplicate_documents(spark, sample_dir)
    assert_matches_sql(groups_df, NEAR_DUPLICATE_DOCUMENTS_SQL, sample_dir, "documents")
