"""Toxicity scoring with a weighted lexicon and Aho-Corasick matching on normalized text.

Match weights are summed, normalized by text length and converted to a probability. A lexicon can
be written by hand or learned from labelled documents in any language. Scoring is a single pass
with no shuffle, and its cost does not grow with the lexicon size.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.llm.arrays import rebatch_by_text_size
from gainsmith.llm.folding import normalize_text
from gainsmith.llm.labels import sample_labelled_docs

# Common English phrases that use a potentially offensive word harmlessly.
ALLOWLISTED_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

# Added to every word count so that a single match does not flag a short text as toxic.
_LENGTH_SMOOTHING = 50
_STEM_LENGTHS = range(4, 8)
_FIT_ITERATIONS = 400
# Without an L2 penalty, a toxic term gets zero weight if it co-occurs with others in the sample.
_L2_RATIO = 0.5


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus allowlisted phrases within which matches are ignored.

    A term is a word or phrase matched on word boundaries; a trailing ``*`` matches any suffix.
    The log-odds of a text are ``bias`` plus the matched weight per 100 words.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES
    bias: float = -4.0


class _LexiconMatcher:
    """Matches any number of terms and allowlisted phrases in a single pass over a text."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]) -> None:
        self.automaton = ahocorasick.Automaton()
        for index, phrase in (
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ):
            if normalized := normalize_text(phrase):
                pattern = (
                    f" {normalized}" if phrase.endswith("*") else f" {normalized} "
                )
                self.automaton.add_word(pattern, (index, len(pattern)))
        self.automaton.make_automaton()

    def rates(self, text: str | None) -> dict[int, float]:
        """Return matches per 100 words by term index, excluding those in allowlisted phrases."""
        normalized = f" {normalize_text(text)} "
        matches = list(self.automaton.iter(normalized)) if len(self.automaton) else []
        # Sort by end and length, descending, so an allowlisted phrase precedes the terms inside it.
        matches.sort(key=lambda match: (match[0], match[1][1]), reverse=True)
        counts = Counter()
        allowlist_start = len(normalized)
        for end, (index, length) in matches:
            if index is None:
                allowlist_start = min(allowlist_start, end - length)
            elif end - length < allowlist_start:
                counts[index] += 1
        length = normalized.count(" ") - 1 + _LENGTH_SMOOTHING
        return {index: 100 * count / length for index, count in counts.items()}


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def toxicity_score(lexicon: Lexicon, text: Column | str = "text") -> Column:
    """Return the probability, from 0 to 1, that a text is toxic.

    The score depends only on the text, not on ids or other columns, so identical texts score the
    same. Null and empty texts match nothing and get the lowest score. Texts are never truncated.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _LexiconMatcher(lexicon.weights, lexicon.exceptions)
        weights = list(lexicon.weights.values())
        for texts in batches:
            weighted_sums = [
                sum(
                    weights[index] * rate
                    for index, rate in matcher.rates(text.as_py()).items()
                )
                for text in texts
            ]
            yield pa.array(_sigmoid(lexicon.bias + np.array(weighted_sums, float)))

    return F.arrow_udf(score, "double")(text)


def _extract_terms(text: str | None) -> list[str]:
    """Return the distinct words and wildcard stems that would match a text."""
    stems = set(normalize_text(text).split())
    terms = list(stems)
    for stem_length in reversed(_STEM_LENGTHS):
        stems = {stem[:stem_length] for stem in stems}
        terms += [stem + "*" for stem in stems if len(stem) == stem_length]
    return terms


def _select_candidate_terms(
    sample_df: DataFrame, max_terms: int, min_lift: float
) -> list[str]:
    """Return the top words and stems with a toxic-to-clean lift of at least ``min_lift``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, 8 << 20):
            for label in (0, 1):
                doc_freq = Counter()
                for text in (
                    batch["text"].filter(batch["label"].to_numpy() == label).to_pylist()
                ):
                    doc_freq.update(_extract_terms(text))
                counts = np.fromiter(doc_freq.values(), np.int64)
                terms = pa.array(list(doc_freq), pa.string())
                yield pa.record_batch(
                    {"term": terms, "toxic": counts * label, "texts": counts}
                )

    num_toxic, num_docs = sample_df.select(F.sum("label"), F.count("*")).first()
    if not num_toxic:
        return []
    toxic_freq = F.col("toxic")
    clean_freq = F.col("texts") - F.col("toxic")
    lift = toxic_freq / num_toxic / ((clean_freq + 0.5) / (num_docs - num_toxic + 1))
    candidates_df = (
        sample_df.mapInArrow(count_terms, "term string, toxic long, texts long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .filter((toxic_freq > 1) & (lift >= min_lift))
        .orderBy(F.desc(toxic_freq * F.log(lift)), "term")
    )
    return [row.term for row in candidates_df.limit(max_terms).collect()]


def _fit_sparse_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit a non-negative elastic-net logistic regression on a sparse matrix in COO format.

    Column 0 is the bias, which is neither constrained nor regularized. Uses accelerated
    projected gradient descent, with step sizes from a diagonal bound on the Hessian.
    """
    row_sums = np.bincount(rows, values, len(labels))
    step_sizes = 4 / np.maximum(np.bincount(columns, values * row_sums[rows]), 1e-9)
    shrinkage = step_sizes[1:] * penalty
    weights = lookahead = np.zeros(len(step_sizes))
    for step in range(_FIT_ITERATIONS):
        errors = (
            _sigmoid(np.bincount(rows, values * lookahead[columns], len(labels)))
            - labels
        )
        updated = lookahead - step_sizes * np.bincount(columns, values * errors[rows])
        updated[1:] = np.maximum(updated[1:] - shrinkage, 0) / (
            1 + _L2_RATIO * shrinkage
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights


def fit_lexicon(
    docs_df: DataFrame,
    labels_df: DataFrame,
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES,
    max_training_rows: int = 50_000,
    max_terms: int = 2_000,
    min_lift: float = 4.0,
    penalty: float = 0.1,
) -> Lexicon:
    """Fit a lexicon to ``labels_df.toxic`` using at most ``max_training_rows`` documents.

    Spark selects the ``max_terms`` words and stems most associated with toxic texts and matches
    them against the sample. Weights come from a logistic regression whose ``penalty`` drops terms
    that merely co-occur with abusive ones. Null labels and labels without a document are ignored.
    If there are no toxic examples, the lexicon is empty and scores every text as non-toxic.
    """
    sample_df = sample_labelled_docs(docs_df, labels_df, "toxic", max_training_rows)
    terms = _select_candidate_terms(sample_df, max_terms, min_lift)
    if not terms:
        return Lexicon({}, exceptions)

    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _LexiconMatcher(["", *terms], exceptions)
        for texts in batches:
            sparse_rows = [
                [(0, 1.0), *matcher.rates(text.as_py()).items()] for text in texts
            ]
            yield pa.array(sparse_rows, pa.map_(pa.int32(), pa.float64()))

    table = sample_df.select(
        "label", F.arrow_udf(featurize, "map<int, double>")("text")
    ).toArrow()
    label, rates = (column.combine_chunks() for column in table.columns)
    row_indices = np.repeat(np.arange(len(rates)), np.diff(rates.offsets))
    bias, *weights = _fit_sparse_logistic(
        row_indices,
        rates.keys.to_numpy(),
        rates.items.to_numpy(),
        label.to_numpy(),
        penalty,
    ).tolist()
    term_weights = {term: weight for term, weight in zip(terms, weights) if weight}
    return Lexicon(term_weights, exceptions, bias)
