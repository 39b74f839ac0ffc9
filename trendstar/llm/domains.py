"""A naive Bayes classifier that predicts per-domain probabilities for each text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstar.llm.arrays import slice_texts
from trendstar.llm.labelled import (
    NUM_FEATURES,
    select_labelled_examples,
    sum_features_by_label,
    collect_by_label,
)
from trendstar.llm.words import WordBatch

# Words are not independent, so cap a text's effective word count. This avoids overconfident
# posteriors, so a text that mixes two domains retains some probability for each.
EVIDENCE_WORDS = 10
# Interpolation weight of the global word distribution in each domain's distribution.
SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model. `log_likelihoods` has one row per domain and one column per word hash."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def membership(self, text: Column) -> Column:
        """Return a struct of the text's `n_words` and its `posteriors`, in `domains` order.

        For a text with no words, the posteriors equal the priors.
        """

        @F.arrow_udf("n_words long, posteriors array<double>")
        def domain_membership(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._membership(texts[batch]) for batch in slice_texts(texts)]
            )

        return domain_membership(text)

    def _membership(self, texts: pa.Array) -> pa.Array:
        features, n_words = _hash_words(texts)
        row_indices = np.repeat(np.arange(len(n_words)), n_words)
        scores = np.empty((len(n_words), len(self.domains)))
        for domain, weights in enumerate(self.log_likelihoods):
            scores[:, domain] = np.bincount(
                row_indices, weights[features], len(n_words)
            )
        scores = (
            self.log_priors + scores / np.maximum(n_words / EVIDENCE_WORDS, 1)[:, None]
        )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
        posteriors = pa.ListArray.from_arrays(
            np.arange(len(n_words) + 1) * len(self.domains),
            (exp_scores / exp_scores.sum(axis=1, keepdims=True)).ravel(),
        )
        return pa.StructArray.from_arrays(
            [n_words, posteriors], ["n_words", "posteriors"]
        )


def fit_domain_classifier(table: DataFrame, label: str) -> DomainClassifier:
    """Fit on all rows with a `label` and a text. If there are none, the model has no domains."""
    examples = select_labelled_examples(table, label)
    label_counts = collect_by_label(examples.groupBy("label").count())
    word_counts = sum_features_by_label(examples, list(label_counts), _word_counts)
    global_probs = (word_counts.sum(axis=0) + 1) / (word_counts.sum() + NUM_FEATURES)
    domain_probs = (word_counts + global_probs) / (
        word_counts.sum(axis=1, keepdims=True) + 1
    )
    likelihoods = (1 - SMOOTHING) * domain_probs + SMOOTHING * global_probs
    return DomainClassifier(
        tuple(label_counts), np.log(list(label_counts.values())), np.log(likelihoods)
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hashed feature index and each text's word count."""
    words = WordBatch(pc.ascii_lower(texts))
    return words.hashes().view(np.int64) & (NUM_FEATURES - 1), words.sizes


def _word_counts(texts: pa.Array) -> np.ndarray:
    return np.bincount(_hash_words(texts)[0], minlength=NUM_FEATURES)
