"""Resample a corpus to target domain weights, where a document may belong to several domains.

A document with n tokens, posteriors p and sampling rate r contributes an expected r * n * p[d]
tokens to domain d. The rates are fitted by least squares between those totals and the targets,
using accelerated projected gradient descent (Beck and Teboulle, 2009). Each step is one aggregation
over all documents. A rate depends only on the document's posteriors and the gradient history, so
tasks replay the gradients instead of persisting the rates after every step.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstar.errors import SettingError
from trendstar.llm.corpus import passthrough_struct, store, sanitised_text
from trendstar.llm.domains import DomainClassifier

RESULT_COLUMNS = ("n_tokens", "domain", "posteriors", "rate", "copies")
MAX_STEPS = 100
# Convergence tolerance for each domain's total, as a fraction of the sum of all targets.
TOLERANCE = 1e-3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixtureConfig:
    """Target domain `weights` and the maximum sampling rate per document.

    Domains without a weight keep their share of the corpus, and the others split the remainder by
    weight. Weights for unknown domains are ignored. Unless `total_tokens` is set, the mixture
    matches the corpus size, capped by what the scarcest domain can supply at `max_rate`.
    """

    weights: Mapping[str, float]
    max_rate: float = 4.0
    total_tokens: float | None = None

    def __post_init__(self):
        if (
            self.max_rate <= 0
            or min([*self.weights.values(), self.total_tokens or 0]) < 0
        ):
            raise SettingError(
                "weights and sizes cannot be negative, and max_rate must be above 0"
            )

    def targets(self, domains: Sequence[str], corpus_totals: np.ndarray) -> np.ndarray:
        """Return the target token count per domain, given the counts in the input corpus."""
        shares = corpus_totals / (corpus_totals.sum() or 1)
        weights = np.array(
            [self.weights.get(domain, np.nan) for domain in domains], float
        )
        is_weighted = ~np.isnan(weights) & (corpus_totals > 0)
        active_weights = weights[is_weighted]
        shares[is_weighted] = (
            shares[is_weighted].sum() * active_weights / (active_weights.sum() or 1)
        )
        if self.total_tokens is not None:
            return shares * self.total_tokens
        size_limits = self.max_rate * corpus_totals[shares > 0] / shares[shares > 0]
        return shares * size_limits.min(initial=corpus_totals.sum())


def compute_mixing_rates(
    docs_df: DataFrame,
    classifier: DomainClassifier,
    mixture: MixtureConfig,
    tokens: str | None = None,
    seed: int = 0,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Append `RESULT_COLUMNS` to the `carry` columns (default: all), replacing same-named ones.

    `domain` is the most probable domain, with ties broken alphabetically. `copies` is `rate`
    stochastically rounded using a hash of `seed`, id and text. Tokens are counted as words unless
    `tokens` names a count column, where null means 0. Null or empty texts have no words and use
    the priors as posteriors; long texts are not truncated. Every row counts independently, even
    with a null or duplicate id. With no domains every rate is 1, and empty input produces empty
    output. Infeasible targets are approximated as closely as possible, and a warning is logged.
    """
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2.0**53
    )
    n_tokens = (
        F.greatest("counted", F.lit(0)) if tokens else F.col("membership.n_words")
    )
    scored_df = store(
        docs_df.select(
            passthrough_struct(docs_df, carry, RESULT_COLUMNS),
            uniform_draw.alias("draw"),
            (F.col(tokens) if tokens else F.lit(0)).cast("long").alias("counted"),
            classifier.membership(sanitised_text()).alias("membership"),
        ).select("row", "draw", n_tokens.alias("n_tokens"), "membership.posteriors")
    )
    state = _fit_rates(
        scored_df.select("n_tokens", "posteriors"), classifier.domains, mixture
    )
    domains = F.lit(list(classifier.domains)).cast("array<string>")
    argmax_position = F.expr("int(array_position(posteriors, array_max(posteriors)))")
    return scored_df.withColumn("rate", state.rate(F.col("posteriors"))).select(
        "row.*",
        "n_tokens",
        F.get(domains, argmax_position - 1).alias("domain"),
        F.map_from_arrays(domains, "posteriors").alias("posteriors"),
        "rate",
        F.expr("floor(rate) + bigint(draw < rate - floor(rate)) AS copies"),
    )


def mix_documents(
    docs_df: DataFrame,
    classifier: DomainClassifier,
    mixture: MixtureConfig,
    seed: int = 0,
) -> DataFrame:
    """Emit each row unchanged, with the number of copies given by `compute_mixing_rates`."""
    wrapped_df = docs_df.select(F.struct("*").alias("document"), "doc_id", "text")
    rates_df = compute_mixing_rates(
        wrapped_df, classifier, mixture, seed=seed, carry=["document"]
    )
    return rates_df.select(
        F.inline(F.array_repeat("document", F.col("copies").cast("int")))
    )


@dataclass(frozen=True)
class _GradientDescentState:
    """History of per-domain gradients, starting from a rate of 1 for every document."""

    n_domains: int
    max_rate: float
    gradients: tuple[np.ndarray, ...] = ()

    def step(self, gradient: np.ndarray) -> _GradientDescentState:
        # Round off floating-point differences caused by the order in which partial sums are merged.
        return _GradientDescentState(
            self.n_domains, self.max_rate, (*self.gradients, gradient.round(9))
        )

    def rate(self, posteriors: Column) -> Column:
        @F.arrow_udf("double")
        def mixing_rate(posteriors: pa.Array) -> pa.Array:
            return pa.array(self._replay(self._matrix(posteriors)))

        return mixing_rate(posteriors)

    def totals(self, scored_df: DataFrame) -> np.ndarray:
        """Return the expected token count per domain at the current rates."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.n_domains)
            for batch in batches:
                posteriors = self._matrix(batch["posteriors"])
                totals += (
                    self._replay(posteriors) * batch["n_tokens"].to_numpy()
                ) @ posteriors
            yield pa.record_batch({"totals": [totals]})

        sums = [
            F.expr(f"coalesce(sum(totals[{domain}]), 0D)")
            for domain in range(self.n_domains)
        ]
        partial_sums_df = scored_df.mapInArrow(sum_partition, "totals array<double>")
        return np.array(partial_sums_df.agg(F.array(*sums)).first()[0], float)

    def _matrix(self, posteriors: pa.Array) -> np.ndarray:
        return posteriors.flatten().to_numpy().reshape(len(posteriors), self.n_domains)

    def _replay(self, posteriors: np.ndarray) -> np.ndarray:
        rates = previous_rates = np.ones(len(posteriors))
        for step, gradient in enumerate(self.gradients):
            unclipped_rates = (
                _apply_momentum(rates, previous_rates, step) - posteriors @ gradient
            )
            rates, previous_rates = np.clip(unclipped_rates, 0, self.max_rate), rates
        return rates


def _apply_momentum(current: np.ndarray, previous: np.ndarray, step: int) -> np.ndarray:
    """Extrapolate with Nesterov momentum. Applies equally to rates and to their totals."""
    return current + max(step - 1, 0) / (step + 2) * (current - previous)


def _fit_rates(
    scored_df: DataFrame, domains: Sequence[str], mixture: MixtureConfig
) -> _GradientDescentState:
    """Minimise the sum of (total - target)^2 / corpus total, over rates in [0, `max_rate`].

    Documents are weighted by token count and posteriors sum to 1, so the objective's curvature
    is at most 1. A step size of 1 therefore works for any corpus.
    """
    state = _GradientDescentState(len(domains), mixture.max_rate)
    totals = previous_totals = corpus_totals = state.totals(scored_df)
    if not corpus_totals.any():
        return state
    targets = mixture.targets(domains, corpus_totals)
    abs_tolerance = TOLERANCE * targets.sum()
    for step in range(MAX_STEPS):
        residuals = _apply_momentum(totals, previous_totals, step) - targets
        state = state.step(residuals / np.where(corpus_totals > 0, corpus_totals, 1))
        totals, previous_totals = state.totals(scored_df), totals
        if np.abs(totals - targets).max() <= abs_tolerance:
            return state
        if np.abs(totals - previous_totals).max() <= abs_tolerance / 100:
            break
    log.warning(
        "domains %s get %s tokens instead of %s",
        domains,
        totals.round(),
        targets.round(),
    )
    return state
