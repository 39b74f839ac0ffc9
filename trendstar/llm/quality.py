"""Document quality rules and host-level filtering, using only built-in DataFrame functions.

Each host's failure rate is shrunk towards a beta prior fitted across all hosts by the method of
moments (Kleinman, JASA 1973). This avoids blocking a host on a small sample, such as two bad
pages, while still blocking one with thousands.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstar.llm.corpus import (
    NON_WHITESPACE,
    WHITESPACE,
    passthrough_struct,
    let,
    store,
    sanitised_text,
)
from trendstar.operators.joins import lookup_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WORDS = 3
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
RESULT_COLUMNS = (
    *METRIC_COLUMNS,
    "failed_rules",
    "host",
    "host_failure_rate",
    "host_blocked",
    "kept",
)
# Clamp the prior strength (a pseudo-count of documents) regardless of between-host variance.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. A document exactly at a threshold passes."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 20
    max_dup_line_percent: int = 50
    min_word_length: int = 2
    max_word_length: int = 20
    max_host_failure_rate: float = 0.5
    # To be blocked, a host must also exceed the mean failure rate by this many standard deviations.
    host_deviations: float = 2.0

    def failed(self) -> Column:
        """Return an array of the failed rule names, evaluated on `METRIC_COLUMNS`."""
        n_words = F.col("n_words")
        n_chars = F.col("word_chars")
        conditions = {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "dup_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * F.col("n_lines"),
            "word_length": ~n_chars.between(
                self.min_word_length * n_words, self.max_word_length * n_words
            ),
        }
        return F.array_compact(
            F.array(*(F.when(cond, name) for name, cond in conditions.items()))
        )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    source_col: str = "source",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate the quality rules for each document and its host.

    Returns the `carry` columns (default: all) followed by `RESULT_COLUMNS`, which replace input
    columns of the same name. A document is `kept` if it passes every rule and its host is not
    blocked. `source_col` holds a URL or hostname; if it is null or blank, only the text rules apply.

    Null text has zero words and fails as too short. Text is never truncated. Rows are not
    deduplicated, so those with null or duplicate ids each count. Empty input gives empty output.
    """
    metrics_df = store(
        docs.select(
            passthrough_struct(docs, carry, RESULT_COLUMNS),
            extract_host(F.col(source_col)).alias("host"),
            compute_text_metrics(sanitised_text()).alias("measures"),
        )
    )
    checked_df = metrics_df.select("row", "host", "measures.*").withColumn(
        "failed_rules", rules.failed()
    )
    hosts_df = evaluate_hosts(checked_df, rules).select(
        "host", "host_failure_rate", "host_blocked"
    )
    return (
        lookup_join(checked_df, hosts_df, ["host"], "left")
        .withColumn("host_blocked", F.coalesce("host_blocked", F.lit(False)))
        .withColumn("kept", F.expr("size(failed_rules) = 0 AND NOT host_blocked"))
        .select("row.*", *RESULT_COLUMNS)
    )


def drop_low_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all columns unchanged."""
    nested_df = docs.select(
        F.struct("*").alias("document"), "text", F.col(source_col).alias("origin")
    )
    evaluated_df = evaluate_quality(nested_df, rules, "origin", carry=["document"])
    return evaluated_df.filter("kept").select("document.*")


def evaluate_hosts(
    checked_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate `failed_rules` by `host` into counts, a smoothed failure rate and a blocked flag."""
    agg_exprs = (
        F.count("*").alias("documents"),
        F.expr("count_if(size(failed_rules) > 0) failures"),
    )
    hosts_df = store(
        checked_df.filter("host IS NOT NULL").groupBy("host").agg(*agg_exprs)
    )
    prior_mean, prior_strength = _fit_beta_prior(hosts_df)
    posterior_strength = F.col("documents") + prior_strength
    rate = (F.col("failures") + prior_mean * prior_strength) / posterior_strength
    margin = rules.host_deviations * F.sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    is_blocked = (rate > rules.max_host_failure_rate) & (rate - margin > prior_mean)
    return hosts_df.withColumns({"host_failure_rate": rate, "host_blocked": is_blocked})


def _fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's mean and strength (a pseudo-count of documents).

    Hosts are weighted equally so that a very large one cannot dominate the estimate. The prior
    variance is the variance of the hosts' failure rates in excess of sampling noise.
    """
    mean, variance, mean_inv_size = hosts_df.selectExpr(
        "coalesce(avg(failures / documents), 0D)",
        "coalesce(var_samp(failures / documents), 0D)",
        "coalesce(avg(1 / documents), 1D)",
    ).first()
    lower, upper = PRIOR_STRENGTH_BOUNDS
    excess_var = variance - mean * (1 - mean) * mean_inv_size
    if excess_var <= 0 or mean_inv_size == 1:
        return mean, upper
    return mean, min(
        max(mean * (1 - mean) * (1 - mean_inv_size) / excess_var - 1, lower), upper
    )


def extract_host(source: Column) -> Column:
    """Extract the lowercase host of a URL or hostname, without `www.` or port; null if absent."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    )
    host = F.trim(F.regexp_extract(F.lower(source.cast("string")), pattern, 1))
    return F.nullif(host, F.lit(""))


def compute_text_metrics(text: Column) -> Column:
    """Compute a struct of `METRIC_COLUMNS` for non-null text.

    Words are split on ASCII whitespace, and blank lines are ignored. `n_repeat_words` counts the
    words covered by trigrams that occur more than once in the text.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            F.when(
                F.size(words) > REPEAT_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    words_expr = F.array_remove(F.split(text, WHITESPACE), "")
    lines_expr = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE))
    return let(
        words_expr,
        lambda words: let(lines_expr, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    N-grams are encoded as "word word word position" and sorted so that duplicates are adjacent.
    """

    def encode_ngram(start: Column) -> Column:
        ngram_words = (words[start + offset] for offset in range(REPEAT_WORDS))
        return F.concat_ws(" ", *ngram_words, start.cast("string"))

    def get_text(ngram: Column) -> Column:
        return F.substring_index(ngram, " ", REPEAT_WORDS)

    def get_positions(ngram: Column) -> Column:
        start = F.substring_index(ngram, " ", -1).cast("int")
        return F.sequence(start, start + (REPEAT_WORDS - 1))

    def count_covered_words(ngrams: Column) -> Column:
        indices = F.sequence(F.lit(1), F.size(ngrams) - 1)
        dup_indices = F.filter(
            indices, lambda i: get_text(ngrams[i]) == get_text(ngrams[i - 1])
        )
        positions = F.transform(
            dup_indices,
            lambda i: F.concat(get_positions(ngrams[i]), get_positions(ngrams[i - 1])),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WORDS)
    return let(F.sort_array(F.transform(starts, encode_ngram)), count_covered_words)
