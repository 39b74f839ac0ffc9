"""License detection by diagonal voting, using only built-in DataFrame functions.

Each word trigram in a text is hashed and joined to the template trigrams. A match votes for its
diagonal: its position in the text minus its position in the template. An exact copy puts all votes
on one diagonal, and each inserted or deleted word shifts later votes to an adjacent one. Nearby
diagonals are therefore merged into a span, whose words are then verified against the template.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstar.errors import SettingError
from trendstar.llm.corpus import select_document_texts, let, store
from trendstar.llm.license_templates import TEMPLATES, LicenseTemplate

NGRAM_WORDS = 3
# For fuzzy templates, diagonals at most this many words apart are merged into one span.
MAX_DRIFT = 8
# Limit the total template size because the template n-grams are broadcast.
MAX_TEMPLATE_CHARS = 2**21
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def scan_licenses(
    docs_df: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return each `doc_id` with its `n_words` and the `spans` matching a template, in text order.

    A span holds zero-based `start` and `end` word offsets, the `template` index, its `label`, and
    a `score` giving the fraction of template words matched. Spans may overlap, so no tie-breaking
    is needed. A-Z are lower-cased, and words are split on non-alphanumeric ASCII characters.
    Null texts have no words, and long texts are not truncated. Null and duplicate ids are handled
    as in `deduplicate_by_id`, and other columns are not read. Empty input produces empty
    output.
    """
    templates_df = _build_template_table(docs_df.sparkSession, templates)
    index_df = templates_df.select(
        "template", F.posexplode("grams").alias("template_at", "gram")
    )
    index_df = index_df.select(
        F.xxhash64("gram").alias("hash"), "template", "template_at"
    )
    # Keep each document's first n-gram row even if unmatched, to preserve its word count.
    matches_df = store(
        select_document_texts(docs_df)
        .select("doc_id", _extract_ngrams(F.col("text")))
        .select("doc_id", "n_words", F.posexplode_outer("grams").alias("at", "gram"))
        .join(F.broadcast(index_df), F.xxhash64("gram") == F.col("hash"), "left")
        .filter("template IS NOT NULL OR coalesce(at, 0) = 0")
        .drop("hash")
    )
    spans_df = _verified(
        _merge_diagonals(matches_df.filter("template IS NOT NULL"), templates_df),
        templates_df,
    )
    return (
        matches_df.filter("coalesce(at, 0) = 0")
        .select("doc_id", "n_words")
        .unionByName(spans_df, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.sort_array(F.collect_list("span")).alias("spans"),
        )
    )


def _extract_ngrams(text: Column) -> Column:
    """Expand `text` into two columns: its word count (`n_words`) and word n-grams (`grams`)."""

    def build_ngram_struct(words: Column) -> Column:
        ngrams = F.transform(
            F.slice(words, NGRAM_WORDS, F.size(words)),
            lambda _, start: F.concat_ws(
                " ", *(words[start + i] for i in range(NGRAM_WORDS))
            ),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"), ngrams.alias("grams")
        )

    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.inline_outer(
        F.array(
            let(
                F.array_remove(F.split(lowercased, SEPARATOR_PATTERN), ""),
                build_ngram_struct,
            )
        )
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise SettingError(
            f"the templates have more than {MAX_TEMPLATE_CHARS} characters"
        )
    template_array = F.from_json(
        F.lit(json.dumps([asdict(template) for template in templates])),
        "array<struct<label: string, text: string, min_share: double>>",
    )
    templates_df = (
        spark.range(0, 1, numPartitions=1)
        .select(F.posexplode(template_array).alias("template", "given"))
        .select("template", "given.*")
        .select("template", "label", "min_share", _extract_ngrams(F.col("text")))
    )
    if too_short := templates_df.filter("size(grams) = 0").first():
        raise SettingError(
            f"a template of {too_short.label} has fewer than {NGRAM_WORDS} words"
        )
    return templates_df


def _merge_diagonals(matches_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Group `votes` into bands of nearby diagonals. Exact templates get one band per diagonal."""
    max_drift_df = templates_df.selectExpr(
        "template", f"if(min_share < 1, {MAX_DRIFT}, 0) AS drift"
    )
    diagonal_window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    return (
        matches_df.groupBy("doc_id", "template", F.expr("at - template_at AS diagonal"))
        .agg(F.collect_list(F.struct("at", "template_at", "gram")).alias("votes"))
        .join(F.broadcast(max_drift_df), "template")
        .withColumn("is_apart", gap > F.col("drift"))
        .withColumn("band", F.count_if("is_apart").over(diagonal_window))
        .groupBy("doc_id", "template", "band")
        .agg(F.flatten(F.collect_list("votes")).alias("votes"))
    )


def _verified(bands_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return a `span` for each band that reaches `min_share` after discarding hash collisions."""
    verified_votes = F.filter(
        "votes", lambda vote: vote.gram == F.col("grams")[vote.template_at]
    )
    covered_positions = F.transform(
        "votes.template_at", lambda start: F.sequence(start, start + (NGRAM_WORDS - 1))
    )
    span = F.struct(
        F.array_min("votes.at").cast("long").alias("start"),
        (F.array_max("votes.at") + NGRAM_WORDS).cast("long").alias("end"),
        "template",
        "label",
        "score",
    )
    return (
        bands_df.join(F.broadcast(templates_df), "template")
        .filter(F.size("votes") * NGRAM_WORDS / F.col("n_words") >= F.col("min_share"))
        .withColumn("votes", verified_votes)
        .withColumn(
            "score",
            F.size(F.array_distinct(F.flatten(covered_positions))) / F.col("n_words"),
        )
        .filter("score >= min_share")
        .select("doc_id", span.alias("span"))
    )
