"""Queries that run each corpus operator on a dataset's `documents` and summarise the output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar.llm import recipe
from trendstar.llm.corpus import read_table
from trendstar.llm.exact_copies import find_exact_duplicates
from trendstar.llm.jaccard import JaccardJoin
from trendstar.llm.language import fit_language_model, identify_languages
from trendstar.llm.license_templates import BASE_PHRASES, TEMPLATES
from trendstar.llm.licenses import scan_licenses
from trendstar.llm.mixing import MixtureConfig, compute_mixing_rates
from trendstar.llm.packing import pack_documents, with_checksums
from trendstar.llm.quality import evaluate_quality
from trendstar.llm.sharding import write_shards
from trendstar.llm.substrings import remove_repeated_passages
from trendstar.llm.token_files import read_token_files, write_token_files
from trendstar.storage import create_scratch_dir


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    is_held_out = F.coalesce(fold == 0, F.lit(True)).alias("held_out")
    docs = _documents(spark, data_dir).select("doc_id", is_held_out, "text", "lang")
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.drop("lang"), model).selectExpr(
        "doc_id", "held_out", "nearest AS lang_pred", "score", "rejected"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, failed rules and host status."""
    return evaluate_quality(_documents(spark, data_dir), carry=["doc_id"]).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repetitive')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host",
        "host_failure_rate",
        "host_blocked",
    )


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count in the target mix."""
    docs = _documents(spark, data_dir)
    classifier = recipe.domain_classifier(docs, read_table(spark, data_dir, "labels"))
    rates_df = compute_mixing_rates(
        docs, classifier, MixtureConfig(recipe.DOMAIN_WEIGHTS), carry=["doc_id"]
    )
    return rates_df.withColumn("posteriors", F.to_json("posteriors"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return find_exact_duplicates(_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components by Jaccard similarity of their shingles."""
    return JaccardJoin(_documents(spark, data_dir)).components()


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the positions of its base phrase matches."""
    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_spans = F.filter("spans", lambda span: span.template.isin(base_template_ids))

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    return scan_licenses(_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["start"]).alias("first_word"),
        F.array_max(base_spans["start"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with its position in a packed training sequence."""
    chunks_df = pack_documents(
        _documents(spark, data_dir), recipe.load_document_encoder(spark)
    )
    return with_checksums(chunks_df).drop("ids")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards and read them back, returning each document's shard and text checksum."""
    output_dir = f"{create_scratch_dir(spark, 'shards')}/documents"
    sharded_df = write_shards(_documents(spark, data_dir), output_dir, recipe.SHARDS)
    return sharded_df.select(
        "doc_id", "shard", "slot", F.crc32("text").alias("text_crc32")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through bit-packed token files and return offsets and id checksums."""
    token_dir = create_scratch_dir(spark, "tokens")
    write_token_files(
        _documents(spark, data_dir), recipe.load_document_encoder(spark), token_dir
    )
    tokens_df = read_token_files(spark, token_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated passages and a hash of the remaining text."""
    deduped_df = remove_repeated_passages(_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
