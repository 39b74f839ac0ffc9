"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage. Every stage except the last returns a subset
of its input rows with all columns unchanged, regardless of their names. Null text is treated as
empty, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendstar.llm import recipe
from trendstar.llm.corpus import read_table, store
from trendstar.llm.exact_copies import drop_exact_duplicates
from trendstar.llm.jaccard import drop_near_copies
from trendstar.llm.mixing import MixtureConfig, mix_documents
from trendstar.llm.packing import pack_documents, with_checksums
from trendstar.llm.quality import drop_low_quality_documents
from trendstar.session import start_session
from trendstar.storage import drop_materialized, frees_scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule or come from a blocked host.

    Empty text counts as too short, and rows without a source are evaluated on their text only.
    IDs are ignored, so duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality_documents(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest ID. Drop null IDs and keep one row per ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster. Drop null IDs and keep one row per ID."""
    return drop_near_copies(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains that exceed their target weight, sampling each row independently.

    Documents are never upsampled, since that would undo deduplication. Rows without a language
    or a label are excluded from classifier training. If no training rows remain, all rows are kept.
    """
    classifier = recipe.domain_classifier(docs, read_table(spark, sf_dir, "labels"))
    return mix_documents(
        docs, classifier, MixtureConfig(recipe.DOMAIN_WEIGHTS, max_rate=1.0)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return chunks of token IDs, each with its position in a sequence.

    Rows with null or duplicate IDs are packed normally. Empty text encodes to just the EOS token.
    """
    return with_checksums(pack_documents(docs, recipe.load_document_encoder(spark)))


PIPELINE_STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_dedup", remove_near_copies),
    ("domain_mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's `documents` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = _run_and_store_stage(stage, docs, sf_dir)
    return docs


@frees_scratch
def _run_and_store_stage(
    stage: Callable[..., DataFrame], docs: DataFrame, sf_dir: str
) -> DataFrame:
    result = store(stage(docs.sparkSession, docs, sf_dir))
    drop_materialized(docs)
    return result


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "dataset", help="the folder that holds the documents and their labels"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(start_session("corpus pipeline"), args.dataset).write.parquet(args.output)
