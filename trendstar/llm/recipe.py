"""Training data preparation settings shared by the queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trendstar.errors import SettingError
from trendstar.llm.corpus import store
from trendstar.llm.domains import DomainClassifier, fit_domain_classifier
from trendstar.llm.tokenizer import DocumentEncoder, load_encoder
from trendstar.operators.joins import lookup_join
from trendstar.storage import frees_scratch

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SHARDS = range(64)
DOMAIN_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}


def load_document_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> DocumentEncoder:
    """Load the tokenizer from `tokenizer_dir`, defaulting to the TOKENIZER_DIR env variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SettingError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return load_encoder(spark, os.path.join(tokenizer_dir, TOKENIZER_FILE), END_ID)


@frees_scratch
def domain_classifier(docs: DataFrame, labels_df: DataFrame) -> DomainClassifier:
    """Fit a classifier on the documents labelled high quality, using language as the domain."""
    high_quality_df = labels_df.filter("quality = 1").select("doc_id")
    texts_df = docs.select("doc_id", "lang", "text")
    return fit_domain_classifier(
        store(lookup_join(texts_df, high_quality_df, ["doc_id"], "left_semi")), "lang"
    )
