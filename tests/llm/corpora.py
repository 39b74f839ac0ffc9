"""Builders for small test corpora. All words, texts and hosts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "en": "th ing ou er an sh ea ly".split(),
    "de": "sch ung ei ch keit ü pf tz".split(),
    "ru": "ов ен ия ст пр ый ка ло".split(),
    "fi": "kää ssa lla yy mi uo ja vä".split(),
}
EDGE_CASE_TEXTS = {
    -(2**63): None,
    -7: "",
    -6: " \t\r\n\x0b\x0c",
    -5: "one",
    -4: "ONE ",
    -3: "12 345 !?",
    -2: "no\u00a0break\u2003spaces\x1c\x85\0 É é İ \u212a e\u0301 \U0001f600 <|endoftext|> ~ a~",
    2**63 - 1: "x" * 5000,
}
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row document count block piece length start size hash label draw slot shard score".split(),
    *"kept Host n_words rate copies keep_id component_id _key _salt a.`b".split(),
)


def words(seed: object, count: int, language: str = "en") -> list[str]:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(seed: object, count: int = 80, language: str = "en") -> str:
    return " ".join(words(seed, count, language))


def corpus(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return make_df(
        spark, [(*row, "en", "a.example") for row in texts.items()], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def with_duplicate_and_null_ids(docs: DataFrame, doc_id: int) -> DataFrame:
    """Append four variants of a document: exact duplicate, empty text, null ID and all nulls."""
    doc_df = docs.filter(F.col("doc_id") == doc_id)
    null_id_df = doc_df.withColumn("doc_id", F.lit(None).cast("long"))
    all_null_df = doc_df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in docs.dtypes[:4]}
    )
    return (
        docs.union(doc_df)
        .union(doc_df.withColumn("text", F.lit("")))
        .union(null_id_df)
        .union(all_null_df)
    )
