"""Exact deduplication using Patricia tries whose terminal nodes hold each text's smallest id.

Each input task first deduplicates map-side in a trie, so a text with millions of duplicates is
shuffled about once per task. The texts are then partitioned by length and content hash, and each
partition is deduplicated in another trie. A trie that exceeds its memory budget spills whole
subtrees to shared scratch space, and a further pass processes those in smaller partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.llm.arrays import SLICE_BYTES
from trendstar.llm.corpus import (
    WHITESPACE,
    filter_documents_by_id,
    select_document_texts,
    store,
)
from trendstar.llm.trie import ENTRY_BYTES, PatriciaTrie
from trendstar.operators.joins import lookup_join
from trendstar.settings import SHUFFLE_PARTITIONS

TRIE_BYTES = 128 * 2**20
# Partitions are sized to fill this fraction of a trie's memory budget.
PLANNED_FILL = 0.5
TRIE_ENTRY_SCHEMA = "text binary, keep_id long, group_size long, is_partial boolean"
# Matches any run of whitespace other than a single space.
IRREGULAR_WHITESPACE_PATTERN = rf"{WHITESPACE}{{2,}}|[\x09-\x0D]"


def find_exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Return each `doc_id` with its group's `keep_id` and `group_size`, `kept` and `text_sha256`.

    Texts are compared after collapsing each run of ASCII whitespace to one space, with null
    treated as empty. The smallest id in each duplicate group is kept. Texts are compared in full,
    even those larger than `trie_bytes`. Null and duplicate ids are handled as in
    `deduplicate_by_id`, and other columns are not read. An empty corpus returns no rows.
    """
    texts = _normalise_texts(docs)
    digests = store(texts.select("doc_id", F.sha2("text", 256).alias("text_sha256")))
    return lookup_join(
        digests, _build_duplicate_groups(texts, trie_bytes), ["text_sha256"]
    ).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Return the documents that `find_exact_duplicates` marks as kept, with all columns unchanged."""
    return filter_documents_by_id(
        docs,
        _build_duplicate_groups(_normalise_texts(docs), trie_bytes).select("keep_id"),
    )


def _normalise_texts(docs: DataFrame) -> DataFrame:
    """Return each id with its normalised text and `size`, a cheap upper bound on its byte length."""
    text = (
        F.regexp_replace("text", IRREGULAR_WHITESPACE_PATTERN, " ")
        .cast("binary")
        .alias("text")
    )
    return select_document_texts(docs).select(
        "doc_id", text, F.octet_length("text").alias("size")
    )


def _build_duplicate_groups(texts: DataFrame, trie_bytes: int) -> DataFrame:
    """Return one row per distinct text, with `text_sha256`, `keep_id` and `group_size`."""
    deduplicate = partial(_deduplicate_batches, trie_bytes=trie_bytes)
    total_bytes_expr = F.coalesce(F.sum(F.col("size") + ENTRY_BYTES), F.lit(0))
    pending_bytes = texts.agg(total_bytes_expr).first()[0]
    pending = texts.selectExpr("text", "doc_id", "1L AS copies").mapInArrow(
        deduplicate, TRIE_ENTRY_SCHEMA
    )
    pass_results = []
    while pending_bytes or not pass_results:
        min_partitions = math.ceil(pending_bytes / (PLANNED_FILL * trie_bytes))
        n_partitions = max(SHUFFLE_PARTITIONS.of(texts.sparkSession), min_partitions)
        content_hash = F.xxhash64(F.lit(len(pass_results)), "text")
        groups = store(
            pending.repartition(n_partitions, F.length("text"), content_hash)
            .mapInArrow(deduplicate, TRIE_ENTRY_SCHEMA)
            .withColumn("text_sha256", F.sha2("text", 256))
            .withColumn("text", F.when(F.col("is_partial"), F.col("text")))
        )
        pass_results.append(
            groups.filter("NOT is_partial").select(
                "text_sha256", "keep_id", "group_size"
            )
        )
        pending = groups.filter("is_partial").select("text", "keep_id", "group_size")
        pending_bytes = (
            pending.select(F.length("text").alias("size"))
            .agg(total_bytes_expr)
            .first()[0]
        )
    return reduce(DataFrame.union, pass_results)


def _fold(batches: Iterator[pa.RecordBatch], trie_bytes: int) -> Iterator[tuple]:
    """Aggregate rows starting with (text, id, count) by text into `TRIE_ENTRY_SCHEMA` tuples."""
    trie = PatriciaTrie()
    for batch in batches:
        for text, doc_id, count in zip(
            batch[0], batch[1].to_pylist(), batch[2].to_pylist()
        ):
            trie.insert(text.as_py(), doc_id, count)
            while trie.weight > trie_bytes and (spilled := trie.spill()):
                yield from ((*entry, True) for entry in spilled)
    yield from ((*entry, trie.is_partial(entry[0])) for entry in trie.entries())


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    column_names = ["text", "keep_id", "group_size", "is_partial"]
    rows, buffered_bytes = [], 0
    for row in _fold(batches, trie_bytes):
        rows.append(row)
        buffered_bytes += len(row[0]) + ENTRY_BYTES
        if buffered_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(map(list, zip(*rows))), column_names)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(map(list, zip(*rows))), column_names)
