"""Partition a corpus into bounded-size blocks and count hashes globally without a row per hash.

Each block sends each bucket one request with its distinct hashes for that bucket, at four bytes
per hash, and receives one byte per hash in response. With very many blocks, these requests would be
nearly empty, so they go through intermediate aggregators that merge the requests of many blocks.
Either way, no task handles more than `MAX_FAN_OUT` requests at once, even for a hot hash that
occurs in a third of all documents. The texts are shuffled only once, however often a plan reads them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.llm.arrays import from_binary, to_binary
from trendstar.llm.corpus import select_document_texts

BLOCK_BYTES = 4 * 2**20
ROW_BYTES = 64
MAX_FAN_OUT = 2**14

REQUEST_SCHEMA = "sender long, receiver long, slots binary, counts binary"
RESPONSE_SCHEMA = "sender long, receiver long, levels binary"


class HashedBlock(Protocol):
    """A block prepared by an operator, exposing the `hashes` that need corpus-wide counts."""

    hashes: np.ndarray


Block = TypeVar("Block", bound=HashedBlock)


class DocumentBlocks:
    """`select_document_texts` output, hash-partitioned by id into blocks of about `block_bytes`."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        texts = select_document_texts(docs)
        total_bytes = (
            texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self._count = max(math.ceil(total_bytes / block_bytes), 2 * parallelism)
        self._block = F.pmod(F.xxhash64("doc_id"), F.lit(self._count))
        self._texts = texts.withColumn("block", self._block).repartition("block")

    def with_rows(
        self,
        rows: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with the `rows` whose `doc_id` belongs to it, and apply `func`."""
        by_block = rows.withColumn("block", self._block).groupBy("block")
        return self._texts.groupBy("block").cogroup(by_block).applyInArrow(func, schema)

    def with_frequencies(
        self,
        prepare: Callable[[pa.Table], Block],
        func: Callable[[Block, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each prepared block and the frequency levels of its hashes.

        A level is ceil(log2(count)), with the hash counted across all blocks, so equal hashes
        always get the same level. Hashes are truncated for counting, so about one level in ten
        thousand is overestimated. None is underestimated: level 0 guarantees a hash is unique.
        """
        depth = math.ceil(math.log(self._count, MAX_FAN_OUT))
        fan_out = math.ceil(self._count ** (1 / depth))
        buckets = fan_out**depth
        reach = fan_out ** (depth - 1)

        def request_levels(block: pa.Table) -> pa.Table:
            slots, counts = np.unique(
                _hashes_to_slots(prepare(block).hashes, buckets), return_counts=True
            )
            return _build_requests(block["block"][0].as_py(), slots, counts, reach)

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            prepared = prepare(block)
            _, inverse = np.unique(
                _hashes_to_slots(prepared.hashes, buckets), return_inverse=True
            )
            return func(prepared, _decode_levels(responses)[inverse])

        requests = self._texts.groupBy("block").applyInArrow(
            request_levels, REQUEST_SCHEMA
        )
        responses = _process_requests(requests, reach, fan_out).groupBy("sender")
        return (
            self._texts.groupBy("block")
            .cogroup(responses)
            .applyInArrow(process_block, schema)
        )


def _process_requests(requests: DataFrame, reach: int, fan_out: int) -> DataFrame:
    """Return responses from receivers that each cover `reach` buckets, recursing if `reach` > 1."""

    def compute_levels(received: pa.Table) -> pa.Table:
        merged = _MergedRequests(received, reach)
        return merged.answers(np.ceil(np.log2(merged.counts)).astype(np.uint8))

    def forward_requests(received: pa.Table) -> pa.Table:
        merged = _MergedRequests(received, reach)
        aggregator_id = received["receiver"][0].as_py()
        return _build_requests(
            aggregator_id, merged.slots, merged.counts, reach // fan_out
        )

    def route_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
        return _MergedRequests(received, reach).answers(_decode_levels(responses))

    by_receiver = requests.repartition("receiver").groupBy("receiver")
    if reach == 1:
        return by_receiver.applyInArrow(compute_levels, RESPONSE_SCHEMA)
    responses = _process_requests(
        by_receiver.applyInArrow(forward_requests, REQUEST_SCHEMA),
        reach // fan_out,
        fan_out,
    )
    return by_receiver.cogroup(responses.groupBy("sender")).applyInArrow(
        route_responses, RESPONSE_SCHEMA
    )


class _MergedRequests:
    """One receiver's requests, merged into sorted distinct `slots` and their total `counts`."""

    def __init__(self, requests: pa.Table, reach: int):
        slots, self._offsets = from_binary(requests["slots"], _slot_dtype(reach))
        self.slots, self._places = np.unique(slots, return_inverse=True)
        self.counts = np.bincount(
            self._places, from_binary(requests["counts"], "<u4")[0]
        )
        self._addresses = requests.select(["sender", "receiver"])

    def answers(self, levels: np.ndarray) -> pa.Table:
        levels_by_request = to_binary(levels[self._places], self._offsets)
        return self._addresses.append_column("levels", levels_by_request)


def _hashes_to_slots(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Replace each hash's upper 32 bits with its bucket id, keeping the lower 32 bits."""
    signed = hashes.view(np.int64)
    return ((signed >> 32) % buckets) << 32 | signed & 0xFFFFFFFF


def _slot_dtype(reach: int) -> str:
    """Return the dtype of encoded slots. A single-bucket receiver needs only the lower 32 bits."""
    return "<u4" if reach == 1 else "<i8"


def _build_requests(
    sender: int, slots: np.ndarray, counts: np.ndarray, reach: int
) -> pa.Table:
    """Split sorted slots into requests. Each range of `reach` buckets has `reach` receivers."""
    receivers = (slots >> 32) // reach * reach + sender % reach
    starts = np.flatnonzero(np.diff(receivers, prepend=-1))
    offsets = np.append(starts, len(slots))
    return pa.table(
        {
            "sender": np.full(len(starts), sender, np.int64),
            "receiver": receivers[starts],
            "slots": to_binary(slots.astype(_slot_dtype(reach)), offsets),
            "counts": to_binary(np.minimum(counts, 2**32 - 1).astype("<u4"), offsets),
        }
    )


def _decode_levels(responses: pa.Table) -> np.ndarray:
    """Decode the frequency levels that one sender requested, in slot order."""
    return from_binary(responses.sort_by("receiver")["levels"], "u1")[0]
