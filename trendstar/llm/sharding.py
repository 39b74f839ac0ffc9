"""Assign documents to shards using Maglev consistent hashing.

The permutation-based lookup table follows Eisenbud et al. (NSDI 2016). Slot counts differ by at
most one across shards, and adding or removing a shard moves few documents between the others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.errors import SettingError
from trendstar.llm.corpus import passthrough_struct
from trendstar.storage import literal_path

NUM_SLOTS = 65_537
# Cap the size of the lookup table because it is broadcast.
MAX_SLOTS = 2**21


def build_lookup_table(shards: Sequence[int], slots: int = NUM_SLOTS) -> list[int]:
    """Build the slot-to-shard lookup table. The result is independent of the order of `shards`.

    Each shard has its own probe sequence, defined by an offset and a fixed step. The sequence
    visits every slot because the slot count is prime. Shards are processed round-robin, each
    taking the next free slot in its sequence.
    """
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise SettingError(
            f"the number of slots must be a prime of at most {MAX_SLOTS}"
        )
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise SettingError(f"there must be from 1 to {slots} shards, each named once")
    next_slot = {
        shard: xxhash.xxh64_intdigest(b"first %d" % shard) % slots for shard in shards
    }
    step = {
        shard: xxhash.xxh64_intdigest(b"step %d" % shard) % (slots - 1) + 1
        for shard in shards
    }
    lookup_table = [None] * slots
    for shard in islice(cycle(sorted(shards)), slots):
        while lookup_table[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + step[shard]) % slots
        lookup_table[next_slot[shard]] = shard
    return lookup_table


def assign_shards(
    docs: DataFrame, shards: Sequence[int], slots: int = NUM_SLOTS
) -> DataFrame:
    """Add or replace the `slot` and `shard` columns without a shuffle.

    The slot depends only on `doc_id`, so assignments are stable when the text or the rest of the
    corpus changes, and duplicate rows share a shard. Rows with a null id are hashed by their text,
    which may be null, empty or of any length. No rows are dropped. Empty input gives empty output.
    """
    lookup_table = pa.table(
        {"slot": range(slots), "shard": build_lookup_table(shards, slots)}
    )
    shard_key = F.coalesce(
        F.col("doc_id").cast("string"), F.col("text").cast("string"), F.lit("")
    )
    slot = F.pmod(F.xxhash64(shard_key), F.lit(slots)).alias("slot")
    return (
        docs.select(passthrough_struct(docs, None, lookup_table.column_names), slot)
        .join(F.broadcast(docs.sparkSession.createDataFrame(lookup_table)), "slot")
        .select("row.*", "slot", "shard")
    )


def write_shards(
    docs: DataFrame, output_dir: str, shards: Sequence[int], slots: int = NUM_SLOTS
) -> DataFrame:
    """Write the output of `assign_shards` as Parquet to a new `output_dir` and read it back.

    The output is partitioned into `shard=N` directories. Large shards are split across tasks.
    """
    sharded_df = assign_shards(docs, shards, slots)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(
        literal_path(output_dir)
    )
