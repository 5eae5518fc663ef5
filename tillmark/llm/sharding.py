"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Shards fill a lookup table round-robin, so their slot counts differ by at most one. Adding or
removing a shard moves few documents between the other shards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import count, cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.literals import array_literal
from tillmark.llm.frames import pack_columns, unpack_columns

NUM_SHARDS = 64
TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 21


def _preferences(shard: int, table_size: int) -> Iterator[int]:
    """Iterate over slots in a shard's preference order. A prime size ensures all are visited."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % table_size
    stride = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return (slot % table_size for slot in count(offset, stride))


def build_shard_lookup(
    shards: int | Iterable[int], table_size: int = TABLE_SIZE
) -> list[int]:
    """Build the slot-to-shard lookup table. ``shards`` is a shard count or the active shard ids.

    ``table_size`` must be prime, ideally at least 100 times the number of shards. Keep it fixed
    when adding or removing shards.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 0 < len(shard_ids) <= table_size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"need 1 to table_size shards, and a table of at most {MAX_TABLE_SIZE}"
        )
    if table_size < 2 or any(
        table_size % n == 0 for n in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(f"the table size {table_size} is not prime")

    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _preferences(shard, table_size)) for shard in shard_ids]
    )
    for shard, preferred_slots in islice(round_robin, table_size):
        slot_to_shard[
            next(slot for slot in preferred_slots if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(table_size)]


def assign_shards(
    docs: DataFrame,
    shards: int | Iterable[int] = NUM_SHARDS,
    table_size: int = TABLE_SIZE,
    key: str = "doc_id",
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    The lookup table is broadcast to avoid a shuffle. Assignment depends only on ``key``, so a
    dominant source or heavily duplicated text does not cause skew. Rows with equal keys, including
    null, go to the same shard.
    """
    slot_to_shard = array_literal(build_shard_lookup(shards, table_size), "int")
    lookup = docs.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(slot_to_shard).alias("slot", "shard")
    )
    with_slot = pack_columns(
        docs, slot=F.pmod(F.xxhash64(key), F.lit(table_size)).cast("int")
    )
    return unpack_columns(
        with_slot.join(F.broadcast(lookup), "slot", "left"), "slot", "shard"
    )


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`assign_shards` as Parquet, partitioned by ``shard``.

    Rows are range-partitioned by shard and slot, so large shards are written by multiple tasks.
    Reads the output back to return ``n_docs`` and ``n_files`` per shard. Fails if ``path`` exists.
    """
    sharded_docs.repartitionByRange("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    written = sharded_docs.sparkSession.read.schema("slot int, shard int").parquet(path)
    files = written.groupBy("shard", "_metadata.file_path").count()
    return files.groupBy("shard").agg(
        F.sum("count").alias("n_docs"), F.count("*").alias("n_files")
    )
