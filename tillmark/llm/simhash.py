"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillmark.llm import vantage
from tillmark.llm.components import connected_components
from tillmark.llm.frames import (
    LookupTable,
    pack_columns,
    make_rowwise_udf,
    unpack_columns,
    row_key,
    to_utf8_bytes,
)
from tillmark.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def fingerprint(column: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash, setting each bit that is set in over half the shingle hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lower-cased. A text shorter than
    ``shingle_words`` forms a single shingle. Null texts and texts without words get fingerprint 0.
    """
    return make_rowwise_udf(lambda text: _compute_simhash(text, shingle_words), "long")(
        to_utf8_bytes(column)
    )


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint``, representative key (``leader``) and group size."""
    fingerprints = materialize(
        docs.select(
            row_key().alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    edges = vantage.find_spanning_edges(fingerprints, max_distance, shard_size)
    roots = LookupTable(
        connected_components(edges).toDF("fingerprint", "root"), ["fingerprint"]
    )
    with_root = roots.attach(fingerprints, "key").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = (
        with_root.groupBy("root")
        .agg(
            F.expr("min(struct(key.id IS NULL, key)).key AS leader"),
            F.count("*").alias("size"),
        )
        .filter("size > 1")
    )
    return (
        LookupTable(representatives, ["root"])
        .attach(with_root, "key")
        .selectExpr(
            "key",
            "fingerprint",
            "coalesce(leader, key) AS leader",
            "coalesce(size, 1) AS size",
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = vantage.SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` per document.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. The result is exact;
    ``shard_size`` only controls how many fingerprints are searched together.

    Null and empty texts share fingerprint 0, so they form a group. Duplicate rows are preserved.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    return _assign_representatives(
        docs, shingle_words, max_distance, shard_size
    ).selectExpr(
        "key.id AS doc_id",
        "fingerprint",
        "leader.id AS component_id",
        "size AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = vantage.SHARD_SIZE,
) -> DataFrame:
    """Keep the full row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Exactly one row per group is kept, even if that id or the entire row is duplicated.
    """
    duplicates = (
        _assign_representatives(docs, shingle_words, max_distance, shard_size)
        .filter("size > 1")
        .groupBy("key")
        .agg(F.expr("bool_or(key = leader) AS leads"), F.count("*").alias("repeats"))
        .filter("NOT leads OR repeats > 1")
    )
    duplicate_lookup = LookupTable(
        duplicates, ["key"], repeated_rows="count_if(repeats > 1)"
    )
    packed = pack_columns(docs, key=row_key())
    if duplicate_lookup.measures["repeated_rows"]:
        # Deduplicate map-side before the join, so heavily duplicated rows cannot cause skew.
        packed = packed.dropDuplicates(["key"])
    return unpack_columns(
        duplicate_lookup.attach(packed, None).filter("leads IS NOT FALSE")
    )
