"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

A corpus does not fit in one index, so the text is partitioned such that identical passages are
always in the same shard, and each shard gets its own run-length index:

1. Every window of the minimum length is keyed by its *anchor* (minimizer), the minimum hash of its
   shorter substrings. Identical windows have the same anchor, and adjacent windows usually do too.
2. Windows whose anchor occurs only once are pruned. Every other anchor is assigned a bucket (the
   ``home`` column). Consecutive anchors in duplicated text share a bucket, so that text is shuffled
   in long chunks.
3. Identical chunks are capped at two copies, which is enough to detect a repeat. The chunks in a
   bucket are indexed together, and their matching statistics identify the repeated bytes.
4. A bucket that is too large for one index is processed recursively with longer anchors.

Anchor hashes only determine partitioning. A collision adds work but does not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm import spans
from tillmark.llm.frames import (
    LookupTable,
    pack_columns,
    make_rowwise_udf,
    unpack_columns,
    row_key,
    to_utf8_bytes,
    write_scratch,
)
from tillmark.llm.run_index import RunLengthIndex

MIN_BYTES = 400
BUCKET_BYTES = 4 << 20

_INDEX_BYTES = 1 << 19
_TASK_BYTES = 8 << 20
_WINDOWS_PER_CHUNK = 2600
_WINDOW_BATCH_SIZE = 1 << 15
_NEIGHBOURHOOD_BYTES = 4096
_HOT_ANCHOR_THRESHOLD = 128
_SALT_BUCKETS = 64
_HASH_BASE = 0x9E3779B97F4A7C15
_RANGES_TYPE = "array<struct<anchor long, start int, stop int, occurrences int>>"


class _AnchorFinder:
    """Finds the anchors of a text with a rolling hash and a sliding minimum."""

    def __init__(self, length: int, anchor_length: int) -> None:
        self.length = length
        self.anchor_length = anchor_length
        size = _WINDOW_BATCH_SIZE + length
        self.codes = np.random.default_rng(0).integers(
            1 << 64, size=256, dtype=np.uint64
        )
        self.powers = np.full(size, _HASH_BASE, np.uint64).cumprod()
        self.inverses = np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64).cumprod()
        self.places = np.arange(size, dtype=np.uint64)
        self.place_mask = np.uint64((1 << size.bit_length()) - 1)

    def _hashes(self, chunk: bytes) -> np.ndarray:
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        codes = self.codes.take(np.frombuffer(chunk, np.uint8))
        np.cumsum(codes * self.powers[: len(chunk)], out=prefix_sums[1:])
        hashes = prefix_sums[self.anchor_length :] - prefix_sums[: -self.anchor_length]
        return hashes * self.inverses[: len(hashes)]

    def ranges(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield batches of rows: anchor, its range of window starts, and its count in the range."""
        n_candidates = self.length - self.anchor_length + 1
        for offset in range(0, len(text) - self.length + 1, _WINDOW_BATCH_SIZE):
            hashes = self._hashes(
                text[offset : offset + _WINDOW_BATCH_SIZE + self.length - 1]
            )
            minima = hashes & ~self.place_mask | self.places[: len(hashes)]
            width = 1
            while width < n_candidates:
                step = min(width, n_candidates - width)
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            minima_bounds = _find_run_boundaries(minima)
            anchors = hashes[minima[minima_bounds[:-1]] & self.place_mask].view(
                np.int64
            )
            anchor_bounds = _find_run_boundaries(anchors)
            bounds = minima_bounds[anchor_bounds] + offset
            yield np.array(
                [
                    anchors[anchor_bounds[:-1]],
                    bounds[:-1],
                    bounds[1:],
                    np.diff(anchor_bounds),
                ]
            ).T


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    return np.concatenate(
        ([0], (values[1:] != values[:-1]).nonzero()[0] + 1, [len(values)])
    )


def _find_anchor_ranges(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    def find_batch_ranges(batch: pa.Array) -> pa.Array:
        finder = _AnchorFinder(length, anchor_length)
        empty = np.empty((0, 4), np.int64)
        ranges_per_text = [
            np.concatenate([empty, *finder.ranges(text.as_py())]) for text in batch
        ]
        anchors, *int_columns = np.concatenate([empty, *ranges_per_text]).T
        ranges = pa.StructArray.from_arrays(
            [anchors, *(column.astype(np.int32) for column in int_columns)],
            ["anchor", "start", "stop", "occurrences"],
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, ranges_per_text)]), ranges
        )

    ranges_udf = F.arrow_udf(find_batch_ranges, _RANGES_TYPE)
    ranges = texts.select("key", "scope", F.inline(ranges_udf("data")))
    return ranges.withColumn("anchor", F.xxhash64("scope", "anchor")).drop("scope")


def _assign_buckets(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Return ranges of candidate duplicate windows per ``key``, each with its bucket (``home``)."""
    ranges = write_scratch(_find_anchor_ranges(texts, length, anchor_length), "anchors")
    ranges = ranges.withColumn("salt", F.pmod(F.hash("key"), F.lit(_SALT_BUCKETS)))
    anchor_buckets = (
        ranges.groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.expr(
                f"min(xxhash64(key, start DIV {_NEIGHBOURHOOD_BYTES})) AS neighbourhood"
            ),
            F.expr("bit_or(shiftleft(1L, salt)) AS salts"),
        )
        .filter("occurrences > 1")
        .selectExpr(
            "anchor",
            f"if(occurrences > {_HOT_ANCHOR_THRESHOLD}, anchor, neighbourhood) AS home",
            f"explode(filter(sequence(0, {_SALT_BUCKETS - 1}), n -> bit_get(salts, n) = 1)) AS salt",
        )
    )
    ranges_by_key = ranges.join(anchor_buckets, ["anchor", "salt"]).groupBy("key")
    return ranges_by_key.agg(
        F.expr("sort_array(collect_set(struct(start, stop, home))) AS routes")
    )


def _split_into_chunks(
    text: bytes, routes: list[dict], length: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield each chunk's bucket, offset and bytes, after merging overlapping ranges per bucket."""
    ranges_by_bucket: dict[int, list[list[int]]] = {}
    for route in routes:
        ranges = ranges_by_bucket.setdefault(route["home"], [])
        if ranges and route["start"] < ranges[-1][1] + length:
            ranges[-1][1] = max(ranges[-1][1], route["stop"])
        else:
            ranges.append([route["start"], route["stop"]])
    for bucket, ranges in ranges_by_bucket.items():
        for start, stop in ranges:
            for offset in range(start, stop, _WINDOWS_PER_CHUNK):
                yield bucket, offset, text[
                    offset : min(offset + _WINDOWS_PER_CHUNK, stop) + length - 1
                ]


def _build_chunks(texts: DataFrame, routes: DataFrame, length: int) -> DataFrame:
    def chunk_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = (
                [(row_idx, *chunk)]
                for row_idx, (text, text_routes) in enumerate(
                    zip(batch["data"], batch["routes"])
                )
                for chunk in _split_into_chunks(
                    text.as_py(), text_routes.as_py(), length
                )
            )
            for chunk_batch in _batch_groups(chunks, _TASK_BYTES):
                row_indices, buckets, offsets, data = map(pa.array, zip(*chunk_batch))
                columns = [
                    batch["key"].take(row_indices),
                    buckets,
                    offsets.cast(pa.int32()),
                    data,
                ]
                yield pa.record_batch(columns, ["key", "home", "offset", "data"])

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, home long, offset int, data binary"
    chunks = texts.join(routes, "key").mapInArrow(chunk_partition, schema)
    return chunks.withColumn(
        "piece", F.expr("struct(home, unhex(sha2(data, 224)) AS digest)")
    )


def _batch_groups(
    groups: Iterable[Iterable[tuple]], target_bytes: int
) -> Iterator[list[tuple]]:
    """Batch whole groups of rows until they reach ``target_bytes``, measured on the last field."""
    batch, batch_bytes = [], 0
    for group in groups:
        for row in group:
            batch.append(row)
            batch_bytes += len(row[-1])
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _find_repeats_by_bucket(
    chunks: DataFrame, length: int, n_partitions: int
) -> DataFrame:
    """Return the ``start`` to ``stop`` ranges of each chunk that repeat within its bucket."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        buckets = (bucket_rows for _, bucket_rows in groupby(rows, itemgetter(0)))
        for shard in _batch_groups(buckets, _INDEX_BYTES):
            bucket_ids, digests, data = zip(*shard)
            _, collection_ids = np.unique(bucket_ids, return_inverse=True)
            chunk_idx, starts, stops = RunLengthIndex(
                data, collection_ids
            ).long_matches(length)
            columns = [
                pa.array(bucket_ids).take(chunk_idx),
                pa.array(digests).take(chunk_idx),
            ]
            columns += [pa.array(starts, pa.int32()), pa.array(stops, pa.int32())]
            yield pa.record_batch(columns, ["home", "digest", "start", "stop"])

    return (
        chunks.select("piece.*", "data")
        .repartition(n_partitions, "home")
        .sortWithinPartitions("home")
        .mapInArrow(search_partition, "home long, digest binary, start int, stop int")
        .select(F.struct("home", "digest").alias("piece"), "start", "stop")
    )


def _find_repeated_ranges(
    texts: DataFrame, length: int, anchor_length: int, home_bytes: int
) -> DataFrame:
    """Return, per ``key``, the byte ranges of ``data`` that repeat within its ``scope``."""
    chunks = write_scratch(
        _build_chunks(texts, _assign_buckets(texts, length, anchor_length), length),
        "pieces",
    )
    deduped = chunks.groupBy("piece").agg(
        F.any_value("data").alias("data"), F.expr("int(least(count(*), 2)) AS copies")
    )
    deduped = write_scratch(
        deduped.selectExpr("*", "copies * length(data) AS bytes"), "distinct"
    )
    bucket_sizes = deduped.groupBy("piece.home").agg(F.sum("bytes").alias("home_bytes"))
    # Window-length anchors cannot be refined further, and their buckets hold mostly duplicates.
    needs_split = (F.col("home_bytes") > home_bytes) & F.lit(anchor_length < length)
    oversized_buckets = LookupTable(bucket_sizes.filter(needs_split), ["home"])
    copies = oversized_buckets.attach(
        deduped.withColumn("home", F.col("piece.home")), "piece"
    ).selectExpr(
        "piece",
        "explode(array_repeat(data, copies)) AS data",
        "home_bytes IS NOT NULL AS crowded",
    )

    total_bytes = deduped.agg(F.sum("bytes")).first()[0] or 0
    n_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / _TASK_BYTES),
    )
    matches = _find_repeats_by_bucket(
        copies.filter("NOT crowded"), length, n_partitions
    )
    if oversized_buckets.measures["rows"]:
        remaining_chunks = copies.filter("crowded").selectExpr(
            "piece AS key", "piece.home AS scope", "data"
        )
        next_anchor_length = length - (length - anchor_length) // 4
        matches = matches.union(
            _find_repeated_ranges(
                remaining_chunks, length, next_anchor_length, home_bytes
            )
        )

    matched_chunks = LookupTable(matches, ["piece"], "128").attach(
        chunks.drop("data"), "key", "inner"
    )
    return matched_chunks.selectExpr(
        "key", "offset + start AS start", "offset + stop AS stop"
    )


def _remove_ranges(
    text: bytes, ranges: list[dict] | None
) -> tuple[list[spans.Span], bytes]:
    removed_spans = spans.merge_spans(spans.from_structs(ranges))
    return removed_spans, spans.remove_spans(text, removed_spans)


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, home_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, overwriting any columns with those names.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` that also starts at another
    position, in the same document or another. All occurrences are removed, and a match never spans
    a document boundary. ``removed_spans`` are the maximal removed ranges, and ``kept_bytes`` is the
    remaining content. Removal may split a character; use ``make_valid_utf8`` to decode the bytes.

    ``home_bytes`` limits the bucket size for one index, which takes about 60 times that in memory
    to build. It does not affect the result.

    Null text is treated as empty. Duplicate rows count as repeats. Ids may be null or non-unique.
    """
    texts = docs.select(
        row_key().alias("key"), F.lit(0).alias("scope"), to_utf8_bytes().alias("data")
    )
    ranges = (
        _find_repeated_ranges(texts, min_bytes, math.ceil(min_bytes / 4), home_bytes)
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
    )
    remove_udf = make_rowwise_udf(
        _remove_ranges, f"removed_spans {spans.SPANS_TYPE}, kept_bytes binary"
    )
    joined = pack_columns(docs, key=row_key()).join(ranges, "key", "left")
    deduped = joined.select(
        "row", remove_udf(to_utf8_bytes("row.text"), "ranges").alias("cut")
    )
    return unpack_columns(deduped.select("row", "cut.*"), "removed_spans", "kept_bytes")
